"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its word
shingles, so texts that share most shingles differ in few bits.  To find all pairs
within ``distance`` bits, every fingerprint is masked in 2^(distance+1) - 1 structured
ways.  Each bit position carries a non-zero vector of distance + 1 bits, and mask v
keeps the positions whose vector has an odd inner product with v.  The vectors of up
to ``distance`` differing positions cannot span the whole space, so some mask drops
every one of them: the pair is equal under that mask, with certainty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.session import discard, materialize

BITS = 64
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint of a UTF-8 text; 0 if it has no word.

    A-Z are lower-cased and words are what ASCII white space separates.  A text with
    fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words)
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed long with the same bits."""

    @F.arrow_udf("long")
    def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            raw = batch.cast(pa.binary())
            marks = np.array([simhash(t.as_py() or b"", shingle_words) for t in raw], dtype=np.uint64)
            yield pa.array(marks.view(np.int64))

    return fingerprint(text)


def covering_masks(distance: int) -> list[int]:
    """The masks, as signed longs: any two fingerprints within ``distance`` bits agree under one."""
    size = (1 << (distance + 1)) - 1
    masks = []
    for v in range(1, size + 1):
        mask = sum(1 << i for i in range(BITS) if ((i % size + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _near(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def shared_buckets(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Every fingerprint in each bucket that holds others too: (table, key, fingerprint, hub).

    ``hub`` is the bucket's most copied fingerprint.
    """
    masks = F.array(*[F.lit(m) for m in covering_masks(distance)])
    slots = fingerprints.select("fingerprint", "copies", F.posexplode(masks).alias("table", "mask")).select(
        "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint", "copies"
    )
    shared = (
        slots.groupBy("table", "key")
        .agg(F.max(F.struct("copies", "fingerprint")).alias("top"), F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low <> high").select("table", "key", F.col("top.fingerprint").alias("hub"))
    )
    # Spark's size estimate leaves out that each row became one per mask, so it would broadcast all slots.
    return slots.drop("copies").join(shared.hint("merge"), ["table", "key"])


def link_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Group distinct fingerprints that a chain of links of up to ``distance`` bits joins.

    ``fingerprints`` has a long ``fingerprint`` and the number of documents, ``copies``.
    Returns (fingerprint, cluster) for the fingerprints that have a link.

    No bucket is ever expanded into all its pairs.  First every member is compared with
    its bucket's most copied fingerprint, which joins a large group of near copies in
    work linear in its size.  After that only fingerprints outside their bucket's
    largest cluster can still add a link, and just those are compared with the rest of
    the bucket, so every link between different clusters is found.

    The bucket tables compress to a small part of their size in memory, so Spark would
    broadcast them through the driver; every join is a merge join instead.
    """
    members = materialize(shared_buckets(fingerprints, distance), "simhash-buckets")
    spokes = members.where((F.col("fingerprint") != F.col("hub")) & _near("fingerprint", "hub", distance))
    first = connected_components(spokes.select(F.col("fingerprint").alias("a"), F.col("hub").alias("b")).distinct())

    placed = materialize(
        members.join(first.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
        .select("table", "key", "fingerprint", F.coalesce("component", "fingerprint").alias("cluster")),
        "simhash-clusters",
    )
    mixed = (
        placed.groupBy("table", "key", "cluster").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("table", "key").agg(F.max(F.struct("n", "cluster")).alias("top"), F.count(F.lit(1)).alias("clusters"))
        .where("clusters > 1").select("table", "key", F.col("top.cluster").alias("largest"))
    )
    outside = placed.join(mixed.hint("merge"), ["table", "key"]).where("cluster <> largest").select(
        "table", "key", F.col("fingerprint").alias("other"), F.col("cluster").alias("b")
    )
    bridges = placed.withColumnRenamed("cluster", "a").join(outside.hint("merge"), ["table", "key"]).where(
        (F.col("a") != F.col("b")) & _near("fingerprint", "other", distance)
    )
    second = connected_components(bridges.select("a", "b").distinct()).select(F.col("node").alias("cluster"), "component")
    clusters = materialize(
        placed.select("fingerprint", "cluster").distinct().join(second.hint("merge"), "cluster", "left")
        .select("fingerprint", F.coalesce("component", "cluster").alias("cluster")),
        "simhash-links",
    )
    for table in (members, first, placed, second):
        discard(table)
    return clusters


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Fingerprint whole texts and give each document the smallest id it is linked to.

    Returns (id, fingerprint, component_id), one row per input row; ``fingerprint`` is
    a signed long.  Texts that are missing or have no word have fingerprint zero and
    are linked like any others.  Repeated rows stay repeated.  Rows without an id get
    their fingerprint and, unless a linked row has an id, a missing component.
    """
    marked = materialize(
        docs.select(F.col(id_col).alias("_id"), simhash_column(F.col(text_col), shingle_words).alias("fingerprint")),
        "simhash",
    )
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("copies")), "simhash-distinct")
    clusters = link_fingerprints(distinct.select("fingerprint", "copies"), distance)
    grouped = distinct.join(clusters.hint("merge"), "fingerprint", "left").withColumn("cluster", F.coalesce("cluster", "fingerprint"))
    smallest = grouped.groupBy("cluster").agg(F.min("first").alias("component_id"))
    of = grouped.select("fingerprint", "cluster").join(smallest.hint("merge"), "cluster").select("fingerprint", "component_id")
    return marked.join(of.hint("merge"), "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat that id the one with the first text stays.  Rows without an id cannot be told apart and
    all stay.
    """
    kept = (
        near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words, distance)
        .where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("id")).distinct()
    )
    # The row travels as one column, so its own names don't matter here.
    whole = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    nth = F.row_number().over(Window.partitionBy("id").orderBy("text"))
    once = whole.join(kept.hint("merge"), "id", "left_semi").withColumn("nth", nth).where("nth = 1").select("doc.*")
    return once.unionByName(docs.where(F.col(id_col).isNull()))
