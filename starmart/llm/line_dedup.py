"""Drop lines that many documents repeat.

Lines become hashes.  The hashes are range-partitioned together with document and
position and sorted inside each partition, so one pass over a partition sees each
line's documents in order, the one that keeps the line first.  The range covers all
three columns, so a line that a third of all documents repeat is spread over many
partitions.  What comes back is not text but one compressed bitmap per document that
says which of its lines stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starmart.session import discard, materialize, shuffle_partitions

BATCH = 8192


def line_key(line: bytes) -> bytes:
    """A UTF-8 line without outer ASCII white space and with A-Z lower-cased."""
    return line.strip().lower()


def _hash_lines(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, hashes, positions = [], [], [], []
            for doc, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary())):
                for i, line in enumerate((text.as_py() or b"").split(b"\n")):
                    key = line_key(line)
                    if len(key) >= min_length and (key.isascii() or len(key.decode()) >= min_length):
                        ids.append(doc)
                        versions.append(version)
                        hashes.append(xxhash.xxh3_128_digest(key))
                        positions.append(i)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes, pa.binary()), pa.array(ids, pa.int64()), pa.array(versions, pa.int64()), pa.array(positions, pa.int32())],
                ["hash", "doc", "version", "line"],
            )

    return run


def _stream_occurrences(min_documents: int):
    """Rows sorted by hash and falling document become the lines to drop.

    A partition's first hash may go on from the partition before, and its last hash
    into the next.  Their rows come out with the hash, undecided; ``line`` -1 only
    tells that a document has the line.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        out: list[tuple] = []
        last = None
        for nth, (key, same) in enumerate(groupby(rows, key=lambda r: r[0])):
            seen: list[int] = []
            waiting: list[tuple] = []
            for i, (doc, own) in enumerate(groupby(same, key=lambda r: r[1])):
                if i < min_documents:
                    seen.append(doc)
                for _, _, version, line in own:
                    if nth == 0:
                        out.append((key, doc, version, line))
                    elif i and len(seen) < min_documents:
                        waiting.append((None, doc, version, line))
                    elif i:
                        out.append((None, doc, version, line))
                    if len(out) >= BATCH:
                        yield _occurrences(out)
                        out = []
                if nth and len(seen) == min_documents and waiting:
                    out += waiting
                    waiting = []
            last = key, seen, waiting
        if last is None:
            return
        key, seen, waiting = last
        out += [(key, doc, None, -1) for doc in seen] + [(key, *r[1:]) for r in waiting]
        yield _occurrences(out)

    return run


def _occurrences(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    types = pa.binary(), pa.int64(), pa.int64(), pa.int32()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["hash", "doc", "version", "line"])


def pack_bitmap(dropped: list[int]) -> bytes:
    """Compressed bits, 1 for each line that stays; lines past the last dropped one stay."""
    keep = np.ones(8 * (max(dropped) // 8 + 1), dtype=bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep, bitorder="little").tobytes())


def unpack_bitmap(bitmap: bytes | None, n_lines: int) -> np.ndarray:
    """One boolean per line; without a bitmap every line stays."""
    keep = np.ones(n_lines, dtype=bool)
    if bitmap:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), bitorder="little")[:n_lines]
        keep[: len(bits)] = bits
    return keep


@F.arrow_udf(BinaryType())
def _bitmaps(lines: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in lines:
        yield pa.array([pack_bitmap(x.as_py()) for x in batch], pa.binary())


def _version(text: Column) -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Bitmaps of the lines to keep, for the documents that lose any.

    A line whose key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents stays only in the largest id that has it, there with
    all its repeats.  Rows that share an id are one document.  Rows without an id are
    not counted and lose nothing.  Returns (doc, version, keep), where ``version`` is
    a hash of the text.
    """
    n = shuffle_partitions(docs.sparkSession)
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), _version(F.col(text_col)).alias("version"), F.col(text_col).alias("text")
    ).mapInArrow(_hash_lines(min_length), "hash binary, doc long, version long, line int")
    order = "hash", F.desc("doc"), "version", "line"
    found = materialize(
        lines.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .mapInArrow(_stream_occurrences(min_documents), "hash binary, doc long, version long, line int"),
        "line-occurrences",
    )
    # At most two hashes a partition are undecided, so this table is small whatever the input.
    undecided = (
        found.where("hash IS NOT NULL").groupBy("hash", "doc").agg(F.lit(1))
        .groupBy("hash").agg(F.max("doc").alias("keeper"), F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") >= min_documents)
    )
    decided = found.where("hash IS NOT NULL AND line >= 0").join(F.broadcast(undecided), "hash").where("doc <> keeper")
    dropped = found.where("hash IS NULL").select("doc", "version", "line").union(decided.select("doc", "version", "line"))
    bitmaps = materialize(
        dropped.groupBy("doc", "version").agg(F.collect_set("line").alias("lines")).select("doc", "version", _bitmaps("lines").alias("keep")),
        "line-bitmaps",
    )
    discard(found)
    return bitmaps


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each input row as ``doc``, with ``kept``: its remaining text, ``n_lines`` and ``n_dropped``.

    A missing or empty text is one empty line.
    """

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def keep(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, maps in columns:
            kept, counts, losses = [], [], []
            for text, bitmap in zip(texts, maps):
                lines = (text.as_py() or "").split("\n")
                stays = unpack_bitmap(bitmap.as_py(), len(lines))
                kept.append("\n".join(compress(lines, stays)))
                counts.append(len(lines))
                losses.append(len(lines) - int(stays.sum()))
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(losses, pa.int64())], ["text", "n_lines", "n_dropped"]
            )

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    text = F.col("doc").getField(text_col)
    matched = rows.join(
        bitmaps.select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), "keep"),
        (F.col("doc").getField(id_col) == F.col("_doc")) & (_version(text) == F.col("_version")), "left",
    )
    return matched.select("doc", keep(text, "keep").alias("kept"))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """The same rows with repeated lines taken out of their text."""
    applied = apply_bitmaps(docs, keep_bitmaps(docs, id_col, text_col, min_length, min_documents), id_col, text_col)
    return applied.select(*[
        F.col("kept.text").alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns
    ])
