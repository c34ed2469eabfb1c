"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Rows are leaves.  The leaves of a group, such as the documents of one source, ascend by
id, and every 16 neighbours are hashed into one node until one is left, the group's
subroot.  The subroots, ordered by group, are hashed into the root in the same way.

No group is ever sorted to find out where its leaves stand.  The ids of a group form a
bitmap, of which only the 64-bit words that hold an id are stored, with the number of
ids before each word in a popcount directory.  A leaf's place is that number plus the
bits set before its own.  From there on nodes are joined and grouped by their place:
each run of 16 is a small array filled by slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import discard, materialize

#: log2 of how many entries of the popcount directory share one entry of the next level.
DIRECTORY_BITS = 12


@dataclass
class Manifest:
    """``leaves`` has each leaf's group, id, place and digest; ``runs`` has every 16 neighbours
    with what a proof needs above them, their group's subroot and the root."""

    leaves: DataFrame
    runs: DataFrame
    columns: Sequence[str]
    id_col: str
    group_col: str


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the named columns: ``-`` for a missing value, else its length in bytes, ``:`` and the value."""
    texts = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _digests(docs: DataFrame, columns: Sequence[str], id_col: str, group_col: str) -> DataFrame:
    # A missing group sorts before all others, the empty text included.
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    return docs.select(group.alias("grp"), F.col(id_col).cast("long").alias("id"), row_digest(columns).alias("hash"))


def _before(counts: DataFrame, span: int) -> DataFrame:
    """For (grp, at, n): the sum of ``n`` at smaller places of the group, and the group's whole sum.

    Sums run inside blocks of the directory, and blocks are summed the same way one level up,
    so no window sees more than a few thousand entries.
    """
    earlier = lambda part: F.coalesce(F.sum("n").over(part.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if span <= 1 << DIRECTORY_BITS:
        group = Window.partitionBy("grp")
        return counts.select("grp", "at", earlier(group).alias("before"), F.sum("n").over(group).alias("size"))
    blocks = counts.withColumn("block", F.shiftright("at", DIRECTORY_BITS))
    upper = _before(blocks.groupBy("grp", F.col("block").alias("at")).agg(F.sum("n").alias("n")), (span >> DIRECTORY_BITS) + 1)
    inside = blocks.select("grp", "at", "block", earlier(Window.partitionBy("grp", "block")).alias("inside"))
    return inside.join(upper.withColumnRenamed("at", "block"), ["grp", "block"]).select(
        "grp", "at", (F.col("before") + F.col("inside")).alias("before"), "size"
    )


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Add to (grp, id, hash) each leaf's place in its group, from 0, and the group's size."""
    bit = "CAST(id & 63 AS int)"
    words = materialize(
        leaves.groupBy("grp", F.shiftright("id", 6).alias("at")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("bits")), "bitmap"
    )
    ends = words.agg(F.min("at").alias("low"), F.max("at").alias("high")).first()
    span = ends["high"] - ends["low"] + 1 if ends["low"] is not None else 1
    directory = _before(words.select("grp", "at", F.bit_count("bits").cast("long").alias("n")), span).join(words, ["grp", "at"])
    placed = materialize(
        leaves.withColumn("at", F.shiftright("id", 6)).join(directory, ["grp", "at"])
        .select("grp", "id", F.expr(f"before + bit_count(bits & ~shiftleft(-1L, {bit}))").alias("pos"), "size", "hash"),
        "leaves",
    )
    discard(words)
    return placed


def _number_groups(groups: DataFrame) -> DataFrame:
    """Subroots as leaves of the topmost tree, placed in the order of their groups."""
    parts = materialize(groups.repartitionByRange("grp").withColumn("part", F.spark_partition_id()), "subroots")
    sizes = parts.groupBy("part").count()  # one row per partition
    offsets = sizes.select(
        "part", F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("count").over(Window.partitionBy()).alias("size"),
    )
    nth = F.row_number().over(Window.partitionBy("part").orderBy("grp")) - 1
    return parts.withColumn("nth", nth).join(offsets, "part").select(
        F.lit("").alias("grp"), F.col("grp").alias("name"), (F.col("before") + F.col("nth")).alias("pos"), "size", "hash"
    )


def _slot() -> Column:
    """A node's place in its run of 16."""
    return (F.col("pos") % 16).cast("int")


def _reduce(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash runs of 16 until each group has one node; the runs of every level, and each group's last node with its height."""
    levels: list[DataFrame] = []
    tops = []
    widest = nodes.agg(F.max("size")).first()[0] or 1
    while True:
        tops.append(nodes.where("size = 1").select("grp", F.lit(len(levels)).alias("height"), F.col("hash").alias("top")))
        if widest == 1:
            return levels, reduce(DataFrame.union, tops)
        slots = F.map_from_entries(F.collect_list(F.struct(_slot(), "hash")))
        runs = nodes.where("size > 1").groupBy("grp", F.shiftright("pos", 4).alias("run")).agg(F.first("size").alias("size"), slots.alias("slots"))
        filled = F.transform(F.sequence(F.lit(0), F.size("slots") - 1), lambda i: F.col("slots")[i])
        levels.append(materialize(
            runs.select("grp", "run", F.shiftright(F.col("size") + 15, 4).alias("size"), filled.alias("nodes"))
            .withColumn("hash", F.sha2(F.array_join("nodes", ""), 256)),
            "merkle-level",
        ))
        nodes = levels[-1].select("grp", F.col("run").alias("pos"), "size", "hash")
        widest = -(-widest // 16)


def _siblings(slot: Column) -> Column:
    """What stands left and right of a slot in its run."""
    return F.struct(
        F.array_join(F.slice("nodes", F.lit(1), slot), "").alias("left"),
        F.array_join(F.slice("nodes", slot + 2, F.greatest(F.size("nodes") - slot - 1, F.lit(0))), "").alias("right"),
    )


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Lowest runs with the siblings on the way from each run up: (grp, run, nodes, alone, above, top, root).

    ``tops`` has each group's last node, its height, the siblings ``above`` it and the root.
    """
    at = lambda height: tops.where(F.col("height") == height).select("grp", F.lit(0).cast("long").alias("run"), "above", "top", "root")
    lone = at(0).select("grp", "run", F.array("top").alias("nodes"), F.lit(True).alias("alone"), "above", "top", "root")
    if not levels:
        return lone
    known = at(len(levels))
    for height in range(len(levels), 1, -1):
        children = levels[height - 1].join(known, ["grp", "run"]).select("grp", "run", "nodes", "above", "top", "root", F.posexplode("nodes").alias("slot", "node"))
        known = at(height - 1).union(children.select(
            "grp", (F.col("run") * 16 + F.col("slot")).alias("run"), F.concat(F.array(_siblings(F.col("slot"))), "above").alias("above"), "top", "root"
        ))
    return lone.union(levels[0].join(known, ["grp", "run"]).select("grp", "run", "nodes", F.lit(False), "above", "top", "root"))


def _with_own(slot: Column) -> Column:
    """All siblings from a leaf up to the root, lowest first."""
    return F.when(F.col("alone"), F.col("above")).otherwise(F.concat(F.array(_siblings(slot)), "above"))


def build_manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source") -> Manifest:
    """Hash ``columns`` of every row into a tree per group and one root over all groups.

    Missing values and missing groups count like any others.  Rows without an id have no
    place and are left out.  Rows that repeat an id within a group are one leaf; if they
    differ, the smallest digest stands for them.  An empty table has no runs.
    """
    hashed = _digests(docs, columns, id_col, group_col).where("id IS NOT NULL").groupBy("grp", "id").agg(F.min("hash").alias("hash"))
    once = materialize(hashed, "digests")
    leaves = place_leaves(once)
    discard(once)
    levels, tops = _reduce(leaves)
    named = materialize(_number_groups(tops.select("grp", F.col("top").alias("hash"), "height")), "groups")
    upper, root = _reduce(named)
    no_siblings = F.expr("CAST(array() AS array<struct<left: string, right: string>>)")
    from_root = _descend(upper, root.withColumn("above", no_siblings).withColumn("root", F.col("top"))).drop("grp", "top")
    groups = materialize(
        named.withColumn("run", F.shiftright("pos", 4)).join(from_root, "run")
        .select(F.col("name").alias("grp"), "root", _with_own(_slot()).alias("above")),
        "group-paths",
    )
    runs = materialize(_descend(levels, tops.join(groups, "grp")).withColumnRenamed("top", "subroot"), "manifest")
    for table in (*levels, *upper, named, groups):
        discard(table)
    return Manifest(leaves, runs, tuple(columns), id_col, group_col)


def verify_rows(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Check received rows against a manifest: is each one what the root vouches for?

    Returns one row per received row: its id, the manifest's leaf, subroot and root, the
    digest of its proof (``proof_sha256``, over all siblings from the leaf up), the root
    that follows from the received row and these siblings, and whether both are equal.
    Rows that the manifest doesn't know have no leaf and don't verify.
    """
    received = _digests(docs, manifest.columns, manifest.id_col, manifest.group_col).withColumnRenamed("hash", "seen")
    placed = received.join(manifest.leaves.select("grp", "id", "pos", F.col("hash").alias("leaf")), ["grp", "id"], "left")
    way = placed.withColumn("run", F.shiftright("pos", 4)).join(manifest.runs, ["grp", "run"], "left").withColumn("way", _with_own(_slot()))
    folded = F.aggregate("way", F.col("seen"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    return way.select(
        F.col("id").alias(manifest.id_col), "leaf", "subroot", "root",
        F.sha2(F.array_join(F.transform("way", lambda s: F.concat(s["left"], s["right"])), ""), 256).alias("proof_sha256"),
        folded.alias("folded_root"), F.coalesce(folded == F.col("root"), F.lit(False)).alias("verified"),
    )
