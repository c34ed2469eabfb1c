"""Near-duplicate embeddings by lattice hashing.

Random projections take a vector to points of 8-dimensional space, and each point falls
into the cell of its nearest E8 lattice point.  A table's key is made of several such
cells, so unrelated vectors rarely share one.  Every vector is stored under its own key
in each of several tables, and looks under its own key and under those of the neighbouring
cells that it lies closest to.  How many tables that takes follows from the angle alone:
it is measured on random pairs that are exactly as similar as the threshold asks.

Crowds of near copies are not paired one by one.  Vectors within half the linking angle of
their cell's mean direction are certain to link with each other, so they form a core.
Cores and single vectors are paired, and the cosines between the members of two cores are
computed in blocks that give back counts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.session import discard, materialize

#: Size of a unit vector's projection against the lattice, whose cells are about 1 wide.
SCALE = 0.5
#: Share of orthogonal pairs that fall into one cell of a single lattice at this scale.
CHANCE = 1 / 256
#: Neighbouring cells that each vector looks into, per table.
PROBES = 4
BLOCK_MEMBERS = 2048
CROWDED = 1000


def _roots() -> np.ndarray:
    """The 240 steps from an E8 lattice point to its neighbours."""
    pairs = [(i, j, s, t) for i, j in itertools.combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, s, t) in zip(whole, pairs):
        row[i], row[j] = s, t
    halves = np.array([s for s in itertools.product((0.5, -0.5), repeat=8) if np.prod(np.sign(s)) > 0])
    return np.vstack([whole, halves])


ROOTS = _roots()


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point next to each row: whole numbers with an even sum, or all of them moved by a half."""

    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        off = x[odd] - near[odd]
        worst = np.abs(off).argmax(axis=1)
        near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        return near

    a, b = even(points), even(points - 0.5) + 0.5
    return np.where(((points - a) ** 2).sum(axis=1, keepdims=True) <= ((points - b) ** 2).sum(axis=1, keepdims=True), a, b)


class LatticeTable:
    """One table: keys of unit vectors, made of ``lattices`` cells each."""

    def __init__(self, width: int, lattices: int, number: int):
        rng = np.random.default_rng([width, lattices, number])
        self.project = rng.normal(size=(width, 8 * lattices)) * SCALE
        self.shift = rng.uniform(0, 2, 8 * lattices)
        self.mix = rng.integers(-(2**62), 2**62, 8 * lattices)
        self.start = rng.integers(-(2**62), 2**62)
        self.steps = np.concatenate([(2 * ROOTS).astype(np.int64) @ m for m in self.mix.reshape(-1, 8)])

    def keys(self, units: np.ndarray, probes: int = PROBES) -> np.ndarray:
        """Own key of each row, then those of the ``probes`` neighbouring cells it lies closest to."""
        points = (units @ self.project + self.shift).reshape(-1, 8)
        cells = nearest_lattice_point(points)
        own = (2 * cells).astype(np.int64).reshape(len(units), -1) @ self.mix + self.start
        if not probes:
            return own[:, None]
        towards = ((points - cells) @ ROOTS.T).reshape(len(units), -1)
        best = np.argpartition(-towards, probes - 1, axis=1)[:, :probes]
        return np.hstack([own[:, None], own[:, None] + self.steps[best]])


@lru_cache(maxsize=64)
def _table(width: int, lattices: int, number: int) -> LatticeTable:
    return LatticeTable(width, lattices, number)


def tables_needed(cosine: float, lattices: int, recall: float) -> int:
    """How many tables find a pair of exactly this cosine with probability ``recall``.

    Projections are alike in every direction, so random pairs stand for any data.
    """
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 4000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = []
    for number in range(8):
        x, y = _table(32, lattices, number).keys(a), _table(32, lattices, number).keys(b)
        met.append(((x == y[:, :1]) | (y == x[:, :1])).any(axis=1).mean())
    return math.ceil(math.log(1 - recall) / math.log(1 - min(max(np.mean(met), 1e-3), 1 - 1e-9)))


def _sign(lattices: int, tables: int):
    """(label, key, copies, vector) becomes unit vectors with their keys in every table; ``coarse`` is one lattice's cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("v")
            sizes = np.asarray(vectors.value_lengths())
            flat, ends = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes)
            for width in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == width)
                units = flat[(ends[rows] - width)[:, None] + np.arange(width)]
                units = units / np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                keys = np.stack([_table(width, lattices, t).keys(units) for t in range(tables)], axis=1)
                part = batch.take(pa.array(rows))
                lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), x.size // len(rows)).cast(pa.list_(pa.from_numpy_dtype(x.dtype)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), part.column("key"), part.column("copies"), lists(units),
                     pa.array(_table(width, 1, tables).keys(units, 0)[:, 0]), lists(keys[:, :, 0]), lists(keys)],
                    ["label", "key", "copies", "u", "coarse", "own", "probed"],
                )

    return run


def count_links(a: np.ndarray, b: np.ndarray, a_copies: np.ndarray, b_copies: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each unit vector of either block: how many vectors of the other block it links to."""
    limit = math.acos(cosine)
    centres = [x.mean(axis=0) for x in (a, b)]
    centres = [c / max(np.linalg.norm(c), 1e-300) for c in centres]
    reach = sum(math.acos(min(1.0, max(-1.0, float((x @ c).min())))) for x, c in zip((a, b), centres))
    between = math.acos(min(1.0, max(-1.0, float(centres[0] @ centres[1]))))
    if between + reach < limit - 1e-6:  # even the two furthest members link
        return np.full(len(a), b_copies.sum()), np.full(len(b), a_copies.sum())
    near = a @ b.T >= cosine
    return near @ b_copies, a_copies @ near


def _compare(cosine: float):
    """(a, b, members of a, members of b) becomes (a, b, key, links) for every member that has a link."""
    number = pa.struct([("core", pa.bool_()), ("id", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in (batch.column("left"), batch.column("right")):
                members, units = column.flatten(), column.flatten().field("u")
                ends = np.cumsum(np.asarray(column.value_lengths()))
                places = np.concatenate([[0], np.cumsum(np.asarray(units.value_lengths()))])
                sides.append((
                    np.append(0, ends), places, units.flatten().to_numpy(zero_copy_only=False),
                    members.field("key").to_numpy(), members.field("copies").to_numpy(),
                ))
            rows, keys, links = [], [], []
            for row in range(len(batch)):
                (u, k, c), (v, l, d) = (
                    (flat[places[ends[row]] : places[ends[row + 1]]].reshape(ends[row + 1] - ends[row], -1), key[ends[row] : ends[row + 1]], copies[ends[row] : ends[row + 1]])
                    for ends, places, flat, key, copies in sides
                )
                if len(u) == len(v) == 1:
                    near = float(u[0] @ v[0]) >= cosine
                    found = (d, c) if near else ()
                else:
                    found = count_links(u, v, c, d, cosine)
                for key, n in zip((k, l), found):
                    hit = np.flatnonzero(n)
                    rows.append(np.full(len(hit), row))
                    keys.append(key[hit])
                    links.append(n[hit])
            if rows:
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a").take(at).cast(number), batch.column("b").take(at).cast(number), pa.array(np.concatenate(keys)), pa.array(np.concatenate(links).astype(np.int64))],
                    ["a", "b", "key", "links"],
                )

    return run


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", recall: float = 0.99
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``, and group them.

    Returns one row per row: its id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that a chain of links reaches) and ``kept`` (whether
    that is its own).  A pair that just reaches the threshold is found with probability
    ``recall``, closer ones more surely; no pair below it is ever linked.  Rows without a
    label, and vectors that are missing, zero, empty or hold missing or non-finite
    components, link with nothing, nor do rows without an id.  Vectors of different lengths
    don't link.  Repeated rows count as rows of their own; an id that comes with several
    vectors has the links of the best linked one.
    """
    sound = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = rows.where(F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & sound, F.lit(False)))
    distinct = materialize(usable.groupBy("label", "v").agg(F.min("id").alias("key"), F.count(F.lit(1)).alias("copies")), "vectors")

    # More vectors need finer keys, so that a vector meets few strangers at any size.
    lattices = max(1, math.ceil(math.log(distinct.count() + 1) / -math.log(CHANCE)))
    tables = tables_needed(cosine, lattices, recall)
    label = dict(distinct.dtypes)["label"]
    signed = materialize(
        distinct.mapInArrow(_sign(lattices, tables), f"label {label}, key long, copies long, u array<double>, coarse long, own array<long>, probed array<long>"),
        "lattice-keys",
    )

    # Cores: everything within half the angle of its cell's mean direction.
    cell = ["label", "coarse", "width"]
    sized = signed.withColumn("width", F.size("u"))
    means = materialize(
        sized.groupBy(*cell).agg(vector_to_array(Summarizer.mean(array_to_vector("u"))).alias("mean"), F.count(F.lit(1)).alias("n")).where("n > 1"),
        "lattice-means",
    )
    # At most CROWDED cells hold so large a share of the rows; their rows stay where they are.
    crowded = F.broadcast(means.where(F.col("n") > signed.count() / CROWDED))
    others = means.join(crowded, cell, "left_anti")
    with_mean = sized.join(crowded, cell).unionByName(sized.join(crowded, cell, "left_anti").join(others, cell, "left"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    inside = dot("u", "mean") >= (math.sqrt((1 + cosine) / 2) + 1e-9) * F.sqrt(dot("mean", "mean"))
    near_mean = F.coalesce(inside, F.lit(False))
    core = F.struct(near_mean.alias("core"), F.when(near_mean, F.xxhash64("label", "coarse", "width")).otherwise(F.col("key")).alias("id"))
    members = materialize(
        with_mean.select("label", core.alias("core"), "key", "copies", "u", "own", "probed"),
        "lattice-members",
    )

    def cells(keys: str, name: str) -> DataFrame:
        found = members.select("label", F.col("core").alias(name), F.explode(keys).alias("cell"))
        return found.where(~F.col(f"{name}.core")).union(found.where(F.col(f"{name}.core")).distinct())

    met = cells("own", "x").join(cells("probed", "y"), ["label", "cell"]).where("x <> y")
    pairs = met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    sizes = members.groupBy("core").agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("total"), F.min("key").alias("first"))
    cores = materialize(sizes, "cores")
    crowds = cores.where("core.core AND n > 1").select("core", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("parts"))
    member = F.struct("key", "copies", "u")
    blocks = materialize(
        members.where("core.core").join(crowds, "core", "left")
        .withColumn("part", F.pmod(F.xxhash64("key"), F.coalesce("parts", F.lit(1)))).repartition("core", "part")
        .groupBy("core", "part").agg(F.collect_list(member).alias("members")).drop("part")
        .union(members.where("NOT core.core").select("core", F.array(member))),
        "lattice-blocks",
    )
    links = materialize(
        pairs.join(blocks.select(F.col("core").alias("a"), F.col("members").alias("left")), "a")
        .join(blocks.select(F.col("core").alias("b"), F.col("members").alias("right")), "b").select("a", "b", "left", "right")
        .mapInArrow(_compare(cosine), "a struct<core: boolean, id: long>, b struct<core: boolean, id: long>, key long, links long"),
        "lattice-links",
    )
    groups = connected_components(links.select("a", "b").distinct()).withColumnRenamed("node", "core")
    joined = cores.join(groups, "core", "left").withColumn("component", F.coalesce("component", "core"))
    lowest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    outer = links.groupBy("key").agg(F.sum("links").alias("links"))
    # A core's members all link with each other.
    found = materialize(
        members.select("key", "core", "label").join(joined.join(lowest, "component").select("core", "total", "component_id"), "core").join(outer, "key", "left")
        .groupBy("key").agg(F.max(F.col("total") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.min("component_id").alias("component_id")),
        "lattice-groups",
    )
    # Back from distinct vectors to rows; only copied vectors stand for more than one id.
    copied = distinct.where("copies > 1").select("label", "v", "key")
    of = rows.join(copied, ["label", "v"], "left").select("id", F.when(F.col("id").isNotNull(), F.coalesce("key", "id")).alias("key"))
    result = of.join(found, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    for table in (signed, means, members, blocks, links, cores, groups):
        discard(table)
    return result.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))
