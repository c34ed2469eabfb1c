"""Approximate nearest neighbours by inner product, with a permutation index.

Every vector is represented by the order in which it sees a set of pivots, nearest
first.  The index is cut into blocks of bounded size, and each block holds an inverted
file: for every pivot, the place it takes with each vector of the block.  A query reads
the files of its own nearest pivots and adds up how far each pivot's place differs from
its own (the footrule distance).  The nearest share of the block is then ranked by the
exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import discard, materialize

BLOCK_VECTORS = 8192
#: Queries that visit a block together; each batch takes one copy of every block along.
QUERY_BATCH = 4096


def _order(vectors: np.ndarray, pivots: np.ndarray, scale: float) -> np.ndarray:
    """Pivots of each vector, nearest first.

    Vectors are lifted onto a sphere: one more component makes all lengths equal, so the
    nearest pivot is the one with the largest inner product whatever the lengths were.
    """
    lifted = vectors / scale
    rest = np.sqrt(np.maximum(0.0, 1.0 - (lifted**2).sum(axis=1, keepdims=True)))
    return np.argsort(-np.hstack([lifted, rest]) @ pivots.T, axis=1, kind="stable")


def lift_pivots(sample: np.ndarray, scale: float) -> np.ndarray:
    """Pivots on the same sphere as the vectors."""
    lifted = sample / scale
    return np.hstack([lifted, np.sqrt(np.maximum(0.0, 1.0 - (lifted**2).sum(axis=1, keepdims=True)))])


class InvertedFiles:
    """One block of the index: each pivot's file has the place the pivot takes with each vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, scale: float):
        self.ids, self.vectors = ids, vectors
        order = _order(vectors, pivots, scale)
        self.places = np.empty((len(pivots), len(vectors)), dtype=np.uint8)
        np.put_along_axis(self.places, order.T, np.arange(len(pivots), dtype=np.uint8)[:, None], axis=0)

    def search(self, query: np.ndarray, nearest: np.ndarray, candidates: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the best ``k`` among the ``candidates`` of smallest footrule distance.

        Rows as distant as the last candidate are candidates too; equal scores go by smaller id.
        """
        own = np.arange(len(nearest), dtype=np.uint8)[:, None]
        places = self.places[nearest]
        footrule = (np.maximum(places, own) - np.minimum(places, own)).sum(axis=0, dtype=np.uint16)
        furthest = np.partition(footrule, candidates - 1)[candidates - 1] if candidates < len(footrule) else footrule.max()
        rows = np.flatnonzero(footrule <= furthest)
        scores = self.vectors[rows] @ query
        if k < len(rows):
            best = np.flatnonzero(scores >= -np.partition(-scores, k - 1)[k - 1])
            best = best[np.lexsort((self.ids[rows[best]], -scores[best]))[:k]]
            rows, scores = rows[best], scores[best]
        return rows, scores


def _search_blocks(pivots: np.ndarray, scale: float, probes: int, share: float, k: int):
    """Rows of (queries of a batch, vectors of a block) become (query, row of the block, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, queries, ids, vectors in zip(*batch.columns):
                width = pivots.shape[1] - 1
                asked = queries.values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
                stored = vectors.values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
                files = InvertedFiles(ids.values.to_numpy(), stored, pivots, scale)
                candidates = max(4 * k, int(np.ceil(share * len(stored))))
                # A query has no length that matters: it is seen from the sphere's equator.
                nearest = np.argsort(-(asked @ pivots[:, :-1].T), axis=1, kind="stable")[:, :probes]
                found = [files.search(q, n, candidates, k) for q, n in zip(asked, nearest)]
                rows = np.concatenate([r for r, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.values.take(pa.array(np.repeat(np.arange(len(asked)), [len(r) for r, _ in found]))),
                        ids.values.take(pa.array(rows)),
                        pa.array(np.concatenate([s for _, s in found])),
                    ],
                    ["query", "vec", "score"],
                )

    return run


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    n_pivots: int = 256,
    probes: int = 64,
    share: float = 0.2,
) -> DataFrame:
    """The ``k`` rows of largest inner product for every row that ``is_query`` selects.

    The index holds every vector.  ``n_pivots`` pivots, 256 at most, are drawn evenly
    by a hash; each query ranks the ``share`` of every block that its ``probes`` nearest
    pivots place closest.  Returns query_id, rank from 1, vec_id and score, nearest first and
    equal scores by id.  A row is no neighbour of its own.  Vectors that are missing,
    zero, or hold missing or non-finite components take no part, nor do those whose
    length differs from most.  Equal vectors are searched once, and each stands for its
    ``k`` + 1 smallest ids, which are all that any result can hold.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.expr(is_query).alias("asked")
    ).where(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("v", lambda x: x != 0))
    width = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    empty = "query_id long, rank int, vec_id long, score double"
    if not width:
        return vectors.sparkSession.createDataFrame([], empty)
    distinct = materialize(
        usable.where(F.size("v") == width[0]["n"]).groupBy("v").agg(
            F.min("id").alias("key"), F.max("asked").alias("asked"), F.count(F.lit(1)).alias("copies")
        ),
        "vectors",
    )
    size = distinct.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).alias("longest")).first()
    drawn = distinct.orderBy(F.xxhash64("key"), "key").limit(n_pivots).select("v").collect()
    scale = size["longest"] * (1 + 1e-12)
    pivots = lift_pivots(np.array([r["v"] for r in drawn], dtype=np.float64), scale)

    n_blocks = -(-size["n"] // BLOCK_VECTORS)
    n_batches = max(1, -(-distinct.where("asked").count() // QUERY_BATCH))
    member = F.struct("key", "v")
    blocks = distinct.groupBy(F.pmod(F.xxhash64("key"), F.lit(n_blocks)).alias("block")).agg(F.collect_list(member).alias("stored"))
    # The query set is stated and visits every block, in batches.
    batches = (
        distinct.where("asked").groupBy(F.pmod(F.xxhash64("key", F.lit(1)), F.lit(n_batches)).alias("batch")).agg(F.collect_list(member).alias("queries"))
        .select("batch", "queries", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")).alias("block"))
    )
    found = (
        batches.join(blocks, "block").repartition(n_blocks * n_batches, "block", "batch")
        .select("queries.key", "queries.v", F.col("stored.key").alias("id"), F.col("stored.v").alias("w"))
        .mapInArrow(_search_blocks(pivots, scale, probes, share, k + 1), "query long, vec long, score double")
    )
    top = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    best = materialize(found.withColumn("n", F.row_number().over(top)).where(F.col("n") <= k + 1).drop("n"), "neighbours")

    # Back from distinct vectors to rows: only vectors with copies stand for more than one id.
    groups = usable.join(distinct.where("copies > 1").select("v", "key"), "v").select("key", "id", "asked")
    smallest = groups.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("id"))).where(F.col("n") <= k + 1)
    candidates = best.join(smallest.select(F.col("key").alias("vec"), "id"), "vec", "left").select("query", F.coalesce("id", "vec").alias("vec_id"), "score")
    # A copied query shares its vector's list, cut to the k + 1 best so that each copy can leave itself out.
    shared = candidates.distinct().withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("n") <= k + 1)
    askers = groups.where("asked").select(F.col("key").alias("query"), F.col("id").alias("asker")).distinct()
    copied = distinct.where("copies > 1").select(F.col("key").alias("query"), F.lit(True).alias("copied"))
    own = shared.join(copied, "query", "left").join(askers, "query", "left").where("copied IS NULL OR asker IS NOT NULL")
    final = own.select(F.coalesce("asker", "query").alias("query_id"), "vec_id", "score").where("query_id <> vec_id")
    ranked = final.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
