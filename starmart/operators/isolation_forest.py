"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Fit: each tree gets min(sample_size, n) rows chosen by a seeded hash of the row
key.  Rows are first kept for a tree with probability ~4 x sample_size / n (a
hash test in the same pipelined stage), so the table is never copied once per
tree; then the sample_size smallest hashes per tree are taken with a ranked
window over those few rows.  Trees grow in parallel, one ``applyInPandas`` group
per tree, to depth ceil(log2(sample_size)).

Score: the forest (at most trees x 2 x sample_size nodes) is broadcast and a
pandas UDF scores Arrow batches as 2 ** (-mean path length / c(sample_size)).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StructField, StructType,
)

EULER_GAMMA = 0.5772156649015329

# Functions of this module run inside Python workers (grouped-map and batch
# UDFs); pickle them by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_SCHEMA = StructType([
    StructField("tree", IntegerType()),
    StructField("node", IntegerType()),
    StructField("feature", IntegerType()),   # -1 for a leaf
    StructField("threshold", DoubleType()),
    StructField("left", IntegerType()),
    StructField("right", IntegerType()),
    StructField("size", LongType()),
])


def average_path(n: float) -> float:
    """c(n): average path length of an unsuccessful search in a BST of n nodes."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns node tuples (node, feature, thr, left, right, size)."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, int(len(idx))])
        if depth >= max_depth or len(idx) <= 1:
            return node_id
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        splittable = np.where(hi > lo)[0]
        if len(splittable) == 0:
            return node_id
        f = int(rng.choice(splittable))
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id][1:5] = [f, thr, left, right]
        return node_id

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


@dataclass
class IsolationForestModel:
    nodes: pd.DataFrame          # NODE_SCHEMA rows
    features: list[str]
    sample_size: int

    def save(self, spark: SparkSession, path: str) -> str:
        meta = pd.DataFrame({"features": [",".join(self.features)], "sample_size": [self.sample_size]})
        spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")
        spark.createDataFrame(meta).coalesce(1).write.mode("overwrite").parquet(f"{path}/meta")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = spark.read.parquet(f"{path}/meta").first()
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
        return cls(nodes, meta["features"].split(","), int(meta["sample_size"]))

    def _arrays(self):
        n = self.nodes.sort_values(["tree", "node"])
        trees = []
        for _, g in n.groupby("tree"):
            trees.append((
                g["feature"].to_numpy(np.int64), g["threshold"].to_numpy(np.float64),
                g["left"].to_numpy(np.int64), g["right"].to_numpy(np.int64),
                np.array([average_path(v) for v in g["size"].to_numpy(np.float64)]),
            ))
        return trees

    def score_column(self, spark: SparkSession) -> Column:
        """A pandas-UDF column computing the anomaly score of the feature columns."""
        b = spark.sparkContext.broadcast(self._arrays())
        denom = average_path(self.sample_size)
        n_feat = len(self.features)

        @F.pandas_udf(DoubleType())
        def score(*cols: pd.Series) -> pd.Series:
            x = np.stack([c.to_numpy(dtype="float64") for c in cols], axis=1) if n_feat else None
            total = np.zeros(len(x))
            for feat, thr, left, right, leaf_adjust in b.value:
                node = np.zeros(len(x), dtype=np.int64)
                depth = np.zeros(len(x))
                active = feat[node] >= 0
                while active.any():
                    f = feat[node[active]]
                    v = x[active, f]
                    nxt = np.where(v < thr[node[active]], left[node[active]], right[node[active]])
                    node[active] = nxt
                    depth[active] += 1
                    active = feat[node] >= 0
                total += depth + leaf_adjust[node]
            mean_path = total / len(b.value)
            return pd.Series(np.power(2.0, -mean_path / denom) if denom > 0 else np.full(len(x), 0.5))

        return score(*[F.col(c).cast("double") for c in self.features])


def fit_isolation_forest(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> IsolationForestModel:
    features = list(features)
    n = df.count()
    psi = int(min(sample_size, n))
    if psi == 0:
        return IsolationForestModel(pd.DataFrame(columns=[f.name for f in NODE_SCHEMA.fields]), features, 0)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    keep = min(1.0, 4.0 * psi / n)
    draw = lambda tree: F.pmod(F.xxhash64(F.lit(seed), tree, F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    while True:
        # A row is repeated only for the trees that may draw it.
        trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda tree: draw(tree) < keep)
        cand = df.select(key, *features, F.explode(trees).alias("tree")).withColumn("_u", draw(F.col("tree")))
        from pyspark.sql import Window

        ranked = cand.withColumn(
            "_rank", F.row_number().over(Window.partitionBy("tree").orderBy("_u", key))
        ).where(F.col("_rank") <= psi)
        sizes = ranked.groupBy("tree").count().collect()
        if keep >= 1.0 or (len(sizes) == n_trees and min(r["count"] for r in sizes) >= psi):
            break
        keep = min(1.0, keep * 4)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng(seed + t)
        x = pdf.sort_values(["_u", key])[features].to_numpy(dtype="float64")
        rows = _grow(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree", t)
        return out

    nodes = ranked.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    return IsolationForestModel(nodes, features, psi)


def detect_anomalies(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    contamination: float = 0.01,
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
    min_rows: int = 10,
) -> tuple[DataFrame, IsolationForestModel | None]:
    """Rows scoring strictly above the (1 - contamination) quantile of scores,
    with Anomaly = -1.  Fewer than ``min_rows`` complete rows give no rows."""
    complete = df.na.drop(subset=list(features))
    n = complete.count()
    if n < min_rows:
        return complete.limit(0).withColumn("Anomaly", F.lit(-1).cast("long")), None
    model = fit_isolation_forest(complete, key, features, n_trees, sample_size, seed)
    spark = df.sparkSession
    scored = complete.withColumn("_score", model.score_column(spark))
    from starmart.session import materialize

    scored = materialize(scored, "anomaly-scores")
    from starmart.operators.quantiles import exact_percentiles

    cut = exact_percentiles(scored, "_score", [], {"q": 1.0 - contamination}).first()["q"]
    flagged = scored.where(F.col("_score") > F.lit(cut)).drop("_score")
    return flagged.withColumn("Anomaly", F.lit(-1).cast("long")), model
