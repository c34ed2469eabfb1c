"""Segmentation and price models on MLlib.

* ``standardize``: population z-scores from one aggregate (mean and population
  deviation per feature); a constant feature gives 0.
* ``cluster``: MLlib k-means on the z-vectors, then passes until every row is in
  the segment with the nearest mean.  Only the segment means travel to the Spark
  driver, and they are the saved model.
* ``train_price_model``: MLlib random forest with every feature considered at
  each split, trained on a seeded split that depends only on the row key.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import discard, materialize

SEGMENT_FEATURES = (
    "LotArea", "Bedrooms", "Bathrooms", "Kitchens", "Floors", "ParkingArea",
    "BuiltSince", "MaintenanceExp", "TransactionValue",
)
PRICE_FEATURES = SEGMENT_FEATURES[:-1]
PRICE_LABEL = "TransactionValue"
ANOMALY_FEATURES = ("TransactionValue", "MaintenanceExp", "CommissionValue")


@dataclass
class Scaler:
    """Per-feature mean and population standard deviation."""

    features: list[str]
    means: list[float]
    stds: list[float]

    def z(self, name: str) -> Column:
        i = self.features.index(name)
        std = self.stds[i] or 0.0
        if std == 0.0:
            return F.lit(0.0)
        return (F.col(name).cast("double") - F.lit(self.means[i])) / F.lit(std)

    def transform(self, df: DataFrame, prefix: str = "z_") -> DataFrame:
        return df.withColumns({f"{prefix}{f}": self.z(f) for f in self.features})

    def save(self, spark: SparkSession, path: str) -> str:
        spark.createDataFrame(
            [(f, m, s) for f, m, s in zip(self.features, self.means, self.stds)],
            "feature string, mean double, std double",
        ).coalesce(1).write.mode("overwrite").parquet(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        rows = spark.read.parquet(path).collect()
        return cls([r["feature"] for r in rows], [r["mean"] for r in rows], [r["std"] for r in rows])


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    features = list(features)
    row = df.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(features)],
    ).first()
    means = [row[f"m{i}"] if row[f"m{i}"] is not None else 0.0 for i in range(len(features))]
    stds = [row[f"s{i}"] if row[f"s{i}"] is not None else 0.0 for i in range(len(features))]
    # A deviation below float noise is a constant column.
    stds = [s if s > 1e-12 * max(1.0, abs(m)) else 0.0 for s, m in zip(stds, means)]
    return Scaler(features, means, stds)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.na.drop(subset=list(cols))


def standardize(df: DataFrame, key: str, features: Sequence[str] = SEGMENT_FEATURES) -> tuple[DataFrame, Scaler]:
    """Rows with every feature present, as key plus z_<feature> columns."""
    rows = complete_rows(df, features)
    scaler = fit_scaler(rows, features)
    return rows.select(key, *[scaler.z(f).alias(f"z_{f}") for f in features]), scaler


@dataclass(frozen=True)
class SegmentModel:
    """The means of the segments in z-space; a row belongs to the nearest one (the first on ties)."""

    scaler: Scaler
    features: list[str]
    means: list[list[float]]

    def nearest(self, z_cols: Sequence[str]) -> Column:
        """Number of the nearest mean."""
        distance = lambda mean: sum(((F.col(z) - v) * (F.col(z) - v) for z, v in zip(z_cols, mean)), F.lit(0.0))
        ranked = F.array_min(F.array(*[F.struct(distance(m).alias("d"), F.lit(i).cast("long").alias("i")) for i, m in enumerate(self.means)]))
        return ranked["i"]

    def assign(self, rows: DataFrame, out: str = "PropertySegment") -> DataFrame:
        """Add each row's segment."""
        z_cols = [f"_z_{f}" for f in self.features]
        return rows.withColumns({z: self.scaler.z(f) for z, f in zip(z_cols, self.features)}).withColumn(out, self.nearest(z_cols)).drop(*z_cols)

    def save(self, spark: SparkSession, path: str) -> str:
        """Save the scaler and the means, replacing earlier ones."""
        self.scaler.save(spark, f"{path}/scaler")
        rows = [(i, f, v) for i, mean in enumerate(self.means) for f, v in zip(self.features, mean)]
        spark.createDataFrame(rows, "PropertySegment long, feature string, mean double").coalesce(1).write.mode("overwrite").parquet(f"{path}/means")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        scaler = Scaler.load(spark, f"{path}/scaler")
        found = {(r["PropertySegment"], r["feature"]): r["mean"] for r in spark.read.parquet(f"{path}/means").collect()}
        return cls(scaler, scaler.features, [[found[i, f] for f in scaler.features] for i in sorted({i for i, _ in found})])


def cluster(
    df: DataFrame,
    key: str,
    features: Sequence[str] = SEGMENT_FEATURES,
    k: int = 4,
    seed: int = 42,
    max_iter: int = 300,
) -> tuple[DataFrame, SegmentModel]:
    """Segment rows with every feature present; returns (key, features..., PropertySegment) and the model.

    MLlib's k-means finds the segments.  Further passes bring them to a fixed point, in
    which each row is nearest to the mean of its own segment.  A pass is one aggregate over
    the features; only the means change, and no rows are written.
    """
    features = list(features)
    rows = complete_rows(df, features).select(key, *features)
    scaler = fit_scaler(rows, features)
    z_names = [f"z_{f}" for f in features]
    z = materialize(scaler.transform(rows).select(*z_names), "segment-features")
    if z.limit(1).count() == 0:
        return rows.withColumn("PropertySegment", F.lit(None).cast("long")).limit(0), SegmentModel(scaler, features, [])
    vec = VectorAssembler(inputCols=z_names, outputCol="_zv").transform(z)
    centers = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, featuresCol="_zv").fit(vec).clusterCenters()
    model = SegmentModel(scaler, features, [[float(v) for v in c] for c in centers])
    for _ in range(max_iter):
        stats = z.groupBy(model.nearest(z_names).alias("seg")).agg(*[F.avg(c).alias(c) for c in z_names]).orderBy("seg").collect()
        means = [[r[c] for c in z_names] for r in stats]
        still = len(means) == len(model.means) and all(
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10) for x, y in zip(means, model.means) for a, b in zip(x, y)
        )
        model = SegmentModel(scaler, features, means)
        if still:
            break
    discard(z)
    return model.assign(rows), model


# --------------------------------------------------------------------------- #
# Price model
# --------------------------------------------------------------------------- #

def split_column(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42) -> Column:
    """True for held-out rows: exactly the ``test_fraction`` of rows with the smallest seeded hash.

    Hashes are counted in 65,536 equal ranges, which finds the range that holds the cut;
    only that range is then ordered.  The split depends on the keys alone, never on
    partitioning or size.  Keys must be unique.
    """
    hashed = F.xxhash64(F.lit(seed), F.col(key))
    span = F.shiftright(hashed, 48)
    counts = sorted((r["span"], r["count"]) for r in df.groupBy(span.alias("span")).count().collect())
    left = round(test_fraction * sum(n for _, n in counts))
    for value, n in counts:
        if left <= n:
            break
        left -= n
    if not counts or not left:
        return F.lit(False)
    cut = df.where(span == value).select(hashed.alias("h"), F.col(key).alias("k")).orderBy("h", "k").limit(left).agg(F.max(F.struct("h", "k")).alias("last")).first()["last"]
    return (hashed < cut["h"]) | ((hashed == cut["h"]) & (F.col(key) <= cut["k"]))


def train_price_model(
    df: DataFrame,
    key: str,
    model_path: str,
    features: Sequence[str] = PRICE_FEATURES,
    label: str = PRICE_LABEL,
    num_trees: int = 100,
    max_depth: int = 8,
    max_bins: int = 64,
    seed: int = 42,
    part_rows: int = 400_000,
) -> dict | None:
    """Fit, save and evaluate; returns train_rows, test_rows, r2_score,
    model_path, or None when there are no complete rows.

    A training task holds ``part_rows`` rows or so at most, however many there are."""
    features = list(features)
    rows = complete_rows(df, [*features, label]).select(key, *features, F.col(label).cast("double").alias(label))
    if not features or rows.limit(1).count() == 0:
        return None
    rows = materialize(rows, "price-features")
    # The stored rows are small, but each takes about 1 KB in training, which notes its weight in every tree.
    # Parts of equal size in a fixed order keep that out of a few large tasks.  Every part sends
    # its counts for each split, so there are no more than 16 until they reach their full size.
    n = rows.count()
    rows = rows.repartition(math.ceil(n / min(max(n / 16, 25_000), part_rows)), key).sortWithinPartitions(key)
    test_flag = split_column(rows, key)
    flagged = rows.withColumn("_test", test_flag)
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(flagged)
    train = vec.where(~F.col("_test"))
    test = vec.where(F.col("_test"))
    rf = RandomForestRegressor(
        featuresCol="features", labelCol=label, numTrees=num_trees, featureSubsetStrategy="all",
        maxDepth=max_depth, maxBins=max_bins, seed=seed, subsamplingRate=1.0, bootstrap=True,
        maxMemoryInMB=1024, cacheNodeIds=True,
    )
    model = rf.fit(train)
    model.write().overwrite().save(model_path)
    counts = flagged.groupBy("_test").count().collect()
    n_test = sum(r["count"] for r in counts if r["_test"])
    n_train = sum(r["count"] for r in counts if not r["_test"])
    r2 = r2_score(RandomForestRegressionModel.load(model_path).transform(test), label)
    return {"train_rows": n_train, "test_rows": n_test, "r2_score": r2, "model_path": model_path}


def feature_importance(model_path: str, features: Sequence[str] = PRICE_FEATURES) -> list[tuple[str, float]]:
    """Each feature's share of the error that the saved forest's splits remove."""
    return list(zip(features, (float(x) for x in RandomForestRegressionModel.load(model_path).featureImportances.toArray())))


def r2_score(pred: DataFrame, label: str, prediction: str = "prediction") -> float | None:
    """1 - residual / total sum of squares around the mean label, in one pass."""
    row = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(label)).alias("s"),
        F.sum(F.col(label) * F.col(label)).alias("ss"),
        F.sum((F.col(label) - F.col(prediction)) ** 2).alias("res"),
    ).first()
    if not row["n"]:
        return None
    total = row["ss"] - row["s"] * row["s"] / row["n"]
    if total <= 0:
        return None
    return float(1.0 - row["res"] / total)


def score_price_model(df: DataFrame, key: str, model_path: str, features: Sequence[str] = PRICE_FEATURES) -> DataFrame:
    """PredictedValue of the saved model for rows with every feature present."""
    model = RandomForestRegressionModel.load(model_path)
    rows = complete_rows(df, features)
    vec = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    return model.transform(vec).select(key, F.col("prediction").cast("double").alias("PredictedValue"))


def save_json(spark: SparkSession, obj: dict, path: str) -> str:
    spark.createDataFrame([(json.dumps(obj),)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path
