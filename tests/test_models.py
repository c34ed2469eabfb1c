"""Segments, anomalies and the price model on planted structure."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from starmart.operators import isolation_forest as iforest
from starmart.operators import models


def _planted_segments(spark, n_per=60, seed=1):
    rng = np.random.default_rng(seed)
    centers = [0, 1000, 2000, 3000]
    rows = []
    tid = 0
    for c in centers:
        for _ in range(n_per):
            tid += 1
            base = rng.normal(c, 5, size=9)
            rows.append((tid, *[int(x) for x in base[:8]], float(base[8]), c))
    cols = list(models.SEGMENT_FEATURES)
    pdf = pd.DataFrame(rows, columns=["TransactionID", *cols, "planted"])
    return spark.createDataFrame(pdf)


def test_kmeans_recovers_planted_segments_at_a_fixed_point(spark, tmp_path):
    df = _planted_segments(spark)
    seg, model = models.cluster(df, "TransactionID")
    scaler = model.scaler
    saved = models.SegmentModel.load(spark, model.save(spark, str(tmp_path / "segments")))
    again = saved.assign(df).select("TransactionID", "PropertySegment")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, seg.select("TransactionID", "PropertySegment").collect()))
    joined = seg.join(df.select("TransactionID", "planted"), "TransactionID").toPandas()
    assert joined.groupby("planted")["PropertySegment"].nunique().max() == 1
    assert joined["PropertySegment"].nunique() == 4
    # Fixed point: every row is nearest to its own segment mean in z-space.
    z = scaler.transform(joined.pipe(spark.createDataFrame)).toPandas()
    zc = z[[f"z_{f}" for f in models.SEGMENT_FEATURES]].to_numpy()
    seg_means = {s: zc[z["PropertySegment"] == s].mean(axis=0) for s in z["PropertySegment"].unique()}
    labels = list(seg_means)
    d = np.stack([((zc - seg_means[s]) ** 2).sum(axis=1) for s in labels], axis=1)
    own = np.array([labels.index(s) for s in z["PropertySegment"]])
    assert np.all(d[np.arange(len(z)), own] <= d.min(axis=1) + 1e-9)


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, 3.0)], "TransactionID long, x double")
    z, _ = models.standardize(df, "TransactionID", ["x"])
    got = sorted(r["z_x"] for r in z.collect())
    mean, std = np.mean([1, 3, 3]), np.std([1, 3, 3])
    assert np.allclose(got, sorted([(v - mean) / std for v in (1, 3, 3)]))
    const = spark.createDataFrame([(1, 2.0), (2, 2.0)], "TransactionID long, x double")
    assert [r["z_x"] for r in models.standardize(const, "TransactionID", ["x"])[0].collect()] == [0.0, 0.0]


def test_isolation_forest_flags_planted_outliers(spark, tmp_path):
    rng = np.random.default_rng(7)
    normal = [(i, float(v), float(m), float(c)) for i, (v, m, c) in
              enumerate(rng.normal([100000, 500, 5000], [5000, 50, 300], size=(1000, 3)), start=1)]
    outliers = [(2000 + i, 5e6 * (i + 1), 9e4, 9e5) for i in range(5)]
    df = spark.createDataFrame(normal + outliers, "TransactionID long, TransactionValue double, "
                                                  "MaintenanceExp double, CommissionValue double")
    flagged, model = iforest.detect_anomalies(df, "TransactionID", models.ANOMALY_FEATURES)
    ids = {r["TransactionID"] for r in flagged.collect()}
    assert {2000, 2001, 2002, 2003, 2004} <= ids
    assert len(ids) <= 11 + 5
    saved = iforest.IsolationForestModel.load(spark, model.save(spark, str(tmp_path / "forest")))
    both = df.select(model.score_column(spark).alias("a"), saved.score_column(spark).alias("b"))
    assert both.where("a = b").count() == 1005


def test_isolation_forest_ties_and_small_inputs(spark):
    same = spark.createDataFrame([(i, 1.0, 2.0, 3.0) for i in range(1000)],
                                 "TransactionID long, TransactionValue double, MaintenanceExp double, CommissionValue double")
    assert iforest.detect_anomalies(same, "TransactionID", models.ANOMALY_FEATURES)[0].count() == 0
    assert iforest.detect_anomalies(same.limit(9), "TransactionID", models.ANOMALY_FEATURES)[0].count() == 0


def test_price_model_learns_planted_signal_and_reloads(spark, tmp_path):
    rng = np.random.default_rng(3)
    n = 600
    lot = rng.integers(500, 10000, n)
    rows = [(i + 1, int(lot[i]), int(rng.integers(1, 6)), 2, 1, 1, 100, 10, 500,
             float(lot[i] * 100 + rng.normal(0, 1000))) for i in range(n)]
    cols = ["TransactionID", *models.PRICE_FEATURES, "TransactionValue"]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=cols))
    path = str(tmp_path / "model")
    result = models.train_price_model(df, "TransactionID", path, num_trees=20)
    assert result["train_rows"] + result["test_rows"] == n
    assert abs(result["test_rows"] / n - 0.2) <= 0.01
    assert result["r2_score"] > 0.9
    scored = models.score_price_model(df, "TransactionID", path)
    again = models.score_price_model(df.repartition(5), "TransactionID", path)
    a = {r["TransactionID"]: r["PredictedValue"] for r in scored.collect()}
    b = {r["TransactionID"]: r["PredictedValue"] for r in again.collect()}
    assert a == b
    labels = df.agg(F.min("TransactionValue"), F.max("TransactionValue")).first()
    assert all(labels[0] <= v <= labels[1] for v in a.values())


def test_price_model_does_not_depend_on_how_rows_are_dealt(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, *map(int, rng.integers(1, 1000, 8)), float(rng.normal(1000, 300))) for i in range(300)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["TransactionID", *models.PRICE_FEATURES, "TransactionValue"]))
    found = []
    for parts in (1, 7):
        path = str(tmp_path / f"model-{parts}")
        models.train_price_model(df.repartition(parts), "TransactionID", path, num_trees=5, part_rows=100)
        found.append(sorted(map(tuple, models.score_price_model(df, "TransactionID", path).collect())))
    assert found[0] == found[1]
