"""Snapshot publishing and the analytics run.

``build_fact_snapshot`` writes the wide snapshot as a Parquet table partitioned
by Year and as one CSV export (optionally also replacing it in a database).
``load_fact_snapshot`` reads such an export back the way the analytics run
does: numbers are parsed (formatted amounts scrubbed), rows without a valid
date are dropped and counted, and missing transaction ids are carried forward
in file order.  ``run_snapshot_analytics`` chains KPIs, reports, segments,
anomalies and the price model, exporting each result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_us_date, scrub_number, to_number
from starmart.operators import isolation_forest as iforest
from starmart.operators import models
from starmart.operators.ordering import forward_fill
from starmart.plans import reports
from starmart.plans.jobs import load_snapshot
from starmart.plans.warehouse import SNAPSHOT_COLUMNS
from starmart.session import latest_version, materialize, new_run_dir, new_version
from starmart.sources.writers import write_csv_export, write_jdbc_tables, write_table

SNAPSHOT_TYPES = {
    "TransactionID": "long", "Date": "date", "Year": "long", "Quarter": "long", "Month": "long",
    "Week": "long", "Day": "long", "State": "string", "City": "string", "ZipCode": "string",
    "Gender": "string", "AgeCat": "string", "AgentSince": "long", "Position": "string",
    "LotArea": "long", "Bedrooms": "long", "Bathrooms": "long", "Kitchens": "long",
    "Floors": "long", "ParkingArea": "long", "BuiltSince": "long", "Condition": "string",
    "ListingType": "string", "NumVisits": "long", "MaintenanceExp": "long",
    "AskedAmount": "double", "TransactionValue": "double", "CommissionRate": "double",
    "CommissionValue": "double", "NegotiationDays": "long", "ClosingDays": "long",
}
# Columns parsed without scrubbing: a stray character there means a bad value,
# not formatting.
PLAIN_PARSED = ("CommissionRate", "AgentSince")


def build_fact_snapshot(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """Write the snapshot (Parquet by Year, one CSV) and return it."""
    snap = load_snapshot(spark, base_dir)
    out_dir = out_dir or new_version(spark, "snapshot", base_dir, "fact_snapshot_csv/_SUCCESS")
    path = write_table(snap, f"{out_dir}/fact_snapshot", partition_by=["Year"])
    written = spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)
    write_csv_export(written, f"{out_dir}/fact_snapshot_csv")
    if jdbc_url:
        write_jdbc_tables({"fact_snapshot": written}, jdbc_url, jdbc_properties)
    return written


def read_snapshot_export(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a snapshot CSV export; returns (typed rows, one-row count of rows
    dropped for a missing or unparsable Date)."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    # File order is captured at the scan, before any shuffle.
    positioned = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    typed_cols = {}
    for c, t in SNAPSHOT_TYPES.items():
        if c not in raw.columns:
            typed_cols[c] = F.lit(None).cast(t) if t != "double" else F.lit(0.0)
            continue
        if t == "string":
            typed_cols[c] = F.col(c)
        elif t == "date":
            text = F.trim(F.col(c))
            text = F.when(F.lower(text) == "date", None).otherwise(text)
            typed_cols[c] = F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), parse_us_date(text))
        else:
            parsed = to_number(F.col(c)) if c in PLAIN_PARSED else scrub_number(F.col(c))
            typed_cols[c] = F.bround(parsed, 0).try_cast("long") if t == "long" else parsed
    typed = positioned.select(*[typed_cols[c].alias(c) for c in SNAPSHOT_TYPES], "_file", "_block", "_pos")
    dropped = typed.agg(F.count_if(F.col("Date").isNull()).cast("long").alias("dropped_rows"))
    kept = typed.where(F.col("Date").isNotNull())
    filled = forward_fill(kept, "TransactionID", ["_file", "_block"], "_pos")
    return filled.drop("_file", "_block", "_pos").select(*SNAPSHOT_TYPES), dropped


def load_fact_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the snapshot export from the source tables, then load it back."""
    out_dir = new_run_dir(spark, "snapshot")
    build_fact_snapshot(spark, base_dir, out_dir)
    rows, _ = read_snapshot_export(spark, f"{out_dir}/fact_snapshot_csv")
    return rows


# --------------------------------------------------------------------------- #
# Model jobs (spark, base_dir)
# --------------------------------------------------------------------------- #

def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    z, _ = models.standardize(load_snapshot(spark, base_dir), "TransactionID")
    return z


def cluster_properties(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_version(spark, "segments", base_dir, "property_segments_csv/_SUCCESS")
    seg, model = models.cluster(load_snapshot(spark, base_dir), "TransactionID")
    model.save(spark, f"{out_dir}/segment_model")
    path = write_table(seg, f"{out_dir}/property_segments")
    write_csv_export(spark.read.parquet(path), f"{out_dir}/property_segments_csv")
    return spark.read.parquet(path)


def detect_anomalies(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_version(spark, "anomalies", base_dir, "anomalies_csv/_SUCCESS")
    snap = load_snapshot(spark, base_dir)
    flagged, model = iforest.detect_anomalies(snap, "TransactionID", models.ANOMALY_FEATURES)
    if model is not None:
        model.save(spark, f"{out_dir}/isolation_forest")
    path = write_table(flagged, f"{out_dir}/anomalies")
    write_csv_export(spark.read.parquet(path), f"{out_dir}/anomalies_csv")
    return spark.read.parquet(path)


def _train(spark: SparkSession, snap: DataFrame, out_dir: str) -> DataFrame:
    result = models.train_price_model(snap, "TransactionID", f"{out_dir}/price_model")
    schema = "train_rows long, test_rows long, r2_score double, model_path string"
    if result is None:
        return spark.createDataFrame([], schema)
    models.save_json(spark, result, f"{out_dir}/price_model_metrics")
    return spark.createDataFrame(
        [(result["train_rows"], result["test_rows"], result["r2_score"], result["model_path"])], schema
    )


#: Written last when the price model is saved.
PRICE_MODEL_DONE = "price_model_metrics/_SUCCESS"


def train_price_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and save the price model; by default where later sessions find it."""
    return _train(spark, load_snapshot(spark, base_dir), out_dir or new_version(spark, "price-model", base_dir, PRICE_MODEL_DONE))


def saved_price_model(spark: SparkSession, base_dir: str) -> str | None:
    """Path of the newest saved model for these tables; trains one only if there is none."""
    version = latest_version(spark, "price-model", base_dir, PRICE_MODEL_DONE)
    if version is None:
        train_price_model(spark, base_dir)
        version = latest_version(spark, "price-model", base_dir, PRICE_MODEL_DONE)
    return version and f"{version}/price_model"


def price_model_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which property features drive the saved price model: shares that sum to 1, ranked."""
    path = saved_price_model(spark, base_dir)
    shares = models.feature_importance(path) if path else []
    rows = [(name, share, 1 + sum(other > share for _, other in shares)) for name, share in shares]
    return spark.createDataFrame(rows, "Feature string, Importance double, Rank long")


def score_price_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every complete transaction with the given model, else the newest saved one."""
    snap = load_snapshot(spark, base_dir)
    path = model_path or saved_price_model(spark, base_dir)
    if path is None:
        return spark.createDataFrame([], "TransactionID long, PredictedValue double")
    return models.score_price_model(snap, "TransactionID", path)


def run_snapshot_analytics(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """The analytics run over the published snapshot; returns the KPI row.

    By default the outputs are a new version for these tables; the newest one counts.
    """
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    out_dir = out_dir or new_version(spark, "analytics", base_dir, "reports/anomalies_transactions/_SUCCESS")
    published = f"{out_dir}/published"
    build_fact_snapshot(spark, base_dir, published)
    snap, dropped = read_snapshot_export(spark, f"{published}/fact_snapshot_csv")
    write_csv_export(dropped, f"{out_dir}/reports/dropped_rows")
    snap = materialize(snap, "snapshot-loaded")

    kpi = reports.kpi_summary(snap, run_time)
    stamp = run_time.strftime("%Y%m%d_%H%M%S")
    write_csv_export(kpi, f"{out_dir}/reports/kpis_snapshot_{stamp}")
    write_csv_export(reports.trend_by_period(snap, "M"), f"{out_dir}/reports/trends_by_period")
    write_csv_export(reports.top_positions_by_value(snap), f"{out_dir}/reports/top_positions_by_value")
    write_csv_export(reports.top_locations_by_count(snap), f"{out_dir}/reports/top_locations_by_transactions")

    seg, model = models.cluster(snap, "TransactionID")
    model.save(spark, f"{out_dir}/models/segment_model")
    # One task writes the single file; the segments are found before, in parallel.
    write_csv_export(materialize(seg, "segments"), f"{out_dir}/reports/property_segments")

    flagged, forest = iforest.detect_anomalies(snap, "TransactionID", models.ANOMALY_FEATURES)
    if forest is not None:
        forest.save(spark, f"{out_dir}/models/isolation_forest")
    write_csv_export(flagged, f"{out_dir}/reports/anomalies_transactions")

    _train(spark, snap, f"{out_dir}/models")
    return spark.read.option("header", True).schema(
        "SnapshotDate timestamp, TotalTransactions long, TotalTransactionValue double, "
        "AvgTransactionValue double, MedianTransactionValue double, TotalMaintenanceExp double, "
        "AvgNegotiationDays double, AvgClosingDays double"
    ).csv(f"{out_dir}/reports/kpis_snapshot_{stamp}")
