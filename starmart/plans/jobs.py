"""Runnable jobs: each takes a SparkSession and the folder holding the source
tables (one ``<table>.parquet`` per table) and returns a DataFrame.

These are the entry points a scheduler or notebook calls; they wire sources to
the warehouse plans and reports with the default parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import reports
from starmart.plans.warehouse import (
    FACT_COLUMNS, BuildParams, Star, build_star, dim_agent as _dim_agent, dim_listing as _dim_listing,
    dim_location as _dim_location, dim_property_details as _dim_property_details,
    fact_snapshot, property_activity as _property_activity,
    union_transactions as _union_transactions,
)
from starmart.operators.cleaning import current_rows
from starmart.sources.schemas import STAR_INPUTS, TABLES
from starmart.session import materialize
from starmart.sources.tables import read_table, read_tables, table_path

DEFAULT_PARAMS = BuildParams()


def input_signature(spark: SparkSession, paths: list[str]) -> tuple | None:
    """Size, file count and modification time of each input path, from the
    Hadoop file system; None when that is not available (no JVM gateway)."""
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
    except Exception:
        return None
    sig = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return None
        summary = fs.getContentSummary(path)
        sig.append((p, summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(sig)


# Materialized stars per (application, inputs, parameters).  Reports over the
# same unchanged inputs reuse one build instead of rebuilding the star each time.
_STARS: dict[tuple, tuple[dict, Star]] = {}


def load_star(spark: SparkSession, base_dir: str, params: BuildParams = DEFAULT_PARAMS) -> tuple[dict, Star]:
    """The star over the tables in ``base_dir``, materialized once per session.

    Dimensions and per-property activity are written out before the fact is
    built from them, then the fact with its origin columns is written, so
    every report reads the same keys and none recomputes the joins.  A change
    in any input file (size, count or modification time) gives a new build.
    """
    tables = read_tables(spark, base_dir, STAR_INPUTS)
    sig = input_signature(spark, [table_path(base_dir, n) for n in STAR_INPUTS])
    key = (spark.sparkContext.applicationId, base_dir, params, sig)
    if sig is not None and key in _STARS:
        return _STARS[key]
    star = build_star(tables, params, materialize=lambda name, df: materialize(df, name))
    transactions = materialize(star.transactions, "transactions")
    star = Star(
        star.dim_date, star.dim_location, star.dim_agent, star.dim_property_details,
        star.dim_listing, transactions.select(*FACT_COLUMNS), transactions,
    )
    if sig is not None:
        _STARS[key] = (tables, star)
    return tables, star


def load_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    _, star = load_star(spark, base_dir)
    return fact_snapshot(star)


def _snapshot_with_type(star: Star) -> DataFrame:
    return fact_snapshot(star, "TransactionType")


# --------------------------------------------------------------------------- #
# Dimensions, fact, snapshot
# --------------------------------------------------------------------------- #

def union_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    sale = read_table(spark, base_dir, "sale").dropDuplicates()
    rent = read_table(spark, base_dir, "rent").dropDuplicates()
    return _union_transactions(sale, rent)


def property_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, ["property", "visit", "maintenance"])
    return _property_activity(t["property"], t["visit"], t["maintenance"])


def dim_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dim_location(read_table(spark, base_dir, "address"))


def dim_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dim_agent(read_table(spark, base_dir, "agent"), DEFAULT_PARAMS.as_of)


def dim_property_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return _dim_property_details(read_table(spark, base_dir, "features"), DEFAULT_PARAMS.as_of)


def dim_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, ["property", "visit", "maintenance"])
    prop = current_rows(t["property"], TABLES["property"])
    return _dim_listing(prop, _property_activity(prop, t["visit"], t["maintenance"]))


def fact_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_star(spark, base_dir)[1].fact


def fact_snapshot_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_snapshot(spark, base_dir)


# --------------------------------------------------------------------------- #
# The ten dimensional questions
# --------------------------------------------------------------------------- #

def rental_commission(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rental_commission(load_star(spark, base_dir)[1])


def sale_closing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sale_closing_days(load_star(spark, base_dir)[1])


def top_cities_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_cities_rate(load_star(spark, base_dir)[1])


def top_states_negotiation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_states_negotiation(load_star(spark, base_dir)[1])


def commission_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.commission_by_gender(load_star(spark, base_dir)[1])


def position_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.position_value(load_star(spark, base_dir)[1])


def new_agent_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.new_agent_volume(load_star(spark, base_dir)[1])


def large_home_closing(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.large_home_closing(load_star(spark, base_dir)[1])


def maintenance_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.maintenance_discount(load_star(spark, base_dir)[1])


def poor_condition_closing(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.poor_condition_closing(load_star(spark, base_dir)[1])


# --------------------------------------------------------------------------- #
# Snapshot and dashboard reports
# --------------------------------------------------------------------------- #

def kpi_summary(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Headline figures as of the given time, the time of the run by default."""
    return reports.kpi_summary(load_snapshot(spark, base_dir), as_of or dt.datetime.now())


def top_positions_by_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_positions_by_value(load_snapshot(spark, base_dir))


def top_locations_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_locations_by_count(load_snapshot(spark, base_dir))


def trend_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.trend_by_period(load_snapshot(spark, base_dir), "M")


def location_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.location_price_stats(_snapshot_with_type(load_star(spark, base_dir)[1]))


def dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dashboard_kpis(load_star(spark, base_dir)[1].transactions)


def top_properties_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_properties_by_revenue(load_star(spark, base_dir)[1].transactions)


def agent_commission_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.agent_commission_yoy(load_star(spark, base_dir)[1].transactions)


def agent_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.agent_performance(load_star(spark, base_dir)[1].transactions)
