"""Structured Streaming jobs over the sale, lease and visit feeds.

Each job reads a folder of arriving Parquet files as a stream, keeps its
running result in the streaming state store (checkpointed, so a restart resumes
without loss or double counting) and upserts every micro-batch's changed rows
into a keyed target table.  Results never depend on arrival order or batch
sizes: each state is a commutative aggregate (a max over a ranking, or counts
and sums over deduplicated rows), and late rows simply update the state they
belong to.  No watermark drops late rows, so state grows with the number of
distinct keys; the RocksDB state store keeps it on local disk instead of the
JVM heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_us_date
from starmart.session import kept_dir
from starmart.sources.schemas import TABLES
from starmart.sources.tables import table_path
from starmart.streaming.upsert import KeyedTable

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def _use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files of one table landing in ``feed_dir``."""
    reader = spark.readStream.schema(TABLES[table].schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def stored_table(base_dir: str, table: str) -> str:
    """A stored table as a feed, be it one file or a folder of files.

    Spark streams from folders and patterns only, so the name is written as a pattern.
    """
    return table_path(base_dir, table, "{parquet}")


def _run(query_df: DataFrame, target: KeyedTable, checkpoint: str, mode: str = "update") -> None:
    q = (
        query_df.writeStream.outputMode(mode)
        .foreachBatch(target.upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# --------------------------------------------------------------------------- #
# Current sales (upsert by sale_id)
# --------------------------------------------------------------------------- #

SALE_COLUMNS = ("sale_id", "property_id", "sale_date", "client_id", "commission_id", "sale_amount")


def current_sales_stream(feed: DataFrame) -> DataFrame:
    """Per sale_id the row with the latest date (NULL oldest), then the larger
    amount (NULL lowest); other columns break remaining ties."""
    d = parse_us_date("sale_date")
    amount = F.col("sale_amount")
    rank = F.struct(
        d.isNotNull().alias("a"), d.alias("b"), amount.isNotNull().alias("c"), amount.alias("e"),
        F.col("property_id").alias("f"), F.col("client_id").alias("g"), F.col("commission_id").alias("h"),
    )
    best = feed.groupBy("sale_id").agg(F.max(rank).alias("r"))
    return best.select(
        "sale_id", F.col("r.f").alias("property_id"), F.col("r.b").alias("sale_date"),
        F.col("r.g").alias("client_id"), F.col("r.h").alias("commission_id"),
        F.col("r.e").alias("sale_amount"),
    )


def run_sale_upsert(
    spark: SparkSession, feed_dir: str, target_dir: str, checkpoint: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> KeyedTable:
    _use_rocksdb(spark)
    target = KeyedTable(spark, target_dir, ["sale_id"])
    feed = read_feed(spark, feed_dir, "sale", file_glob, max_files_per_trigger)
    _run(current_sales_stream(feed), target, checkpoint)
    return target


def stream_sale_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the sale table into a current-sales table; return that table."""
    run = kept_dir(spark, "sale-upsert", base_dir)
    target = run_sale_upsert(spark, stored_table(base_dir, "sale"), f"{run}/target", f"{run}/checkpoint")
    return target.current()


# --------------------------------------------------------------------------- #
# Daily visits per property
# --------------------------------------------------------------------------- #

def daily_visits_stream(feed: DataFrame) -> DataFrame:
    """Distinct visits (rows sharing a visit_id are copies) counted per
    (property_id, visit_date); unparsable dates and NULL properties left out."""
    rows = (
        feed.select("visit_id", "property_id", parse_us_date("visit_date").alias("visit_date"))
        .dropDuplicates(["visit_id"])
        .where(F.col("property_id").isNotNull() & F.col("visit_date").isNotNull())
    )
    return rows.groupBy("property_id", "visit_date").agg(F.count(F.lit(1)).cast("long").alias("visits"))


def run_daily_visits(
    spark: SparkSession, feed_dir: str, target_dir: str, checkpoint: str,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> KeyedTable:
    _use_rocksdb(spark)
    target = KeyedTable(spark, target_dir, ["property_id", "visit_date"])
    feed = read_feed(spark, feed_dir, "visit", file_glob, max_files_per_trigger)
    _run(daily_visits_stream(feed), target, checkpoint)
    return target


def stream_daily_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    run = kept_dir(spark, "daily-visits", base_dir)
    target = run_daily_visits(spark, stored_table(base_dir, "visit"), f"{run}/target", f"{run}/checkpoint")
    return target.current()


# --------------------------------------------------------------------------- #
# Monthly transaction trend
# --------------------------------------------------------------------------- #

def _row_hash(cols: Sequence[str]) -> F.Column:
    """Hash of a whole row.  Spark's hash skips missing cells, so which cells are missing is hashed too."""
    return F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])


def transaction_trend_stream(sales: DataFrame, rents: DataFrame) -> DataFrame:
    """Distinct sale and lease rows counted and summed per (Period, TransactionType).

    Exact copies are recognised by (type, id, hash of the whole row), so two
    rows sharing an id but differing anywhere count separately.
    """
    s = sales.select(
        F.lit("Sale").alias("TransactionType"), F.col("sale_id").alias("id"),
        _row_hash(TABLES["sale"].columns).alias("h"),
        parse_us_date("sale_date").alias("d"), F.col("sale_amount").alias("amount"),
    )
    r = rents.select(
        F.lit("Rent").alias("TransactionType"), F.col("rent_id").alias("id"),
        _row_hash(TABLES["rent"].columns).alias("h"),
        parse_us_date("agreement_date").alias("d"), F.col("rent_amount").alias("amount"),
    )
    rows = s.unionByName(r).dropDuplicates(["TransactionType", "id", "h"]).where(F.col("d").isNotNull())
    return rows.groupBy(F.date_format("d", "yyyy-MM").alias("Period"), "TransactionType").agg(
        F.count(F.lit(1)).cast("long").alias("Transactions"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).cast("double").alias("Value"),
    )


def run_transaction_trend(
    spark: SparkSession, sale_dir: str, rent_dir: str, target_dir: str, checkpoint: str,
    sale_glob: str | None = None, rent_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> KeyedTable:
    _use_rocksdb(spark)
    target = KeyedTable(spark, target_dir, ["Period", "TransactionType"])
    sales = read_feed(spark, sale_dir, "sale", sale_glob, max_files_per_trigger)
    rents = read_feed(spark, rent_dir, "rent", rent_glob, max_files_per_trigger)
    _run(transaction_trend_stream(sales, rents), target, checkpoint)
    return target


def stream_transaction_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    run = kept_dir(spark, "transaction-trend", base_dir)
    target = run_transaction_trend(
        spark, stored_table(base_dir, "sale"), stored_table(base_dir, "rent"), f"{run}/target", f"{run}/checkpoint",
    )
    return target.current()
