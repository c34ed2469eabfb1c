"""Feeds read as streams in small, late, repeated batches and across restarts
give the same result as the batch definition."""

import os
import tempfile

import pyarrow.parquet as pq

from compare import assert_same, duckdb_rows
from starmart.plans import source_sql
from starmart.sources.schemas import SOURCE_TABLES
from starmart.streaming import feeds


def _land_slices(table_path, feed_dir, key, slices, start, stop):
    """Write slices [start, stop) of a table into the feed folder, newest ids
    first so that older rows arrive late, with the last slice repeated."""
    t = pq.read_table(table_path).sort_by([(key, "descending")])
    size = -(-t.num_rows // slices)
    for i in range(start, stop):
        pq.write_table(t.slice(i * size, size), os.path.join(feed_dir, f"part-{i:03d}.parquet"))
    if stop == slices:
        pq.write_table(t.slice((slices - 1) * size, size), os.path.join(feed_dir, "part-repeat.parquet"))


def test_sale_upsert_with_restart(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="sale-feed-")
    feed = os.path.join(run, "feed")
    os.makedirs(feed)
    src = os.path.join(odd_dir, "sale.parquet")
    _land_slices(src, feed, "sale_id", 6, 0, 3)
    target_dir, ck = os.path.join(run, "target"), os.path.join(run, "ck")
    feeds.run_sale_upsert(spark, feed, target_dir, ck, max_files_per_trigger=1)
    _land_slices(src, feed, "sale_id", 6, 3, 6)
    target = feeds.run_sale_upsert(spark, feed, target_dir, ck, max_files_per_trigger=2)
    assert_same(target.current().collect(), duckdb_rows(odd_dir, source_sql.STREAM_SALE_UPSERT_SQL, SOURCE_TABLES))


def test_daily_visits_with_restart(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="visit-feed-")
    feed = os.path.join(run, "feed")
    os.makedirs(feed)
    src = os.path.join(odd_dir, "visit.parquet")
    _land_slices(src, feed, "visit_id", 5, 0, 2)
    target_dir, ck = os.path.join(run, "target"), os.path.join(run, "ck")
    feeds.run_daily_visits(spark, feed, target_dir, ck, max_files_per_trigger=1)
    _land_slices(src, feed, "visit_id", 5, 2, 5)
    target = feeds.run_daily_visits(spark, feed, target_dir, ck, max_files_per_trigger=1)
    assert_same(target.current().collect(), duckdb_rows(odd_dir, source_sql.STREAM_DAILY_VISITS_SQL, SOURCE_TABLES))


def test_transaction_trend_in_batches(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="trend-feed-")
    sale_feed, rent_feed = os.path.join(run, "sale"), os.path.join(run, "rent")
    os.makedirs(sale_feed)
    os.makedirs(rent_feed)
    _land_slices(os.path.join(odd_dir, "sale.parquet"), sale_feed, "sale_id", 3, 0, 3)
    _land_slices(os.path.join(odd_dir, "rent.parquet"), rent_feed, "rent_id", 2, 0, 2)
    target = feeds.run_transaction_trend(
        spark, sale_feed, rent_feed, os.path.join(run, "target"), os.path.join(run, "ck"),
        max_files_per_trigger=1,
    )
    assert_same(target.current().collect(), duckdb_rows(odd_dir, source_sql.STREAM_TRANSACTION_TREND_SQL, SOURCE_TABLES))


def _stored_in_folders(spark, odd_dir, *tables):
    base = tempfile.mkdtemp(prefix="stored-tables-")
    for name in tables:
        spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_daily_visits_of_a_table_in_several_files(spark, odd_dir):
    base = _stored_in_folders(spark, odd_dir, "visit")
    assert_same(feeds.stream_daily_visits(spark, base).collect(), duckdb_rows(odd_dir, source_sql.STREAM_DAILY_VISITS_SQL, SOURCE_TABLES))


def test_current_sales_of_a_table_in_several_files(spark, odd_dir):
    base = _stored_in_folders(spark, odd_dir, "sale")
    assert_same(feeds.stream_sale_upsert(spark, base).collect(), duckdb_rows(odd_dir, source_sql.STREAM_SALE_UPSERT_SQL, SOURCE_TABLES))


def test_transaction_trend_of_tables_in_several_files(spark, odd_dir):
    base = _stored_in_folders(spark, odd_dir, "sale", "rent")
    assert_same(feeds.stream_transaction_trend(spark, base).collect(), duckdb_rows(odd_dir, source_sql.STREAM_TRANSACTION_TREND_SQL, SOURCE_TABLES))
