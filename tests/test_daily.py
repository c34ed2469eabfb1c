"""The daily run against results built from all rows at once."""

import uuid

from pyspark.sql import functions as F

from starmart.operators.ordering import extend_keys
from starmart.plans import daily, reports
from starmart.plans.activity import upsert_latest_listings
from starmart.plans.refresh import StoredWarehouse
from starmart.sources.schemas import STAR_INPUTS
from starmart.sources.tables import read_tables


def test_changes_are_counted_per_key(spark):
    old = spark.createDataFrame([(1, "a", 1.0), (2, None, 1.0), (3, "c", None), (4, "d", 4.0)], "k int, s string, v double")
    new = spark.createDataFrame([(1, "a", 1.0 + 1e-12), (2, None, 1.1), (3, None, None), (5, "e", 1.0)], "k int, s string, v double")
    assert daily.count_changes(old, new, ["k"]) == (1, 2, 1)
    assert daily.count_changes(None, new, ["k"]) == (4, 0, 0) and daily.count_changes(old, None, ["k"]) == (0, 0, 4)


def test_keys_keep_their_meaning(spark):
    schema = "State string, City string"
    first = extend_keys(None, spark.createDataFrame([("A", "x"), (None, "y"), ("A", "x")], schema), ["State", "City"], "ID")
    known = {tuple(r)[1:]: r.ID for r in first.collect()}
    later = extend_keys(first, spark.createDataFrame([("0", "0"), (None, "y"), ("B", None)], schema), ["State", "City"], "ID").collect()
    assert sorted(r.ID for r in later) == [1, 2, 3, 4]
    assert all(known.get(tuple(r)[1:], r.ID) == r.ID for r in later)


def test_a_second_run_reports_what_it_changed(spark, odd_dir):
    tables = read_tables(spark, odd_dir, STAR_INPUTS)
    late = {n: F.col(f"{n}_id") % 10 == 3 for n in ("sale", "property", "visit")}
    store = uuid.uuid4().hex
    first = {r.result: r for r in daily.daily_update(spark, store, {n: df.where(~late[n]) if n in late else df for n, df in tables.items()}).collect()}
    assert all(r.rows == r.added > 0 and r.changed == r.removed == 0 for r in first.values())
    second = {r.result: r for r in daily.daily_update(spark, store, {n: tables[n].where(late[n]) for n in late}).collect()}
    assert all(r.rows == first[n].rows + r.added - r.removed for n, r in second.items())
    assert second["warehouse"].changed > 0 and second["current_listings"].rows == upsert_latest_listings(spark, odd_dir).count()
    again = daily.daily_update(spark, store, {n: tables[n].where(late[n]) for n in late}).collect()
    assert all(r.added == r.changed == r.removed == 0 and r.rows == second[r.result].rows for r in again)
    trend = reports.trend_by_period(StoredWarehouse(spark, store).snapshot.current())
    assert trend.count() == second["trend_by_period"].rows
