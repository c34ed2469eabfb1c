"""Stored tables after several batches equal what all rows at once give."""

import datetime as dt
import random
import uuid

from pyspark.sql import functions as F

from compare import assert_same
from starmart.plans.activity import CurrentListings
from starmart.plans.jobs import load_star
from starmart.plans.refresh import StoredWarehouse, refresh_warehouse
from starmart.plans.warehouse import SNAPSHOT_COLUMNS, fact_snapshot
from starmart.sources.schemas import STAR_INPUTS, TABLES
from starmart.sources.tables import read_tables
from starmart.streaming.upsert import KeyedTable


def test_deliveries_in_any_order_give_the_full_build(spark, odd_dir):
    tables = read_tables(spark, odd_dir, STAR_INPUTS)
    part = {n: F.pmod(F.xxhash64(*df.columns), F.lit(10)) for n, df in tables.items()}
    late = {n: df.where(part[n] >= 4) for n, df in tables.items()}
    early = {n: df.where(part[n] < 6) for n, df in tables.items()}
    start = dt.date(2022, 1, 1)
    refresh_warehouse(spark, "shop", late, start, dt.date(2025, 12, 31))
    for _ in range(2):  # the same delivery twice, asking for a shorter range
        got = refresh_warehouse(spark, "shop", early, start, dt.date(2023, 6, 30))
    _, star = load_star(spark, odd_dir)
    origin = star.transactions.select("TransactionID", "TransactionType", "SourceID")
    whole = fact_snapshot(star).join(origin, "TransactionID").select("TransactionType", "SourceID", *SNAPSHOT_COLUMNS[1:])
    assert_same(got.collect(), [tuple(r) for r in whole.collect()])


def test_a_small_delivery_rewrites_a_small_part(spark, odd_dir):
    tables = read_tables(spark, odd_dir, STAR_INPUTS)
    warehouse = StoredWarehouse(spark, uuid.uuid4().hex, part_rows=100)
    days = dt.date(2022, 1, 1), dt.date(2025, 12, 31)
    last = tables["sale"].agg(F.max("sale_id")).first()[0] - 5
    warehouse.refresh({**tables, "sale": tables["sale"].where(F.col("sale_id") <= last)}, *days)
    stored = {n: set(t.parts()) for n, t in warehouse.sources.items()} | {"snapshot": set(warehouse.snapshot.parts())}
    warehouse.refresh({"sale": tables["sale"].where(F.col("sale_id") > last)}, *days)
    changed = {n: len(set(t.parts()) - stored[n]) for n, t in {**warehouse.sources, "snapshot": warehouse.snapshot}.items()}
    assert len(stored["snapshot"]) >= 5 and changed["snapshot"] <= 2 and 1 <= changed.pop("sale") <= 2
    assert sum(changed.values()) == changed["snapshot"]
    want = refresh_warehouse(spark, uuid.uuid4().hex, tables, *days)
    assert_same(warehouse.snapshot.current().select(*want.columns).collect(), [tuple(r) for r in want.collect()])


def test_a_stored_table_grows_without_growing_parts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "rows"), ["id", "kind"], part_rows=50)
    rows = {}
    rng = random.Random(4)
    for batch in range(8):
        new = {(rng.randrange(batch * 100, batch * 100 + 300), "ab"[i % 2]): (batch, None if i % 9 else "x") for i in range(150)}
        rows |= new
        table.upsert(spark.createDataFrame([(*k, *v) for k, v in new.items()], "id long, kind string, batch int, note string"))
        assert sorted(map(tuple, table.current().select("id", "kind", "batch", "note").collect()), key=str) == sorted(((*k, *v) for k, v in rows.items()), key=str)
    parts = table.parts()
    assert sum(p.rows for p in parts) == len(rows) and max(p.rows for p in parts) <= 60
    # Folders of replaced ranges are used again.
    assert len(list((tmp_path / "rows" / "rows").glob("part=*"))) <= 2 * len(parts)
    table.merge(table.current(), lambda df: df.where("id < 0"))
    assert table.parts() == []


def test_a_batch_is_moved_once(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path / "rows"), ["id"], part_rows=50)

    def largest(rows):
        found = rows.groupBy("part", "id").agg(F.max("n").alias("n"))
        found.explain()
        return found

    for n in (1, 2):
        table.merge(spark.range(100).select("id", F.lit(n).alias("n")), largest, stored=True)
        assert capsys.readouterr().out.count("Exchange") == 1
    assert [(r.id, r.n) for r in table.current().orderBy("id").collect()] == [(i, 2) for i in range(100)]


def test_stored_tables_with_text_and_missing_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "rows"), ["name"], part_rows=10)
    for n in range(3):
        table.upsert(spark.createDataFrame([(None, n), *[(f"n{i}", n) for i in range(n * 10, 40)]], "name string, n int"))
    found = {r.name: r.n for r in table.current().collect()}
    assert found == {None: 2, **{f"n{i}": min(2, i // 10) for i in range(40)}}
    table.upsert(spark.createDataFrame([], "name string, n int"))
    assert table.current().count() == 41


def test_stored_listings_are_not_copied_first(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starmart.streaming.upsert.materialize", None)
    listings = CurrentListings(spark, str(tmp_path / "listings"))
    listings.merge(spark.createDataFrame([(1, 5, 6, 7, 8, "1/2/2023", "Sale", 100.0)], TABLES["property"].schema), stored=True)
    assert listings.current().first()["asking_amount"] == 100.0


def test_a_second_batch_of_listings_merges_column_by_column(spark, tmp_path):
    # Made-up listings: the later record lacks an amount, and an older one arrives last.
    schema = TABLES["property"].schema
    batches = [
        [(1, 5, 6, 7, 8, "1/2/2023", "Sale", 100.0), (2, 5, None, 7, 8, "TBD", "Rent", 9.0)],
        [(1, 5, 9, 7, 8, "1/2/2024", "Sale", None), (3, 1, 1, 1, 1, None, None, 1.0)],
        [(1, 4, 4, 4, 4, "1/2/2022", "Rental", 50.0), (2, None, 3, None, None, "1/1/2020", None, None)],
    ]
    listings = CurrentListings(spark, str(tmp_path / "listings"))
    for i in (0, 1, 1, 2, 2):  # replayed batches change nothing
        listings.merge(spark.createDataFrame(batches[i], schema))
    got = {r[0]: tuple(r) for r in listings.current().collect()}
    assert listings.current().count() == 3
    columns = TABLES["property"].columns
    first, second = (dict(zip(columns, got[i])) for i in (1, 2))
    assert (first["owner_id"], first["asking_amount"], first["listing_date"]) == (9, 100.0, dt.date(2024, 1, 2))
    assert (second["owner_id"], second["listing_type"], second["listing_date"]) == (3, "Rent", dt.date(2020, 1, 1))
