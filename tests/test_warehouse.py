"""Laws of the full warehouse build, and the fact on hand-checked rows."""

import pytest
from pyspark.sql import functions as F
from starmart.plans.jobs import load_star
from starmart.plans.pipelines import build_warehouse
from starmart.plans.warehouse import build_star, fact_snapshot, property_activity
from starmart.sources.schemas import SOURCE_TABLES, TABLES
from starmart.sources.tables import read_tables


def test_warehouse_laws(spark, odd_dir, tmp_path):
    star, counts = build_warehouse(spark, odd_dir, str(tmp_path / "wh"), export_csv=True)
    assert counts["Dim_Date"] == 1461
    assert counts["Dim_PropertyDetails"] == spark.read.parquet(f"{odd_dir}/features.parquet").count()
    for name, attrs in [("Dim_Location", ["State", "City", "ZipCode"]),
                        ("Dim_Agent", ["Gender", "AgeCat", "AgentSince", "Position"]),
                        ("Dim_Listing", ["ListingType", "NumVisits"])]:
        df = star.tables()[name]
        assert df.select(*attrs).distinct().count() == df.count()
        key = df.columns[0]
        assert sorted(r[0] for r in df.select(key).collect()) == list(range(1, df.count() + 1))
    fact = star.fact
    n = fact.count()
    assert sorted(r[0] for r in fact.select("TransactionID").collect()) == list(range(1, n + 1))
    for key, dim in [("DateID", star.dim_date), ("LocationID", star.dim_location), ("AgentID", star.dim_agent),
                     ("ListingID", star.dim_listing), ("PropertyDetailsID", star.dim_property_details)]:
        unmatched = fact.where(F.col(key).isNotNull()).join(dim, key, "left_anti").count()
        assert unmatched == 0, key
    # Filling never changes a present value.
    raw = spark.read.parquet(f"{odd_dir}/features.parquet")
    filled = spark.read.parquet(str(tmp_path / "wh" / "filled" / "features"))
    j = raw.alias("a").join(filled.alias("b"), "feature_id")
    assert j.where(F.col("a.lot_area_sqft").isNotNull()
                   & (F.col("a.lot_area_sqft").cast("double") != F.col("b.lot_area_sqft"))).count() == 0
    assert filled.where(F.col("lot_area_sqft").isNull()).count() == 0


def test_fact_on_hand_checked_rows(spark):
    """Two flats: one sold after a viewing and two repairs, one let without either."""
    def df(name, *rows):
        columns = TABLES[name].schema.names
        return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], TABLES[name].schema)

    # Made-up rows for the test.
    tables = {
        "address": df("address", {"address_id": 71, "city": "Harbor Falls", "state": "Oregon", "zip_code": "97009"}, {"address_id": 72, "city": "Plum Creek", "state": "Iowa", "zip_code": "52001"}),
        "agent": df("agent", {"agent_id": 31, "agent_gender": "Male", "agent_dob": "2/2/1970", "hire_date": "1/9/2020", "title": "Broker"}),
        "features": df("features", {"feature_id": 41, "no_bedrooms": 5, "condition_rating": 2}, {"feature_id": 42, "no_bedrooms": 1, "condition_rating": 6}),
        "property": df(
            "property",
            {"property_id": 11, "address_id": 71, "agent_id": 31, "feature_id": 41, "listing_date": "1/1/2024", "listing_type": "Sale", "asking_amount": 90000.0},
            {"property_id": 12, "address_id": 72, "agent_id": 31, "feature_id": 42, "listing_date": "2/1/2024", "listing_type": "Rent", "asking_amount": 800.0},
        ),
        "maintenance": df("maintenance", {"maintenance_id": 1, "property_id": 11, "maintenance_date": "1/3/2024", "cost": 40.0}, {"maintenance_id": 2, "property_id": 11, "maintenance_date": "1/4/2024", "cost": 2.0}),
        "visit": df("visit", {"visit_id": 1, "property_id": 11, "visit_date": "1/20/2024", "client_id": 5}),
        "commission": df("commission", {"commission_id": 21, "commission_rate": 2.0, "commission_amount": 1700.0}),
        "sale": df("sale", {"sale_id": 1, "property_id": 11, "sale_date": "1/31/2024", "commission_id": 21, "sale_amount": 85000.0}),
        "rent": df("rent", {"rent_id": 1, "property_id": 12, "agreement_date": "2/11/2024", "rent_amount": 790.0}),
    }
    sale, rent = build_star(tables).fact.orderBy("TransactionID").collect()
    # 2024-01-31 is day 761 counted from 2022-01-01, and 2024-02-11 is day 772.
    assert (sale["DateID"], rent["DateID"]) == (761, 772)
    assert (sale["ClosingDays"], rent["ClosingDays"]) == (30, 10)
    assert sale["NegotiationDays"] == 11
    assert sale["MaintenanceExp"] == 42


def test_snapshot_joins_property_details_without_broadcast(spark, small_dir):
    snapshot = fact_snapshot(load_star(spark, small_dir)[1], "TransactionType")
    plan = snapshot.select("TransactionType", "LotArea")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [PropertyDetailsID" in plan


def test_current_properties_are_found_once(spark, small_dir, tmp_path):
    read_by = []

    def store(name, df):
        read_by.extend([name] * any("/property.parquet" in f for f in df.inputFiles()))
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    star = build_star(read_tables(spark, small_dir, SOURCE_TABLES), materialize=store)
    assert read_by == ["current_property"]
    assert not any("/property.parquet" in f for f in star.transactions.inputFiles())


def test_visits_are_deduplicated_without_sorting(spark, small_dir, capsys):
    tables = read_tables(spark, small_dir, ["property", "visit", "maintenance"])
    property_activity(tables["property"], tables["visit"], tables["maintenance"]).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
