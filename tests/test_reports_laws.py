"""Jobs without a single SQL statement, checked by round trips, brute force
and the tolerances their approximations promise."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from compare import assert_same, duckdb_rows
from starmart.plans import activity, analytics, jobs, star_sql
from starmart.sources.schemas import SOURCE_TABLES

SNAP = star_sql.SNAPSHOT_CTE


def test_exported_snapshot_loads_back_unchanged(spark, odd_dir):
    got = analytics.load_fact_snapshot(spark, odd_dir).collect()
    assert_same(got, duckdb_rows(odd_dir, star_sql.FACT_SNAPSHOT_SQL, SOURCE_TABLES))


def test_analytics_run_kpis(spark, small_dir):
    got = analytics.run_snapshot_analytics(spark, small_dir).first()
    want = duckdb_rows(small_dir, star_sql.KPI_SUMMARY_SQL, SOURCE_TABLES)[0]
    assert_same([tuple(got)[1:]], [tuple(want)[1:]])


def test_z_scores_brute_force(spark, odd_dir):
    z = analytics.standardize_features(spark, odd_dir).toPandas().set_index("TransactionID").sort_index()
    feats = ["LotArea", "Bedrooms", "Bathrooms", "Kitchens", "Floors", "ParkingArea", "BuiltSince",
             "MaintenanceExp", "TransactionValue"]
    snap = pd.DataFrame(duckdb_rows(odd_dir, SNAP + "SELECT TransactionID, " + ", ".join(
        f"CASE WHEN has_details OR '{f}' IN ('MaintenanceExp', 'TransactionValue') THEN {f} END" for f in feats
    ) + " FROM snap", SOURCE_TABLES), columns=["TransactionID", *feats]).dropna().set_index("TransactionID").sort_index()
    assert list(z.index) == list(snap.index)
    for f in feats:
        x = snap[f].astype(float)
        sd = x.std(ddof=0)
        want = (x - x.mean()) / sd if sd > 0 else x * 0
        assert np.allclose(z[f"z_{f}"].to_numpy(), want.to_numpy())


def test_dimension_tuples(spark, odd_dir):
    loc = {tuple(r)[1:] for r in jobs.dim_location(spark, odd_dir).collect()}
    want = set(duckdb_rows(odd_dir, r"""
        SELECT DISTINCT state, city, CASE WHEN regexp_full_match(zip_code, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
          THEN CAST(CAST(round_even(CAST(zip_code AS DOUBLE), 0) AS BIGINT) AS VARCHAR) ELSE '0' END FROM address""",
        SOURCE_TABLES))
    assert loc == want
    listing = jobs.dim_listing(spark, odd_dir).collect()
    assert sorted(r["ListingID"] for r in listing) == list(range(1, len(listing) + 1))
    agent = jobs.dim_agent(spark, odd_dir).collect()
    assert len({tuple(r)[1:] for r in agent}) == len(agent)


def test_approximate_reports_within_tolerance(spark, odd_dir):
    exact = dict(duckdb_rows(odd_dir, """
        WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY
                     CASE WHEN regexp_full_match(listing_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(listing_date, '%m/%d/%Y')::DATE END DESC NULLS LAST,
                     asking_amount DESC NULLS LAST) AS rn FROM (SELECT DISTINCT * FROM property)) WHERE rn = 1)
        SELECT a.city, count(DISTINCT v.client_id) FROM visit v LEFT JOIN p ON v.property_id = p.property_id
        LEFT JOIN address a ON p.address_id = a.address_id WHERE v.client_id IS NOT NULL GROUP BY a.city""",
        SOURCE_TABLES))
    got = {r["City"]: r["Visitors"] for r in activity.approx_distinct_visitors_by_city(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert abs(got[city] - n) <= max(1, 0.05 * n), city

    sales = duckdb_rows(odd_dir, SNAP + "SELECT State, TransactionValue FROM snap WHERE TransactionType = 'Sale' "
                        "AND TransactionValue IS NOT NULL", SOURCE_TABLES)
    by_state: dict = {}
    for s, v in sales:
        by_state.setdefault(s, []).append(v)
    for r in activity.approx_price_quantiles_by_state(spark, odd_dir).collect():
        vals = sorted(by_state[r["State"]])
        n = len(vals)
        assert r["Sales"] == n
        for q, col in ((0.25, "P25"), (0.5, "P50"), (0.75, "P75")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
