"""Keep a stored warehouse up to date as source rows are delivered.

The store holds the current source rows, in the columns that the warehouse needs, and the
snapshot that follows from them.  A delivery is merged into the ranges of ids that it
touches.  Then the transactions that depend on a delivered row are found: their own row,
their commission, their property, its visits, repairs, address, agent or features, or days
that the date range now reaches.  Only those are computed again and merged into the snapshot.

Merging keeps one row per id by the same rule as a full build, and that rule does not
depend on the order of rows, so deliveries may be split, late or repeated.  A refresh that
stops half-way leaves every stored table readable; run it again with the same delivery.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns
from starmart.functions.parsing import parse_us_date
from starmart.operators.cleaning import current_rows
from starmart.operators.ordering import extend_keys
from starmart.plans.warehouse import (
    AGENT_ATTRS, DEFAULT_AS_OF, LISTING_ATTRS, LOCATION_ATTRS, SNAPSHOT_COLUMNS,
    activity_columns, agent_profiles, dim_property_details, location_attributes, measures, repair_totals, union_transactions, visit_totals,
)
from starmart.session import discard, kept_dir, latest_version, materialize, new_version
from starmart.sources.schemas import STAR_INPUTS, TABLES
from starmart.streaming.upsert import PART, KeyedTable

#: Columns that the warehouse never uses stay out of the store.
UNUSED = {
    "address": ("street_address", "latitude", "longitude"),
    "commission": ("payment_method",),
    "maintenance": ("maintenance_type", "maintenance_date", "description"),
    "rent": ("rent_start_date", "rent_end_date", "contract_id"),
    "visit": ("client_id", "description"),
}

#: The attributes and the key of each dimension that gets lasting keys.
DIMENSIONS = {"Dim_Location": (LOCATION_ATTRS, "LocationID"), "Dim_Agent": (AGENT_ATTRS, "AgentID"), "Dim_Listing": (LISTING_ATTRS, "ListingID")}


class StoredWarehouse:
    """The stored source rows and snapshot named ``store``, the same in every session."""

    def __init__(self, spark: SparkSession, store: str, part_rows: int = 1_000_000):
        self.spark, self.store = spark, store
        root = kept_dir(spark, "stored-warehouse", store)
        self.sources = {n: KeyedTable(spark, f"{root}/{n}", [TABLES[n].key], part_rows) for n in STAR_INPUTS}
        self.snapshot = KeyedTable(spark, f"{root}/snapshot", ["SourceID", "TransactionType"], part_rows)

    def date_range(self) -> tuple[dt.date, dt.date] | None:
        known = latest_version(self.spark, "warehouse-range", self.store)
        return tuple(self.spark.read.parquet(known).first()) if known else None

    def refresh(self, delivery: dict[str, DataFrame], start: dt.date, end: dt.date, as_of: dt.date = DEFAULT_AS_OF) -> tuple[DataFrame | None, DataFrame | None]:
        """Apply one delivery; returns the touched part of the snapshot before and after.

        The stored range is extended to ``start``..``end`` and never shrinks; rows delivered
        earlier enter once the range reaches them.  Tables missing from a delivery stay as they are.
        Each delivered table is read several times, so it should be a stored one.
        """
        known = self.date_range()
        if known:
            start, end = min(start, known[0]), max(end, known[1])
        merge = lambda name: self.sources[name].merge(delivery[name].drop(*UNUSED.get(name, ())), lambda rows: _current(rows, name), stored=True)
        with ThreadPoolExecutor(len(STAR_INPUTS)) as pool:  # the tables don't depend on each other
            list(pool.map(merge, delivery))
        if missing := [n for n, t in self.sources.items() if n not in delivery and not t.parts()]:
            raise ValueError(f"the first delivery lacks the tables {', '.join(missing)}")
        tables = {n: t.current() for n, t in self.sources.items() if t.parts()}
        for name in STAR_INPUTS:  # a table may have been delivered without rows
            tables.setdefault(name, self.spark.createDataFrame([], TABLES[name].schema))

        changed = materialize(_touched(tables, delivery, known, start, end), "touched-transactions")
        replace = lambda rows: rows.groupBy(PART, "SourceID", "TransactionType").agg(F.max_by(F.struct(*SNAPSHOT_COLUMNS[1:]), "_new").alias("r")).select(
            PART, "TransactionType", "SourceID", "r.*"
        ).where("Date IS NOT NULL")  # what has left the range has no date
        result = self.snapshot.merge(_snapshot_rows(tables, changed, start, end, as_of), replace)
        discard(changed)
        self.spark.createDataFrame([(start, end)], "start date, end date").write.mode("overwrite").parquet(new_version(self.spark, "warehouse-range", self.store))
        return result


    def refresh_keys(self) -> dict[str, DataFrame]:
        """Give every attribute tuple of the snapshot a dimension key; a key means the same tuple for good."""
        if not self.snapshot.parts():
            return {}

        def refresh(name: str) -> DataFrame:
            known = latest_version(self.spark, name, self.store)
            path = new_version(self.spark, name, self.store)
            extend_keys(known and self.spark.read.parquet(known), self.snapshot.current(), *DIMENSIONS[name]).write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)

        with ThreadPoolExecutor(len(DIMENSIONS)) as pool:
            return dict(zip(DIMENSIONS, pool.map(refresh, DIMENSIONS)))


def _current(rows: DataFrame, name: str) -> DataFrame:
    """One row per id; where the full build has no rule for repeated ids, the greatest row counts."""
    spec = TABLES[name]
    if spec.latest_by or spec.copies_share_key:
        return current_rows(rows.drop("_new"), spec, [PART])
    payload = [c for c in rows.columns if c not in (PART, spec.key, "_new")]
    return rows.groupBy(PART, spec.key).agg(F.max(F.struct(*payload)).alias("r")).select(PART, spec.key, "r.*")


def _touched(tables: dict[str, DataFrame], delivery: dict[str, DataFrame], known: tuple[dt.date, dt.date] | None, start: dt.date, end: dt.date) -> DataFrame:
    """Transactions that depend on a delivered row or on days that are new to the range."""
    transactions = union_transactions(tables["sale"], tables["rent"])
    if not known:
        return transactions
    keys = lambda name, column: delivery[name].select(F.col(column).alias("key")).where("key IS NOT NULL").distinct()
    listings = tables["property"]
    properties = [keys(n, "property_id") for n in ("property", "visit", "maintenance") if n in delivery]
    for name, column in (("address", "address_id"), ("agent", "agent_id"), ("features", "feature_id")):
        if name in delivery:
            properties.append(listings.join(keys(name, column), F.col(column) == F.col("key"), "left_semi").select("property_id"))
    mark = lambda df, name: df.distinct().withColumn(name, F.lit(True))
    ids = [keys(n, f"{n}_id").select(F.lit(kind).alias("TransactionType"), F.col("key").alias("SourceID")) for n, kind in (("sale", "Sale"), ("rent", "Rent")) if n in delivery]
    late = ~F.col("Date").between(*map(F.lit, known)) & F.col("Date").between(F.lit(start), F.lit(end))
    signs = [late]
    if properties:
        transactions = transactions.join(mark(reduce(DataFrame.union, properties).toDF("property_id"), "_p"), "property_id", "left")
        signs.append(F.col("_p"))
    if "commission" in delivery:
        transactions = transactions.join(mark(keys("commission", "commission_id").toDF("commission_id"), "_c"), "commission_id", "left")
        signs.append(F.col("_c"))
    if ids:
        transactions = transactions.join(mark(reduce(DataFrame.union, ids), "_i"), ["TransactionType", "SourceID"], "left")
        signs.append(F.col("_i"))
    any_sign = reduce(lambda a, b: a | b, [F.coalesce(s, F.lit(False)) for s in signs])
    return transactions.where(any_sign).drop("_p", "_c", "_i")


def _snapshot_rows(tables: dict[str, DataFrame], transactions: DataFrame, start: dt.date, end: dt.date, as_of: dt.date) -> DataFrame:
    """Snapshot rows of the given transactions; those outside the range come without a date."""
    ids = transactions.select("property_id").distinct()
    # Totals come first and are small; where there are few ids, Spark looks for those before it adds up.
    only = lambda df: df.join(ids, "property_id", "left_semi")
    visits = only(visit_totals(tables["visit"].select("property_id", parse_us_date("visit_date").alias("day"))))
    listed = (
        only(tables["property"]).select(
            "property_id", "address_id", "agent_id", "feature_id", parse_us_date("listing_date").alias("listing_date"),
            F.col("asking_amount").alias("AskedAmount"), F.col("listing_type").alias("ListingType"),
        )
        .join(location_attributes(tables["address"]), "address_id", "left")
        .join(agent_profiles(tables["agent"], as_of), "agent_id", "left")
        .join(dim_property_details(tables["features"], as_of).withColumnRenamed("PropertyDetailsID", "feature_id"), "feature_id", "left")
        .join(visits, "property_id", "left").join(only(repair_totals(tables["maintenance"])), "property_id", "left")
        .withColumns(dict(zip(("NumVisits", "LastVisit", "MaintenanceExp"), activity_columns())))
    )
    fees = tables["commission"].select("commission_id", F.col("commission_rate").alias("CommissionRate"), F.col("commission_amount").alias("CommissionValue"))
    inside = transactions.withColumn("Date", F.when(F.col("Date").between(F.lit(start), F.lit(end)), F.col("Date")))
    wide = inside.join(fees, "commission_id", "left").join(listed, "property_id", "left")
    computed = {c: F.col(c) for c in SNAPSHOT_COLUMNS[1:]} | calendar_columns("Date") | dict(zip(MEASURES, measures()))
    return wide.select("TransactionType", "SourceID", *[computed[c].alias(c) for c in SNAPSHOT_COLUMNS[1:]])


#: The columns that ``measures`` computes, in its order.
MEASURES = ("MaintenanceExp", "AskedAmount", "TransactionValue", "CommissionRate", "CommissionValue", "NegotiationDays", "ClosingDays")


def refresh_warehouse(
    spark: SparkSession, store: str, delivery: dict[str, DataFrame], start: dt.date, end: dt.date, as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply one delivery to the warehouse named ``store`` and return its snapshot.

    Returns one row per transaction, known by TransactionType and SourceID.
    """
    warehouse = StoredWarehouse(spark, store)
    warehouse.refresh(delivery, start, end, as_of)
    return warehouse.snapshot.current().select("TransactionType", "SourceID", *SNAPSHOT_COLUMNS[1:])
