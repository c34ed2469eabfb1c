"""Visit and listing activity: search sessions, approximate reach and heavy
hitters, price quantiles, and merging overlapping listing records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_us_date
from starmart.operators.cleaning import current_rows
from starmart.plans.jobs import load_star, _snapshot_with_type
from starmart.session import kept_dir
from starmart.sources.schemas import TABLES
from starmart.sources.tables import read_table, read_tables
from starmart.streaming.upsert import PART, KeyedTable

LISTING_VALUES = tuple(c for c in TABLES["property"].columns if c not in ("property_id", "listing_date"))


# --------------------------------------------------------------------------- #
# Search sessions
# --------------------------------------------------------------------------- #

def sessions(visits: DataFrame, gap_days: int = 14) -> DataFrame:
    """Per client, maximal runs of visits each at most ``gap_days`` after the
    previous one: client_id, session_start, session_end, visits, properties.

    Session boundaries depend only on the distinct visit days of a client, so
    the ordered window runs over (client, day) rows -- at most one per calendar
    day, however many visits a client makes.  Visit counts and distinct
    properties are then aggregated per session from (client, day) and
    (client, session, property) groups, which spread a heavy client's rows over
    many tasks.
    """
    days = visits.groupBy("client_id", "d").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("client_id").orderBy("d")
    prev = F.lag("d").over(w)
    starts = days.withColumn("_new", F.when(prev.isNull() | (F.datediff("d", prev) > gap_days), 1).otherwise(0))
    day_sessions = starts.withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_new")
    per_session = day_sessions.groupBy("client_id", "_session").agg(
        F.min("d").alias("session_start"),
        F.max("d").alias("session_end"),
        F.sum("_n").cast("long").alias("visits"),
    )
    properties = (
        visits.where(F.col("property_id").isNotNull())
        .select("client_id", "d", "property_id").distinct()
        .join(day_sessions.select("client_id", "d", "_session"), ["client_id", "d"])
        .select("client_id", "_session", "property_id").distinct()
        .groupBy("client_id", "_session").agg(F.count(F.lit(1)).cast("long").alias("properties"))
    )
    return (
        per_session.join(properties, ["client_id", "_session"], "left")
        .select(
            "client_id", "session_start", "session_end", "visits",
            F.coalesce("properties", F.lit(0)).cast("long").alias("properties"),
        )
    )


def visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    visit = read_table(spark, base_dir, "visit")
    rows = (
        visit.select("visit_id", "client_id", "property_id", parse_us_date("visit_date").alias("d"))
        .dropDuplicates(["visit_id"])
        .where(F.col("client_id").isNotNull() & F.col("d").isNotNull())
    )
    return sessions(rows)


# --------------------------------------------------------------------------- #
# Approximate reports
# --------------------------------------------------------------------------- #

def approx_price_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per State: exact sale count and approximate quartiles (rank error at most
    1 / accuracy of the group), from mergeable quantile sketches."""
    q = F.percentile_approx("TransactionValue", [0.25, 0.5, 0.75], accuracy)
    return (
        sales.where(F.col("TransactionValue").isNotNull())
        .groupBy("State")
        .agg(F.count(F.lit(1)).cast("long").alias("Sales"), q.alias("_q"))
        .select("State", "Sales", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("P25", "P50", "P75"))])
    )


def approx_price_quantiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    snap = _snapshot_with_type(load_star(spark, base_dir)[1])
    return approx_price_quantiles(snap.where(F.col("TransactionType") == "Sale"))


def approx_distinct_visitors(visit: DataFrame, property_: DataFrame, address: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct visiting clients per City.

    Clients are first sketched per property (HyperLogLog, combined map-side, so
    the property with a tenth of all visits never reaches one task whole); the
    one-row-per-property sketches join to the property's city and are unioned
    per city.
    """
    per_property = (
        visit.where(F.col("client_id").isNotNull())
        .groupBy("property_id")
        .agg(F.hll_sketch_agg("client_id", lg_k).alias("_s"))
    )
    prop = current_rows(property_, TABLES["property"]).select("property_id", "address_id")
    city = address.select("address_id", F.col("city").alias("City"))
    located = (
        per_property.join(prop, "property_id", "left")
        .join(city, "address_id", "left")
    )
    return located.groupBy("City").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_s", True)).cast("long").alias("Visitors")
    )


def approx_distinct_visitors_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, ["visit", "property", "address"])
    return approx_distinct_visitors(t["visit"], t["property"], t["address"])


def frequent_properties(visit: DataFrame, share: float = 0.01) -> DataFrame:
    """Properties with more than ``share`` of all (distinct) visits.

    Counts are exact: visits are deduplicated on their id and counted per
    property with map-side combining, in a single pass over the visit table;
    the total comes from the same aggregated rows through a scalar subquery
    that reuses that shuffle.
    """
    spark = visit.sparkSession
    counts = (
        visit.where(F.col("property_id").isNotNull())
        .select("visit_id", "property_id")
        .dropDuplicates(["visit_id"])
        .groupBy("property_id")
        .agg(F.count(F.lit(1)).cast("long").alias("Visits"))
    )
    view = f"property_visit_counts_{uuid.uuid4().hex[:8]}"
    counts.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT property_id, Visits FROM {view} "
        f"WHERE Visits > {float(share)} * (SELECT sum(Visits) FROM {view})"
    )


def approx_top_visited_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_properties(read_table(spark, base_dir, "visit"))


# --------------------------------------------------------------------------- #
# Current listings
# --------------------------------------------------------------------------- #

class CurrentListings:
    """The stored table of current listings: one row per property.

    Beside each value the table keeps the listing date it came from, so a batch merges
    into the rows it touches without the records that came before.  Merging takes the
    greater of two dated values, so batches may overlap, repeat or arrive late.
    """

    def __init__(self, spark: SparkSession, path: str, part_rows: int = 1_000_000):
        self.table = KeyedTable(spark, path, ["property_id"], part_rows)

    def merge(self, records: DataFrame, stored: bool = False) -> tuple[DataFrame | None, DataFrame | None]:
        """Update or insert the properties of a batch of listing records; see ``KeyedTable.merge``."""
        date = parse_us_date("listing_date")
        dated = records.select("property_id", date.alias("listing_date"), *[
            F.when(F.col(c).isNotNull(), F.struct(date.isNotNull().alias("known"), date.alias("date"), F.col(c).alias("value"))).alias(c)
            for c in LISTING_VALUES
        ])
        return self.table.merge(dated, lambda rows: rows.groupBy(PART, "property_id").agg(*[F.max(c).alias(c) for c in ("listing_date", *LISTING_VALUES)]), stored)

    def values(self, rows: DataFrame) -> DataFrame:
        """Stored rows without the dates that the single values came from."""
        return rows.select(*[F.col(f"{c}.value").alias(c) if c in LISTING_VALUES else F.col(c) for c in TABLES["property"].columns])

    def current(self) -> DataFrame:
        return self.values(self.table.current())


def upsert_latest_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the listing records into the stored table of current listings and return it."""
    listings = CurrentListings(spark, kept_dir(spark, "listings", base_dir))
    listings.merge(read_table(spark, base_dir, "property"))
    return listings.current()


# --------------------------------------------------------------------------- #
# Listing load per agent
# --------------------------------------------------------------------------- #

def agent_listing_load(property_: DataFrame, visit: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per agent_id of the current listings: Listings, Visits (distinct visits
    to those listings) and VisitShare (percent of all visits to listed
    properties).  Visits are aggregated per property first, so a heavily
    visited listing or a busy agent never lands whole in one task."""
    from starmart.plans.warehouse import property_activity

    prop = current_rows(property_, TABLES["property"])
    per_property = prop.select("property_id", "agent_id").join(
        property_activity(prop, visit, maintenance).select("property_id", "NumVisits"), "property_id", "left"
    )
    per_agent = per_property.where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).cast("long").alias("Listings"),
        F.coalesce(F.sum("NumVisits"), F.lit(0)).cast("long").alias("Visits"),
    )
    total = per_property.agg(F.coalesce(F.sum("NumVisits"), F.lit(0)).alias("_all")).withColumn("_k", F.lit(1))
    return (
        per_agent.withColumn("_k", F.lit(1)).join(total, "_k")
        .select(
            "agent_id", "Listings", "Visits",
            F.when(F.col("_all") > 0, 100.0 * F.col("Visits") / F.col("_all")).cast("double").alias("VisitShare"),
        )
    )


def agent_listing_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, ["property", "visit", "maintenance"])
    return agent_listing_load(t["property"], t["visit"], t["maintenance"])
