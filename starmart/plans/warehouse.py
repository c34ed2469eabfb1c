"""The star schema: five dimensions, the transaction fact and the wide snapshot.

Grain and rules
---------------
* Dim_Date: one row per day of the build range; DateID = days after the day
  before the range starts.
* Dim_Location: distinct (State, City, ZipCode) over all addresses.
* Dim_Agent: distinct agent profiles (gender, age band, tenure, position).
* Dim_PropertyDetails: one row per features record.
* Dim_Listing: distinct (listing type, visit count) over current properties.
* Fact_Transaction: one row per in-range sale or lease.

Every aggregate that sets a grain (visits and maintenance per property) is
computed before it is joined, so each join is many-to-one.  Per-property lookups
(address -> location key, agent -> profile key, listing key, activity) are joined
into one property table first, and the transactions join that table once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import (
    age_category, calendar_columns, condition_category, years_since,
)
from starmart.functions.parsing import normalize_zip, parse_us_date, to_number
from starmart.operators.cleaning import current_rows
from starmart.operators.ordering import attach_keys, sequence_ids, surrogate_keys
from starmart.sources.schemas import TABLES

DEFAULT_START = dt.date(2022, 1, 1)
DEFAULT_END = dt.date(2025, 12, 31)
DEFAULT_AS_OF = dt.date(2025, 11, 13)


@dataclass(frozen=True)
class BuildParams:
    start: dt.date = DEFAULT_START
    end: dt.date = DEFAULT_END
    as_of: dt.date = DEFAULT_AS_OF


LOCATION_ATTRS = ("State", "City", "ZipCode")
AGENT_ATTRS = ("Gender", "AgeCat", "AgentSince", "Position")
LISTING_ATTRS = ("ListingType", "NumVisits")

FACT_COLUMNS = (
    "TransactionID", "DateID", "LocationID", "AgentID", "PropertyDetailsID", "ListingID",
    "MaintenanceExp", "AskedAmount", "TransactionValue", "CommissionRate",
    "CommissionValue", "NegotiationDays", "ClosingDays",
)

SNAPSHOT_COLUMNS = (
    "TransactionID", "Date", "Year", "Quarter", "Month", "Week", "Day",
    "State", "City", "ZipCode", "Gender", "AgeCat", "AgentSince", "Position",
    "LotArea", "Bedrooms", "Bathrooms", "Kitchens", "Floors", "ParkingArea",
    "BuiltSince", "Condition", "ListingType", "NumVisits",
    "MaintenanceExp", "AskedAmount", "TransactionValue", "CommissionRate",
    "CommissionValue", "NegotiationDays", "ClosingDays",
)


# --------------------------------------------------------------------------- #
# Building blocks
# --------------------------------------------------------------------------- #

def union_transactions(sale: DataFrame, rent: DataFrame) -> DataFrame:
    """Sales and leases as one list: TransactionType, SourceID, property_id,
    client_id, commission_id, Date, Amount (monthly rent for leases)."""
    sales = sale.select(
        F.lit("Sale").alias("TransactionType"),
        F.col("sale_id").alias("SourceID"),
        "property_id", "client_id", "commission_id",
        parse_us_date("sale_date").alias("Date"),
        F.col("sale_amount").alias("Amount"),
    )
    rents = rent.select(
        F.lit("Rent").alias("TransactionType"),
        F.col("rent_id").alias("SourceID"),
        "property_id", "client_id", "commission_id",
        parse_us_date("agreement_date").alias("Date"),
        F.col("rent_amount").alias("Amount"),
    )
    return sales.unionByName(rents)


def property_activity(property_: DataFrame, visit: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per property: NumVisits, LastVisit and all-time MaintenanceExp.

    Visits and maintenance rows are deduplicated on their ids (rows sharing an id
    are copies) and aggregated per property before the join, with map-side
    combining, so the property holding a tenth of all visits is pre-aggregated in
    every task instead of being shuffled whole.  Costs are summed exactly in
    decimal and truncated toward zero.
    """
    props = property_.select("property_id").where(F.col("property_id").isNotNull()).distinct()
    # Visits are shuffled with their day as a date, not as text.
    visits = visit_totals(
        visit.select("visit_id", "property_id", parse_us_date("visit_date").alias("day"))
        .where(F.col("property_id").isNotNull())
        .dropDuplicates(["visit_id"])
    )
    costs = repair_totals(
        maintenance.select("maintenance_id", "property_id", "cost")
        .where(F.col("property_id").isNotNull())
        .dropDuplicates(["maintenance_id"])
    )
    return (
        props.join(visits, "property_id", "left")
        .join(costs, "property_id", "left")
        .select("property_id", *activity_columns())
    )


def visit_totals(visits: DataFrame) -> DataFrame:
    """Number and last ``day`` of the visits to each property; every row is a visit of its own."""
    return visits.groupBy("property_id").agg(F.count(F.lit(1)).alias("_nv"), F.max("day").alias("LastVisit"))


def repair_totals(maintenance: DataFrame) -> DataFrame:
    """Exact cost of the repairs of each property; every row is a repair of its own."""
    return maintenance.groupBy("property_id").agg(F.sum(F.col("cost").cast("decimal(38,6)")).alias("_cost"))


def activity_columns() -> list[Column]:
    """A property's activity from ``visit_totals`` and ``repair_totals``, which may both lack it."""
    return [
        F.coalesce(F.col("_nv"), F.lit(0)).cast("long").alias("NumVisits"),
        F.col("LastVisit"),
        F.coalesce(F.col("_cost").cast("long"), F.lit(0)).cast("long").alias("MaintenanceExp"),
    ]


# --------------------------------------------------------------------------- #
# Dimensions
# --------------------------------------------------------------------------- #

def dim_date(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """One row per day in [start, end]; DateID 1 is ``start``."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    cal = calendar_columns("Date")
    return (
        spark.range(0, days, 1, numPartitions=1)
        .select((F.col("id") + 1).alias("DateID"), d.alias("Date"))
        .select("DateID", "Date", *[cal[c].alias(c) for c in ("Year", "Quarter", "Month", "Week", "Day")])
    )


def location_attributes(address: DataFrame) -> DataFrame:
    """address_id with State, City as stored and the normalized ZipCode."""
    return address.select(
        "address_id",
        F.col("state").alias("State"),
        F.col("city").alias("City"),
        normalize_zip("zip_code").alias("ZipCode"),
    )


def dim_location(address: DataFrame) -> DataFrame:
    return surrogate_keys(location_attributes(address), LOCATION_ATTRS, "LocationID")


def agent_profiles(agent: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """agent_id with Gender, AgeCat, AgentSince and Position."""
    dob = agent["agent_dob"] if agent.schema["agent_dob"].dataType.typeName() == "date" else parse_us_date("agent_dob")
    hired = agent["hire_date"] if agent.schema["hire_date"].dataType.typeName() == "date" else parse_us_date("hire_date")
    return agent.select(
        "agent_id",
        F.col("agent_gender").alias("Gender"),
        age_category(years_since(dob, as_of)).alias("AgeCat"),
        years_since(hired, as_of).alias("AgentSince"),
        F.col("title").alias("Position"),
    )


def dim_agent(agent: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return surrogate_keys(agent_profiles(agent, as_of), AGENT_ATTRS, "AgentID")


def dim_property_details(features: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One typed row per features row; NULL measures count as 0."""
    def whole(c: str):
        t = features.schema[c].dataType.typeName()
        if t in ("long", "integer"):
            v = F.col(c).cast("long")
        elif t in ("double", "float"):
            v = F.bround(F.nanvl(F.col(c), F.lit(None)), 0).try_cast("long")
        else:
            v = to_number(F.col(c), as_int=True)
        return F.coalesce(v, F.lit(0)).cast("long")

    return features.select(
        F.col("feature_id").cast("long").alias("PropertyDetailsID"),
        whole("lot_area_sqft").alias("LotArea"),
        whole("no_bedrooms").alias("Bedrooms"),
        whole("no_bathrooms").alias("Bathrooms"),
        whole("no_kitchens").alias("Kitchens"),
        whole("no_floors").alias("Floors"),
        whole("parking_area_sqft").alias("ParkingArea"),
        (F.lit(as_of.year) - whole("year_built")).cast("long").alias("BuiltSince"),
        condition_category("condition_rating").alias("Condition"),
    )


def listing_attributes(current_property: DataFrame, activity: DataFrame) -> DataFrame:
    return current_property.select("property_id", F.col("listing_type").alias("ListingType")).join(
        activity.select("property_id", "NumVisits"), "property_id", "left"
    ).select("property_id", "ListingType", F.coalesce("NumVisits", F.lit(0)).cast("long").alias("NumVisits"))


def dim_listing(current_property: DataFrame, activity: DataFrame) -> DataFrame:
    return surrogate_keys(listing_attributes(current_property, activity), LISTING_ATTRS, "ListingID")


# --------------------------------------------------------------------------- #
# Fact and star
# --------------------------------------------------------------------------- #

@dataclass
class Star:
    """The five dimensions and the fact.

    ``transactions`` is the fact with each row's origin (TransactionType,
    SourceID, Date) and its property's property_id and agent_id, for reports by
    property or agent; it is not one of the published tables.
    """

    dim_date: DataFrame
    dim_location: DataFrame
    dim_agent: DataFrame
    dim_property_details: DataFrame
    dim_listing: DataFrame
    fact: DataFrame
    transactions: DataFrame | None = None

    TABLE_NAMES = {
        "dim_date": "Dim_Date",
        "dim_location": "Dim_Location",
        "dim_agent": "Dim_Agent",
        "dim_property_details": "Dim_PropertyDetails",
        "dim_listing": "Dim_Listing",
        "fact": "Fact_Transaction",
    }

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, attr) for attr, name in self.TABLE_NAMES.items()}

    def register_views(self) -> "Star":
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
        return self

    def map(self, fn) -> "Star":
        return Star(**{
            f.name: (fn(getattr(self, f.name)) if getattr(self, f.name) is not None else None)
            for f in fields(self)
        })


def large(dimension: DataFrame) -> DataFrame:
    """A dimension that grows with the source tables, kept out of broadcast joins.

    A few of its columns make a small file but a large table in memory.
    """
    return dimension.hint("merge")


def measures() -> list[Column]:
    """A transaction's measures, from it, its property's listing and activity, and its commission."""
    non_negative = lambda days: F.when(days < 0, F.lit(0)).otherwise(days).cast("long")
    return [
        F.coalesce(F.col("MaintenanceExp"), F.lit(0)).cast("long").alias("MaintenanceExp"),
        F.col("AskedAmount"),
        F.col("Amount").alias("TransactionValue"),
        F.col("CommissionRate"), F.col("CommissionValue"),
        non_negative(F.coalesce(F.datediff("Date", "LastVisit"), F.lit(0))).alias("NegotiationDays"),
        non_negative(F.datediff("Date", "listing_date")).alias("ClosingDays"),
    ]


def build_star(
    tables: dict[str, DataFrame],
    params: BuildParams = BuildParams(),
    materialize: Callable[[str, DataFrame], DataFrame] | None = None,
) -> Star:
    """Build the star from source tables (raw or filled).

    Repeated ids follow the current-row rules of ``current_rows``; NULL foreign
    keys match nothing.  ``materialize(name, df)``, when given, is applied to
    the current properties, their activity and each dimension before the fact uses them
    (for example writing them out and reading them back), so the published
    dimensions and the keys in the fact come from the same computation.  It is called
    from several threads.
    """
    def keep(name: str, df: DataFrame) -> DataFrame:
        return materialize(name, df) if materialize is not None else df

    spark = tables["sale"].sparkSession
    sale = current_rows(tables["sale"], TABLES["sale"])
    rent = current_rows(tables["rent"], TABLES["rent"])
    # The activity, the listings and the fact all need the current properties; whole rows are shuffled to find them.
    prop = keep("current_property", current_rows(tables["property"], TABLES["property"]))
    commission = current_rows(tables["commission"], TABLES["commission"])
    tx = (
        union_transactions(sale, rent)
        .where(F.col("Date").between(F.lit(params.start), F.lit(params.end)))
        .withColumn("_kind", F.when(F.col("TransactionType") == "Sale", 0).otherwise(1))
    )

    steps = {
        "property_activity": lambda: property_activity(prop, tables["visit"], tables["maintenance"]),
        # Numbering reads the in-range transactions twice (id quantiles, then the
        # numbering itself); materializing them first avoids recomputing the
        # deduplication of sales and leases.
        "in_range_transactions": lambda: tx,
        "Dim_Date": lambda: dim_date(spark, params.start, params.end),
        "Dim_Location": lambda: dim_location(tables["address"]),
        "Dim_Agent": lambda: dim_agent(tables["agent"], params.as_of),
        "Dim_PropertyDetails": lambda: dim_property_details(tables["features"], params.as_of),
    }
    with ThreadPoolExecutor(4) as pool:  # none of them depends on another
        activity, tx, d_date, d_loc, d_agent, d_details = pool.map(lambda name: keep(name, steps[name]()), steps)
    d_listing = keep("Dim_Listing", dim_listing(prop, activity))

    # One row per current property with every dimension key it resolves to.
    locations = attach_keys(location_attributes(tables["address"]), d_loc, LOCATION_ATTRS, "LocationID")
    profiles = attach_keys(agent_profiles(tables["agent"], params.as_of), d_agent, AGENT_ATTRS, "AgentID")
    with_activity = (
        prop.select(
            "property_id", "address_id", "agent_id", "feature_id",
            parse_us_date("listing_date").alias("listing_date"), "asking_amount",
            F.col("listing_type").alias("ListingType"),
        )
        .join(activity.select("property_id", "NumVisits", "LastVisit", "MaintenanceExp"), "property_id", "left")
        .withColumn("NumVisits", F.coalesce("NumVisits", F.lit(0)).cast("long"))
    )
    property_keys = (
        attach_keys(with_activity, d_listing, LISTING_ATTRS, "ListingID")
        .join(locations.select("address_id", "LocationID"), "address_id", "left")
        .join(profiles.select("agent_id", "AgentID"), "agent_id", "left")
        .select(
            "property_id", "agent_id", "LocationID", "AgentID",
            F.col("feature_id").alias("PropertyDetailsID"), "ListingID",
            "MaintenanceExp", "LastVisit", "listing_date",
            F.col("asking_amount").alias("AskedAmount"),
        )
    )

    tx = sequence_ids(tx, ["_kind", "SourceID"], "TransactionID")
    comm = commission.select(
        "commission_id",
        F.col("commission_rate").alias("CommissionRate"),
        F.col("commission_amount").alias("CommissionValue"),
    )
    day_before = params.start - dt.timedelta(days=1)

    transactions = (
        tx.join(property_keys, "property_id", "left")
        .join(comm, "commission_id", "left")
        .select(
            "TransactionType", "SourceID", "property_id", "agent_id", "Date",
            "TransactionID",
            F.datediff(F.col("Date"), F.lit(day_before)).cast("long").alias("DateID"),
            "LocationID", "AgentID", "PropertyDetailsID", "ListingID",
            *measures(),
        )
    )
    fact = transactions.select(*FACT_COLUMNS)
    return Star(d_date, d_loc, d_agent, d_details, d_listing, fact, transactions)


def fact_snapshot(star: Star, *origin: str) -> DataFrame:
    """The fact left-joined to every dimension, surrogate keys dropped.

    ``origin`` names columns of ``Star.transactions`` to keep beside the snapshot's own.
    """
    f = star.transactions.select(*FACT_COLUMNS, *origin) if origin else star.fact
    snap = (
        f.join(star.dim_date, "DateID", "left")
        .join(star.dim_location, "LocationID", "left")
        .join(star.dim_agent, "AgentID", "left")
        .join(large(star.dim_property_details), "PropertyDetailsID", "left")
        .join(star.dim_listing, "ListingID", "left")
    )
    return snap.select(*SNAPSHOT_COLUMNS, *origin)
