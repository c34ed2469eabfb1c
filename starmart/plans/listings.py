"""Listings over time: every version with the period it held, and when rentals stood empty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_us_date
from starmart.plans.warehouse import DEFAULT_END
from starmart.session import kept_dir, new_version
from starmart.sources.tables import read_table
from starmart.streaming.upsert import PART, KeyedTable

#: What makes a version; of two on one day the greater counts, compared in this order.
TERMS = ("asking_amount", "address_id", "owner_id", "agent_id", "feature_id", "listing_type")


class ListingHistory:
    """The stored listing records, one per property and day, whatever order they arrive in."""

    def __init__(self, spark: SparkSession, path: str, part_rows: int = 1_000_000):
        self.table = KeyedTable(spark, path, ["property_id", "listing_date"], part_rows)

    def add(self, records: DataFrame) -> None:
        """Take in listing records that have a usable date."""
        dated = records.select("property_id", parse_us_date("listing_date").alias("listing_date"), *TERMS).where("listing_date IS NOT NULL")
        greatest = F.max(F.struct(*TERMS)).alias("terms")
        self.table.merge(dated, lambda rows: rows.groupBy(PART, "property_id", "listing_date").agg(greatest).select(PART, "property_id", "listing_date", "terms.*"))

    def versions(self) -> DataFrame:
        """One row per version: a day on which a property's terms changed, to the day before the next."""
        days = Window.partitionBy("property_id").orderBy("listing_date")
        terms = F.struct(*TERMS)
        changed = self.table.current().withColumn("_same", F.lag(terms).over(days).eqNullSafe(terms)).where("NOT _same")
        return changed.select(
            "property_id", F.row_number().over(days).cast("long").alias("Version"), F.col("listing_date").alias("ValidFrom"),
            F.date_sub(F.lead("listing_date").over(days), 1).alias("ValidTo"),
            "address_id", "owner_id", "agent_id", "feature_id", "listing_type", "asking_amount",
            (F.col("asking_amount") - F.lag("asking_amount").over(days)).alias("PriceChange"),
        )


def listing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the listing records to the stored history and return it; records without a usable date are set aside."""
    records = read_table(spark, base_dir, "property")
    history = ListingHistory(spark, kept_dir(spark, "listing-history", base_dir))
    history.add(records)
    records.where(parse_us_date("listing_date").isNull()).write.mode("overwrite").parquet(new_version(spark, "undated-listings", base_dir))
    return history.versions()


def vacancies(property_: DataFrame, rent: DataFrame, end: dt.date = DEFAULT_END) -> DataFrame:
    """Every unbroken stretch of days on which a rental was on offer but not let.

    A rental is on offer from its first listing to ``end``.  Each empty day costs the
    latest asking rent divided by the days of its month.
    """
    listed = parse_us_date("listing_date")
    offers = (
        property_.where(F.col("listing_type").isin("Rental", "Rent") & F.col("property_id").isNotNull())
        .groupBy("property_id").agg(F.min(listed).alias("offered"), F.max(F.struct(listed.alias("day"), F.col("asking_amount").alias("amount")))["amount"].alias("amount"))
        .where(F.col("offered") <= F.lit(end))
    )
    leases = rent.select("property_id", parse_us_date("rent_start_date").alias("start"), parse_us_date("rent_end_date").alias("stop")).where("start <= stop").distinct()
    # Two more entries mark the day before the offer and the day after its end.
    marks = offers.select("property_id", F.explode(F.array(F.date_sub("offered", 1), F.date_add(F.lit(end), 1))).alias("start"))
    let = leases.join(offers.select("property_id"), "property_id", "left_semi").union(marks.withColumn("stop", F.col("start")))
    earlier = Window.partitionBy("property_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (
        let.withColumn("free", F.date_add(F.max("stop").over(earlier), 1)).join(offers, "property_id")
        .select("property_id", "amount", F.greatest("free", "offered").alias("VacantFrom"), F.date_sub(F.least("start", F.date_add(F.lit(end), 1)), 1).alias("VacantTo"), "free")
        .where("free IS NOT NULL AND VacantFrom <= VacantTo")
    )
    months = F.expr("""aggregate(sequence(trunc(VacantFrom, 'MM'), trunc(VacantTo, 'MM'), interval 1 month), 0D, (total, month) ->
        total + (datediff(least(VacantTo, last_day(month)), greatest(VacantFrom, month)) + 1) / day(last_day(month)))""")
    return gaps.select(
        "property_id", "VacantFrom", "VacantTo", (F.datediff("VacantTo", "VacantFrom") + 1).cast("long").alias("Days"), (F.col("amount") * months).alias("LostRent")
    )


def rental_vacancies(spark: SparkSession, base_dir: str) -> DataFrame:
    return vacancies(read_table(spark, base_dir, "property"), read_table(spark, base_dir, "rent"))
