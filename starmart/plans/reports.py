"""Business questions and reports over the star and the snapshot.

The ten dimensional questions inner-join the fact to the dimensions they name
(a fact whose key is NULL drops out) and take their literals as parameters.
Top-k reports order fully (measure, then group key) so ties never depend on
partitioning; Spark plans them as TakeOrderedAndProject, a per-partition top-k
followed by a merge of k rows per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import period_label
from starmart.operators.ordering import rank_descending
from starmart.operators.quantiles import exact_percentiles
from starmart.plans.warehouse import Star, large
from starmart.session import materialize


def _star_rows(star: Star, *dims: str) -> DataFrame:
    """The fact inner-joined to the named dimensions."""
    keys = {
        "date": ("dim_date", "DateID"),
        "location": ("dim_location", "LocationID"),
        "agent": ("dim_agent", "AgentID"),
        "details": ("dim_property_details", "PropertyDetailsID"),
        "listing": ("dim_listing", "ListingID"),
    }
    df = star.fact
    for d in dims:
        attr, key = keys[d]
        dimension = getattr(star, attr)
        df = df.join(large(dimension) if d == "details" else dimension, key, "inner")
    return df


def _one_row(df: DataFrame, *aggs) -> DataFrame:
    return df.agg(*aggs)


def rental_commission(star: Star, year: int = 2022, quarter: int = 1, listing_type: str = "Rental") -> DataFrame:
    """Total commission earned on rentals in one quarter."""
    rows = _star_rows(star, "date", "listing").where(
        (F.col("Year") == year) & (F.col("Quarter") == quarter) & (F.col("ListingType") == listing_type)
    )
    return _one_row(rows, F.sum("CommissionValue").cast("double").alias("Total_Commission"))


def sale_closing_days(star: Star, year: int = 2022, listing_type: str = "Sale") -> DataFrame:
    """Average days from listing to sale for sales dated in one year."""
    rows = _star_rows(star, "date", "listing").where(
        (F.col("Year") == year) & (F.col("ListingType") == listing_type)
    )
    return _one_row(rows, F.avg("ClosingDays").cast("double").alias("Avg_ClosingDays"))


def _top_groups(df: DataFrame, key: str, measure, name: str, k: int) -> DataFrame:
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), measure.alias(name))
    return (
        grouped.orderBy(F.col("_n").desc(), F.col(key).asc_nulls_first())
        .limit(k)
        .select(key, name)
    )


def top_cities_rate(star: Star, year: int = 2023, listing_type: str = "Sale", k: int = 5) -> DataFrame:
    """Average commission rate in the k cities with the most sale transactions."""
    rows = _star_rows(star, "date", "location", "listing").where(
        (F.col("Year") == year) & (F.col("ListingType") == listing_type)
    )
    return _top_groups(rows, "City", F.avg("CommissionRate").cast("double"), "Avg_CommissionRate", k)


def top_states_negotiation(star: Star, after_year: int = 2021, listing_type: str = "Rental", k: int = 3) -> DataFrame:
    """Average negotiation days in the k states with the most rental transactions."""
    rows = _star_rows(star, "date", "location", "listing").where(
        (F.col("Year") > after_year) & (F.col("ListingType") == listing_type)
    )
    return _top_groups(rows, "State", F.avg("NegotiationDays").cast("double"), "Avg_NegotiationDays", k)


def commission_by_gender(star: Star, year: int = 2022, age_cat: str = "Middle Aged") -> DataFrame:
    """Average commission per agent gender for one age band and year."""
    rows = _star_rows(star, "date", "agent").where(
        (F.col("Year") == year) & (F.col("AgeCat") == age_cat)
    )
    return rows.groupBy("Gender").agg(F.avg("CommissionValue").cast("double").alias("Avg_Commission"))


def position_value(star: Star, year: int = 2023, quarter: int = 4, position: str = "Broker Associate") -> DataFrame:
    """Average transaction value handled by one position in one quarter."""
    rows = _star_rows(star, "date", "agent").where(
        (F.col("Year") == year) & (F.col("Quarter") == quarter) & (F.col("Position") == position)
    )
    return _one_row(rows, F.avg("TransactionValue").cast("double").alias("Avg_TransactionValue"))


def new_agent_volume(star: Star, max_since: int = 2) -> DataFrame:
    """Average number of transactions per agent profile among recent hires."""
    rows = _star_rows(star, "agent").where(F.col("AgentSince") <= max_since)
    per_agent = rows.groupBy("AgentID").agg(F.count(F.lit(1)).alias("n"))
    return _one_row(per_agent, F.avg("n").cast("double").alias("Avg_Transactions"))


def large_home_closing(
    star: Star, year: int = 2022, listing_type: str = "Sale", min_lot: int = 3000, min_bedrooms: int = 4
) -> DataFrame:
    """Average closing days for sales of large homes."""
    rows = _star_rows(star, "date", "listing", "details").where(
        (F.col("Year") == year) & (F.col("ListingType") == listing_type)
        & (F.col("LotArea") > min_lot) & (F.col("Bedrooms") > min_bedrooms)
    )
    return _one_row(rows, F.avg("ClosingDays").cast("double").alias("Avg_ClosingDays"))


def maintenance_discount(star: Star, max_age: int = 20) -> DataFrame:
    """Average maintenance spend and asking-price discount for newer buildings."""
    rows = _star_rows(star, "details").where(F.col("BuiltSince") <= max_age)
    asked = F.col("AskedAmount")
    discount = F.when(asked != 0, (asked - F.col("TransactionValue")) / asked)
    return _one_row(
        rows,
        F.avg("MaintenanceExp").cast("double").alias("Avg_MaintenanceCost"),
        (F.avg(discount) * 100).cast("double").alias("Avg_DemandPriceDiscount"),
    )


def poor_condition_closing(star: Star, condition: str = "Poor") -> DataFrame:
    """Average closing days for properties in one condition band."""
    rows = _star_rows(star, "details").where(F.col("Condition") == condition)
    return _one_row(rows, F.avg("ClosingDays").cast("double").alias("Avg_ClosingDays"))


# --------------------------------------------------------------------------- #
# Snapshot reports
# --------------------------------------------------------------------------- #

def kpi_summary(snapshot: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row of headline figures; the median is exact."""
    value = F.col("TransactionValue")
    head = snapshot.agg(
        F.count(F.lit(1)).cast("long").alias("TotalTransactions"),
        F.coalesce(F.sum(value), F.lit(0.0)).cast("double").alias("TotalTransactionValue"),
        F.avg(value).cast("double").alias("AvgTransactionValue"),
        F.coalesce(F.sum("MaintenanceExp").cast("double"), F.lit(0.0)).alias("TotalMaintenanceExp"),
        F.avg("NegotiationDays").cast("double").alias("AvgNegotiationDays"),
        F.avg("ClosingDays").cast("double").alias("AvgClosingDays"),
    ).withColumn("_k", F.lit(1))
    median = exact_percentiles(snapshot, "TransactionValue", [], {"MedianTransactionValue": 0.5})
    head = head.join(median.withColumn("_k", F.lit(1)), "_k", "left")
    return head.select(
        F.lit(as_of).cast("timestamp").alias("SnapshotDate"),
        "TotalTransactions", "TotalTransactionValue", "AvgTransactionValue",
        F.col("MedianTransactionValue").cast("double").alias("MedianTransactionValue"),
        "TotalMaintenanceExp", "AvgNegotiationDays", "AvgClosingDays",
    )


def top_positions_by_value(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """The k agent positions with the largest total transaction value."""
    total = F.coalesce(F.sum("TransactionValue"), F.lit(0.0)).cast("double")
    return (
        snapshot.where(F.col("Position").isNotNull())
        .groupBy("Position").agg(total.alias("TransactionValue"))
        .orderBy(F.col("TransactionValue").desc(), F.col("Position").asc())
        .limit(k)
    )


def top_locations_by_count(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """The k (State, City) pairs with the most transactions."""
    return (
        snapshot.where(F.col("State").isNotNull() & F.col("City").isNotNull())
        .groupBy("State", "City").agg(F.count(F.lit(1)).cast("long").alias("Transactions"))
        .orderBy(F.col("Transactions").desc(), F.col("State").asc(), F.col("City").asc())
        .limit(k)
    )


def trend_by_period(snapshot: DataFrame, freq: str = "M") -> DataFrame:
    """Transaction count and total value per calendar period that has rows."""
    return (
        snapshot.where(F.col("Date").isNotNull())
        .groupBy(period_label("Date", freq).alias("Period"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("TotalTransactions"),
            F.coalesce(F.sum("TransactionValue"), F.lit(0.0)).cast("double").alias("TotalValue"),
        )
        .orderBy("Period")
    )


def location_price_stats(snapshot_with_type: DataFrame) -> DataFrame:
    """Sale price level per (State, City): count, exact median price and mean
    price per square foot.  Expects a TransactionType column."""
    sales = snapshot_with_type.where(F.col("TransactionType") == "Sale")
    # Written first: the medians read it several times, each with all joins of the snapshot.
    sales = materialize(sales.select("State", "City", "TransactionValue", "LotArea"), "sale-prices")
    per_sqft = F.when(
        F.col("TransactionValue").isNotNull() & (F.col("LotArea") > 0),
        F.col("TransactionValue") / F.col("LotArea"),
    )
    head = sales.groupBy("State", "City").agg(
        F.count(F.lit(1)).cast("long").alias("Sales"),
        F.avg(per_sqft).cast("double").alias("AvgPricePerSqft"),
    )
    med = exact_percentiles(sales, "TransactionValue", ["State", "City"], {"MedianPrice": 0.5}).select(
        F.col("State").alias("_s"), F.col("City").alias("_c"), "MedianPrice"
    )
    joined = head.join(
        med, F.col("State").eqNullSafe(F.col("_s")) & F.col("City").eqNullSafe(F.col("_c")), "left"
    )
    return joined.select("State", "City", "Sales", "MedianPrice", "AvgPricePerSqft")


# --------------------------------------------------------------------------- #
# Reports by property and agent (over Star.transactions)
# --------------------------------------------------------------------------- #

def dashboard_kpis(transactions: DataFrame) -> DataFrame:
    """Total sales value, total commission and number of active agents."""
    return transactions.agg(
        F.coalesce(
            F.sum(F.when(F.col("TransactionType") == "Sale", F.col("TransactionValue"))), F.lit(0.0)
        ).cast("double").alias("TotalSales"),
        F.coalesce(F.sum("CommissionValue"), F.lit(0.0)).cast("double").alias("TotalCommission"),
        F.count_distinct("agent_id").cast("long").alias("ActiveAgents"),
    )


def top_properties_by_revenue(transactions: DataFrame, k: int = 10) -> DataFrame:
    """The k properties with the largest total transaction value."""
    per_property = (
        transactions.where(F.col("property_id").isNotNull())
        .groupBy("property_id")
        .agg(
            F.coalesce(F.sum("TransactionValue"), F.lit(0.0)).cast("double").alias("Revenue"),
            F.count(F.lit(1)).cast("long").alias("Transactions"),
        )
    )
    top = per_property.orderBy(F.col("Revenue").desc(), F.col("property_id").asc()).limit(k)
    # k rows only: numbering them in one task is bounded by k.
    return top.select(
        F.row_number().over(Window.orderBy(F.col("Revenue").desc(), F.col("property_id").asc()))
        .cast("long").alias("Rank"),
        "property_id", "Revenue", "Transactions",
    )


def agent_commission_yoy(transactions: DataFrame) -> DataFrame:
    """Year-on-year change in each agent's commission income."""
    yearly = (
        transactions.where(F.col("agent_id").isNotNull())
        .groupBy("agent_id", F.year("Date").cast("long").alias("Year"))
        .agg(F.coalesce(F.sum("CommissionValue"), F.lit(0.0)).cast("double").alias("Commission"))
    )
    # Per-agent window: one agent's rows are one per year, so bounded.
    w = Window.partitionBy("agent_id").orderBy("Year")
    prev_year = F.lag("Year").over(w)
    prev = F.when(prev_year == F.col("Year") - 1, F.lag("Commission").over(w))
    out = yearly.withColumn("PrevCommission", prev.cast("double"))
    change = F.col("Commission") - F.col("PrevCommission")
    return out.select(
        "agent_id", "Year", "Commission", "PrevCommission",
        change.cast("double").alias("Change"),
        F.when(F.col("PrevCommission") != 0, 100 * change / F.col("PrevCommission")).cast("double").alias("ChangePct"),
    )


def agent_performance(transactions: DataFrame) -> DataFrame:
    """Per agent: volume, value, commission and closing speed, ranked by value.

    ValueRank = 1 + number of agents with a larger TotalValue; it is computed
    from a per-value count table (one row per distinct total) rather than a
    global window over all agents.
    """
    per_agent = (
        transactions.where(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("Transactions"),
            F.coalesce(F.sum("TransactionValue"), F.lit(0.0)).cast("double").alias("TotalValue"),
            F.coalesce(F.sum("CommissionValue"), F.lit(0.0)).cast("double").alias("TotalCommission"),
            F.avg("ClosingDays").cast("double").alias("AvgClosingDays"),
        )
    )
    # The ranks join back on the totals, and a sum of doubles that is computed twice may differ.
    return rank_descending(materialize(per_agent, "agent-totals"), "TotalValue", "ValueRank")
