"""Yearly statements for property owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_us_date
from starmart.operators.cleaning import current_rows
from starmart.plans.jobs import load_star
from starmart.plans.star_sql import SNAPSHOT_CTE
from starmart.sources.schemas import TABLES
from starmart.sources.tables import read_table

AMOUNTS = ("SaleValue", "RentDue", "Commission", "Maintenance")


def rent_due(rent: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per property and year the rent its leases earn, each day at that month's daily rate.

    A lease is cut to the wanted years first, so it makes at most one row per month of
    them however far its dates reach.  Leases without two valid dates in order earn nothing.
    """
    start, end = parse_us_date("rent_start_date"), parse_us_date("rent_end_date")
    leases = rent.select("property_id", F.coalesce("rent_amount", F.lit(0.0)).alias("amount"), start.alias("start"), end.alias("end")).where("start <= end")
    cut = leases.withColumns({
        "start": F.greatest("start", F.lit(f"{first_year}-01-01").cast("date")),
        "end": F.least("end", F.lit(f"{last_year}-12-31").cast("date")),
    }).where("start <= end")
    months = cut.withColumn("month", F.explode(F.expr("sequence(trunc(start, 'MM'), end, interval 1 month)")))
    days = F.datediff(F.least("end", F.last_day("month")), F.greatest("start", "month")) + 1
    return months.select(
        "property_id", F.year("month").cast("long").alias("Year"),
        (F.col("amount") * days / F.dayofmonth(F.last_day("month"))).alias("RentDue"),
    )


def owner_statement(
    transactions: DataFrame, property_: DataFrame, rent: DataFrame, maintenance: DataFrame, owner: DataFrame,
    first_year: int = 2022, last_year: int = 2025,
) -> DataFrame:
    """Per owner and year: sales, rent due, commission and maintenance of their properties.

    Everything is summed per property and year before owners are joined, so a property
    or an owner with a large share of the rows is combined in every task.
    """
    costs = current_rows(maintenance, TABLES["maintenance"]).select(
        "property_id", F.year(parse_us_date("maintenance_date")).cast("long").alias("Year"), F.col("cost").alias("Maintenance")
    )
    closed = transactions.select(
        "property_id", F.year("Date").cast("long").alias("Year"),
        F.when(F.col("TransactionType") == "Sale", F.col("TransactionValue")).alias("SaleValue"),
        F.col("CommissionValue").alias("Commission"),
    )
    entries = (
        closed.unionByName(rent_due(current_rows(rent, TABLES["rent"]), first_year, last_year), allowMissingColumns=True)
        .unionByName(costs, allowMissingColumns=True)
        .where(F.col("Year").between(first_year, last_year) & F.col("property_id").isNotNull())
    )
    per_property = entries.groupBy("property_id", "Year").agg(*[F.sum(c).alias(c) for c in AMOUNTS])
    owned = current_rows(property_, TABLES["property"]).where(F.col("owner_id").isNotNull()).select("property_id", "owner_id")
    per_owner = per_property.join(owned, "property_id").groupBy("owner_id", "Year").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(c) for c in AMOUNTS]
    )
    names = owner.select("owner_id", "owner_name")
    return per_owner.join(names, "owner_id", "left").select("owner_id", "Year", "owner_name", *AMOUNTS)


def owner_statement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables, star = load_star(spark, base_dir)
    return owner_statement(star.transactions, tables["property"], tables["rent"], tables["maintenance"], read_table(spark, base_dir, "owner"))


#: The statement day by day: each lease is spelled out into its days.
OWNER_STATEMENT_SQL = SNAPSHOT_CTE + r""",
lease AS (
  SELECT property_id, coalesce(rent_amount, 0) AS amount, s, e FROM (
    SELECT *,
      CASE WHEN regexp_full_match(rent_start_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(rent_start_date, '%m/%d/%Y')::DATE END AS s,
      CASE WHEN regexp_full_match(rent_end_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(rent_end_date, '%m/%d/%Y')::DATE END AS e
    FROM rent_c) WHERE s <= e),
lease_day AS (SELECT property_id, amount, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS d FROM lease),
closed AS (
  SELECT tx.property_id, tx.d, CASE WHEN kind = 0 THEN amount END AS sale, c.commission_amount AS fee
  FROM tx LEFT JOIN commission_c c USING (commission_id)),
repair AS (
  SELECT any_value(property_id) AS property_id, any_value(cost) AS cost,
         try_strptime(any_value(maintenance_date), '%m/%d/%Y')::DATE AS d
  FROM (SELECT DISTINCT * FROM maintenance) WHERE regexp_full_match(maintenance_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  GROUP BY maintenance_id),
entry AS (
  SELECT property_id, d, sale, 0.0::DOUBLE AS due, fee, 0.0::DOUBLE AS cost FROM closed
  UNION ALL SELECT property_id, d, 0, amount / day(last_day(d)), 0, 0 FROM lease_day
  UNION ALL SELECT property_id, d, 0, 0, 0, cost FROM repair)
SELECT p.owner_id, year(d) AS "Year", any_value(o.owner_name) AS owner_name,
       coalesce(sum(sale), 0)::DOUBLE, coalesce(sum(due), 0)::DOUBLE, coalesce(sum(fee), 0)::DOUBLE, coalesce(sum(cost), 0)::DOUBLE
FROM entry JOIN property_c p USING (property_id) LEFT JOIN owner o ON o.owner_id = p.owner_id
WHERE p.owner_id IS NOT NULL AND year(d) BETWEEN 2022 AND 2025
GROUP BY 1, 2
"""
