"""The warehouse rules written once more as plain SQL (DuckDB dialect).

These statements state what the fact, the snapshot and the reports return,
independently of the Spark plans, over views named after the source tables.
Tests run them on small tables and compare with the DataFrame results.  They
join dimensions by attributes instead of surrogate keys, since key numbering is
an implementation choice; the questions' answers do not depend on it.
"""

from __future__ import annotations

# Shared definitions: parsed dates, current rows, per-property activity,
# transactions and the snapshot with flags telling which dimension rows match.
SNAPSHOT_CTE = r"""
WITH
sale_d AS (SELECT DISTINCT * FROM sale),
sale_c AS (
  SELECT * EXCLUDE (rn, sd) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sale_id
      ORDER BY sd IS NULL, sd DESC, sale_amount IS NULL, sale_amount DESC,
               property_id DESC NULLS LAST, sale_date DESC NULLS LAST,
               client_id DESC NULLS LAST, commission_id DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS sd FROM sale_d))
  WHERE rn = 1),
rent_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rent_id) AS rn FROM (SELECT DISTINCT * FROM rent))
  WHERE rn = 1),
property_c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY property_id
      ORDER BY ld IS NULL, ld DESC, asking_amount IS NULL, asking_amount DESC,
               address_id DESC NULLS LAST, owner_id DESC NULLS LAST, agent_id DESC NULLS LAST,
               feature_id DESC NULLS LAST, listing_date DESC NULLS LAST,
               listing_type DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(listing_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN try_strptime(listing_date, '%m/%d/%Y')::DATE END AS ld
          FROM (SELECT DISTINCT * FROM property)))
  WHERE rn = 1),
commission_c AS (
  SELECT * EXCLUDE (rn, pd) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY commission_id
      ORDER BY pd IS NULL, pd DESC, commission_amount IS NULL, commission_amount DESC,
               commission_rate DESC NULLS LAST, payment_method DESC NULLS LAST,
               payment_date DESC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(payment_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         THEN try_strptime(payment_date, '%m/%d/%Y')::DATE END AS pd
          FROM (SELECT DISTINCT * FROM commission)))
  WHERE rn = 1),
visit_agg AS (
  SELECT property_id, count(*) AS nv,
         max(CASE WHEN regexp_full_match(visit_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN try_strptime(visit_date, '%m/%d/%Y')::DATE END) AS last_visit
  FROM (SELECT DISTINCT * FROM visit) WHERE property_id IS NOT NULL GROUP BY property_id),
maint_agg AS (
  SELECT property_id, CAST(trunc(sum(CAST(cost AS DECIMAL(38, 6)))) AS BIGINT) AS cost
  FROM (SELECT DISTINCT * FROM maintenance) WHERE property_id IS NOT NULL GROUP BY property_id),
tx AS (
  SELECT row_number() OVER (ORDER BY kind, source_id) AS TransactionID, * FROM (
    SELECT 0 AS kind, 'Sale' AS TransactionType, sale_id AS source_id, property_id, commission_id,
           sd AS d, sale_amount AS amount FROM (
      SELECT *, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(sale_date, '%m/%d/%Y')::DATE END AS sd FROM sale_c)
    UNION ALL
    SELECT 1, 'Rent', rent_id, property_id, commission_id, ad, rent_amount FROM (
      SELECT *, CASE WHEN regexp_full_match(agreement_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                     THEN try_strptime(agreement_date, '%m/%d/%Y')::DATE END AS ad FROM rent_c))
  WHERE d BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'),
agent_p AS (
  SELECT agent_id, agent_gender AS Gender, title AS Position,
         2025 - year(CASE WHEN regexp_full_match(agent_dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                          THEN try_strptime(agent_dob, '%m/%d/%Y')::DATE END) AS age,
         CAST(2025 - year(CASE WHEN regexp_full_match(hire_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                          THEN try_strptime(hire_date, '%m/%d/%Y')::DATE END) AS BIGINT) AS AgentSince
  FROM agent),
snap AS (
  SELECT
    tx.TransactionID, tx.TransactionType, tx.source_id AS SourceID, p.property_id AS property_id,
    p.agent_id AS agent_id,
    tx.d AS Date, CAST(year(tx.d) AS BIGINT) AS Year, CAST(quarter(tx.d) AS BIGINT) AS Quarter,
    CAST(month(tx.d) AS BIGINT) AS Month, CAST((dayofyear(tx.d) - 1) // 7 + 1 AS BIGINT) AS Week,
    CAST(day(tx.d) AS BIGINT) AS Day,
    a.state AS State, a.city AS City,
    CASE WHEN a.address_id IS NULL THEN NULL
         WHEN regexp_full_match(a.zip_code, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(CAST(round_even(CAST(a.zip_code AS DOUBLE), 0) AS BIGINT) AS VARCHAR)
         ELSE '0' END AS ZipCode,
    a.address_id IS NOT NULL AS has_location,
    ag.Gender,
    CASE WHEN ag.age IS NULL OR ag.age < 0 THEN NULL WHEN ag.age < 20 THEN 'Young'
         WHEN ag.age < 45 THEN 'Adult' WHEN ag.age < 65 THEN 'Middle Aged' ELSE 'Senior' END AS AgeCat,
    ag.AgentSince, ag.Position, ag.agent_id IS NOT NULL AS has_agent,
    CAST(coalesce(f.lot_area_sqft, 0) AS BIGINT) AS LotArea,
    CAST(coalesce(f.no_bedrooms, 0) AS BIGINT) AS Bedrooms,
    CAST(coalesce(f.no_bathrooms, 0) AS BIGINT) AS Bathrooms,
    CAST(coalesce(f.no_kitchens, 0) AS BIGINT) AS Kitchens,
    CAST(coalesce(f.no_floors, 0) AS BIGINT) AS Floors,
    CAST(coalesce(f.parking_area_sqft, 0) AS BIGINT) AS ParkingArea,
    CAST(2025 - coalesce(f.year_built, 0) AS BIGINT) AS BuiltSince,
    CASE WHEN coalesce(f.condition_rating, 0) BETWEEN 0 AND 3 THEN 'Poor'
         WHEN coalesce(f.condition_rating, 0) > 3 AND coalesce(f.condition_rating, 0) <= 7 THEN 'Average'
         WHEN coalesce(f.condition_rating, 0) > 7 AND coalesce(f.condition_rating, 0) <= 10 THEN 'Excellent'
    END AS Condition,
    f.feature_id IS NOT NULL AS has_details,
    p.listing_type AS ListingType,
    CASE WHEN p.property_id IS NULL THEN NULL ELSE CAST(coalesce(v.nv, 0) AS BIGINT) END AS NumVisits,
    p.property_id IS NOT NULL AS has_listing,
    CAST(coalesce(m.cost, 0) AS BIGINT) AS MaintenanceExp,
    p.asking_amount AS AskedAmount,
    tx.amount AS TransactionValue,
    c.commission_rate AS CommissionRate,
    c.commission_amount AS CommissionValue,
    CAST(greatest(coalesce(tx.d - v.last_visit, 0), 0) AS BIGINT) AS NegotiationDays,
    CAST(CASE WHEN tx.d - p.ld < 0 THEN 0 ELSE tx.d - p.ld END AS BIGINT) AS ClosingDays
  FROM tx
  LEFT JOIN property_c p ON tx.property_id = p.property_id
  LEFT JOIN visit_agg v ON p.property_id = v.property_id
  LEFT JOIN maint_agg m ON p.property_id = m.property_id
  LEFT JOIN address a ON p.address_id = a.address_id
  LEFT JOIN agent_p ag ON p.agent_id = ag.agent_id
  LEFT JOIN features f ON p.feature_id = f.feature_id
  LEFT JOIN commission_c c ON tx.commission_id = c.commission_id)
"""

SNAPSHOT_COLUMNS_SQL = (
    "TransactionID, Date, Year, Quarter, Month, Week, Day, State, City, ZipCode, Gender, AgeCat, "
    "AgentSince, Position, "
    "CASE WHEN has_details THEN LotArea END AS LotArea, "
    "CASE WHEN has_details THEN Bedrooms END AS Bedrooms, "
    "CASE WHEN has_details THEN Bathrooms END AS Bathrooms, "
    "CASE WHEN has_details THEN Kitchens END AS Kitchens, "
    "CASE WHEN has_details THEN Floors END AS Floors, "
    "CASE WHEN has_details THEN ParkingArea END AS ParkingArea, "
    "CASE WHEN has_details THEN BuiltSince END AS BuiltSince, "
    "CASE WHEN has_details THEN Condition END AS Condition, "
    "ListingType, NumVisits, MaintenanceExp, AskedAmount, TransactionValue, CommissionRate, "
    "CommissionValue, NegotiationDays, ClosingDays"
)

FACT_SNAPSHOT_SQL = SNAPSHOT_CTE + f"SELECT {SNAPSHOT_COLUMNS_SQL} FROM snap"

RENTAL_COMMISSION_SQL = SNAPSHOT_CTE + """
SELECT CAST(sum(CommissionValue) AS DOUBLE) AS Total_Commission FROM snap
WHERE has_listing AND Year = 2022 AND Quarter = 1 AND ListingType = 'Rental'"""

SALE_CLOSING_DAYS_SQL = SNAPSHOT_CTE + """
SELECT CAST(avg(ClosingDays) AS DOUBLE) AS Avg_ClosingDays FROM snap
WHERE has_listing AND Year = 2022 AND ListingType = 'Sale'"""

TOP_CITIES_RATE_SQL = SNAPSHOT_CTE + """
SELECT City, CAST(avg(CommissionRate) AS DOUBLE) AS Avg_CommissionRate FROM snap
WHERE has_listing AND has_location AND Year = 2023 AND ListingType = 'Sale'
GROUP BY City ORDER BY count(*) DESC, City ASC NULLS FIRST LIMIT 5"""

TOP_STATES_NEGOTIATION_SQL = SNAPSHOT_CTE + """
SELECT State, CAST(avg(NegotiationDays) AS DOUBLE) AS Avg_NegotiationDays FROM snap
WHERE has_listing AND has_location AND Year > 2021 AND ListingType = 'Rental'
GROUP BY State ORDER BY count(*) DESC, State ASC NULLS FIRST LIMIT 3"""

COMMISSION_BY_GENDER_SQL = SNAPSHOT_CTE + """
SELECT Gender, CAST(avg(CommissionValue) AS DOUBLE) AS Avg_Commission FROM snap
WHERE has_agent AND Year = 2022 AND AgeCat = 'Middle Aged' GROUP BY Gender"""

POSITION_VALUE_SQL = SNAPSHOT_CTE + """
SELECT CAST(avg(TransactionValue) AS DOUBLE) AS Avg_TransactionValue FROM snap
WHERE has_agent AND Year = 2023 AND Quarter = 4 AND Position = 'Broker Associate'"""

NEW_AGENT_VOLUME_SQL = SNAPSHOT_CTE + """
SELECT CAST(avg(n) AS DOUBLE) AS Avg_Transactions FROM (
  SELECT count(*) AS n FROM snap WHERE has_agent AND AgentSince <= 2
  GROUP BY Gender, AgeCat, AgentSince, Position)"""

LARGE_HOME_CLOSING_SQL = SNAPSHOT_CTE + """
SELECT CAST(avg(ClosingDays) AS DOUBLE) AS Avg_ClosingDays FROM snap
WHERE has_listing AND has_details AND Year = 2022 AND ListingType = 'Sale'
  AND LotArea > 3000 AND Bedrooms > 4"""

MAINTENANCE_DISCOUNT_SQL = SNAPSHOT_CTE + """
SELECT CAST(avg(MaintenanceExp) AS DOUBLE) AS Avg_MaintenanceCost,
       CAST(100 * avg(CASE WHEN AskedAmount <> 0
                           THEN (AskedAmount - TransactionValue) / AskedAmount END) AS DOUBLE)
         AS Avg_DemandPriceDiscount
FROM snap WHERE has_details AND BuiltSince <= 20"""

POOR_CONDITION_CLOSING_SQL = SNAPSHOT_CTE + """
SELECT CAST(avg(ClosingDays) AS DOUBLE) AS Avg_ClosingDays FROM snap
WHERE has_details AND Condition = 'Poor'"""

KPI_SUMMARY_SQL = SNAPSHOT_CTE + """
SELECT TIMESTAMP '2025-11-13 12:21:55' AS SnapshotDate,
       CAST(count(*) AS BIGINT) AS TotalTransactions,
       CAST(coalesce(sum(TransactionValue), 0.0) AS DOUBLE) AS TotalTransactionValue,
       CAST(avg(TransactionValue) AS DOUBLE) AS AvgTransactionValue,
       CAST(median(TransactionValue) AS DOUBLE) AS MedianTransactionValue,
       CAST(coalesce(sum(MaintenanceExp), 0) AS DOUBLE) AS TotalMaintenanceExp,
       CAST(avg(NegotiationDays) AS DOUBLE) AS AvgNegotiationDays,
       CAST(avg(ClosingDays) AS DOUBLE) AS AvgClosingDays
FROM snap"""

TOP_POSITIONS_BY_VALUE_SQL = SNAPSHOT_CTE + """
SELECT Position, CAST(coalesce(sum(TransactionValue), 0.0) AS DOUBLE) AS TransactionValue
FROM snap WHERE Position IS NOT NULL GROUP BY Position
ORDER BY 2 DESC, Position ASC LIMIT 5"""

TOP_LOCATIONS_BY_COUNT_SQL = SNAPSHOT_CTE + """
SELECT State, City, CAST(count(*) AS BIGINT) AS Transactions
FROM snap WHERE State IS NOT NULL AND City IS NOT NULL GROUP BY State, City
ORDER BY 3 DESC, State ASC, City ASC LIMIT 5"""

TREND_BY_MONTH_SQL = SNAPSHOT_CTE + """
SELECT strftime(Date, '%Y-%m') AS Period, CAST(count(*) AS BIGINT) AS TotalTransactions,
       CAST(coalesce(sum(TransactionValue), 0.0) AS DOUBLE) AS TotalValue
FROM snap GROUP BY 1 ORDER BY 1"""

LOCATION_PRICE_STATS_SQL = SNAPSHOT_CTE + """
SELECT State, City, CAST(count(*) AS BIGINT) AS Sales,
       CAST(median(TransactionValue) AS DOUBLE) AS MedianPrice,
       CAST(avg(CASE WHEN TransactionValue IS NOT NULL AND LotArea > 0 AND has_details
                     THEN TransactionValue / LotArea END) AS DOUBLE) AS AvgPricePerSqft
FROM snap WHERE TransactionType = 'Sale' GROUP BY State, City"""

DASHBOARD_KPIS_SQL = SNAPSHOT_CTE + """
SELECT CAST(coalesce(sum(CASE WHEN TransactionType = 'Sale' THEN TransactionValue END), 0.0) AS DOUBLE)
         AS TotalSales,
       CAST(coalesce(sum(CommissionValue), 0.0) AS DOUBLE) AS TotalCommission,
       CAST(count(DISTINCT agent_id) AS BIGINT) AS ActiveAgents
FROM snap"""

TOP_PROPERTIES_BY_REVENUE_SQL = SNAPSHOT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, property_id ASC) AS BIGINT) AS Rank,
       property_id, Revenue, Transactions FROM (
  SELECT property_id, CAST(coalesce(sum(TransactionValue), 0.0) AS DOUBLE) AS Revenue,
         CAST(count(*) AS BIGINT) AS Transactions
  FROM snap WHERE property_id IS NOT NULL GROUP BY property_id
  ORDER BY Revenue DESC, property_id ASC LIMIT 10)"""

AGENT_COMMISSION_YOY_SQL = SNAPSHOT_CTE + """,
yearly AS (
  SELECT agent_id, CAST(year(Date) AS BIGINT) AS Year,
         CAST(coalesce(sum(CommissionValue), 0.0) AS DOUBLE) AS Commission
  FROM snap WHERE agent_id IS NOT NULL GROUP BY 1, 2)
SELECT y.agent_id, y.Year, y.Commission, p.Commission AS PrevCommission,
       y.Commission - p.Commission AS Change,
       CASE WHEN p.Commission <> 0 THEN 100 * (y.Commission - p.Commission) / p.Commission END
         AS ChangePct
FROM yearly y LEFT JOIN yearly p ON y.agent_id = p.agent_id AND p.Year = y.Year - 1"""

AGENT_PERFORMANCE_SQL = SNAPSHOT_CTE + """
SELECT *, CAST(rank() OVER (ORDER BY TotalValue DESC) AS BIGINT) AS ValueRank FROM (
  SELECT agent_id, CAST(count(*) AS BIGINT) AS Transactions,
         CAST(coalesce(sum(TransactionValue), 0.0) AS DOUBLE) AS TotalValue,
         CAST(coalesce(sum(CommissionValue), 0.0) AS DOUBLE) AS TotalCommission,
         CAST(avg(ClosingDays) AS DOUBLE) AS AvgClosingDays
  FROM snap WHERE agent_id IS NOT NULL GROUP BY agent_id)"""
