"""Landing, fill, activity and feed results written once more as plain SQL
(DuckDB dialect) over views named after the source tables.

Like ``star_sql``, these statements state what the DataFrame jobs return, so
tests can compare the two on small tables.
"""

from __future__ import annotations

from starmart.sources.schemas import RELATIONS, SOURCE_TABLES, TABLES


def _date(col: str) -> str:
    """SQL for the month/day/four-digit-year parse used throughout."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({col}, '%m/%d/%Y')::DATE END)"
    )


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


NORMALIZE_ZIP_SQL = r"""
SELECT address_id,
       CASE WHEN regexp_full_match(zip_code, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(CAST(round_even(CAST(zip_code AS DOUBLE), 0) AS BIGINT) AS VARCHAR)
            ELSE '0' END AS ZipCode
FROM address"""

UNION_TRANSACTIONS_SQL = f"""
SELECT 'Sale' AS TransactionType, sale_id AS SourceID, property_id, client_id, commission_id,
       {_date('sale_date')} AS Date, sale_amount AS Amount
FROM (SELECT DISTINCT * FROM sale)
UNION ALL
SELECT 'Rent', rent_id, property_id, client_id, commission_id, {_date('agreement_date')}, rent_amount
FROM (SELECT DISTINCT * FROM rent)"""

PROPERTY_ACTIVITY_SQL = f"""
WITH v AS (
  SELECT property_id, count(*) AS nv, max({_date('visit_date')}) AS last_visit
  FROM (SELECT DISTINCT * FROM visit) WHERE property_id IS NOT NULL GROUP BY property_id),
m AS (
  SELECT property_id, CAST(trunc(sum(CAST(cost AS DECIMAL(38, 6)))) AS BIGINT) AS cost
  FROM (SELECT DISTINCT * FROM maintenance) WHERE property_id IS NOT NULL GROUP BY property_id)
SELECT p.property_id, CAST(coalesce(v.nv, 0) AS BIGINT) AS NumVisits, v.last_visit AS LastVisit,
       CAST(coalesce(m.cost, 0) AS BIGINT) AS MaintenanceExp
FROM (SELECT DISTINCT property_id FROM property WHERE property_id IS NOT NULL) p
LEFT JOIN v USING (property_id) LEFT JOIN m USING (property_id)"""

DIM_PROPERTY_DETAILS_SQL = """
SELECT feature_id AS PropertyDetailsID,
       coalesce(lot_area_sqft, 0) AS LotArea, coalesce(no_bedrooms, 0) AS Bedrooms,
       coalesce(no_bathrooms, 0) AS Bathrooms, coalesce(no_kitchens, 0) AS Kitchens,
       coalesce(no_floors, 0) AS Floors, coalesce(parking_area_sqft, 0) AS ParkingArea,
       2025 - coalesce(year_built, 0) AS BuiltSince,
       CASE WHEN coalesce(condition_rating, 0) BETWEEN 0 AND 3 THEN 'Poor'
            WHEN coalesce(condition_rating, 0) > 3 AND coalesce(condition_rating, 0) <= 7 THEN 'Average'
            WHEN coalesce(condition_rating, 0) > 7 AND coalesce(condition_rating, 0) <= 10 THEN 'Excellent'
       END AS Condition
FROM features"""

VISIT_SESSIONS_SQL = f"""
WITH v AS (
  SELECT DISTINCT visit_id, client_id, property_id, {_date('visit_date')} AS d FROM visit),
k AS (SELECT * FROM v WHERE client_id IS NOT NULL AND d IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(d) OVER w IS NULL OR d - lag(d) OVER w > 14 THEN 1 ELSE 0 END AS s
  FROM k WINDOW w AS (PARTITION BY client_id ORDER BY d, visit_id)),
n AS (
  SELECT *, sum(s) OVER (PARTITION BY client_id ORDER BY d, visit_id ROWS UNBOUNDED PRECEDING) AS sess
  FROM g)
SELECT client_id, min(d) AS session_start, max(d) AS session_end, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(DISTINCT property_id) AS BIGINT) AS properties
FROM n GROUP BY client_id, sess"""

DROP_DUPLICATE_ROWS_SQL = _union([
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows_in, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS rows_out, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS removed"
    for t in SOURCE_TABLES
])

PARSE_DATE_COLUMNS_SQL = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count({_date(c)}) AS BIGINT) AS parsed, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {_date(c)} IS NULL) AS BIGINT) AS failed "
    f"FROM {t}"
    for t in SOURCE_TABLES for c in TABLES[t].date_columns
])

CHECK_UNIQUE_KEYS_SQL = _union([
    f"SELECT '{t}' AS table_name, '{TABLES[t].key}' AS key_column, {TABLES[t].key} AS key_value, "
    f"CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM {t}) "
    f"GROUP BY {TABLES[t].key} HAVING count(*) > 1"
    for t in SOURCE_TABLES
])

CHECK_FOREIGN_KEYS_SQL = _union([
    f"SELECT '{r.child}' AS child_table, '{r.column}' AS child_column, '{r.parent}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT {r.column}) AS BIGINT) AS orphan_keys "
    f"FROM (SELECT DISTINCT * FROM {r.child} c WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_key} = c.{r.column}))"
    for r in RELATIONS
])

_RANGE_RULES = [
    *[(t, c, "unparsable", f"{c} IS NOT NULL AND {_date(c)} IS NULL")
      for t in ("client", "agent", "owner", "features", "property", "maintenance", "visit",
                "commission", "sale", "rent")
      for c in TABLES[t].date_columns],
    ("property", "asking_amount", "negative", "asking_amount < 0"),
    ("sale", "sale_amount", "negative", "sale_amount < 0"),
    ("rent", "rent_amount", "negative", "rent_amount < 0"),
    ("maintenance", "cost", "negative", "cost < 0"),
    ("commission", "commission_amount", "negative", "commission_amount < 0"),
    ("commission", "commission_rate", "out_of_range", "commission_rate < 0 OR commission_rate > 100"),
    ("features", "condition_rating", "out_of_range", "condition_rating < 1 OR condition_rating > 10"),
    ("features", "year_built", "out_of_range", "year_built < 1800 OR year_built > 2025"),
    ("features", "lot_area_sqft", "not_positive", "lot_area_sqft <= 0"),
    ("rent", "rent_end_date", "end_before_start", f"{_date('rent_end_date')} < {_date('rent_start_date')}"),
]

CHECK_TYPES_AND_RANGES_SQL = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{rule}' AS rule, "
    f"CAST(count(*) FILTER (WHERE coalesce({pred}, false)) AS BIGINT) AS violations "
    f"FROM (SELECT DISTINCT * FROM {t})"
    for t, c, rule, pred in _RANGE_RULES
])

_COMMISSION_BASE_CTE = """
WITH sb AS (
  SELECT commission_id, sale_amount AS amt FROM (
    SELECT *, row_number() OVER (PARTITION BY commission_id
                                 ORDER BY sale_id, sale_amount IS NULL, sale_amount DESC) AS rn
    FROM (SELECT DISTINCT * FROM sale) WHERE commission_id IS NOT NULL) WHERE rn = 1),
rb AS (
  SELECT commission_id, rent_amount AS amt FROM (
    SELECT *, row_number() OVER (PARTITION BY commission_id
                                 ORDER BY rent_id, rent_amount IS NULL, rent_amount DESC) AS rn
    FROM (SELECT DISTINCT * FROM rent) WHERE commission_id IS NOT NULL) WHERE rn = 1),
base AS (
  SELECT c.commission_id, CASE WHEN sb.commission_id IS NOT NULL THEN sb.amt ELSE rb.amt END AS base
  FROM (SELECT DISTINCT commission_id FROM commission) c
  LEFT JOIN sb USING (commission_id) LEFT JOIN rb USING (commission_id))
"""

FILL_COMMISSION_RATE_SQL = _COMMISSION_BASE_CTE + """
SELECT c.commission_id,
       coalesce(c.commission_rate, CASE WHEN b.base <> 0 THEN c.commission_amount / b.base * 100 END)
         AS commission_rate,
       c.commission_amount, c.payment_method, c.payment_date
FROM (SELECT DISTINCT * FROM commission) c LEFT JOIN base b USING (commission_id)"""

FILL_COMMISSION_AMOUNT_SQL = _COMMISSION_BASE_CTE + """
SELECT c.commission_id, c.commission_rate,
       coalesce(c.commission_amount, b.base * c.commission_rate / 100) AS commission_amount,
       c.payment_method, c.payment_date
FROM (SELECT DISTINCT * FROM commission) c LEFT JOIN base b USING (commission_id)"""

_CURRENT_COMMISSION_CTE = f"""
WITH cc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY commission_id
      ORDER BY pd IS NULL, pd DESC, commission_amount IS NULL, commission_amount DESC,
               commission_rate DESC NULLS LAST, payment_method DESC NULLS LAST,
               payment_date DESC NULLS LAST) AS rn
    FROM (SELECT *, {_date('payment_date')} AS pd FROM (SELECT DISTINCT * FROM commission)))
  WHERE rn = 1)
"""

FILL_RENT_AMOUNT_SQL = _CURRENT_COMMISSION_CTE + """
SELECT r.rent_id, r.property_id, r.agreement_date, r.rent_start_date, r.rent_end_date,
       coalesce(r.rent_amount, CASE WHEN cc.commission_rate <> 0
                                    THEN cc.commission_amount / (cc.commission_rate / 100) END)
         AS rent_amount,
       r.client_id, r.commission_id, r.contract_id
FROM (SELECT DISTINCT * FROM rent) r LEFT JOIN cc USING (commission_id)"""

FILL_SALE_AMOUNT_SQL = _CURRENT_COMMISSION_CTE + """
SELECT s.sale_id, s.property_id, s.sale_date, s.client_id, s.commission_id,
       coalesce(s.sale_amount, CASE WHEN cc.commission_rate <> 0
                                    THEN cc.commission_amount / (cc.commission_rate / 100) END)
         AS sale_amount
FROM (SELECT DISTINCT * FROM sale) s LEFT JOIN cc USING (commission_id)"""

_FEATURES = ("lot_area_sqft", "no_bedrooms", "no_bathrooms", "no_kitchens", "no_floors",
             "parking_area_sqft", "year_built", "condition_rating")

MEDIAN_IMPUTE_FEATURES_SQL = "SELECT feature_id, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), (SELECT CAST(median({c}) AS DOUBLE) FROM features)) AS {c}"
    for c in _FEATURES
) + " FROM features"

_R = ", ".join(f"CAST({c} AS DOUBLE) AS c{i + 1}" for i, c in enumerate(_FEATURES))
_SQ = " + ".join(
    f"CASE WHEN r.c{i} IS NOT NULL AND d.c{i} IS NOT NULL THEN (r.c{i} - d.c{i}) * (r.c{i} - d.c{i}) ELSE 0 END"
    for i in range(9)
)
_M = " + ".join(f"CASE WHEN r.c{i} IS NOT NULL AND d.c{i} IS NOT NULL THEN 1 ELSE 0 END" for i in range(9))

KNN_IMPUTE_FEATURES_SQL = f"""
WITH f AS (SELECT feature_id, CAST(feature_id AS DOUBLE) AS c0, {_R} FROM features),
pairs AS (
  SELECT r.feature_id AS rid, d.feature_id AS did, ({_SQ}) AS sq, ({_M}) AS m,
         [{', '.join(f'r.c{i}' for i in range(1, 9))}] AS rv, [{', '.join(f'd.c{i}' for i in range(1, 9))}] AS dv
  FROM f r JOIN f d ON r.feature_id <> d.feature_id
  WHERE {' OR '.join(f'r.c{i} IS NULL' for i in range(1, 9))}),
cells AS (
  SELECT rid, did, sqrt(9.0 / m * sq) AS dist, i, dv[i] AS val
  FROM pairs, range(1, 9) t(i) WHERE rv[i] IS NULL AND dv[i] IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rid, i ORDER BY dist, did) AS rn FROM cells),
fills AS (SELECT rid, i, avg(val) AS v FROM ranked WHERE rn <= 5 GROUP BY rid, i)
SELECT f.feature_id, {', '.join(f'coalesce(f.c{i + 1}, f{i + 1}.v) AS {c}' for i, c in enumerate(_FEATURES))}
FROM f {' '.join(f'LEFT JOIN fills f{i} ON f{i}.rid = f.feature_id AND f{i}.i = {i}' for i in range(1, 9))}"""

UPSERT_LATEST_LISTINGS_SQL = f"""
WITH p AS (SELECT *, {_date('listing_date')} AS ld FROM (SELECT DISTINCT * FROM property))
SELECT property_id, """ + ", ".join(
    f"arg_max({c}, struct_pack(a := ld IS NOT NULL, b := coalesce(ld, DATE '0001-01-01'), c := {c})) "
    f"FILTER (WHERE {c} IS NOT NULL) AS {c}" if c != "listing_date" else "max(ld) AS listing_date"
    for c in TABLES["property"].columns[1:]
) + " FROM p GROUP BY property_id"

STREAM_DAILY_VISITS_SQL = f"""
SELECT property_id, d AS visit_date, CAST(count(*) AS BIGINT) AS visits
FROM (SELECT DISTINCT visit_id, property_id, {_date('visit_date')} AS d FROM visit)
WHERE property_id IS NOT NULL AND d IS NOT NULL GROUP BY property_id, d"""

STREAM_TRANSACTION_TREND_SQL = f"""
SELECT strftime(d, '%Y-%m') AS Period, t AS TransactionType, CAST(count(*) AS BIGINT) AS Transactions,
       CAST(coalesce(sum(amount), 0.0) AS DOUBLE) AS Value
FROM (
  SELECT 'Sale' AS t, {_date('sale_date')} AS d, sale_amount AS amount FROM (SELECT DISTINCT * FROM sale)
  UNION ALL
  SELECT 'Rent', {_date('agreement_date')}, rent_amount FROM (SELECT DISTINCT * FROM rent))
WHERE d IS NOT NULL GROUP BY 1, 2"""

STREAM_SALE_UPSERT_SQL = f"""
SELECT sale_id, property_id, sd AS sale_date, client_id, commission_id, sale_amount FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sale_id
    ORDER BY sd IS NULL, sd DESC, sale_amount IS NULL, sale_amount DESC,
             property_id DESC NULLS LAST, client_id DESC NULLS LAST,
             commission_id DESC NULLS LAST) AS rn
  FROM (SELECT *, {_date('sale_date')} AS sd FROM (SELECT DISTINCT * FROM sale)))
WHERE rn = 1"""

LAND_RAW_TABLES_SQL = _union([
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows_read, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_rows, "
    f"CAST((SELECT count(*) FROM (SELECT {TABLES[t].key} FROM (SELECT DISTINCT * FROM {t}) "
    f"GROUP BY {TABLES[t].key} HAVING count(*) > 1)) AS BIGINT) AS repeated_ids, "
    + (
        "CAST((SELECT " + " + ".join(
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_date(c)} IS NULL)" for c in TABLES[t].date_columns
        ) + f" FROM {t}) AS BIGINT)"
        if TABLES[t].date_columns else "CAST(0 AS BIGINT)"
    )
    + f" AS bad_dates, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS rows_written"
    for t in SOURCE_TABLES
])

APPROX_TOP_VISITED_PROPERTIES_SQL = """
WITH v AS (SELECT DISTINCT visit_id, property_id FROM visit WHERE property_id IS NOT NULL)
SELECT property_id, CAST(count(*) AS BIGINT) AS Visits FROM v GROUP BY property_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM v)"""

AGENT_LISTING_LOAD_SQL = f"""
WITH p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY property_id
      ORDER BY ld IS NULL, ld DESC, asking_amount IS NULL, asking_amount DESC,
               address_id DESC NULLS LAST, owner_id DESC NULLS LAST, agent_id DESC NULLS LAST,
               feature_id DESC NULLS LAST, listing_date DESC NULLS LAST, listing_type DESC NULLS LAST) AS rn
    FROM (SELECT *, {_date('listing_date')} AS ld FROM (SELECT DISTINCT * FROM property)))
  WHERE rn = 1),
v AS (SELECT property_id, count(*) AS nv FROM (SELECT DISTINCT * FROM visit)
      WHERE property_id IS NOT NULL GROUP BY property_id),
pv AS (SELECT p.agent_id, coalesce(v.nv, 0) AS nv FROM p LEFT JOIN v USING (property_id)),
tot AS (SELECT sum(nv) AS t FROM pv)
SELECT agent_id, CAST(count(*) AS BIGINT) AS Listings, CAST(sum(nv) AS BIGINT) AS Visits,
       CASE WHEN (SELECT t FROM tot) > 0 THEN 100.0 * sum(nv) / (SELECT t FROM tot) END AS VisitShare
FROM pv WHERE agent_id IS NOT NULL GROUP BY agent_id"""
