"""Row-level cleaning: header rows, exact copies, repeated ids, unions.

All operators are DataFrame -> DataFrame and aggregate with partial (map-side)
combining, so a key that holds a large share of the rows does not land whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_us_date
from starmart.sources.schemas import TableSpec


def drop_header_rows(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Drop rows that repeat the header line, as found in concatenated text exports.

    A row is a header row when every cell, trimmed and lower-cased, equals one of
    the column names.  A NULL cell keeps the row.
    """
    names = [n.lower() for n in (names or df.columns)]
    cells = F.array(*[F.col(c).cast("string") for c in df.columns])
    is_header = F.forall(
        cells, lambda x: F.coalesce(F.lower(F.trim(x)).isin(names), F.lit(False))
    )
    return df.where(~is_header)


def drop_duplicate_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Remove exact copies.  With ``key``, rows sharing the key are known to be
    copies, so only the key is shuffled and compared."""
    return df.dropDuplicates([key]) if key else df.dropDuplicates()


def duplicate_counts(df: DataFrame, key: str | None = None) -> DataFrame:
    """One row: rows_in, rows_out (distinct rows, NULLs equal) in a single pass."""
    group = [key] if key else df.columns
    return (
        df.groupBy(*group).count()
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows_in"),
            F.count(F.lit(1)).cast("long").alias("rows_out"),
        )
    )


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column], dealt_by: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order`` tuple.

    ``dealt_by`` names columns by which rows were repartitioned and that are the same for
    all rows of a key; they spare another shuffle.

    Each element of ``order`` ranks NULL lowest.  Remaining columns break
    remaining ties so the result never depends on row order.  Implemented as a
    hash aggregate of ``max(struct)``, which combines map-side.
    """
    rank = []
    for i, o in enumerate(order):
        rank += [o.isNotNull().alias(f"_o{i}n"), o.alias(f"_o{i}")]
    payload = [F.col(c) for c in df.columns if c not in (key, *dealt_by)]
    best = F.max(F.struct(*rank, F.struct(*payload).alias("_row")))
    return (
        df.groupBy(*dealt_by, key)
        .agg(best.alias("_best"))
        .select(*dealt_by, key, "_best._row.*")
        .select(df.columns)
    )


def current_rows(df: DataFrame, spec: TableSpec, dealt_by: Sequence[str] = ()) -> DataFrame:
    """The current rows of a source table: exact copies dropped and, for tables
    whose ids repeat with new values, the latest row per id (latest date, NULL
    oldest, then the larger amount).  ``dealt_by`` is as in ``latest_per_key``."""
    if spec.copies_share_key:
        return df.dropDuplicates([*dealt_by, spec.key])
    if spec.latest_by:
        date_col, amount_col = spec.latest_by
        return latest_per_key(df, spec.key, [parse_us_date(date_col), F.col(amount_col)], dealt_by)
    return df.dropDuplicates()


def repeated_ids(df: DataFrame, key: str) -> DataFrame:
    """Ids carried by two or more distinct rows: key_value, rows."""
    return (
        df.dropDuplicates()
        .groupBy(key).count()
        .where(F.col("count") > 1)
        .select(F.col(key).alias("key_value"), F.col("count").cast("long").alias("rows"))
    )


def combine_sources(*parts: DataFrame | None) -> DataFrame:
    """Union copies of one table from several sources by column name, dropping
    exact duplicates.  Absent (None) parts are skipped; columns missing from a
    part are filled with NULL."""
    present = [p for p in parts if p is not None]
    if not present:
        raise ValueError("no source parts to combine")
    out = present[0]
    for p in present[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.dropDuplicates()
