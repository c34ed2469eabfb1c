"""Reading the source tables with their declared schemas.

Every reader returns lazy DataFrames whose columns and types match
``schemas.TABLES``; a missing table or column is an error at read time, not a
silent column of NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import to_number
from starmart.sources.schemas import SOURCE_TABLES, TABLES, TableSpec

# Text tokens that text exports use for "no value"; they become NULL when text
# files are typed (Parquet and JDBC sources carry real NULLs).  Words such as
# "N/A" stay as text: they are values of their own for the cleaning rules.
MISSING_TOKENS = ("", "NULL", "null", "None")


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, spec: TableSpec, strict: bool = True) -> DataFrame:
    """Select the declared columns in order, typed as declared.

    Column names match case-insensitively.  Text columns are typed with the safe
    number parser, so junk becomes NULL instead of failing the job.  With
    ``strict`` a missing column raises; otherwise it is added as NULL.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in spec.schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            if strict:
                raise ValueError(f"table {spec.name!r} has no column {field.name!r}")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        actual = df.schema[src].dataType
        if actual == field.dataType:
            cols.append(F.col(src).alias(field.name))
        elif field.dataType.typeName() in ("long", "integer"):
            cols.append(to_number(F.col(src), as_int=True).alias(field.name))
        elif field.dataType.typeName() == "double":
            cols.append(to_number(F.col(src)).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(cols)


def null_missing_tokens(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Turn missing-value tokens in text columns into NULL."""
    tokens = list(tokens)
    return df.select(
        [
            F.when(F.col(c).isin(tokens), None).otherwise(F.col(c)).alias(c)
            if t == "string" else F.col(c)
            for c, t in df.dtypes
        ]
    )


def read_table(
    spark: SparkSession, base: str, name: str, fmt: str = "parquet", strict: bool = True
) -> DataFrame:
    """Read ``<base>/<name>.<fmt>`` and conform it to the declared schema."""
    spec = TABLES[name]
    path = table_path(base, name, fmt)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = null_missing_tokens(
            spark.read.option("header", True).option("inferSchema", False).csv(path)
        )
    elif fmt == "json":
        raw = spark.read.option("multiLine", True).option("primitivesAsString", True).json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, spec, strict=strict)


def read_tables(
    spark: SparkSession,
    base: str,
    names: Iterable[str] = SOURCE_TABLES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, name, fmt) for name in names}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one source table from a relational database, conformed.

    With a numeric ``partition_column`` (normally the table's id) and bounds,
    the read is split into ``num_partitions`` range queries run in parallel
    instead of one connection pulling the whole table.  Connection settings
    come from the caller.
    """
    props = dict(properties or {})
    reader = spark.read
    if partition_column and lower_bound is not None and upper_bound is not None and num_partitions:
        raw = reader.jdbc(
            url, name, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=props,
        )
    else:
        raw = reader.jdbc(url, name, properties=props)
    return conform(raw, TABLES[name])


def ingest_tables(
    spark: SparkSession,
    mode: str,
    csv_dir: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
    json_dir: str | None = None,
    names: Iterable[str] = SOURCE_TABLES,
) -> dict[str, DataFrame]:
    """Source tables from CSV exports ('csv'), a database ('db') or both
    ('hybrid', optionally with JSON record exports), combined per table."""
    from starmart.sources.exports import ingest_sources, read_json_records

    names = list(names)
    if mode not in ("csv", "db", "hybrid"):
        raise ValueError("mode must be 'csv', 'db' or 'hybrid'")
    parts: dict[str, dict[str, DataFrame]] = {}
    if mode in ("csv", "hybrid"):
        if not csv_dir:
            raise ValueError("csv mode needs csv_dir")
        parts["csv"] = {n: read_table(spark, csv_dir, n, fmt="csv") for n in names}
    if mode in ("db", "hybrid"):
        if not jdbc_url:
            raise ValueError("db mode needs jdbc_url")
        parts["db"] = {n: read_jdbc_table(spark, jdbc_url, n, jdbc_properties) for n in names}
    if mode == "hybrid" and json_dir:
        parts["api"] = read_json_records(spark, json_dir, names)
    return ingest_sources(parts, names)
