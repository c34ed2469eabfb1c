"""Sinks: Parquet tables, single CSV exports and JDBC tables.

Writes replace earlier output (mode overwrite), so rerunning a job after a
failure never doubles rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write (replace) a Parquet table; optionally partitioned by columns."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv_export(df: DataFrame, path: str) -> str:
    """Replace a CSV export with header, as one file in the folder ``path``.

    Exports are report-sized or meant for desktop tools; ``coalesce(1)`` keeps a
    single part file without a shuffle.  Text is written as is (surrounding
    spaces kept), dates ISO, timestamps with seconds.
    """
    (
        df.coalesce(1).write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )
    return path


def write_jdbc_tables(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> list[str]:
    """Replace each table in a relational database under its lower-case name.

    Connection settings (url, user, password, driver) come from the caller.
    Each table is written by its own partitions in parallel; ``num_partitions``
    caps concurrent connections.
    """
    props = dict(properties or {})
    written = []
    for name, df in tables.items():
        target = name.lower()
        out = df.coalesce(num_partitions) if num_partitions else df
        out.write.mode("overwrite").option("truncate", False).jdbc(url, target, properties=props)
        written.append(target)
    return written
