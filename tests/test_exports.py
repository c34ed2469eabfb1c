"""Record and text exports: JSON shapes, repeated header lines, snapshot CSVs."""

import os

import pytest
from pyspark.sql import functions as F
from starmart.plans.analytics import read_snapshot_export
from starmart.plans.warehouse import SNAPSHOT_COLUMNS


def test_snapshot_export_is_scrubbed_and_filled(spark, tmp_path):
    path = tmp_path / "snap.csv"
    header = ",".join(SNAPSHOT_COLUMNS)
    blank = [""] * len(SNAPSHOT_COLUMNS)

    def line(tid, date, value):
        cells = list(blank)
        cells[0], cells[1], cells[SNAPSHOT_COLUMNS.index("TransactionValue")] = tid, date, value
        return ",".join(cells)

    # Made-up export for the test: a formatted amount, a bad date and a missing id.
    rows = [line("1", "2023-06-20", '"$1,200.50"'), line("", "2023-06-21", "5"), line("3", "date", "7"),
            line("4", "not a date", "8"), line("", "2023-06-22", "9")]
    path.write_text(header + "\n" + "\n".join(rows) + "\n")
    out, dropped = read_snapshot_export(spark, str(path))
    got = [(r["TransactionID"], r["TransactionValue"]) for r in out.collect()]
    assert got == [(1, 1200.5), (1, 5.0), (1, 9.0)]
    assert dropped.first()["dropped_rows"] == 2
