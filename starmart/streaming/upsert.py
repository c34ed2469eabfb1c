"""A stored table with one row per key that grows batch by batch.

Rows lie in ranges of their first key, a number of rows at most in each, so that rows
which arrive together mostly lie together.  A batch rewrites only the ranges its keys
fall into, and a range that gets too large is cut in two or more.  Each range is a folder
of its own.  A rewritten range goes to a folder that is not in use, and a small catalogue,
written last, says which folders count: a batch that fails half-way changes nothing, and
the folders it leaves behind, like those of replaced ranges, are written over by the next.
"""

from __future__ import annotations

import bisect
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.ordering import range_bucket
from starmart.session import discard, latest_slot, materialize, other_slot

PART, PLACE, RANGE, MERGE, NEW = "part", "_place", "_range", "_merge", "_new"


@dataclass(frozen=True)
class Part:
    """A range of keys from ``low`` to the next one's, and the folder that holds it."""

    low: float
    part: int
    rows: int


class KeyedTable:
    """``part_rows`` is how many rows a range holds at most, give or take; one task rewrites one range."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], part_rows: int = 1_000_000):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.part_rows = part_rows

    def parts(self) -> list[Part]:
        """The catalogue, one entry per range in key order; empty if nothing was written yet."""
        slot = latest_slot(self.spark, f"{self.path}/catalogue")
        rows = self.spark.read.parquet(slot).collect() if slot else []
        return sorted((Part(r["low"], r["part"], r["rows"]) for r in rows), key=lambda p: p.low)

    def _read(self, parts: Sequence[Part]) -> DataFrame | None:
        return self.spark.read.parquet(*[f"{self.path}/rows/{PART}={p.part}" for p in parts]).drop(MERGE) if parts else None

    def _place(self, df: DataFrame) -> Column:
        whole = dict(df.dtypes)[self.keys[0]] in ("bigint", "int")
        return F.coalesce((F.col(self.keys[0]) if whole else F.xxhash64(*self.keys)).cast("double"), F.lit(float("-inf")))

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame], stored: bool = False) -> tuple[DataFrame | None, DataFrame | None]:
        """Bring stored and new rows together in the ranges that the batch touches.

        ``combine`` gets both, in the columns of the batch and with ``_new`` to tell them apart,
        and returns one row per key.  It also gets and keeps ``part``, the same for all rows of
        a key.  Rows are dealt by it, so grouping by it and the key moves them no further.
        A batch that is ``stored`` can be read again at little cost, so it isn't written first.
        Returns the touched ranges as they were and as they are, None where there is nothing;
        what they were can be read until the next merge.
        """
        # Written first: a streaming batch may only be computed once.
        new = batch if stored else materialize(batch, "merge-batch")
        done = (lambda: None) if stored else (lambda: discard(new))
        known = self.parts() or [Part(float("-inf"), -1, 0)]
        lows = [p.low for p in known]
        into = lambda df, cuts: range_bucket(df, self._place(df), cuts[1:], RANGE)
        arriving = {r[RANGE]: r["count"] for r in into(new, lows).groupBy(RANGE).count().collect()}  # one entry per range
        if not arriving:
            done()
            return None, None
        touched = [known[i] for i in sorted(arriving)]
        before = self._read([p for p in touched if p.part >= 0])
        rows = new.withColumn(NEW, F.lit(True))
        if before is not None:
            rows = before.select(*new.columns).withColumn(NEW, F.lit(False)).unionByName(rows)

        ends = set(lows)
        full = {i: -(-2 * (known[i].rows + n) // self.part_rows) for i, n in arriving.items() if known[i].rows + n > self.part_rows}
        if full:
            most = max(full.values())
            shares = [i / most for i in range(1, most)]
            placed = into(rows.withColumn(PLACE, self._place(rows)), lows).where(F.col(RANGE).isin(list(full)))
            for r in placed.groupBy(RANGE).agg(F.percentile_approx(PLACE, shares, 10_000).alias("cuts")).collect():
                ends |= {c for c in r["cuts"][:: most // full[r[RANGE]]] if math.isfinite(c)}
        cuts = sorted(ends)

        used = {p.part for p in known}
        rewritten = {i for i, low in enumerate(cuts) if max(0, bisect.bisect_right(lows, low) - 1) in arriving}
        free = (n for n in range(len(used) + len(rewritten)) if n not in used)
        folders = {i: next(free) for i in sorted(rewritten)}
        number = time.time_ns()
        folder = F.lit([folders.get(i, -1) for i in range(len(cuts))])
        dealt = into(rows, cuts).withColumn(PART, folder[F.col(RANGE).cast("int")]).drop(RANGE).repartition(len(folders), PART)
        (
            combine(dealt).drop(NEW).withColumn(MERGE, F.lit(number))
            .write.partitionBy(PART).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{self.path}/rows")
        )
        # A range that lost all its rows has no new folder, and an old one of that number may be left.
        written = self.spark.read.parquet(f"{self.path}/rows").where(F.col(PART).isin(list(folders.values())) & (F.col(MERGE) == number))
        sizes = {r[PART]: r["count"] for r in written.groupBy(PART).count().collect()}
        rewritten_parts = [Part(cuts[i], n, sizes[n]) for i, n in folders.items() if n in sizes]
        kept = [p for i, p in enumerate(known) if i not in arriving and p.part >= 0]
        catalogue = self.spark.createDataFrame([(p.low, p.part, p.rows) for p in kept + rewritten_parts], "low double, part int, rows long")
        catalogue.coalesce(1).write.mode("overwrite").parquet(other_slot(self.spark, f"{self.path}/catalogue"))
        done()
        return before, self._read(rewritten_parts)

    def upsert(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Insert the batch's rows or replace those with the same key; a batch has each key once.

        A batch that is replayed replaces its own rows.
        """
        payload = [c for c in batch.columns if c not in self.keys]
        newest = lambda rows: rows.groupBy(PART, *self.keys).agg(F.max_by(F.struct(*payload), NEW).alias("_row")).select(
            PART, *[F.col(f"_row.{c}").alias(c) if c in payload else F.col(c) for c in batch.columns]
        )
        self.merge(batch, newest)

    def current(self) -> DataFrame:
        """One row per key."""
        rows = self._read(self.parts())
        if rows is None:
            raise ValueError(f"nothing written to {self.path} yet")
        return rows
