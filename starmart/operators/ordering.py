"""Order-dependent operators without a single-task global window.

A window with no PARTITION BY runs in one task.  These operators instead split
the order into buckets that are contiguous in that order, number or fill rows
inside each bucket with a partitioned window, and fix up with a small table of
per-bucket offsets (one row per bucket, so its size is bounded by the bucket
count we choose, never by the data).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shuffle_partitions

_BUCKET = "_bucket"


def _bucket_count(df: DataFrame, n_buckets: int | None) -> int:
    if n_buckets:
        return max(1, int(n_buckets))
    return 4 * shuffle_partitions(df.sparkSession)


def range_bucket(df: DataFrame, value: Column, cuts: Sequence[float], out: str) -> DataFrame:
    """Number of ``cuts`` at or below each value, found by binary search, as a long.

    Missing values get one more than the largest number.
    """
    splits = [float("-inf"), *sorted({float(c) for c in cuts}), float("inf")]
    if len(splits) == 2:
        return df.withColumn(out, value.isNull().cast("long"))
    search = Bucketizer(splits=splits, inputCol="_cut_value", outputCol=out, handleInvalid="keep")
    return search.transform(df.withColumn("_cut_value", value.cast("double"))).withColumn(out, F.col(out).cast("long")).drop("_cut_value")


def _number_within_buckets(
    df: DataFrame, bucket: Column, order_by: Sequence[Column], out: str
) -> DataFrame:
    """Gapless 1..n in (bucket, order_by) order."""
    tagged = df.withColumn(_BUCKET, bucket)
    within = tagged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order_by))
    )
    # One row per bucket: the offset is the number of rows in earlier buckets.
    # The window below sees only that tiny table.
    offsets = (
        tagged.groupBy(_BUCKET).count()
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("count").over(
                    Window.orderBy(F.col(_BUCKET).asc_nulls_first())
                    .rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(F.col(_BUCKET).alias("_ob"), "_offset")
    )
    return (
        within.join(F.broadcast(offsets), F.col(_BUCKET).eqNullSafe(F.col("_ob")))
        .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop(_BUCKET, "_ob", "_offset", "_rn")
    )


def sequence_ids(
    df: DataFrame,
    order_by: Sequence[str],
    out: str,
    n_buckets: int | None = None,
) -> DataFrame:
    """Number rows 1..n without gaps in the order of ``order_by``.

    The leading order columns are small ranks (such as 0 for sales, 1 for
    rents) and the last is a long id.  Rows are split into buckets that are
    contiguous in that order: per rank, the id range is cut at approximate
    quantiles of the ids (one mergeable-sketch aggregate), so buckets hold
    similar numbers of rows whatever the id distribution.  Each bucket is then
    numbered by a partitioned window and offset by the sizes of the buckets
    before it.
    """
    n = _bucket_count(df, n_buckets)
    id_col = order_by[-1]
    lead = list(order_by[:-1])
    probs = [i / n for i in range(1, n)]
    cuts_by_rank = {
        tuple(r[c] for c in lead): sorted(set(r["_q"] or []))
        for r in df.groupBy(*lead).agg(F.percentile_approx(id_col, probs, 10_000).alias("_q")).collect()
    }

    bucket = F.lit(None).cast("long")
    found = []
    for i, (rank_values, cuts) in enumerate(cuts_by_rank.items()):
        shift = F.lit(0).cast("long")
        match = F.lit(True)
        for c, v in zip(lead, rank_values):
            shift = shift * F.lit(n + 1) + F.lit(v if v is not None else 0).cast("long")
            match = match & F.col(c).eqNullSafe(F.lit(v))
        found.append(f"_range{i}")
        df = range_bucket(df, F.when(match, F.col(id_col)), cuts, found[-1])
        bucket = F.when(match, shift * F.lit(n + 1) + F.col(found[-1])).otherwise(bucket)
    df = df.withColumn(_BUCKET, bucket).drop(*found)
    bucket = F.col(_BUCKET)
    return _number_within_buckets(
        df, bucket, [F.col(c).asc_nulls_first() for c in order_by], out
    )


def surrogate_keys(
    df: DataFrame, attrs: Sequence[str], out: str, n_buckets: int | None = None
) -> DataFrame:
    """Distinct attribute tuples numbered 1..n without gaps.

    Tuples are grouped on the columns themselves (NULLs equal, no string
    concatenation), spread over hash buckets and numbered inside each bucket in
    attribute order, so the numbering is deterministic for a bucket count.
    """
    n = _bucket_count(df, n_buckets)
    distinct = df.select(*attrs).dropDuplicates()
    bucket = F.pmod(F.xxhash64(*[F.col(a) for a in attrs]), F.lit(n))
    numbered = _number_within_buckets(
        distinct, bucket, [F.col(a).asc_nulls_first() for a in attrs], out
    )
    return numbered.select(out, *attrs)


def extend_keys(known: DataFrame | None, df: DataFrame, attrs: Sequence[str], out: str) -> DataFrame:
    """Known attribute tuples with the keys they have, and new ones numbered after them."""
    if known is None:
        return surrogate_keys(df, attrs, out)
    tuples = df.select(*attrs).distinct().alias("n")
    same = reduce(lambda a, b: a & b, [F.col(f"n.{a}").eqNullSafe(F.col(f"k.{a}")) for a in attrs])
    last = known.agg(F.max(out)).first()[0] or 0
    added = surrogate_keys(tuples.join(known.alias("k"), same, "left_anti"), attrs, out)
    return known.select(out, *attrs).union(added.withColumn(out, F.col(out) + last))


def attach_keys(
    df: DataFrame, keys: DataFrame, attrs: Sequence[str], out: str
) -> DataFrame:
    """Join the surrogate key of each row's attribute tuple (NULLs equal)."""
    k = keys.select(out, *[F.col(a).alias(f"_k_{a}") for a in attrs])
    cond = None
    for a in attrs:
        c = F.col(a).eqNullSafe(F.col(f"_k_{a}"))
        cond = c if cond is None else cond & c
    return df.join(k, cond, "left").drop(*[f"_k_{a}" for a in attrs])


def forward_fill(
    df: DataFrame, col: str, segment: Sequence[str], position: str
) -> DataFrame:
    """Carry the last non-NULL ``col`` down in (segment..., position) order.

    Rows are filled inside each segment (for example one file split) with a
    partitioned window; a segment that starts with NULLs takes the last value of
    the nearest earlier segment that has one.  Leading NULLs of the whole order
    stay NULL.
    """
    seg_order = [F.col(s).asc_nulls_first() for s in segment]
    w = (
        Window.partitionBy(*segment).orderBy(F.col(position))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = df.withColumn("_ff", F.last(F.col(col), ignorenulls=True).over(w))
    # Last non-NULL value per segment, then carried across segments on the small
    # per-segment table.
    last_per_segment = (
        df.where(F.col(col).isNotNull())
        .groupBy(*segment)
        .agg(F.max_by(F.col(col), F.col(position)).alias("_seg_last"))
    )
    all_segments = df.select(*segment).distinct()
    carry = (
        all_segments.join(last_per_segment, list(segment), "left")
        .withColumn(
            "_carry",
            F.last("_seg_last", ignorenulls=True).over(
                Window.orderBy(*seg_order).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(*segment, "_carry")
    )
    out = filled.join(F.broadcast(carry), list(segment), "left")
    return out.withColumn(col, F.coalesce(F.col("_ff"), F.col("_carry"))).drop("_ff", "_carry")


def rank_descending(df: DataFrame, value: str, out: str, n_buckets: int | None = None) -> DataFrame:
    """SQL ``RANK() OVER (ORDER BY value DESC)`` without a single-task window.

    Rank = 1 + number of rows with a larger value, so ties share a rank.  Rows are
    first counted per distinct value; distinct values are cut into ranges at
    approximate quantiles (so ranges hold similar numbers of values however the
    values are spread), the running count of larger values is taken inside each
    range, and offset by the totals of the ranges above it (a table of one row
    per range).  NULL values get a NULL rank.
    """
    n = _bucket_count(df, n_buckets)
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    probs = [i / n for i in range(1, n)]
    cuts = counts.agg(F.percentile_approx(F.col(value).cast("double"), probs, 10_000).alias("q")).first()["q"]
    if cuts is None:
        return df.withColumn(out, F.lit(None).cast("long"))
    cuts = sorted(set(cuts))
    # Descending ranges: values at or above the highest cut come first.
    tagged = range_bucket(counts, F.col(value), cuts, _BUCKET).withColumn(_BUCKET, F.lit(len(cuts)) - F.col(_BUCKET))
    larger_in_bucket = F.coalesce(
        F.sum("_c").over(
            Window.partitionBy(_BUCKET).orderBy(F.col(value).desc())
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    within = tagged.withColumn("_before", larger_in_bucket)
    offsets = (
        tagged.groupBy(_BUCKET).agg(F.sum("_c").alias("_bt"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_bt").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(F.col(_BUCKET).alias("_ob"), "_offset")
    )
    ranks = within.join(F.broadcast(offsets), F.col(_BUCKET) == F.col("_ob")).select(
        F.col(value).alias("_rank_value"),
        (F.col("_offset") + F.col("_before") + 1).cast("long").alias(out),
    )
    return df.join(ranks, F.col(value) == F.col("_rank_value"), "left").drop("_rank_value")
