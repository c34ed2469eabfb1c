"""Numbering, keys, forward fill and ranking without single-task windows."""

from pyspark.sql import functions as F

from starmart.operators.ordering import (
    forward_fill, rank_descending, sequence_ids, surrogate_keys,
)


def test_sequence_ids_are_gapless_and_ordered(spark):
    rows = [(k, i) for k in (0, 1) for i in range(1, 2000, 3)]
    df = spark.createDataFrame(rows, "kind long, id long").repartition(7)
    out = sequence_ids(df, ["kind", "id"], "n", n_buckets=5).orderBy("n").collect()
    assert [r["n"] for r in out] == list(range(1, len(rows) + 1))
    assert [(r["kind"], r["id"]) for r in out] == sorted(rows)


def test_surrogate_keys_group_on_columns(spark):
    df = spark.createDataFrame([("a_b", "c"), ("a", "b_c"), ("a_b", "c"), (None, "c"), (None, "c")], "x string, y string")
    keys = surrogate_keys(df, ["x", "y"], "k", n_buckets=3).collect()
    assert sorted(r["k"] for r in keys) == [1, 2, 3]


def test_forward_fill_across_segments(spark):
    rows = [("f", 0, 0, None), ("f", 0, 1, 1), ("f", 1, 2, None), ("f", 1, 3, None), ("f", 2, 4, 4), ("f", 2, 5, None)]
    df = spark.createDataFrame(rows, "file string, block long, pos long, v long").repartition(3)
    out = forward_fill(df, "v", ["file", "block"], "pos").orderBy("pos").collect()
    assert [r["v"] for r in out] == [None, 1, 1, 1, 4, 4]


def test_rank_descending_matches_sql_rank(spark):
    vals = [5.0, 3.0, 5.0, 1.0, 9.0, 3.0, 3.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    got = {r["id"]: r["r"] for r in rank_descending(df, "v", "r", n_buckets=3).collect()}
    want = {i: 1 + sum(1 for w in vals if w > v) for i, v in enumerate(vals)}
    assert got == want


def test_numbering_and_ranking_with_skewed_values(spark):
    # One huge outlier next to many small, clustered values.
    ids = list(range(1, 500)) + [10**12]
    df = spark.createDataFrame([(0, i) for i in ids], "kind long, id long")
    out = sequence_ids(df, ["kind", "id"], "n", n_buckets=8).orderBy("n").collect()
    assert [r["id"] for r in out] == sorted(ids)
    assert [r["n"] for r in out] == list(range(1, len(ids) + 1))
    vals = [float(i % 7) for i in range(300)] + [1e15]
    vdf = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    got = {r["id"]: r["r"] for r in rank_descending(vdf, "v", "r", n_buckets=8).collect()}
    assert got == {i: 1 + sum(1 for w in vals if w > v) for i, v in enumerate(vals)}
