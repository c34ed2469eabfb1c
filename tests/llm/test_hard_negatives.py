"""Hard negatives against brute force with Python integers."""

import math

import numpy as np
import pytest

from starmart.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<double>, label int, id string, block int"


def brute_force(rows, is_anchor):
    sound = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
             if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor in filter(is_anchor, sound):
        v, label = sound[anchor]
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, (w, other) in sound.items() if i != anchor and len(w) == len(v))
        positives = [(-s, i) for s, i, other in scored if other == label][:5]
        for score, positive in positives:
            near = [(-s, i) for s, i, other in scored if other != label and 80 * score <= -100 * s <= 100 * score][:5]
            found += [(anchor, positive, n + 1, i, score, s) for n, (s, i) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("size, block", [(1.0, 8192), (1.0, 64), (1e6, 64)])
def test_matches_brute_force(spark, monkeypatch, size, block):
    monkeypatch.setattr(hard, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard, "ANCHOR_BATCH", 16)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(6, 10))
    rows = []
    for i in range(400):
        v = (centres[i % 6] + 0.6 * rng.normal(size=10)) * size
        rows.append((i, v.tolist(), int(rng.integers(4)) if i % 3 else i % 6))
    rows += [(1000 + i, [0.5 * size] * 10, i % 2) for i in range(40)]  # ties
    rows += [(2000, None, 1), (2001, [None] * 10, 1), (2002, [float("nan")] * 10, 1), (2003, [1.0] * 10, None), (2010, [], 1)]
    rows += [(2020 + i, [1.0 + i, 2.0], i % 2) for i in range(10)] + [(2040, [0.0] * 10, 1), (2050, [-1.0] * 10, 77)]
    found = hard.mine_hard_negatives(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), "vec_id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 10 == 0)


def test_repeated_missing_and_no_rows(spark):
    rows = [(10, [1.0, 1.0], 0), (1, [1.0, 1.0], 0), (2, [1.0, 0.9], 1)]
    odd = [(*r, "", 0) for r in rows * 2] + [(None, [1.0, 1.0], 1, "", 0), (3, [1e300, 1.0], 1, "", 0)]
    found = hard.mine_hard_negatives(spark.createDataFrame(odd, SCHEMA), "vec_id = 10")
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i == 10)
    assert hard.mine_hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id = 10").count() == 0


def test_summaries_bound_every_score():
    rng = np.random.default_rng(10)
    a, b = rng.integers(-300, 300, (20, 30)), rng.integers(-300, 300, (50, 30)) + 40
    for segments in (1, 4, 7, 30):
        low, high = hard._bounds(hard.summarize(a, segments), hard.summarize(b, segments))
        assert (low <= a @ b.T + 1e-6).all() and (a @ b.T <= high + 1e-6).all()
    assert np.allclose(low, a @ b.T) and np.allclose(high, a @ b.T)
