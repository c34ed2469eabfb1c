"""Lattice hashing against brute force on small built vectors."""

import itertools

import numpy as np

from starmart.llm import lattice_dedup as lattice

SCHEMA = "vec_id long, embedding array<float>, label int, key string, core int"


def brute_force(rows, cosine):
    """Links and components of (id, vector, label) rows, pair by pair."""
    sound = lambda v: v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v)
    links, group = [0] * len(rows), [r[0] for r in rows]
    near = []
    for i, j in itertools.combinations(range(len(rows)), 2):
        (_, a, la), (_, b, lb) = rows[i], rows[j]
        if la is None or la != lb or not sound(a) or not sound(b) or len(a) != len(b):
            continue
        a, b = np.float32(a).astype(float), np.float32(b).astype(float)
        if a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= cosine:
            near.append((i, j))
            links[i], links[j] = links[i] + 1, links[j] + 1
    for _ in rows:
        for i, j in near:
            group[i] = group[j] = min(group[i], group[j])
    return sorted((r[0], n, g, r[0] == g) for r, n, g in zip(rows, links, group))


def test_links_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows, width = [], 24
    crowd = rng.normal(size=width)
    for i in range(150):  # a crowd of near copies, some further off
        rows.append((i, (crowd + rng.normal(size=width) * rng.choice([0.1, 0.25, 0.4])).tolist(), 1))
    for i in range(60):
        v = rng.normal(size=width)
        rows += [(1000 + 3 * i, v.tolist(), i % 4), (1001 + 3 * i, (5 * v).tolist(), i % 4), (1002 + 3 * i, (v + 0.2 * rng.normal(size=width)).tolist(), i % 5)]
    same = rng.normal(size=width).tolist()
    rows += [(2000 + i, same, 2) for i in range(20)]  # exact copies
    rows += [(3000, None, 1), (3001, [0.0] * width, 1), (3002, [float("nan")] + [1.0] * (width - 1), 1), (3003, [None] + [1.0] * (width - 1), 1)]
    rows += [(3004, same, None), (3005, same[:8], 2), (3006, same[:8], 2), (3007, [], 2), (3008, [float("inf")] * width, 2), (-5, same, 2)]
    found = lattice.near_duplicate_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), 0.93, recall=0.999999)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 0.93)


def test_repeated_and_missing_rows(spark):
    rows = [(1, [1.0, 2.0], 0, "", 0)] * 2 + [(None, [1.0, 2.0], 0, "", 0), (2, [2.0, 1.0], 0, "", 0)]
    found = lattice.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), 0.93).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 1, 1, True), (1, 1, 1, True), (None, 0, None, False), (2, 0, 2, True)], key=str)
    assert lattice.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(6)
    points = rng.normal(size=(2000, 8)) * 2
    near = lattice.nearest_lattice_point(points)
    doubled = 2 * near
    assert (doubled == np.rint(doubled)).all() and (near.sum(axis=1) % 2 == 0).all()
    assert (np.ptp(doubled % 2, axis=1) == 0).all()
    off = ((points - near) ** 2).sum(axis=1)
    for step in lattice.ROOTS:
        assert (off <= ((points - near - step) ** 2).sum(axis=1) + 1e-9).all()


def test_pairs_at_the_threshold_are_found():
    """The number of tables holds what it promises in another dimension than it was measured in."""
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = np.zeros(len(a), dtype=bool)
    for number in range(lattice.tables_needed(0.93, 2, 0.99)):
        table = lattice.LatticeTable(64, 2, number)
        x, y = table.keys(a), table.keys(b)
        met |= ((x == y[:, :1]) | (y == x[:, :1])).any(axis=1)
    assert met.mean() > 0.97


def test_counts_of_blocks():
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    base = rng.normal(size=16)
    for spread in (0.01, 0.2, 0.5):
        a, b = unit(base + spread * rng.normal(size=(40, 16))), unit(base + spread * rng.normal(size=(30, 16)))
        ca, cb = rng.integers(1, 4, 40), rng.integers(1, 4, 30)
        near = a @ b.T >= 0.93
        x, y = lattice.count_links(a, b, ca, cb, 0.93)
        assert (x == near @ cb).all() and (y == ca @ near).all()
