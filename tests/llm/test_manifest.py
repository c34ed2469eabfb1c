"""The Merkle manifest against a plain recursion over sorted lists."""

import hashlib
from collections import defaultdict

import numpy as np

from starmart.llm.manifest import build_manifest, verify_rows

SCHEMA = "doc_id long, source string, text string, grp string, hash int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def tree(hashes):
    """The top of a list of hashes, and for each one the siblings on its way up."""
    ways, spans = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        above, wider = [], []
        for i in range(0, len(hashes), 16):
            run = hashes[i : i + 16]
            for j in range(len(run)):
                for member in spans[i + j]:
                    ways[member].append((run[:j], run[j + 1 :]))
            above.append(digest(*run))
            wider.append(sum(spans[i : i + 16], []))
        hashes, spans = above, wider
    return hashes[0], ways


def expected(rows):
    groups = defaultdict(dict)
    for row in rows:
        if row[0] is not None:
            groups[row[1]][row[0]] = min(leaf(row), groups[row[1]].get(row[0], "~"))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: tree([groups[g][i] for i in sorted(groups[g])]) for g in order}
    root, upper = tree([tops[g][0] for g in order])
    return {
        (g, i): (groups[g][i], tops[g][0], root, digest(*[h for left, right in tops[g][1][n] + upper[k] for h in left + right]))
        for k, g in enumerate(order) for n, i in enumerate(sorted(groups[g]))
    }


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    manifest = build_manifest(docs, ["doc_id", "source", "text"])
    want = expected(rows)
    found = verify_rows(docs.selectExpr("doc_id", "source", "text"), manifest).collect()
    assert len(found) == len(rows)
    by_id = {(i): v for (g, i), v in want.items()}
    for r in found:
        if r.doc_id is None:
            assert (r.leaf, r.folded_root, r.verified) == (None, None, False)
        else:
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == by_id[r.doc_id]
    return manifest, found


def test_every_proof_matches_a_plain_tree(spark):
    rng = np.random.default_rng(3)
    # Distant, negative and dense ids; groups of 1 to 700 rows, one without a name and one with an empty one.
    ids = [-(2**63), 2**63 - 1, -1, 0, *map(int, rng.integers(-(2**62), 2**62, 300)), *range(1000, 1900)]
    names = ["big"] * 6 + [None, "", "é", "z", "Z"] + [f"site{i}" for i in range(20)]
    rows = [(i, names[int(rng.integers(len(names)))], None if i % 11 == 0 else f"text {i} Ü") for i in ids]
    _, found = check(spark, [*rows, (5, "only one", ""), (None, "big", "no id")])
    assert all(r.verified and r.folded_root == r.root for r in found if r.doc_id is not None)


def test_small_and_repeated(spark):
    _, found = check(spark, [(1, "a", "x")])
    assert found[0].root == found[0].leaf and found[0].proof_sha256 == digest()
    check(spark, [(1, "a", "x"), (1, "a", "x"), (2, "a", None)])
    empty = build_manifest(spark.createDataFrame([], SCHEMA), ["doc_id", "text"])
    assert verify_rows(spark.createDataFrame([], SCHEMA), empty).count() == 0


def test_changed_and_unknown_rows_do_not_verify(spark):
    rows = [(i, "ab"[i % 2], f"Text {i}") for i in range(40)]
    manifest, _ = check(spark, rows)
    sent = [(i, s, t.lower() if i % 5 == 0 else t, "", 0) for i, s, t in rows] + [(99, "a", "new", "", 0), (4, "b", "Text 4", "", 0)]
    found = verify_rows(spark.createDataFrame(sent, SCHEMA), manifest).collect()
    assert sorted(r.doc_id for r in found if not r.verified) == sorted([*range(0, 40, 5), 99, 4])
    assert all(r.folded_root is None or r.folded_root != r.root for r in found if not r.verified)
