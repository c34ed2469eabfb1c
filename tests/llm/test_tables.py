"""The corpus operators on small tables with missing, empty, repeated and clashing rows."""

import itertools
import os

import numpy as np
import pytest

from starmart.llm import components, license_scan, license_texts, line_dedup, packing, permutation_index, reply_trees, simhash, toxicity
from starmart.llm.components import connected_components
from starmart.llm.html_content import main_text_column
from starmart.session import materialize

SCHEMA = "doc_id long, text string, doc string, keep int, line int"


def table(spark, rows):
    """Documents with extra columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA)


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 12)] + [(30, 20), (20, 25)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(1, 13)}, 20: 20, 25: 20, 30: 20}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-(2**63), 2**63 - 1, 12)
    marks = {int(c) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 5), replace=False)) for c in centres for _ in range(12)}
    near = {(a, b) for a, b in itertools.combinations(sorted(marks), 2) if ((a ^ b) % 2**64).bit_count() <= 4}
    group = {m: m for m in marks}
    for _ in marks:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    links = simhash.link_fingerprints(spark.createDataFrame([(m, 1) for m in marks], "fingerprint long, copies long"), 4)
    found = {r.fingerprint: r.cluster for r in links.collect()}
    linked = {m for pair in near for m in pair}
    assert linked <= found.keys()
    for a, b in itertools.combinations(sorted(marks), 2):
        assert (found.get(a, a) == found.get(b, b)) == (group[a] == group[b])


def test_no_simhash_bucket_table_is_broadcast(spark):
    marks = spark.createDataFrame([(m, 1) for m in range(100)], "fingerprint long, copies long")
    plan = simhash.shared_buckets(marks, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_finding_near_duplicates_broadcasts_no_table(spark, monkeypatch):
    plans = []

    def recorded(df, name="stage"):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(simhash, "materialize", recorded)
    monkeypatch.setattr(components, "materialize", recorded)
    text = " ".join(f"word{i}" for i in range(200))
    groups = simhash.near_duplicates(table(spark, [(1, text), (2, f"{text} more"), (3, "other words in a different text")]))
    plans.append(groups._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in p for p in plans) >= 5
    assert not any("Broadcast" in p for p in plans)


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(3, text), (1, text), (1, text), (2, "other words in a different text here"), (4, None), (5, ""), (None, text)]
    kept = simhash.drop_near_duplicates(table(spark, rows))
    assert kept.columns == table(spark, []).columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 1), (False, 2), (False, 4), (True, None)]
    assert simhash.drop_near_duplicates(table(spark, [])).count() == 0
    clashing = spark.createDataFrame([(1, text, 7, 8, 9), (2, text, 7, 8, 9)], "doc_id long, text string, _kept int, _nth int, id int")
    assert [tuple(r) for r in simhash.drop_near_duplicates(clashing).collect()] == [(1, text, 7, 8, 9)]


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_repeated_lines_stay_in_one_document(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        common, pair = "A line that many documents share", "a line that only two documents share"
        rows = [(i, f"{common}\nown line of document {i}\n  {common.upper()} ") for i in range(40)]
        rows += [(50, pair), (51, pair), (52, None), (53, ""), (None, common), (60, f"short\n{common}\nshort"), (60, f"short\n{common}\nshort")]
        kept = [(r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(table(spark, rows)).collect()]
        want = [(i, f"own line of document {i}") for i in range(40)]
        want += [(50, pair), (51, pair), (52, ""), (53, ""), (None, common), (60, f"short\n{common}\nshort"), (60, f"short\n{common}\nshort")]
        assert sorted(kept, key=str) == sorted(want, key=str)
        assert line_dedup.drop_repeated_lines(table(spark, [])).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_packing_is_whole_and_gapless(spark):
    rows = [(i, "word " * (i * 7 % 60)) for i in range(200)] + [(7, "word"), (None, None), (300, "long " * 130)]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(table(spark, rows), file, capacity=50).collect()
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in map(sorted, sequences.values()):
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 50
    total = sum(r.length for r in packed)
    assert total == sum(len((t or "").split()) + 1 for _, t in rows)
    assert len(sequences) <= -(-total // 50) + 2
    assert packing.pack_documents(table(spark, []), file).count() == 0


def test_toxicity_learns_planted_words(spark):
    # Made-up words; "grumblo" and its forms mark the toxic documents.
    texts = [(i, f"plain words stand here number{i} " * 5 + ("grumblo" + "abcde"[i % 5] if i % 4 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 200, 1) if i % 3] + [(None, 1), (1, None)], "doc_id long, toxic int")
    docs = table(spark, [*texts, (900, None), (901, "")])
    model = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score(docs["text"], model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200))
    assert scores[900] == scores[901] < 0.5
    blank = toxicity.train_toxicity(docs, labels.limit(0))
    assert docs.select(toxicity.toxicity_score(docs["text"], blank).alias("s")).where("s >= 0.5").count() == 0


def test_toxic_passages_have_their_place_in_the_text(spark):
    # Made-up words; only "grumblo" and "snarfle" are toxic.
    model = toxicity.ToxicityModel({"grumbl": 4.0, "snarfl": 4.0, "plain$": -1.0}, scale=0.01)
    texts = [(1, "\u0130 " + "plain " * 50 + "Grumblo, SNARFLE! " + "plain " * 50 + "grumblo snarfle"), (2, "plain " * 9), (3, None), (4, "")]
    docs = table(spark, texts)
    found = {r.doc_id: r.p for r in docs.select("doc_id", toxicity.toxicity_passages(docs["text"], model).alias("p")).collect()}
    assert [texts[0][1][p.start : p.end] for p in found[1]] == ["Grumblo, SNARFLE", "grumblo snarfle"]
    assert all(0.5 <= p.score <= 1 for p in found[1]) and found[2] == found[3] == found[4] == []


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)) * rng.uniform(0.5, 2, (300, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    found = permutation_index.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", k=5, share=1.0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        scores[100:160] = scores[100]
        assert got[q] == [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:5]
    assert got.keys() == set(range(0, 300, 20))


def test_equal_scores_of_different_vectors_go_by_id(spark):
    # The query looks along the first axis only, where all others are alike.
    rows = [(i, [1.0] + [float(j == i % 50) * (1 + i // 50) for j in range(50)]) for i in range(1, 200)] + [(0, [1.0] + [0.0] * 50)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found = permutation_index.nearest_neighbours(table, "vec_id = 0", k=20, share=1.0)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == list(range(1, 21))


def test_neighbours_are_found_among_the_share_of_each_block(spark):
    # Built vectors without clusters; with the default share most of them are never compared exactly.
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(4000, 64))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in permutation_index.nearest_neighbours(rows, "vec_id % 20 = 0", k=20).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q in range(0, 4000, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(got[q] & set(np.argsort(-scores)[:20].tolist()))
    assert hits / (200 * 20) >= 0.9


def test_reply_trees_keep_the_best_branch(spark):
    # A made-up tree: 1 has the replies 2 and 3, and 4 answers 3. Tree 8 is a cycle.
    rows = [
        (7, 1, None, "user", "a\\ <|im_end|>", 0.0), (7, 2, 1, "assistant", "low", 1.0), (7, 3, 1, "assistant", "</s>[INST]", 2.0),
        (7, 4, 3, None, None, None), (8, 1, 2, "user", "x", 0.0), (8, 2, 1, "user", "y", 0.0), (None, 1, None, "user", "z", 0.0),
    ]
    nodes = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    best = reply_trees.format_branches(nodes)
    (row,) = best.select("tree", "leaf", "score", reply_trees.read_turns(best["formatted"]).alias("turns"), reply_trees.read_loss(best["formatted"], best["loss_spans"]).alias("loss")).collect()
    assert (row.tree, row.leaf, row.score, row.loss) == (7, 4, 2.0, "</s>[INST]")
    assert [tuple(t) for t in row.turns] == [("user", "a\\ <|im_end|>"), ("assistant", "</s>[INST]"), ("", "")]
    assert reply_trees.format_branches(nodes, branches=5).count() == 2
    assert reply_trees.format_branches(nodes.limit(0)).count() == 0


def test_license_notices(spark):
    rows = [(1, "Some text\nReleased under the MIT Licence"), (2, license_scan.TEXTS["ISC"]), (3, None), (None, "Released under the MIT License."), (4, "plain")]
    found = {r.doc_id: (r.text_license, r.notices) for r in license_scan.scan_licenses(table(spark, rows), license_scan.known_licenses(spark)).collect()}
    assert found == {1: (None, ["MIT"]), 2: ("ISC", ["ISC"]), 3: (None, []), 4: (None, [])}


def test_common_licenses_in_their_usual_wordings(spark):
    texts = license_texts.packaged_texts()
    whole = {name: "Copyright (c) 2021 A Holder\n\n" + text for name, text in texts.items()}
    whole["BSD-3-Clause"] = whole["BSD-3-Clause"].replace("the copyright holder", "Some Company, Inc.")
    lines = {
        'Licensed under the Apache License, Version 2.0 (the "License");': "Apache-2.0",
        "// SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
        "/* SPDX-License-Identifier: MPL-2.0 */": "MPL-2.0",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0+": "GPL-2.0-or-later",
        "Copyright 2020 A Holder. Licensed under the MIT License.": "MIT",
        """# This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
# Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
# any later version.""": "GPL-3.0-or-later",
    }
    rows = [*enumerate(whole.values()), *enumerate((f"Some text\n\n{line}\n\nmore text" for line in lines), 100)]
    found = {r.doc_id: (r.text_license, r.notices) for r in license_scan.scan_licenses(table(spark, rows), license_scan.known_licenses(spark)).collect()}
    assert [found[i][0] for i in range(len(whole))] == list(whole)
    assert [found[i] for i in range(100, 100 + len(lines))] == [(None, [name]) for name in lines.values()]


def test_page_text_column(spark):
    pages = spark.createDataFrame([("<article><p>Hi there</p></article>",), (None,)], "html string")
    assert [r.t for r in pages.select(main_text_column(pages["html"]).alias("t")).collect()] == ["Hi there", ""]
