"""Text helpers of the corpus operators on small and odd inputs."""

import os
import random
import textwrap

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.bpe import BytePairEncoder
from starmart.llm.html_content import learn_weights, main_text
from starmart.llm.labelled_pages import PAGES
from starmart.llm.license_scan import canonical, digest
from starmart.llm.license_texts import TEXTS, notices, packaged_texts, variants
from starmart.llm.line_dedup import pack_bitmap, unpack_bitmap
from starmart.llm.packing import WordEncoder, best_fit, crossover, fitness
from starmart.llm.phrase_fingerprints import fingerprints, likeness
from starmart.llm.simhash import covering_masks, simhash
from starmart.llm.toxicity import maximal_segments


def random_texts(letters, count, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(letters) for _ in range(draw.randint(0, 40))) for _ in range(count)]


def definition(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def test_byte_pairs_match_the_tokenizer():
    spec = definition("byte_bpe_50k.json")
    texts = [*random_texts("aaabc  \n\t'st\x85\xa0 é漢😀12-", 1500, 1), "a" * 3000, "x<|endoftext|> y", "don't'll", ""]
    ours, theirs = BytePairEncoder(spec), Tokenizer.from_str(spec)
    for text, ids, found in zip(texts, ours.encode(texts), theirs.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == found.ids
        assert ours.decode(ids) == text


def test_words_match_the_tokenizer(monkeypatch):
    spec = definition("word_bpe_49k.json")
    texts = [*random_texts("aabB  \n\t'sStrevlldm.,!<|>\xa0éΣİ漢ж😀12_-\x01\0", 3000, 2), "x<|endoftext|>.", "it's,'s 'll''re", ""]
    theirs = Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)
    for stretch in (1 << 20, 7):
        monkeypatch.setattr(WordEncoder, "STRETCH", stretch)
        for ids, found in zip(WordEncoder(spec).encode(texts), theirs, strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == found.ids


@pytest.mark.parametrize("distance", [1, 4])
def test_some_mask_hides_any_few_differing_bits(distance):
    masks = [m % 2**64 for m in covering_masks(distance)]
    draw = random.Random(3)
    for _ in range(5000):
        flipped = sum(1 << b for b in draw.sample(range(64), distance))
        assert any(m & flipped == 0 for m in masks)


def test_simhash_of_texts_without_words_is_zero():
    assert simhash(b"", 4) == simhash(b" \n\t", 4) == 0
    assert simhash(b"One  Two", 4) == simhash(b"one two", 4) != 0


def brute_force_segments(values):
    """The highest-scoring segment, then the same left and right of it."""
    best = max(((sum(values[i:j]), i - j, -i) for i in range(len(values)) for j in range(i + 1, len(values) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    i = -best[2]
    j = i - best[1]
    shift = [(a + j, b + j, s) for a, b, s in brute_force_segments(values[j:])]
    return [*brute_force_segments(values[:i]), (i, j, best[0]), *shift]


def test_segments_match_brute_force():
    draw = random.Random(4)
    for _ in range(300):
        # Powers of two apart, so that no two segments tie.
        values = [draw.choice([-1, 1]) * (draw.randint(1, 9) + 2.0 ** -draw.randint(5, 40)) for _ in range(draw.randint(0, 12))]
        assert sorted(s for _, _, s in maximal_segments(values)) == pytest.approx(sorted(s for _, _, s in brute_force_segments(values)))


def test_bitmap_round_trip():
    assert unpack_bitmap(pack_bitmap([1, 9]), 12).tolist() == [i not in (1, 9) for i in range(12)]
    assert unpack_bitmap(None, 2).all()


def test_fingerprints_follow_shared_text():
    words = random_texts("abcdefghij", 900, 5)
    one, two = " ".join(words[:400]), " ".join(words[400:800])
    marks = np.array([np.frombuffer(f, np.uint8) for f in fingerprints([one, one, "zz " + one, one[: len(one) // 2] + two[: len(two) // 2], two, "", ""])])
    like = lambda i, j: likeness(marks[i : i + 1], marks[j : j + 1])[0]
    assert like(0, 1) == 1 and like(0, 2) > 0.9
    assert 0.2 < like(0, 3) < 0.5 and like(0, 4) < 0.1
    assert like(5, 6) == 1 and like(0, 5) == 0


def test_main_text_leaves_out_what_surrounds_it():
    # A made-up page; its article is cut by an advert and its last tags are missing.
    page = """<body><nav><a>Home</a></nav><div class="cookie-banner">We use cookies</div><article><h1>A&amp;B</h1><p>One <b>t</b>wo.<br>Three
    </p><div class="ad">Buy this now and save</div><p>Four</p></article><div class="comments"><p>Nice read</p></div><footer>End"""
    weights = learn_weights(PAGES)
    assert main_text(page, weights) == "A&B One two. Three Four"
    assert main_text(None, weights) == main_text("", weights) == main_text("<div", weights) == ""


@pytest.mark.parametrize(
    "start, end",
    [
        ('<body><div id="page" class="site">', "</div>"),
        ('<body class="single-post right-sidebar">', ""),
        ('<body><form id="main_form" method="post">', "</form>"),
        ('<body class="site"><form><div class="sidebar-layout"><div class="widgets banner">', "</div></div></form>"),
    ],
)
@pytest.mark.parametrize("open_main, close_main", [("<article>", "</article>"), ('<main class="site-main has-sidebar">', "</main>"), ('<div class="content">', "</div>")])
def test_main_text_inside_wrappers_with_boilerplate_names(start, end, open_main, close_main):
    # A made-up page.
    page = f"""{start}<header class="site-header"><h1>Our site</h1></header><nav><a>Home</a></nav>{open_main}<h1>Title</h1><p>One two three four.</p>
    <div class="ad">Buy this now</div><p>Five six.</p>{close_main}<div id="sidebar"><p>Weather for the week</p></div>
    <section class="comments"><article class="comment"><div class="content"><p>Nice read, thank you all</p></div></article></section><footer>End</footer>{end}"""
    assert main_text(page, learn_weights(PAGES)) == "Title One two three four. Five six."


def test_main_text_inside_a_form_without_other_names():
    # A made-up page.
    page = "<body><form><nav>Home</nav><h1>Title</h1><p>One two three.</p><footer>End</footer></form>"
    assert main_text(page, learn_weights(PAGES)) == "Title One two three."


def test_main_text_keeps_the_headline_in_the_header_of_an_article():
    page = '<body><header>Our site</header><article><header class="entry-header"><h1>Title</h1></header><p>One two.</p></article>'
    assert main_text(page, learn_weights(PAGES)) == "Title One two."


def test_license_digest_ignores_layout_and_spelling():
    text = TEXTS["MIT"]
    changed = text.replace("License", "LICENCE", 1).replace("\n", "  \n").replace("MIT LICENCE", "MIT LICENCE\n\nCopyright (c) 2020 Someone")
    assert digest(text) == digest(changed) != digest(TEXTS["ISC"])
    assert digest("") is None and digest("...") is None


@pytest.mark.parametrize("name", TEXTS | packaged_texts())
def test_license_digest_ignores_line_breaks(name):
    text = (TEXTS | packaged_texts())[name]
    words = text.split()
    assert digest(" ".join(words)) == digest(text)
    for width in (20, 60, 100):
        assert digest(textwrap.fill(" ".join(words), width, break_long_words=False, break_on_hyphens=False)) == digest(text)
    assert digest("\n".join(words)) == digest(text)


@pytest.mark.parametrize(
    "statement", ["Copyright (c) 2020 Name", "© 2019-2021 Jane Doe, Inc.", "Copyright 2020 One. Copyright 2021 Two. All rights reserved.", "(c) 2020 Name", "Copyright The Project Authors", "Copyright (C) Name and\nothers"]
)
def test_license_digest_leaves_out_copyright_statements_only(statement):
    text = TEXTS["MIT"].removeprefix("MIT License\n\n")
    assert digest(f"MIT License {statement} {text}") == digest(f"MIT License\n\n{statement}\n\n{text}") == digest(TEXTS["MIT"])
    for break_ in (" ", "\n", "\n\n"):
        assert digest(statement + break_ + text) == digest(" ".join(f"{statement} {text}".split())) == digest(text)
    assert digest(statement) is None
    assert "copyright notice and this permission notice" in canonical(TEXTS["ISC"])


def test_each_known_license_has_its_own_digests():
    owners = {}
    for name, text in [*((n, v) for n, t in (TEXTS | packaged_texts()).items() for v in variants(n, t)), *notices()]:
        owners.setdefault(digest(text), set()).add(name)
    assert None not in owners and [o for o in owners.values() if len(o) > 1] == []


def test_packing_parts():
    rng = np.random.default_rng(6)
    lengths = rng.integers(1, 101, 400)
    one = best_fit(lengths, 100, np.argsort(-lengths, kind="stable"))
    two = best_fit(lengths, 100, np.arange(len(lengths)))
    child = crossover(lengths, 100, one, two, rng)
    for where in (one, two, child):
        assert np.bincount(where, weights=lengths).max() <= 100 and where.min() == 0
    assert fitness(lengths, 100, one) > fitness(lengths, 100, two)


@pytest.mark.parametrize("open_main, close_main", [("<article>", "</article>"), ('<div id="x1">', "</div>"), ("", "")])
def test_main_text_between_parts_with_unknown_names(open_main, close_main):
    # Made-up names that no labelled page uses; only the best stretch leaves these parts out.
    text = "The river rose by a metre over night and the lower road was closed until noon."
    page = (
        '<body><div class="cookiebar">We use cookies</div><div class="masthead"><a href="/">Harbour Post</a></div>'
        f'{open_main}<h1>River rises</h1><p>{text}</p><div class="adslot ad">Buy lamps now</div><h2>Roads</h2><p>{text}</p>{close_main}'
        '<div class="legal">Imprint of the <a href="/i">Harbour Post</a></div></body>'
    )
    assert main_text(page, learn_weights(PAGES)) == f"River rises {text} Roads {text}"


def test_long_notices_outside_the_article_stay_out():
    text = "The river rose by a metre over night and the lower road was closed until noon."
    notice = "<div class='fineprint'><p>All texts on this site belong to the paper and may not be copied in any form.</p></div>"
    page = f"<body>{notice}<article><h1>River rises</h1><p>{text}</p></article>{notice}</body>"
    assert main_text(page, learn_weights(PAGES)) == f"River rises {text}"
