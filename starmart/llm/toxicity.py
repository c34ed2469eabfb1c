"""Toxicity scores from maximum-scoring segments of token log-odds.

Every word carries a log-odds weight learned from labelled documents under an
informative Dirichlet prior: positive where toxic documents use the word more than
the corpus as a whole does.  Ordinary words weigh slightly less than nothing, so a
running sum drifts down and only concentrated toxic wording makes it rise.  One
linear scan finds every disjoint maximal segment of a text.  Extreme-value theory
says how high the best segment of a clean text of that length rises by chance, which
turns segment scores into evidence that is comparable between short and long texts.

A word that labelled documents hardly use is weighed by its longest well-known
beginning, so inflected forms inherit the weight of their stem.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that carry weights; an end mark closes the word.
STEM_LENGTHS = (6, 5, 4, 3)
#: Weight of a word nothing is known about.
UNKNOWN = -0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings and the chance level of segment scores.

    ``decay`` and ``scale`` are the extreme-value parameters: a clean text of n words
    has ``scale * n * exp(-decay * s)`` segments of score s or more by chance.
    ``balance`` is how much more than chance a text needs for even odds.
    """

    weights: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    balance: float = 1.0


@lru_cache(maxsize=1 << 18)
def stems(word: str) -> list[str]:
    """The beginnings of a word that carry weights, longest first."""
    closed = word + "$"
    return list(dict.fromkeys(closed[:n] for n in STEM_LENGTHS))


class _WordWeights(dict):
    """Weight of each word seen so far; a full memory starts afresh."""

    def __init__(self, weights: dict[str, float], size: int = 250_000):
        super().__init__()
        self.weights, self.size = weights, size

    def __missing__(self, word: str) -> float:
        if len(self) >= self.size:
            self.clear()
        weight = next((self.weights[s] for s in stems(word) if s in self.weights), UNKNOWN)
        self[word] = weight
        return weight


def maximal_segments(weights: Iterable[float]) -> list[tuple[int, int, float]]:
    """All disjoint maximal scoring segments as (start, end, score), in one linear scan."""
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    total = 0.0
    for i, weight in enumerate(weights):
        if weight <= 0:
            total += weight
            continue
        start, before, total = i, total, total + weight
        # Merge with earlier segments for as long as the joint segment scores higher.
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k -= 1
            if k < 0 or found[k][3] >= total:
                break
            start, before = found[k][0], found[k][2]
            del found[k:]
        found.append((start, i + 1, before, total))
    return [(s, e, after - before) for s, e, before, after in found]


def score_text(text: str | None, words: _WordWeights, model: ToxicityModel) -> float:
    """Evidence that a text is toxic, 0 to 1; 0.5 is even odds."""
    weights = [words[w] for w in WORD.findall((text or "").lower())]
    segments = maximal_segments(weights) if weights and max(weights) > 0 else []
    chance = model.balance * model.scale * max(len(weights), 1)
    surprise = 1e-9 + sum(math.exp(min(model.decay * s, 500.0)) for _, _, s in segments) / chance
    return surprise / (1.0 + surprise)


def toxic_passages(text: str | None, words: _WordWeights, model: ToxicityModel, least: float = 0.5) -> list[tuple[int, int, float]]:
    """(start, end, score) of each segment that by itself scores ``least`` or more in the whole text."""
    text = text or ""
    lower = text.lower()
    spans = [m.span() for m in WORD.finditer(lower)]
    chance = model.balance * model.scale * max(len(spans), 1)
    found = []
    for first, end, s in maximal_segments(words[lower[a:b]] for a, b in spans):
        surprise = math.exp(min(model.decay * s, 500.0)) / chance
        if surprise / (1.0 + surprise) >= least:
            found.append((spans[first][0], spans[end - 1][1], surprise / (1.0 + surprise)))
    if found and len(lower) != len(text):  # a few letters become two in lower case
        places = [i for i, letter in enumerate(text) for _ in letter.lower()]
        found = [(places[a], places[b - 1] + 1, score) for a, b, score in found]
    return found


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per input batch: in how many toxic and clean documents each word beginning occurs."""
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            seen = {s for w in set(WORD.findall((text.as_py() or "").lower())) for s in stems(w)}
            (toxic if label else clean).update(seen)
        keys = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array([toxic[k] for k in keys], pa.int64()), pa.array([clean[k] for k in keys], pa.int64())],
            ["stem", "toxic", "clean"],
        )


def log_odds(counts: Iterable[tuple[str, int, int]], prior: float = 0.01, drift: float = 0.3, largest: float = 6.0) -> dict[str, float]:
    """Log-odds of each word beginning, shrunk to the corpus-wide rate by a Dirichlet prior.

    ``prior`` is the prior's weight as a share of all counts, ``drift`` is taken off
    every weight so that clean text sums downwards, and weights stay within ``largest``.
    """
    counts = list(counts)
    toxic = sum(t for _, t, _ in counts)
    clean = sum(c for _, _, c in counts)
    weights = {}
    for stem, t, c in counts:
        expected = prior * (t + c)
        odds = math.log((t + expected) / (toxic + 1)) - math.log((c + expected) / (clean + 1))
        deviation = math.sqrt(1 / (t + expected) + 1 / (c + expected))
        # What lies within two deviations may be chance; only the rest counts.
        sure = math.copysign(max(0.0, abs(odds) - 2 * deviation), odds)
        weights[stem] = max(-largest, min(largest, sure - drift))
    return weights


def _segment_summary(weights: dict[str, float]):
    """Per labelled document its length and best segment; per batch how often clean text has each weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordWeights(weights)
        for batch in batches:
            drawn: Counter = Counter()
            rows = []
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                values = [words[w] for w in WORD.findall((text.as_py() or "").lower())]
                if not label:
                    drawn.update(round(v, 1) for v in values)
                rows.append((max(len(values), 1), max((s for _, _, s in maximal_segments(values)), default=0.0), int(label), None))
            rows += [(times, value, 0, True) for value, times in drawn.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.float64(), pa.int32(), pa.bool_()))] if rows else [pa.array([], t) for t in (pa.int64(), pa.float64(), pa.int32(), pa.bool_())],
                ["n", "score", "label", "drawn"],
            )

    return run


def calibrate(weights: dict[str, float], drawn: dict[float, int], best: list[tuple[int, float, int]]) -> ToxicityModel:
    """Fit the chance level: ``drawn`` counts the weights that clean words have, ``best`` holds
    (words, best segment score, label) of labelled texts."""
    total = sum(drawn.values())
    decay = 1.0
    if total and any(v > 0 for v in drawn):
        # The decay solves sum(p(v) * exp(decay * v)) = 1, by bisection.
        low, high = 1e-3, 5.0
        for _ in range(60):
            mid = (low + high) / 2
            grown = sum(n * math.exp(min(mid * v, 500.0)) for v, n in drawn.items()) / total
            low, high = (mid, high) if grown < 1 else (low, mid)
        decay = low
    # A share 1 - 1/e of clean texts has a best segment with E(s) of one or less.
    levels = sorted(decay * s - math.log(n) for n, s, label in best if not label) or [0.0]
    scale = math.exp(levels[int(len(levels) / math.e)])
    # The balance is the evidence at which the fewest labelled texts are judged wrongly.
    ranked = sorted((decay * s - math.log(scale * n), label) for n, s, label in best)
    errors = fewest = sum(not label for _, label in ranked)
    threshold = ranked[0][0] - 1 if ranked else 0.0
    for i, (value, label) in enumerate(ranked):
        errors += 1 if label else -1
        if errors < fewest:
            fewest = errors
            threshold = (value + ranked[i + 1][0]) / 2 if i + 1 < len(ranked) else value + 1
    return ToxicityModel(weights, decay, scale, math.exp(max(-50.0, min(50.0, threshold))))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 20_000,
) -> ToxicityModel:
    """Learn a model from labelled documents.

    Fits on at most ``max_documents`` labelled documents, drawn evenly by a hash of
    their id, so the size of the model doesn't follow the size of the corpus; it keeps
    every word beginning that occurs five times there.  Labels without an id or a value are left out; an id labelled
    twice counts as toxic if either label says so.  Without any label every text
    scores low.
    """
    label = F.col(label_col).cast("int")
    chosen = (
        labels.where(F.col(id_col).isNotNull() & label.isNotNull())
        .groupBy(F.col(id_col).alias("_id")).agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(max_documents)
    )
    sample = materialize(
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(chosen), "_id").select("_text", "_label"),
        "toxicity-sample",
    )
    counts = (
        sample.mapInArrow(_count_stems, "stem string, toxic long, clean long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic + clean >= 5")
    )
    weights = log_odds((r.stem, r.toxic, r.clean) for r in counts.collect())
    summary = sample.mapInArrow(_segment_summary(weights), "n long, score double, label int, drawn boolean").collect()
    drawn: Counter = Counter()
    for r in summary:
        if r.drawn:
            drawn[r.score] += r.n
    return calibrate(weights, drawn, [(r.n, r.score, r.label) for r in summary if not r.drawn])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of each text, 0 to 1; an empty or missing text has no evidence and scores lowest."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _WordWeights(model.weights)
        for batch in texts:
            yield pa.array([score_text(t.as_py(), words, model) for t in batch], pa.float64())

    return score(text)


def toxicity_passages(text: Column, model: ToxicityModel, least: float = 0.5) -> Column:
    """The toxic passages of each text, in order, so that they can be cut out or shown.

    Each has ``start`` and ``end``, counted in characters from 0 with the end left out, and
    its ``score`` from 0 to 1 in view of the length of the whole text.
    """

    @F.arrow_udf("array<struct<start: int, end: int, score: double>>")
    def passages(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _WordWeights(model.weights)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in texts:
            found = (toxic_passages(t.as_py(), words, model, least) for t in batch)
            yield pa.array([[{"start": a, "end": b, "score": s} for a, b, s in rows] for rows in found], kind)

    return passages(text)
