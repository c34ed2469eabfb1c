"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by deterministic coin tossing: every symbol is relabelled by
the lowest bit in which it differs from its left neighbour, again and again, until few
labels are left, and local maxima of the labels start phrases.  A cut depends only on a
few symbols around it, so equal substrings are cut alike wherever they stand, except
near their ends.  Phrases get names, and the names are parsed again, which makes a
hierarchy: phrases of about 3 characters, then about 9, and so on.

The fingerprint is a minwise sketch of the names of one level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = 2
SLOTS = 128
#: Characters parsed at once; small enough for the arrays to stay in the processor's cache.
CHUNK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _starts(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where a new run of equal values begins, or a new text."""
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return np.flatnonzero(new)


def parse(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing: names of the phrases and the text each belongs to.

    ``symbols`` are 64-bit values of several texts in a row, ``text`` their numbers.
    """
    # A run of equal symbols becomes one symbol, so that neighbours differ.
    start = _starts(symbols, text)
    length = np.diff(np.append(start, len(symbols))).astype(np.uint64)
    text = text[start]
    symbols = np.where(length > 1, mix(symbols[start] + length * np.uint64(0x9E3779B97F4A7C15)), symbols[start])
    first = np.ones(len(text), dtype=bool)
    first[1:] = text[1:] != text[:-1]
    # 64 bits give labels below 128, those below 14, and so on down to 6.
    label = symbols
    for _ in range(4):
        left = np.concatenate((label[:1], label[:-1]))
        differing = np.where(first, np.uint64(1), label ^ left)
        bit = np.bitwise_count((differing & (~differing + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        bit = np.minimum(bit, np.uint64(63))
        label = np.uint64(2) * bit + ((label >> bit) & np.uint64(1))
    label = label.astype(np.int8)
    last = np.append(first[1:], True)
    left = np.where(first, np.int8(-1), np.concatenate((label[:1], label[:-1])))
    right = np.where(last, np.int8(-1), np.append(label[1:], np.int8(-1)))
    cut = np.flatnonzero(first | ((label > left) & (label > right) & ~last))
    place = np.arange(len(symbols)) - np.repeat(cut, np.diff(np.append(cut, len(symbols))))
    names = np.add.reduceat(mix(symbols + mix(place.astype(np.uint64) + np.uint64(1))), cut)
    return mix(names), text[cut]


def fingerprints(texts: list[str]) -> list[bytes]:
    """One byte per slot and text: 0 if no phrase fell into the slot, else its smallest name reduced to 1-255."""
    points = [np.frombuffer(t.encode("utf-32-le"), dtype="<u4") for t in texts]
    text = np.repeat(np.arange(len(texts)), [len(p) for p in points])
    sketch = np.full(len(texts) * SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    if len(text):
        names = mix(np.concatenate(points).astype(np.uint64) + np.uint64(1))
        for _ in range(LEVELS):
            names, text = parse(names, text)
        slot = text * SLOTS + (names % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(sketch, slot, names // np.uint64(SLOTS))
    reduced = np.where(sketch == np.iinfo(np.uint64).max, 0, 1 + mix(sketch) % np.uint64(255)).astype(np.uint8)
    return [row.tobytes() for row in reduced.reshape(-1, SLOTS)]


def fingerprint_column(text: Column) -> Column:
    """Fingerprint of each whole text, ``SLOTS`` bytes; a missing text counts as empty, which is all zero."""

    @F.arrow_udf("binary")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done: list[bytes] = []
            waiting: list[str] = []
            size = 0
            for value in batch:
                waiting.append(value.as_py() or "")
                size += len(waiting[-1])
                if size >= CHUNK:
                    done += fingerprints(waiting)
                    waiting, size = [], 0
            yield pa.array(done + (fingerprints(waiting) if waiting else []), pa.binary())

    return fingerprint(text)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of phrases that two texts have in common, row by row, 0 to 1.

    Unequal names agree in one slot of 255 by chance, which is taken off.  Two empty
    texts are alike, an empty and another are not.
    """
    used = ((a > 0) | (b > 0)).sum(axis=1)
    equal = ((a == b) & (a > 0)).sum(axis=1)
    share = np.divide(equal, used, out=np.ones(len(a)), where=used > 0)
    return np.clip((share - 1 / 255) / (1 - 1 / 255), 0.0, 1.0)


def likeness_column(a: Column, b: Column) -> Column:
    """``likeness`` of two fingerprint columns; missing if either is missing."""

    @F.arrow_udf("double")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            rows = [(x.as_py(), y.as_py()) for x, y in zip(left, right)]
            blank = bytes(SLOTS)
            one, two = (np.frombuffer(b"".join(r[k] or blank for r in rows), np.uint8).reshape(-1, SLOTS) for k in (0, 1))
            yield pa.array(likeness(one, two), mask=np.array([None in r for r in rows], dtype=bool))

    return compare(a, b)
