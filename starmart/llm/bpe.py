"""Byte-level BPE encoding and decoding in batched merge rounds.

All new words of a batch lie in one flat array of symbols.  Each round looks every
neighbouring pair up by binary search over the sorted keys of the merge table, finds
each word's lowest rank, and merges that pair wherever it occurs in the word.  Words
with nothing left to merge leave the array, so later rounds are short.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split of byte-level BPE: contractions, words, numbers and signs with their leading space, white space.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairEncoder:
    """Encodes texts to ids and back, from a tokenizer definition in JSON."""

    def __init__(self, definition: str, memory: int = 300_000):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)[order]
        letters = byte_letters()
        self.first = np.array([vocab[c] for c in letters], dtype=np.int64)
        value = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(value[c] for c in token) for token, i in vocab.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        marks = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.split_special = regex.compile(f"({marks})").split if marks else lambda text: [text]
        self.known: dict[str, bytes] = {}
        self.memory = memory

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        raw = [w.encode() for w in words]
        symbols = self.first[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        word = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            # A word's last symbol has no partner; its pair gets no rank.
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            found = (self.keys[at] == pair) & (word[:-1] == word[1:])
            rank = np.append(np.where(found, self.ranks[at], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            open_ = lowest < NO_RANK
            done.append((word[~open_], symbols[~open_]))
            hit = open_ & (rank == lowest)
            # In a run of overlapping hits, as in "aaaa", every other one counts.
            place = np.arange(len(hit))
            run = place - np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= run % 2 == 0
            where = np.flatnonzero(hit)
            symbols[where] = self.merged[at[where]]
            keep = open_
            keep[where + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done:
            return []
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        flat = symbols[order].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(word, minlength=len(raw)))
        return [flat[i:j] for i, j in zip(np.append(0, ends[:-1]).tolist(), ends.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; strings of special tokens inside a text become those tokens."""
        cut = [[PATTERN.findall(part) if i % 2 == 0 else part for i, part in enumerate(self.split_special(t))] for t in texts]
        new = list({w for parts in cut for words in parts[::2] for w in words} - self.known.keys())
        if len(self.known) + len(new) > self.memory:
            self.known.clear()
            new = list({w for parts in cut for words in parts[::2] for w in words})
        self.known.update(zip(new, self.merge(new)))
        get = self.known.__getitem__
        special = lambda token: np.array([self.special[token]], dtype="<u4").tobytes()
        return [b"".join(special(p) if isinstance(p, str) else b"".join(map(get, p)) for p in parts) for parts in cut]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids; broken UTF-8 becomes replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> BytePairEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return BytePairEncoder(definition)


def encode_column(text: Column, tokenizer_file: str) -> Column:
    """Token ids of whole texts as binary: little-endian unsigned 32-bit integers.

    Only the Spark driver reads ``tokenizer_file``.  A missing text is empty and has no ids.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(definition)
        for batch in texts:
            ids: list[bytes] = []
            for i in range(0, len(batch), 64):
                ids += encoder.encode([t or "" for t in batch[i : i + 64].to_pylist()])
            yield pa.array(ids, pa.binary())

    return encode(text)


def decode_column(ids: Column, tokenizer_file: str) -> Column:
    """The text of token ids as ``encode_column`` returns them; missing ids give a missing text."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(definition)
        for batch in batches:
            yield pa.array([None if x.as_py() is None else encoder.decode(x.as_py()) for x in batch], pa.string())

    return decode(ids)
