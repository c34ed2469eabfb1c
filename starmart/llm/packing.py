"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents are cut into pieces no longer than a sequence.  The pieces are dealt into
shards of bounded size, and a grouping genetic algorithm packs each shard: a solution
is a set of bins, and crossover passes on whole bins.  The fullest bins of one parent
are injected into the other, bins that would then hold a piece twice are dissolved,
and the displaced pieces go back in by best fit.  Several islands evolve each shard on
their own and send their best solution to the next island between epochs.  A shard
whose bins have reached the lower bound, total length over capacity, is done.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.bpe import byte_letters
from starmart.session import discard, materialize

#: Pieces a shard holds on average; each shard leaves at most about one sequence part-filled.
SHARD_PIECES = 8192
_STATE = "shard long, island int, lengths binary, solutions array<binary>, fitness double"


class WordEncoder:
    """Token ids, as little-endian unsigned 32-bit bytes, of a tokenizer that lower-cases and drops white space.

    Such a tokenizer never joins words across white space.  Stretches in common scripts take
    a short way: a byte-pair encoder with the same merges, in which a zero byte stands for
    the end of a word.  The tokenizer itself encodes the words that hold anything else.
    """

    END = "\0"
    #: Characters that need no normal form and whose lower case doesn't depend on their neighbours:
    #: ASCII, Latin, Cyrillic, kana, Han and common signs.
    COMMON = r"\t\n\r -~\xa1-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf-\u012f\u0131-\u024f\u0400-\u0481\u048a-\u052f\u2010-\u2027\u2030-\u2055\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5"
    #: Any other character, or the start of what could be a special token.
    OTHER = re.compile(rf"[^{COMMON}]|<\|").search
    #: What it drops, and the kinds of characters it keeps apart.  Each digit is a word.
    SPACE, LETTER, DIGIT, SIGN = range(4)
    #: Stands between texts that are encoded together.
    BETWEEN = "\x01"
    #: Characters that are encoded together at most, unless a single word is longer.
    STRETCH = 1 << 18

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        model = json.loads(definition)["model"]
        suffix, end = model["end_of_word_suffix"], self.END.encode()
        value = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
        raw = lambda token: b"".join(value[c] for c in token.removesuffix(suffix)) + (end if token.endswith(suffix) else b"")
        order = [bytes([b]) for b in range(256)] + [bytes([b]) + end for b in range(256)] + [raw(a + b) for a, b in model["merges"]]
        ranks = {token: rank for rank, token in enumerate(dict.fromkeys(order))}
        self.pairs = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.zeros(len(ranks), dtype="<u4")
        for token, number in model["vocab"].items():
            if raw(token) in ranks:
                self.ids[ranks[raw(token)]] = number
        self.between = ranks[self.BETWEEN.encode() + end]
        kind = lambda c: self.SPACE if c.isspace() else self.LETTER if c.isalpha() else self.DIGIT if c.isdigit() else self.SIGN
        self.kinds = np.array([kind(chr(c)) for c in range(0x9FA6)], dtype=np.uint8)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        parts: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, int, str]] = []
        size = 0
        for i, text in enumerate(texts):
            for other, stretch in self._stretches(text):
                place, size = len(parts[i]), size + len(stretch)
                parts[i].append(self._any(stretch) if other else b"")
                if not other:
                    waiting.append((i, place, stretch))
                if size > self.STRETCH:
                    self._fill(parts, waiting)
                    waiting, size = [], 0
        self._fill(parts, waiting)
        return [b"".join(p) for p in parts]

    def _stretches(self, text: str) -> Iterator[tuple[bool, str]]:
        """Cut a text at white space into stretches of common and of other words."""
        start = 0
        while start < len(text):
            end = start + self.STRETCH
            end = len(text) if end >= len(text) else text.find(" ", end) + 1 or len(text)
            part, start = text[start:end], end
            if not self.OTHER(part):
                yield False, part
                continue
            words = part.replace("\n", " ").split(" ")
            for other, run in groupby(words, key=lambda word: self.OTHER(word) is not None):
                yield other, " ".join(run)

    def _fill(self, parts: list[list[bytes]], waiting: list[tuple[int, int, str]]) -> None:
        if waiting:
            for (i, place, _), ids in zip(waiting, self._common([text for _, _, text in waiting])):
                parts[i][place] = ids

    def _common(self, texts: list[str]) -> list[bytes]:
        """Ids of texts of common characters, split into words all at once."""
        text = f"\n{self.BETWEEN}\n".join(texts) + f"\n{self.BETWEEN}\n\n"
        letters = np.frombuffer(text.lower().encode("utf-32-le"), dtype="<u4")
        kinds = self.kinds[letters]
        ends = np.append(kinds[1:] != kinds[:-1], True) | (kinds == self.DIGIT)
        # An apostrophe that starts a run of signs takes the letters of 's, 't, 'm, 'd, 're, 've and 'll along.
        marks = np.flatnonzero(letters[:-2] == ord("'"))
        marks = marks[(marks == 0) | (kinds[marks - 1] != self.SIGN)]
        one, two = letters[marks + 1], letters[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
        ends[marks[short | long]] = False
        ends[marks[short] + 1] = True
        ends[marks[long] + 2] = True

        kept = kinds != self.SPACE
        ends, letters = ends[kept], letters[kept]
        spaced = np.zeros(len(letters) + np.count_nonzero(ends), dtype="<u4")
        spaced[np.arange(len(letters)) + np.cumsum(ends) - ends] = letters
        found = np.array(self.pairs.encode_ordinary(spaced.tobytes().decode("utf-32-le")), dtype=np.int64)
        cuts = np.flatnonzero(found == self.between)
        ids = self.ids[found]
        return [ids[i:j].tobytes() for i, j in zip(np.append(0, cuts[:-1] + 1).tolist(), cuts.tolist())]

    def _any(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return WordEncoder(definition)


def _cut(definition: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            rows = []
            end = np.array([end_id], dtype="<u4").tobytes()
            texts = (ids for i in range(0, len(batch), 256) for ids in encoder.encode([t or "" for t in batch.column(1)[i : i + 256].to_pylist()]))
            for doc, ids in zip(batch.column(0).to_pylist(), texts):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


class _Bins:
    """Open bins by free space; the smallest that fits is found with bit operations."""

    def __init__(self, capacity: int):
        self.capacity, self.free, self.levels = capacity, [[] for _ in range(capacity + 1)], 0

    def add(self, bin_id: int, free: int) -> None:
        if free:
            self.free[free].append(bin_id)
            self.levels |= 1 << free

    def best_fit(self, length: int) -> tuple[int | None, int]:
        fitting = self.levels >> length
        if not fitting:
            return None, self.capacity
        free = length + (fitting & -fitting).bit_length() - 1
        bins = self.free[free]
        found = bins.pop()
        if not bins:
            self.levels &= ~(1 << free)
        return found, free


def best_fit(lengths: np.ndarray, capacity: int, order: np.ndarray, placed: np.ndarray | None = None) -> np.ndarray:
    """Bin of each piece: those in ``order`` go one by one where the least space remains.

    ``placed`` holds the bins of the other pieces, -1 for those in ``order``.
    """
    where = np.full(len(lengths), -1, dtype=np.int32) if placed is None else placed.copy()
    bins = _Bins(capacity)
    used = where >= 0
    filled = np.bincount(where[used], weights=lengths[used]).astype(int) if used.any() else np.zeros(0, int)
    for bin_id in np.flatnonzero(filled):
        bins.add(int(bin_id), capacity - int(filled[bin_id]))
    next_id = len(filled)
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free = bins.best_fit(length)
        if bin_id is None:
            bin_id, next_id = next_id, next_id + 1
        where[i] = bin_id
        bins.add(bin_id, free - length)
    return where


def fitness(lengths: np.ndarray, capacity: int, where: np.ndarray) -> float:
    """Fewer bins first, then fuller ones: mean squared fill minus the number of bins."""
    filled = np.bincount(where, weights=lengths)
    filled = filled[filled > 0] / capacity
    return float((filled**2).mean()) - len(filled)


def crossover(lengths: np.ndarray, capacity: int, into: np.ndarray, source: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Inject a draw of the fullest bins of ``source`` into ``into``."""
    filled = np.bincount(source, weights=lengths)
    fullest = np.flatnonzero(filled >= np.quantile(filled[filled > 0], 0.5))
    injected = np.zeros(len(filled), dtype=bool)
    injected[rng.choice(fullest, size=max(1, len(fullest) // 8), replace=False)] = True
    moved = injected[source]
    dissolved = np.isin(into, np.unique(into[moved]))
    child = np.where(moved, source + np.int32(into.max() + 1), np.where(dissolved, -1, into)).astype(np.int32)
    displaced = np.flatnonzero(child < 0)
    child = best_fit(lengths, capacity, displaced[np.argsort(-lengths[displaced], kind="stable")], child)
    return np.unique(child, return_inverse=True)[1].astype(np.int32)


def _evolve(capacity: int, population: int, generations: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.frombuffer(row["lengths"], dtype=np.int32)
                rng = np.random.default_rng([row["shard"], row["island"], epoch])
                least = -(-int(lengths.sum()) // capacity)
                members = [np.frombuffer(s, dtype=np.int32) for s in row["solutions"]]
                if not members:
                    members = [best_fit(lengths, capacity, np.argsort(-lengths, kind="stable"))]
                rank = lambda where: fitness(lengths, capacity, where)
                while len(members) < population and -rank(members[0]) > least:
                    # Later members take the pieces in a loosened order of falling length.
                    loose = lengths * rng.uniform(0.7, 1.3, len(lengths))
                    members.append(best_fit(lengths, capacity, np.argsort(-loose, kind="stable")))
                members.sort(key=rank, reverse=True)
                for _ in range(generations):
                    if -rank(members[0]) <= least or len(members) < 2:
                        break
                    a, b = sorted(rng.choice(len(members), 2, replace=False))
                    members += [crossover(lengths, capacity, members[a], members[b], rng), crossover(lengths, capacity, members[b], members[a], rng)]
                    members = sorted(members, key=rank, reverse=True)[:population]
                solutions = [m.astype(np.int32).tobytes() for m in members]
                yield pa.RecordBatch.from_pylist(
                    [row | {"solutions": solutions, "fitness": rank(members[0])}],
                    pa.schema([("shard", pa.int64()), ("island", pa.int32()), ("lengths", pa.binary()), ("solutions", pa.list_(pa.binary())), ("fitness", pa.float64())]),
                )

    return run


def _as_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard: its pieces' lengths as packed integers."""
    for batch in batches:
        packed = [np.array(x.as_py(), dtype=np.int32).tobytes() for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["shard", "lengths"])


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the sequences and lay the pieces of each end to end."""
    for batch in batches:
        for shard, pieces, solution in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            rows = pieces.values
            lengths = rows.field("length").to_numpy()
            where = np.frombuffer(solution.as_py(), dtype=np.int32)
            order = np.argsort(where, kind="stable")
            before = np.cumsum(lengths[order]) - lengths[order]
            first = np.flatnonzero(np.diff(where[order], prepend=-1))
            offsets = np.empty(len(where), dtype=np.int64)
            offsets[order] = before - np.repeat(before[first], np.diff(np.append(first, len(where))))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays(
                [rows.field(n) for n in names] + [pa.array((shard << 32) + where.astype(np.int64)), pa.array(offsets)],
                [*names, "sequence_id", "offset"],
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
    islands: int = 2,
    epochs: int = 2,
    population: int = 4,
    generations: int = 8,
) -> DataFrame:
    """Tokenize whole documents, end each with ``end_id``, and pack them into sequences.

    ``tokenizer_file`` defines a tokenizer that drops white space; only the Spark driver
    reads it.  Only documents longer than ``capacity`` tokens are cut, into full pieces and a rest.
    Returns one row per piece: doc_id, piece, start (the document's tokens before it),
    length, ids_crc32, sequence_id and offset (its place in the sequence, without gaps).
    A missing text is empty and becomes a lone end token.  Repeated rows and rows
    without an id are packed like any others.
    """
    pieces = materialize(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
            _cut(Path(tokenizer_file).read_text(encoding="utf-8"), capacity, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long"
        ),
        "pieces",
    )
    n_shards = max(1, round(pieces.count() / SHARD_PIECES))
    shards = materialize(
        pieces.groupBy(F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(n_shards)).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct("doc_id", "piece", "start", "length", "ids_crc32"))).alias("pieces")),
        "packing-shards",
    )
    state = (
        shards.select("shard", F.col("pieces.length").alias("lengths")).mapInArrow(_as_lengths, "shard long, lengths binary")
        .select("shard", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), "lengths", F.expr("CAST(array() AS array<binary>)").alias("solutions"))
    )
    tasks = max(1, n_shards * islands // 4)
    for epoch in range(epochs):
        evolved = materialize(
            state.repartition(tasks, "shard", "island").mapInArrow(_evolve(capacity, population, generations, epoch), _STATE),
            "packing-islands",
        )
        if epoch:
            discard(before)
        elites = evolved.select("shard", F.expr(f"CAST((island + 1) % {islands} AS int)").alias("island"), F.col("solutions")[0].alias("elite"))
        state = evolved.join(elites, ["shard", "island"]).select(
            "shard", "island", "lengths", F.array_distinct(F.concat(F.array("elite"), "solutions")).alias("solutions")
        )
        before = evolved
    best = evolved.groupBy("shard").agg(F.max_by(F.col("solutions")[0], F.struct("fitness", "island")).alias("solution"))
    discard(pieces)
    return shards.join(best, "shard").select("shard", "pieces", "solution").repartition(max(1, n_shards // 4), "shard").mapInArrow(
        _place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
