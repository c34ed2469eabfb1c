"""Hard negatives for contrastive training, by segment summary filtering.

A hard negative is a row of another label that scores almost as high with an anchor as one
of its positives.  Scores are exact inner products of whole-number vectors, but few have to
be computed.  The index stores the mean and the deviation of each vector's segments.  In a
segment of n components an inner product is n times the product of the means, give or take
at most n times the product of the deviations, so the summaries bound every score from both
sides.  Wide segments are tried first, narrower ones on what is left, and only pairs that
can still enter a result are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import discard, materialize

BLOCK_ROWS = 8192
ANCHOR_BATCH = 8192
#: Blocks that one task works through in a row; its results so far narrow what it still has to score.
BLOCKS_PER_TASK = 32
SLICE = 128
#: Segments per vector, from wide to narrow.
SEGMENTS = (1, 4, 16)
#: Squared length up to which all inner products fit into 64 bits, and up to which doubles hold them exactly.
LONG_RANGE, DOUBLE_RANGE = 2.0**62, 2.0**53


def summarize(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, weighted so that their products bound inner products."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [np.sqrt(p.shape[1]) * p.mean(axis=1) for p in parts]
    return np.stack([*means, *[np.sqrt(p.shape[1]) * p.std(axis=1) for p in parts]], axis=1)


def _bounds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of every pair, from summaries."""
    half = a.shape[1] // 2
    middle, spread = a[:, :half] @ b[:, :half].T, a[:, half:] @ b[:, half:].T
    return middle - spread, middle + spread


def scores_between(anchors: np.ndarray, rows: np.ndarray, summaries: list[np.ndarray], least: np.ndarray, most: np.ndarray, fits: np.ndarray):
    """Pairs that ``fits`` allows whose score lies in the anchor's range, with their exact scores."""
    open_ = fits.copy()
    slack = 1e-5 * np.linalg.norm(anchors, axis=1) * np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1).max()) + 1e-9
    for summary, segments in zip(summaries, SEGMENTS):
        low, high = _bounds(summarize(anchors, segments), summary)
        open_ &= (high >= (least - slack)[:, None]) & (low <= (most + slack)[:, None])
    a, r = np.nonzero(open_)
    if 8 * len(a) < open_.size:
        scores = np.einsum("ij,ij->i", anchors[a], rows[r])
    else:
        scores = (anchors @ rows.T)[a, r]
    hit = (scores >= least[a]) & (scores <= most[a])
    return a[hit], r[hit], scores[hit].astype(np.int64)


def best_of_each(group: np.ndarray, score: np.ndarray, row: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` entries of highest score of every group, equal scores by smaller row id."""
    order = np.lexsort((row, -score, group))
    group, score, row = group[order], score[order], row[order]
    start = np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, np.arange(len(group)), 0))
    keep = np.arange(len(group)) - start < k
    return group[keep], score[keep], row[keep]


class Search:
    """The best rows so far for a batch of anchors, each with one or more ranges of scores."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
        self.ids, self.labels, self.vectors, self.low, self.high = ids, labels, vectors, low, high
        self.same_label, self.k = same_label, k
        self.best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))

    def least(self) -> np.ndarray:
        """What a row must score to enter each range's list."""
        group, score, _ = self.best
        full = np.flatnonzero(np.bincount(group, minlength=self.low.size) >= self.k)
        last = np.searchsorted(group, full, side="right") - 1
        least = self.low.reshape(-1).copy()
        least[full] = score[last]
        return least.reshape(self.low.shape)

    def visit(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summaries: list[np.ndarray]) -> None:
        longest = [float((x.astype(np.float64) ** 2).sum(axis=1).max()) for x in (self.vectors, vectors)]
        exact = np.float64 if max(longest) < DOUBLE_RANGE else np.int64
        rows, least = vectors.astype(exact), self.least()
        found = [self.best]
        for i in range(0, len(self.ids), SLICE):
            part = slice(i, i + SLICE)
            fits = ((self.labels[part, None] == labels) == self.same_label) & (self.ids[part, None] != ids)
            wanted = least[part] <= self.high[part]  # an empty range takes nothing
            bottom = np.where(wanted, least[part], 2**62).min(axis=1)
            top = np.where(wanted, self.high[part], -(2**62)).max(axis=1)
            a, r, score = scores_between(self.vectors[part].astype(exact), rows, summaries, bottom, top, fits)
            for band in range(self.low.shape[1]):
                hit = (score >= least[part][a, band]) & (score <= self.high[part][a, band])
                found.append(((a[hit] + i) * self.low.shape[1] + band, score[hit], ids[r[hit]]))
        self.best = best_of_each(*(np.concatenate(x) for x in zip(*found)), self.k)


def _integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows (id, label, vector) become packed whole numbers with their summaries."""
    for batch in batches:
        for width, block, members in zip(batch.column("width").to_pylist(), batch.column("block").to_pylist(), batch.column("members")):
            rows = members.values
            ids = rows.field("id").to_numpy()
            first = np.unique(ids, return_index=True)[1]  # of rows with one id, the first
            vectors = rows.field("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)[first]
            widest = np.abs(vectors).max()
            kind = next(t for t in (np.int16, np.int32, np.int64) if widest <= np.iinfo(t).max)
            sums = [summarize(vectors, s).astype(np.float32).tobytes() for s in SEGMENTS]
            yield pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([block]), pa.array([ids[first]]), pa.array([rows.field("label").to_numpy()[first]]),
                 pa.array([vectors.astype(kind).tobytes()], pa.binary()), pa.array([sums], pa.list_(pa.binary()))],
                ["width", "block", "ids", "labels", "vectors", "summaries"],
            )


def _unpack(raw: bytes, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(raw, dtype={2: np.int16, 4: np.int32, 8: np.int64}[len(raw) // (rows * width)]).reshape(rows, width)


def _search(same_label: bool, k: int):
    """Rows of (anchors of a batch, a block of the index) become each range's best rows over all blocks of the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches: dict[tuple[int, int], Search] = {}
        for batch in batches:
            for i in range(len(batch)):
                cell = lambda name: batch.column(name)[i]
                width, asked = cell("width").as_py(), cell("asked").values
                key = (width, cell("batch").as_py())
                if key not in searches:
                    ranges = [asked.field(n).flatten().to_numpy().reshape(len(asked), -1) for n in ("low", "high")]
                    vectors = asked.field("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)
                    searches[key] = Search(asked.field("id").to_numpy(), asked.field("label").to_numpy(), vectors, *ranges, same_label, k)
                ids = cell("ids").values.to_numpy()
                summaries = [np.frombuffer(s, dtype=np.float32).reshape(len(ids), -1) for s in cell("summaries").as_py()]
                searches[key].visit(ids, cell("labels").values.to_numpy(), _unpack(cell("vectors").as_py(), len(ids), width), summaries)
        for search in searches.values():
            group, score, row = search.best
            bands = search.low.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(search.ids[group // bands]), pa.array((group % bands).astype(np.int32)), pa.array(score), pa.array(row)], ["anchor", "band", "score", "row"]
            )

    return run


def _best_rows(index: DataFrame, n_blocks: int, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor, band, nth, row, score): the ``k`` best rows of every anchor in each of its ranges.

    The anchors are a stated query set: batches of them visit every block of the index.
    """
    batches = anchors.groupBy("width", F.pmod(F.xxhash64("id"), F.lit(-(-max(1, anchors.count()) // ANCHOR_BATCH))).alias("batch")).agg(
        F.collect_list(F.struct("id", "label", "v", "low", "high")).alias("asked")
    )
    visits = batches.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    stretch = F.shiftright("block", BLOCKS_PER_TASK.bit_length() - 1)
    found = (
        visits.join(index, ["width", "block"]).withColumn("stretch", stretch).repartition("width", "batch", "stretch")
        .mapInArrow(_search(same_label, k), "anchor long, band int, score long, row long")
    )
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "row")
    return materialize(found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k), "best-rows")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: str, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: float = 256, k_positives: int = 5, k_negatives: int = 5, least_share: float = 0.8,
) -> DataFrame:
    """Hard negatives of every row that ``is_anchor`` selects.

    Components are taken as whole numbers, ``floor(scale * x)``.  An anchor's positives are the
    ``k_positives`` other rows of its label with the highest inner product.  For each of them
    come up to ``k_negatives`` rows of other labels that score at least ``least_share`` of the
    positive (to the percent) and no more than it.  Higher scores come first, equal ones by smaller id.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and
    negative_score.  All results are exact.  Rows without an id or a label take no part, nor do
    vectors that are missing, empty or hold missing or non-finite components, or whose scores
    could leave the range of 64 bits.  Only vectors of equal length meet.  Of rows that repeat
    an id one takes part: the one with the smallest label, then vector.
    """
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    sound = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = (
        vectors.where(F.coalesce(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & sound, F.lit(False)))
        .select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), whole.alias("v"), F.expr(is_anchor).alias("asked"))
        .where(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x) < LONG_RANGE).withColumn("width", F.size("v"))
    )
    n_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    dealt = rows.groupBy("width", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")).agg(F.sort_array(F.collect_list(F.struct("id", "label", "v"))).alias("members"))
    index = materialize(
        dealt.mapInArrow(_integers, "width int, block long, ids array<long>, labels array<long>, vectors binary, summaries array<binary>"), "segment-index"
    )
    anchors = materialize(
        rows.where("asked").groupBy("id", "width").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "width", "r.*"), "anchors"
    )
    anything = anchors.withColumn("low", F.array(F.lit(-(2**62)))).withColumn("high", F.array(F.lit(2**62)))
    positives = _best_rows(index, n_blocks, anything, True, k_positives)

    # Each positive asks for its own range of scores; anchors with fewer positives get empty ranges.
    percent = round(100 * least_share)
    known = positives.groupBy(F.col("anchor").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("nth", "score"))).alias("scores"))
    places = F.sequence(F.lit(1), F.lit(k_positives))
    ranged = anchors.join(known, "id").withColumn("high", F.transform(places, lambda n: F.coalesce(F.col("scores")[n], F.lit(-(2**62)))))
    # Rounded up without dividing, so that large scores stay exact.
    least = lambda p: -F.floor(-p.cast("decimal(38,0)") * percent / 100).cast("long")
    ranged = ranged.withColumn("low", F.transform(places, lambda n: F.coalesce(least(F.col("scores")[n]), F.lit(2**62)))).drop("scores")
    negatives = _best_rows(index, n_blocks, ranged, False, k_negatives)
    for table in (index, anchors):
        discard(table)
    of = positives.select("anchor", (F.col("nth") - 1).alias("band"), F.col("row").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(of, ["anchor", "band"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("nth").alias("rank"), F.col("row").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
