"""Hard negatives for contrastive training: rows of other labels that score nearly as high as an anchor's positives.

Anchors are compared with all rows, block by block.  Tasks hold the rows and
get the anchors in groups of bounded size.  Scores are exact inner products of
integer vectors, from Strassen's recursive multiplication.  Every task keeps
only the best rows of each anchor and window; these short lists are merged in
Spark, so no task or driver ever holds all scores of an anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citemirror.llm.vectors import integer_matrix, is_finite
from citemirror.session import materialize
from citemirror.sources.ingest import ship_package

POSITIVES = NEGATIVES = 5
LOWEST_PERCENT, HIGHEST_PERCENT = 80, 100
"""Where a negative's score lies, as shares of the positive's."""

ANCHORS_AT_ONCE = 50_000
TILE_ROWS, TILE_ANCHORS = 4096, 1024
LEAF = 32
_NONE = np.iinfo(np.int64).min

_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Doubles hold every sum exactly up to 2**53, and multiply faster."""
    if a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two integer matrices by seven products of their quarters, down to LEAF rows or columns.

    Odd sizes are padded with zeros, which are cut off the result.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return _leaf_product(a, b)
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    h, i, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:h, :i], a[:h, i:], a[h:, :i], a[h:, i:]
    b11, b12, b21, b22 = b[:i, :j], b[:i, j:], b[i:, :j], b[i:, j:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class Best:
    """The ``size`` highest scores of each slot, ties by smaller id; lists can be merged in any order."""

    def __init__(self, slots: int, size: int):
        self.scores = np.full((slots, size), _NONE)
        self.ids = np.zeros((slots, size), np.int64)

    def merge(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Bring the rows ``scores`` and ``ids`` into these slots; _NONE scores are empty places."""
        s, i = np.hstack([self.scores[slots], scores]), np.hstack([self.ids[slots], ids])
        best = np.lexsort((i, ~s), axis=1)[:, :self.scores.shape[1]]
        self.scores[slots], self.ids[slots] = np.take_along_axis(s, best, 1), np.take_along_axis(i, best, 1)

    def filled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, score and id of every place taken."""
        slot, place = np.nonzero(self.scores != _NONE)
        return slot, self.scores[slot, place], self.ids[slot, place]


def _highest(scores: np.ndarray, allowed: np.ndarray, upper: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row and upper bound, the highest allowed scores up to it: scores and columns, both (rows, bounds, size).

    Of equal scores the first columns count.  Each score is joined with its
    column to one number, so that one sort of a row serves all its bounds.
    """
    n = scores.shape[1]
    if n * int(np.abs(scores).max(initial=0)) >= 2 ** 61:
        raise ValueError("scores are too large to be ranked exactly")
    keys = np.where(allowed, scores * n + np.arange(n - 1, -1, -1), _NONE)
    keys.sort(axis=1)
    keys = np.hstack([np.full((len(keys), size), _NONE), keys])
    last = np.stack([np.searchsorted(row, bounds) for row, bounds in zip(keys, np.minimum(upper, 2 ** 61 // n) * n + n)])
    found = np.take_along_axis(keys[:, None, :], np.maximum(last[:, :, None] - 1 - np.arange(size), 0), 2)
    return np.where(found == _NONE, _NONE, found // n), np.where(found == _NONE, 0, n - 1 - found % n)


def _tiles(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors in tiles with rising ids; a row that occurs again in its tile is left out."""
    for batch in batches:
        for start in range(0, len(batch), TILE_ROWS):
            b = batch.slice(start, TILE_ROWS)
            ids, labels = (b.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
            x = integer_matrix(b.column(2), width)
            if len(np.unique(ids)) < len(ids):
                rows = np.unique(np.column_stack([ids, labels, x]), axis=0)
                ids, labels, x = rows[:, 0], rows[:, 1], rows[:, 2:]
            order = np.argsort(ids, kind="stable")
            yield ids[order], labels[order], x[order]


def _search(batches: Iterable[pa.RecordBatch], anchors: dict[str, np.ndarray], size: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """The best rows of each anchor and window: slot, score, id.

    ``anchors["upper"]`` and ``anchors["lower"]`` hold each anchor's windows of
    scores.  Positives have the anchor's label and another id, negatives another label.
    """
    windows = anchors["upper"].shape[1]
    best = Best(len(anchors["id"]) * windows, size)
    for ids, labels, x in _tiles(batches, anchors["x"].shape[1]):
        for start in range(0, len(anchors["id"]), TILE_ANCHORS):
            a = {k: v[start:start + TILE_ANCHORS] for k, v in anchors.items()}
            scores = strassen(np.pad(a["x"], ((0, 0), (0, x.shape[1] - a["x"].shape[1]))), np.ascontiguousarray(x.T))
            equal = labels == a["label"][:, None]
            found, columns = _highest(scores, equal & (ids != a["id"][:, None]) if same_label else ~equal, a["upper"], size)
            found = np.where(found >= a["lower"][:, :, None], found, _NONE)
            slots = np.arange(start * windows, start * windows + len(a["id"]) * windows)
            best.merge(slots, found.reshape(-1, size), ids[columns].reshape(-1, size))
    slot, score, row = best.filled()
    yield pa.record_batch([slot, score, row], ["slot", "score", "id"])


def _top(spark, rows: DataFrame, anchors: dict[str, np.ndarray], size: int, same_label: bool) -> DataFrame:
    """slot, score, id, rank: the lists of all tasks merged."""
    sent = spark.sparkContext.broadcast(anchors)
    lists = rows.mapInArrow(lambda it: _search(it, sent.value, size, same_label), "slot long, score long, id long").distinct()
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _mine(rows: DataFrame, anchors: pa.Table) -> DataFrame:
    """Hard negatives of one group of anchors."""
    spark = rows.sparkSession
    column = lambda c: anchors.column(c).to_numpy()
    group = {"id": column("id"), "label": column("label"), "x": integer_matrix(anchors.column("vector").combine_chunks())}
    any_score = {"upper": np.full((len(anchors), 1), 2 ** 61), "lower": np.full((len(anchors), 1), _NONE)}
    positives = _top(spark, rows, group | any_score, POSITIVES, True).toArrow()
    at, place = positives.column("slot").to_numpy(), positives.column("rank").to_numpy() - 1
    scores, ids = np.full((len(anchors), POSITIVES), -1), np.zeros((len(anchors), POSITIVES), np.int64)
    scores[at, place], ids[at, place] = positives.column("score").to_numpy(), positives.column("id").to_numpy()
    # The lowest score with 100 * score >= 80 * positive; a negative positive leaves an empty window.
    window = {"upper": scores * HIGHEST_PERCENT // 100, "lower": -(-scores * LOWEST_PERCENT // 100)}
    pairs = spark.createDataFrame(pa.table({
        "slot": np.arange(scores.size), "anchor_id": np.repeat(group["id"], POSITIVES), "positive_id": ids.ravel(),
        "positive_score": scores.ravel()}))
    return _top(spark, rows, group | window, NEGATIVES, False).join(pairs, "slot").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels with nearly the positive's score.

    Positives are the POSITIVES other rows of the anchor's label with the
    highest scores; negatives the NEGATIVES rows of other labels whose scores
    lie between LOWEST_PERCENT and HIGHEST_PERCENT of the positive's.  Ties go
    to the smaller id.  One row per anchor, positive and negative: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.

    * Rows without id, label or vector, or with a missing, infinite or NaN component, take no part.
    * A row that is there twice counts once.  An id is expected to stand for one vector.
    * A shorter vector counts as ended with zeros.
    * An anchor without positives, or whose windows hold no row, gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    known = vectors.where(is_finite(f"`{vector}`") & F.col(f"`{vec_id}`").isNotNull() & F.col(f"`{label}`").isNotNull())
    columns = [F.col(f"`{c}`").cast("long").alias(a) for c, a in ((vec_id, "id"), (label, "label"))] + [F.col(f"`{vector}`").alias("vector")]
    rows = known.select(*columns)
    anchors = known.where(is_anchor).select(*columns).distinct()
    groups = -(-anchors.count() // ANCHORS_AT_ONCE)
    found = spark.createDataFrame([], _RESULT)
    for g in range(groups):
        group = anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == g).toArrow()
        if len(group):
            found = found.unionByName(materialize(_mine(rows, group), "negatives"))
    return found
