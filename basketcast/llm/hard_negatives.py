"""Mines hard negatives: for an anchor and a positive, close vectors of other labels.

The score of two vectors is the inner product of their components as whole
numbers, floor(scale * x). An anchor's positives are the best-scoring other vectors
of its label. A hard negative of a positive has another label and a score between two given
shares of the positive's score, so it is close, but not so close that it may be a positive itself.

All vectors are compared with the anchors in a grid of bounded cells, each a block of
vectors and a group of anchors. A block is stored by dimension. For each anchor,
dimensions are read in descending order of the anchor's magnitude in them. After
every few, the least and most that the remaining ones can still contribute (from
the block's lowest and highest value in each) bound every vector's score. Vectors whose
bounds rule them out leave the candidates, and the last dimensions are read for the
few that remain. Each cell returns its best few; their ranking over all cells is exact.

Odd rows: rows with a null label, a null vector, or a null or non-finite component take no
part. Of rows with the same id, one is taken. A shorter vector counts as ending in
zeros. Equal scores rank by id. An empty table, or one without anchors, gives no rows.
Other columns are ignored. The absolute products that make up
a score must add up to less than 2^63.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.llm.tables import stored, without_repeated_keys

# Size of a cell: a few megabytes of vectors and at most some tens of megabytes of anchors.
BLOCK_VECTORS = 8192
GROUP_ANCHORS = 65536
# Dimensions read between two looks at the candidates.
DIMENSIONS_A_STEP = 16

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    taken = vectors.select("vec_id", "label", "embedding").where("vec_id is not null and label is not null").where(finite)
    return without_repeated_keys(taken, "vec_id")


class _Block:
    """A block of vectors by dimension, rows of one label side by side."""

    def __init__(self, rows: pd.DataFrame, scale: int):
        rows = rows.sort_values(["label", "vec_id"])
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.width = max(map(len, rows["embedding"]))
        self.values = _whole_numbers(rows["embedding"], self.width, scale).T.copy()
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)
        self.largest = np.maximum(np.abs(self.low), np.abs(self.high)).astype(np.float64)
        self.small = self.values.astype(np.float32)

    def label_range(self, label: int) -> slice:
        return slice(np.searchsorted(self.labels, label), np.searchsorted(self.labels, label, "right"))

    def scores(self, anchor: np.ndarray, among: np.ndarray | slice, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """(positions, scores) of the vectors in `among` that keep(lower bounds, upper bounds) never rules out."""
        anchor = anchor[: self.width]
        # 32-bit floats hold these whole numbers exactly up to 2^24, 64-bit integers all others.
        exact = np.abs(anchor.astype(np.float64)) @ self.largest[: len(anchor)] < 2**24
        values, kind = (self.small, np.float32) if exact else (self.values, np.int64)
        order = np.argsort(-np.abs(anchor), kind="stable")
        at_low, at_high = anchor * self.low[: len(anchor)], anchor * self.high[: len(anchor)]
        least = np.append(np.minimum(at_low, at_high)[order][::-1].cumsum()[::-1], 0)
        most = np.append(np.maximum(at_low, at_high)[order][::-1].cumsum()[::-1], 0)
        left = np.arange(len(self.ids))[among]
        scores, whole = np.zeros(len(left), kind), isinstance(among, slice)
        for first in range(0, len(order), DIMENSIONS_A_STEP):
            read = order[first : first + DIMENSIONS_A_STEP]
            part = values[read, among] if whole else values[read[:, None], left]
            scores = scores + anchor[read].astype(kind) @ part
            done = first + len(read)
            stays = keep(scores + kind(least[done]), scores + kind(most[done]))
            if not stays.all():
                left, scores, whole = left[stays], scores[stays], False
            if not len(left):
                break
        return left, scores.astype(np.int64)


def _whole_numbers(vectors: pd.Series, width: int, scale: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = np.floor(scale * np.asarray(vector, np.float64))
    return out


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _at_least_kth(k: int) -> Keep:
    """Keeps what can still be among the k best."""

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= np.partition(low, -k)[-k] if len(low) > k else np.ones(len(low), bool)

    return keep


def _in_cells(vectors: DataFrame, anchors: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """compare(vectors, anchors) for each cell of the grid of vector blocks and anchor groups."""
    blocks = 1 + vectors.count() // BLOCK_VECTORS
    groups = 1 + anchors.count() // GROUP_ANCHORS

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def one_of(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    rows = vectors.withColumn("block", one_of(blocks)).withColumn("anchor_group", every(groups))
    asked = anchors.withColumn("anchor_group", one_of(groups)).withColumn("block", every(blocks))
    cell = ["block", "anchor_group"]

    def compared(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        found = list(compare(block, group)) if len(block) and len(group) else []
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    return rows.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(compared, schema)


def _ranked(found: DataFrame, key: list[str], other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
    lowest_percent: int = 50, highest_percent: int = 95,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of the table (vec_id, label, embedding).

    Each anchor has up to `positives` positives, and each of those up to
    `negatives` hard negatives, whose scores lie between the two percentages of the positive's score.
    """
    usable = stored(_usable(vectors), "vectors")
    anchors = usable.where(is_anchor)

    def near(rows: pd.DataFrame, group: pd.DataFrame) -> Iterator[tuple]:
        block = _Block(rows, scale)
        keep = _at_least_kth(positives + 1)  # the anchor itself may be in the block
        for anchor, values in zip(group.itertuples(), _whole_numbers(group["embedding"], _width(group), scale)):
            at, scores = block.scores(values, block.label_range(anchor.label), keep)
            others = block.ids[at] != anchor.vec_id
            ids, scores = block.ids[at][others], scores[others]
            for i in _best(ids, scores, positives):
                yield anchor.vec_id, ids[i], scores[i]

    found = _in_cells(usable, anchors, near, "vec_id long, positive_id long, score long")
    best = _ranked(found, ["vec_id"], "positive_id", positives)
    windows = best.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    asked = stored(anchors.join(windows, "vec_id"), "anchors")

    def between(rows: pd.DataFrame, group: pd.DataFrame) -> Iterator[tuple]:
        block = _Block(rows, scale)
        for anchor, values in zip(group.itertuples(), _whole_numbers(group["embedding"], _width(group), scale)):
            scored = [(p["positive_id"], int(p["score"])) for p in anchor.positives]
            limits = [(p, s, -(-lowest_percent * s // 100), highest_percent * s // 100) for p, s in scored]
            lowest, highest = min(x[2] for x in limits), max(x[3] for x in limits)
            at, scores = block.scores(values, slice(None), lambda low, high: (high >= lowest) & (low <= highest))
            others = block.labels[at] != anchor.label
            ids, scores = block.ids[at][others], scores[others]
            for positive_id, score, low, high in limits:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                for i in inside[_best(ids[inside], scores[inside], negatives)]:
                    yield anchor.vec_id, positive_id, score, ids[i], scores[i]

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, score long"
    ranked = _ranked(_in_cells(usable, asked, between, schema), ["anchor_id", "positive_id"], "negative_id", negatives)
    return ranked.select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")
    )


def _width(rows: pd.DataFrame) -> int:
    return max(map(len, rows["embedding"]))
