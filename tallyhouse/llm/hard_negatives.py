"""Hard negatives: rows of another label that score close below an anchor's positives.

Scores are inner products of vectors rounded to whole numbers, so ranks are
exact. Rows and anchors are dealt into blocks of bounded size, and every pair
of blocks is one threshold join: an index leaves out each row's leading
dimensions as long as their norm alone cannot lift a score to the threshold,
adds up the scores over the rest, passes over pairs that the norms left out
cannot bring up to it, and finishes the others. Thresholds start high and are
lowered for the anchors whose windows are not full yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import settled

_STEP = 8  # dimensions that are indexed or left out together
_SIDE_BY_SIDE = 64  # anchors scored at once; bounds the memory of a task
_FOUND = "anchor_id long, place int, id long, score long"


class ThresholdIndex:
    """One block of vectors of whole numbers, searched for large inner products."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort((vectors ** 2).sum(axis=0))
        self.vectors = vectors[:, self.order]
        self.norms = self._leading_norms(self.vectors)
        self.typical_norm = float(np.median(self.norms[:, -1]))

    @staticmethod
    def _leading_norms(vectors: np.ndarray) -> np.ndarray:
        """Norm of the first 0, 1, 2, ... steps of each vector."""
        squares = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], _STEP), axis=1)
        return np.sqrt(np.cumsum(np.pad(squares, ((0, 0), (1, 0))), axis=1))

    def at_least(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs (row, anchor) whose score is ``least`` of that anchor or more, and the scores."""
        anchors = anchors[:, self.order]
        norms = self._leading_norms(anchors)
        # No score can reach its threshold over leading dimensions with a norm below this.
        needed = (least / np.maximum(norms[:, -1], 1)).min()
        left_out = np.maximum((self.norms < needed).sum(axis=1) - 1, 0)
        indexed = np.flatnonzero(self.norms[:, -1] >= needed)
        indexed = indexed[np.argsort(left_out[indexed], kind="stable")]
        left_out = left_out[indexed]
        partial = np.zeros((len(indexed), len(anchors)))
        for step in range(norms.shape[1] - 1):
            rows, span = np.searchsorted(left_out, step, side="right"), slice(step * _STEP, (step + 1) * _STEP)
            partial[:rows] += self.vectors[indexed[:rows], span] @ anchors[:, span].T
        reach = partial + self.norms[indexed, left_out][:, None] * norms[:, left_out].T
        row, anchor = np.nonzero(reach >= least - 0.5)  # scores are whole numbers, the norms are rounded
        score = partial[row, anchor]
        for step in range(int(left_out.max(initial=0))):
            rest, span = np.flatnonzero(left_out[row] > step), slice(step * _STEP, (step + 1) * _STEP)
            score[rest] += (self.vectors[indexed[row[rest]], span] * anchors[anchor[rest], span]).sum(axis=1)
        reached = score >= least[anchor]
        return indexed[row[reached]], anchor[reached], score[reached]


def _fill_windows(rows: pd.DataFrame, asking: pd.DataFrame, k: int, same_label: bool) -> Iterator[pd.DataFrame]:
    """The first ``k`` rows of a block in each window of each anchor."""
    index = ThresholdIndex(np.stack(rows["vector"].to_numpy()).astype(float))
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    for start in range(0, len(asking), _SIDE_BY_SIDE):
        part = asking.iloc[start:start + _SIDE_BY_SIDE]
        anchors, own_ids, own_labels = np.stack(part["vector"].to_numpy()).astype(float), part["id"].to_numpy(), part["label"].to_numpy()
        low, high = (np.stack(part[side].to_numpy()).astype(float) for side in ("low", "high"))
        unit = np.sqrt((anchors ** 2).sum(axis=1)) * index.typical_norm
        share, open_ = 0.5, np.arange(len(part))
        while len(open_):
            last = share < 0.05
            least = np.maximum(np.minimum(share * unit, high.max(axis=1)) if not last else -np.inf, low.min(axis=1))[open_]
            row, anchor, score = index.at_least(anchors[open_], least)
            anchor = open_[anchor]
            wanted = ((labels[row] == own_labels[anchor]) == same_label) & (ids[row] != own_ids[anchor])
            row, anchor, score = row[wanted], anchor[wanted], score[wanted]
            order = np.lexsort((ids[row], -score, anchor))
            row, anchor, score = row[order], anchor[order], score[order]
            found, full = [], np.full(len(part), True)
            for place in range(low.shape[1]):
                inside = np.flatnonzero((score >= low[anchor, place]) & (score <= high[anchor, place]))
                count = np.bincount(anchor[inside], minlength=len(part))
                first = inside[np.arange(len(inside)) - (np.cumsum(count) - count)[anchor[inside]] < k]
                full[open_] &= (count[open_] >= k) | (least <= low[open_, place])
                found.append((place, first))
            for place, first in found:
                first = first[full[anchor[first]]]
                yield pd.DataFrame({"anchor_id": own_ids[anchor[first]], "place": place, "id": ids[row[first]], "score": score[first].astype(np.int64)})
            open_ = open_[~full[open_]]
            share *= 0.6


def first_in_windows(
    rows: DataFrame, asking: DataFrame, k: int, same_label: bool, block_rows: int = 4096, block_anchors: int = 16384,
) -> DataFrame:
    """For each anchor and window, the ``k`` rows with the highest scores inside it: (anchor_id, place, rank, id, score).

    ``rows`` holds (id, label, vector), ``asking`` also the bounds ``low`` and
    ``high`` of each anchor's windows, the same number for all; ``place`` is a
    window's position from 0. Equal scores go to the smaller id.
    """
    def dealt(table: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        blocks = max(1, -(-table.count() // size))
        return table.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), blocks

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    (indexed, row_blocks), (anchors, anchor_blocks) = dealt(rows, block_rows, "row_block"), dealt(asking, block_anchors, "anchor_block")
    indexed = indexed.withColumn("anchor_block", each(anchor_blocks))
    anchors = anchors.withColumn("row_block", each(row_blocks))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "place": [], "id": [], "score": []}, dtype=np.int64)]
        for _, alike in block.groupby(block["vector"].map(len)):
            asks = alike["low"].notna()
            if asks.any() and not asks.all():
                found += _fill_windows(alike[~asks], alike[asks], k, same_label)
        return pd.concat(found)

    per_block = indexed.unionByName(anchors, allowMissingColumns=True).groupBy("row_block", "anchor_block").applyInPandas(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id"))
    return per_block.withColumn("rank", rank).where(F.col("rank") <= k).select("anchor_id", "place", "rank", "id", "score")


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Each component becomes ``floor(scale * x)`` and scores are inner products.
    An anchor's positives are the ``positives`` other rows of its label with the
    highest scores. For each of them, the rows of other labels scoring ``low``
    to ``high`` percent of the positive are its hard negatives; the first
    ``negatives`` are returned. Equal scores go to the smaller key.

    Rows take no part if their key, label or vector is null, if the vector is
    empty or holds a null or non-finite component, or if its scaled length
    reaches 2**26, where scores would no longer be exact. Rows that share a key
    count as one, with the smallest label and then vector. Vectors of another
    length than the anchor's are not compared with it.
    """
    doubles = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < 2.0 ** 26))
    plain = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable).select(
        F.col(key).cast("long").alias("id"), F.struct(F.col(label).alias("label"), doubles.alias("vector")).alias("row"), is_anchor.alias("is_anchor"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    known = settled(
        plain.groupBy("id").agg(F.min("row").alias("row"), F.bool_or("is_anchor").alias("is_anchor")).select("id", "row.*", "is_anchor")
        .where((F.size("vector") > 0) & (length < 2.0 ** 52)), "vectors")
    vectors, anchors = known.drop("is_anchor"), known.where("is_anchor").drop("is_anchor")

    anywhere = anchors.withColumns({side: F.array(F.lit(end)) for side, end in (("low", float("-inf")), ("high", float("inf")))})
    best = settled(first_in_windows(vectors, anywhere, positives, same_label=True), "positives")

    def percent(share: int, up: bool) -> Column:
        """That share of a score, rounded up or down to a whole number."""
        hundredfold = F.col("score") * (-share if up else share)
        whole = F.call_function("div", hundredfold - F.pmod(hundredfold, F.lit(100)), F.lit(100))
        return (-whole if up else whole).cast("double")

    windows = best.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("rank") - 1, F.struct(percent(low, True).alias("low"), percent(high, False).alias("high"))))).alias("by_place"))

    def bounds(side: str, missing: float) -> Column:
        """That side of all windows; an anchor with few positives gets empty windows for the missing ones."""
        places = F.sequence(F.lit(0), F.lit(positives - 1))
        return F.transform(places, lambda place: F.coalesce(F.try_element_at("by_place", place)[side], F.lit(missing)))

    asking = anchors.join(windows, "id").withColumns({"low": bounds("low", float("inf")), "high": bounds("high", float("-inf"))}).drop("by_place")
    found = first_in_windows(vectors, asking, negatives, same_label=False).select(
        "anchor_id", (F.col("place") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = best.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return named.join(found, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
