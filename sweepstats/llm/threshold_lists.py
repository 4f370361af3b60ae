"""Hard negatives by the threshold algorithm over sorted lists.

Rows are dealt into blocks. A block keeps one list per dimension, sorted by that
component. An anchor reads each list from the end that its own component's sign
favours, and each row met is scored in full. No row still unread can score more
than the sum of products at the places reached; reading stops once this threshold
falls strictly below the k-th score of every window, or below the window itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepstats.llm.int_vectors import inner_products, integer_vectors, matrix, meetings
from sweepstats.llm.storage import stored

BLOCK_ROWS = 8192
FIRST_DEPTH = 32
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
FOUND = "row long, anchor_id long, place int, vec_id long, score long"


class SortedLists:
    """The rows of a block, and per dimension their order by that component."""

    def __init__(self, rows: pd.DataFrame) -> None:
        rows = rows.sort_values("vec_id")
        self.ids, self.numbers, self.labels = (rows[c].to_numpy() for c in ("vec_id", "row", "label"))
        self.vectors = matrix(rows["payload"])
        self.order = np.argsort(self.vectors, axis=0)
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0).astype(np.float64)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int
             ) -> list[tuple[np.ndarray, np.ndarray]]:
        """(positions, scores) of the k highest scores within each window, of the wanted rows.

        Windows are (lowest, highest) scores. Of equal scores the smaller vec_id comes first.
        """
        size, width = len(self.ids), min(len(anchor), self.vectors.shape[1])
        signs = np.zeros(self.vectors.shape[1])
        signs[:width] = anchor[:width]
        down = signs >= 0
        unread, depth = wanted.copy(), 0
        rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        while depth < size:
            deeper = min(size, max(FIRST_DEPTH, 2 * depth))
            met = np.zeros(size, dtype=bool)
            met[self.order[size - deeper:size - depth, down]] = True
            met[self.order[depth:deeper, ~down]] = True
            new = np.flatnonzero(met & unread)
            unread[new] = False
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, inner_products(anchor[None, :], self.vectors[new])[0]])
            depth = deeper
            threshold = signs @ np.where(down, self.sorted[size - depth], self.sorted[depth - 1])
            threshold += 1e-9 * (1 + abs(threshold))  # rounding must not end the reading too early
            if all(self._done(scores, window, threshold, k) for window in windows):
                break
        order = np.lexsort((rows, -scores))
        rows, scores = rows[order], scores[order]
        inside = [np.flatnonzero((scores >= low) & (scores <= high))[:k] for low, high in windows]
        return [(rows[i], scores[i]) for i in inside]

    @staticmethod
    def _done(scores: np.ndarray, window: tuple[int, int], threshold: float, k: int) -> bool:
        low, high = window
        if threshold < low or low > high:
            return True
        inside = scores[(scores >= low) & (scores <= high)]
        return len(inside) >= k and threshold < np.partition(inside, -k)[-k]


def _read(rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best rows of each block for each window of each anchor sent to it."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lists, asking in meetings(frames, SortedLists):
            anchors = matrix(asking["payload"])
            found = []
            for anchor, row, vec_id, label, lows, highs in zip(
                    anchors, asking["row"], asking["vec_id"], asking["label"], asking["lows"], asking["highs"], strict=True):
                wanted = lists.labels == label if same_label else lists.labels != label
                best = lists.best(anchor, wanted & (lists.numbers != row), list(zip(lows, highs, strict=True)), k)
                found += [pd.DataFrame({"row": row, "anchor_id": vec_id, "place": place,
                                        "vec_id": lists.ids[at], "score": scores}) for place, (at, scores) in enumerate(best)]
            yield pd.concat(found)

    best = Window.partitionBy("row", "place").orderBy(F.desc("score"), "vec_id")
    found = rows.repartition("block").sortWithinPartitions("block", "asks").mapInPandas(read, FOUND)
    return stored(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its positives the best rows of other labels within a window of scores.

    Takes (vec_id, embedding, label); rows where ``anchors`` is true are the
    anchors. Scores are inner products of components floor(256 * x); higher ones
    come first, of equal ones the smaller vec_id. Positives are an anchor's first
    other rows of the same label. Negatives have another label and between
    ``low_percent`` and ``high_percent`` of the positive's score, both included.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. A pair without negatives has no rows.

    Rows take no part if vec_id or label is null or the vector is null, empty, or
    holds null or non-finite components. Shorter vectors count as if zeros
    followed. Of rows that repeat a vec_id each is a row of its own. An empty
    table gives no rows; other columns are ignored.
    """
    rows = integer_vectors(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), "embedding"))
    blocks = max(1, -(-rows.count() // block_rows))
    every = F.array(F.lit(0).cast("long"))
    data = rows.select(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "row",
                       "vec_id", "label", "payload", every.alias("lows"), every.alias("highs"))
    sent = (rows.where("anchor").select("row", "vec_id", "label", "payload")
            .withColumn("asks", F.lit(True))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    whole = sent.withColumn("lows", F.array(F.lit(LOWEST))).withColumn("highs", F.array(F.lit(HIGHEST)))
    near = _read(data.unionByName(whole), positives, same_label=True)

    score = F.col("score").cast("decimal(20,0)")
    windows = near.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.ceil(score * low_percent / 100).cast("long").alias("low"),
        F.floor(score * high_percent / 100).cast("long").alias("high")))).alias("windows"))
    asked = sent.join(windows, "row").select(
        "*", F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs")).drop("windows")
    far = _read(data.unionByName(asked), negatives, same_label=False)
    pairs = near.select("row", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return far.join(pairs, ["row", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
