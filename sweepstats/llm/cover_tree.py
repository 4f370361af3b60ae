"""Exact search for the highest inner products with a dual-tree cover tree.

One cover tree indexes queries and data together. Its centres are a sample in
farthest-first order: the first so many centres are always a net of the sample
whose members lie apart by more than the next centre's distance. Levels are such
nets, each about twice as fine as the one before.

Every query first meets a block of its own cell, which gives its group of queries
a worst k-th score. Then pairs of nodes (a group of queries, a group of data) are
followed from the root down. By the covering radii no product of two members can
exceed a bound; a pair whose bound lies below the group's worst k-th score is
dropped with all its descendants. Queries are sent to what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepstats.llm.int_vectors import inner_products, integer_vectors, matrix, meetings
from sweepstats.llm.storage import stored

SAMPLE_ROWS = 8192
CELLS = 512
CELL_ROWS = 2048
BLOCK_ROWS = 4096
NEVER = np.iinfo(np.int64).min
FOUND = "row long, cell int, query_id long, vec_id long, score long"


@dataclass(frozen=True)
class CoverTree:
    """``centres`` in farthest-first order; level l has the first ``sizes[l]`` of them."""

    centres: np.ndarray
    sizes: tuple[int, ...]
    parents: tuple[np.ndarray, ...]  # of the centres of each level, in the level before

    @staticmethod
    def grow(sample: np.ndarray, cells: int) -> CoverTree:
        """A tree with at most so many leaves over a sample of vectors."""
        points = sample.astype(np.float64)
        chosen, gaps = [0], [np.inf]
        away = np.linalg.norm(points - points[0], axis=1)
        while len(chosen) < cells and away.max() > 0:
            chosen.append(int(away.argmax()))
            gaps.append(float(away.max()))
            away = np.minimum(away, np.linalg.norm(points - points[chosen[-1]], axis=1))
        centres, sizes, scale = points[chosen], [1], gaps[1] if len(gaps) > 1 else 0.0
        while sizes[-1] < len(chosen):
            scale /= 2
            finer = int(np.searchsorted(-np.array(gaps), -scale))
            if finer > sizes[-1]:
                sizes.append(finer)
        parents = [np.zeros(1, dtype=int)]
        for coarse, fine in zip(sizes, sizes[1:], strict=False):
            parents.append(_nearest(centres[:fine], centres[:coarse])[0])
        return CoverTree(centres, tuple(sizes), tuple(parents))

    def radii(self, leaves: np.ndarray) -> list[np.ndarray]:
        """Covering radii by level, from those of the leaves; negative where a node is empty."""
        found = [leaves]
        for level in range(len(self.sizes) - 1, 0, -1):
            up, fine = self.parents[level], self.centres[:self.sizes[level]]
            reach = np.where(found[0] < 0, -1.0, found[0] + np.linalg.norm(fine - self.centres[up], axis=1))
            above = np.full(self.sizes[level - 1], -1.0)
            np.maximum.at(above, up, reach)
            found.insert(0, above)
        return found

    def meeting(self, query_radii: np.ndarray, data_radii: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """Which leaves (queries, data) can hold a product of at least the queries' worst k-th score."""
        asked, held = self.radii(query_radii), self.radii(data_radii)
        least = [worst]
        for level in range(len(self.sizes) - 1, 0, -1):
            above = np.full(self.sizes[level - 1], np.inf)
            np.minimum.at(above, self.parents[level], least[0])
            least.insert(0, above)
        alive = np.ones((1, 1), dtype=bool)
        for level, size in enumerate(self.sizes):
            up, centres = self.parents[level], self.centres[:size]
            norms = np.linalg.norm(centres, axis=1)
            q, d = asked[level][:, None], held[level][None, :]
            bound = centres @ centres.T + q * norms[None, :] + d * norms[:, None] + q * d
            bound += 1e-9 * (1 + np.abs(bound))  # rounding must not drop a tie
            alive = alive[up][:, up] & (q >= 0) & (d >= 0) & (bound >= least[level][:, None])
        return alive


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, and an upper bound of the distance to it."""
    width = max(points.shape[1], centres.shape[1])
    points, centres = (np.pad(m.astype(np.float64), ((0, 0), (0, width - m.shape[1]))) for m in (points, centres))
    cell = ((centres * centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return cell, np.linalg.norm(points - centres[cell], axis=1) * (1 + 1e-9)


def ranked(scores: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (row, column) of the k highest scores of each row that reach its floor.

    Of equal scores the first columns are taken.
    """
    if scores.shape[1] > k:
        floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
    row, column = np.nonzero(scores >= np.maximum(floor, NEVER + 1)[:, None])
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _search(rows: DataFrame, k: int) -> DataFrame:
    """The k best scores of each query within each block that it was sent to."""
    def prepare(own: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = own.sort_values("vec_id")
        return own["vec_id"].to_numpy(), own["row"].to_numpy(), matrix(own["payload"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (ids, numbers, vectors), asking in meetings(frames, prepare):
            scores = inner_products(matrix(asking["payload"]), vectors)
            scores[asking["row"].to_numpy()[:, None] == numbers[None, :]] = NEVER
            query, found = ranked(scores, asking["floor"].to_numpy(), k)
            yield pd.DataFrame({"row": asking["row"].to_numpy()[query], "cell": asking["cell"].to_numpy()[query],
                                "query_id": asking["vec_id"].to_numpy()[query],
                                "vec_id": ids[found], "score": scores[query, found]})

    return stored(rows.repartition("block").sortWithinPartitions("block", "asks").mapInPandas(search, FOUND))


def top_matches(vectors: DataFrame, asks: Column, k: int = 5, cell_rows: int = CELL_ROWS,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k highest inner products of each query with all other rows of ``vectors``.

    Takes (vec_id, embedding); rows where ``asks`` is true are the queries.
    Components x count as floor(256 * x). Returns query_id, rank (from 1),
    vec_id, score; of equal scores the smaller vec_id comes first. A query with
    fewer than k other rows gets them all.

    Rows take no part if vec_id is null or the vector is null, empty, or holds
    null or non-finite components. Shorter vectors count as if zeros followed.
    Of rows that repeat a vec_id each is a row of its own: a query finds the
    others, and repeated queries have repeated results. An empty table gives no
    rows; other columns are ignored.

    The tree has at most ``CELLS`` leaves, chosen from about ``SAMPLE_ROWS`` rows.
    Large leaves are dealt into blocks of about ``block_rows``.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(asks, F.lit(False)).alias("query"), "embedding"))
    total = rows.count()
    share = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_ROWS / max(total, 1)) * (1 << 30))
    sample = rows.where(share).select("payload").toPandas()["payload"]  # bounded by SAMPLE_ROWS
    if not len(sample):
        sample = rows.select("payload").limit(1).toPandas()["payload"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    tree = CoverTree.grow(matrix(sample), min(CELLS, -(-total // cell_rows)))
    shared = spark.sparkContext.broadcast(tree.centres)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                cell, away = _nearest(matrix(frame["payload"]), shared.value)
                yield frame.assign(cell=cell.astype(np.int32), away=away)

    placed = stored(rows.mapInPandas(
        place, "vec_id long, query boolean, payload binary, row long, cell int, away double"))
    cells = placed.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks"), F.max("away").alias("radius"),
        F.count_if("query").alias("queries"), F.max(F.when(F.col("query"), F.col("away"))).alias("query_radius")).toPandas()
    sizes = F.broadcast(spark.createDataFrame(cells[["cell", "blocks"]], "cell int, blocks long"))  # at most CELLS rows
    block = (F.col("cell").cast("long") * (1 << 32) + F.pmod(F.xxhash64("row"), F.col("blocks"))).alias("block")
    data = stored(placed.join(sizes, "cell").select(
        block, F.lit(False).alias("asks"), "row", "vec_id", "cell", F.lit(NEVER + 1).alias("floor"), "payload", "query"))
    queries = data.where("query").drop("query").withColumn("asks", F.lit(True))
    data = data.drop("query")

    near = _search(data.unionByName(queries), k)
    kth = stored(near.groupBy("row", "cell").agg(F.count("*").alias("found"), F.min("score").alias("kth")).where(f"found = {k}"))
    known = kth.groupBy("cell").agg(F.count("*").alias("known"), F.min("kth").alias("worst")).toPandas()
    cells = cells.merge(known, "left", "cell")
    worst, query_radius, radius = np.full(len(tree.centres), -np.inf), *np.full((2, len(tree.centres)), -1.0)
    at = cells["cell"].to_numpy()
    worst[at] = np.where(cells["known"] == cells["queries"], cells["worst"], -np.inf)
    query_radius[at], radius[at] = cells["query_radius"].fillna(-1), cells["radius"]
    one, other = np.nonzero(tree.meeting(query_radius, radius, worst))
    pairs = spark.createDataFrame(pd.DataFrame({"cell": one, "met": other}), "cell int, met int")  # at most CELLS ** 2

    sent = (queries.drop("floor").join(kth.select("row", F.col("kth").alias("floor")), "row", "left")
            .withColumn("floor", F.coalesce("floor", F.lit(NEVER + 1)))
            .join(F.broadcast(pairs), "cell").join(sizes.select(F.col("cell").alias("met"), "blocks"), "met")
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("to", F.col("met").cast("long") * (1 << 32) + F.col("part")).where("to <> block")
            .select(F.col("to").alias("block"), "asks", "row", "vec_id", "cell", "floor", "payload"))
    far = _search(data.unionByName(sent), k)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (near.unionByName(far).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
