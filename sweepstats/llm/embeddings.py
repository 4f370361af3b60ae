"""Near-duplicate embeddings with a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction. Vectors near
a split go to both sides, so close pairs are rarely parted, and several trees
make up for the rest. Vectors are compared exactly within leaves; verified links
are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepstats.llm.links import link_items
from sweepstats.llm.storage import stored

SIMILARITY = 0.95
TREES = 5
LEAF_ROWS = 400
SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 64 << 20
LEAST_SAMPLE = 16
OVERLAP = 0.25  # of the largest distance of linked vectors, on either side of a split


@dataclass(frozen=True)
class Split:
    """Vectors up to ``at`` in this direction go left, others right; those near it, both ways."""

    direction: np.ndarray
    at: float
    left: int
    right: int


@dataclass(frozen=True)
class Forest:
    """Splits by node number; other numbers are leaves. ``roots`` has the first node of each tree."""

    splits: dict[int, Split]
    roots: tuple[int, ...]
    overlap: float

    def leaves(self, vectors: np.ndarray) -> list[list[int]]:
        """The leaves that each unit vector falls into, over all trees."""
        found: list[list[int]] = [[] for _ in vectors]
        todo = [(root, np.arange(len(vectors))) for root in self.roots]
        while todo:
            node, rows = todo.pop()
            split = self.splits.get(node)
            if split is None:
                for row in rows.tolist():
                    found[row].append(node)
            elif len(rows):
                place = vectors[rows] @ split.direction - split.at
                todo += [(split.left, rows[place <= self.overlap]), (split.right, rows[place > -self.overlap])]
        return found


def grow(sample: np.ndarray, rows: int, similarity: float, trees: int, leaf_rows: int, seed: int) -> Forest:
    """Split a sample of ``rows`` unit vectors until leaves hold about ``leaf_rows`` of all.

    A split that parts hardly anything, as within many near copies of one
    vector, is not made; the leaf stays as large as it is.
    """
    random = np.random.default_rng(seed)
    reach = OVERLAP * np.sqrt(2 - 2 * similarity) / np.sqrt(max(sample.shape[1], 1)) * 2
    enough = max(LEAST_SAMPLE, leaf_rows * len(sample) / max(rows, 1))
    splits, roots, last = {}, [], 0
    for _ in range(trees):
        last += 1
        roots.append(last)
        todo = [(last, np.arange(len(sample)))]
        while todo:
            node, inside = todo.pop()
            if len(inside) <= enough:
                continue
            direction = random.normal(size=sample.shape[1])
            direction /= np.linalg.norm(direction)
            place = sample[inside] @ direction
            at = float(np.median(place))
            left, right = inside[place - at <= reach], inside[place - at > -reach]
            if max(len(left), len(right)) > 0.7 * len(inside):
                continue
            splits[node] = Split(direction, at, last + 1, last + 2)
            todo += [(last + 1, left), (last + 2, right)]
            last += 2
    return Forest(splits, tuple(roots), reach)


def similar_vectors(ones: list[bytes], others: list[bytes], similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both lists of all pairs of unit vectors with this cosine or more."""
    left, right = (np.stack([np.frombuffer(p) for p in payloads]) for payloads in (ones, others))
    return np.nonzero(left @ right.T >= similarity)


def _unit(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector with length one in double precision; None if it has no direction."""
    if vector is None or not len(vector):
        return None
    values = np.array(vector, dtype=np.float64)  # null becomes NaN
    if not np.isfinite(values).all() or not values.any():
        return None
    values = values / np.abs(values).max()
    return values / np.linalg.norm(values)


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, trees: int = TREES,
                 leaf_rows: int = LEAF_ROWS, seed: int = 11) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Vectors are linked at this cosine or more. n_links counts the others linked
    directly; component_id is the smallest vec_id that links lead to; the row
    with that id is kept. Equal vectors are compared once and linked with each
    other. Vectors that are null, empty, zero, or hold null or non-finite values
    link with nothing, and so do vectors of different lengths. An empty table
    gives no rows; other columns are ignored.

    The trees are fitted on about ``SAMPLE_ROWS`` vectors, or ``SAMPLE_BYTES`` of
    them if that is less; all are looked up.
    """
    def normalise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            units = [_unit(v) for v in frame["embedding"]]
            yield pd.DataFrame({"vec_id": frame["vec_id"].astype("Int64"),
                                "payload": [None if u is None else u.tobytes() for u in units]})

    known = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
                   .mapInPandas(normalise, "vec_id long, payload binary"))
    classes = stored(known.where("payload IS NOT NULL").groupBy("payload").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("weight")).withColumn("item", F.monotonically_increasing_id()))
    forests = {}
    for size in classes.groupBy(F.length("payload").alias("bytes")).count().collect():
        alike = classes.where(F.length("payload") == size["bytes"])
        share = min(1.0, SAMPLE_ROWS / size["count"], SAMPLE_BYTES / (size["count"] * size["bytes"]))
        chosen = alike.where(F.pmod(F.xxhash64("payload"), F.lit(1 << 30)) < int(share * (1 << 30))).select("payload")
        sample = [np.frombuffer(r["payload"]) for r in chosen.collect()]
        forests[size["bytes"]] = grow(np.stack(sample) if sample else np.zeros((0, size["bytes"] // 8)),
                                      size["count"], similarity, trees, leaf_rows, seed)
    shared = vectors.sparkSession.sparkContext.broadcast(forests)  # bounded by the samples

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame["payload"].str.len()):
                leaves = shared.value[size].leaves(np.stack([np.frombuffer(p) for p in rows["payload"]]))
                # Leaves of vectors of another length have other numbers.
                yield pd.DataFrame({"item": rows["item"], "weight": rows["weight"], "bytes": size,
                                    "groups": [np.array(f) + (size << 32) for f in leaves]})

    items = stored(classes.select("item", "weight", "payload").mapInPandas(
        look_up, "item long, weight long, bytes long, groups array<long>"))
    links, groups = link_items(items, lambda some: classes.join(some, "item").select("item", "payload"),
                               lambda ones, others: similar_vectors(ones, others, similarity), None)
    placed = stored(classes.join(links, "item", "left").join(groups, "item", "left")
                    .withColumn("component", F.coalesce("component", "item")))
    firsts = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    found = stored(placed.join(firsts, "component").select(
        "payload", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    component = F.coalesce("component_id", "vec_id")
    return known.join(found, "payload", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
