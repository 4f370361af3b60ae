"""Vectors of integers, and blocks of them that queries are sent to.

Inner products of integers are exact, so ties are real ties and every way of
computing a ranking gives the same one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepstats.llm.storage import stored

SCALE = 256
LARGEST_SQUARE = 2.0**62  # longer vectors could have inner products that no long holds
EXACT_SQUARE = 2.0**53  # up to here sums of products are exact in double precision

Prepared = TypeVar("Prepared")


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` (embedding and further columns) with payload, the integer vector, and a number per row.

    Each component x becomes floor(256 * x). Left out are vectors that are null
    or empty, hold null or non-finite components, or are too long for exact
    inner products (2 ** 31 and more).
    """
    others = [c for c in vectors.columns if c != "embedding"]

    def scaled(vector: np.ndarray | None) -> bytes | None:
        if vector is None or not len(vector):
            return None
        values = np.floor(np.array(vector, dtype=np.float64) * SCALE)  # null becomes NaN
        with np.errstate(invalid="ignore"):
            return values.astype(np.int32).tobytes() if values @ values < LARGEST_SQUARE else None

    def convert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[others].assign(payload=[scaled(v) for v in frame["embedding"]])

    schema = ", ".join(f"{c} {vectors.schema[c].dataType.simpleString()}" for c in others)
    numbered = vectors.mapInPandas(convert, f"{schema}, payload binary").where("payload IS NOT NULL")
    return stored(numbered.withColumn("row", F.monotonically_increasing_id()))


def matrix(payloads: pd.Series) -> np.ndarray:
    """One row per payload. A vector shorter than others counts as if zeros followed."""
    width = max(map(len, payloads), default=0)
    joined = b"".join(p.ljust(width, b"\0") for p in payloads)
    return np.frombuffer(joined, dtype=np.int32).reshape(len(payloads), width // 4)


def inner_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The exact inner product of each row of ``one`` with each of ``other``."""
    width = min(one.shape[1], other.shape[1])
    one, other = one[:, :width].astype(np.float64), other[:, :width].astype(np.float64)
    largest = max((float((side * side).sum(axis=1).max(initial=0)) for side in (one, other)))
    if largest < EXACT_SQUARE:
        return (one @ other.T).astype(np.int64)
    return one.astype(np.int64) @ other.astype(np.int64).T


def meetings(frames: Iterator[pd.DataFrame], prepare: Callable[[pd.DataFrame], Prepared]
             ) -> Iterator[tuple[Prepared, pd.DataFrame]]:
    """Each block, prepared once, with each batch of the queries sent to it.

    Takes rows sorted by (block, asks): those of a block come before its queries,
    so only one block and one batch are in memory.
    """
    number, own, block = None, [], None
    for frame in frames:
        for at, rows in frame.groupby("block", sort=False):
            if at != number:
                number, own, block = at, [], None
            own.append(rows[~rows["asks"]])
            asking = rows[rows["asks"]]
            if len(asking):
                if block is None:
                    block = prepare(pd.concat(own, ignore_index=True))
                own = []
                yield block, asking
