"""Pack tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sweepstats.llm.storage import stored

CAPACITY = 1024
END_ID = 2
RANKS = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}  # one token wherever it stands in a text
# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def encoder(folder: str) -> tiktoken.Encoding:
    """Byte-level BPE of 50,256 ranks and the special token."""
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def _pieces(docs: DataFrame, folder: str, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32); only the first piece may be shorter."""
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = encoder(folder)
        for frame in frames:
            rows = []
            for row, text in enumerate(frame["text"]):
                ids = np.array(known.encode(text or "", allowed_special="all") + [END_ID], dtype="<u4")
                start, stop, piece = 0, len(ids) % capacity or capacity, 0
                while start < len(ids):
                    rows.append((row, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    start, stop, piece = stop, stop + capacity, piece + 1
            found = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
            found.insert(0, "doc_id", frame["doc_id"].astype("Int64").take(found.pop("row")).array)
            yield found

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _pair(total: int, most: int, free: np.ndarray) -> tuple[int, ...] | None:
    """Two available lengths, the longer one first and at most ``most``, with this sum.

    ``free`` has the number of unused pieces by length and serves as the index:
    compared with its own reverse, it shows every sum of two at once.
    """
    both = (free[1:total] > 0) & (free[total - 1:0:-1] > 0)
    if total % 2 == 0 and free[total // 2] == 1:
        both[total // 2 - 1] = False
    found = np.flatnonzero(both[:most]) + 1
    found = found[found * 2 >= total]
    return (int(found[-1]), total - int(found[-1])) if len(found) else None


def _exact(gap: int, parts: int, free: np.ndarray) -> tuple[int, ...] | None:
    """``parts`` available lengths, longest first, that fill ``gap`` exactly."""
    if parts == 1:
        return (gap,) if free[gap] else None
    if parts == 2:
        return _pair(gap, gap, free)
    for longest in np.flatnonzero(free[:gap - 1])[::-1]:
        if longest * 3 < gap:
            break
        free[longest] -= 1
        rest = _pair(gap - int(longest), int(longest), free)
        free[longest] += 1
        if rest:
            return (int(longest), *rest)
    return None


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """The plan with the fewest sequences among exact fills by up to one, two or three lengths.

    Triples close more gaps but can use up the short pieces too early. Planning
    works on counts by length only, so all three plans take well under a second.
    """
    plans = [_plan(counts, capacity, most) for most in (3, 2, 1)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(counts: dict[int, int], capacity: int, most_parts: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths and how many sequences use each.

    From the longest length down, gaps are closed exactly by single lengths,
    then by sums of two, then of three, each as often as its pieces allow. What
    finds no exact complement goes, longest first, into the sequence with the
    smallest gap that takes it. The work depends on the number of different
    lengths, never on the number of pieces.
    """
    free = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        free[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []
    if free[capacity]:
        plan.append(((capacity,), int(free[capacity])))
        free[capacity] = 0
    for parts in range(1, most_parts + 1):
        for length in range(capacity - 1, 0, -1):
            while free[length]:
                free[length] -= 1
                others = _exact(capacity - length, parts, free)
                free[length] += 1
                if others is None:
                    break
                pattern = (length, *others)
                times = min(int(free[part]) // need for part, need in Counter(pattern).items())
                for part in pattern:
                    free[part] -= times
                plan.append((pattern, times))

    bins: dict[int, Counter] = {}  # by gap: patterns that leave it
    for length in range(capacity - 1, 0, -1):
        left = int(free[length])
        while left:
            gap = min((g for g, patterns in bins.items() if g >= length and patterns), default=None)
            if gap is None:
                each = capacity // length
                for fill, times in ((each, left // each), (left % each, 1)):
                    if fill and times:
                        bins.setdefault(capacity - fill * length, Counter())[(length,) * fill] += times
                break
            pattern, times = bins[gap].popitem()
            taken = min(times, left)
            if times > taken:
                bins[gap][pattern] = times - taken
            bins.setdefault(gap - length, Counter())[(*pattern, length)] += taken
            left -= taken
    return plan + [(pattern, times) for patterns in bins.values() for pattern, times in patterns.items()]


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document (doc_id, text) and where it is packed.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. A
    document's token ids end with id 2; only documents longer than ``capacity``
    are cut. Null text counts as empty, so it has the end id alone; repeated
    rows are packed as often as they occur; an empty table gives no rows.

    The plan is made from the number of pieces per length (at most ``capacity``
    numbers). Pieces find their places by their rank among those of equal
    length; ranks are counted within hash buckets, so a length that a third of
    all pieces share is spread over many tasks.
    """
    spark = docs.sparkSession
    pieces = stored(_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], capacity))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, taken, sequence = [], Counter(), 0
    for pattern, times in packing_plan(counts, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    places = spark.createDataFrame(
        slots, "length long, first long, stop long, first_sequence long, offset long")

    buckets = max(1, int(max(counts.values(), default=1) ** 0.5))
    dealt = pieces.withColumn("bucket", F.pmod(
        F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = (dealt.withColumn("place", F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")) - 1)
        .join(firsts, ["length", "bucket"])
        .withColumn("rank", F.col("before") + F.col("place")))
    return (ranked.join(F.broadcast(places), "length")  # bounded by the number of lengths
            .filter("rank >= first AND rank < stop")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"))
