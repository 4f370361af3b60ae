"""Near copies: n-gram Jaccard join with MinHash banding."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepstats.llm.codepoints import codes, in_categories
from sweepstats.llm.links import link_items
from sweepstats.llm.storage import stored, text_key

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
BAND_ROWS = 5
SEGMENT = 1 << 20  # characters hashed at once
COLUMNS = 4096


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words: runs of letters, marks and digits, in lower case."""
    found, start = [], 0
    while start < len(text):
        end = text.find(" ", start + SEGMENT)
        end = len(text) if end < 0 else end
        points = codes(text[start:end].lower())
        inside = in_categories("LMN")[points]
        edges = np.diff(np.concatenate(([False], inside, [False])).view(np.int8))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        if len(starts):
            lengths = ends - starts
            place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            letters = _mix(points[inside].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(21)))
            found.append(_mix(np.add.reduceat(letters, np.cumsum(lengths) - lengths)))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words.

    A shorter text is one shingle of all its words; one without words has none.
    """
    hashes = _word_hashes(text or "")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    total = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for place in range(size):
        total = (total + hashes[place:len(total) + place]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(_mix(total))


def choose_bands(similarity: float, recall: float, rows: int = BAND_ROWS) -> int:
    """Bands of ``rows`` hashes that find a pair of this similarity with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def band_hashes(found: np.ndarray, bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """One hash per band of the smallest values under ``bands * rows`` hash functions."""
    random = np.random.default_rng(5)
    factors = random.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for start in range(0, len(found), 2048):
        least = np.minimum(least, (found[start:start + 2048, None] * factors).min(axis=0))
    total = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        total = _mix(total + column)
    return total.view(np.int64)


def payload(found: np.ndarray) -> bytes:
    """A shingle set as it is compared: its size, then its values."""
    return np.concatenate(([np.uint64(len(found))], found)).tobytes()


def differences(whole: bytes, common: bytes) -> bytes:
    """The set's size, then the values that are in only one of the set and the ``common`` one."""
    values = np.frombuffer(whole, dtype=np.uint64)
    return np.concatenate((values[:1], np.setxor1d(values[1:], np.frombuffer(common, dtype=np.uint64)[1:], True))).tobytes()


def _columns(sets: list[np.ndarray], shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``shared`` values are in which set, in the order of the values."""
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    number = np.searchsorted(shared, values)
    known = np.append(shared, 0)[number] == values
    known &= number < len(shared)
    order = np.argsort(number[known], kind="stable")
    return number[known][order], owners[known][order]


def similar_sets(ones: list[bytes], others: list[bytes], similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both lists of all pairs of shingle sets with this Jaccard similarity or more.

    Two sets differ in as many values as their differences from a common set do,
    so whole sets and differences are compared alike.
    """
    sides = [[np.frombuffer(p, dtype=np.uint64) for p in payloads] for payloads in (ones, others)]
    sizes, counts = ([np.array([measure(s) for s in sets]) for sets in sides] for measure in (lambda s: int(s[0]), lambda s: len(s) - 1))
    sides = [[s[1:] for s in sets] for sets in sides]
    if ones is others:
        shared, holders = np.unique(np.concatenate(sides[0]), return_counts=True)
        shared = shared[holders > 1]
    else:
        shared = np.intersect1d(*(np.unique(np.concatenate(sets)) for sets in sides), assume_unique=True)
    placed = [_columns(sets, shared) for sets in sides]
    common = np.zeros((len(ones), len(others)))
    for start in range(0, len(shared), COLUMNS):
        matrices = []
        for sets, (number, owners) in zip(sides, placed, strict=True):
            low, high = np.searchsorted(number, (start, start + COLUMNS))
            matrices.append(np.zeros((len(sets), min(COLUMNS, len(shared) - start)), dtype=np.float32))
            matrices[-1][owners[low:high], number[low:high] - start] = 1
        common += matrices[0] @ matrices[1].T
    total = sizes[0][:, None] + sizes[1]
    both = (total - counts[0][:, None] - counts[1]) / 2 + common
    return np.nonzero(both >= similarity * (total - both) - 1e-3)


def near_copies(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its group of near copies.

    Documents are linked when the sets of their ``words``-word shingles have a
    Jaccard similarity of ``similarity`` or more; ``recall`` is the probability with
    which banding finds a pair just that similar, and every pair found is verified
    on the full sets. Columns: doc_id, text_key, group_id (the smallest doc_id that
    links lead to), n_links (other documents linked directly), kept (the first
    document of its group).

    Documents with equal sets form one class and are compared once. Null texts
    and texts without words are linked with nothing. An empty table gives no
    rows; other columns are ignored.
    """
    bands = choose_bands(similarity, recall)

    def signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingles(t, words) for t in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].astype("Int64"), "text_key": frame["text_key"],
                "shingle_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "bytes": [s.nbytes for s in sets],
                "groups": [band_hashes(s, bands) if len(s) else None for s in sets]})

    def contents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"item": frame["item"], "payload": [payload(shingles(t, words)) for t in frame["text"]]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("text_key"))
    signed = stored(texts.mapInPandas(
        signatures, "doc_id long, text_key long, shingle_key binary, bytes long, groups array<long>"))
    classes = stored(signed.where("shingle_key IS NOT NULL").groupBy("shingle_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.count("*").alias("weight"),
        F.first("bytes").alias("bytes"), F.first("groups").alias("groups")).withColumn("item", F.monotonically_increasing_id()))

    def payloads(items: DataFrame) -> DataFrame:
        firsts = classes.join(items, "item").select(
            "item", F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
        return texts.join(firsts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))).select(
            "item", "text").mapInPandas(contents, "item long, payload binary").dropDuplicates(["item"])

    links, groups = link_items(classes.select("item", "weight", "bytes", "groups"), payloads,
                               lambda ones, others: similar_sets(ones, others, similarity), differences)
    placed = stored(classes.drop("groups", "bytes").join(links, "item", "left").join(groups, "item", "left")
                    .withColumn("component", F.coalesce("component", "item")))
    firsts = stored(placed.groupBy("component").agg(F.min("first").alias("keep")))
    known = stored(placed.join(firsts, "component").select(
        "shingle_key", "keep", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    this = F.struct("doc_id", "text_key")
    return signed.drop("groups", "bytes").join(known, "shingle_key", "left").select(
        "doc_id", "text_key", F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.col("keep").isNull() | (F.col("keep") == this)).alias("kept"))
