"""Exact duplicates by naming fixed-size blocks with integers.

Every text is cut into blocks of equal size. The distinct blocks are sorted and
numbered, so equal blocks get one integer and different blocks never share one.
Adjacent pairs of integers are then sorted and numbered the same way, again and
again, until one integer is left for each document: its identity. Texts are
equal exactly when their identities are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepstats.llm.storage import stored, text_key

BLOCK_BYTES = 16384
END = -1  # stands after the last name of a text; no block or pair has it


def _blocks(text: str | None, size: int) -> tuple[str, list[tuple[bytes, bytes]]]:
    """Digest of the whole normalised text, and (digest, bytes) of its blocks."""
    raw = (text or "").encode().lower()  # on bytes, lower() changes A-Z only
    whole = hashlib.sha256(raw)
    if len(raw) <= size:
        return whole.hexdigest(), [(whole.digest(), raw)]
    cut = [raw[i:i + size] for i in range(0, len(raw), size)]
    return whole.hexdigest(), [(hashlib.sha256(b).digest(), b) for b in cut]


def _number(distinct: DataFrame, *columns: str) -> DataFrame:
    """Distinct rows sorted within their partitions and numbered in that order."""
    return distinct.sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def duplicate_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its group of equal texts.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the largest doc_id is kept (a null id is the
    smallest; of rows with the same id, one is kept). Columns: doc_id, text_key,
    keep_id, group_size, kept, text_sha256. An empty table gives no rows; other
    columns of ``docs`` are ignored.

    Texts are shuffled once, without the copies that one task sees. A block's
    digest is only its address in the table of names: naming compares whole
    blocks, and two different blocks at one address raise an error.
    """
    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [_blocks(t, block_bytes) for t in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].astype("Int64"), "text_key": frame["text_key"],
                "text_sha256": [s for s, _ in found],
                "blocks": [[d for d, _ in b] for _, b in found]})

    def contents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            once = {d: b for t in frame["text"] for d, b in _blocks(t, block_bytes)[1]}
            yield pd.DataFrame({"digest": once.keys(), "block": once.values()})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("text_key"))
    rows = stored(
        texts.mapInPandas(digests, "doc_id long, text_key long, text_sha256 string, blocks array<binary>")
        .withColumn("row", F.monotonically_increasing_id()))
    names = stored(_number(
        texts.select("text").mapInPandas(contents, "digest binary, block binary").distinct(), "block")
        .select("digest", "name"))
    if not names.groupBy("digest").count().filter("count > 1").isEmpty():
        raise ValueError("two different blocks have one digest; choose another block size")

    single = F.size("blocks") == 1
    short = rows.filter(single).select("row", F.col("blocks")[0].alias("digest")).join(names, "digest")
    identities = short.select("row", F.lit(0).alias("rounds"), "name")
    long_rows = rows.filter(~single)
    most = long_rows.agg(F.max(F.size("blocks"))).first()[0]
    if most:
        named = (long_rows.select("row", F.posexplode("blocks").alias("place", "digest"))
                 .join(names, "digest").select("row", "place", "name"))
        rounds = (most - 1).bit_length()
        for _ in range(rounds):
            half = F.col("place") % 2
            pairs = named.groupBy("row", F.floor(F.col("place") / 2).alias("place")).agg(
                F.max(F.when(half == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(END)).alias("right"))
            pairs = stored(pairs)
            pair_names = stored(_number(pairs.select("left", "right").distinct(), "left", "right"))
            named = pairs.join(pair_names, ["left", "right"]).select("row", "place", "name")
        identities = identities.unionByName(
            named.select("row", F.lit(rounds).alias("rounds"), "name"))

    known = stored(rows.drop("blocks").join(identities, "row"))
    groups = stored(known.groupBy("rounds", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")))
    return (known.join(groups, ["rounds", "name"])
            .select("doc_id", "text_key", F.col("keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("keep.row") == F.col("row")).alias("kept"), "text_sha256"))
