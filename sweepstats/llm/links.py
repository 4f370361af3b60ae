"""Links between similar items that share a group, found without listing pairs.

Items meet in groups (hash bands, tree leaves). All pairs within a group are
compared inside a task, but only one row per member leaves it: its number of
links and the first member that it is connected with.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepstats.llm.components import components
from sweepstats.llm.storage import stored

PART_ROWS = 8192
PART_BYTES = 32 << 20
SMALL_GROUP = 512  # members that always stay in one part
SPREAD = 16  # parts of a group that is larger, until they reach their full size
TILE = 1024  # members compared with as many others at once
PAIRS_AT_ONCE = 20_000
Alike = Callable[[list[bytes], list[bytes]], tuple[np.ndarray, np.ndarray]]
Shorten = Callable[[bytes, bytes], bytes]


def by_group(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Runs of rows with equal keys from sorted rows, also where they span batches."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        values = frame[keys].to_numpy()
        edges = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *edges[:-1]], edges, strict=False):
            yield frame.iloc[start:end]
        rest = frame.iloc[edges[-1] if len(edges) else 0:]
    if rest is not None and len(rest):
        yield rest


def connected(size: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that the links (x, y) connect it with."""
    roots = np.arange(size)
    while True:
        least = np.minimum(roots[x], roots[y])
        before = roots.copy()
        np.minimum.at(roots, before[x], least)
        np.minimum.at(roots, before[y], least)
        roots = roots[roots]
        if (roots == before).all():
            return roots


def _met_here(groups: np.ndarray, x: np.ndarray, y: np.ndarray, group: int) -> np.ndarray:
    """Whether ``group`` is the smallest one that both ends of each link are in."""
    here = np.zeros(len(x), dtype=bool)
    for start in range(0, len(x), PAIRS_AT_ONCE):
        a, b = groups[x[start:start + PAIRS_AT_ONCE]], groups[y[start:start + PAIRS_AT_ONCE]]
        common = np.zeros(a.shape, dtype=bool)
        for column in range(b.shape[1]):
            common |= a == b[:, column:column + 1]
        here[start:start + PAIRS_AT_ONCE] = np.where(common, a, np.iinfo(np.int64).max).min(axis=1) == group
    return here


def _tiles(part: np.ndarray, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions to compare with each other: within one part, or of one part with another."""
    ones, others = ([at[i:i + TILE] for i in range(0, len(at), TILE)] for at in map(np.flatnonzero, (part == low, part == high)))
    return itertools.combinations_with_replacement(ones, 2) if low == high else itertools.product(ones, others)


def _compare(alike: Alike) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in by_group(frames, ["group", "low", "high"]):
            rows = rows.drop_duplicates("item")
            group, low, high = (int(rows[c].iat[0]) for c in ("group", "low", "high"))
            width = max(map(len, rows["groups"]))
            groups = np.stack([np.pad(g, (0, width - len(g)), mode="edge") for g in rows["groups"]])
            weight, item, payload = (rows[c].to_numpy() for c in ("weight", "item", "payload"))
            links, every = np.zeros(len(rows)), np.arange(len(rows))
            roots = every
            for one, other in _tiles(rows["part"].to_numpy(), low, high):
                here = payload[one].tolist()
                x, y = alike(here, here if one is other else payload[other].tolist())
                x, y = one[x], other[y]
                if one is other:
                    x, y = x[x < y], y[x < y]
                here = _met_here(groups, x, y, group)
                x, y = x[here], y[here]
                if len(x):
                    links += np.bincount(x, weight[y], len(rows)) + np.bincount(y, weight[x], len(rows))
                    roots = connected(len(rows), np.concatenate((x, every)), np.concatenate((y, roots)))
            some = links > 0
            if some.any():
                yield pd.DataFrame({"item": item[some], "links": links[some].astype(np.int64), "root": item[roots][some]})
    return compare


def _parts(part_rows: int) -> Column:
    """Into how many parts a group of this ``size`` and these ``bytes`` is dealt."""
    rows = F.least(F.lit(part_rows), F.greatest(F.lit(SMALL_GROUP), F.col("size") / SPREAD))
    return F.ceil(F.greatest(F.col("size") / rows, F.col("bytes") / PART_BYTES)).alias("parts")


def _shortened(members: DataFrame, compared: DataFrame, shorten: Shorten) -> DataFrame:
    """(group, item, payload): payloads of large groups, each shortened by the smallest one of its group."""
    def change(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = b""
        for frame in frames:
            short = []
            for item, payload in zip(frame["member"], frame["payload"], strict=True):
                if pd.isna(item):
                    common = payload
                short.append(shorten(payload, common))
            yield pd.DataFrame({"group": frame["group"], "item": frame["member"], "payload": short})[frame["member"].notna()]

    part = F.pmod(F.xxhash64("item"), F.col("parts")).alias("part")
    smallest = members.groupBy("group", "parts").agg(F.min(F.struct("bytes", "item"))["item"].alias("item"))
    common = smallest.select("group", "item", F.lit(None).cast("long").alias("member"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    rows = members.select("group", "item", F.col("item").alias("member"), part).unionByName(common).join(compared, "item")
    # Nulls come first, so each part starts with what its payloads are shortened by.
    return (rows.select("group", "part", "member", "payload").repartition("group", "part")
            .sortWithinPartitions("group", "part", "member").mapInPandas(change, "group long, item long, payload binary"))


def link_items(items: DataFrame, payloads: Callable[[DataFrame], DataFrame], alike: Alike, shorten: Shorten | None,
               part_rows: int = PART_ROWS) -> tuple[DataFrame, DataFrame]:
    """Links of ``items`` (item: long, weight: long, bytes: long, groups: array<long>).

    ``payloads`` gets the items that share a group with others and returns what
    is compared (item, payload: binary). ``alike`` returns the linked pairs between
    two lists of payloads, as two arrays of positions. It may get the same list
    twice; pairs of one item with itself are then ignored.

    Returns (item, links), the summed weights of all linked items, and (item,
    component); items without links are in neither. Groups with the same members
    are compared once. A link counts in the smallest group that both ends share.

    Large groups are dealt into parts of at most ``part_rows`` items and about
    ``PART_BYTES`` (by the ``bytes`` of their payloads), and every two parts meet on
    their own, so no task holds a whole large group. Each payload is then sent once
    per part. ``shorten(payload, common)``, if given, first leaves out of each what
    it has in common with the smallest one of its group; ``alike`` only gets
    payloads that were shortened by the same one, or not at all.
    """
    places = items.select("item", "bytes", F.explode(F.array_distinct("groups")).alias("group"))
    marks = [F.bit_xor(F.xxhash64("item", F.lit(seed))).alias(f"mark{seed}") for seed in (1, 2)]
    groups = places.groupBy("group").agg(F.count("*").alias("size"), F.sum("bytes").alias("bytes"), *marks).where("size > 1")
    once = stored(groups.groupBy("size", "bytes", "mark1", "mark2").agg(F.min("group").alias("group"))
                  .select("group", _parts(part_rows)))
    members = stored(places.join(once, "group"))
    compared = stored(payloads(members.select("item").distinct()))
    if shorten is None:
        ready = members.drop("bytes").join(compared, "item")
    else:
        short = stored(_shortened(stored(members.where("parts > 1")), compared, shorten))
        sizes = short.groupBy("group").agg(F.count("*").alias("size"), F.sum(F.octet_length("payload")).alias("bytes"))
        ready = members.where("parts = 1").drop("bytes").join(compared, "item").unionByName(
            short.join(sizes.select("group", _parts(part_rows)), "group"))
    rows = (ready.join(items.select("item", "weight", "groups"), "item")
            .withColumn("part", F.pmod(F.xxhash64("item"), F.col("parts")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                    "part", "item", "weight", "groups", "payload"))
    found = stored(rows.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
                   .mapInPandas(_compare(alike), "item long, links long, root long"))
    return (found.groupBy("item").agg(F.sum("links").alias("links")),
            components(found.select(F.col("item").alias("a"), F.col("root").alias("b"))))
