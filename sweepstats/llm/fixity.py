"""Fixity audit of archive replicas with Merkle trees over offset ranges.

A leaf is the hash of one archive record. Leaves are combined by ordered offset
ranges: level 0 covers ``SPAN`` bytes of an archive per node, each further level
``FANOUT`` nodes of the one below, up to one root per archive. Two replicas are
compared by their roots; only ranges whose hashes differ are descended into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepstats.llm.storage import stored

SPAN = 1 << 20
FANOUT = 64


def _range() -> Column:
    """The range of level 0 that a record lies in. Those without an offset have ranges of their own, by their hash."""
    unplaced = -1 - F.conv(F.substring("hash", 1, 3), 16, 10).cast("long")
    return F.when(F.col("offset") < 0, unplaced).otherwise(F.floor(F.col("offset") / SPAN))


def record_hashes(records: DataFrame) -> DataFrame:
    """(archive, offset, length, hash) of every record (archive, offset, record).

    A null archive is the archive '', a null offset is -1, a null record hashes
    like an empty one but has length -1. The table is written once: it is all
    that later steps read, so record contents are read and hashed only once.
    """
    length = F.coalesce(F.octet_length("record"), F.lit(-1)).cast("long")
    return stored(records.select(
        F.coalesce("archive", F.lit("")).alias("archive"),
        F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("offset"),
        length.alias("length"),
        F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("hash")))


def _combined(children: DataFrame, order: str, node: Column) -> DataFrame:
    """Nodes over ordered children; a node has at most the children of its range."""
    members = F.sort_array(F.collect_list(F.struct(order, "hash")))
    joined = F.concat_ws("|", F.transform(members, lambda m: F.concat_ws(":", m[order], m["hash"])))
    return children.groupBy("archive", node.alias("node")).agg(F.sha2(joined, 256).alias("hash"))


def tree_levels(*hashes: DataFrame) -> int:
    """Levels above the first that trees of these replicas need to end in one root."""
    last = max((h.agg(F.max("offset")).first()[0] or 0) for h in hashes) // SPAN
    levels = 0
    while last:
        last, levels = last // FANOUT, levels + 1
    return levels


def merkle_tree(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """Node tables (archive, node, hash) from level 0 to the roots."""
    leaves = hashes.withColumn("range", _range()).withColumn("hash", F.concat_ws(":", "length", "hash"))
    tree = [stored(_combined(leaves, "offset", F.col("range")))]
    for _ in range(levels):
        tree.append(_combined(tree[-1], "node", F.floor(F.col("node") / FANOUT)))
    return tree


def _differing(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Keys on one side only, or with different hashes."""
    a = left.select(*keys, F.col("hash").alias("expected"))
    b = right.select(*keys, F.col("hash").alias("found"))
    return a.join(b, list(keys), "full").where("NOT expected <=> found")


def audit(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` differs: archive, offset, damage, length, found_length.

    Both tables have archive, offset and record; more columns are ignored. All
    records at an offset are compared. ``damage`` is ``changed``, ``missing``,
    ``added``, or ``repeated`` when an equal record stands there more or less often.
    Of records without an offset none is ``changed``: the old one is missing and
    the new one added. Equal tables, and two empty ones, give no rows.
    """
    sides = record_hashes(records), record_hashes(replica)
    levels = tree_levels(*sides)
    trees = [merkle_tree(side, levels) for side in sides]
    branches = _differing(trees[0][levels], trees[1][levels], "archive", "node").select("archive", "node")
    for level in range(levels - 1, -1, -1):
        above = branches.withColumnRenamed("node", "parent")
        inside = [tree[level].withColumn("parent", F.floor(F.col("node") / FANOUT))
                  .join(above, ["archive", "parent"], "left_semi") for tree in trees]
        branches = _differing(*inside, "archive", "node").select("archive", "node")
    branches = stored(branches)
    place = ["archive", "offset"]
    expected, found = (side.withColumn("node", _range()).join(branches, ["archive", "node"], "left_semi")
                       .groupBy(*place, "length", "hash").agg(F.count("*").alias(times))
                       for side, times in zip(sides, ("expected", "found"), strict=True))
    differing = stored(expected.join(found, [*place, "length", "hash"], "full").where("NOT expected <=> found"))
    repeated = differing.where("expected IS NOT NULL AND found IS NOT NULL").select(
        *place, F.lit("repeated").alias("damage"), "length", F.col("length").alias("found_length"))
    # The records gone from an offset and those new there are taken for each other in order.
    alone = F.when(F.col("offset") < 0, F.concat_ws(":", "hash", F.col("found").isNull())).otherwise("")
    order = Window.partitionBy(*place, "alone", F.col("found").isNull()).orderBy("length", "hash")
    single = differing.where("expected IS NULL OR found IS NULL").withColumn("alone", alone).withColumn(
        "nth", F.row_number().over(order))
    pairs = single.groupBy(*place, "alone", "nth").agg(
        F.max(F.when(F.col("found").isNull(), F.col("length"))).alias("length"),
        F.max(F.when(F.col("expected").isNull(), F.col("length"))).alias("found_length"))
    damage = F.when(F.col("found_length").isNull(), "missing").when(F.col("length").isNull(), "added").otherwise("changed")
    return pairs.select(*place, damage.alias("damage"), "length", "found_length").unionByName(repeated)
