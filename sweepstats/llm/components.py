"""Connected components of a link table."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweepstats.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(item, component) for every item in ``edges`` (a, b: long); component is one of its items.

    Each round joins every item to the first of itself and its neighbours, in an
    order that changes from round to round, and goes on with the links between
    the joined items. A constant share of them vanishes in each round, also in
    long chains. Only minima are kept per item, so an item may have any number of
    links.
    """
    found, number = None, 0
    edges = stored(edges.where("a <> b").distinct())
    while not edges.isEmpty():
        mask = F.lit(random.Random(number).getrandbits(62))
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(ends.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("first")).select(
            F.col("a").alias("item"),
            F.least(F.col("a").bitwiseXOR(mask), "first").bitwiseXOR(mask).alias("component")))
        one, other = (joined.select(F.col("item").alias(end), F.col("component").alias(f"to_{end}")) for end in "ab")
        edges = stored(edges.join(one, "a").join(other, "b")
                       .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct())
        if found is None:
            found = joined
        else:
            later = joined.select(F.col("item").alias("component"), F.col("component").alias("next"))
            found = stored(found.join(later, "component", "left").select(
                "item", F.coalesce("next", "component").alias("component")))
        number += 1
    if found is None:
        return edges.select(F.col("a").alias("item"), F.col("b").alias("component"))
    return found
