"""Mix sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepstats.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
STRATUM_ROWS = 2000


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Per source: source_size, rows, target and rate (target / size).

    ``sizes`` has source and size. Sources in code point order, null last, weigh
    ``weights`` in turn and share the total size. No target exceeds ``most``
    times its source's size; what is above goes to the others by weight. That
    settles at target = min(most * size, level * weight) with one level for
    all, found here by running sums over the sources in the order in which they
    reach their bounds. The windows see one row per source, not per document.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").cast("long").alias("source_size"), F.count("*").alias("rows"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn(
        "weight", F.array(*(F.lit(float(w)) for w in weights))[turn]).withColumn(
        "bound", F.lit(float(most)) * F.col("source_size"))
    order = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The level if this source and all later ones stay below their bounds.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levels = weighed.withColumn(
        "level", F.when(level * F.col("weight") <= F.col("bound"), level))
    target = F.least(F.col("bound"), F.coalesce(F.max("level").over(everything) * F.col("weight"), F.col("bound")))
    return levels.withColumn("target", target).select(
        "source", "source_size", "rows", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(F.lit(1.0)).alias("rate"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
        seed: int = 17) -> DataFrame:
    """``docs`` with mix_size, mix_source_size, mix_target and mix_copies.

    A document is taken floor(rate) times, and once more with a probability of
    the rate's fraction. This is systematic sampling with a start seeded by a hash,
    spread evenly over documents of similar size: each source is dealt by hash into
    strata of about ``STRATUM_ROWS`` rows, and within a stratum, ordered by
    size, the running sum of the fraction passes a whole number at the documents
    that are taken. So words taken stay closer to the target than with
    independent draws, a hot source is spread over many tasks, and reruns agree.

    Null texts have size 0; a null source is a source of its own. A source
    without words keeps each document once. An empty table gives no rows.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")))
    sized = docs.withColumn("mix_size", word_count()).withColumn("_mix_key", key)
    # Written first, so that Spark knows its size: one row per source, small enough to send to all tasks.
    targets = stored(source_targets(sized.select("source", F.col("mix_size").alias("size")), weights, most))
    rates = targets.select(
        F.col("source").alias("_mix_source"), F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target"), F.col("rate").alias("_mix_rate"), F.col("rows").alias("_mix_rows"))
    dealt = (sized.join(rates, F.col("source").eqNullSafe(F.col("_mix_source")))
             .withColumn("_mix_stratum", F.pmod(F.col("_mix_key"), F.ceil(F.col("_mix_rows") / STRATUM_ROWS))))
    place = F.row_number().over(
        Window.partitionBy("_mix_source", "_mix_stratum").orderBy(F.desc("mix_size"), "_mix_key"))
    start = F.pmod(F.xxhash64(F.lit(seed), "_mix_source", "_mix_stratum"), F.lit(1 << 20)) / float(1 << 20)
    fraction = F.col("_mix_rate") - F.floor("_mix_rate")
    extra = F.floor(start + place * fraction) - F.floor(start + (place - 1) * fraction)
    return (dealt.withColumn("mix_copies", (F.floor("_mix_rate") + extra).cast("int"))
            .drop("_mix_source", "_mix_rate", "_mix_rows", "_mix_key", "_mix_stratum"))
