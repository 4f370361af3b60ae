"""Join strategies with explicit size checks.

Dimension tables here (runs, specifications, stack outputs, flavors) are small
compared with the log and metric facts, but they grow with the number of runs,
so a side is broadcast only after counting it against a bound. Beyond the bound
the join falls back to a shuffle strategy that stays balanced.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepstats.sources.sinks import intermediate

# Rows a dimension may have to be broadcast. A run row with its parsed
# specification is a few KB, so this bounds the broadcast to tens of MB.
MAX_BROADCAST_ROWS = 20_000

# Hashes of repeated keys that are broadcast: 8 bytes each, some tens of MB in memory.
MAX_REPEATED_KEYS = 1_000_000


# Size checks already made for a DataFrame object during one query's planning.
_CHECKED: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1).

    The answer is remembered for the same DataFrame object, so a query that
    passes one table to several joins counts it once.
    """
    seen = _CHECKED.setdefault(df, {})
    if max_rows not in seen:
        seen[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return seen[max_rows]


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       basis: DataFrame | None = None) -> DataFrame:
    """Broadcast hint only for a side proven to be small; otherwise a plain join.

    ``basis`` is a table with at least as many rows as ``df`` (the table a
    one-row-per-run dimension is derived from, say). Counting it reads only
    Parquet footers, where counting ``df`` would run its whole lineage.
    """
    return F.broadcast(df) if is_small(df if basis is None else basis, max_rows) else df


def range_join(facts: DataFrame, ranges: DataFrame, keys: list[str], ts: str,
               lo: str, hi: str, max_rows: int = MAX_BROADCAST_ROWS,
               how: str = "inner", basis: DataFrame | None = None) -> DataFrame:
    """Join each fact row to every range row with equal keys and lo <= ts <= hi.

    ``hi`` may be NULL for an open range. Both sides are keyed by (keys, time
    bucket), each range being repeated for the buckets it covers, so a row meets
    only ranges of about its own time, however many share its key (such as the
    runs of one log group). The range side is broadcast when it is small
    (``basis`` as in ``broadcast_if_small``), in buckets of a day to keep it so.
    Otherwise buckets of an hour spread a hot key over many tasks.

    Rows later than every bound of a range share one last bucket. Open ranges
    end there, so the facts need not be read for their latest time.
    """
    small = is_small(ranges if basis is None else basis, max_rows)
    seconds = F.lit(86400 if small else 3600)

    def bucket(t: str) -> Column:
        return F.floor(F.unix_seconds(F.col(t)) / seconds)

    last = ranges.agg(F.max(F.greatest(bucket(lo), bucket(hi))) + 1).scalar()
    rb = ranges.filter(F.col(hi).isNull() | (F.col(lo) <= F.col(hi))).withColumn(
        "_bucket", F.explode(F.sequence(bucket(lo), F.coalesce(bucket(hi), last))))
    fb = facts.withColumn("_bucket", F.least(bucket(ts), last))
    fact, span = (lambda c: F.col(f"fact.`{c}`")), (lambda c: F.col(f"span.`{c}`"))
    cond = reduce(lambda a, c: a & c, [fact(k) == span(k) for k in [*keys, "_bucket"]]
                  + [fact(ts) >= span(lo), span(hi).isNull() | (fact(ts) <= span(hi))])
    joined = fb.alias("fact").join((F.broadcast(rb) if small else rb).alias("span"), cond, how)
    return joined.select(*[fact(c) for c in facts.columns],
                         *[span(c) for c in ranges.columns if c not in keys])


def settle_repeats(rows: DataFrame, keys: list[str], resolve: Callable[[DataFrame], DataFrame],
                   max_keys: int = MAX_REPEATED_KEYS) -> DataFrame:
    """``resolve(rows)``, where ``resolve`` settles rows with equal ``keys`` and leaves single ones as they are.

    Repeated deliveries are rare in a large table. So tasks exchange only hashes of
    the keys, and only rows whose hash occurs more than once are resolved; all others
    are passed on by the task that reads them. (Different keys with one hash are
    resolved too, which changes nothing.) With more than ``max_keys`` repeated
    hashes, all rows are resolved together.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    repeated = intermediate(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_hash"))
    if repeated.count() > max_keys:
        return resolve(rows)
    again = intermediate(resolve(hashed.join(F.broadcast(repeated), "_hash", "left_semi").drop("_hash")))
    return hashed.join(F.broadcast(repeated), "_hash", "left_anti").drop("_hash").unionByName(again)


def first_true(*conds: tuple[Column, str]) -> Column:
    """Label of the first condition that holds (NULL when none does)."""
    out = None
    for cond, label in conds:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
