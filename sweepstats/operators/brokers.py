"""Broker metric rollups, depletion probes and burst-credit depletion outcomes.

Samples are about one per broker, metric and minute. Every rollup groups by
(cluster, broker, minute) first -- small, bounded groups with partial
aggregation -- and only then by (cluster, minute), on a table with one row
per broker. Depletion probes use windows anchored at each phase's start, so
they are computed by assigning each sample to the (at most five) polls whose
five-minute window holds it, instead of joining every poll to every sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepstats.functions.names import stack_name_from_arn
from sweepstats.functions.specs import depletion_fields
from sweepstats.operators.aggregates import merged_sketch, sketch
from sweepstats.operators.joins import broadcast_if_small, range_join
from sweepstats.sources.sinks import intermediate

MB = 1048576.0
SAMPLE_KEY = ["cluster_name", "broker_id", "metric", "ts"]

# Statistic each dashboard metric is read with, per broker and minute.
MIN_METRICS = ["BytesInPerSec", "CpuIdle", "BurstBalance", "CPUCreditBalance", "BytesOutPerSec"]
MAX_METRICS = ["BwInAllowanceExceeded", "BwOutAllowanceExceeded", "PpsAllowanceExceeded",
               "ConntrackAllowanceExceeded", "PartitionCount", "UnderReplicatedPartitions",
               "UnderMinIsrPartitionCount"]
AVG_METRICS = ["BytesOutPerSec"]
TRAFFIC = ["BytesInPerSec", "BytesOutPerSec"]
HEALTH = ["CpuIdle", "UnderReplicatedPartitions", "UnderMinIsrPartitionCount", "PartitionCount"]

# Broker skew guide line in MB/s.
SKEW_GUIDE_MB = 0.75
POLL_SECONDS = 60
PROBE_WINDOW_SECONDS = 300
# Longest a depletion phase is watched.
PHASE_LIMIT_SECONDS = 6 * 3600


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def resolve_samples(broker_metrics: DataFrame) -> DataFrame:
    """One row per sample key: the latest arrival wins, then the larger value.

    NaN becomes NULL and NULL ranks below any number. ``max_by`` aggregates
    partially, so repeated deliveries are collapsed before the shuffle.
    """
    v = nan_to_null(F.col("value"))
    order = F.struct(F.col("ingest_ts"), v.isNotNull(), v)
    return broker_metrics.groupBy(*SAMPLE_KEY).agg(
        F.max_by(F.struct(v.alias("value"), F.col("ingest_ts")), order).alias("s")
    ).select(*SAMPLE_KEY, F.col("s.value").alias("value"), F.col("s.ingest_ts").alias("ingest_ts"))


def ingest_broker_metrics(broker_metrics: DataFrame) -> DataFrame:
    """Clean sample table: repeats and revisions resolved, NaN as NULL, dated."""
    return resolve_samples(broker_metrics).withColumn("sample_date", F.to_date("ts"))


def daily_summaries(samples: DataFrame) -> DataFrame:
    """Per cluster, metric and day of clean samples: their number, extremes and a mergeable sketch."""
    return samples.where("value IS NOT NULL").groupBy("cluster_name", "sample_date", "metric").agg(
        F.count("*").alias("samples"), F.min("value").alias("value_min"), F.max("value").alias("value_max"),
        sketch(F.col("value")).alias("sketch"))


def metric_ranges(summaries: DataFrame) -> DataFrame:
    """Per cluster and metric, the range of all samples of the given days, from their summaries alone.

    Quantiles are estimates: the share of samples below them is off by at most 0.005.
    """
    merged = summaries.groupBy("cluster_name", "metric").agg(
        F.sum("samples").alias("samples"), F.min("value_min").alias("value_min"), F.max("value_max").alias("value_max"),
        merged_sketch("sketch").alias("sketch"))
    return merged.select("cluster_name", "metric", "samples", "value_min", "value_max", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name)
        for name, share in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99))))


def scan_broker_metrics(broker_metrics: DataFrame, cluster: str, metrics: list[str],
                        start, end) -> DataFrame:
    """Samples of one cluster and metric set in [start, end); exact repeats once.

    The predicates are plain comparisons, so they reach the Parquet scan.
    """
    sel = broker_metrics.filter(
        (F.col("cluster_name") == F.lit(cluster)) & F.col("metric").isin(list(metrics))
        & (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    return sel.dropDuplicates()


def minute_of(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def broker_minute_stats(samples: DataFrame) -> DataFrame:
    """Per broker, metric and minute: the statistic each dashboard metric uses."""
    known = MIN_METRICS + MAX_METRICS
    s = samples.filter(F.col("metric").isin(known)).withColumn("minute", minute_of(F.col("ts")))
    agg = s.groupBy("cluster_name", "broker_id", "metric", "minute").agg(
        F.min("value").alias("vmin"), F.max("value").alias("vmax"), F.avg("value").alias("vavg"))
    m = F.col("metric")
    stats = F.filter(
        F.array(
            F.when(m.isin(MIN_METRICS), F.struct(F.lit("min").alias("stat"), F.col("vmin").alias("value"))),
            F.when(m.isin(MAX_METRICS), F.struct(F.lit("max").alias("stat"), F.col("vmax").alias("value"))),
            F.when(m.isin(AVG_METRICS), F.struct(F.lit("avg").alias("stat"), F.col("vavg").alias("value"))),
        ), lambda x: x.isNotNull())
    return agg.select("cluster_name", "broker_id", "metric", "minute",
                      F.explode(stats).alias("x")) \
        .select("cluster_name", "broker_id", "metric", F.col("x.stat").alias("stat"), "minute",
                F.col("x.value").alias("value"))


def _pick(metric: str, stat: str) -> Column:
    return F.when((F.col("metric") == metric) & (F.col("stat") == stat), F.col("value"))


def cluster_throughput(minute_stats: DataFrame) -> DataFrame:
    """Per cluster and minute: summed broker inbound (min) and outbound (avg) MB/s."""
    agg = minute_stats.groupBy("cluster_name", "minute").agg(
        (F.sum(_pick("BytesInPerSec", "min")) / MB).alias("in_mb"),
        (F.sum(_pick("BytesOutPerSec", "avg")) / MB).alias("out_mb"))
    return agg.filter(F.col("in_mb").isNotNull() | F.col("out_mb").isNotNull())


def broker_skew(minute_stats: DataFrame, guide_mb: float = SKEW_GUIDE_MB) -> DataFrame:
    """Per cluster and minute: population stdev across brokers of inbound and outbound MB/s."""
    agg = minute_stats.groupBy("cluster_name", "minute").agg(
        F.stddev_pop(_pick("BytesInPerSec", "min") / MB).alias("in_skew"),
        F.stddev_pop(_pick("BytesOutPerSec", "min") / MB).alias("out_skew"),
        F.count(F.coalesce(_pick("BytesInPerSec", "min"), _pick("BytesOutPerSec", "min")))
        .alias("_n"))
    agg = agg.filter(F.col("in_skew").isNotNull() | F.col("out_skew").isNotNull())
    return agg.select("cluster_name", "minute", "in_skew", "out_skew",
                      ((F.col("in_skew") > guide_mb) | (F.col("out_skew") > guide_mb))
                      .alias("over_guide"))


def cluster_health(minute_stats: DataFrame) -> DataFrame:
    """Per cluster and minute: mean min CPU idle and summed partition health maxima."""
    agg = minute_stats.groupBy("cluster_name", "minute").agg(
        F.avg(_pick("CpuIdle", "min")).alias("cpu_idle"),
        F.sum(_pick("UnderReplicatedPartitions", "max")).alias("urp"),
        F.sum(_pick("UnderMinIsrPartitionCount", "max")).alias("umi"),
        F.sum(_pick("PartitionCount", "max")).alias("partitions"))
    return agg.filter(F.col("cpu_idle").isNotNull() | F.col("urp").isNotNull()
                      | F.col("umi").isNotNull() | F.col("partitions").isNotNull())


def broker_metric_rollup(broker_metrics: DataFrame) -> DataFrame:
    """Per cluster and minute: throughput, skew and health in one pass.

    Samples: exact repeats once, NaN as NULL. The table is hash-partitioned by
    (cluster, broker, minute) once; de-duplication and the per-broker
    aggregate reuse that partitioning, and only the small per-broker table is
    shuffled again by (cluster, minute).
    """
    s = broker_metrics.withColumn("minute", minute_of(F.col("ts")))
    s = s.repartition("cluster_name", "broker_id", "minute") \
        .dropDuplicates(["cluster_name", "broker_id", "metric", "ts", "value", "ingest_ts", "minute"])
    v = nan_to_null(F.col("value"))

    def on(metric: str) -> Column:
        return F.when(F.col("metric") == metric, v)

    per_broker = s.groupBy("cluster_name", "broker_id", "minute").agg(
        F.min(on("BytesInPerSec")).alias("in_min"),
        F.avg(on("BytesOutPerSec")).alias("out_avg"),
        F.min(on("BytesOutPerSec")).alias("out_min"),
        F.min(on("CpuIdle")).alias("idle_min"),
        F.max(on("UnderReplicatedPartitions")).alias("urp_max"),
        F.max(on("UnderMinIsrPartitionCount")).alias("umi_max"),
        F.max(on("PartitionCount")).alias("pc_max"),
    )
    return rollup_from_brokers(per_broker)


def rollup_from_brokers(per_broker: DataFrame) -> DataFrame:
    return per_broker.groupBy("cluster_name", "minute").agg(
        (F.sum("in_min") / MB).alias("in_mb"),
        (F.sum("out_avg") / MB).alias("out_mb"),
        F.stddev_pop(F.col("in_min") / MB).alias("in_skew"),
        F.stddev_pop(F.col("out_min") / MB).alias("out_skew"),
        F.avg("idle_min").alias("cpu_idle"),
        F.sum("urp_max").alias("urp"),
        F.sum("umi_max").alias("umi"),
        F.sum("pc_max").alias("partitions"),
    )


# --------------------------------------------------------------------------
# Depletion phases
# --------------------------------------------------------------------------

def depletion_phases(executions: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per (run, test) with depletion jobs: start, last poll index and settings."""
    dj = jobs.filter(F.col("job_kind") == "depletion")
    ph = dj.groupBy("run_id", "test_id").agg(
        F.min("created_ts").alias("c"),
        F.max("ended_ts").alias("e_max"),
        (F.count(F.lit(1)) > F.count("ended_ts")).alias("open_end"),
    )
    end = F.when(F.col("open_end"), F.col("c") + F.expr(f"INTERVAL {PHASE_LIMIT_SECONDS} SECONDS")) \
        .otherwise(F.col("e_max"))
    secs = (F.unix_micros(end) - F.unix_micros(F.col("c"))) / 1_000_000.0
    k_end = F.least(F.greatest(F.ceil(secs / POLL_SECONDS), F.lit(1)),
                    F.lit(PHASE_LIMIT_SECONDS // POLL_SECONDS)).cast("bigint")
    runs = executions.select("run_id", stack_name_from_arn("execution_arn").alias("cluster_name"),
                             *depletion_fields(F.col("spec_json")))
    return ph.select("run_id", "test_id", "c", k_end.alias("k_end")) \
        .join(broadcast_if_small(runs, basis=executions), "run_id", "left") \
        .withColumn("phase_end", _poll_ts(F.col("c"), F.col("k_end")))


def _poll_ts(c: Column, k: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(c) + k * (POLL_SECONDS * 1_000_000))


def _polls_for(offset_seconds: Column) -> Column:
    """Poll indexes k whose window [t_k - 300 s, t_k) holds a point at ``offset`` >= 0."""
    first = F.floor(offset_seconds / POLL_SECONDS) + 1
    last = F.floor((offset_seconds + PROBE_WINDOW_SECONDS) / POLL_SECONDS)
    return F.sequence(first.cast("bigint"), F.greatest(last, first).cast("bigint"))


def throughput_probe(executions: DataFrame, jobs: DataFrame, broker_metrics: DataFrame) -> DataFrame:
    """At each one-minute poll of each depletion phase: recent MB/s in, skew and ended jobs."""
    phases = depletion_phases(executions, jobs).select("run_id", "test_id", "cluster_name", "c",
                                                       "k_end", "phase_end")
    phases = intermediate(phases)
    needed = phases.select("cluster_name", "c", (F.col("phase_end") + F.expr("INTERVAL 1 MINUTE")).alias("until"))
    # Samples outside all phases go before the first shuffle. The minute that begins last ends after its phase.
    inside = range_join(broker_metrics.filter(F.col("metric") == "BytesInPerSec"), needed, ["cluster_name"], "ts", "c", "until",
                        basis=jobs)
    samples = resolve_samples(inside.select(broker_metrics.columns))
    bytes_in = samples.select("cluster_name", "broker_id", "ts", "value")
    hits = range_join(bytes_in, phases, ["cluster_name"], "ts", "c", "phase_end", basis=jobs)
    off = (F.unix_micros("ts") - F.unix_micros("c")) / 1_000_000.0
    hits = hits.withColumn("k", F.explode(_polls_for(off))).filter(F.col("k") <= F.col("k_end"))
    per_broker = hits.groupBy("run_id", "test_id", "k", "broker_id").agg(F.max("value").alias("bmax"))
    mb = per_broker.groupBy("run_id", "test_id", "k").agg((F.sum("bmax") / MB).alias("cluster_mb"))

    skew = broker_skew(broker_minute_stats(samples)).select("cluster_name", "minute", "in_skew")
    shits = range_join(skew, phases, ["cluster_name"], "minute", "c", "phase_end", basis=jobs)
    soff = (F.unix_micros("minute") - F.unix_micros("c")) / 1_000_000.0
    shits = shits.withColumn("k", F.explode(_polls_for(soff))).filter(F.col("k") <= F.col("k_end"))
    sk = shits.groupBy("run_id", "test_id", "k").agg(F.max("in_skew").alias("max_skew"))

    dj = jobs.filter((F.col("job_kind") == "depletion") & F.col("ended_ts").isNotNull()) \
        .select("run_id", "test_id", "ended_ts").join(phases.select("run_id", "test_id", "c"),
                                                      ["run_id", "test_id"])
    job_k = F.greatest(F.ceil((F.unix_micros("ended_ts") - F.unix_micros("c")) / 1_000_000.0
                              / POLL_SECONDS), F.lit(1)).cast("bigint")
    ended = dj.groupBy("run_id", "test_id", job_k.alias("k")).agg(F.count(F.lit(1)).alias("n_end"))

    polls = phases.select("run_id", "test_id", "c", "k_end",
                          F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("k_end"))).alias("k"))
    out = (polls.join(mb, ["run_id", "test_id", "k"], "left")
           .join(sk, ["run_id", "test_id", "k"], "left")
           .join(ended, ["run_id", "test_id", "k"], "left"))
    w = Window.partitionBy("run_id", "test_id").orderBy("k") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.select(
        "run_id", "test_id", "k",
        _poll_ts(F.col("c"), F.col("k")).alias("poll_ts"),
        "cluster_mb",
        F.coalesce(F.col("max_skew"), F.lit(0.0)).alias("max_skew"),
        F.coalesce(F.sum("n_end").over(w), F.lit(0)).cast("bigint").alias("ended_jobs"),
    )


def detect_depletion(executions: DataFrame, probes: DataFrame) -> DataFrame:
    """Outcome per depletion phase: above upper, then below lower, before any job ended."""
    settings = executions.select("run_id", *depletion_fields(F.col("spec_json")))
    p = probes.join(broadcast_if_small(settings, basis=executions), "run_id", "left")
    phase = Window.partitionBy("run_id", "test_id")
    mb = F.col("cluster_mb")
    p = p.withColumn("fail_k", F.min(F.when(F.col("ended_jobs") > 0, F.col("k"))).over(phase)) \
        .withColumn("high_k", F.min(F.when(mb > F.col("upper_mb"), F.col("k"))).over(phase)) \
        .withColumn("last_k", F.max("k").over(phase))
    p = p.withColumn("low_k", F.min(F.when((F.col("k") > F.col("high_k")) & (mb < F.col("lower_mb")),
                                           F.col("k"))).over(phase))
    per = p.groupBy("run_id", "test_id").agg(
        F.first("fail_k").alias("fail_k"), F.first("high_k").alias("high_k"),
        F.first("low_k").alias("low_k"), F.first("last_k").alias("last_k"),
        F.first(F.col("lower_mb").isNotNull()).alias("has_lower"),
        F.min("poll_ts").alias("first_poll"),
        (F.bool_and("complete") if "complete" in probes.columns else F.lit(True)).alias("complete"))
    fail, high, low = F.col("fail_k"), F.col("high_k"), F.col("low_k")
    high_first = high.isNotNull() & (fail.isNull() | (high < fail))
    success_k = F.when(~F.col("has_lower"), high).otherwise(low)
    succeeded = high_first & success_k.isNotNull() & (fail.isNull() | (success_k < fail))
    failed = ~succeeded & fail.isNotNull()
    k = F.when(succeeded, success_k).when(failed, fail).otherwise(F.col("last_k"))
    # Without a decision a phase times out at its last poll -- once all its
    # polls are final.
    outcome = F.when(succeeded, F.lit("SUCCEEDED")).when(failed, F.lit("FAILED")) \
        .when(F.col("complete"), F.lit("TIMED_OUT"))

    def to_ts(kk: Column) -> Column:
        return F.timestamp_micros(F.unix_micros("first_poll") + (kk - 1) * (POLL_SECONDS * 1_000_000))

    return per.select("run_id", "test_id", outcome.alias("outcome"), to_ts(k).alias("decided_ts"),
                      F.when(high_first, to_ts(high)).alias("high_ts"))


def depletion_run_outcomes(executions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per cluster: succeeded, failed and timed-out depletion phases."""
    names = executions.select("run_id", stack_name_from_arn("execution_arn").alias("stack"))
    from sweepstats.functions.names import cluster_fields

    names = names.select("run_id", cluster_fields("stack")[0])
    j = outcomes.join(broadcast_if_small(names, basis=executions), "run_id", "left")
    return j.groupBy("cluster_name").agg(
        F.count(F.lit(1)).alias("phases"),
        F.count_if(F.col("outcome") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("outcome") == "FAILED").alias("failed"),
        F.count_if(F.col("outcome") == "TIMED_OUT").alias("timed_out"))
