"""Structured Streaming forms of ingest, rollup, depletion monitoring and live results.

Every job reads its fact table with ``readStream`` (new files are new data) and
processes each micro-batch with ``foreachBatch``. Its tables are partitioned by
date and cluster or log group. A micro-batch reads and replaces the partitions
that it touches, and makes all its changes current with one commit, which also
names the micro-batch. So

* tables on disk have unique keys, and readers never see half a micro-batch;
* a micro-batch that was stopped at any point is done again from the start, and
  one that was committed is not done twice;
* results are computed from all rows of the keys concerned, so rows count however
  late they arrive, and any split into micro-batches gives the batch result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepstats.operators import aggregates as agg
from sweepstats.operators import brokers, logs
from sweepstats.operators.joins import broadcast_if_small, range_join
from sweepstats.operators.runs import run_windows
from sweepstats.schemas import BROKER_METRICS, LOG_EVENTS
from sweepstats.session import checkpoint_root, pin_settings
from sweepstats.sources.partitions import Snapshot
from sweepstats.sources.sinks import intermediate
from sweepstats.sources.tables import Tables, read_stream

# Samples that arrive later than this are added once the stream is caught up,
# so a micro-batch only rewrites the partitions of recent days.
DEFAULT_LATENESS = "12 hours"
BY_CLUSTER = ["cluster_name", "sample_date"]


def job_folder(spark: SparkSession, job: str, source_root: str) -> str:
    """Stable folder of one job over one source (progress and tables)."""
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/sweepstats/{job}/{tag}"


def catch_up(spark: SparkSession, root: str, table: str, folder: str, step: Callable[[Snapshot, DataFrame], None],
             max_files_per_trigger: int | None = None) -> None:
    """Apply ``step`` to each new micro-batch of ``table`` and commit its changes, until all is read.

    What a step raises is raised here. Spark is only told that the micro-batch
    failed: it searches the message for signs of an interruption, and a long stack
    trace in it can end the stream without any error.
    """
    failures: list[Exception] = []

    def batch(rows: DataFrame, batch_id: int) -> None:
        try:
            tables = Snapshot(spark, folder)
            if tables.batch_id < batch_id:
                step(tables, rows)
                tables.commit(batch_id)
        except Exception as failure:
            failures.append(failure)
        if failures:
            raise RuntimeError(f"micro-batch {batch_id} failed")

    stream = read_stream(spark, root, table, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(batch).option("checkpointLocation", f"{folder}/_checkpoint")
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not failures:
            raise
    if failures:
        raise failures[0]


def _table(spark: SparkSession, folder: str, name: str, batch: Callable[[], DataFrame]) -> DataFrame:
    """A table of a job; without one, no rows with the columns of the ``batch`` form."""
    found = Snapshot(spark, folder).read(name)
    return batch().limit(0) if found is None else found


# --------------------------------------------------------------------------
# Ingest
# --------------------------------------------------------------------------

def run_log_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> str:
    """Stream ``log_events`` into the tables ``lines`` and ``quarantine``; returns the job folder."""
    folder = job_folder(spark, "ingest_log_events", root)

    def step(tables: Snapshot, rows: DataFrame) -> None:
        valid, bad = logs.split_log_rows(rows)
        tables.merge("quarantine", bad.withColumn("arrival_date", F.coalesce(F.to_date("ingest_ts"), F.lit("1970-01-01").cast("date"))),
                     ["arrival_date", "reason"], DataFrame.distinct)
        tables.merge("lines", valid.withColumn("event_date", F.to_date("ts")), ["log_group", "event_date"], logs.resolve_log_lines)

    catch_up(spark, root, "log_events", folder, step, max_files_per_trigger)
    return folder


def ingest_log_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean log table kept by a restartable stream over ``log_events``."""
    pin_settings(spark)
    return _table(spark, run_log_ingest(spark, root), "lines",
                  lambda: logs.resolve_log_lines(spark.createDataFrame([], LOG_EVENTS))).select(
        "log_group", "log_stream", "line_no", "ts", "ingest_ts", "message", "event_date")


def run_metric_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> str:
    """Stream ``broker_metrics`` into the tables ``samples`` and ``summaries``; returns the job folder.

    A day that gets samples, late or revised ones too, is summarised anew.
    """
    folder = job_folder(spark, "ingest_broker_metrics", root)

    def step(tables: Snapshot, rows: DataFrame) -> None:
        days = tables.merge("samples", brokers.ingest_broker_metrics(rows), BY_CLUSTER, brokers.ingest_broker_metrics)
        tables.replace("summaries", brokers.daily_summaries(tables.read("samples", days)), BY_CLUSTER, days)

    catch_up(spark, root, "broker_metrics", folder, step, max_files_per_trigger)
    return folder


def ingest_broker_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Clean sample table kept by a restartable stream over ``broker_metrics``."""
    pin_settings(spark)
    return _table(spark, run_metric_ingest(spark, root), "samples",
                  lambda: brokers.ingest_broker_metrics(spark.createDataFrame([], BROKER_METRICS))).select(
        "cluster_name", "broker_id", "metric", "ts", "value", "ingest_ts", "sample_date")


def broker_metric_ranges(spark: SparkSession, root: str, start: str = "0001-01-01", end: str = "9999-12-31") -> DataFrame:
    """Normal range of every broker metric per cluster, over the days from ``start`` to ``end``."""
    pin_settings(spark)
    days = _table(spark, run_metric_ingest(spark, root), "summaries", lambda: brokers.daily_summaries(
        brokers.ingest_broker_metrics(spark.createDataFrame([], BROKER_METRICS))))
    return brokers.metric_ranges(days.where(F.col("sample_date").between(start, end)))


# --------------------------------------------------------------------------
# Per-minute broker statistics
# --------------------------------------------------------------------------

def _add_samples(tables: Snapshot, rows: DataFrame) -> None:
    """Keep ``rows`` and compute the minutes that they fall in anew, in both minute tables."""
    rows = intermediate(rows.withColumn("sample_date", F.to_date("ts")))
    minutes = rows.select("cluster_name", brokers.minute_of(F.col("ts")).alias("minute")).distinct()
    touched = tables.merge("samples", rows, BY_CLUSTER, DataFrame.distinct)
    samples = tables.read("samples", touched).withColumn("minute", brokers.minute_of(F.col("ts")))
    samples = samples.join(broadcast_if_small(minutes), ["cluster_name", "minute"], "left_semi").drop("minute", "sample_date")
    for name, found in (("rollup", brokers.broker_metric_rollup(samples)),
                        ("broker_minutes", brokers.broker_minute_stats(brokers.resolve_samples(samples)))):
        before = tables.read(name, touched)
        found = found.withColumn("sample_date", F.to_date("minute"))
        if before is not None:
            found = found.unionByName(before.join(broadcast_if_small(minutes), ["cluster_name", "minute"], "left_anti"))
        tables.replace(name, found, BY_CLUSTER, touched)


def run_rollup(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
               lateness: str = DEFAULT_LATENESS) -> str:
    """Stream broker samples into per-minute tables; returns the job folder.

    Samples up to ``lateness`` older than the newest one before their micro-batch
    count at once. Later ones are set aside and added when the stream is caught up,
    so the tables then hold every sample.
    """
    folder = job_folder(spark, "broker_metric_rollup", root)

    def step(tables: Snapshot, rows: DataFrame) -> None:
        progress = tables.read("progress")
        newest = progress.agg(F.max("newest")).scalar() if progress is not None else F.lit(None).cast("timestamp")
        late = F.coalesce(F.col("ts") < newest - F.expr(f"INTERVAL {lateness}"), F.lit(False))
        _add_samples(tables, rows.where(~late))
        tables.merge("late", rows.where(late).withColumn("arrival_date", F.to_date("ingest_ts")), ["arrival_date"],
                     DataFrame.distinct)
        tables.merge("progress", rows.agg(F.max("ts").alias("newest"), F.lit("newest").alias("kind")), ["kind"],
                     lambda seen: seen.groupBy("kind").agg(F.max("newest").alias("newest")))

    catch_up(spark, root, "broker_metrics", folder, step, max_files_per_trigger)
    tables = Snapshot(spark, folder)
    late = tables.read("late")
    if late is not None and not late.isEmpty():
        _add_samples(tables, late.drop("arrival_date"))
        tables.replace("late", late.limit(0), ["arrival_date"], set(tables.parts["late"]))
        tables.commit()
    return folder


def broker_metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Throughput, skew and health per cluster and minute, kept current by a restartable stream."""
    pin_settings(spark)
    return _table(spark, run_rollup(spark, root), "rollup",
                  lambda: brokers.broker_metric_rollup(Tables(spark, root).broker_metrics)).drop("sample_date")


def live_broker_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's statistics per broker and minute, kept current by the same stream."""
    pin_settings(spark)
    return _table(spark, run_rollup(spark, root), "broker_minutes",
                  lambda: brokers.broker_minute_stats(Tables(spark, root).broker_metrics)).drop("sample_date")


# --------------------------------------------------------------------------
# Credit depletion monitor
# --------------------------------------------------------------------------

PHASE = ["run_id", "test_id"]
RUNS_PER_PART = 100  # a partition of probes and outcomes


def _phases(t: Tables) -> DataFrame:
    """Depletion phases with the time range of samples that they need, and a hash of all else that decides them."""
    jobs = t.jobs.where("job_kind = 'depletion'").groupBy(*PHASE).agg(
        F.count("*").alias("jobs"), F.bit_xor(F.xxhash64("array_index", "attempt", "ended_ts")).alias("ends"))
    phases = brokers.depletion_phases(t.executions, t.jobs).join(jobs, PHASE)
    others = [c for c in phases.columns if c not in PHASE]
    return phases.select(*PHASE, "cluster_name", "c", (F.col("phase_end") + F.expr("INTERVAL 1 MINUTE")).alias("until"),
                         F.xxhash64(*others).alias("state"), F.floor(F.col("run_id") / RUNS_PER_PART).alias("runs"))


def _decide(tables: Snapshot, t: Tables, phases: DataFrame) -> None:
    """Probe the given phases anew and replace their outcomes."""
    phases = intermediate(phases)
    days = F.explode(F.sequence(F.to_date("c"), F.to_date("until"))).alias("sample_date")
    samples = tables.read("samples", tables.parts_of(phases.select("cluster_name", days), BY_CLUSTER))
    samples = t.broker_metrics.limit(0) if samples is None else samples.drop("sample_date")
    names = phases.select(*PHASE, "state", "runs")
    jobs = t.jobs.join(broadcast_if_small(names.select(*PHASE)), PHASE, "left_semi").select(t.jobs.columns)
    probes = intermediate(brokers.throughput_probe(t.executions, jobs, samples))
    for name, found in (("probes", probes), ("outcomes", brokers.detect_depletion(t.executions, probes))):
        found = found.join(broadcast_if_small(names), PHASE)
        touched = tables.parts_of(names, ["runs"])
        before = tables.read(name, touched)
        if before is not None:
            found = found.unionByName(before.join(broadcast_if_small(names), PHASE, "left_anti"))
        tables.replace(name, found, ["runs"], touched)


def run_depletion_monitor(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> str:
    """Keep the polls and outcome of every depletion phase current; returns the job folder.

    A phase is computed anew when samples arrive for it, however late, and when
    its jobs or settings have changed. Outcomes are provisional until then.
    """
    folder = job_folder(spark, "credit_depletion_monitor", root)
    t = Tables(spark, root)

    def step(tables: Snapshot, rows: DataFrame) -> None:
        new = intermediate(brokers.ingest_broker_metrics(rows.where("metric = 'BytesInPerSec'")))
        tables.merge("samples", new, BY_CLUSTER, brokers.ingest_broker_metrics)
        phases = _phases(t)
        hit = range_join(new.select("cluster_name", "ts"), phases, ["cluster_name"], "ts", "c", "until", basis=t.jobs)
        _decide(tables, t, phases.join(hit.select(*PHASE).distinct(), PHASE, "left_semi"))

    catch_up(spark, root, "broker_metrics", folder, step, max_files_per_trigger)
    tables = Snapshot(spark, folder)
    decided = tables.read("outcomes")
    changed = _phases(t)
    if decided is not None:
        changed = changed.join(decided.select(*PHASE, "state"), [*PHASE, "state"], "left_anti")
    if not changed.isEmpty():
        _decide(tables, t, changed)
        tables.commit()
    return folder


def _batch_probes(t: Tables) -> DataFrame:
    return brokers.throughput_probe(t.executions, t.jobs, t.broker_metrics)


def credit_depletion_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Depletion outcomes kept by a restartable stream over broker samples."""
    pin_settings(spark)
    t = Tables(spark, root)
    return _table(spark, run_depletion_monitor(spark, root), "outcomes",
                  lambda: brokers.detect_depletion(t.executions, _batch_probes(t))).drop("state", "runs")


def live_throughput_probe(spark: SparkSession, root: str) -> DataFrame:
    """Every poll of every depletion phase, kept by the same stream."""
    pin_settings(spark)
    return _table(spark, run_depletion_monitor(spark, root), "probes",
                  lambda: _batch_probes(Tables(spark, root))).drop("k", "state", "runs")


# --------------------------------------------------------------------------
# Live test results
# --------------------------------------------------------------------------

LIVE_COLUMNS = ["config_key", "sent_mb_sec_min", "latency_ms_p50_mean", "latency_ms_p99_mean",
                "duration_ratio_max", "num_tests", "sent_div_requested"]
STREAM_KEY = ["log_group", "log_stream"]
SIDES = (("producer", logs.producer_results, agg.aggregate_producer_rows),
         ("consumer", logs.consumer_results, agg.aggregate_consumer_rows))
CONFIG_PARTS = 16


def _config_part(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(CONFIG_PARTS))


def _refresh(tables: Snapshot, t: Tables, touched: DataFrame) -> None:
    """Compute the given streams, and every configuration that they are or were in, anew."""
    touched = intermediate(touched)
    groups = {part[0] for part in tables.parts_of(touched, ["log_group"])}
    lines = tables.read("lines", {part for part in tables.parts["lines"] if part[0] in groups})
    lines = lines.drop("event_date").join(broadcast_if_small(touched), STREAM_KEY, "left_semi")
    ex, so = t.executions, t.stack_outputs
    joined = range_join(lines, run_windows(ex, so), ["log_group"], "ts", "lo", "hi", basis=ex)
    feats = logs.stream_features(joined.select("run_id", *STREAM_KEY, "line_no", "ts", "message", "line_kind"))
    valid = feats.filter(F.col("role").isNotNull() & F.col("has_later"))
    resolved = intermediate(logs.resolve_streams(valid, logs.run_dimension(ex)))
    for side, results, aggregate in SIDES:
        now = intermediate(agg.parameter_set(results(resolved)))
        among = {(group,) for group in groups}
        before = tables.read(f"{side}_jobs", among)
        keys, rows = now.select("config_key"), now
        if before is not None:
            keys = keys.unionByName(before.join(broadcast_if_small(touched), STREAM_KEY, "left_semi").select("config_key"))
            rows = now.unionByName(before.join(broadcast_if_small(touched), STREAM_KEY, "left_anti"))
        keys = intermediate(keys.distinct().withColumn("part", _config_part(F.col("config_key"))))
        tables.replace(f"{side}_jobs", rows, ["log_group"], among)
        current = tables.read(f"{side}_jobs").join(broadcast_if_small(keys.select("config_key")), "config_key", "left_semi")
        found = aggregate(current).drop("group_params").withColumn("part", _config_part(F.col("config_key")))
        among = tables.parts_of(keys, ["part"])
        before = tables.read(f"{side}_agg", among)
        if before is not None:
            found = found.unionByName(before.join(broadcast_if_small(keys.select("config_key")), "config_key", "left_anti"))
        tables.replace(f"{side}_agg", found, ["part"], among)


def run_live_results(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> str:
    """Keep per-job results and per-configuration aggregates current; returns the job folder.

    Streams are computed anew when they get lines, and when the run of their log
    group has changed since the last call (a running one gains a stop time).
    """
    folder = job_folder(spark, "live_test_results", root)
    t = Tables(spark, root)

    def step(tables: Snapshot, rows: DataFrame) -> None:
        lines = intermediate(rows.select(*STREAM_KEY, "line_no", "ts", "message", logs.line_kind(F.col("message")).alias("line_kind"),
                                         F.to_date("ts").alias("event_date")).where("line_kind IS NOT NULL"))
        tables.merge("lines", lines, ["log_group", "event_date"], DataFrame.distinct)
        _refresh(tables, t, lines.select(*STREAM_KEY).distinct())

    catch_up(spark, root, "log_events", folder, step, max_files_per_trigger)
    tables = Snapshot(spark, folder)
    runs = intermediate(run_windows(t.executions, t.stack_outputs).join(
        t.executions.select("run_id", "spec_json", "execution_arn"), "run_id")
        .select("run_id", "log_group", F.xxhash64("lo", "hi", "spec_json", "execution_arn").alias("state"),
                F.floor(F.col("run_id") / RUNS_PER_PART).alias("runs")))
    seen = tables.read("runs")
    if seen is not None:
        changed = runs.join(seen.select("run_id", "state"), ["run_id", "state"], "left_anti").select("log_group").distinct()
        if changed.isEmpty():
            return folder
        streams = tables.read("lines").select(*STREAM_KEY).distinct()
        _refresh(tables, t, streams.join(broadcast_if_small(changed), "log_group", "left_semi"))
    tables.replace("runs", runs, ["runs"], set(tables.parts.get("runs", ())))
    tables.commit()
    return folder


def live_test_results(spark: SparkSession, root: str) -> DataFrame:
    """Producer aggregate per configuration kept current by a restartable stream."""
    pin_settings(spark)
    found = Snapshot(spark, run_live_results(spark, root)).read("producer_agg")
    if found is None:
        from sweepstats.plans import cloud

        found = cloud.aggregate_producers(spark, root).limit(0)
    return found.select(*LIVE_COLUMNS)
