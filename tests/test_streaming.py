"""Streams equal the batch jobs whatever the micro-batch split, after stops, and with very late rows."""

import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sweepstats.operators import brokers
from sweepstats.plans import cloud
from sweepstats.sources.partitions import Snapshot
from sweepstats.sources.tables import Tables
from sweepstats.streaming import jobs


def _copy(spark, source, *names):
    root = tempfile.mkdtemp(prefix="run-")
    for name in names:
        getattr(Tables(spark, source), name).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _arrive(rows, root, name):
    rows.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))
    time.sleep(1.1)  # the file source reads files by modification time


def _norm(v):
    # Sums of doubles may differ in their last bits with the summation order.
    return round(v, 9) if isinstance(v, float) else v


def same(a, b):
    left, right = (sorted((tuple(_norm(v) for v in r) for r in rows.select(*a.columns).collect()), key=repr) for rows in (a, b))
    return left == right


@pytest.fixture(scope="module")
def late_root(spark, sf001):
    """Broker samples in two parts: a third of them arrives after all others, months late."""
    root = _copy(spark, sf001, "executions", "stack_outputs", "jobs", "clusters")
    samples = Tables(spark, sf001).broker_metrics
    last = F.pmod(F.xxhash64("cluster_name", "broker_id", "ts"), F.lit(3)) == 0
    _arrive(samples.where(~last), root, "broker_metrics")
    return root, samples.where(last)


def test_late_samples_correct_every_broker_table(spark, late_root):
    root, late = late_root
    t = Tables(spark, root)

    def batch():
        probes = brokers.throughput_probe(t.executions, t.jobs, t.broker_metrics)
        return brokers.detect_depletion(t.executions, probes), probes.drop("k")

    assert same(jobs.credit_depletion_monitor(spark, root), batch()[0])
    jobs.run_rollup(spark, root)
    jobs.run_metric_ingest(spark, root)
    _arrive(late, root, "broker_metrics")
    t = Tables(spark, root)
    outcomes, probes = batch()
    assert same(jobs.credit_depletion_monitor(spark, root), outcomes)
    assert same(jobs.live_throughput_probe(spark, root), probes)
    assert same(jobs.broker_metric_rollup(spark, root), brokers.broker_metric_rollup(t.broker_metrics))
    assert same(jobs.live_broker_minutes(spark, root), brokers.broker_minute_stats(brokers.resolve_samples(t.broker_metrics)))
    clean = jobs.ingest_broker_metrics(spark, root)
    assert same(clean, brokers.ingest_broker_metrics(t.broker_metrics))
    # The rows on disk are unique by themselves; reading does not resolve them again.
    assert clean.count() == t.broker_metrics.select(*brokers.SAMPLE_KEY).distinct().count()


def test_failed_micro_batches_never_pass_unnoticed(spark, late_root):
    def fail(tables, rows):
        # As long as the stack trace of a failed job (made up for the test).
        raise ValueError("py4j.protocol.Py4JJavaError: An error occurred while calling o1.parquet" + "\n\tat a.b" * 20_000)

    with pytest.raises(ValueError, match="An error occurred"):
        jobs.catch_up(spark, late_root[0], "broker_metrics", tempfile.mkdtemp(prefix="run-"), fail)


def test_only_phases_with_new_samples_are_computed(spark, late_root, monkeypatch):
    root, _ = late_root
    jobs.run_depletion_monitor(spark, root)
    seen = []
    decide = jobs._decide
    monkeypatch.setattr(jobs, "_decide", lambda tables, t, phases: seen.append(phases.count()) or decide(tables, t, phases))
    phase = jobs._phases(Tables(spark, root)).orderBy("run_id", "test_id").first()
    sample = spark.createDataFrame([(phase["cluster_name"], 1, "BytesInPerSec", phase["c"], 9e12, phase["until"])],
                                   Tables(spark, root).broker_metrics.schema)
    _arrive(sample, root, "broker_metrics")
    found = jobs.credit_depletion_monitor(spark, root)
    assert seen == [1]
    t = Tables(spark, root)
    assert same(found, brokers.detect_depletion(t.executions, brokers.throughput_probe(t.executions, t.jobs, t.broker_metrics)))


def test_live_results_survive_a_stop_between_any_writes(spark, sf001, monkeypatch):
    root = _copy(spark, sf001, "executions", "stack_outputs", "jobs", "clusters")
    lines = Tables(spark, sf001).log_events.withColumn("_part", F.ntile(2).over(Window.orderBy("ingest_ts")))
    _arrive(lines.where("_part = 1").drop("_part"), root, "log_events")
    jobs.run_live_results(spark, root)
    _arrive(lines.where("_part = 2").drop("_part"), root, "log_events")
    replace = Snapshot.replace
    for stop in (2, 5):
        left = [stop]

        def stopping(*args, left=left, **more):
            left[0] -= 1
            if not left[0]:
                raise RuntimeError("stopped")
            replace(*args, **more)

        monkeypatch.setattr(Snapshot, "replace", stopping)
        with pytest.raises(Exception, match="stopped"):
            jobs.run_live_results(spark, root)
    monkeypatch.setattr(Snapshot, "replace", replace)
    got = jobs.live_test_results(spark, root)
    assert same(got, cloud.aggregate_producers(spark, root).select(*jobs.LIVE_COLUMNS))
    stored = Snapshot(spark, jobs.job_folder(spark, "live_test_results", root))
    assert same(stored.read("producer_jobs").select("run_id", "log_stream", "sent_mb_sec", "latency_ms_p99"),
                cloud.producer_stats(spark, root))
    assert same(stored.read("consumer_agg").select("config_key", "num_tests"), cloud.aggregate_consumers(spark, root))


def test_log_ingest_stream(spark, sf001):
    root = _copy(spark, sf001)
    lines = Tables(spark, sf001).log_events
    _arrive(lines, root, "log_events")
    jobs.run_log_ingest(spark, root)
    again = lines.sample(0.3, 1).withColumn("ingest_ts", F.col("ingest_ts") + F.expr("INTERVAL 1 DAY"))
    _arrive(again, root, "log_events")  # delivered once more, and one line without a stream
    _arrive(lines.limit(1).withColumn("log_stream", F.lit("")), root, "log_events")
    got = jobs.ingest_log_events(spark, root)
    assert got.count() == lines.select("log_group", "log_stream", "line_no").distinct().count()
    assert got.filter("message RLIKE '[ \\t\\r]$'").count() == 0
    assert Snapshot(spark, jobs.job_folder(spark, "ingest_log_events", root)).read("quarantine").count() == 1
