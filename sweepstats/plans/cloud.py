"""Ready-made queries over the cloud harness tables.

Each function takes a Spark session and the folder holding the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepstats.operators import aggregates as agg
from sweepstats.operators import diagnosis, logs, runs, specs, sweep
from sweepstats.session import pin_settings
from sweepstats.sources.sinks import intermediate, result_table
from sweepstats.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    pin_settings(spark)
    return Tables(spark, root)


# -- runs and clusters ------------------------------------------------------

def resolve_runs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Executions with stack, log group and effective stop time.

    ``as_of`` defaults to the latest start or stop time in the table, so
    results are reproducible; pass the current time for live use.
    """
    t = _t(spark, root)
    if as_of is None:
        as_of = t.executions.agg(F.greatest(F.max("start_ts"), F.max("stop_ts"))).first()[0]
    return runs.resolve_runs(t.executions, t.stack_outputs, as_of)


def cluster_properties(spark: SparkSession, root: str) -> DataFrame:
    return runs.cluster_properties(_t(spark, root).executions)


def cluster_keys(spark: SparkSession, root: str) -> DataFrame:
    return runs.cluster_keys(_t(spark, root).clusters)


def broker_labels(spark: SparkSession, root: str) -> DataFrame:
    return runs.broker_labels(_t(spark, root).executions)


def run_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_status_counts(_t(spark, root).executions)


# -- specifications and plans ---------------------------------------------

def scan_test_specs(spark: SparkSession, root: str) -> DataFrame:
    return specs.scan_test_specs(_t(spark, root).executions)


def expand_parameter_grid(spark: SparkSession, root: str) -> DataFrame:
    return specs.expand_parameter_grid(_t(spark, root).executions)


def build_test_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every run's test plan, written as a table (to ``out`` if given) and read back."""
    return result_table(specs.build_test_plan(_t(spark, root).executions), "test_plan", out)


def topic_names(spark: SparkSession, root: str) -> DataFrame:
    return specs.topic_names(_t(spark, root).executions)


def depletion_workload(spark: SparkSession, root: str) -> DataFrame:
    return specs.depletion_workload(_t(spark, root).executions)


def assign_job_roles(spark: SparkSession, root: str) -> DataFrame:
    return specs.assign_job_roles(_t(spark, root).executions)


def flatten_params(spark: SparkSession, root: str) -> DataFrame:
    return specs.flatten_params(_t(spark, root).executions)


def expand_local_grid(spark: SparkSession, root: str) -> DataFrame:
    return specs.expand_local_grid(_t(spark, root).local_specs)


# -- logs -----------------------------------------------------------------

def scan_log_events(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return logs.scan_log_events(t.executions, t.stack_outputs, t.log_events)


def filter_result_lines(spark: SparkSession, root: str) -> DataFrame:
    return logs.filter_result_lines(_t(spark, root).log_events)


def filter_producer_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return logs.filter_producer_envelopes(_t(spark, root).log_events)


def drop_timeout_noise(spark: SparkSession, root: str, every: int = 100_000) -> DataFrame:
    return logs.drop_timeout_noise(_t(spark, root).log_events, every=every)


def sessionize_log_streams(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return logs.sessionize_log_streams(t.executions, t.stack_outputs, t.log_events)


def decode_topic_indexes(spark: SparkSession, root: str) -> DataFrame:
    return logs.decode_topic_indexes(_t(spark, root).log_events)


def resolve_test_params(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return logs.resolve_test_params(t.executions, t.stack_outputs, t.log_events)


def producer_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return logs.producer_stats(t.executions, t.stack_outputs, t.log_events)


def consumer_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return logs.consumer_stats(t.executions, t.stack_outputs, t.log_events)


def job_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return logs.job_envelopes(_t(spark, root).log_events)


def earliest_result_lines(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    t = _t(spark, root)
    return logs.earliest_result_lines(t.executions, t.stack_outputs, t.log_events, n=n)


def extraction_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return logs.extraction_rejects(t.executions, t.stack_outputs, t.log_events)


def latency_throughput_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latency against requested throughput per cluster and configuration, written as a table."""
    t = _t(spark, root)
    report = logs.latency_throughput_report(t.executions, t.stack_outputs, t.log_events)
    return result_table(report, "latency_throughput_report", out)


# -- configuration aggregates ---------------------------------------------

def producer_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per-producer results with their parameter set and configuration key."""
    t = _t(spark, root)
    res = logs.resolved_sessions(t.executions, t.stack_outputs, t.log_events)
    return agg.parameter_set(logs.producer_results(res))


def consumer_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    res = logs.resolved_sessions(t.executions, t.stack_outputs, t.log_events)
    return agg.parameter_set(logs.consumer_results(res))


def _producer_agg(spark: SparkSession, root: str) -> DataFrame:
    return agg.aggregate_producer_rows(producer_rows(spark, root))


def aggregate_producers(spark: SparkSession, root: str) -> DataFrame:
    return _producer_agg(spark, root).select(*agg.PRODUCER_AGG_COLUMNS)


def aggregate_consumers(spark: SparkSession, root: str) -> DataFrame:
    return agg.aggregate_consumer_rows(consumer_rows(spark, root)).select(*agg.CONSUMER_AGG_COLUMNS)


# Default custom aggregation: total records, records/s and MB/s per configuration.
DEFAULT_CUSTOM_PAIRS = [("sent_records", "sum"), ("sent_records_sec", "sum"),
                        ("sent_mb_sec", "sum")]


def aggregate_custom(spark: SparkSession, root: str,
                     pairs: Sequence[tuple[str, object]] = tuple(DEFAULT_CUSTOM_PAIRS),
                     consumers: bool = False) -> DataFrame:
    """Aggregates of the caller's choice per configuration, over producer or consumer results."""
    rows = consumer_rows(spark, root) if consumers else producer_rows(spark, root)
    return agg.aggregate_custom(rows, list(pairs)).drop("group_params")


def filter_stats(spark: SparkSession, root: str, where=None, having=None,
                 consumers: bool = False) -> DataFrame:
    """Producer or consumer aggregate between a row predicate and an aggregate predicate.

    Defaults keep finished jobs (a duration ratio is known) and configurations
    seen at least once.
    """
    where = F.col("duration_ratio").isNotNull() if where is None else where
    having = (F.col("num_tests") > 0) if having is None else having
    if consumers:
        out = agg.filter_stats(consumer_rows(spark, root), where, having, agg.aggregate_consumer_rows)
        return out.select(*agg.CONSUMER_AGG_COLUMNS)
    out = agg.filter_stats(producer_rows(spark, root), where, having)
    return out.select(*agg.PRODUCER_AGG_COLUMNS)


def exclude_points(spark: SparkSession, root: str,
                   exclusions: Sequence[dict[str, str]] = ()) -> DataFrame:
    out = agg.exclude_points(spark, _producer_agg(spark, root), exclusions)
    return out.select(*agg.PRODUCER_AGG_COLUMNS)


def duplicate_series_points(spark: SparkSession, root: str) -> DataFrame:
    return agg.duplicate_series_points(_producer_agg(spark, root))


def series_max_throughput(spark: SparkSession, root: str,
                          exclusions: Sequence[dict[str, str]] = ()) -> DataFrame:
    kept = agg.exclude_points(spark, _producer_agg(spark, root), exclusions)
    return agg.series_max_throughput(kept)


def facet_series(spark: SparkSession, root: str, **keys: Sequence[str]) -> DataFrame:
    """Chart rows; ``metrics``, ``row_keys``, ``column_keys`` and ``colour_keys`` may be given."""
    return agg.facet_series(intermediate(_producer_agg(spark, root)), **keys)


def facet_labels(spark: SparkSession, root: str, **keys: Sequence[str]) -> DataFrame:
    """Labels and titles of the chart rows, with the same keys and ``title_keys``."""
    return agg.facet_labels(intermediate(_producer_agg(spark, root)), **keys)


# -- sweep decisions --------------------------------------------------------

def _sweep(spark: SparkSession, root: str) -> sweep.Sweep:
    t = _t(spark, root)
    return sweep.Sweep(t.executions, t.stack_outputs, t.jobs, t.log_events)


def producer_log_events(spark: SparkSession, root: str) -> DataFrame:
    return _sweep(spark, root).producer_log_events()


def producer_test_totals(spark: SparkSession, root: str) -> DataFrame:
    return _sweep(spark, root).totals.drop("seq")


def flag_saturated_tests(spark: SparkSession, root: str) -> DataFrame:
    return _sweep(spark, root).flags.select("run_id", "test_id", "throughput_mb", "ratio", "tripped")


def saturation_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return _sweep(spark, root).cutoff.select(*sweep.CUTOFF_COLUMNS)


def test_successors(spark: SparkSession, root: str) -> DataFrame:
    return _sweep(spark, root).successors()


def sweep_stop_decisions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stop decisions for every planned test.

    The plan and the decisions are written as tables (to ``out/plan`` and
    ``out/decisions`` if given); the written decisions are returned.
    """
    sw = _sweep(spark, root)
    result_table(specs.build_test_plan(sw.executions), "test_plan", out and f"{out}/plan")
    return result_table(sw.decisions(), "stop_decisions", out and f"{out}/decisions")


def series_saturation_summary(spark: SparkSession, root: str) -> DataFrame:
    return _sweep(spark, root).series_summary


def cluster_size_comparison(spark: SparkSession, root: str) -> DataFrame:
    return _sweep(spark, root).cluster_comparison()


def cluster_efficiency_per_broker(spark: SparkSession, root: str) -> DataFrame:
    """Sustained MB/s per broker of each cluster, to compare clusters of different sizes.

    Clusters without a sustained throughput keep their row, with a null.
    """
    brokers = runs.cluster_properties(_t(spark, root).executions).groupBy("cluster_name").agg(
        F.max("num_brokers").cast("bigint").alias("num_brokers"))
    return cluster_size_comparison(spark, root).join(brokers, "cluster_name", "left").select(
        "cluster_name", F.col("size_rank").cast("bigint").alias("size_rank"), "num_brokers", "max_sustained_mb",
        F.try_divide(F.col("max_sustained_mb").cast("double"), F.col("num_brokers")).alias("sustained_mb_per_broker"))


def sweep_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per run: planned tests started, skipped and still to come, and the test time that remains."""
    return _sweep(spark, root).progress()


# -- what a test's logs and metrics tell --------------------------------------

def _clients(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = _t(spark, root)
    return diagnosis.client_results(t.executions, t.stack_outputs, t.log_events)


def producer_consumer_balance(spark: SparkSession, root: str) -> DataFrame:
    """Whether the consumers of each test kept up with its producers."""
    return diagnosis.producer_consumer_balance(*_clients(spark, root))


def series_latency_knee(spark: SparkSession, root: str) -> DataFrame:
    """Per throughput series, where p99 latency first more than doubles."""
    t = _t(spark, root)
    resolved = logs.resolved_sessions(t.executions, t.stack_outputs, t.log_events)
    return diagnosis.series_latency_knee(logs.producer_results(resolved))


def setting_impact(spark: SparkSession, root: str) -> DataFrame:
    """What changing one setting does to producer latency, all else being equal."""
    return diagnosis.setting_impact(intermediate(_producer_agg(spark, root)))


def test_broker_conditions(spark: SparkSession, root: str) -> DataFrame:
    """What limited the cluster in each test: CPU, credits, traffic shaping, replication."""
    return diagnosis.test_broker_conditions(
        _clients(spark, root)[0], _sweep(spark, root).flags, _t(spark, root).broker_metrics)


def test_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    """Which tests can be trusted: all clients gave a result and ran at the same time."""
    return diagnosis.test_completeness_report(_t(spark, root).jobs, *_clients(spark, root))


def test_throughput_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Minute by minute, the rate and latency that each test's producers reached."""
    return diagnosis.test_throughput_timeline(producer_log_events(spark, root))


def rejected_specs(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose specification cannot be planned, with the reason."""
    return specs.rejected_specs(_t(spark, root).executions)
