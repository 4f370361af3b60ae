"""Declared schemas of the input tables. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T, B = StringType(), LongType(), DoubleType(), TimestampType(), BooleanType()

CLUSTERS = _s(("prefix", S), ("brokers_per_zone", L), ("num_subnets", L),
              ("instance_type", S), ("volume_size", L), ("encrypted", B),
              ("kafka_version", S))

STACK_OUTPUTS = _s(("stack_name", S), ("output_key", S), ("output_value", S))

LOCAL_SPECS = _s(("flavor", S), ("file_name", S), ("spec_json", S))

EXECUTIONS = _s(("run_id", L), ("execution_arn", S), ("status", S),
                ("start_ts", T), ("stop_ts", T), ("spec_json", S))

JOBS = _s(("run_id", L), ("test_id", L), ("array_index", L), ("attempt", L),
          ("log_stream", S), ("status", S), ("created_ts", T), ("ended_ts", T),
          ("job_kind", S))

LOG_EVENTS = _s(("log_group", S), ("log_stream", S), ("ts", T), ("line_no", L),
                ("message", S), ("ingest_ts", T))

BROKER_METRICS = _s(("cluster_name", S), ("broker_id", L), ("metric", S),
                    ("ts", T), ("value", D), ("ingest_ts", T))

LOG_LINES = _s(("run_dir", S), ("flavor", S), ("file_name", S), ("line_no", L),
               ("message", S))

LOG_MANIFEST = _s(("run_dir", S), ("flavor", S), ("file_name", S),
                  ("size_bytes", L))

RESULT_DOCS = _s(("path", S), ("content", S), ("modified_ts", T))

TABLES: dict[str, StructType] = {
    "clusters": CLUSTERS,
    "stack_outputs": STACK_OUTPUTS,
    "local_specs": LOCAL_SPECS,
    "executions": EXECUTIONS,
    "jobs": JOBS,
    "log_events": LOG_EVENTS,
    "broker_metrics": BROKER_METRICS,
    "log_lines": LOG_LINES,
    "log_manifest": LOG_MANIFEST,
    "result_docs": RESULT_DOCS,
}

# One archived per-test result record of the local harness.
RESULT_RECORD = _s(
    ("test_id", L), ("num_producers", L), ("num_consumers", L),
    ("total_records_sent", L), ("avg_records_per_sec", D),
    ("total_mb_per_sec", D), ("avg_mb_per_sec", D), ("avg_latency_ms_p50", D),
    ("avg_latency_ms_p95", D), ("avg_latency_ms_p99", D),
    ("avg_latency_ms_p999", D), ("max_latency_ms", D),
    ("producer_success_rate", D), ("consumer_total_mb_per_sec", D),
    ("consumer_avg_mb_per_sec", D), ("consumer_success_rate", D),
)
