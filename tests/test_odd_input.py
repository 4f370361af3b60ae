"""Odd but valid lines, documents and rules, on literal rows made up for the tests."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sweepstats.functions.text import rstrip_ws
from sweepstats.operators import flavors, logs, specs, sweep
from sweepstats.operators import aggregates as agg

TS = datetime(2026, 1, 5, 10)
SUMMARY = ("7 records sent, 1.5 records/sec (2.5 MB/sec), 3.0 ms avg latency, 4.0 ms max latency, "
           "1 ms 50th, 2 ms 95th, 3 ms 99th, 4 ms 99.9th.")


def one(spark, text):
    return spark.createDataFrame([(text,)], "text string")


def test_trailing_blanks_only(spark):
    cut = [one(spark, t).select(rstrip_ws(F.col("text"))).first()[0] for t in ("abc \t\r", "abc \n", "a b")]
    assert cut == ["abc", "abc \n", "a b"]


def test_last_well_formed_summary_counts(spark):
    rows = [("g", "s", i, TS, m, k, 1) for i, (m, k) in enumerate((
        ("kafka-producer-perf-test.sh --topic t", "producer_command"), (SUMMARY, "producer_summary"),
        ("9 records sent, broken 99.9th", "producer_summary")))]
    lines = spark.createDataFrame(rows, "log_group string, log_stream string, line_no long, ts timestamp, "
                                        "message string, line_kind string, run_id long")
    assert logs.stream_features(lines).first()["summary"] == SUMMARY


def test_envelopes_must_be_whole_objects(spark):
    envelope = json.dumps({"type": "producer", "test_summary": SUMMARY, "error_count": "0"})
    rows = [("g", "s", i, TS, m, TS) for i, m in enumerate((envelope, "  " + envelope + "\r", envelope + " junk", envelope + "," + envelope, "[1]"))]
    events = spark.createDataFrame(rows, "log_group string, log_stream string, line_no long, ts timestamp, "
                                         "message string, ingest_ts timestamp")
    assert sorted(r["line_no"] for r in logs.filter_producer_envelopes(events).collect()) == [0, 1]


def test_result_documents_with_blanks_and_huge_numbers(spark):
    docs = spark.createDataFrame([
        ("a/small-results.json", '\n [{"test_id": 1, "num_producers": 1e30}]\n', TS), ("a/large-results.json", "{broken", TS)],
        "path string, content string, modified_ts timestamp")
    rows = flavors.scan_flavor_results(docs).collect()
    assert [(r["flavor"], r["test_id"], r["num_producers"]) for r in rows] == [("small", 1, None)]
    assert [(r["path"], r["reason"]) for r in flavors.skipped_documents(docs).collect()] == [
        ("a/large-results.json", "unreadable")]


def test_numbers_of_an_axis_stay_as_written(spark):
    text = '{"test_specification": {"parameters": {"a.b": [0.50, 1e3,\n 7], "c": ["x", 2.50], "d": []}}}'
    rows = spark.createDataFrame([(1, text)], "run_id long, spec_json string")
    found = {(r["axis"], r["value_index"]): r["value_json"] for r in specs.scan_test_specs(rows).collect()}
    assert [found["a.b", i] for i in range(3)] == ["0.50", "1e3", "7"]
    assert found["c", 0] == '"x"'


AGGREGATED = "config_key string, group_params map<string,string>, latency_ms_p50_mean double, latency_ms_p99_mean double"


def points(spark):
    """Made-up aggregates: two series of a numeric parameter over three throughputs."""
    rows = [(f"{size}-{x}", {"num_producers": "1", "consumer_groups.num_groups": "1", "kafka_version": f"v{size:02}",
                             "size": str(size), "cluster_throughput_mb_per_sec": str(x)}, size + x / 10, 2.0 * size)
            for size in (9, 10) for x in (1, 2, 10)]
    return spark.createDataFrame(rows, AGGREGATED)


def test_chart_series_have_one_value_per_x(spark):
    rows = agg.facet_series(points(spark)).collect()
    assert len(rows) == len({(r["facet_row"], r["facet_col"], r["series"], r["metric"], r["x"]) for r in rows}) == 12
    ranks = {r["series"]: r["series_rank"] for r in rows}
    assert [name.split(";")[-1] for name in sorted(ranks, key=ranks.get)] == ["size=9", "size=10"]


def test_cell_title_comes_from_the_last_series(spark):
    rows = agg.facet_labels(points(spark), colour_keys=("size",), title_keys=("kafka_version",)).collect()
    assert {r["cell_title"].split(" | ")[0] for r in rows} == {"kafka_version=v10"}


@pytest.mark.parametrize("operator, expected", [
    (agg.duplicate_series_points, 0), (agg.series_max_throughput, 2)])
def test_series_reports(spark, operator, expected):
    rows = operator(points(spark)).collect()
    assert len(rows) == expected
    assert all(r["max_throughput_mb"] == 10 and r["points"] == 3 for r in rows)


def test_axis_values_are_read_from_their_own_place(spark):
    text = ('{"note": {"a": [9, 9]}, "test_specification": {"parameters": {"a": [1, 2], "b": [ ], "c": ["x", 2.50, '
            '{"z": 1.50, "a": ["\\u00e9", null]}], "d": 5}}}')
    rows = spark.createDataFrame([(1, text), (2, text + "}"), (3, None), (4, '{"test_specification": {"parameters": [1]}}')],
                                 "run_id long, spec_json string")
    found = [tuple(r) for r in specs.scan_test_specs(rows).orderBy("axis_pos", "value_index").collect()]
    assert found == [(1, "a", 0, 0, "1"), (1, "a", 0, 1, "2"), (1, "c", 2, 0, '"x"'), (1, "c", 2, 1, "2.50"),
                     (1, "c", 2, 2, '{"z":1.50,"a":["é",null]}')]


def test_closing_lines_are_those_that_are_no_envelope(spark):
    command = "kafka-producer-perf-test.sh TimeoutException error"
    texts = [command, "a TimeoutException", '{"type": "x"} junk', '{"type": null}', ' {"type": "producer"}', '{"other": 1} ']
    events = spark.createDataFrame([("g", f"s{n}", i, TS, t, TS) for n in range(2, 7) for i, t in enumerate(texts[:n])] * 2,
                                   "log_group string, log_stream string, line_no long, ts timestamp, message string, ingest_ts timestamp")
    found = {r["log_stream"]: (r["last_line"], r["timeout_count"], r["error_count"]) for r in logs.job_envelopes(events).collect()}
    assert found == {"s2": (texts[1], 2, 1), "s3": (texts[2], 2, 1), "s4": (texts[2], 2, 1), "s5": (texts[2], 2, 1),
                     "s6": (texts[5], 2, 1)}


def test_flavor_documents_are_one_array(spark):
    docs = spark.createDataFrame([("small-results.json", '[{"test_id": 1, "total_mb_per_sec": 5}] junk', TS),
                                  ("large-results.json", '[{"test_id": 1.5, "total_mb_per_sec": 7}, {"test_id": "2"}, {"test_id": 3}]', TS)],
                                 "path string, content string, modified_ts timestamp")
    assert [r["test_id"] for r in flavors.scan_flavor_results(docs).collect()] == [3]
    report = flavors.flavor_comparison_report(spark, flavors.flavor_records(docs)).collect()
    assert [(r["flavor"], r["num_tests"], r["max_mb"]) for r in report] == [("large", 2, 7.0)]
    assert [(r["path"], r["reason"]) for r in flavors.skipped_documents(docs).collect()] == [("small-results.json", "unreadable")]


def test_lines_of_one_runaway_stream_spread_over_tasks(spark):
    """Without adaptive execution and broadcasts, as for a hot key on a large cluster."""
    keys = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in keys}
    try:
        for key, value in keys.items():
            spark.conf.set(key, value)
        lines = spark.range(9000).select(F.lit("g").alias("log_group"), F.col("id").alias("line_no"),
                                         F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("log_stream"))
        jobs = spark.createDataFrame([("g", "hot", 1)], "log_group string, log_stream string, run_id long")
        found = sweep.lines_of_jobs(lines, jobs).groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in found) == 3000
        assert max(r["count"] for r in found) < 1200
        assert len(found) >= 6
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
