"""Cloud log extraction on small literal logs, including odd rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sweepstats.operators import aggregates as agg
from sweepstats.operators import logs
from sweepstats.operators.joins import settle_repeats
from sweepstats.schemas import EXECUTIONS, LOG_EVENTS, STACK_OUTPUTS

STACK = "fx--3-m5large-1000-f-280"
GROUP = "/loadtest/fx/jobs"
T0 = dt.datetime(2026, 1, 1, 0, 0, 0)

SPEC = json.dumps({"test_specification": {"parameters": {
    "cluster_throughput_mb_per_sec": [8, 16],
    "num_producers": [2],
    "consumer_groups": [{"num_groups": 1, "size": 1}],
    "client_props": [{"producer": "acks=all batch.size=1", "consumer": "x=1"}],
    "num_partitions": [12], "record_size_byte": [1024], "replication_factor": [3],
    "duration_sec": [300]},
    "skip_remaining_throughput": {"less-than": ["sent_div_requested_mb_per_sec", 0.995]}}})

TOPIC = ("test-id-{t}--throughput-series-id-0--cluster-through-{i}--num-producers-0"
         "--consumer-groups-0--client-props-0--num-partitions-0--record-size-byt-0"
         "--replication-fac-0--duration-sec-0")


def producer_cmd(t, i):
    return ("+producer_command:1> /opt/kafka/bin/kafka-producer-perf-test.sh --topic "
            + TOPIC.format(t=t, i=i) + " --num-records 10 --throughput 10 --record-size 1024")


def consumer_cmd(t, i):
    return ("+consumer_command:1> /opt/kafka/bin/kafka-consumer-perf-test.sh --topic "
            + TOPIC.format(t=t, i=i) + " --messages 10 --timeout 16000")


SUMMARY = ("{n} records sent, 100.0 records/sec ({mb} MB/sec), 7.5 ms avg latency, 90.0 ms max "
           "latency, {p50} ms 50th, 20 ms 95th, 30 ms 99th, 40ms 99.9th.")


def metric(name, value, topic=False):
    tag = "{client-id=c1, topic=t}" if topic else "{client-id=c1}"
    return f"consumer-fetch-manager-metrics:{name}:{tag}   : {value}"


def stream_rows(stream, messages, start=T0, step=5):
    return [(GROUP, stream, start + dt.timedelta(seconds=step * i), i, m, start)
            for i, m in enumerate(messages)]


@pytest.fixture(scope="module")
def tables(spark):
    ex = spark.createDataFrame([(1, f"arn:x:states:z:1:execution:{STACK}-main:r1", "SUCCEEDED",
                                 T0 - dt.timedelta(minutes=1), T0 + dt.timedelta(hours=1), SPEC)],
                               EXECUTIONS)
    so = spark.createDataFrame([(STACK, "LogGroupName", GROUP), (STACK, "LogGroupName", GROUP)],
                               STACK_OUTPUTS)
    rows = []
    # Producer: a progress line, two summaries (the last one counts), an envelope.
    rows += stream_rows("p1", [producer_cmd(5, 1), "1 records sent, 1.0 records/sec (0.1 MB/sec), "
                               "1.0 ms avg latency, 2.0 ms max latency.",
                               SUMMARY.format(n=10, mb="7.90", p50=4),
                               SUMMARY.format(n=20, mb="8.00", p50=6),
                               '{ "type": "producer", "test_summary": "x", "error_count": "2" }'])
    # Second producer of the same test; its summary arrives twice (re-delivery).
    p2 = stream_rows("p2", [producer_cmd(5, 1), SUMMARY.format(n=20, mb="7.90", p50=6)])
    rows += p2 + [p2[-1]]
    # Consumer with per-topic variants and a NaN lag.
    names = ["records-consumed-total", "records-consumed-rate", "bytes-consumed-total",
             "bytes-consumed-rate", "records-lag-max"]
    vals = ["1000.000", "50.5", str(2 * 1048576) + ".000", "1048576.0", "NaN"]
    rows += stream_rows("c1", [consumer_cmd(5, 1)] + [metric(n, "999", topic=True) for n in names]
                        + [metric(n, v) for n, v in zip(names, vals)])
    # Consumer missing records-lag-max: rejected, never filled from c1.
    rows += stream_rows("c2", [consumer_cmd(5, 1)] + [metric(n, v) for n, v in zip(names[:4], vals)])
    # A property line before the command, and a stream with only its command.
    rows += stream_rows("c3", ["max.poll.records=5", consumer_cmd(5, 1), metric(names[0], "1")])
    rows += stream_rows("p3", [producer_cmd(6, 0)])
    # An index beyond its axis list.
    rows += stream_rows("p4", [producer_cmd(7, 9), SUMMARY.format(n=1, mb="1.0", p50=1)])
    le = spark.createDataFrame(rows, LOG_EVENTS)
    return ex, so, le


def test_sessionize(tables):
    ex, so, le = tables
    s = {r.log_stream: r for r in logs.sessionize_log_streams(ex, so, le).collect()}
    # c3's property line is not a result line, so its command comes first.
    assert set(s) == {"p1", "p2", "c1", "c2", "c3", "p4"}
    assert s["p2"].num_lines == 2 and s["p1"].role == "producer" and s["c1"].role == "consumer"
    assert s["p1"].end_ts == T0 + dt.timedelta(seconds=15)


def test_producer_stats_last_summary(tables):
    ex, so, le = tables
    p = {r.log_stream: r for r in logs.producer_stats(ex, so, le).collect()}
    assert set(p) == {"p1", "p2"}
    assert (p["p1"].sent_records, p["p1"].sent_mb_sec, p["p1"].latency_ms_p50,
            p["p1"].latency_ms_p999) == (20, 8.0, 6.0, 40.0)
    assert p["p1"].test_id == 5 and p["p1"].series_id == 0
    assert p["p1"].duration_ratio == pytest.approx(15 / 300)


def test_consumer_stats_first_values_and_rejects(tables):
    ex, so, le = tables
    c = {r.log_stream: r for r in logs.consumer_stats(ex, so, le).collect()}
    assert set(c) == {"c1"}
    r = c["c1"]
    # Per-topic lines carry a space in their tag and never count; NaN lag is NULL.
    assert (r.consumed_records, r.consumed_records_sec, r.consumed_mb, r.consumed_mb_sec,
            r.records_lag_max) == (1000, 50.5, 2.0, 1.0, None)
    assert r.duration_ratio == pytest.approx(50 / (300 + 16))


def test_extraction_rejects(tables):
    ex, so, le = tables
    rej = {r.log_stream: r.reason for r in logs.extraction_rejects(ex, so, le).collect()}
    assert rej == {"c2": "missing_metric", "c3": "missing_metric", "p3": "command_only",
                   "p4": "unresolved_params"}


def test_aggregate_producers(tables):
    ex, so, le = tables
    res = logs.resolved_sessions(ex, so, le)
    out = agg.aggregate_producer_rows(agg.parameter_set(logs.producer_results(res))).collect()
    assert len(out) == 1
    a = out[0]
    assert a.sent_mb_sec_min == 7.9
    assert a.latency_ms_p50_mean == 6.0 and a.num_tests == 1.0
    assert a.sent_div_requested == pytest.approx(7.9 / (16 / 2))
    assert "test_id" not in a.config_key and "cluster_name" not in a.config_key
    assert "producer.batch.size=1" in a.config_key and "client_props.consumer" not in a.config_key


def test_flagship_report(tables):
    ex, so, le = tables
    rows = logs.latency_throughput_report(ex, so, le).collect()
    r = [x for x in rows if x.throughput_mb == 16]
    assert len(r) == 1
    assert (r[0].cluster_name, r[0].num_streams) == (STACK, 2)
    assert r[0].sent_div_requested == pytest.approx(7.9 / 8)
    # p4's throughput index is out of range: its values stay NULL, it is not dropped.
    unresolved = [x for x in rows if x.throughput_mb is None]
    assert len(unresolved) == 1 and unresolved[0].num_streams == 1


def test_envelopes(spark):
    rows = [(GROUP, "s", T0, 1, '{ "type": "producer", "test_summary": "1 records sent, 1.0 '
             'records/sec (3.5 MB/sec)", "timeout_exception_count": "4", "error_count": "0" }  ', T0),
            (GROUP, "s", T0, 2, '{"type": "producer", "test_summary": "t", "error_count": 3}', T0),
            (GROUP, "s", T0, 3, '{"type": "producer", "test_summary": "t"}', T0),
            (GROUP, "s", T0, 4, '{"type": "consumer", "too_few_messages_count": "0"}', T0)]
    le = spark.createDataFrame(rows + rows[:1], LOG_EVENTS)
    out = {r.line_no: r for r in logs.filter_producer_envelopes(le).collect()}
    assert set(out) == {1, 2}
    assert (out[1].error_count, out[1].timeout_exception_count, out[1].mb_per_sec) == (0, 4, 3.5)
    assert (out[2].error_count, out[2].mb_per_sec) == (3, None)


def brute_force_noise(lines, every):
    out, count = [], {}
    for lg, ls, ln, ts, msg in sorted(set(lines), key=lambda r: (r[0], r[1], r[2])):
        if "TimeoutException" in msg:
            count[(lg, ls)] = count.get((lg, ls), 0) + 1
            c = count[(lg, ls)]
            if c % every == 0:
                out.append((lg, ls, ln, ts, f"Filtered {c} TimeoutExceptions."))
        else:
            out.append((lg, ls, ln, ts, msg))
    return sorted(out)


def test_drop_timeout_noise_matches_brute_force(spark):
    lines = []
    for s in ("hot", "cold"):
        n = 57 if s == "hot" else 5
        for i in range(n):
            msg = "org.apache.kafka.common.errors.TimeoutException: x" if i % 4 else f"line {i}"
            lines.append((GROUP, s, i * 3, T0 + dt.timedelta(seconds=i), msg))
    df = spark.createDataFrame([(lg, ls, ts, ln, msg, T0) for lg, ls, ln, ts, msg in lines + lines[:7]],
                               LOG_EVENTS)
    out = logs.drop_timeout_noise(df, every=4, chunk_lines=10)
    got = sorted(tuple(r) for r in out.select("log_group", "log_stream", "line_no", "ts",
                                              "message").collect())
    assert got == brute_force_noise(lines, 4)


def test_runs_without_a_readable_specification_keep_their_cluster(tables):
    ex, so, le = tables
    broken = ex.withColumn("spec_json", F.lit("{broken"))
    clusters = logs.resolve_test_params(broken, so, le).select("cluster_name").distinct().collect()
    known = logs.resolve_test_params(ex, so, le).select("cluster_name").distinct().collect()
    assert clusters == known != []


def test_a_count_that_is_no_number_is_null(tables):
    ex, so, le = tables
    endless = le.withColumn("message", F.regexp_replace("message", r"(records-consumed-total:\{client-id=c1\}\s+: )\S+", "$1Infinity"))
    found = logs.consumer_stats(ex, so, endless).collect()
    assert [r["consumed_records"] for r in found] == [None]


@pytest.mark.parametrize("max_keys", [0, 10])
def test_only_rows_with_repeated_keys_are_resolved(spark, max_keys):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), (None, 1, "z"), (None, 1, "z"), ("b", None, "x"), ("c", 2, "x")]
    given = []
    found = settle_repeats(spark.createDataFrame(rows, "k string, n long, text string"), ["k", "n"],
                           lambda some: given.append(some.count()) or some.distinct(), max_keys)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(set(rows), key=repr)
    assert given == [5 if max_keys else 7]


def test_a_run_given_twice_has_each_line_once(spark, tables):
    ex, so, le = tables
    later = (F.col("start_ts") + F.expr("INTERVAL 65 SECONDS")).alias("start_ts")
    open_end = ex.select("run_id", "execution_arn", "status", later, F.lit(None).cast("timestamp").alias("stop_ts"), "spec_json")
    once = logs.scan_log_events(ex, so, le)
    twice = logs.scan_log_events(ex.union(ex).union(open_end), so, le)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect())) != []
