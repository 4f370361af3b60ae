"""Depletion decisions (worked example) and broker metric rollups."""

import datetime as dt
import json

from sweepstats.operators import brokers
from sweepstats.schemas import BROKER_METRICS, EXECUTIONS

T0 = dt.datetime(2026, 1, 1)


def execs(spark, lower):
    dep = {"upper_threshold": {"mb_per_sec": 200}, "approximate_timeout_hours": 1}
    if lower is not None:
        dep["lower_threshold"] = {"mb_per_sec": lower}
    spec = json.dumps({"test_specification": {"parameters": {}, "depletion_configuration": dep}})
    return spark.createDataFrame([(1, "arn:x:execution:fx--3-m5large-1-f-1-main:a", "SUCCEEDED",
                                   T0, None, spec)], EXECUTIONS)


def probes(spark, mbs, ended):
    rows = [(1, 7, k + 1, T0 + dt.timedelta(minutes=k + 1), mb, 0.0, e)
            for k, (mb, e) in enumerate(zip(mbs, ended))]
    return spark.createDataFrame(rows, "run_id long, test_id long, k long, poll_ts timestamp, "
                                       "cluster_mb double, max_skew double, ended_jobs long")


def decide(spark, lower, mbs, ended):
    return brokers.detect_depletion(execs(spark, lower), probes(spark, mbs, ended)).first()


def test_depletion_outcomes(spark):
    polls = [60.0, 240.0, 240.0, 45.0]
    r = decide(spark, 74, polls, [0, 0, 0, 0])
    assert (r.outcome, r.decided_ts, r.high_ts) == ("SUCCEEDED", T0 + dt.timedelta(minutes=4),
                                                    T0 + dt.timedelta(minutes=2))
    r = decide(spark, None, polls, [0, 0, 0, 0])
    assert (r.outcome, r.decided_ts) == ("SUCCEEDED", T0 + dt.timedelta(minutes=2))
    r = decide(spark, 74, polls, [0, 0, 1, 1])
    assert (r.outcome, r.decided_ts) == ("FAILED", T0 + dt.timedelta(minutes=3))
    r = decide(spark, 74, [60.0, None, 100.0], [0, 0, 0])
    assert (r.outcome, r.decided_ts, r.high_ts) == ("TIMED_OUT", T0 + dt.timedelta(minutes=3), None)
    r = decide(spark, 74, [250.0, 300.0], [1, 1])
    assert (r.outcome, r.high_ts) == ("FAILED", None)


def test_revisions_nan_and_rollup(spark):
    ts = T0 + dt.timedelta(seconds=10)
    rows = [("c", 1, "BytesInPerSec", ts, 1048576.0, T0),
            ("c", 1, "BytesInPerSec", ts, 1048576.0, T0),
            ("c", 1, "BytesInPerSec", ts, 3 * 1048576.0, T0 + dt.timedelta(hours=1)),
            ("c", 2, "BytesInPerSec", ts, float("nan"), T0),
            ("c", 2, "BytesInPerSec", ts + dt.timedelta(seconds=5), 2 * 1048576.0, T0),
            ("c", 1, "CpuIdle", ts, 50.0, T0), ("c", 2, "CpuIdle", ts, None, T0)]
    bm = spark.createDataFrame(rows, BROKER_METRICS)
    clean = {(r.broker_id, r.metric, r.ts): r.value
             for r in brokers.resolve_samples(bm).collect()}
    assert clean[(1, "BytesInPerSec", ts)] == 3 * 1048576.0
    assert clean[(2, "BytesInPerSec", ts)] is None
    stats = brokers.broker_minute_stats(brokers.resolve_samples(bm))
    thr = brokers.cluster_throughput(stats).first()
    assert thr.in_mb == 5.0
    skew = brokers.broker_skew(stats).first()
    # No outbound samples: the flag follows SQL logic and stays unknown.
    assert skew.in_skew == 0.5 and skew.over_guide is None
    roll = brokers.broker_metric_rollup(bm).first()
    # The rollup keeps both revisions (exact repeats once): broker 1 min is 1 MB.
    assert (roll.in_mb, roll.cpu_idle) == (3.0, 50.0)
