"""Stop rules, skipped tests and successors (the worked 81-of-82 MB/s example)."""

import pytest
from pyspark.sql import functions as F

from sweepstats.functions.specs import rule_can_run, rule_tripped
from sweepstats.operators.sweep import Sweep
from sweepstats.plans import cloud

RULE = '{"less-than": ["sent_div_requested_mb_per_sec", 0.995]}'


def tripped(spark, rule, ratio):
    df = spark.createDataFrame([(rule, ratio)], "rule_json string, ratio double")
    return df.select(rule_tripped(F.col("ratio"))).first()[0]


def test_rule_values(spark):
    assert tripped(spark, RULE, 81 / 82) is True
    assert tripped(spark, RULE, 0.999) is False
    assert tripped(spark, RULE, None) is None
    assert tripped(spark, None, 0.5) is False
    assert tripped(spark, '{"greater-than": [0.5, "sent_div_requested_mb_per_sec"]}', 0.4) is True
    nested = '{"less-than": [{"less-than": ["sent_div_requested_mb_per_sec", 0.9]}, 0.5]}'
    assert tripped(spark, nested, 0.95) is True
    assert tripped(spark, nested, 0.8) is False
    assert tripped(spark, '{"equals": ["sent_div_requested_mb_per_sec", 1]}', 0.5) is None
    deep = '{"less-than": [0, {"greater-than": [{"less-than": [%s, 0.9]}, 0.5]}]}'
    assert tripped(spark, deep % '"sent_div_requested_mb_per_sec"', 0.8) is True
    assert tripped(spark, deep % '"sent_div_requested_mb_per_sec"', 0.95) is False


def test_rules_with_unknown_operators_cannot_run(spark):
    deep = '{"less-than": [0, {"greater-than": [{"%s": [1, 0.9]}, 0.5]}]}'
    rules = [None, RULE, deep % "less-than", deep % "equals", "{}", "not json", '{"less-than": [1]}']
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rules)], "i int, rule string")
    assert [r[0] for r in df.sort("i").select(rule_can_run(F.col("rule"))).collect()] == [True] * 3 + [False] * 4


@pytest.fixture()
def example(spark):
    sw = Sweep(None, None, None, None)
    thr = [80, 82, 84, 86, 88]
    plan = [(1, s, s // 5, thr[s % 5] if s < 5 else 16 + s, 5, 10) for s in range(10)]
    sw.__dict__["plan"] = spark.createDataFrame(
        plan, "run_id long, seq long, series long, throughput_mb long, block long, n long")
    ratios = {0: 80 / 80, 1: 81 / 82, 5: 1.0}
    flags = [(1, 100 + s, 0, r, s, s == 1) for s, r in ratios.items()]
    sw.__dict__["flags"] = spark.createDataFrame(
        flags, "run_id long, test_id long, throughput_mb long, ratio double, seq long, tripped boolean")
    return sw


def test_cutoff_and_successors(example):
    cut = {r.seq: r for r in example.cutoff.collect()}
    assert [cut[s].executed for s in range(5)] == [True, True, False, False, False]
    assert cut[1].tripped is True and cut[2].tripped is None
    assert (cut[0].first_trip_seq, cut[0].last_good_mb) == (1, 80)
    assert all(cut[s].executed for s in range(5, 10))
    assert cut[5].first_trip_seq is None and cut[5].last_good_mb == 21
    nxt = {r.seq: (r.next_seq, r.next_reason) for r in example.successors().collect()}
    assert nxt[0] == (1, "next_point")
    assert nxt[1] == (5, "next_series")
    assert nxt[9] == (None, "done")
    assert 2 not in nxt


def test_decisions_written_and_read_back(spark, sf001):
    import os
    import tempfile

    from sweepstats.plans import cloud

    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "sweep")
    written = cloud.sweep_stop_decisions(spark, sf001, out=out)
    direct = cloud.sweep_stop_decisions(spark, sf001)
    assert sorted(map(repr, written.collect())) == sorted(map(repr, direct.select(*written.columns).collect()))
    plan = spark.read.parquet(os.path.join(out, "plan"))
    assert plan.count() == cloud.build_test_plan(spark, sf001).count()


def test_efficiency_per_broker(spark, sf001):
    expected = {r["cluster_name"]: r["max_sustained_mb"] for r in cloud.cluster_size_comparison(spark, sf001).collect()}
    found = cloud.cluster_efficiency_per_broker(spark, sf001).collect()
    assert {r["cluster_name"]: r["max_sustained_mb"] for r in found} == expected and len(found) == len(expected)
    for row in found:
        if row["max_sustained_mb"] is None or not row["num_brokers"]:
            assert row["sustained_mb_per_broker"] is None
        else:
            assert row["sustained_mb_per_broker"] * row["num_brokers"] == pytest.approx(row["max_sustained_mb"])
