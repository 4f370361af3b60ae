"""Specifications expanded into grids, plans, topics and jobs (hand-derived cases)."""

import json

from pyspark.sql import functions as F

from sweepstats.functions.names import topic_key_py
from sweepstats.operators import specs
from sweepstats.operators.logs import decode_topic

STANDARD = ["num_producers", "consumer_groups", "client_props", "num_partitions",
            "record_size_byte", "replication_factor", "duration_sec"]


def spec(params, rule=None, depletion=None, indent=None):
    body = {"parameters": params}
    if rule is not None:
        body["skip_remaining_throughput"] = rule
    if depletion is not None:
        body["depletion_configuration"] = depletion
    return json.dumps({"test_specification": body}, indent=indent, ensure_ascii=False)


def executions(spark, *specs_json):
    data = [(i, f"arn:x:states:z:1:execution:fx--3-m5large-1000-f-280-main:{i}", "SUCCEEDED", s)
            for i, s in enumerate(specs_json)]
    return spark.createDataFrame(data, "run_id long, execution_arn string, status string, "
                                       "spec_json string") \
        .withColumn("start_ts", F.lit("2026-01-01 00:00:00").cast("timestamp")) \
        .withColumn("stop_ts", F.lit(None).cast("timestamp"))


def sweep_params(throughputs, groups, producers=6, record=1024, duration=3600):
    return {
        "cluster_throughput_mb_per_sec": throughputs,
        "num_producers": [producers],
        "consumer_groups": groups,
        "client_props": [{"producer": "acks=all", "consumer": ""}],
        "num_partitions": [36],
        "record_size_byte": [record],
        "replication_factor": [3],
        "duration_sec": [duration],
    }


LESS = {"less-than": ["sent_div_requested_mb_per_sec", 0.995]}


def test_grid_54_tests_in_3_series(spark):
    thr = list(range(16, 88, 4))
    assert len(thr) == 18
    groups = [{"num_groups": 0, "size": 6}, {"num_groups": 1, "size": 6},
              {"num_groups": 2, "size": 6}]
    ex = executions(spark, spec(sweep_params(thr, groups), LESS))
    plan = specs.build_test_plan(ex)
    assert plan.count() == 54
    assert plan.select("series").distinct().count() == 3
    p18 = plan.filter("seq = 18").first()
    assert (p18.throughput_mb, p18.num_groups, p18.series) == (16, 1, 1)


def test_workload_formulas(spark):
    ex = executions(spark, spec(sweep_params([16], [{"num_groups": 2, "size": 6}]), LESS,
                                {"upper_threshold": {"mb_per_sec": 200},
                                 "approximate_timeout_hours": 0.5}))
    p = specs.build_test_plan(ex).first()
    assert (p.producer_throughput, p.records_per_sec, p.num_records_producer,
            p.num_records_consumer, p.num_jobs) == (2796202, 2730, 9830397, 9830397, 18)
    d = specs.depletion_workload(ex).first()
    assert (d.throughput_mb, d.duration_sec, d.producer_throughput, d.records_per_sec,
            d.num_records_producer, d.upper_mb, d.lower_mb) == (-1, 1800, -1, 1, 2147483647, 200.0, None)


def test_unthrottled_throughput(spark):
    ex = executions(spark, spec(sweep_params([-1], [{"num_groups": 0, "size": 0}]), LESS))
    p = specs.build_test_plan(ex).first()
    assert (p.producer_throughput, p.records_per_sec, p.num_records_producer) == (-1, 1, 2147483647)


def test_job_roles(spark):
    ex = executions(spark, spec(sweep_params([16], [{"num_groups": 2, "size": 6}]), LESS))
    roles = {r.job_index: (r.role, r.consumer_group)
             for r in specs.assign_job_roles(ex).collect()}
    assert len(roles) == 18
    assert all(roles[i] == ("producer", None) for i in range(6))
    assert all(roles[i] == ("consumer", 0) for i in range(6, 12))
    assert all(roles[i] == ("consumer", 1) for i in range(12, 18))


def test_axis_order_first_fastest_and_custom_axis(spark):
    # Throughput placed second and a custom axis last; formatting varies.
    params = {"num_producers": [2, 4], "cluster_throughput_mb_per_sec": [10, 20, 30],
              **{k: v for k, v in sweep_params([1], [{"num_groups": 0, "size": 1}]).items()
                 if k not in ("num_producers", "cluster_throughput_mb_per_sec")},
              "my custom": ["a", "b"]}
    ex = executions(spark, spec(params, LESS, indent=2))
    grid = {r.seq: r for r in specs.expand_parameter_grid(ex).collect()}
    assert len(grid) == 2 * 3 * 2
    assert grid[1].axis_indexes["num_producers"] == 1
    assert grid[2].axis_indexes["cluster_throughput_mb_per_sec"] == 1
    assert grid[6].axis_indexes["my custom"] == 1
    # series changes when the throughput axis wraps: block = stride 2 x size 3
    assert [grid[s].series for s in (0, 5, 6, 11)] == [0, 0, 1, 1]
    flat = {r.seq: r.params for r in specs.flatten_params(ex).collect()}
    assert flat[6]["my custom"] == "b" and flat[0]["producer.acks"] == "all"
    vals = {(r.axis, r.value_index): (r.axis_pos, r.value_json)
            for r in specs.scan_test_specs(ex).collect()}
    assert vals[("my custom", 1)] == (8, '"b"')
    assert vals[("cluster_throughput_mb_per_sec", 2)] == (1, "30")


def test_topic_names_decode_back(spark):
    thr = [8, 16, 24]
    ex = executions(spark, spec(sweep_params(thr, [{"num_groups": 0, "size": 2},
                                                   {"num_groups": 1, "size": 2}]), LESS))
    topics = specs.topic_names(ex)
    grid = specs.expand_parameter_grid(ex)
    d = decode_topic(F.col("topic_name"))
    dec = topics.select("run_id", "seq", d.alias("d")).join(grid, ["run_id", "seq"]).collect()
    assert len(dec) == 6
    for r in dec:
        assert r.d.kind == "test" and r.d.test_id == r.seq and r.d.series_id == r.series
        keyed = {topic_key_py(k): v for k, v in r.axis_indexes.items()}
        assert keyed == r.d.axis_indexes
    t = topics.filter("seq = 1").first()
    assert t.topic_name.startswith("test-id-1--throughput-series-id-0--cluster-through-1--")
    assert t.depletion_topic_name == "test-id-1--throughput-series-id-0--depletion"


def test_fixture_topic_decodes(spark):
    topic = ("test-id-7--throughput-series-id-3--cluster-through-2--num-producers-0"
             "--consumer-groups-0--client-props-0--num-partitions-0--record-size-byt-0"
             "--replication-fac-0--duration-sec-0")
    df = spark.createDataFrame([(topic,), ("test-id-7--throughput-series-id-3--depletion",),
                                ("orders",)], "t string")
    got = [r[0] for r in df.select(decode_topic(F.col("t")).alias("d")).collect()]
    assert (got[0].kind, got[0].test_id, got[0].series_id) == ("test", 7, 3)
    assert got[0].axis_indexes["cluster-through"] == 2 and len(got[0].axis_indexes) == 8
    assert (got[1].kind, got[1].test_id, got[1].axis_indexes) == ("depletion", 7, None)
    assert (got[2].kind, got[2].test_id) == ("foreign", None)


def test_unknown_stop_rule_is_rejected_and_missing_rule_is_planned(spark):
    p = sweep_params([8, 16], [{"num_groups": 0, "size": 1}])
    ex = executions(spark, spec(p, {"equals": ["sent_div_requested_mb_per_sec", 1]}),
                    spec(p, None), spec({"num_producers": [1]}, LESS))
    planned = {r.run_id for r in specs.build_test_plan(ex).select("run_id").distinct().collect()}
    assert planned == {1}
    reasons = {r.run_id: r.reason for r in specs.rejected_specs(ex).collect()}
    assert reasons == {0: "unknown_stop_rule", 2: "missing_standard_axis"}


def test_local_grid_order(spark):
    params = sweep_params([10, 20], [{"num_groups": 0, "size": 4}, {"num_groups": 1, "size": 4}],
                          producers=4, record=1024, duration=60)
    params["client_props"] = [{"producer": "acks=1", "consumer": ""},
                              {"producer": "acks=all", "consumer": ""}]
    ls = spark.createDataFrame([("medium", "f.json", spec(params))], "flavor string, "
                               "file_name string, spec_json string")
    g = {r.test_id: r for r in specs.expand_local_grid(ls).collect()}
    assert len(g) == 8
    assert (g[1].throughput_mb, g[1].num_groups, g[1].producer_props) == (10, 0, "acks=1")
    assert (g[2].producer_props, g[3].num_groups, g[5].throughput_mb) == ("acks=all", 1, 20)
    assert (g[1].records_per_sec, g[1].records_per_producer, g[1].records_per_consumer,
            g[1].timeout_ms, g[1].consumers_per_group) == (10240, 614400, 153600, 70000, 6)
