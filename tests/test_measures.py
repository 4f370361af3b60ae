"""Aggregates and reports recomputed with pandas from their per-job or per-test rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sweepstats.operators import aggregates as agg
from sweepstats.plans import cloud


def _indexed(df, *keys):
    return df.toPandas().set_index(list(keys)).sort_index()


def _equal(found, wanted):
    for column in wanted:
        pd.testing.assert_series_equal(found[column].astype(float), wanted[column].astype(float), check_names=False,
                                       check_index_type=False)
    assert len(found) == len(wanted)


def test_consumer_aggregate(spark, sf001):
    rows = cloud.consumer_rows(spark, sf001).toPandas()
    groups = rows.groupby("config_key")
    clients = groups["group_params"].first().map(lambda p: float(p["consumer_groups.num_groups"]) * float(p["consumer_groups.size"]))
    _equal(_indexed(cloud.aggregate_consumers(spark, sf001), "config_key"), pd.DataFrame({
        "consumed_mb_sum": groups["consumed_mb"].sum(), "consumed_mb_sec_sum": groups["consumed_mb_sec"].sum(),
        "consumed_records_sum": groups["consumed_records"].sum(), "records_lag_max_max": groups["records_lag_max"].max(),
        "duration_ratio_max": groups["duration_ratio"].max(), "num_tests": groups.size() / clients}))


def test_filters_before_and_after_the_aggregate(spark, sf001):
    rows = cloud.producer_rows(spark, sf001)
    middle = rows.agg(F.median("latency_ms_p99")).first()[0]
    found = cloud.filter_stats(spark, sf001, F.col("latency_ms_p99") > middle, F.col("latency_ms_p99_mean") > middle * 2)
    kept = rows.where(F.col("latency_ms_p99") > middle).toPandas().groupby("config_key")["latency_ms_p99"].mean()
    assert 0 < len(kept)
    assert sorted(r["config_key"] for r in found.collect()) == sorted(kept[kept > middle * 2].index)


def test_excluded_points_are_gone(spark, sf001):
    points = agg.aggregate_producer_rows(cloud.producer_rows(spark, sf001)).select("config_key", "group_params").collect()
    nearly = {**points[1]["group_params"], "num_producers": "-1"}
    found = cloud.exclude_points(spark, sf001, [points[0]["group_params"], nearly])
    assert {r["config_key"] for r in found.collect()} == {p["config_key"] for p in points[1:]}


def test_custom_aggregates(spark, sf001):
    pairs = [("sent_mb_sec", "sum"), ("sent_mb_sec", "median"), ("latency_ms_p99", "stdev"), ("latency_ms_max", F.mode)]
    rows = cloud.producer_rows(spark, sf001).toPandas().groupby("config_key")
    found = _indexed(cloud.aggregate_custom(spark, sf001, pairs), "config_key")
    _equal(found, pd.DataFrame({"sent_mb_sec_sum": rows["sent_mb_sec"].sum(), "sent_mb_sec_median": rows["sent_mb_sec"].median(),
                                "latency_ms_p99_stdev": rows["latency_ms_p99"].std()}))
    assert "latency_ms_max_mode" in found


def test_estimated_quantiles_and_merged_sketches(spark):
    values = np.random.default_rng(7).lognormal(3, 2, 60_000)
    rows = spark.createDataFrame(pd.DataFrame({"config_key": "a", "day": np.arange(60_000) % 3, "ms": values})).withColumn(
        "group_params", F.create_map(F.lit("k"), F.lit("v")))
    got = agg.aggregate_custom(rows, [("ms", "approx_median"), ("ms", "approx_p99"), ("ms", "sketch")]).first()

    def below(value):
        return (values <= value).mean()

    assert below(got["ms_approx_median"]) == pytest.approx(0.5, abs=0.01)
    assert below(got["ms_approx_p99"]) == pytest.approx(0.99, abs=0.01)
    assert len(got["ms_sketch"]) < 50_000
    daily = rows.groupBy("config_key", "day").agg(agg.sketch(F.col("ms")).alias("ms"))
    merged = agg.merge_sketches(daily, ["config_key"], ["ms"], [0.1, 0.5, 0.9]).first()["ms"]
    assert [below(q) for q in merged] == pytest.approx([0.1, 0.5, 0.9], abs=0.01)
