"""What logs and broker metrics tell about a test's result; all rows are made up for the tests."""

import datetime as dt
import itertools
import random

import pytest
from sweepstats.operators.joins import range_join
from sweepstats.plans import cloud

START = dt.datetime(2026, 3, 1)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("max_rows", [0, 1000])
def test_range_join_finds_every_pair(spark, max_rows):
    draw = random.Random(3)
    facts = [(draw.choice("ab"), i, at(draw.random() * 600_000)) for i in range(300)]
    ranges = []
    for i in range(25):
        lo = draw.random() * 400_000
        ranges.append((draw.choice("ab"), i, at(lo), None if i % 6 == 0 else at(lo + draw.random() * 200_000 - 9000)))
    expected = {(i, r) for k, i, t in facts for key, r, lo, hi in ranges
                if k == key and lo <= t and (hi is None or t <= hi)}
    joined = range_join(spark.createDataFrame(facts, "k string, i int, ts timestamp"),
                        spark.createDataFrame(ranges, "k string, r int, lo timestamp, hi timestamp"),
                        ["k"], "ts", "lo", "hi", max_rows=max_rows)
    found = [(row["i"], row["r"]) for row in joined.collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_progress_accounts_for_every_planned_test(spark, sf001):
    found = cloud.sweep_progress(spark, sf001).collect()
    cutoff = cloud.saturation_cutoff(spark, sf001).groupBy("run_id").count().collect()
    planned = {r["run_id"]: r["count"] for r in cutoff}
    assert found and all(planned[r["run_id"]] == r["planned"] for r in found)
    assert all(r["planned"] == r["started"] + r["skipped"] + r["remaining"] for r in found)
    assert any(r["started"] for r in found)
