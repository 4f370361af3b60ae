"""Archived flavor results: skipped documents, efficiency, steps and the best flavor."""

import json

import pytest

from sweepstats.operators import flavors
from sweepstats.schemas import RESULT_DOCS


def docs(spark):
    def doc(mb, p50):
        return json.dumps([{"test_id": 1, "total_mb_per_sec": mb, "avg_latency_ms_p50": p50,
                            "avg_latency_ms_p99": p50 * 2}])

    rows = [("a/small-results.json", doc(40, 3.0)),
            ("b/medium-results.json", doc(100, 4.0)),
            ("c/xlarge-results.json", doc(150, 5.0)),
            # An object-shaped mock, a truncated file and an unknown flavor.
            ("d/large-results.json", json.dumps({"flavor": "large", "results": []})),
            ("e/large-results.json", '[{"test_id": 1, "total_mb'),
            ("f/huge-results.json", doc(999, 1.0)),
            ("g/small-results.json", json.dumps([{"test_id": "1", "total_mb_per_sec": 80},
                                                 {"test_id": 2, "total_mb_per_sec": "80"}]))]
    return spark.createDataFrame([(p, c, None) for p, c in rows], RESULT_DOCS)


def test_scan_skips_bad_documents(spark):
    rows = flavors.scan_flavor_results(docs(spark)).collect()
    by_path = {(r.path, r.pos): r for r in rows}
    assert ("d/large-results.json", 0) not in by_path and ("e/large-results.json", 0) not in by_path
    assert ("g/small-results.json", 0) not in by_path
    assert by_path[("g/small-results.json", 1)].total_mb_per_sec is None
    skipped = {r.path: r.reason for r in flavors.skipped_documents(docs(spark)).collect()}
    assert skipped == {"d/large-results.json": "not_an_array", "e/large-results.json": "unreadable"}


def test_report(spark):
    res = flavors.scan_flavor_results(docs(spark))
    rep = {r.flavor: r for r in flavors.flavor_comparison_report(spark, res).collect()}
    assert set(rep) == {"small", "medium", "xlarge"}
    assert rep["small"].efficiency_pct == pytest.approx(40 / 50 * 100 / 1)
    assert rep["medium"].efficiency_pct == pytest.approx(100.0)
    assert rep["xlarge"].efficiency_pct == pytest.approx(37.5)
    assert (rep["medium"].prev_flavor, rep["medium"].step_ratio) == ("small", 2.5)
    assert (rep["xlarge"].prev_flavor, rep["xlarge"].step_ratio) == ("medium", 1.5)
    steps = {r.flavor: r.label for r in
             flavors.flavor_scaling_steps(spark, flavors.flavor_limits(spark, res)).collect()}
    assert steps == {"medium": "small to medium", "xlarge": "medium to xlarge"}
    best = flavors.best_flavor(spark, res).collect()
    assert len(best) == 1 and (best[0].best_flavor, best[0].best_max_mb) == ("xlarge", 150.0)
    assert (best[0].p50_min, best[0].p50_max) == (3.0, 5.0)
    assert best[0].typical_p99 == pytest.approx(8.0)


def test_best_flavor_tie_goes_to_smaller(spark):
    rows = [("x/large-results.json", json.dumps([{"test_id": 1, "total_mb_per_sec": 50}]), None),
            ("x/medium-results.json", json.dumps([{"test_id": 1, "total_mb_per_sec": 50}]), None)]
    res = flavors.scan_flavor_results(spark.createDataFrame(rows, RESULT_DOCS))
    assert flavors.best_flavor(spark, res).first().best_flavor == "medium"
    empty = flavors.scan_flavor_results(spark.createDataFrame([], RESULT_DOCS))
    assert flavors.best_flavor(spark, empty).count() == 0
