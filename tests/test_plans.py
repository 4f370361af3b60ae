"""Physical plan checks: pruned scans, no Python in the hot path, no Cartesian products."""

import contextlib
import io
import re

import pytest

from sweepstats.operators import logs
from sweepstats.plans import cloud
from sweepstats.sources.sinks import intermediate
from sweepstats.sources.tables import Tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def cloud_tables(spark, root):
    tables = Tables(spark, root)
    return tables.executions, tables.stack_outputs, tables.log_events


def test_flagship_plan(spark, sf001):
    text = plan_text(logs.latency_throughput_report(*cloud_tables(spark, sf001)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    # The log scan reads only the columns the job needs.
    log_scans = [block for block in text.split("\n\n") if "log_events.parquet" in block]
    assert log_scans
    for block in log_scans:
        assert "ingest_ts" not in block.split("ReadSchema:")[-1]


def log_scans(df) -> int:
    return len(re.findall(r"Location: .*log_events.parquet", plan_text(df)))


@pytest.mark.parametrize("query", [cloud.extraction_rejects, cloud.facet_series, cloud.facet_labels, cloud.setting_impact])
def test_the_log_table_is_read_once(spark, sf001, monkeypatch, query):
    scans = []
    keep = cloud.intermediate
    monkeypatch.setattr(cloud, "intermediate", lambda df: scans.append(log_scans(df)) or keep(df))
    scans.append(log_scans(query(spark, sf001)))
    assert sum(scans) == 1


@pytest.mark.parametrize("query", [
    lambda executions, outputs, lines: logs.scan_log_events(executions, outputs, lines),
    lambda executions, outputs, lines: logs.drop_timeout_noise(lines),
    lambda executions, outputs, lines: logs.ingest_log_events(lines)], ids=["scan", "noise", "ingest"])
def test_texts_of_single_lines_stay_in_their_task(spark, sf001, query):
    nodes = plan_text(query(*cloud_tables(spark, sf001))).split("\n\n")
    kept = [node for node in nodes if re.match(r"\s*\(\d+\) (Exchange|Sort|\w*Aggregate)", node)]
    assert not [node for node in kept if "message#" in node]
