"""Changes to partitioned tables become visible together, or not at all."""

import tempfile

import pytest
from pyspark.sql import functions as F

from sweepstats.sources.partitions import Snapshot


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "place string, day int, n long")


def _read(spark, folder, name="counts"):
    return sorted(map(tuple, Snapshot(spark, folder).read(name).collect()))


def test_partitions_are_replaced_at_the_commit(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    odd = "a/b c=%2F+é"
    tables = Snapshot(spark, folder)
    assert tables.read("counts") is None
    tables.merge("counts", _rows(spark, (odd, 1, 1), (odd, 2, 2), ("007", 1, 3)), ["place", "day"], lambda rows: rows)
    tables.replace("other", spark.range(3).withColumn("part", F.lit(1)), ["part"])
    tables.commit(0)

    later = Snapshot(spark, folder)
    touched = later.merge("counts", _rows(spark, (odd, 2, 5)), ["place", "day"],
                          lambda rows: rows.groupBy("place", "day").agg(F.sum("n").alias("n")))
    assert touched == {(odd, "2")}
    before = [("007", 1, 3), (odd, 1, 1), (odd, 2, 2)]
    assert _read(spark, folder) == before  # not committed: a stop here loses nothing and changes nothing
    later.replace("other", later.read("other").limit(0), ["part"], {("1",)})
    later.commit(1)
    assert _read(spark, folder) == [("007", 1, 3), (odd, 1, 1), (odd, 2, 7)]
    assert _read(spark, folder, "other") == []
    assert Snapshot(spark, folder).batch_id == 1
    assert len(Snapshot(spark, folder).unused("counts")) == 1


def test_an_unreadable_folder_is_not_taken_for_an_empty_one(spark, tmp_path):
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "number=1").mkdir()
    (tmp_path / "commits" / "number=1" / "part-0.parquet").write_text("made-up damage: this is no Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        Snapshot(spark, str(tmp_path))
