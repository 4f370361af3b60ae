"""Sinks for result and summary tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from sweepstats.session import checkpoint_root


def write_results(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a result table, one folder per partition value (Parquet or JSON lines).

    By default the write fails when ``path`` already exists, so results are
    never cleared by this library; pass ``mode="append"`` to add a result set
    or ``mode="overwrite"`` to replace one deliberately.
    """
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def intermediate(df: DataFrame) -> DataFrame:
    """``df`` written once under a new path in ``spark.checkpoint.dir`` and read back."""
    path = f"{checkpoint_root(df.sparkSession)}/sweepstats/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def result_table(df: DataFrame, name: str, out: str | None = None,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a job's result and return the written table.

    Without ``out`` it goes under a new path in ``spark.checkpoint.dir``. Rows of one
    partition value are brought together first, so each folder has few files.
    """
    out = out or f"{checkpoint_root(df.sparkSession)}/sweepstats/results/{name}/{uuid.uuid4().hex}"
    write_results(df.repartition(*partition_by) if partition_by else df, out, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(out).select(*df.columns)
