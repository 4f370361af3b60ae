"""Read the load-test tables with their declared schemas.

Each table is a Parquet dataset ``<root>/<name>.parquet``. Reads declare the
schema so a drifting writer fails loudly instead of changing types, and so
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sweepstats.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table (new files are new data).

    A table is normally a folder of Parquet files; a table stored as a single
    local file is streamed from its folder with a file-name filter.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)) \
            .parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)


class Tables:
    """Lazy accessors for every table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
