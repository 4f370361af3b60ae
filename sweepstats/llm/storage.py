"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepstats.sources.sinks import intermediate


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table under ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: a lost executor re-reads the table instead of computing
    it anew, so generated row numbers and names cannot change between uses.
    """
    return intermediate(df)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``.

    Python workers on the driver's machine import this package from where the
    driver did; on a cluster it is installed or sent with ``--py-files``.
    """
    home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if home not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, (known, home)))
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_key(text: str = "text") -> Column:
    """With the document's id, tells rows apart whose ids repeat."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (doc_id, text_key), each once.

    Rows that repeat both the id and the text count as one document.
    """
    names = kept.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    found = docs.withColumn("_text_key", text_key()).join(
        names, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left_semi")
    return found.dropDuplicates(["doc_id", "_text_key"]).select(docs.columns)
