"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. All but the last
return the columns of ``documents``; ``run`` writes each result as a table and
reads it back for the next stage, so a failed stage can be run again alone.

Null and empty texts, and texts without letters, go in the first stage; the later
ones also take them. Further columns stay with their rows, whatever their names.
A table without rows gives one without rows in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepstats.llm.block_names import duplicate_groups
from sweepstats.llm.language import UNKNOWN, fit, identify
from sweepstats.llm.mixing import mix
from sweepstats.llm.near_copies import near_copies
from sweepstats.llm.packing import pack
from sweepstats.llm.storage import keep_rows, stored, table

LEAST_LANGUAGE_SCORE = 0.2
READ = ("doc_id", "text", "lang", "source")


def _slim(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no stage reads set aside, so that their names cannot clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*READ, *([F.struct(*others).alias("aside")] if others else []))


def _whole(slim: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``slim`` with the columns of ``docs`` again."""
    return slim.select(*(F.col(c) if c in READ else F.col("aside")[c].alias(c) for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those in none of the labelled languages."""
    found = identify(_slim(docs), fit(docs))
    return _whole(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)), docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return _whole(keep_rows(_slim(docs), duplicate_groups(docs).where("kept")), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return _whole(keep_rows(_slim(docs), near_copies(docs).where("kept")), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target weights."""
    repeated = mix(_slim(docs)).withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("mix_copies"))))
    return _whole(repeated, docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack(docs)


STAGES = [
    ("known_language", known_language),
    ("without_exact_copies", without_exact_copies),
    ("without_near_copies", without_near_copies),
    ("mixed_sources", mixed_sources),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` under ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
