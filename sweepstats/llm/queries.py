"""Ready-made queries over the text tables: f(spark, root) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sweepstats.llm import credentials as secret_formats
from sweepstats.llm.block_names import duplicate_groups
from sweepstats.llm.cover_tree import top_matches
from sweepstats.llm.embeddings import near_vectors
from sweepstats.llm.language import fit, identify
from sweepstats.llm.mixing import mix
from sweepstats.llm.near_copies import near_copies
from sweepstats.llm.packing import pack
from sweepstats.llm.pages import extract_pages
from sweepstats.llm.storage import table


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, which no language is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its number of code points."""
    return extract_pages(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = table(spark, root, "documents")
    languages = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), languages).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    return pack(table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document the row that stays of all equal texts."""
    return duplicate_groups(table(spark, root, "documents")).drop("text_key")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document the number of secrets by kind, and all their spans in order with their scores."""
    docs = table(spark, root, "documents")
    formats = secret_formats.learn_formats(secret_formats.labelled_credentials(docs))
    fixed = F.filter("spans", lambda s: s["kind"] != "format")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_formats.find_secrets(docs, formats).select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(joined(fixed), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), F.col("spans.score").alias("scores"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's target."""
    return mix(table(spark, root, "documents")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document its group of near copies and the number of its links."""
    return near_copies(table(spark, root, "documents")).drop("text_key")


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every embedding its links and the group that they lead to."""
    return near_vectors(table(spark, root, "embeddings"))


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_matches(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
