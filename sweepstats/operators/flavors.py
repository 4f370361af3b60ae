"""Archived flavor results: read result documents and compare cluster sizes.

A results document is a JSON array of flat per-test records. Documents are
parsed with ``from_json`` into VARIANT elements, so a field that is a number
is told apart from a quoted string and wrong-shape documents yield no rows
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweepstats.functions.json_text import one_array, one_object
from sweepstats.operators.joins import first_true

# Known local flavors: name, rank, size factor, producers, partitions, replication.
FLAVORS = [
    ("small", 0, 1, 3, 12, 1),
    ("medium", 1, 2, 6, 24, 2),
    ("large", 2, 4, 12, 48, 3),
    ("xlarge", 3, 8, 18, 72, 3),
]
FLAVOR_SCHEMA = ("flavor string, flavor_rank int, size_factor int, producers int, "
                 "partitions int, replication int")
# Linear-scaling yardstick: MB/s per unit of size factor.
YARDSTICK_MB = 50.0

BIGINT_FIELDS = ["test_id", "num_producers", "num_consumers", "total_records_sent"]
DOUBLE_FIELDS = ["avg_records_per_sec", "total_mb_per_sec", "avg_mb_per_sec",
                 "avg_latency_ms_p50", "avg_latency_ms_p99", "max_latency_ms",
                 "producer_success_rate", "consumer_total_mb_per_sec", "consumer_success_rate"]


def flavors_table(spark: SparkSession) -> DataFrame:
    """The four known flavors (a fixed four-row dimension)."""
    return spark.createDataFrame(FLAVORS, FLAVOR_SCHEMA)


def flavor_of_path(path: Column) -> Column:
    """File name after the last '/' with its '-results.json' suffix removed."""
    name = F.substring_index(path, "/", -1)
    pat = r"^(.*)-results\.json$"
    return F.when(name.rlike(pat), F.regexp_extract(name, pat, 1))


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL")


def _field(v: Column, name: str, dtype: str) -> Column:
    f = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(_is_number(f), F.try_variant_get(v, f"$.{name}", dtype))


def document_elements(result_docs: DataFrame) -> DataFrame:
    """(path, flavor, pos, element) for each element of each array document."""
    docs = result_docs.select("path", flavor_of_path(F.col("path")).alias("flavor"),
                              F.try_variant_get(one_array(F.col("content")), "$", "array<variant>").alias("arr"))
    return docs.select("path", "flavor", F.posexplode("arr").alias("pos", "v"))


def flavor_records(result_docs: DataFrame) -> DataFrame:
    """One typed row per record with a numeric test id; bad documents give no rows.

    ``whole_id`` tells whether the id is an integer.
    """
    el = document_elements(result_docs)
    is_obj = F.schema_of_variant(F.col("v")).startswith("OBJECT")
    tid = F.try_variant_get(F.col("v"), "$.test_id", "variant")
    return el.filter(is_obj & F.coalesce(_is_number(tid), F.lit(False))).select(
        "path", F.col("pos").cast("int").alias("pos"), "flavor",
        *[_field(F.col("v"), f, "bigint").alias(f) for f in BIGINT_FIELDS],
        *[_field(F.col("v"), f, "double").alias(f) for f in DOUBLE_FIELDS],
        (F.schema_of_variant(tid) == "BIGINT").alias("whole_id"),
    )


def scan_flavor_results(result_docs: DataFrame) -> DataFrame:
    """One typed row per record with an integer test id; bad documents give no rows."""
    return flavor_records(result_docs).filter("whole_id").drop("whole_id")


def skipped_documents(result_docs: DataFrame) -> DataFrame:
    """Documents that give no rows, with the reason."""
    parsed = F.try_variant_get(one_array(F.col("content")), "$", "array<variant>")
    reason = first_true(
        (F.regexp_like("content", F.lit(r"^\s*\z")), "empty"),
        (one_object(F.col("content")).isNotNull(), "not_an_array"),
        (parsed.isNull(), "unreadable"),
        (F.size(parsed) == 0, "no_records"),
    )
    return result_docs.select("path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _known(results: DataFrame, spark: SparkSession) -> DataFrame:
    return results.join(F.broadcast(flavors_table(spark)), "flavor")


def flavor_throughput(spark: SparkSession, results: DataFrame) -> DataFrame:
    """Max and mean total MB/s per known flavor with positive max."""
    agg = _known(results, spark).groupBy("flavor").agg(
        F.max("total_mb_per_sec").alias("max_mb"), F.avg("total_mb_per_sec").alias("mean_mb"))
    return agg.filter(F.col("max_mb") > 0)


def flavor_scaling_efficiency(spark: SparkSession, throughput: DataFrame,
                              yardstick: float = YARDSTICK_MB) -> DataFrame:
    """Mean MB/s as a percentage of ``yardstick`` x size factor."""
    j = throughput.join(F.broadcast(flavors_table(spark)), "flavor")
    return j.select("flavor", "size_factor", "mean_mb",
                    (F.col("mean_mb") / (F.col("size_factor") * F.lit(yardstick)) * 100)
                    .alias("efficiency_pct"))


def flavor_limits(spark: SparkSession, results: DataFrame) -> DataFrame:
    """Per known flavor: MB/s max and mean, p50 range and mean, tests and its constants."""
    k = _known(results, spark)
    return k.groupBy("flavor", "producers", "partitions", "replication").agg(
        F.max("total_mb_per_sec").alias("max_mb"), F.avg("total_mb_per_sec").alias("mean_mb"),
        F.min("avg_latency_ms_p50").alias("p50_min"), F.max("avg_latency_ms_p50").alias("p50_max"),
        F.avg("avg_latency_ms_p50").alias("p50_mean"), F.count(F.lit(1)).alias("num_tests"),
    ).select("flavor", "max_mb", "mean_mb", "p50_min", "p50_max", "p50_mean", "num_tests",
             "producers", "partitions", "replication")


def _steps(spark: SparkSession, per_flavor: DataFrame) -> DataFrame:
    """Add prev_flavor and step_ratio (at most four rows, one window)."""
    ranked = per_flavor.join(F.broadcast(flavors_table(spark).select("flavor", "flavor_rank")),
                             "flavor")
    w = Window.orderBy("flavor_rank")
    prev_max = F.lag("max_mb").over(w)
    return ranked.withColumn("prev_flavor", F.lag("flavor").over(w)) \
        .withColumn("step_ratio", F.when(prev_max > 0, F.col("max_mb") / prev_max))


def flavor_scaling_steps(spark: SparkSession, limits: DataFrame) -> DataFrame:
    s = _steps(spark, limits).filter(F.col("prev_flavor").isNotNull())
    return s.select("flavor", "prev_flavor", "step_ratio",
                    F.concat(F.col("prev_flavor"), F.lit(" to "), F.col("flavor")).alias("label"))


def best_flavor(spark: SparkSession, results: DataFrame) -> DataFrame:
    """The flavor with the highest max MB/s (ties to the smaller) and overall latency."""
    k = _known(results, spark)
    # The row with the highest MB/s carries its flavor's maximum; among equal
    # maxima the smaller flavor (higher negated rank) wins.
    order = F.struct(F.col("total_mb_per_sec"), -F.col("flavor_rank"))
    one = k.agg(
        F.max_by("flavor", F.when(F.col("total_mb_per_sec").isNotNull(), order)).alias("best_flavor"),
        F.max("total_mb_per_sec").alias("best_max_mb"),
        F.min("avg_latency_ms_p50").alias("p50_min"),
        F.max("avg_latency_ms_p50").alias("p50_max"),
        F.avg("avg_latency_ms_p50").alias("typical_p50"),
        F.avg("avg_latency_ms_p99").alias("typical_p99"),
        F.count(F.lit(1)).alias("n"),
    )
    return one.filter(F.col("n") > 0).drop("n")


def flavor_comparison_report(spark: SparkSession, results: DataFrame,
                             yardstick: float = YARDSTICK_MB) -> DataFrame:
    """Per known flavor with positive max MB/s: throughput, latency, efficiency and step."""
    k = _known(results, spark)
    per = k.groupBy("flavor", "size_factor").agg(
        F.max("total_mb_per_sec").alias("max_mb"), F.avg("total_mb_per_sec").alias("mean_mb"),
        F.min("avg_latency_ms_p50").alias("p50_min"), F.max("avg_latency_ms_p50").alias("p50_max"),
        F.avg("avg_latency_ms_p50").alias("p50_mean"), F.count(F.lit(1)).alias("num_tests"),
    ).filter(F.col("max_mb") > 0)
    s = _steps(spark, per)
    return s.select("flavor", "max_mb", "mean_mb", "p50_min", "p50_max", "p50_mean", "num_tests",
                    (F.col("mean_mb") / (F.col("size_factor") * F.lit(yardstick)) * 100)
                    .alias("efficiency_pct"),
                    "step_ratio", "prev_flavor")
