"""Ready-made queries over archived flavor results (``result_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sweepstats.operators import flavors
from sweepstats.session import pin_settings
from sweepstats.sources.tables import Tables


def _results(spark: SparkSession, root: str) -> DataFrame:
    pin_settings(spark)
    return Tables(spark, root).result_docs


def scan_flavor_results(spark: SparkSession, root: str) -> DataFrame:
    return flavors.scan_flavor_results(_results(spark, root))


def skipped_result_documents(spark: SparkSession, root: str) -> DataFrame:
    return flavors.skipped_documents(Tables(spark, root).result_docs)


def flavor_throughput(spark: SparkSession, root: str) -> DataFrame:
    return flavors.flavor_throughput(spark, scan_flavor_results(spark, root))


def flavor_scaling_efficiency(spark: SparkSession, root: str,
                              yardstick: float = flavors.YARDSTICK_MB) -> DataFrame:
    return flavors.flavor_scaling_efficiency(spark, flavor_throughput(spark, root), yardstick)


def flavor_limits(spark: SparkSession, root: str) -> DataFrame:
    return flavors.flavor_limits(spark, scan_flavor_results(spark, root))


def flavor_scaling_steps(spark: SparkSession, root: str) -> DataFrame:
    return flavors.flavor_scaling_steps(spark, flavor_limits(spark, root))


def best_flavor(spark: SparkSession, root: str) -> DataFrame:
    return flavors.best_flavor(spark, scan_flavor_results(spark, root))


def flavor_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    return flavors.flavor_comparison_report(spark, flavors.flavor_records(_results(spark, root)))
