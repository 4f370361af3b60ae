"""Per-configuration aggregates of per-job results, and chart series built on them.

A configuration is the whole parameter set of a job (every flattened
parameter, the ids and the cluster properties, all as text) minus the keys
that only identify a repeat. It is keyed by ``config_key``: the kept
``k=v`` pairs sorted by key and joined by ';'. Grouping by that one string is
a single hash aggregate with partial aggregation on the map side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sweepstats.functions.maps import last_wins, sorted_pairs_text
from sweepstats.functions.names import size_rank
from sweepstats.functions.params import params_map
from sweepstats.operators.joins import broadcast_if_small
from sweepstats.operators.logs import CLUSTER_COLUMNS

# Keys that identify a repeat, a cluster instance or a run length rather
# than a configuration; they are left out of the group key.
IGNORED_KEYS = ["test_id", "throughput_series_id", "cluster_name", "cluster_id",
                "client_props.consumer", "duration_sec"]

# The default chart series keys, in order.
SERIES_KEYS = ["kafka_version", "broker_storage", "provisioned_throughput",
               "in_cluster_encryption", "producer.security.protocol", "num_producers",
               "consumer_groups.num_groups", "producer.acks", "producer.batch.size",
               "num_partitions", "brokers", "size_rank"]


def parameter_set(results: DataFrame, ignored: Sequence[str] = IGNORED_KEYS) -> DataFrame:
    """Add ``group_params`` (kept parameter map) and ``config_key`` to result rows.

    ``results`` are resolved job rows with ``values`` (axis values), the
    decoded ``test_id``/``series_id`` and the cluster columns.
    """
    params = params_map(F.col("values"))
    extra = F.array(
        F.struct(F.lit("test_id").alias("key"), F.col("test_id").cast("string").alias("value")),
        F.struct(F.lit("throughput_series_id").alias("key"),
                 F.col("series_id").cast("string").alias("value")),
        *[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").alias("value"))
          for c in CLUSTER_COLUMNS],
    )
    entries = last_wins(F.concat(F.map_entries(params), extra))
    kept = F.filter(entries, lambda e: ~e["key"].isin(list(ignored)) & e["value"].isNotNull())
    kept_map = F.map_from_entries(kept)
    return results.withColumn("group_params", kept_map) \
        .withColumn("config_key", sorted_pairs_text(F.col("group_params")))


def _param_num(name: str) -> Column:
    return F.try_element_at(F.col("group_params"), F.lit(name)).try_cast("double")


def aggregate_producer_rows(rows: DataFrame) -> DataFrame:
    """Producer aggregate per configuration, keeping ``group_params``."""
    def ms(c: str) -> list[Column]:
        return [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_stdev")]

    agg = rows.groupBy("config_key").agg(
        F.first("group_params").alias("group_params"),
        F.min("sent_mb_sec").alias("sent_mb_sec_min"),
        *ms("latency_ms_avg"), *ms("latency_ms_p50"), *ms("latency_ms_p95"),
        *ms("latency_ms_p99"), *ms("latency_ms_p999"),
        F.max("latency_ms_max").alias("latency_ms_max_max"),
        F.stddev_samp("latency_ms_max").alias("latency_ms_max_stdev"),
        F.max("duration_ratio").alias("duration_ratio_max"),
        F.min("start_ts").alias("start_ts_min"),
        F.max("end_ts").alias("end_ts_max"),
        F.count(F.lit(1)).alias("_rows"),
    )
    producers = _param_num("num_producers")
    thr = _param_num("cluster_throughput_mb_per_sec")
    return agg.withColumn("num_tests", F.try_divide(F.col("_rows").cast("double"), producers)) \
        .withColumn("sent_div_requested",
                    F.try_divide(F.col("sent_mb_sec_min"), F.try_divide(thr, producers))) \
        .drop("_rows")


PRODUCER_AGG_COLUMNS = [
    "config_key", "sent_mb_sec_min", "latency_ms_avg_mean", "latency_ms_avg_stdev",
    "latency_ms_p50_mean", "latency_ms_p50_stdev", "latency_ms_p95_mean",
    "latency_ms_p95_stdev", "latency_ms_p99_mean", "latency_ms_p99_stdev",
    "latency_ms_p999_mean", "latency_ms_p999_stdev", "latency_ms_max_max",
    "latency_ms_max_stdev", "duration_ratio_max", "start_ts_min", "end_ts_max",
    "num_tests", "sent_div_requested",
]


def aggregate_consumer_rows(rows: DataFrame) -> DataFrame:
    """Consumer aggregate per configuration, keeping ``group_params``."""
    agg = rows.groupBy("config_key").agg(
        F.first("group_params").alias("group_params"),
        F.sum("consumed_mb").alias("consumed_mb_sum"),
        F.sum("consumed_mb_sec").alias("consumed_mb_sec_sum"),
        F.sum("consumed_records").cast("bigint").alias("consumed_records_sum"),
        F.max("records_lag_max").alias("records_lag_max_max"),
        F.max("duration_ratio").alias("duration_ratio_max"),
        F.min("start_ts").alias("start_ts_min"),
        F.max("end_ts").alias("end_ts_max"),
        F.count(F.lit(1)).alias("_rows"),
    )
    clients = _param_num("consumer_groups.num_groups") * _param_num("consumer_groups.size")
    return agg.withColumn(
        "num_tests", F.when(clients != 0, F.try_divide(F.col("_rows").cast("double"), clients))
    ).drop("_rows")


CONSUMER_AGG_COLUMNS = [
    "config_key", "consumed_mb_sum", "consumed_mb_sec_sum", "consumed_records_sum",
    "records_lag_max_max", "duration_ratio_max", "start_ts_min", "end_ts_max", "num_tests",
]


# Size of a quantile sketch: the share of rows below an estimated quantile is off
# by under 0.5 %, whatever the number of rows, with at most some tens of KB.
SKETCH_K = 2048


def sketch(column: Column) -> Column:
    """A mergeable summary of a column's distribution, of bounded size."""
    return F.kll_sketch_agg_double(column.cast("double"), F.lit(SKETCH_K))


def merged_sketch(column: str) -> Column:
    """One summary of the rows of several."""
    return F.kll_merge_agg_double(column, F.lit(SKETCH_K))


def estimated(quantile: float) -> Callable[[Column], Column]:
    """An aggregate that estimates this quantile from a sketch."""
    return lambda column: F.kll_sketch_get_quantile_double(sketch(column), F.lit(quantile))


def merge_sketches(rows: DataFrame, keys: Sequence[str], columns: Sequence[str], quantiles: Sequence[float]) -> DataFrame:
    """Quantiles per ``keys`` from stored sketches, such as those of single days or runs.

    Gives one array column for each sketch column, with as many values as ``quantiles``.
    """
    merged = rows.groupBy(*keys).agg(*(merged_sketch(c).alias(c) for c in columns))
    wanted = F.array(*map(F.lit, quantiles))
    return merged.select(*keys, *(F.kll_sketch_get_quantile_double(c, wanted).alias(c) for c in columns))


# Named aggregate functions a caller may ask for. A median keeps every value of a
# configuration until the end; the estimates and the sketch do not.
NAMED_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "median": F.median,
    "approx_median": estimated(0.5),
    "approx_p99": estimated(0.99),
    "sketch": sketch,
    "variance": F.var_samp,
    "stdev": F.stddev_samp,
}


def aggregate_custom(rows: DataFrame,
                     pairs: Sequence[tuple[str, str | Callable[[Column], Column]]]) -> DataFrame:
    """Group per configuration with a caller's (attribute, function) pairs.

    A function is one of ``NAMED_AGGREGATES`` or any ``Column -> Column``
    aggregate; each output is named ``<attribute>_<function>``.
    """
    aggs = [F.first("group_params").alias("group_params")]
    for attr, fn in pairs:
        name = fn if isinstance(fn, str) else getattr(fn, "__name__", "custom")
        func = NAMED_AGGREGATES[fn] if isinstance(fn, str) else fn
        aggs.append(func(F.col(attr)).alias(f"{attr}_{name}"))
    return rows.groupBy("config_key").agg(*aggs)


def filter_stats(rows: DataFrame, where: Column | None = None, having: Column | None = None,
                 aggregate: Callable[[DataFrame], DataFrame] = aggregate_producer_rows) -> DataFrame:
    """Aggregate with caller predicates before (WHERE) and after (HAVING)."""
    if where is not None:
        rows = rows.filter(where)
    out = aggregate(rows)
    if having is not None:
        out = out.filter(having)
    return out


def _canonical(m: Column) -> Column:
    return F.to_json(F.array_sort(F.map_entries(m)))


def exclude_points(spark: SparkSession, aggregated: DataFrame,
                   exclusions: Sequence[dict[str, str]]) -> DataFrame:
    """Drop aggregated rows whose whole parameter set equals a listed map."""
    if not exclusions:
        return aggregated
    excl = spark.createDataFrame([(dict(e),) for e in exclusions], "m map<string,string>")
    excl = excl.select(_canonical(F.col("m")).alias("_canon")).distinct()
    keyed = aggregated.withColumn("_canon", _canonical(F.col("group_params")))
    return keyed.join(broadcast_if_small(excl), "_canon", "left_anti").drop("_canon")


def with_series_key(aggregated: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add ``series_key`` ('k=v' for the series keys in order) and ``throughput_mb``."""
    gp = F.col("group_params")

    def val(k: str) -> Column:
        if k == "brokers":
            return F.when(
                F.try_element_at(gp, F.lit("num_brokers")).isNotNull()
                & F.try_element_at(gp, F.lit("broker_type")).isNotNull(),
                F.concat_ws(" ", F.try_element_at(gp, F.lit("num_brokers")),
                            F.try_element_at(gp, F.lit("broker_type"))))
        if k == "size_rank":
            return size_rank(F.try_element_at(gp, F.lit("broker_type"))).cast("string")
        return F.try_element_at(gp, F.lit(k))

    parts = [F.concat(F.lit(k + "="), F.coalesce(val(k), F.lit(""))) for k in keys]
    return aggregated.withColumn("series_key", F.concat_ws(";", *parts)) \
        .withColumn("throughput_mb", F.try_element_at(gp, F.lit("cluster_throughput_mb_per_sec"))
                    .try_cast("bigint"))


def duplicate_series_points(aggregated: DataFrame) -> DataFrame:
    """Series with more than one aggregated point at the same requested throughput."""
    s = with_series_key(aggregated)
    return (s.groupBy("series_key", "throughput_mb").agg(F.count(F.lit(1)).alias("points"))
            .filter(F.col("points") > 1))


def series_max_throughput(aggregated: DataFrame) -> DataFrame:
    """Highest requested throughput and point count of each chart series."""
    s = with_series_key(aggregated)
    return s.groupBy("series_key").agg(F.max("throughput_mb").alias("max_throughput_mb"),
                                       F.count(F.lit(1)).alias("points"))


# What a chart shows on its x axis; every other parameter tells series apart.
X_KEY = "cluster_throughput_mb_per_sec"


def _colour_text(colour_keys: Sequence[str] | None, used: Sequence[str]) -> Column:
    """Text of the series keys; by default all parameters that are not used elsewhere."""
    if colour_keys is not None:
        return _keys_text(colour_keys)
    rest = F.map_filter("group_params", lambda k, v: ~k.isin(X_KEY, *used))
    return F.array_join(F.transform(F.array_sort(F.map_entries(rest)), lambda e: F.concat(
        e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))), ";")


def _sort_key(text: Column) -> Column:
    """Key values in order, each as a number where it is one and as text otherwise."""
    return F.transform(F.split(text, ";"), lambda part: F.struct(
        F.substring_index(part, "=", -1).try_cast("double").alias("number"), part.alias("text")))


def _keys_text(keys: Sequence[str]) -> Column:
    gp = F.col("group_params")
    return F.concat_ws(";", *[F.concat(F.lit(k + "="), F.coalesce(F.try_element_at(gp, F.lit(k)),
                                                                    F.lit(""))) for k in keys])


def facet_series(aggregated: DataFrame, metrics: Sequence[str] = ("latency_ms_p50_mean",
                                                                  "latency_ms_p99_mean"),
                 row_keys: Sequence[str] = ("num_producers",),
                 column_keys: Sequence[str] = ("consumer_groups.num_groups",),
                 colour_keys: Sequence[str] | None = None,
                 exclude: DataFrame | None = None) -> DataFrame:
    """Chart-ready rows: facet row, ranked facet column, ranked series, metric, x and y.

    Facets are ranked on the distinct keys of all points; series are ranked
    after ``exclude`` (a left-anti filter by ``config_key``) is applied. Keys
    that are numbers sort numerically, others as text.
    """
    base = aggregated.withColumn("facet_row", _keys_text(row_keys)) \
        .withColumn("facet_col", _keys_text(column_keys)) \
        .withColumn("series", _colour_text(colour_keys, [*row_keys, *column_keys])) \
        .withColumn("x", F.try_element_at(F.col("group_params"),
                                          F.lit("cluster_throughput_mb_per_sec")).try_cast("bigint"))

    facets = base.select("facet_row", "facet_col").distinct()
    facets = facets.withColumn("col_rank", F.dense_rank().over(
        Window.partitionBy("facet_row").orderBy(_sort_key(F.col("facet_col")))))
    kept = base if exclude is None else base.join(exclude.select("config_key"), "config_key", "left_anti")
    series = kept.select("facet_row", "facet_col", "series").distinct()
    series = series.withColumn("series_rank", F.dense_rank().over(
        Window.partitionBy("facet_row", "facet_col").orderBy(_sort_key(F.col("series")))))
    long = kept.unpivot(["config_key", "facet_row", "facet_col", "series", "x"],
                        list(metrics), "metric", "y")
    return (long.join(facets, ["facet_row", "facet_col"])
            .join(series, ["facet_row", "facet_col", "series"])
            .select("facet_row", "facet_col", "col_rank", "series", "series_rank",
                    "metric", "x", "y", "config_key"))


def facet_labels(aggregated: DataFrame, metrics: Sequence[str] = ("latency_ms_p50_mean",),
                 title_keys: Sequence[str] = ("kafka_version", "broker_type"),
                 row_keys: Sequence[str] = ("num_producers",),
                 column_keys: Sequence[str] = ("consumer_groups.num_groups",),
                 colour_keys: Sequence[str] | None = None) -> DataFrame:
    """Series labels and cell titles for the chart series.

    A series label joins its colour keys and the metric; a cell title joins
    the title keys (taken from the first point of the cell's last series), the
    row keys and the column keys. ``buffer.memory=N`` and ``_mean`` are
    dropped from labels and become ``_`` in titles.
    """
    base = aggregated.withColumn("facet_row", _keys_text(row_keys)) \
        .withColumn("facet_col", _keys_text(column_keys)) \
        .withColumn("series", _colour_text(colour_keys, [*row_keys, *column_keys])) \
        .withColumn("title_part", _keys_text(title_keys)) \
        .withColumn("x", F.try_element_at(F.col("group_params"),
                                          F.lit("cluster_throughput_mb_per_sec")).try_cast("bigint"))
    per_series = base.groupBy("facet_row", "facet_col", "series").agg(
        F.min_by("title_part", "x").alias("title_part"))
    cleanup = r"buffer\.memory=\d+|_mean"
    rows = per_series.withColumn("metric", F.explode(F.array(*[F.lit(m) for m in metrics])))
    last_series = per_series.groupBy("facet_row", "facet_col").agg(
        F.max_by("title_part", _sort_key(F.col("series"))).alias("cell_title_part"))
    out = rows.join(last_series, ["facet_row", "facet_col"])
    label = F.regexp_replace(F.concat_ws(" ", F.col("series"), F.col("metric")), cleanup, "")
    title = F.regexp_replace(F.concat_ws(" | ", "cell_title_part", "facet_row", "facet_col"),
                             cleanup, "_")
    return out.select("facet_row", "facet_col", "series", "metric",
                      F.trim(label).alias("series_label"), title.alias("cell_title"))
