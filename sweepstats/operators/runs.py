"""Runs and clusters: resolve executions to log groups and decode cluster names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sweepstats.functions.names import (
    cluster_fields,
    size_rank,
    stack_name_from_arn,
    strip_non_alnum,
)
from sweepstats.operators.joins import broadcast_if_small


def log_group_outputs(stack_outputs: DataFrame) -> DataFrame:
    """One LogGroupName per stack (repeated output rows are copies)."""
    return (stack_outputs.filter(F.col("output_key") == "LogGroupName")
            .select("stack_name", F.col("output_value").alias("log_group")).distinct())


def resolve_runs(executions: DataFrame, stack_outputs: DataFrame, as_of) -> DataFrame:
    """Each execution with its stack, log group and effective stop time.

    ``as_of`` stands in for the stop time of executions still running, which
    stay marked ``is_running`` so a later refresh picks up new lines.
    """
    runs = executions.select(
        "run_id", "execution_arn", "status", "start_ts", "stop_ts",
        stack_name_from_arn("execution_arn").alias("stack_name"),
    )
    groups = broadcast_if_small(log_group_outputs(stack_outputs), basis=stack_outputs)
    return (runs.join(groups, "stack_name", "left")
            .select("run_id", "execution_arn", "status", "start_ts",
                    F.coalesce("stop_ts", F.lit(as_of).cast("timestamp")).alias("effective_stop_ts"),
                    "stack_name", "log_group",
                    (F.col("status") == "RUNNING").alias("is_running")))


def run_windows(executions: DataFrame, stack_outputs: DataFrame,
                whole_seconds: bool = True) -> DataFrame:
    """Per run: its log group and the time range of its lines.

    With ``whole_seconds`` both bounds are cut to whole seconds (the log
    service's resolution). A NULL ``hi`` is an open range (still running).
    """
    groups = broadcast_if_small(log_group_outputs(stack_outputs), basis=stack_outputs)
    runs = (executions.filter(F.col("execution_arn").isNotNull())
            .select("run_id", "start_ts", "stop_ts",
                    stack_name_from_arn("execution_arn").alias("stack_name")))
    lo, hi = F.col("start_ts"), F.col("stop_ts")
    if whole_seconds:
        lo, hi = F.date_trunc("second", lo), F.date_trunc("second", hi)
    return (runs.join(groups, "stack_name")
            .select("run_id", "log_group", lo.alias("lo"), hi.alias("hi")))


def separate_windows(windows: DataFrame) -> DataFrame:
    """``run_windows`` with overlapping ranges of one run joined, so that a line is in one of them at most."""
    run = Window.partitionBy("run_id", "log_group").orderBy("lo", "end")
    ranges = windows.withColumn("end", F.coalesce("hi", F.lit("9999-12-31").cast("timestamp"))).filter("lo <= end")
    earlier = F.max("end").over(run.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.withColumn("apart", F.coalesce(F.col("lo") > earlier, F.lit(True)).cast("int"))
    return (apart.withColumn("span", F.sum("apart").over(run.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("run_id", "log_group", "span")
            .agg(F.min("lo").alias("lo"), F.when(~F.bool_or(F.col("hi").isNull()), F.max("hi")).alias("hi")).drop("span"))


def cluster_properties(executions: DataFrame) -> DataFrame:
    """Cluster properties of each run, decoded from its stack name."""
    stack = stack_name_from_arn("execution_arn")
    return (executions.select("run_id", stack.alias("stack_name"))
            .select("run_id", "stack_name", *cluster_fields("stack_name")))


def cluster_keys(clusters: DataFrame) -> DataFrame:
    """Stack name of each inventory cluster, the inverse of decoding it."""
    n = F.col("brokers_per_zone") * F.greatest(F.coalesce("num_subnets", F.lit(3)), F.lit(3))
    built = F.concat(
        F.col("prefix"), n.cast("string"), F.lit("-"),
        strip_non_alnum(F.col("instance_type")), F.lit("-"),
        F.col("volume_size").cast("string"), F.lit("-"),
        F.when(F.col("encrypted"), F.lit("t")).otherwise(F.lit("f")), F.lit("-"),
        strip_non_alnum(F.col("kafka_version")),
    )
    return clusters.select(
        "prefix",
        F.when(F.col("brokers_per_zone").isNull(), F.col("prefix")).otherwise(built).alias("stack_name"),
    )


def broker_labels(executions: DataFrame) -> DataFrame:
    """Human label ('<count> <type>') and numeric size rank of each run's brokers."""
    props = cluster_properties(executions)
    return props.select(
        "run_id", "broker_type",
        F.concat_ws(" ", F.col("num_brokers").cast("string"), F.col("broker_type"))
        .alias("brokers_raw"),
        F.col("num_brokers"),
        size_rank("broker_type").alias("size_rank"),
    ).select(
        "run_id", "broker_type",
        F.when(F.col("num_brokers").isNotNull() & F.col("broker_type").isNotNull(),
               F.col("brokers_raw")).alias("brokers"),
        "size_rank",
    )


def run_status_counts(executions: DataFrame) -> DataFrame:
    """Number of executions in each status."""
    return executions.groupBy("status").agg(F.count(F.lit(1)).alias("runs"))
