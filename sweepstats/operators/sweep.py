"""Sweep decisions: producer totals per test, stop rules, skips and successors.

The cloud harness decides after every test whether the rest of a throughput
series is skipped. Here the decisions for every test of every run are one set
of joins plus windows partitioned by (run, series) -- a series is at most the
length of its throughput axis, so no window partition grows with the data.

``Sweep`` builds each intermediate table once and hands the same DataFrame to
every consumer. The two tables every decision reads -- one row per job stream
and one row per test -- are written to the shared folder first, under a new path
for each ``Sweep``, so the log table is scanned once for result lines and once
for envelopes, and a later call always sees the tables as they are then.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweepstats.functions.names import cluster_fields, stack_name_from_arn
from sweepstats.functions.specs import rule_tripped
from sweepstats.functions.text import CONSUMER_TOOL, PRODUCER_TOOL
from sweepstats.operators.joins import broadcast_if_small
from sweepstats.operators.logs import (
    filter_producer_envelopes,
    resolve_streams,
    resolved_sessions,
    run_dimension,
)
from sweepstats.operators.runs import broker_labels, log_group_outputs
from sweepstats.operators.specs import plan_points, run_specs
from sweepstats.sources.sinks import intermediate

TEST_KEY = ["run_id", "test_id"]
STREAM_SLICES = 32
CUTOFF_COLUMNS = ["run_id", "seq", "series", "throughput_mb", "tripped", "executed",
                  "first_trip_seq", "last_good_mb"]


class Sweep:
    """The sweep tables of a set of runs, each built once."""

    def __init__(self, executions: DataFrame, stack_outputs: DataFrame, jobs: DataFrame,
                 log_events: DataFrame):
        self.executions = executions
        self.stack_outputs = stack_outputs
        self.jobs = jobs
        self.log_events = log_events

    @cached_property
    def specs(self) -> DataFrame:
        return intermediate(run_specs(self.executions))

    @cached_property
    def plan(self) -> DataFrame:
        return plan_points(self.executions, self.specs).select(
            "run_id", "seq", "series", "throughput_mb", "block", "n")

    @cached_property
    def resolved(self) -> DataFrame:
        """Resolved test streams: one row per run and job stream."""
        res = resolved_sessions(self.executions, self.stack_outputs, self.log_events, self.specs)
        # One row per job stream, read by every decision table: keep it
        # instead of scanning the log table once per consumer.
        return intermediate(res.filter(F.col("kind") == "test").select(
            "run_id", "log_stream", "num_producers", "throughput_mb", "seq"))

    @cached_property
    def counts(self) -> DataFrame:
        """Per performance test: largest resolved producer count, throughput and grid position."""
        tests = (self.jobs.filter(F.col("job_kind") == "performance")
                 .select("run_id", "test_id", "log_stream").filter(F.col("log_stream").isNotNull()))
        counts = (tests.join(self.resolved, ["run_id", "log_stream"])
                  .groupBy(*TEST_KEY)
                  .agg(F.max("num_producers").alias("num_producers"),
                       F.max("throughput_mb").alias("throughput_mb"),
                       F.max("seq").alias("seq")))
        return counts.filter(F.col("num_producers").isNotNull())

    @cached_property
    def producer_jobs(self) -> DataFrame:
        """First-attempt producer jobs of each test, with their run's log group."""
        perf = self.jobs.filter((F.col("job_kind") == "performance") & (F.col("attempt") == 0)
                                & F.col("log_stream").isNotNull())
        pj = (perf.join(self.counts.select("run_id", "test_id", "num_producers"), TEST_KEY)
              .filter(F.col("array_index") < F.col("num_producers")))
        groups = broadcast_if_small(log_group_outputs(self.stack_outputs), basis=self.stack_outputs)
        runs = (self.executions.select("run_id",
                                       stack_name_from_arn("execution_arn").alias("stack_name"))
                .join(groups, "stack_name").select("run_id", "log_group"))
        return pj.join(broadcast_if_small(runs, basis=self.executions), "run_id") \
            .select("run_id", "test_id", "array_index", "log_group", "log_stream")

    def producer_log_events(self) -> DataFrame:
        """Log lines of each test's first-attempt producer jobs."""
        lines = self.log_events.select("log_group", "log_stream", "line_no", "ts", "message")
        return lines_of_jobs(lines, self.producer_jobs).select(
            "run_id", "test_id", "array_index", "log_group", "log_stream", "line_no", "ts", "message").distinct()

    @cached_property
    def totals(self) -> DataFrame:
        """Per test: envelope count, error count, and sum and minimum of producer MB/s.

        Envelopes are filtered out of the log table first (one per producer
        stream), so only they meet the job table.
        """
        env = filter_producer_envelopes(self.log_events)
        per_test = (env.join(self.producer_jobs, ["log_group", "log_stream"])
                    .distinct()
                    .groupBy(*TEST_KEY)
                    .agg(F.count(F.lit(1)).alias("num_envelopes"),
                         F.sum("error_count").alias("error_count_sum"),
                         F.sum("mb_per_sec").alias("mb_sec_sum"),
                         F.min("mb_per_sec").alias("mb_sec_min")))
        with_producers = self.producer_jobs.select(*TEST_KEY).distinct()
        out = self.counts.join(with_producers, TEST_KEY, "left_semi").join(per_test, TEST_KEY, "left")
        n_env = F.coalesce(F.col("num_envelopes"), F.lit(0)).cast("bigint")
        return intermediate(out.select(
            "run_id", "test_id", "throughput_mb", "num_producers",
            n_env.alias("num_envelopes"),
            F.col("error_count_sum").cast("bigint").alias("error_count_sum"),
            "mb_sec_sum", "mb_sec_min",
            (n_env >= F.col("num_producers")).alias("is_complete"),
            "seq",
        ))

    @cached_property
    def flags(self) -> DataFrame:
        """Each run's stop rule applied to total producer MB/s over requested throughput."""
        rules = self.specs.select("run_id", "rule_json")
        t = self.totals.join(broadcast_if_small(rules, basis=self.executions), "run_id", "left")
        ratio = F.when(F.col("is_complete") & (F.col("throughput_mb") > 0),
                       F.try_divide(F.col("mb_sec_sum"), F.col("throughput_mb").cast("double")))
        t = t.withColumn("ratio", ratio)
        return t.select("run_id", "test_id", "throughput_mb", "ratio", "seq",
                        rule_tripped(F.col("ratio")).alias("tripped"))

    @cached_property
    def cutoff(self) -> DataFrame:
        """Each planned test marked executed or skipped after the first trip in its series."""
        per_seq = (self.flags.filter(F.col("seq").isNotNull())
                   .groupBy("run_id", "seq").agg(F.max("tripped").alias("tripped")))
        p = self.plan.join(per_seq, ["run_id", "seq"], "left")
        series = Window.partitionBy("run_id", "series")
        before = series.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        tripped_before = F.coalesce(F.bool_or(F.col("tripped")).over(before), F.lit(False))
        p = p.withColumn("executed", ~tripped_before)
        p = p.withColumn("first_trip_seq",
                         F.min(F.when(F.col("tripped"), F.col("seq"))).over(series))
        good = (F.col("executed") & (F.col("tripped") == F.lit(False))
                & (F.col("first_trip_seq").isNull() | (F.col("seq") < F.col("first_trip_seq"))))
        p = p.withColumn("last_good_mb", F.max(F.when(good, F.col("throughput_mb"))).over(series))
        return p.select(*CUTOFF_COLUMNS, "block", "n")

    def successors(self) -> DataFrame:
        return test_successors(self.cutoff)

    def decisions(self) -> DataFrame:
        """Every planned test with its envelope totals, stop-rule ratio and decision."""
        matched = (self.totals.filter(F.col("seq").isNotNull())
                   .join(self.flags.select("run_id", "test_id", "ratio"), TEST_KEY)
                   .groupBy("run_id", "seq")
                   .agg(F.max_by(F.struct("test_id", "num_envelopes", "mb_sec_sum", "is_complete",
                                          "ratio"), "test_id").alias("t")))
        out = self.cutoff.join(matched, ["run_id", "seq"], "left")
        return out.select(
            "run_id", "seq", "series", "throughput_mb",
            F.col("t.test_id").alias("test_id"), F.col("t.num_envelopes").alias("num_envelopes"),
            F.col("t.mb_sec_sum").alias("mb_sec_sum"), F.col("t.is_complete").alias("is_complete"),
            F.col("t.ratio").alias("ratio"), "tripped", "executed",
            F.when(F.col("executed") & (next_position() < F.col("n")), next_position()).alias("next_seq"),
        )

    @cached_property
    def series_summary(self) -> DataFrame:
        """Per run and series: planned, executed and skipped tests, trip and last good MB/s."""
        agg = self.cutoff.groupBy("run_id", "series").agg(
            F.count(F.lit(1)).alias("planned"),
            F.count_if(F.col("executed")).alias("executed"),
            F.max_by(F.col("throughput_mb"),
                     F.when(F.col("seq") == F.col("first_trip_seq"), F.col("seq"))).alias("trip_mb"),
            F.max("last_good_mb").alias("last_good_mb"),
        )
        props = self.executions.select("run_id",
                                       stack_name_from_arn("execution_arn").alias("s"))
        props = props.select("run_id", cluster_fields("s")[0])
        return agg.join(broadcast_if_small(props, basis=self.executions), "run_id", "left").select(
            "run_id", "series", "cluster_name", "planned",
            F.col("executed").cast("bigint").alias("executed"),
            (F.col("planned") - F.col("executed")).alias("skipped"),
            "trip_mb", "last_good_mb")

    def progress(self) -> DataFrame:
        """Per run: planned tests started, skipped by the stop rule and still to come.

        A test is started once a client job of it has logged its command, even
        if nothing followed. Runs without a log group are left out.
        """
        groups = broadcast_if_small(log_group_outputs(self.stack_outputs), basis=self.stack_outputs)
        runs = (self.executions.select("run_id", "status", stack_name_from_arn("execution_arn").alias("stack_name"))
                .join(groups, "stack_name").select("run_id", "status", "log_group"))
        runs = broadcast_if_small(runs, basis=self.executions)
        clients = (self.jobs.filter((F.col("job_kind") == "performance") & F.col("log_stream").isNotNull())
                   .select("run_id", "log_stream").distinct().join(runs, "run_id"))
        msg = F.col("message")
        commands = self.log_events.filter(msg.contains(PRODUCER_TOOL) | msg.contains(CONSUMER_TOOL)).select(
            "log_group", "log_stream", msg.alias("command")).join(clients, ["log_group", "log_stream"])
        started = (resolve_streams(commands.select("run_id", "command"), run_dimension(self.executions, self.specs),
                                   self.executions)
                   .filter(F.col("seq").isNotNull()).select("run_id", "seq", F.lit(True).alias("started")).distinct())
        durations = plan_points(self.executions, self.specs).select("run_id", "seq", "duration_sec")
        tests = (self.cutoff.select("run_id", "seq", "executed").join(durations, ["run_id", "seq"])
                 .join(started, ["run_id", "seq"], "left").join(runs.drop("log_group"), "run_id"))
        begun = F.coalesce("started", F.lit(False))
        remaining = ~begun & F.col("executed")
        return tests.groupBy("run_id", "status").agg(
            F.count(F.lit(1)).alias("planned"), F.count_if(begun).alias("started"),
            F.count_if(~begun & ~F.col("executed")).alias("skipped"), F.count_if(remaining).alias("remaining"),
            F.coalesce(F.sum(F.when(remaining, F.col("duration_sec"))), F.lit(0)).cast("bigint").alias("remaining_sec"))

    def cluster_comparison(self) -> DataFrame:
        """Per cluster: size rank, highest sustained and lowest tripping throughput."""
        labels = broker_labels(self.executions).select("run_id", "brokers", "size_rank")
        s = self.series_summary.filter(F.col("cluster_name").isNotNull()).join(
            broadcast_if_small(labels, basis=self.executions), "run_id", "left")
        return s.groupBy("cluster_name").agg(
            F.max("brokers").alias("brokers"),
            F.max("size_rank").alias("size_rank"),
            F.max("last_good_mb").alias("max_sustained_mb"),
            F.min("trip_mb").alias("min_trip_mb"),
            F.count_distinct("run_id").alias("num_runs"),
            F.count(F.lit(1)).alias("num_series"),
        )


def lines_of_jobs(lines: DataFrame, jobs: DataFrame) -> DataFrame:
    """Log lines joined to the jobs that wrote them, by log group and stream.

    Every stream is split by line number into ``STREAM_SLICES`` join keys, for
    which its job's row is repeated. So the lines of one runaway stream spread
    over that many tasks, without adaptive execution too.
    """
    sliced = lines.withColumn("slice", F.pmod("line_no", F.lit(STREAM_SLICES)))
    every = jobs.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(STREAM_SLICES - 1).cast("long"))))
    return sliced.join(every, ["log_group", "log_stream", "slice"]).drop("slice")


def next_position() -> Column:
    """Where a sweep goes after an executed test, which may lie beyond the end of the plan."""
    return F.when(F.col("tripped") == F.lit(True), (F.col("series") + 1) * F.col("block")).otherwise(F.col("seq") + 1)


def test_successors(cutoff: DataFrame) -> DataFrame:
    """For each executed test, the plan position the sweep goes to next."""
    ex = cutoff.filter(F.col("executed")).withColumn("_next", next_position())
    in_plan = F.col("_next") < F.col("n")
    return ex.select(
        "run_id", "seq",
        F.when(in_plan, F.col("_next")).alias("next_seq"),
        F.when(~in_plan, F.lit("done"))
        .when(F.col("tripped") == F.lit(True), F.lit("next_series"))
        .otherwise(F.lit("next_point")).alias("next_reason"),
    )
