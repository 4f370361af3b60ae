"""Cloud job logs: filter result lines, sessionize streams, extract results.

Shape of the work at scale: the log table is by far the largest input, and
one runaway stream can hold a large share of it. So every job here

1. filters to result-bearing lines before any shuffle (the runaway stream's
   timeout noise never leaves its map task),
2. attaches runs with a size-checked broadcast range join (no shuffle), and
3. groups by stream exactly once, using only duplicate-insensitive,
   partially aggregated functions (``min_by``/``max_by``/``max``), so
   re-delivered lines need no separate de-duplication shuffle.

Per-stream parameters are resolved after that aggregate, on one row per job.

Repeated deliveries of a line are exact copies, so where a job must output
each line once it uses ``distinct()``: all columns become hash-aggregation
keys, which avoids the sort-based aggregate that keeping arbitrary string
columns with ``dropDuplicates(subset)`` would need. Jobs that output most of the
table do so only for lines that occur more than once (``settle_repeats``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepstats.functions.json_text import one_object
from sweepstats.functions.names import cluster_fields, stack_name_from_arn
from sweepstats.functions.text import (
    CONSUMER_METRICS,
    CONSUMER_TOOL,
    PRODUCER_SUMMARY,
    PRODUCER_TOOL,
    last_token_number,
    line_kind,
    metric_name,
    producer_summary_fields,
    rstrip_ws,
    topic_of_command,
)
from sweepstats.operators.joins import broadcast_if_small, first_true, range_join, settle_repeats
from sweepstats.operators.runs import run_windows, separate_windows
from sweepstats.operators.specs import run_specs, with_standard_values

LINE_KEY = ["log_group", "log_stream", "line_no"]
STREAM_KEY = ["run_id", "log_group", "log_stream"]


def line_order() -> Column:
    """Order of lines within a stream: event time, then line number."""
    return F.struct("ts", "line_no")


def _metric_col(name: str) -> str:
    return "m_" + name.replace("-", "_")


# --------------------------------------------------------------------------
# Line filters and scans
# --------------------------------------------------------------------------

def filter_result_lines(log_events: DataFrame) -> DataFrame:
    """Result-bearing lines labelled by kind; repeated lines once."""
    kind = line_kind(F.col("message"))
    return (log_events.select("log_group", "log_stream", "line_no", "ts", "message",
                              kind.alias("line_kind"))
            .filter(F.col("line_kind").isNotNull())
            .distinct())


def distinct_lines(log_events: DataFrame) -> DataFrame:
    """Every line once, without its time of arrival."""
    return settle_repeats(log_events.select("log_group", "log_stream", "line_no", "ts", "message"),
                          LINE_KEY, DataFrame.distinct)


def scan_log_events(executions: DataFrame, stack_outputs: DataFrame,
                    log_events: DataFrame) -> DataFrame:
    """Lines of each run: its log group within its whole-second time range.

    Repeated lines are removed before runs are attached, so no task has to keep
    the lines that it has found.
    """
    windows = separate_windows(run_windows(executions, stack_outputs))
    joined = range_join(distinct_lines(log_events), windows, ["log_group"], "ts", "lo", "hi", basis=executions)
    return joined.select("run_id", "log_group", "log_stream", "line_no", "ts", "message")


def run_result_lines(executions: DataFrame, stack_outputs: DataFrame,
                     log_events: DataFrame) -> DataFrame:
    """Result lines of each run, not yet de-duplicated (callers aggregate)."""
    kind = line_kind(F.col("message"))
    lines = (log_events.select("log_group", "log_stream", "line_no", "ts", "message",
                               kind.alias("line_kind"))
             .filter(F.col("line_kind").isNotNull()))
    windows = run_windows(executions, stack_outputs)
    joined = range_join(lines, windows, ["log_group"], "ts", "lo", "hi", basis=executions)
    return joined.select("run_id", "log_group", "log_stream", "line_no", "ts", "message", "line_kind")


# --------------------------------------------------------------------------
# Per-stream aggregate
# --------------------------------------------------------------------------

def stream_features(lines: DataFrame, keys: list[str] = STREAM_KEY,
                    count_lines: bool = False) -> DataFrame:
    """One row per stream with everything the extractors need.

    ``first_kind``/``command``/``start_ts`` come from the first line by (ts,
    line_no); ``has_later`` tells whether any other line follows it; ``summary``
    is the last producer summary and ``m_*`` the first line of each headline
    consumer metric. All aggregates ignore repeated lines.
    """
    kind = F.col("line_kind")
    msg = F.col("message")
    aggs = [
        F.min_by(F.struct("line_kind", "message", "ts"), line_order()).alias("first"),
        F.min(line_order()).alias("first_o"),
        F.max(line_order()).alias("last_o"),
        F.max("ts").alias("max_ts"),
        F.max_by("message", F.when((kind == "producer_summary") & msg.rlike(PRODUCER_SUMMARY), line_order()))
        .alias("summary"),
    ]
    for m in CONSUMER_METRICS:
        cond = (kind == "consumer_metric") & (metric_name(msg) == m)
        aggs.append(F.min_by("message", F.when(cond, line_order())).alias(_metric_col(m)))
    if count_lines:
        aggs.append(F.count_distinct("line_no").alias("num_lines"))
    first_kind = F.col("first.line_kind")
    role = (F.when(first_kind == "producer_command", F.lit("producer"))
            .when(first_kind == "consumer_command", F.lit("consumer")))
    out = lines.groupBy(*keys).agg(*aggs).select(
        *keys,
        first_kind.alias("first_kind"),
        role.alias("role"),
        F.when(role.isNotNull(), F.col("first.message")).alias("command"),
        F.col("first.ts").alias("start_ts"),
        (F.col("last_o") > F.col("first_o")).alias("has_later"),
        F.col("max_ts").alias("end_ts"),
        "summary",
        *[_metric_col(m) for m in CONSUMER_METRICS],
        *(["num_lines"] if count_lines else []),
    )
    return out


def sessionize_log_streams(executions: DataFrame, stack_outputs: DataFrame,
                           log_events: DataFrame) -> DataFrame:
    """One row per run and stream that starts with a command and has more lines."""
    lines = run_result_lines(executions, stack_outputs, log_events)
    feats = stream_features(lines, count_lines=True)
    return (feats.filter(F.col("role").isNotNull() & F.col("has_later"))
            .select(*STREAM_KEY, "role", "command", "start_ts", "end_ts",
                    F.col("num_lines").cast("bigint")))


# --------------------------------------------------------------------------
# Topics and parameters
# --------------------------------------------------------------------------

DEPLETION_TOPIC = r"^test-id-(\d+)--throughput-series-id-(\d+)--depletion$"
TEST_TOPIC = r"^test-id-(\d+)--throughput-series-id-(\d+)((?:--.+?-\d+)+)$"
TOPIC_PART = r"--(.+?)-(\d+)(?=--|$)"


def decode_topic(topic: Column) -> Column:
    """Kind ('test', 'depletion', 'foreign'), ids and axis indexes of a topic."""
    is_dep = topic.rlike(DEPLETION_TOPIC)
    is_test = ~is_dep & topic.rlike(TEST_TOPIC)
    rest = F.regexp_extract(topic, TEST_TOPIC, 3)
    keys = F.regexp_extract_all(rest, F.lit(TOPIC_PART), F.lit(1))
    idxs = F.regexp_extract_all(rest, F.lit(TOPIC_PART), F.lit(2))
    entries = F.transform(keys, lambda k, i: F.struct(
        k.alias("key"), F.get(idxs, i).try_cast("bigint").alias("value")))
    from sweepstats.functions.maps import map_last_wins

    def ident(group: int) -> Column:
        return F.coalesce(
            F.when(is_test, F.regexp_extract(topic, TEST_TOPIC, group)),
            F.when(is_dep, F.regexp_extract(topic, DEPLETION_TOPIC, group)),
        ).try_cast("bigint")

    return F.struct(
        F.when(is_test, F.lit("test")).when(is_dep, F.lit("depletion"))
        .otherwise(F.lit("foreign")).alias("kind"),
        ident(1).alias("test_id"),
        ident(2).alias("series_id"),
        F.when(is_test, map_last_wins(entries, "bigint")).alias("axis_indexes"),
    )


def decode_topic_indexes(log_events: DataFrame) -> DataFrame:
    """Test id, series id and axis indexes from every command line's topic."""
    msg = F.col("message")
    cmd = (msg.contains("kafka-producer-perf-test.sh --topic ")
           | msg.contains("kafka-consumer-perf-test.sh --topic "))
    lines = (log_events.filter(cmd)
             .select("log_group", "log_stream", "line_no", topic_of_command(msg).alias("topic"))
             .distinct())
    d = decode_topic(F.col("topic"))
    return lines.select(*LINE_KEY, "topic", d["kind"].alias("kind"),
                        d["test_id"].alias("test_id"), d["series_id"].alias("series_id"),
                        d["axis_indexes"].alias("axis_indexes"))


def run_dimension(executions: DataFrame, specs: DataFrame | None = None) -> DataFrame:
    """Per run: parsed specification, stack name and cluster properties.

    This is the dimension every stream is resolved against; it has one row
    per run and is broadcast when small. ``specs`` reuses an already built
    ``run_specs`` table, so a query parses each specification once.
    """
    specs = run_specs(executions) if specs is None else specs
    specs = specs.select("run_id", "axes", "n", "block", "rule_json", "has_standard", "rule_ok")
    props = executions.select("run_id", stack_name_from_arn("execution_arn").alias("stack_name"))
    props = props.select("run_id", "stack_name", *cluster_fields("stack_name"))
    # Runs without a readable specification keep their cluster.
    return props.join(specs, "run_id", "left")


def resolve_values(axes: Column, axis_indexes: Column) -> Column:
    """Per spec axis: the topic index under its key and the value it selects."""
    return F.transform(axes, lambda a: F.struct(
        a["axis"].alias("axis"),
        a["stride"].alias("stride"),
        F.try_element_at(axis_indexes, a["key"]).alias("index"),
        F.get(a["raw"], F.try_element_at(axis_indexes, a["key"]).try_cast("int")).alias("raw"),
    ))


CLUSTER_COLUMNS = ["cluster_name", "cluster_id", "num_brokers", "broker_type",
                   "broker_storage", "in_cluster_encryption", "kafka_version",
                   "provisioned_throughput"]


def resolve_streams(streams: DataFrame, dims: DataFrame,
                    basis: DataFrame | None = None) -> DataFrame:
    """Attach decoded ids, axis values, standard parameters and cluster columns.

    ``streams`` needs ``run_id`` and ``command``. Adds ``kind``, ``test_id``,
    ``series_id``, ``values`` (axis, raw) , ``resolved`` (every axis has a
    value), ``seq`` (grid position), the standard columns and cluster columns.
    """
    d = decode_topic(topic_of_command(F.col("command")))
    s = streams.select("*", d.alias("_topic"))
    j = s.join(broadcast_if_small(dims, basis=basis), "run_id", "left")
    vals = resolve_values(F.col("axes"), F.col("_topic.axis_indexes"))
    j = j.select("*", vals.alias("values"))
    resolved = (F.col("_topic.kind") == "test") & F.coalesce(F.forall(
        "values", lambda v: v["index"].isNotNull() & v["raw"].isNotNull()), F.lit(False))
    seq = F.aggregate("values", F.lit(0).cast("bigint"),
                      lambda acc, v: acc + v["index"] * v["stride"])
    j = j.select(
        *streams.columns,
        F.col("_topic.kind").alias("kind"),
        F.col("_topic.test_id").alias("test_id"),
        F.col("_topic.series_id").alias("series_id"),
        "values", resolved.alias("resolved"),
        F.when(resolved, seq).alias("seq"),
        "block", "n", "rule_json", "stack_name",
        *CLUSTER_COLUMNS,
    )
    return with_standard_values(j)


def _sessions(executions: DataFrame, stack_outputs: DataFrame, log_events: DataFrame) -> DataFrame:
    lines = run_result_lines(executions, stack_outputs, log_events)
    return stream_features(lines)


def resolved_sessions(executions: DataFrame, stack_outputs: DataFrame,
                      log_events: DataFrame, specs: DataFrame | None = None) -> DataFrame:
    """Sessionized streams with their resolved test parameters (all streams)."""
    feats = _sessions(executions, stack_outputs, log_events)
    valid = feats.filter(F.col("role").isNotNull() & F.col("has_later"))
    return resolve_streams(valid, run_dimension(executions, specs), executions)


RESOLVED_COLUMNS = [
    "run_id", "log_group", "log_stream", "test_id", "series_id", "throughput_mb",
    "num_producers", "num_groups", "group_size", "producer_props", "consumer_props",
    "num_partitions", "record_size_byte", "replication_factor", "duration_sec",
    "cluster_name", "broker_type", "num_brokers",
]


def resolve_test_params(executions: DataFrame, stack_outputs: DataFrame,
                        log_events: DataFrame) -> DataFrame:
    """Parameter values of each test stream, from its run's specification."""
    res = resolved_sessions(executions, stack_outputs, log_events)
    return res.filter(F.col("kind") == "test").select(*RESOLVED_COLUMNS)


# --------------------------------------------------------------------------
# Per-job results
# --------------------------------------------------------------------------

def _seconds_between(a: Column, b: Column) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / F.lit(1_000_000.0)


def producer_results(resolved: DataFrame) -> DataFrame:
    """Producer rows of resolved sessions with their parsed last summary."""
    p = resolved.filter((F.col("role") == "producer") & F.col("resolved"))
    p = p.select("*", *producer_summary_fields(F.col("summary")))
    return p.filter(F.col("sent_records").isNotNull()).withColumn(
        "duration_ratio",
        F.try_divide(_seconds_between(F.col("start_ts"), F.col("end_ts")), F.col("duration_sec")))


PRODUCER_STATS_COLUMNS = [
    "run_id", "log_group", "log_stream", "test_id", "series_id", "sent_records",
    "sent_records_sec", "sent_mb_sec", "latency_ms_avg", "latency_ms_max",
    "latency_ms_p50", "latency_ms_p95", "latency_ms_p99", "latency_ms_p999",
    "duration_ratio", "start_ts", "end_ts",
]


def producer_stats(executions: DataFrame, stack_outputs: DataFrame,
                   log_events: DataFrame) -> DataFrame:
    """Per producer job: its last summary's nine measures and duration ratio."""
    res = resolved_sessions(executions, stack_outputs, log_events)
    return producer_results(res).select(*PRODUCER_STATS_COLUMNS)


def consumer_results(resolved: DataFrame) -> DataFrame:
    """Consumer rows of resolved sessions with all five headline metrics."""
    c = resolved.filter((F.col("role") == "consumer") & F.col("resolved"))
    have_all = None
    for m in CONSUMER_METRICS:
        cond = F.col(_metric_col(m)).isNotNull()
        have_all = cond if have_all is None else (have_all & cond)
    c = c.filter(have_all)
    val = {m: last_token_number(F.col(_metric_col(m))) for m in CONSUMER_METRICS}
    timeout_ms = F.regexp_extract("command", r"--timeout (\d+)", 1).try_cast("double")
    return c.select(
        "*",
        val["records-consumed-total"].try_cast("bigint").alias("consumed_records"),
        val["records-consumed-rate"].alias("consumed_records_sec"),
        (val["bytes-consumed-total"] / 1048576).alias("consumed_mb"),
        (val["bytes-consumed-rate"] / 1048576).alias("consumed_mb_sec"),
        val["records-lag-max"].alias("records_lag_max"),
        F.try_divide(_seconds_between(F.col("start_ts"), F.col("end_ts")),
                     F.col("duration_sec") + timeout_ms / 1000).alias("duration_ratio"),
    )


CONSUMER_STATS_COLUMNS = [
    "run_id", "log_group", "log_stream", "test_id", "series_id", "consumed_records",
    "consumed_records_sec", "consumed_mb", "consumed_mb_sec", "records_lag_max",
    "duration_ratio", "start_ts", "end_ts",
]


def consumer_stats(executions: DataFrame, stack_outputs: DataFrame,
                   log_events: DataFrame) -> DataFrame:
    """Per consumer job: first value of each headline metric, bytes as MB."""
    res = resolved_sessions(executions, stack_outputs, log_events)
    return consumer_results(res).select(*CONSUMER_STATS_COLUMNS)


def extraction_rejects(executions: DataFrame, stack_outputs: DataFrame,
                       log_events: DataFrame) -> DataFrame:
    """Every stream with result lines but no per-job result, with the first reason."""
    feats = _sessions(executions, stack_outputs, log_events)
    res = resolve_streams(feats, run_dimension(executions), executions)
    summary_ok = F.col("summary").rlike(PRODUCER_SUMMARY)
    have_all = None
    for m in CONSUMER_METRICS:
        cond = F.col(_metric_col(m)).isNotNull()
        have_all = cond if have_all is None else (have_all & cond)
    reason = first_true(
        (F.col("role").isNull(), "no_command_first"),
        (~F.col("has_later"), "command_only"),
        (F.coalesce(F.col("kind"), F.lit("foreign")) != "test", "not_a_test"),
        (~F.col("resolved"), "unresolved_params"),
        ((F.col("role") == "producer") & ~F.coalesce(summary_ok, F.lit(False)), "no_summary"),
        ((F.col("role") == "consumer") & ~have_all, "missing_metric"),
    )
    return res.select(*STREAM_KEY, reason.alias("reason")).filter(F.col("reason").isNotNull())


# --------------------------------------------------------------------------
# Whole-stream flagship path
# --------------------------------------------------------------------------

def order_key(ts: str = "ts", line_no: str = "line_no") -> Column:
    """(ts, line_no) packed into one decimal that sorts the same way.

    Unlike a struct or a string payload, a decimal is a fixed-width
    aggregation buffer, so ``min``/``max`` over it run as hash aggregates with
    map-side partial aggregation instead of sorting every line.
    """
    return (F.unix_micros(F.col(ts)).cast("decimal(38,0)") * F.lit(10 ** 12).cast("decimal(38,0)")
            + F.col(line_no).cast("decimal(38,0)")).cast("decimal(38,0)")


def stream_heads(log_events: DataFrame) -> DataFrame:
    """Per stream over all its lines: the first line and the last full summary.

    The only aggregate over the whole table is the minimum order key per
    stream: a hash aggregate, partial on the map side, so even a stream
    holding a large share of the table sends one row per map task. Texts come
    from a second aggregate over the few command and summary lines, and the
    command counts only when it is the stream's first line.
    """
    msg = F.col("message")
    keyed = log_events.select("log_group", "log_stream", "ts", "message",
                              order_key().alias("okey"))
    first = keyed.groupBy("log_group", "log_stream").agg(F.min("okey").alias("first_key"))
    is_cmd = msg.contains(PRODUCER_TOOL) | msg.contains(CONSUMER_TOOL)
    is_summary = msg.contains(" records sent, ") & msg.contains("99.9th") & msg.rlike(PRODUCER_SUMMARY)
    cand = keyed.filter(is_cmd | is_summary).groupBy("log_group", "log_stream").agg(
        F.min_by(F.struct("okey", "message", "ts"), F.when(is_cmd, F.col("okey"))).alias("cmd"),
        F.max_by("message", F.when(is_summary, F.col("okey"))).alias("summary"))
    heads = first.join(cand, ["log_group", "log_stream"]) \
        .filter(F.col("cmd.okey") == F.col("first_key"))
    return heads.select("log_group", "log_stream", F.col("cmd.message").alias("command"),
                        F.col("cmd.ts").alias("start_ts"), "summary")


def producer_stream_results(executions: DataFrame, stack_outputs: DataFrame,
                            log_events: DataFrame) -> DataFrame:
    """Producer streams matched to the run whose time range holds their start."""
    heads = stream_heads(log_events).filter(
        F.col("command").contains(PRODUCER_TOOL)
        & F.col("command").rlike(r"--topic test-id-\d+--throughput-series-id-\d+--")
        & F.col("summary").isNotNull())
    runs = run_windows(executions, stack_outputs, whole_seconds=False)
    matched = range_join(heads, runs, ["log_group"], "start_ts", "lo", "hi", basis=executions)
    res = resolve_streams(matched.drop("lo", "hi"), run_dimension(executions), executions)
    # A part whose key or index does not resolve leaves that value NULL.
    return (res.filter(F.col("kind") == "test")
            .select("*", *producer_summary_fields(F.col("summary"))))


def latency_throughput_report(executions: DataFrame, stack_outputs: DataFrame,
                              log_events: DataFrame) -> DataFrame:
    """Mean p50/p99 latency per cluster and configuration, and whether producers kept up."""
    res = producer_stream_results(executions, stack_outputs, log_events)
    keys = ["stack_name", "throughput_mb", "num_producers", "num_groups", "group_size",
            "producer_props", "consumer_props", "num_partitions", "record_size_byte",
            "replication_factor", "duration_sec"]
    agg = res.groupBy(*keys).agg(
        F.avg("latency_ms_p50").alias("latency_p50_mean"),
        F.avg("latency_ms_p99").alias("latency_p99_mean"),
        F.min("sent_mb_sec").alias("sent_mb_sec_min"),
        F.count(F.lit(1)).alias("num_streams"),
    )
    return agg.select(
        F.col("stack_name").alias("cluster_name"), *keys[1:],
        "latency_p50_mean", "latency_p99_mean", "sent_mb_sec_min",
        F.try_divide(F.col("sent_mb_sec_min"),
                     F.try_divide(F.col("throughput_mb").cast("double"),
                                  F.col("num_producers").cast("double"))).alias("sent_div_requested"),
        "num_streams",
    )


# --------------------------------------------------------------------------
# Envelopes, noise and capped scans
# --------------------------------------------------------------------------

ENVELOPE_SCHEMA = ("struct<type:string,test_summary:string,"
                   "error_count:string,timeout_exception_count:string>")


def _integer_text(c: Column) -> Column:
    """A quoted or bare integer as bigint; NULL for anything else."""
    return F.when(c.rlike(r"^-?\d+$"), c.try_cast("bigint"))


def filter_producer_envelopes(log_events: DataFrame) -> DataFrame:
    """Producer envelope lines with their counters typed."""
    text = F.regexp_replace("message", r"^\s+|\s+\z", "")
    cand = log_events.filter(F.col("message").contains('"producer"'))
    env = F.from_json(text, ENVELOPE_SCHEMA)
    rows = cand.select(*LINE_KEY, "ts", text.alias("_t"), env.alias("e")).filter(
        one_object(F.col("_t")).isNotNull() & (F.col("e.type") == "producer")
        & F.col("e.test_summary").isNotNull() & F.col("e.error_count").isNotNull())
    return rows.select(
        *LINE_KEY, "ts",
        F.col("e.test_summary").alias("test_summary"),
        _integer_text(F.col("e.error_count")).alias("error_count"),
        _integer_text(F.col("e.timeout_exception_count")).alias("timeout_exception_count"),
        F.when(F.col("e.test_summary").rlike(r"(\d+(?:\.\d+)?) MB/sec"),
               F.regexp_extract("e.test_summary", r"(\d+(?:\.\d+)?) MB/sec", 1).try_cast("double"))
        .alias("mb_per_sec"),
    ).distinct()


# Lines per chunk when numbering timeout lines within a stream. A chunk is the
# unit one task sorts, so a runaway stream is spread over many tasks.
NOISE_CHUNK_LINES = 1_000_000


def drop_timeout_noise(log_events: DataFrame, every: int = 100_000,
                       chunk_lines: int = NOISE_CHUNK_LINES) -> DataFrame:
    """Remove timeout lines, leaving a marker at every ``every``-th removed line.

    The running count of removed lines is computed in two levels so that no
    task holds a whole stream: counts per (stream, line-number chunk) are
    prefix-summed over chunks, and each chunk numbers its own lines.
    """
    lines = distinct_lines(log_events)
    is_timeout = F.col("message").contains("TimeoutException")
    keep = lines.filter(~is_timeout)
    noise = lines.filter(is_timeout).withColumn(
        "chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("bigint"))
    from pyspark.sql import Window

    per_chunk = noise.groupBy("log_group", "log_stream", "chunk").agg(F.count(F.lit(1)).alias("c"))
    w_chunks = (Window.partitionBy("log_group", "log_stream").orderBy("chunk")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_chunk.select("log_group", "log_stream", "chunk",
                               F.coalesce(F.sum("c").over(w_chunks), F.lit(0)).alias("offset"))
    w_lines = Window.partitionBy("log_group", "log_stream", "chunk").orderBy("line_no")
    numbered = noise.withColumn("local", F.row_number().over(w_lines)) \
        .join(offsets, ["log_group", "log_stream", "chunk"])
    count = F.col("offset") + F.col("local")
    markers = numbered.filter(count % every == 0).select(
        "log_group", "log_stream", "line_no", "ts",
        F.concat(F.lit("Filtered "), count.cast("string"), F.lit(" TimeoutExceptions.")).alias("message"))
    return keep.unionByName(markers)


EARLY_EXIT = "WARNING: Exiting before consuming the expected number of messages"


def job_envelopes(log_events: DataFrame) -> DataFrame:
    """Per stream, the closing envelope recomputed from its raw lines.

    Only each stream's first and last text and the keys of noise lines are
    shuffled, never all messages.
    """
    msg = F.col("message")
    envelope_line = F.try_variant_get(one_object(msg), "$.type", "variant").isNotNull()
    lines = log_events.filter(~F.coalesce(envelope_line, F.lit(False)))
    stream = ["log_group", "log_stream"]
    ends = lines.groupBy(*stream).agg(F.min_by("message", "line_no").alias("first"),
                                      F.max_by("message", "line_no").alias("last_line"))
    noise = {"timeouts": msg.contains("TimeoutException"), "errors": msg.contains("error"),
             "early_exits": msg.contains(EARLY_EXIT)}
    counts = (lines.select(*LINE_KEY, *(found.alias(name) for name, found in noise.items()))
              .filter(" OR ".join(noise)).distinct()
              .groupBy(*stream).agg(*(F.count_if(name).alias(name) for name in noise)))
    agg = ends.join(counts, stream, "left").fillna(0, list(noise))
    role = (F.when(F.col("first").contains("kafka-producer-perf-test.sh"), F.lit("producer"))
            .when(F.col("first").contains("kafka-consumer-perf-test.sh"), F.lit("consumer")))
    out = agg.select("log_group", "log_stream", role.alias("role"), "last_line",
                     "timeouts", "errors", "early_exits").filter(F.col("role").isNotNull())
    is_p = F.col("role") == "producer"
    out = out.select(
        "log_group", "log_stream", "role",
        F.when(is_p, F.col("last_line")).alias("last_line"),
        F.when(is_p, F.col("timeouts")).alias("timeout_count"),
        F.when(is_p, F.col("errors")).alias("error_count"),
        F.when(~is_p, F.col("early_exits")).alias("early_exit_count"),
    )
    envelope = F.when(is_p, F.to_json(F.struct(
        F.lit("producer").alias("type"),
        F.col("last_line").alias("test_summary"),
        F.col("timeout_count").cast("string").alias("timeout_exception_count"),
        F.col("error_count").cast("string").alias("error_count"),
    ))).otherwise(F.to_json(F.struct(
        F.lit("consumer").alias("type"),
        F.col("early_exit_count").cast("string").alias("too_few_messages_count"),
    )))
    return out.withColumn("envelope", envelope)


def earliest_result_lines(executions: DataFrame, stack_outputs: DataFrame,
                          log_events: DataFrame, n: int = 10_000) -> DataFrame:
    """The first ``n`` result lines of each run by time (an opt-in cap)."""
    from pyspark.sql import Window

    lines = run_result_lines(executions, stack_outputs, log_events) \
        .distinct()
    w = Window.partitionBy("run_id").orderBy("ts", "log_stream", "line_no")
    return (lines.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("run_id", "rank", "log_group", "log_stream", "line_no", "ts", "message"))


# --------------------------------------------------------------------------
# Ingest
# --------------------------------------------------------------------------

def quarantine_reason(df: DataFrame) -> Column:
    """Why a raw log row cannot enter the clean table (NULL when it can)."""
    return first_true(
        (F.col("log_group").isNull() | (F.col("log_group") == ""), "missing_log_group"),
        (F.col("log_stream").isNull() | (F.col("log_stream") == ""), "missing_log_stream"),
        (F.col("ts").isNull(), "missing_ts"),
        (F.col("line_no").isNull(), "missing_line_no"),
    )


def resolve_log_lines(valid: DataFrame) -> DataFrame:
    """One row per (log group, stream, line): latest arrival wins, then the larger message.

    The rule is associative, so resolving micro-batches one by one and then
    resolving their union gives the same table as resolving everything once.
    """
    lines = valid.select(*LINE_KEY, "ts", "ingest_ts", rstrip_ws(F.col("message")).alias("message"),
                         F.to_date("ts").alias("event_date"))

    def latest(repeats: DataFrame) -> DataFrame:
        found = repeats.groupBy(*LINE_KEY).agg(F.max_by(
            F.struct("ts", "ingest_ts", "message", "event_date"), F.struct("ingest_ts", "message")).alias("r"))
        return found.select(*LINE_KEY, "r.*")

    return settle_repeats(lines, LINE_KEY, latest)


def split_log_rows(log_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason``)."""
    tagged = log_events.withColumn("reason", quarantine_reason(log_events))
    return (tagged.filter(F.col("reason").isNull()).drop("reason"),
            tagged.filter(F.col("reason").isNotNull()))


def ingest_log_events(log_events: DataFrame) -> DataFrame:
    """Clean log table: repeats removed, line endings trimmed, invalid rows left out."""
    valid, _ = split_log_rows(log_events)
    return resolve_log_lines(valid)
