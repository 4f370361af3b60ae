"""Line patterns of the producer and consumer perf tools, as Column parsers.

The logs are free text, so every parser is a ``regexp_extract`` with a literal
pattern (compiled once per task) followed by ``try_cast``: a line that does
not match yields NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the tools print it.
NUM = r"(\d+(?:\.\d+)?)"

PRODUCER_TOOL = "kafka-producer-perf-test.sh"
CONSUMER_TOOL = "kafka-consumer-perf-test.sh"

# The five headline consumer fetch metrics, in report order.
CONSUMER_METRICS = [
    "records-consumed-total",
    "records-consumed-rate",
    "bytes-consumed-total",
    "bytes-consumed-rate",
    "records-lag-max",
]

# A producer summary: a count, 'records sent', and somewhere later '99.9th'.
SUMMARY_LINE = r"(?s)^\d+ records sent.*99\.9th"

# A client-level consumer fetch metric; per-topic tags contain a space.
CONSUMER_METRIC_LINE = (
    r"consumer-fetch-manager-metrics:(" + "|".join(CONSUMER_METRICS) + r"):\{\S+\}"
)

# The full summary of the cloud producer, space before 'ms' optional.
PRODUCER_SUMMARY = (
    r"^(\d+) records sent, " + NUM + r" records/sec \(" + NUM + r" MB/sec\), "
    + NUM + r" ?ms avg latency, " + NUM + r" ?ms max latency, "
    + NUM + r" ?ms 50th, " + NUM + r" ?ms 95th, " + NUM + r" ?ms 99th, "
    + NUM + r" ?ms 99\.9th"
)

CONSUMER_RATE = NUM + r" records/sec \(" + NUM + r" MB/sec\)"


def line_kind(message: Column | str) -> Column:
    """Kind of a result-bearing log line, NULL for every other line.

    Checks apply in order; the first match names the kind. Cheap ``contains``
    guards run before every regex, so most lines never reach one.
    """
    m = F.col(message) if isinstance(message, str) else message
    return (
        F.when(m.contains(PRODUCER_TOOL + " --topic"), F.lit("producer_command"))
        .when(m.contains(CONSUMER_TOOL + " --topic"), F.lit("consumer_command"))
        .when(m.contains(" records sent") & m.contains("99.9th") & m.rlike(SUMMARY_LINE),
              F.lit("producer_summary"))
        .when(m.contains("consumer-fetch-manager-metrics:") & m.rlike(CONSUMER_METRIC_LINE),
              F.lit("consumer_metric"))
    )


def producer_summary_fields(text: Column) -> list[Column]:
    """The nine measures of a full producer summary (all NULL if it is not one)."""
    names = [
        ("sent_records", "bigint"), ("sent_records_sec", "double"),
        ("sent_mb_sec", "double"), ("latency_ms_avg", "double"),
        ("latency_ms_max", "double"), ("latency_ms_p50", "double"),
        ("latency_ms_p95", "double"), ("latency_ms_p99", "double"),
        ("latency_ms_p999", "double"),
    ]
    ok = text.rlike(PRODUCER_SUMMARY)
    return [
        F.when(ok, F.regexp_extract(text, PRODUCER_SUMMARY, i + 1).try_cast(t)).alias(n)
        for i, (n, t) in enumerate(names)
    ]


def metric_name(message: Column) -> Column:
    """Which headline consumer metric a consumer_metric line names."""
    return F.regexp_extract(message, CONSUMER_METRIC_LINE, 1)


def last_token_number(message: Column) -> Column:
    """Last white-space separated token as a double; NaN becomes NULL."""
    tok = F.regexp_extract(message, r"(\S+)\s*$", 1).try_cast("double")
    return F.nanvl(tok, F.lit(None).cast("double"))


def topic_of_command(message: Column) -> Column:
    """The token after '--topic ' of a perf-tool command line."""
    pat = r"kafka-(?:producer|consumer)-perf-test\.sh --topic (\S+)"
    return F.when(message.rlike(pat), F.regexp_extract(message, pat, 1))


def rstrip_ws(c: Column) -> Column:
    """Drop trailing spaces, tabs and carriage returns only."""
    return F.regexp_replace(c, r"[ \t\r]+\z", "")
