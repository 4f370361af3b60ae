"""Codecs for the names that carry parameters: stack names, topics, axis keys.

Everything here is a pure Column expression, so it runs inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An axis name becomes a topic key: anything but ASCII letters, digits and
# '-' turns into '-', and the result is cut to 15 characters.
TOPIC_KEY_LENGTH = 15

# '<id>--<brokers>-<type>-<storage>-<t|f>-<version>[-<provisioned>]<rest>'.
# The greedy id makes the last '--' whose rest fits win.
STACK_NAME_PATTERN = (
    r"^(\S+)--(\d+)-([A-Za-z0-9]+)-(\d+)-([tf])-(\d+)(?:-(\d+))?.*$"
)


def topic_key(axis: Column | str) -> Column:
    """Topic key of an axis name."""
    axis = F.col(axis) if isinstance(axis, str) else axis
    return F.substring(F.regexp_replace(axis, r"[^A-Za-z0-9-]", "-"), 1, TOPIC_KEY_LENGTH)


def topic_key_py(axis: str) -> str:
    """The same rule for driver-side constants (standard axis names)."""
    import re

    return re.sub(r"[^A-Za-z0-9-]", "-", axis)[:TOPIC_KEY_LENGTH]


def stack_name_from_arn(arn: Column | str) -> Column:
    """Stack name: second-last ':' field of the execution id, cut before '-main'."""
    arn = F.col(arn) if isinstance(arn, str) else arn
    field = F.split_part(arn, F.lit(":"), F.lit(-2))
    return F.when(arn.isNotNull(), F.substring_index(field, "-main", 1))


def cluster_fields(stack_name: Column | str) -> list[Column]:
    """Decode a stack name into the eight cluster property columns.

    All are null when the name does not have the encoded form.
    """
    s = F.col(stack_name) if isinstance(stack_name, str) else stack_name
    ok = s.rlike(STACK_NAME_PATTERN)

    def grp(i: int) -> Column:
        return F.regexp_extract(s, STACK_NAME_PATTERN, i)

    prov = grp(7)
    return [
        F.when(ok, s).alias("cluster_name"),
        F.when(ok, grp(1)).alias("cluster_id"),
        F.when(ok, grp(2).try_cast("bigint")).alias("num_brokers"),
        F.when(ok, grp(3)).alias("broker_type"),
        F.when(ok, grp(4).try_cast("bigint")).alias("broker_storage"),
        F.when(ok, grp(5)).alias("in_cluster_encryption"),
        F.when(ok, grp(6)).alias("kafka_version"),
        F.when(ok, F.when(prov == "", F.lit(0).cast("bigint"))
               .otherwise(prov.try_cast("bigint"))).alias("provisioned_throughput"),
    ]


def size_rank(broker_type: Column | str) -> Column:
    """Numeric size of an m5 broker type: m5large 0, m5xlarge 1, m5<N>xlarge N."""
    t = F.col(broker_type) if isinstance(broker_type, str) else broker_type
    return (
        F.when(t == "m5large", F.lit(0).cast("bigint"))
        .when(t == "m5xlarge", F.lit(1).cast("bigint"))
        .when(t.rlike(r"^m5\d+xlarge$"),
              F.regexp_extract(t, r"^m5(\d+)xlarge$", 1).try_cast("bigint"))
    )


def strip_non_alnum(c: Column) -> Column:
    return F.regexp_replace(c, r"[^A-Za-z0-9]", "")
