"""Parse test specifications, keeping the document order of their axes.

A specification is ``{"test_specification": {"parameters": {axis: [values]},
"skip_remaining_throughput": {op: [a, b]}, "depletion_configuration": {...}}}``.
Axis order matters (the first axis varies fastest), so the parameters object is
read with ``json_object_keys`` (document order) and a string map of the raw
lists, never through VARIANT, which sorts object keys.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sweepstats.functions.names import topic_key

THROUGHPUT_AXIS = "cluster_throughput_mb_per_sec"

# The eight standard axes every cloud job needs, in their usual order.
STANDARD_AXES = [
    "cluster_throughput_mb_per_sec",
    "num_producers",
    "consumer_groups",
    "client_props",
    "num_partitions",
    "record_size_byte",
    "replication_factor",
    "duration_sec",
]

# The stop-rule metric name and the two comparison operators.
RULE_METRIC = "sent_div_requested_mb_per_sec"
RULE_OPS = ["less-than", "greater-than"]


def _spec_path(spec_json: Column, path: str) -> Column:
    return F.get_json_object(spec_json, "$.test_specification" + path)


def parameters_text(spec_json: Column) -> Column:
    """The parameters object as compact JSON text (NULL when absent or invalid)."""
    return _spec_path(spec_json, ".parameters")


def with_axes(df, spec_col: str = "spec_json", out: str = "axes"):
    """Add an array of axis structs in document order, in three cheap projections.

    Fields: ``axis`` (name as written), ``axis_pos``, ``key`` (topic key),
    ``raw`` (elements as text, strings unquoted), ``size`` (NULL if the value is
    not a list) and ``stride`` (product of earlier sizes).
    """
    ptxt = parameters_text(F.col(spec_col))
    df = df.withColumn("_keys", F.json_object_keys(ptxt)) \
        .withColumn("_raw_map", F.from_json(ptxt, "map<string,string>"))
    df = df.withColumn("_axes", F.transform(
        "_keys",
        lambda k, i: F.struct(
            k.alias("axis"),
            i.alias("axis_pos"),
            topic_key(k).alias("key"),
            F.from_json(F.try_element_at(F.col("_raw_map"), k), "array<string>").alias("raw"),
        ),
    )).drop("_keys", "_raw_map")
    df = df.withColumn("_sizes", F.transform("_axes", lambda a: F.size(a["raw"]).cast("bigint")))
    df = df.withColumn(out, F.transform(
        "_axes",
        lambda a, i: a.withField("size", F.when(a["raw"].isNotNull(), F.get(F.col("_sizes"), i)))
        .withField("stride", F.aggregate(F.slice(F.col("_sizes"), 1, i), F.lit(1).cast("bigint"),
                                         lambda acc, x: acc * x)),
    ))
    return df.drop("_axes", "_sizes")


def grid_size(axes: Column) -> Column:
    """Number of grid points: product of all axis sizes (NULL if one is not a list)."""
    return F.aggregate(axes, F.lit(1).cast("bigint"), lambda acc, a: acc * a["size"])


def axis_by_name(axes: Column, name: str) -> Column:
    """The struct of a named axis (NULL when absent)."""
    return F.get(F.filter(axes, lambda a: a["axis"] == F.lit(name)), 0)


def skip_rule_text(spec_json: Column) -> Column:
    return _spec_path(spec_json, ".skip_remaining_throughput")


def depletion_text(spec_json: Column) -> Column:
    return _spec_path(spec_json, ".depletion_configuration")


def depletion_fields(spec_json: Column) -> list[Column]:
    dep = "$.test_specification.depletion_configuration"
    return [
        F.get_json_object(spec_json, dep + ".upper_threshold.mb_per_sec").try_cast("double").alias("upper_mb"),
        F.get_json_object(spec_json, dep + ".lower_threshold.mb_per_sec").try_cast("double").alias("lower_mb"),
        F.get_json_object(spec_json, dep + ".approximate_timeout_hours").try_cast("double").alias("timeout_hours"),
    ]


def _rule_reader():
    """Functions of a stop rule ``{op: [a, b]}``: whether it can run, and its value for a ratio.

    An operand is a number, the metric's name or a node of the same shape, at
    any depth. They are built here so that they reach the workers by value.
    """
    metric, operators = RULE_METRIC, frozenset(RULE_OPS)

    def value(node, ratio: float | None) -> float | None:
        if isinstance(node, dict):
            (op, sides), = node.items()
            if op not in operators or not isinstance(sides, list) or len(sides) != 2:
                raise ValueError(op)
            left, right = (value(side, ratio) for side in sides)
            if left is None or right is None:
                return None
            return float(left < right if op == "less-than" else left > right)
        if node == metric:
            return ratio
        try:
            return None if node is None or isinstance(node, (bool, list)) else float(node)
        except ValueError:
            return None

    def read(rule: str | None, ratio: float | None) -> tuple[bool, float | None]:
        try:
            node = json.loads(rule or "")
            return isinstance(node, dict), value(node, ratio) if isinstance(node, dict) else None
        except ValueError:
            return False, None

    def can_run(rules: pd.Series) -> pd.Series:
        return pd.Series([read(rule, 0.0)[0] for rule in rules], dtype=bool)

    def tripped(rules: pd.Series, ratios: pd.Series) -> pd.Series:
        values = [read(rule, None if pd.isna(ratio) else ratio)[1] for rule, ratio in zip(rules, ratios, strict=True)]
        return pd.Series([None if v is None else v != 0 for v in values], dtype="boolean")

    return can_run, tripped


def rule_can_run(rule: Column) -> Column:
    """Whether every node of a stop rule has two operands and a known operator; true without a rule."""
    return F.when(rule.isNull(), True).otherwise(F.pandas_udf(_rule_reader()[0], "boolean")(rule))


def rule_tripped(ratio: Column, rule_col: str = "rule_json") -> Column:
    """Value of a run's stop rule for a ratio.

    False when the run has no rule, NULL when the ratio is NULL or the rule
    cannot run. A node used as an operand counts as 1 when true and 0 when false.
    """
    value = F.pandas_udf(_rule_reader()[1], "boolean")(F.col(rule_col), ratio)
    return F.when(F.col(rule_col).isNull(), F.lit(False)).when(ratio.isNotNull(), value)
