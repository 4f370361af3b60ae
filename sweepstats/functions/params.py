"""Flatten a test's axis values into one text map of parameters.

Scalar axes keep their name, object axes become dotted keys
(``consumer_groups.num_groups``), and the client property strings are also
split into ``producer.<k>`` and ``consumer.<k>`` entries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sweepstats.functions.maps import map_last_wins


def split_properties(props: Column, prefix: str) -> Column:
    """'k=v k=v' -> array of (prefix.k, v) entries.

    Splits on runs of white space, each token at its first '='; tokens
    without '=' are dropped.
    """
    tokens = F.split(F.coalesce(props, F.lit("")), r"(?U)\s+")
    kv = F.filter(tokens, lambda t: t.contains("="))
    return F.transform(
        kv,
        lambda t: F.struct(
            F.concat(F.lit(prefix + "."), F.substring_index(t, "=", 1)).alias("key"),
            F.substring(t, F.instr(t, "=") + 1, 1 << 30).alias("value"),
        ),
    )


def _object_entries(axis: Column, raw_value: Column) -> Column:
    """Entries 'axis.field' for an object value (empty for anything else)."""
    obj = F.from_json(raw_value, "map<string,string>")
    return F.when(
        raw_value.startswith("{") & obj.isNotNull(),
        F.transform(F.map_entries(obj),
                    lambda e: F.struct(F.concat(axis, F.lit("."), e["key"]).alias("key"),
                                       e["value"].alias("value"))),
    ).otherwise(F.array().cast("array<struct<key:string,value:string>>"))


def params_map(values: Column) -> Column:
    """Text parameter map of one test.

    ``values`` is an array of (axis, raw) structs in axis order, ``raw`` being
    the chosen list element as text (strings unquoted, objects as JSON).
    """
    scalar = F.transform(
        F.filter(values, lambda v: ~F.coalesce(v["raw"].startswith("{"), F.lit(False))),
        lambda v: F.struct(v["axis"].alias("key"), v["raw"].alias("value")),
    )
    objects = F.flatten(F.transform(values, lambda v: _object_entries(v["axis"], v["raw"])))
    lookup = map_last_wins(F.concat(scalar, objects))
    producer = split_properties(F.try_element_at(lookup, F.lit("client_props.producer")), "producer")
    consumer = split_properties(F.try_element_at(lookup, F.lit("client_props.consumer")), "consumer")
    return map_last_wins(F.concat(scalar, objects, producer, consumer))
