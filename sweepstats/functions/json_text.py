"""Strict readers for JSON in text columns.

Spark's parsers stop after the first value and ignore what follows, so a line cut
short by another one would still count. These functions take a text only if it is
one value, with nothing but blanks around it. Of a repeated key the last value
counts, in sessions prepared by ``session.pin_settings``; in others such an object
is not read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

AXIS_VALUES = "array<struct<axis: string, axis_pos: int, vals: array<string>>>"


def one_value(text: Column) -> Column:
    """The JSON value that the text consists of, as VARIANT; NULL for anything else."""
    # Whatever follows the value comes between it and the mark, or keeps the list from parsing.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    alone = (F.try_variant_get(listed, "$[1]", "string") == "end") & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def _one_of_kind(text: Column, opening: str, kind: str) -> Column:
    found = F.when(F.regexp_like(text, F.lit(rf"^\s*\{opening}")), one_value(text))
    return F.when(F.schema_of_variant(found).startswith(kind), found)


def one_object(text: Column) -> Column:
    """The JSON object that the text consists of, as VARIANT; NULL for anything else."""
    return _one_of_kind(text, "{", "OBJECT")


def one_array(text: Column) -> Column:
    """The JSON array that the text consists of, as VARIANT; NULL for anything else."""
    return _one_of_kind(text, "[", "ARRAY")


def string_field(value: Column, name: str) -> Column:
    """A field of a VARIANT object if it is a string, else NULL."""
    field = F.try_variant_get(value, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def _axis_reader():
    """The function behind ``axis_values``, built here so that it reaches the workers by value."""
    class Number(str):
        """A number as the document writes it."""

    class Fields(list):
        """The (name, value) pairs of an object in document order."""

    def refuse(name: str) -> None:
        raise ValueError(name)

    def quoted(text: str) -> str:
        whole = json.dumps(text, ensure_ascii=False)
        # Half a surrogate pair is no character, so it stays as its escape.
        return "".join(f"\\u{ord(c):04x}" if "\ud800" <= c <= "\udfff" else c for c in whole)

    def written(value: object) -> str:
        if isinstance(value, Number):
            return str(value)
        if isinstance(value, Fields):
            return "{" + ",".join(f"{quoted(name)}:{written(inner)}" for name, inner in value) + "}"
        if isinstance(value, list):
            return "[" + ",".join(map(written, value)) + "]"
        return quoted(value) if isinstance(value, str) else json.dumps(value)

    def field(value: object, name: str) -> object:
        return dict(value).get(name) if isinstance(value, Fields) else None

    def axes(text: str | None) -> list[dict] | None:
        try:
            whole = json.loads(text or "", parse_int=Number, parse_float=Number, parse_constant=refuse, object_pairs_hook=Fields)
        except (ValueError, RecursionError):
            return None
        parameters = field(field(whole, "test_specification"), "parameters")
        if not isinstance(parameters, Fields):
            return None
        return [{"axis": axis, "axis_pos": place, "vals": [written(value) for value in values]}
                for place, (axis, values) in enumerate(dict(parameters).items())
                if isinstance(values, list) and not isinstance(values, Fields)]

    def read(specs: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in specs:
            yield batch.map(axes)

    return read


def axis_values(spec_json: Column) -> Column:
    """Per axis of a specification: its name, place and the elements of its list as compact JSON.

    Numbers stay as written (2.50, 1e3), at any depth, and objects keep the order
    of their keys, which no built-in parser does. NULL if the text is no JSON or
    has no parameters.
    """
    return F.pandas_udf(_axis_reader(), AXIS_VALUES)(spec_json)
