"""Map helpers that never trip Spark's duplicate-key check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_last_wins(entries: Column, value_type: str = "string") -> Column:
    """Map of an array of (key, value) structs where a repeated key keeps its last value.

    ``map_from_entries`` raises on repeated keys, so the map is folded one
    entry at a time instead. The input is referenced once, which keeps the
    expression tree linear when calls are nested.
    """
    empty = F.create_map().cast(f"map<string,{value_type}>")
    return F.aggregate(
        entries, empty,
        lambda acc, e: F.map_concat(F.map_filter(acc, lambda k, v: k != e["key"]),
                                    F.create_map(e["key"], e["value"])),
    )


def last_wins(entries: Column) -> Column:
    """Entries with repeated keys reduced to their last value (as an entry array)."""
    return F.map_entries(map_last_wins(entries))


def sorted_pairs_text(m: Column, sep: str = ";") -> Column:
    """'k=v' pairs of a map sorted by key, joined by ``sep``."""
    ents = F.array_sort(F.map_entries(m))
    return F.array_join(
        F.transform(ents, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))),
        sep,
    )
