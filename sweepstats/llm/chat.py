"""Chat records of any known layout as one templated text with a loss mask.

The nested field paths of a JSON record are hashed into a fingerprint. Each
fingerprint selects a declarative mapping that turns the record into canonical
turns (role, text), which the template then joins into one text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"
# Openings of control strings in common chat templates, with any backslashes after the first character.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?SYS>>|/?INST\])"
ESCAPED = r"([<\[])(\\*)\\(\||/?s>|/?SYS>>|/?INST\])"
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """A record layout: an example with all its fields, and where the turns are.

    Either ``turns`` is the path of an array whose elements have the fields
    ``role`` and ``text``, or ``fields`` lists (role, path) for one turn each.
    """

    example: str
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    fields: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout('{"messages":[{"role":"","content":""}]}', "$.messages"),
    Layout('{"conversations":[{"from":"","value":""}]}', "$.conversations", "from", "value"),
    Layout('{"prompt":"","completion":""}', fields=(("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout('{"system":"","prompt":"","completion":""}',
           fields=(("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout('{"instruction":"","output":""}', fields=(("user", "$.instruction"), ("assistant", "$.output"))),
    Layout('{"instruction":"","input":"","output":""}',
           fields=(("user", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
)


def fingerprint(record: Column) -> Column:
    """Hash of a JSON record's nested field paths, whatever the values' types."""
    paths = F.regexp_replace(
        F.schema_of_variant(F.try_parse_json(record)), r"\b(STRING|VOID|BIGINT|DOUBLE|BOOLEAN|DECIMAL\([0-9,]+\))", "_")
    return F.xxhash64(paths)


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """array<struct<role, text>> of a record; null if no layout has its fingerprint."""
    parsed, found = F.try_parse_json(record), F.lit(None)
    known = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))

    def turn(role: Column, text: Column) -> Column:
        name = F.coalesce(role, F.lit(""))
        return F.struct(F.coalesce(known[name], name).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    def member(layout: Layout, entry: Column) -> Column:
        return turn(entry[layout.role], entry[layout.text])

    for layout in reversed(layouts):
        if layout.turns:
            members = F.try_variant_get(
                parsed, layout.turns, f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")
            turns = F.transform(members, partial(member, layout))
        else:
            turns = F.array(*(turn(F.lit(role), F.try_variant_get(parsed, path, "string"))
                              for role, path in layout.fields))
        found = F.when(fingerprint(record) == fingerprint(F.lit(layout.example)), turns).otherwise(found)
    return found


def escape(text: Column) -> Column:
    """Control strings get one more backslash after their first character."""
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, ESCAPED, r"$1$2$3")


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` (with a JSON ``record``) plus formatted and mask.

    Each turn is ``<|role|>``, a new line, the escaped text and ``<|end|>`` with a
    new line. ``mask`` has one entry per turn: the characters of its head and of
    its text, and whether the text counts towards the loss (assistant turns).
    A null or unreadable record, or one of unknown layout, has null in both; a
    record without turns has an empty text. Null texts and roles are empty.
    """
    turns = F.transform(canonical_turns(F.col("record"), layouts), lambda t: F.struct(
        F.concat(F.lit(OPEN), escape(t["role"]), F.lit(CLOSE)).alias("head"),
        escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")))
    return (records.withColumn("_turns", turns)
            .withColumn("formatted", F.array_join(F.transform(
                "_turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), ""))
            .withColumn("mask", F.transform("_turns", lambda t: F.struct(
                F.length(t["head"]).alias("head"), F.length(t["text"]).alias("text"), t["loss"].alias("loss"))))
            .drop("_turns"))


def read_back(formatted: Column, mask: Column) -> Column:
    """array<struct<role, text, loss>> from a formatted text and its mask, unescaped."""
    parts = F.split(formatted, r"<\|end\|>\n")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.zip_with(turns, mask, lambda turn, run: F.struct(
        unescape(F.substring(turn, F.lit(len(OPEN) + 1), run["head"] - len(OPEN + CLOSE))).alias("role"),
        unescape(F.substring(turn, run["head"] + 1, run["text"])).alias("text"), run["loss"].alias("loss")))
