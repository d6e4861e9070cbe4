"""Bring chat data of several layouts into one template, with a mask for the loss.

A table's layout is recognized by a fingerprint of its nested field paths,
which selects a declarative mapping to canonical turns. DataFrame functions do
all of the work.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

OPEN, CLOSE = "<turn>", "</turn>\n"
LEARNED_ROLE = "assistant"


class Layout(NamedTuple):
    """Where a layout keeps its turns.

    ``rows``: order, role and text columns of a table with a row per turn.
    ``items``: an array's name and its role and text fields.
    ``fields``: a row's text columns in turn order, each with its role; empty ones are no turns.
    """

    paths: tuple[str, ...]
    rows: tuple[str, str, str] | None = None
    items: tuple[str, str, str] | None = None
    fields: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("role", "text", "turn"), rows=("turn", "role", "text")),
    Layout(("messages[].content", "messages[].role"), items=("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), items=("conversations", "from", "value"), roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(("instruction", "input", "output"), fields=(("instruction", "user"), ("input", "user"), ("output", "assistant"))),
    Layout(("instruction", "output"), fields=(("instruction", "user"), ("output", "assistant"))),
    Layout(("prompt", "response"), fields=(("prompt", "user"), ("response", "assistant"))),
    Layout(("completion", "prompt"), fields=(("prompt", "user"), ("completion", "assistant"))),
)


def field_paths(kind: DataType, above: str = "") -> list[str]:
    """Paths of all leaf fields, with [] for an array's elements."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, above + "[]")
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{above}.{f.name}" if above else f.name)]
    return [above]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def layout_of(schema: StructType) -> Layout:
    """The layout whose fingerprint the schema's paths give; other columns don't matter.

    If several do, the one with the most paths counts, then the first in LAYOUTS.
    """
    given = field_paths(schema)
    fitting = [layout for layout in LAYOUTS if fingerprint([p for p in given if p in layout.paths]) == fingerprint(layout.paths)]
    if not fitting:
        raise ValueError(f"no chat layout has the fields {', '.join(given)}; give one as layout=")
    return max(fitting, key=lambda layout: len(layout.paths))


def escaped(text: Column) -> Column:
    """Text in which no turn marker can occur: each backslash and marker start gets a code."""
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    return F.replace(F.replace(text, F.lit("</turn"), F.lit("\\c")), F.lit("<turn"), F.lit("\\o"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    text = F.replace(F.replace(text, F.lit("\\o"), F.lit("<turn")), F.lit("\\c"), F.lit("</turn"))
    return F.replace(text, F.lit("\\b"), F.lit("\\"))


def _escaped_role(role: Column) -> Column:
    return F.replace(escaped(role), F.lit("\n"), F.lit("\\n"))


def _unescaped_role(role: Column) -> Column:
    return unescaped(F.replace(role, F.lit("\\n"), F.lit("\n")))


def canonical_turns(chats: DataFrame, key: str = "conv_id", layout: Layout | None = None) -> DataFrame:
    """Conversations as (key, turns), each turn a role and a text.

    Tables with a row per turn are grouped by ``key`` and ordered by turn, then
    by role and text; a null turn number comes first. Null roles and texts are
    empty; in layouts with a column per turn, an empty one is no turn. Repeated
    rows are repeated turns, or conversations where a row is one.
    """
    layout = layout or layout_of(chats.schema)

    def turn(role: Column, text: Column) -> Column:
        named = F.coalesce(role.cast("string"), F.lit(""))
        for old, new in layout.roles:
            named = F.when(role == old, new).otherwise(named)
        return F.struct(named.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))

    if layout.rows:
        order, role, text = (F.col(c) for c in layout.rows)
        each = chats.select(F.col(key), order.alias("place"), turn(role, text).alias("turn"))
        sorted_turns = F.array_sort(F.collect_list(F.struct("place", "turn")))
        return each.groupBy(key).agg(sorted_turns.alias("turns")).select(key, F.col("turns.turn").alias("turns"))
    if layout.items:
        name, role, text = layout.items
        turns = F.transform(F.filter(F.coalesce(F.col(name), F.array()), lambda x: x.isNotNull()), lambda x: turn(x[role], x[text]))
    else:
        turns = F.filter(F.array(*[turn(F.lit(role), F.col(c)) for c, role in layout.fields]), lambda t: t["text"] != "")
    return chats.select(key, turns.alias("turns"))


def format_chats(chats: DataFrame, key: str = "conv_id", layout: Layout | None = None) -> DataFrame:
    """Format every conversation: (key, formatted, loss_mask).

    The mask has an entry for each turn, in order: how many code points of its
    part of the string come before the text to learn, are that text, and come
    after it. Only assistant texts are learned; the rest has a length of 0.
    """
    turns = canonical_turns(chats, key, layout)
    role, text = (lambda t: _escaped_role(t["role"])), (lambda t: escaped(t["text"]))
    parts = F.transform("turns", lambda t: F.concat(F.lit(OPEN), role(t), F.lit("\n"), text(t), F.lit(CLOSE)))

    def mask(t: Column) -> Column:
        front, length = F.length(role(t)) + len(OPEN) + 1, F.length(text(t))
        learned = t["role"] == LEARNED_ROLE
        before = F.when(learned, front).otherwise(front + length + len(CLOSE))
        return F.struct(before.alias("before"), F.when(learned, length).otherwise(0).alias("learned"), F.when(learned, len(CLOSE)).otherwise(0).alias("after"))

    return turns.select(key, F.array_join(parts, "").alias("formatted"), F.transform("turns", mask).alias("loss_mask"))


def _parts(formatted: Column) -> Column:
    """Each turn's part of a formatted string, without its end marker."""
    pieces = F.split(formatted, CLOSE, -1)
    return F.slice(pieces, F.lit(1), F.size(pieces) - 1)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string, as they were before formatting."""

    def turn(part: Column) -> Column:
        end = F.locate("\n", part)
        role = F.substring(part, F.lit(len(OPEN) + 1), end - len(OPEN) - 1)
        return F.struct(_unescaped_role(role).alias("role"), unescaped(F.substring(part, end + 1, F.length(part))).alias("text"))

    return F.transform(_parts(formatted), turn)


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """The original texts under the loss mask, one after the other."""
    texts = F.zip_with(_parts(formatted), loss_mask, lambda part, m: unescaped(F.substring(part, m["before"] + 1, m["learned"])))
    return F.array_join(texts, "")


def chat_digests(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format conversations and digest what can be read back from the strings.

    Returns the key, n_turns, turns_sha256 (role, newline, text, newline for
    each turn), loss_chars and loss_sha256 (the texts under the loss mask) and
    formatted_chars.
    """
    made = format_chats(chats, key)
    turns, learned = read_turns(F.col("formatted")), read_learned(F.col("formatted"), F.col("loss_mask"))
    read = made.select(key, "formatted", turns.alias("turns"), learned.alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
