"""Chat records of many layouts as one training text with a loss mask.

Sources store conversations as prompt and response, as instruction, input and output, or as
lists of messages. The nested field paths that a record fills are hashed, and the fingerprint
selects a declarative mapping to canonical turns (role, text): the first layout whose fields are
all filled. Everything is a column expression: no Python runs on the rows.

A formatted turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Inside roles and texts every
``<|`` gets a backslash after the ``<`` (and every ``<\\|`` one more), so a text that quotes the
markers cannot end its turn, and reading takes the backslash out again.
"""

from __future__ import annotations

import hashlib
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


class Layout(NamedTuple):
    """Field paths a record fills, and the SQL that makes an array of (role, text) of them."""

    paths: tuple[str, ...]
    turns: str


def _pair(first: str, second: str) -> str:
    return (f"array(named_struct('role', 'user', 'text', {first}), "
            f"named_struct('role', 'assistant', 'text', {second}))")


_QUESTIONS = (
    (("input", "instruction"), "concat(instruction, '\\n\\n', input)"),
    (("instruction",), "instruction"),
    (("input", "prompt"), "concat(prompt, '\\n\\n', input)"),
    (("prompt",), "prompt"),
    (("input",), "input"),
)
_ANSWERS = ("response", "output", "completion")

#: In order of preference: lists hold whole conversations, and more fields more of the text.
LAYOUTS = (
    Layout(("turns[].role", "turns[].text"),
           "transform(turns, t -> named_struct('role', t.role, 'text', t.text))"),
    Layout(("messages[].content", "messages[].role"),
           "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout(("conversations[].from", "conversations[].value"),
           "transform(conversations, c -> named_struct('role', CASE c.from WHEN 'human' THEN 'user' "
           "WHEN 'gpt' THEN 'assistant' ELSE c.from END, 'text', c.value))"),
    *(Layout((*fields, answer), _pair(question, answer)) for fields, question in _QUESTIONS for answer in _ANSWERS),
)


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaves of a type, in order of name; ``[]`` marks a list."""
    if isinstance(kind, T.StructType):
        dot = f"{prefix}." if prefix else ""
        return sorted(p for f in kind.fields for p in field_paths(f.dataType, dot + f.name))
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _is_filled(field: T.StructField) -> Column:
    """Not null and no empty list."""
    column = F.col(f"`{field.name}`")
    return F.coalesce(F.size(column) > 0, F.lit(False)) if isinstance(field.dataType, T.ArrayType) else column.isNotNull()


def canonical_turns(records: DataFrame, id_col: str = "conv_id") -> Column:
    """Array of (role, text) by the layout of each record.

    Only fields that the record fills count, so one table may mix layouts; if several fit, the
    first of ``LAYOUTS`` is taken. A text in ``system`` comes first as a turn of its own, unless
    the turns hold it already. The result is null where a record fills fields but no layout
    fits, and empty where it fills none.
    """
    known = {path for layout in LAYOUTS for path in layout.paths}
    fields = sorted((f for f in records.schema.fields if f.name != id_col), key=lambda f: f.name)
    paths = {f.name: [p for p in field_paths(f.dataType, f.name) if p in known] for f in fields}
    useful = [f for f in fields if paths[f.name]]
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    choices: dict[str, int] = {}
    for count in range(1, len(useful) + 1):
        for some in combinations(useful, count):
            filled = tuple(p for f in some for p in paths[f.name])
            fitting = next((i for i, layout in enumerate(LAYOUTS) if set(layout.paths) <= set(filled)), None)
            if fitting is not None:
                choices[fingerprint(filled)] = fitting
    if choices:
        found = F.sha2(F.concat_ws("\n", *(F.when(_is_filled(f), F.lit("\n".join(paths[f.name]))) for f in useful)), 256)
        chosen = F.try_element_at(F.create_map(*(F.lit(x) for pair in choices.items() for x in pair)), found)
        for i in sorted(set(choices.values())):
            turns = F.when(chosen == i, F.expr(LAYOUTS[i].turns)).otherwise(turns)
    if any(f.name == "system" and isinstance(f.dataType, T.StringType) for f in fields):
        system = F.struct(F.lit("system").alias("role"), F.col("system").alias("text"))
        held = F.exists(turns, lambda t: t["role"].eqNullSafe("system") & t["text"].eqNullSafe(F.col("system")))
        turns = F.when((F.col("system") != "") & ~held, F.concat(F.array(system), turns)).otherwise(turns)
    nothing = F.lit(True)
    for field in fields:
        nothing = nothing & ~_is_filled(field)
    return F.when(nothing, F.array().cast("array<struct<role:string,text:string>>")).otherwise(turns)


def records_without_layout(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The rows of ``records`` that fill fields but fit no layout, all columns unchanged."""
    return records.where(canonical_turns(records, id_col).isNull())


def gather_turns(rows: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as one record per conversation with a list of turns.

    Turns are ordered by number, null first, then by role and text; repeated rows stay. Rows
    with a null ``conv_id`` form one conversation.
    """
    listed = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(listed.alias("turns"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(conv_id, segments): the formatted text in pieces, each with its place in the loss mask.

    The pieces (text, loss) joined are the training text; ``loss`` is true for texts of the
    assistant alone. A null role or text is empty. A record that fills no field has no pieces;
    where no layout fits, ``segments`` is null (see ``records_without_layout``).
    """
    def pieces(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        head = F.concat(F.lit(START), escaped(role), F.lit(SEPARATOR))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escaped(text).alias("text"), (role == LEARNED_ROLE).alias("loss")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    turns = records.select(F.col(id_col).alias("conv_id"), canonical_turns(records, id_col).alias("turns"))
    return turns.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted text."""
    def turn(part: Column) -> Column:
        fields = F.split(F.substring(part, len(START) + 1, 2**31 - 1), r"<\|im_sep\|>", -1)
        return F.struct(unescaped(F.get(fields, F.lit(0))).alias("role"),
                        unescaped(F.get(fields, F.lit(1))).alias("text"))

    parts = F.split(formatted, r"<\|im_end\|>", -1)
    return F.transform(F.filter(parts, lambda p: p != ""), turn)


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescaped(s["text"])), "")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given by turn and check the result by reading it back.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars): digests of role,
    line feed, text, line feed per turn, and of the text under the loss mask.
    """
    chats = format_chats(gather_turns(rows)).withColumn("formatted", formatted_text())
    read = chats.withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned_text())
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spelled.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
