"""Chat records of many layouts as one training text with a loss mask.

Datasets store conversations as lists of messages, prompt and response pairs, or
instructions with an input. A record's layout is known by its fingerprint, a hash of
its nested field paths, which selects a declarative mapping to canonical turns. New
layouts need a mapping, not code. Turns are then written between control strings, and
the same strings inside a text are escaped so that the output can be read back exactly.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>"
ESCAPE = "\u241b"
#: What starts a control string in common chat templates: ``<|``, ``<s>``, ``</s>``, ``<<SYS>>``, ``[INST]`` and ``[/INST]``.
CONTROL = r"(<(?=\||/?s>|<?/?SYS>)|\[(?=/?INST\]))"


class Layout(NamedTuple):
    """``shape`` names the nested fields of a record in order, ``turns`` an SQL expression over ``record`` (JSON) giving ``role, text``."""

    shape: str
    turns: str


def message_list(field: str, role: str, text: str) -> Layout:
    """A list of messages under ``field``, each with its ``role`` and ``text``."""
    parsed = f"from_json(record, 'struct<`{field}`:array<struct<`{role}`:string,`{text}`:string>>>').`{field}`"
    return Layout(f"OBJECT<{field}: ARRAY<OBJECT<{', '.join(sorted((role, text)))}>>>",
                  f"transform({parsed}, m -> struct(m.`{role}` as role, m.`{text}` as text))")


def single_exchange(question: tuple[str, ...], answer: str) -> Layout:
    """One question, whose parts are joined by an empty line, and its answer."""
    parsed = f"from_json(record, 'struct<{','.join(f'`{x}`:string' for x in (*question, answer))}>')"
    asked = f"concat_ws('\\n\\n', {', '.join(f'{parsed}.`{x}`' for x in question)})"
    return Layout(f"OBJECT<{', '.join(sorted((*question, answer)))}>",
                  f"array(struct('user' as role, {asked} as text), struct('assistant' as role, {parsed}.`{answer}` as text))")


LAYOUTS = (
    message_list("messages", "role", "content"),
    message_list("conversations", "from", "value"),
    message_list("dialog", "speaker", "text"),
    single_exchange(("prompt",), "response"),
    single_exchange(("prompt",), "completion"),
    single_exchange(("question",), "answer"),
    single_exchange(("instruction",), "output"),
    single_exchange(("instruction", "input"), "output"),
)
#: Other names of the canonical roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(record: Column) -> Column:
    """Hash the nested field paths of a JSON record, whatever the order and types of its fields; null if it is no JSON."""
    shape = F.regexp_replace(F.schema_of_variant(F.try_parse_json(record)), r": (?!OBJECT|ARRAY)\w+(\([0-9, ]*\))?", "")
    return F.xxhash64(shape)


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a record in the column ``record``, by the mapping that its fingerprint selects; null for unknown layouts.

    Missing roles and texts are empty, and line breaks in a role become spaces.
    """
    known = F.col("fingerprint")
    turns = reduce(lambda rest, x: F.when(known == F.xxhash64(F.lit(x.shape)), F.expr(x.turns)).otherwise(rest), layouts, F.lit(None))
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    return F.transform(turns, lambda t: F.struct(
        F.translate(F.coalesce(F.get(F.array(names), F.lit(0))[t["role"]], t["role"], F.lit("")), "\n", " ").alias("role"),
        F.coalesce(t["text"], F.lit("")).alias("text")))


def escaped(text: Column) -> Column:
    """Put an escape sign into every control string, and double those that were there."""
    return F.regexp_replace(F.replace(text, F.lit(ESCAPE), F.lit(2 * ESCAPE)), CONTROL, "$1" + ESCAPE)


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`."""
    return F.regexp_replace(text, f"{ESCAPE}({ESCAPE}?)", "$1")


def format_chats(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to records of JSON text in any known layout.

    ``loss_spans`` holds ``start, length`` in code points for each assistant text, the part that a
    model learns. Both are null for null records and unknown layouts. Other columns stay.
    """
    kept = [c for c in records.columns if c not in ("formatted", "loss_spans")]
    base = records.select(F.struct(*kept).alias("kept"), F.col(record_col).alias("record"))
    turns = (base.withColumn("fingerprint", fingerprint(F.col("record")))
             .withColumn("turns", canonical_turns(F.col("record"))).select("kept", "turns"))
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), escaped(t["role"]), F.lit("\n")).alias("head"), escaped(t["text"]).alias("body"), (t["role"] == "assistant").alias("learnt")))
    spans = F.aggregate("pieces", F.expr("struct(0 as past, cast(array() as array<struct<start:int,length:int>>) as spans)"), lambda a, p: F.struct(
        (a["past"] + F.length(p["head"]) + F.length(p["body"]) + len(CLOSE) + 1).alias("past"),
        F.when(p["learnt"], F.array_append(a["spans"], F.struct((a["past"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))))
        .otherwise(a["spans"]).alias("spans")), lambda a: a["spans"])
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE + "\n"))), "")
    return turns.withColumn("pieces", pieces).select("kept.*", text.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, texts unescaped, as an array of ``role, text``."""
    parts = F.slice(F.split(formatted, OPEN.replace("|", r"\|")), 2, 1_000_000_000)
    return F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(p, "\n", 1)).alias("role"),
        unescaped(F.substring(p, F.instr(p, F.lit("\n")) + 1, F.length(p) - F.instr(p, F.lit("\n")) - len(CLOSE) - 1)).alias("text")))


def learnt_texts(formatted: Column, loss_spans: Column) -> Column:
    """The text under each span of the loss mask, unescaped."""
    return F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"])))
