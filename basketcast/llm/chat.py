"""Bring chat records of different layouts into one training format.

Records are JSON texts. The nested field names of a record, hashed, are its schema
fingerprint. A known fingerprint selects a mapping that turns the record into turns
of role and text: message lists, prompt with response, or instruction with input
and output. Turns are then written between control strings. Control strings that
occur inside texts are escaped so that reading the output gives the exact texts back.

Each formatted conversation is a list of segments; those marked `train` (texts of
the assistant) are what a model is trained to produce. Null texts and roles are
empty. Records that are not JSON or have an unknown layout get a null layout and no
turns, so callers can see and count them. Other columns are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
TRAINED_ROLE = "assistant"
SPEAKERS = {"human": "user", "gpt": "assistant", "system": "system"}


# All fields that a layout may have. Texts of any length are read.
RECORD = """
    messages array<struct<role: string, content: string>>, conversations array<struct<from: string, value: string>>,
    prompt string, response string, instruction string, input string, output string, _corrupt_record string
"""
JSON_OPTIONS = {"maxStringLen": str((1 << 31) - 1)}
# A text as the value of a field. Possessive, so that long texts need no stack.
TEXT_VALUE = r'(:\s*+)"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def field_paths(record: Column) -> Column:
    """The nested field names of a JSON text, types of values left out; null if it is not JSON.

    Texts are emptied first, as names are all that counts here and long texts don't fit a variant.
    """
    schema = F.schema_of_variant(F.try_parse_json(F.regexp_replace(record, TEXT_VALUE, '$1""')))
    return F.regexp_replace(F.regexp_replace(schema, r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9, ]*\))?", ""), "ARRAY<VOID>", "ARRAY<>")


def _turn(role: Column | str, text: Column) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _messages(record: Column) -> Column:
    return F.transform(record["messages"], lambda m: _turn(m["role"], m["content"]))


def _conversations(record: Column) -> Column:
    names = F.create_map(*(F.lit(x) for pair in SPEAKERS.items() for x in pair))
    return F.transform(record["conversations"], lambda m: _turn(F.coalesce(F.try_element_at(names, m["from"]), m["from"]), m["value"]))


def _prompt(record: Column) -> Column:
    return F.array(_turn("user", record["prompt"]), _turn("assistant", record["response"]))


def _instruction(record: Column) -> Column:
    return F.array(
        _turn("system", record["instruction"]), _turn("user", record["input"]), _turn("assistant", record["output"])
    )


# Layout, field names of its records, mapping to turns.
LAYOUTS: tuple[tuple[str, tuple[str, ...], Callable[[Column], Column]], ...] = (
    ("messages", ("OBJECT<messages: ARRAY<OBJECT<content, role>>>", "OBJECT<messages: ARRAY<>>"), _messages),
    ("conversations", ("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", "OBJECT<conversations: ARRAY<>>"), _conversations),
    ("prompt", ("OBJECT<prompt, response>",), _prompt),
    ("instruction", ("OBJECT<input, instruction, output>",), _instruction),
)


def escaped(text: Column) -> Column:
    """text with a backslash added to anything that could be taken for a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(records: DataFrame, column: str = "record") -> DataFrame:
    """records with `layout`, `formatted` and `segments` (text, train) in place of the JSON column."""
    parsed = records.withColumn("_record", F.from_json(column, RECORD, JSON_OPTIONS))
    prints = parsed.withColumn("_fingerprint", F.xxhash64(field_paths(F.col(column))))
    layout, turns = F.lit(None).cast("string"), F.array().cast("array<struct<role: string, text: string>>")
    for name, shapes, mapping in LAYOUTS:
        known = F.col("_fingerprint").isin([F.xxhash64(F.lit(shape)) for shape in shapes]) & F.col("_record._corrupt_record").isNull()
        layout = F.when(known, F.lit(name)).otherwise(layout)
        turns = F.when(known, F.coalesce(mapping(F.col("_record")), F.array())).otherwise(turns)
    segments = F.flatten(
        F.transform(
            "_turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit(START), escaped(t.role), F.lit(MESSAGE)).alias("text"), F.lit(False).alias("train")),
                F.struct(escaped(t.text).alias("text"), (t.role == TRAINED_ROLE).alias("train")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("train")),
            ),
        )
    )
    return (
        prints.withColumn("layout", layout)
        .withColumn("_turns", turns)
        .withColumn("segments", segments)
        .withColumn("formatted", F.array_join(F.col("segments.text"), ""))
        .drop(column, "_record", "_fingerprint", "_turns")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.split(formatted, r"<\|end\|>")
    turns = F.slice(pieces, 1, F.size(pieces) - 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescaped(F.substring_index(F.substring(t, len(START) + 1, 1 << 30), MESSAGE, 1)).alias("role"),
            unescaped(F.substring_index(t, MESSAGE, -1)).alias("text"),
        ),
    )


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.train), lambda s: unescaped(s.text)), "")


def chat_digests(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """What reading the formatted chats back gives: number and digest of turns, size and digest of trained text."""
    read = format_chats(records).withColumn("_turns", read_turns(F.col("formatted"))).withColumn("_loss", trained_text(F.col("segments")))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        key,
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
