"""Format chat records of different layouts for training, and read them back.

A layout is recognised by its fingerprint, a hash of the sorted paths of its nested fields,
which selects a declarative mapping to canonical turns. Fields of no layout don't count. The template marks turns with
control strings. Where a text holds such a string itself, it is escaped reversibly, so a
turn can't end early or forge another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
_TURNS = "array<struct<role string, text string>>"

#: Field paths of each known layout, and the SQL expression that makes turns of it.
MAPPINGS = {
    ("messages[].content", "messages[].role"): "transform(messages, m -> struct(m.role AS role, m.content AS text))",
    ("conversations[].from", "conversations[].value"): (
        "transform(conversations, m -> struct("
        "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))"
    ),
    ("completion", "prompt"): "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))",
    ("input", "instruction", "output"): (
        "array(struct('system' AS role, instruction AS text), struct('user' AS role, input AS text), "
        "struct('assistant' AS role, output AS text))"
    ),
}


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields, with [] for array elements, sorted."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    if isinstance(schema, T.StructType):
        start = f"{prefix}." if prefix else ""
        return sorted(path for f in schema.fields for path in field_paths(f.dataType, start + f.name))
    return [prefix]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    """A short hash that layouts with the same field paths share, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def canonical_turns(records: DataFrame) -> DataFrame:
    """conv_id and turns of records in any known layout; conv_id and further fields aren't part of it.

    A layout that no mapping fits, or more than one, raises a ValueError that names its paths. Null texts, roles and
    lists of turns become empty ones.
    """
    paths = field_paths(records.drop("conv_id").schema)
    fitting = [turns for known, turns in MAPPINGS.items() if fingerprint([p for p in paths if p in known]) == fingerprint(known)]
    if len(fitting) != 1:
        raise ValueError(f"{'several mappings' if fitting else 'no mapping'} for a layout with the fields {', '.join(paths)}")
    filled = F.transform(
        F.coalesce(F.expr(fitting[0]).cast(_TURNS), F.array().cast(_TURNS)),
        lambda t: F.struct(F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")),
    )
    return records.select("conv_id", filled.alias("turns"))


def gather_messages(rows: DataFrame) -> DataFrame:
    """Turn rows (conv_id, turn, role, text) as one record of messages per conversation.

    Rows with equal turn numbers are ordered by role and text; repeated rows all stay.
    """
    held = F.sort_array(F.collect_list(F.struct("turn", "role", F.col("text").alias("content"))))
    return rows.groupBy("conv_id").agg(held.alias("held")).select(
        "conv_id", F.transform("held", lambda m: F.struct(m.role.alias("role"), m.content.alias("content"))).alias("messages")
    )


def escape(text: str) -> str:
    """The text without any '<|': one backslash more goes between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where the assistant's texts begin and end in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{quote(role, safe=' ')}\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, exactly as they went in."""
    turns = []
    for part in formatted.split(f"{END}\n")[:-1]:
        role, _, body = part.removeprefix(START).partition("\n")
        turns.append((unquote(role), unescape(body)))
    return turns


def format_chats(records: list[DataFrame]) -> DataFrame:
    """Format records of all given layouts: conv_id, formatted, loss_spans (start, end).

    The spans count characters and cover each assistant text, without its markers.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s in made], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array([t for t, _ in made], pa.string()), spans], ["conv_id", "formatted", "loss_spans"])

    turns = canonical_turns(records[0])
    for more in records[1:]:
        turns = turns.unionByName(canonical_turns(more))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(write, f"conv_id {id_type}, formatted string, loss_spans array<struct<start: long, end: long>>")


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read from the output itself.

    Returns conv_id, n_turns, turns_sha256 (role and text, a line break after each),
    loss_chars, loss_sha256 (all text under the loss spans, unescaped), formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = read_turns(formatted)
                content = "".join(f"{role}\n{text}\n" for role, text in turns)
                loss = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
                rows.append((len(turns), hashlib.sha256(content.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(formatted)))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(list(c), t) for c, t in zip(columns, types))], ["conv_id", *names])

    id_type = chats.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(read, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
