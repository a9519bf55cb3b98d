"""Bring chats of many layouts into one training format.

Sources store chats differently: a prompt with its answer, an instruction with an input, a
list of messages under one name or another.  The layout of a record is recognised by its
fingerprint, a hash over the sorted paths of its nested fields, and the fingerprint selects
a mapping.  Mappings are data, not code: they say where turns stand and who speaks.

Canonical turns are then written with control strings between them.  Control strings inside
a text are escaped, so a text can't fake a turn, and a formatted chat can be read back
exactly.  Spans of the assistant's texts tell training which characters to learn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

TURNS = "array<struct<role: string, text: string>>"
#: Spark's JSON functions give up on longer strings unless told otherwise.
_STRING_LIMIT = 20_000_000
#: Bytes that a variant value can hold.
_VARIANT_LIMIT = 128 << 20


@dataclass(frozen=True)
class Messages:
    """Turns stand in a list; ``role`` and ``text`` are field names of its entries."""

    path: str
    role: str
    text: str


@dataclass(frozen=True)
class Fields:
    """Each turn is a field of its own: (role, field) in speaking order."""

    turns: tuple[tuple[str, str], ...]


#: Nested field paths of a layout, with ``[]`` for the entries of a list, and its mapping.
LAYOUTS: dict[tuple[str, ...], Messages | Fields] = {
    ("messages", "messages[]", "messages[].content", "messages[].role"): Messages("messages", "role", "content"),
    ("conversations", "conversations[]", "conversations[].from", "conversations[].value"): Messages("conversations", "from", "value"),
    ("turns", "turns[]", "turns[].role", "turns[].text"): Messages("turns", "role", "text"),
    ("completion", "prompt"): Fields((("user", "prompt"), ("assistant", "completion"))),
    ("prompt", "response"): Fields((("user", "prompt"), ("assistant", "response"))),
    ("prompt", "response", "system"): Fields((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    ("instruction", "output"): Fields((("user", "instruction"), ("assistant", "output"))),
    ("input", "instruction", "output"): Fields((("user", "instruction"), ("user", "input"), ("assistant", "output"))),
}


def _paths(schema: Column) -> Column:
    """Sorted field paths of a record, from the schema text of its variant value.

    A schema text names nested fields in full, such as ``OBJECT<a: ARRAY<OBJECT<b: STRING>>>``;
    kinds of plain values are left out, as a missing text must not change the layout.
    """
    plain = F.regexp_replace(schema, r": (STRING|VOID|VARIANT|BIGINT|BOOLEAN|DOUBLE|DECIMAL\([0-9,]+\))", "")
    return F.regexp_replace(plain, r"ARRAY<(VOID|VARIANT)>", "ARRAY<>")


def _schema_text(paths: tuple[str, ...]) -> str:
    """How :func:`_paths` shows a layout."""

    def show(prefix: str) -> str:
        names = sorted({p[len(prefix) :].split(".")[0] for p in paths if p.startswith(prefix) and p != prefix})
        fields = []
        for name in names:
            if name.endswith("[]"):
                continue
            listed = f"{prefix}{name}[]"
            fields.append(f"{name}: ARRAY<{show(listed + '.')}>" if listed in paths else name)
        return f"OBJECT<{', '.join(fields)}>"

    return show("")


def _parsed(record: Column) -> Column:
    """The variant value of a JSON text, NULL if it is broken."""
    value, size = F.try_parse_json(record), F.octet_length(record)
    long = F.from_json(record, "variant", {"maxStringLen": str((1 << 31) - 1)})
    too_large = F.raise_error(F.concat(F.lit("a chat can't be read from JSON of this many bytes: "), size.cast("string"))).cast("variant")
    return F.when(value.isNotNull() | (size <= _STRING_LIMIT), value).when(size <= _VARIANT_LIMIT, long).otherwise(F.when(record.isNotNull(), too_large))


def canonical_turns(chats: DataFrame, record_col: str, layouts: dict[tuple[str, ...], Messages | Fields] = LAYOUTS) -> DataFrame:
    """``chats`` with its records replaced by ``turns``, an array of (role, text), and ``layout``.

    Records are JSON texts, or arrays of structs with a role and a text, in any order and of any
    size.  ``layout`` is the fingerprint.  A record of an unknown layout, a broken or a
    NULL one has NULL ``turns``, so the caller can count and keep them.  A NULL role or text
    is empty.  A JSON text too large to be read (128 MB) is an error.
    """
    names = [c for c in chats.columns if c != record_col]
    filled = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    if isinstance(chats.schema[record_col].dataType, ArrayType):
        layout = F.xxhash64(F.lit(_schema_text(("turns", "turns[]", "turns[].role", "turns[].text"))))
        given = F.transform(chats[record_col], lambda t: filled(t["role"].cast("string"), t["text"].cast("string")))
        return chats.select(*[chats[c] for c in names], given.cast(TURNS).alias("turns"), layout.alias("layout"))
    value = _parsed(chats[record_col])
    read = chats.select(*[chats[c] for c in names], value.alias("_record")).withColumn("layout", F.xxhash64(_paths(F.schema_of_variant("_record"))))
    said = lambda role, text: lambda entry: filled(entry[role], entry[text])
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in layouts.items():
        if isinstance(mapping, Messages):
            entries = F.try_variant_get("_record", f"$.{mapping.path}", f"array<struct<`{mapping.role}`: string, `{mapping.text}`: string>>")
            own = F.transform(entries, said(mapping.role, mapping.text))
        else:
            own = F.array(*[filled(F.lit(role), F.try_variant_get("_record", f"$.{field}", "string")) for role, field in mapping.turns])
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(_schema_text(paths))), own).otherwise(turns)
    return read.select(*names, turns.alias("turns"), "layout")


# The written format.  Each turn is its opening, its text and its closing; other roles are
# named in their opening.
_OPEN = {"user": "[INST] ", "assistant": "[ANSWER] "}
_CLOSE = {"user": " [/INST]\n", "assistant": "</s>\n"}
_OTHER_CLOSE = " [/ROLE]\n"
_CONTROL = r"(INST\]|/INST\]|ANSWER\]|ROLE |ROLE\]|/ROLE\]|/s>|s>)"
# A control string is defused by a backslash after its bracket; one that has backslashes there
# already gets one more, so taking one away always gives the text back.
_TO_ESCAPE = re.compile(r"([\[<])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([\[<])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]\n|\[ANSWER\] (?P<assistant>.*?)</s>\n|\[ROLE (?P<role>\d+) (?P<rest>.*?) \[/ROLE\]\n", re.S)


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def write_chat(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted chat and the spans (from, to) of the assistant's texts, in characters."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        body = escape(text)
        if role in _OPEN:
            opening, closing = _OPEN[role], _CLOSE[role]
        else:
            name = escape(role)
            opening, closing = f"[ROLE {len(name)} {name} ", _OTHER_CLOSE
        if role == "assistant":
            spans.append((at + len(opening), at + len(opening) + len(body)))
        parts += (opening, body, closing)
        at += len(opening) + len(body) + len(closing)
    return "".join(parts), spans


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted chat."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn begins at character {at}")
        if found["role"] is None:
            role = "user" if found["user"] is not None else "assistant"
            turns.append((role, unescape(found[role])))
        else:
            size = int(found["role"])
            turns.append((unescape(found["rest"][:size]), unescape(found["rest"][size + 1 :])))
        at = found.end()
    return turns


def format_chats(chats: DataFrame, id_col: str) -> DataFrame:
    """``turns`` of each row as (id, ``formatted``, ``loss_spans``), both NULL for NULL turns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chats = (turns.as_py() for turns in batch.column("turns"))
            written = [(None, None) if turns is None else write_chat([(t["role"] or "", t["text"] or "") for t in turns]) for turns in chats]
            spans = [own and [{"from": a, "to": b} for a, b in own] for _, own in written]
            kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([text for text, _ in written], pa.string()), pa.array(spans, kind)], names=["id", "formatted", "loss_spans"])

    rows = chats.select(chats[id_col].cast("long").alias("id"), "turns")
    out = rows.mapInArrow(run, "id long, formatted string, loss_spans array<struct<from: long, to: long>>")
    return out.withColumnRenamed("id", id_col)


def read_formatted_chats(formatted: DataFrame, id_col: str) -> DataFrame:
    """Reads back (id, ``turns``, ``loss_text``, ``formatted_chars``).

    ``loss_text`` is all text under the loss spans, unescaped.  A NULL chat stays NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, losses = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                if text is None:
                    turns.append(None)
                    losses.append(None)
                    continue
                turns.append([{"role": role, "text": said} for role, said in read_chat(text)])
                losses.append("".join(unescape(text[s["from"] : s["to"]]) for s in spans))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(turns, kind), pa.array(losses, pa.string()), batch.column("chars")], names=["id", "turns", "loss_text", "formatted_chars"])

    rows = formatted.select(formatted[id_col].alias("id"), "formatted", "loss_spans", F.char_length("formatted").cast("long").alias("chars"))
    return rows.mapInArrow(run, f"id long, turns {TURNS}, loss_text string, formatted_chars long").withColumnRenamed("id", id_col)


def chats_from_rows(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Rows by turn (id, turn, role, text) as one record for each chat: (id, ``record``: its turns).

    Turns are put in order of their number, NULL first, then of role and text.  A chat is one
    training example and is held whole by one task.
    """
    entry = F.struct(
        F.col("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    ordered = F.array_sort(F.collect_list(entry))
    turns = F.transform(ordered, lambda e: F.struct(e["role"].alias("role"), e["text"].alias("text")))
    return rows.groupBy(id_col).agg(turns.alias("record"))
