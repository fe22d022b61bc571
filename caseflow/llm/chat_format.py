"""Turn chat records of different layouts into canonical turns, and turns into training text.

The nested field paths of a record are its schema. Their hash selects a declarative mapping,
which says where the record holds its turns, their roles and texts. Turns are written with
markers around each; strings in a text that look like a marker are escaped, so that a reader
gets back exactly the turns that went in.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.session import ship_package

ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
#: Field for a record that Spark's JSON reader refuses.
UNREAD = "_unread"


@dataclass(frozen=True)
class Layout:
    """Where a record holds its turns.

    ``fields`` are the record's paths. ``each`` is the list that holds a turn per element, with
    its role and text in ``role`` and ``text``. Without ``each`` these are fields of the record,
    or ``parts`` names a field for each turn, with the turn's role.
    """

    fields: tuple[str, ...]
    role: str = ""
    text: str = ""
    each: str = ""
    parts: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("role", "content"), role="role", text="content"),
    Layout(("from", "value"), role="from", text="value"),
    Layout(("messages", "messages[].role", "messages[].content"), each="messages", role="role", text="content"),
    Layout(("messages",), each="messages", role="role", text="content"),
    Layout(("conversations", "conversations[].from", "conversations[].value"), each="conversations", role="from", text="value"),
    Layout(("conversations",), each="conversations", role="from", text="value"),
    Layout(("prompt", "completion"), parts=(("user", "prompt"), ("assistant", "completion"))),
    Layout(("prompt", "response"), parts=(("user", "prompt"), ("assistant", "response"))),
    Layout(("instruction", "output"), parts=(("user", "instruction"), ("assistant", "output"))),
    Layout(("system", "instruction", "output"), parts=(("system", "system"), ("user", "instruction"), ("assistant", "output"))),
)


def with_fingerprint(records: DataFrame) -> DataFrame:
    """Add ``fingerprint``, the hash of the field paths of the JSON in ``record``; null if it isn't valid JSON."""
    ship_package(records.sparkSession)
    return records.withColumn("fingerprint", F.pandas_udf(_fingerprints, "string")("record"))


def _fingerprints(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in parts:
        yield part.map(_fingerprint)


def _fingerprint(record: str | None) -> str | None:
    try:
        return fingerprint(field_paths(json.loads(record or "")))
    except ValueError:
        return None


def fingerprint(paths: Iterable[str]) -> str:
    return sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def field_paths(value: object, above: str = "") -> Iterator[str]:
    """The path of each field in parsed JSON, such as ``messages[].role``."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield above + name
            yield from field_paths(inner, f"{above}{name}.")
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{above[:-1]}[].")


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``part``, ``role`` and ``text``.

    ``records`` has ``conv_id``, ``turn`` (the record's place in the conversation) and ``record``
    (JSON). ``part`` numbers the turns of one record. Missing roles and texts become empty
    strings, and an empty list of turns gives no row. A record that can't be read as JSON or has an unknown schema gives one row whose
    ``role`` is null and whose ``text`` is the record itself, so that it can be looked at.
    """
    whole = F.array(F.struct(F.lit(None).cast("string").alias("role"), F.coalesce("record", F.lit("")).alias("text")))
    turns = whole
    for layout in layouts:
        found = F.when(F.col("parsed").isNotNull(), _turns(layout, _from_variant)).otherwise(_turns_of_text(layout))
        turns = F.when(F.col("fingerprint") == fingerprint(layout.fields), F.coalesce(found, whole)).otherwise(turns)
    found = with_fingerprint(records).withColumn("parsed", F.try_parse_json("record")).select("conv_id", "turn", F.posexplode(turns).alias("part", "_turn"))
    return found.select("conv_id", "turn", "part", "_turn.role", "_turn.text")


def _from_variant(path: str, kind: str) -> Column:
    return F.try_variant_get("parsed", f"$.{path}", kind)


def _turns_of_text(layout: Layout) -> Column:
    """The turns of a record that a variant can't hold, as it is too long or repeats a field; null if it can't be read."""
    kinds = {layout.each: _list_of_turns(layout)} if layout.each else dict.fromkeys([path for _, path in layout.parts] or [layout.role, layout.text], "string")
    schema = ", ".join(f"`{path}` {kind}" for path, kind in kinds.items())
    read = F.from_json("record", f"{schema}, {UNREAD} string", {"maxStringLen": str(2**31 - 1), "columnNameOfCorruptRecord": UNREAD})
    return F.when(read[UNREAD].isNull(), _turns(layout, lambda path, kind: read[path]))


def _list_of_turns(layout: Layout) -> str:
    return f"array<struct<`{layout.role}` string, `{layout.text}` string>>"


def _turns(layout: Layout, get: Callable[[str, str], Column]) -> Column:
    def turn(role: Column, text: Column) -> Column:
        role = F.coalesce(role, F.lit(""))
        known = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
        return F.struct(F.coalesce(F.try_element_at(known, role), role).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    if layout.each:
        return F.transform(get(layout.each, _list_of_turns(layout)), lambda x: turn(x[layout.role], x[layout.text]))
    if layout.parts:
        return F.array(*(turn(F.lit(role), get(path, "string")) for role, path in layout.parts))
    return F.array(turn(get(layout.role, "string"), get(layout.text, "string")))


def format_turns(turns: DataFrame) -> DataFrame:
    """Write each turn as training text.

    Adds ``piece`` and the part of it under the loss mask, from ``loss_start`` to ``loss_end``
    (exclusive): an assistant's text, nothing for others. A conversation's training text is its
    pieces in order of ``turn`` and ``part``. Between ``<`` and ``|`` of a marker-like string in a
    text goes a backslash, after any that are there. In roles, newlines and backslashes are escaped too.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("\\"), F.lit(r"\\")), F.lit("\n"), F.lit(r"\n"))
    role, text = _escaped(role), _escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))
    start = F.char_length(head)
    end = F.when(F.col("role") == "assistant", start + F.char_length(text)).otherwise(start)
    return turns.withColumns({"piece": F.concat(head, text, F.lit("<|im_end|>\n")), "loss_start": start, "loss_end": end})


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


PIECE = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_piece(piece: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = PIECE.fullmatch(piece).groups()
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Rows are sorted by conversation and place, and read as a stream, so that a long conversation
    needs no memory. Turns without a place come first; turns in one place are ordered by piece.
    """
    ship_package(pieces.sparkSession)
    kind = pieces.schema["conv_id"].dataType.simpleString()
    ordered = pieces.select("conv_id", "turn", "part", "piece", "loss_start", "loss_end").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "piece")
    return ordered.mapInArrow(_digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece", "loss_start", "loss_end")), strict=True))
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    done: list[tuple] = []
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        n, chars, loss_chars, whole, loss = 0, 0, 0, sha256(), sha256()
        for _, piece, start, end in turns:
            role, text = read_piece(piece)
            learned = unescape(piece[start:end])
            whole.update(f"{role}\n{text}\n".encode())
            loss.update(learned.encode())
            n, chars, loss_chars = n + 1, chars + len(piece), loss_chars + len(learned)
        done.append((conv_id, n, whole.hexdigest(), loss_chars, loss.hexdigest(), chars))
        if len(done) == 10_000:
            yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in done])
            done = []
    if done:
        yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in done])


def conversation_report(records: DataFrame) -> DataFrame:
    """Format all records and return a digest of each conversation, read back from the output."""
    return digest_conversations(format_turns(canonical_turns(records)))
