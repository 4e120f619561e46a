"""Rebuild conversations from event logs and render them as training text with a loss mask.

A log holds what a chat service wrote: whole messages, streamed deltas, edits and regenerations. Logs are partitioned
by conversation and sorted by sequence, and each message is folded from its own events as they pass by, so a task
holds one message at a time however long a conversation is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Ids, in the order in which the log is folded.
ORDER = ("conv_id", "turn", "seq")
TURNS = "conv_id long, turn long, formatted string, loss_start long, loss_end long"
DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)
_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*){re.escape(END)}\n", re.S)
_ROWS = 1000


def escape(text: str) -> str:
    r"""Text in which no control string is left: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render_turn(role: str, text: str) -> tuple[str, int | None, int | None]:
    """A formatted turn, and where in it the loss applies: the text of an assistant's turn, nothing of others."""
    head = f"{START}{escape(role).replace('%', '%25').replace(chr(10), '%0A')}\n"
    body = escape(text)
    mask = (len(head), len(head) + len(body)) if role == "assistant" else (None, None)
    return f"{head}{body}{END}\n", *mask


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, body = _TURN.fullmatch(formatted).groups()
    return unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(body)


def fold(events: Iterable[tuple[str | None, str | None, str | None]]) -> tuple[str, str]:
    """Role and final text of one message from its events (kind, role, text) in order."""
    role, parts = "", []
    for kind, said_by, text in events:
        role = said_by or role
        if kind != "delta":  # a message, an edit or a regeneration replaces what was there
            parts.clear()
        parts.append(text or "")
    return role, "".join(parts)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, _ROWS).columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == _ROWS or size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, ddl.split(", "))])


def format_conversations(events: DataFrame) -> DataFrame:
    """Render a log of ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``.

    Kinds: ``message`` states a turn's text, ``delta`` adds to it, ``edit`` and ``regenerate`` replace it.

    Returns a row per turn, sorted by conversation and turn within each partition: ``formatted``, which joined in
    order is the conversation's text, and ``loss_start`` and ``loss_end``, the characters of it that count for the
    loss (null where none do). Role and text can be read back by ``read_turn``.

    A null text adds nothing, a null role leaves the role as it was (empty at first), and null ids and kinds are values
    of their own (a null kind replaces the text). Events that tie in every id are ordered by kind and text, and
    repeated events count each. An empty log gives no rows; other columns are not read.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = groupby(_rows(batches), key=itemgetter(0, 1))
        turns = ((*ids, *render_turn(*fold(event[3:] for event in log))) for ids, log in messages)
        return _batches(turns, _schema(TURNS))

    log = events.select(
        *(F.col(name).cast("long").alias(name) for name in ORDER), *(F.col(name) for name in ("kind", "role", "text"))
    )
    return log.repartition("conv_id").sortWithinPartitions(*ORDER, "kind", "text").mapInArrow(render, TURNS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    ``turns`` comes from ``format_conversations`` as it is: its order is relied upon. Returns counts of turns and
    characters, and SHA-256 digests of all roles and texts and of all text under the loss mask.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> Iterator[tuple]:
            for conv_id, turns in groupby(_rows(batches), key=itemgetter(0)):
                said, learned, n, chars, formatted_chars = sha256(), sha256(), 0, 0, 0
                for _, _, formatted, start, end in turns:
                    role, text = read_turn(formatted)
                    said.update(f"{role}\n{text}\n".encode())
                    masked = unescape(formatted[start:end]) if start is not None else ""
                    learned.update(masked.encode())
                    n, chars, formatted_chars = n + 1, chars + len(masked), formatted_chars + len(formatted)
                yield conv_id, n, said.hexdigest(), chars, learned.hexdigest(), formatted_chars

        return _batches(summed(), _schema(DIGESTS))

    return turns.mapInArrow(digest, DIGESTS)
