"""Conversations formatted as training windows of a token budget.

Running sums of the turns' token counts choose where a window ends, always between turns.
Each later window repeats the system turn and a limited history of the turns before it.
The loss mask covers the texts of assistant turns, each in the one window where it is new;
repeated turns are never targets.

A turn reads ``<s>[INST]role[/INST]text</s>``. Where a role or text itself holds one of these
control strings, a backslash is put behind the first character of it, and backslashes are
doubled, so :func:`unescape` gives the original back.

Defined cases: a null role or text is an empty one; rows with a null ``conv_id`` form one
conversation; rows of the same turn number are ordered by role and text, repeated rows stay;
a turn longer than the budget has a window of its own, above the budget; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollflow.llm.tokens import word_ids
from enrollflow.session import ship_package

CONTROL_START = re.compile(r"\\|<(?=/?s>)|\[(?=/?INST\])")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
WINDOWS = """conv_id long, window long, text string, loss_spans array<struct<start: long, end: long>>,
    n_repeated long, n_turns long, n_tokens long"""
WINDOW_TYPE = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("window", pa.int64()),
        ("text", pa.string()),
        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("n_repeated", pa.int64()),
        ("n_turns", pa.int64()),
        ("n_tokens", pa.int64()),
    ]
)


def escape(text: str) -> str:
    return CONTROL_START.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_turns(window: str) -> list[tuple[str, str]]:
    """Roles and texts of a window's turns, as they were."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(window)]


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def in_batches(found: Iterator[dict], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in found:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def windows_of(turns: Iterator[dict], count, budget: int, history: int) -> Iterator[dict]:
    """Windows of one conversation; holds no more than a window and its history at a time."""
    system, recent = None, deque()
    window, repeated, fresh, total = 0, [], [], 0

    def made() -> dict:
        at, spans, parts = 0, [], []
        for i, (role, text, _) in enumerate([*repeated, *fresh]):
            parts += [head := f"<s>[INST]{role}[/INST]", text, "</s>"]
            if i >= len(repeated) and role == "assistant":
                spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
            at += len(head) + len(text) + 4
        return {"window": window, "text": "".join(parts), "loss_spans": spans, "n_repeated": len(repeated),
                "n_turns": len(fresh), "n_tokens": total}

    for row in turns:
        role, text = escape(row["role"] or ""), escape(row["text"] or "")
        turn = (role, text, count(f"<s>[INST]{role}[/INST]{text}</s>"))
        if fresh and total + turn[2] > budget:
            yield made() | {"conv_id": row["conv_id"]}
            room = min(history, budget - turn[2] - (system[2] if system else 0))
            repeated = []
            for earlier in reversed(recent):
                if earlier[2] > room:
                    break
                room -= earlier[2]
                repeated.insert(0, earlier)
            repeated = [system, *repeated] if system else repeated
            window, fresh, total = window + 1, [], sum(t[2] for t in repeated)
        if role == "system" and not (system or recent):
            system = turn
        else:
            recent.append(turn)
            while len(recent) > 1 and sum(t[2] for t in recent) - recent[0][2] >= history:
                recent.popleft()
        fresh.append(turn)
        total += turn[2]
    yield made() | {"conv_id": row["conv_id"]}


def format_conversations(turns: DataFrame, tokenizer_path: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of all conversations.

    Columns: ``conv_id``, ``window`` (from 0), ``text``, ``loss_spans`` (code points of the text),
    ``n_repeated`` (turns in front that an earlier window had), ``n_turns`` (new ones), ``n_tokens``.
    """
    ship_package(turns.sparkSession)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer_path)
        by_conversation = groupby(rows(batches), key=lambda r: r["conv_id"])
        found = (
            w for _, own in by_conversation for w in windows_of(own, lambda t: len(encoder.ids(t)) // 4, budget, history)
        )
        yield from in_batches(found, WINDOW_TYPE)

    ordered = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(windows, WINDOWS)
