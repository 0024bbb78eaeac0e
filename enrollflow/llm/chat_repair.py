"""Conversations brought into the order that training needs, with the fewest edits.

A repaired conversation has an optional system turn, then pairs of a user's and an assistant's turn. Turns can be
kept (free), given the role that fits (2) or deleted (3, the only choice for blank turns and repeats), and empty turns
can be inserted anywhere (2); a turn that breaks off costs 1 unless it is deleted. Of equally cheap repairs, the one
whose edits read first in alphabetical order is taken (D, I, K, R).

Edits are arcs of a lattice of places between turns and states of the order, and the cheapest repair is a
shortest path, found by an auction. Each node has a price, a lower bound of what remains to pay. A path grows
from a node along an arc that its price covers, or, where there is none, the price of its last node rises to the
least that an arc asks and the path gives up that node. Nodes are taken from the last turn backwards, so that a path ends as soon
as it reaches a settled price. Settled prices are exact, and the arcs that they cover are those of all cheapest
repairs, which a sweep from the first turn follows in alphabetical order.

Both sweeps read a conversation as a stream, so its length is not limited by memory. Defined cases: null roles and
texts count as empty; turns without a number come first; turns of one number stand in the order of their role and text;
conversations without turns that can stay become empty; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollflow.llm.chat import in_batches, rows
from enrollflow.session import ship_package

SPACES = " \t\n\x0b\x0c\r"
RETITLE, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STATES = range(4)
COMPLETE = {START, AFTER_ASSISTANT}
NEXT = {START: ("user", AFTER_USER), AFTER_SYSTEM: ("user", AFTER_USER), AFTER_USER: ("assistant", AFTER_ASSISTANT),
        AFTER_ASSISTANT: ("user", AFTER_USER)}  # the role that a state asks for, and the state after it
KEPT = {(START, "s"): AFTER_SYSTEM} | {(state, role[0]): after for state, (role, after) in NEXT.items()}


def arcs(state: int, turn: tuple[str, str] | None) -> list[tuple[str, int, int, bool]]:
    """Edits possible in a state before a turn (initial of its role, fault): label, cost, next state, turn used."""
    after = NEXT[state][1]
    found = [("I", INSERT, after, False)]
    if turn:
        initial, fault = turn
        found.append(("D", DELETE, state, True))
        if fault not in ("blank", "duplicate"):
            more = BROKEN_OFF if fault == "truncated" else 0
            found.append(("R", RETITLE + more, after, True))
            if (state, initial) in KEPT:
                found.append(("K", more, KEPT[state, initial], True))
    return sorted(found)


@cache
def settle(turn: tuple[str, str] | None, later: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Prices of the four states before a turn, given those after it, and the first of the cheapest ways on.

    A way is the edits up to the turn's own, then the state reached. ``turn`` is None at the end of a conversation,
    where ``later`` is the price of ending in each state.
    """
    out = {state: arcs(state, turn) for state in STATES}
    if turn is None:
        for state in COMPLETE:
            out[state].insert(0, ("", 0, state, True))
    price, settled = [0] * len(STATES), set()

    def asked(arc: tuple[str, int, int, bool]) -> int:
        return arc[1] + (later if arc[3] else price)[arc[2]]

    for origin in STATES:
        path = [origin]
        while path[-1] not in settled:
            last = path[-1]
            best = min(out[last], key=asked)
            if price[last] < asked(best):  # contraction
                price[last] = asked(best)
                if last != origin:
                    path.pop()
            elif best[3]:  # the price is covered by one after the turn, which is settled
                break
            else:  # extension
                path.append(best[2])
        settled.update(path)
    ways = []
    for state in STATES:
        way, used = "", False
        while not used:
            label, _, after, used = next(arc for arc in out[state] if price[state] == asked(arc))
            way, state = way + label, after
        ways.append(f"{way}{state}")
    return tuple(price), tuple(ways)


END_PRICES, END_WAYS = settle(None, (0,) * len(STATES))


def find_faults(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the conversation, ``initial`` of the role and first ``fault``:
    ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` (no full stop, ``!`` or ``?`` at the end) or null."""
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    said = F.trim(F.col("text"), F.lit(SPACES))
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    turns = turns.withColumn("copy", copies).withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order, "copy")))
    fault = F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.substring(said, -1, 1).isin(*".!?"), "truncated")
    return turns.select("conv_id", "place", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))


COUNTS = ("blank", "duplicate", "truncated", "illegal")
REPAIRED = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
REPAIRED_TYPE = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, REPAIRED.split(", "))])
ORDERLY = {"su", "ua", "au"}


def edits(turns: Iterator[dict]) -> Iterator[tuple[str, str | None]]:
    """The edits of one conversation in order, with the line that each gives."""
    state = START

    def inserted(n: int) -> Iterator[tuple[str, str]]:
        nonlocal state
        for _ in range(n):
            role, state = NEXT[state]
            yield "I", f"{role}:"

    for turn in turns:
        *inserts, edit, after = turn["ways"][state]
        yield from inserted(len(inserts))
        role = turn["role"] if edit == "K" else NEXT[state][0]
        yield edit, None if edit == "D" else f"{role}:{turn['text']}"
        state = int(after)
    yield from inserted(len(END_WAYS[state]) - 1)


def repaired(conv_id: int | None, turns: Iterator[dict]) -> dict:
    out = dict.fromkeys(COUNTS, 0) | {"conv_id": conv_id, "gaps": 0}

    def counted() -> Iterator[dict]:
        before, last = None, None
        for turn in turns:
            out.setdefault("cost", turn["cost"])
            if turn["fault"]:
                out[turn["fault"]] += 1
            if before is not None:
                out["illegal"] += before + turn["initial"] not in ORDERLY
                out["gaps"] += max(0, turn["turn"] - last - 1) if last is not None else 0
            before, last = turn["initial"], turn["turn"]
            yield turn

    audit, digest, end = [], hashlib.sha256(), ""
    for edit, line in edits(counted()):
        audit.append(edit)
        if line is not None:
            digest.update(f"{end}{line}".encode())
            end = "\n"
    return out | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: numbers of faults, the cheapest edits and a digest of what they give.

    Columns: ``conv_id``, ``gaps`` (numbers missing between the first and last turn), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles can't follow each other), ``cost``, ``audit`` (initials of the
    edits in order) and ``repaired_sha256`` (of the repaired turns as ``role:text`` lines).
    """
    ship_package(turns.sparkSession)
    found = find_faults(turns)
    names = "conv_id long, place int, turn long, role string, text string, initial string, fault string"

    def backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, prices = None, END_PRICES
        for batch in batches:
            ways, costs = [], []
            for conv_id, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault"))):
                if (conv_id,) != conversation:
                    conversation, prices = (conv_id,), END_PRICES
                least = min(prices)
                prices, way = settle((initial, fault), tuple(p - least for p in prices))
                prices = tuple(p + least for p in prices)
                ways.append(way)
                costs.append(prices[START])
            batch = batch.append_column("ways", pa.array(ways, pa.list_(pa.string())))
            yield batch.append_column("cost", pa.array(costs, pa.int64()))

    def forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(rows(batches), key=lambda r: r["conv_id"])
        yield from in_batches((repaired(conv_id, own) for conv_id, own in conversations), REPAIRED_TYPE)

    settled = found.sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(backwards, f"{names}, ways array<string>, cost long")
    return settled.sortWithinPartitions("conv_id", "place").mapInArrow(forwards, REPAIRED)
