"""Repair of damaged conversations: the cheapest edits after which roles take turns.

A repaired conversation is empty, or an optional system turn and then pairs of a user's and an assistant's turn. Turns can
be kept, given the other role or deleted, and empty ones can be inserted. A depth-first search looks for the edits: what the
rows still to come must cost at least, the best repair so far, and the best way known to each place cut off worse ones.

Conversations stream through their task in turn order. They are searched in blocks, of which only those without a final
decision are held, so one of any length needs little memory.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Generator, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: What an edit costs, and what it costs to leave a truncated turn in.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3
#: Turns that are searched at once, and rows that are returned at once.
BLOCK, ROWS = 32, 4096
#: From any point of a conversation, edits of this cost reach whatever another way through the block could reach.
DETOUR = 7

#: Where a conversation can stand: at its start, after a system, a user's or an assistant's turn. By role initial, the next
#: place; and the one role that may always follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}


class Turn(NamedTuple):
    turn: Any
    role: str
    text: str
    fault: str

    def sign(self) -> str:
        """The turn as the search sees it: ``-`` if it must go, else its role's initial, in capitals if truncated."""
        if self.fault in ("blank", "duplicate"):
            return "-"
        initial = self.role[:1] if self.role[:1] in FOLLOWS else "x"
        return initial.upper() if self.fault == "truncated" else initial


@lru_cache(1 << 16)
def search(starts: tuple[tuple[int, int], ...], signs: str, last: bool) -> list[tuple[int, tuple[int, int, str]]]:
    """The best edits of a block for every place that it can end in, as (place, (cost, number of the start, edits)).

    ``starts`` are places and costs so far, in the order of the edits that led there. The ``last`` block ends the conversation.
    """
    ahead = [0]
    for sign in reversed(signs):
        kept = COSTS["R"] * (sign in "xX") + TRUNCATED * sign.isupper()
        ahead.append(ahead[-1] + (COSTS["D"] if sign == "-" else min(COSTS["D"], kept)))
    ahead.reverse()
    known: dict[tuple[int, int], tuple[int, int, str]] = {}
    limit = math.inf
    stack = [((cost, i, ""), 0, place) for i, (place, cost) in enumerate(starts)][::-1]
    while stack:
        way, at, place = stack.pop()
        cost, i, edits = way
        if cost + ahead[at] > limit or ((at, place) in known and known[at, place] <= way):
            continue
        known[at, place] = way
        if at == len(signs):
            if not last:
                limit = min(limit, cost + DETOUR)
                continue
            if place in (START, ASSISTANT):
                limit = min(limit, cost)
                continue
        needed = FOLLOWS[NEXT[place][0]][place]
        stack.append(((cost + COSTS["I"], i, edits + "I"), at, needed))
        if at < len(signs):
            sign = signs[at]
            stack.append(((cost + COSTS["D"], i, edits + "D"), at + 1, place))
            if sign != "-":
                cost += TRUNCATED * sign.isupper()
                stack.append(((cost + COSTS["R"], i, edits + "R"), at + 1, needed))
                if place in FOLLOWS.get(sign.lower(), ()):
                    stack.append(((cost, i, edits + "K"), at + 1, FOLLOWS[sign.lower()][place]))
    ends = [(place, known[len(signs), place]) for place in NEXT if (len(signs), place) in known]
    if last:
        return [min((e for e in ends if e[0] in (START, ASSISTANT)), key=lambda e: e[1])]
    return sorted(ends, key=lambda e: e[1][1:])


def apply_edits(turns: list[Turn], edits: str, place: int) -> Generator[tuple[str, str, str], None, int]:
    """Every edit with the role and text that it leaves; returns where the conversation then stands."""
    left = iter(turns)
    for edit in edits:
        turn = Turn(None, "", "", "") if edit == "I" else next(left)
        role = turn.role if edit in "KD" else NEXT[place]
        yield edit, role, turn.text
        if edit != "D":
            place = FOLLOWS[role[0]][place]
    return place


def repair(turns: Iterable[Turn], block: int = BLOCK) -> Generator[tuple[str, str, str], None, int]:
    """The cheapest edits of a conversation, of equal ones those first in the alphabet; returns their cost."""
    ways: list[tuple[int, int, tuple[str, ...]]] = [(START, 0, ())]
    undecided: list[list[Turn]] = []
    place, last = START, False
    rows = iter(turns)
    ahead = next(rows, None)
    while not last:
        part: list[Turn] = []
        while ahead is not None and len(part) < block:
            part.append(ahead)
            ahead = next(rows, None)
        last = ahead is None
        undecided.append(part)
        least = min(cost for _, cost, _ in ways)
        found = search(tuple((p, cost - least) for p, cost, _ in ways), "".join(t.sign() for t in part), last)
        ways = [(p, least + cost, (*ways[i][2], edits)) for p, (cost, i, edits) in found]
        while undecided and len({edits[0] for *_, edits in ways}) == 1:
            place = yield from apply_edits(undecided.pop(0), ways[0][2][0], place)
            ways = [(p, cost, edits[1:]) for p, cost, edits in ways]
    return ways[0][1]


def with_faults(df: DataFrame, conversation: str, turn: str, role: str, text: str, ids: DataFrame | None) -> DataFrame:
    """Turns ``id, turn, role, text, fault``, each conversation in one partition and in order.

    A conversation of ``ids`` has one row more, whose fault is ``none``.
    """
    spaces = F.lit(" \t\n\x0b\x0c\r")
    kind = df.schema[conversation].dataType
    rows = df.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    rows = rows.withColumn("said", F.lit(True))
    if ids is not None:
        none = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text")]
        rows = rows.unionByName(ids.select(F.col(conversation).cast(kind).alias("id"), *none, F.lit(False).alias("said")))
    same = Window.partitionBy("id", "said", "role", "text").orderBy(F.asc_nulls_first("turn"))
    end = F.rtrim("text", spaces)
    fault = (
        F.when(~F.col("said"), "none").when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    )
    return rows.repartition("id").select("id", "turn", "role", "text", fault.alias("fault")).sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, Iterator[Turn]]]:
    """Ids with their turns, in the order of the rows."""
    rows = (row for batch in batches for at in range(0, batch.num_rows, ROWS) for row in zip(*(c.to_pylist() for c in batch.slice(at, ROWS).columns), strict=True))
    for id, turns in groupby(rows, key=lambda row: row[0]):
        yield id, (Turn(*row[1:]) for row in turns if row[4] != "none")


def repaired_turns(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of all repaired conversations: ``conversation, place, edit, role, text``.

    ``place`` counts from 1, ``edit`` is K for a kept, R for a re-roled and I for an inserted, empty turn. Turns count in order
    of ``turn``, nulls first; equal ones by role and text. Null roles and texts count as one space. Blank turns and those that
    repeat an earlier role and text are always deleted, as are turns of other roles where that is cheaper.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
        for id, turns in conversations(batches):
            place = 0
            for edit, who, said in repair(turns):
                if edit != "D":
                    place += 1
                    rows.append((id, place, edit, who, said))
                    size += 1
                if size >= ROWS:
                    yield pack()
                    rows, size = [], 0
        if rows:
            yield pack()

    rows = with_faults(df, conversation, turn, role, text, None)
    id = rows.schema["id"].dataType.simpleString()
    names, types = ["id", "place", "edit", "role", "text"], [None, pa.int64(), pa.string(), pa.string(), pa.string()]
    return rows.mapInArrow(run, f"id {id}, place long, edit string, role string, text string").withColumnRenamed("id", conversation)


FIGURES = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long", "cost": "long", "audit": "string", "repaired_sha256": "string"}


def repair_report(
    df: DataFrame, ids: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, and the cost, the edits and a digest of its repair.

    ``gaps`` are turn numbers missing between the first and the last, ``illegal`` neighbouring turns whose roles may not follow
    each other. ``audit`` has a letter per edit (Keep, Rerole, Delete, Insert), ``repaired_sha256`` is taken over the lines
    ``role:text`` of the repaired turns. ``ids`` lists conversations that get a row, of zeros, even if none of their turns is
    left. Else turns count as in ``repaired_turns``.
    """

    def judge(turns: Iterator[Turn]) -> tuple:
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        seen: dict[str, Any] = {"first": None, "last": None, "numbers": 0, "illegal": 0, "initial": None}

        def counted() -> Iterator[Turn]:
            for t in turns:
                if t.fault:
                    faults[t.fault] += 1
                if t.turn is not None and t.turn != seen["last"]:
                    seen["first"] = t.turn if seen["first"] is None else seen["first"]
                    seen["last"], seen["numbers"] = t.turn, seen["numbers"] + 1
                if seen["initial"] is not None and seen["initial"] + t.role[:1] not in ("su", "ua", "au"):
                    seen["illegal"] += 1
                seen["initial"] = t.role[:1]
                yield t

        digest, edits, parts = hashlib.sha256(), repair(counted()), []
        lines = 0
        while True:
            try:
                edit, who, said = next(edits)
            except StopIteration as end:
                cost = end.value
                break
            parts.append(edit)
            if edit != "D":
                digest.update((("\n" if lines else "") + who + ":" + said).encode())
                lines += 1
        gaps = seen["last"] - seen["first"] + 1 - seen["numbers"] if seen["numbers"] else 0
        return gaps, *faults.values(), seen["illegal"], cost, "".join(parts), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["id", *FIGURES])
        for id, turns in conversations(batches):
            rows.append((id, *judge(turns)))
            if len(rows) >= ROWS:
                yield pack()
                rows = []
        if rows:
            yield pack()

    types = [None, *(pa.int64() if t == "long" else pa.string() for t in FIGURES.values())]
    rows = with_faults(df, conversation, turn, role, text, ids)
    types[0] = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}.get(rows.schema["id"].dataType.simpleString())
    schema = f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{k} {v}" for k, v in FIGURES.items())
    return rows.mapInArrow(run, schema).withColumnRenamed("id", conversation)
