import hashlib
import itertools
import random
import re
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from unioncat.llm.conversation_repair import Turn, repair, repair_report, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string"
SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """(cost, edits, repaired turns) by weighing all edits of every turn, with up to two inserted turns before each."""

    @lru_cache(None)
    def rest(at, roles, inserts):
        found = []
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((0, "", ()))
        options = [("I", role, 3, "", at, inserts - 1) for role in ("user", "assistant") if inserts]
        if at < len(turns):
            t = turns[at]
            options.append(("D", None, 4, "", at + 1, 2))
            if t.fault not in ("blank", "duplicate"):
                more = 3 * (t.fault == "truncated")
                options += [(e, r, c + more, t.text, at + 1, 2) for e, r, c in (("K", t.role, 0), ("R", "user", 3), ("R", "assistant", 3))]
        for edit, role, price, text, to, left in options:
            now = roles if role is None else roles + (role[:1] or "?")
            if re.fullmatch("s?(ua)*u?", now):
                cost, edits, turns_left = rest(to, now if now in ("", "s") else "u" if now[-1] == "u" else "ua", left)
                found.append((cost + price, edit + edits, turns_left if role is None else ((role, text), *turns_left)))
        return min(found, default=(10**6, "", ()))

    return rest(0, "", 2)


@pytest.mark.parametrize("block", [1, 2, 32])
def test_cheapest_edits(block):
    """Made-up conversations of all kinds, also searched in tiny blocks."""
    rng = random.Random(block)
    for _ in range(400):
        turns = [Turn(i, rng.choice(["system", "user", "user", "assistant", "tool", " "]), str(i), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for i in range(rng.randrange(6))]
        edits = repair(turns, block)
        got = []
        while True:
            try:
                got.append(next(edits))
            except StopIteration as end:
                cost = end.value
                break
        assert (cost, "".join(e for e, *_ in got), tuple((r, t) for e, r, t in got if e != "D")) == cheapest(turns)


def test_long_conversation():
    """One search of 20,000 turns gives the same as two with other block sizes."""
    rng = random.Random(1)
    turns = [Turn(i, rng.choice(["system", "user", "assistant"]), str(i), rng.choice(["", "", "blank", "truncated"])) for i in range(20_000)]
    first = list(repair(turns))
    assert first == list(repair(turns, 20)) and {"K", "R", "D", "I"} == {e for e, *_ in first}


def faults(rows):
    seen, out = set(), []
    for turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])):
        end = text.rstrip(SPACE)
        out.append(Turn(turn, role, text, "blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    return out


# Made-up chat turns with faults of every kind.
CHATS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."), (2, 0, "user", "One."), (2, 1, "user", "Two"),
    (2, 4, "assistant", " \t"), (3, 5, "assistant", "Only this."), (4, None, "user", "When?"), (4, None, "user", "When?"), (4, 2, None, "Now."),
    (5, 3, "user", None), (5, 3, None, None), (6, 0, "user", "x" * 200_000 + "!"), (6, 0, "assistant", "Ü  ."), (7, 2, "tool", "42"), (7, 2, "", "43"), (8, 0, "user", "A.\n"), (8, 1, "assistant", "A.\x00"),
]


def test_report_and_turns(spark):
    df = spark.createDataFrame(CHATS, SCHEMA).repartition(3).withColumns({c: F.lit("other") for c in ("id", "said", "fault", "place")})
    ids = spark.createDataFrame([(i,) for i in range(1, 10)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(df, ids).collect()}
    turns = {}
    for r in sorted(repaired_turns(df).collect(), key=lambda r: (r["conv_id"], r["place"])):
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert got.keys() == set(range(1, 10)) and got[9] == (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    for conv in range(1, 9):
        rows = faults([(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in CHATS if c == conv])
        numbers = {t.turn for t in rows} - {None}
        pairs = sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
        cost, audit, left = cheapest(tuple(rows))
        counts = [sum(t.fault == f for t in rows) for f in ("blank", "duplicate", "truncated")]
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert got[conv] == (gaps, *counts, pairs, cost, audit, digest)
        assert turns.get(conv, []) == list(left)


def test_no_rows(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == repaired_turns(spark.createDataFrame([], SCHEMA)).count() == 0
