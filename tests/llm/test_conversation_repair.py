"""Edits equal a search over all of them; repaired turns follow from the edits."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

from chronofeat.llm.conversation_repair import TURNS, cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def searched_edits(turns: str) -> tuple[int, str]:
    """The cheapest edits by Dijkstra's search, letters deciding between equal costs."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        other = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, edits + "I", at, other))
        if at < len(turns):
            turn, extra = turns[at].lower(), 3 if turns[at].isupper() else 0
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if turn not in "bd":
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, other))
                if turn == other or (turn == "s" and last == ""):
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, turn))


def test_edits_are_the_cheapest():
    draw = random.Random(1)
    cases = ["".join(t) for n in range(4) for t in itertools.product(TURNS, repeat=n)]
    for case in cases + ["".join(draw.choices(TURNS, k=draw.randint(4, 30))) for _ in range(3000)]:
        assert cheapest_edits(case) == searched_edits(case), case


def test_repaired_turns(spark):
    # Made-up chat turns: out of order, blank, repeated, cut off, without a role or number, and of unknown roles.
    rows = [(1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 0, "system", "Be kind."),
            (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 5, "assistant", "Two."), (2, 6, "assistant", " \n"),
            (3, 0, "assistant", "Alone."), (4, None, None, None), (5, 3, "tool", "Result."), (5, 1, "user", "Run it."),
            (5, None, "system", "No number."), (None, 1, "user", "Nobody's.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in repair_conversations(turns).collect())
    assert got == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
                   (2, 0, "user", "One?"), (2, 1, "assistant", "Two."), (3, 0, "user", ""), (3, 1, "assistant", "Alone."),
                   (5, 0, "system", "No number."), (5, 1, "user", "Run it."), (5, 2, "assistant", "Result.")]
    asked = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5, 6, 6)], "conv_id long")
    report = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, asked).collect()}
    texts = {k: "\n".join(f"{role}:{text}" for c, _, role, text in got if c == k) for k in range(1, 7)}
    assert {k: r[-1] for k, r in report.items()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in texts.items()}
    assert {k: r[:-1] for k, r in report.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 1, 1, 0, 2, 8, "KDKD"), 3: (0, 0, 0, 0, 0, 3, "IK"), 4: (0, 1, 0, 0, 0, 4, "D"),
        5: (1, 0, 0, 0, 1, 3, "KKR"), 6: (0, 0, 0, 0, 0, 0, "")}


def test_long_conversation(spark):
    # Made-up chat turns: one conversation far longer than a segment, with a repeated turn now and then.
    roles, rows = ("user", "assistant"), []
    for k in range(20_000):
        rows += [(7, k, roles[k % 2], f"Turn {k}.", "x")] * (2 if k % 100 == 0 else 1)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    repaired = repair_conversations(turns).orderBy("turn").collect()
    assert [(r.turn, r.role, r.text) for r in repaired] == [(k, roles[k % 2], f"Turn {k}.") for k in range(20_000)]
    assert repair_conversations(turns.limit(0)).count() == 0
