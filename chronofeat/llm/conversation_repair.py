"""Repair of damaged conversations by the cheapest edits that restore their order of roles.

A conversation should hold an optional system turn and then pairs of a user and an assistant turn. Turns can be kept,
given the other role or deleted, and empty turns can be inserted. The costs of ending well from each of
the four places in that order form a vector; less their minimum, only a few dozen vectors exist. So tables are made
beforehand that lead from the vector after any block of four turns to the one before it (the method of
the Four Russians). A conversation is read from its end, a block at a lookup. Afterwards the blocks are
expanded in the opposite order, from the first turn on, where of equally cheap edits the first by name is taken.

Spark puts the turns in order over all partitions, finds repeated turns, and joins the edits with the texts turn by
turn; only a letter for each turn is gathered by conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.store import written

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 4
# Turns by letter: blank and duplicate ones, then system, user, assistant and other roles, in upper case if truncated.
TURNS = "bdsuaoSUAO"
# Places in the order of roles: the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# Where an inserted or renamed turn leads, which role it has, and where a kept turn leads.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_NEVER = 1 << 20
_SEGMENT_BITS = 12

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    """Costs where turns may be inserted first; two in a row at most, as the third would repeat the first."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[place]]) for place, cost in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, _NEVER, _NEVER, 0])


def _edits(turn: str, place: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn at a place of the order, by name: letter, cost and the place after it."""
    yield "D", DELETE, place
    if turn not in "bd":
        extra = TRUNCATED if turn.isupper() else 0
        if (place, turn.lower()) in KEPT:
            yield "K", extra, KEPT[place, turn.lower()]
        yield "R", REROLE + extra, NEXT[place]


def costs_before(turn: str, after: Costs) -> Costs:
    """The costs of ending well from before a turn, from those after it."""
    return _with_inserts([min(cost + after[then] for _, cost, then in _edits(turn, place)) for place in range(4)])


class Tables(NamedTuple):
    """All vectors of costs less their minimum; and by vector after and number of a block, vector before and cost added."""

    vectors: list[Costs]
    before: list[np.ndarray]
    added: list[np.ndarray]


@cache
def tables() -> Tables:
    """Tables for blocks of 0 to ``BLOCK`` turns; a block's number has its turns as digits."""
    vectors, number, steps = [END], {END: 0}, []
    for vector in vectors:
        for turn in TURNS:
            costs = costs_before(turn, vector)
            least = min(costs)
            costs = tuple(c - least for c in costs)
            if costs not in number:
                number[costs] = len(vectors)
                vectors.append(costs)
            steps.append((number[costs], least))
    one, cost = (np.array(x).reshape(-1, len(TURNS)) for x in zip(*steps, strict=True))
    before, added = [np.arange(len(vectors))[:, None]], [np.zeros((len(vectors), 1), np.int64)]
    for _ in range(BLOCK):
        # A turn put in front of each block: the new first digit.
        before.append(one[before[-1]].transpose(0, 2, 1).reshape(len(vectors), -1))
        added.append((added[-1][:, :, None] + cost[before[-2]]).transpose(0, 2, 1).reshape(len(vectors), -1))
    return Tables(vectors, before, added)


@lru_cache(maxsize=200_000)
def _expand(block: str, after: int, place: int) -> tuple[str, int]:
    """The edits of a block's turns from a place on, and the place after them."""
    costs = [tables().vectors[after]]
    for turn in reversed(block):
        costs.append(costs_before(turn, costs[-1]))
    edits = []
    for turn, then in zip(block, reversed(costs[:-1]), strict=True):
        now = costs.pop()
        while True:
            options = [(letter, cost + then[to], to) for letter, cost, to in _edits(turn, place)]
            options.append(("I", INSERT + now[NEXT[place]], NEXT[place]))
            letter, _, to = min(x for x in options if x[1] == now[place])
            edits.append(letter)
            place = to
            if letter != "I":
                break
    return "".join(edits), place


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: D(elete), I(nsert), K(eep), R(ename the role); of equal ones the first by name."""
    table, digits = tables(), {turn: k for k, turn in enumerate(TURNS)}
    blocks = [turns[k:k + BLOCK] for k in range(0, len(turns), BLOCK)]
    vector, cost, after = 0, 0, []
    for block in reversed(blocks):
        after.append(vector)
        number = 0
        for turn in block:
            number = number * len(TURNS) + digits[turn]
        cost += int(table.added[len(block)][vector, number])
        vector = int(table.before[len(block)][vector, number])
    cost += table.vectors[vector][START]
    edits, place = [], START
    for block in blocks:
        letters, place = _expand(block, after.pop(), place)
        edits.append(letters)
    while place in (SYSTEM, USER):
        edits.append("I")
        place = NEXT[place]
    return cost, "".join(edits)


def edited_turns(turns: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """Each turn of the repaired conversation: its number before, if any, and its new role, if any."""
    place, at = START, 0
    for letter in edits:
        if letter == "K":
            yield at, None
            place = KEPT[place, turns[at].lower()]
        elif letter != "D":
            yield (at if letter == "R" else None), "assistant" if place == USER else "user"
            place = NEXT[place]
        at += letter != "I"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit whole conversations, given as segments of turns with the number of the first turn of each."""
    for batch in batches:
        out = []
        for segments in batch.column(1).to_pylist():
            turns, roles = ("".join(s[name] for s in segments) for name in ("turns", "roles"))
            numbers = np.concatenate([s["first"] + np.arange(len(s["turns"])) for s in segments])
            cost, edits = cheapest_edits(turns)
            pairs = [a + b for a, b in zip(roles[:-1], roles[1:], strict=True)]
            out.append((turns.count("b"), turns.count("d"), sum(map(str.isupper, turns)), sum(p not in ("su", "ua", "au") for p in pairs),
                        cost, edits, [{"place": None if k is None else int(numbers[k]), "role": role} for k, role in edited_turns(turns, edits)]))
        columns = zip(*out, strict=True) if out else [[]] * 7
        types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x, t) for x, t in zip(columns, types, strict=True))],
            ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edited"])


_REPAIRS = ("conv_id {}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "edited array<struct<place:bigint,role:string>>")


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the order of conversations, turn numbers and rows; written once.

    The order is over ranges of all three, so a very long conversation is spread over partitions.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", F.asc_nulls_first("turn"), "row"]
    return written(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
                   .withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def _repairs(ordered: DataFrame) -> DataFrame:
    """Faults, edits and their cost for each conversation."""
    said = F.xxhash64("role", "text")
    first = ordered.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    role = F.substring("role", 1, 1)
    letter = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    told = ordered.select(
        "conv_id", "place", F.when(role == "", " ").otherwise(role).alias("role"),
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").alias("blank"),
        F.when(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), letter).otherwise(F.upper(letter)).alias("letter"))
    turn = F.coalesce("blank", F.when(F.col("new").isNull(), "d"), "letter")
    told = told.join(first, "place", "left").select("conv_id", "place", "role", turn.alias("turn"))
    segments = told.groupBy("conv_id", F.shiftright("place", _SEGMENT_BITS).alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct("place", "turn", "role"))).alias("rows")).select(
        "conv_id", F.struct(F.col("rows")[0]["place"].alias("first"), F.array_join("rows.turn", "").alias("turns"),
                            F.array_join("rows.role", "").alias("roles")).alias("segment"))
    whole = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list("segment")).alias("segments"))
    return written(whole.mapInArrow(_repair, _REPAIRS.format(ordered.schema["conv_id"].dataType.simpleString())), "repairs")


def _repaired(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    edited = repairs.select("conv_id", F.posexplode("edited").alias("turn", "edit")).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "edit.place", F.col("edit.role").alias("new_role"))
    kept = edited.where("place is not null").join(ordered.select("place", "role", "text"), "place").select(
        "conv_id", "turn", F.coalesce("new_role", "role").alias("role"), "text")
    return kept.union(edited.where("place is null").select("conv_id", "turn", "new_role", F.lit("")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0 on without gaps), role and text.

    Reads conv_id, turn, role and text. Turns are taken by number, those without one first and equal ones as
    they come. Blank turns (no text but white space) and duplicates (role and text occurred before in the
    conversation) are deleted. Other turns are kept for nothing, given the role user or assistant for 3 or deleted for 4; keeping one that
    doesn't end with a full stop, question or exclamation mark costs 3 more. Inserting an empty turn costs 3. Missing
    roles and texts count as empty; rows without conv_id are left out. A conversation may end up without turns.
    """
    ordered = _in_order(turns)
    return _repaired(ordered, _repairs(ordered))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash conversations turn by turn as they pass, so that none is held in memory."""
    held, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            if digest is not None and conv_id == held:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((held, digest.hexdigest()))
                held, digest = conv_id, hashlib.sha256()
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays(
            [pa.array([x for x, _ in done], batch.schema.field(0).type), pa.array([x for _, x in done], pa.string())], ["conv_id", "repaired_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([held], batch.schema.field(0).type), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each ``conv_id`` of ``conversations``: what was wrong with its turns, how it was repaired, and a digest of the result.

    gaps: turn numbers missing between the least and the greatest. blank, duplicate and truncated: turns by
    their first fault. illegal: neighbours whose roles can't follow each other. cost and audit: of the cheapest edits,
    see ``repair_conversations``; a letter for each edit. repaired_sha256: of the repaired turns as role:text, joined by
    line feeds. A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    ordered = _in_order(turns)
    repairs = _repairs(ordered)
    numbers = ordered.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    kind = ordered.schema["conv_id"].dataType.simpleString()
    digests = _repaired(ordered, repairs).repartition("conv_id").sortWithinPartitions("conv_id", "turn").select(
        "conv_id", "role", "text").mapInArrow(_digest, f"conv_id {kind}, repaired_sha256 string")
    every = conversations.select("conv_id").distinct().join(numbers, "conv_id", "left").join(
        repairs.drop("edited"), "conv_id", "left").join(digests, "conv_id", "left")
    return every.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
