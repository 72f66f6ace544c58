"""Periodic runs of words: stretches that repeat one phrase over and over, found and collapsed to its first use.

A run is a stretch of words that repeats with a smallest period q, at least four times in full, and that no
neighbouring word continues. Runs are found from squares (a phrase twice in a row) in an enhanced suffix array:
suffixes are sorted, and every interval of suffixes that share exactly d words splits in two at a place of
lowest common prefix. If suffix i lies on one side and i + d on the other, a square of period d starts at i and
can't go on to the right. Only the smaller side is walked and the other looked up by rank, so the walk takes
n log n steps. A square is then moved left as far as it repeats, which gives the run.

Each word of a run lies in a short window of words that occurs twice in the text, so only stretches of such
words are sorted; in ordinary prose that is next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.words import Words, hash_words, mix, text_blocks, windows

MIN_WORDS, MIN_REPEATS = 6, 4
_WALK = 2_000_000


class Runs(NamedTuple):
    """Runs of several texts, by text, start and period; starts count words within the text."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _repeated_words(words: Words, size: int) -> np.ndarray:
    """Whether each word lies in a window of ``size`` words that its text holds twice."""
    hashes, ptr = windows(words, size)
    counts = np.diff(ptr)
    keys = mix(hashes ^ mix(np.repeat(np.arange(len(counts), dtype=np.uint64), counts) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    at = (np.arange(len(keys)) + np.repeat(words.ptr[:-1] - ptr[:-1], counts))[twice]
    cover = np.zeros(len(words.hashes) + size + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + size, -1)
    return np.cumsum(cover)[:len(words.hashes)] > 0


def _starts_of_groups(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], keys[1:] != keys[:-1]])


def suffix_ranks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of a sequence, and ranks of all places by their first 1, 2, 4, ... symbols.

    Places with equal beginnings have equal ranks; the last ranks are all different. Every list of ranks
    ends with -1 for the end of the sequence.
    """
    n = len(symbols)
    suffixes = np.argsort(symbols, kind="stable")
    first = _starts_of_groups(symbols[suffixes])
    rank = np.full(n + 1, -1, np.int64)
    rank[suffixes] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    levels, length = [rank], 1
    open_slots = np.flatnonzero(~(first & np.concatenate([first[1:], [True]])))
    while len(open_slots):
        at = suffixes[open_slots]
        keys = rank[at] * (n + 1) + rank[at + length] + 1
        order = np.argsort(keys, kind="stable")
        at, first = at[order], _starts_of_groups(keys[order])
        suffixes[open_slots] = at
        rank = rank.copy()
        rank[at] = open_slots[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
        levels.append(rank)
        open_slots = open_slots[~(first & np.concatenate([first[1:], [True]]))]
        length *= 2
    return suffixes, levels


def shared_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from places ``a`` on equal those from ``b`` on."""
    begin, a, b = a, a.copy(), b.copy()
    for k in range(len(levels) - 1, -1, -1):
        step = (levels[k][a] == levels[k][b]).astype(np.int64) << k
        a += step
        b += step
    return a - begin


def _splits(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each slot whose suffix shares symbols with the one before, and the interval of slots that it splits.

    The interval, its end exclusive, holds the suffixes that share at least as many symbols.
    """
    n, values = len(shared), shared.tolist()
    low, high, held = [0] * n, [n] * n, [0]
    for slot in range(1, n):
        value = values[slot]
        while len(held) > 1 and values[held[-1]] >= value:
            high[held.pop()] = slot
        if value:
            low[slot] = held[-1]
            held.append(slot)
        else:
            held[0] = slot
    slots = np.flatnonzero(shared)
    return slots, np.array(low, np.int64)[slots], np.array(high, np.int64)[slots]


def _squares(suffixes: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """End and period of every square that can't go on to the right."""
    shared = np.zeros(len(suffixes), np.int64)
    alike = 1 + np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    shared[alike] = shared_prefixes(levels, suffixes[alike - 1], suffixes[alike])
    slots, low, high = _splits(shared)
    left = slots - low <= high - slots
    sizes = np.where(left, slots - low, high - slots)
    ends, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    total = np.cumsum(sizes)
    cuts = np.searchsorted(total, np.arange(0, (int(total[-1]) if len(total) else 0) + _WALK, _WALK), "right")
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        each = np.repeat(np.arange(a, b), sizes[a:b])
        within = np.arange(len(each)) - np.repeat(np.cumsum(sizes[a:b]) - sizes[a:b], sizes[a:b])
        own = np.where(left, low, slots)[each] + within
        other_low, other_high = np.where(left, slots, low)[each], np.where(left, high, slots)[each]
        at, depth = suffixes[own], shared[slots][each]
        for other, first in ((at + depth, at), (at - depth, at - depth)):
            inside = (other >= 0) & (other < len(suffixes))
            rank = levels[-1][np.where(inside, other, 0)]
            found = inside & (rank >= other_low) & (rank < other_high)
            ends.append((first + 2 * depth)[found])
            periods.append(depth[found])
    return np.concatenate(ends), np.concatenate(periods)


def find_runs(words: Words, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Runs:
    """All runs of the texts that have at least ``min_words`` words and ``min_repeats`` full periods."""
    window = min(max(min_words, min_repeats * q) - q for q in range(1, min_words + 1))
    chosen = np.flatnonzero(_repeated_words(words, window))
    if not len(chosen):
        return Runs(*(np.zeros(0, np.int64) for _ in range(4)))
    text = np.repeat(np.arange(len(words.ptr) - 1), np.diff(words.ptr))[chosen]
    # Words of different stretches count as different, so nothing reaches across a gap.
    stretch = np.cumsum((np.diff(chosen, prepend=-2) > 1) | (np.diff(text, prepend=-1) > 0))
    suffixes, levels = suffix_ranks(mix(words.hashes[chosen] ^ mix(stretch.astype(np.uint64))))
    ends, periods = _squares(suffixes, levels)
    needed = np.maximum(min_words, min_repeats * periods)
    ends, periods, needed = (x[ends >= needed] for x in (ends, periods, needed))
    starts = ends - needed
    whole = shared_prefixes(levels, starts, starts + periods) >= needed - periods
    starts, ends, periods = starts[whole], ends[whole], periods[whole]
    for k in range(len(levels) - 1, -1, -1):
        before = starts - (1 << k)
        alike = (before >= 0) & (levels[k][before.clip(0)] == levels[k][before.clip(0) + periods])
        starts = np.where(alike, before, starts)
    # A run of period q is also found with multiples of q; the smallest counts.
    order = np.lexsort([periods, ends, starts])
    starts, ends, periods = starts[order], ends[order], periods[order]
    once = np.ones(len(starts), bool)
    once[1:] = (starts[1:] != starts[:-1]) | (ends[1:] != ends[:-1])
    starts, lengths, periods = starts[once], (ends - starts)[once], periods[once]
    order = np.lexsort([periods, starts])
    starts, lengths, periods = starts[order], lengths[order], periods[order]
    return Runs(text[starts], chosen[starts] - words.ptr[text[starts]], lengths, periods)


def _collapsed(data: np.ndarray, words: Words, runs: Runs) -> pa.StringArray:
    """The texts' words joined by single spaces, without those that a run repeats after its first period."""
    n = len(words.hashes)
    depth = np.zeros(n + 1, np.int64)
    first = words.ptr[runs.text] + runs.start
    np.add.at(depth, first + runs.period, 1)
    np.add.at(depth, first + runs.length, -1)
    kept = np.flatnonzero(np.cumsum(depth[:n]) == 0)
    starts, ends = words.starts[kept], words.ends[kept]
    ptr = np.searchsorted(kept, words.ptr)
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    # The white space after a word becomes the space before the next one of the same text.
    spaces = ends[np.setdiff1d(np.arange(len(kept)), ptr[1:] - 1)]
    out = data.copy()
    out[spaces] = ord(" ")
    inside[spaces] = True
    sizes = (ends - starts) + 1
    total = np.concatenate([[0], np.cumsum(sizes)])
    lengths = np.maximum(total[ptr[1:]] - total[ptr[:-1]] - 1, 0)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(out[inside]))


def _process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(1)):
            words = hash_words(data, offsets, fold=False)
            runs, n = find_runs(words), len(offsets) - 1
            listed = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in runs[1:]], ["start", "length", "period"])
            ptr = np.searchsorted(runs.text, np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), pa.ListArray.from_arrays(ptr, listed), _collapsed(data, words, runs)],
                ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, its ``runs`` (start, length, period; by start, then period) and its collapsed ``text``.

    Words are runs without ASCII white space, compared exactly and numbered from 0. A run has at least 6 words and
    4 full periods. The collapsed text joins all words by single spaces, except those that a run repeats
    after its first period. Reads ``doc_id`` and ``text``; a null or empty text has no runs and
    becomes empty. Memory grows with the longest text: about 8 bytes a repeated word for each doubling of its length.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _process, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                  "runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of ``collapse_runs``: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of smaller period; without runs its columns are null.
    """
    longest = F.element_at(F.array_sort(F.transform("runs", lambda x: F.struct(
        (-x["length"]).alias("less"), x["start"].alias("start"), x["period"].alias("period"), x["length"].alias("length")))), 1)
    listed = F.array_join(F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))), "")
    return found.select("doc_id", "runs", "text", F.when(F.size("runs") > 0, longest).alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
