"""Token ids of a corpus in compressed binary shards.

A shard holds the ids of consecutive documents, compressed by Re-Pair: in every round, the most
frequent pairs of neighbouring symbols become nonterminals, until no pair is frequent enough or the
symbols' 16 (or 32) bits are used up. Rules are stored with the length of their expansion, so that
any range of ids is decoded from the symbols that cover it. Pairs don't cross documents.

Layout of a shard, little-endian: six unsigned 64-bit numbers (bytes a symbol, first nonterminal,
rules, symbols, documents, ids); left and right symbol of each rule (32 bits); length of each
expansion (32 bits); the first id of each document, counted in ids (64 bits); the symbols. Shards
are rows of a Parquet table, which any store that Spark writes to can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronofeat.llm.encoding import word_encoder
from chronofeat.llm.words import text_blocks

SHARD_IDS = 1 << 20
RULES_PER_ROUND, MIN_COUNT = 4200, 32
_BINS = 20


class Grammar(NamedTuple):
    """Symbols of a shard with the rules that expand them; rule i defines symbol first + i."""

    first: int
    pairs: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray, ends: np.ndarray) -> Grammar:
    """Re-Pair over ids below 2**16 or 2**32; no pair goes over an end (exclusive) of a document."""
    top = int(ids.max()) + 1 if len(ids) else 0
    room = (1 << 16) - top if top < 1 << 16 else (1 << 32) - top
    symbols, last = ids.astype(np.int64), np.zeros(len(ids), bool)
    last[ends - 1] = True
    pairs, lengths, first = np.zeros((0, 2), np.int64), np.zeros(0, np.int64), top
    while len(symbols) > 1 and room > 0:
        codes = symbols[:-1] << 32 | symbols[1:]
        codes[last[:-1]] = -1
        # Pairs in a bin with few entries can't be frequent; the others are counted exactly.
        bins = (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _BINS)).astype(np.int32)
        often = np.flatnonzero((np.bincount(bins, minlength=1 << _BINS) >= MIN_COUNT)[bins] & ~last[:-1])
        found, which, counts = np.unique(codes[often], return_inverse=True, return_counts=True)
        best = np.argsort(-counts, kind="stable")[:min(room, RULES_PER_ROUND)]
        best = best[counts[best] >= MIN_COUNT]
        if not len(best):
            break
        number = np.full(len(found), -1, np.int64)
        number[best] = np.arange(len(best))
        chosen = number[which] >= 0
        at, rule = often[chosen], number[which[chosen]]
        # Of chosen pairs that overlap in a row, every other one is replaced.
        new_run = np.concatenate([[True], np.diff(at) != 1])
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
        keep = (np.arange(len(at)) - run_start) % 2 == 0
        at, rule = at[keep], rule[keep]
        symbols[at] = first + len(pairs) + rule
        last[at] = last[at + 1]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, last = symbols[left], last[left]
        added = np.stack([found[best] >> 32, found[best] & 0xFFFFFFFF], axis=1)
        sizes = np.concatenate([np.ones(first, np.int64), lengths]) if len(lengths) else None
        lengths = np.concatenate([lengths, np.full(len(best), 2) if sizes is None else sizes[added].sum(axis=1)])
        pairs = np.concatenate([pairs, added])
        room -= len(best)
    return Grammar(first, pairs, lengths, symbols)


def pack(grammar: Grammar, starts: np.ndarray, n_ids: int) -> bytes:
    """The bytes of a shard."""
    width = 2 if grammar.first + len(grammar.pairs) <= 1 << 16 else 4
    head = np.array([width, grammar.first, len(grammar.pairs), len(grammar.symbols), len(starts), n_ids], "<u8")
    return b"".join(x.tobytes() for x in (
        head, grammar.pairs.T.astype("<u4"), grammar.lengths.astype("<u4"), starts.astype("<u8"),
        grammar.symbols.astype(f"<u{width}")))


class Shard:
    """A packed shard, opened for decoding."""

    def __init__(self, packed: bytes):
        width, self.first, rules, symbols, documents, self.n_ids = np.frombuffer(packed, "<u8", 6).astype(int).tolist()
        at = 48
        left = np.frombuffer(packed, "<u4", rules, at)
        right = np.frombuffer(packed, "<u4", rules, at + 4 * rules)
        lengths = np.frombuffer(packed, "<u4", rules, at + 8 * rules).astype(np.int64)
        at += 12 * rules
        self.starts = np.frombuffer(packed, "<u8", documents, at).astype(np.int64)
        self.symbols = np.frombuffer(packed, f"<u{width}", symbols, at + 8 * documents).astype(np.int64)
        # Every plain id and every rule has its expansion in one pool.
        self.at = np.concatenate([np.arange(self.first), self.first + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([np.ones(self.first, np.int64), lengths])
        self.pool = np.zeros(self.first + int(lengths.sum()), np.uint32)
        self.pool[:self.first] = np.arange(self.first)
        for k, (a, b) in enumerate(zip(left.tolist(), right.tolist(), strict=True), self.first):
            to, n, m = self.at[k], self.lengths[a], self.lengths[b]
            self.pool[to:to + n] = self.pool[self.at[a]:self.at[a] + n]
            self.pool[to + n:to + n + m] = self.pool[self.at[b]:self.at[b] + m]
        self.ends = np.cumsum(self.lengths[self.symbols])

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` up to ``end`` of the shard; only symbols over that range are expanded."""
        if end <= start:
            return np.zeros(0, np.uint32)
        low, high = np.searchsorted(self.ends, [start, end - 1], "right")
        symbols = self.symbols[low:high + 1]
        counts = self.lengths[symbols]
        ends = np.cumsum(counts)
        out = self.pool[np.arange(ends[-1]) + np.repeat(self.at[symbols] - ends + counts, counts)]
        skip = start - int(self.ends[low] - counts[0])
        return out[skip:skip + end - start]


_SHARD = "part int, part_start long, doc_ids array<long>, n_ids long, data binary"


def _encode(tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = word_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        ids, counts, names = [], [], []

        def shard() -> pa.RecordBatch:
            every, ends = np.concatenate(ids), np.cumsum(np.concatenate(counts))
            data = pack(compress(every, ends), np.concatenate([[0], ends[:-1]]), len(every))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([written]), pa.array([np.concatenate(names)], pa.list_(pa.int64())),
                 pa.array([len(every)]), pa.array([data], pa.binary())], ["part", "part_start", "doc_ids", "n_ids", "data"])

        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                found, ptr = encoder.encode(data, offsets)
                ids.append(np.insert(found, ptr[1:], end_id))
                counts.append(np.diff(ptr) + 1)
                names.append(batch.column(0).slice(first, len(offsets) - 1).to_numpy(zero_copy_only=False))
                if sum(map(len, ids)) >= SHARD_IDS:
                    yield shard()
                    written += sum(map(len, ids))
                    ids, counts, names = [], [], []
        if ids:
            yield shard()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_id: bool = True) -> None:
    """Encode every text, append ``end_id`` to each document and write the shards to ``path``.

    Reads ``doc_id`` and ``text``; a null text is empty and has the end id alone; rows without an id
    are left out. Documents lie in ascending doc_id order, or with ``by_id`` off in the order that
    the rows have, as a shuffled corpus should. Repeated rows are written as often as they come.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    if by_id:
        docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    docs.mapInArrow(_encode(tokenizer_file, end_id), _SHARD).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode every document of ``path``: doc_id, start (ids before it in the corpus), n_tokens, ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row for each writing task: few, whatever the size of the corpus.
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = shards.join(F.broadcast(before), "part").select(
        (F.col("before") + F.col("part_start")).alias("start"), "doc_ids", "data")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, names, data in zip(*batch.columns, strict=True):
                shard = Shard(data.as_buffer())
                ids = shard.ids(0, shard.n_ids).astype("<u4", copy=False)
                ends = np.append(shard.starts[1:], shard.n_ids)
                sums = [crc32(ids[a:b]) for a, b in zip(shard.starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(shard.starts + start.as_py()), pa.array(ends - shard.starts),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
