"""Benchmark decontamination with spaced seeds.

A seed is a mask over consecutive words that ignores some positions, so a passage is still found
when words at ignored positions were replaced. Seeds of the benchmark items are joined with those of
the documents; around each hit the two texts are aligned word by word, and an overlap counts if
enough words match in a stretch that replaced words interrupt only now and then.

Documents' seeds first pass a Bloom filter of the benchmark's seeds. Its size follows the benchmark
up to ``MAX_FILTER_BITS``; beyond that more seeds pass in vain, and the join sorts them out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.store import without, written
from chronofeat.llm.words import NOT_ALPHANUMERIC, Words, hash_words, join_hashes, mix, text_blocks

MASKS = ("110110101101", "1110010110111", "1101100011101")
# Items too short for a mask are sought word by word, from so many words on.
MIN_WORDS = 5
MAX_FILTER_BITS = 1 << 30
_PROBES = 4
_BITS_PER_SEED = 64


def seeds(words: Words, short: Iterable[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes under every mask, and the word position in the block at which each starts.

    Each number of words in ``short`` is a further mask, which ignores nothing.
    """
    hashes, at = [], []
    end = np.repeat(words.ptr[1:], np.diff(words.ptr))
    place = np.arange(len(words.hashes))
    for number, mask in enumerate([*MASKS, *("1" * n for n in short)]):
        starts = place[place + len(mask) <= end]
        total = np.full(len(starts), number + 1, np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                total = (total ^ words.hashes[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
                total ^= total >> np.uint64(31)
        hashes.append(mix(total))
        at.append(starts)
    return np.concatenate(hashes), np.concatenate(at)


def _read(column: pa.Array) -> Iterator[tuple[int, Words]]:
    for first, data, offsets in text_blocks(pc.utf8_lower(column)):
        yield first, hash_words(data, offsets, NOT_ALPHANUMERIC)


def _text_hashes(words: Words) -> np.ndarray:
    filled = np.diff(words.ptr) > 0
    out = np.zeros(len(filled), np.uint64)
    out[filled] = join_hashes(words.hashes, words.ptr[:-1][filled])
    return out.view(np.int64)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(values))


def _seeded(bits: np.ndarray | None, short: tuple[int, ...]):
    """Rows of id, text_hash, words, seeds and their places; with a filter only texts with a seed in it."""
    def keep(hashes: np.ndarray) -> np.ndarray:
        found = np.arange(len(hashes))
        for k in range(_PROBES if bits is not None else 0):
            bit = _bit(hashes[found], k, len(bits) * 64)
            found = found[(bits[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1) == 1]
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in _read(batch.column(1)):
                hashes, at = seeds(words, short)
                kept = keep(hashes)
                kept = kept[np.argsort(at[kept], kind="stable")]
                hashes, at = hashes[kept].view(np.int64), at[kept]
                text = np.searchsorted(words.ptr, at, "right") - 1
                counts = np.bincount(text, minlength=len(words.ptr) - 1)
                rows = np.flatnonzero(counts)
                word_of = np.repeat(counts > 0, np.diff(words.ptr))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)).take(pa.array(rows)), pa.array(_text_hashes(words)[rows]),
                     _lists(words.hashes.view(np.int64)[word_of], np.diff(words.ptr)[rows]),
                     _lists(hashes, counts[rows]), _lists((at - words.ptr[text]).astype(np.int32), counts[rows])],
                    ["id", "text_hash", "words", "seeds", "places"])
    return run


_SEEDED = "id long, text_hash long, words array<long>, seeds array<long>, places array<int>"


def _bit(hashes: np.ndarray, probe: int, size: int) -> np.ndarray:
    return (mix(hashes + np.uint64(probe + 1)) & np.uint64(size - 1)).astype(np.int64)


def _filter(items: DataFrame) -> np.ndarray:
    """The Bloom filter over the items' seeds, put together from parts of 64 bits that Spark aggregates."""
    count = items.agg(F.sum(F.size("seeds"))).first()[0] or 0
    size = min(MAX_FILTER_BITS, 1 << max(16, int(count * _BITS_PER_SEED).bit_length()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            bit = np.concatenate([_bit(hashes, k, size) for k in range(_PROBES)])
            yield pa.RecordBatch.from_arrays([pa.array(bit >> 6), pa.array(np.left_shift(1, bit & 63))], ["part", "bits"])

    parts = items.select(F.explode("seeds")).mapInArrow(run, "part long, bits long").groupBy("part").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return bits.view(np.uint64)


def shared_shifts(seeds: np.ndarray, places: np.ndarray, item_seeds: np.ndarray, item_places: np.ndarray, words: int,
                  item_words: int) -> list[int]:
    """By how many words an item must be moved to lay any of its seeds on an equal one of a text."""
    order = np.argsort(seeds, kind="stable")
    seeds, places = seeds[order], places[order]
    low, high = np.searchsorted(seeds, item_seeds, "left"), np.searchsorted(seeds, item_seeds, "right")
    found = np.zeros(words + item_words, bool)
    for k in np.flatnonzero(high > low).tolist():
        found[places[low[k]:high[k]] - item_places[k] + item_words] = True
    return (np.flatnonzero(found) - item_words).tolist()


def best_overlap(text: np.ndarray, item: np.ndarray, shifts: list[int], penalty: float) -> tuple[int, int, int, int]:
    """The stretch with the most matching words less ``penalty`` for each other word, over the alignments given.

    Returns its first word in the text and in the item, its length and its matching words.
    """
    best, found = 0.0, (0, 0, 0, 0)
    for shift in shifts:  # word i of the item lies on word i + shift of the text
        low, high = max(0, -shift), min(len(item), len(text) - shift)
        same = item[low:high] == text[low + shift:high + shift]
        total = np.concatenate([[0], np.cumsum(np.where(same, 1.0, -penalty))])
        gain = total - np.minimum.accumulate(total)
        end = int(gain.argmax())
        if gain[end] > best:
            start = int(total[:end + 1].argmin())
            best, found = gain[end], (low + shift + start, low + start, end - start, int(same[start:end].sum()))
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, min_matched: int = 13, min_share: float = 0.8, penalty: float = 1.5) -> DataFrame:
    """Documents that overlap a benchmark item in at least ``min_matched`` words, replaced words aside.

    Of items that are too short for that, ``min_share`` of the words must match. Items shorter than a mask (12
    words) are only found if copied whole, and those of fewer than 5 words never, as any text may hold them.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``. Words are
    lower-cased runs of letters, digits and non-ASCII characters. Returns one row per document and
    item: doc_id, item_id, doc_word, item_word (where the best overlap starts), n_span, n_matched,
    item_words. Null and empty texts match nothing; repeated rows count once; rows without an id are left out.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _read(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.diff(words.ptr)))], ["n"])

    lacking = range(MIN_WORDS, min(map(len, MASKS)))
    found = benchmark.select("text").mapInArrow(lengths, "n long").where(F.col("n").isin(*lacking)).distinct()
    short = tuple(sorted(r.n for r in found.collect()))  # 7 at most
    items = written(benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
                    .mapInArrow(_seeded(None, short), _SEEDED).dropDuplicates(["id", "text_hash"]), "benchmark-seeds")
    bits = docs.sparkSession.sparkContext.broadcast(_filter(items))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _seeded(bits.value, short)(batches)

    texts = written(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
                    .mapInArrow(run, _SEEDED), "document-seeds")
    items = items.select(F.col("id").alias("item_id"), F.col("text_hash").alias("item_hash"), F.col("words").alias("item"),
                         F.col("seeds").alias("item_seeds"), F.col("places").alias("item_places"))
    # A seed counts once for each text, however often it occurs there.
    mine = texts.select("id", "text_hash", F.explode(F.array_distinct("seeds")).alias("seed"))
    theirs = items.select("item_id", "item_hash", F.explode(F.array_distinct("item_seeds")).alias("seed"))
    hits = mine.join(theirs, "seed").select("id", "text_hash", "item_id", "item_hash").distinct()
    aligned = hits.join(texts.dropDuplicates(["id", "text_hash"]), ["id", "text_hash"]).join(items, ["item_id", "item_hash"]).select(
        "id", "item_id", "seeds", "places", "item_seeds", "item_places", "words", "item")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in zip(*(batch.column(k) for k in range(2, 8)), strict=True):
                *marks, words, item = (x.values.to_numpy() for x in row)
                found.append(best_overlap(words, item, shared_shifts(*marks, len(words), len(item)), penalty))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *map(pa.array, columns),
                 pc.list_value_length(batch.column(7)).cast(pa.int64())],
                ["doc_id", "item_id", "doc_word", "item_word", "n_span", "n_matched", "item_words"])

    needed = F.least(F.lit(min_matched), F.ceil(min_share * F.col("item_words")))
    found = aligned.mapInArrow(align, "doc_id long, item_id long, doc_word long, item_word long, n_span long, "
                                      "n_matched long, item_words long").where(F.col("n_matched") >= needed)
    best = F.max_by(F.struct("doc_word", "item_word", "n_span", "n_matched", "item_words"),
                    F.struct("n_matched", -F.col("n_span"), -F.col("doc_word"), -F.col("item_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def decontaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose document overlaps no benchmark item; rows without an id stay."""
    return without(docs, lambda: contaminated(docs, benchmark, **options))
