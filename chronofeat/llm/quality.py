"""Quality rules: counts within a text, and removal of lines that many documents of a host share.

Lines are normalised (A-Z lower-cased, white space collapsed) and hashed. A line that more than a
given share of a host's documents hold is boilerplate and is removed from all of them; a document
with too little left is rejected. Near copies of a text count as one document, so that a text
neither loses its lines nor is rejected for having copies: those are the near-duplicate operator's work.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chronofeat.llm.near_duplicates import near_duplicates
from chronofeat.llm.store import sendable, settled, small, written
from chronofeat.llm.words import hash_words, join_hashes, mix, sums, text_blocks, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "boilerplate_words")


def _first_seen(keys: np.ndarray) -> np.ndarray:
    """Whether each key is the first of its value."""
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


class Lines(NamedTuple):
    """Lines of several texts that hold words: text, place among all lines of the text, normalised hash, number of words."""

    text: np.ndarray
    place: np.ndarray
    hashes: np.ndarray
    n_words: np.ndarray


def text_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """The lines of each text of a block."""
    words, lines = hash_words(data, offsets), hash_words(data, offsets, b"\n", fold=False)
    first = np.searchsorted(words.starts, lines.starts)
    n_words = np.searchsorted(words.starts, lines.ends) - first
    real = n_words > 0
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(lines.ptr))[real]
    breaks = np.concatenate([[0], np.cumsum(data == ord("\n"))])
    return Lines(text, breaks[lines.starts[real]] - breaks[offsets[text]], join_hashes(words.hashes, first[real]), n_words[real])


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts within each text of a block."""
    exact = hash_words(data, offsets, fold=False)
    lines = hash_words(data, offsets, b"\n", fold=False)
    n_texts = len(offsets) - 1
    text_of_word = np.repeat(np.arange(n_texts, dtype=np.uint64), np.diff(exact.ptr))
    text_of_line = np.repeat(np.arange(n_texts, dtype=np.uint64), np.diff(lines.ptr))

    depth = np.zeros(len(data) + 1, np.int8)
    depth[exact.starts] += 1
    depth[exact.ends] -= 1
    in_word = np.cumsum(depth[:-1], dtype=np.int8) > 0
    symbol = np.zeros(256, bool)
    symbol[np.frombuffer(SYMBOLS, np.uint8)] = True

    real = np.searchsorted(exact.starts, lines.ends) > np.searchsorted(exact.starts, lines.starts)
    line_keys = mix(lines.hashes[real] ^ mix(text_of_line[real] + np.uint64(1)))
    repeated = np.zeros(len(lines.starts), np.int64)
    repeated[real] = ~_first_seen(line_keys)

    hashes, ptr = windows(exact, REPEAT_WINDOW)
    counts = np.diff(ptr)
    keys = mix(hashes ^ mix(np.repeat(np.arange(n_texts, dtype=np.uint64), counts) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    at = (np.arange(len(keys)) + np.repeat(exact.ptr[:-1] - ptr[:-1], counts))[twice]
    cover = np.zeros(len(text_of_word) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + REPEAT_WINDOW, -1)
    covered = np.cumsum(cover)[:len(text_of_word)] > 0

    return {
        "n_words": np.diff(exact.ptr),
        "word_chars": sums(in_word & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": sums(symbol[data], offsets),
        "n_dup_lines": sums(repeated, lines.ptr),
        "n_repeat_words": sums(covered, exact.ptr),
    }


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct normalised lines of each text."""
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(3)):
            n, lines = len(offsets) - 1, text_lines(data, offsets)
            once = _first_seen(mix(lines.hashes ^ mix(lines.text.astype(np.uint64) + np.uint64(1))))
            ptr = np.searchsorted(lines.text[once], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).slice(first, n) for k in range(3)),
                 pa.ListArray.from_arrays(ptr, lines.hashes[once].view(np.int64))], ["doc_id", "host", "key", "lines"])


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts within each text, and the text without the lines that are listed for it."""
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column(1)):
            n = len(offsets) - 1
            counts = measure(data, offsets) | {"boilerplate_words": np.zeros(n, np.int64)}
            texts, listed = batch.column(1).slice(first, n), batch.column(2).slice(first, n)
            if listed.null_count < n:
                lines, whole = text_lines(data, offsets), texts.to_pylist()
                ptr = np.searchsorted(lines.text, np.arange(n + 1))
                for k in np.flatnonzero(listed.is_valid().to_numpy(zero_copy_only=False)).tolist():
                    own = slice(ptr[k], ptr[k + 1])
                    cut = np.isin(lines.hashes[own].view(np.int64), listed[k].values.to_numpy())
                    places = set(lines.place[own][cut].tolist())
                    whole[k] = "\n".join(x for at, x in enumerate(whole[k].split("\n")) if at not in places)
                    counts["boilerplate_words"][k] = lines.n_words[own][cut].sum()
                texts = pa.array(whole, pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), texts, *(pa.array(counts[c], pa.int64()) for c in _COUNTS)],
                ["row", "text", *_COUNTS])


def _text_key() -> Column:
    """A name of a text within its host."""
    return F.xxhash64(F.col("source").cast("string"), F.col("text"))


def boilerplate(docs: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """The boilerplate lines of each text that has any: ``key`` of host and text, and the ``lines``' hashes.

    A line is boilerplate if at least ``min_documents`` documents of the host hold it, and more than
    ``max_share`` of them. Near-duplicate groups, and rows with one id, count as one document.
    """
    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("source").cast("string")).alias("host"),
                               _text_key().alias("key"), F.col("text"))
                   .mapInArrow(_lines, "doc_id long, host long, key long, lines array<long>").where("size(lines) > 0"), "text-lines")
    groups = settled(lambda: near_duplicates(docs).groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.min("component_id").alias("document")), "groups")
    texts = written(rows.withColumn("id", F.coalesce("doc_id", "key")).join(groups, "id", "left").select(
        "host", "key", F.coalesce("document", "id").alias("document"), "lines"), "grouped-lines")
    lines = texts.select("host", "document", F.explode("lines").alias("line")).distinct()
    often = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents)
    sizes = texts.select("host", "document").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    common = sendable(often.join(sizes, "host").where(F.col("n") > max_share * F.col("documents")).select("host", "line"), "common-lines")
    return texts.select("host", "key", F.explode("lines").alias("line")).join(common, ["host", "line"]).groupBy("key").agg(
        F.collect_set("line").alias("lines"))


def _judged(docs: DataFrame, max_share: float = 0.04, min_documents: int = 5, min_left: float = 0.2,
            min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """``row`` (all columns but the text), the text without boilerplate, counts and verdicts; see ``quality_rules``."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    cuts = small(settled(lambda: boilerplate(docs, max_share, min_documents), "boilerplate"))
    listed = docs.select(row.alias("row"), "text", _text_key().alias("key")).join(cuts, "key", "left").select("row", "text", "lines")
    schema = StructType([listed.schema["row"], StructField("text", StringType()), *(StructField(c, LongType()) for c in _COUNTS)])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.col("boilerplate_words")
    return listed.mapInArrow(_cleaned, schema).withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (left >= min_words) & (left > min_left * F.col("n_words")))


def quality_rules(docs: DataFrame, **options) -> DataFrame:
    """Remove the lines that a host's documents share, and judge every document by its counts and by what is left.

    Reads ``doc_id``, ``text`` and ``source`` (the host; null is a host of its own). Words are runs
    without ASCII white space. Boilerplate are lines that more than ``max_share`` (0.04) of the host's
    documents hold, and at least ``min_documents`` (5); near copies count as one document.
    ``base_failed``: fewer than ``min_words`` (20) words, or more than ``max_repeat_percent`` (30) % of
    them in 8-word windows that occur twice. ``kept``: not so, and without boilerplate at least
    ``min_words`` words and more than ``min_left`` (0.2) of all words are left.

    Returns a row for each row of ``docs``: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, boilerplate_words, and the text without boilerplate. The counts
    are those of the whole text. A null or empty text has no words and fails.
    """
    return _judged(docs.select("doc_id", "text", "source"), **options).select(
        "row.doc_id", *_COUNTS[:-1], "base_failed", "kept", "boilerplate_words", "text")


def passing_quality(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps, their texts without boilerplate."""
    return _judged(docs, **options).where("kept").select(
        [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
