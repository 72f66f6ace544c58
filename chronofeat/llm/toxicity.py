"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

A model spells a word in steps: its first 2 bytes, then 4, 6, 8 and 10, then the whole word, each step
given the one before. So inflected forms of a word are recognised by their stem. Steps are counted
by texts rather than by occurrences, with absolute discounting; what is discounted goes to the
steps' frequencies in both classes together, which both models share. Steps of fewer than five texts
are left to these shared counts altogether, where the two models agree.

Counts and likelihoods are Spark tables that grow with the labelled texts. Only what can make a word count is
looked up: steps that look toxic, and those right below them that don't. That table is sent to all tasks if it is small
enough, and joined with the texts' words otherwise.

A text's raw score adds up how much likelier its toxic-looking words are under the toxic model, over
its number of words. A word counts from a factor of e on: below it lies the noise of the smaller class,
and ordinary words don't make up for toxic ones. A logistic curve fitted on labelled texts that the
counts haven't seen turns the raw score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.store import sendable, written
from chronofeat.llm.words import NOT_ALPHANUMERIC, Words, hash_words, mix, prefix_hashes, text_blocks

FOLDS, CALIBRATION_FOLD, HELD_OUT_FOLD = 4, 3, 2
DISCOUNT = 0.75
STEPS = (2, 4, 6, 8, 10)
MARGIN = 1.0
_FLUSH = 4_000_000
# Up to so many steps (80 MB) are sent to every task.
MAX_STEPS_SENT = 5_000_000


def fold(doc_id: Column) -> Column:
    """The fold of a document: 0 and 1 are counted, 3 fits the curve, 2 is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def _blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, Words]]:
    for first, data, offsets in text_blocks(pc.utf8_lower(column)):
        yield first, data, hash_words(data, offsets, NOT_ALPHANUMERIC)


def spelled(data: np.ndarray, words: Words, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each step, which of the chosen words take it, and its key; the last step is the word itself."""
    starts, sizes = words.starts[chosen], (words.ends - words.starts)[chosen]
    for length in STEPS:
        longer = np.flatnonzero(sizes > length)
        yield longer, prefix_hashes(data, starts[longer], length)
    yield np.arange(len(chosen)), words.hashes[chosen]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class by step and preceding step, added up within each task before they are shuffled."""
    held: list[np.ndarray] = []

    def merged() -> np.ndarray:
        rows = np.concatenate(held, axis=1)
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        first = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        return np.concatenate([rows[:3, first], np.add.reduceat(rows[3:], first, axis=1)])

    def sent(rows: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(rows[k].view(np.int64)) for k in range(2)] + [pa.array(rows[k].astype(np.int32)) for k in (2, 3, 4)]
        return pa.RecordBatch.from_arrays(columns, ["step", "before", "depth", "toxic", "ordinary"])

    for batch in batches:
        label = batch.column(1).to_numpy(zero_copy_only=False) == 1
        for start, data, words in _blocks(batch.column(0)):
            text = np.repeat(np.arange(len(words.ptr) - 1), np.diff(words.ptr))
            once = np.unique(mix(words.hashes ^ mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
            toxic = label[start + text[once]].astype(np.uint64)
            before = np.zeros(len(once), np.uint64)
            for depth, (taken, keys) in enumerate(spelled(data, words, once)):
                held.append(np.stack([keys, before[taken], np.full(len(taken), depth, np.uint64), toxic[taken], 1 - toxic[taken]]))
                before[taken] = keys
            held = [merged()] if once.size else held
            if held and held[0].shape[1] > _FLUSH:
                yield sent(held.pop())
    if held:
        yield sent(merged())


class Model(NamedTuple):
    """Steps (sorted), and for each the log-likelihood, toxic less ordinary, of the word up to there."""

    steps: np.ndarray
    scores: np.ndarray

    def word_scores(self, data: np.ndarray, words: Words, chosen: np.ndarray) -> np.ndarray:
        """The difference for each chosen word, by its last step in the table."""
        scores = np.zeros(len(chosen))
        for taken, keys in spelled(data, words, chosen) if len(self.steps) else ():
            at = np.minimum(np.searchsorted(self.steps, keys), len(self.steps) - 1)
            found = self.steps[at] == keys
            scores[taken[found]] = self.scores[at[found]]
        return scores

    def raw_scores(self, data: np.ndarray, words: Words) -> np.ndarray:
        """The raw score of each text of a block; 0 for texts without words."""
        first, which = np.unique(words.hashes, return_index=True, return_inverse=True)[1:]
        scores = self.word_scores(data, words, first)
        scores[scores < MARGIN] = 0
        n = len(words.ptr) - 1
        text = np.repeat(np.arange(n), np.diff(words.ptr))
        return np.bincount(text, scores[which], n) / np.maximum(np.diff(words.ptr), 1)


def fit_models(labelled: DataFrame, min_texts: int = 5) -> DataFrame:
    """Count all texts of ``labelled`` (text, toxic); returns the steps that decide whether a word counts, with their scores."""
    steps = written(labelled.select("text", "toxic").mapInArrow(_count, "step long, before long, depth int, toxic int, ordinary int")
                    .groupBy("step", "before", "depth").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")), "word-steps")
    totals = steps.groupBy("before").agg(
        F.sum("toxic").alias("toxic_all"), F.sum("ordinary").alias("ordinary_all"),
        F.count_if(F.col("toxic") > 0).alias("toxic_next"), F.count_if(F.col("ordinary") > 0).alias("ordinary_next"))
    often = steps.where(F.col("toxic") + F.col("ordinary") >= min_texts).join(totals, "before")
    shared = (F.col("toxic") + F.col("ordinary")) / (F.col("toxic_all") + F.col("ordinary_all"))

    def chance(name: str) -> Column:
        count, every, following = F.col(name), F.col(f"{name}_all"), F.greatest(F.col(f"{name}_next"), F.lit(1))
        return F.when(every > 0, (F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * following * shared) / every).otherwise(shared)

    own = written(often.select("step", "before", "depth", F.log(chance("toxic") / chance("ordinary")).alias("own")), "step-scores")
    # Add the scores of the steps before. Each prefix follows the next shorter one, a whole word any of them.
    layers = [own.where("depth = 0").select("step", F.col("own").alias("score"), F.lit(0.0).alias("score_before"))]
    for depth in range(1, len(STEPS) + 1):
        shorter = layers[-1] if depth < len(STEPS) else reduce(DataFrame.union, layers)
        shorter = shorter.select(F.col("step").alias("before"), F.col("score").alias("score_before"))
        before = F.coalesce("score_before", F.lit(0.0))
        layers.append(written(own.where(F.col("depth") == depth).join(shorter, "before", "left").select(
            "step", (F.col("own") + before).alias("score"), before.alias("score_before")), "step-scores"))
    return written(reduce(DataFrame.union, layers).where(F.greatest("score", "score_before") >= MARGIN).select("step", "score"), "toxic-steps")


def _looked_up(texts: DataFrame, table: DataFrame) -> DataFrame:
    """Raw scores by looking steps up in a table that every task holds."""
    steps = table.toArrow()
    keys, scores = steps["step"].to_numpy().view(np.uint64), steps["score"].to_numpy()
    order = np.argsort(keys)
    model = texts.sparkSession.sparkContext.broadcast(Model(keys[order], scores[order]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.raw_scores(data, words) for _, data, words in _blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found or [np.zeros(0)]))], ["id", "raw"])

    return texts.mapInArrow(run, "id long, raw double")


def _spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The steps of each text's distinct words, with the word's share of the text."""
    for batch in batches:
        for start, data, words in _blocks(batch.column(0)):
            sizes = np.diff(words.ptr)
            text = np.repeat(np.arange(len(sizes)), sizes)
            _, once, counts = np.unique(mix(words.hashes ^ mix(text.astype(np.uint64) + np.uint64(1))), return_index=True, return_counts=True)
            row, share = batch.column(1).slice(start, len(sizes)).to_numpy()[text[once]], counts / sizes[text[once]]
            for depth, (taken, keys) in enumerate(spelled(data, words, once)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[taken]), pa.array(words.hashes[once][taken].view(np.int64)), pa.array(share[taken]),
                     pa.array(np.full(len(taken), depth, np.int32)), pa.array(keys.view(np.int64))], ["row", "word", "share", "depth", "step"])


def _joined(texts: DataFrame, table: DataFrame) -> DataFrame:
    """Raw scores by joining the texts' steps with a table of any size."""
    texts = written(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    steps = texts.select("text", "row").mapInArrow(_spell_out, "row long, word long, share double, depth int, step long")
    words = steps.join(table, "step").groupBy("row", "word").agg(F.max_by("score", "depth").alias("score"), F.max("share").alias("share"))
    raw = words.where(F.col("score") >= MARGIN).groupBy("row").agg(F.sum(F.col("score") * F.col("share")).alias("raw"))
    return texts.join(raw, "row", "left").select(F.col("id").cast("long"), F.coalesce("raw", F.lit(0.0)).alias("raw"))


def raw_scores(texts: DataFrame, table: DataFrame, max_sent: int = MAX_STEPS_SENT) -> DataFrame:
    """The raw score of every row of ``texts`` (id, text) as id and raw."""
    return (_looked_up if table.count() <= max_sent else _joined)(texts, table)


def fit_curve(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labelled raw scores (Newton's method, slightly damped)."""
    if not len(scores):
        return 1.0, 0.0
    spread = float(scores.std()) or 1.0
    x = np.stack([scores / spread, np.ones(len(scores))], axis=1)
    theta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        theta = theta + np.linalg.solve(hessian, x.T @ (toxic - p) - 1e-2 * theta)
    return float(theta[0] / spread), float(theta[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, curve_rows: int = 50_000, threshold: float = 0.3,
                   max_sent: int = MAX_STEPS_SENT) -> DataFrame:
    """Score every row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    Reads doc_id and text, and doc_id and toxic of ``labels``. All labelled texts of folds 0 and 1
    are counted; at most about ``curve_rows`` of fold 3 fit the curve. A null or empty text has no
    words and gets the curve's value at 0. Null labels are ignored. Tables of more than ``max_sent`` steps are joined.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.select("doc_id", F.col("toxic").cast("long")).where(
        (fold(F.col("doc_id")) != HELD_OUT_FOLD) & F.col("toxic").isNotNull()).dropDuplicates(["doc_id"])
    labels = sendable(labels, "labels")
    share = curve_rows * FOLDS / max(labels.count(), 1)
    labelled = docs.where(fold(F.col("doc_id")) != HELD_OUT_FOLD).join(labels, "doc_id")
    table = fit_models(labelled.where(fold(F.col("doc_id")) != CALIBRATION_FOLD))
    # Hashes are spread evenly over 64 bits, so a share of their range holds that share of the rows.
    chosen = F.xxhash64("doc_id").cast("double") < (min(share, 1.0) - 0.5) * 2.0 ** 64
    sample = labelled.where((fold(F.col("doc_id")) == CALIBRATION_FOLD) & chosen)
    known = raw_scores(sample.select(F.col("toxic").alias("id"), "text"), table, max_sent).toArrow()
    slope, offset = fit_curve(known["raw"].to_numpy(), known["id"].to_numpy())
    score = 1 / (1 + F.exp(-(F.col("raw") * slope + offset)))
    found = raw_scores(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), table, max_sent)
    return found.select(
        F.col("id").alias("doc_id"), (F.coalesce(fold(F.col("id")), F.lit(-1)) == HELD_OUT_FOLD).alias("held_out"), score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"))
