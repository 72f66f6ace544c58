"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the mixture over its own size. Every
document draws its number of copies from a Poisson distribution of that mean, by inverting the
distribution at a uniform number that a hash of the seed and the document gives. Hence a rerun, or
the repeat of a lost task, makes the same copies. Copies are then dealt out over the whole corpus at
random. All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.store import written

# A larger mean is the sum of several draws of at most this mean, which is Poisson again.
MAX_DRAW_MEAN = 16.0
_TERMS = 80


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that a hash of the parts gives."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def poisson_table(mean: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... events; for means up to ``MAX_DRAW_MEAN`` the rest is below 1e-15."""
    start = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("table"))

    def step(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        return F.struct(term.alias("term"), F.concat(
            state["table"], F.array(F.element_at(state["table"], -1) + term)).alias("table"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, step, lambda state: state["table"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7,
                 total: float | None = None) -> DataFrame:
    """Size in code points and mean number of copies of a document, for each source.

    ``weights``: target share of each source (any scale); a source that isn't named has none. Without
    them, shares are sizes to the power ``flatten``, which raises small sources. ``total``: size of
    the mixture; by default that of ``docs``.
    """
    sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    if weights is None:
        weight = F.pow(F.col("size").cast("double"), F.lit(flatten))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        weight = F.coalesce(named[F.coalesce("source", F.lit(""))], F.lit(0.0))
    sizes = written(sizes.withColumn("weight", weight), "source-sizes")
    sums = sizes.where("size > 0").agg(F.sum("weight"), F.sum("size")).first()
    scale = (total if total is not None else float(sums[1] or 0)) / (sums[0] or 1.0)
    return sizes.select("source", "size", F.when(F.col("size") > 0, F.col("weight") * scale / F.col("size"))
                        .otherwise(0.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7,
                total: float | None = None, seed: int = 17, copy_column: str | None = "copy") -> DataFrame:
    """Repeat documents so that each source has its target share of the text, in random order.

    Reads ``doc_id``, ``text`` and ``source``; a null source is a source of its own, and one without
    any text is left out. A document may have no copy. All columns of ``docs`` return, and
    ``copy_column`` numbers the copies from 0 (a column of that name is replaced; None: none).
    Rows with the same id and text have the same number of copies.
    """
    rates = source_rates(docs, weights, flatten, total).withColumn(
        "draws", F.greatest(F.ceil(F.col("rate") / MAX_DRAW_MEAN), F.lit(1)).cast("int"))
    # A row a source, written, so that Spark knows its size and picks the join by it.
    rates = written(rates.select(F.col("source").alias("mixed_source"), "draws",
                                 poisson_table(F.col("rate") / F.col("draws")).alias("table")), "source-rates")
    names = [c for c in docs.columns if c != copy_column]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("document"))
    joined = rows.join(rates, F.col("document.source").cast("string").eqNullSafe(F.col("mixed_source")))
    key = F.xxhash64("document.doc_id", "document.text")
    copies = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda n, draw: n + F.size(
        F.filter("table", lambda p: p <= uniform(F.lit(seed), key, draw))))
    repeated = joined.withColumn("copies", copies).where("copies > 0").select(
        "document", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("number"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), "document.doc_id", "number", F.length("document.text"))
    dealt = repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    last = [F.col("number").alias(copy_column)] if copy_column else []
    return dealt.select("document.*", *last)
