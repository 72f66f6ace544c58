"""Copies follow the Poisson distribution and the target shares."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from chronofeat.llm.mixing import mix_sources, poisson_table, source_rates


def test_poisson_table(spark):
    table = spark.range(1).select(poisson_table(F.lit(2.5))).first()[0]
    want, total = [], 0.0
    for k in range(10):
        total += math.exp(-2.5) * 2.5 ** k / math.factorial(k)
        want.append(total)
    assert all(abs(a - b) < 1e-12 for a, b in zip(table, want))


def test_shares_and_counts(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("ab").alias("text"),
                                      F.when(F.col("id") % 4 == 0, "small").otherwise("large").alias("source"))
    mixed = mix_sources(docs, {"small": 3, "large": 1}, total=160_000)
    counts = {r.source: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    assert abs(counts["small"].n - 60_000) < 1000 and abs(counts["large"].n - 20_000) < 600
    assert abs(counts["large"].ids / 30_000 - (1 - math.exp(-2 / 3))) < 0.02
    assert mixed.groupBy("doc_id").agg(F.max("copy") + 1 - F.count("*")).where("`((max(copy) + 1) - count(1))` <> 0").count() == 0
    many = mix_sources(docs.limit(300), {"small": 1, "large": 1}, total=60_000)  # over 16 copies a document
    assert abs(many.count() - 30_000) < 1500


def test_odd_rows(docs, no_docs):
    mixed = mix_sources(docs, copy_column=None)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(docs, copy_column=None).collect()))
    assert {r.source for r in source_rates(docs).collect()} == {None, "host0", "host1", "host2"}
    assert mix_sources(no_docs).count() == 0
