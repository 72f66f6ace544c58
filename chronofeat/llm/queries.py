"""The operators applied to whole tables: each query takes the session and the folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.llm import (decontamination, main_text, mixing, near_duplicates, personal_data, quality, secrets, token_counts,
                            token_files, toxicity)
from chronofeat.session import new_run_dir

WORD_TOKENIZER, BYTE_RANKS, END_ID = "word_bpe_49k.json", "byte_bpe_50k.tiktoken", 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    """A file of the folder of tokenizers; by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and where."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, in random order."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as token files and return what they hold: place, length and checksum of every document."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(
        _table(spark, data_dir, "documents"), path, _tokenizer(tokenizers, WORD_TOKENIZER), END_ID)
    return token_files.read_token_files(spark, path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and survivor of every document, by sets of four-word shingles."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), size=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.quality_rules(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document.

    ``spans`` lists kind:start:end of all spans; ``base_sha256`` is the digest of that list without
    the kinds that have no count of their own here.
    """
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    base = ("email", "ip", "card", "phone")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda x: x["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        F.transform("found", lambda x: x["score"]).alias("scores"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def paragraph_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its paragraphs."""
    docs = _table(spark, data_dir, "documents")
    return token_counts.part_token_counts(docs, token_counts.paragraphs(F.col("text")), _tokenizer(tokenizers, BYTE_RANKS))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of secrets in every document.

    ``spans`` lists kind:start:end of all spans; ``base_sha256`` is the digest of that list without
    the tokens that only look random.
    """
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    base = ("assign", "access", "hex")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda x: x["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        F.transform("found", lambda x: x["p_value"]).alias("p_values"))
