"""From raw documents to token files, stage by stage.

Quality rules reject bad documents, one document of each group of near-duplicates stays, documents
that hold benchmark passages go, sources are mixed to target weights, and the rest is written as
token files. Each stage is written as Parquet and read again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chronofeat.llm import token_files
from chronofeat.llm.decontamination import decontaminated
from chronofeat.llm.mixing import mix_sources
from chronofeat.llm.near_duplicates import deduplicated
from chronofeat.llm.quality import passing_quality
from chronofeat.llm.queries import END_ID, WORD_TOKENIZER
from chronofeat.llm.store import written
from chronofeat.session import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return passing_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return deduplicated(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table of ``sf_dir``."""
    return decontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to flatten the sources' shares, in random order."""
    return mix_sources(docs, copy_column=None)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the documents' order; returns each document's place, length and checksum."""
    path = new_run_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    token_files.write_token_files(docs, path, tokenizer, END_ID, by_id=False)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
