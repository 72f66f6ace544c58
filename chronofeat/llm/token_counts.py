"""Token counts of a document's parts, from one encoding of the whole document.

Encoding parts one by one miscounts, as tokens form across their borders. Here the parts are joined,
encoded once, and each token's span is matched with the parts' spans. A token over a border goes
whole to one part by rule, so that the parts' counts add up to the document's.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last")


@cache
def _encoding(rank_file: str, pattern: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and the number of bytes of each token."""
    lines = Path(rank_file).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), sizes


def allocate(token_sizes: np.ndarray, part_sizes: np.ndarray, rule: str) -> np.ndarray:
    """The number of tokens of each part: a token counts where its first (or last) byte lies."""
    ends = np.cumsum(token_sizes)
    at = ends - token_sizes if rule == "first" else ends - 1
    return np.bincount(np.searchsorted(np.cumsum(part_sizes), at, "right"), minlength=len(part_sizes))


def paragraphs(text: Column) -> Column:
    """A text's paragraphs as parts; each keeps the line feed that ends it."""
    return F.split(text, "(?<=\n)")


def part_token_counts(docs: DataFrame, parts: Column, rank_file: str, rule: str = "first",
                      pattern: str = PATTERN) -> DataFrame:
    """Every row's ``doc_id``, ``n_tokens`` and ``part_tokens``, the tokens of each of its ``parts``.

    ``parts``: an array of strings, such as fields or sections, that make up the document when
    joined. ``rule``: a token over a border counts for the part of its first or its last byte. A null
    or empty part has no tokens; null parts altogether give an empty list.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(rank_file, pattern)
        for batch in batches:
            counts = []
            for row in batch.column(1):
                texts = pc.fill_null(row.values, "") if row.is_valid else pa.array([], pa.string())
                tokens = encoding.encode_to_numpy("".join(texts.to_pylist()), disallowed_special=())
                counts.append(allocate(sizes[tokens], pc.binary_length(texts).to_numpy(), rule))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([int(c.sum()) for c in counts], pa.int64()),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n_tokens", "part_tokens"])

    return docs.select(F.col("doc_id").cast("long"), parts.cast("array<string>").alias("parts")).mapInArrow(
        run, "doc_id long, n_tokens long, part_tokens array<long>")
