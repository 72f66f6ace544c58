"""Token files and counts hold exactly what the tokenizer libraries give."""

from __future__ import annotations

import base64
import os
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chronofeat.llm import token_counts, token_files
from chronofeat.session import new_run_dir

ODD = ["it's 'start' <|endoftext|> x<|startoftext|>y", "ΑΣ İi ǅ ﬁ ẞ", "a b c\x85d e\x1cf", "= ̸a 12a.5,,b …."]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("by_id", [True, False])
def test_files_round_trip(spark, docs, texts, tokenizer_file, by_id, no_docs):
    more = spark.createDataFrame(list(enumerate(ODD, 5000)), "doc_id long, text string")
    every = texts | dict(enumerate(ODD, 5000))
    path = new_run_dir(spark, "test-tokens")
    token_files.write_token_files(docs.select("doc_id", "text").union(more), path, tokenizer_file, 1, by_id)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    tokenizer, at = Tokenizer.from_file(tokenizer_file), 0
    assert len(rows) == len(every) + 2
    for r in rows:
        ids = np.array([*tokenizer.encode(every[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), crc32(ids))
        at += len(ids)
    assert not by_id or [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    token_files.write_token_files(no_docs, f"{path}-none", tokenizer_file, 1)
    assert token_files.read_token_files(spark, f"{path}-none").count() == 0


def test_grammar_decodes_any_range():
    draw = np.random.default_rng(1)
    ids = draw.choice(40, 30_000, p=np.arange(1, 41) / 820).astype(np.uint32)
    ids[5000:9000] = 7
    ends = np.sort(np.append(draw.choice(np.arange(1, 30_000), 50, replace=False), 30_000))
    grammar = token_files.compress(ids, ends)
    assert len(grammar.symbols) < 0.7 * len(ids) and len(grammar.pairs) > 40
    shard = token_files.Shard(token_files.pack(grammar, np.append(0, ends[:-1]), len(ids)))
    for start, end in [(0, 30_000), (0, 0), (4999, 5001), (29_999, 30_000), *np.sort(draw.integers(0, 30_000, (50, 2)))]:
        assert (shard.ids(start, end) == ids[start:end]).all()


def test_part_counts(docs, texts, no_docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("test", pat_str=token_counts.PATTERN, mergeable_ranks=merges, special_tokens={})
    for rule in token_counts.RULES:
        for r in token_counts.part_token_counts(docs, token_counts.paragraphs(F.col("text")), ranks, rule).collect():
            text = texts[r.doc_id] or ""
            want, at, data = [0] * len(r.part_tokens), 0, text.encode()
            for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
                want[data[:at if rule == "first" else at + len(token) - 1].count(b"\n")] += 1
                at += len(token)
            assert r.part_tokens == want and r.n_tokens == sum(want)
    assert token_counts.part_token_counts(no_docs, token_counts.paragraphs(F.col("text")), ranks).count() == 0
