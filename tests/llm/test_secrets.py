"""Patterned secrets equal those of Python's matcher; random tokens are told from ordinary ones."""

from __future__ import annotations

import base64
import hashlib
import random
import re

from pyspark.sql import functions as F

from chronofeat.llm.queries import secret_spans
from chronofeat.llm.secrets import KINDS, find_secrets

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
# Made-up pieces that texts with made-up credentials are put together from.
PIECES = ["password", "PassWd", "token", "api_key", "secret", ":", "=", " ", '"', "'", "abc", "AKIA", "ABCDEFGH0123",
          "0123456789abcdef", "é", "😀", "\n", ".", "hunter2x", "-", "q"]


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(out)]


def test_patterns(spark, docs, no_docs):
    draw = random.Random(2)
    texts = [None, "", "password=abcdef " * 3000] + ["".join(draw.choices(PIECES, k=draw.randint(0, 25))) for _ in range(5000)]
    rows = find_secrets(spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, limit int")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(x.start, x.kind, x.end) for x in r.found if x.kind != "random"] == plain_spans(texts[r.doc_id] or "")
    assert find_secrets(docs).count() == docs.count()
    assert find_secrets(no_docs).count() == 0


def test_random_tokens(spark):
    # Made-up keys in three encodings, against long words, names, paths, dates and repeated characters.
    draw = random.Random(4)
    keys = [f for _ in range(200) for f in (base64.b64encode(draw.randbytes(30)).decode(), draw.randbytes(24).hex().upper(),
                                            base64.urlsafe_b64encode(draw.randbytes(33)).decode())]
    words = ["request", "handler", "factory", "Donau", "schiff", "fahrts", "gesellschaft", "user", "Name", "2021", "0104", "path", "to", "index"]
    plain = [draw.choice(("", "_", "/", "-")).join(draw.choices(words, k=draw.randint(4, 9))) for _ in range(2000)]
    plain += ["=" * 40, "a" * 64, "0123456789" * 4, "20210104123000202101051230", "abcdefghijklmnopqrstuvwxyz", "-" * 80]
    rows = [(k, f"see {t} here") for k, t in enumerate(keys + plain)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    hits = {r.doc_id: r for r in found.select("doc_id", F.filter("found", lambda x: x["kind"] == "random").alias("found")).where("size(found) > 0").collect()}
    assert sum(k < len(keys) for k in hits) > 0.9 * len(keys)
    assert sum(k >= len(keys) for k in hits) < 0.01 * len(plain)
    assert all(r.found[0].start == 4 for r in hits.values())


def test_listed_spans(spark, tmp_path):
    # Made-up credentials in made-up texts.
    texts = [(1, "my password: hunter2x and " + "0a1b2c3d" * 3), (2, None), (3, "token=abc AKIA" + "Q7" * 8)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in secret_spans(spark, str(tmp_path)).collect()}
    listed = {1: "assign:3:21,hex:26:50", 2: "", 3: "access:10:30"}
    assert {k: tuple(r)[1:4] for k, r in rows.items()} == {1: (1, 0, 1), 2: (0, 0, 0), 3: (0, 1, 0)}
    assert {k: r.spans for k, r in rows.items()} == listed
    assert {k: r.base_sha256 for k, r in rows.items()} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in listed.items()}
