"""Runs and collapsed texts equal those of a direct search by every period."""

from __future__ import annotations

import random
import re

from chronofeat.llm.periodic_runs import collapse_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(w: list[str]) -> list[tuple[int, int, int]]:
    out: dict[tuple[int, int], int] = {}
    for q in range(1, len(w) // 4 + 1):
        start = 0
        while start + q < len(w):
            end = start
            while end + q < len(w) and w[end] == w[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(6, 4 * q):
                out.setdefault((start, length), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in out.items())


def collapsed(w: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
    return " ".join(x for k, x in enumerate(w) if k not in dropped)


def test_equal_to_direct_search(spark):
    # Made-up texts of few different words, with stretches that loop, nested loops and odd white space.
    draw, texts = random.Random(1), [None, "", " \n", "a " * 5, "a " * 6, "é 😀\t" * 9, "A a " * 9]
    for _ in range(600):
        letters, w = "abcdefghijkl"[:draw.choice((1, 2, 3, 12))], []
        for _ in range(draw.randint(1, 8)):
            phrase = draw.choices(letters, k=draw.randint(1, 9))
            w += (phrase * 9)[:draw.randint(1, 9 * len(phrase))]
        texts.append(draw.choice(("", "\n")) + draw.choice((" ", "\n ")).join(w) + draw.choice(("", "  ")))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        w = WORD.findall(text or "")
        runs = plain_runs(w)
        assert [tuple(x) for x in found[k].runs] == runs
        assert found[k].text == collapsed(w, runs)


def test_long_texts_and_other_rows(spark, docs, no_docs):
    # Made-up texts: a long phrase that loops, and one word over and over.
    long = [(1, " ".join(f"w{k % 7000}" for k in range(60_000))), (2, "so " * 100_000)]
    rows = run_digests(collapse_runs(spark.createDataFrame(long, "doc_id long, text string"))).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [(1, 0, 60_000, 7000, 8571), (1, 0, 100_000, 1, 100_000_000)]
    assert collapse_runs(docs).count() == docs.count()
    assert run_digests(collapse_runs(no_docs)).count() == 0
