"""Counts within texts equal plain Python ones; boilerplate is found per host and copies aren't."""

from __future__ import annotations

import re
from collections import Counter

from chronofeat.llm.quality import passing_quality, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    w = WORD.findall(text)
    often = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
    repeated = {k + j for k in range(len(w) - 7) if often[tuple(w[k:k + 8])] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts(docs, texts):
    rows = quality_rules(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        n, *_, repeated = want = plain_counts(texts[r.doc_id])
        assert tuple(r)[1:6] == want
        assert r.base_failed == (n < 20 or 100 * repeated > 30 * n)


def test_boilerplate_and_copies(spark):
    # Made-up texts: a notice that many texts of one host share, and many copies of one good text.
    notice = "all rights reserved by the owners of this site " * 2
    own = [f"w{i} x{i} y{i}" for i in range(30)]
    good = " ".join(f"good{k}" for k in range(40))
    rows = [(i, f"{notice}\n{x}", "a") for i, x in enumerate(own)] + [(50, f"{notice}\n{own[0]}", "b")]
    rows += [(100 + i, good, "a") for i in range(60)]
    found = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                                min_words=10, max_repeat_percent=100).collect()}
    assert not any(found[i].kept for i in range(30))
    assert found[50].kept
    assert all(found[100 + i].kept for i in range(60))


def test_shared_lines_are_removed(spark):
    # Made-up texts: a licence paragraph of 40 words, written differently, between lines of each text's own.
    licence = " ".join(f"Clause{k}" for k in range(40))
    own = [[" ".join(f"{part}{i}x{k}" for k in range(30)) for part in "ab"] for i in range(30)]
    rows = [(i, f"{a}\n\n{licence if i % 2 else licence.upper() + '  '}\n{b}\n{licence}", "a") for i, (a, b) in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = quality_rules(docs, max_repeat_percent=100).collect()
    assert {r.doc_id: r.text for r in found} == {i: f"{a}\n\n{b}" for i, (a, b) in enumerate(own)}
    assert all(r.kept and r.n_words == 140 and r.boilerplate_words == 80 for r in found)
    assert {r.text for r in passing_quality(docs, max_repeat_percent=100).collect()} == {r.text for r in found}


def test_near_copies_and_large_hosts(spark):
    # Made-up texts: 40 near copies of one text of short lines, and a short line that 30 of 1,000 documents hold.
    lines = [" ".join(f"good{k}x{j}" for j in range(8)) for k in range(20)]
    rows = [(i, "\n".join([*lines, f"copy {i}"]), "a") for i in range(40)]
    rows += [(100 + i, " ".join(f"w{i}x{k}" for k in range(25)) + ("\nSee below." if i < 30 else ""), "a") for i in range(1000)]
    found = quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.kept for r in found)
    assert {r.doc_id: r.text for r in found} == {i: text for i, text, _ in rows}


def test_passing_rows_and_empty_table(docs, no_docs):
    kept = passing_quality(docs)
    assert kept.columns == docs.columns
    good = {r.doc_id for r in quality_rules(docs).where("kept").collect()}
    assert {r.doc_id for r in kept.collect()} == good
    assert quality_rules(no_docs).count() == 0
