"""Planted benchmark passages are found, also with replaced words, and nothing else is."""

from __future__ import annotations

import random

from chronofeat.llm.decontamination import contaminated, decontaminated
from tests.llm.conftest import words


def test_planted_passages(spark, docs, no_docs):
    draw = random.Random(8)
    items = {i: words(draw, 30) for i in range(5)}
    rows, want = [], set()
    for i in range(60):
        text = words(draw, 80)
        if i % 3 == 0:
            passage = list(items[i % 5])
            if i % 2:  # every tenth word replaced
                passage[4::10] = words(draw, 3)
            text[40:40] = passage
            want.add((1000 + i, i % 5))
        rows.append((1000 + i, ", ".join(text).title() if i % 4 else " ".join(text)))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(8, None), (9, ""), (10, "too short")],
                                  "item_id long, text string")
    planted = spark.createDataFrame(rows + rows[:3], "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    found = contaminated(planted, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert len(found) == len(want)
    assert all(r.doc_word == 40 and r.item_word == 0 and r.n_span == 30 for r in found)
    left = decontaminated(planted, bench)
    assert left.count() == planted.count() - sum(1 for i, _ in rows + rows[:3] if (i, (i - 1000) % 5) in want)
    assert contaminated(no_docs, bench).count() == 0
    assert contaminated(planted, bench.limit(0)).count() == 0


def overlap_words(text: list[str], item: list[str]) -> int:
    """Matching words of the best stretch over all alignments, others costing 1.5."""
    best, most = 0.0, 0
    for shift in range(-len(item) + 1, len(text)):
        gain, matched = 0.0, 0
        for k in range(max(0, -shift), min(len(item), len(text) - shift)):
            same = text[k + shift] == item[k]
            gain, matched = gain + (1 if same else -1.5), matched + same
            if gain <= 0:
                gain, matched = 0.0, 0
            if gain > best:
                best, most = gain, matched
    return most


def test_equal_to_every_alignment(spark):
    # Made-up items of 5 to 40 words, copied whole, in part or with one word in eight replaced.
    draw = random.Random(9)
    items = [words(draw, n) for n in (5, 8, 11, 12, 13, 15, 16, 20, 40)]
    texts = []
    for k in range(250):
        passage = list(draw.choice(items))
        if k % 3 == 1:
            passage = passage[draw.randrange(len(passage)):]
        elif k % 3 == 2:
            at = draw.randrange(5)
            passage[at::8] = words(draw, len(passage[at::8]))
        texts.append(words(draw, draw.randint(0, 40)) + passage + words(draw, draw.randint(0, 40)))
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_matched for r in contaminated(docs, bench).collect()}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            matched = overlap_words(text, item)
            if (d, i) in found:
                assert found[d, i] == matched
            elif len(item) < 12:
                assert not any(text[k:k + len(item)] == item for k in range(len(text)))
            else:  # masks may miss a passage with several replaced words
                assert matched < min(13, -(-8 * len(item) // 10)) or matched < len(item)


def test_long_text_of_equal_words(spark):
    docs = spark.createDataFrame([(1, "so " * 100_000), (2, "so it goes")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "so " * 400)], "item_id long, text string")
    assert [(r.doc_id, r.n_matched) for r in contaminated(docs, bench).collect()] == [(1, 400)]
