"""Groups of near-duplicates equal those of comparing every pair of shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from chronofeat.llm import near_duplicates
from chronofeat.llm.components import connected_components


def brute_force(texts: dict[int, str | None], size: int) -> set[tuple[int, int, int]]:
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(x: int) -> int:
        return x if root[x] == x else find(root[x])

    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {(i, len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize(("size", "block", "shingles"), [(4, 1024, 4096), (5, 3, 4096), (5, 3, 20)])
def test_groups_equal_brute_force(docs, texts, monkeypatch, size, block, shingles):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "SHINGLES", shingles)
    monkeypatch.setattr(near_duplicates, "ANCHORS", min(near_duplicates.ANCHORS, block))
    found = [tuple(r) for r in near_duplicates.near_duplicates(docs, size).collect()]
    assert len(found) == len(texts)
    assert set(found) == brute_force(texts, size)


def test_one_large_group_of_near_copies_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 32)
    monkeypatch.setattr(near_duplicates, "ANCHORS", 4)
    # Made-up copies of one text with up to five words replaced, so that many pairs lie near the limit.
    draw = random.Random(11)
    base = [f"word{k}" for k in range(70)]
    texts = {i: " ".join(f"new{i}-{k}" if k in gone else w for k, w in enumerate(base))
             for i in range(400) for gone in [set(draw.sample(range(70), draw.randint(0, 5)))]}
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    expected = brute_force(texts, 5)
    assert 1 < len({root for _, _, root in expected}) < len(texts)
    assert {tuple(r) for r in found.collect()} == expected


def test_one_document_of_a_group_stays(docs, texts):
    kept = near_duplicates.deduplicated(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, _, root in brute_force(texts, 5) if i == root)


def test_empty_table(no_docs):
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    assert near_duplicates.deduplicated(no_docs).count() == 0


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3), (5, 4)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(50)}
