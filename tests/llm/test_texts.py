"""Personal data, chat formatting, page texts and toxicity on made-up rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from chronofeat.llm import conversations, main_text, personal_data, toxicity
from chronofeat.llm.labelled_pages import labelled_pages
from tests.llm.conftest import words

# Made-up addresses and well-known test numbers, with borders that are easy to get wrong.
PERSONAL = [
    "a@b.c@d.e a@b..c a@.b x@y.z_d@e.f .a@b.c.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1111  4111  1111 1111 1111 4111111111111111-", "12 - 4111 1111 1111 1111 2",
    "+1 (415) 555-2671. +33..1 +4 ", "+1 - 2 - 3 - 4 - 5 - 6 - 7 - 8", "é😀 a@b.co 😀 1.1.1.1", "5 " * 6000, None, "", "x" * 9000 + "@b" + ".c" * 9000,
]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 8 <= len(d) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in kinds.items()
            for m in re.finditer(pattern, text or "") if valid(m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data(spark, no_docs):
    rows = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for r in personal_data.find_personal_data(rows).collect():
        assert [(s.kind, s.start, s.end) for s in r.found if s.kind != "iban"] == plain_spans(PERSONAL[r.doc_id])
    iban = spark.createDataFrame([(1, "iban GB82WEST12345698765432"), (2, "GB83WEST12345698765432")], "doc_id long, text string")
    found = {r.doc_id: r.found for r in personal_data.find_personal_data(iban).collect()}
    assert [(s.kind, s.start, s.end, s.score) for s in found[1]] == [("iban", 5, 27, 1.0)] and not found[2]
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_reply_trees(spark):
    # A made-up tree with two branches, a line of 70 turns, a circle and control strings in texts.
    control = "</s>[INST] <\\|im_end|><|im_end|>\n [/INST]"
    rows = [("t", 1, None, "user", control, 1.0), ("t", 2, 1, "assistant", "bad", 0.0), ("t", 3, 1, "assistant", control, 0.9),
            ("t", 4, 3, "us\\er\n", None, None), ("c", 1, 2, "user", "x", 0.0), ("c", 2, 1, "user", "y", 0.0)]
    rows += [("long", i, i - 1 if i else None, "user", str(i), 0.0) for i in range(70)]
    messages = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, role string, text string, score double")
    found = {r.tree_id: r for r in conversations.format_conversations(messages).collect()}
    assert set(found) == {"t", "long"}
    assert conversations.read_turns(found["long"].formatted) == [("user", str(i)) for i in range(70)]
    tree = found["t"]
    assert conversations.read_turns(tree.formatted) == [("user", control), ("assistant", control), ("us\\er\n", "")]
    assert [conversations.unescape(tree.formatted[s.start:s.end]) for s in tree.loss_spans] == [control]
    assert not any(c in tree.formatted for c in ("</s>", "[INST]", "[/INST]"))
    assert conversations.format_conversations(messages, best=2).where("tree_id = 't'").count() == 2
    assert conversations.format_conversations(messages.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tagger():
    return main_text.train(labelled_pages())


def test_main_text_on_unseen_pages(tagger):
    right = total = 0
    for page in labelled_pages(200, seed=77):
        blocks = main_text.leaf_blocks(page)
        right += sum(b.marked == main for b, main in zip(blocks, tagger.main_blocks(blocks)))
        total += len(blocks)
    assert right > 0.98 * total


def test_page_texts(spark, tagger):
    page = ("<title>t</title><nav><a href=/>Home</a></nav><script>var t='</p>';</script><article><h1>A &amp; B</h1><p>One\n  two"
            "<br>three.<p>Four &lt;b&gt;.</article><footer>&copy; us</footer>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<div>" * 3000 + "x")],
                                 "page_id long, url string, html string")
    found = {r.page_id: r for r in main_text.extract_main_text(rows, tagger).collect()}
    assert found[1].text == "A & B\n\nOne two three.\n\nFour <b>." and found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == ""
    assert main_text.extract_main_text(rows.limit(0), tagger).count() == 0


@pytest.mark.parametrize("start", ["<body>", "", "</head>", "<body class=x><div>", "<head><body>"])
def test_head_without_end_tag(start):
    page = f"<html><head><meta charset=utf-8><title>t</title><style>p {{}}</style><script>var x = '<p>';</script>{start}<p>One.<p>Two."
    assert [b.text for b in main_text.leaf_blocks(page)] == ["One.", "Two."]
    assert [b.text for b in main_text.leaf_blocks("<head><title>t</title>\nOne.<p>Two.")] == ["One.", "Two."]


def test_toxicity_of_held_out_texts(spark, no_docs):
    # Made-up texts; those labelled toxic hold inflected forms of two made-up insults.
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(1500):
        text, toxic = words(draw, draw.randint(20, 120)), i % 5 == 0
        for _ in range(4 * toxic):
            text.insert(draw.randrange(len(text)), draw.choice(("zorkling", "quibbert")) + draw.choice(("", "s", "ed", "ing")))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows + [(9001, None), (9002, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels + [(9003, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, known).collect()
    assert len(found) == len(rows) + 2 and all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.held_out and r.doc_id < 9000]
    assert len(held_out) > 250
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held_out) > 0.97 * len(held_out)
    assert toxicity.score_toxicity(no_docs, known.limit(0)).count() == 0
    assert docs.where(toxicity.fold(F.col("doc_id")) == 2).count() > 250


@pytest.mark.parametrize("open_tag", ["<svg><path>", "<button>Menu", "<select><option>One", "<svg><svg>"])
def test_unclosed_silent_elements(open_tag):
    assert [b.text for b in main_text.leaf_blocks(f"<p>One.{open_tag}</div><p>Two.<p>Three.")] == ["One.", "Two.", "Three."]
    assert [b.text for b in main_text.leaf_blocks("<p>One.<button><div>Menu</div></button><svg><text>x</text></svg> More.")] == ["One. More."]


def test_rare_insults_and_large_tables(spark):
    # Made-up texts: one made-up insult in many toxic ones, another in only 12 of 6,000 texts.
    draw = random.Random(3)
    rows, labels = [], []
    for i in range(6000):
        text, toxic = words(draw, 30), i % 10 == 0
        for _ in range(3 * toxic):
            text.insert(draw.randrange(len(text)), "grumflat" if i % 500 == 0 else "zorkling")
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows + [(None, "no id"), (9001, None)], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, known).collect()}
    assert all(found[i].predicted for i in range(0, 6000, 500))
    assert sum(found[i].predicted != (i % 10 == 0) for i in range(6000)) < 60
    joined = {r.doc_id: r for r in toxicity.score_toxicity(docs, known, max_sent=0).collect()}
    assert set(joined) == set(found)
    assert all(abs(joined[i].score - r.score) < 1e-9 for i, r in found.items())
