"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A leaf block is a run of text between block-level tags. Its features are the tags, and hints in the
class, id and role attributes, of its ancestors, and the form of its text. The field scores each
block as main text or not, and each pair of neighbouring labels; Viterbi's algorithm finds the best
labels of a page as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chronofeat.llm.labelled_pages import labelled_pages

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT_TAGS = frozenset("head title script style noscript noframes template textarea select button iframe object svg math audio video canvas".split())
# Tags that may stand in a head; any other one ends it, and so does text, as </head> may be left out.
HEAD_TAGS = frozenset("head title base basefont bgsound link meta script style noscript template noframes html".split())
# Silent elements that can't hold text blocks, and tags that end one that was left open.
UNCLOSED_TAGS = frozenset("select button svg math canvas".split())
ENDING_TAGS = frozenset("article aside blockquote footer form h1 h2 h3 h4 h5 h6 header main nav ol p pre section table ul".split())
# Tags that end an open element of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HINTS = {
    "comment": "comments?|repl(?:y|ies)|respon[ds]\\w*|discuss\\w*|disqus",
    "advert": "ads?|advert\\w*|sponsor\\w*|promo\\w*|banner",
    "menu": "nav\\w*|menu|breadcrumbs?|tabs?|toolbar|pagination|pager",
    "aside": "sidebar|aside|related|widgets?|recommend\\w*|popular|trending|complementary",
    "notice": "cookies?|consent|notice|alert|popup|modal|overlay|newsletter|subscri\\w*|signup|gdpr|disclaimer|warning",
    "footer": "foot\\w*|copyright|legal|contentinfo",
    "header": "head(?:er)?|masthead|topbar|logo|banner",
    "share": "shar\\w*|social|tags?|byline|meta",
    "main": "article\\w*|content|post|entry|story|main|body|text",
}
_HINTS = {f"hint:{k}": re.compile(rf"(?<![a-z])(?:{v})(?![a-z])") for k, v in HINTS.items()}
_CLOSED = re.compile(r"[.!?:;…]['\")\]»”]*$")


class Block(NamedTuple):
    """Text of a leaf block, its features, and whether it is marked as main text in a labelled page."""

    text: str
    features: frozenset[str]
    marked: bool


class _Blocks(HTMLParser):
    """Collects the leaf blocks of a page. Each open element carries all features of its ancestors."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str], bool]] = [("", frozenset(), False)]
        self.silent: list[str] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False
        self.seen: dict[tuple, frozenset[str]] = {}

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, context, marked = self.open[-1]
            n = text.count(" ") + 1
            own = ["length:" + ("1" if n < 4 else "2" if n < 10 else "3" if n < 25 else "4")]
            own += ["linked"] if 2 * self.linked > len(text) else []
            own += ["closed"] if _CLOSED.search(text[-8:]) else []
            own += ["copyright"] if "©" in text else []
            self.blocks.append(Block(text, context.union(own), marked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent == ["head"] and tag not in HEAD_TAGS:
            self.silent.pop()
        if self.silent == ["head"]:
            if tag in SILENT_TAGS and tag != "head":
                self.silent.append(tag)
            return
        if tag in ENDING_TAGS and self.silent and self.silent[-1] in UNCLOSED_TAGS:
            self.silent.clear()
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.append(tag)
        elif tag in SILENT_TAGS:
            self.silent.append(tag)
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        elif tag in BLOCK_TAGS:
            self.flush()
            if tag == "body":
                return
            if self.open[-1][0] == "p" or self.open[-1][0] in SIBLINGS.get(tag, ()):
                self.open.pop()
            if tag in VOID_TAGS:
                return
            named = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
            _, context, marked = self.open[-1]
            key = (tag, named, context)
            if key not in self.seen:
                own = {f"tag:{tag}", *(k for k, hint in _HINTS.items() if named and hint.search(named))}
                self.seen[key] = context | own
            self.open.append((tag, self.seen[key], marked or any(k == "data-main" for k, _ in attrs)))

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS:
            self.flush()
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent.pop()
        if not self.silent:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def leaf_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page that have text, in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


class Tagger(NamedTuple):
    """Weights of a trained field: of each feature for main text, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    bias: float
    pairs: np.ndarray

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks (Viterbi)."""
        (p00, p01), (p10, p11) = self.pairs.tolist()
        rest, main, back = 0.0, 0.0, []
        for k, block in enumerate(blocks):
            score = self.bias + sum(self.weights.get(f, 0.0) for f in block.features)
            if k:
                from_rest, from_main = (rest + p00 < main + p10), (rest + p01 < main + p11)
                back.append((from_rest, from_main))
                rest, main = max(rest + p00, main + p10), max(rest + p01, main + p11)
            main += score
        labels = [main > rest] if blocks else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def train(pages: list[str], rounds: int = 300, rate: float = 0.1, decay: float = 1e-3) -> Tagger:
    """Fit the field to labelled pages by gradient ascent (Adam) on the labels' likelihood, all pages at once."""
    found = [leaf_blocks(page) for page in pages]
    names = {f: k for k, f in enumerate(sorted({f for page in found for b in page for f in b.features}))}
    n, length = len(found), max(map(len, found))
    x = np.zeros((n, length, len(names) + 1))
    y = np.zeros((n, length), int)
    there = np.zeros((n, length), bool)
    for i, page in enumerate(found):
        for k, block in enumerate(page):
            x[i, k, [names[f] for f in block.features]] = 1
            y[i, k], there[i, k] = block.marked, True
    x[:, :, -1] = there
    both = there[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)], float)
    theta = np.zeros(len(names) + 5)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        pairs = theta[-4:].reshape(2, 2)
        scores = np.stack([np.zeros((n, length)), x @ theta[:-4]], axis=2)
        ahead, after = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        ahead[:, 0] = scores[:, 0]
        for k in range(1, length):
            move = np.logaddexp(*np.moveaxis(ahead[:, k - 1, :, None] + pairs, 1, 0)) + scores[:, k]
            ahead[:, k] = np.where(there[:, k, None], move, ahead[:, k - 1])
        for k in range(length - 2, -1, -1):
            move = np.logaddexp(*np.moveaxis(pairs + (scores[:, k + 1] + after[:, k + 1])[:, None, :], 2, 0))
            after[:, k] = np.where(there[:, k + 1, None], move, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        chance = np.exp(ahead[:, :, 1] + after[:, :, 1] - total[:, None]) * there
        moves = np.exp(ahead[:, :-1, :, None] + pairs + (scores[:, 1:] + after[:, 1:])[:, :, None, :]
                       - total[:, None, None, None]) * both[:, :, None, None]
        gradient = np.concatenate([np.einsum("nk,nkf->f", y * there - chance, x), (seen - moves.sum((0, 1))).ravel()]) / n
        gradient -= decay * theta
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        theta += rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return Tagger({f: float(theta[k]) for f, k in names.items()}, float(theta[-5]), theta[-4:].reshape(2, 2))


def main_text(html: str | None, tagger: Tagger) -> str:
    """The main text of a page, its blocks joined by an empty line."""
    blocks = leaf_blocks(html or "")
    return "\n\n".join(b.text for b, main in zip(blocks, tagger.main_blocks(blocks), strict=True) if main)


def extract_main_text(pages: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """The main text of every page: page_id, url, text (empty if there is none) and n_chars.

    Without a ``tagger``, one is trained on the library's labelled pages. Nulls in page_id and url
    return as they are; a null page is empty; repeated rows give repeated results.
    """
    tagger = tagger or train(labelled_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), tagger) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
