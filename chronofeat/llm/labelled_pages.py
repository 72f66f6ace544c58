"""Labelled pages for training the main-text tagger.

Pages are put together from common markup of articles and of what surrounds them, with made-up
filler text. Elements with a ``data-main`` attribute hold main text; the tagger never sees that
attribute as a feature. S stands for a short phrase, L for a sentence or more.
"""

from __future__ import annotations

import random

ARTICLES = (
    "<article>{}</article>", "<main><article class='post'>{}</article></main>", "<main>{}</main>",
    "<div class='content'>{}</div>", "<div id='main'><div class='entry-content'>{}</div></div>",
    "<div class='article-body'>{}</div>", "<section class='story'>{}</section>", "<div>{}</div>",
    "<table><tr><td>{}</td></tr></table>", "<div role='main'><div class='text'>{}</div></div>",
)
PARAGRAPHS = (
    "<p data-main>L</p>", "<p data-main>L</p>", "<p data-main>L L</p>", "<p data-main>S</p>", "<p data-main>S.</p>",
    "<h2 data-main>S</h2>", "<blockquote data-main>L</blockquote>", "<p data-main>L <a href='/x'>S</a> L</p>",
    "<ul><li data-main>L</li><li data-main>S</li></ul>", "<div data-main>L</div>", "<p data-main><b>L</b><br></p>",
    "<pre data-main>S</pre>", "<figure><figcaption data-main>L</figcaption></figure>",
)
INSIDE = (
    "<div class='share'><a href='/f'>S</a><a href='/t'>S</a></div>", "<div class='ad'>L</div>",
    "<aside><p>L</p></aside>", "<div class='related-posts'><h3>S</h3><ul><li><a href='/r'>S</a></li></ul></div>",
    "<div class='advert'><p>L</p></div>", "<form><label>S</label><p>L</p></form>", "<div class='newsletter'><p>L</p></div>",
    "<footer><p>S</p></footer>", "<nav><a href='/n'>S</a></nav>", "<div class='sponsored'>L L</div>",
)
COMMENTS = (
    "<section class='comments'><h3>S</h3><div class='comment'><p>L</p></div><div class='comment'><p>L L</p></div></section>",
    "<div id='comments'><ol><li><p>L</p></li><li><p>S</p></li></ol></div>",
    "<div class='discussion'><article class='comment'><p>L</p></article></div>",
    "<ul class='comment-list'><li>L</li><li>L</li></ul>", "<div id='disqus_thread'><p>L</p></div>",
    "<section id='responses'><div class='reply'><p>L</p></div></section>",
)
BEFORE = (
    "<nav><ul><li><a href='/a'>S</a></li><li><a href='/b'>S</a></li><li><a href='/c'>S</a></li></ul></nav>",
    "<header><a href='/'>S</a><p>S</p></header>", "<div class='menu'><a href='/a'>S</a> <a href='/b'>S</a></div>",
    "<ul id='navigation'><li><a href='/a'>S</a></li><li><a href='/b'>S</a></li></ul>", "<div class='ad'>L</div>",
    "<div class='cookie-notice'><p>L</p></div>", "<div id='header'><h2>S</h2><p>L</p></div>",
    "<div class='breadcrumbs'><a href='/a'>S</a> S</div>", "<div role='alert'>L</div>", "<div class='banner'>L</div>",
    "<aside class='sidebar'><h3>S</h3><p>L</p></aside>", "<form action='/search'><p>S</p></form>",
    "<ul><li><a href='/a'>S</a></li><li><a href='/b'>S</a></li><li><a href='/c'>S</a></li></ul>",
    "<div class='consent-popup'><p>L L</p></div>", "<div class='notice'>L</div>",
)
AFTER = (
    "<footer>&copy; S &middot; L</footer>", "<footer><p>L</p><a href='/i'>S</a></footer>", "<div class='footer'><p>L</p></div>",
    "<div id='sidebar'><h3>S</h3><ul><li><a href='/a'>S</a></li></ul><p>L</p></div>", "<div class='widget'><p>L</p></div>",
    "<div class='related'><h3>S</h3><p><a href='/r'>L</a></p></div>", "<div class='copyright'>&copy; S</div>",
    "<div class='subscribe'><p>L</p></div>", "<div class='promo'><p>L L</p></div>", "<aside><p>L L</p></aside>",
    "<form class='contact'><p>L</p></form>",
)


def labelled_pages(count: int = 400, seed: int = 5) -> list[str]:
    """``count`` pages; the same seed gives the same pages."""
    draw = random.Random(seed)

    def phrase(least: int, most: int) -> str:
        words = ("".join(draw.choices("aeionrstl", k=draw.randint(1, 9))) for _ in range(draw.randint(least, most)))
        return " ".join(words).capitalize()

    def fill(markup: str) -> str:
        return "".join(phrase(1, 5) if c == "S" else f"{phrase(4, 60)}." if c == "L" else c for c in markup)

    pages = []
    for _ in range(count):
        body = [draw.choice(("<h1 data-main>S</h1>", "<h1 data-main>L</h1>", "<header><h1 data-main>S</h1></header>", ""))]
        body += draw.choices(PARAGRAPHS, k=draw.randint(1, 9))
        for _ in range(draw.choice((0, 0, 1, 2))):
            body.insert(draw.randint(1, len(body)), draw.choice(INSIDE))
        comments = draw.choice(COMMENTS) if draw.random() < 0.5 else ""
        within = draw.random() < 0.5
        article = draw.choice(ARTICLES).format("".join(body) + comments * within)
        before, after = (draw.sample(x, draw.randint(1, 4)) for x in (BEFORE, AFTER))
        pages.append(f"<html><body>{fill(''.join([*before, article, comments * (not within), *after]))}</body></html>")
    return pages
