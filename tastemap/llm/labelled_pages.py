"""Labelled web pages to train the main-text extractor on.

The pages are made up: common page layouts filled with random words, so it is
known for every block whether it belongs to the article.
"""

from __future__ import annotations

import random

LETTERS = "aaeeiioorstnlmdcuhpgéüßñжд"
#: Wrappers of blocks that are not part of an article, with how their text looks.
BOILERPLATE = {
    "links": ["<nav>{}</nav>", "<div class='menu'>{}</div>", "<ul class='breadcrumb'>{}</ul>", "<div id='navigation'>{}</div>",
              "<aside>{}</aside>", "<div class='sidebar'>{}</div>", "<div class='related-posts'>{}</div>", "<div class='share social'>{}</div>",
              "<div class='tags'>{}</div>", "<header>{}</header>"],
    "prose": ["<aside>{}</aside>", "<div class='sidebar widget'>{}</div>", "<div class='ad'>{}</div>", "<div class='ads'>{}</div>",
              "<div class='advert'>{}</div>", "<div class='advertisement'>{}</div>", "<div class='sponsored promo'>{}</div>",
              "<div class='banner'>{}</div>", "<div class='cookie-notice'>{}</div>", "<div class='notice'>{}</div>",
              "<div class='consent'>{}</div>", "<div class='alert'>{}</div>", "<div class='newsletter subscribe'>{}</div>",
              "<form>{}</form>", "<form class='search'>{}</form>", "<header>{}</header>", "<div role='alert' class='message'>{}</div>"],
    "comments": ["<section class='comments'>{}</section>", "<div id='comments'>{}</div>", "<ol class='comment-list'>{}</ol>",
                 "<div class='comment'>{}</div>", "<div class='discussion replies'>{}</div>"],
    "end": ["<footer>{}</footer>", "<div class='footer'>{}</div>", "<div id='footer' class='copyright'>{}</div>"],
}
ARTICLE = ["<article>{}</article>"] * 4 + ["<main>{}</main>", "<main><article>{}</article></main>", "<div class='content'>{}</div>",
           "<div id='content' class='post'>{}</div>", "<div class='article-body'>{}</div>", "<section class='story'>{}</section>",
           "<div class='entry'>{}</div>", "<div>{}</div>"]


class _Writer:
    def __init__(self, rng: random.Random):
        self.rng, self.main = rng, set()

    def text(self, words: int, main: bool) -> str:
        word = lambda: "".join(self.rng.choices(LETTERS, k=self.rng.randint(2, 9)))
        text = " ".join(word() + self.rng.choice(["", "", "", "", "", ",", "."]) for _ in range(words)) + self.rng.choice([".", ".", ""])
        if main:
            self.main.add(text)
        return text

    def junk(self, kind: str) -> str:
        long_ = self.rng.random() < 0.5
        if kind == "links":
            body = "".join(f"<li><a href='/x'>{self.text(self.rng.randint(1, 3), False)}</a></li>" for _ in range(self.rng.randint(2, 6)))
        elif kind == "end":
            body = "&copy; " + self.text(self.rng.randint(2, 20), False)
        else:
            body = "".join(f"<p>{self.text(self.rng.randint(3, 60 if long_ else 12), False)}</p>" for _ in range(self.rng.randint(1, 3)))
            body = body if self.rng.random() < 0.5 else self.text(self.rng.randint(3, 20), False)
        return self.rng.choice(BOILERPLATE[kind]).format(body)

    def page(self) -> str:
        pick, chance = self.rng.choice, self.rng.random
        before = [self.junk(pick(["links", "links", "prose"])) for _ in range(self.rng.randint(0, 3))]
        body = [f"<h1>{self.text(self.rng.randint(1, 10), True)}</h1>"]
        for _ in range(self.rng.randint(1, 10)):
            tag = pick(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td"])
            body.append(f"<{tag}>{self.text(pick([1, 3, 10, 30, 80]), True)}</{tag}>")
            if chance() < 0.08:
                body.append(self.junk(pick(["prose", "links"])))
        if chance() < 0.3:
            body.append(self.junk("comments"))
        after = [self.junk(pick(["prose", "links", "comments"])) for _ in range(self.rng.randint(0, 2))] + [self.junk("end")]
        return "<html><body>" + "".join(before) + pick(ARTICLE).format("".join(body)) + "".join(after) + "</body></html>"


def labelled_pages(count: int = 400, seed: int = 11) -> list[tuple[str, set[str]]]:
    """``count`` pages, each with the texts of its blocks that belong to the article."""
    out = []
    for k in range(count):
        writer = _Writer(random.Random(seed * 100_003 + k))
        out.append((writer.page(), writer.main))
    return out
