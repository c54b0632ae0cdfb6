"""Main text of web pages by a conditional random field over their text blocks.

A page is the sequence of its leaf blocks. Ancestor tags, class names and the
look of the text speak for or against each block, and neighbours tend to share
their label. A linear-chain model learns both from labelled pages; Viterbi
decoding picks the best labelling of a page as a whole.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.batches import add_columns
from tastemap.llm.labelled_pages import labelled_pages

BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot "
    "th thead tr ul".split())
HIDDEN = frozenset("iframe noscript object script style svg template textarea title".split())
EMPTY = frozenset(("hr",))
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+(?:>|\Z)|[^>]*(?:>|\Z))""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
PART = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A run of text without a block element inside, with the distinct tags and class names around it."""

    text: str
    around: frozenset[str]
    own: str
    linked: int


def blocks(page: str, known: Container[str] | None = None) -> list[Block]:
    """The non-empty text blocks of a page in order; white space in them is single spaces.

    Scripts, styles, comments and markup are gone and character references are
    decoded. Unclosed and stray tags do no harm. With ``known``, other names
    are left out of ``around``, which bounds its size however deep a page nests.
    """
    out, stack, texts, at, linked, in_link = [], [], [], 0, 0, 0
    names_open, tags_open, around = Counter(), Counter(), frozenset()

    def close() -> str:
        """Leave the innermost open element; gives its tag."""
        tag, names = stack.pop()
        tags_open[tag] -= 1
        names_open.subtract(names)
        return tag

    def flush() -> None:
        nonlocal linked, around
        if text := " ".join("".join(texts).split()):
            now = frozenset(name for name, n in names_open.items() if n)
            around = around if now == around else now  # neighbours mostly share theirs
            out.append(Block(text, around, f"<{stack[-1][0]}>" if stack else "", linked))
        texts.clear()
        linked = 0

    while at < len(page):
        found = TAG.search(page, at)
        piece = html.unescape(page[at:found.start() if found else len(page)])
        if piece:
            texts.append(piece)
            linked += len(piece) if in_link else 0
        if not found:
            break
        at, (closing, tag, rest) = found.end(), found.groups()
        tag = (tag or "").lower()
        if tag == "svg" and rest.endswith("/>"):
            continue
        if tag in HIDDEN and not closing:
            end = re.compile(f"</{tag}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            texts.append(" ")
        elif tag == "a":
            in_link = not closing
        elif tag in BLOCKS:
            flush()
            if closing:
                while tags_open[tag] and close() != tag:
                    pass
            elif tag not in EMPTY:
                if stack and stack[-1][0] == "p" or stack and stack[-1][0] == tag and tag in ("li", "td", "th", "tr", "dd", "dt", "option"):
                    close()
                names = [f"<{tag}>", *(f".{p}" for m in NAMES.findall(rest) for p in PART.findall("".join(m).lower()))]
                names = [n for n in names if known is None or n in known]
                stack.append((tag, names))
                tags_open[tag] += 1
                names_open.update(names)
    flush()
    return out


def features(block: Block) -> list[str]:
    """What speaks for or against a block: its surroundings, own tag, length, links and ending."""
    size = len(block.text)
    return [*block.around, f"own {block.own}", f"size {min(6, size.bit_length() // 2)}",
            f"links {4 * min(block.linked, size) // size}", f"stop {block.text[-1] in '.!?:;'}", "any"]


@dataclass
class BlockModel:
    """Weights for the label "article", and ``step[a][b]`` for label ``b`` after ``a``."""

    weights: dict[str, float] = field(default_factory=dict)
    step: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def scores(self, rows: list[list[str]]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in row) for row in rows]


def _marginals(scores: list[float], step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "article" for each block, and expected counts of each label step."""
    n = len(scores)
    emit = np.exp(np.clip(np.stack([np.zeros(n), scores], axis=1), -30, 30))
    move, forward, backward = np.exp(step), np.empty((n, 2)), np.ones((n, 2))
    for i in range(n):
        forward[i] = emit[i] * (forward[i - 1] @ move if i else 1)
        forward[i] /= forward[i].sum()
    for i in range(n - 2, -1, -1):
        backward[i] = move @ (emit[i + 1] * backward[i + 1])
        backward[i] /= backward[i].sum()
    both = forward * backward
    pairs = forward[:-1, :, None] * move * (emit[1:] * backward[1:])[:, None, :]
    return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0) if n > 1 else np.zeros((2, 2))


def train_blocks(pages: list[tuple[str, set[str]]], epochs: int = 6, rate: float = 0.3, shrink: float = 1e-3) -> BlockModel:
    """Fit the model to pages whose article blocks are known, by gradient ascent on the likelihood."""
    model = BlockModel()
    rows = [(list(map(features, found)), np.array([b.text in main for b in found], int)) for page, main in pages if (found := blocks(page))]
    for epoch in range(epochs):
        for page, y in rows:
            p, steps = _marginals(model.scores(page), model.step)
            lr = rate / (1 + epoch)
            for row, gap in zip(page, (y - p).tolist(), strict=True):
                for f in row:
                    old = model.weights.get(f, 0.0)
                    model.weights[f] = old + lr * (gap - shrink * old)
            seen = np.zeros((2, 2))
            np.add.at(seen, (y[:-1], y[1:]), 1)
            model.step += 0.1 * lr * (seen - steps)
    return model


def best_labels(scores: list[float], step: np.ndarray) -> list[int]:
    """The most likely label sequence (Viterbi); ties go to "not article"."""
    (aa, ab), (ba, bb) = step.tolist()
    back, no, yes = [], 0.0, scores[0] if scores else 0.0
    for s in scores[1:]:
        back.append((int(yes + ba > no + aa), int(yes + bb > no + ab)))
        no, yes = max(no + aa, yes + ba), max(no + ab, yes + bb) + s
    label = [int(yes > no)]
    for choice in reversed(back):
        label.append(choice[label[-1]])
    return label[::-1][:len(scores)]


def main_text(page: str, model: BlockModel) -> str:
    """The article blocks of a page joined by single spaces; empty if there are none."""
    found = blocks(page, model.weights)
    labels = best_labels(model.scores(list(map(features, found))), model.step)
    return " ".join(b.text for b, label in zip(found, labels, strict=True) if label)


def extract_main_text(pages: DataFrame, model: BlockModel, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each; null and empty pages have an empty one.

    Existing columns stay, but one named ``text`` is replaced.
    """
    return add_columns(pages, "text string", lambda batch: [
        pa.array([main_text(p or "", model) for p in batch.column(html_col).to_pylist()], pa.string())])


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page of ``folder``."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, train_blocks(labelled_pages())).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
