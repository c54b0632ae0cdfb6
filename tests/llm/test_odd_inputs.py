"""Very long and oddly shaped inputs, made up here: each gives its exact result within seconds."""

import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tastemap.llm import main_text, packing, quality, topk_search, toxicity, word_bpe
from tastemap.llm.labelled_pages import labelled_pages


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return Tokenizer.from_file(path), file.read()


def test_long_runs_of_blanks_keep_their_ids():
    library, spec = tokenizer("byte_bpe_50k.json")
    encode = packing.ByteEncoder(spec)
    for run in (" " * 1500, "\n" * 1501, " \t" * 900, "\u00a0 " * 800):
        for text in (run, f"a{run}b", f"a{run}\n1", f"{run}<|endoftext|>{run}c", f"x {run}!{run}"):
            assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert encode("a" + " " * 1_000_000 + "b").tolist() == library.encode("a" + " " * 1_000_000 + "b", add_special_tokens=False).ids


def test_long_words_keep_their_ids():
    library, spec = tokenizer("word_bpe_49k.json")
    bpe, rng = word_bpe.WordBpe(spec), random.Random(2)
    words = ["".join(rng.choices("etaoinshré", k=n)) for n in (900, 1025, 5000, 300_000)] + ["a" * 4001]
    assert bpe.merge([w.encode() for w in words]) == [library.encode(w, add_special_tokens=False).ids for w in words]


def test_deeply_nested_pages():
    page = "".join(f"<div class='level{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}'>Text {i}" for i in range(100_000))
    assert len(main_text.blocks(page, known={"<div>", ".levelaa"})) == 100_000
    closed = main_text.blocks("<main><div class=a><section>One</div>Two</section></main>Three")
    assert [(b.text, sorted(b.around), b.own) for b in closed] == [
        ("One", [".a", "<div>", "<main>", "<section>"], "<section>"), ("Two", ["<main>"], "<main>"), ("Three", [], "")]


def test_best_labels_against_all_labellings():
    model = main_text.train_blocks(labelled_pages(30))
    rng = np.random.default_rng(4)
    for n in range(1, 9):
        scores = rng.normal(0, 2, n).tolist()
        value = lambda ys, scores=scores: sum(s for s, y in zip(scores, ys, strict=True) if y) + sum(model.step[a][b] for a, b in zip(ys, ys[1:], strict=False))
        assert value(main_text.best_labels(scores, model.step)) == pytest.approx(max(map(value, product((0, 1), repeat=n))))


@pytest.mark.parametrize("size", [3, 1 << 16, 1 << 23, 1 << 32])
def test_top_k_of_small_and_large_components(size):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-3, 4, (400, 3)).astype(float) * (size // 3)  # few distinct values, so many ties
    ids = rng.permutation(400)
    got = topk_search.tile_top(ids[:20], vectors[:20], ids, vectors, 7).to_pylist()
    exact = [[int(x) for x in v] for v in vectors]
    clip = lambda s: min(max(s, -(2**63)), 2**63 - 1)
    for q, own in zip(ids[:20].tolist(), exact, strict=False):
        best = sorted((-clip(sum(a * b for a, b in zip(own, v, strict=True))), i) for v, i in zip(exact, ids.tolist(), strict=True) if i != q)[:7]
        assert sorted((-r["score"], r["vec_id"]) for r in got if r["query_id"] == q) == best


def test_scores_do_not_depend_on_the_neighbours_of_a_text():
    rng = np.random.default_rng(7)
    texts = ["ok then", "zebra", "", "x", "é", "quick. brown! fox", None, "same same", "ß?", "a b c d"] * 3
    good = quality.QualityModel(rng.normal(0, 3, 1 << quality.BITS).astype(np.float32), 0.2)
    harm = toxicity.ToxicityModel(rng.normal(0, 1, 1 << toxicity.BITS).astype(np.float32), -1.0)
    for score in (lambda t: quality.quality_scores(good, pa.array(t, pa.string()), quality.SubwordFeatures()),
                  lambda t: toxicity.toxicity_scores(harm, pa.array(t, pa.string()), toxicity.SentenceFeatures())[0]):
        alone = [score([t])[0] for t in texts]
        assert score(texts).tolist() == alone and score(texts[::-1]).tolist() == alone[::-1]
        assert len({round(a, 9) for a in alone}) > 6
