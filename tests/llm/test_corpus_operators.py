"""Each corpus operator against a plain version of itself, on small rows that are made up here."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastemap.llm import exact_dedup, line_dedup, main_text, ngram_join, packing, quality, sharding, topk_search, toxicity, word_bpe
from tastemap.llm.labelled_pages import labelled_pages

SCHEMA = "doc_id bigint, text string, score string, shard int, ids string"  # the last three clash with result columns


def texts() -> list[str | None]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeéñß", k=rng.randint(1, 7)))
    line = lambda n: " ".join(word() for _ in range(n))
    base = [line(rng.randint(1, 80)) for _ in range(20)]
    long_ = "\n".join(line(40) for _ in range(200))
    near = [b.replace(b.split()[-1], "zz") for b in base[:10]]
    odd = [None, None, "", "", " \n\t ", "Same Text", "sAME tEXT", "É", "é", "a  b c <|endoftext|>\x1cd 's 'S ΟΔΟΣ", "x" * 3000, long_, long_ + " tail"]
    return base + near + base[:5] + odd


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(3 * i, t, "kept", 7, None) for i, t in enumerate(texts())], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(docs, none):
    rows = {r.doc_id: fold(r.text) for r in docs.collect()}
    got = exact_dedup.exact_groups(docs, F.col("doc_id") < 60).collect()
    assert len(got) == len(rows)
    for r in got:
        same = [i for i, t in rows.items() if t == rows[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
        assert bytes(r.digest) == hashlib.sha256(rows[r.doc_id].encode()).digest()
    assert exact_dedup.exact_groups(none, exact_dedup.older_half(none)).count() == 0


def test_perfect_hash_numbers_every_digest_once():
    digests = np.frombuffer(np.random.default_rng(1).bytes(32 * 5000), np.uint8).reshape(-1, 32)
    index = exact_dedup.PerfectHash(digests[:4000])
    assert sorted(index.slots(digests[:4000])) == list(range(4000))
    assert index.slots(digests[4000:]).max() < 4000


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups(docs, none):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    lowest = dict(zip(sets, sets, strict=True))
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), lowest[i]) for i in sets}
    assert ngram_join.near_duplicate_groups(none).count() == 0


def test_large_groups_are_compared_in_tiles(docs, monkeypatch):
    expected = {tuple(r) for r in ngram_join.near_duplicate_groups(docs).collect()}
    monkeypatch.setattr(ngram_join, "TILE_TEXTS", 1)
    assert {tuple(r) for r in ngram_join.near_duplicate_groups(docs).collect()} == expected


def test_tokens_take_the_same_room_in_any_number_of_buckets(docs):
    room = sum((F.length(c) for c in ("token", "owner", "node", "known")), F.lit(0))
    one, many = (ngram_join._tokens_by_bucket(docs, "text", n).agg(F.sum(room)).first()[0] for n in (1, 500))
    assert one == many > 0
    counts = [{tuple(r) for r in ngram_join._shared_tokens(docs, "text", n).collect()} for n in (1, 500)]
    assert counts[0] == counts[1]


def test_repeated_lines(docs, none):
    seen, expected = [], {}
    for r in docs.orderBy("doc_id").collect():
        lines = [] if r.text is None else r.text.split("\n")
        expected[r.doc_id] = (len(lines), [])
        for number, line in enumerate(lines):
            words = set(re.split(r"[ \t\x0b\x0c\r]+", line.lower())) - {""}
            if words:
                if any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                    expected[r.doc_id][1].append(number)
                seen.append(words)
    assert {r.doc_id: (r.n_lines, r.removed) for r in line_dedup.repeated_lines(docs).collect()} == expected
    assert line_dedup.repeated_lines(none).count() == 0


def test_short_and_unspaced_lines_repeat_too(spark):
    # Made-up pages: a menu, a notice in Chinese, blank lines, and four words that a fifth joins.
    rows = [(1, "Home\n\nAbout us\n本网站的所有内容均受版权保护\none two three four"),
            (2, "home\n\nus about\n本网站的所有内容均受版权保护\none two three four five\nabout them")]
    got = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_lines, r.removed) for r in got} == {1: (5, []), 2: (6, [0, 2, 3, 4])}


def test_lines_of_colliding_words_stay_and_cleaned_texts_come_out(spark):
    # The first two made-up words have the same 32-bit hash.
    docs = spark.createDataFrame([(1, "w254943\nsame line here"), (2, "w267111\nSAME line  here\nlast"), (3, None)], "doc_id bigint, text string")
    found = line_dedup.repeated_lines(docs)
    assert {r.doc_id: r.removed for r in found.collect()} == {1: [], 2: [1], 3: []}
    assert {tuple(r) for r in line_dedup.without_repeated_lines(docs, found).collect()} == {(1, "w254943\nsame line here"), (2, "w267111\nlast"), (3, None)}


def test_lines_of_a_document_given_twice_are_still_found(spark):
    rows = [(1, "one two three four five"), (1, "one two three four five"), (2, "one two three four")]
    got = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.removed for r in got} == {1: [], 2: [0]}


def test_few_texts_of_long_lines_are_sent_to_compare_them(spark, monkeypatch):
    # Made-up lines of 300 words: 40 share a third of them, and one more repeats the first but for ten words.
    texts = [" ".join([f"common{i}" for i in range(100)] + [f"own{k}_{i}" for i in range(200)]) for k in range(40)]
    texts.append(texts[0].replace("own0_1", "new0_1", 10))
    sent = []
    settle = line_dedup.settle
    monkeypatch.setattr(line_dedup, "settle", lambda df: sent.append(settle(df)) or sent[-1])
    got = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in got if r.removed} == {40}
    assert max(df.count() for df in sent if df.columns == ["key", "earlier"]) == 1


def test_word_encoding_equals_the_library(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = word_bpe.encode_documents(docs, path, most_words=50)
    assert got.columns == ["doc_id", "text", "score", "shard", "ids", "decoded"]
    for r in got.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode_documents(none, path).count() == 0


def test_packing_keeps_every_token(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, parts, sequences = Tokenizer.from_file(path), {}, {}
    for r in packing.pack_documents(docs, path, end_id=1, size=256, windows=4).collect():
        assert len(r.ids) == 4 * r.length > 0
        parts.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in docs.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(parts[r.doc_id])
        assert sum((p[1] for p in pieces), []) == ids and {p[2] for p in pieces} == {len(ids)}
        assert [p[0] for p in pieces] == np.cumsum([0, *(len(p[1]) for p in pieces)])[:-1].tolist()
    for pieces in map(sorted, sequences.values()):
        ends = np.cumsum([n for _, n in pieces])
        assert [o for o, _ in pieces] == [0, *ends[:-1].tolist()] and ends[-1] <= 256
    assert packing.pack_documents(none, path, end_id=1).count() == 0


def test_shards_have_near_equal_bytes_and_gapless_slots(docs, none):
    sized = docs.withColumns({"size": F.coalesce(F.octet_length("text"), F.lit(0)) + 8, "h": F.xxhash64(F.coalesce("text", F.lit("")))})
    rows = sharding.shard_by_bytes(sized, "h", "doc_id", "size", 3).collect()
    assert len(rows) == docs.count()
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for shard in range(3):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 3) <= largest
    assert sharding.shard_by_bytes(sized.where("false"), "h", "doc_id", "size", 3).count() == 0


def test_top_k_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 256]) for i in range(120)]
    rows += [(120, None), (121, [1.0, None]), (122, [float("nan")]), (123, []), (124, [0.5]), (125, [float("inf")])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    good = {i: np.floor(256 * np.pad(np.array(v, float), (0, 4 - len(v)))) for i, v in rows if i < 120 or i in (123, 124)}
    expected = set()
    for q in (i for i in good if i % 10 == 0):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in topk_search.top_k(frame, F.col("vec_id") % 10 == 0, shard_rows=16, fan_in=2).collect()} == expected
    assert topk_search.top_k(frame.where("false"), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("copies", [1, 6])
def test_top_k_fills_every_rank_from_a_single_shard(copies):
    rng = np.random.default_rng(8)
    ids = np.array([0] * copies + list(range(1, 30)))
    vectors = rng.integers(-9, 10, (len(ids), 4)).astype(float)
    got = topk_search.tile_top(ids[:1], vectors[:1], ids, vectors, 5).to_pylist()
    best = sorted((-int(vectors[0] @ v), i) for i, v in zip(ids.tolist(), vectors, strict=True) if i)[:5]
    assert sorted((-r["score"], r["vec_id"]) for r in got) == best


def test_quality_and_toxicity_learn_and_score_odd_texts(docs, none):
    rng = random.Random(9)
    clean = [" ".join(rng.choices(["river", "stone", "cloud", "green", "walks", "slowly"], k=30)) + "." for _ in range(120)]
    poor = [t.replace(" ", "$$$ ") for t in clean]
    toxic = [t + " You grobnak fool. " + t for t in clean]  # an invented insult
    y = np.array([1] * 80 + [0] * 80)
    model = quality.train_quality(clean[:80] + poor[:80], y)
    scores = quality.quality_scores(model, pa.array(clean[80:] + poor[80:]), quality.SubwordFeatures())
    assert scores[:40].min() > 0.5 > scores[40:].max()
    harm = toxicity.train_toxicity(toxic[:80] + clean[:80], y)
    scores, spans = toxicity.toxicity_scores(harm, pa.array(toxic[80:] + clean[80:]), toxicity.SentenceFeatures())
    assert scores[:40].min() > 0.5 > scores[40:].max()
    assert all("grobnak" in toxic[80][s["start"]:s["end"]] for s in spans[0]) and spans[0]
    for scored in (quality.score_quality(docs, model), toxicity.score_toxicity(docs, harm)):
        rows = scored.collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality.score_quality(none, model).count() == toxicity.score_toxicity(none, harm).count() == 0


def test_length_alone_makes_no_text_toxic():
    rng = random.Random(4)
    clean = lambda n: " ".join(f"{rng.choice(['Rivers', 'Stones', 'Clouds'])} {rng.choice(['move', 'rest', 'shine'])} slowly." for _ in range(n))
    insult = " You grobnak fool. "  # invented
    harm = toxicity.train_toxicity([clean(9) + insult + clean(9) for _ in range(80)] + [clean(18) for _ in range(80)], np.array([1] * 80 + [0] * 80))
    long_ = clean(100_000)
    scores, spans = toxicity.toxicity_scores(harm, pa.array([long_, long_ + insult + long_]), toxicity.SentenceFeatures())
    assert scores[0] < 0.01 and scores[1] > 0.7
    assert not spans[0] and len(spans[1]) == 1


def test_main_text_on_held_out_layouts(spark):
    model = main_text.train_blocks(labelled_pages())
    right = total = 0
    for page, main in labelled_pages(100, seed=77):
        found = main_text.blocks(page)
        labels = main_text.best_labels(model.scores([main_text.features(b) for b in found]), model.step)
        right += sum((b.text in main) == bool(x) for b, x in zip(found, labels, strict=True))
        total += len(found)
    assert right / total > 0.98
    html = ("<nav><a href=/>Home</a></nav><script>if (a < b) '</p>'</script><article><h1>A &amp; B</h1><p><b>One  two,<br>three&nbsp;four."
            "<p>Fi<i>ve</i> and some more words.</article><footer>&copy; Us</footer>")
    frame = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<<>")], "page_id int, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(frame, model).collect()}
    assert got[1] == "A & B One two, three four. Five and some more words." and got[2] == got[3] == ""


def test_text_after_a_self_closed_icon_stays():
    page = "<p>One <svg class='icon'/>two</p><p>Three <svg><path d='M0'/></svg>four</p><p><svg/>Five</p>"
    assert [b.text for b in main_text.blocks(page)] == ["One two", "Three four", "Five"]
