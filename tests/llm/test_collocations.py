"""Phrase mining against plain counting, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tastemap.llm import collocations as co
from tastemap.llm.count_transducer import CountTransducer, union


def plain(rows, least, top, covered=50):
    count, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(w)
            count.setdefault(lang, Counter()).update(tuple(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    out = set()
    for lang, f in count.items():
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < least or (len(p) == 2 and any(
                    b >= least and 100 * b >= covered * a and p in (q[:2], q[1:]) for q, b in f.items() if len(q) == 3)):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, total[lang], -s))
    return out


def texts():
    rng = random.Random(2)
    words = ["New", "york", "é", "city", "of", "the", "\x1c", "ÀB", "a", "b'c"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(n))
    rows = [(rng.choice(["en", "en", "de fr", None]), text(rng.randint(0, 60))) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, " ., "), ("en", "x" * 5000), ("en", "new york city " * 900), ("en", "in new york city\n" * 40)]
    return rows + rows[:20]


@pytest.mark.parametrize("window", [1 << 20, 40])
def test_collocations_equal_plain_counting(spark, monkeypatch, window):
    for name, value in (("WINDOW", window), ("HELD", window), ("RANGE_BYTES", 50 * window), ("SAMPLE", 2), ("ASKED", window)):
        monkeypatch.setattr(co, name, value)
    rows = texts()
    frame = spark.createDataFrame([(i, lang, t, 0) for i, (lang, t) in enumerate(rows)], "score int, lang string, text string, phrase int").repartition(3)
    got = [tuple(r) for r in co.collocations(frame, least=4, top=30).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 4, 30)
    assert co.collocations(frame.where("false")).count() == 0


def test_transducers_add_up_and_compose():
    words = [b"a", b"b"]
    one = CountTransducer.from_sorted(words, *np.array([[1, 0, 0], [1, 2, 0], [1, 2, 1], [2, 0, 0]]).T, np.array([1, 2, 3, 4]))
    two = CountTransducer.from_sorted([b"b", b"c"], *np.array([[1, 0, 0], [1, 2, 0]]).T, np.array([10, 20]))
    both = union([one, two])
    assert both.compose([b"a", b"a b", b"a b a", b"b", b"b c", b"c", b"z", b"a z"]).tolist() == [1, 2, 3, 14, 20, 0, 0, 0]
    firsts, _ = both.prefix_counts()
    assert dict(zip((both.words[i - 1] for i in both.first), firsts.tolist(), strict=True)) == {b"a": 6, b"b": 34}
