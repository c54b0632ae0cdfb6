"""The chosen-path join against comparing every pair, on made-up texts."""

import random
import re

import pytest

from tastemap.llm import chosen_path as cp


def plain(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if low[b] < low[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low[a], changed = low[b], True
    return {(i, len(s), low[i], low[i] == i) for i, s in sets.items()}


def texts():
    rng = random.Random(6)
    words = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("aeiou") for _ in range(n)]
    shared, out = words(60), [None, "", " \n", "One two", "one TWO", "a b c d e f g h i j", "a b c d e f g h i j k", "x" * 4000]
    for _ in range(12):
        base = words(rng.choice([11, 40, 120, 400]))
        for _ in range(rng.randint(1, 9)):  # a chain of copies, each with a few more changes
            out.append(" ".join(base))
            base = [*base]
            for _ in range(1 + len(base) // 150):
                base[rng.randrange(len(base))] = "new" + str(rng.random())
    out += [" ".join(shared + words(30)) for _ in range(15)]
    rng.shuffle(out)
    return list(enumerate([*out, *out[:9]], 5))


@pytest.mark.parametrize("limit", [1 << 10, 3])
def test_groups_equal_comparing_every_pair(spark, monkeypatch, limit):
    monkeypatch.setattr(cp, "NODE_TEXTS", limit)
    rows = texts()
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, node string, root int").repartition(4)
    got = [tuple(r) for r in cp.chosen_path_groups(frame).collect()]
    assert len(got) == len(rows) and set(got) == plain(rows)
    assert cp.chosen_path_groups(frame.where("false")).count() == 0


def test_documents_of_a_large_node_all_meet(spark, monkeypatch):
    """All texts share most of their words, so they take the same branches; only the two of a pair are similar enough."""
    words = lambda name, n: [f"{name}w{i}" for i in range(n)]
    rows = [(2 * pair + k, " ".join(words("all", 80) + words(f"p{pair}", 16) + [f"own{pair}x{k}"])) for pair in range(40) for k in (0, 1)]
    monkeypatch.setattr(cp, "FIRST", 1)
    monkeypatch.setattr(cp, "DEPTH", 1)
    monkeypatch.setattr(cp, "NODE_TEXTS", 2)
    got = cp.chosen_path_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(80)}
