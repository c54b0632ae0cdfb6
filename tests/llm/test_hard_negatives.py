"""Hard-negative mining against plain scoring of all rows, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm import hard_negatives as hn


def plain(rows, anchor, positives=5, negatives=10):
    width = max(len(v) for _, v, _ in rows if v)
    good = {}
    for i, v, label in rows:
        if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            good[i] = [int(np.floor(256 * x)) for x in v] + [0] * (width - len(v)), label
    out = set()
    for a in filter(anchor, good):
        score = {i: sum(x * y for x, y in zip(good[a][0], v, strict=True)) for i, (v, _) in good.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if good[i][1] == good[a][1]][:positives]:
            near = [i for i in order if good[i][1] != good[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:negatives], 1)}
    return out


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_hard_negatives_equal_plain_scoring(spark, scale):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 70))
    rows = [(i, [float(scale * x) for x in centres[i % 4] + rng.normal(size=70)], int(i % 5 % 4)) for i in range(300)]
    rows += [(300 + i, rows[8][1], i % 3) for i in range(40)]
    rows += [(400, None, 1), (410, [1.0, None], 1), (420, [float("nan")], 1), (430, [], 1), (440, [scale], 2), (450, rows[0][1], None), (460, [float("inf")], 0)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, label int, rank int")
    got = [tuple(r) for r in hn.hard_negatives(frame, F.col("vec_id") % 10 == 0, shard_rows=50, anchor_block=20).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, lambda i: i % 10 == 0)
    assert hn.hard_negatives(frame.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_intervals_hold_every_product_and_rule_rows_out():
    rng = np.random.default_rng(4)
    vectors, anchors = rng.normal(size=(500, 96)), rng.normal(size=(9, 96))
    words, numbers = hn.encode(vectors)
    coded = hn.Anchors(anchors)
    for i, a in enumerate(anchors):
        low, high = coded.interval(i, words, numbers)
        true = vectors @ a
        assert (low <= true).all() and (true <= high).all()
        assert (high - low).mean() < 0.6 * np.linalg.norm(a) * np.linalg.norm(vectors, axis=1).mean()
