"""Top-N lists from factors: only blocks that can still change a list are visited. All models are made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tastemap.operators import factorization as fm


@pytest.fixture
def model(spark):
    rng = np.random.default_rng(5)
    lengths = 0.93 ** np.arange(150)
    q = rng.normal(size=(150, 4))
    q *= (lengths / np.linalg.norm(q, axis=1))[:, None]
    p, bu, bi = rng.normal(size=(40, 4)), rng.normal(size=40), 0.1 * rng.normal(size=150) * lengths
    schema = "model_id long, {}_id string, factors array<double>, bias double"
    rows = lambda f, b, name: spark.createDataFrame([(1, f"{name[0]}{i:03d}", [float(x) for x in v], float(b[i])) for i, v in enumerate(f)], schema.format(name))
    models = spark.createDataFrame([(1, "biased", 4, 3.0)], "model_id long, kind string, n_factors int, mu double")
    return models, rows(p, bu, "user"), rows(q, bi, "item"), 3.0 + bu[:, None] + bi[None, :] + p @ q.T


@pytest.mark.parametrize("clip", [None, (1.0, 5.0)])
def test_lists_are_the_same_whatever_the_blocks(spark, monkeypatch, model, clip):
    monkeypatch.setattr(fm, "ITEMS_PER_BLOCK", 8)
    monkeypatch.setattr(fm, "USERS_PER_CHUNK", 16)
    models, users, items, scores = model
    seen = [(u, i) for u in range(40) for i in range(150) if (7 * u + i) % 3 == 0]
    rated = spark.createDataFrame([(f"u{u:03d}", f"i{i:03d}") for u, i in seen], "user_id string, item_id string")
    kept = np.round(np.clip(scores, *clip) if clip else scores, 6)
    kept[tuple(zip(*seen))] = -np.inf
    expected = {(f"u{u:03d}", rank, f"i{i:03d}") for u in range(40) for rank, i in enumerate(np.argsort(-kept[u], kind="stable")[:5], 1)}
    got = fm.recommend(models, users, items, users.select("user_id"), rated, n=5, clip=clip)
    assert {(r.user_id, r.rank, r.item_id) for r in got.collect()} == expected


def test_blocks_of_short_items_are_skipped(spark, monkeypatch, model):
    monkeypatch.setattr(fm, "ITEMS_PER_BLOCK", 8)
    _, users, _, scores = model
    fifth = np.sort(scores, axis=1)[:, -5]
    known = [(1, level, 1, level, 0.8**level) for level in range(20)]
    blocks = spark.createDataFrame(known, "model_id long, level int, parts int, stage int, reach double")
    full = spark.createDataFrame([(f"u{u:03d}", float(s)) for u, s in enumerate(fifth)], "user_id string, least double")
    people = users.withColumns({"kind": F.lit("biased"), "mu": F.lit(3.0)}).join(full, "user_id")
    assert 0 < fm.visits(people, blocks).count() < 0.7 * 40 * 20
    assert fm.visits(people.withColumn("least", F.lit(None).cast("double")), blocks).count() == 40 * 20


@pytest.mark.parametrize("sizes", [(4, 7), (64, 4), (2048, 4096)])
def test_lists_are_the_same_whatever_the_size_of_a_product(monkeypatch, sizes):
    monkeypatch.setattr(fm, "PRODUCT_USERS", sizes[0])
    monkeypatch.setattr(fm, "PRODUCT_ITEMS", sizes[1])
    rng = np.random.default_rng(3)
    p, q = rng.integers(-2, 3, (30, 3)).astype(float), rng.integers(-2, 3, (50, 3)).astype(float)  # many equal scores
    bias = np.where(np.arange(50) % 9 == 0, np.nan, 0.0)
    seen = [[f"i{i:02d}" for i in range(50) if (u + i) % 3 and u % 2] for u in range(30)]
    people = pd.DataFrame({"model_id": 1, "user_id": [f"u{u:02d}" for u in range(30)], "kind": "biased", "mu": 3.0, "factors": list(p), "bias": 0.0, "seen": seen, "least": np.nan})
    things = pd.DataFrame({"item_id": [f"i{i:02d}" for i in range(50)], "factors": list(q), "bias": bias})
    got = fm._topn_kernel(20)(people, things.sample(frac=1, random_state=1)).groupby("user_id")["item_id"].apply(list)
    scores = np.where(np.isnan(bias), -1e9, 3 + p @ q.T)
    for u in range(30):
        free = [i for i in np.argsort(-scores[u], kind="stable") if f"i{i:02d}" not in seen[u]]
        assert got[f"u{u:02d}"] == [f"i{i:02d}" for i in free[:20]]


def test_rows_are_sent_to_few_tasks():
    """A million users and a million items: how often each row of one side is copied for the other."""
    assert -(-1_000_000 // fm.USERS_PER_CHUNK) <= 8
    assert -(-1_000_000 // fm.ITEMS_PER_BLOCK) <= 2


def test_short_and_long_items_share_a_block(spark, monkeypatch):
    """A user is sent once to all items that fit in a block, not once per length."""
    items = spark.range(400).select(F.lit(1).cast("long").alias("model_id"), (F.col("id") % 20).cast("int").alias("level"), (20.0 - F.col("id") % 20).alias("reach"))
    assert fm.item_blocks(items) == [(1, 0, 19, 1, 0, 20.0)]
    monkeypatch.setattr(fm, "ITEMS_PER_BLOCK", 100)
    assert [(longest, level, parts) for _, longest, level, parts, *_ in fm.item_blocks(items)] == [(0, 4, 1), (5, 9, 1), (10, 14, 1), (15, 19, 1)]
    monkeypatch.setattr(fm, "ITEMS_PER_BLOCK", 10)
    assert [parts for _, _, _, parts, *_ in fm.item_blocks(items)] == [2] * 20
