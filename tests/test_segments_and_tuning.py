"""Reviewer segments and tuned settings keep their laws. Models and factor lists are made up for the tests."""

import numpy as np
from tastemap.operators.segments import segment_lists
from tastemap.plans import factor_jobs


def check_laws(rows, segments):
    for model in {r.model_id for r in rows}:
        own = [r for r in rows if r.model_id == model and r.segment is not None]
        x, at = np.array([r.factors for r in own]), np.array([r.segment for r in own])
        different = {tuple(r.factors) for r in own}
        assert len({(tuple(r.factors), r.segment) for r in own}) == len(different)
        if len(different) >= segments:
            assert set(at.tolist()) == set(range(segments))
        used = np.unique(at)
        means = np.stack([x[at == s].mean(axis=0) for s in used])
        far = np.linalg.norm(x[:, None] - means[None], axis=2)
        mine = far[np.arange(len(x)), np.searchsorted(used, at)]
        assert np.allclose(mine, [r.distance for r in own], atol=1e-6)
        assert (mine <= far.min(axis=1) + 1e-9).mean() >= 0.95


def test_segments_of_saved_models(spark, sf001):
    got = factor_jobs.segment_reviewers_job(spark, sf001)
    _, users, _ = factor_jobs.saved_models(spark, sf001)
    assert got.count() == users.count()
    check_laws(got.join(users, ["model_id", "user_id"]).collect(), 8)


def test_planted_groups_copies_and_few_lists(spark):
    rng = np.random.default_rng(1)
    centres = 10 * rng.normal(size=(5, 3))
    rows = [(1, f"u{i}", [float(x) for x in centres[i % 5] + 0.1 * rng.normal(size=3)]) for i in range(200)]
    rows += [(1, f"c{i}", rows[0][2]) for i in range(300)] + [(2, f"u{i}", [float(i % 2)]) for i in range(9)]
    frame = spark.createDataFrame(rows, "model_id long, user_id string, factors array<double>")
    found = segment_lists(frame, 5, seed=3).collect()
    check_laws(found, 5)
    planted = {(i % 5, r.segment) for r in found if r.model_id == 1 and r.user_id[0] == "u" for i in [int(r.user_id[1:])]}
    assert len(planted) == 5
    assert sorted(map(str, segment_lists(frame, 5, seed=3).collect())) == sorted(map(str, found))
    assert segment_lists(frame.where("false"), 5).count() == 0
