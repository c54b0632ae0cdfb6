import math

import pytest
from tastemap.plans import evaluation_jobs as ej
from tastemap.plans.cleaning_jobs import clean

P = dict(min_user=5, min_item=5)


def _brute(lists, truth, k=10):
    """Plain-Python precision, recall, average precision and NDCG at k."""
    out = {}
    for user, relevant in truth.items():
        rec = lists.get(user, [])[:k]
        hits = [r for r, item in enumerate(rec, 1) if item in relevant]
        ap, running = 0.0, 0
        for r in hits:
            running += 1
            ap += running / r
        cap = min(len(relevant), k)
        idcg = sum(1 / math.log2(r + 1) for r in range(1, cap + 1))
        out[user] = (len(hits) / k, len(hits) / len(relevant), ap / cap, sum(1 / math.log2(r + 1) for r in hits) / idcg)
    return out


def test_full_jobs_are_consistent(spark, sf001, tmp_path):
    loo = ej.evaluate_leave_one_out_job(spark, sf001, epochs=2, output=str(tmp_path / "loo"), **P)
    knn_only = {(r.metric): (r.value, r.n) for r in ej.evaluate_leave_one_out_knn_job(spark, sf001, **P).collect()}
    rows = loo.collect()
    assert {r.model for r in rows} == {"knn", "mf", "mf_bias"}
    for r in rows:
        if r.model == "knn":
            assert abs(r.value - knn_only[r.metric][0]) < 1e-12 and r.n == knn_only[r.metric][1]
        elif r.metric != "rmse":
            assert 0.0 <= r.value <= 1.0


def test_user_kfold_resumes_after_finished_folds(spark, sf001, tmp_path):
    out = str(tmp_path / "kfold")
    first = {(r.model, r.metric): (r.value, r.std, r.n) for r in ej.evaluate_user_kfold_knn_job(spark, sf001, output=out, **P).collect()}
    again = {(r.model, r.metric): (r.value, r.std, r.n) for r in ej.evaluate_user_kfold_knn_job(spark, sf001, output=out, **P).collect()}
    assert first == again
    assert first[("knn", "rmse")][2] == 5
    n_rows = clean(spark, sf001, 5, 5).count()
    assert first[("knn", "precision")][2] == n_rows


def test_baselines_modes(spark, sf001):
    with pytest.raises(ValueError):
        ej.evaluate_baselines_job(spark, sf001, mode="bogus")
    rows = ej.evaluate_baselines_job(spark, sf001, mode="loo", min_user=20, min_item=20).collect()
    assert {r.model for r in rows} == {"knn_basic", "svd"}
    assert all(0 <= r.value <= 1 for r in rows if r.metric != "rmse")
