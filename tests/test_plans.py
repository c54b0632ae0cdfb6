"""Physical-plan properties that matter at scale."""

import pytest

from tastemap.plans import cleaning_jobs as cj
from tastemap.plans import factor_jobs as fj
from tastemap.plans import knn_jobs as kj

P = dict(min_user=5, min_item=5)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn,params", [
    (cj.dedupe_ratings_job, {}),
    (cj.activity_stats_job, P),
    (kj.split_user_kfold_job, P),
    (kj.split_global_kfold_job, P),
    (kj.unseen_items_job, P),
    (kj.knn_recommend_job, P),
    (kj.knn_basic_recommend_job, P),
    (fj.mf_recommend_job, P),
    (fj.mf_bias_predict_job, {}),
])
def test_no_row_python_udf_no_nested_loops(spark, sf001, fn, params):
    plan = _plan(fn(spark, sf001, **params))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_landed_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(cj.dedupe_ratings_job(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    assert scan and all("received_at" not in line for line in scan)


def test_dedupe_shuffles_landed_lines_once(spark, sf001):
    plan = _plan(cj.dedupe_ratings_job(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("fn,params", [
    (cj.most_active_job, P),
    (kj.knn_recommend_job, P),
])
def test_top_k_limits_rows_before_the_shuffle(spark, sf001, fn, params):
    plan = _plan(fn(spark, sf001, **params))
    assert "WindowGroupLimit" in plan
