"""Defined results where thresholds leave no rating, and for odd ids. All rows are made up for the tests."""

from tastemap.operators import cleaning, factorization
from tastemap.plans import evaluation_jobs, factor_jobs, knn_jobs
from tastemap.sources.tables import read_clean_ratings_csv, write_ratings_csv

NONE_LEFT = {"min_user": 10**6, "min_item": 10**6}


def test_saved_model_metrics_have_a_row_per_model_without_test_rows(spark, sf001):
    models = {r.model_id for r in factor_jobs.saved_models(spark, sf001)[0].collect()}
    errors = factor_jobs.rmse_job(spark, sf001, **NONE_LEFT).collect()
    assert {(r.model_id, r.n_test, r.rmse_score) for r in errors} == {(m, 0, None) for m in models}
    summary = factor_jobs.metric_summary_job(spark, sf001, **NONE_LEFT).collect()
    assert len(summary) == 4 * len(models) and {(r.n, r.mean) for r in summary} == {(0, None)}


def test_comparisons_name_every_metric_without_test_rows(spark, sf001):
    rows = evaluation_jobs.compare_models_job(spark, sf001, **NONE_LEFT).collect()
    assert {tuple(r) for r in rows} == {(m, None, None, None) for m in ("precision", "recall", "map", "ndcg", "rmse")}
    rows = evaluation_jobs.evaluate_leave_one_out_knn_job(spark, sf001, **NONE_LEFT).collect()
    assert len(rows) == 5 and all(r.value is None and r.n == 0 for r in rows)


def test_baseline_guess_is_null_without_ratings(spark, sf001):
    assert {r.score for r in knn_jobs.knn_basic_predict_job(spark, sf001, **NONE_LEFT).collect()} == {None}


def test_csv_folder_keeps_edge_blanks_and_line_breaks(spark, tmp_path):
    rows = [("A1 ", " P1", 4.0, 10), ("B\n2", 'P"2', 3.5, None), ("C,3", "P3", 1.0, 5)]
    path = write_ratings_csv(spark.createDataFrame(rows, "user_id string, item_id string, rating double, ts long"), str(tmp_path / "csv"))
    back = {(r[0], r[1], float(r[2]), r[3] and int(r[3])) for r in read_clean_ratings_csv(spark, path).collect()}
    assert back == set(rows)


def test_kcore_runs_until_nothing_changes(spark, monkeypatch):
    # A chain in which each removal makes one more reviewer or product too rare; a closed square stays.
    chain = [(f"u{k + d:03d}", f"i{k:03d}", 3.0, 1) for k in range(12) for d in (0, 1)]
    square = [(u, i, 3.0, 1) for u in ("x", "y") for i in ("p", "q")]
    frame = spark.createDataFrame(chain + square, "user_id string, item_id string, rating double, ts long")
    written, write = [], cleaning.cut_lineage
    monkeypatch.setattr(cleaning, "cut_lineage", lambda df: written.append(write(df)) or written[-1])
    assert {(r.user_id, r.item_id) for r in cleaning.kcore_ratings(frame, 2, 2).collect()} == {(u, i) for u, i, _, _ in square}
    assert sum("rating" in df.columns for df in written) == 1 and len(written) > 12  # many rounds, but the ratings are written once


def test_models_of_very_different_size_share_a_run(spark, monkeypatch):
    monkeypatch.setattr(factorization, "USERS_PER_CHUNK", 8)
    models = spark.createDataFrame([(1, "plain", 1, None), (2, "plain", 1, None)], "model_id long, kind string, n_factors int, mu double")
    users = spark.createDataFrame([(1, f"u{i}", [1.0], None) for i in range(60)] + [(2, "u0", [-1.0], None)],
                                  "model_id long, user_id string, factors array<double>, bias double")
    items = spark.createDataFrame([(m, f"i{i}", [float(i)], None) for m in (1, 2) for i in range(4)],
                                  "model_id long, item_id string, factors array<double>, bias double")
    lists = factorization.recommend(models, users, items, users.select("user_id"), n=2)
    assert {(r.model_id, r.rank, r.item_id, r.score) for r in lists.where("user_id = 'u0'").collect()} == {
        (1, 1, "i3", 3.0), (1, 2, "i2", 2.0), (2, 1, "i0", 0.0), (2, 2, "i1", -1.0)}
    assert lists.count() == 2 * 61
