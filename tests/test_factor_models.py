import pytest
from pyspark.sql import functions as F
from tastemap.operators import factorization as fm
from tastemap.plans import factor_jobs as fj

P = dict(min_user=5, min_item=5)


def test_unknown_kind_fails(spark):
    models = spark.createDataFrame([(1, "plain", 2, None), (2, "weird", 2, 3.0)],
                                   "model_id long, kind string, n_factors int, mu double")
    with pytest.raises(ValueError):
        fm.models_of_kind(models)


def test_factor_length_check(spark):
    models = spark.createDataFrame([(1, "plain", 2, None)], "model_id long, kind string, n_factors int, mu double")
    users = spark.createDataFrame([(1, "u", [0.1, 0.2, 0.3], None)], "model_id long, user_id string, factors array<double>, bias double")
    items = spark.createDataFrame([(1, "i", [0.1, 0.2], None)], "model_id long, item_id string, factors array<double>, bias double")
    with pytest.raises(ValueError):
        fm.check_factor_lengths(models, users, items)


def test_recommend_blocks_agree_with_single_block(spark, sf001, monkeypatch):
    base = sorted(map(tuple, fj.mf_recommend_including_seen_job(spark, sf001).collect()))
    monkeypatch.setattr(fm, "ITEMS_PER_BLOCK", 100)
    monkeypatch.setattr(fm, "USERS_PER_CHUNK", 16)
    blocked = sorted(map(tuple, fj.mf_recommend_including_seen_job(spark, sf001).collect()))
    assert base == blocked and len(base) > 0


def test_init_factors_statistics(spark, sf001):
    df = fj.mf_init_job(spark, sf001, k=20, seed=3, min_user=2, min_item=2)
    again = fj.mf_init_job(spark, sf001, k=20, seed=3, min_user=2, min_item=2)
    stats = df.select(F.explode("factors").alias("x")).agg(F.count("x"), F.avg("x"), F.stddev_samp("x")).first()
    assert stats[0] >= 10000 and abs(stats[1]) < 0.005 and abs(stats[2] - 0.1) < 0.003
    a = {(r.side, r.id): r.factors for r in df.collect()}
    b = {(r.side, r.id): r.factors for r in again.collect()}
    assert a == b
    row = df.first()
    assert row.bias == 0.0 and len(row.factors) == 20


def test_loaded_model_folder_scores_like_the_tables(spark, sf001, tmp_path):
    from tastemap.sources.tables import read_table
    models, users, items = fj.saved_models(spark, sf001)
    path = fm.save_models(models, users, items, str(tmp_path / "models"))
    requests = read_table(spark, sf001, "score_requests")
    before = sorted(map(tuple, fm.score_pairs(requests, models, users, items).collect()), key=str)
    after = sorted(map(tuple, fm.score_pairs(requests, *fm.load_models(spark, path)).collect()), key=str)
    assert before == after and len(before) == 2 * requests.count()
