import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reference_rows import assert_same
from tastemap.operators import  similarity
from tastemap.plans import knn_jobs as kj

P = dict(min_user=5, min_item=5)

# Fourteen made-up ratings (user, item, rating, ts) with known cosines.
SMALL = [
    ("u1", "A", 5.0, 30), ("u1", "B", 3.0, 10), ("u1", "C", 4.0, 20),
    ("u2", "A", 4.0, 10), ("u2", "B", 2.0, 30), ("u2", "D", 5.0, 20),
    ("u3", "B", 5.0, 10), ("u3", "C", 1.0, 20), ("u3", "D", 2.0, 30), ("u3", "E", 4.0, 40),
    ("u4", "A", 1.0, 10), ("u4", "C", 5.0, 30), ("u4", "E", 3.0, 20),
    ("u5", "F", 4.0, 10),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, "user_id string, item_id string, rating double, ts long")


@pytest.mark.parametrize("bounds", [dict(), dict(part_items=2), dict(part_items=1), dict(pending_pairs=1, held_pairs=1), dict(pending_pairs=3)])
def test_cosines_on_small_table(spark, small, bounds):
    k1 = {(r.item_id, r.neighbor_id): r.sim for r in similarity.item_cosine(small, **bounds).collect()}
    k7 = {(r.item_id, r.neighbor_id): r.sim for r in similarity.item_cosine_corated(small, **bounds).collect()}
    expected = {("A", "B"): (0.575720, 0.996241), ("A", "C"): (0.595238, 0.765705), ("A", "D"): (0.573068, 1.0),
                ("A", "E"): (0.092582, 1.0), ("B", "C"): (0.425532, 0.707107), ("B", "D"): (0.602475, 0.689655),
                ("B", "E"): (0.648886, 1.0), ("C", "D"): (0.057307, 1.0), ("C", "E"): (0.586353, 0.745241),
                ("D", "E"): (0.297113, 1.0)}
    assert len(k1) == 20 and len(k7) == 20
    for (i, j), (a, b) in expected.items():
        for key in ((i, j), (j, i)):
            assert abs(k1[key] - a) < 1e-6 and abs(k7[key] - b) < 1e-6


@pytest.mark.parametrize("params,threshold", [(dict(min_user=5, min_item=5), 0.05), (dict(min_user=20, min_item=20), 0.05), (dict(min_user=2, min_item=2), 0.05)])
def test_approx_neighbors_meet_error_bounds(spark, sf001, params, threshold):
    exact = {(r.item_id, r.neighbor_id): r.sim for r in kj.item_neighbors_job(spark, sf001, **params).collect()}
    cos = {(r.item_id, r.neighbor_id): r.sim for r in kj.item_cosine_job(spark, sf001, **params).collect()}
    kth = {}
    for (i, _), s in exact.items():
        kth[i] = min(kth.get(i, 2.0), s)
    got = kj.approx_item_neighbors_job(spark, sf001, threshold=threshold, **params).collect()
    per_item = {}
    for r in got:
        assert abs(r.sim - cos[(r.item_id, r.neighbor_id)]) < 1e-9
        per_item.setdefault(r.item_id, []).append((r.rank, r.sim, r.neighbor_id))
        if (r.item_id, r.neighbor_id) not in exact:
            assert r.sim <= kth[r.item_id] + 1e-12
    for rows in per_item.values():
        rows.sort()
        assert len(rows) <= 20 and len({n for _, _, n in rows}) == len(rows)
        assert all(a[1] >= b[1] - 1e-12 for a, b in zip(rows, rows[1:]))
    found = sum(1 for r in got if (r.item_id, r.neighbor_id) in exact)
    assert found >= 0.9 * len(exact)


@pytest.mark.parametrize("name,fn", [
    ("knn_predict", kj.knn_predict_job),
    ("knn_recommend", kj.knn_recommend_job),
    ("knn_basic_predict", kj.knn_basic_predict_job),
])
def test_odd_rows_match_reference(spark, odd, name, fn):
    assert assert_same(fn(spark, odd, **P), odd, name, **P) > 0


def test_hot_reviewer_split_matches_reference(spark, sf001):
    from tastemap.plans.cleaning_jobs import clean
    ratings = clean(spark, sf001, 5, 5)
    df = similarity.item_cosine(ratings, part_items=7, pending_pairs=1000)
    assert assert_same(df, sf001, "item_cosine", **P) > 0


def test_what_is_shuffled_follows_the_distinct_pairs(spark):
    # Made-up reviewers: ten times as many with the same eight products send no more rows.
    def sent(reviewers):
        rows = [(f"u{u}", f"i{i}", 3.0) for u in range(reviewers) for i in range(8)]
        values = spark.createDataFrame(rows, "user_id string, item_id string, v double")
        return similarity.pair_sums(values).withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()

    for reviewers in (100, 1000):
        assert {r["count"] for r in sent(reviewers)} == {8 * 7 // 2}


def test_saved_model_answers_without_training(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    kj.save_load_knn_model_job(spark, sf001, output=path, **P)
    rows = kj.score_from_saved_knn_job(spark, sf001, model=path, output=str(tmp_path / "out"))
    assert assert_same(rows, sf001, "knn_predict", **P) > 0
    lists = spark.read.parquet(str(tmp_path / "out" / "recommendations"))
    assert assert_same(lists, sf001, "knn_recommend", **P) > 0
    with pytest.raises(AnalysisException):
        kj.score_from_saved_knn_job(spark, sf001, model=str(tmp_path / "missing"))


@pytest.mark.parametrize("min_user, min_item", [(5, 5), (50, 110)])
def test_everyone_gets_a_full_list(spark, sf001, min_user, min_item):
    limits = dict(min_user=min_user, min_item=min_item)
    lists = kj.recommend_whole_audience_job(spark, sf001, **limits)
    assert assert_same(lists, sf001, "recommend_whole_audience", **limits) > 0
    assert {r["count"] for r in lists.groupBy("user_id").count().collect()} == {10}
