import pytest

from reference_rows import assert_same
from tastemap import session
from tastemap.plans import cleaning_jobs as cj


@pytest.mark.parametrize("name,fn", [
    ("read_ratings", cj.read_ratings_job),
    ("drop_incomplete", cj.drop_incomplete_job),
    ("coerce_ratings", cj.coerce_ratings_job),
    ("dedupe_ratings", cj.dedupe_ratings_job),
    ("quarantine_bad_ratings", cj.quarantine_bad_ratings_job),
    ("to_stars", cj.to_stars_job),
])
def test_line_steps_match_reference(spark, sf001, odd, name, fn):
    for folder in (sf001, odd):
        n = assert_same(fn(spark, folder), folder, name)
        assert n > 0


@pytest.mark.parametrize("params", [dict(min_user=5, min_item=5), dict(min_user=3, min_item=8), dict(min_user=50, min_item=110)])
def test_filters_match_reference(spark, sf001, params):
    assert_same(cj.filter_active_users_job(spark, sf001, params["min_user"]), sf001, "filter_active_users", min_user=params["min_user"])
    n = assert_same(cj.filter_popular_items_job(spark, sf001, **params), sf001, "filter_popular_items", **params)
    if params["min_user"] < 50:
        assert n > 0


def test_sample_is_exact_and_matches_reference(spark, sf001):
    df = cj.sample_ratings_job(spark, sf001, fraction=0.37, seed=7, min_user=5, min_item=5)
    n = assert_same(df, sf001, "sample_ratings", fraction=0.37, seed=7, min_user=5, min_item=5)
    assert n > 1000


def test_clean_ratings_writes_table_csv_and_histogram(spark, sf001, tmp_path):
    out = str(tmp_path / "clean")
    df = cj.clean_ratings_job(spark, sf001, min_user=5, min_item=5, output=out)
    assert_same(df, sf001, "clean_ratings", min_user=5, min_item=5)
    hist = spark.read.parquet(f"{out}/rating_histogram")
    assert_same(hist, sf001, "rating_histogram", min_user=5, min_item=5)
    csv_rows = spark.read.option("header", "true").csv(f"{out}/ratings_csv")
    assert csv_rows.columns == ["user_id", "item_id", "rating", "ts"]
    assert csv_rows.count() == df.count()


def test_export_round_trip(spark, sf001, tmp_path):
    df = cj.export_clean_ratings_job(spark, sf001, min_user=5, min_item=5, output=str(tmp_path / "csv"))
    assert_same(df, sf001, "clean_ratings", digits=12, min_user=5, min_item=5)


def test_kcore_is_fixpoint_of_both_filters(spark, sf001):
    import pandas as pd
    got = cj.kcore_ratings_job(spark, sf001, min_user=5, min_item=5).toPandas()
    base = cj.dedupe_ratings_job(spark, sf001).toPandas()
    cur = base
    while True:
        u = cur.groupby("user_id").item_id.transform("size") >= 5
        cur2 = cur[u]
        i = cur2.groupby("item_id").user_id.transform("size") >= 5
        cur2 = cur2[i]
        if len(cur2) == len(cur):
            break
        cur = cur2
    key = lambda d: sorted(zip(d.user_id, d.item_id))
    assert key(got) == key(cur) and len(got) > 0
    assert (got.groupby("user_id").size() >= 5).all() and (got.groupby("item_id").size() >= 5).all()


def test_more_lines_are_cleaned_by_more_tasks_not_by_larger_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cj, "TASK_ROWS", 100)
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    # Lines made up for the test.
    lines = spark.range(3000).selectExpr("1L batch_id", "id line_no", "now() received_at", "concat('u', id % 50) user_id", "concat('i', id) item_id", "'4' rating", "'1' ts")
    lines.write.parquet(f"{tmp_path}/ratings_raw.parquet")
    assert cj.dedupe_ratings_job(spark, str(tmp_path)).rdd.getNumPartitions() == 8 + 30
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with session.small_tasks(spark, 3000):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert cj.filter_active_users_job(spark, str(tmp_path), 50).count() == 3000
