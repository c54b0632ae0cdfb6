import pytest
from tastemap.plans import knn_jobs as kj

P = dict(min_user=5, min_item=5)


def test_folds_partition_and_sizes(spark, sf001):
    df = kj.split_user_kfold_job(spark, sf001, **P).toPandas()
    for _, grp in df.groupby("user_id"):
        sizes = grp.fold.value_counts().reindex(range(5), fill_value=0).tolist()
        m = len(grp)
        assert sizes == [m // 5 + (1 if f < m % 5 else 0) for f in range(5)]


def test_ranks_do_not_depend_on_bucketing(spark, sf001):
    from pyspark.sql import functions as F
    from tastemap.operators.ranking import hash_rank
    from tastemap.plans.cleaning_jobs import clean
    r = clean(spark, sf001, 5, 5).withColumn("_h", F.md5(F.concat_ws("|", F.lit("3"), "user_id", "item_id")))
    a = {(x.user_id, x.item_id): x.pos for x in hash_rank(r, "_h", ["user_id", "item_id"], bits=0).collect()}
    b = {(x.user_id, x.item_id): x.pos for x in hash_rank(r.repartition(7), "_h", ["user_id", "item_id"], bits=6).collect()}
    assert a == b and sorted(a.values()) == list(range(len(a)))
    g0 = {(x.user_id, x.item_id): x.pos for x in hash_rank(r, "_h", ["item_id"], group_cols=["user_id"], bits=0).collect()}
    g1 = {(x.user_id, x.item_id): x.pos for x in hash_rank(r, "_h", ["item_id"], group_cols=["user_id"], bits=4).collect()}
    assert g0 == g1


def test_key_rank_with_many_ranges(spark, sf001):
    from tastemap.operators.ranking import key_rank
    from tastemap.plans.cleaning_jobs import clean
    ids = clean(spark, sf001, 2, 2).select("user_id").distinct()
    got = {r.user_id: r.idx for r in key_rank(ids, "user_id", rows_per_bucket=50).collect()}
    assert [u for u, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(got)
