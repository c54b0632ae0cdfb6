import pytest

from reference_rows import assert_same
from tastemap.plans import cleaning_jobs as cj


@pytest.mark.parametrize("name,fn", [
    ("rating_histogram", cj.rating_histogram_job),
    ("dataset_summary", cj.dataset_summary_job),
    ("preview_ratings", cj.preview_ratings_job),
    ("activity_counts", cj.activity_counts_job),
    ("activity_stats", cj.activity_stats_job),
    ("most_active", cj.most_active_job),
])
@pytest.mark.parametrize("params", [dict(min_user=5, min_item=5), dict(min_user=50, min_item=110)])
def test_profiles_match_reference(spark, sf001, name, fn, params):
    assert_same(fn(spark, sf001, **params), sf001, name, **params)


def test_approx_summary_within_bounds(spark, sf001):
    exact = cj.dataset_summary_job(spark, sf001, 2, 2).first()
    approx = cj.approx_dataset_summary_job(spark, sf001, 2, 2).first()
    assert approx.n_rows == exact.n_rows and approx.n_columns == 4
    for k in ("n_users", "n_items"):
        e, a = exact[k], approx[k]
        assert (a == e) if e < 1000 else abs(a - e) <= 0.05 * e


def test_approx_quartiles_within_rank_bounds(spark, sf001):
    counts = cj.activity_counts_job(spark, sf001, 2, 2).toPandas()
    got = {r.kind: r for r in cj.approx_activity_stats_job(spark, sf001, 2, 2).collect()}
    for kind, grp in counts.groupby("kind"):
        values = sorted(grp.n)
        row = got[kind]
        assert row["count"] == len(values) and row["min"] == values[0] and row["max"] == values[-1]
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            positions = [i for i, x in enumerate(values) if x == v]
            target = q * (len(values) - 1)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(values) + 1
