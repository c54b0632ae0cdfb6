"""Jobs over the saved latent-factor models: scoring, top-N lists, model
folders and held-out evaluation. Each takes a session and the folder holding
the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import factorization as fm
from tastemap.operators import metrics, splits
from tastemap.operators.segments import segment_lists, usable
from tastemap.plans.cleaning_jobs import DEFAULT_MIN_ITEM, DEFAULT_MIN_USER, clean
from tastemap.session import cut_lineage, new_output_path
from tastemap.sources.tables import read_table


def saved_models(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``factor_models``, ``user_factors`` and ``item_factors``; factor rows
    are collapsed to one per (model_id, id)."""
    models = read_table(spark, folder, "factor_models")
    users = read_table(spark, folder, "user_factors").dropDuplicates(["model_id", "user_id"])
    items = read_table(spark, folder, "item_factors").dropDuplicates(["model_id", "item_id"])
    return models, users, items


def mf_predict_job(spark, folder) -> DataFrame:
    """Scores of the requested pairs under every saved plain model."""
    models, users, items = saved_models(spark, folder)
    scored = fm.score_pairs(read_table(spark, folder, "score_requests"), models, users, items, kinds=("plain",))
    return scored.select("request_id", "model_id", "user_id", "item_id", "score", "stars")


def mf_bias_predict_job(spark, folder) -> DataFrame:
    """Scores of the requested pairs under every saved model, by its kind."""
    models, users, items = saved_models(spark, folder)
    return fm.score_pairs(read_table(spark, folder, "score_requests"), models, users, items)


def mf_recommend_job(spark, folder, n=10, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Top-10 unrated products per audience reviewer under each saved model."""
    models, users, items = saved_models(spark, folder)
    seen = clean(spark, folder, min_user, min_item).select("user_id", "item_id")
    return fm.recommend(models, users, items, read_table(spark, folder, "audience"), seen, n)


def mf_recommend_including_seen_job(spark, folder, n=10) -> DataFrame:
    """Top-10 products per audience reviewer under each saved model, rated ones included."""
    models, users, items = saved_models(spark, folder)
    return fm.recommend(models, users, items, read_table(spark, folder, "audience"), None, n)


def save_load_mf_model_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Check, write and read back the saved models as one model folder."""
    models, users, items = saved_models(spark, folder)
    path = fm.save_models(models, users, items, output or new_output_path(spark, "factor_models"))
    return fm.model_rows(*fm.load_models(spark, path))


def segment_reviewers_job(spark: SparkSession, folder: str, segments: int = 8, seed: int = 0) -> DataFrame:
    """Reviewers of each saved model in ``segments`` groups of similar factor lists.

    ``distance`` is that to the mean list of the reviewer's segment. A list of the
    wrong length, or with a null or non-finite entry, joins no segment.
    """
    models, users, _ = saved_models(spark, folder)
    lists = users.join(F.broadcast(models.select("model_id", "n_factors")), on="model_id")
    lists = cut_lineage(lists.select("model_id", "user_id", "factors", usable(F.col("factors"), F.col("n_factors")).alias("good")))
    found = segment_lists(lists.where("good").drop("good"), segments, seed).select("model_id", "user_id", "segment", "distance")
    none = lists.where("not good").select("model_id", "user_id", F.lit(None).cast("int").alias("segment"), F.lit(None).cast("double").alias("distance"))
    return found.unionByName(none)


def mf_init_job(spark, folder, k=20, seed=0, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Seeded initial factors, zero biases and the mean rating of the clean ratings."""
    return fm.init_factors(clean(spark, folder, min_user, min_item), k, seed)


# ---------------------------------------------------------------- held-out evaluation


def global_fold_split(spark, folder, min_user, min_item, test_fold=0, n_folds=5, seed=42):
    """(train, test) of the global seeded folds of R; the fold table is
    written once so both sides read it instead of re-ranking R."""
    ratings = clean(spark, folder, min_user, min_item)
    folded = cut_lineage(splits.split_global_kfold(ratings, n_folds, seed))
    return splits.train_test(folded, test_fold)


def saved_model_lists(spark, folder, train, test, n=10) -> DataFrame:
    """Top-n lists of every saved model for the test reviewers, leaving out their training products."""
    models, users, items = saved_models(spark, folder)
    audience = test.select("user_id").distinct()
    return fm.recommend(models, users, items, audience, train.select("user_id", "item_id"), n)


def saved_model_user_metrics(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM, k=10, split=None) -> DataFrame:
    """Per (model_id, test user): precision, recall, map, ndcg at ``k`` of the
    saved models' lists against the held-out fold."""
    train, test = split or global_fold_split(spark, folder, min_user, min_item)
    models, _, _ = saved_models(spark, folder)
    truth = fm.for_each_model(test.select("user_id", "item_id"), fm.models_of_kind(models).select("model_id"))
    lists = saved_model_lists(spark, folder, train, test, k)
    return metrics.ranking_metrics(lists, truth, k, keys=("model_id", "user_id"))


def _metric_job(metric):
    def job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
        per = saved_model_user_metrics(spark, folder, min_user, min_item)
        return per.select("model_id", "user_id", F.col(metric).cast("double").alias("value"))

    job.__name__ = f"{metric}_at_k_job"
    job.__doc__ = f"Per (model, test user) {metric} at 10 of the saved models."
    return job


precision_at_k_job = _metric_job("precision")
recall_at_k_job = _metric_job("recall")
map_at_k_job = _metric_job("map")
ndcg_at_k_job = _metric_job("ndcg")


def rmse_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM, split=None) -> DataFrame:
    """Per saved model: held-out counts, squared-error sums and RMSE by raw
    score and by stars."""
    _, test = split or global_fold_split(spark, folder, min_user, min_item)
    models, users, items = saved_models(spark, folder)
    # (user_id, item_id) is unique in the test rows, so it serves as the request key.
    requests = test.select(F.to_json(F.array("user_id", "item_id")).alias("request_id"), "user_id", "item_id", "rating")
    scored = fm.score_pairs(requests, models, users, items).join(
        requests.select("request_id", "rating"), on="request_id"
    )
    by_score = metrics.rmse(scored, ["model_id"], "score").select(
        "model_id", "n_test", "n_predicted", F.col("sse").alias("sse_score"), F.col("rmse").alias("rmse_score")
    )
    by_stars = metrics.rmse(scored.withColumn("stars", F.col("stars").cast("double")), ["model_id"], "stars").select(
        "model_id", F.col("sse").alias("sse_stars"), F.col("rmse").alias("rmse_stars")
    )
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_test", "n_predicted")]
    return models.select("model_id").join(by_score.join(by_stars, on="model_id"), on="model_id", how="left").select(
        "model_id", *counted, "sse_score", "rmse_score", "sse_stars", "rmse_stars"
    )


def metric_summary_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Mean and population deviation of the saved models' per-reviewer metrics."""
    per = saved_model_user_metrics(spark, folder, min_user, min_item)
    rows = metrics.summarise(metrics.long_metrics(per, ["model_id", "user_id"]), ["model_id", "metric"])
    return metrics.complete(rows, saved_models(spark, folder)[0].select("model_id"), metrics.METRICS)


def evaluate_saved_models_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """One long table: mean ranking metrics over test users and RMSE by
    score and by stars, per saved model."""
    split = global_fold_split(spark, folder, min_user, min_item)
    per = saved_model_user_metrics(spark, folder, min_user, min_item, split=split)
    ranking = metrics.long_metrics(per, ["model_id", "user_id"]).groupBy("model_id", "metric").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("n")
    )
    err = rmse_job(spark, folder, min_user, min_item, split=split)
    errors = err.select(
        "model_id",
        F.explode(
            F.array(
                F.struct(F.lit("rmse_score").alias("metric"), F.col("rmse_score").alias("value"), F.col("n_predicted").alias("n")),
                F.struct(F.lit("rmse_stars").alias("metric"), F.col("rmse_stars").alias("value"), F.col("n_predicted").alias("n")),
            )
        ).alias("_e"),
    ).select("model_id", "_e.metric", "_e.value", "_e.n")
    ranking = metrics.complete(ranking, saved_models(spark, folder)[0].select("model_id"), metrics.METRICS)
    return ranking.unionByName(errors)
