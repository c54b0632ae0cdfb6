"""Offline evaluation jobs: split, train on the training rows only, build
top-10 lists and rating guesses for the held-out rows, and score them with
Precision/Recall/MAP/NDCG at 10 and RMSE.

Per-fold results of the k-fold jobs are written to a folder as each fold
finishes; a rerun with the same folder skips the finished folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import factorization as fm
from tastemap.operators import knn, metrics, similarity, splits, training
from tastemap.plans.cleaning_jobs import DEFAULT_MIN_ITEM, DEFAULT_MIN_USER, clean
from tastemap.plans.factor_jobs import global_fold_split, rmse_job, saved_model_user_metrics, saved_models
from tastemap.plans.training_jobs import BASELINE, baseline_scores, with_missing_ids
from tastemap.session import cut_lineage, new_output_path, read_if_written

K = 10
ALL_METRICS = (*metrics.METRICS, "rmse")


def _means(per_unit: DataFrame, model: str) -> DataFrame:
    long = metrics.long_metrics(per_unit, ["user_id"])
    return long.groupBy("metric").agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n")).select(
        F.lit(model).alias("model"), "metric", "value", "n"
    )


def _rmse_row(pred: DataFrame, model: str, pred_col: str = "stars") -> DataFrame:
    err = metrics.rmse(pred.withColumn("_p", F.col(pred_col).cast("double")), [], "_p")
    return err.select(F.lit(model).alias("model"), F.lit("rmse").alias("metric"), F.col("rmse").alias("value"), F.col("n_predicted").alias("n"))


def _requests(test: DataFrame) -> DataFrame:
    # (user_id, item_id) is unique among held-out rows and keys the requests.
    return test.select(F.to_json(F.array("user_id", "item_id")).alias("request_id"), "user_id", "item_id", "rating")


def _knn_parts(train: DataFrame, test: DataFrame, k_nb: int = 20):
    model = knn.train_item_knn(train, k_nb)
    model.neighbors = cut_lineage(model.neighbors)  # read for the lists, the guesses and the saved model
    users = test.select("user_id").distinct()
    lists = knn.knn_recommend(model, users, K)
    req = _requests(test)
    pred = knn.knn_predict(model, req).join(req.select("request_id", "rating"), on="request_id")
    return model, lists, pred


def _mf_parts(train: DataFrame, test: DataFrame, params: training.SgdParams, kind: str):
    factors = training.train_sgd(train, params)
    mu = training.mean_rating(train)
    models, users, items = training.as_model_tables(factors, 1, kind, params.k, mu)
    audience = test.select("user_id").distinct()
    lists = fm.recommend(models, users, items, audience, train.select("user_id", "item_id"), K)
    req = _requests(test)
    pred = fm.score_pairs(req, models, users, items).join(req.select("request_id", "rating"), on="request_id")
    return factors, lists.select("user_id", "rank", "item_id"), pred


def evaluate_leave_one_out_knn_job(
    spark: SparkSession, folder: str, k: int = 20, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM
) -> DataFrame:
    """Leave-one-out metrics of the item-neighbour model."""
    train, test = splits.train_test(splits.split_leave_one_out(clean(spark, folder, min_user, min_item)))
    _, lists, pred = _knn_parts(train, test, k)
    per = metrics.ranking_metrics(lists, test.select("user_id", "item_id"), K)
    return _every_metric(_means(per, "knn").unionByName(_rmse_row(pred, "knn")), ["knn"])


def _every_metric(rows: DataFrame, models: list[str]) -> DataFrame:
    """All five metrics of every model, also when there was nothing to measure."""
    names = rows.sparkSession.createDataFrame([(m,) for m in models], "model string")
    return metrics.complete(rows, names, ALL_METRICS)


def _single_item_units(lists: DataFrame, test: DataFrame) -> DataFrame:
    """One unit per held-out row: the user's list against that one item."""
    units = test.select("user_id", "item_id")
    hit = units.join(lists.where(F.col("rank") <= K).select("user_id", "item_id", "rank"), on=["user_id", "item_id"], how="left")
    found = F.col("rank").isNotNull()
    return hit.select(
        "user_id",
        "item_id",
        F.when(found, 1.0 / K).otherwise(0.0).alias("precision"),
        F.when(found, 1.0).otherwise(0.0).alias("recall"),
        F.when(found, 1.0 / F.col("rank")).otherwise(0.0).alias("map"),
        F.when(found, 1.0 / F.log2(F.col("rank") + 1)).otherwise(0.0).alias("ndcg"),
    )


def _fold_done(spark, path) -> bool:
    """Whether the table was written; anything else that stops reading it is an error."""
    return read_if_written(lambda: spark.read.parquet(path)) is not None


def _user_kfold(spark, folder, models, epochs, min_user, min_item, output, k_nb=20, n_folds=5, seed=42) -> DataFrame:
    out = output or new_output_path(spark, "user_kfold")
    ratings = clean(spark, folder, min_user, min_item)
    folded_path = f"{out}/folds"
    if not _fold_done(spark, folded_path):
        splits.split_user_kfold(ratings, n_folds, seed).write.mode("overwrite").parquet(folded_path)
    folded = spark.read.parquet(folded_path)
    for f in range(n_folds):
        fold_path = f"{out}/fold={f}"
        if _fold_done(spark, f"{fold_path}/units") and _fold_done(spark, f"{fold_path}/rmse"):
            continue
        train, test = splits.train_test(folded, f)
        unit_parts, rmse_parts = [], []
        for model in models:
            if model == "knn":
                _, lists, pred = _knn_parts(train, test, k_nb)
            else:
                params = training.SgdParams(k=20, epochs=epochs, seed=f, biased=(model == "mf_bias"))
                _, lists, pred = _mf_parts(train, test, params, "biased" if model == "mf_bias" else "plain")
            units = metrics.long_metrics(_single_item_units(lists, test), ["user_id", "item_id"])
            unit_parts.append(units.select(F.lit(model).alias("model"), "metric", "value"))
            rmse_parts.append(_rmse_row(pred, model).select("model", "metric", "value"))
        _union(unit_parts).write.mode("overwrite").parquet(f"{fold_path}/units")
        _union(rmse_parts).write.mode("overwrite").parquet(f"{fold_path}/rmse")
    units = spark.read.parquet(*[f"{out}/fold={f}/units" for f in range(n_folds)])
    errs = spark.read.parquet(*[f"{out}/fold={f}/rmse" for f in range(n_folds)])
    summary = metrics.summarise(units.unionByName(errs), ["model", "metric"])
    return _every_metric(summary.select("model", "metric", F.col("mean").alias("value"), "std", "n"), models)


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evaluate_user_kfold_knn_job(
    spark: SparkSession, folder: str, k: int = 20, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM, output=None
) -> DataFrame:
    """Per-reviewer five-fold metrics of the item-neighbour model: pooled
    per-row ranking metrics and per-fold RMSE, as mean and deviation."""
    return _user_kfold(spark, folder, ["knn"], 0, min_user, min_item, output, k)


def evaluate_user_kfold_job(
    spark: SparkSession, folder: str, epochs: int = 30, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM, output=None
) -> DataFrame:
    """Five folds x (knn, mf, mf_bias), each retrained on its fold's train rows."""
    return _user_kfold(spark, folder, ["knn", "mf", "mf_bias"], epochs, min_user, min_item, output)


def evaluate_leave_one_out_job(
    spark: SparkSession, folder: str, epochs: int = 15, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM, output=None,
    split=splits.split_leave_one_out,
) -> DataFrame:
    """Leave-one-out comparison of knn, mf and mf_bias trained on the split.

    Writes the clean ratings and every trained model under ``output``.
    """
    out = output or new_output_path(spark, "leave_one_out")
    clean(spark, folder, min_user, min_item).write.mode("overwrite").parquet(f"{out}/clean_ratings")
    ratings = spark.read.parquet(f"{out}/clean_ratings")
    train, test = splits.train_test(split(ratings))
    truth = test.select("user_id", "item_id")
    model, lists, pred = _knn_parts(train, test)
    model.save(f"{out}/models/knn")
    parts = [_means(metrics.ranking_metrics(lists, truth, K), "knn"), _rmse_row(pred, "knn")]
    for name, biased in (("mf", False), ("mf_bias", True)):
        params = training.SgdParams(k=20, epochs=epochs, biased=biased)
        factors, mlists, mpred = _mf_parts(train, test, params, "biased" if biased else "plain")
        training.save_factors(factors, params, f"{out}/models/{name}")
        parts += [_means(metrics.ranking_metrics(mlists, truth, K), name), _rmse_row(mpred, name)]
    return _every_metric(_union(parts), ["knn", "mf", "mf_bias"])


def evaluate_leave_last_by_time_job(
    spark: SparkSession, folder: str, epochs: int = 15, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM, output=None
) -> DataFrame:
    """The same comparison with each reviewer's latest rating held out."""
    return evaluate_leave_one_out_job(spark, folder, epochs, min_user, min_item, output, split=splits.split_leave_last_by_time)


def compare_models_job(spark, folder, k=20, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Metric x model table: the neighbour model trained on the global
    fold split against the first saved plain and biased models."""
    split = global_fold_split(spark, folder, min_user, min_item)
    train, test = split
    truth = test.select("user_id", "item_id")
    _, lists, pred = _knn_parts(train, test, k)
    knn_rows = _means(metrics.ranking_metrics(lists, truth, K), "knn").unionByName(_rmse_row(pred, "knn"))

    models, _, _ = saved_models(spark, folder)
    firsts = {r.kind: r.model_id for r in models.groupBy("kind").agg(F.min("model_id").alias("model_id")).collect()}
    per = saved_model_user_metrics(spark, folder, min_user, min_item, split=split)
    saved_rank = metrics.long_metrics(per, ["model_id", "user_id"]).groupBy("model_id", "metric").agg(F.avg("value").alias("value"))
    saved_err = rmse_job(spark, folder, min_user, min_item, split=split).select("model_id", F.lit("rmse").alias("metric"), F.col("rmse_stars").alias("value"))
    saved_rows = saved_rank.unionByName(saved_err)
    table = _every_metric(knn_rows, ["knn"]).select("metric", F.col("value").alias("knn"))
    for kind in ("plain", "biased"):
        mid = firsts.get(kind)
        part = saved_rows.where(F.col("model_id") == F.lit(mid)) if mid is not None else saved_rows.where(F.lit(False))
        table = table.join(part.select("metric", F.col("value").alias(kind)), on="metric", how="left")
    return table.select("metric", "knn", "plain", "biased")


def evaluate_baselines_job(spark, folder, mode: str = "loo", k=20, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Baseline neighbour (co-rated cosine, k most similar rated items) and
    baseline biased factor models, fitted on training rows only, under
    leave-one-out (``mode="loo"``) or five global folds (``"crossval"``)."""
    if mode not in ("loo", "crossval"):
        raise ValueError(f"mode must be 'loo' or 'crossval', not {mode!r}")
    ratings = clean(spark, folder, min_user, min_item)
    if mode == "loo":
        folds = [splits.train_test(cut_lineage(splits.split_leave_one_out(ratings)))]
    else:
        folded = cut_lineage(splits.split_global_kfold(ratings, 5, 42))
        folds = [splits.train_test(folded, f) for f in range(5)]
    units, preds = [], []
    for f, (train, test) in enumerate(folds):
        truth = test.select("user_id", "item_id")
        users = test.select("user_id").distinct()
        corated = cut_lineage(similarity.item_cosine_corated(train))
        kl = knn.knn_basic_recommend(train, corated, users, k, K, catalogue=ratings.select("item_id").distinct())
        kp = knn.knn_basic_predict(train, corated, _requests(test), k).join(_requests(test).select("request_id", "rating"), on="request_id")
        factors = training.train_sgd(train, BASELINE)
        mu = training.mean_rating(train)
        models, uf, itf = training.as_model_tables(factors, 1, "biased", BASELINE.k, mu)
        uf = with_missing_ids(uf, users, "user_id", BASELINE.k)
        itf = with_missing_ids(itf, ratings, "item_id", BASELINE.k)
        sl = fm.recommend(models, uf, itf, users, train.select("user_id", "item_id"), K, clip=(1.0, 5.0))
        sp = baseline_scores(factors, _requests(test), mu)
        for name, lists, pred in (("knn_basic", kl, kp), ("svd", sl, sp)):
            per = metrics.ranking_metrics(lists.select("user_id", "rank", "item_id"), truth, K)
            units.append(metrics.long_metrics(per, ["user_id"]).select(F.lit(name).alias("model"), "metric", "value"))
            preds.append(pred.select(F.lit(name).alias("model"), F.col("score").alias("_p"), "rating"))
    ranking = _union(units).groupBy("model", "metric").agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n"))
    err = metrics.rmse(_union(preds), ["model"], "_p").select("model", F.lit("rmse").alias("metric"), F.col("rmse").alias("value"), F.col("n_predicted").alias("n"))
    return _every_metric(ranking.unionByName(err), ["knn_basic", "svd"])
