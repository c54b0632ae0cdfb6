"""Jobs over the clean ratings: codes, vectors, splits and the item-neighbour
model. Each takes a session and the folder holding the shop tables.

``recommend_next_products_job`` is the flagship: it cleans the landed lines,
trains the neighbour model and writes ten products per reviewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import cleaning, encoding, knn, similarity, splits
from tastemap.plans.cleaning_jobs import DEFAULT_MIN_ITEM, DEFAULT_MIN_USER, clean, dedupe_ratings_job
from tastemap.session import cut_lineage, new_output_path, small_tasks
from tastemap.sources.tables import read_table


def encode_ids_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Dense codes of reviewers and products in id order."""
    return encoding.encode_ids(clean(spark, folder, min_user, min_item))


def item_vectors_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Each product's raters, ratings, rater count and norm."""
    return encoding.item_vectors(clean(spark, folder, min_user, min_item))


def user_item_sets_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Each reviewer's sorted product set, its size and the catalogue size."""
    return encoding.user_item_sets(clean(spark, folder, min_user, min_item))


def unseen_items_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """For each audience reviewer, every catalogue product they have not rated."""
    return encoding.unseen_items(clean(spark, folder, min_user, min_item), read_table(spark, folder, "audience"))


def split_leave_one_out_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Clean ratings marked train/test, holding out each reviewer's greatest product id."""
    return splits.split_leave_one_out(clean(spark, folder, min_user, min_item))


def split_leave_last_by_time_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Clean ratings marked train/test, holding out each reviewer's latest rating."""
    return splits.split_leave_last_by_time(clean(spark, folder, min_user, min_item))


def split_user_kfold_job(spark, folder, n=5, seed=42, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Clean ratings with a seeded per-reviewer fold number."""
    return splits.split_user_kfold(clean(spark, folder, min_user, min_item), n, seed)


def split_global_kfold_job(spark, folder, n=5, seed=42, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Clean ratings with a seeded global fold number."""
    return splits.split_global_kfold(clean(spark, folder, min_user, min_item), n, seed)


def item_cosine_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """All-raters cosine of every two products with a common reviewer."""
    return similarity.item_cosine(clean(spark, folder, min_user, min_item))


def item_cosine_corated_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Co-rated cosine of every two products with a common reviewer."""
    return similarity.item_cosine_corated(clean(spark, folder, min_user, min_item))


def item_neighbors_job(
    spark: SparkSession, folder: str, k: int = 20, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM, output=None
) -> DataFrame:
    """Train the neighbour model, save it, and return its neighbour lists."""
    model = knn.train_item_knn(clean(spark, folder, min_user, min_item), k)
    path = output or new_output_path(spark, "item_knn")
    model.save(path)
    return knn.ItemKnnModel.load(spark, path).neighbors


def approx_item_neighbors_job(
    spark: SparkSession, folder: str, k: int = 20, threshold: float = 0.05, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM
) -> DataFrame:
    """Neighbour lists with exact sims from sampled-estimate candidates."""
    return knn.approx_item_neighbors(clean(spark, folder, min_user, min_item), k, threshold)


def save_load_knn_model_job(
    spark: SparkSession, folder: str, k: int = 20, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM, output=None
) -> DataFrame:
    """Save a freshly trained model and return the neighbour rows read back."""
    model = knn.train_item_knn(clean(spark, folder, min_user, min_item), k)
    path = model.save(output or new_output_path(spark, "item_knn"))
    return knn.ItemKnnModel.load(spark, path).neighbors


def _model(spark, folder, k, min_user, min_item) -> knn.ItemKnnModel:
    return knn.train_item_knn(clean(spark, folder, min_user, min_item), k)


def knn_predict_job(spark, folder, k=20, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Neighbour-based star guesses for the requested pairs."""
    return knn.knn_predict(_model(spark, folder, k, min_user, min_item), read_table(spark, folder, "score_requests"))


def knn_predict_full_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Star guesses from similarity to all the reviewer's rated products."""
    ratings = clean(spark, folder, min_user, min_item)
    return knn.knn_predict_full(ratings, similarity.item_cosine(ratings), read_table(spark, folder, "score_requests"))


def _audience(spark, folder) -> DataFrame:
    return encoding.audience_users(read_table(spark, folder, "audience"))


def knn_recommend_job(spark, folder, k=20, n=10, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Top-10 unseen products per audience reviewer by neighbour score."""
    return knn.knn_recommend(_model(spark, folder, k, min_user, min_item), _audience(spark, folder), n)


def knn_recommend_by_stars_job(spark, folder, k=20, n=10, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Top-10 unseen products per audience reviewer by whole stars, ties in model item order."""
    return knn.knn_recommend(_model(spark, folder, k, min_user, min_item), _audience(spark, folder), n, rank_by="stars")


def knn_recommend_full_job(spark, folder, n=10, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Top-10 unseen products per audience reviewer scored from all rated products."""
    ratings = clean(spark, folder, min_user, min_item)
    return knn.knn_recommend_full(ratings, similarity.item_cosine(ratings), _audience(spark, folder), n)


def knn_basic_predict_job(spark, folder, k=20, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Baseline neighbour guesses (k most similar rated products, mean fallback)."""
    ratings = clean(spark, folder, min_user, min_item)
    corated = similarity.item_cosine_corated(ratings)
    return knn.knn_basic_predict(ratings, corated, read_table(spark, folder, "score_requests"), k)


def knn_basic_recommend_job(spark, folder, k=20, n=10, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Top-10 unseen products per audience reviewer by the baseline guess."""
    ratings = clean(spark, folder, min_user, min_item)
    corated = similarity.item_cosine_corated(ratings)
    return knn.knn_basic_recommend(ratings, corated, _audience(spark, folder), k, n)


def recommend_whole_audience_job(
    spark: SparkSession, folder: str, k=20, n=10, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM, output: str | None = None,
) -> DataFrame:
    """A full list of ``n`` products for everyone in the audience, new reviewers too.

    First come the products that the neighbour model recommends, then the most
    rated products of all deduplicated ratings that the reviewer does not know yet.
    The lists are written to ``output``.
    """
    rated = cut_lineage(dedupe_ratings_job(spark, folder).select("user_id", "item_id"))
    users = _audience(spark, folder)
    personal = cut_lineage(knn.knn_recommend(_model(spark, folder, k, min_user, min_item), users, n).select("user_id", "rank", "item_id", "score"))
    path = output or new_output_path(spark, "audience_lists")
    knn.fill_up(personal, users, rated, n).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_from_saved_knn_job(
    spark: SparkSession, folder: str, model: str | None = None, k: int = 20, n: int = 10,
    min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM, output: str | None = None,
) -> DataFrame:
    """Answer score requests from a saved neighbour model, without training.

    ``model`` is a folder written by :func:`save_load_knn_model_job`; without
    one, a model is trained and saved first. The audience's top-``n`` lists
    from the same model go to ``<output>/recommendations``.
    """
    out = output or new_output_path(spark, "score_from_saved_knn")
    if model is None:
        model = _model(spark, folder, k, min_user, min_item).save(f"{out}/model")
    saved = knn.ItemKnnModel.load(spark, model)
    knn.knn_recommend(saved, _audience(spark, folder), n).write.mode("overwrite").parquet(f"{out}/recommendations")
    return knn.knn_predict(saved, read_table(spark, folder, "score_requests"))


def recommend_next_products_job(
    spark: SparkSession,
    folder: str,
    min_user: int = 20,
    min_item: int = 20,
    k: int = 20,
    n: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Which ten products should each reviewer see next?

    Cleans the landed lines (writing the clean ratings), trains the item
    neighbour model on them, scores every reviewer's unseen products from
    the neighbours of what they rated, and writes the top ``n`` lists.
    """
    out = output or new_output_path(spark, "recommend_next_products")
    raw = read_table(spark, folder, "ratings_raw")
    with small_tasks(spark, raw.count()):
        cleaning.clean_ratings(raw, min_user, min_item).write.mode("overwrite").parquet(f"{out}/clean_ratings")
    ratings = spark.read.parquet(f"{out}/clean_ratings")
    model = knn.train_item_knn(ratings, k)
    model.neighbors.write.mode("overwrite").parquet(f"{out}/neighbors")
    model = knn.ItemKnnModel(spark.read.parquet(f"{out}/neighbors"), ratings, k)
    users = ratings.select("user_id").distinct()
    knn.knn_recommend(model, users, n).write.mode("overwrite").parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")
