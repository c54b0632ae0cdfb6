"""Train/test splits for offline evaluation.

Hold-out rows are chosen by an aggregate per user (partially aggregated, so
a hot user costs one small row per task) and joined back on the unique
(user, item) key. Folds rank rows by a seeded MD5, bucketed so a hot user is
ranked by many tasks (see :mod:`tastemap.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators.ranking import fold_of, hash_rank

PAIR_KEY = ["user_id", "item_id"]


def _mark_test(ratings: DataFrame, held_out: DataFrame) -> DataFrame:
    flagged = held_out.select(*PAIR_KEY, F.lit("test").alias("_split"))
    return ratings.join(flagged, on=PAIR_KEY, how="left").select(
        *ratings.columns, F.coalesce("_split", F.lit("train")).alias("split")
    )


def split_leave_one_out(ratings: DataFrame) -> DataFrame:
    """Each user's row with the greatest item id is 'test'; the rest 'train'."""
    last = ratings.groupBy("user_id").agg(F.max("item_id").alias("item_id"))
    return _mark_test(ratings, last)


def split_leave_last_by_time(ratings: DataFrame) -> DataFrame:
    """Each user's latest row is 'test' (a null time counts below any time;
    ties go to the greatest item id); the rest 'train'."""
    latest = ratings.groupBy("user_id").agg(
        F.max(F.struct(F.col("ts").isNotNull().alias("has_ts"), F.col("ts"), F.col("item_id"))).alias("_m")
    )
    return _mark_test(ratings, latest.select("user_id", F.col("_m.item_id").alias("item_id")))


def _hashed(ratings: DataFrame, seed: int) -> DataFrame:
    return ratings.withColumn("_h", F.md5(F.concat_ws("|", F.lit(str(seed)), "user_id", "item_id")))


def split_user_kfold(ratings: DataFrame, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Per user, rows ordered by MD5 of ``seed|user|item`` (ties by item) and
    cut into ``n_folds`` near-equal consecutive chunks; adds ``fold``."""
    ranked = hash_rank(_hashed(ratings, seed), "_h", ["item_id"], group_cols=["user_id"], pos_col="_pos", size_col="_m")
    return ranked.select(*ratings.columns, fold_of(F.col("_pos"), F.col("_m"), n_folds).alias("fold"))


def split_global_kfold(ratings: DataFrame, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """All rows ordered by MD5 of ``seed|user|item`` (ties by user, item) and
    cut into ``n_folds`` near-equal consecutive chunks; adds ``fold``."""
    n = ratings.count()
    ranked = hash_rank(_hashed(ratings, seed), "_h", PAIR_KEY, pos_col="_pos", size_col=None)
    return ranked.select(*ratings.columns, fold_of(F.col("_pos"), F.lit(n), n_folds).alias("fold"))


def train_test(split: DataFrame, test_fold: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(train, test) from a split table with a ``split`` or a ``fold`` column."""
    cols = [c for c in split.columns if c not in ("split", "fold")]
    if "split" in split.columns:
        return (
            split.where(F.col("split") == "train").select(*cols),
            split.where(F.col("split") == "test").select(*cols),
        )
    return (
        split.where(F.col("fold") != test_fold).select(*cols),
        split.where(F.col("fold") == test_fold).select(*cols),
    )
