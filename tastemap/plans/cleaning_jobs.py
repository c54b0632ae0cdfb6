"""Jobs over the landed rating lines: each takes a session and the folder
holding the shop tables, and returns a DataFrame.

``clean_ratings_job`` is the cleaning job proper: besides returning the
clean ratings R it writes them as a table and as a headered CSV folder, and
writes the star histogram before and after cleaning as a side table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import cleaning, profiling
from tastemap.session import TASK_ROWS, cut_lineage, new_output_path, small_tasks
from tastemap.sources.tables import read_clean_ratings_csv, read_ratings_csv, read_table, write_ratings_csv
from tastemap.functions.columns import parse_double, parse_long_truncated, to_stars

DEFAULT_MIN_USER = 50
DEFAULT_MIN_ITEM = 110


def raw_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The landed rating lines table of ``folder``."""
    return read_table(spark, folder, "ratings_raw")


def _written(spark: SparkSession, folder: str, steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``steps`` make of the landed table in ``folder``, written once by tasks of bounded size."""
    raw = raw_ratings(spark, folder)
    with small_tasks(spark, raw.count()):
        return cut_lineage(steps(raw))


def clean(spark: SparkSession, folder: str, min_user: int = DEFAULT_MIN_USER, min_item: int = DEFAULT_MIN_ITEM) -> DataFrame:
    """The clean ratings R of the landed table in ``folder``, written once to
    the shared checkpoint folder: every job reads R several times (counts,
    joins, model fits), and none of them should rescan the landed lines."""
    return _written(spark, folder, lambda raw: cleaning.clean_ratings(raw, min_user, min_item))


def read_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines, one row per (batch_id, line_no), four text fields with null tokens as NULL."""
    return cleaning.read_ratings(raw_ratings(spark, folder)).select(
        "batch_id", "line_no", "user_id", "item_id", "rating", "ts"
    )


def drop_incomplete_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that have a user, a product and a rating."""
    return cleaning.drop_incomplete(read_ratings_job(spark, folder))


def coerce_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Complete lines with rating parsed to double and time to bigint; unparsable ratings dropped."""
    return cleaning.coerce_ratings(drop_incomplete_job(spark, folder)).select(
        "batch_id", "line_no", "user_id", "item_id", "rating", "ts"
    )


def dedupe_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (user, product): mean rating and latest time over the pair's lines."""
    raw = raw_ratings(spark, folder)
    return cleaning.dedupe_ratings(cleaning.valid_lines(raw, tasks=8 + raw.count() // TASK_ROWS))


def filter_active_users_job(spark: SparkSession, folder: str, min_user: int = DEFAULT_MIN_USER) -> DataFrame:
    """Deduplicated ratings of reviewers with at least ``min_user`` products."""
    return _written(spark, folder, lambda raw: cleaning.filter_active_users(cleaning.dedupe_ratings(cleaning.valid_lines(raw)), min_user))


def filter_popular_items_job(
    spark: SparkSession, folder: str, min_user: int = DEFAULT_MIN_USER, min_item: int = DEFAULT_MIN_ITEM
) -> DataFrame:
    """Ratings of active reviewers for products with at least ``min_item`` of them."""
    return clean(spark, folder, min_user, min_item)


def sample_ratings_job(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.5,
    seed: int = 42,
    min_user: int = DEFAULT_MIN_USER,
    min_item: int = DEFAULT_MIN_ITEM,
) -> DataFrame:
    """An exact-size seeded sample of the filtered ratings."""
    return cleaning.sample_ratings(filter_popular_items_job(spark, folder, min_user, min_item), fraction, seed)


def kcore_ratings_job(
    spark: SparkSession, folder: str, min_user: int = DEFAULT_MIN_USER, min_item: int = DEFAULT_MIN_ITEM
) -> DataFrame:
    """The largest subset where every reviewer and product meets its minimum count."""
    return cleaning.kcore_ratings(dedupe_ratings_job(spark, folder), min_user, min_item)


def clean_ratings_job(
    spark: SparkSession,
    folder: str,
    min_user: int = DEFAULT_MIN_USER,
    min_item: int = DEFAULT_MIN_ITEM,
    fraction: float | None = None,
    seed: int = 42,
    output: str | None = None,
) -> DataFrame:
    """Clean the landed lines and write R (Parquet and CSV) plus the star
    histogram before and after cleaning. Returns R read back from the table.

    The landed lines are scanned and shuffled once: the deduplicated pairs
    carry per-bin line counts, are written once, and both the filters and
    the before-histogram read that table.
    """
    out = output or new_output_path(spark, "clean_ratings")
    raw = raw_ratings(spark, folder)
    with small_tasks(spark, raw.count()):
        return _clean_and_write(raw, min_user, min_item, fraction, seed, out)


def clean_export_file_job(
    spark: SparkSession, path: str, min_user: int = DEFAULT_MIN_USER, min_item: int = DEFAULT_MIN_ITEM, output: str | None = None
) -> DataFrame:
    """Clean a headerless export file, or a folder of them, as delivered.

    Writes what :func:`clean_ratings_job` writes. Export lines carry no key,
    so equal lines count as separate ratings.
    """
    out = output or new_output_path(spark, "clean_export_file")
    with small_tasks(spark):
        return _clean_and_write(read_ratings_csv(spark, path), min_user, min_item, None, 0, out)


def _clean_and_write(lines: DataFrame, min_user: int, min_item: int, fraction: float | None, seed: int, out: str) -> DataFrame:
    spark = lines.sparkSession
    deduped = cut_lineage(cleaning.dedupe_with_star_bins(cleaning.valid_lines(lines)))
    pairs = deduped.select("user_id", "item_id", "rating", "ts")
    ratings = cleaning.filter_popular_items(cleaning.filter_active_users(pairs, min_user), min_item)
    if fraction is not None:
        ratings = cleaning.sample_ratings(ratings, fraction, seed)
    ratings.select("user_id", "item_id", "rating", "ts").write.mode("overwrite").parquet(f"{out}/ratings")
    saved = spark.read.parquet(f"{out}/ratings")
    write_ratings_csv(saved, f"{out}/ratings_csv")
    before = deduped.select(
        F.explode(F.array(*[F.struct(F.lit(b).alias("bin"), F.col(f"n_bin{b}").alias("n")) for b in range(1, 6)])).alias("_b")
    ).groupBy(F.col("_b.bin").alias("bin")).agg(F.sum("_b.n").alias("n"))
    after = profiling.rating_histogram(None, saved)
    histogram = (
        profiling._bins_frame(spark, ["before"])
        .join(F.broadcast(before), on="bin", how="left")
        .select("stage", "bin", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
        .unionByName(after)
    )
    histogram.write.mode("overwrite").parquet(f"{out}/rating_histogram")
    return saved


def quarantine_bad_ratings_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the rejected lines, with reasons, to their own table and return it."""
    out = output or new_output_path(spark, "quarantine")
    cleaning.quarantine_bad_ratings(raw_ratings(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def export_clean_ratings_job(
    spark: SparkSession,
    folder: str,
    min_user: int = DEFAULT_MIN_USER,
    min_item: int = DEFAULT_MIN_ITEM,
    output: str | None = None,
) -> DataFrame:
    """Write R as a headered CSV folder and return the rows parsed back from it."""
    out = output or new_output_path(spark, "clean_ratings_csv")
    write_ratings_csv(clean(spark, folder, min_user, min_item), out)
    text = read_clean_ratings_csv(spark, out)
    return text.select(
        "user_id",
        "item_id",
        parse_double("rating").alias("rating"),
        parse_long_truncated("ts").alias("ts"),
    )


def to_stars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed line ratings with whole stars (half to even, clamped to 1..5)."""
    return coerce_ratings_job(spark, folder).select("batch_id", "line_no", "rating", to_stars("rating").alias("stars"))


def rating_histogram_job(
    spark: SparkSession, folder: str, min_user: int = DEFAULT_MIN_USER, min_item: int = DEFAULT_MIN_ITEM
) -> DataFrame:
    """Star-bin counts of the parsed lines (before) and of the clean ratings (after)."""
    raw = raw_ratings(spark, folder)
    before = cleaning.coerce_ratings(cleaning.drop_incomplete(cleaning.read_ratings(raw)))
    return profiling.rating_histogram(before, clean(spark, folder, min_user, min_item))


def dataset_summary_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Rows, columns, distinct reviewers and distinct products of the clean ratings."""
    return profiling.dataset_summary(clean(spark, folder, min_user, min_item))


def approx_dataset_summary_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Exact rows with sketched distinct reviewer and product counts."""
    return profiling.approx_dataset_summary(clean(spark, folder, min_user, min_item))


def preview_ratings_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """The first ten clean ratings in (user, product) order."""
    return profiling.preview_ratings(clean(spark, folder, min_user, min_item))


def activity_counts_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Clean ratings per reviewer and per product."""
    return profiling.activity_counts(clean(spark, folder, min_user, min_item))


def activity_stats_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Distribution of ratings per reviewer and per product (exact quartiles)."""
    return profiling.activity_stats(clean(spark, folder, min_user, min_item))


def approx_activity_stats_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """Quartiles of ratings per reviewer and per product from a quantile sketch."""
    return profiling.approx_activity_stats(clean(spark, folder, min_user, min_item))


def most_active_job(spark, folder, min_user=DEFAULT_MIN_USER, min_item=DEFAULT_MIN_ITEM) -> DataFrame:
    """The five most active reviewers and the five most rated products."""
    return profiling.most_active(clean(spark, folder, min_user, min_item))
