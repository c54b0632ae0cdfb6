"""Streaming and incremental jobs over the landed lines in a tables folder.

Each job keeps its state (stream checkpoint, upsert log, commit records) in a
fresh folder under the session's output root, consumes everything available
and returns the resulting table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tastemap.session import new_output_path
from tastemap.sources.tables import read_table
from tastemap.streaming import ingest


def _source(folder: str) -> str:
    # A glob: the stream picks up ratings_raw.parquet and any later landed
    # file that starts with the same name.
    return f"{folder.rstrip('/')}/ratings_raw*.parquet"


def _paths(spark, name, state):
    root = state or new_output_path(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_clean_ratings_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Deduplicated ratings maintained from the landed lines read as a stream."""
    table, ckpt = _paths(spark, "stream_clean_ratings", state)
    return ingest.stream_clean_ratings(spark, _source(folder), table, ckpt)


def stream_item_popularity_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Running distinct raters, valid lines and latest arrival per product, from the stream."""
    table, ckpt = _paths(spark, "stream_item_popularity", state)
    return ingest.stream_item_popularity(spark, _source(folder), table, ckpt)


def stream_rating_histogram_job(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Running star histogram of the valid landed lines, from the stream."""
    table, ckpt = _paths(spark, "stream_rating_histogram", state)
    return ingest.stream_rating_histogram(spark, _source(folder), table, ckpt)


def ingest_rating_batches_job(spark: SparkSession, folder: str, runs: int = 4, state: str | None = None) -> DataFrame:
    """Merge all delivery batches in ``runs`` runs of ascending batch_id."""
    raw = read_table(spark, folder, "ratings_raw")
    n_batches = raw.select("batch_id").distinct().count()
    per_run = max(1, math.ceil(n_batches / max(1, runs)))
    return ingest.ingest_batches(spark, raw, state or new_output_path(spark, "ingest_rating_batches"), per_run)
