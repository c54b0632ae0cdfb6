"""Continuous and incremental ingestion of landed rating lines.

Streaming jobs read landed lines with Structured Streaming, parse them with
the batch cleaning steps, count each (batch_id, line_no) once through
deduplication state, and keep per-key aggregates in checkpointed state. No
watermark is set: late lines (received long after their rating day, or
before it) are never dropped. Results leave through ``foreachBatch`` into an
upsert log keyed by the micro-batch id, so a replayed micro-batch rewrites
its own folder instead of adding rows twice; reading the log keeps the
newest row per key. From time to time the table is written as a snapshot, and
reading then takes that and the changes after it.

``ingest_batches`` is the batch-at-a-time variant: delivery batches are
merged in ascending batch_id runs, each run writes a delta and then a commit
record; a restart resumes after the last committed batch.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.operators import cleaning
from tastemap.operators.profiling import _bins_frame, star_bin
from tastemap.session import cut_lineage, read_if_written

COMPACT_EVERY = 50  # micro-batches between snapshots of a stream's table

RAW_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("ts", T.StringType()),
    ]
)


def read_landed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream of Parquet files under ``source``."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def valid_stream_lines(stream: DataFrame) -> DataFrame:
    """Parsed lines, each (batch_id, line_no) once (kept in state)."""
    lines = cleaning.with_null_tokens(
        stream.select("batch_id", "line_no", "received_at", "user_id", "item_id", "rating", "ts")
    )
    return cleaning.coerce_ratings(cleaning.drop_incomplete(lines)).dropDuplicates(["batch_id", "line_no"])


def _upsert_writer(table: str, key: list[str], compact_every: int = COMPACT_EVERY):
    """Writes each micro-batch to its own folder, and now and then a snapshot of the whole table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_micro_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{table}/micro_batch={batch_id}"
        )
        if (batch_id + 1) % compact_every == 0:
            compact_upsert_log(batch.sparkSession, table, key, batch_id)

    return write


def _newest_rows(spark: SparkSession, table: str, key: list[str], upto: int | None = None) -> DataFrame:
    """``key``, ``_row`` and ``_micro_batch`` of the newest row per key, from the last snapshot and the changes after it."""
    log = spark.read.option("basePath", table).parquet(f"{table}/micro_batch=*")
    if upto is not None:
        log = log.where(F.col("micro_batch") <= upto)
    values = [c for c in log.columns if c not in (*key, "_micro_batch", "micro_batch")]
    snapshots = read_if_written(lambda: spark.read.schema("upto bigint, path string").json(f"{table}/snapshots/commits"))
    last = snapshots.agg(F.max(F.struct("upto", "path")).alias("last")).first()["last"] if snapshots is not None else None
    rows = log
    if last is not None:  # folders that the snapshot covers are pruned, so their files are not read
        rows = log.where(F.col("micro_batch") > last["upto"]).drop("micro_batch").unionByName(spark.read.parquet(last["path"]))
    return rows.groupBy(*key).agg(
        F.max_by(F.struct(*values), "_micro_batch").alias("_row"), F.max("_micro_batch").alias("_micro_batch")
    )


def compact_upsert_log(spark: SparkSession, table: str, key: list[str], upto: int) -> None:
    """Write the table as of micro-batch ``upto`` as a snapshot, so that readers need only later changes besides it.

    The snapshot counts from its commit record on, which is written last: a
    run that stops earlier leaves a folder that nobody reads, and the log of
    changes stays as it is. ``upto`` must be completely written. A micro-batch
    that is replayed afterwards holds the same rows, so the snapshot stays right.
    """
    path = f"{table}/snapshots/{uuid.uuid4().hex}"
    _newest_rows(spark, table, key, upto).select(*key, "_row.*", "_micro_batch").write.parquet(path)
    record = json.dumps({"upto": upto, "path": path})
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("append").text(f"{table}/snapshots/commits")


def read_upsert_log(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """The newest row per key of an upsert log written by a stream."""
    return _newest_rows(spark, table, key).select(*key, "_row.*")


def _run(query_builder, checkpoint: str, available_now: bool = True, timeout: float | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_clean_ratings(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """Maintain the deduplicated ratings (mean rating, latest ts per pair)
    from a stream of landed lines; returns the table after the stream has
    consumed everything available."""
    pairs = valid_stream_lines(read_landed_stream(spark, source, max_files_per_trigger)).groupBy("user_id", "item_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_lines"), F.max("ts").alias("ts")
    )
    _run(pairs.writeStream.outputMode("update").foreachBatch(_upsert_writer(table, ["user_id", "item_id"])), checkpoint)
    return clean_ratings_table(spark, table)


def clean_ratings_table(spark: SparkSession, table: str) -> DataFrame:
    rows = read_upsert_log(spark, table, ["user_id", "item_id"])
    return rows.select("user_id", "item_id", (F.col("rating_sum") / F.col("n_lines")).alias("rating"), "ts")


def stream_item_popularity(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """Running popularity per product: distinct raters, valid lines and the
    latest arrival. State is kept per (item, user); the per-item roll-up is
    done when the table is read."""
    per_pair = valid_stream_lines(read_landed_stream(spark, source, max_files_per_trigger)).groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("received_at").alias("last_received_at")
    )
    _run(per_pair.writeStream.outputMode("update").foreachBatch(_upsert_writer(table, ["item_id", "user_id"])), checkpoint)
    return item_popularity_table(spark, table)


def item_popularity_table(spark: SparkSession, table: str) -> DataFrame:
    rows = read_upsert_log(spark, table, ["item_id", "user_id"])
    return rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n_lines").alias("n_lines"),
        F.max("last_received_at").alias("last_received_at"),
    )


def stream_rating_histogram(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger=None) -> DataFrame:
    """Running star histogram of the valid lines (five bins, zeros kept)."""
    counts = (
        valid_stream_lines(read_landed_stream(spark, source, max_files_per_trigger))
        .select(star_bin("rating").alias("bin"))
        .where(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    _run(counts.writeStream.outputMode("update").foreachBatch(_upsert_writer(table, ["bin"])), checkpoint)
    return rating_histogram_table(spark, table)


def rating_histogram_table(spark: SparkSession, table: str) -> DataFrame:
    bins = _bins_frame(spark, ["before"]).select("bin")
    counts = read_if_written(lambda: read_upsert_log(spark, table, ["bin"]))
    if counts is None:
        counts = spark.createDataFrame([], "bin int, n long")
    return bins.join(F.broadcast(counts), on="bin", how="left").select(
        "bin", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


# ---------------------------------------------------------------- batch runs


def _committed(spark: SparkSession, state: str) -> DataFrame:
    """``batch_id`` of every committed batch and the ``delta`` that holds it."""
    schema = "batch_id bigint, delta string"
    log = read_if_written(lambda: spark.read.schema(schema).parquet(f"{state}/commits"))
    return log if log is not None else spark.createDataFrame([], schema)


def ingest_batches(
    spark: SparkSession,
    raw: DataFrame,
    state: str,
    batches_per_run: int | None = None,
    max_runs: int | None = None,
) -> DataFrame:
    """Merge delivery batches, in ascending batch_id, into the keyed ratings
    table kept under ``state``; returns the table.

    Each run takes up to ``batches_per_run`` uncommitted batches, writes their
    per-pair sums as a delta, then appends one file of commit records, a
    batch and its delta in each. A run that stops before its commit record leaves
    an ignored delta and is redone; a committed batch is never read again.
    ``max_runs`` stops early (as a crash or a schedule would).
    """
    batches = raw.select("batch_id").distinct().alias("b")
    runs = 0
    while max_runs is None or runs < max_runs:
        done = _committed(spark, state).alias("d")
        pending = batches.join(done, F.col("b.batch_id").eqNullSafe(F.col("d.batch_id")), "left_anti").orderBy("batch_id")
        chosen = cut_lineage(pending.limit(batches_per_run) if batches_per_run else pending)
        if chosen.isEmpty():
            break
        lines = cleaning.valid_lines(raw.alias("r").join(chosen.alias("c"), F.col("r.batch_id").eqNullSafe(F.col("c.batch_id")), "left_semi"))
        one_per_line = lines.groupBy("user_id", "item_id", "batch_id", "line_no").agg(
            F.first("rating").alias("rating"), F.first("ts").alias("ts")
        )
        delta = one_per_line.groupBy("user_id", "item_id").agg(
            F.sum("rating").alias("rating_sum"),
            F.count(F.lit(1)).alias("n_lines"),
            F.max("ts").alias("ts"),
            F.max("batch_id").alias("last_batch_id"),
        )
        name = f"run-{uuid.uuid4().hex}"
        delta.write.parquet(f"{state}/deltas/delta={name}")
        chosen.select("batch_id", F.lit(name).alias("delta")).coalesce(1).write.mode("append").parquet(f"{state}/commits")
        runs += 1
    return ingested_table(spark, state)


def ingested_table(spark: SparkSession, state: str) -> DataFrame:
    """The keyed table: committed deltas summed per pair."""
    schema = "user_id string, item_id string, rating double, ts long, n_lines long, last_batch_id long"
    deltas = read_if_written(lambda: spark.read.parquet(f"{state}/deltas"))
    if deltas is None:
        return spark.createDataFrame([], schema)
    merged = deltas.join(_committed(spark, state), "delta", "left_semi").groupBy("user_id", "item_id").agg(
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("n_lines").alias("n_lines"),
        F.max("ts").alias("ts"),
        F.max("last_batch_id").alias("last_batch_id"),
    )
    return merged.select(
        "user_id", "item_id", (F.col("rating_sum") / F.col("n_lines")).alias("rating"), "ts", "n_lines", "last_batch_id"
    )
