import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reference_rows import assert_same
from tastemap.plans import cleaning_jobs as cj
from tastemap.plans import streaming_jobs as sj
from tastemap.streaming import ingest


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def landed_files(tmp_path_factory, sf001):
    """The landed table cut into arrival-ordered files, to feed a stream."""
    folder = tmp_path_factory.mktemp("landed")
    table = pq.read_table(os.path.join(sf001, "ratings_raw.parquet")).sort_by("received_at")
    step = (table.num_rows + 5) // 6
    for n, start in enumerate(range(0, table.num_rows, step)):
        pq.write_table(table.slice(start, step), os.path.join(folder, f"part-{n:03d}.parquet"))
    return str(folder)


def test_stream_jobs_on_table_folder(spark, sf001, tmp_path):
    got = sj.stream_clean_ratings_job(spark, sf001, state=str(tmp_path / "a"))
    assert assert_same(got, sf001, "dedupe_ratings") > 0
    hist = sj.stream_rating_histogram_job(spark, sf001, state=str(tmp_path / "b"))
    cols, expected = None, None
    before = cj.rating_histogram_job(spark, sf001).where(F.col("stage") == "before").select("bin", "n")
    assert _rows(hist, ["bin", "n"]) == _rows(before, ["bin", "n"])


def test_stream_restart_neither_loses_nor_double_counts(spark, sf001, landed_files, tmp_path):
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    # First run stops after two files; the second resumes from the checkpoint.
    q = (ingest.valid_stream_lines(ingest.read_landed_stream(spark, landed_files, 1))
         .groupBy("user_id", "item_id")
         .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_lines"), F.max("ts").alias("ts"))
         .writeStream.outputMode("update").foreachBatch(ingest._upsert_writer(table, ["user_id", "item_id"], compact_every=2))
         .option("checkpointLocation", ckpt).trigger(processingTime="0 seconds").start())
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.5)
    q.stop()
    got = ingest.stream_clean_ratings(spark, landed_files, table, ckpt, max_files_per_trigger=2)
    expected = cj.dedupe_ratings_job(spark, sf001)
    cols = ["user_id", "item_id", "ts"]
    assert _rows(got, cols) == _rows(expected, cols)
    a = {(r.user_id, r.item_id): r.rating for r in got.collect()}
    b = {(r.user_id, r.item_id): r.rating for r in expected.collect()}
    assert all(abs(a[k] - b[k]) < 1e-9 for k in b)


def test_item_popularity(spark, sf001, tmp_path):
    got = sj.stream_item_popularity_job(spark, sf001, state=str(tmp_path / "p"))
    lines = cj.coerce_ratings_job(spark, sf001).join(
        spark.read.parquet(os.path.join(sf001, "ratings_raw.parquet")).dropDuplicates(["batch_id", "line_no"]).select("batch_id", "line_no", "received_at"),
        on=["batch_id", "line_no"])
    expected = lines.groupBy("item_id").agg(F.countDistinct("user_id").alias("n_users"), F.count("*").alias("n_lines"),
                                            F.max("received_at").alias("last_received_at"))
    cols = ["item_id", "n_users", "n_lines", "last_received_at"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_ingest_batches_resume_and_replay(spark, sf001, tmp_path):
    raw = cj.raw_ratings(spark, sf001)
    state = str(tmp_path / "ingest")
    ingest.ingest_batches(spark, raw, state, batches_per_run=500, max_runs=2)
    again = ingest.ingest_batches(spark, raw, state, batches_per_run=700)
    expected = cj.dedupe_ratings_job(spark, sf001)
    assert _rows(again, ["user_id", "item_id", "ts"]) == _rows(expected, ["user_id", "item_id", "ts"])
    lines = cj.coerce_ratings_job(spark, sf001).groupBy("user_id", "item_id").agg(
        F.count("*").alias("n_lines"), F.max("batch_id").alias("last_batch_id"))
    assert _rows(again, ["user_id", "item_id", "n_lines", "last_batch_id"]) == _rows(lines, ["user_id", "item_id", "n_lines", "last_batch_id"])
    replay = ingest.ingest_batches(spark, raw, state, batches_per_run=50)
    assert _rows(replay, ["user_id", "item_id", "n_lines"]) == _rows(lines, ["user_id", "item_id", "n_lines"])


def test_snapshots_replace_the_changes_they_cover(spark, tmp_path):
    table = str(tmp_path / "log")
    write = ingest._upsert_writer(table, ["k"], compact_every=2)
    batch = lambda rows: spark.createDataFrame(rows, "k string, n long")
    read = lambda: sorted((tuple(r) for r in ingest.read_upsert_log(spark, table, ["k"]).collect()), key=str)
    write(batch([("a", 1), ("b", 1)]), 0)
    write(batch([("a", 2), (None, 5)]), 1)  # a snapshot follows
    write(batch([("b", 3)]), 2)
    expected = [("a", 2), ("b", 3), (None, 5)]
    assert read() == expected

    # Rows that only the covered folders could give are no longer read from there.
    batch([("a", 99)]).withColumn("_micro_batch", F.lit(0).cast("long")).write.mode("overwrite").parquet(f"{table}/micro_batch=0")
    assert read() == expected

    # A compaction that stops before its commit record leaves a folder that nobody reads.
    batch([("a", 77)]).withColumn("_micro_batch", F.lit(9).cast("long")).write.parquet(f"{table}/snapshots/unfinished")
    assert read() == expected
    write(batch([("c", 4)]), 3)  # the next snapshot builds on the last
    assert read() == [("a", 2), ("b", 3), ("c", 4), (None, 5)]
