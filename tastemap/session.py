"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder. Anything they persist (checkpoints,
written tables, model folders) goes under the shared folder the cluster names
in ``spark.checkpoint.dir``, or under ``tastemap.output.dir`` when that is set.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime join choice,
# partition coalescing, skewed-partition splitting) and UTC times.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# What one task of a large shuffle takes: about so many rows, and so many bytes as they are shuffled.
TASK_ROWS = 1 << 18
TASK_BYTES = 16 << 20


def build_session(master: str | None = None, app_name: str = "tastemap", conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext first, then from ``spark.checkpoint.dir``.
    Only when neither is set, a folder under the session's warehouse
    directory (the cluster's shared table storage) is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_tastemap_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Where jobs write tables when the caller gives no path."""
    explicit = spark.conf.get("tastemap.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/tastemap-output"


def read_if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None when its folder does not exist or holds no finished file yet."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under :func:`output_root` for one run of ``name``."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Write ``df`` as Parquet under the shared checkpoint folder and return
    the table read back.

    Used where a result feeds several actions or the next round of a loop:
    later reads start from the written table, so nothing upstream is
    recomputed and a lost executor never reaches back past this point.
    One job writes the table (an eager RDD checkpoint would compute it
    twice unless cached).
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Tables written inside are shuffled in tasks of bounded size, however many ``rows`` there are.

    A task that aggregates or sorts holds its rows in memory several times over.
    More shuffle partitions keep each of them small as a table grows, and adaptive
    execution merges them again only up to :data:`TASK_BYTES`.
    """
    wanted = {
        "spark.sql.shuffle.partitions": str(max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{TASK_BYTES}b",
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
