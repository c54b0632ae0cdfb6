"""Writing intermediate tables without keeping the shuffle files they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemap.session import cut_lineage

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps start from the written table, so the shuffle files behind it
    are removed from the executors' disks as soon as the table is complete.
    ``df`` must not rest on persisted data.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP)
    conf.set(CLEAN_UP, "true")
    try:
        return cut_lineage(df)
    finally:
        conf.set(CLEAN_UP, before)
