"""Exact positions in a total order without a single-partition window.

A window ordered over a whole table runs in one task. Instead, rows are cut
into buckets that follow the order (a prefix of a uniform hash, or ranges of
a key), every bucket is ranked on its own, and the sizes of the buckets before
it are added. The table of bucket sizes is small and bounded by the bucket
count, so it may be broadcast.

Grouped positions (rank inside each user, say) use the same trick to split a
hot group over many buckets, so a user holding a third of all rows is still
ranked by many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.columns import hash_prefix_bucket
from tastemap.session import cut_lineage

# Rows one task should rank at most. Buckets are sized from it.
ROWS_PER_BUCKET = 262_144
LEAST_BITS = 3


def bits_for(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hash-prefix bits so that ``rows`` spread to about ``rows_per_bucket`` each."""
    return LEAST_BITS + max(0, math.ceil(math.log2(max(1, rows) / rows_per_bucket)))


def _ranked(
    df: DataFrame, group_cols: list[str], bucket: Column, order: list[Column], pos_col: str, size_col: str | None
) -> DataFrame:
    keyed = df.withColumn("_bucket", bucket)
    part = [*group_cols, "_bucket"]
    counts = keyed.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if size_col:
        whole = Window.partitionBy(*group_cols)
        offsets = offsets.withColumn(size_col, F.sum("_n").over(whole))
    offsets = offsets.drop("_n")
    if not group_cols:
        # One row per bucket: bounded by the bucket count, safe to broadcast.
        offsets = F.broadcast(offsets)
    joined = keyed.join(offsets, on=part, how="inner")
    local = Window.partitionBy(*part).orderBy(*order)
    return joined.withColumn(pos_col, (F.row_number().over(local) - 1 + F.col("_offset")).cast("long")).drop(
        "_bucket", "_offset"
    )


def hash_rank(
    df: DataFrame,
    hash_col: str,
    tie_cols: list[str],
    group_cols: list[str] | None = None,
    pos_col: str = "pos",
    size_col: str | None = "group_size",
    bits: int | None = None,
) -> DataFrame:
    """Add ``pos`` (0-based) in the order (hash_col, *tie_cols), within groups.

    ``hash_col`` must hold uniform hex text (an MD5). When ``bits`` is not
    given it is derived from the largest group, so that no task ranks more
    than about :data:`ROWS_PER_BUCKET` rows.
    """
    group_cols = list(group_cols or [])
    if bits is None:
        if group_cols:
            largest = df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
        else:
            largest = df.count()
        bits = bits_for(largest) - (LEAST_BITS if group_cols else 0)
    order = [F.col(hash_col), *[F.col(c) for c in tie_cols]]
    return _ranked(df, group_cols, hash_prefix_bucket(hash_col, bits) if bits else F.lit(0), order, pos_col, size_col)


def key_rank(df: DataFrame, key_col: str, pos_col: str = "idx", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add the 0-based position of each row in ascending ``key_col`` order.

    Rows are range-partitioned on the key and written with their partition's
    number, so that every later reading sees the same ranges; each range is
    then ranked by its own task.
    """
    ranges = (1 << LEAST_BITS) + df.count() // rows_per_bucket
    ranged = cut_lineage(df.repartitionByRange(ranges, key_col).withColumn("_range", F.spark_partition_id()))
    return _ranked(ranged, [], F.col("_range"), [F.col(key_col)], pos_col, None).drop("_range")


def fold_of(pos: Column, size: Column, n_folds: int) -> Column:
    """Fold of position ``pos`` when ``size`` positions are cut into ``n_folds``
    consecutive chunks, the first ``size % n_folds`` one longer than the rest."""
    q = F.floor(size / n_folds)
    r = size % n_folds
    long_part = r * (q + 1)
    return F.when(pos < long_part, F.floor(pos / (q + 1))).otherwise(r + F.floor((pos - long_part) / F.greatest(q, F.lit(1)))).cast("int")
