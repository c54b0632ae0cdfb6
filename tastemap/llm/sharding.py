"""Splitting a corpus into shards of near-equal bytes by sampled splitters.

Records are ordered by a pair of whole numbers. A size-weighted sample of keys
gives quantile boundaries; the ranges between them are measured, overfull ones
are sampled again and subdivided, and shard borders are then set to the exact
record. No task ever holds more than one range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastemap.session import cut_lineage

Keys = np.ndarray  # two columns: major, minor


def locate(splitters: Keys, major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """The range of each key: the number of splitters at or below it."""
    low, high = (np.searchsorted(splitters[:, 0], major, side) for side in ("left", "right"))
    out = low.copy()
    tied = np.flatnonzero(low < high)  # the key shares its major part with splitters
    for value in np.unique(major[tied]):
        rows = tied[major[tied] == value]
        a, b = low[rows[0]], high[rows[0]]
        out[rows] = a + np.searchsorted(splitters[a:b, 1], minor[rows], "right")
    return out


def _with_range(df: DataFrame, splitters: Keys) -> DataFrame:
    @F.pandas_udf("int")
    def find(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for major, minor in parts:
            yield pd.Series(locate(splitters, major.to_numpy(), minor.to_numpy()))

    return df.withColumn("_range", find("_major", "_minor"))


def _sample(keys: DataFrame, rate: float, seed: int) -> pd.DataFrame:
    """Keys drawn with a chance in proportion to their size, weighted back to bytes."""
    chance = F.pmod(F.xxhash64("_major", "_minor", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rows = keys.where(chance < F.col("_size") * rate).select("_major", "_minor", F.greatest("_size", F.lit(1 / rate)).alias("w"))
    return rows.toPandas().sort_values(["_major", "_minor"], ignore_index=True)


def _quantiles(sample: pd.DataFrame, step: float) -> Keys:
    """The sampled keys at which the running weight passes each multiple of ``step``."""
    if sample.empty:
        return np.zeros((0, 2), np.int64)
    passed = (sample["w"].cumsum() // step).to_numpy()
    return sample.loc[np.diff(passed, prepend=0) > 0, ["_major", "_minor"]].to_numpy(np.int64)


def _splitters(keys: DataFrame, total: int, ranges: int, oversample: int = 16) -> tuple[Keys, pd.DataFrame]:
    """Boundaries of about ``ranges`` ranges, and the bytes and rows of every range."""
    step, rate, seed = max(1.0, total / ranges), oversample * ranges / max(1, total), 0
    splitters = np.unique(_quantiles(_sample(keys, rate, seed), step), axis=0)
    while True:
        ranged = _with_range(keys, splitters)
        sizes = ranged.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows")).toPandas()
        overfull = sizes.loc[(sizes["bytes"] > 3 * step) & (sizes["rows"] > 1), "_range"].tolist()
        if not overfull:
            return splitters, sizes.set_index("_range").reindex(range(len(splitters) + 1), fill_value=0)
        seed, rate = seed + 1, rate * 4
        inner = _sample(ranged.where(F.col("_range").isin(overfull)), rate, seed)
        more = np.unique(np.concatenate([splitters, _quantiles(inner, step / 2)]), axis=0)
        if len(more) == len(splitters) and rate > 1:  # every key of these ranges was drawn: one key or one huge record
            return splitters, sizes.set_index("_range").reindex(range(len(splitters) + 1), fill_value=0)
        splitters = more


def shard_by_bytes(records: DataFrame, major: str, minor: str, size: str, shards: int, range_bytes: int = 1 << 26) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    Shards hold near-equal sums of ``size``, off by at most one record, and
    follow the order of (``major``, ``minor``), two bigint columns without
    nulls, unique as a pair. Records that share ``major`` lie side by side, yet
    a group too large for a shard is spread over several. Columns named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    records = records.withColumns({"_major": F.col(major), "_minor": F.col(minor), "_size": F.col(size)})
    keys = cut_lineage(records.select("_major", "_minor", "_size"))
    total = int(keys.agg(F.sum("_size")).first()[0] or 0)
    splitters, sizes = _splitters(keys, total, max(8 * shards, total // range_bytes))
    before = sizes["bytes"].cumsum().to_numpy() - sizes["bytes"].to_numpy()
    owner = lambda at: np.minimum(at * shards // max(1, total), shards - 1).astype(int)
    first, last = owner(before), owner(np.maximum(before, before + sizes["bytes"].to_numpy() - 1))
    parts = pd.DataFrame({"shard": first, "rows": sizes["rows"].to_numpy()})
    parts[["major", "minor"]] = np.concatenate([[[np.iinfo(np.int64).min] * 2], splitters])
    crossed = np.flatnonzero(first != last).tolist()
    if crossed:  # at most one range per shard border is sorted to find the exact record
        offsets = pd.DataFrame({"_range": crossed, "_before": before[crossed]})
        order = Window.partitionBy("_range").orderBy("_major", "_minor").rowsBetween(Window.unboundedPreceding, -1)
        inside = _with_range(keys, splitters).join(F.broadcast(keys.sparkSession.createDataFrame(offsets)), "_range")
        at = F.col("_before") + F.coalesce(F.sum("_size").over(order), F.lit(0))
        cut = inside.withColumn("shard", F.least(F.floor(at * shards / total), F.lit(shards - 1)).cast("int"))
        cut = cut.groupBy("_range", "shard").agg(F.min(F.struct("_major", "_minor")).alias("key"), F.count("*").alias("rows")).toPandas()
        cut["major"], cut["minor"] = [k[0] for k in cut["key"]], [k[1] for k in cut["key"]]
        parts = pd.concat([parts.drop(index=crossed), cut[["shard", "rows", "major", "minor"]]]).sort_values(["major", "minor"], ignore_index=True)
    base = (parts.groupby("shard")["rows"].cumsum() - parts["rows"]).to_numpy()
    owners, edges = parts["shard"].to_numpy(), parts[["major", "minor"]].to_numpy(np.int64)[1:]

    @F.pandas_udf("part int, shard int, base bigint")
    def place(pieces: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for a, b in pieces:
            part = locate(edges, a.to_numpy(), b.to_numpy())
            yield pd.DataFrame({"part": part, "shard": owners[part], "base": base[part]})

    order = Window.partitionBy("_place.part").orderBy("_major", "_minor")
    placed = records.withColumn("_place", place("_major", "_minor")).withColumn("_row", F.row_number().over(order))
    return placed.withColumns({"shard": F.col("_place.shard"), "slot": F.col("_place.base") + F.col("_row") - 1}).drop(
        "_major", "_minor", "_size", "_place", "_row")


def shard_documents_job(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Put the documents of ``folder`` into shards of near-equal bytes.

    The order is that of a hash of the text, so copies of a text lie together
    and every shard is a fair mix of sources.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return shard_by_bytes(records, "text_hash", "doc_id", "size", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
