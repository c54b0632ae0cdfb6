"""Exact top-k search by inner product.

Queries and vectors are cut into blocks; each tile, one query block against one
vector shard, is a matrix product followed by a partial selection. The short
lists of the tiles are merged per query in a tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastemap.llm.batches import add_columns

SCALE = 256


def quantised(column: pa.Array, scale: int = SCALE) -> pa.Array:
    """``floor(scale * x)`` of every component, as the bytes of one row of doubles.

    Null for vectors that are null or hold a null or non-finite component.
    """
    out = []
    for vector in column:
        values = vector.values
        if values is None or values.null_count:
            out.append(None)
            continue
        x = np.floor(scale * values.to_numpy(zero_copy_only=False).astype(np.float64))
        out.append(x.tobytes() if np.isfinite(x).all() else None)
    return pa.array(out, pa.binary())


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """One row per vector; a shorter vector counts as having zeros at its end."""
    rows = column.to_pylist()
    width = max(map(len, rows))
    return np.frombuffer(b"".join(r.ljust(width, b"\0") for r in rows), np.float64).reshape(len(rows), -1)


def _first_best(score: np.ndarray, k: int) -> np.ndarray:
    """Whether each score is among the ``k`` largest of its row, equal ones taken from the left."""
    if score.shape[1] <= k:
        return np.ones(score.shape, bool)
    least = np.partition(score, -k, axis=1)[:, -k, None]
    above, level = score > least, score == least
    return above | level & (np.cumsum(level, axis=1) <= k - above.sum(1, keepdims=True))


def tile_top(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best vectors of a shard for each query, ties to the smaller id, a query's own id left out."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    bound = max(1, width) * float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    together = bound < 2.0**53 / len(ids)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(queries), rows := max(1, (1 << 22) // len(ids))):
        q, own = queries[at:at + rows], query_ids[at:at + rows, None] == ids[None, :]
        if together:  # score and position in one number, so that no two are equal; own rows get the least one that can be negated
            score = (q @ vectors.T).astype(np.int64)
            key = np.where(own, np.iinfo(np.int64).min + 1, score * len(ids) + np.arange(len(ids))[::-1])
            best = np.argpartition(-key, k, axis=1)[:, :k] if len(ids) > k else np.tile(np.arange(len(ids)), (len(q), 1))
        elif bound < 2.0**53:  # doubles hold every score exactly, but not with its position
            score = q @ vectors.T
            who, best = np.nonzero(_first_best(np.where(own, -np.inf, score), k) & ~own)
            found.append((query_ids[at + who], ids[best], score[who, best].astype(np.int64)))
            continue
        else:
            whole = np.frompyfunc(int, 1, 1)  # Python integers have any size
            score = whole(q) @ whole(vectors.T)
            score = np.vectorize(lambda v: min(max(int(v), -(2**63)), 2**63 - 1), otypes=[object])(score).astype(np.int64)
            best = np.array([np.lexsort((np.arange(len(ids)), [-int(v) for v in row], own[i]))[:k] for i, row in enumerate(score)])
        who = np.repeat(np.arange(len(q)), best.shape[1])
        best = best.ravel()
        valid = ~own[who, best]
        who, best = who[valid], best[valid]
        found.append((query_ids[at + who], ids[best], score[who, best]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def top_k(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          query_block: int = 1 << 14, shard_rows: int = 1 << 16, fan_in: int = 16) -> DataFrame:
    """Each query's ``k`` best other vectors: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Each vector travels once per query block and each query once per shard, so
    the shuffle stays small beside the products. Vectors without a usable value
    take no part. Rows that share an id are never each other's result. Products
    beyond 64 bits count as the largest or smallest 64-bit number.
    """
    rows = add_columns(vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v")), "packed binary",
                       lambda batch: [quantised(batch.column("v"))]).where("packed is not null").select("vec_id", "packed")
    total, asked = vectors.select(F.count("*"), F.count_if(is_query)).first()
    blocks = max(1, -(-asked // query_block))
    shards = max(-(-total // shard_rows), vectors.sparkSession.sparkContext.defaultParallelism)
    number = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.where(is_query).select("vec_id", "packed", number(blocks, 1).alias("block"), every(shards).alias("shard"))
    right = rows.select(F.col("vec_id").alias("id"), F.col("packed").alias("vector"), every(blocks).alias("block"), number(shards, 2).alias("shard"))

    def tile(key, queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not queries.num_rows or not shard.num_rows:
            empty = pa.array([], pa.int64())
            return pa.table({"query_id": empty, "vec_id": empty, "score": empty, "shard": pa.array([], pa.int32())})
        top = tile_top(queries["vec_id"].to_numpy(), _matrix(queries["packed"]), shard["id"].to_numpy(), _matrix(shard["vector"]), k)
        return top.append_column("shard", pa.array([key[1].as_py()] * top.num_rows, pa.int32()))

    best = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(
        tile, "query_id bigint, vec_id bigint, score bigint, shard int")
    while shards > 1:
        best = best.withColumn("shard", (F.col("shard") / fan_in).cast("int"))
        shards = -(-shards // fan_in)
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    if "rank" not in best.columns:
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return best.select("query_id", "rank", "vec_id", "score")


def top_k_search_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` vectors nearest to every fiftieth vector of ``folder``, by integer inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 50 == 0, k)
