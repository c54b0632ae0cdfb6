"""Item-item co-rating statistics and cosine similarities.

For every ordered pair of different items (i, j) with at least one common
rater the statistics are

    dot = sum_u a_ui * a_uj,  sq_i = sum_u a_ui^2,  sq_j = sum_u a_uj^2,

all sums over the common raters. They give both cosines: over all raters
(values pre-divided by each item's norm, so ``dot`` is the cosine) and over
common raters only (``dot / sqrt(sq_i * sq_j)``).

Plan. Ratings are gathered into one basket per reviewer. Each task forms the
pairs of its baskets once and adds them up in a sparse accumulator, which holds
only pairs that occur. What leaves a task is one row per distinct pair, so the
shuffle grows with the pairs that are rated together and not with the square of
every reviewer's list. A long basket is cut into parts, and each two parts meet
in a row of their own, so that a reviewer with very many ratings is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items in one part of a basket: two parts make at most the square of this in pairs.
PART_ITEMS = 2048
# Pairs a task gathers before it adds equal ones up, and distinct pairs it holds before it passes them on.
PENDING_PAIRS = 1 << 21
HELD_PAIRS = 1 << 21

PAIR_SCHEMA = "item_id string, neighbor_id string, dot double, sq_item double, sq_neighbor double"


def baskets(values: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """Items and values of each reviewer, as ``items, vals``; where two parts of a long basket meet, the second is in
    ``items2, vals2`` and ``meets`` is true.

    ``values`` has ``user_id, item_id, v``. A basket of more than ``part_items``
    items is dealt into s parts by item hash. Part p is sent to the rows (p, q)
    for all q, so no row holds more than two parts, however long the basket.
    """
    entry = F.struct("item_id", F.col("v").cast("double").alias("v"))
    parts = values.groupBy("user_id").agg((1 + F.floor((F.count(F.lit(1)) - 1) / part_items)).cast("int").alias("parts")).where("parts > 1")
    dealt = values.join(parts, on="user_id", how="left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    mine = F.pmod(F.xxhash64("item_id"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least("mine", k).alias("p"), F.greatest("mine", k).alias("q")))
    rows = dealt.withColumn("mine", mine).select("user_id", entry.alias("e"), "mine", F.explode(meets).alias("at"))
    first = F.col("mine") == F.col("at.p")
    gathered = rows.groupBy("user_id", "at").agg(F.collect_list(F.when(first, F.col("e"))).alias("a"), F.collect_list(F.when(~first, F.col("e"))).alias("b"))
    return gathered.select((F.col("at.p") != F.col("at.q")).alias("meets"), F.col("a.item_id").alias("items"), F.col("a.v").alias("vals"), F.col("b.item_id").alias("items2"), F.col("b.v").alias("vals2"))


def _pair_sums(pending_pairs: int, held_pairs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums per distinct pair of the baskets a task reads. Only plain values go to the workers, so they need not have this package."""

    def added_up(chunks: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        keys, *sums = map(np.concatenate, zip(*chunks, strict=True))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return keys[starts], *(np.add.reduceat(s[order], starts) for s in sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code: dict[str, int] = {}
        chunks: list[tuple[np.ndarray, ...]] = []
        pending = 0

        def passed_on() -> pa.RecordBatch:
            keys, dot, sq_low, sq_high = chunks[0]
            names = pa.array(list(code))
            low, high = (names.take(pa.array(c)) for c in (keys >> 32, keys & 0xFFFFFFFF))
            return pa.RecordBatch.from_arrays(
                [low, high, *map(pa.array, (dot, sq_low, sq_high))], names=["item_id", "neighbor_id", "dot", "sq_item", "sq_neighbor"])

        def flat(column: pa.Array, vals: pa.Array) -> tuple[np.ndarray, np.ndarray, list[int]]:
            found = column.flatten().dictionary_encode()
            local = np.array([code.setdefault(name, len(code)) for name in found.dictionary.to_pylist()], np.int64)
            codes = local[found.indices.to_numpy()] if len(found) else np.zeros(0, np.int64)
            return codes, vals.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]).tolist()

        for batch in batches:
            a, x, at = flat(batch.column("items"), batch.column("vals"))
            b, y, at2 = flat(batch.column("items2"), batch.column("vals2"))
            for row, meets in enumerate(batch.column("meets").to_pylist()):
                i, j, k, m = at[row], at[row + 1], at2[row], at2[row + 1]
                if not meets:  # a basket, or part of one, with itself
                    left, right = np.triu_indices(j - i, 1)
                    pair, value = (a[i:j][left], a[i:j][right]), (x[i:j][left], x[i:j][right])
                else:
                    pair = np.repeat(a[i:j], m - k), np.tile(b[k:m], j - i)
                    value = np.repeat(x[i:j], m - k), np.tile(y[k:m], j - i)
                if not len(pair[0]):
                    continue
                swap = pair[0] > pair[1]
                low, high = np.where(swap, value[1], value[0]), np.where(swap, value[0], value[1])
                chunks.append((np.minimum(*pair) << 32 | np.maximum(*pair), low * high, low * low, high * high))
                pending += len(swap)
                if pending >= pending_pairs:
                    chunks[:] = [added_up(chunks)]
                    pending = 0
                    if len(chunks[0][0]) >= held_pairs:
                        yield passed_on()
                        chunks.clear()
            if chunks and len(code) > held_pairs:
                chunks[:] = [added_up(chunks)]
                pending = 0
                yield passed_on()
                chunks.clear()
            if not chunks:
                code.clear()
        if chunks:
            chunks[:] = [added_up(chunks)]
            yield passed_on()

    return run


def pair_sums(values: DataFrame, part_items: int = PART_ITEMS, pending_pairs: int = PENDING_PAIRS, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """What the tasks send to the final sum: each pair of co-rated items about once per task, in either order."""
    return baskets(values, part_items).mapInArrow(_pair_sums(pending_pairs, held_pairs), PAIR_SCHEMA)


def co_rating_stats(values: DataFrame, **bounds) -> DataFrame:
    """``item_id, neighbor_id, dot, sq_item, sq_neighbor`` of every ordered pair
    of different items with a common rater, from ``user_id, item_id, v`` (one row
    per user and item). ``bounds`` are those of :func:`pair_sums`."""
    swap = F.col("item_id") > F.col("neighbor_id")
    ordered = lambda a, b, name: F.when(swap, F.col(b)).otherwise(F.col(a)).alias(name)
    sums = pair_sums(values, **bounds).select(
        ordered("item_id", "neighbor_id", "a"), ordered("neighbor_id", "item_id", "b"), "dot",
        ordered("sq_item", "sq_neighbor", "sq_a"), ordered("sq_neighbor", "sq_item", "sq_b"),
    ).groupBy("a", "b").agg(F.sum("dot").alias("dot"), F.sum("sq_a").alias("sq_a"), F.sum("sq_b").alias("sq_b"))
    way = lambda i, j: F.struct(F.col(i).alias("item_id"), F.col(j).alias("neighbor_id"), "dot",
                                F.col(f"sq_{i}").alias("sq_item"), F.col(f"sq_{j}").alias("sq_neighbor"))
    return sums.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("pair")).select("pair.*")


def item_cosine(ratings: DataFrame, **bounds) -> DataFrame:
    """Cosine over all raters: sum_u r_ui r_uj / (|i| |j|), ratings above 0
    only, no centring. One row per ordered pair with a common rater."""
    positive = ratings.where(F.col("rating") > 0)
    norms = positive.groupBy("item_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("_norm"))
    values = positive.join(norms, on="item_id").select("user_id", "item_id", (F.col("rating") / F.col("_norm")).alias("v"))
    stats = co_rating_stats(values, **bounds)
    return stats.select("item_id", "neighbor_id", F.least(F.col("dot"), F.lit(1.0)).alias("sim"))


def item_cosine_corated(ratings: DataFrame, **bounds) -> DataFrame:
    """Cosine over common raters only: sum r_ui r_uj / sqrt(sum r_ui^2 *
    sum r_uj^2), all ratings, 0 when the denominator is 0."""
    values = ratings.select("user_id", "item_id", F.col("rating").alias("v"))
    stats = co_rating_stats(values, **bounds)
    denom = F.sqrt(F.col("sq_item") * F.col("sq_neighbor"))
    sim = F.when(denom > 0, F.col("dot") / denom).otherwise(F.lit(0.0))
    return stats.select("item_id", "neighbor_id", sim.alias("sim"))
