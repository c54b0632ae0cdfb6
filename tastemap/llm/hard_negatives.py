"""Mining hard negatives: rows of another label that lie close to an anchor, yet clearly behind its positives.

Vectors are rotated and described by a few one-bit codes, each with its stored
alignment with what the codes before it left over. Popcounts of these codes
estimate an inner product, and the Cauchy-Schwarz inequality bounds the error by
the lengths of what was left out. Only rows whose interval can matter are scored,
as exact integers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.batches import add_columns
from tastemap.llm.topk_search import quantised
from tastemap.session import cut_lineage

CODES = 4  # one-bit codes of a vector
LEVELS = 5  # bits of an anchor's components


def rotate(vectors: np.ndarray) -> np.ndarray:
    """The vectors turned by a fixed random rotation, padded to a power of two."""
    size = 1 << max(6, (vectors.shape[1] - 1).bit_length())
    x = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    signs = np.random.default_rng(1).choice([-1.0, 1.0], (2, size))
    for flip in signs:
        x, half = x * flip, 1
        while half < size:
            x = x.reshape(len(vectors), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(vectors), size)
            half *= 2
        x /= np.sqrt(size)
    return x


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector its codes as 64-bit words, and as numbers: the alignments, the length they describe and the length left over."""
    rest = rotate(vectors)
    whole, words, numbers = rest, [], []
    for _ in range(CODES):
        positive = rest >= 0
        along = np.abs(rest).mean(axis=1)
        rest = rest - np.where(positive, along[:, None], -along[:, None])
        words.append(np.packbits(positive, axis=1).view(np.uint64))
        numbers.append(along)
    length = lambda x: np.sqrt((x * x).sum(axis=1))
    return np.stack(words, axis=1), np.stack([*numbers, length(whole - rest), length(rest)], axis=1)


class Anchors:
    """Anchors with their rotated components rounded to a few bits, one bit plane each."""

    def __init__(self, vectors: np.ndarray):
        x = rotate(vectors)
        self.low = x.min(axis=1, initial=0)
        self.step = np.maximum((x.max(axis=1, initial=0) - self.low) / (2**LEVELS - 1), np.finfo(float).tiny)
        level = np.rint((x - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = np.stack([np.packbits(level >> k & 1, axis=1).view(np.uint64) for k in range(LEVELS)], axis=1)
        self.total, self.size = level.sum(axis=1, dtype=np.int64), x.shape[1]
        lost = x - (self.low[:, None] + level * self.step[:, None])
        self.length, self.lost = np.sqrt((x * x).sum(axis=1)), np.sqrt((lost * lost).sum(axis=1))

    def interval(self, i: int, words: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of anchor ``i``'s inner product with every encoded vector."""
        estimate = np.zeros(len(words))
        for k in range(CODES):
            code = words[:, k]
            ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)
            levels = sum(np.bitwise_count(code & plane).sum(axis=1, dtype=np.int64) << j for j, plane in enumerate(self.planes[i]))
            estimate += numbers[:, k] * (self.step[i] * (2 * levels - self.total[i]) + self.low[i] * (2 * ones - self.size))
        described, rest = numbers[:, CODES], numbers[:, CODES + 1]
        error = self.length[i] * rest + self.lost[i] * described + 1e-9 * self.length[i] * (rest + described)
        return np.nan_to_num(estimate - error, nan=-np.inf), np.nan_to_num(estimate + error, nan=np.inf)


def integer_scores(anchor: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; Python integers where doubles could not hold them."""
    if len(anchor) * float(np.abs(anchor).max(initial=0)) * float(np.abs(vectors).max(initial=0)) < 2.0**53:
        return (vectors @ anchor).astype(np.int64)
    own = [int(x) for x in anchor]
    limit = 2**63 - 1
    return np.array([max(-limit, min(limit, sum(a * int(x) for a, x in zip(own, v, strict=True)))) for v in vectors], object)


def _best(low: np.ndarray, high: np.ndarray, may: np.ndarray, sure: np.ndarray, k: int, score: Callable[[np.ndarray], np.ndarray], fits) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of the rows that ``may`` count, in order, with their scores.

    ``sure`` rows count whatever their exact score, so the k-th best lower bound among them rules others out.
    """
    bounds = low[sure]
    if len(bounds) > k:
        may = may & (high >= np.partition(bounds, len(bounds) - k)[len(bounds) - k])
    rows = np.flatnonzero(may)
    found = score(rows)
    good = np.array(fits(found), bool)
    rows, found = rows[good], found[good]
    order = np.argsort(-found, kind="stable")[:k]
    return rows[order], found[order]


def _tables(anchors: pa.Table, shard: pa.Table):
    """The shard's rows by id, and a function that gives an anchor's interval and exact scores over them."""
    order = np.argsort(shard["id"].to_numpy(), kind="stable")
    stacked = lambda column, kind: np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)
    ids, labels = shard["id"].to_numpy()[order], shard["kind"].to_numpy()[order]
    vectors, numbers = stacked(shard["vector"], np.float64)[order], stacked(shard["numbers"], np.float64)[order]
    words = stacked(shard["words"], np.uint64).reshape(len(ids), CODES, -1)[order]
    own = stacked(anchors["packed"], np.float64)
    coded = Anchors(own)
    return ids, labels, lambda i: (*coded.interval(i, words, numbers), lambda rows: integer_scores(own[i], vectors[rows]))


def _positives(k: int):
    def run(anchors: pa.Table, shard: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if anchors.num_rows and shard.num_rows:
            ids, labels, bounds = _tables(anchors, shard)
            for i, (anchor, label) in enumerate(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), strict=True)):
                low, high, score = bounds(i)
                same = (labels == label) & (ids != anchor)
                rows, found = _best(low, high, same, same, k, score, lambda s: np.ones(len(s), bool))
                for column, values in zip(out, ([anchor] * len(rows), ids[rows].tolist(), found.tolist()), strict=True):
                    column += values
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), (pa.array(c, pa.int64()) for c in out), strict=True)))

    return run


def _negatives(k: int, least: int, most: int):
    def run(anchors: pa.Table, shard: pa.Table) -> pa.Table:
        out: list[list] = [[], [], [], []]
        if anchors.num_rows and shard.num_rows:
            ids, labels, bounds = _tables(anchors, shard)
            columns = (anchors[c].to_pylist() for c in ("vec_id", "label", "scores"))
            for i, (anchor, label, scores) in enumerate(zip(*columns, strict=True)):
                low, high, score = bounds(i)
                other = (labels != label) & (ids != anchor)
                for p in scores:
                    may = other & (100 * high >= least * p) & (100 * low <= most * p)
                    sure = other & (100 * low >= least * p) & (100 * high <= most * p)
                    rows, found = _best(low, high, may, sure, k, score, lambda s: (100 * s >= least * p) & (100 * s <= most * p))
                    for column, values in zip(out, ([anchor] * len(rows), [p] * len(rows), ids[rows].tolist(), found.tolist()), strict=True):
                        column += values
        names = ("anchor_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, (pa.array(c, pa.int64()) for c in out), strict=True)))

    return run


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", anchor_block: int = 1 << 12, shard_rows: int = 1 << 15,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    An anchor's positives are its ``positives`` best other rows of the same
    label. For each, the ``negatives`` best rows of other labels are listed whose
    score lies between ``least`` and ``most`` percent of the positive's. Scores are
    inner products of ``floor(256 * x)``, ties go to the smaller id, and a score
    beyond 64 bits counts as the largest or smallest such number. Rows without a
    label or a usable vector take no part; a shorter vector counts as having zeros
    at its end. Rows that share an id are never each other's result. Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("v"), is_anchor.alias("anchor"))
    rows = rows.where("label is not null and v is not null")
    width = 8 * max(1, rows.agg(F.max(F.size("v"))).first()[0] or 0)

    def index(batch: pa.RecordBatch) -> list[pa.Array]:
        packed = [None if x is None else x.ljust(width, b"\0") for x in quantised(batch.column("v")).to_pylist()]
        filled = np.frombuffer(b"".join(x or bytes(width) for x in packed), np.float64).reshape(len(packed), -1)
        words, numbers = encode(filled)
        return [pa.array(x, pa.binary()) for x in (packed, [w.tobytes() for w in words], [n.tobytes() for n in numbers])]

    coded = add_columns(rows, "packed binary, words binary, numbers binary", index).where("packed is not null").drop("v")
    coded = cut_lineage(coded)
    total, asked = coded.agg(F.count("*"), F.count_if("anchor")).first()
    blocks = max(1, -(-asked // anchor_block))
    shards = max(-(-total // shard_rows), vectors.sparkSession.sparkContext.defaultParallelism)
    number = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = coded.select(F.col("vec_id").alias("id"), F.col("label").alias("kind"), F.col("packed").alias("vector"), "words", "numbers",
                          every(blocks).alias("block"), number(shards, 2).alias("shard")).groupBy("block", "shard")
    anchors = coded.where("anchor").select("vec_id", "label", "packed", number(blocks, 1).alias("block"))

    def ask(rows: DataFrame, run, schema: str) -> DataFrame:
        asked = rows.select(*(F.col(c).alias(c) for c in rows.columns), every(shards).alias("shard"))
        return asked.groupBy("block", "shard").cogroup(stored).applyInArrow(run, schema)

    def best(found: DataFrame, keys: list[str], score: str, ident: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), ident)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = ask(anchors, _positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = cut_lineage(best(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"))
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    found = ask(anchors.join(scores, "vec_id"), _negatives(negatives, least, most),
                "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    ranked = best(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
