"""Exact de-duplication of a delivery against the corpus gathered so far.

The distinct digests of the older documents live in a perfect-hash index: a
digest's slot holds the full digest, the winning document and the group's
size. The distinct digests of the newer documents are looked up there, byte
for byte; those not found form groups of their own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.batches import add_columns
from tastemap.llm.bytehash import mix, text_buffers
from tastemap.session import cut_lineage

DIGEST = 32
KEYS_PER_PART = 1 << 15


class PerfectHash:
    """A minimal perfect hash of distinct digests: each gets its own number from 0 to n - 1.

    Every level is a bit array. A digest whose bit no other digest wants settles
    there; the others go on to the next level. The number of set bits before its
    own is the digest's number.
    """

    def __init__(self, digests: np.ndarray, room: float = 1.5):
        self.levels: list[np.ndarray] = []
        left = np.arange(len(digests))
        while len(left):
            at = self._place(digests[left], len(self.levels), size := int(len(left) * room) + 1)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(alone)
            left = left[~alone[at]]
        self.before = np.cumsum([0, *(int(x.sum()) for x in self.levels)])
        self.ranks = [np.cumsum(x) - 1 for x in self.levels]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        words = np.ascontiguousarray(digests).view(np.uint64).reshape(-1, DIGEST // 8)
        h = np.full(len(words), level + 1, np.uint64)
        for k in range(words.shape[1]):
            h = mix(h ^ words[:, k])
        return (h % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The number of each digest; one that was not built in gets an arbitrary number or -1."""
        out, open_ = np.full(len(digests), -1), np.arange(len(digests))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = self._place(digests[open_], level, len(bits))
            hit = bits[at]
            out[open_[hit]] = self.before[level] + ranks[at[hit]]
            open_ = open_[~hit]
        return out


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, DIGEST)


def build_slots(groups: pd.DataFrame) -> tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of the digests in ``groups`` and, in slot order, digests, winners and sizes."""
    digests = _matrix(groups["digest"])
    index = PerfectHash(digests)
    order = np.argsort(index.slots(digests))
    return index, digests[order], groups["keep_id"].to_numpy()[order], groups["group_size"].to_numpy()[order]


def merge_part(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    """The groups of one digest range after the delivery: looked up where known, added where not."""
    if not len(old) or not len(new):
        return pd.concat([old, new])[["digest", "keep_id", "group_size"]]
    index, digests, winners, sizes = build_slots(old)
    wanted = _matrix(new["digest"])
    slot = index.slots(wanted)
    known = (slot >= 0) & (digests[slot] == wanted).all(axis=1)
    at = slot[known]
    winners[at] = np.maximum(winners[at], new["keep_id"].to_numpy()[known])
    sizes[at] += new["group_size"].to_numpy()[known]
    merged = pd.DataFrame({"digest": [d.tobytes() for d in digests], "keep_id": winners, "group_size": sizes})
    return pd.concat([merged, new.loc[~known, ["digest", "keep_id", "group_size"]]])


def add_digest(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``digest``, the SHA-256 of the text after lower-casing A-Z; null counts as empty."""
    fold = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        data, at = text_buffers(batch.column(text))
        return [pa.array([hashlib.sha256(data[i:j].tobytes().translate(fold)).digest()
                          for i, j in zip(at[:-1], at[1:], strict=True)], pa.binary())]

    return add_columns(docs, "digest binary", compute)


def exact_groups(docs: DataFrame, is_old, text: str = "text") -> DataFrame:
    """``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for every row of ``docs``.

    ``is_old`` says which rows the index is built from; the result does not
    depend on it. Of equal texts the row with the largest ``doc_id`` stays;
    rows that repeat that ``doc_id`` all stay. Other columns are not read.
    Copies are counted before the shuffle, so a text that fills a third of the
    corpus costs one row per task.
    """
    rows = cut_lineage(add_digest(docs.select("doc_id", text, is_old.alias("is_old")), text).select("doc_id", "digest", "is_old"))
    parts = max(8, rows.count() // KEYS_PER_PART)
    groups = rows.groupBy("digest", "is_old").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.withColumn("part", F.pmod(F.xxhash64("digest"), F.lit(parts)))
    old, new = (groups.where(c).drop("is_old").groupBy("part") for c in (F.col("is_old"), ~F.col("is_old")))
    merged = old.cogroup(new).applyInPandas(merge_part, "digest binary, keep_id bigint, group_size bigint")
    copies = merged.where("group_size > 1")
    return rows.select("doc_id", "digest").join(copies, "digest", "left").select(
        "doc_id", "digest", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
    ).withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def older_half(docs: DataFrame):
    """The condition that a document lies in the lower half of the ``doc_id`` range."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    return F.col("doc_id") < F.lit(((low or 0) + (high or 0)) // 2)


def exact_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact copies among the documents of ``folder``.

    The older half, by ``doc_id``, plays the corpus gathered so far and the
    newer half the delivery. One row per document, dropped ones too.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return exact_groups(docs, older_half(docs)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
