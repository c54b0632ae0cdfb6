"""Toxicity scores from multiple-instance learning.

Only whole documents are labelled, yet a toxic document is mostly harmless
sentences. Each sentence gets a probability of its own from its hashed words
and character n-grams, and a document is toxic unless all its sentences are
harmless (noisy-or). Sentences without evidence count as harmless, however
many there are, so that length alone makes no document toxic. Training through that rule teaches the sentence scorer,
which then also says where the offence is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.batches import add_columns
from tastemap.llm.bytehash import ByteHasher, chunks, part_sums, text_buffers
from tastemap.llm.labelled import training_sample

GRAMS = (4, 5)
BITS = 19
DOUBT = 0.25  # evidence from sentences less likely toxic than this fades out steeply
STOPS = (33, 46, 63, 10)  # ! . ? and line feed end a sentence


@dataclass
class ToxicityModel:
    """``weight[f]`` is what feature ``f`` adds to the log-odds of a toxic sentence."""

    weight: np.ndarray
    bias: float


def evidence(p: np.ndarray) -> np.ndarray:
    """What sentences of probability ``p`` add to the score of their text.

    Close to ``p`` for clear cases and far below it for doubtful ones, so that
    thousands of slightly unusual sentences do not add up to an offence.
    Training uses ``p`` itself: doubtful sentences of harmless documents
    are what it learns most from.
    """
    q = (p / DOUBT) ** 8
    return p * q / (1 + q)


class SentenceFeatures:
    """The hashed words and n-grams of texts, with the bounds of their sentences."""

    def __init__(self):
        self.hasher = ByteHasher()
        self.stop = np.zeros(256, bool)
        self.stop[list(STOPS)] = True

    def sentences(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where each sentence starts, and the end of the data; a text always starts a sentence."""
        return np.unique(np.concatenate([np.flatnonzero(self.stop[data]) + 1, bounds, [len(data)]]))

    def parts(self, data: np.ndarray, edges: np.ndarray):
        """Per kind of feature: the row of every feature and where each sentence starts among them."""
        h, shift = self.hasher, np.uint64(64 - BITS)
        h.load(data)
        start, end = h.words(edges[:-1])
        yield ((h.ranges(start, end) * np.uint64(0xC2B2AE3D27D4EB4F)) >> shift).astype(np.int32), np.searchsorted(start, edges)
        for n in GRAMS:
            grams, first = h.grams(n, edges)
            yield ((grams * np.uint64(0xC2B2AE3D27D4EB4F + 2 * n)) >> shift).astype(np.int32), first


def train_toxicity(texts: list[str], y: np.ndarray, steps: int = 3000, rate: float = 0.3, batch: int = 32,
                   shrink: float = 1e-4, seed: int = 7, surprise: float = 5.0) -> ToxicityModel:
    """Fit sentence weights from document labels; with one class or no rows, every sentence gets the prior.

    Only features found in clearly more toxic documents than chance would put
    there take part: at least three, and ``surprise`` standard deviations over
    the expected number. Their weights follow by adaptive gradient steps.
    """
    y = np.asarray(y, np.float64)
    weight = np.zeros(1 << BITS, np.float32)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(weight, 4.0 if len(y) and y[0] else -6.0)
    features = SentenceFeatures()

    def row(text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """The features of a text, the sentence of each, and the number of sentences."""
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        edges = features.sentences(data, np.array([0]))
        keys = [ids.astype(np.int64) + (np.repeat(np.arange(len(edges) - 1), np.diff(first)) << BITS)
                for ids, first in features.parts(data, edges)]
        keys = np.unique(np.concatenate(keys)) if len(data) else np.zeros(0, np.int64)
        return (keys & ((1 << BITS) - 1)).astype(np.int32), (keys >> BITS).astype(np.int32), len(edges) - 1

    share, spread, bad = y.mean(), np.zeros(1 << BITS), np.zeros(1 << BITS)
    for text, toxic in zip(texts, y, strict=True):
        ids = np.unique(row(text)[0])
        spread[ids] += 1
        bad[ids] += toxic
    kept = (bad >= 3) & (bad - spread * share >= surprise * np.sqrt(spread * share * (1 - share)))
    rows = [(ids[kept[ids]], where[kept[ids]], count) for ids, where, count in map(row, texts)]  # read again: all features would fill the memory
    rng, bias, seen = np.random.default_rng(seed), -4.0, np.full(1 << BITS, 1e-4, np.float32)
    for _ in range(-(-steps * batch // len(rows))):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            pick = [i for i in order[at:at + batch] if rows[i][2]]
            if not pick:
                continue
            counts = np.array([rows[i][2] for i in pick])
            base = np.concatenate([[0], np.cumsum(counts)])
            ids = np.concatenate([rows[i][0] for i in pick])
            where = np.concatenate([rows[i][1] + b for i, b in zip(pick, base, strict=False)])
            p = 1 / (1 + np.exp(-(np.bincount(where, weight[ids], base[-1]) + bias)))
            p[np.bincount(where, minlength=base[-1]) == 0] = 0  # no feature that speaks for toxicity
            safe = np.add.reduceat(np.log1p(-np.minimum(p, 1 - 1e-9)), base[:-1])
            toxic = np.maximum(-np.expm1(safe), 1e-9)
            slope = np.repeat(np.where(y[pick] == 1, -np.exp(safe) / toxic, 1.0), counts) * p
            bias = min(bias - 0.02 * float(slope.sum()) / len(pick), -3.0)
            if not len(ids):
                continue
            ids_order = np.argsort(ids, kind="stable")
            ordered = ids[ids_order]
            begin = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            touched = ordered[begin]
            grad = np.add.reduceat(slope[where[ids_order]], begin) / len(pick)
            seen[touched] += (grad * grad).astype(np.float32)
            step = rate / np.sqrt(seen[touched])
            moved = weight[touched] - step * grad * 0.3
            weight[touched] = np.sign(moved) * np.maximum(np.abs(moved) - step * shrink * 0.3, 0)
    return ToxicityModel(weight, bias)


def toxicity_scores(model: ToxicityModel, column: pa.Array, features: SentenceFeatures, least: float = 0.5):
    """Noisy-or score of every text, and the byte ranges of its sentences that score ``least`` or more.

    Sentences without any feature that the model knows count as harmless.
    """
    data, offsets = text_buffers(column)
    out, spans = np.zeros(len(column)), [[] for _ in range(len(column))]
    for i, j in chunks(offsets):
        piece = data[offsets[i]:offsets[j]]
        if not len(piece):
            continue
        bounds = offsets[i:j + 1] - offsets[i]
        edges = features.sentences(piece, bounds)
        logit, known = np.full(len(edges) - 1, model.bias), np.zeros(len(edges) - 1)
        for ids, first in features.parts(piece, edges):
            weight = model.weight[ids]
            logit += part_sums(weight, first)
            known += part_sums(weight != 0, first)
        p = np.where(known > 0, 1 / (1 + np.exp(-np.clip(logit, -50, 50))), 0)
        safe = part_sums(np.log1p(-np.minimum(evidence(p), 1 - 1e-12)), np.searchsorted(edges, bounds))
        out[i:j] = np.abs(np.expm1(np.minimum(safe, 0)))
        for s in np.flatnonzero(p >= least):
            row = int(np.searchsorted(bounds, edges[s], side="right")) - 1
            spans[i + row].append({"start": int(edges[s] - bounds[row]), "end": int(edges[s + 1] - bounds[row]), "score": float(p[s])})
    return out, spans


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score", spans: str = "offending") -> DataFrame:
    """``docs`` with a score from 0 to 1 and the toxic sentences, in the columns ``into`` and ``spans``; every row stays.

    Each entry of ``spans`` has the sentence's byte range in the UTF-8 text
    and its own score. Null and empty texts have score 0 and no such sentence.
    Existing columns stay, but ones with those names are replaced.
    """
    features = []
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not features:
            features.append(SentenceFeatures())
        scores, found = toxicity_scores(model, batch.column(text), features[0])
        return [pa.array(scores), pa.array(found, span)]

    return add_columns(docs, f"`{into}` double, `{spans}` array<struct<start: bigint, end: bigint, score: double>>", compute)


def fit_toxicity(docs: DataFrame, labels: DataFrame, may_learn, per_class: int = 2000) -> ToxicityModel:
    """Train on at most ``per_class`` labelled documents of each class."""
    sample = training_sample(docs, labels, "toxic", may_learn, per_class)
    return train_toxicity(sample["text"].tolist(), sample["y"].to_numpy())


LEARN = "crc32(cast(cast(doc_id as string) as binary)) % 3 != 1"


def toxicity_scores_job(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Score every document of ``folder`` for toxicity and locate the offending sentences.

    A third of the documents, chosen by a checksum of ``doc_id``, never serves
    for training (``held_out``). ``predicted`` is 1 from ``threshold`` on.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.expr(LEARN))
    return score_toxicity(docs, model).select(
        "doc_id", (~F.expr(LEARN)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "offending")
