"""Quality scores from supervised subword embeddings.

Words, pairs of words and character n-grams are hashed into rows of an embedding table. A document
is the mean of the rows of all its words and n-grams; a softmax over that mean
gives the probability of good quality. Table and softmax are trained together
by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.batches import add_columns
from tastemap.llm.bytehash import ByteHasher, chunks, mix, part_sums, text_buffers
from tastemap.llm.labelled import training_sample

GRAMS = (3, 4)
BITS = 18


@dataclass
class QualityModel:
    """``gap[f]`` is what feature ``f`` adds to the log-odds of good quality, before averaging.

    The mean of embeddings times the softmax weights equals the mean of their
    products, so scoring needs one number per feature, not its whole vector.
    """

    gap: np.ndarray
    bias: float


class SubwordFeatures:
    """The hashed words, word pairs and character n-grams of texts."""

    def __init__(self):
        self.hasher = ByteHasher(fold_case=False)

    def parts(self, data: np.ndarray, bounds: np.ndarray):
        """Per kind of feature: the row of every feature and where each text starts among them.

        No feature reaches over the end of a text, so a text's features are its own.
        """
        h, shift = self.hasher, np.uint64(64 - BITS)
        h.load(data)
        start, end = h.words(bounds)
        words, first = h.ranges(start, end), np.searchsorted(start, bounds)
        yield ((words * np.uint64(0xC2B2AE3D27D4EB4F)) >> shift).astype(np.int32), first
        inside = np.ones(max(0, len(words) - 1), bool)  # pairs of neighbouring words, without those of two texts
        inside[first[(first > 0) & (first < len(words))] - 1] = False
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])[inside]
        yield (pairs >> shift).astype(np.int32), np.concatenate([[0], np.cumsum(inside)])[np.minimum(first, len(inside))]
        for n in GRAMS:
            grams, first = h.grams(n, bounds)
            yield ((grams * np.uint64(0xC2B2AE3D27D4EB4F + 2 * n)) >> shift).astype(np.int32), first


def _rows(features: SubwordFeatures, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct features of each text and their weights in its mean; every kind of feature weighs the same."""
    out = []
    for text in texts:
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        kinds = [ids for ids, _ in features.parts(data, np.array([0, len(data)]))]
        share = np.concatenate([np.full(len(ids), 1 / (len(kinds) * max(1, len(ids)))) for ids in kinds])
        ids, at = np.unique(np.concatenate(kinds), return_inverse=True)
        out.append((ids, np.bincount(at, share, len(ids))))
    return out


def calibrated(raw: np.ndarray, y: np.ndarray, steps: int = 25) -> tuple[float, float]:
    """Scale and shift that turn log-odds into those of a logistic fit on ``y``, both classes weighing the same.

    A little shrinkage keeps the scale finite where the classes do not overlap.
    """
    middle, spread = raw.mean(), raw.std() + 1e-9
    x, fit = np.stack([(raw - middle) / spread, np.ones(len(raw))], axis=1), np.zeros(2)
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ fit))
        slope = x.T @ (weight * (p - y)) + 0.003 * fit
        fit = fit - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.003 * np.eye(2), slope)
    return float(fit[0] / spread), float(fit[1] - fit[0] * middle / spread)


def train_quality(texts: list[str], y: np.ndarray, dim: int = 8, epochs: int = 6, rate: float = 40.0,
                  batch: int = 32, seed: int = 7) -> QualityModel:
    """Fit embeddings and softmax on labelled texts; with one class or no rows, every score is the prior.

    A fifth of the texts is kept from the embeddings and calibrates the scores.
    """
    y = np.asarray(y, np.int64)
    prior = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    if len(set(y.tolist())) < 2:
        return QualityModel(np.zeros(1 << BITS, np.float32), prior)
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / dim, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    out, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    out[:, 1] = rng.normal(0, 0.5, dim)
    out[:, 0] = -out[:, 1]
    rows = _rows(SubwordFeatures(), texts)
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    order = rng.permutation(len(rows))
    learn, check = order[len(rows) // 5:], order[:len(rows) // 5]
    steps, step = epochs * -(-len(learn) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(learn)
        for at in range(0, len(order), batch):
            pick = [i for i in order[at:at + batch] if len(rows[i][0])]
            if not pick:
                continue
            lr = rate * (1 - step / steps)
            step += 1
            ids = np.concatenate([rows[i][0] for i in pick])
            share = np.concatenate([rows[i][1] for i in pick]).astype(np.float32)
            lengths = np.array([len(rows[i][0]) for i in pick])
            first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            mean = np.add.reduceat(table[ids] * share[:, None], first)
            logits = mean @ out + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(pick)), y[pick]] -= 1
            p *= weight[pick, None] / len(pick)
            back = np.repeat(p @ out.T, lengths, axis=0) * share[:, None]
            out -= lr * 0.05 * mean.T @ p
            bias -= lr * 0.05 * p.sum(0)
            order_ids = np.argsort(ids, kind="stable")
            sorted_ids = ids[order_ids]
            begin = np.flatnonzero(np.concatenate([[True], sorted_ids[1:] != sorted_ids[:-1]]))
            table[sorted_ids[begin]] -= lr * len(pick) * np.add.reduceat(back[order_ids], begin)
    gap, prior = table @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0])
    raw = np.array([prior + float(gap[rows[i][0]] @ rows[i][1]) for i in check])
    scale, shift = calibrated(raw, y[check]) if len(check) else (1.0, 0.0)
    return QualityModel((scale * gap).astype(np.float32), scale * prior + shift)


def quality_scores(model: QualityModel, column: pa.Array, features: SubwordFeatures) -> np.ndarray:
    """The probability of good quality of every text; an empty text gets that of the bias alone."""
    data, offsets = text_buffers(column)
    out = np.full(len(column), model.bias, np.float64)
    for i, j in chunks(offsets):
        piece = data[offsets[i]:offsets[j]]
        if not len(piece):
            continue
        bounds = offsets[i:j + 1] - offsets[i]
        means = [part_sums(model.gap[ids], first) / np.maximum(np.diff(first), 1) for ids, first in features.parts(piece, bounds)]
        out[i:j] += sum(means) / len(means)
    return 1 / (1 + np.exp(-out))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the column ``into``, a score from 0 to 1, higher is better; every row stays.

    Null and empty texts get the score of the bias. Existing columns stay,
    but one with that name is replaced.
    """
    features = []

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not features:
            features.append(SubwordFeatures())
        return [pa.array(quality_scores(model, batch.column(text), features[0]))]

    return add_columns(docs, f"`{into}` double", compute)


def fit_quality(docs: DataFrame, labels: DataFrame, may_learn, per_class: int = 1500) -> QualityModel:
    """Train on at most ``per_class`` labelled documents of each class."""
    sample = training_sample(docs, labels, "quality", may_learn, per_class)
    return train_quality(sample["text"].tolist(), sample["y"].to_numpy())


LEARN = "crc32(cast(cast(doc_id as string) as binary)) % 5 != 0"


def quality_scores_job(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Score every document of ``folder`` for quality.

    A fifth of the documents, chosen by a checksum of ``doc_id``, never serves
    for training (``held_out``), so the scores there show how well the model
    works on new texts. ``predicted`` is 1 from ``threshold`` on.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.expr(LEARN))
    return score_quality(docs, model).select(
        "doc_id", (~F.expr(LEARN)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
