"""Segments of reviewers with similar tastes: k-means over learned factor lists.

All models are grouped in the same passes. A pass reads every factor list once
and sends only sums per segment; the driver holds one centre per model and segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A pass ends the search when so few lists (per model) would still change their segment.
SETTLED = 0.01
MOST_PASSES = 200
DIGITS = 10  # centres are rounded, so that the order in which sums arrive cannot change a result

Centres = dict[int, np.ndarray]  # per model, one row a segment; a segment without a centre holds NaN


def usable(factors: Column, n_factors: Column) -> Column:
    """Whether a factor list has the model's length and finite entries only."""
    finite = F.forall(factors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(factors) == n_factors) & finite, F.lit(False))


def with_nearest(lists: DataFrame, centres: Centres, name: str = "segment") -> DataFrame:
    """``lists`` (``model_id, factors`` and others) with the nearest centre's number and the distance to it."""
    kept = lists.columns
    segment, distance = name, f"{name}_distance"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models = batch.column("model_id").to_numpy()
            nearest, far = np.zeros(len(models), np.int32), np.zeros(len(models))
            for model in np.unique(models):
                rows = np.flatnonzero(models == model)
                x = batch.column("factors").take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)
                square = np.stack([((x - c) ** 2).sum(axis=1) for c in centres[int(model)]], axis=1)
                square = np.where(np.isnan(square), np.inf, square)
                nearest[rows], far[rows] = square.argmin(axis=1), np.sqrt(square.min(axis=1))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(nearest), pa.array(far)], names=[*kept, segment, distance])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lists.schema)
    return lists.mapInArrow(run, f"{schema}, {segment} int, {distance} double")


def _draw(measured: DataFrame, seed: int, turn: int) -> Centres:
    """Per model one list, drawn with a chance in proportion to its squared distance; none where all distances are 0."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), "factors"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    order = F.struct((-F.log(uniform) / F.col("segment_distance") ** 2).alias("key"), "factors")
    found = measured.where("segment_distance > 0").groupBy("model_id").agg(F.min(order).alias("first"))
    return {r.model_id: np.array(r["first"].factors) for r in found.collect()}


def _seeded(lists: DataFrame, segments: int, seed: int) -> Centres:
    """Starting centres that lie apart: each is drawn by its distance from those before it."""
    first = _draw(lists.withColumn("segment_distance", F.lit(1.0)), seed, 0)
    centres = {m: np.full((segments, len(c)), np.nan) for m, c in first.items()}
    for turn in range(segments):
        for model, centre in (first if turn == 0 else _draw(with_nearest(lists, centres), seed, turn)).items():
            centres[model][turn] = centre
    return centres


def _means(grouped: DataFrame, centres: Centres) -> tuple[Centres, dict[int, float]]:
    """The mean list of every segment, and per model the share of lists that changed their segment."""
    entries = grouped.select("model_id", "segment", (F.col("segment") != F.col("before")).cast("int").alias("moved"), F.posexplode("factors").alias("place", "x"))
    sums = entries.groupBy("model_id", "segment", "place").agg(F.avg("x").alias("mean"), F.count("*").alias("n"), F.sum("moved").alias("moved")).collect()
    new, total, moved = {m: np.full(c.shape, np.nan) for m, c in centres.items()}, dict.fromkeys(centres, 0), dict.fromkeys(centres, 0)
    for r in sums:
        new[r.model_id][r.segment, r.place] = round(r["mean"], DIGITS)
        if r.place == 0:
            total[r.model_id] += r.n
            moved[r.model_id] += r.moved
    return new, {m: moved[m] / max(1, total[m]) for m in centres}


def segment_lists(lists: DataFrame, segments: int = 8, seed: int = 0) -> DataFrame:
    """``lists`` (``model_id, factors`` and others) with ``segment`` from 0 and ``distance`` to its mean list.

    Every list must be usable. Equal lists of a model share a segment. Where a
    segment runs empty, it starts again at a list drawn by its distance from the
    other centres, so none stays empty while there are enough different lists.
    """
    points = lists.select("model_id", "factors")
    before = _seeded(points, segments, seed)
    if not before:
        return lists.withColumns({"segment": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")})
    centres, _ = _means(with_nearest(points, before).withColumn("before", F.col("segment")), before)
    for turn in range(MOST_PASSES):
        empty = {m: np.flatnonzero(np.isnan(c).any(axis=1)) for m, c in centres.items()}
        drawn = _draw(with_nearest(points, centres), seed, segments + turn) if any(map(len, empty.values())) else {}
        for model, centre in drawn.items():
            if len(empty[model]):
                centres[model][empty[model][0]] = centre
        refilled = any(len(empty[m]) for m in drawn)
        old = with_nearest(points, before, "before")
        means, moved = _means(with_nearest(old, centres), centres)
        if not refilled and max(moved.values()) <= SETTLED:
            break
        before, centres = centres, means
    own = with_nearest(lists, before)
    spots = F.create_map(*[x for m, c in centres.items() for x in (F.lit(m), F.array(*[F.array(*map(F.lit, row.tolist())) for row in c]))])
    centre = F.element_at(F.element_at(spots, F.col("model_id")), F.col("segment") + 1)
    square = F.aggregate(F.zip_with("factors", centre, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x)
    return own.withColumn("distance", F.sqrt(square)).drop("segment_distance")
