"""Choosing the labelled texts a model is fitted on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(docs: DataFrame, labels: DataFrame, label: str, may_learn, per_class: int) -> pd.DataFrame:
    """At most ``per_class`` texts of each label value, as columns ``text`` and ``y``.

    ``may_learn`` is a condition on ``doc_id``; rows outside it, and rows without
    a label, are never read for training. Which rows are taken depends on a hash
    of ``doc_id`` alone, so a run can be repeated. The bound keeps both the
    broadcast of chosen ids and the texts fetched for fitting at a fixed size.
    """
    pool = labels.select("doc_id", F.col(label).cast("int").alias("y")).where(may_learn)
    order = F.xxhash64("doc_id")
    chosen = [pool.where(F.col("y") == y).orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "y")
    return rows.toPandas().sort_values("doc_id", ignore_index=True)[["text", "y"]]
