"""Latent-factor models: tables, scoring, top-N lists, initial factors and
training by blocked stochastic gradient descent or alternating least squares.

A model is three tables: ``models`` (model_id, kind, n_factors, mu, ...),
``users`` and ``items`` (model_id, id, factors array<double>, bias). Scoring
pairs is two equi-joins and an array dot product. Top-N lists over the whole
catalogue are computed per (item block, user chunk) with small matrix products
and a partial top-N per group. Items are visited from the longest factor lists
down, and a user stops where no shorter one can reach their list any more.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.functions.columns import dot, score_stars
from tastemap.session import cut_lineage

KINDS = ("plain", "biased")
# Every user row is sent to each block and every item row to each chunk, so both are as large as a task can hold.
ITEMS_PER_BLOCK = 1 << 19
USERS_PER_CHUNK = 1 << 17
# Users are dealt into at least so many chunks, so that a single block of items is searched by as many tasks.
LEAST_CHUNKS = 8
# Users and items of one matrix product.
PRODUCT_USERS, PRODUCT_ITEMS = 2048, 4096
SCORE_DIGITS = 6


def models_of_kind(models: DataFrame, kinds=KINDS) -> DataFrame:
    """``model_id``, ``kind`` and ``mu`` of the models of the given kinds.

    When both kinds are wanted, a model of any other kind is an error.
    """
    if set(kinds) == set(KINDS) and (bad := models.where(~F.col("kind").isin(*KINDS)).select("kind").limit(1).collect()):
        raise ValueError(f"unknown model kind: {bad[0].kind}")
    return models.where(F.col("kind").isin(*kinds)).select(F.col("model_id").cast("long").alias("model_id"), "kind", F.col("mu").cast("double").alias("mu"))


def for_each_model(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Every row once per model, with the columns of ``models`` added.

    The catalogue has one short row per trained model, so it travels as a
    literal and the rows need no join.
    """
    found = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(models.schema, m)]) for m in models.collect()]
    listed = F.array(*found).cast(f"array<{models.schema.simpleString()}>")
    return rows.withColumn("_model", F.explode(listed)).select(*rows.columns, "_model.*")


def _score_expr(kind: F.Column, mu: F.Column, p: F.Column, q: F.Column, bu: F.Column, bi: F.Column) -> F.Column:
    raw = dot(p, q)
    return F.when(p.isNull() | q.isNull(), F.lit(None).cast("double")).when(kind == "plain", raw).otherwise(
        mu + bu + bi + raw
    )


def score_pairs(requests: DataFrame, models: DataFrame, users: DataFrame, items: DataFrame, kinds=KINDS) -> DataFrame:
    """One row per (request, model of the given kinds) with its score and
    stars; NULL when an id is NULL or has no factor row in that model."""
    fanned = for_each_model(requests.select("request_id", "user_id", "item_id"), models_of_kind(models, kinds))
    uf = users.select("model_id", "user_id", F.col("factors").alias("_p"), F.col("bias").alias("_bu"))
    itf = items.select("model_id", "item_id", F.col("factors").alias("_q"), F.col("bias").alias("_bi"))
    joined = fanned.join(uf, on=["model_id", "user_id"], how="left").join(itf, on=["model_id", "item_id"], how="left")
    score = _score_expr(F.col("kind"), F.col("mu"), F.col("_p"), F.col("_q"), F.col("_bu"), F.col("_bi"))
    return joined.select(
        "request_id", "model_id", "kind", "user_id", "item_id", score.alias("score")
    ).withColumn("stars", score_stars("score"))


TOPN_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def _topn_kernel(n: int, clip=None):
    def run(user_rows: pd.DataFrame, item_rows: pd.DataFrame) -> pd.DataFrame:
        if user_rows.empty or item_rows.empty:
            return pd.DataFrame({c: pd.Series([], dtype=t) for c, t in zip(TOPN_SCHEMA.fieldNames(), ("int64", object, object, "float64"))})
        item_rows = item_rows.sort_values("item_id", kind="stable")
        q = np.stack(item_rows["factors"].to_numpy())
        # A NULL bias makes a biased score NULL, as in SQL arithmetic (NaN here).
        bi = item_rows["bias"].astype("float64").to_numpy()
        biased = user_rows["kind"].iloc[0] == "biased"  # all rows are of one model
        reach = np.sqrt((q * q).sum(axis=1) + (bi * bi if biased else 0.0))
        reach[np.isnan(reach)] = np.inf
        by_reach = np.argsort(-reach, kind="stable")  # also each item's place in the order of ids
        q, bi, reach, ids = q[by_reach], bi[by_reach], reach[by_reach], item_rows["item_id"].to_numpy()[by_reach]
        pos = {v: i for i, v in enumerate(ids)}
        found = [_best_items(user_rows.iloc[i:i + PRODUCT_USERS], q, bi, reach, by_reach, pos, biased, n, clip) for i in range(0, len(user_rows), PRODUCT_USERS)]
        rows = np.concatenate([r + i * PRODUCT_USERS for i, (r, _, _) in enumerate(found)])
        return pd.DataFrame(
            {
                "model_id": user_rows["model_id"].to_numpy()[rows],
                "user_id": user_rows["user_id"].to_numpy()[rows],
                "item_id": ids[np.concatenate([c for _, c, _ in found])],
                "score": np.concatenate([score for _, _, score in found]),
            }
        )

    return run


def _best_items(
    users: pd.DataFrame, q: np.ndarray, bi: np.ndarray, reach: np.ndarray, place_of_id: np.ndarray, pos: dict, biased: bool, n: int, clip
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, item position and score of up to ``n`` items per user that can enter their list, from one small matrix product after another.

    Items come by falling ``reach``; a user takes part only while an item of that reach can still enter their list.
    """
    lowest, slack = -np.finfo(np.float64).max, 10.0**-SCORE_DIGITS
    p = np.stack(users["factors"].to_numpy())
    offset = users["mu"].astype("float64").to_numpy() + users["bias"].astype("float64").to_numpy()
    seen = [(r, pos[s]) for r, items in enumerate(users["seen"].to_numpy()) if items is not None for s in items if s in pos]
    seen_rows, seen_cols = np.array(seen, np.int64).reshape(-1, 2).T
    # An item has to beat this; one that ties with the last of a full list from other blocks may still enter by its id.
    least = users["least"].astype("float64").to_numpy()
    bar = np.where(np.isnan(least), -np.inf, np.round(least, SCORE_DIGITS) - slack / 2)
    rows, cols, keys = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    length = np.sqrt((p * p).sum(axis=1) + biased)
    for i in range(0, len(q), PRODUCT_ITEMS):
        most = length * reach[i] + (offset if biased else 0.0)
        most += 2 * slack + 1e-9 * np.abs(most)
        who = np.flatnonzero(~((most if clip is None else np.clip(most, *clip)) < bar))
        if not len(who):
            break
        scores = p[who] @ q[i:i + PRODUCT_ITEMS].T
        if biased:
            scores += offset[who, None] + bi[None, i:i + PRODUCT_ITEMS]
        if clip is not None:
            np.clip(scores, *clip, out=scores)
        # NULL scores rank after every real score (descending, nulls last).
        scores[np.isnan(scores)] = lowest
        row_of = np.full(len(p), -1)
        row_of[who] = np.arange(len(who))
        here = (seen_cols >= i) & (seen_cols < i + PRODUCT_ITEMS) & (row_of[seen_rows] >= 0)
        scores[row_of[seen_rows[here]], seen_cols[here] - i] = -np.inf
        floor, width = bar[who], scores.shape[1]
        if width > n and np.isinf(floor).any():
            floor = np.maximum(floor, np.partition(scores, width - n, axis=1)[:, width - n])
        # Everything that ties with the last place is kept until ties are settled by item id.
        r, c = np.nonzero(scores > np.where(floor > lowest, floor - slack, -np.inf)[:, None])
        key = scores[r, c]
        key[key > lowest] = np.round(key[key > lowest], SCORE_DIGITS)
        r = who[r]
        better = key > bar[r]
        rows, cols, keys = (np.concatenate(x) for x in ((rows, r[better]), (cols, c[better] + i), (keys, key[better])))
        order = np.lexsort((place_of_id[cols], -keys, rows))
        rows, cols, keys = rows[order], cols[order], keys[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(p)))[rows]
        full = place == n - 1
        # A later item that ties with the last one enters when its id comes first.
        bar[rows[full]] = np.where(keys[full] > lowest, keys[full] - slack / 2, -np.inf)
        rows, cols, keys = (x[place < n] for x in (rows, cols, keys))
    # Summed again pair by pair, as the last digits of a matrix product depend on its shape.
    score = (p[rows] * q[cols]).sum(axis=1)
    if biased:
        score = score + offset[rows] + bi[cols]
    return rows, cols, score if clip is None else np.clip(score, *clip)


def _reach(factors: F.Column, bias: F.Column) -> F.Column:
    """Length of a factor list with its bias appended."""
    return F.sqrt(F.aggregate(factors, F.coalesce(bias * bias, F.lit(0.0)), lambda total, x: total + x * x))


def item_blocks(items: DataFrame) -> list[tuple[int, int, int, int, int, float]]:
    """``model_id, longest, level, parts, stage, reach`` of the classes of items with factor lists of similar length.

    Neighbouring levels of length ``longest`` to ``level`` form one class as long as they fit in one
    block; the items of a single level that does not fit are dealt into ``parts`` blocks. ``reach`` is the greatest length in the class.
    The first class of a model is stage 0, and each later stage holds a few times the items of all before it.
    At most 256 short rows per model.
    """
    found = items.groupBy("model_id", "level").agg(F.count(F.lit(1)).alias("n"), F.max("reach").alias("reach")).orderBy("model_id", "level").collect()
    classes: list[list] = []
    for row in found:
        last = classes[-1] if classes else None
        if last and last[0] == row.model_id and last[3] + row.n <= ITEMS_PER_BLOCK:
            last[2], last[3] = row.level, last[3] + row.n
        else:
            classes.append([row.model_id, row.level, row.level, row.n, row.reach])
    out, before = [], {}
    for model_id, longest, level, n, reach in classes:
        earlier = before.get(model_id, 0)
        stage = 1 + int(math.log(1 + earlier // ITEMS_PER_BLOCK, 4)) if earlier else 0
        out.append((model_id, longest, level, math.ceil(n / ITEMS_PER_BLOCK), stage, reach))
        before[model_id] = earlier + n
    return out


def visits(users: DataFrame, blocks: DataFrame, clip: tuple[float, float] | None = None) -> DataFrame:
    """``users`` once per block in which an item may still enter their list.

    By the Cauchy-Schwarz inequality no score in a block exceeds the user's own
    terms plus the product of both lengths. ``least`` is the score a user's last
    listed item has; null while the list is not full.
    """
    biased = F.col("kind") == "biased"
    length = F.when(biased, _reach(F.col("factors"), F.lit(1.0))).otherwise(_reach(F.col("factors"), F.lit(0.0)))
    most = F.when(biased, F.col("mu") + F.col("bias")).otherwise(F.lit(0.0)) + length * F.col("reach")
    slack = F.lit(2 * 10.0**-SCORE_DIGITS) + F.lit(1e-9) * F.abs(most)  # scores are compared after rounding
    most = most + slack if clip is None else F.greatest(F.lit(float(clip[0])), F.least(F.lit(float(clip[1])), most + slack))
    open_ = F.col("least").isNull() | most.isNull() | F.isnan(most) | (most >= F.col("least"))
    parts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    return users.join(F.broadcast(blocks), on="model_id").where(open_).select(*users.columns, "level", parts)


def recommend(
    models: DataFrame,
    users: DataFrame,
    items: DataFrame,
    audience: DataFrame,
    seen: DataFrame | None = None,
    n: int = 10,
    kinds=KINDS,
    clip: tuple[float, float] | None = None,
) -> DataFrame:
    """Top-``n`` items per (model, audience user with factors in it) by the
    model's score (6 decimals, ties by item id), leaving out the user's
    ``seen`` items when given (``user_id, item_id``). With ``clip`` the
    scores are clipped to that range before ranking.

    Items are cut into blocks of similar factor length and about
    :data:`ITEMS_PER_BLOCK` items, users into :data:`LEAST_CHUNKS` or more chunks of up to about
    :data:`USERS_PER_CHUNK`; each (block, chunk) group gives a partial top-``n``. After each stage of blocks only users go on whose list a
    shorter item can still enter, and only to the blocks that hold such items.
    Seen items travel with the user row, split per item block.
    """
    spark = items.sparkSession
    meta = models_of_kind(models, kinds)
    wanted = audience.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    uf = users.join(wanted, on="user_id").join(meta, on="model_id").select("model_id", "user_id", "kind", "mu", "factors", "bias")
    level = F.greatest(F.lit(-128), F.least(F.lit(127), F.floor(-4 * F.log2(F.greatest(F.col("reach"), F.lit(1e-30)))))).cast("int")
    itf = items.join(meta.select("model_id"), on="model_id").select("model_id", "item_id", "factors", "bias")
    itf = cut_lineage(itf.withColumn("reach", _reach(F.col("factors"), F.col("bias"))).withColumn("level", level))  # read for every stage
    classes = item_blocks(itf)
    known = spark.createDataFrame(classes, "model_id long, longest int, level int, parts int, stage int, reach double")
    chunks = max(LEAST_CHUNKS, math.ceil(wanted.count() / USERS_PER_CHUNK))
    uf = uf.withColumn("chunk", F.pmod(F.xxhash64("user_id"), F.lit(chunks)).cast("int"))
    levels = known.select("model_id", F.explode(F.sequence("longest", "level")).alias("at"), "level", "parts", "stage")
    placed = itf.select("model_id", F.col("level").alias("at"), "item_id", "factors", "bias").join(F.broadcast(levels), on=["model_id", "at"]).withColumn(
        "part", F.pmod(F.xxhash64("item_id"), F.col("parts")).cast("int"))
    block = ["model_id", "level", "part"]
    if seen is not None:
        in_blocks = seen.join(wanted, on="user_id").join(placed.select("item_id", *block), on="item_id")
        in_blocks = in_blocks.groupBy("user_id", *block).agg(F.collect_list("item_id").alias("seen"))

    best = Window.partitionBy("model_id", "user_id").orderBy(F.round("score", SCORE_DIGITS).desc(), F.col("item_id").asc())
    lists = None
    stages = 1 + max((stage for *_, stage, _ in classes), default=0)
    if stages > 1:
        uf = cut_lineage(uf)
    for stage in range(stages):
        if lists is None:
            going = uf.withColumn("least", F.lit(None).cast("double"))
        else:
            full = lists.groupBy("model_id", "user_id").agg(F.when(F.count("score") >= n, F.min("score")).alias("least"))
            going = uf.join(full, on=["model_id", "user_id"], how="left")
        user_rows = visits(going, known.where(F.col("stage") == stage), clip)
        if seen is not None:
            user_rows = user_rows.join(in_blocks, on=["user_id", *block], how="left")
        else:
            user_rows = user_rows.withColumn("seen", F.lit(None).cast("array<string>"))
        # Fresh aliases: users and items may come from one trained factor table,
        # and the two cogrouped sides must not share attribute identities.
        item_rows = placed.where(F.col("stage") == stage).select(
            *[F.col(c).alias(c) for c in ("item_id", "factors", "bias", *block)], F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
        found = user_rows.groupBy(*block, "chunk").cogroup(item_rows.groupBy(*block, "chunk")).applyInPandas(_topn_kernel(n, clip), TOPN_SCHEMA)
        found = found if lists is None else lists.drop("rank").unionByName(found)
        lists = found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= n)
        if stage < stages - 1:
            lists = cut_lineage(lists)
    return lists.select("model_id", "user_id", "rank", "item_id", "score", score_stars("score").alias("stars"))


# ---------------------------------------------------------------- model folders


def check_factor_lengths(models: DataFrame, users: DataFrame, items: DataFrame) -> None:
    """Raise when any factor list's length differs from its model's n_factors."""
    sizes = models.select("model_id", "n_factors")
    bad = 0
    for side in (users, items):
        bad += side.join(sizes, on="model_id", how="left").where(
            F.col("n_factors").isNull() | (F.size("factors") != F.col("n_factors"))
        ).limit(1).count()
    if bad:
        raise ValueError("a factor list does not match its model's n_factors")


def save_models(models: DataFrame, users: DataFrame, items: DataFrame, path: str) -> str:
    """Write model metadata and both factor tables under ``path``."""
    check_factor_lengths(models, users, items)
    models.write.mode("overwrite").parquet(f"{path}/models")
    users.select("model_id", "user_id", "factors", "bias").write.mode("overwrite").parquet(f"{path}/user_factors")
    items.select("model_id", "item_id", "factors", "bias").write.mode("overwrite").parquet(f"{path}/item_factors")
    return path


def load_models(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        spark.read.parquet(f"{path}/models"),
        spark.read.parquet(f"{path}/user_factors"),
        spark.read.parquet(f"{path}/item_factors"),
    )


def model_rows(models: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Both factor tables as one long table with model kind and mu."""
    meta = models.select("model_id", "kind", "mu")
    u = users.select("model_id", F.lit("user").alias("side"), F.col("user_id").alias("id"), "factors", "bias")
    i = items.select("model_id", F.lit("item").alias("side"), F.col("item_id").alias("id"), "factors", "bias")
    return u.unionByName(i).join(meta, on="model_id").select("model_id", "kind", "mu", "side", "id", "factors", "bias")


# ---------------------------------------------------------------- initial factors


def _normal_draws(seed: int, side: F.Column, ident: F.Column, k: int, std: float) -> F.Column:
    """``k`` N(0, std^2) draws per row by Box-Muller on seeded 64-bit hashes."""
    two53 = float(2**53)

    def uniform(j, salt):
        h = F.xxhash64(F.lit(seed), F.lit(salt), side, ident, j)
        return (F.pmod(h, F.lit(2**53)).cast("double") + 1.0) / (two53 + 1.0)

    return F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda j: F.sqrt(-2.0 * F.log(uniform(j, 1))) * F.cos(2.0 * math.pi * uniform(j, 2)) * std,
    )


def init_factors(ratings: DataFrame, k: int = 20, seed: int = 0, std: float = 0.1) -> DataFrame:
    """``side, id, factors, bias, mu``: N(0, std^2) factors, zero biases and
    the mean rating, one row per distinct user and item."""
    mu = ratings.agg(F.avg("rating")).first()[0]
    users = ratings.select(F.lit("user").alias("side"), F.col("user_id").alias("id")).distinct()
    items = ratings.select(F.lit("item").alias("side"), F.col("item_id").alias("id")).distinct()
    ids = users.unionByName(items)
    return ids.select(
        "side",
        "id",
        _normal_draws(seed, F.col("side"), F.col("id"), k, std).alias("factors"),
        F.lit(0.0).alias("bias"),
        F.lit(mu).cast("double").alias("mu"),
    )
