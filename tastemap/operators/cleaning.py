"""Cleaning landed rating lines into one rating per (reviewer, product).

The steps, in order: map null tokens, drop incomplete lines, parse numbers,
collapse repeated ratings of a pair, keep active reviewers, then keep popular
products. Each step is a ``DataFrame -> DataFrame`` function; ``clean_ratings``
chains them.

Plan notes. Exact copies of a line share their (user, item), so the
line-level and the pair-level deduplication run after one shuffle on
(user_id, item_id). The activity filters aggregate counts map-side and
join the kept (unique) keys back with an inner join. A semi join would be
pushed below the deduplicating aggregate and rescan the landed table once
per filter; the inner join keeps one scan whose shuffle output is reused.
Adaptive execution broadcasts the kept keys when they turn out small and
splits a hot product's partition otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.columns import NULL_TOKENS, null_token_to_null, parse_double, parse_long_truncated
from tastemap.operators.ranking import hash_rank
from tastemap.session import cut_lineage
from tastemap.sources.tables import LINE_FIELDS, landed_lines

LINE_KEY = ["batch_id", "line_no"]
PAIR_KEY = ["user_id", "item_id"]


def with_null_tokens(lines: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Turn every field equal to a null token into NULL; keep all else as is."""
    return lines.select(
        *[null_token_to_null(c, tokens).alias(c) if c in LINE_FIELDS else F.col(c) for c in lines.columns]
    )


def _has_line_key(df: DataFrame) -> bool:
    return all(c in df.columns for c in LINE_KEY)


def read_ratings(raw: DataFrame, tokens=NULL_TOKENS, keep_copies: bool = False) -> DataFrame:
    """Landed lines as four text fields with null tokens mapped to NULL.

    Rows equal in (batch_id, line_no) are copies of one line; unless
    ``keep_copies`` is set they are collapsed so each line appears once.
    """
    lines = with_null_tokens(landed_lines(raw), tokens)
    if keep_copies or not _has_line_key(lines):
        return lines
    return lines.dropDuplicates(LINE_KEY)


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Keep lines with a user, a product and a rating; a missing time is fine."""
    return lines.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull())


def coerce_ratings(lines: DataFrame) -> DataFrame:
    """Parse rating to double and time to bigint.

    A rating that does not parse drops the line; a time that does not parse
    becomes NULL. Ids stay exactly as landed. No range check is made.
    """
    cols = [c for c in lines.columns if c not in ("rating", "ts")]
    parsed = lines.select(*cols, parse_double("rating").alias("rating"), parse_long_truncated("ts").alias("ts"))
    return parsed.where(F.col("rating").isNotNull())


def _one_per_line(valid_lines: DataFrame) -> DataFrame:
    """Copies of a line as one row; lines without a key are all kept."""
    if not _has_line_key(valid_lines):
        return valid_lines
    return valid_lines.groupBy(*PAIR_KEY, *LINE_KEY).agg(F.first("rating").alias("rating"), F.first("ts").alias("ts"))


def dedupe_ratings(valid_lines: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): mean rating and latest non-null time.

    Input may still hold copies of a line: when the line key is present,
    copies count once. Input from :func:`valid_lines` is already partitioned
    on the pair, so both levels run without another exchange.
    """
    return _one_per_line(valid_lines).groupBy(*PAIR_KEY).agg(F.avg("rating").alias("rating"), F.max("ts").alias("ts"))


def dedupe_with_star_bins(valid_lines: DataFrame) -> DataFrame:
    """:func:`dedupe_ratings` plus ``n_bin1`` .. ``n_bin5``: how many of the
    pair's lines fall in each star bin.

    Summing the bin columns over all pairs gives the star histogram of the
    parsed lines, so cleaning and its before-histogram share one scan and
    one shuffle of the landed lines.
    """
    from tastemap.operators.profiling import star_bin

    bins = [F.count(F.when(star_bin("rating") == b, 1)).alias(f"n_bin{b}") for b in range(1, 6)]
    return _one_per_line(valid_lines).groupBy(*PAIR_KEY).agg(F.avg("rating").alias("rating"), F.max("ts").alias("ts"), *bins)


def filter_active_users(ratings: DataFrame, min_user: int = 50) -> DataFrame:
    """Keep the rows of reviewers with at least ``min_user`` rows."""
    if min_user <= 1:
        return ratings
    active = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_user)
    return ratings.join(active.select("user_id"), on="user_id", how="inner").select(*ratings.columns)


def filter_popular_items(ratings: DataFrame, min_item: int = 110) -> DataFrame:
    """Keep the rows of products with at least ``min_item`` rows of ``ratings``.

    Applied once, after the reviewer filter: a reviewer may fall below the
    reviewer threshold here and still stay (see :func:`kcore_ratings`).
    """
    if min_item <= 1:
        return ratings
    popular = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_item)
    return ratings.join(popular.select("item_id"), on="item_id", how="inner").select(*ratings.columns)


def sample_ratings(ratings: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Exactly ``round_half_even(fraction * n)`` rows, chosen by seeded hash.

    The rows taken are those with the smallest MD5 of ``seed|user|item``
    (ties by user, then item), so the sample does not depend on partitioning.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    n = ratings.count()
    m = _round_half_even(fraction * n)
    hashed = ratings.withColumn("_h", F.md5(F.concat_ws("|", F.lit(str(seed)), "user_id", "item_id")))
    ranked = hash_rank(hashed, "_h", PAIR_KEY, pos_col="_pos", size_col=None)
    return ranked.where(F.col("_pos") < m).drop("_h", "_pos")


def _round_half_even(x: float) -> int:
    return int(round(x))


def kcore_ratings(ratings: DataFrame, min_user: int = 50, min_item: int = 110) -> DataFrame:
    """Largest subset in which every reviewer and product meets its minimum.

    The ratings are written once and peeled by change lists: each round looks up
    only the ratings of what the last round removed, and takes them off the
    counts of the reviewers and products on their other side. What a round
    writes are those changes, so a long chain of removals never rewrites the ratings.
    """
    current = cut_lineage(ratings.select(*PAIR_KEY, "rating", "ts"))
    sides = (("user_id", "item_id", min_user), ("item_id", "user_id", min_item))
    named = lambda side: (F.lit(side).alias("side"), F.col(side).alias("id"))
    counts = cut_lineage(reduce(DataFrame.unionByName, (
        current.groupBy(side).agg(F.count(F.lit(1)).alias("n")).select(*named(side), "n", F.lit(least).alias("least")) for side, _, least in sides)))
    gone = cut_lineage(counts.where(F.col("n") < F.col("least")).select("side", "id"))
    # Ratings lost by each touched id: before the last round, and in it.
    lost = cut_lineage(counts.where(F.lit(False)).select("side", "id", F.lit(0).cast("long").alias("before"), F.lit(0).cast("long").alias("now")))
    while not gone.isEmpty():
        changes = [current.join(gone.where(F.col("side") == side).select(F.col("id").alias(side)), on=side).groupBy(other).agg(
            F.count(F.lit(1)).alias("now")).select(*named(other), F.lit(0).cast("long").alias("before"), "now") for side, other, _ in sides]
        earlier = lost.select("side", "id", (F.col("before") + F.col("now")).alias("before"), F.lit(0).cast("long").alias("now"))
        lost = cut_lineage(reduce(DataFrame.unionByName, changes, earlier).groupBy("side", "id").agg(F.sum("before").alias("before"), F.sum("now").alias("now")))
        left = F.col("n") - F.col("before")
        fell = (left >= F.col("least")) & (left - F.col("now") < F.col("least"))
        gone = cut_lineage(counts.join(lost.where(F.col("now") > 0), on=["side", "id"]).where(fell).select("side", "id"))
    short = F.col("n") - F.coalesce(F.col("before") + F.col("now"), F.lit(0)) < F.col("least")
    dead = cut_lineage(counts.join(lost, on=["side", "id"], how="left").where(short).select("side", "id"))
    for side, _, _ in sides:
        current = current.join(dead.where(F.col("side") == side).select(F.col("id").alias(side)), on=side, how="left_anti")
    return current.select(*PAIR_KEY, "rating", "ts")


def valid_lines(raw: DataFrame, tokens=NULL_TOKENS, tasks: int | None = None) -> DataFrame:
    """Parsed lines of the landed table, copies of a line not yet collapsed.

    Lines are hash-partitioned on (user_id, item_id) before the numbers are
    parsed: parsing then runs spread over all shuffle partitions, whatever
    the layout of the landed files, and the deduplication that follows needs
    no further exchange. ``tasks`` is the number of partitions; by default it is
    the session's.
    """
    complete = drop_incomplete(read_ratings(raw, tokens, keep_copies=True))
    return coerce_ratings(complete.repartition(*([tasks] if tasks else []), *PAIR_KEY))


def clean_ratings(
    raw: DataFrame,
    min_user: int = 50,
    min_item: int = 110,
    fraction: float | None = None,
    seed: int = 42,
    tokens=NULL_TOKENS,
) -> DataFrame:
    """The clean ratings R: parse, deduplicate, filter reviewers then products,
    then optionally take an exact seeded sample."""
    deduped = dedupe_ratings(valid_lines(raw, tokens))
    filtered = filter_popular_items(filter_active_users(deduped, min_user), min_item)
    if fraction is not None:
        filtered = sample_ratings(filtered, fraction, seed)
    return filtered.select(*PAIR_KEY, "rating", "ts")


def quarantine_bad_ratings(raw: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """The lines cleaning rejects, each with the first reason that applies:
    missing_user, missing_item, missing_rating or bad_rating.

    A bad time never rejects a line. The four fields are the text as read.
    """
    lines = read_ratings(raw, tokens)
    reason = (
        F.when(F.col("user_id").isNull(), "missing_user")
        .when(F.col("item_id").isNull(), "missing_item")
        .when(F.col("rating").isNull(), "missing_rating")
        .when(parse_double("rating").isNull(), "bad_rating")
    )
    return lines.select(*LINE_KEY, reason.alias("reason"), *LINE_FIELDS).where(F.col("reason").isNotNull())
