"""Removing lines that repeat, exactly or nearly, an earlier line of the corpus.

An exact set-similarity join in DataFrame operations only. A line is the set
of its words. Words are ordered by rarity, so two similar lines share a word
among the first fifth of theirs; the places of that word, the sizes of the
sets and sketches of them rule out most pairs before the sets are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.written import settle

COUNTERS = 1 << 16
WIDE = 8  # numbers of 64 bits in a wide sketch
BROADCAST_LINES = 1 << 20  # places or pairs of up to this many lines, 24 bytes each, are broadcast; more are joined by a shuffle


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """``doc_id``, ``line_no`` from 0, ``line`` in lower case and its ``key``, for every line; null texts have none."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.lower(text), "\n")).alias("line_no", "line"))
    return lines.withColumn("key", F.xxhash64(F.trim("line")))


def _worded(lines: DataFrame) -> DataFrame:
    """The lines with their distinct words as ``words``."""
    return lines.withColumn("words", F.array_distinct(F.array_remove(F.split("line", r"\s+"), "")))


def _rarity(docs: DataFrame, text: str) -> Column:
    """How often words occur, by hashed counters over all texts, as one array.

    The array has a fixed size and holds logarithms. Words that share a counter
    look more common than they are, and words beside a tab or a line break are not
    counted, which costs time but no match: any order of the words finds the same lines.
    """
    seen = docs.select(F.explode(F.split(F.lower(text), " ")).alias("w")).groupBy(F.pmod(F.xxhash64("w"), F.lit(COUNTERS)).alias("i")).agg(F.count("*").alias("n"))
    level = ["0"] * COUNTERS
    for row in seen.select("i", F.round(8 * F.log2(F.col("n") + 1)).cast("int").alias("level")).toLocalIterator():
        level[row.i] = str(row.level)
    return F.split(F.lit(",".join(level)), ",").cast("array<bigint>")


def _heads(lines: DataFrame, rarity: Column) -> DataFrame:
    """One row per distinct line: where it first occurs, its number of words, their sketch and the rarest fifth of them.

    The sketch has a bit for each of 128 classes of words, set if the line has an odd number of the class.
    Its halves are ``low`` and ``high``.
    """
    def sketch(half: int) -> Column:
        def flip(bits: Column, word: Column) -> Column:
            own = F.shiftright(word, 6).bitwiseAND(F.lit(1).cast("long")).bitwiseXOR(F.lit(1 - half).cast("long"))
            return bits.bitwiseXOR(F.call_function("shiftleft", own, word.bitwiseAND(F.lit(63)).cast("int")))

        return F.aggregate("hashes", F.lit(0).cast("long"), flip)

    def rank(word: Column) -> Column:
        level = F.element_at(rarity, (F.pmod(word, F.lit(COUNTERS)) + 1).cast("int"))
        return F.shiftleft(level, 32).bitwiseOR(word.bitwiseAND(F.lit(0xFFFFFFFF)))  # words that look alike here are told apart when pairs are verified

    hashes = F.transform(F.split("line", r"\s+"), lambda w: F.xxhash64(w))
    lines = lines.withColumn("hashes", hashes).withColumn("hashes", F.array_remove(F.array_distinct("hashes"), F.xxhash64(F.lit(""))))
    n = F.size("hashes")
    prefix = F.slice(F.sort_array(F.transform("hashes", rank)), 1, n - F.ceil(n * 4 / 5).cast("int") + 1)
    content = F.struct(n.alias("n"), sketch(0).alias("low"), sketch(1).alias("high"), prefix.alias("prefix"))
    rows = lines.select("key", F.struct("doc_id", "line_no").alias("at"), content.alias("content"))
    return rows.groupBy("key").agg(F.min("at").alias("at"), F.first("content").alias("content")).select("key", "at", "content.*")


def _posted(heads: DataFrame, side: str) -> DataFrame:
    return heads.select("key", "at", "n", "low", "high", F.posexplode("prefix").alias("place", "word")).alias(side)


def _may_match() -> Column:
    """Whether lines ``a`` and ``b``, which share a prefix word, pass the length, position and sketch filters."""
    both = F.col("a.n") + F.col("b.n")
    rest = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    apart = sum(F.bit_count(F.col(f"a.{half}").bitwiseXOR(F.col(f"b.{half}"))) for half in ("low", "high"))
    return (9 * rest >= 4 * both) & (9 * apart <= both)


def _at_places(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """``key`` and ``line`` of the lines of ``heads``, read again from the texts."""
    places = heads.select("key", "at.*")
    if heads.count() <= BROADCAST_LINES:
        places = F.broadcast(places)
    return lines.join(places, ["key", "doc_id", "line_no"]).select("key", "line")


def _wide_sketches(texts: DataFrame) -> DataFrame:
    """``key``, ``n`` and a sketch like that of :func:`_heads` with 64 * :data:`WIDE` classes, as ``s0``, ``s1`` and so on.

    Sets of a hundred words and more fill the sketch of their head, which then no longer tells them apart.
    A document given twice has its lines twice in ``texts``; each copy is counted by itself.
    """
    word = _worded(texts.withColumn("copy", F.monotonically_increasing_id())).select("key", "copy", F.explode("words").alias("word"))
    word = word.select("key", "copy", F.xxhash64("word").alias("word"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("word").bitwiseAND(F.lit(63)).cast("int"))
    own = F.pmod(F.shiftright("word", 6), F.lit(WIDE))
    sketches = word.groupBy("key", "copy").agg(F.count("*").alias("n"), *[F.bit_xor(F.when(own == k, bit).otherwise(F.lit(0).cast("long"))).alias(f"s{k}") for k in range(WIDE)])
    return sketches.drop("copy").dropDuplicates(["key"])


def _verified(pairs: DataFrame, texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """``key`` of the later lines of those ``pairs`` whose word sets have a similarity of at least 0.8.

    Wide sketches rule out nearly all others first, so few texts have to be sent.
    """
    others = sketches.select([F.col(c).alias(f"other_{c}") for c in sketches.columns]).withColumnRenamed("other_key", "earlier")
    apart = sum(F.bit_count(F.col(f"s{k}").bitwiseXOR(F.col(f"other_s{k}"))) for k in range(WIDE))
    near = pairs.distinct().join(sketches, "key").join(others, "earlier").where(9 * apart <= F.col("n") + F.col("other_n"))
    near = settle(near.select("key", "earlier"))
    known = F.broadcast(near) if near.count() <= BROADCAST_LINES else near
    later, earlier = (_worded(texts.withColumnRenamed("key", side).join(known, side)).select("key", "earlier", F.col("words").alias(side + "_words")) for side in ("key", "earlier"))
    shared, either = (F.size(found("key_words", "earlier_words")) for found in (F.array_intersect, F.array_union))
    return settle(later.join(earlier, ["key", "earlier"]).where(5 * shared >= 4 * either).select("key").distinct())


def _near(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """``key`` of the distinct lines that nearly repeat an earlier one.

    Most lines have no possible partner and go out first. The others are
    compared with the earliest line of each of their prefix words, which settles
    large groups of similar lines without pairing them all; only lines that are
    still open then meet every earlier candidate.
    """
    a, b = _posted(heads, "a"), _posted(heads, "b")
    paired = a.join(b, (F.col("a.word") == F.col("b.word")) & (F.col("a.key") != F.col("b.key")) & _may_match(), "left_semi")
    partnered = settle(paired.select("key").distinct())
    heads = settle(heads.join(partnered, "key", "left_semi"))
    texts = settle(_at_places(heads, lines))
    sketches = settle(_wide_sketches(texts))

    a, b = _posted(heads, "a"), _posted(heads, "b")
    earliest = b.groupBy("word").agg(F.min(F.struct("at", "key", "n", "low", "high", "place")).alias("first")).select("word", "first.*").alias("b")
    candidate = (F.col("a.word") == F.col("b.word")) & (F.col("b.at") < F.col("a.at")) & _may_match()
    names = F.col("a.key").alias("key"), F.col("b.key").alias("earlier")
    settled = _verified(a.join(earliest, candidate).select(*names), texts, sketches)
    still = _posted(heads.join(settled, "key", "left_anti"), "a")
    return settled.union(_verified(still.join(b, candidate).select(*names), texts, sketches))


def repeated_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_lines`` and ``removed``, the numbers (from 0) of the lines to remove, for every document.

    A line goes when an earlier line, by ``doc_id`` and line number, has a word
    set with a Jaccard similarity of at least 0.8, whether or not that line goes
    too. Upper and lower case count as equal. Blank lines always stay. Null texts
    have no lines. Other columns are not read.
    """
    lines = _lines(docs, text)
    heads = settle(_heads(lines, _rarity(docs, text)).where("n > 0"))
    near = _near(heads, lines)

    firsts = heads.select("key", "at").join(near.withColumn("near", F.lit(True)), "key", "left")
    fate = lines.select("doc_id", "line_no", "key").join(firsts, "key", "left")
    goes = F.col("near") | (F.col("at") < F.struct("doc_id", "line_no"))
    found = fate.groupBy("doc_id").agg(F.count("*").alias("n_lines"), F.sort_array(F.collect_list(F.when(goes, F.col("line_no")))).alias("removed"))
    return docs.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def without_repeated_lines(docs: DataFrame, found: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the lines that :func:`repeated_lines` ``found`` taken out of ``text``; null texts stay null."""
    removed = found.select(F.col("doc_id").alias("_doc"), F.col("removed").alias("_removed"))
    kept = F.filter(F.split(text, "\n"), lambda line, number: ~F.array_contains("_removed", number))
    cleaned = docs.join(removed, F.col("doc_id") == F.col("_doc"), "left").withColumn(text, F.when(F.size("_removed") > 0, F.array_join(kept, "\n")).otherwise(F.col(text)))
    return cleaned.select(docs.columns)


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find the lines of the documents of ``folder`` that repeat earlier ones."""
    return repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
