"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a landed export line uses to mean "no value". They are
# matched exactly: case-sensitive and without trimming. This is the default
# missing-value list of the common CSV readers for Python data frames.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A decimal number: optional sign, digits with an optional fraction (or a
# fraction alone) and an optional exponent, with blanks around it.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def null_token_to_null(col: Column | str, tokens=NULL_TOKENS) -> Column:
    """The text itself, or NULL when it equals one of ``tokens``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def parse_double(col: Column | str) -> Column:
    """Parse text as a finite double; NULL for anything that is not a number.

    NaN, infinity, units, words and hexadecimal all give NULL, and so does a
    value that overflows a double.
    """
    c = F.col(col) if isinstance(col, str) else col
    value = _strip(c).try_cast("double")
    ok = c.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def parse_long_truncated(col: Column | str) -> Column:
    """Parse text as a number and truncate it toward zero to a bigint.

    Whole numbers are read exactly; other numbers go through a double.
    NULL when the text is not a number or does not fit a bigint.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = _strip(c)
    exact = F.when(c.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))
    via_double = parse_double(c).try_cast("bigint")
    return F.coalesce(exact, via_double)


def to_stars(col: Column | str) -> Column:
    """Whole stars: round half to even, then clamp to 1..5; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.bround(c, 0)))).cast("int")


def score_stars(col: Column | str) -> Column:
    """Stars of a model score: round the score to 6 decimals first, so that
    float noise never flips a half, then :func:`to_stars`."""
    c = F.col(col) if isinstance(col, str) else col
    return to_stars(F.round(c, 6))


def seeded_hash(seed: int | Column, *cols: str) -> Column:
    """Lower-case hex MD5 of ``seed|col1|col2...`` as UTF-8 text.

    A repeatable shuffle key: it depends only on the values, never on how
    the data is partitioned.
    """
    parts = [F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string")]
    parts += [F.col(c) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def hash_prefix_bucket(hash_col: Column | str, bits: int) -> Column:
    """The leading ``bits`` bits of a hex MD5 as an int, 0 <= b < 2**bits.

    Buckets follow the order of the hash text, so ranking inside each bucket
    and adding the sizes of the buckets before it gives a global rank.
    """
    c = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    if bits <= 0:
        return F.lit(0)
    n_hex = (bits + 3) // 4
    head = F.conv(F.substring(c, 1, n_hex), 16, 10).cast("bigint")
    return F.shiftright(head, 4 * n_hex - bits).cast("int")


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equal-length double arrays; NULL if either is NULL."""
    x = F.col(a) if isinstance(a, str) else a
    y = F.col(b) if isinstance(b, str) else b
    return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda acc, v: acc + v)


def ideal_dcg(n_hits: Column) -> Column:
    """Sum of 1/log2(r+1) for r = 1..n_hits (0 when n_hits is 0)."""
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(n_hits.cast("int"), F.lit(1))),
        F.lit(0.0),
        lambda acc, r: acc + F.when(r <= n_hits, 1.0 / F.log2(r + 1)).otherwise(0.0),
    )
