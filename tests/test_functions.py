import math
import random
import re

from pyspark.sql import functions as F

from tastemap.functions.columns import parse_double, parse_long_truncated, score_stars, to_stars

NUMBER = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def _python_double(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    value = float(text.strip())
    return value if math.isfinite(value) else None


def test_number_parsing_matches_the_rule(spark):
    rng = random.Random(5)
    alphabet = "0123456789..eE+-  \tNaInfx"
    samples = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    samples += ["4", " 4.0", "5.0 ", "4.5", "1e0", "1e400", "-1", "NaN", "abc", "4 stars", "--", ".5", "5.", "+3", "1138060800.0", "1138060800000"]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    rows = df.select("t", parse_double("t").alias("d"), parse_long_truncated("t").alias("l")).collect()
    for r in rows:
        expected = _python_double(r.t)
        assert r.d == expected, r.t
        if expected is None:
            assert r.l is None, r.t
        elif abs(expected) < 2**62:
            assert r.l == int(expected), r.t


def test_stars_round_half_even_and_clamp(spark):
    df = spark.createDataFrame([(0.2,), (2.5,), (3.5,), (4.5,), (7.0,), (-1.0,), (None,), (2.4999999999,)], "x double")
    got = [r.s for r in df.select(to_stars("x").alias("s")).collect()]
    assert got == [1, 2, 4, 4, 5, 1, None, 2]
    near = spark.createDataFrame([(2.5000000000001,), (3.4999999999996,)], "x double")
    assert [r.s for r in near.select(score_stars("x").alias("s")).collect()] == [2, 4]
