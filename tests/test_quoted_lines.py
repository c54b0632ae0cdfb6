"""One large export file is read by many tasks, whatever its quoted fields hold. All rows are made up for the tests."""

import csv
import random

import pytest
from tastemap.sources.tables import read_ratings_csv


@pytest.fixture
def small_ranges(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def rows(breaks):
    rng = random.Random(1)
    pieces = ["A1", "b c", ",", '"', '""', "é", "; |"] + (["\n", "\n\n", '"\n', "x" * 900 + "\n"] if breaks else [])
    field = lambda: "".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))).strip("\n") or "z"
    return [(f"u{i}", field(), field(), str(i)) for i in range(400)]


@pytest.mark.parametrize("breaks", [False, True])
def test_quoted_fields_over_many_ranges(spark, tmp_path, small_ranges, breaks):
    expected = rows(breaks)
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(expected)
    got = read_ratings_csv(spark, str(tmp_path / "export.csv"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert spark.read.text(str(tmp_path / "export.csv")).rdd.getNumPartitions() > 10
