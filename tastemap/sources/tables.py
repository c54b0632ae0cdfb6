"""Reading the shop tables and the rating export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.sources.quoted_lines import csv_records

# The four fields of one export line, by position.
LINE_FIELDS = ("user_id", "item_id", "rating", "ts")

RAW_LINE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in LINE_FIELDS])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("item_id", T.StringType(), False),
        T.StructField("rating", T.DoubleType(), False),
        T.StructField("ts", T.LongType(), True),
    ]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landed_lines(raw: DataFrame) -> DataFrame:
    """The landed export table as ``batch_id, line_no`` plus four text fields.

    The four fields are taken by position after the line key and the arrival
    time, and cast to text, so the job never depends on inferred types.
    """
    cols = raw.columns
    key = [c for c in ("batch_id", "line_no") if c in cols]
    fields = [c for c in cols if c not in ("batch_id", "line_no", "received_at")][:4]
    out = [F.col(c) for c in key]
    out += [F.col(src).cast("string").alias(dst) for src, dst in zip(fields, LINE_FIELDS)]
    if "received_at" in cols:
        out.append(F.col("received_at"))
    return raw.select(*out)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless four-field export file (or folder) with an all-text schema.

    Fields are taken by position. Quoted fields may hold commas, doubled quotes
    and line breaks; even so, one large file is read by many tasks (see
    ``quoted_lines``). The null-token step decides what counts as missing.
    """
    record = csv_records(spark, path)
    parsed = F.from_csv("record", RAW_LINE_SCHEMA.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), {"escape": '"'})
    return record.where(F.length("record") > 0).select(parsed.alias("line")).select("line.*")


def write_ratings_csv(ratings: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write clean ratings as a CSV folder with a header and no index column.

    A null ``ts`` becomes an empty field. Blanks at the edges of ids and line
    breaks inside them are kept.
    """
    (
        ratings.select("user_id", "item_id", "rating", "ts")
        .write.mode(mode)
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path


def read_clean_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_ratings_csv` back as text."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in LINE_FIELDS])
    return spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').schema(schema).csv(path)
