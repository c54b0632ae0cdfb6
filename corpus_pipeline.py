"""From raw documents to packed training sequences, in five stages.

Toxic and poor documents go first, as scoring is cheap and makes the rest
smaller; then exact copies, then near copies; what is left is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.exact_dedup import exact_groups, older_half
from tastemap.llm.ngram_join import near_duplicate_groups
from tastemap.llm.packing import pack_documents
from tastemap.llm.quality import LEARN as QUALITY_LEARN
from tastemap.llm.quality import fit_quality, score_quality
from tastemap.llm.toxicity import LEARN as TOXICITY_LEARN
from tastemap.llm.toxicity import fit_toxicity, score_toxicity
from tastemap.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose toxicity score is below 0.7."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.expr(TOXICITY_LEARN))
    return score_toxicity(docs, model, into="_toxicity", spans="_offending").where("_toxicity < 0.7").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose quality score is at least 0.3."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.expr(QUALITY_LEARN))
    return score_quality(docs, model, into="_quality").where("_quality >= 0.3").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, the one with the largest ``doc_id``."""
    return docs.join(exact_groups(docs, older_half(docs)).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``."""
    later = near_duplicate_groups(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of documents in sequences of 2048 tokens; the tokenizer is found through TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


#: Name and function of each stage. A stage takes (spark, docs, folder); its result, written and read again, is the next one's ``docs``.
STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
