"""Cleaning a text corpus for training and encoding it, stage by stage.

Every stage is a function of ``(spark, docs, tables_dir)``. Its result is written to
the session's shared checkpoint folder and read again as the documents of the next
stage, so a failed run can be followed stage by stage and no plan grows without end.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_pair import encode_documents, tokenizer_path
from strata.llm.contamination import find_items
from strata.llm.languages import identify_languages, learn_languages
from strata.llm.near_duplicates import find_near_duplicates
from strata.llm.similar_lines import drop_similar_lines
from strata.llm.similar_sets import small
from strata.llm.tables import documents, limit_batches, stored
from strata.plans.tables import read_table

# Share of a document's letters that its main language holds at least.
MAIN_LANGUAGE = 0.5


def _in_small_batches(stage):
    """Python workers live through all stages, and each keeps the memory of the largest batch it has had."""

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        limit_batches(spark)
        return stage(spark, docs, tables_dir)

    return limited


@_in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are mostly written in one language that the labelled documents know.

    If no document has a label, all that hold a letter are kept."""
    if docs.where("lang is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, learn_languages(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= MAIN_LANGUAGE)).select(docs.columns)


@_in_small_batches
def unique_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take repeated lines out of the texts, and documents that are left without any of their lines out of the corpus."""
    cleaned = drop_similar_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


@_in_small_batches
def unique_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    repeated = find_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(small(stored(repeated, "repeated-documents")), "doc_id", "left_anti").select(docs.columns)


@_in_small_batches
def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    found = find_items(docs, read_table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("found")).distinct()
    found = small(stored(found, "contaminated-documents"))
    return docs.join(found, docs.doc_id.eqNullSafe(found.found), "left_anti")


@_in_small_batches
def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unique_lines),
    ("near-duplicate removal", unique_documents),
    ("benchmark decontamination", uncontaminated),
    ("byte-pair encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that pass all stages."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
