"""Preparation of a text corpus for training, in stages that each write a table.

Every stage takes (spark, docs, data_dir), with docs as its predecessor left them, and returns
the documents that it keeps, with the columns they came with; the last returns the order of training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import languages, leaks, mixing, personal_data, similar
from playlake.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus's languages; null texts and ones without letters go."""
    return languages.in_known_language(docs, languages.train_languages(docs))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    groups = similar.similar_groups(docs)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = leaks.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts; all documents stay."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The order of training over what is left, large sources tempered."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("source mixing", training_order),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table below ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
