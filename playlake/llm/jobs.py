"""The operators applied to whole tables: each function takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import archives, distribution, languages, lattice, leaks, main_text, mixing, personal_data, repeats, similar, url_rules
from playlake.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: str, folds: int) -> F.Column:
    """A fixed split of documents into ``folds`` parts by their id."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    docs = _table(spark, data_dir, "documents")
    return distribution.score_quality(docs, distribution.learn_references(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of them."""
    docs = _table(spark, data_dir, "documents")
    model = languages.train_languages(docs.where(fold("doc_id", 3) != 1))
    return languages.label_languages(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "spans")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 likelihood of each document, learned from six sevenths of them, with pieces of the vocabulary below TOKENIZER_DIR."""
    docs = _table(spark, data_dir, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = lattice.score_texts(docs, docs.where(fold("doc_id", 7) != 2), vocabulary)
    return scored.select("doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "mixed_score")


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawled pages as web archives in a new folder, and list the records that the archives hold."""
    path = work_dir(spark, "archives")
    archives.write_archives(_table(spark, data_dir, "pages"), path)
    return archives.read_archives(spark, path).drop("payload")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and positions by kind."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, personal_data.PATTERNS), F.sha2(places("sure"), 256).alias("base_sha256"), places("spans").alias("spans"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """An order of training over all sources, as many tokens as there are, with the shares of large sources tempered."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or paraphrased."""
    return leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar.similar_groups(_table(spark, data_dir, "documents"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages of 50 words or more that occur elsewhere too."""
    return repeats.repeated_passages(_table(spark, data_dir, "documents"))


#: Addresses kept out of the corpus, and exceptions to them.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules for its address and its aliases."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")
