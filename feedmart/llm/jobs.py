"""Runnable jobs over a folder that holds `documents`, `pages`, `benchmark` and `labels` as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import (
    decontaminate,
    html,
    importance,
    jaccard,
    language,
    licenses,
    mixing,
    ngram_lm,
    rules,
    sanitise,
    search,
    tokens,
    warc,
)
from feedmart.session import run_dir, use_utc, written


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return use_utc(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than `limit` tokens.

    The tokenizer is `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        counted = tokens.count_tokens(table(spark, folder, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a bigram model of four fifths of them."""
    docs = table(spark, folder, "documents")
    return ngram_lm.score_texts(docs, language.remainder("doc_id", 5) == 1)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return jaccard.similar_classes(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix that weighs the sources 5, 2, 1 in turn."""
    return mixing.mix_documents(table(spark, folder, "documents"), (5, 2, 1))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = sanitise.find_personal_data(table(spark, folder, "documents"))
    counts = {f"n_{k}": F.size(sanitise.of_kind(F.col("entities"), k)).cast("long") for k in sanitise.KINDS}
    return found.select(
        "doc_id",
        *[c.alias(n) for n, c in counts.items()],
        F.sha2(sanitise.written_spans(F.col("entities")), 256).alias("base_sha256"),
        sanitise.written_spans(F.concat("entities", "terms")).alias("spans"),
    )


def archive_pages(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive every page in a new folder, then describe the records as read back."""
    archive = archive or run_dir(spark, "archive")
    warc.write_archive(table(spark, folder, "pages"), archive)
    return warc.describe_records(spark, archive)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = language.remainder("doc_id", 4) == 2
    model = language.learn(docs.where(~held_out))
    return language.identify(docs, model).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether base rules and learned rules keep it."""
    measured = written(rules.with_ratios(rules.text_statistics(table(spark, folder, "documents"))), "text-statistics")
    learned = rules.fit_to_labels(measured, table(spark, folder, "labels"))
    judged = measured.withColumn("base_failed", rules.base_failed()).withColumn("kept", rules.verdict(learned))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_text(table(spark, folder, "pages"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the twentieth drawn by it."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.best_texts(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
