"""Prepare a training corpus: filter, deduplicate, decontaminate, anonymise and mix documents.

`run(spark, folder)` takes the `documents` of a folder through all stages, with its `labels` and
`benchmark`. Each stage gets what the one before it kept; all but the last return whole documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import decontaminate, jaccard, mixing, rules, sanitise
from feedmart.llm.jobs import table
from feedmart.session import use_utc, written


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: The columns that stages read or write; any others only pass through.
USED = ("doc_id", "text", "source", "n_chars")
OTHERS = "other_columns_"


def carrying_others(stage: Stage) -> Stage:
    """Carry all columns that no stage uses through it as one, so that their names can't clash with its own."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [c for c in docs.columns if c not in USED]
        if not others:
            return stage(spark, docs, folder)
        used = [c for c in docs.columns if c in USED]
        kept = stage(spark, docs.select(*used, F.struct(*[docs[c] for c in others]).alias(OTHERS)), folder)
        added = [c for c in kept.columns if c not in (*used, OTHERS) and c not in others]
        return kept.select(*[F.col(c) if c in used else F.col(OTHERS)[c].alias(c) for c in docs.columns], *added)

    return run


@carrying_others
def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the base rules and a decision list learned from `labels` keep."""
    measured = written(rules.with_ratios(rules.text_statistics(docs)), "text-statistics")
    learned = rules.fit_to_labels(measured, table(spark, folder, "labels"))
    return rules.with_ratios(rules.text_statistics(docs, tuple(docs.columns))).where(rules.verdict(learned)).select(docs.columns)


@carrying_others
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of similar ones. Rows that repeat a doc_id count as one document;
    rows without a doc_id stay."""
    classes = jaccard.similar_classes(docs)
    first = written(classes.where("component_id = doc_id").select("doc_id").distinct(), "first-documents")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).union(docs.where("doc_id is null"))


@carrying_others
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of `benchmark`. Null and empty texts hold none; a document without a
    doc_id is known by its text, and rows that repeat a doc_id go together."""
    name = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2(F.coalesce("text", F.lit("")), 256)))
    named = docs.withColumn("name_", name)
    leaks = decontaminate.find_leaks(named, table(spark, folder, "benchmark"), key="name_")
    return named.join(written(leaks.select("name_").distinct(), "leaks"), "name_", "left_anti").select(docs.columns)


@carrying_others
def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it replaced by their kind. Null and empty
    texts stay as they are; repeated rows are masked alike."""
    found = sanitise.find_personal_data(docs, columns=tuple(docs.columns))
    clean = sanitise.masked(F.col("text"), F.concat("entities", "terms"))
    changed = F.size(F.concat("entities", "terms")) > 0
    return found.withColumn("n_chars", F.when(changed, F.length(clean)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).withColumn(
        "text", clean
    ).select(docs.columns)


@carrying_others
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix with the `copies` that training should see of each. Documents without words
    have no size to add and are left out; repeated rows count each."""
    rest = tuple(c for c in docs.columns if c not in ("doc_id", "source"))
    return mixing.mix_documents(docs, (5, 2, 1), columns=rest).where("copies > 0")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`, each written as Parquet and read again."""
    docs = table(use_utc(spark), folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
