"""The corpus pipeline stage by stage, and as a whole."""

from pyspark.sql import functions as F

import corpus_pipeline
from feedmart.session import written


def test_stages_take_effect_and_keep_whole_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns = docs.columns
        counts = [docs.count()]
        for name, stage in corpus_pipeline.STAGES:
            docs = written(stage(spark, docs, folder), "stage")
            counts.append(docs.count())
            if name == "near duplicates":
                assert docs.select("doc_id").distinct().count() == docs.count()
            if name != "source mix":
                assert docs.columns == columns
        assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] >= counts[5] > 0.4 * counts[0]
        assert docs.where("copies < 1 or copies > 3").isEmpty()


def test_whole_run_and_empty_documents(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, sf0001), "stage")
        assert docs.count() == 0


def test_other_columns_pass_through(spark, sf0001):
    """Columns with the names that stages use themselves, and a document without a doc_id that holds a benchmark item."""
    item = spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = docs.union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit(f"Read this first. {item} And this last.")))
    for name in ("n_words", "entities", "size", "score", "row_", "class", "kept", "target", "copies", "text_", "name_"):
        docs = docs.withColumn(name, F.col("doc_id").cast("string"))
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, sf0001), "stage")
        assert docs.where("doc_id is not null and n_words <> doc_id").isEmpty(), name
        if name == "benchmark decontamination":
            assert docs.where("doc_id is null").isEmpty()
    assert docs.count() > 50
