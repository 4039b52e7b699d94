"""Mix sources to target weights with capped water-filling.

Each source should supply a share of the mix in proportion to its weight, but at most `epochs` times
its own size. Sources above that are clamped, and what they can't supply is dealt out again by
weight until no source is above its cap. A source then gives every document the whole number of
repetitions in target / size, and one more to a seeded sample that makes up the fraction.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedmart.session import written

#: Sampling keys are first summed in so many ranges, so that no task orders a whole source.
RANGES = 4096


def fill_targets(sources: DataFrame, epochs: float = 3.0) -> DataFrame:
    """Add `target` to one row per source with `source`, `source_size` and `weight`.

    Targets add up to the size of all sources. Empty sources and those of weight 0 get 0."""
    cap = F.col("source_size") * F.lit(float(epochs))
    usable = (F.col("source_size") > 0) & (F.col("weight") > 0)
    level = 0.0
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        clamped = cap <= F.col("weight") * F.lit(level)
        row = sources.where(usable).agg(
            F.sum(F.when(clamped, cap).otherwise(0.0)).alias("full"),
            F.sum(F.when(~clamped, F.col("weight").cast("double"))).alias("open"),
        ).first()
        if not row["open"]:
            break
        raised = (total - row["full"]) / row["open"]
        if raised <= level:
            break
        level = raised
    filled = F.least(cap, F.col("weight") * F.lit(level))
    return sources.withColumn("target", F.when(usable, filled).otherwise(F.lit(0.0)))


def _draw(key: str, seed: int) -> Column:
    """A sampling key of 62 bits; copies of a row get the same."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 2)


def _cuts(sizes: DataFrame, sources: DataFrame, key: str, seed: int) -> DataFrame:
    """Per source: `whole`, the repetitions of every document, and `last`, the sampling key up to which
    documents get one more.

    In the order of their sampling keys, documents get another copy for as long as that brings the source
    nearer to its target. Only the range of keys that holds this cut is looked at document by document."""
    width = (1 << 62) // RANGES
    rows = sizes.select("source", "size", _draw(key, seed).alias("draw_")).withColumn("range_", F.floor(F.col("draw_") / width))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = sources.withColumn("whole", whole).withColumn("rest_", F.col("target") - F.col("source_size") * F.col("whole"))
    order = Window.partitionBy("source").orderBy("range_")
    ranges = rows.groupBy("source", "range_").agg(F.sum("size").alias("held_"))
    ranges = ranges.withColumn("before_", F.sum("held_").over(order) - F.col("held_")).alias("r")
    cut = written(
        ranges.join(wanted.alias("w"), F.expr("r.source <=> w.source and before_ <= rest_ and rest_ < before_ + held_")).select(
            F.col("r.source").alias("s_"), "range_", "before_", "rest_"
        ),
        "mix-ranges",
    )
    inside = rows.withColumnRenamed("range_", "at_").join(cut, F.expr("source <=> s_ and at_ = range_"))
    steps = inside.groupBy("s_", "draw_", "before_", "rest_").agg(F.sum("size").alias("size_"))
    after = F.col("before_") + F.sum("size_").over(Window.partitionBy("s_").orderBy("draw_"))
    near = steps.withColumn("after_", after).where("after_ - size_ / 2 <= rest_").groupBy("s_").agg(F.max("draw_").alias("last_"))
    last = cut.alias("c").join(near.alias("n"), F.expr("c.s_ <=> n.s_"), "left").select(
        "c.s_", F.coalesce("last_", F.col("range_") * width - 1).alias("last_")
    )
    everything = F.when(F.col("rest_") > 0, F.lit(1 << 62)).otherwise(F.lit(-1))
    return wanted.join(last, F.expr("source <=> s_"), "left").select(
        "source", "source_size", "target", "whole", F.when(F.col("rest_") > 0, F.coalesce("last_", everything)).otherwise(-1).alias("last")
    )


def plan_mix(sizes: DataFrame, weights: DataFrame, key: str, epochs: float = 3.0, seed: int = 7) -> DataFrame:
    """One row per source that says which documents the mix takes how often, for `take`.

    `sizes` has `key`, `source` and `size` (words); `weights` has one row of `source` and `weight` each.
    A null source is a source of its own; one without a weight is left out. A null size counts as 0."""
    held = sizes.groupBy("source").agg(F.sum(F.coalesce("size", F.lit(0))).alias("source_size")).alias("h")
    sources = held.join(weights.alias("w"), F.expr("h.source <=> w.source"), "left").select(
        "h.source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")
    )
    filled = written(fill_targets(written(sources, "mix-sources"), epochs).drop("weight"), "mix-targets")
    return written(_cuts(sizes, filled, key, seed), "mix-plan")


def take(rows: DataFrame, plan: DataFrame, key: str, seed: int = 7) -> DataFrame:
    """Add `source_size`, `target`, `copies` and `taken` (size times copies) to rows with `source` and `size`.

    Copies depend on the row and the plan alone, so the same rows and seed always give the same mix."""
    more = (_draw(key, seed) <= F.col("last_")).cast("long")
    plan = plan.select(F.col("source").alias("s_"), "source_size", "target", F.col("whole").alias("whole_"), F.col("last").alias("last_"))
    size = F.coalesce("size", F.lit(0)).cast("long")
    taken = rows.join(plan, F.expr("source <=> s_")).withColumn("size", size).withColumn("copies", (F.col("whole_") + more).cast("long"))
    return taken.withColumn("taken", F.col("size") * F.col("copies")).drop("s_", "whole_", "last_")


def count_words(docs: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """The named columns and `size`, the words of each whole text (0 for null)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(t.as_buffer().to_pybytes().split()) if t.is_valid else 0 for t in batch.column("text_")]
            yield batch.drop_columns(["text_"]).append_column("size", pa.array(sizes, pa.int64()))

    schema = StructType([*[docs.schema[c] for c in columns], StructField("size", LongType())])
    return docs.select(*columns, docs[text].alias("text_")).mapInArrow(run, schema)


def mix_documents(
    docs: DataFrame, cycle: tuple[float, ...], key: str = "doc_id", text: str = "text", columns: tuple[str, ...] = (), **options
) -> DataFrame:
    """Mix all documents by words, with weights dealt to the values of `source` in turn.

    Returns `key`, `source`, the other named columns and those of `take`."""
    sizes = written(count_words(docs, [key, "source"], text), "document-sizes")
    plan = plan_mix(sizes, cycled_weights(sizes, cycle), key, **options)
    rows = count_words(docs, [key, "source", *columns], text) if columns else sizes
    return take(rows, plan, key, options.get("seed", 7))


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give the sources weights from `cycle` in the order of their code points, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(cycle)))
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (place + 1).cast("int"))
    return sizes.select("source").distinct().select("source", dealt.alias("weight"))
