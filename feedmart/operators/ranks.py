"""Exact nearest-rank percentiles per group, without ranking a whole group in one task.

Values are range-partitioned on (group, value) and sorted within partitions, so a group holding a
large share of all values spans many partitions. Each row's position within its partition is
fixed by a reliable checkpoint (so both uses below see the same layout). A small table of rows per
(partition, group), one row per group present in a partition, gives each group's rows in earlier
partitions; a row's rank in its group is that offset plus its position among the group's rows in
its own partition. The p-th percentile is the value at rank ceil(p * n / 100).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import shared_dir

POSITION_BITS = 33


def nearest_rank_percentiles(
    df: DataFrame, group: str, value: str, percents: Sequence[int]
) -> DataFrame:
    """Per ``group``: ``n`` (non-NULL values) and ``p<k>`` for each k in ``percents``, the smallest
    value with at least k% of the group's values at or below it."""
    spark = df.sparkSession
    shared_dir(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.select(group, value)
        .where(F.col(value).isNotNull())
        .repartitionByRange(tasks, group, value)
        .sortWithinPartitions(group, value)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_pos", POSITION_BITS)
    local = F.col("_pos") - F.shiftleft(part, POSITION_BITS)
    placed = ordered.select(group, value, part.alias("_part"), local.alias("_local"))
    per_part = placed.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_local").alias("_first")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        group,
        "_first",
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy(group)).alias("_n"),
    )
    ranked = placed.join(offsets, ["_part", group]).select(
        group,
        value,
        "_n",
        (F.col("_before") + F.col("_local") - F.col("_first") + 1).alias("_rank"),
    )
    targets = {k: F.floor((F.col("_n") * k + 99) / 100) for k in percents}
    wanted = None
    for t in targets.values():
        cond = F.col("_rank") == t
        wanted = cond if wanted is None else wanted | cond
    return ranked.where(wanted).groupBy(group).agg(
        F.max("_n").alias("n"),
        *[F.max(F.when(F.col("_rank") == t, F.col(value))).alias(f"p{k}") for k, t in targets.items()],
    )
