"""Gap-based sessions over event times, without a window over a whole group.

A new session starts at a time more than ``gap`` seconds after the previous time of the group.
Sorting a whole group in one task would make the largest group the bottleneck, so times are
bucketed into ``gap``-second buckets instead:

1. Distinct (group, time) rows are counted (a mergeable aggregate).
2. A time's predecessor lies in its own bucket or the previous one, so windows run per (group,
   bucket) only, holding at most ``gap`` distinct integer seconds each; the previous bucket's
   last time comes from a join on (group, bucket - 1).
3. Two session starts are more than ``gap`` apart, so a bucket holds at most one start. Each
   bucket is summarised into a part before and a part from its start.
4. Numbering sessions is a running count of starts over those summaries, one row per non-empty
   bucket: bounded by the time span divided by ``gap``, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(events: DataFrame, group: str, time: str, gap: int) -> DataFrame:
    """Sessions per ``group`` of integer-second ``time`` values (one row per event).

    Returns ``group``, ``session_start``, ``session_end`` (seconds) and ``events``."""
    times = events.groupBy(group, time).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "bucket", F.floor(F.col(time) / gap)
    )
    in_bucket = Window.partitionBy(group, "bucket").orderBy(time)
    times = times.withColumn("prev_in_bucket", F.lag(time).over(in_bucket))
    bucket_last = times.groupBy(group, "bucket").agg(F.max(time).alias("prev_bucket_last"))
    bucket_last = bucket_last.withColumn("bucket", F.col("bucket") + 1)
    times = times.join(bucket_last, [group, "bucket"], "left")
    prev = F.coalesce("prev_in_bucket", "prev_bucket_last")
    times = times.withColumn("is_start", prev.isNull() | ((F.col(time) - prev) > gap))

    whole_bucket = Window.partitionBy(group, "bucket")
    times = times.withColumn(
        "bucket_start", F.max(F.when(F.col("is_start"), F.col(time))).over(whole_bucket)
    )
    before = F.col("bucket_start").isNull() | (F.col(time) < F.col("bucket_start"))
    parts = times.groupBy(group, "bucket").agg(
        F.max(F.col("bucket_start").isNotNull().cast("int")).alias("has_start"),
        F.sum(F.when(before, F.col("n"))).alias("pre_n"),
        F.min(F.when(before, F.col(time))).alias("pre_min"),
        F.max(F.when(before, F.col(time))).alias("pre_max"),
        F.sum(F.when(~before, F.col("n"))).alias("post_n"),
        F.min(F.when(~before, F.col(time))).alias("post_min"),
        F.max(F.when(~before, F.col(time))).alias("post_max"),
    )
    ordered = Window.partitionBy(group).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = parts.withColumn(
        "starts_before", F.coalesce(F.sum("has_start").over(ordered), F.lit(0))
    )
    pieces = parts.select(
        group,
        F.explode(
            F.array(
                F.struct(
                    F.col("starts_before").alias("session"),
                    F.col("pre_n").alias("n"),
                    F.col("pre_min").alias("t_min"),
                    F.col("pre_max").alias("t_max"),
                ),
                F.struct(
                    (F.col("starts_before") + 1).alias("session"),
                    F.col("post_n").alias("n"),
                    F.col("post_min").alias("t_min"),
                    F.col("post_max").alias("t_max"),
                ),
            )
        ).alias("p"),
    ).where(F.col("p.n").isNotNull())
    return pieces.groupBy(group, F.col("p.session").alias("session")).agg(
        F.min("p.t_min").alias("session_start"),
        F.max("p.t_max").alias("session_end"),
        F.sum("p.n").alias("events"),
    ).drop("session")
