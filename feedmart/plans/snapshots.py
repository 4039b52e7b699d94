"""Health of landed snapshots: freshness, missing days, repeated landings and late arrivals.

All three raw tables are examined through one union tagged with the table name. Per-snapshot
summaries are small (one row per snapshot), so the windows over them are cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions import batch_time
from feedmart.plans.star import CALENDAR_END, CALENDAR_START

RAW_TABLE_NAMES = ("raw_posts", "raw_articles", "raw_coins")


def repeated_rows(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows and distinct whole rows (NULL equal to NULL), per ``by`` columns."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy(*by).agg(
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )


def snapshot_freshness(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: snapshots, first and last, longest gap between runs in hours and rows that
    were landed more than once."""
    parts = []
    for name in RAW_TABLE_NAMES:
        df = raw[name]
        batches = df.select("batch_id").distinct()
        by_time = Window.orderBy("batch_id")
        max_gap = batches.select(
            (
                F.unix_seconds(batch_time("batch_id"))
                - F.unix_seconds(batch_time(F.lag("batch_id").over(by_time)))
            ).alias("gap")
        ).select(F.max("gap")).scalar()
        repeated = repeated_rows(df).select(
            F.col("row_count") - F.col("distinct_rows")
        ).scalar()
        parts.append(
            batches.agg(
                F.count(F.lit(1)).alias("snapshots"),
                F.min("batch_id").alias("first_batch"),
                F.max("batch_id").alias("last_batch"),
            ).select(
                F.lit(name).alias("feed"),
                "snapshots",
                "first_batch",
                "last_batch",
                (max_gap / F.lit(3600.0)).alias("max_gap_hours"),
                F.coalesce(repeated, F.lit(0)).cast("bigint").alias("repeated_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_snapshot_days(
    raw: dict[str, DataFrame],
    date_dim: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Calendar days on which a raw table landed no snapshot. The feed-by-day grid is made by
    exploding the feed names on each calendar day (no cross join)."""
    landed = None
    for name in RAW_TABLE_NAMES:
        days = raw[name].select(
            F.lit(name).alias("feed"),
            F.to_date(F.substring("batch_id", 1, 8), "yyyyMMdd").alias("missing_date"),
        )
        landed = days if landed is None else landed.unionByName(days)
    grid = date_dim.where(F.col("full_date").between(start, end)).select(
        F.explode(F.array(*[F.lit(n) for n in RAW_TABLE_NAMES])).alias("feed"),
        F.col("full_date").alias("missing_date"),
    )
    return grid.join(landed.distinct(), ["feed", "missing_date"], "left_anti")


def dedupe_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and snapshot holding whole-row repeats: its rows and distinct rows."""
    parts = [
        repeated_rows(raw[name], ("batch_id",))
        .where(F.col("row_count") > F.col("distinct_rows"))
        .select(F.lit(name).alias("table_name"), "batch_id", "row_count", "distinct_rows")
        for name in RAW_TABLE_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_order(df: DataFrame) -> DataFrame:
    """Attach each row's landing position: file modification time, file and row index."""
    return df.select(
        "*",
        F.struct(
            F.col("_metadata.file_modification_time").alias("mtime"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias("_landed"),
    )


def late_snapshot_arrivals(raw: dict[str, DataFrame]) -> DataFrame:
    """Snapshots with rows that landed after the first landed row of a newer snapshot.

    For each table, every snapshot's first and last landing position are found; the earliest
    landing among all newer snapshots comes from a running minimum over the per-snapshot
    summary (one row per snapshot). Rows landing after it are counted as late."""
    parts = []
    for name in RAW_TABLE_NAMES:
        rows = landing_order(raw[name]).select("batch_id", "_landed")
        per_batch = rows.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("_landed").alias("first_landed"),
            F.max("_landed").alias("last_landed"),
        )
        newer = Window.orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
        flagged = per_batch.withColumn("newer_first", F.min("first_landed").over(newer)).where(
            F.col("last_landed") > F.col("newer_first")
        )
        late = (
            rows.join(flagged.select("batch_id", "newer_first"), "batch_id")
            .where(F.col("_landed") > F.col("newer_first"))
            .groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("late_rows"))
        )
        parts.append(
            flagged.join(late, "batch_id").select(
                F.lit(name).alias("feed"), "batch_id", "row_count", "late_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB).
def _freshness_part(name: str) -> str:
    return f"""
SELECT '{name}' AS feed, count(*)::BIGINT AS snapshots, min(batch_id) AS first_batch,
       max(batch_id) AS last_batch,
       max(gap) / 3600.0 AS max_gap_hours,
       ((SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})))::BIGINT
         AS repeated_rows
FROM (SELECT batch_id,
             epoch(strptime(batch_id, '%Y%m%d_%H%M%S'))
             - epoch(strptime(lag(batch_id) OVER (ORDER BY batch_id), '%Y%m%d_%H%M%S')) AS gap
      FROM (SELECT DISTINCT batch_id FROM {name}))"""


SNAPSHOT_FRESHNESS_SQL = " UNION ALL ".join(_freshness_part(n) for n in RAW_TABLE_NAMES)

MISSING_SNAPSHOT_DAYS_SQL = "SELECT feed, missing_date FROM (" + " UNION ALL ".join(
    f"""
  SELECT '{n}' AS feed, CAST(d AS DATE) AS missing_date
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d)
  WHERE CAST(d AS DATE) NOT IN (
    SELECT CAST(strptime(substr(batch_id, 1, 8), '%Y%m%d') AS DATE) FROM {n})"""
    for n in RAW_TABLE_NAMES
) + ")"

DEDUPE_RAW_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{n}' AS table_name, batch_id, sum(c)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS c FROM {n} GROUP BY ALL)
GROUP BY batch_id HAVING sum(c) > count(*)"""
    for n in RAW_TABLE_NAMES
)
