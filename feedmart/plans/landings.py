"""Reconcile the landing log with the rows that reached the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_landings(log: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """One row per feed and snapshot of the log or of the feed's raw table in ``raw``.

    ``landings`` counts log rows, ``logged_records`` adds up what they report (NULL if they report
    nothing), ``landed_rows`` counts raw rows, repeats included. ``outcome`` is the first that
    applies: unlogged, unknown (a log row without a count), missing (nothing of it landed), short,
    extra, else ok. Both sides are counted before they meet, so the join sees one row per snapshot."""
    logged = log.groupBy("feed", "batch_id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.sum("records").cast("bigint").alias("logged_records"),
        F.max(F.col("records").isNull()).alias("silent"),
    )
    counts = [
        df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed_rows")).select(F.lit(feed).alias("feed"), "batch_id", "landed_rows")
        for feed, df in raw.items()
    ]
    landed = reduce(DataFrame.unionByName, counts).alias("r")
    both = logged.alias("l").join(landed, F.expr("l.feed <=> r.feed and l.batch_id <=> r.batch_id"), "full")
    reported, rows = F.col("logged_records"), F.coalesce("landed_rows", F.lit(0))
    outcome = (
        F.when(F.col("landings").isNull(), "unlogged")
        .when(F.col("silent"), "unknown")
        .when((reported > 0) & (rows == 0), "missing")
        .when(rows < reported, "short")
        .when(rows > reported, "extra")
        .otherwise("ok")
    )
    return both.select(
        F.coalesce("l.feed", "r.feed").alias("feed"),
        F.coalesce("l.batch_id", "r.batch_id").alias("batch_id"),
        F.coalesce("landings", F.lit(0)).alias("landings"),
        "logged_records",
        rows.alias("landed_rows"),
        outcome.alias("outcome"),
    )


def undated_months(facts: dict[str, DataFrame], calendar: DataFrame) -> DataFrame:
    """Months with facts that lie outside the calendar: ``table_name``, ``year``, ``month``, ``fact_rows``."""
    bounds = calendar.agg(F.min("date_key").alias("low"), F.max("date_key").alias("high"))
    dated = [
        fact.where("date_key is not null").groupBy("date_key").agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "date_key", "n")
        for name, fact in facts.items()
    ]
    outside = reduce(DataFrame.unionByName, dated).join(F.broadcast(bounds), F.expr("date_key < low or date_key > high"))
    year, month = F.floor(F.col("date_key") / 10000).cast("int"), F.floor(F.col("date_key") / 100 % 100).cast("int")
    return outside.groupBy("table_name", year.alias("year"), month.alias("month")).agg(F.sum("n").alias("fact_rows"))


RECONCILE_LANDINGS_SQL = """
WITH raw AS (
  SELECT 'reddit' AS feed, batch_id FROM raw_posts UNION ALL
  SELECT 'news', batch_id FROM raw_articles UNION ALL SELECT 'crypto', batch_id FROM raw_coins),
runs AS (SELECT feed, batch_id FROM snapshot_landings UNION SELECT feed, batch_id FROM raw),
counted AS (
  SELECT feed, batch_id,
         (SELECT count(*) FROM snapshot_landings s WHERE s.feed = runs.feed AND s.batch_id = runs.batch_id) AS landings,
         (SELECT sum(records)::BIGINT FROM snapshot_landings s WHERE s.feed = runs.feed AND s.batch_id = runs.batch_id) AS logged_records,
         (SELECT count(*) FROM raw r WHERE r.feed = runs.feed AND r.batch_id = runs.batch_id) AS landed_rows,
         (SELECT count(*) FROM snapshot_landings s WHERE s.feed = runs.feed AND s.batch_id = runs.batch_id AND records IS NULL) AS silent
  FROM runs)
SELECT feed, batch_id, landings, logged_records, landed_rows,
       CASE WHEN landings = 0 THEN 'unlogged' WHEN silent > 0 THEN 'unknown'
            WHEN logged_records > 0 AND landed_rows = 0 THEN 'missing'
            WHEN landed_rows < logged_records THEN 'short' WHEN landed_rows > logged_records THEN 'extra' ELSE 'ok' END AS outcome
FROM counted
"""
