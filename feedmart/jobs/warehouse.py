"""Warehouse jobs: full and partial loads, dimension merges, published reports, the daily run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.jobs.ingest import FEEDS, extract_feed
from feedmart.jobs.star import count_tables, write_star
from feedmart.operators.identity import dense_identity
from feedmart.operators.latest import newest_per_key
from feedmart.plans import latest, quality, reports, star
from feedmart.plans.clustered import ClusteredWarehouse
from feedmart.plans.star import INSTANT_SQL
from feedmart.plans.warehouse import DIMENSIONS, FACTS, Warehouse
from feedmart.session import run_dir, use_utc
from feedmart.sources import FeedTables, landing, responses
from feedmart.sources.storage import current_version, new_version
from feedmart.streaming.jobs import incremental_load

log = logging.getLogger(__name__)

FACT_BUILDERS = {
    "engagement_fact": ("raw_posts", star.engagement_fact),
    "news_fact": ("raw_articles", star.news_fact),
    "crypto_price_fact": ("raw_coins", star.crypto_price_fact),
}
DIMENSION_BUILDERS = {
    "content_dim": ("raw_posts", star.content_dim),
    "news_dim": ("raw_articles", star.news_dim),
    "crypto_dim": ("raw_coins", star.crypto_dim),
}
REPORTS = (
    "reddit_engagement_summary",
    "crypto_daily_performance",
    "news_sentiment_by_category",
    "top_subreddits",
    "crypto_market_trends",
)
# The backfill range of the registered reprocessing job (batch ids compared as text).
BACKFILL_FIRST = "20250101_000000"
BACKFILL_LAST = "20250131_235959"


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    use_utc(spark)
    t = FeedTables(spark, root)
    return {"raw_posts": t.raw_posts(), "raw_articles": t.raw_articles(), "raw_coins": t.raw_coins()}


def load_snapshots(spark: SparkSession, wh: Warehouse, raw: dict[str, DataFrame]) -> None:
    """Load the snapshots present in ``raw``: dimensions first (missing rows only), then each
    fact's snapshot partitions."""
    wh.merge_dimension("date_dim", star.date_dim(spark))
    for name, (source, build) in DIMENSION_BUILDERS.items():
        wh.merge_dimension(name, build(raw[source]))
    for name, (source, build) in FACT_BUILDERS.items():
        wh.load_facts(name, build(raw[source], carry=["batch_id"]))


def _newest_snapshot(df: DataFrame) -> DataFrame:
    return df.where(F.col("batch_id") == df.select(F.max("batch_id")).scalar())


def load_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Create the warehouse if absent, load every snapshot, load the newest snapshot of each
    raw table again (which must change nothing), register the analytics views and return each
    table's row count."""
    raw = _raw(spark, root)
    wh = Warehouse(spark, warehouse or run_dir(spark, "warehouse")).create()
    load_snapshots(spark, wh, raw)
    load_snapshots(spark, wh, {k: _newest_snapshot(v) for k, v in raw.items()})
    wh.register_views()
    return wh.counts()


def load_landed(spark: SparkSession, landed: str, warehouse: str) -> DataFrame:
    """Apply the snapshots that landed since the last run to the warehouse, which keeps the progress, and
    return each table's row count."""
    return incremental_load(use_utc(spark), landed, warehouse, f"{warehouse.rstrip('/')}/progress").counts()


def cluster_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the star into tables stored in matching parts by entity key: all snapshots but each raw table's
    newest one, then these as a later load. Returns each table's rows, keys, and keys in several parts."""
    raw = _raw(spark, root)
    wh = ClusteredWarehouse(spark, warehouse or run_dir(spark, "clustered")).create()
    newest = {name: rows.select(F.max("batch_id")).scalar() for name, rows in raw.items()}
    load_snapshots(spark, wh, {name: rows.where(F.col("batch_id") < newest[name]) for name, rows in raw.items()})
    load_snapshots(spark, wh, {name: _newest_snapshot(rows) for name, rows in raw.items()})
    return wh.parts_of_keys()


def load_written_star(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load the Parquet folders of a written star into typed tables, dimensions before facts.

    Rows with a missing required value or a text wider than its column go to ``quarantine`` with the
    names of those columns; all others are loaded whole. Every load fills a new version under
    ``warehouse``, and the catalog turns to it once all of it is written, so a repeated load doubles
    nothing. Returns each table's loaded and rejected rows."""
    use_utc(spark)
    version = new_version(warehouse or run_dir(spark, "loaded-star"))
    targets = [("dim", name, None, ddl) for name, ddl in DIMENSIONS.items()]
    targets += [("fact", name, identity, ddl) for name, (identity, ddl) in FACTS.items()]
    for space, name, identity, ddl in targets:
        typed = [F.col(f.name).cast(f.dataType) for f in T.StructType.fromDDL(ddl)]
        rows = spark.read.parquet(f"{folder.rstrip('/')}/{name}").withColumn("broken_columns", quality.broken_columns(name))
        rows.where(F.size("broken_columns") > 0).write.parquet(f"{version}/quarantine/{name}")
        fitting = rows.where(F.size("broken_columns") == 0).select(*typed)
        (dense_identity(fitting, identity) if identity else fitting).write.parquet(f"{version}/{space}/{name}")
    wh = Warehouse(spark, version, by_snapshot=False).create()
    counts = None
    for space, name, *_ in targets:
        loaded = wh.read(f"{space}.{name}").agg(F.count(F.lit(1)).alias("loaded_rows"))
        rejected = spark.read.parquet(f"{version}/quarantine/{name}").agg(F.count(F.lit(1))).scalar()
        row = loaded.select(F.lit(f"{space}.{name}").alias("table_name"), "loaded_rows", rejected.alias("rejected_rows"))
        counts = row if counts is None else counts.unionByName(row)
    return counts


def reprocess_batches(
    spark: SparkSession,
    root: str,
    first: str = BACKFILL_FIRST,
    last: str = BACKFILL_LAST,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill: rebuild the fact partitions of snapshots ``first``..``last`` (inclusive, as
    text) and leave every other partition untouched. Without a ``warehouse`` a new one is loaded
    first. Returns the rebuilt partitions' row counts."""
    raw = _raw(spark, root)
    if warehouse is None:
        warehouse = run_dir(spark, "warehouse")
        wh = Warehouse(spark, warehouse).create()
        load_snapshots(spark, wh, raw)
    else:
        wh = Warehouse(spark, warehouse).create()
    in_range = {k: v.where(F.col("batch_id").between(first, last)) for k, v in raw.items()}
    for name, (source, build) in DIMENSION_BUILDERS.items():
        wh.merge_dimension(name, build(in_range[source]))
    for name, (source, build) in FACT_BUILDERS.items():
        wh.load_facts(name, build(in_range[source], carry=["batch_id"]))
    parts = [
        spark.table(f"fact.{name}")
        .where(F.col("batch_id").between(first, last))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(f"fact.{name}").alias("table_name"), "batch_id", "row_count")
        for name in FACTS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Natural keys and tie order of each dimension's newest-version merge.
DIMENSION_MERGES = {
    "content_dim": ("raw_posts", ["post_id"], ()),
    "news_dim": ("raw_articles", ["title", "source_name"], ("category", "url")),
    "crypto_dim": ("raw_coins", ["coin_id"], ()),
}
DIMENSION_ROWS = {
    "content_dim": star.content_rows,
    "news_dim": star.article_rows,
    "crypto_dim": star.coin_rows,
}


def merge_newest(stored: DataFrame | None, batch_rows: DataFrame, dim: str) -> DataFrame:
    """Stored newest raw row per natural key, after merging ``batch_rows`` into it. Merging is
    a newest-wins maximum, so order and replays do not change the result."""
    _, keys, ties = DIMENSION_MERGES[dim]
    rows = batch_rows if stored is None else stored.unionByName(batch_rows)
    return newest_per_key(
        rows, keys, latest.newest_order(), then_smallest=tuple(F.col(c) for c in ties)
    )


def upsert_dimensions(
    spark: SparkSession, root: str, out: str | None = None, groups: int = 4
) -> DataFrame:
    """Merge snapshots into the three key-honouring dimensions, newest version winning.

    Snapshots are applied in ``groups`` rounds in hash order of their batch ids (so older
    snapshots arrive after newer ones), and the first round is replayed at the end. Each round
    reads the stored version and writes a new one; a table is never overwritten while read."""
    raw = _raw(spark, root)
    out = out or run_dir(spark, "dimensions")
    rounds = list(range(groups)) + [0]
    stored: dict[str, str | None] = {d: None for d in DIMENSION_MERGES}
    for r in rounds:
        for dim, (source, _, _) in DIMENSION_MERGES.items():
            batch_rows = raw[source].where(F.pmod(F.xxhash64("batch_id"), F.lit(groups)) == r)
            previous = spark.read.parquet(stored[dim]) if stored[dim] else None
            merged = merge_newest(previous, batch_rows, dim)
            path = f"{new_version(f'{out}/{dim}')}/rows"
            merged.write.mode("errorifexists").parquet(path)
            stored[dim] = path
    parts = [
        DIMENSION_ROWS[dim](spark.read.parquet(stored[dim])).select(
            F.lit(dim).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for dim in DIMENSION_MERGES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stored_dimensions(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The newest stored version of each merged dimension under ``out``."""
    found = {}
    for dim in DIMENSION_MERGES:
        version = current_version(spark, f"{out}/{dim}", ["rows"])
        found[dim] = DIMENSION_ROWS[dim](spark.read.parquet(f"{version}/rows"))
    return found


def report_frames(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "reddit_engagement_summary": reports.reddit_engagement_summary(
            tables["engagement_fact"], tables["content_dim"], tables["date_dim"]
        ),
        "crypto_daily_performance": reports.crypto_daily_performance(
            tables["crypto_price_fact"], tables["crypto_dim"], tables["date_dim"]
        ),
        "news_sentiment_by_category": reports.news_sentiment_by_category(
            tables["news_fact"], tables["news_dim"], tables["date_dim"]
        ),
        "top_subreddits": reports.top_subreddits(tables["engagement_fact"], tables["content_dim"]),
        "crypto_market_trends": reports.crypto_market_trends(
            tables["crypto_price_fact"], tables["crypto_dim"]
        ),
    }


def publish_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the five reports as Parquet folders of a new version under ``out``. Readers switch
    to the new version only once all five are complete; earlier versions are kept."""
    raw = _raw(spark, root)
    tables = star.build_star(spark, raw["raw_posts"], raw["raw_articles"], raw["raw_coins"])
    out = out or run_dir(spark, "reports")
    version = new_version(out)
    for name, frame in report_frames(tables).items():
        frame.write.mode("errorifexists").parquet(f"{version}/{name}")
    current = current_version(spark, out, REPORTS)
    return count_tables(spark, current, REPORTS, label="report")


def daily_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One scheduled run: extract the three feeds independently from the fetched responses
    (landing snapshots and quarantining rejects), build and write the star from the extracted
    records, load it into the warehouse and refresh the report views. Returns the written star
    tables' row counts."""
    use_utc(spark)
    t = FeedTables(spark, root)
    fetched, scopes = t.feed_responses(), t.feed_scopes()
    out = out or run_dir(spark, "daily")
    extracted, failed = {}, []
    for feed in FEEDS:
        try:
            extracted[feed] = extract_feed(spark, fetched, scopes, feed, f"{out}/landed")
        except Exception as error:
            log.exception("extracting %s failed; the other feeds go on", feed)
            failed.append(error)
    if failed:
        # The other feeds have landed, but a star without one feed must not become the current one.
        raise failed[0]
    landing.quarantine(responses.rejected_responses(fetched), f"{out}/landed")
    raw = {
        "raw_posts": extracted["reddit"],
        "raw_articles": extracted["news"],
        "raw_coins": extracted["crypto"],
    }
    tables = star.build_star(spark, raw["raw_posts"], raw["raw_articles"], raw["raw_coins"])
    write_star(tables, f"{out}/star")
    wh = Warehouse(spark, f"{out}/warehouse").create()
    load_snapshots(spark, wh, raw)
    wh.register_views()
    version = current_version(spark, f"{out}/star", star.STAR_TABLES)
    return count_tables(spark, version, star.STAR_TABLES)


# Reference SQL (DuckDB): star row counts built from the extracted records.
DAILY_RUN_SQL = f"""
WITH p AS ({responses.EXTRACT_REDDIT_POSTS_SQL}),
a AS ({responses.EXTRACT_NEWS_ARTICLES_SQL}),
c AS ({responses.EXTRACT_COIN_PRICES_SQL})
SELECT 'date_dim' AS table_name, 1096::BIGINT AS row_count
UNION ALL SELECT 'content_dim', count(*)::BIGINT FROM (
  SELECT DISTINCT post_id, title, subreddit, author, floor(created_utc) FROM p)
UNION ALL SELECT 'engagement_fact', count(*)::BIGINT FROM p
UNION ALL SELECT 'news_dim', count(*)::BIGINT FROM (
  SELECT DISTINCT title, description, source_name, author, category, country,
         {INSTANT_SQL('published_at')} FROM a)
UNION ALL SELECT 'news_fact', count(*)::BIGINT FROM a
UNION ALL SELECT 'crypto_dim', count(*)::BIGINT FROM (
  SELECT DISTINCT coin_id, symbol, name, market_cap_rank FROM c)
UNION ALL SELECT 'crypto_price_fact', count(*)::BIGINT FROM c
"""
