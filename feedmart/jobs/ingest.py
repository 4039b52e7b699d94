"""Extraction jobs: fetched responses to landed raw snapshots, with quarantine and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart import schemas
from feedmart.session import run_dir, use_utc
from feedmart.sources import FeedTables, landing, responses

FEEDS = ("reddit", "news", "crypto")
EXTRACTORS = {
    "reddit": (responses.extract_posts, schemas.RAW_POSTS),
    "news": (responses.extract_articles, schemas.RAW_ARTICLES),
    "crypto": (responses.extract_coins, schemas.EXTRACTED_COINS),
}


def _responses(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    t = FeedTables(spark, root)
    return t.feed_responses(), t.feed_scopes()


def rejected_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine unusable responses (written under ``out``) and return them with reasons."""
    fetched, _ = _responses(spark, root)
    rejected = responses.rejected_responses(fetched)
    path = landing.quarantine(rejected, out or run_dir(spark, "quarantine"))
    return spark.read.parquet(path).select(
        "response_id", "feed", "batch_id", "scope", "status", "reason"
    )


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    fetched, _ = _responses(spark, root)
    return responses.ingest_report(fetched)


def discover_feed_schema(spark: SparkSession, root: str) -> DataFrame:
    fetched, _ = _responses(spark, root)
    return responses.discover_feed_schema(fetched)


def extract_feed(
    spark: SparkSession, fetched: DataFrame, scopes: DataFrame, feed: str, out: str
) -> DataFrame:
    """Extract one feed, land its snapshots, quarantine its rejected responses and write the record
    count of each response under ``<feed>-counts``; returns the landed records of these responses'
    runs, read back with the feed's schema."""
    extract, schema = EXTRACTORS[feed]
    # Kept while it is counted and landed, so that bodies are parsed once for both.
    records = extract(fetched, scopes).persist()
    path = landing.land_snapshots(records, out, feed)
    records.unpersist()
    own = fetched.where(fetched["feed"] == feed)
    landing.quarantine(responses.rejected_responses(own), f"{out}/{feed}-rejected")
    landing.write_by_run(responses.ingest_report(own), f"{out}/{feed}-counts")
    landed = landing.read_landed(spark, path, schema)
    return landed.join(own.select("batch_id").distinct(), "batch_id", "left_semi").select(landed.columns)


def _extract(spark: SparkSession, root: str, feed: str, out: str | None) -> DataFrame:
    fetched, scopes = _responses(spark, root)
    return extract_feed(spark, fetched, scopes, feed, out or run_dir(spark, f"landed-{feed}"))


def extract_reddit_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land post records of usable in-scope forum responses, one snapshot per run."""
    return _extract(spark, root, "reddit", out)


def extract_news_articles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land article records of usable in-scope news responses, tagged with category and country."""
    return _extract(spark, root, "news", out)


def extract_coin_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land coin records per run; a run with a failed in-scope response lands no coins."""
    return _extract(spark, root, "crypto", out)


def scan_post_snapshots(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Post records of a folder of snapshot files, each with its file's name.

    Files that are damaged are listed by name in ``out/damaged-files``."""
    use_utc(spark)
    rows, damaged = landing.scan_snapshot_files(spark, folder, schemas.RAW_POSTS)
    damaged.write.mode("append").parquet(f"{out or run_dir(spark, 'snapshot-scan')}/damaged-files")
    return rows
