"""Jobs that audit the star, profile snapshots and assign identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.jobs.star import star_tables
from feedmart.operators.identity import dense_identity
from feedmart.plans import history, landings, quality, snapshots
from feedmart.session import run_dir, use_utc
from feedmart.sources import FeedTables
from feedmart.sources.storage import current_version, new_version

FACT_TABLES = ("engagement_fact", "news_fact", "crypto_price_fact")


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    use_utc(spark)
    t = FeedTables(spark, root)
    return {"raw_posts": t.raw_posts(), "raw_articles": t.raw_articles(), "raw_coins": t.raw_coins()}


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_foreign_keys(star_tables(spark, root))


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_primary_keys(star_tables(spark, root))


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_columns(star_tables(spark, root), FeedTables(spark, root).raw_coins())


def assign_fact_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense identities 1..N for the rows of each fact, built from the whole raw tables."""
    s = star_tables(spark, root)
    parts = [
        dense_identity(s[name], "fact_id").select(F.lit(name).alias("fact_table"), "fact_id")
        for name in FACT_TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def snapshot_freshness(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_freshness(raw_tables(spark, root))


def missing_snapshot_days(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.missing_snapshot_days(raw_tables(spark, root), star_tables(spark, root)["date_dim"])


def late_snapshot_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.late_snapshot_arrivals(raw_tables(spark, root))


def dedupe_raw_snapshots(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each raw table with whole-row repeats removed (a new version under ``out``) and
    report the snapshots that held repeats."""
    raw = raw_tables(spark, root)
    out = out or run_dir(spark, "deduped")
    version = new_version(out)
    for name in snapshots.RAW_TABLE_NAMES:
        raw[name].distinct().write.mode("errorifexists").parquet(f"{version}/{name}")
    if current_version(spark, out, snapshots.RAW_TABLE_NAMES) is None:
        raise RuntimeError(f"deduplicated tables under {out} are incomplete")
    return snapshots.dedupe_report(raw)


def content_dim_history(spark: SparkSession, root: str) -> DataFrame:
    return history.content_dim_history(raw_tables(spark, root)["raw_posts"])


def community_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return history.community_activity_sessions(raw_tables(spark, root)["raw_posts"])


def reconcile_landings(spark: SparkSession, root: str) -> DataFrame:
    """Compare what each snapshot's landing log reports with the rows in the raw tables."""
    use_utc(spark)
    t = FeedTables(spark, root)
    raw = {"reddit": t.raw_posts(), "news": t.raw_articles(), "crypto": t.raw_coins()}
    return landings.reconcile_landings(spark.read.parquet(t.path("snapshot_landings")), raw)
