"""Jobs that build the star tables from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.plans import star
from feedmart.session import run_dir, use_utc
from feedmart.sources import FeedTables
from feedmart.sources.storage import current_version, new_version


def star_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven star tables as plans over the raw tables of ``root``."""
    use_utc(spark)
    t = FeedTables(spark, root)
    return star.build_star(spark, t.raw_posts(), t.raw_articles(), t.raw_coins())


def date_dim(spark: SparkSession, root: str) -> DataFrame:
    return star_tables(spark, root)["date_dim"]


def content_dim(spark: SparkSession, root: str) -> DataFrame:
    return star_tables(spark, root)["content_dim"]


def engagement_fact(spark: SparkSession, root: str) -> DataFrame:
    return star_tables(spark, root)["engagement_fact"]


def news_dim(spark: SparkSession, root: str) -> DataFrame:
    return star_tables(spark, root)["news_dim"]


def news_fact(spark: SparkSession, root: str) -> DataFrame:
    return star_tables(spark, root)["news_fact"]


def crypto_dim(spark: SparkSession, root: str) -> DataFrame:
    return star_tables(spark, root)["crypto_dim"]


def crypto_price_fact(spark: SparkSession, root: str) -> DataFrame:
    return star_tables(spark, root)["crypto_price_fact"]


def write_star(tables: dict[str, DataFrame], out: str) -> str:
    """Write the star tables as Parquet folders of a new version under ``out``; return it.

    The previous build stays readable until every table of the new one is complete, and is never
    deleted here."""
    version = new_version(out)
    for name in star.STAR_TABLES:
        tables[name].write.mode("errorifexists").parquet(f"{version}/{name}")
    return version


def count_tables(spark: SparkSession, folder: str, names, label: str = "table_name") -> DataFrame:
    """One row per written table: its name and row count, read back from the files."""
    parts = [
        spark.read.parquet(f"{folder}/{name}").select(
            F.lit(name).alias(label), F.count(F.lit(1)).alias("row_count")
        )
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The transform job: build all seven star tables, write them as a new Parquet build under
    ``out`` and return each table's written row count."""
    tables = star_tables(spark, root)
    out = out or run_dir(spark, "star")
    write_star(tables, out)
    version = current_version(spark, out, star.STAR_TABLES)
    return count_tables(spark, version, star.STAR_TABLES)
