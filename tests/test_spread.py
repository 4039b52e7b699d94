"""A snapshot that holds half of all rows is written by several tasks, in the warehouse and on landing."""

from pyspark.sql import functions as F
from feedmart.jobs import reports as report_jobs
from feedmart.plans import reports
from feedmart.sources import landing


def files(folder):
    return {p.name: len([f for f in p.iterdir() if f.name.startswith("part-")]) for p in folder.iterdir() if p.name.startswith("batch_id=")}


def facts(spark, large=40_000, small=100):
    """Made-up observations: half of them in one snapshot, the rest in small ones."""
    rows = spark.range(2 * large).select(F.when(F.col("id") < large, 0).otherwise(1 + F.col("id") % (large // small)).alias("b"), "id")
    columns = {"content_key": "id", "date_key": "20240102", "upvotes": "1", "comments_count": "2", "engagement_score": "3D", "upvote_ratio": "0.5D"}
    return rows.selectExpr(*[f"{sql} AS {name}" for name, sql in columns.items()], "lpad(b, 15, '0') AS batch_id")


def test_coin_report_is_sorted_by_more_tasks_as_it_grows(spark):
    """Two made-up coins that held 40 ranks each: 200 observations become 8,000 rows."""
    fact = spark.range(200).selectExpr(
        "id % 2 AS crypto_key", "cast(20240101 + id % 20 AS int) AS date_key", "cast(id AS decimal(19,2)) AS current_price",
        "id AS market_cap", "cast(1 AS decimal(11,2)) AS price_change_percentage_24h",
    )
    dims = spark.range(80).selectExpr("id % 2 AS crypto_key", "concat('coin', id % 2) AS name", "'c' AS symbol", "cast(id AS int) AS market_cap_rank")
    days = spark.range(20).selectExpr("cast(20240101 + id AS int) AS date_key", "date_add(date'2024-01-01', cast(id AS int)) AS full_date")
    plain = reports.crypto_daily_performance(fact, dims, days).collect()
    many = reports.crypto_daily_performance(fact, dims, days, most_rows=100)
    sizes = [r[0] for r in many.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert many.collect() == plain and len(plain) == 8000
    assert len(sizes) > 40 and max(sizes) < 800


def test_widened_calendar_has_its_coin_report_written_by_more_tasks(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(reports.crypto_daily_performance, "__defaults__", (10,))
    report_jobs.widen_calendar(spark, sf0001, str(tmp_path))
    written = list(tmp_path.rglob("crypto_daily_performance/part-*"))
    assert len(written) > int(spark.conf.get("spark.sql.shuffle.partitions"))
