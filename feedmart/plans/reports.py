"""The five warehouse reports.

Fact rows are first reduced per entity key (and day) and dimensions per key and grouping
attribute, with partial results in every task before anything is shuffled, so a frequent key costs one
row per task; each joined row then carries a multiplicity. This is exact (counts and sums distribute over the join), keeps
a dimension with several versions of an entity from multiplying fact rows through the shuffle, and
moves only reduced rows into the final aggregation. The calendar is broadcast once its rows are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.spread import SORTED_ROWS, in_order
from feedmart.plans.star import DAY_KEY_SQL, INSTANT_SQL, STAR_TABLES_SQL

# Largest calendar to broadcast (about 27 years).
MAX_BROADCAST_CALENDAR_DAYS = 10_000
TOP_SUBREDDITS = 10
MARKET_TRENDS_ROWS = 20


def broadcast_calendar(date_dim: DataFrame) -> DataFrame:
    """Broadcast hint for a calendar whose rows, counted here, are within the bound."""
    rows = date_dim.limit(MAX_BROADCAST_CALENDAR_DAYS + 1).count()
    return F.broadcast(date_dim) if rows <= MAX_BROADCAST_CALENDAR_DAYS else date_dim


def _versions(dim: DataFrame, key: str, attribute: str) -> DataFrame:
    """Distinct dimension rows per (key, attribute): the multiplicity a join on ``key`` gives.

    ``dim`` may hold repeated rows (such as the dimension's rows before deduplication)."""
    return (
        dim.distinct()
        .groupBy(key, attribute)
        .agg(F.count(F.lit(1)).alias("versions"))
    )


def engagement_by_post_day(fact: DataFrame) -> DataFrame:
    """Engagement fact reduced to one row per (content_key, date_key)."""
    return (
        fact.groupBy("content_key", "date_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("engagement_score").alias("engagement_sum"),
            F.count("engagement_score").alias("engagement_n"),
            F.sum("upvotes").alias("upvotes_sum"),
            F.sum("comments_count").alias("comments_sum"),
            F.count("comments_count").alias("comments_n"),
        )
    )


def _weighted(col: str) -> F.Column:
    return F.sum(F.col(col) * F.col("versions"))


def engagement_by_calendar(
    engagement_fact: DataFrame,
    content_dim: DataFrame,
    date_dim: DataFrame,
    calendar: tuple[str, ...],
) -> DataFrame:
    """Per community and the given calendar columns: observations, mean engagement, total
    upvotes and mean comments. Every content_dim version of a post counts its observations."""
    facts = engagement_by_post_day(engagement_fact)
    versions = _versions(content_dim, "content_key", "subreddit")
    days = broadcast_calendar(date_dim).select("date_key", *calendar)
    return (
        facts.join(versions, "content_key")
        .join(days, "date_key")
        .groupBy("subreddit", *calendar)
        .agg(
            _weighted("rows").alias("post_count"),
            F.try_divide(_weighted("engagement_sum"), _weighted("engagement_n")).alias(
                "avg_engagement"
            ),
            _weighted("upvotes_sum").alias("total_upvotes"),
            F.try_divide(
                _weighted("comments_sum").cast("double"), _weighted("comments_n")
            ).alias("avg_comments"),
        )
    )


def reddit_engagement_summary(
    engagement_fact: DataFrame, content_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Per community, year and month of creation: observations, mean engagement score, total
    upvotes and mean comments."""
    return engagement_by_calendar(engagement_fact, content_dim, date_dim, ("year", "month"))


def weekend_engagement(
    engagement_fact: DataFrame, content_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Observations and mean engagement per community, weekend days against weekdays."""
    return engagement_by_calendar(
        engagement_fact, content_dim, date_dim, ("is_weekend",)
    ).select("subreddit", "is_weekend", "post_count", "avg_engagement")


def subreddit_monthly_growth(summary: DataFrame) -> DataFrame:
    """Month-over-month change of each community's observations, from the engagement summary.

    The previous month is found by a self-join on a month index, not a window, so a gap month
    yields NULL rather than the last month that had rows."""
    idx = F.col("year") * 12 + F.col("month") - 1
    cur = summary.select("subreddit", "year", "month", "post_count", idx.alias("m"))
    prev = summary.select(
        F.col("subreddit").alias("p_subreddit"),
        (idx + 1).alias("p_m"),
        F.col("post_count").alias("prev_post_count"),
    )
    joined = cur.join(
        prev,
        cur["subreddit"].eqNullSafe(prev["p_subreddit"]) & (cur["m"] == prev["p_m"]),
        "left",
    )
    growth = F.lit(100.0) * (F.col("post_count") - F.col("prev_post_count")) / F.col(
        "prev_post_count"
    )
    return joined.select(
        "subreddit", "year", "month", "post_count", "prev_post_count", growth.alias("growth_pct")
    )


def cross_feed_daily_digest(
    date_dim: DataFrame,
    engagement_fact: DataFrame,
    news_fact: DataFrame,
    coin_days: DataFrame,
) -> DataFrame:
    """One row per calendar day: post observations and mean engagement, article observations
    and mean sentiment, and distinct coins quoted. ``coin_days`` holds (date_key, coin_id).
    Each feed is aggregated per day before the join, so nothing multiplies."""
    posts = engagement_fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("post_rows"), F.avg("engagement_score").alias("avg_engagement")
    )
    news = news_fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("article_rows"),
        F.avg("sentiment_score").cast("double").alias("avg_sentiment"),
    )
    coins = coin_days.groupBy("date_key").agg(F.count_distinct("coin_id").alias("coins"))
    return (
        date_dim.select("date_key", "full_date")
        .join(posts, "date_key", "left")
        .join(news, "date_key", "left")
        .join(coins, "date_key", "left")
        .select(
            "full_date",
            F.coalesce("post_rows", F.lit(0)).cast("bigint").alias("post_rows"),
            "avg_engagement",
            F.coalesce("article_rows", F.lit(0)).cast("bigint").alias("article_rows"),
            "avg_sentiment",
            F.coalesce("coins", F.lit(0)).cast("bigint").alias("coins"),
        )
    )


def top_subreddits(
    engagement_fact: DataFrame, content_dim: DataFrame, k: int = TOP_SUBREDDITS
) -> DataFrame:
    """The ``k`` communities with the highest mean engagement over all observations (no calendar
    join), with total upvotes; ties by name. Rows come back in rank order."""
    facts = (
        engagement_fact.groupBy("content_key")
        .agg(
            F.sum("engagement_score").alias("engagement_sum"),
            F.count("engagement_score").alias("engagement_n"),
            F.sum("upvotes").alias("upvotes_sum"),
        )
    )
    versions = _versions(content_dim, "content_key", "subreddit")
    return (
        facts.join(versions, "content_key")
        .groupBy("subreddit")
        .agg(
            F.try_divide(_weighted("engagement_sum"), _weighted("engagement_n")).alias(
                "avg_engagement"
            ),
            _weighted("upvotes_sum").alias("total_upvotes"),
        )
        .orderBy(F.desc_nulls_last("avg_engagement"), F.asc("subreddit"))
        .limit(k)
    )


def news_sentiment_by_category(
    news_fact: DataFrame, news_dim: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Per category, year and month of publication: observations and mean keyword sentiment.
    An article under two categories, or with two versions, counts once per dimension row."""
    facts = (
        news_fact.groupBy("article_key", "date_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("sentiment_score").alias("sentiment_sum"),
        )
    )
    versions = _versions(news_dim, "article_key", "category")
    days = broadcast_calendar(date_dim).select("date_key", "year", "month")
    return (
        facts.join(versions, "article_key")
        .join(days, "date_key")
        .groupBy("category", "year", "month")
        .agg(
            _weighted("rows").alias("article_count"),
            (_weighted("sentiment_sum").cast("double") / _weighted("rows")).alias("avg_sentiment"),
        )
    )


def crypto_daily_performance(
    crypto_price_fact: DataFrame, crypto_dim: DataFrame, date_dim: DataFrame, most_rows: int = SORTED_ROWS
) -> DataFrame:
    """Every price observation joined to every dimension row of its coin and to its calendar
    day; newest day first, then market-cap rank (NULLs last), then the output columns.

    A coin with many ranks has as many rows per observation, so the result can be far larger than the
    fact. Its rows are counted per coin first, to sort them in tasks of at most about ``most_rows``."""
    out = ["name", "symbol", "full_date", "current_price", "market_cap", "price_change_percentage_24h"]
    days = broadcast_calendar(date_dim).select("date_key", "full_date")
    dims = crypto_dim.select("crypto_key", "name", "symbol", "market_cap_rank")
    observations = crypto_price_fact.groupBy("crypto_key").agg(F.count(F.lit(1)).alias("observations"))
    versions = dims.groupBy("crypto_key").agg(F.count(F.lit(1)).alias("versions"))
    rows = observations.join(versions, "crypto_key").agg(F.sum(F.col("observations") * F.col("versions"))).first()[0] or 0
    order = [F.desc("full_date"), F.asc_nulls_last("market_cap_rank"), *[F.asc_nulls_last(c) for c in out]]
    joined = crypto_price_fact.join(dims, "crypto_key").join(days, "date_key")
    return in_order(joined, rows, order, most_rows).select(*out)


def crypto_market_trends(
    crypto_price_fact: DataFrame, crypto_dim: DataFrame, k: int = MARKET_TRENDS_ROWS
) -> DataFrame:
    """The ``k`` largest observations by market cap on the latest day of the whole price fact.

    The latest day stays a scalar subquery inside the plan, so nothing is collected first."""
    latest = crypto_price_fact.select(F.max("date_key")).scalar()
    dims = crypto_dim.select("crypto_key", "name")
    return (
        crypto_price_fact.where(F.col("date_key") == latest)
        .join(dims, "crypto_key")
        .orderBy(
            F.desc_nulls_last("market_cap"),
            F.asc_nulls_last("name"),
            F.asc_nulls_last("current_price"),
            F.asc_nulls_last("price_change_percentage_24h"),
        )
        .limit(k)
        .select("name", "current_price", "price_change_percentage_24h")
    )


# Reference SQL (DuckDB) of each report, straight from the star tables.
def posts_by_calendar_sql(parts: str, fact: str = "", dim: str = "") -> str:
    """Engagement per community and the given columns of the calendar."""
    return f"""
SELECT subreddit, {parts}, CAST(sum(seen * versions) AS BIGINT) AS post_count,
       sum(score * versions) / nullif(sum(scored * versions), 0) AS avg_engagement,
       CAST(sum(votes * versions) AS BIGINT) AS total_upvotes,
       CAST(sum(replies * versions) AS DOUBLE) / nullif(sum(replied * versions), 0) AS avg_comments
FROM (SELECT content_key, date_key, count(*) AS seen, sum(engagement_score) AS score,
             count(engagement_score) AS scored, sum(upvotes) AS votes,
             sum(comments_count) AS replies, count(comments_count) AS replied
      FROM {fact}engagement_fact GROUP BY content_key, date_key) AS days
JOIN (SELECT content_key, subreddit, count(*) AS versions
      FROM {dim}content_dim GROUP BY content_key, subreddit) AS posts USING (content_key)
JOIN {dim}date_dim USING (date_key)
GROUP BY subreddit, {parts}"""


# The three calendar reports as SQL that both engines read, over tables with the given name prefixes.
def calendar_report_sql(fact: str = "", dim: str = "") -> dict[str, str]:
    """Observations per key and day times the dimension rows of that key, then the calendar."""
    calendar = f"JOIN {dim}date_dim USING (date_key)"
    return {
        "reddit_engagement_summary": posts_by_calendar_sql("year, month", fact, dim),
        "crypto_daily_performance": f"""
SELECT name, symbol, full_date, current_price, market_cap, price_change_percentage_24h
FROM {dim}crypto_dim JOIN {fact}crypto_price_fact USING (crypto_key) {calendar}
ORDER BY full_date DESC, market_cap_rank ASC NULLS LAST, name ASC NULLS LAST, symbol ASC NULLS LAST,
         current_price ASC NULLS LAST, market_cap ASC NULLS LAST, price_change_percentage_24h ASC NULLS LAST""",
        "news_sentiment_by_category": f"""
SELECT category, year, month, CAST(sum(seen * versions) AS BIGINT) AS article_count,
       CAST(sum(score * versions) AS DOUBLE) / sum(seen * versions) AS avg_sentiment
FROM (SELECT article_key, date_key, count(*) AS seen, sum(sentiment_score) AS score
      FROM {fact}news_fact GROUP BY article_key, date_key) AS days
JOIN (SELECT article_key, category, count(*) AS versions
      FROM {dim}news_dim GROUP BY article_key, category) AS articles USING (article_key)
{calendar}
GROUP BY category, year, month""",
    }


REDDIT_ENGAGEMENT_SUMMARY_SQL = STAR_TABLES_SQL + calendar_report_sql()["reddit_engagement_summary"]
CRYPTO_DAILY_PERFORMANCE_SQL = STAR_TABLES_SQL + calendar_report_sql()["crypto_daily_performance"]
NEWS_SENTIMENT_BY_CATEGORY_SQL = STAR_TABLES_SQL + calendar_report_sql()["news_sentiment_by_category"]

TOP_SUBREDDITS_SQL = STAR_TABLES_SQL + f"""
SELECT subreddit, sum(score * versions) / nullif(sum(scored * versions), 0) AS avg_engagement,
       sum(votes * versions)::BIGINT AS total_upvotes
FROM (SELECT content_key, sum(engagement_score) AS score, count(engagement_score) AS scored, sum(upvotes) AS votes
      FROM engagement_fact GROUP BY content_key)
JOIN (SELECT content_key, subreddit, count(*) AS versions FROM content_dim GROUP BY ALL) USING (content_key)
GROUP BY subreddit ORDER BY 2 DESC NULLS LAST, 1 LIMIT {TOP_SUBREDDITS}
"""

CRYPTO_MARKET_TRENDS_SQL = STAR_TABLES_SQL + f"""
SELECT name, current_price, price_change_percentage_24h
FROM (SELECT *, rank() OVER (ORDER BY date_key DESC NULLS LAST) AS day_rank FROM crypto_price_fact)
JOIN crypto_dim USING (crypto_key) WHERE day_rank = 1
ORDER BY market_cap DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST LIMIT {MARKET_TRENDS_ROWS}
"""

WEEKEND_ENGAGEMENT_SQL = STAR_TABLES_SQL + f"""
SELECT subreddit, is_weekend, post_count, avg_engagement FROM ({posts_by_calendar_sql("is_weekend")})
"""

SUBREDDIT_MONTHLY_GROWTH_SQL = STAR_TABLES_SQL + f"""
SELECT subreddit, year, month, post_count, before::BIGINT AS prev_post_count,
       100.0 * (post_count - before) / before AS growth_pct
FROM (SELECT *, sum(post_count) OVER (PARTITION BY subreddit ORDER BY 12 * year + month
                                      RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS before
      FROM ({posts_by_calendar_sql("year, month")}))
"""

CROSS_FEED_DAILY_DIGEST_SQL = STAR_TABLES_SQL + f""",
coin_days AS (
  SELECT DISTINCT {DAY_KEY_SQL(INSTANT_SQL('last_updated'))} AS date_key, coin_id
  FROM raw_coins)
SELECT dd.full_date,
       coalesce(p.post_rows, 0)::BIGINT AS post_rows, p.avg_engagement,
       coalesce(n.article_rows, 0)::BIGINT AS article_rows, n.avg_sentiment,
       coalesce(c.coins, 0)::BIGINT AS coins
FROM date_dim dd
LEFT JOIN (SELECT date_key, count(*) AS post_rows, avg(engagement_score) AS avg_engagement
           FROM engagement_fact GROUP BY date_key) p ON dd.date_key = p.date_key
LEFT JOIN (SELECT date_key, count(*) AS article_rows, avg(sentiment_score)::DOUBLE AS avg_sentiment
           FROM news_fact GROUP BY date_key) n ON dd.date_key = n.date_key
LEFT JOIN (SELECT date_key, count(*) AS coins FROM coin_days GROUP BY date_key) c
  ON dd.date_key = c.date_key
"""

PUBLISH_REPORTS_SQL = STAR_TABLES_SQL + " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*)::BIGINT AS row_count FROM ({sql.replace(STAR_TABLES_SQL, '')})"
    for name, sql in (
        ("reddit_engagement_summary", REDDIT_ENGAGEMENT_SUMMARY_SQL),
        ("crypto_daily_performance", CRYPTO_DAILY_PERFORMANCE_SQL),
        ("news_sentiment_by_category", NEWS_SENTIMENT_BY_CATEGORY_SQL),
        ("top_subreddits", TOP_SUBREDDITS_SQL),
        ("crypto_market_trends", CRYPTO_MARKET_TRENDS_SQL),
    )
)
