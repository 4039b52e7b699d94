"""Analytics over news articles: outlets and category overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions import keyword_sentiment
from feedmart.plans.star import KEY_SQL, article_key


def news_source_sentiment(raw_articles: DataFrame) -> DataFrame:
    """Per outlet (NULL its own group): distinct articles, observations, mean keyword sentiment
    and share of positive observations. Articles are told apart by their surrogate key, which
    treats a NULL title as a value of its own."""
    sentiment = keyword_sentiment("description")
    return raw_articles.groupBy("source_name").agg(
        F.count_distinct(article_key()).alias("articles"),
        F.count(F.lit(1)).alias("observations"),
        F.avg(sentiment).alias("avg_sentiment"),
        F.avg((sentiment == 1).cast("double")).alias("positive_share"),
    )


def news_category_overlap(raw_articles: DataFrame) -> DataFrame:
    """Articles (by url) listed under at least two categories, with the sorted category list."""
    return (
        raw_articles.groupBy("url")
        .agg(F.array_sort(F.collect_set("category")).alias("cats"))
        .where(F.size("cats") >= 2)
        .select(
            "url",
            F.size("cats").cast("int").alias("categories"),
            F.array_join("cats", ",").alias("category_list"),
        )
    )


# Reference SQL (DuckDB).
_SENTIMENT = (
    "CASE WHEN contains(description, 'positive') THEN 1 "
    "WHEN contains(description, 'negative') THEN -1 ELSE 0 END"
)

NEWS_SOURCE_SENTIMENT_SQL = f"""
SELECT source_name, count(DISTINCT {KEY_SQL('title', 'source_name')})::BIGINT AS articles,
       count(*)::BIGINT AS observations, avg({_SENTIMENT})::DOUBLE AS avg_sentiment,
       avg(CASE WHEN {_SENTIMENT} = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS positive_share
FROM raw_articles
GROUP BY source_name
"""

NEWS_CATEGORY_OVERLAP_SQL = """
SELECT url, count(DISTINCT category)::INTEGER AS categories,
       string_agg(DISTINCT category, ',' ORDER BY category) AS category_list
FROM raw_articles
GROUP BY url
HAVING count(DISTINCT category) >= 2
"""
