"""Coins in the news: which articles name a coin, and how it moves on those days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Whatever is neither a letter nor a digit of any script parts words.
BETWEEN_WORDS = r"[^\p{L}\p{Nd}]+"


def _words(text: str) -> Column:
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS)
    return F.filter(parts, lambda w: w != "")


def _runs(words: Column, lengths: Column) -> Column:
    """All runs of words that have one of the given lengths, as text."""
    fitting = F.filter(lengths, lambda n: n <= F.size(words))
    return F.flatten(
        F.transform(
            fitting,
            lambda n: F.transform(
                F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " ")
            ),
        )
    )


def mentions(articles: DataFrame, coins: DataFrame) -> DataFrame:
    """`coin_id`, `article_id` and UTC `day` of every article whose title or description holds a coin's name.

    Names are looked up by equality: an article is cut into runs of words as long as any name is."""
    names = coins.select("coin_id", _words("name").alias("words")).where(F.size("words") > 0).distinct()
    lengths = names.agg(F.collect_set(F.size("words"))).scalar()
    runs = F.array_distinct(F.concat(_runs(F.col("title_"), F.col("lengths")), _runs(F.col("text_"), F.col("lengths"))))
    cut = articles.select(
        "article_id",
        F.to_date("published_at").alias("day"),
        _words("title").alias("title_"),
        _words("description").alias("text_"),
        lengths.alias("lengths"),
    ).select("article_id", "day", F.explode(runs).alias("run"))
    return cut.join(names.select("coin_id", F.array_join("words", " ").alias("run")), "run").select("coin_id", "article_id", "day").distinct()


def daily_returns(history: DataFrame) -> DataFrame:
    """`coin_id`, `day` and log `return` where the day and the one before have positive closes."""
    closes = history.where("close > 0 and not isnan(close)").dropDuplicates(["coin_id", "day"])
    by_day = Window.partitionBy("coin_id").orderBy("day")
    before = closes.withColumns({"day_before": F.lag("day").over(by_day), "close_before": F.lag("close").over(by_day)})
    return before.where("day_before = date_sub(day, 1)").select("coin_id", "day", F.ln(F.col("close") / F.col("close_before")).alias("return"))


def coin_news_reaction(articles: DataFrame, coins: DataFrame, history: DataFrame) -> DataFrame:
    """Per listed coin with a return: articles that name it, return days with such an article, and the
    mean return on those days and on all others (NULL if there are none)."""
    named = mentions(articles, coins)
    counted = named.groupBy("coin_id").agg(F.count_distinct("article_id").alias("articles"))
    days = named.select("coin_id", "day").distinct().withColumn("named", F.lit(True))
    listed = daily_returns(history).join(coins.select("coin_id").distinct(), "coin_id", "left_semi")
    moves = listed.join(days, ["coin_id", "day"], "left").groupBy("coin_id").agg(
        F.count("named").alias("named_days"),
        F.avg(F.when(F.col("named"), F.col("return"))).alias("avg_return_named"),
        F.avg(F.when(F.col("named").isNull(), F.col("return"))).alias("avg_return_other"),
    )
    return moves.join(counted, "coin_id", "left").select(
        "coin_id", F.coalesce("articles", F.lit(0)).alias("articles"), "named_days", "avg_return_named", "avg_return_other"
    )


COIN_NEWS_REACTION_SQL = r"""
WITH names AS (
  SELECT DISTINCT coin_id, trim(regexp_replace(lower(name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS name FROM raw_coins),
texts AS (
  SELECT article_id, timezone('UTC', published_at)::DATE AS day,
         ' ' || trim(regexp_replace(lower(unnest([title, description])), '[^\p{L}\p{Nd}]+', ' ', 'g')) || ' ' AS body
  FROM news_archive),
named AS (
  SELECT DISTINCT coin_id, article_id, day FROM texts JOIN names ON name <> '' AND contains(body, ' ' || name || ' ')),
closes AS (SELECT DISTINCT coin_id, day, close FROM coin_history WHERE close > 0 AND NOT isnan(close)),
moves AS (
  SELECT c.coin_id, c.day, ln(c.close / b.close) AS r,
         EXISTS (SELECT 1 FROM named n WHERE n.coin_id = c.coin_id AND n.day = c.day) AS hit
  FROM closes c JOIN closes b ON b.coin_id = c.coin_id AND b.day = c.day - 1
  WHERE c.coin_id IN (SELECT coin_id FROM raw_coins))
SELECT coin_id, (SELECT count(DISTINCT article_id) FROM named n WHERE n.coin_id = m.coin_id) AS articles,
       count(*) FILTER (WHERE hit) AS named_days,
       avg(r) FILTER (WHERE hit) AS avg_return_named, avg(r) FILTER (WHERE NOT hit) AS avg_return_other
FROM moves m GROUP BY coin_id
"""
