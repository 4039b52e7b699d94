"""Analytics over forum posts: per-post, per-author and per-community views.

Most views count each post once, at its newest observation (:func:`latest_posts`). Per-community
statistics are aggregated first and joined back, and exact percentiles rank values through a
range-partitioned sort, so no task holds a whole community's posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions import batch_time, engagement_score, epoch_seconds, title_words
from feedmart.operators.ranks import nearest_rank_percentiles
from feedmart.plans.latest import LATEST_POSTS_SQL, latest_posts
from feedmart.plans.star import EPOCH_SQL

DELETED_AUTHOR = "[deleted]"
LEADERBOARD_SIZE = 5
ANOMALY_Z = 3.0
PERCENTILES = (50, 90, 99)
TOP_WORDS_PER_MONTH = 10
FREQUENT_WORD_SHARE = 0.01
APPROX_DISTINCT_RSD = 0.01
APPROX_QUANTILE_ACCURACY = 10_000


def _known_author() -> F.Column:
    return F.col("author").isNotNull() & (F.col("author") != F.lit(DELETED_AUTHOR))


def _month(seconds: str = "created_utc") -> F.Column:
    return F.date_format(epoch_seconds(seconds), "yyyy-MM")


def engagement_by_hour(raw_posts: DataFrame) -> DataFrame:
    """Posts and mean engagement by UTC weekday (1 Sunday .. 7 Saturday) and hour of creation."""
    created = epoch_seconds("created_utc")
    return (
        latest_posts(raw_posts, ["created_utc", "score", "num_comments"])
        .where(F.col("created_utc").isNotNull())
        .groupBy(F.dayofweek(created).alias("day_of_week"), F.hour(created).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg(engagement_score()).alias("avg_engagement"),
        )
    )


def author_leaderboard(raw_posts: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top ``k`` authors per community by total engagement of their posts (newest observation
    each), then by posts, then by name. The ranking filter becomes a per-partition group limit
    before the shuffle."""
    per_author = (
        latest_posts(raw_posts, ["subreddit", "author", "score", "num_comments"])
        .where(_known_author())
        .groupBy("subreddit", "author")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.coalesce(F.sum(engagement_score()), F.lit(0.0)).alias("total_engagement"),
        )
    )
    order = Window.partitionBy("subreddit").orderBy(
        F.desc("total_engagement"), F.desc("posts"), F.asc("author")
    )
    return (
        per_author.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k)
        .select("subreddit", "place", "author", "posts", "total_engagement")
    )


def author_activity_span(raw_posts: DataFrame) -> DataFrame:
    """Per author: distinct posts and communities, first and last creation time."""
    return (
        raw_posts.where(_known_author())
        .groupBy("author")
        .agg(
            F.count_distinct("post_id").alias("posts"),
            F.count_distinct("subreddit").alias("communities"),
            epoch_seconds(F.min("created_utc")).alias("first_post_at"),
            epoch_seconds(F.max("created_utc")).alias("last_post_at"),
        )
    )


def post_engagement(raw_posts: DataFrame) -> DataFrame:
    """Each post once at its newest observation, with a non-NULL engagement score."""
    return (
        latest_posts(raw_posts, ["post_id", "subreddit", "score", "num_comments"])
        .select("post_id", "subreddit", engagement_score().alias("engagement_score"))
        .where(F.col("engagement_score").isNotNull())
    )


def anomalous_posts(raw_posts: DataFrame, z: float = ANOMALY_Z) -> DataFrame:
    """Posts whose engagement z-score within their community exceeds ``z``."""
    posts = post_engagement(raw_posts)
    stats = posts.groupBy("subreddit").agg(
        F.avg("engagement_score").alias("mean"), F.stddev_pop("engagement_score").alias("sd")
    )
    return (
        posts.join(stats, "subreddit")
        .where(F.col("sd") > 0)
        .withColumn("z_score", (F.col("engagement_score") - F.col("mean")) / F.col("sd"))
        .where(F.col("z_score") > z)
        .select("post_id", "subreddit", "engagement_score", "z_score")
    )


def engagement_percentiles(raw_posts: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of engagement per community (each post
    once, at its newest observation). Ranks come from a range-partitioned sort, so a large
    community is ranked by many tasks (see :mod:`feedmart.operators.ranks`)."""
    picked = nearest_rank_percentiles(
        post_engagement(raw_posts), "subreddit", "engagement_score", PERCENTILES
    )
    return picked.select(
        "subreddit", F.col("n").alias("posts"), *[f"p{p}" for p in PERCENTILES]
    )


def approx_score_quantiles(
    raw_posts: DataFrame, accuracy: int = APPROX_QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate engagement percentiles per community from mergeable quantile sketches
    (rank error at most 1/``accuracy`` of the community's values)."""
    qs = F.percentile_approx(
        "engagement_score", F.array(*[F.lit(p / 100) for p in PERCENTILES]), accuracy
    )
    return (
        post_engagement(raw_posts)
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("posts"), qs.alias("q"))
        .select("subreddit", "posts", *[F.col("q")[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)])
    )


def approx_distinct_authors(raw_posts: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Estimated distinct known authors per community and creation month (HyperLogLog++)."""
    return (
        raw_posts.where(_known_author() & F.col("created_utc").isNotNull())
        .groupBy("subreddit", _month().alias("month"))
        .agg(F.approx_count_distinct("author", rsd).alias("authors"))
    )


def titled_posts(raw_posts: DataFrame) -> DataFrame:
    return latest_posts(raw_posts, ["title", "created_utc"]).where(F.col("title").isNotNull())


def title_keyword_trends(raw_posts: DataFrame, k: int = TOP_WORDS_PER_MONTH) -> DataFrame:
    """The ``k`` words held by most post titles per creation month (ties by word)."""
    words = (
        titled_posts(raw_posts)
        .where(F.col("created_utc").isNotNull())
        .select(_month().alias("month"), F.explode(title_words("title")).alias("word"))
        .groupBy("month", "word")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    order = Window.partitionBy("month").orderBy(F.desc("posts"), F.asc("word"))
    return (
        words.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k)
        .select("month", "place", "word", "posts")
    )


def approx_top_title_words(raw_posts: DataFrame, share: float = FREQUENT_WORD_SHARE) -> DataFrame:
    """Words held by at least ``share`` of all titled posts, with their post counts.

    Counting is a distributed, spilling aggregate keyed by word, so memory per task stays bounded
    and the counts are exact; the post total enters as a scalar subquery."""
    posts = titled_posts(raw_posts)
    total = posts.select(F.count(F.lit(1))).scalar()
    return (
        posts.select(F.explode(title_words("title")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("posts"))
        .where(F.col("posts") >= F.lit(share) * total)
    )


def post_lifecycle(raw_posts: DataFrame) -> DataFrame:
    """Per post: snapshots seen, first and last, and growth of score and comments."""
    per_post = raw_posts.groupBy("post_id").agg(
        F.count_distinct("batch_id").alias("observations"),
        F.min(F.struct("batch_id", "score")).alias("first"),
        F.max(F.struct("batch_id", "score", "num_comments")).alias("last"),
    )
    hours = (
        F.unix_seconds(batch_time("last.batch_id")) - F.unix_seconds(batch_time("first.batch_id"))
    ) / F.lit(3600.0)
    return per_post.select(
        "post_id",
        "observations",
        F.col("first.batch_id").alias("first_batch"),
        F.col("last.batch_id").alias("last_batch"),
        F.col("first.score").alias("first_score"),
        F.col("last.score").alias("last_score"),
        F.col("last.num_comments").alias("last_comments"),
        (F.col("last.score") - F.col("first.score")).alias("score_gain"),
        hours.alias("hours_observed"),
    )


def out_of_scope_posts(raw_posts: DataFrame, feed_scopes: DataFrame) -> DataFrame:
    """Landed posts of communities that are not an active requested scope (case-insensitive)."""
    scopes = feed_scopes.where((F.col("feed") == "reddit") & F.col("active")).select(
        F.lower("scope").alias("scope")
    )
    return (
        raw_posts.join(scopes, F.lower(raw_posts["subreddit"]) == scopes["scope"], "left_anti")
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("post_id").alias("posts"))
    )


# Reference SQL (DuckDB).
_ENGAGEMENT = "(0.6::DOUBLE * score + 0.4::DOUBLE * num_comments)"
_CREATED = EPOCH_SQL("created_utc")

ENGAGEMENT_BY_HOUR_SQL = f"""
SELECT (dayofweek({_CREATED}) + 1)::INTEGER AS day_of_week, hour({_CREATED})::INTEGER AS hour,
       count(*)::BIGINT AS posts, avg({_ENGAGEMENT}) AS avg_engagement
FROM {LATEST_POSTS_SQL}
WHERE created_utc IS NOT NULL
GROUP BY ALL
"""

AUTHOR_LEADERBOARD_SQL = f"""
SELECT subreddit, place::INTEGER AS place, author, posts, total_engagement FROM (
  SELECT subreddit, author, posts, total_engagement,
         row_number() OVER (PARTITION BY subreddit
                            ORDER BY total_engagement DESC, posts DESC, author) AS place
  FROM (SELECT subreddit, author, count(*)::BIGINT AS posts,
               coalesce(sum({_ENGAGEMENT}), 0.0) AS total_engagement
        FROM {LATEST_POSTS_SQL}
        WHERE author IS NOT NULL AND author <> '[deleted]'
        GROUP BY subreddit, author))
WHERE place <= 5
"""

AUTHOR_ACTIVITY_SPAN_SQL = f"""
SELECT author, count(DISTINCT post_id)::BIGINT AS posts,
       count(DISTINCT subreddit)::BIGINT AS communities,
       {EPOCH_SQL('min(created_utc)')} AS first_post_at,
       {EPOCH_SQL('max(created_utc)')} AS last_post_at
FROM raw_posts
WHERE author IS NOT NULL AND author <> '[deleted]'
GROUP BY author
"""

_POST_ENGAGEMENT_SQL = f"""(
  SELECT post_id, subreddit, {_ENGAGEMENT} AS engagement_score FROM {LATEST_POSTS_SQL}
  WHERE {_ENGAGEMENT} IS NOT NULL)"""

ANOMALOUS_POSTS_SQL = f"""
SELECT post_id, subreddit, engagement_score, z_score FROM (
  SELECT post_id, p.subreddit, engagement_score, (engagement_score - mean) / sd AS z_score
  FROM {_POST_ENGAGEMENT_SQL} p
  JOIN (SELECT subreddit, avg(engagement_score) AS mean, stddev_pop(engagement_score) AS sd
        FROM {_POST_ENGAGEMENT_SQL} GROUP BY subreddit) s ON p.subreddit = s.subreddit
  WHERE sd > 0)
WHERE z_score > 3
"""

ENGAGEMENT_PERCENTILES_SQL = f"""
SELECT subreddit, max(n)::BIGINT AS posts,
       min(CASE WHEN cum * 100 >= n * 50 THEN engagement_score END) AS p50,
       min(CASE WHEN cum * 100 >= n * 90 THEN engagement_score END) AS p90,
       min(CASE WHEN cum * 100 >= n * 99 THEN engagement_score END) AS p99
FROM (SELECT subreddit, engagement_score,
             count(*) OVER (PARTITION BY subreddit ORDER BY engagement_score
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             count(*) OVER (PARTITION BY subreddit) AS n
      FROM {_POST_ENGAGEMENT_SQL})
GROUP BY subreddit
"""

_MONTH_SQL = f"strftime({_CREATED}, '%Y-%m')"

_TITLE_WORDS_SQL = f"""(
  SELECT DISTINCT post_id, {_MONTH_SQL} AS month, created_utc, word FROM (
    SELECT post_id, created_utc,
           unnest(regexp_split_to_array(lower(title), '[^\\p{{L}}\\p{{Nd}}]+')) AS word
    FROM {LATEST_POSTS_SQL} WHERE title IS NOT NULL)
  WHERE length(word) >= 3)"""

TITLE_KEYWORD_TRENDS_SQL = f"""
SELECT month, place::INTEGER AS place, word, posts FROM (
  SELECT month, word, posts,
         row_number() OVER (PARTITION BY month ORDER BY posts DESC, word) AS place
  FROM (SELECT month, word, count(*)::BIGINT AS posts FROM {_TITLE_WORDS_SQL}
        WHERE created_utc IS NOT NULL GROUP BY month, word))
WHERE place <= 10
"""

APPROX_TOP_TITLE_WORDS_SQL = f"""
SELECT word, count(*)::BIGINT AS posts FROM {_TITLE_WORDS_SQL}
GROUP BY word
HAVING count(*) >= 0.01 * (SELECT count(*) FROM {LATEST_POSTS_SQL} WHERE title IS NOT NULL)
"""

POST_LIFECYCLE_SQL = f"""
SELECT post_id, count(DISTINCT batch_id)::BIGINT AS observations,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       arg_min_null(score, batch_id) AS first_score, arg_max_null(score, batch_id) AS last_score,
       arg_max_null(num_comments, batch_id) AS last_comments,
       (arg_max_null(score, batch_id) - arg_min_null(score, batch_id))::INTEGER AS score_gain,
       (epoch(strptime(max(batch_id), '%Y%m%d_%H%M%S'))
        - epoch(strptime(min(batch_id), '%Y%m%d_%H%M%S'))) / 3600.0 AS hours_observed
FROM raw_posts
GROUP BY post_id
"""

OUT_OF_SCOPE_POSTS_SQL = """
SELECT subreddit, count(*)::BIGINT AS row_count, count(DISTINCT post_id)::BIGINT AS posts
FROM raw_posts
WHERE lower(subreddit) NOT IN (
  SELECT lower(scope) FROM feed_scopes WHERE feed = 'reddit' AND active)
GROUP BY subreddit
"""
