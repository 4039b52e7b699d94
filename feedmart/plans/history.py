"""Validity histories and activity sessions of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions import epoch_seconds
from feedmart.operators.runs import runs_of_equal
from feedmart.operators.sessions import gap_sessions
from feedmart.plans.star import EPOCH_SQL

SESSION_GAP_SECONDS = 1800
TRACKED = ("title", "subreddit", "author", "created_at")


def content_dim_history(raw_posts: DataFrame) -> DataFrame:
    """One row per version of a post: a run of consecutive snapshots with unchanged title,
    community, author and creation time (a value that returns later starts a new version)."""
    snapshots = raw_posts.groupBy("post_id", "batch_id").agg(
        F.first("title", ignorenulls=False).alias("title"),
        F.first("subreddit", ignorenulls=False).alias("subreddit"),
        F.first("author", ignorenulls=False).alias("author"),
        F.first(epoch_seconds("created_utc"), ignorenulls=False).alias("created_at"),
    )
    return runs_of_equal(snapshots, ["post_id"], "batch_id", list(TRACKED)).select(
        "post_id", *TRACKED, "valid_from", "valid_to", "is_current"
    )


def community_activity_sessions(raw_posts: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Bursts of post creation per community: creations at most ``gap`` seconds apart belong to
    one session. A post's creation time is its smallest whole-second created_utc."""
    created = (
        raw_posts.where(F.col("created_utc").isNotNull())
        .groupBy("post_id")
        .agg(
            F.min(F.floor("created_utc")).alias("t"),
            F.min_by("subreddit", F.floor("created_utc")).alias("subreddit"),
        )
    )
    sessions = gap_sessions(created, "subreddit", "t", gap)
    return sessions.select(
        "subreddit",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("session_end").alias("session_end"),
        F.col("events").alias("posts"),
    )


# Reference SQL (DuckDB).
CONTENT_DIM_HISTORY_SQL = f"""
WITH s AS (
  SELECT DISTINCT post_id, batch_id, title, subreddit, author,
         {EPOCH_SQL('created_utc')} AS created_at
  FROM raw_posts),
f AS (
  SELECT *, CASE WHEN lag(batch_id) OVER w IS NULL THEN 1
                 WHEN title IS NOT DISTINCT FROM lag(title) OVER w
                  AND subreddit IS NOT DISTINCT FROM lag(subreddit) OVER w
                  AND author IS NOT DISTINCT FROM lag(author) OVER w
                  AND created_at IS NOT DISTINCT FROM lag(created_at) OVER w THEN 0
                 ELSE 1 END AS starts
  FROM s WINDOW w AS (PARTITION BY post_id ORDER BY batch_id)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY post_id ORDER BY batch_id) AS run FROM f),
g AS (SELECT post_id, run, any_value(title) AS title, any_value(subreddit) AS subreddit,
             any_value(author) AS author, any_value(created_at) AS created_at,
             min(batch_id) AS valid_from
      FROM r GROUP BY post_id, run)
SELECT post_id, title, subreddit, author, created_at, valid_from,
       lead(valid_from) OVER (PARTITION BY post_id ORDER BY run) AS valid_to,
       lead(valid_from) OVER (PARTITION BY post_id ORDER BY run) IS NULL AS is_current
FROM g
"""

COMMUNITY_ACTIVITY_SESSIONS_SQL = """
WITH p AS (
  SELECT post_id, min(floor(created_utc))::BIGINT AS t,
         arg_min(subreddit, floor(created_utc)) AS subreddit
  FROM raw_posts WHERE created_utc IS NOT NULL GROUP BY post_id),
f AS (
  SELECT subreddit, t,
         CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1800 THEN 1 ELSE 0 END AS starts
  FROM p WINDOW w AS (PARTITION BY subreddit ORDER BY t)),
r AS (
  SELECT subreddit, t, sum(starts) OVER (PARTITION BY subreddit ORDER BY t
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM f)
SELECT subreddit, make_timestamp(min(t) * 1000000) AS session_start,
       make_timestamp(max(t) * 1000000) AS session_end, count(*)::BIGINT AS posts
FROM r GROUP BY subreddit, s
"""
