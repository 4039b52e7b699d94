"""Honour deleted accounts: a post whose author is gone keeps no earlier author name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the forum shows instead of the author of a deleted account.
DELETED = "[deleted]"


def hide_deleted_authors(raw_posts: DataFrame) -> DataFrame:
    """All rows of `raw_posts`; those of a post that any row shows as deleted name no author.

    Other posts of the same author keep the name. Applied to its own result it changes nothing."""
    gone = raw_posts.where(F.col("author") == DELETED).select("post_id").distinct().withColumn("gone_", F.lit(True))
    author = F.when(F.col("gone_"), F.lit(DELETED)).otherwise(F.col("author"))
    return raw_posts.join(gone, "post_id", "left").withColumn("author", author).select(raw_posts.columns)


HONOUR_DELETIONS_SQL = """
SELECT * REPLACE (
  CASE WHEN post_id IN (SELECT post_id FROM raw_posts WHERE author = '[deleted]') THEN '[deleted]' ELSE author END AS author)
FROM raw_posts
"""
