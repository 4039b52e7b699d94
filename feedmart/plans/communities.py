"""Communities linked by shared authors: connected components and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.graph import bipartite_pagerank, connected_components
from feedmart.plans.posts import DELETED_AUTHOR


def author_edges(raw_posts: DataFrame) -> DataFrame:
    """Distinct (author, community) pairs of posts by known authors (names compared exactly)."""
    return (
        raw_posts.where(F.col("author").isNotNull() & (F.col("author") != DELETED_AUTHOR))
        .select("author", "subreddit")
        .distinct()
    )


def community_author_components(raw_posts: DataFrame) -> DataFrame:
    """Each community's component (its smallest reachable community name) and component size."""
    labels = connected_components(author_edges(raw_posts), "author", "subreddit")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("subreddit", "component", "component_size")


def community_pagerank(raw_posts: DataFrame) -> DataFrame:
    """PageRank of communities weighted by the number of authors they share."""
    return bipartite_pagerank(author_edges(raw_posts), "author", "subreddit")
