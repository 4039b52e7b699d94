"""A model of how a post will do, from what its first observation shows."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions import batch_time, epoch_seconds

FEATURES = ("first_level", "comments", "upvote_ratio", "age_hours", "hour", "weekday", "title_words", "title_chars", "community_growth", "community_level")
#: Posts are dealt into so many parts; the first one is held out.
PARTS = 5
#: Posts of a small community are judged as if it had so many more average posts.
PRIOR_POSTS = 20
#: What a tree says must hold for so many posts.
LEAST_POSTS = 20


def level(score: Column) -> Column:
    """A score on a scale where growth by a factor is a step of the same size everywhere; also below 0."""
    return F.signum(score) * F.log1p(F.abs(score))


def _score(level: Column) -> Column:
    return F.signum(level) * F.expm1(F.abs(level))


def first_and_last(raw_posts: DataFrame) -> DataFrame:
    """Each post once: its first observation with a score, and `final_score`, that of its last snapshot.

    A post with a score in one snapshot only has no final score yet."""
    seen = raw_posts.where("score is not null").withColumn("created", epoch_seconds("created_utc"))
    first = F.min(F.struct("batch_id", "score", "num_comments", "upvote_ratio", "title", "subreddit", "created"))
    posts = seen.groupBy("post_id").agg(first.alias("first"), F.max(F.struct("batch_id", "score")).alias("last"))
    age = (F.unix_timestamp(batch_time(F.col("first.batch_id"))) - F.unix_timestamp("first.created")) / 3600
    return posts.select(
        "post_id",
        F.col("first.subreddit").alias("subreddit"),
        F.col("first.score").alias("first_score"),
        F.when(F.col("last.batch_id") > F.col("first.batch_id"), F.col("last.score")).alias("final_score"),
        level(F.col("first.score")).alias("first_level"),
        F.log1p(F.greatest("first.num_comments", F.lit(0))).alias("comments"),
        F.col("first.upvote_ratio").alias("upvote_ratio"),
        F.least(F.greatest(age, F.lit(0)), F.lit(720)).alias("age_hours"),
        F.hour("first.created").cast("double").alias("hour"),
        F.dayofweek("first.created").cast("double").alias("weekday"),
        F.size(F.split(F.coalesce("first.title", F.lit("")), " ")).cast("double").alias("title_words"),
        F.length(F.coalesce("first.title", F.lit(""))).cast("double").alias("title_chars"),
        F.pmod(F.xxhash64("post_id"), F.lit(PARTS)).alias("part"),
    )


def post_engagement_model(raw_posts: DataFrame) -> DataFrame:
    """Every post with a score: its first and final score, and the final score predicted from the first observation.

    Boosted trees learn the growth of posts that are not `held_out`. `model_error` and `community_error` are
    root mean squares over held-out posts, on a log scale; the latter of guessing that a post grows as its
    community's posts do on average. Values missing in a first observation count as -1. Without posts to learn
    from, nothing is predicted."""
    posts = first_and_last(raw_posts).withColumn("growth", level(F.col("final_score")) - F.col("first_level"))
    posts = posts.withColumn("held_out", F.col("part") == 0)
    learned = posts.where("not held_out and growth is not null")
    usual = learned.agg(F.avg("growth").alias("growth"), F.avg("first_level").alias("first_level"))
    # A post learns from what other parts of its community did, never from its own outcome.
    sums = [F.count(F.lit(1)).alias("n"), F.sum("growth").alias("growth"), F.sum("first_level").alias("first_level")]
    own = learned.groupBy("subreddit", "part").agg(*sums).alias("own")
    community = learned.groupBy("subreddit").agg(*sums).alias("all")
    joined = posts.alias("post").join(community, "subreddit", "left").join(own, ["subreddit", "part"], "left")

    def of_others(name: str) -> Column:
        total, count = (F.coalesce(f"all.{c}", F.lit(0)) - F.coalesce(f"own.{c}", F.lit(0)) for c in (name, "n"))
        return (total + PRIOR_POSTS * F.coalesce(usual.select(name).scalar(), F.lit(0.0))) / (count + PRIOR_POSTS)

    columns = [F.col(c) if c in ("subreddit", "part") else F.col(f"post.{c}") for c in posts.columns]
    table = joined.select(*columns, of_others("growth").alias("community_growth"), of_others("first_level").alias("community_level"))
    table = table.fillna(-1.0, list(FEATURES)).persist()
    columns = ["post_id", "subreddit", "first_score", "final_score", "held_out"]
    known = table.where("not held_out and growth is not null")
    if known.isEmpty():
        return table.select(*columns, *[F.lit(None).cast("double").alias(c) for c in ("predicted_score", "model_error", "community_error")])
    trees = GBTRegressor(labelCol="growth", predictionCol="expected", maxIter=30, maxDepth=3, stepSize=0.1, minInstancesPerNode=LEAST_POSTS, seed=7)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(known)
    scored = model.transform(table)
    unseen = scored.where("held_out and growth is not null")
    errors = unseen.agg(*[F.sqrt(F.avg(F.pow(F.col("growth") - F.col(guess), 2))) for guess in ("expected", "community_growth")]).first()
    return scored.select(
        *columns,
        _score(F.col("first_level") + F.col("expected")).alias("predicted_score"),
        F.lit(errors[0]).cast("double").alias("model_error"),
        F.lit(errors[1]).cast("double").alias("community_error"),
    )
