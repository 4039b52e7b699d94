"""Models of coins' daily closes: a forecast of the next day, and groups of coins that move together."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("ret", "ret_1", "ret_2", "ret_mean", "ret_spread", "market")
#: Days over which a coin's mean return and its spread are taken.
SPAN = 7
#: The share of days, the latest ones, that the forecast is judged on.
LATER = 0.2
LEAST_RETURNS = 20
MOST_GROUPS = 8


def closes(history: DataFrame) -> DataFrame:
    """One positive close per coin and day. Rows equal in both are copies; missing and other closes are gaps."""
    return history.where(F.col("close") > 0).groupBy("coin_id", "day").agg(F.max("close").alias("close"))


def with_returns(daily: DataFrame) -> DataFrame:
    """Adds `ret`, the log return since the day before; NULL after a gap."""
    by_day = Window.partitionBy("coin_id").orderBy("day")
    next_to = F.lag("day").over(by_day) == F.date_sub("day", 1)
    return daily.withColumn("ret", F.when(next_to, F.ln(F.col("close") / F.lag("close").over(by_day))))


def forecast_features(history: DataFrame) -> DataFrame:
    """Per coin and day: what was known at its close, and `target`, the return of the next day.

    Nothing is taken from later days but the target. Returns missing in gaps count as 0."""
    returns = with_returns(closes(history))
    days = F.unix_date("day")
    before = Window.partitionBy("coin_id").orderBy(days)
    span = before.rangeBetween(-(SPAN - 1), 0)
    market = returns.groupBy("day").agg(F.avg("ret").alias("market"))
    known = returns.select(
        "*",
        *[F.when(F.lag("day", k).over(before) == F.date_sub("day", k), F.lag("ret", k).over(before)).alias(f"ret_{k}") for k in (1, 2)],
        F.avg("ret").over(span).alias("ret_mean"),
        F.stddev_samp("ret").over(span).alias("ret_spread"),
        F.when(F.lead("day").over(before) == F.date_add("day", 1), F.lead("ret").over(before)).alias("target"),
    )
    return known.join(market, "day", "left").fillna(0.0, list(FEATURES))


def coin_price_forecast(history: DataFrame) -> DataFrame:
    """Per coin: its last day and close, the forecast of the next close, and how good such forecasts are.

    One linear model for all coins is fitted to the earlier days and judged on the latest fifth:
    `model_error` and `naive_error` are root mean squares of the error in log price, the naive forecast
    being that tomorrow equals today. Where the model is no better, `forecast` is the last close. The model
    that forecasts is then fitted to all days."""
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(forecast_features(history)).persist()
    latest = Window.partitionBy("coin_id").orderBy(F.desc("day"))
    last = table.withColumn("turn", F.row_number().over(latest)).where("turn = 1")
    known = table.where("target is not null")
    border = known.agg(F.percentile_approx(F.unix_date("day"), 1 - LATER)).first()[0]
    error = None, None
    learner = LinearRegression(labelCol="target", regParam=1e-4, predictionCol="expected")
    earlier = known.where(F.unix_date("day") < border) if border else known
    if not earlier.isEmpty():
        judged = learner.fit(earlier).transform(known.where(F.unix_date("day") >= border))
        error = judged.agg(*[F.sqrt(F.avg(F.pow(F.col("target") - guess, 2))) for guess in (F.col("expected"), F.lit(0.0))]).first()
    better = error[0] is not None and error[0] < error[1]
    last = learner.fit(known).transform(last) if better else last.withColumn("expected", F.lit(0.0))
    return last.select(
        "coin_id",
        F.col("day").alias("last_day"),
        F.col("close").alias("last_close"),
        (F.col("close") * F.exp("expected")).alias("forecast"),
        F.lit(error[0]).cast("double").alias("model_error"),
        F.lit(error[1]).cast("double").alias("naive_error"),
        F.lit(better).alias("beats_naive"),
    )


def return_shapes(history: DataFrame) -> DataFrame:
    """Per coin with enough returns: `shape`, its returns on all days less the market's, in units of their spread.

    A day without a return counts as the coin's mean, so gaps and later listings pull a coin nowhere."""
    returns = with_returns(closes(history)).where("ret is not null")
    own = returns.join(returns.groupBy("day").agg(F.avg("ret").alias("market")), "day").withColumn("own", F.col("ret") - F.col("market"))
    about = own.groupBy("coin_id").agg(F.avg("own").alias("mean"), F.stddev_pop("own").alias("spread"), F.count("own").alias("returns"))
    about = about.where((F.col("returns") >= LEAST_RETURNS) & (F.col("spread") > 1e-12))
    ends = returns.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = about.select("coin_id", F.explode(F.sequence(ends.select("first").scalar(), ends.select("last").scalar())).alias("day"))
    filled = calendar.join(own.join(about, "coin_id").select("coin_id", "day", ((F.col("own") - F.col("mean")) / F.col("spread")).alias("z")), ["coin_id", "day"], "left")
    series = F.array_sort(F.collect_list(F.struct("day", F.coalesce("z", F.lit(0.0)).alias("z"))))
    return filled.groupBy("coin_id").agg(F.transform(series, lambda point: point["z"]).alias("series")).select("coin_id", array_to_vector("series").alias("shape"))


def coin_return_clusters(history: DataFrame) -> DataFrame:
    """Per coin: the group that its daily returns move with, and `fit`, the silhouette of the grouping.

    Groups are found by the angle between return series, for each number of groups up to `MOST_GROUPS`; the
    number of the best silhouette is kept. Coins of under `LEAST_RETURNS` returns, or whose price never moves
    on its own, have no group; with fewer than three others, these form one group."""
    shapes = return_shapes(history).persist()
    coins = shapes.count()
    best = None, shapes.select("coin_id", F.lit(0).alias("group"))
    for k in range(2, min(MOST_GROUPS, coins - 1) + 1):
        found = KMeans(k=k, seed=7, distanceMeasure="cosine", featuresCol="shape", predictionCol="group").fit(shapes).transform(shapes)
        if found.select("group").distinct().count() > 1:
            fit = ClusteringEvaluator(featuresCol="shape", predictionCol="group", distanceMeasure="cosine").evaluate(found)
            best = max(best, (fit, found.select("coin_id", "group")), key=lambda one: -2 if one[0] is None else one[0])
    sized = best[1].withColumn("coins_in_group", F.count(F.lit(1)).over(Window.partitionBy("group")).cast("int"))
    return history.select("coin_id").distinct().join(sized, "coin_id", "left").withColumn("fit", F.lit(best[0]).cast("double"))
