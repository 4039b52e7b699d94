"""Analytics over coin quotes: daily bars, moving averages, returns, volatility, correlation,
dominance, movers, rank histories and stale quotes.

Quotes are reduced to one row per coin and day (or per coin and snapshot) before any window runs,
so every window partition is bounded by the calendar or by the number of snapshots of one coin,
never by the volume of quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions import batch_time, mixed_number, parse_instant
from feedmart.operators.runs import runs_of_equal
from feedmart.plans.star import INSTANT_SQL, STAR_TABLES_SQL

MOVING_AVERAGE_DAYS = 7
MIN_COMMON_RETURN_DAYS = 20
TOP_MOVERS = 3
STALE_MINUTES = 60.0


def pearson(a: str, b: str) -> F.Column:
    """Pearson correlation as an aggregate; NULL when either series is constant (no error under
    ANSI arithmetic, unlike dividing by a zero variance)."""
    return F.try_divide(F.covar_pop(a, b), F.sqrt(F.var_pop(a) * F.var_pop(b)))


def quotes(raw_coins: DataFrame) -> DataFrame:
    """Priced quotes: coin, snapshot, UTC day of the snapshot and price as DOUBLE."""
    return raw_coins.select(
        "coin_id",
        "batch_id",
        F.to_date(batch_time("batch_id")).alias("day"),
        mixed_number("current_price").alias("price"),
    ).where(F.col("price").isNotNull())


def coin_daily_ohlc(raw_coins: DataFrame) -> DataFrame:
    """Daily open, high, low and close per coin from its intraday snapshots."""
    return (
        quotes(raw_coins)
        .groupBy("coin_id", "day")
        .agg(
            F.min(F.struct("batch_id", "price")).getField("price").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(F.struct("batch_id", "price")).getField("price").alias("close_price"),
            F.count_distinct("batch_id").alias("snapshots"),
        )
    )


def daily_closes(raw_coins: DataFrame) -> DataFrame:
    return coin_daily_ohlc(raw_coins).select("coin_id", "day", "close_price")


def coin_moving_average(raw_coins: DataFrame, days: int = MOVING_AVERAGE_DAYS) -> DataFrame:
    """Mean daily close over the last ``days`` calendar days (gaps skipped, not filled)."""
    window = (
        Window.partitionBy("coin_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily_closes(raw_coins).select(
        "coin_id",
        "day",
        F.count("close_price").over(window).cast("int").alias("days_in_window"),
        F.avg("close_price").over(window).alias("ma7"),
    )


def daily_returns(raw_coins: DataFrame) -> DataFrame:
    """Log return of each coin on each day that has a positive close on it and the day before.

    The previous day is matched by a join on the date, so a gap day gives no return."""
    closes = daily_closes(raw_coins).where(F.col("close_price") > 0)
    prev = closes.select(
        "coin_id", F.date_add("day", 1).alias("day"), F.col("close_price").alias("prev_close")
    )
    return closes.join(prev, ["coin_id", "day"]).select(
        "coin_id", "day", F.ln(F.col("close_price") / F.col("prev_close")).alias("ret")
    )


def coin_volatility(raw_coins: DataFrame) -> DataFrame:
    """Sample standard deviation of daily log returns per coin and month."""
    return (
        daily_returns(raw_coins)
        .groupBy("coin_id", F.date_format("day", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("returns"), F.stddev_samp("ret").alias("volatility"))
    )


def coin_return_correlation(
    raw_coins: DataFrame, min_days: int = MIN_COMMON_RETURN_DAYS
) -> DataFrame:
    """Pearson correlation of daily returns for every coin pair with ``min_days`` common days.

    Returns are joined on the day, so each day contributes the pairs of coins quoted on it (a
    day's listing is bounded by the feed's page size); the per-pair moments are a mergeable
    aggregate with map-side partial aggregation."""
    r = daily_returns(raw_coins)
    a = r.select(F.col("coin_id").alias("coin_a"), "day", F.col("ret").alias("ra"))
    b = r.select(F.col("coin_id").alias("coin_b"), "day", F.col("ret").alias("rb"))
    pairs = a.join(b, "day").where(F.col("coin_a") < F.col("coin_b"))
    return (
        pairs.groupBy("coin_a", "coin_b")
        .agg(
            F.count(F.lit(1)).alias("days"),
            pearson("ra", "rb").alias("correlation"),
            F.var_pop("ra").alias("va"),
            F.var_pop("rb").alias("vb"),
        )
        .where(
            (F.col("days") >= min_days)
            & (F.col("va") > 0)
            & (F.col("vb") > 0)
            & F.col("correlation").isNotNull()
            & ~F.isnan("correlation")
        )
        .select("coin_a", "coin_b", "days", "correlation")
    )


def market_dominance(raw_coins: DataFrame) -> DataFrame:
    """Per snapshot: coins with a market cap, their total cap, and the largest coin's share."""
    caps = (
        raw_coins.where(F.col("market_cap").isNotNull())
        .groupBy("batch_id", "coin_id")
        .agg(F.max("market_cap").alias("market_cap"))
    )
    per_batch = caps.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("coins"),
        F.sum(F.col("market_cap").cast("decimal(38,0)")).alias("total_market_cap"),
        F.min(
            F.struct(
                (-F.col("market_cap").cast("decimal(20,0)")).alias("neg"), "coin_id", "market_cap"
            )
        ).alias("top"),
    )
    share = F.when(
        F.col("total_market_cap") != 0,
        F.col("top.market_cap").cast("double") / F.col("total_market_cap").cast("double"),
    )
    return per_batch.select(
        "batch_id",
        "coins",
        "total_market_cap",
        F.col("top.coin_id").alias("top_coin_id"),
        share.alias("top_share"),
    )


def coin_top_movers(raw_coins: DataFrame, k: int = TOP_MOVERS) -> DataFrame:
    """Each day's ``k`` biggest gainers and losers by 24-hour percentage change, from each coin's
    last quote of the day."""
    last = (
        raw_coins.groupBy("coin_id", F.to_date(batch_time("batch_id")).alias("day"))
        .agg(F.max(F.struct("batch_id", "price_change_percentage_24h")).alias("q"))
        .select("coin_id", "day", F.col("q.price_change_percentage_24h").alias("pct_change"))
        .where(F.col("pct_change").isNotNull())
    )
    gain = Window.partitionBy("day").orderBy(F.desc("pct_change"), F.asc("coin_id"))
    loss = Window.partitionBy("day").orderBy(F.asc("pct_change"), F.asc("coin_id"))
    ranked = last.select(
        "day",
        "coin_id",
        "pct_change",
        F.row_number().over(gain).alias("gain_pos"),
        F.row_number().over(loss).alias("loss_pos"),
    ).where((F.col("gain_pos") <= k) | (F.col("loss_pos") <= k))
    sides = F.explode(
        F.array(
            F.struct(F.lit("gain").alias("direction"), F.col("gain_pos").alias("position")),
            F.struct(F.lit("loss").alias("direction"), F.col("loss_pos").alias("position")),
        )
    )
    return (
        ranked.select("day", "coin_id", "pct_change", sides.alias("s"))
        .where(F.col("s.position") <= k)
        .select(
            "day",
            F.col("s.direction").alias("direction"),
            F.col("s.position").cast("int").alias("position"),
            "coin_id",
            "pct_change",
        )
    )


def coin_snapshots(raw_coins: DataFrame) -> DataFrame:
    """One row per coin and snapshot with its rank (rows equal in both are copies)."""
    return raw_coins.groupBy("coin_id", "batch_id").agg(
        F.first("market_cap_rank", ignorenulls=False).alias("market_cap_rank")
    )


def coin_rank_moves(raw_coins: DataFrame) -> DataFrame:
    """Per coin: ranked snapshots, best and worst rank, and rank changes between them."""
    ranked = coin_snapshots(raw_coins).where(F.col("market_cap_rank").isNotNull())
    by_coin = Window.partitionBy("coin_id").orderBy("batch_id")
    moved = ranked.withColumn(
        "moved",
        F.coalesce(
            (F.col("market_cap_rank") != F.lag("market_cap_rank").over(by_coin)).cast("int"),
            F.lit(0),
        ),
    )
    return moved.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("market_cap_rank").alias("best_rank"),
        F.max("market_cap_rank").alias("worst_rank"),
        F.sum("moved").cast("bigint").alias("moves"),
    )


def crypto_rank_history(raw_coins: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots in which each coin kept its market-cap rank."""
    return runs_of_equal(
        coin_snapshots(raw_coins), ["coin_id"], "batch_id", ["market_cap_rank"]
    ).select("coin_id", "market_cap_rank", "valid_from", "valid_to", "snapshots")


def stale_prices(raw_coins: DataFrame, minutes: float = STALE_MINUTES) -> DataFrame:
    """Quotes whose last update is more than ``minutes`` older than their snapshot."""
    q = raw_coins.select(
        "coin_id", "batch_id", parse_instant("last_updated").alias("last_updated")
    ).where(F.col("last_updated").isNotNull())
    lag = (
        F.unix_micros(batch_time("batch_id")) - F.unix_micros("last_updated")
    ) / F.lit(60_000_000.0)
    return (
        q.distinct()
        .select("coin_id", "batch_id", "last_updated", lag.alias("lag_minutes"))
        .where(F.col("lag_minutes") > minutes)
    )


def sentiment_vs_market(news_fact: DataFrame, date_dim: DataFrame, returns: DataFrame) -> DataFrame:
    """Per month: correlation of daily mean news sentiment with the mean coin return that day,
    over calendar days having both (NULL under three days or with a constant series)."""
    sentiment = news_fact.groupBy("date_key").agg(F.avg("sentiment_score").alias("sentiment"))
    market = returns.groupBy("day").agg(F.avg("ret").alias("market"))
    days = date_dim.select("date_key", "full_date")
    joined = days.join(sentiment, "date_key").join(
        market, days["full_date"] == market["day"]
    )
    per_month = joined.groupBy(F.date_format("full_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        pearson("sentiment", "market").alias("c"),
        F.var_pop("sentiment").alias("vs"),
        F.var_pop("market").alias("vm"),
    )
    ok = (F.col("days") >= 3) & (F.col("vs") > 0) & (F.col("vm") > 0)
    return per_month.select("month", "days", F.when(ok, F.col("c")).alias("correlation"))


# Reference SQL (DuckDB).
_BATCH_TS = "strptime(batch_id, '%Y%m%d_%H%M%S')"
_PRICE = "coalesce(current_price.long::DOUBLE, current_price['double'])"

_QUOTES_SQL = f"""(
  SELECT coin_id, batch_id, CAST({_BATCH_TS} AS DATE) AS day, {_PRICE} AS price
  FROM raw_coins WHERE {_PRICE} IS NOT NULL)"""

COIN_DAILY_OHLC_SQL = f"""
SELECT coin_id, day, arg_min(price, batch_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, batch_id) AS close_price,
       count(DISTINCT batch_id)::BIGINT AS snapshots
FROM {_QUOTES_SQL}
GROUP BY coin_id, day
"""

_CLOSES_SQL = f"""(
  SELECT coin_id, day, arg_max(price, batch_id) AS close_price
  FROM {_QUOTES_SQL} GROUP BY coin_id, day)"""

COIN_MOVING_AVERAGE_SQL = f"""
SELECT coin_id, day,
       count(close_price) OVER w::INTEGER AS days_in_window, avg(close_price) OVER w AS ma7
FROM {_CLOSES_SQL}
WINDOW w AS (PARTITION BY coin_id ORDER BY day
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

_RETURNS_SQL = f"""(
  SELECT c.coin_id, c.day, ln(c.close_price / p.close_price) AS ret
  FROM {_CLOSES_SQL} c JOIN {_CLOSES_SQL} p
    ON c.coin_id = p.coin_id AND c.day = p.day + INTERVAL 1 DAY
  WHERE c.close_price > 0 AND p.close_price > 0)"""

COIN_VOLATILITY_SQL = f"""
SELECT coin_id, strftime(day, '%Y-%m') AS month, count(*)::BIGINT AS returns,
       stddev_samp(ret) AS volatility
FROM {_RETURNS_SQL}
GROUP BY ALL
"""

COIN_RETURN_CORRELATION_SQL = f"""
WITH r AS {_RETURNS_SQL}
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*)::BIGINT AS days,
       corr(a.ret, b.ret) AS correlation
FROM r a JOIN r b ON a.day = b.day AND a.coin_id < b.coin_id
GROUP BY a.coin_id, b.coin_id
HAVING count(*) >= 20 AND var_pop(a.ret) > 0 AND var_pop(b.ret) > 0
   AND corr(a.ret, b.ret) IS NOT NULL AND NOT isnan(corr(a.ret, b.ret))
"""

MARKET_DOMINANCE_SQL = """
SELECT batch_id, count(*)::BIGINT AS coins, sum(market_cap)::DECIMAL(38,0) AS total_market_cap,
       first(coin_id ORDER BY market_cap DESC, coin_id) AS top_coin_id,
       CASE WHEN sum(market_cap) <> 0 THEN max(market_cap)::DOUBLE / sum(market_cap)::DOUBLE END
         AS top_share
FROM (SELECT DISTINCT batch_id, coin_id, market_cap FROM raw_coins WHERE market_cap IS NOT NULL)
GROUP BY batch_id
"""

COIN_TOP_MOVERS_SQL = f"""
WITH last AS (
  SELECT coin_id, day, pct_change FROM (
    SELECT coin_id, CAST({_BATCH_TS} AS DATE) AS day,
           arg_max_null(price_change_percentage_24h, batch_id) AS pct_change
    FROM raw_coins GROUP BY ALL)
  WHERE pct_change IS NOT NULL),
ranked AS (
  SELECT day, coin_id, pct_change,
         row_number() OVER (PARTITION BY day ORDER BY pct_change DESC, coin_id) AS gain_pos,
         row_number() OVER (PARTITION BY day ORDER BY pct_change ASC, coin_id) AS loss_pos
  FROM last)
SELECT day, 'gain' AS direction, gain_pos::INTEGER AS position, coin_id, pct_change
FROM ranked WHERE gain_pos <= 3
UNION ALL
SELECT day, 'loss' AS direction, loss_pos::INTEGER AS position, coin_id, pct_change
FROM ranked WHERE loss_pos <= 3
"""

_SNAPSHOTS_SQL = "(SELECT DISTINCT coin_id, batch_id, market_cap_rank FROM raw_coins)"

COIN_RANK_MOVES_SQL = f"""
SELECT coin_id, count(*)::BIGINT AS snapshots, min(market_cap_rank) AS best_rank,
       max(market_cap_rank) AS worst_rank,
       sum(CASE WHEN prev IS NOT NULL AND prev <> market_cap_rank THEN 1 ELSE 0 END)::BIGINT AS moves
FROM (SELECT coin_id, batch_id, market_cap_rank,
             lag(market_cap_rank) OVER (PARTITION BY coin_id ORDER BY batch_id) AS prev
      FROM {_SNAPSHOTS_SQL} WHERE market_cap_rank IS NOT NULL)
GROUP BY coin_id
"""

CRYPTO_RANK_HISTORY_SQL = f"""
WITH s AS (
  SELECT coin_id, batch_id, market_cap_rank,
         CASE WHEN lag(batch_id) OVER w IS NULL THEN 1
              WHEN market_cap_rank IS NOT DISTINCT FROM lag(market_cap_rank) OVER w THEN 0
              ELSE 1 END AS starts
  FROM {_SNAPSHOTS_SQL} WINDOW w AS (PARTITION BY coin_id ORDER BY batch_id)),
r AS (
  SELECT *, sum(starts) OVER (PARTITION BY coin_id ORDER BY batch_id) AS run FROM s),
g AS (
  SELECT coin_id, run, any_value(market_cap_rank) AS market_cap_rank,
         min(batch_id) AS valid_from, count(*)::BIGINT AS snapshots
  FROM r GROUP BY coin_id, run)
SELECT coin_id, market_cap_rank, valid_from,
       lead(valid_from) OVER (PARTITION BY coin_id ORDER BY run) AS valid_to, snapshots
FROM g
"""

STALE_PRICES_SQL = f"""
SELECT coin_id, batch_id, lu AS last_updated,
       (epoch_us({_BATCH_TS}) - epoch_us(lu)) / 60000000.0 AS lag_minutes
FROM (SELECT DISTINCT coin_id, batch_id, {INSTANT_SQL('last_updated')} AS lu FROM raw_coins)
WHERE lu IS NOT NULL AND (epoch_us({_BATCH_TS}) - epoch_us(lu)) / 60000000.0 > 60
"""


SENTIMENT_VS_MARKET_SQL = STAR_TABLES_SQL + f""",
returns AS {_RETURNS_SQL},
s AS (SELECT date_key, avg(sentiment_score) AS sentiment FROM news_fact GROUP BY date_key),
m AS (SELECT day, avg(ret) AS market FROM returns GROUP BY day),
j AS (SELECT dd.full_date, s.sentiment, m.market FROM date_dim dd
      JOIN s ON dd.date_key = s.date_key JOIN m ON dd.full_date = m.day)
SELECT strftime(full_date, '%Y-%m') AS month, count(*)::BIGINT AS days,
       CASE WHEN count(*) >= 3 AND var_pop(sentiment) > 0 AND var_pop(market) > 0
            THEN corr(sentiment, market) END AS correlation
FROM j GROUP BY ALL
"""
