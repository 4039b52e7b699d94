import pytest

from feedmart.jobs import coins as coin_jobs
from feedmart.plans import coins, mentions
from tests.oracle import assert_matches_sql

CASES = [
    (coin_jobs.coin_daily_ohlc, coins.COIN_DAILY_OHLC_SQL),
    (coin_jobs.coin_moving_average, coins.COIN_MOVING_AVERAGE_SQL),
    (coin_jobs.coin_volatility, coins.COIN_VOLATILITY_SQL),
    (coin_jobs.coin_return_correlation, coins.COIN_RETURN_CORRELATION_SQL),
    (coin_jobs.market_dominance, coins.MARKET_DOMINANCE_SQL),
    (coin_jobs.coin_top_movers, coins.COIN_TOP_MOVERS_SQL),
    (coin_jobs.coin_rank_moves, coins.COIN_RANK_MOVES_SQL),
    (coin_jobs.crypto_rank_history, coins.CRYPTO_RANK_HISTORY_SQL),
    (coin_jobs.coin_news_reaction, mentions.COIN_NEWS_REACTION_SQL),
    (coin_jobs.stale_prices, coins.STALE_PRICES_SQL),
    (coin_jobs.sentiment_vs_market, coins.SENTIMENT_VS_MARKET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(job(spark, root), sql, root, rel=1e-7)
