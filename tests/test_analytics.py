import pytest

from feedmart.jobs import latest as latest_jobs
from feedmart.jobs import news as news_jobs
from feedmart.jobs import posts as post_jobs
from feedmart.jobs import reports as report_jobs
from feedmart.plans import latest, news, posts, reports
from tests.oracle import assert_matches_sql, duck, rows_of

CASES = [
    (latest_jobs.content_dim_latest, latest.CONTENT_DIM_LATEST_SQL),
    (latest_jobs.news_dim_latest, latest.NEWS_DIM_LATEST_SQL),
    (latest_jobs.crypto_dim_latest, latest.CRYPTO_DIM_LATEST_SQL),
    (latest_jobs.latest_coin_quotes, latest.LATEST_COIN_QUOTES_SQL),
    (post_jobs.engagement_by_hour, posts.ENGAGEMENT_BY_HOUR_SQL),
    (post_jobs.author_leaderboard, posts.AUTHOR_LEADERBOARD_SQL),
    (post_jobs.author_activity_span, posts.AUTHOR_ACTIVITY_SPAN_SQL),
    (post_jobs.anomalous_posts, posts.ANOMALOUS_POSTS_SQL),
    (post_jobs.engagement_percentiles, posts.ENGAGEMENT_PERCENTILES_SQL),
    (post_jobs.title_keyword_trends, posts.TITLE_KEYWORD_TRENDS_SQL),
    (post_jobs.post_lifecycle, posts.POST_LIFECYCLE_SQL),
    (post_jobs.out_of_scope_posts, posts.OUT_OF_SCOPE_POSTS_SQL),
    (news_jobs.news_source_sentiment, news.NEWS_SOURCE_SENTIMENT_SQL),
    (news_jobs.news_category_overlap, news.NEWS_CATEGORY_OVERLAP_SQL),
    (report_jobs.weekend_engagement, reports.WEEKEND_ENGAGEMENT_SQL),
    (report_jobs.subreddit_monthly_growth, reports.SUBREDDIT_MONTHLY_GROWTH_SQL),
    (report_jobs.cross_feed_daily_digest, reports.CROSS_FEED_DAILY_DIGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def _exact_authors(root):
    return {
        (s, m): n
        for s, m, n in duck(root).execute(
            f"""SELECT subreddit, strftime(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000), '%Y-%m'),
                       count(DISTINCT author)
                FROM raw_posts WHERE author IS NOT NULL AND author <> '[deleted]'
                  AND created_utc IS NOT NULL GROUP BY ALL"""
        ).fetchall()
    }


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_authors_within_bound(spark, request, which):
    root = request.getfixturevalue(which)
    exact = _exact_authors(root)
    got = {(s, m): n for s, m, n in rows_of(post_jobs.approx_distinct_authors(spark, root))}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, 0.05 * n), (k, got[k], n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_score_quantiles_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    values = {}
    for sub, v in duck(root).execute(
        f"SELECT subreddit, engagement_score FROM {posts._POST_ENGAGEMENT_SQL}"
    ).fetchall():
        values.setdefault(sub, []).append(v)
    got = rows_of(post_jobs.approx_score_quantiles(spark, root))
    assert {r[0] for r in got} == set(values)
    for sub, n_posts, *qs in got:
        vals = sorted(values[sub])
        n = len(vals)
        assert n_posts == n
        for q, v in zip((0.5, 0.9, 0.99), qs):
            import math

            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (sub, v)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9, (sub, q, v)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_top_title_words_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    n = con.execute(
        f"SELECT count(*) FROM {latest.LATEST_POSTS_SQL} WHERE title IS NOT NULL"
    ).fetchall()[0][0]
    freq = dict(con.execute(f"SELECT word, count(*) FROM {posts._TITLE_WORDS_SQL} GROUP BY word").fetchall())
    got = dict(rows_of(post_jobs.approx_top_title_words(spark, root)))
    for w, f in freq.items():
        if f >= 0.01 * n:
            assert w in got
    for w, c in got.items():
        assert freq[w] >= 0.008 * n
        assert abs(c - freq[w]) <= 0.001 * n


def test_nearest_rank_percentiles_brute_force(spark):
    import math

    from feedmart.operators.ranks import nearest_rank_percentiles

    # Made-up values: one group holding most rows, ties, a single-value group and NULLs.
    data = [("big", float(i % 37)) for i in range(5000)] + [("one", 3.5)]
    data += [("small", v) for v in (2.0, 1.0, 1.0, 9.0)] + [("small", None)]
    df = spark.createDataFrame(data, "g string, v double").repartition(3)
    got = {r.g: (r.n, r.p50, r.p90, r.p99) for r in nearest_rank_percentiles(df, "g", "v", (50, 90, 99)).collect()}
    want = {}
    for g in {g for g, _ in data}:
        vals = sorted(v for x, v in data if x == g and v is not None)
        n = len(vals)
        want[g] = (n, *[vals[math.ceil(p * n / 100) - 1] for p in (50, 90, 99)])
    assert got == want
