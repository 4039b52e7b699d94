"""Models find what was planted for them. All rows are made up for the tests."""

import datetime as dt
import math
import random

import pytest

from feedmart import schemas
from feedmart.models import engagement, headlines, prices

HISTORY = "coin_id string, day date, close double"


def history(spark, returns, chance):
    """Closes from daily returns per coin, with missing days, empty closes and repeated rows."""
    rows = []
    for coin, series in returns.items():
        price = 100.0
        for i, change in enumerate(series):
            price *= math.exp(change)
            if chance.random() > 0.03:
                row = (coin, dt.date(2025, 1, 1) + dt.timedelta(i), None if chance.random() < 0.02 else price)
                rows += [row] * chance.choice([1, 1, 1, 2])
    return spark.createDataFrame(rows, HISTORY)


def test_forecast_of_returns_that_swing_back(spark):
    chance, returns = random.Random(3), {}
    for c in range(8):
        series = [0.0]
        for _ in range(200):
            series.append(-0.6 * series[-1] + chance.gauss(0, 0.03))
        returns[f"c{c}"] = series
    known = history(spark, returns, chance)
    rows = prices.coin_price_forecast(known).collect()
    assert sorted(r.coin_id for r in rows) == sorted(returns)
    assert all(r.beats_naive and r.model_error < 0.9 * r.naive_error for r in rows)
    last = {r.coin_id: r for r in rows}
    for coin, series in returns.items():
        if last[coin].last_day == dt.date(2025, 1, 1) + dt.timedelta(200) and abs(series[-1]) > 0.03:
            assert (last[coin].forecast > last[coin].last_close) == (series[-1] < 0)
    assert prices.coin_price_forecast(known.limit(0)).count() == 0
    (single,) = prices.coin_price_forecast(spark.createDataFrame([("a", dt.date(2025, 1, 1), 5.0)], HISTORY)).collect()
    assert single.forecast == single.last_close == 5.0 and single.beats_naive is False


def test_groups_of_coins_that_move_together(spark):
    chance = random.Random(4)
    common = [[chance.gauss(0, 0.05) for _ in range(150)] for _ in range(3)]
    returns = {f"g{g}c{c}": [(1 + c) * x + chance.gauss(0, 0.01) for x in common[g]] for g in range(3) for c in range(4)}
    returns["short"] = [0.01] * 5
    found = {r.coin_id: r for r in prices.coin_return_clusters(history(spark, returns, chance)).collect()}
    assert sorted(found) == sorted(returns) and found["short"].group is None
    groups = {g: {found[f"g{g}c{c}"].group for c in range(4)} for g in range(3)}
    assert all(len(held) == 1 for held in groups.values()) and len(set.union(*groups.values())) == 3
    assert found["g0c0"].coins_in_group == 4 and found["g0c0"].fit > 0.5
    assert prices.coin_return_clusters(history(spark, {"a": [0.1]}, chance).limit(0)).count() == 0


def articles(spark, rows):
    whole = {name: None for name in schemas.RAW_ARTICLES.fieldNames()}
    return spark.createDataFrame([tuple((whole | row).values()) for row in rows], schemas.RAW_ARTICLES)


def test_sentiment_learned_from_labelled_descriptions(spark):
    chance = random.Random(5)
    words = {1: ["growth", "record", "award"], -1: ["crash", "fraud", "strike"], 0: [f"filler{i}" for i in range(50)]}
    rows = []
    for i in range(400):
        side = chance.choice([1, -1])
        text = chance.choices(words[side], k=3) + chance.choices(words[0], k=12)
        label = ({1: "positive", -1: "negative"}[side],) if i % 4 else ()
        rows.append({"title": f"t{i}", "description": " ".join([*label, *text])})
    found = headlines.headline_sentiment_model(articles(spark, rows + rows[:20] + [{"title": "no description"}])).collect()
    assert len(found) == 100 and found[0].held_out_auc > 0.95
    good = [r for r in found if (r.positive > 0.5) == any(w in r.description for w in words[1])]
    assert len(good) > 95
    (only,) = headlines.headline_sentiment_model(articles(spark, [{"description": "plain words"}])).collect()
    assert only.positive is None and only.held_out_auc is None


def test_planted_topics_are_found(spark):
    chance, rows = random.Random(6), []
    vocabularies = [[f"{kind}{i}" for i in range(25)] for kind in ("match", "market", "film")]
    for i in range(300):
        words = chance.choices(vocabularies[i % 3], k=20)
        rows.append({"title": " ".join(words[:5]), "description": " ".join(words[5:]), "category": f"c{i % 3}", "published_at": "2025-03-04T05:06:07Z"})
    rows += rows[:10] + [{"category": "c0", "title": None}, {"category": "c1", "title": "unique", "published_at": "unknown"}]
    found = headlines.headline_topic_clusters(articles(spark, rows), topics=3).collect()
    assert sum(r.articles for r in found) == 302
    largest = [max((r for r in found if r.category == f"c{k}"), key=lambda r: r.articles) for k in range(3)]
    assert len({r.topic for r in largest}) == 3 and all(r.articles > 90 for r in largest)
    assert all(word.startswith(("match", "market", "film")[k]) for k, r in enumerate(largest) for word in r.words.split())
    assert headlines.headline_topic_clusters(articles(spark, rows[:1])).collect()[0].topic is None


def test_engagement_of_unseen_posts(spark):
    chance, rows = random.Random(7), []
    whole = {name: None for name in schemas.RAW_POSTS.fieldNames()}
    for i in range(1500):
        ratio, first = chance.choice([0.5, 0.95]), chance.randrange(1, 200)
        last = int(first * (4 if ratio > 0.9 else 1.1) * (1 + chance.random() / 5))
        post = {"post_id": f"p{i}", "subreddit": f"s{i % 30}", "upvote_ratio": ratio, "num_comments": 3, "created_utc": 1735700000.0, "title": "a b"}
        rows.append(whole | post | {"score": first, "batch_id": "20250101_060000"})
        if i % 10:
            rows.append(whole | post | {"score": last, "batch_id": "20250105_060000"})
    rows.append(whole | {"post_id": "empty", "subreddit": "s", "batch_id": "20250101_060000", "score": -5})
    posts = spark.createDataFrame([tuple(r.values()) for r in rows], schemas.RAW_POSTS)
    found = engagement.post_engagement_model(posts).collect()
    assert len(found) == 1501 and found[0].model_error < 0.5 * found[0].community_error
    assert sum(r.final_score is None for r in found) == 151
    unseen = [r for r in found if r.held_out and r.final_score and r.first_score > 20]
    assert sum(abs(r.predicted_score / r.final_score - 1) < 0.25 for r in unseen) > 0.9 * len(unseen)
    few = engagement.post_engagement_model(posts.where("post_id = 'empty'")).collect()
    assert len(few) == 1 and few[0].predicted_score is None
    assert engagement.post_engagement_model(posts.limit(0)).count() == 0


@pytest.mark.parametrize("score", [0, 1, -1, 5000, -73])
def test_levels_keep_scores(spark, score):
    row = spark.range(1).select(engagement._score(engagement.level(spark.range(1).selectExpr(f"{score}D AS s").scalar())).alias("s")).first()
    assert row.s == pytest.approx(score)
