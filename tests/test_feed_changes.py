"""Coins named in the news, deleted authors, snapshots with new fields, and loads of a written star."""

import datetime as dt
import math

import pytest

from feedmart import schemas
from feedmart.jobs import posts, star, warehouse
from feedmart.plans import deletions, mentions
from feedmart.sources.landing import scan_evolving
from tests.oracle import assert_matches_sql


def test_coins_are_named_by_whole_words_in_a_row(spark):
    coins = spark.createDataFrame(
        [("a", "Big Coin"), ("b", "big-coin!"), ("c", "Coin"), ("d", "..."), ("e", None), ("c", "Coin")], "coin_id string, name string"
    )
    noon = dt.datetime(2024, 5, 2, 12)
    texts = [(1, "BIG, coin rises", None), (2, "big", "coin"), (3, None, "bigcoin coins"), (4, "", "a big big coin"), (4, "", "a big big coin")]
    articles = spark.createDataFrame([(i, t, d, noon) for i, t, d in texts], "article_id long, title string, description string, published_at timestamp")
    found = {(r.coin_id, r.article_id) for r in mentions.mentions(articles, coins).collect()}
    assert found == {("a", 1), ("b", 1), ("c", 1), ("c", 2), ("a", 4), ("b", 4), ("c", 4)}
    assert mentions.mentions(articles, coins.where("false")).count() == 0

    closes = [("a", 1, 1.0), ("a", 2, 2.0), ("a", 2, 2.0), ("a", 3, 1.0), ("a", 5, 9.0), ("c", 1, 0.0), ("c", 2, 5.0), ("z", 1, 1.0), ("z", 2, 1.0)]
    history = spark.createDataFrame([(c, dt.date(2024, 5, d), x) for c, d, x in closes], "coin_id string, day date, close double")
    (row,) = mentions.coin_news_reaction(articles, coins, history).collect()
    assert (row.coin_id, row.articles, row.named_days) == ("a", 2, 1)
    assert math.isclose(row.avg_return_named, math.log(2)) and math.isclose(row.avg_return_other, -math.log(2))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_deleted_authors_leave_every_copy(spark, request, tmp_path, which):
    root = request.getfixturevalue(which)
    cleaned = posts.honour_deletions(spark, root, str(tmp_path))
    assert_matches_sql(cleaned, deletions.HONOUR_DELETIONS_SQL, root)
    assert deletions.hide_deleted_authors(cleaned).exceptAll(cleaned).count() == 0
    (version,) = tmp_path.glob("v=*")
    gone = cleaned.where("author = '[deleted]'").select("post_id")
    left = spark.read.parquet(f"{version}/content_dim").join(gone, "post_id", "left_semi")
    assert left.where("author is distinct from '[deleted]'").count() == 0


def test_new_fields_become_columns(spark, tmp_path):
    # Records made up for the test.
    for batch, lines in {
        "20240101_000000": ['{"id": "a", "score": 3, "upvote_ratio": 1}', "{}"],
        "20250101_000000": ['{"id": "b", "link_flair_text": "News", "awards": 2, "a.b": "x"}', '{"id": "b", "awards": null, "title": "5"}'],
    }.items():
        folder = tmp_path / f"batch_id={batch}"
        folder.mkdir()
        (folder / "part.json").write_text("\n".join(lines))
    rows = scan_evolving(spark, str(tmp_path), schemas.SENT_POSTS)
    assert set(rows.columns) == {*schemas.SENT_POSTS.fieldNames(), "awards", "a.b"}
    found = rows.selectExpr("id", "score", "upvote_ratio", "title", "link_flair_text", "awards", "`a.b`", "batch_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [
            ("a", 3, 1.0, None, None, None, None, "20240101_000000"),
            (None, None, None, None, None, None, None, "20240101_000000"),
            ("b", None, None, None, "News", 2, "x", "20250101_000000"),
            ("b", None, None, "5", None, None, None, "20250101_000000"),
        ],
        key=str,
    )


def test_written_star_loads_whole_rows_once(spark, odd, tmp_path):
    folder = star.write_star(star.star_tables(spark, odd), str(tmp_path / "star"))
    first = sorted(map(tuple, warehouse.load_written_star(spark, folder, str(tmp_path / "loaded")).collect()))
    assert first == sorted(map(tuple, warehouse.load_written_star(spark, folder, str(tmp_path / "loaded")).collect()))
    for name, loaded, rejected in first:
        assert spark.read.parquet(f"{folder}/{name.split('.')[1]}").count() == loaded + rejected
    assert spark.table("dim.content_dim").where("length(title) > 500").count() == 0
    ids = spark.table("fact.engagement_fact").selectExpr("count(distinct engagement_id) as n", "min(engagement_id) as low", "count(*) as rows").first()
    assert ids.n == ids.rows and ids.low == 1
    newest = max(tmp_path.glob("loaded/v=*"))
    broken = spark.read.parquet(f"{newest}/quarantine/content_dim")
    assert broken.where("length(title) > 500 and not array_contains(broken_columns, 'title')").count() == 0 and broken.where("size(broken_columns) = 0").count() == 0
