"""Loads must keep every row, identities must stay unique, and other people's tables stay untouched."""

import json

import pytest

from feedmart.__main__ import main as command_line
from feedmart.operators.graph import connected_components, linked_components
from feedmart.plans.reports import engagement_by_post_day
from feedmart.session import use_utc
from feedmart.sources import responses

POST = {"title": "t", "author": "a", "subreddit": "s", "score": 1, "upvote_ratio": 0.5, "num_comments": 2, "created_utc": 1704153600.0,
        "selftext": "", "url": "u", "extraction_date": "2024-01-02T00:00:00"}


def land(folder, batch, name, ids):
    path = folder / "reddit" / f"batch_id={batch}"
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_text("\n".join(json.dumps(POST | {"post_id": i}) for i in ids))


def test_bodies_are_one_complete_json_value(spark):
    use_utc(spark)
    listing = '{"data":{"children":[]}}'
    cases = {
        listing: None, listing + "\n": None, "\t" + listing + " ": None, '{"data":{"children":[],"children":[]}}': None, "5": "no_records", "null": "no_records",
        "5 6": "not_json", listing + listing: "not_json", listing + "}": "not_json", listing + ",1": "not_json", listing + "] x": "not_json",
        "\n" + listing + " trailing": "not_json", '{"a":': "not_json", "": "not_json", "<p>": "not_json", '1],["x"': "not_json",
    }
    rows = [(i, "reddit", 200, body) for i, body in enumerate(cases)] + [(99, "reddit", 200, None), (100, "reddit", 500, listing)]
    found = responses.classify(spark.createDataFrame(rows, "response_id int, feed string, status int, body string"))
    reasons = {r.response_id: r.reason for r in found.select("response_id", "reason").collect()}
    assert reasons == dict(enumerate(cases.values())) | {99: "not_json", 100: "status"}
    plan = found.select("records", "reason")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") <= 1


def test_long_integers_are_integers(spark):
    body = '[{"id":"x","a":12345678901234567890,"b":12.5,"c":7,"d":1e3}]'
    rows = spark.createDataFrame([(1, "crypto", "20240101_000000", 200, body)], "response_id int, feed string, batch_id string, status int, body string")
    found = {r[1]: r[2] for r in responses.discover_feed_schema(rows).collect()}
    assert (found["a"], found["b"], found["c"], found["d"]) == ("integer", "decimal", "integer", "decimal")


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(f"u{i}", f"c{i + k:03d}") for i in range(150) for k in (0, 1)] + [(None, "z"), ("v", "y")], "m string, n string")
    labels = {r.n: r.component for r in connected_components(edges, "m", "n").collect()}
    assert labels == {f"c{i:03d}": "c000" for i in range(151)} | {"z": "z", "y": "y"}
    assert linked_components(edges.limit(0), "m", "n").count() == 0


def test_facts_are_reduced_before_they_are_shuffled(spark):
    facts = spark.createDataFrame([(1, 2, 0.5, 1, 1)], "content_key long, date_key int, engagement_score double, upvotes int, comments_count int")
    plan = engagement_by_post_day(facts)._jdf.queryExecution().executedPlan().toString()
    first = plan.index("Exchange")
    assert "partial_count" in plan[first:]


def test_landed_snapshots_are_loaded_from_the_command_line(spark, tmp_path, capsys):
    for feed in ("news", "crypto"):
        (tmp_path / "landed" / feed).mkdir(parents=True)
    for day in (2, 3):
        land(tmp_path / "landed", f"2024010{day}_000000", "one.json", ["a", "b"])
        command_line(["load_landed", str(tmp_path / "landed"), "--warehouse", str(tmp_path / "warehouse")])
        assert f"|fact.engagement_fact  |{2 * day - 2}" in capsys.readouterr().out
