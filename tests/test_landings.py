import pytest

from feedmart.jobs import quality, reports
from feedmart.plans import landings
from feedmart.plans.star import date_dim
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_reconciled_landings(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches_sql(quality.reconcile_landings(spark, root), landings.RECONCILE_LANDINGS_SQL, root)


def test_months_outside_the_calendar(spark):
    facts = spark.createDataFrame([(20231231,), (20240101,), (20270105,), (20270131,), (None,)], "date_key int")
    found = {tuple(r) for r in landings.undated_months({"a": facts}, date_dim(spark)).collect()}
    assert found == {("a", 2023, 12, 1), ("a", 2027, 1, 2)}


def test_widened_calendar_keeps_later_facts(spark, sf0001, tmp_path):
    gained = reports.widen_calendar(spark, sf0001, str(tmp_path)).collect()
    (version,) = tmp_path.glob("v=*")
    summary = spark.read.parquet(f"{version}/news_sentiment_by_category")
    days = spark.read.parquet(f"{version}/date_dim")
    years = {r.year for r in gained} | {2024, 2025, 2026}
    assert days.count() == sum(366 if y % 4 == 0 else 365 for y in range(min(years), max(years) + 1))
    old = reports.news_sentiment_by_category(spark, sf0001)
    assert sorted(map(tuple, summary.where("year between 2024 and 2026").collect()), key=str) == sorted(map(tuple, old.collect()), key=str)
