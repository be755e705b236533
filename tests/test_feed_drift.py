"""Drift of feed fields and nutrient amounts. Responses and foods are made up for the tests."""

from __future__ import annotations

import bisect
import datetime as _dt
import json
import random

import pytest

from velolake.plans import feed_drift as fd
from velolake.plans.feed_drift_sql import FEED_FIELD_DRIFT
from velolake.session import run_label
from velolake.sources.tables import TableStore

from oracle import assert_matches, duck_rows, normalised, spark_rows

SCHEMA = "url string, status int, body string, fetched_at timestamp"


def _page(day: int, *calls) -> tuple:
    return f"https://feed.example/resource/calls.json?day={day}", 200, json.dumps(calls), _dt.datetime(2024, 5, day, 5)


PAGES = [
    _page(1, {"a": 1, "b": None, "gone": "x"}, {"a": 2.5}, "not a record"),
    _page(2, {"a": "one", "b": None, "c": [1], "d": {"e": 1}}, {"c": True}),
    _page(4, {"a": False, "b": 3, "c": None, "gone": 1}),
    _page(5, {}),
    _page(6, {"b": "text", "a": 1, "gone": "x"}),
]
DRIFT = {
    (2, "a", "retyped", ("string",)), (2, "c", "new", ("array", "boolean")), (2, "d", "new", ("object",)), (2, "gone", "missing", ()),
    (4, "a", "retyped", ("boolean",)), (4, "d", "missing", ()), (4, "gone", "retyped", ("number",)),
    (5, "a", "missing", ()), (5, "b", "missing", ()), (5, "c", "missing", ()), (5, "gone", "missing", ()), (6, "b", "retyped", ("string",)),
}


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 2, 0, 3, 1, 2]])
def test_field_changes_are_reported_in_any_landing_order(spark, order, tmp_path):
    store = TableStore(spark, run_label("drift"))
    for k in order:
        report = fd.record_feed_fields(store, spark.createDataFrame([PAGES[k]], SCHEMA))
    assert {(r.day.day, r.field, r.change, tuple(r.types)) for r in report.collect()} == DRIFT and report.count() == len(DRIFT)
    spark.createDataFrame(PAGES, SCHEMA).toPandas().to_parquet(tmp_path / "api_responses.parquet")
    assert normalised(duck_rows(FEED_FIELD_DRIFT, str(tmp_path))[1]) == normalised(spark_rows(report))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_field_drift_matches_reference_sql(spark, data_root, folder):
    assert_matches(fd.run_feed_field_drift(spark, f"{data_root}/{folder}"), FEED_FIELD_DRIFT, f"{data_root}/{folder}")


FOOD = "fdcId long, description string, publicationDate string, foodNutrients array<struct<amount double, derivationCode string, derivationDescription string, name string, number string, unitName string>>"


def _foods(spark, month: int, amounts: list[float | None], name: str | None = "Protein", unit: str | None = "G"):
    return spark.createDataFrame([(i, "f", f"2024-{month:02}-15", [(a, None, None, name, None, unit)]) for i, a in enumerate(amounts)], FOOD)


def within(values: list[float], found: float, share: float) -> bool:
    """Whether the rank of ``found`` among sorted values is off by at most one percent."""
    return bisect.bisect_left(values, found) <= (share + 0.01) * len(values) and bisect.bisect_right(values, found) >= (share - 0.01) * len(values)


def test_quantiles_of_merged_months_stay_within_their_error(spark):
    rng, months = random.Random(3), {}
    foods = None
    for month in range(1, 7):
        months[month] = [rng.lognormvariate(month / 10, 1) for _ in range(5_000)]
        part = _foods(spark, month, months[month])
        foods = part if foods is None else foods.unionByName(part)
    rows = fd.judge_months(fd.amount_sketches(fd.monthly_amounts(foods))).collect()
    for r in rows:
        own, history = sorted(months[r.month.month]), sorted(v for m in range(1, r.month.month) for v in months[m])
        assert (r.n, r.history_n) == (len(own), len(history)) and within(own, r.median_est, 0.5)
        assert history == [] or within(history, r.low_est, 0.05) and within(history, r.high_est, 0.95)
    assert len(rows) == 6 and all(r.passed for r in rows)


def test_a_month_in_another_unit_is_set_aside_until_it_is_loaded_again(spark):
    store, usual = TableStore(spark, run_label("amounts")), [float(v) for v in range(1, 50)]
    verdict = lambda rows: {r.month.month: r.passed for r in rows.collect()}
    gold = lambda table: {r.month.month: r["count"] for r in store.read(table).groupBy("month").count().collect()}
    assert verdict(fd.publish_amounts(store, _foods(spark, 1, [*usual, None, float("nan")]))) == {1: True}
    assert verdict(fd.publish_amounts(store, _foods(spark, 3, [1000 * v for v in usual]))) == {1: True, 3: False}
    assert gold(fd.AMOUNTS_GOLD) == {1: 49} and gold(fd.AMOUNTS_ASIDE) == {3: 49}
    assert verdict(fd.publish_amounts(store, _foods(spark, 3, usual))) == {1: True, 3: True}
    assert gold(fd.AMOUNTS_GOLD) == {1: 49, 3: 49} and gold(fd.AMOUNTS_ASIDE) == {}
    # an earlier month that comes late changes what later months are judged by
    assert verdict(fd.publish_amounts(store, _foods(spark, 2, [10_000.0] * 900))) == {1: True, 2: False, 3: False}
    assert gold(fd.AMOUNTS_GOLD) == {1: 49} and gold(fd.AMOUNTS_ASIDE) == {2: 900, 3: 49}


def test_amounts_without_a_unit_or_date_do_not_count(spark):
    foods = _foods(spark, 1, [1.0], unit=None).unionByName(_foods(spark, 1, [1.0, 2.0], name=None))
    rows = fd.publish_amounts(TableStore(spark, run_label("amounts")), foods).collect()
    assert [(r.nutrient, r.unit_name, r.n) for r in rows] == [(None, "G", 2)]
    assert fd.publish_amounts(TableStore(spark, run_label("amounts")), foods.limit(0)).collect() == []
