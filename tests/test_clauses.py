"""Rules that ordinary data seldom touches, with rows written by hand (all invented)."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from velolake.functions.columns import comparison_text, to_instant, try_double
from velolake.plans.foods import energy_consistency, ingredient_terms
from velolake.plans.forecasts import PERIOD_CURRENT, merge_periods
from velolake.plans.incident_weather import accident_clusters
from velolake.plans.incidents import distinct_incidents_approx
from velolake.plans.produce import energy_check, kj_part
from velolake.session import run_label, session_setting
from velolake.sources.payloads import triage
from velolake.sources.tables import TableStore


def values(spark, texts, expression):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.v for r in rows.select("i", expression(F.col("t")).alias("v")).orderBy("i").collect()]


def test_only_plain_numbers_are_numbers(spark):
    assert values(spark, ["1.5", " -2 ", "1e3", ".5", "1d", "2f", "NaN", "-", "", None], try_double) == [1.5, -2.0, 1000.0, 0.5] + [None] * 6


def test_an_instant_needs_date_time_and_offset(spark):
    got = values(spark, ["2024-05-01T10:00:00-05:00", "2024-05-01T15:00:00Z", "10:00", "2024-05-01", "2024-05-01T10:00:00", "TBD", None], lambda c: to_instant(c).cast("long"))
    assert got == [1714575600, 1714575600] + [None] * 5


def test_addresses_lose_every_kind_of_outer_white_space(spark):
    assert values(spark, ["\t1 Elm St \n", "1  Elm St"], comparison_text) == ["1 ELM ST", "1  ELM ST"]


def test_terms_outside_nested_parentheses(spark):
    foods = spark.createDataFrame([(1, "FLOUR (WHEAT, IRON (FERROUS), NIACIN), SUGAR"), (2, "salt) , oil")], "fdc_id long, ingredients string")
    assert sorted((r.fdc_id, r.term) for r in ingredient_terms(foods).collect()) == [(1, "FLOUR"), (1, "SUGAR"), (2, "OIL"), (2, "SALT")]


def test_energy_without_kilocalories_does_not_stop_the_job(spark):
    rows = [(1, "Energy", "KCAL", 0.0), (1, "Energy", "kJ", 1.0), (2, "Energy", "KCAL", 100.0), (2, "Energy", "kJ", 418.4)]
    exploded = spark.createDataFrame(rows, "fdc_id long, nutrient string, unit_name string, amount double")
    assert [tuple(r) for r in energy_consistency(exploded).collect()] == [(1, 0.0, 1.0, None)]


def test_text_after_a_document_makes_it_unparsable(spark):
    url = "https://example.org/resource/calls.json?day=1&page=1"
    bodies = {"[{}]": None, "[{}] xyz": "unparsable", "[{": "unparsable", "": "unparsable", None: "unparsable", "[]": "empty", '[{"a":1,"a":2}]': None}
    rows = spark.createDataFrame([(url, 200, body) for body in bodies], "url string, status int, body string")
    assert {r.body: r.reject_reason for r in triage(rows).collect()} == bodies


@pytest.mark.parametrize("partition_by", [(), ("day",)])
@pytest.mark.parametrize("stop_at", [0, 1, 2, 3, None])
def test_a_stopped_replacement_leaves_old_or_new_rows(spark, monkeypatch, stop_at, partition_by):
    store = TableStore(spark, run_label("swap"))
    old, new = (spark.createDataFrame([(n, "d")], "n int, day string") for n in (1, 2))
    store.overwrite(old, "t", partition_by)
    steps, sql = iter(range(100)), type(spark).sql

    def stopping(self, text, *args, **kwargs):
        if text.startswith(("ALTER", "DROP")) and next(steps) == stop_at:
            raise KeyboardInterrupt
        return sql(self, text, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", stopping)
        try:
            store.overwrite(new, "t", partition_by)
        except KeyboardInterrupt:
            pass
    seen = [r.n for r in TableStore(spark, store.database).read("t").collect()]
    assert seen == ([2] if stop_at in (3, None) else [1])
    store.overwrite(new, "t", partition_by)
    assert [r.n for r in store.read("t").collect()] == [2]


def test_a_stopped_merge_is_finished_at_the_next_access(spark, monkeypatch):
    store = TableStore(spark, run_label("merge"))
    store.merge_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string"), "t", "part")
    grown = store.read("t").where("part = 'a'").selectExpr("n + 10 AS n", "part")

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "_insert", stopped)
        with pytest.raises(KeyboardInterrupt):
            store.merge_partitions(grown, "t", "part")
    assert sorted(r.n for r in TableStore(spark, store.database).read("t").collect()) == [2, 11]


def test_merging_a_day_leaves_the_files_of_other_days(spark):
    def period(day, fetched, temperature):
        at = _dt.datetime(2024, 5, day, 12)
        return ("u", at, at, temperature, None, None, _dt.datetime(2024, 4, fetched), 1)

    def periods(*rows):
        return spark.createDataFrame(rows, "url string, start_time timestamp, end_time timestamp, temperature int, wind_speed string, short_forecast string, uploaded_timestamp timestamp, number int")

    def files():
        return {r.start_day.day: r.file for r in store.read(PERIOD_CURRENT).select("start_day", F.input_file_name().alias("file")).collect()}

    store = TableStore(spark, run_label("periods"))
    merge_periods(store, periods(period(1, 1, 50), period(2, 1, 60)))
    before = files()
    merged = merge_periods(store, periods(period(2, 2, 70), period(3, 2, 80)))
    after = files()
    assert after[1] == before[1] and after[2] != before[2]
    assert sorted((r.start_time.day, r.temperature, r.revisions) for r in merged.collect()) == [(1, 50, 1), (2, 70, 2), (3, 80, 1)]


@pytest.mark.parametrize("repeated_keys", ["true", "false"])
def test_a_body_is_one_complete_json_value(spark, repeated_keys):
    whole = ['[{}]', ' {"a": 1}\n', '[{"a":1,"a":2}]']
    broken = ['[{}],0]', '[{}],1]', '[{}]]', '{"a":1} x', '{"a":1} {}', '{"a":1}, {}', "[1,", "", " ", None, "<html>", "[01]"]
    rows = spark.createDataFrame([("https://feed.example/other", 200, b, None) for b in whole + broken], "url string, status int, body string, fetched_at timestamp")
    with session_setting(spark, "spark.sql.variant.allowDuplicateKeys", repeated_keys):
        got = {r.body: r.reject_reason for r in triage(rows, keep_document=False).collect()}
    assert got == {b: None for b in whole} | {b: "unparsable" for b in broken}


def test_energy_needs_plain_numbers(spark):
    assert values(spark, ["52/218", "52/218d", "52/NaN", "52", "/7", None], kj_part) == [218.0, None, None, None, 7.0, None]
    rows = spark.createDataFrame([("fruit", "a", e) for e in ("52/217.6", "52/218d", "52/NaN", "52/90")], "kind string, name string, energy_kcal_kj string")
    assert {r.energy_kcal_kj: r.problem for r in energy_check(rows).collect()} == {"52/218d": "unreadable", "52/NaN": "unreadable", "52/90": "mismatch"}


def test_an_empty_incident_number_is_one_of_its_own(spark):
    rows = spark.createDataFrame([(None, "x", n) for n in ("", "A", "A", None)], "load_date date, division string, incident_number string")
    assert [(r.incidents_est, r.calls) for r in distinct_incidents_approx(rows).collect()] == [(2, 4)]


def test_no_located_accident_gives_no_cluster(spark):
    assert accident_clusters(spark.createDataFrame([], "latitude double, longitude double, incident_number string, event_date date")).collect() == []
