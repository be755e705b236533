"""Incident pipeline: jobs against reference SQL, and the write/gate behaviour."""

from __future__ import annotations

import datetime as _dt
import os

import pytest
from pyspark.sql import functions as F

from velolake.operators.quality import GateFailed
from velolake.plans import incidents as inc
from velolake.plans import incidents_sql as sql
from velolake.sources.tables import TableStore

from oracle import assert_matches, duck_rows

ORACLE_CASES = [
    (inc.run_incidents_bronze_load, sql.INCIDENTS_BRONZE_FOR_BUSIEST_DAY),
    (inc.run_incidents_silver_build, sql.INCIDENTS_SILVER_FOR_BUSIEST_DAY),
    (inc.run_incidents_gold_publish, sql.INCIDENT_GATE_REPORT_FOR_BUSIEST_DAY),
    (inc.run_incidents_daily_refresh, sql.INCIDENT_GATE_REPORT_FOR_BUSIEST_DAY),
    (inc.run_incidents_backfill, sql.INCIDENTS_BACKFILL_REPORT),
    (inc.run_accidents_daily_by_division, sql.ACCIDENTS_DAILY_BY_DIVISION),
    (inc.run_incident_hotspots, sql.INCIDENT_HOTSPOTS),
    (inc.run_accident_hotspots_by_month, sql.ACCIDENT_HOTSPOTS_BY_MONTH),
    (inc.run_accident_rolling_week, sql.ACCIDENT_ROLLING_WEEK),
    (inc.run_geocode_match_rate, sql.GEOCODE_MATCH_RATE),
    (inc.run_incident_conflicts, sql.INCIDENT_CONFLICTS),
    (inc.run_incident_history_audit, sql.INCIDENT_HISTORY_AUDIT),
    (inc.run_geocode_misses, sql.GEOCODE_MISSES),
    (inc.run_incident_geocode, sql.INCIDENT_GEOCODE),
    (inc.run_gazetteer_conflicts, sql.GAZETTEER_CONFLICTS),
    (inc.run_late_calls, sql.LATE_CALLS),
    (inc.run_accidents_by_hour, sql.ACCIDENTS_BY_HOUR),
    (inc.run_units_per_incident, sql.UNITS_PER_INCIDENT),
    (inc.run_accident_share_by_division, sql.ACCIDENT_SHARE_BY_DIVISION),
    (inc.run_hot_locations_approx, sql.HOT_LOCATIONS_EXACT),
    (inc.run_repeat_accident_locations, sql.REPEAT_ACCIDENT_LOCATIONS),
]


@pytest.mark.parametrize("job,reference", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_job_matches_reference_sql(spark, medium_dir, job, reference):
    assert_matches(job(spark, medium_dir), reference, medium_dir)


@pytest.mark.parametrize("job,reference", ORACLE_CASES[:8], ids=[c[0].__name__ for c in ORACLE_CASES[:8]])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, reference):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables")
    assert_matches(job(spark, odd), reference, odd)


def test_distinct_incidents_estimate_within_bounds(spark, medium_dir):
    got = {
        (r["load_date"], r["division"]): (r["incidents_est"], r["calls"])
        for r in inc.run_distinct_incidents_approx(spark, medium_dir).collect()
    }
    _, exact = duck_rows(sql.DISTINCT_INCIDENTS_EXACT, medium_dir)
    assert len(got) == len(exact)
    for day, division, n, calls in exact:
        est, got_calls = got[(day, division)]
        assert got_calls == calls
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


# -- made-up calls for behaviour tests (not real incidents) ------------------------------
CALL_COLUMNS = [*inc.FEED_COLUMNS, "load_date"]
DAY = _dt.date(2024, 5, 1)


def _call(number, division, nature, block, location, unit, day=DAY):
    return (number, division, nature, "2", "2024-05-01T14:23:05.000", unit, block, location,
            "110", "1000", "Cleared", day)


def _calls(spark, rows):
    schema = ", ".join(f"{c} string" for c in inc.FEED_COLUMNS) + ", load_date date"
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def gazetteer(spark):
    return spark.createDataFrame(
        [("100 Elm St Dallas, TX", 32.78, -96.80), (" 100 ELM ST DALLAS, TX", 32.70, -96.90),
         ("900 Ash St Dallas, TX", None, -96.1)],
        "address string, latitude double, longitude double",
    )


def _fixture_calls(spark):
    return _calls(spark, [
        _call("I-1", "Central", "Minor Accident", "100", "Elm St", "U1"),
        _call("I-1", "Central", "Minor Accident", "100", "Elm St", "U2"),
        _call("I-2", "North", "Major Accident", None, "Oak St", "U3"),
        _call("I-3", "North", "Major Accident", "900", "Ash St", "U4"),
        _call("I-4", "South", "Burglary", "100", "Elm St", "U5"),
        _call("I-5", "South", "minor accident", "100", "Elm St", "U6"),
        _call("I-6", "South", None, "100", "Elm St", "U7"),
    ])


def test_daily_refresh_layers_and_rerun(spark, gazetteer):
    store = TableStore(spark, "incidents_behaviour")
    calls = _fixture_calls(spark)
    bronze = inc.load_bronze(store, calls, gazetteer, DAY)
    assert bronze.count() == 7
    silver = inc.build_silver(store, DAY)
    rows = {r["incident_number"]: r for r in silver.collect()}
    assert set(rows) == {"I-1", "I-2", "I-3"}
    # smallest latitude wins among several gazetteer matches
    assert (rows["I-1"]["latitude"], rows["I-1"]["longitude"]) == (32.70, -96.90)
    assert rows["I-2"]["address"] is None and rows["I-2"]["latitude"] is None
    assert rows["I-3"]["latitude"] is None
    report = inc.publish_day(store, DAY)
    assert report.passed
    assert store.read(inc.GOLD).count() == 3
    assert store.read(inc.SILVER).count() == 0
    # running the whole day again leaves gold as after one run
    inc.daily_refresh(store, calls, gazetteer, DAY)
    assert store.read(inc.GOLD).count() == 3
    assert store.read(inc.BRONZE).count() == 7


def test_gate_failure_names_rules_and_changes_nothing(spark, gazetteer):
    store = TableStore(spark, "incidents_gate_failure")
    good = _fixture_calls(spark)
    inc.daily_refresh(store, good, gazetteer, DAY)
    bad = _calls(spark, [
        _call("I-1", "Central", "Minor Accident", "100", "Elm St", "U1"),
        _call("I-1", "North", "Minor Accident", "100", "Elm St", "U2"),
        _call(None, "North", "Major Accident", "100", "Elm St", "U3"),
    ])
    with pytest.raises(GateFailed) as failed:
        inc.daily_refresh(store, bad, gazetteer, DAY)
    message = str(failed.value)
    assert "not_null(incident_number)" in message and "unique(incident_number)" in message
    assert store.read(inc.GOLD).count() == 3
    # the failed day stays in silver for a retry
    assert store.read(inc.SILVER).count() == 3


def test_day_without_accidents_fails_min_rows(spark, gazetteer):
    store = TableStore(spark, "incidents_empty_day")
    calls = _calls(spark, [_call("I-9", "South", "Burglary", "100", "Elm St", "U1")])
    with pytest.raises(GateFailed, match="min_rows"):
        inc.daily_refresh(store, calls, gazetteer, DAY)
    assert not store.exists(inc.GOLD)


def test_backfill_resumes_without_duplicates(spark, gazetteer):
    day2 = _dt.date(2024, 5, 2)
    calls = _fixture_calls(spark).unionByName(_calls(spark, [
        _call("I-7", "East", "Minor Accident", "100", "Elm St", "U1", day2),
        _call("I-7", "West", "Minor Accident", "100", "Elm St", "U2", day2),
    ]))
    store = TableStore(spark, "incidents_backfill_resume")
    # a first run that stopped after publishing day one
    inc.daily_refresh(store, calls, gazetteer, DAY)
    report = {r["event_date"]: r for r in inc.backfill(store, calls, gazetteer).collect()}
    assert report[DAY]["passed"] and report[DAY]["gold_rows"] == 3
    assert not report[day2]["passed"] and report[day2]["silver_rows"] == 2
    again = {r["event_date"]: tuple(r) for r in inc.backfill(store, calls, gazetteer).collect()}
    assert again == {d: tuple(r) for d, r in report.items()}
    gold = store.read(inc.GOLD)
    assert gold.count() == 3 and gold.where(F.col("event_date") == day2).count() == 0
    assert store.read(inc.SILVER).where(F.col("event_date") == day2).count() == 2
