"""Forecast feed: jobs against reference SQL, the gate and the keyed merge."""

from __future__ import annotations

import datetime as _dt
import os

import pytest
from pyspark.sql import functions as F

from velolake.operators.quality import GateFailed
from velolake.plans import forecasts as fc
from velolake.plans import forecasts_sql as sql
from velolake.sources.payloads import accepted, triage
from velolake.sources.tables import TableStore

from oracle import assert_matches, duck_rows

ORACLE_CASES = [
    (fc.run_response_triage, sql.RESPONSE_TRIAGE),
    (fc.run_call_feed_parse, sql.CALL_FEED_PARSE),
    (fc.run_forecast_link_resolve, sql.FORECAST_LINK_RESOLVE),
    (fc.run_forecast_periods_bronze, sql.FORECAST_PERIODS_BRONZE),
    (fc.run_forecast_hourly_publish, sql.FORECAST_HOURLY_SNAPSHOT),
    (fc.run_forecast_weekly_publish, sql.FORECAST_WEEKLY_SNAPSHOT),
    (fc.run_forecast_gate_report, sql.FORECAST_GATE_REPORT),
    (fc.run_forecast_bronze_refresh, sql.FORECAST_REFRESH_SUMMARY),
    (fc.run_forecast_compare, sql.FORECAST_COMPARE),
    (fc.run_forecast_bias, sql.FORECAST_BIAS),
    (fc.run_forecast_daily_summary, sql.FORECAST_DAILY_SUMMARY),
    (fc.run_wet_hours_by_day, sql.WET_HOURS_BY_DAY),
    (fc.run_wind_speed_range, sql.WIND_SPEED_RANGE),
    (fc.run_ride_windows, sql.RIDE_WINDOWS),
    (fc.run_forecast_fetch_health, sql.FORECAST_FETCH_HEALTH),
    (fc.run_forecast_period_gaps, sql.FORECAST_PERIOD_GAPS),
    (fc.run_forecast_revisions, sql.FORECAST_REVISIONS),
    (fc.run_forecast_period_merge, sql.FORECAST_PERIOD_MERGE),
]
IDS = [c[0].__name__ for c in ORACLE_CASES]


@pytest.mark.parametrize("job,reference", ORACLE_CASES, ids=IDS)
def test_job_matches_reference_sql(spark, medium_dir, job, reference):
    assert_matches(job(spark, medium_dir), reference, medium_dir)


@pytest.mark.parametrize("job,reference", ORACLE_CASES, ids=IDS)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, reference):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables")
    assert_matches(job(spark, odd), reference, odd)


def test_temperature_quartiles_within_rank_bound(spark, medium_dir):
    got = {r["url"]: r for r in fc.run_temperature_quantiles_approx(spark, medium_dir).collect()}
    temps = duck_rows(
        sql.FORECAST_PERIODS_BRONZE.rstrip() + " WHERE false", medium_dir
    )  # schema sanity only
    assert temps[0][0] == "url"
    _, rows = duck_rows(
        "SELECT url, temperature FROM (" + sql.FORECAST_PERIODS_BRONZE + ") "
        "WHERE doc_kind = 'hourly' AND temperature IS NOT NULL",
        medium_dir,
    )
    by_url: dict[str, list[int]] = {}
    for url, t in rows:
        by_url.setdefault(url, []).append(t)
    assert set(by_url) == set(got)
    for url, values in by_url.items():
        values.sort()
        n = len(values)
        assert got[url]["n"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = got[url][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


# -- made-up landed responses for behaviour tests (not real forecasts) -----------------------
HOURLY_URL = "https://api.example/gridpoints/X/1,1/forecast/hourly"


def _period(n, start, end, temp=60, daytime=True):
    t = "null" if temp is None else str(temp)
    return (
        f'{{"number": {n}, "name": "", "startTime": "{start}", "endTime": "{end}", '
        f'"isDaytime": {"true" if daytime else "false"}, "temperature": {t}, '
        f'"temperatureUnit": "F", "windSpeed": "5 to 10 mph", "windDirection": "NW", '
        f'"shortForecast": "Clear", "detailedForecast": "", "extra": "ignored"}}'
    )


def _doc(*periods):
    return '{"properties": {"periods": [' + ", ".join(periods) + "]}}"


def _responses(spark, rows):
    return spark.createDataFrame(rows, "url string, status int, body string, fetched_at timestamp")


def test_hourly_snapshot_types_and_daylight_saving(spark):
    body = _doc(
        _period(1, "2024-03-10T01:00:00-06:00", "2024-03-10T03:00:00-05:00", 48, False),
        _period(2, "2024-03-10T09:00:00-05:00", "2024-03-10T10:00:00-05:00", 61),
    )
    at = _dt.datetime(2024, 3, 10, 6, 5)
    responses = _responses(spark, [(HOURLY_URL, 200, body, at), (HOURLY_URL, 200, body, at)])
    rows = fc.hourly_snapshot(fc.triage(responses)).orderBy("start_time").collect()
    assert len(rows) == 2  # the twice-landed document counts once
    first = rows[0]
    assert first["is_daytime"] == "FALSE" and first["wind_speed"] == "5 TO 10 MPH"
    assert first["short_forecast"] == "CLEAR"
    # 01:00 at -06:00 is 07:00 UTC; 03:00 at -05:00 is 08:00 UTC
    spark_utc = spark.createDataFrame([(first["start_time"], first["end_time"])], "s timestamp, e timestamp")
    utc = spark_utc.select(F.date_format("s", "HH:mm").alias("s"), F.date_format("e", "HH:mm").alias("e")).first()
    assert (utc["s"], utc["e"]) == ("07:00", "08:00")


def test_triage_reasons(spark):
    rows = [
        (HOURLY_URL, 500, '{"title": "Unexpected Problem"}', _dt.datetime(2024, 1, 1)),
        (HOURLY_URL, 200, '{"properties": {"periods": [{"number": 1', _dt.datetime(2024, 1, 2)),
        (HOURLY_URL, 200, None, _dt.datetime(2024, 1, 3)),
        (HOURLY_URL, 200, '{"properties": {"periods": []}}', _dt.datetime(2024, 1, 4)),
        ("https://api.example/points/1,2", 200, '{"properties": {}}', _dt.datetime(2024, 1, 5)),
        ("https://city.example/resource/calls.json?day=1", 200, "[]", _dt.datetime(2024, 1, 6)),
        (HOURLY_URL, 200, _doc(_period(1, "a", "b")), _dt.datetime(2024, 1, 7)),
    ]
    got = [r["reject_reason"] for r in fc.response_triage(_responses(spark, rows)).orderBy("fetched_at").collect()]
    assert got == ["status", "unparsable", "unparsable", "empty", "missing_link", "empty", None]


def test_failed_gate_keeps_old_gold(spark):
    store = TableStore(spark, "forecast_gate")
    good = _doc(
        _period(1, "2024-03-10T09:00:00-05:00", "2024-03-10T10:00:00-05:00"),
        _period(2, "2024-03-10T10:00:00-05:00", "2024-03-10T11:00:00-05:00"),
    )
    first = _responses(spark, [(HOURLY_URL, 200, good, _dt.datetime(2024, 3, 10, 14))])
    fc.publish_snapshot(store, fc.hourly_snapshot(fc.triage(first)), fc.HOURLY_SILVER, fc.HOURLY_GOLD, fc.HOURLY_RULES)
    assert store.read(fc.HOURLY_GOLD).count() == 2
    bad = _doc(_period(1, "TBD", "2024-03-11T10:00:00-05:00", None))
    second = _responses(spark, [(HOURLY_URL, 200, bad, _dt.datetime(2024, 3, 11, 14))])
    with pytest.raises(GateFailed) as failed:
        fc.publish_snapshot(store, fc.hourly_snapshot(fc.triage(second)), fc.HOURLY_SILVER, fc.HOURLY_GOLD, fc.HOURLY_RULES)
    message = str(failed.value)
    assert "min_rows" in message and "not_null(start_time)" in message and "not_null(temperature)" in message
    assert store.read(fc.HOURLY_GOLD).count() == 2


def test_merge_is_order_independent_and_idempotent(spark):
    def batch(at, temp):
        body = _doc(_period(1, "2024-03-10T09:00:00-05:00", "2024-03-10T10:00:00-05:00", temp))
        return fc.all_hourly_periods(fc.triage(_responses(spark, [(HOURLY_URL, 200, body, at)])))

    old, new = batch(_dt.datetime(2024, 3, 9), 50), batch(_dt.datetime(2024, 3, 10), 70)
    forward = TableStore(spark, "merge_forward")
    fc.merge_periods(forward, old)
    fc.merge_periods(forward, new)
    backward = TableStore(spark, "merge_backward")
    fc.merge_periods(backward, new)
    result = fc.merge_periods(backward, old)
    result = fc.merge_periods(backward, old)  # re-running a batch changes nothing
    a = [tuple(r) for r in fc.merge_periods(forward, new).collect()]
    b = [tuple(r) for r in result.collect()]
    assert a == b and len(a) == 1
    assert a[0][3] == 70 and a[0][-1] == 2


def test_ride_window_joins_touching_periods_and_ends_at_gaps(spark):
    # made-up forecast periods
    def period(start, end, temperature=60, wind="5 MPH", sky="SUNNY", day="TRUE"):
        return ("u", _dt.datetime(2024, 5, 1, start), _dt.datetime(2024, 5, 1, end), day, temperature, wind, sky)

    rows = [period(8, 12, 50), period(9, 10, 70), period(12, 13), period(14, 15, None), period(15, 16, wind="10 TO 15 MPH"),
            period(16, 17, sky="LIGHT RAIN"), period(17, 18, sky=None), period(18, 19, day=None), period(20, 20)]
    hourly = spark.createDataFrame(rows, "url string, start_time timestamp, end_time timestamp, is_daytime string, temperature int, wind_speed string, short_forecast string")
    got = [(r.window_start.hour, r.window_end.hour, r.hours, r.min_temp, r.max_temp) for r in fc.ride_windows(hourly).orderBy("window_start").collect()]
    assert got == [(8, 13, 5.0, 50, 70), (14, 15, 1.0, None, None)]


def test_a_response_is_parsed_once(spark):
    made_up = [("https://api.example/gridpoints/X/1,1/forecast/hourly", 200, '{"properties": {"periods": [{"number": 1}]}}', None)]
    responses = spark.createDataFrame(made_up, "url string, status int, body string, fetched_at timestamp")
    periods = fc.period_rows(accepted(triage(responses), "hourly"))
    assert [row["number"] for row in periods.collect()] == [1]
    assert periods._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
