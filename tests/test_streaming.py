"""Streams: late documents, restarts, and what a micro-batch touches and moves."""

from __future__ import annotations

import datetime as _dt
import json

import pytest

from velolake.plans import incidents as inc
from velolake.session import run_label, stream_checkpoint, warehouse_dir
from velolake.sources.tables import TableStore
from velolake.streaming import incremental
from velolake.streaming import keyed_forecasts as kf

URL = "https://api.example/gridpoints/X/{},1/forecast/hourly"
SCHEMA = "url string, status int, body string, fetched_at timestamp"


def _response(site: int, fetched_hour: int, temperature: int = 70, sky: tuple[str, ...] = ("Sunny", "Sunny")):
    """A made-up hourly forecast document, not a real service response."""
    periods = [
        {"number": i, "startTime": f"2024-03-10T{9 + i:02}:00:00-05:00", "endTime": f"2024-03-10T{10 + i:02}:00:00-05:00", "isDaytime": True,
         "temperature": temperature, "temperatureUnit": "F", "windSpeed": "5 mph", "windDirection": "S", "shortForecast": text}
        for i, text in enumerate(sky, 1)
    ]
    return URL.format(site), 200, json.dumps({"properties": {"periods": periods}}), _dt.datetime(2024, 3, 10, fetched_hour)


@pytest.fixture
def landing(spark):
    """Land responses as one file each and run a job over them, always from the same checkpoint."""
    label = run_label("stream_test")
    store, folder, checkpoint = TableStore(spark, label), f"{warehouse_dir(spark)}/landing/{label}", stream_checkpoint(spark, label)

    def land(job, *responses):
        for response in responses:
            spark.createDataFrame([response], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        schema = spark.createDataFrame([], SCHEMA).schema
        return sorted(tuple(r) for r in job(spark, folder, schema, store, checkpoint).collect())

    land.store = store
    return land


def test_late_older_document_never_replaces_newer(landing):
    temperatures = lambda rows: {(r[0], r[4]) for r in rows}
    first = landing(kf.forecast_stream, _response(1, 14, 70))
    assert len(first) == 2 and temperatures(first) == {(URL.format(1), 70)}
    assert landing(kf.forecast_stream, _response(1, 12, 50)) == first
    assert landing(kf.forecast_stream) == first  # nothing new landed
    both = landing(kf.forecast_stream, _response(2, 9, 40), _response(1, 15, 75))
    assert temperatures(both) == {(URL.format(1), 75), (URL.format(2), 40)}


def test_a_batch_writes_only_the_locations_it_changes(landing):
    landing(kf.forecast_stream, *(_response(site, 10) for site in range(5)))
    before = landing.store.read(kf.LATEST_DOCUMENTS).count()
    landing(kf.forecast_stream, _response(3, 11), _response(4, 9))
    rows = landing.store.read(kf.LATEST_DOCUMENTS)
    assert before == 5 and rows.count() == 6
    current = landing(kf.forecast_stream)
    kf.drop_old_versions(landing.store, kf.LATEST_DOCUMENTS, ["url"])
    assert landing.store.read(kf.LATEST_DOCUMENTS).count() == 5 and sorted(map(tuple, kf.latest_forecasts(landing.store).collect())) == current
    assert landing(kf.forecast_stream, _response(0, 20, 99)) != current


def test_late_documents_correct_the_alerts_around_them(landing):
    hour = lambda n: _dt.datetime(2024, 3, 10, n)
    wet, dry = ("Rain", "Sunny"), ("Sunny", "Sunny")
    alerts = lambda rows: [(fetched, rideable, before) for _, _, fetched, rideable, before in rows]
    assert landing(kf.ride_alerts, _response(1, 8, sky=dry)) == []
    assert alerts(landing(kf.ride_alerts, _response(1, 12, sky=wet))) == [(hour(12), False, hour(8))]
    # an older forecast lands late: the hour had turned wet before, so the first alert moves to it
    assert alerts(landing(kf.ride_alerts, _response(1, 10, sky=wet))) == [(hour(10), False, hour(8))]
    assert alerts(landing(kf.ride_alerts, _response(1, 11, sky=dry), _response(1, 11, sky=dry))) == [
        (hour(10), False, hour(8)), (hour(11), True, hour(10)), (hour(12), False, hour(11))]
    # the earliest forecast was dry too, but another document of the same fetch says wet: no hour was fit before 11
    assert alerts(landing(kf.ride_alerts, _response(1, 8, sky=wet))) == [(hour(11), True, hour(10)), (hour(12), False, hour(11))]


def test_a_day_is_rebuilt_without_moving_its_calls(spark):
    """Calls of one day landed in two batches; each is written again by the task that reads it."""
    store, day = TableStore(spark, run_label("rebuild_test")), _dt.date(2024, 3, 10)
    gazetteer = spark.createDataFrame([("1 Main St, Dallas, TX", 32.7, -96.8)], "address string, latitude double, longitude double")
    for batch in (0, 1):
        made_up = [(*(f"{name} {batch}" for name in inc.FEED_COLUMNS), day, batch)]
        calls = spark.createDataFrame(made_up, [*inc.FEED_COLUMNS, "load_date", "batch_id"])
        store.replace_partitions(calls, incremental.LANDED_CALLS, ["load_date", "batch_id"])
    for _ in range(2):  # a rebuilt day replaces its old rows
        incremental.refresh_days(store, gazetteer, [day])
        bronze = store.read(inc.BRONZE)
        assert sorted(row["incident_number"] for row in bronze.collect()) == ["incident_number 0", "incident_number 1"]
        assert len(bronze.inputFiles()) == 2
