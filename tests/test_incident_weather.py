"""Accident clusters (checked as a fixed point of Lloyd's algorithm) and accidents by
forecast condition (checked on hand-built responses)."""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import functions as F

from velolake.operators.joins import nearest_sites
from velolake.plans import incident_weather as iw
from velolake.plans import incidents as inc
from velolake.plans import incidents_sql
from velolake.sources.payloads import triage

from oracle import duck_rows


def test_clusters_are_a_lloyd_fixed_point(spark, medium_dir):
    clusters = iw.run_accident_clusters(spark, medium_dir).orderBy("cluster").collect()
    assert [r["cluster"] for r in clusters] == list(range(12))
    centres = np.array([[r["center_lat"], r["center_lon"]] for r in clusters])
    _, rows = duck_rows(incidents_sql.ACCIDENT_POINTS, medium_dir)
    pts = np.array([[r[0], r[1]] for r in rows])
    w = np.array([r[2] for r in rows])
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d.argmin(axis=1)
    assert sum(r["points"] for r in clusters) == int(w.sum())
    for c, r in enumerate(clusters):
        members = own == c
        assert int(w[members].sum()) == r["points"]
        if members.any():
            mean = (pts[members] * w[members, None]).sum(axis=0) / w[members].sum()
            assert np.allclose(mean, centres[c], atol=1e-9)


def test_weather_condition_is_latest_fetch_before_call(spark):
    # made-up location document and hourly forecasts, not real service responses
    link = "https://api.example/gridpoints/X/1,1/forecast"
    points = (f"https://api.example/points/32.8,-96.8", 200,
              f'{{"properties": {{"forecast": "{link}"}}}}', _dt.datetime(2024, 5, 1, 0, 0))

    def hourly(fetched, condition):
        body = ('{"properties": {"periods": [{"number": 1, "startTime": "2024-05-01T09:00:00-05:00", '
                '"endTime": "2024-05-01T10:00:00-05:00", "temperature": 60, "shortForecast": "' + condition + '"}]}}')
        return (link + "/hourly", 200, body, fetched)

    responses = spark.createDataFrame(
        [points, hourly(_dt.datetime(2024, 5, 1, 12), "Rain"), hourly(_dt.datetime(2024, 5, 1, 13), "Sunny"),
         hourly(_dt.datetime(2024, 5, 1, 15), "Snow")],
        "url string, status int, body string, fetched_at timestamp",
    )
    schema = ", ".join(f"{c} string" for c in inc.FEED_COLUMNS) + ", address string, latitude double, longitude double, event_date date"
    call = ["I-1", "North", "Minor Accident", "2", "2024-05-01T09:30:00.000", "U1", "100", "Elm St",
            "1", "1", "Cleared", "100 Elm St Dallas, TX", 32.81, -96.79, _dt.date(2024, 5, 1)]
    late = list(call)
    late[0], late[4] = "I-2", "2024-05-01T11:30:00.000"
    bronze = spark.createDataFrame([tuple(call), tuple(late)], schema)
    got = {r["short_forecast"]: r["accidents"] for r in iw.accidents_by_weather(bronze, triage(responses)).collect()}
    # 09:30 CDT is 14:30 UTC: the 13:00 fetch is the latest before the call
    assert got == {"SUNNY": 1, None: 1}


def test_every_accident_incident_has_one_outcome(spark, medium_dir):
    rows = iw.run_accidents_by_weather(spark, medium_dir).collect()
    _, total = duck_rows(
        "SELECT count(*) FROM (SELECT DISTINCT load_date, incident_number FROM police_calls "
        "WHERE incident_number IS NOT NULL AND nature_of_call LIKE '%Accident%')", medium_dir
    )
    assert sum(r.accidents for r in rows) == total[0][0]
    assert all((r.short_forecast is not None) == (r.outcome == "forecast") for r in rows)


def test_grid_search_finds_the_exact_nearest_site(spark):
    rng = np.random.default_rng(5)
    pts = rng.uniform([32.5, -97.2], [33.1, -96.5], size=(400, 2))
    # clustered sites plus a few far away, so several grid levels are needed
    sites = np.vstack([rng.normal([32.8, -96.8], 0.05, size=(60, 2)), [[40.0, -80.0], [20.0, -100.0]]])
    got = {
        r["pid"]: r["sid"]
        for r in nearest_sites(
            spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(pts)], "pid long, lat double, lon double"),
            spark.createDataFrame([(j, float(a), float(b)) for j, (a, b) in enumerate(sites)], "sid long, s_lat double, s_lon double"),
            cell_degrees=0.005,
        ).collect()
    }
    d = ((pts[:, None, :] - sites[None, :, :]) ** 2).sum(axis=2)
    assert got == {i: int(d[i].argmin()) for i in range(len(pts))}


def test_nearest_location_matches_all_pairs(spark, medium_dir):
    from velolake.session import source_table
    from velolake.sources.payloads import triage as tri

    calls = inc.bronze_calls(source_table(spark, medium_dir, "police_calls"), source_table(spark, medium_dir, "gazetteer"))
    calls = calls.where("latitude is not null")
    locations = iw.forecast_locations(tri(source_table(spark, medium_dir, "api_responses")))
    found = {(r[0], r[1]): r[2] for r in iw.nearest_location(calls, locations).collect()}
    sites = [(r.hourly_url, r.loc_lat, r.loc_lon) for r in locations.collect()]
    nearest = {
        (lat, lon): min(((lat - a) ** 2 + (lon - b) ** 2, url) for url, a, b in sites)[1] for lat, lon in found
    }
    assert found == nearest and len(found) > 0


def test_centres_are_means_of_their_members_after_few_rounds(spark):
    rows = [(32 + (i * 37 % 101) / 100, -97 + (i * 53 % 89) / 100) for i in range(200)]
    silver = spark.createDataFrame(rows, "latitude double, longitude double").withColumn("incident_number", F.monotonically_increasing_id().cast("string"))
    silver = silver.withColumn(inc.DAY, F.lit("2024-05-01").cast("date"))
    clusters = iw.accident_clusters(silver, k=5, max_rounds=2).collect()
    total = sum(c.points for c in clusters)
    for axis, name in enumerate(("center_lat", "center_lon")):
        assert abs(sum(c[name] * c.points for c in clusters) / total - sum(r[axis] for r in rows) / len(rows)) < 1e-9
