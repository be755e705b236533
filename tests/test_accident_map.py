"""Zones and hot-spot scores against direct computations. All places are made up."""

from __future__ import annotations

import datetime as _dt
import math
import random

import pytest

from velolake.plans import accident_map as am
from velolake.plans import accident_map_sql as sql

from oracle import assert_matches, duck_rows

SILVER = "latitude double, longitude double, incident_number string, event_date date"
DAY = _dt.date(2024, 5, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    assert assert_matches(am.run_accident_hotspot_scores(spark, source), sql.ACCIDENT_HOTSPOT_SCORES, source) > 0
    zones = {tuple(r) for r in am.run_accident_zones(spark, source).collect()}
    assert zones == set(duck_rows(sql.ACCIDENT_ZONES, source)[1]) != set()


def plain_zones(places: dict[tuple, int], reach: float, per_thousand: int) -> set[tuple]:
    near = {p: [q for q in places if math.dist(p, q) <= reach] for p in places}
    total = sum(places.values())
    dense = {p for p in places if 1000 * sum(places[q] for q in near[p]) >= per_thousand * total}
    zones, left = [], set(dense)
    while left:
        zone, open_ends = set(), [left.pop()]
        while open_ends:
            place = open_ends.pop()
            zone.add(place)
            found = [q for q in near[place] if q in left]
            left.difference_update(found)
            open_ends += found
        zones.append(zone)
    size = lambda zone: sum(places[p] for p in zone)
    zones.sort(key=lambda zone: (-size(zone), min(zone)))
    return {(*p, places[p], k, size(zone)) for k, zone in enumerate(zones, 1) for p in zone}


@pytest.mark.parametrize("seed,per_thousand", [(1, 15), (2, 30), (3, 22)])
def test_zones_match_a_plain_density_clustering(spark, seed, per_thousand):
    rng = random.Random(seed)
    # a winding road, a cluster on both sides of the equator, and scattered places
    road = [(t / 40 - 3, math.sin(t / 12) - 5) for t in range(160)]
    places = road + [(rng.gauss(0, 0.3), rng.gauss(0, 0.3)) for _ in range(120)] + [(rng.uniform(-9, 9), rng.uniform(-9, 9)) for _ in range(60)]
    count = {(round(a, 3), round(b, 3)): rng.randint(1, 4) for a, b in places}
    rows = [(*place, f"{k}-{n}", DAY) for k, (place, times) in enumerate(count.items()) for n in range(times)]
    silver = spark.createDataFrame([*rows, *rows[:50], (1.0, 1.0, None, DAY), (None, 1.0, "x", DAY)], SILVER)
    got = {tuple(r) for r in am.accident_zones(silver, 0.2, per_thousand).collect()}
    assert got == plain_zones(count, 0.2, per_thousand) and len({r[3] for r in got}) > 1


def test_no_accidents_give_no_zones_and_no_scores(spark):
    silver = spark.createDataFrame([], SILVER)
    assert am.accident_zones(silver).collect() == []
    gazetteer = spark.createDataFrame([("a", 1.005, 1.005), ("b", 1.015, 1.005), ("c", None, 1.0)], "address string, latitude double, longitude double")
    assert {tuple(r)[2:] for r in am.hotspot_scores(silver, gazetteer).collect()} == {(0, 0, None)}
    assert am.hotspot_scores(silver, gazetteer.limit(0)).collect() == []
