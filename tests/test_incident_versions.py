"""Validity intervals of incidents. Calls are made up for the tests."""

from __future__ import annotations

import datetime as _dt

import pytest

from velolake.plans import incident_versions as iv
from velolake.plans.incident_versions_sql import INCIDENT_VERSIONS
from velolake.plans.incidents import FEED_COLUMNS
from velolake.session import run_label
from velolake.sources.tables import TableStore

from oracle import assert_matches

DAY = lambda n: _dt.date(2024, 5, n)


def _calls(spark, rows):
    """Rows of (day, incident, division, unit)."""
    full = [tuple({"incident_number": i, "division": d, "unit_number": u, "load_date": DAY(day)}.get(c) for c in (*FEED_COLUMNS, "load_date")) for day, i, d, u in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", load_date date")


ROWS = {
    1: [(1, "A", "West", "1"), (1, "A", "West", "1"), (1, "A", "East", "2"), (1, "A", "East", "3"), (1, None, "West", "1")],
    3: [(3, "A", "East", "1"), (3, "B", None, "1")],
    4: [(4, "A", "West", "1"), (4, "B", None, "1"), (4, "B", None, "2")],
    6: [(6, "A", "East", "1"), (6, "B", "South", "1"), (6, "B", None, "2"), (6, "B", None, "3")],
}
VERSIONS = {
    ("A", DAY(1), DAY(4), "East"), ("A", DAY(4), DAY(6), "West"), ("A", DAY(6), None, "East"),
    ("B", DAY(3), DAY(6), None), ("B", DAY(6), None, "South"),
}


@pytest.mark.parametrize("order", [[1, 3, 4, 6], [6, 1, 4, 3, 4], [4, 6, 3, 1, 1]])
def test_days_may_come_late_or_twice(spark, order):
    store = TableStore(spark, run_label("versions"))
    for day in order:
        got = iv.publish_versions(store, _calls(spark, ROWS[day]))
    assert sorted((tuple(r)[:4] for r in got.collect()), key=str) == sorted(VERSIONS, key=str)
    assert {tuple(r)[:2] for r in iv.as_of(got, DAY(5)).collect()} == {("A", "West"), ("B", None)}
    assert iv.as_of(got, DAY(2)).count() == 1
    # a corrected day without one of its incidents takes that incident's versions along
    corrected = iv.publish_versions(store, _calls(spark, [(1, "C", "West", "1")]))
    assert {tuple(r)[:3] for r in corrected.where("incident_number IN ('A', 'C')").collect()} == {
        ("A", DAY(3), DAY(4)), ("A", DAY(4), DAY(6)), ("A", DAY(6), None), ("C", DAY(1), None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_match_reference_sql(spark, data_root, folder):
    assert_matches(iv.run_incident_versions_publish(spark, f"{data_root}/{folder}"), INCIDENT_VERSIONS, f"{data_root}/{folder}")
