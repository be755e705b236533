"""Resolved accidents, street fallback, gate history and feed pages against reference SQL and made-up rows."""

from __future__ import annotations

import datetime as _dt
import json

import pytest

from velolake.plans import incident_history as hist
from velolake.plans import incident_history_sql as sql
from velolake.plans import incidents as inc
from velolake.sources.tables import TableStore

from oracle import assert_matches

CASES = [
    (hist.run_accidents_resolved_publish, sql.ACCIDENTS_RESOLVED),
    (hist.run_incident_geocode_fallback, sql.INCIDENT_GEOCODE_FALLBACK),
    (hist.run_incident_gate_history, sql.INCIDENT_GATE_HISTORY),
    (hist.run_call_pages_refresh, sql.CALL_PAGES_REFRESH),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, job, reference, folder):
    assert_matches(job(spark, f"{data_root}/{folder}"), reference, f"{data_root}/{folder}")


# -- made-up calls, addresses and feed pages (not real incidents) -------------------------
DAY = _dt.date(2024, 5, 1)


def _gazetteer(spark, rows):
    return spark.createDataFrame(rows, "address string, latitude double, longitude double")


def _calls(spark, rows):
    fields = [*inc.FEED_COLUMNS, "load_date"]
    return spark.createDataFrame([tuple({"load_date": DAY, **r}.get(f) for f in fields) for r in rows],
                                 ", ".join(f"{c} string" for c in inc.FEED_COLUMNS) + ", load_date date")


def test_unknown_block_takes_the_nearest_one_of_its_street(spark):
    known = _gazetteer(spark, [("100 Elm St Dallas, TX", 1.0, 1.0), ("500  elm st Dallas, TX", 5.0, 5.0), ("500 Elm St Dallas, TX", 4.0, 9.0)])
    calls = _calls(spark, [{"block": b, "location": s, "nature_of_call": "Accident", "incident_number": b}
                           for b, s in (("100", "Elm St"), ("300", "Elm St"), ("400", "Elm St"), ("9900", "Elm St"), ("100", "Oak St"), ("", "Elm St"))])
    got = {r.address.split(" Dallas")[0]: tuple(r)[1:] for r in hist.geocode_fallback(calls, known).collect()}
    assert got == {
        "100 Elm St": (1.0, 1.0, "exact", 0, 1),
        "300 Elm St": (1.0, 1.0, "street", 200, 1),
        "400 Elm St": (4.0, 9.0, "street", 100, 1),
        "9900 Elm St": (4.0, 9.0, "street", 9400, 1),
        "100 Oak St": (None, None, "none", None, 1),
        " Elm St": (None, None, "none", None, 1),
    }


def test_majority_settles_disagreeing_rows(spark):
    rows = [{"incident_number": "I-1", "nature_of_call": "Accident", "division": d, "unit_number": u} for d, u in (("West", "1"), ("East", "2"), ("East", "3"), (None, None))]
    rows += [{"incident_number": "I-2", "nature_of_call": n} for n in ("Minor Accident", "Major Accident")]
    got = {r.incident_number: r for r in hist.resolved_accidents(_calls(spark, rows + rows[:1] * 5), _gazetteer(spark, [])).collect()}
    assert (got["I-1"].division, got["I-1"].units, got["I-1"].conflicting, got["I-1"].address) == ("East", 3, True, None)
    assert (got["I-2"].nature_of_call, got["I-2"].division, got["I-2"].units) == ("Major Accident", None, 0)


def test_a_missing_page_holds_its_day_until_it_arrives(spark):
    def page(number, offset, status=200):
        body = json.dumps([{"incident_number": number, "nature_of_call": "Accident", "block": "100", "location": "Elm St"}])
        return (f"https://feed.example/resource/calls.json?day=2024-05-01&offset={offset}", status, body, _dt.datetime(2024, 5, 2))

    store, gazetteer = TableStore(spark, "call_pages_held"), _gazetteer(spark, [])
    schema = "url string, status int, body string, fetched_at timestamp"
    first = [page("I-1", 0), page("I-2", 1000, status=503)]
    for _ in range(2):
        report = hist.refresh_call_pages(store, spark.createDataFrame(first, schema), gazetteer).collect()
        assert [tuple(r) for r in report] == [(DAY, 2, 1, 1, 1, False)]
        assert not store.exists(inc.GOLD) or store.read(inc.GOLD).count() == 0
    report = hist.refresh_call_pages(store, spark.createDataFrame([*first, page("I-2", 1000)], schema), gazetteer).collect()
    assert [tuple(r) for r in report] == [(DAY, 2, 0, 2, 2, True)]
    assert store.read(inc.GOLD).count() == 2 and store.read(inc.SILVER).count() == 0
    assert store.read(hist.CALL_PAGES).where("reject_reason = 'status'").count() == 1


def test_a_retry_that_lands_alone_completes_its_day(spark):
    def page(number, offset, status=200, day="2024-05-01"):
        body = json.dumps([{"incident_number": number, "nature_of_call": "Accident", "block": "100", "location": "Elm St"}])
        return (f"https://feed.example/resource/calls.json?day={day}&offset={offset}", status, body, _dt.datetime(2024, 5, 2))

    store, gazetteer = TableStore(spark, "call_pages_retry"), _gazetteer(spark, [])
    land = lambda *pages: [tuple(r) for r in hist.refresh_call_pages(
        store, spark.createDataFrame(pages, "url string, status int, body string, fetched_at timestamp"), gazetteer).collect()]
    assert sorted(land(page("I-1", 0), page("I-2", 1000, status=503), page("I-9", 0, day="2024-05-02"))) == [(DAY, 2, 1, 1, 1, False), (_dt.date(2024, 5, 2), 1, 0, 1, 1, True)]
    for _ in range(2):  # the same retry twice changes nothing
        assert land(page("I-2", 1000)) == [(DAY, 2, 0, 2, 2, True)]
        assert sorted(r.incident_number for r in store.read(inc.GOLD).collect()) == ["I-1", "I-2", "I-9"]
