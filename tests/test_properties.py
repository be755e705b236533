"""Property checks with generated inputs: call-time parsing and day replacement."""

from __future__ import annotations

import datetime as _dt
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velolake.functions.columns import call_time
from velolake.sources.tables import TableStore

times = st.datetimes(min_value=_dt.datetime(1990, 1, 1), max_value=_dt.datetime(2060, 12, 31)).map(
    lambda t: t.replace(microsecond=(t.microsecond // 1000) * 1000)
)


def _layouts(t: _dt.datetime) -> tuple[str, str]:
    iso = t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}"
    us = t.strftime("%m/%d/%Y %I:%M:%S %p")
    return iso, us


@settings(max_examples=30, deadline=None)
@given(st.lists(times, min_size=1, max_size=40))
def test_both_layouts_parse_to_the_written_wall_clock(spark, values):
    rows = []
    for t in values:
        iso, us = _layouts(t)
        rows += [(iso, t), (us, t.replace(microsecond=0))]
    df = spark.createDataFrame([(text,) for text, _ in rows], "t string")
    got = [r[0] for r in df.select(F.date_format(call_time("t"), "yyyy-MM-dd HH:mm:ss.SSS")).collect()]
    want = [w.strftime("%Y-%m-%d %H:%M:%S.") + f"{w.microsecond // 1000:03d}" for _, w in rows]
    assert got == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=25), min_size=1, max_size=40))
def test_other_text_never_fails_the_job(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(call_time("t")).collect()]
    for text, value in zip(texts, got):
        if value is not None:
            assert text[:2].isdigit()


day_writes = st.lists(
    st.tuples(st.integers(min_value=1, max_value=3), st.lists(st.integers(min_value=0, max_value=9), max_size=4)),
    min_size=1,
    max_size=5,
)


@settings(max_examples=8, deadline=None)
@given(day_writes)
def test_day_replacement_keeps_exactly_the_last_write(spark, writes):
    store = TableStore(spark, f"prop_{uuid.uuid4().hex[:8]}")
    expected: dict[_dt.date, list[int]] = {}
    for day_number, values in writes:
        day = _dt.date(2024, 1, day_number)
        rows = spark.createDataFrame([(v, day) for v in values], "v int, event_date date")
        store.replace_partition(rows, "history", "event_date", day)
        expected[day] = sorted(values)
    got: dict[_dt.date, list[int]] = {}
    for r in store.read("history").collect():
        got.setdefault(r["event_date"], []).append(r["v"])
    assert {d: sorted(v) for d, v in got.items()} == {d: v for d, v in expected.items() if v}
