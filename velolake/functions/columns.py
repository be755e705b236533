"""Column expressions used by the pipelines. All are native Spark expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text layouts of the call feed's date_time field, as Spark datetime patterns.
CALL_TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss.SSS", "MM/dd/yyyy hh:mm:ss a")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def build_address(block: ColumnOrName, street: ColumnOrName, city: str = "Dallas, TX") -> Column:
    """``"<block> <street> <city>"``; one missing part makes the whole address missing.

    ``concat`` is used on purpose: ``concat_ws`` would silently skip a NULL part.
    An empty block still yields text.
    """
    return F.concat(_col(block), F.lit(" "), _col(street), F.lit(f" {city}"))


def street_block(address: ColumnOrName) -> tuple[Column, Column]:
    """The street and the block number of an address; both NULL unless it starts with a number.

    White space is trimmed and made single, and letters are upper-cased. The street keeps the city.
    """
    plain = F.upper(F.trim(F.regexp_replace(_col(address), r"\s+", " ")))
    parts = r"^([0-9]{1,9}) (.*)$"
    return (
        F.when(plain.rlike(parts), F.regexp_extract(plain, parts, 2)),
        F.when(plain.rlike(parts), F.regexp_extract(plain, parts, 1)).cast("long"),
    )


def split_pair(c: ColumnOrName, sep: str = "/") -> tuple[Column, Column]:
    """The first and second parts of ``"a<sep>b"`` (NULL when a part is missing)."""
    parts = F.split(_col(c), re.escape(sep))
    return F.get(parts, 0), F.get(parts, 1)


def text_before(c: ColumnOrName, *delimiters: str) -> Column:
    """Text before the first delimiter, or all of it; applied per delimiter in order."""
    out = _col(c)
    for d in delimiters:
        out = F.substring_index(out, d, 1)
    return out


def comparison_text(c: ColumnOrName) -> Column:
    """Names and addresses as they are compared: without outer white space of any kind, upper-cased."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def upper_text(c: ColumnOrName) -> Column:
    return F.upper(_col(c))


def flag_text(c: ColumnOrName) -> Column:
    """Boolean -> ``"TRUE"`` / ``"FALSE"`` (NULL stays NULL)."""
    return F.upper(_col(c).cast("string"))


def to_double(c: ColumnOrName) -> Column:
    """Strict cast: bad text raises under ANSI mode."""
    return _col(c).cast("double")


def try_double(c: ColumnOrName) -> Column:
    """Tolerant cast: anything that is not written as a plain decimal number becomes NULL."""
    number = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
    return F.when(_col(c).rlike(number), _col(c)).try_cast("double")


def to_instant(c: ColumnOrName) -> Column:
    """ISO 8601 text with date, time and UTC offset -> instant; anything else gives NULL."""
    complete = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)\s*$"
    return F.when(_col(c).rlike(complete), _col(c)).try_cast("timestamp")


def map_values(c: ColumnOrName, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Multi-branch CASE over exact values."""
    out = None
    for key, value in mapping.items():
        out = (F.when(_col(c) == key, F.lit(value))) if out is None else out.when(
            _col(c) == key, F.lit(value)
        )
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def stamp_date(df: DataFrame, name: str, day: _dt.date | str | None = None) -> DataFrame:
    """Add the load date: a fixed day passed through the run, else today's date."""
    value = F.lit(_dt.date.fromisoformat(day) if isinstance(day, str) else day) if day else F.current_date()
    return df.withColumn(name, value.cast("date"))


def stamp_time(df: DataFrame, name: str, at: _dt.datetime | None = None) -> DataFrame:
    """Add the load instant: a fixed instant passed through the run, else now."""
    value = F.lit(at).cast("timestamp") if at else F.current_timestamp()
    return df.withColumn(name, value)


def call_time(c: ColumnOrName) -> Column:
    """The call's wall-clock time as written, from either feed layout (NULL otherwise).

    Built from the written fields as a zone-less timestamp, so the hour and the date
    never shift with the session time zone or a daylight-saving gap. Both layouts are
    fixed-width: one pattern test per layout, then the fields are read by position.
    """
    text = _col(c)
    iso = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$")
    us = text.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)$")

    def num(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    iso_ts = F.try_make_timestamp_ntz(
        num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2),
        F.substring(text, 18, 6).try_cast("decimal(8,3)"),
    )
    hour12 = num(12, 2)
    hour24 = F.when(
        (hour12 >= 1) & (hour12 <= 12),
        (hour12 % 12) + F.when(F.substring(text, 21, 2) == "PM", 12).otherwise(0),
    )
    us_ts = F.try_make_timestamp_ntz(
        num(7, 4), num(1, 2), num(4, 2), hour24, num(15, 2), num(18, 2).try_cast("decimal(8,3)"),
    )
    return F.when(iso, iso_ts).when(us, us_ts)


def wall_clock_instant(wall: ColumnOrName, zone: str) -> Column:
    """The instant at which a zone-less wall-clock time occurs in ``zone``."""
    w = _col(wall)
    return F.try_make_timestamp(
        F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.minute(w),
        F.date_format(w, "ss.SSSSSS").try_cast("decimal(8,6)"), F.lit(zone),
    )
