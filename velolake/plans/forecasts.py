"""Weather-service responses -> hourly and twelve-hour forecast snapshots.

A run takes every landed response at once:

1. triage         every response gets a kind and a reject reason; rejected rows are kept.
2. link follow    location documents name their twelve-hour forecast; the hourly feed is
                  the same link plus ``/hourly``.
3. bronze         every period of every accepted forecast document, typed as declared,
                  stamped with its fetch time.
4. silver / gold  per location, the latest accepted document's periods, typed and
                  upper-cased; gold is replaced only when the snapshot passes its gate.

Each "latest document" choice is one partial aggregate per url (``max(struct(fetched_at,
body))``), so a url with many fetches is reduced on the executors; a document landed
twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.functions.columns import flag_text, stamp_time, to_instant, upper_text
from velolake.operators.publish import promote
from velolake.operators.quality import GateFailed, GateReport, Rules, evaluate
from velolake.operators.transforms import derive_columns
from velolake.session import checkpoint_dir, run_label, source_table
from velolake.sources.payloads import (
    CALL_FIELDS,
    PERIOD_FIELDS,
    accepted,
    json_envelope,
    json_records,
    text_field,
    triage,
    with_documents,
)
from velolake.sources.tables import TableStore

HOURLY_COLUMNS = (
    "url",
    "start_time",
    "end_time",
    "is_daytime",
    "temperature",
    "temperature_unit",
    "wind_speed",
    "wind_direction",
    "short_forecast",
    "uploaded_timestamp",
)
WEEKLY_COLUMNS = (
    "url",
    "name",
    "start_time",
    "end_time",
    "is_daytime",
    "temperature",
    "temperature_unit",
    "wind_speed",
    "wind_direction",
    "short_forecast",
    "detailed_forecast",
)

# Every named column is required and must be complete; a snapshot needs two periods.
HOURLY_RULES = Rules(required=HOURLY_COLUMNS[1:], min_rows=2, not_null=HOURLY_COLUMNS[1:])
WEEKLY_RULES = Rules(required=WEEKLY_COLUMNS[1:], min_rows=2, not_null=WEEKLY_COLUMNS[1:])

TRIAGE_TABLE = "forecast_responses_triaged"
PERIODS_BRONZE = "forecast_periods_bronze"
HOURLY_SILVER, HOURLY_GOLD = "forecast_hourly_silver", "forecast_hourly_gold"
WEEKLY_SILVER, WEEKLY_GOLD = "forecast_weekly_silver", "forecast_weekly_gold"

# Words in a short forecast that mark an hour as wet.
WET_WORDS = ("RAIN", "THUNDERSTORM", "DRIZZLE", "SNOW", "FREEZING")
WINDY_MPH = 15


# ---------------------------------------------------------------------------------------
# triage, links and parsing
# ---------------------------------------------------------------------------------------
def response_triage(responses: DataFrame) -> DataFrame:
    """One row per landed response: url, fetched_at, status, kind, reject_reason."""
    return triage(responses, keep_document=False).select(
        "url", "fetched_at", "status", "kind", "reject_reason"
    )


def call_feed_rows(responses: DataFrame) -> DataFrame:
    """Accepted call-feed pages -> one text row per call object, with url and fetched_at."""
    pages = accepted(triage(responses), "calls")
    return json_records(pages, CALL_FIELDS, keep=("url", "fetched_at"))


def _link_key(kind: Column, url: Column) -> Column:
    # an hourly document answers the link it extends with "/hourly"
    return F.when(kind == "hourly", F.regexp_replace(url, "/hourly$", "")).otherwise(url)


def link_resolve(triaged: DataFrame) -> DataFrame:
    """Each distinct (location document, forecast link) with the landed forecast and hourly
    documents it names; a link without any gives one row of NULLs."""
    links = (
        accepted(triaged, "points")
        .select(
            F.col("url").alias("points_url"),
            text_field(F.col("doc"), "$.properties.forecast").alias("link"),
        )
        .distinct()
    )
    docs = accepted(triaged, "forecast", "hourly").select(
        F.col("kind").alias("doc_kind"),
        F.col("url").alias("doc_url"),
        "fetched_at",
        _link_key(F.col("kind"), F.col("url")).alias("link_key"),
    )
    return links.join(docs, links["link"] == docs["link_key"], "left").select(
        "points_url", "link", "doc_kind", "doc_url", "fetched_at"
    )


def period_rows(docs: DataFrame) -> DataFrame:
    """Every element of ``properties.periods`` of each document, typed as declared."""
    staged = docs.select(
        "url", F.col("kind").alias("doc_kind"), F.col("fetched_at").alias("uploaded_timestamp"), "doc"
    )
    return json_envelope(
        staged, "$.properties.periods", PERIOD_FIELDS, keep=("url", "doc_kind", "uploaded_timestamp")
    )


def latest_documents(docs: DataFrame) -> DataFrame:
    """Per url, the document with the greatest fetched_at (identical re-landings collapse)."""
    latest = docs.groupBy("url", "kind").agg(
        F.max(F.struct("fetched_at", "body")).alias("pick")
    )
    return with_documents(latest, F.col("pick.body")).select("url", "kind", F.col("pick.fetched_at").alias("fetched_at"), "doc")


def typed_periods(periods: DataFrame) -> DataFrame:
    """Cast times to instants (honouring the written offset) and normalise the text fields.

    Keeps ``number`` and the raw ``startTime`` text for callers that need the local day.
    """
    return periods.select(
        "url",
        F.col("name"),
        to_instant("startTime").alias("start_time"),
        to_instant("endTime").alias("end_time"),
        flag_text("isDaytime").alias("is_daytime"),
        "temperature",
        F.col("temperatureUnit").alias("temperature_unit"),
        upper_text("windSpeed").alias("wind_speed"),
        F.col("windDirection").alias("wind_direction"),
        upper_text("shortForecast").alias("short_forecast"),
        upper_text("detailedForecast").alias("detailed_forecast"),
        "uploaded_timestamp",
        "number",
        "startTime",
    )


def hourly_rows(triaged: DataFrame) -> DataFrame:
    """Typed periods of the latest accepted hourly document per hourly url."""
    latest = latest_documents(accepted(triaged, "hourly").select("url", "kind", "fetched_at", "body"))
    return typed_periods(period_rows(latest))


def weekly_rows(triaged: DataFrame) -> DataFrame:
    """Typed periods of the latest accepted twelve-hour document per linked forecast url."""
    reached = link_resolve(triaged).where(F.col("doc_kind") == "forecast").select(
        F.col("doc_url").alias("url")
    ).distinct()
    docs = accepted(triaged, "forecast").join(reached, "url", "left_semi")
    latest = latest_documents(docs.select("url", "kind", "fetched_at", "body"))
    return derive_columns(typed_periods(period_rows(latest)), {"name": upper_text("name")})


def hourly_snapshot(triaged: DataFrame) -> DataFrame:
    return hourly_rows(triaged).select(*HOURLY_COLUMNS)


def weekly_snapshot(triaged: DataFrame) -> DataFrame:
    return weekly_rows(triaged).select(*WEEKLY_COLUMNS)


# ---------------------------------------------------------------------------------------
# writes
# ---------------------------------------------------------------------------------------
def publish_snapshot(store: TableStore, rows: DataFrame, silver: str, gold: str, rules: Rules) -> GateReport:
    """Write silver, gate the written rows, and replace gold only if every rule passes."""
    store.overwrite(rows, silver)
    return promote(store, silver, gold, rules)


def forecast_refresh(store: TableStore, responses: DataFrame) -> DataFrame:
    """The whole forecast run; returns responses and parsed periods per (kind, outcome).

    Triage is written once, with the time of the run, and every later step reads the written table, so each
    response is parsed a bounded number of times. A snapshot whose gate fails leaves its
    gold table as it was; the other snapshot is still published.
    """
    store.overwrite(stamp_time(triage(responses).drop("doc"), "judged_at"), TRIAGE_TABLE)
    triaged = with_documents(store.read(TRIAGE_TABLE), F.col("body"))
    docs = accepted(triaged, "forecast", "hourly")
    store.overwrite(period_rows(docs), PERIODS_BRONZE)
    for rows, silver, gold, rules in (
        (hourly_snapshot(triaged), HOURLY_SILVER, HOURLY_GOLD, HOURLY_RULES),
        (weekly_snapshot(triaged), WEEKLY_SILVER, WEEKLY_GOLD, WEEKLY_RULES),
    ):
        try:
            publish_snapshot(store, rows, silver, gold, rules)
        except GateFailed:
            pass
    return triage_summary(store.read(TRIAGE_TABLE), store.read(PERIODS_BRONZE))


def triage_summary(triaged: DataFrame, periods: DataFrame) -> DataFrame:
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    counts = triaged.groupBy("kind", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("responses"))
    parsed = periods.groupBy(F.col("doc_kind").alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(parsed, "kind", "left").select(
        "kind",
        "outcome",
        "responses",
        F.when(
            (F.col("outcome") == "accepted") & F.col("kind").isin("forecast", "hourly"),
            F.coalesce("n", F.lit(0)),
        )
        .otherwise(0)
        .cast("long")
        .alias("periods"),
    )


def gate_report(hourly: DataFrame, weekly: DataFrame) -> DataFrame:
    """The rules of both snapshots as rows, evaluated with one aggregate per table."""
    spark = hourly.sparkSession
    rows = []
    for name, df, rules in (("hourly", hourly, HOURLY_RULES), ("weekly", weekly, WEEKLY_RULES)):
        rows += [(name, *r) for r in evaluate(df, rules).rows]
    return spark.createDataFrame(
        rows, "snapshot string, rule string, subject string, observed bigint, passed boolean"
    )


# ---------------------------------------------------------------------------------------
# reports
# ---------------------------------------------------------------------------------------
def local_day(start_text: Column) -> Column:
    """The calendar date as written in an ISO 8601 time with offset (its local day)."""
    return F.when(
        start_text.rlike(r"^\d{4}-\d{2}-\d{2}"), F.substring(start_text, 1, 10).try_cast("date")
    )


def forecast_compare(weekly: DataFrame, hourly: DataFrame) -> DataFrame:
    """Each twelve-hour period beside the hourly temperatures that start inside it.

    An equi-join on the location's hourly url with a range condition: each location
    contributes at most (weekly periods x hourly periods) of its latest documents.
    """
    w = weekly.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).select(
        "url", "name", "start_time", "end_time", "temperature",
        F.concat(F.col("url"), F.lit("/hourly")).alias("hourly_url"),
        F.monotonically_increasing_id().alias("_row"),
    )
    h = hourly.where(F.col("temperature").isNotNull() & F.col("start_time").isNotNull()).select(
        F.col("url").alias("h_url"), F.col("start_time").alias("h_start"), F.col("temperature").alias("h_temp")
    )
    joined = w.join(
        h,
        (w["hourly_url"] == h["h_url"]) & (h["h_start"] >= w["start_time"]) & (h["h_start"] < w["end_time"]),
        "left",
    )
    return joined.groupBy("_row", "url", "name", "start_time", "end_time", "temperature").agg(
        F.min("h_temp").alias("hourly_min"),
        F.max("h_temp").alias("hourly_max"),
        F.avg("h_temp").alias("hourly_mean"),
        F.count("h_temp").alias("hours"),
    ).drop("_row")


def forecast_bias(compared: DataFrame) -> DataFrame:
    """Per location, how the twelve-hour temperature compares with the hourly forecasts
    inside each period: periods compared, mean and mean absolute difference."""
    rows = compared.where((F.col("hours") > 0) & F.col("temperature").isNotNull())
    diff = F.col("temperature") - F.col("hourly_mean")
    return rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("periods"),
        F.avg(diff).alias("mean_bias"),
        F.avg(F.abs(diff)).alias("mean_abs_bias"),
    )


def daily_summary(hourly: DataFrame) -> DataFrame:
    """Per location and local day: periods, temperature range and mean, daylight hours."""
    rows = hourly.where(F.col("start_time").isNotNull()).withColumn("local_day", local_day(F.col("startTime")))
    return rows.groupBy("url", "local_day").agg(
        F.count(F.lit(1)).alias("periods"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("mean_temp"),
        F.count_if(F.col("is_daytime") == "TRUE").alias("daytime_hours"),
    )


def is_wet(short_forecast: Column, words=WET_WORDS) -> Column:
    """Whether a short forecast mentions precipitation; NULL for a NULL text."""
    text = F.upper(short_forecast)
    wet = F.lit(False)
    for w in words:
        wet = wet | text.contains(w)
    return wet


def wet_hours(hourly: DataFrame, words=WET_WORDS) -> DataFrame:
    """Per location and local day, hours whose short forecast mentions precipitation."""
    wet = is_wet(F.col("short_forecast"), words)
    rows = hourly.where(F.col("start_time").isNotNull() & F.coalesce(wet, F.lit(False)))
    return rows.groupBy("url", local_day(F.col("startTime")).alias("local_day")).agg(
        F.count(F.lit(1)).alias("wet_hours"), F.min("start_time").alias("first_wet")
    )


def high_wind(wind_speed: Column) -> Column:
    """The upper speed of ``N MPH`` or ``N TO M MPH``; NULL for any other text."""
    single = r"(?i)^(\d+) MPH$"
    span = r"(?i)^(\d+) TO (\d+) MPH$"
    return F.when(wind_speed.rlike(single), F.regexp_extract(wind_speed, single, 1).try_cast("int")).when(
        wind_speed.rlike(span), F.regexp_extract(wind_speed, span, 2).try_cast("int")
    )


def wind_range(hourly: DataFrame) -> DataFrame:
    """Summarise parsed wind speeds and windy hours per location."""
    rows = hourly.select("url", high_wind(F.col("wind_speed")).alias("high"))
    return rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count("high").alias("parsed"),
        F.max("high").alias("max_high"),
        F.count_if(F.col("high") >= WINDY_MPH).alias("windy_hours"),
    )


def is_rideable(calm_mph: int = WINDY_MPH) -> Column:
    """Whether an hourly period is dry, calm daylight; false or NULL if one of them isn't known."""
    calm = high_wind(F.col("wind_speed")) < calm_mph
    return (F.col("is_daytime") == "TRUE") & ~is_wet(F.col("short_forecast")) & calm


def ride_windows(hourly: DataFrame, calm_mph: int = WINDY_MPH) -> DataFrame:
    """Per location, the unbroken stretches of dry, calm daylight, with their temperature range.

    Periods that touch or overlap form one stretch: a new one starts where a period begins after
    every earlier one has ended. Times are instants, so a clock change does not split a stretch.
    """
    rideable = hourly.where((F.col("start_time") < F.col("end_time")) & is_rideable(calm_mph))
    in_time = Window.partitionBy("url").orderBy("start_time", "end_time")
    ended = F.max("end_time").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = rideable.withColumn("starts", F.coalesce(F.col("start_time") > ended, F.lit(True)).cast("int"))
    numbered = starts.withColumn("stretch", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    length = F.unix_micros(F.max("end_time")) - F.unix_micros(F.min("start_time"))
    return numbered.groupBy("url", "stretch").agg(
        F.min("start_time").alias("window_start"),
        F.max("end_time").alias("window_end"),
        (length / 3.6e9).alias("hours"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    ).drop("stretch")


def fetch_health(triaged: DataFrame) -> DataFrame:
    """Per forecast url: fetches, outcomes, last accepted fetch, longest accepted gap."""
    rows = triaged.where(F.col("kind").isin("forecast", "hourly"))
    counts = rows.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(F.col("reject_reason") == "status").alias("bad_status"),
        F.count_if(F.col("reject_reason") == "unparsable").alias("unparsable"),
        F.count_if(F.col("reject_reason") == "empty").alias("empty"),
        F.max(F.when(F.col("reject_reason").isNull(), F.col("fetched_at"))).alias("last_accepted"),
    )
    times = rows.where(F.col("reject_reason").isNull()).select("url", "fetched_at").distinct()
    prev = F.lag("fetched_at").over(Window.partitionBy("url").orderBy("fetched_at"))
    gaps = (
        times.select("url", ((F.unix_micros("fetched_at") - F.unix_micros(prev)) / 3.6e9).alias("gap"))
        .groupBy("url")
        .agg(F.max("gap").alias("max_gap_hours"))
    )
    return counts.join(gaps, "url", "left")


def period_gaps(triaged: DataFrame) -> DataFrame:
    """Documents whose periods overlap, leave gaps, or carry unreadable times."""
    docs = with_documents(accepted(triaged, "forecast", "hourly").groupBy("url", "fetched_at").agg(F.max("body").alias("body")), F.col("body"))
    items = docs.select(
        "url", "fetched_at",
        F.posexplode(F.try_variant_get(F.col("doc"), "$.properties.periods", "array<variant>")).alias("pos", "item"),
    )
    from velolake.sources.payloads import typed_field

    periods = items.select(
        "url", "fetched_at", "pos",
        typed_field(F.col("item"), "$['number']", "int").alias("number"),
        to_instant(typed_field(F.col("item"), "$['startTime']", "string")).alias("s"),
        to_instant(typed_field(F.col("item"), "$['endTime']", "string")).alias("e"),
    )
    order = Window.partitionBy("url", "fetched_at").orderBy(F.col("number").asc_nulls_last(), "pos")
    ok = F.col("s").isNotNull() & F.col("e").isNotNull()
    paired = periods.select(
        "url", "fetched_at", "s", "e", ok.alias("ok"),
        F.lag("e").over(order).alias("prev_e"),
        F.lag(ok).over(order).alias("prev_ok"),
    )
    both = F.col("ok") & F.coalesce(F.col("prev_ok"), F.lit(False))
    summary = paired.groupBy("url", "fetched_at").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_if(~F.col("ok")).alias("bad_times"),
        F.count_if(both & (F.col("s") > F.col("prev_e"))).alias("gaps"),
        F.count_if(both & (F.col("s") < F.col("prev_e"))).alias("overlaps"),
    )
    return summary.where((F.col("bad_times") + F.col("gaps") + F.col("overlaps")) > 0)


def all_hourly_periods(triaged: DataFrame) -> DataFrame:
    """Typed periods of every accepted hourly document (every fetch; a re-landed
    identical document counts once)."""
    docs = accepted(triaged, "hourly").select("url", "kind", "fetched_at", "body", "doc").dropDuplicates(
        ["url", "fetched_at", "body"]
    )
    return typed_periods(period_rows(docs))


def revisions(triaged: DataFrame) -> DataFrame:
    """How forecast temperatures for one location and hour change between fetches."""
    rows = all_hourly_periods(triaged).where(
        F.col("start_time").isNotNull() & F.col("temperature").isNotNull()
    )
    per_fetch = rows.groupBy("url", "start_time", "uploaded_timestamp").agg(
        F.min(F.struct(F.coalesce("number", F.lit(2**31 - 1)), "temperature")).alias("pick")
    ).select("url", "start_time", F.col("uploaded_timestamp").alias("fetched_at"), F.col("pick.temperature").alias("t"))
    w = Window.partitionBy("url", "start_time").orderBy("fetched_at")
    stepped = per_fetch.withColumn("change", F.abs(F.col("t") - F.lag("t").over(w)))
    out = stepped.groupBy("url", "start_time").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min_by("t", "fetched_at").alias("first_temp"),
        F.max_by("t", "fetched_at").alias("last_temp"),
        F.max("change").cast("int").alias("max_change"),
        F.min("fetched_at").alias("first_fetch"),
    )
    lead = F.floor((F.unix_micros("start_time") - F.unix_micros("first_fetch")) / 3.6e9).cast("long")
    return out.where(F.col("fetches") >= 2).select(
        "url", "start_time", "fetches", "first_temp", "last_temp", "max_change", lead.alias("lead_hours_first")
    )


def temperature_quantiles(triaged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate temperature quartiles per location over every fetched hourly period.

    ``percentile_approx`` keeps a mergeable sketch per task; rank error is about
    ``n / accuracy``.
    """
    docs = accepted(triaged, "hourly")
    rows = period_rows(docs).where(F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("url").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "url", "n",
        F.col("q")[0].cast("int").alias("q25"),
        F.col("q")[1].cast("int").alias("q50"),
        F.col("q")[2].cast("int").alias("q75"),
    )


# ---------------------------------------------------------------------------------------
# keyed merge of hourly periods
# ---------------------------------------------------------------------------------------
PERIOD_CURRENT = "forecast_periods_current"
PERIOD_SIGHTINGS = "forecast_period_sightings"
_MERGE_VALUES = ("end_time", "temperature", "wind_speed", "short_forecast")


def merge_periods(store: TableStore, periods: DataFrame) -> DataFrame:
    """Upsert typed hourly periods into a table keyed by (url, start_time).

    The newest fetch wins (within one fetch, the smaller period number); older rows never
    replace newer ones, and re-merging a batch changes nothing, in any order. Revisions
    are the distinct fetches seen per key, kept in a sightings table. Both tables are
    partitioned by the period's day, and only the days in the batch are written again.
    """
    key = ["url", "start_time", "start_day"]
    new = periods.where(F.col("start_time").isNotNull()).select(
        "url", "start_time", F.to_date("start_time").alias("start_day"), *_MERGE_VALUES, "uploaded_timestamp",
        F.coalesce("number", F.lit(2**31 - 1)).alias("number"),
    )
    checkpoint_dir(store.spark)
    new = new.checkpoint()  # read three times below; the documents behind it are parsed once
    days = [r[0] for r in new.select("start_day").distinct().collect()]

    def with_known(rows: DataFrame, table: str) -> DataFrame:
        return rows.unionByName(store.read(table, rows.columns).where(F.col("start_day").isin(days))) if store.exists(table) else rows

    sightings = with_known(new.select(*key, "uploaded_timestamp"), PERIOD_SIGHTINGS).distinct()
    winner = with_known(new, PERIOD_CURRENT).groupBy(*key).agg(
        F.max(
            F.struct(
                F.col("uploaded_timestamp"), (-F.col("number")).alias("neg_number"), *_MERGE_VALUES
            )
        ).alias("w")
    )
    current = winner.select(
        *key,
        *[F.col(f"w.{c}").alias(c) for c in _MERGE_VALUES],
        F.col("w.uploaded_timestamp").alias("uploaded_timestamp"),
        (-F.col("w.neg_number")).alias("number"),
    )
    store.merge_partitions(sightings, PERIOD_SIGHTINGS, "start_day")
    store.merge_partitions(current, PERIOD_CURRENT, "start_day")
    counts = store.read(PERIOD_SIGHTINGS).groupBy("url", "start_time").agg(
        F.count(F.lit(1)).alias("revisions")
    )
    return store.read(PERIOD_CURRENT).join(counts, ["url", "start_time"]).select(
        "url", "start_time", "end_time", "temperature", "wind_speed", "short_forecast",
        "uploaded_timestamp", "revisions",
    )


# ---------------------------------------------------------------------------------------
# jobs over a folder of landed source tables
# ---------------------------------------------------------------------------------------
def _triaged(spark: SparkSession, source_dir: str) -> DataFrame:
    return triage(source_table(spark, source_dir, "api_responses"))


def run_response_triage(spark: SparkSession, source_dir: str) -> DataFrame:
    return response_triage(source_table(spark, source_dir, "api_responses"))


def run_call_feed_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return call_feed_rows(source_table(spark, source_dir, "api_responses"))


def run_forecast_link_resolve(spark: SparkSession, source_dir: str) -> DataFrame:
    return link_resolve(_triaged(spark, source_dir))


def run_forecast_periods_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, run_label("forecasts"))
    store.overwrite(period_rows(accepted(_triaged(spark, source_dir), "forecast", "hourly")), PERIODS_BRONZE)
    return store.read(PERIODS_BRONZE)


def _published(spark, source_dir, rows_fn, silver, gold, rules, columns) -> DataFrame:
    store = TableStore(spark, run_label("forecasts"))
    try:
        publish_snapshot(store, rows_fn(_triaged(spark, source_dir)), silver, gold, rules)
    except GateFailed:
        pass
    return store.read(silver).select(*columns)


def run_forecast_hourly_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, source_dir, hourly_snapshot, HOURLY_SILVER, HOURLY_GOLD, HOURLY_RULES, HOURLY_COLUMNS)


def run_forecast_weekly_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    return _published(spark, source_dir, weekly_snapshot, WEEKLY_SILVER, WEEKLY_GOLD, WEEKLY_RULES, WEEKLY_COLUMNS)


def run_forecast_gate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    triaged = _triaged(spark, source_dir)
    return gate_report(hourly_snapshot(triaged), weekly_snapshot(triaged))


def run_forecast_bronze_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, run_label("forecasts"))
    return forecast_refresh(store, source_table(spark, source_dir, "api_responses"))


def run_forecast_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    triaged = _triaged(spark, source_dir)
    return forecast_compare(weekly_snapshot(triaged), hourly_snapshot(triaged))


def run_forecast_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    triaged = _triaged(spark, source_dir)
    return forecast_bias(forecast_compare(weekly_snapshot(triaged), hourly_snapshot(triaged)))


def run_forecast_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_summary(hourly_rows(_triaged(spark, source_dir)))


def run_wet_hours_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return wet_hours(hourly_rows(_triaged(spark, source_dir)))


def run_wind_speed_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return wind_range(hourly_snapshot(_triaged(spark, source_dir)))


def run_ride_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return ride_windows(hourly_snapshot(_triaged(spark, source_dir)))


def run_forecast_fetch_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return fetch_health(_triaged(spark, source_dir))


def run_forecast_period_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return period_gaps(_triaged(spark, source_dir))


def run_forecast_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return revisions(_triaged(spark, source_dir))


def run_temperature_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return temperature_quantiles(_triaged(spark, source_dir))


def run_forecast_period_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, run_label("forecasts"))
    return merge_periods(store, all_hourly_periods(_triaged(spark, source_dir)))
