"""Police calls -> geocoded accident history.

Layers (one batch date ``D`` is passed through a whole run, so a run that crosses midnight
never mislabels its batch):

* bronze  every landed call of day D, with a built address, gazetteer coordinates and
          ``event_date = D``; partitioned by ``event_date``, re-running a day replaces it.
* silver  accident calls only (``nature_of_call LIKE '%Accident%'``, case-sensitive), seven
          columns, coordinates masked where the address is missing, whole-row de-duplicated.
* gold    silver days that pass the gate (rows present, no NULL number or call type, one
          row per incident), appended as a replaced partition; silver's day is then purged.

The report functions at the bottom take silver, bronze or raw calls as DataFrames, so
they run the same over a written table or over a freshly derived one.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.functions.columns import build_address, call_time, comparison_text
from velolake.operators.joins import gazetteer_index, geocode_lookup
from velolake.operators.publish import promote
from velolake.operators.quality import GateFailed, GateReport, Rules, report_by_group
from velolake.operators.transforms import distinct_rows, filter_batch, filter_like, mask_when_missing, select_columns
from velolake.session import run_label, source_table
from velolake.sources.tables import TableStore

CITY = "Dallas, TX"
ACCIDENT_PATTERN = "%Accident%"

# The eleven text fields of the city's call feed.
FEED_COLUMNS = (
    "incident_number",
    "division",
    "nature_of_call",
    "priority",
    "date_time",
    "unit_number",
    "block",
    "location",
    "beat",
    "reporting_area",
    "status",
)
SILVER_COLUMNS = (
    "incident_number",
    "division",
    "nature_of_call",
    "address",
    "latitude",
    "longitude",
    "event_date",
)

BRONZE = "incidents_bronze"
SILVER = "incidents_silver"
GOLD = "incidents_gold"
DAY = "event_date"

# What a day of accident rows must satisfy before it reaches gold.
GATE = Rules(min_rows=1, not_null=("incident_number", "nature_of_call"), unique=("incident_number",))


# ---------------------------------------------------------------------------------------
# transforms (pure)
# ---------------------------------------------------------------------------------------
def bronze_calls(calls: DataFrame, gazetteer: DataFrame, city: str = CITY) -> DataFrame:
    """Every call with its address, coordinates and batch date (``event_date = load_date``).

    The row count equals the input's: the gazetteer is reduced to one row per address
    before the left join.
    """
    with_address = calls.select(
        *FEED_COLUMNS,
        build_address("block", "location", city).alias("address"),
        F.col("load_date").alias(DAY),
    )
    located = geocode_lookup(with_address, "address", gazetteer)
    return located.select(*FEED_COLUMNS, "address", "latitude", "longitude", DAY)


def accident_silver(bronze: DataFrame, pattern: str = ACCIDENT_PATTERN) -> DataFrame:
    """Accident calls, seven columns, coordinates masked without an address, de-duplicated.

    Rows that differ only in unit or status merge; rows of one incident that differ in
    division or call type stay separate (the gate then blocks that day).
    """
    accidents = select_columns(filter_like(bronze, "nature_of_call", pattern), SILVER_COLUMNS)
    masked = mask_when_missing(accidents, "address", ["latitude", "longitude"])
    return distinct_rows(masked)


def incidents_clean(calls: DataFrame, gazetteer: DataFrame, day, city: str = CITY) -> DataFrame:
    """Bronze then silver for one day, without writing anything."""
    return accident_silver(bronze_calls(filter_batch(calls, "load_date", day), gazetteer, city))


# ---------------------------------------------------------------------------------------
# daily job
# ---------------------------------------------------------------------------------------
def load_bronze(store: TableStore, calls: DataFrame, gazetteer: DataFrame, day, city: str = CITY) -> DataFrame:
    """Replace bronze day D with that day's landed calls; returns the written rows."""
    rows = bronze_calls(filter_batch(calls, "load_date", day), gazetteer, city)
    store.replace_partition(rows, BRONZE, DAY, day)
    return filter_batch(store.read(BRONZE), DAY, day)


def build_silver(store: TableStore, day) -> DataFrame:
    """Replace silver day D from bronze day D; a missing silver table is created."""
    rows = accident_silver(filter_batch(store.read(BRONZE), DAY, day))
    store.replace_partition(rows, SILVER, DAY, day)
    return filter_batch(store.read(SILVER), DAY, day)


def publish_day(store: TableStore, day) -> GateReport:
    """Gate silver day D; only if every rule passes, replace gold day D and purge silver D.

    Gold is written from the checked silver table, and silver is purged only after the
    gold write succeeded, so a failed run can always be retried. Raises ``GateFailed``
    naming every failed rule; then neither table changes.
    """
    return promote(store, SILVER, GOLD, GATE, mode="partition", batch=(DAY, day), purge=True)


def daily_refresh(store: TableStore, calls: DataFrame, gazetteer: DataFrame, day, city: str = CITY) -> GateReport:
    """The whole day: bronze, silver, gate, gold, purge. Re-running a day changes nothing."""
    load_bronze(store, calls, gazetteer, day, city)
    build_silver(store, day)
    return publish_day(store, day)


def publish_days(store: TableStore, days: list, hold: Collection = ()) -> dict:
    """Gate and publish many batch days at once from their written bronze rows.

    Silver is derived and written once; the written rows are judged with one grouped
    aggregate and copied to gold. Passing days replace their gold partitions and leave
    silver; failing days, and those on ``hold``, lose any gold they had and keep their
    silver rows for a retry. Every step is idempotent, so a stopped run is simply run
    again. Returns ``{day: (silver_rows, published)}``.
    """
    if not days:
        return {}
    silver = accident_silver(store.read(BRONZE).where(F.col(DAY).isin(days)))
    store.drop_partitions(SILVER, DAY, days)
    store.replace_partitions(silver, SILVER, DAY)
    written = store.read(SILVER).where(F.col(DAY).isin(days))
    verdict = {r[DAY]: (int(r["rows"]), bool(r["passed"])) for r in report_by_group(written, DAY, GATE).collect()}
    outcome = {d: (verdict[d][0], verdict[d][1] and d not in hold) if d in verdict else (0, False) for d in days}
    passed = [d for d in days if outcome[d][1]]
    store.drop_partitions(GOLD, DAY, [d for d in days if not outcome[d][1]])
    if passed:
        store.replace_partitions(written.where(F.col(DAY).isin(passed)), GOLD, DAY)
        store.drop_partitions(SILVER, DAY, passed)
    return outcome


def backfill(store: TableStore, calls: DataFrame, gazetteer: DataFrame, city: str = CITY) -> DataFrame:
    """Run the daily job for every load date at once, as set-based Spark jobs.

    Days already in gold are skipped (a restart after a stop neither re-writes nor
    duplicates them). Pending days are processed together: bronze is written with one
    dynamic partition overwrite, then ``publish_days`` gates all of them with one grouped
    aggregate and publishes the passing ones. Returns one report row per load date.
    """
    spark = calls.sparkSession
    published = {_dt.date.fromisoformat(v) for v in store.partition_values(GOLD, DAY)}
    all_days = [r[0] for r in calls.select("load_date").distinct().collect()]
    pending = sorted(d for d in all_days if d not in published)
    # a run that stopped right after writing gold left these days in silver
    left = {_dt.date.fromisoformat(v) for v in store.partition_values(SILVER, DAY)}
    store.drop_partitions(SILVER, DAY, sorted(left & published))
    if pending:
        todo = calls.where(F.col("load_date").isin(pending))
        store.replace_partitions(bronze_calls(todo, gazetteer, city), BRONZE, DAY)
    outcome = publish_days(store, pending)
    rows = [(d, n, ok, n if ok else 0) for d, (n, ok) in outcome.items()]
    if published:
        gold_counts = (
            store.read(GOLD).where(F.col(DAY).isin(sorted(published))).groupBy(DAY).count().collect()
        )
        rows += [(r[DAY], int(r["count"]), True, int(r["count"])) for r in gold_counts]
    return spark.createDataFrame(
        rows, "event_date date, silver_rows bigint, passed boolean, gold_rows bigint"
    )


# ---------------------------------------------------------------------------------------
# reports over silver, bronze and raw calls
# ---------------------------------------------------------------------------------------
def accidents_daily_by_division(silver: DataFrame) -> DataFrame:
    """Distinct accident incidents and silver rows per day and division (exact text)."""
    return silver.groupBy(DAY, "division").agg(
        F.count_distinct("incident_number").alias("accidents"),
        F.count(F.lit(1)).alias("row_count"),
    )


def incident_hotspots(silver: DataFrame, cell_degrees: float = 0.01, k: int = 20) -> DataFrame:
    """The k grid cells with the most distinct (day, incident) accidents, ranked."""
    located = silver.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = located.select(
        F.floor(F.col("latitude") / F.lit(cell_degrees)).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(cell_degrees)).cast("long").alias("cell_lon"),
        DAY,
        "incident_number",
    )
    counted = cells.groupBy("cell_lat", "cell_lon").agg(
        F.count_distinct(DAY, "incident_number").alias("accidents")
    )
    order = [F.col("accidents").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()]
    top = counted.orderBy(*order).limit(k)
    # the window runs over the k surviving rows only
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cell_lat",
        "cell_lon",
        "accidents",
    )


def monthly_hotspots(silver: DataFrame, cell_degrees: float = 0.01, k: int = 10) -> DataFrame:
    """Per calendar month of the batch date, the k grid cells with the most distinct
    (day, incident) accidents, ranked; shows how the risky areas move through the year.

    ``row_number() <= k`` per month lets Spark keep k rows per month in each task
    before the shuffle.
    """
    located = silver.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    counted = (
        located.select(
            F.trunc(DAY, "month").alias("month"),
            F.floor(F.col("latitude") / F.lit(cell_degrees)).cast("long").alias("cell_lat"),
            F.floor(F.col("longitude") / F.lit(cell_degrees)).cast("long").alias("cell_lon"),
            DAY,
            "incident_number",
        )
        .groupBy("month", "cell_lat", "cell_lon")
        .agg(F.count_distinct(DAY, "incident_number").alias("accidents"))
    )
    order = Window.partitionBy("month").orderBy(
        F.col("accidents").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()
    )
    ranked = counted.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "cell_lat", "cell_lon", "accidents"
    )


def accident_rolling_week(silver: DataFrame) -> DataFrame:
    """Seven-day rolling accident count per division (missing days count zero)."""
    daily = accidents_daily_by_division(silver).select(
        DAY, "division", "accidents", F.unix_date(DAY).alias("_day")
    )
    week = Window.partitionBy("division").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        DAY,
        "division",
        F.sum("accidents").over(week).cast("long").alias("rolling_7d"),
        F.count(F.lit(1)).over(week).cast("int").alias("days_with_data"),
    )


def geocode_match_rate(silver: DataFrame) -> DataFrame:
    """Per day: silver rows, rows with coordinates, rows without address, match rate."""
    agg = silver.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("located"),
        F.count_if(F.col("address").isNull()).alias("no_address"),
    )
    denominator = F.col("row_count") - F.col("no_address")
    return agg.withColumn(
        "match_rate", F.when(denominator != 0, F.col("located") / denominator)
    )


def incident_conflicts(silver: DataFrame) -> DataFrame:
    """Incidents with more than one silver row on a day: what blocks that day's gate."""
    keyed = silver.where(F.col("incident_number").isNotNull())
    return (
        keyed.groupBy(DAY, "incident_number")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct("division").alias("divisions"),
            F.count_distinct("nature_of_call").alias("call_types"),
            F.count_distinct("address").alias("addresses"),
        )
        .where(F.col("variants") > 1)
    )


def passing_days(silver: DataFrame) -> DataFrame:
    """The batch dates whose silver rows pass the gate (one grouped aggregate)."""
    return report_by_group(silver, DAY, GATE).where("passed").select(DAY)


def incident_history_audit(silver: DataFrame) -> DataFrame:
    """Incidents that reached gold on more than one day (a late call, published again)."""
    # one row per passing day: Spark's size estimate and adaptive execution broadcast it
    gold = silver.join(passing_days(silver), DAY, "left_semi")
    return (
        gold.where(F.col("incident_number").isNotNull())
        .groupBy("incident_number")
        .agg(
            F.count_distinct(DAY).alias("days"),
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
        )
        .where(F.col("days") > 1)
    )


def geocode_misses(bronze: DataFrame, pattern: str = ACCIDENT_PATTERN) -> DataFrame:
    """Accident-call addresses the gazetteer cannot place, most frequent first."""
    misses = bronze.where(
        F.col("nature_of_call").like(pattern)
        & F.col("address").isNotNull()
        & F.col("latitude").isNull()
    )
    return (
        misses.groupBy(comparison_text("address").alias("address"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_distinct("incident_number").alias("incidents"),
            F.min(DAY).alias("first_day"),
            F.max(DAY).alias("last_day"),
        )
        .orderBy(F.col("calls").desc(), "address")
    )


def incident_geocode(calls: DataFrame, gazetteer: DataFrame, city: str = CITY) -> DataFrame:
    """Every distinct call address with its coordinates, call count and gazetteer matches.

    Calls are counted per address first (a partial aggregate absorbs hot streets), so the
    join sees one row per address.
    """
    addresses = (
        calls.select(build_address("block", "location", city).alias("address"))
        .where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    index = gazetteer_index(gazetteer)
    joined = addresses.join(index, comparison_text("address") == F.col("geo_key"), "left")
    return joined.select(
        "address",
        F.col("geo.latitude").alias("latitude"),
        F.col("geo.longitude").alias("longitude"),
        "calls",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
    )


def gazetteer_conflicts(gazetteer: DataFrame) -> DataFrame:
    """Normalised addresses with more than one distinct usable coordinate pair."""
    usable = gazetteer.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (
        usable.groupBy(comparison_text("address").alias("address"))
        .agg(
            F.count_distinct("latitude", "longitude").alias("pairs"),
            F.count(F.lit(1)).alias("usable_rows"),
            (F.max("latitude") - F.min("latitude")).alias("lat_span"),
            (F.max("longitude") - F.min("longitude")).alias("lon_span"),
        )
        .where(F.col("pairs") >= 2)
    )


def late_calls(calls: DataFrame, pattern: str = ACCIDENT_PATTERN) -> DataFrame:
    """Calls by days between the call and its landing (NULL when the time is unreadable)."""
    delay = F.date_diff(F.col("load_date"), F.to_date(call_time("date_time"))).cast("int")
    return (
        calls.select(delay.alias("delay_days"), "incident_number", "nature_of_call")
        .groupBy("delay_days")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_distinct("incident_number").alias("incidents"),
            F.count_if(F.col("nature_of_call").like(pattern)).alias("accidents"),
        )
    )


def accidents_by_hour(calls: DataFrame, pattern: str = ACCIDENT_PATTERN) -> DataFrame:
    """Accident calls per weekday (1 = Monday) and local hour, each incident time once."""
    at = call_time("date_time")
    distinct_calls = (
        calls.where(F.col("nature_of_call").like(pattern) & F.col("incident_number").isNotNull())
        .select("incident_number", "date_time", at.alias("at"))
        .where(F.col("at").isNotNull())
        .dropDuplicates(["incident_number", "date_time"])
    )
    return distinct_calls.groupBy(
        (F.weekday("at") + 1).cast("int").alias("weekday"), F.hour("at").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("accidents"))


def units_per_incident(calls: DataFrame, pattern: str = ACCIDENT_PATTERN) -> DataFrame:
    """How many units respond per incident, split into accident and other calls."""
    per_incident = (
        calls.where(F.col("incident_number").isNotNull())
        .groupBy("incident_number")
        .agg(
            F.count_distinct("unit_number").alias("units"),
            F.max(F.coalesce(F.col("nature_of_call").like(pattern), F.lit(False))).alias("is_accident"),
        )
    )
    return per_incident.groupBy(
        F.when(F.col("is_accident"), "accident").otherwise("other").alias("call_group"), "units"
    ).agg(F.count(F.lit(1)).alias("incidents"))


def accident_share_by_division(calls: DataFrame) -> DataFrame:
    """Share of each division's distinct incidents that are accidents (any case)."""
    triples = (
        calls.where(F.col("incident_number").isNotNull())
        .select(F.upper(F.regexp_replace("division", r"^\s+|\s+$", "")).alias("division"), "incident_number", "nature_of_call")
        .dropDuplicates()
    )
    accident = F.lower(F.col("nature_of_call")).contains("accident")
    return (
        triples.groupBy("division")
        .agg(
            F.count_distinct("incident_number").alias("calls"),
            F.count_distinct(F.when(accident, F.col("incident_number"))).alias("accidents"),
        )
        .withColumn("share", F.col("accidents") / F.col("calls"))
    )


def distinct_incidents_approx(calls: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct incidents per load day and division (HLL sketches).

    ``lg_k = 14`` gives about 0.8 % standard error; sketches stay exact at small counts
    and merge across partitions, so the cost is one partial aggregate.
    """
    # sketches skip empty text, so they count a hash
    number = F.when(F.col("incident_number").isNotNull(), F.xxhash64("incident_number"))
    return calls.groupBy("load_date", "division").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(number, lg_k)).alias("incidents_est"),
        F.count(F.lit(1)).alias("calls"),
    )


def hot_locations(calls: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent call locations with their counts.

    With k = 100, every location that has more than one percent of the calls is among them.

    Counts come from a partial aggregate per location (so a hot street is reduced on each
    executor before the shuffle) and are exact, which is within any count-error bound;
    the top-k step keeps only k rows per task.
    """
    return (
        calls.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("calls_est"))
        .orderBy(F.col("calls_est").desc(), "location")
        .limit(k)
    )


def repeat_accident_locations(calls: DataFrame, min_days: int = 3, pattern: str = ACCIDENT_PATTERN) -> DataFrame:
    """Street blocks with accidents on at least ``min_days`` distinct load dates."""
    rows = calls.where(
        F.col("nature_of_call").like(pattern)
        & F.col("block").isNotNull()
        & F.col("location").isNotNull()
    )
    return (
        rows.groupBy("block", comparison_text("location").alias("location"))
        .agg(
            F.count_distinct("load_date").alias("accident_days"),
            F.count_distinct("incident_number").alias("incidents"),
            F.max("load_date").alias("last_day"),
        )
        .where(F.col("accident_days") >= min_days)
    )


# ---------------------------------------------------------------------------------------
# jobs over a folder of landed source tables
# ---------------------------------------------------------------------------------------
def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return source_table(spark, source_dir, "police_calls"), source_table(spark, source_dir, "gazetteer")


def busiest_day(calls: DataFrame) -> _dt.date:
    """The load date with the most landed rows (latest on a tie): the demo batch date."""
    row = (
        calls.groupBy("load_date")
        .count()
        .orderBy(F.col("count").desc(), F.col("load_date").desc())
        .first()
    )
    return row["load_date"]


def silver_all_days(spark: SparkSession, source_dir: str) -> DataFrame:
    calls, gazetteer = _inputs(spark, source_dir)
    return accident_silver(bronze_calls(calls, gazetteer))


def run_incidents_bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    calls, gazetteer = _inputs(spark, source_dir)
    store = TableStore(spark, run_label("incidents"))
    return load_bronze(store, calls, gazetteer, busiest_day(calls))


def run_incidents_silver_build(spark: SparkSession, source_dir: str) -> DataFrame:
    calls, gazetteer = _inputs(spark, source_dir)
    store = TableStore(spark, run_label("incidents"))
    day = busiest_day(calls)
    load_bronze(store, calls, gazetteer, day)
    return build_silver(store, day).select(*SILVER_COLUMNS)


def _report_or_failure(spark: SparkSession, run) -> DataFrame:
    try:
        report = run()
    except GateFailed as failed:
        report = failed.report
    return report.to_df(spark)


def run_incidents_gold_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    calls, gazetteer = _inputs(spark, source_dir)
    store = TableStore(spark, run_label("incidents"))
    day = busiest_day(calls)
    load_bronze(store, calls, gazetteer, day)
    build_silver(store, day)
    return _report_or_failure(spark, lambda: publish_day(store, day))


def run_incidents_daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    calls, gazetteer = _inputs(spark, source_dir)
    store = TableStore(spark, run_label("incidents"))
    day = busiest_day(calls)
    return _report_or_failure(spark, lambda: daily_refresh(store, calls, gazetteer, day))


def run_incidents_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    calls, gazetteer = _inputs(spark, source_dir)
    store = TableStore(spark, run_label("incidents"))
    return backfill(store, calls, gazetteer)


def run_accidents_daily_by_division(spark: SparkSession, source_dir: str) -> DataFrame:
    return accidents_daily_by_division(silver_all_days(spark, source_dir))


def run_incident_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    return incident_hotspots(silver_all_days(spark, source_dir))


def run_accident_hotspots_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_hotspots(silver_all_days(spark, source_dir))


def run_accident_rolling_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return accident_rolling_week(silver_all_days(spark, source_dir))


def run_geocode_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return geocode_match_rate(silver_all_days(spark, source_dir))


def run_incident_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return incident_conflicts(silver_all_days(spark, source_dir))


def run_incident_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return incident_history_audit(silver_all_days(spark, source_dir))


def run_geocode_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    calls, gazetteer = _inputs(spark, source_dir)
    return geocode_misses(bronze_calls(calls, gazetteer))


def run_incident_geocode(spark: SparkSession, source_dir: str) -> DataFrame:
    calls, gazetteer = _inputs(spark, source_dir)
    return incident_geocode(calls, gazetteer)


def run_gazetteer_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return gazetteer_conflicts(source_table(spark, source_dir, "gazetteer"))


def run_late_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_calls(source_table(spark, source_dir, "police_calls"))


def run_accidents_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return accidents_by_hour(source_table(spark, source_dir, "police_calls"))


def run_units_per_incident(spark: SparkSession, source_dir: str) -> DataFrame:
    return units_per_incident(source_table(spark, source_dir, "police_calls"))


def run_accident_share_by_division(spark: SparkSession, source_dir: str) -> DataFrame:
    return accident_share_by_division(source_table(spark, source_dir, "police_calls"))


def run_distinct_incidents_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_incidents_approx(source_table(spark, source_dir, "police_calls"))


def run_hot_locations_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return hot_locations(source_table(spark, source_dir, "police_calls"))


def run_repeat_accident_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_accident_locations(source_table(spark, source_dir, "police_calls"))

