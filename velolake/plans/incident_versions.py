"""What was known about each incident on any past day.

Every load day gives an incident one state, kept in a table with one partition per day. From these states
follow the incident's versions: runs of days with the same state, as half-open validity intervals. Versions
are kept by the incident's first day, so loading a day again, or late, writes only the partitions of the
incidents that have rows on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.functions.columns import build_address
from velolake.plans.incidents import CITY
from velolake.session import checkpoint_dir, run_label, source_table
from velolake.sources.tables import TableStore

STATES, VERSIONS = "incident_states", "incident_versions"
STATE = ("division", "nature_of_call", "address")
OPENED = "first_day"
VERSION_COLUMNS = ("incident_number", "valid_from", "valid_to", *STATE)


def daily_states(calls: DataFrame, city: str = CITY) -> DataFrame:
    """One row per incident and load day: for each field the value on most of the day's distinct rows.

    NULLs don't count unless there is nothing else; ties go to the smallest text. Rows without an incident
    number are left out. Equal values are counted before rows of one incident meet.
    """
    rows = calls.where("incident_number IS NOT NULL").distinct().withColumn("address", build_address("block", "location", city))
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in STATE])
    tally = rows.select("incident_number", F.col("load_date").alias("day"), F.inline(cells)).groupBy("incident_number", "day", "field", "value").agg(F.count("*").alias("n"))
    best = lambda field: F.min(F.when((F.col("field") == field) & F.col("value").isNotNull(), F.struct(-F.col("n"), "value")))["value"]
    return tally.groupBy("incident_number", "day").agg(*[best(c).alias(c) for c in STATE])


def versions(states: DataFrame) -> DataFrame:
    """Join successive days with equal states; also adds the incident's first day."""
    in_time = Window.partitionBy("incident_number").orderBy("day")
    state = F.struct(*STATE)
    starts = states.select(
        "*", (F.row_number().over(in_time) == 1).alias("opens"), (~state.eqNullSafe(F.lag(state).over(in_time))).alias("changes"),
        F.min("day").over(Window.partitionBy("incident_number")).alias(OPENED),
    ).where("opens OR changes")
    return starts.select("incident_number", F.col("day").alias("valid_from"), F.lead("day").over(in_time).alias("valid_to"), *STATE, OPENED)


def publish_versions(store: TableStore, calls: DataFrame, city: str = CITY) -> DataFrame:
    """Load the days in ``calls``, each with all of its rows, and bring the versions up to date.

    The order of loading and loading a day twice make no difference. A run that stopped is run again.
    """
    checkpoint_dir(store.spark)
    loaded = daily_states(calls, city).checkpoint()
    days = [row[0] for row in loaded.select("day").distinct().collect()]
    touched = loaded.select("incident_number")
    if store.exists(STATES):  # incidents that a corrected day no longer has
        touched = touched.unionByName(store.read(STATES).where(F.col("day").isin(days)).select("incident_number"))
    touched = touched.distinct().checkpoint()
    store.replace_partitions(loaded, STATES, "day")
    fresh = versions(store.read(STATES).join(touched, "incident_number", "left_semi")).checkpoint()
    if store.exists(VERSIONS):
        known = store.read(VERSIONS)
        left = known.join(touched, "incident_number", "left_semi").select(OPENED).distinct()
        opened = {row[0] for row in left.unionByName(fresh.select(OPENED)).distinct().collect()}
        kept = known.where(F.col(OPENED).isin(list(opened))).join(touched, "incident_number", "left_anti")
        fresh = fresh.unionByName(kept).checkpoint()
        emptied = opened - {row[0] for row in fresh.select(OPENED).distinct().collect()}
        store.merge_partitions(fresh, VERSIONS, OPENED)
        store.drop_partitions(VERSIONS, OPENED, sorted(emptied))
    else:
        store.replace_partitions(fresh, VERSIONS, OPENED)
    return store.read(VERSIONS, VERSION_COLUMNS)


def as_of(history: DataFrame, day) -> DataFrame:
    """The state of every incident on a past day; incidents that came later are left out."""
    day = F.lit(day).cast("date")
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return history.where(valid).select("incident_number", *STATE)


def run_incident_versions_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, run_label("incidents"))
    return publish_versions(store, source_table(spark, source_dir, "police_calls"))
