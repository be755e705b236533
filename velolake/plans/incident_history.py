"""Accidents over the whole call history, where single days are too strict or too coarse.

* ``resolved_accidents``  one row per incident, with disagreeing rows settled by majority
                          instead of blocking their day.
* ``geocode_fallback``    addresses that the gazetteer lacks take the nearest known block of
                          their street.
* ``gate_history``        what the daily gate observed per day and rule.
* ``refresh_call_pages``  the daily job fed from fetched feed pages; a day with a page that
                          never arrived is held back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.functions.columns import build_address, street_block
from velolake.operators.joins import geocode_lookup
from velolake.operators.quality import report_by_group
from velolake.plans import incidents as inc
from velolake.session import checkpoint_dir, run_label, source_table
from velolake.sources.payloads import CALL_FIELDS, accepted, json_records, triage, with_documents
from velolake.sources.tables import TableStore

RESOLVED = "accidents_resolved"
GATE_HISTORY = "incident_gate_history"
CALL_PAGES = "call_pages"


def resolved_accidents(calls: DataFrame, gazetteer: DataFrame, city: str = inc.CITY) -> DataFrame:
    """One row per accident incident: the value that most of its rows have, ties to the smallest text.

    Values are counted per incident and field first, so an incident with very many rows is reduced
    on every executor before it meets in one place.
    """
    counted = (
        calls.where(F.col("nature_of_call").like(inc.ACCIDENT_PATTERN) & F.col("incident_number").isNotNull())
        .distinct().withColumn("address", build_address("block", "location", city))
    )
    settled = ("division", "nature_of_call", "address")
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in (*settled, "unit_number")])
    tally = (
        counted.select("incident_number", "load_date", F.inline(cells))
        .groupBy("incident_number", "field", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.min("load_date").alias("first"), F.max("load_date").alias("last"))
    )

    def known(field: str) -> Column:
        return (F.col("field") == field) & F.col("value").isNotNull()

    incidents = tally.groupBy("incident_number").agg(
        *[F.min(F.when(known(c), F.struct(-F.col("n"), "value")))["value"].alias(c) for c in settled],
        F.min("first").alias("first_day"),
        F.max("last").alias("last_day"),
        F.count_if(known("unit_number")).alias("units"),
        F.greatest(*[F.count_if(known(c)) for c in settled]).alias("most_values"),
    )
    return geocode_lookup(incidents, "address", gazetteer).select(
        "incident_number", *settled, "latitude", "longitude", "first_day", "last_day", "units",
        (F.col("most_values") > 1).alias("conflicting"),
    )


def geocode_fallback(calls: DataFrame, gazetteer: DataFrame, city: str = inc.CITY) -> DataFrame:
    """Every distinct call address with coordinates, how they were found, and its accidents.

    ``method`` is 'exact', 'street' (the nearest known block of the same street, ``block_gap`` away)
    or 'none'. Known and wanted blocks are put in one order per street, where the nearest known block
    is the last one before or the first one after, so no pairs of blocks are formed.
    """
    addresses = (
        calls.select(
            build_address("block", "location", city).alias("address"),
            F.when(F.col("nature_of_call").like(inc.ACCIDENT_PATTERN), F.col("incident_number")).alias("accident"),
        )
        .where("address IS NOT NULL").groupBy("address").agg(F.count_distinct("accident").alias("accidents"))
    )
    street, number = street_block("address")
    placed = geocode_lookup(addresses, "address", gazetteer).select("*", street.alias("street"), number.alias("number"))
    usable = gazetteer.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    known = usable.select(street.alias("street"), number.alias("number"), F.struct("latitude", "longitude").alias("at"))
    wanted = placed.where("latitude IS NULL").select("street", "number", F.lit(None).cast(known.schema["at"].dataType).alias("at"))
    blocks = (
        known.unionByName(wanted).where("street IS NOT NULL").groupBy("street", "number").agg(F.min("at").alias("at"))
        .withColumn("block", F.when(F.col("at").isNotNull(), F.struct("number", "at")))
    )
    street = Window.partitionBy("street").rowsBetween(Window.unboundedPreceding, 0)
    around = F.array(
        F.last("block", ignorenulls=True).over(street.orderBy("number")),
        F.last("block", ignorenulls=True).over(street.orderBy(F.desc("number"))),
    )
    gaps = F.transform(around, lambda b: F.when(b.isNotNull(), F.struct(F.abs(b["number"] - F.col("number")).alias("gap"), b["number"], b["at"].alias("at"))))
    nearest = blocks.select("street", "number", F.array_min(gaps).alias("near"))
    exact = F.col("latitude").isNotNull()
    return placed.join(nearest, ["street", "number"], "left").select(
        "address",
        F.coalesce("latitude", "near.at.latitude").alias("latitude"),
        F.when(exact, F.col("longitude")).otherwise(F.col("near.at.longitude")).alias("longitude"),
        F.when(exact, "exact").when(F.col("near").isNotNull(), "street").otherwise("none").alias("method"),
        F.when(exact, 0).otherwise(F.col("near.gap")).cast("long").alias("block_gap"),
        "accidents",
    )


def gate_history(silver: DataFrame, days: DataFrame) -> DataFrame:
    """What the daily gate observes for each of ``days``, also for days without accident rows."""
    seen = days.join(report_by_group(silver, inc.DAY, inc.GATE), inc.DAY, "left")

    def rule(name: str, subject: str, observed: str, least: int | None = None) -> Column:
        value = F.coalesce(F.col(observed), F.lit(0)).cast("long")
        passed = value == 0 if least is None else value >= least
        return F.struct(F.lit(name).alias("rule"), F.lit(subject).alias("subject"), value.alias("observed"), passed.alias("passed"))

    rules = [rule("min_rows", "*", "rows", inc.GATE.min_rows)]
    rules += [rule("not_null", c, f"nulls_{c}") for c in inc.GATE.not_null]
    rules.append(rule("unique", ",".join(inc.GATE.unique), "duplicate_keys"))
    return seen.select(inc.DAY, F.inline(F.array(*rules)))


def record_gate_history(store: TableStore, calls: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Check every load date of ``calls`` and keep the outcome; checking a day again replaces its rows."""
    silver = inc.accident_silver(inc.bronze_calls(calls, gazetteer))
    days = calls.select(F.col("load_date").alias(inc.DAY)).distinct()
    store.replace_partitions(gate_history(silver, days), GATE_HISTORY, inc.DAY)
    return store.read(GATE_HISTORY).select(inc.DAY, "rule", "subject", "observed", "passed")


def refresh_call_pages(store: TableStore, responses: DataFrame, gazetteer: DataFrame, city: str = inc.CITY) -> DataFrame:
    """The whole incident job from fetched pages of the call feed, one report row per feed day.

    The day stands in the page's url (``day=2024-05-01``). Pages are kept with their reject reason, and
    newly landed ones join those that are there, so a retry may land alone. A day is published when each
    of its pages has an accepted response and its rows pass the gate. Only days with a landed page are
    worked on and reported.
    """
    day = F.regexp_extract("url", r"day=(\d{4}-\d{2}-\d{2})(?!\d)", 1).try_cast("date")
    pages = triage(responses, keep_document=False).where("kind = 'calls'").withColumn(inc.DAY, day)
    checkpoint_dir(store.spark)
    pages = pages.where(F.col(inc.DAY).isNotNull()).checkpoint()
    days = [row[0] for row in pages.select(inc.DAY).distinct().collect()]
    touched = F.col(inc.DAY).isin(days)
    if store.exists(CALL_PAGES):
        pages = pages.unionByName(store.read(CALL_PAGES).where(touched)).distinct()
    store.merge_partitions(pages, CALL_PAGES, inc.DAY)
    kept = store.read(CALL_PAGES).where(touched)
    arrived = kept.groupBy(inc.DAY, "url").agg(F.max(F.col("reject_reason").isNull()).alias("arrived"))
    summary = {r[0]: r[1:] for r in arrived.groupBy(inc.DAY).agg(F.count("*"), F.count_if(~F.col("arrived"))).collect()}

    docs = with_documents(accepted(kept), F.col("body"))
    calls = json_records(docs, CALL_FIELDS, keep=(inc.DAY,)).withColumnRenamed(inc.DAY, "load_date")
    store.replace_partitions(inc.bronze_calls(calls, gazetteer, city), inc.BRONZE, inc.DAY)
    landed = dict(store.read(inc.BRONZE).where(touched).groupBy(inc.DAY).count().collect())
    outcome = inc.publish_days(store, sorted(summary), hold={d for d, (_, failed) in summary.items() if failed})
    rows = [(d, *counts, landed.get(d, 0), *outcome[d]) for d, counts in summary.items()]
    return store.spark.createDataFrame(
        rows, "event_date date, pages bigint, failed_pages bigint, calls bigint, silver_rows bigint, published boolean"
    )


# ---------------------------------------------------------------------------------------
# jobs over a folder of landed source tables
# ---------------------------------------------------------------------------------------
def run_accidents_resolved_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, run_label("incidents"))
    calls, gazetteer = source_table(spark, source_dir, "police_calls"), source_table(spark, source_dir, "gazetteer")
    store.overwrite(resolved_accidents(calls, gazetteer), RESOLVED)
    return store.read(RESOLVED)


def run_incident_geocode_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    return geocode_fallback(source_table(spark, source_dir, "police_calls"), source_table(spark, source_dir, "gazetteer"))


def run_incident_gate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, run_label("incidents"))
    return record_gate_history(store, source_table(spark, source_dir, "police_calls"), source_table(spark, source_dir, "gazetteer"))


def run_call_pages_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, run_label("incidents"))
    return refresh_call_pages(store, source_table(spark, source_dir, "api_responses"), source_table(spark, source_dir, "gazetteer"))
