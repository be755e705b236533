"""Changes that nobody announced: fields of a feed that appear, vanish or change type, and nutrient
amounts that move away from all earlier months.

What a day or month looked like is kept in small tables, one partition each: the types of every field, and a
quantile sketch of every nutrient's amounts. Sketches and field types can be merged, so past documents and
amounts are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.plans.foods import explode_nutrients, parse_publication_date
from velolake.session import run_label, source_table
from velolake.sources.payloads import accepted, triage
from velolake.sources.tables import TableStore

FEED_FIELDS = "feed_fields"
AMOUNTS, SKETCHES = "nutrient_amounts", "nutrient_amount_sketches"
AMOUNTS_GOLD, AMOUNTS_ASIDE = "nutrient_amounts_gold", "nutrient_amounts_aside"
MONTH = "month"

# sketch size; the rank error of a quantile stays below half a percent
SKETCH_K = 800
LOW, MIDDLE, HIGH = 0.05, 0.5, 0.95


# ---------------------------------------------------------------------------------------
# fields of the feeds
# ---------------------------------------------------------------------------------------
def _json_type(value: Column) -> Column:
    """string, number, boolean, object or array; NULL for a JSON null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array").when(kind != "VOID", "number")
    )


def feed_fields(responses: DataFrame) -> DataFrame:
    """The distinct (kind, day, field, type) of all records in accepted responses.

    Records are a location's properties, the periods of a forecast, and the calls of a feed page. A field
    that is only ever null has type NULL; a record without fields gives a row with field NULL.
    """
    docs = accepted(triage(responses), "points", "forecast", "hourly", "calls")
    inside = lambda path: F.try_variant_get("doc", path, "array<variant>")
    records = (
        F.when(F.col("kind") == "points", F.array(F.try_variant_get("doc", "$.properties", "variant")))
        .when(F.col("kind") == "calls", inside("$")).otherwise(inside("$.properties.periods"))
    )
    found = docs.select("kind", F.to_date("fetched_at").alias("day"), F.explode(records).alias("record"))
    found = found.where(F.schema_of_variant("record").startswith("OBJECT"))
    fields = F.try_variant_get("record", "$", "map<string,variant>")
    return found.select("kind", "day", F.explode_outer(fields).alias("field", "value")).select(
        "kind", "day", "field", _json_type(F.col("value")).alias("type")
    ).distinct()


def field_drift(fields: DataFrame) -> DataFrame:
    """One row per kind, day, field and change; nothing for the first day of a kind.

    ``new``: the field was on no earlier day. ``retyped``: it has types that it never had, though it had
    others before. ``missing``: it was there on the kind's previous day. ``types``: all types of a new
    field, the added ones of a retyped field, sorted; none for a missing one.
    """
    in_order = Window.partitionBy("kind").orderBy("day")
    days = fields.select("kind", "day").distinct().select(
        "kind", "day", F.lead("day").over(in_order).alias("next_day"), (F.row_number().over(in_order) == 1).alias("opening")
    )
    by_field = Window.partitionBy("kind", "field")
    types = F.array_sort(F.collect_set("type"))
    present = fields.where("field IS NOT NULL").groupBy("kind", "field", "day").agg(types.alias("types")).select(
        "*", F.lead("day").over(by_field.orderBy("day")).alias("next_seen"), (F.row_number().over(by_field.orderBy("day")) == 1).alias("first_seen"),
    ).join(days, ["kind", "day"])
    new = present.where("first_seen AND NOT opening").select("kind", "day", "field", F.lit("new").alias("change"), "types")
    gone = present.where("next_day IS NOT NULL AND (next_seen IS NULL OR next_seen > next_day)").select(
        "kind", F.col("next_day").alias("day"), "field", F.lit("missing").alias("change"), F.array().cast("array<string>").alias("types")
    )
    since = fields.where("field IS NOT NULL AND type IS NOT NULL").groupBy("kind", "field", "type").agg(F.min("day").alias("day"))
    added = since.withColumn("first_typed", F.min("day").over(by_field)).where("day > first_typed")
    retyped = added.groupBy("kind", "day", "field").agg(types.alias("types")).select("kind", "day", "field", F.lit("retyped").alias("change"), "types")
    return new.unionByName(retyped).unionByName(gone)


def record_feed_fields(store: TableStore, responses: DataFrame) -> DataFrame:
    """Add the fields of newly landed responses to those kept per day, and report all drift so far.

    Landing a response again, or late, leaves the table as if it had landed once, on its day.
    """
    fields = feed_fields(responses)
    if store.exists(FEED_FIELDS):
        fields = fields.unionByName(store.read(FEED_FIELDS).join(fields.select("day").distinct(), "day", "left_semi")).distinct()
    store.merge_partitions(fields, FEED_FIELDS, "day")
    return field_drift(store.read(FEED_FIELDS))


# ---------------------------------------------------------------------------------------
# nutrient amounts
# ---------------------------------------------------------------------------------------
def monthly_amounts(foods: DataFrame) -> DataFrame:
    """Every listed amount with a unit and a readable publication date, by its publication month."""
    day = parse_publication_date(F.col("publication_date"))
    return explode_nutrients(foods).select(
        "fdc_id", "nutrient", "unit_name", "amount", F.trunc(day, "month").alias(MONTH)
    ).where("unit_name IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND month IS NOT NULL")


def amount_sketches(amounts: DataFrame) -> DataFrame:
    """Per month, nutrient and unit, a quantile sketch of the amounts (built on the executors, then merged)."""
    return amounts.groupBy(MONTH, "nutrient", "unit_name").agg(F.kll_sketch_agg_double("amount", SKETCH_K).alias("sketch"))


def judge_months(sketches: DataFrame) -> DataFrame:
    """Whether each month's median lies between the 5% and 95% quantiles of all earlier months together.

    One row per month, nutrient (NULL is one of its own) and unit. Without earlier months a group passes.
    Quantiles are estimates; their rank is off by less than one percent.
    """
    earlier = Window.partitionBy("nutrient", "unit_name").orderBy(MONTH).rowsBetween(Window.unboundedPreceding, -1)
    merged = sketches.withColumn("history", F.kll_merge_agg_double("sketch", SKETCH_K).over(earlier))
    merged = merged.withColumn("history_n", F.coalesce(F.kll_sketch_get_n_double("history"), F.lit(0)))
    of_history = lambda share: F.when(F.col("history_n") > 0, F.kll_sketch_get_quantile_double("history", F.lit(share)))
    judged = merged.select(
        MONTH, "nutrient", "unit_name", F.kll_sketch_get_n_double("sketch").alias("n"), "history_n",
        F.kll_sketch_get_quantile_double("sketch", F.lit(MIDDLE)).alias("median_est"), of_history(LOW).alias("low_est"), of_history(HIGH).alias("high_est"),
    )
    return judged.withColumn("passed", F.expr("history_n = 0 OR median_est BETWEEN low_est AND high_est"))


def publish_amounts(store: TableStore, foods: DataFrame) -> DataFrame:
    """Load the publication months in ``foods``, and publish amounts only where they fit their history.

    Amounts of groups that pass go to gold, the others are set aside. A month that is loaded again replaces
    its amounts. As it belongs to the history of later months, these are judged again too, from their kept
    sketches; months before it are not touched. Returns the verdict on every month, nutrient and unit.
    """
    store.replace_partitions(monthly_amounts(foods), AMOUNTS, MONTH)
    loaded = monthly_amounts(foods).select(MONTH).distinct()
    amounts = store.read(AMOUNTS)
    store.replace_partitions(amount_sketches(amounts.join(loaded, MONTH, "left_semi")), SKETCHES, MONTH)
    verdict = judge_months(store.read(SKETCHES))
    first = loaded.agg(F.min(MONTH)).first()[0]
    if first is not None:
        passed = verdict.where(F.col(MONTH) >= first).select(
            F.col(MONTH).alias("_month"), F.col("nutrient").alias("_nutrient"), F.col("unit_name").alias("_unit"), "passed"
        )
        judged = amounts.where(F.col(MONTH) >= first).join(
            passed, (F.col(MONTH) == F.col("_month")) & F.col("nutrient").eqNullSafe(F.col("_nutrient")) & (F.col("unit_name") == F.col("_unit"))
        )
        months = [row[0] for row in amounts.where(F.col(MONTH) >= first).select(MONTH).distinct().collect()]
        for table, rows in ((AMOUNTS_GOLD, judged.where("passed")), (AMOUNTS_ASIDE, judged.where("NOT passed"))):
            store.drop_partitions(table, MONTH, months)
            store.replace_partitions(rows.select(amounts.columns), table, MONTH)
    return verdict


# ---------------------------------------------------------------------------------------
# jobs over a folder of landed source tables
# ---------------------------------------------------------------------------------------
def run_feed_field_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, run_label("feeds"))
    return record_feed_fields(store, source_table(spark, source_dir, "api_responses"))


def run_nutrient_drift_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, run_label("foods"))
    return publish_amounts(store, source_table(spark, source_dir, "nutrient_foods"))
