"""Fruit and vegetable nutrient files -> long-form nutrient rows in three gold tables.

Each file has one row per food: a name, an energy text ``"kcal/kJ"`` and 20 measure
columns held as text. A run:

1. types both files (measures cast with ``try_cast``, so ``-``, ``n/a`` and blanks are
   NULL) and stamps the load day;
2. builds silver: energy split at the first ``/``, eight measures unpivoted to
   ``(nutrient, nutrient_amount, unit_name)`` rows (NULL amounts kept), fruit names cut
   to their first word and before any comma; vegetable names kept whole;
3. gates both files (rows present, no NULL description or nutrient) before any gold
   write, so one failing file blocks all three gold tables;
4. writes fruit gold, vegetable gold and their union from the checked silver, then
   purges the day from silver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.functions.columns import map_values, split_pair, stamp_date, text_before, try_double
from velolake.operators.quality import GateFailed, GateReport, Rules, evaluate
from velolake.operators.transforms import filter_batch, union_all, unpivot_measures
from velolake.session import run_label, source_table
from velolake.sources.files import csv_typed
from velolake.sources.tables import TableStore, delete_batch

# The 20 measure columns of a produce file, in file order.
MEASURES = (
    "water_g",
    "protein_g",
    "total_fat_g",
    "carbohydrates_g",
    "fiber_g",
    "sugars_g",
    "calcium_mg",
    "iron_mg",
    "magnessium_mg",
    "phosphorus_mg",
    "potassium_mg",
    "sodium_g",
    "vitamin_a_iu",
    "vitamin_c_mg",
    "vitamin_b1_mg",
    "vitamin_b2_mg",
    "vitamin_b3_mg",
    "vitamin_b5_mg",
    "vitamin_b6_mg",
    "vitamin_e_mg",
)
FILE_COLUMNS = ("name", "energy_kcal_kj", *MEASURES)

# Published nutrients: label -> source column, in output order; the unit of each label.
PUBLISHED = {
    "Water": "water_g",
    "Protein": "protein_g",
    "Total Fat": "total_fat_g",
    "Carbohydrates": "carbohydrates_g",
    "Fiber": "fiber_g",
    "Sugars": "sugars_g",
    "Sodium": "sodium_g",
    "Energy": "kj",
}
UNITS = {"Energy": "kJ"}
DEFAULT_UNIT = "g"

SILVER_COLUMNS = ("kind", "food_description", "nutrient", "nutrient_amount", "unit_name", "uploaded_date")
RULES = Rules(min_rows=1, not_null=("food_description", "nutrient"))
DAY = "uploaded_date"
DEFAULT_LOAD_DAY = _dt.date(2024, 12, 31)

TABLES = {
    "fruit": ("produce_fruit_bronze", "produce_fruit_silver", "produce_fruit_gold"),
    "vegetable": ("produce_vegetable_bronze", "produce_vegetable_silver", "produce_vegetable_gold"),
}
COMBINED_GOLD = "produce_nutrition_gold"


def typed_measures(df: DataFrame) -> DataFrame:
    """Name and energy as text, the 20 measures as doubles (non-numbers NULL)."""
    return df.select(
        *[c for c in df.columns if c not in MEASURES],
        *[try_double(m).alias(m) for m in MEASURES],
    )


def kj_part(energy: Column) -> Column:
    """The text after the first ``/`` as a double; NULL without ``/`` or a number."""
    slash = F.instr(energy, "/")
    return F.when(slash > 0, try_double(energy.substr(slash + 1, F.length(energy))))


def short_name(name: Column) -> Column:
    """A fruit's short description: the name up to its first space, then before a comma."""
    return text_before(name, " ", ",")


def nutrient_rows(typed: DataFrame, kind: str, day) -> DataFrame:
    """Eight (nutrient, amount, unit) rows per input row; NULL amounts are kept."""
    description = short_name(F.col("name")) if kind == "fruit" else F.col("name")
    staged = typed.select(
        description.alias("food_description"),
        *[F.col(src).alias(label) for label, src in PUBLISHED.items() if src != "kj"],
        kj_part(F.col("energy_kcal_kj")).alias("Energy"),
    )
    long = unpivot_measures(staged, ["food_description"], list(PUBLISHED), "nutrient", "nutrient_amount")
    return long.select(
        F.lit(kind).alias("kind"),
        "food_description",
        "nutrient",
        "nutrient_amount",
        map_values(F.col("nutrient"), UNITS, DEFAULT_UNIT).alias("unit_name"),
        F.lit(day).cast("date").alias(DAY),
    )


def produce_silver(produce: DataFrame, day) -> DataFrame:
    """Silver rows for both kinds from the landed produce table (kind says which file)."""
    typed = typed_measures(produce)
    return union_all(
        *[nutrient_rows(typed.where(F.col("kind") == k), k, day) for k in ("fruit", "vegetable")]
    )


def publish_produce(store: TableStore, files: dict[str, DataFrame], day) -> dict[str, GateReport]:
    """Bronze and silver for each file, both gates, then the three gold tables.

    ``files`` maps ``fruit`` / ``vegetable`` to the typed file rows. Raises ``GateFailed``
    (naming every failed rule of every file) before any gold write if either file fails;
    silver keeps the day for a retry.
    """
    reports: dict[str, GateReport] = {}
    for kind, rows in files.items():
        bronze, silver, _ = TABLES[kind]
        store.replace_partition(stamp_date(rows, DAY, day), bronze, DAY, day)
        typed = filter_batch(store.read(bronze), DAY, day)
        store.replace_partition(nutrient_rows(typed, kind, day), silver, DAY, day)
        reports[kind] = evaluate(filter_batch(store.read(silver), DAY, day), RULES)
    failed = [f"{k}: {'; '.join(r.failures)}" for k, r in reports.items() if not r.passed]
    if failed:
        first = next(r for r in reports.values() if not r.passed)
        raise GateFailed(first, "produce gold (" + " | ".join(failed) + ")")
    checked = {k: filter_batch(store.read(TABLES[k][1]), DAY, day).select(*SILVER_COLUMNS) for k in files}
    for kind, rows in checked.items():
        store.overwrite(rows, TABLES[kind][2])
    store.overwrite(union_all(*[store.read(TABLES[k][2]) for k in checked]), COMBINED_GOLD)
    for kind in checked:
        delete_batch(store, TABLES[kind][1], DAY, day)
    return reports


def read_produce_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read each kind's CSV file by position: the header's names are ignored and the 22
    columns are bound to ``name, energy_kcal_kj`` and the 20 measures; ``kind`` records
    which file a row came from."""
    parts = [
        csv_typed(spark, path, FILE_COLUMNS, text_columns=("name", "energy_kcal_kj")).select(
            F.lit(kind).alias("kind"), *FILE_COLUMNS
        )
        for kind, path in paths.items()
    ]
    return union_all(*parts)


def load_produce_bronze(store: TableStore, typed: DataFrame, day) -> None:
    """Write each kind's typed rows to its bronze table, stamped with the load day."""
    for kind, (bronze, _, _) in TABLES.items():
        rows = stamp_date(typed.where(F.col("kind") == kind).drop("kind"), DAY, day)
        store.replace_partition(rows, bronze, DAY, day)


# ---------------------------------------------------------------------------------------
# reports
# ---------------------------------------------------------------------------------------
def name_collisions(produce: DataFrame) -> DataFrame:
    """Fruit short names that merge two or more different full names."""
    fruit = produce.where((F.col("kind") == "fruit") & F.col("name").isNotNull())
    return (
        fruit.groupBy(short_name(F.col("name")).alias("short_name"))
        .agg(F.count_distinct("name").alias("names"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("names") >= 2)
    )


def top_nutrient(silver: DataFrame, k: int = 5) -> DataFrame:
    """Per nutrient, the k descriptions with the highest mean amount."""
    means = (
        silver.where(F.col("nutrient_amount").isNotNull() & F.col("food_description").isNotNull())
        .groupBy("nutrient", "food_description")
        .agg(F.avg("nutrient_amount").alias("mean_amount"), F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("nutrient").orderBy(F.col("mean_amount").desc(), F.col("food_description"))
    ranked = means.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "nutrient", F.col("rank").cast("int").alias("rank"), "food_description", "mean_amount", "n"
    )


def energy_check(produce: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose energy text is not two numbers joined by ``/``, or whose parts disagree."""
    kcal, kj = (try_double(part) for part in split_pair("energy_kcal_kj"))
    readable = (F.regexp_count("energy_kcal_kj", F.lit("/")) == 1) & kcal.isNotNull() & kj.isNotNull()
    staged = produce.select(
        "kind", "name", "energy_kcal_kj", kcal.alias("kcal"), kj.alias("kj"),
        F.coalesce(readable, F.lit(False)).alias("_readable"),
    )
    expected = F.lit(4.184) * F.col("kcal")
    problem = F.when(~F.col("_readable"), "unreadable").when(
        F.abs(F.col("kj") - expected) > F.lit(tolerance) * F.abs(expected), "mismatch"
    )
    return staged.select("kind", "name", "energy_kcal_kj", "kcal", "kj", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


# ---------------------------------------------------------------------------------------
# jobs over a folder of landed source tables
# ---------------------------------------------------------------------------------------
def run_produce_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    produce = source_table(spark, source_dir, "produce")
    store = TableStore(spark, run_label("produce"))
    files = {k: typed_measures(produce.where(F.col("kind") == k).select(*FILE_COLUMNS)) for k in ("fruit", "vegetable")}
    try:
        publish_produce(store, files, DEFAULT_LOAD_DAY)
        return store.read(COMBINED_GOLD).select(*SILVER_COLUMNS)
    except GateFailed:
        return union_all(*[store.read(TABLES[k][1]).select(*SILVER_COLUMNS) for k in files])


def run_produce_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return name_collisions(source_table(spark, source_dir, "produce"))


def run_produce_top_nutrient(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_nutrient(produce_silver(source_table(spark, source_dir, "produce"), DEFAULT_LOAD_DAY))


def run_produce_energy_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return energy_check(source_table(spark, source_dir, "produce"))
