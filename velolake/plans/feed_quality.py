"""Feed-quality reports over the raw tables: a per-column profile and the reusable gate.

``column_profile`` counts the rows of each distinct value, one column at a time, and adds
up row count, NULLs, blank text and distinct values from these counts. A task holds values
of a single column, and the driver never sees more than the report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake.operators.quality import Rules, evaluate
from velolake.operators.transforms import union_all
from velolake.session import source_table

# The raw tables whose columns are profiled.
PROFILED_TABLES = (
    "police_calls",
    "api_responses",
    "nutrient_foods",
    "food",
    "branded_food",
    "produce",
    "gazetteer",
)

# The gate applied to each master table before it is trusted downstream.
MASTER_RULES = {
    "police_calls": Rules(
        required=("incident_number", "nature_of_call"), min_rows=1,
        not_null=("incident_number", "nature_of_call"), unique=("incident_number",),
    ),
    "nutrient_foods": Rules(required=("fdcId", "description"), min_rows=2, not_null=("fdcId", "description"), unique=("fdcId",)),
    "food": Rules(required=("fdc_id", "description"), min_rows=2, not_null=("fdc_id", "description"), unique=("fdc_id",)),
    "branded_food": Rules(required=("fdc_id",), min_rows=2, unique=("fdc_id",)),
    "produce": Rules(required=("name",), min_rows=1, not_null=("name",)),
}


def _short(text: Column) -> Column:
    """Long texts as their 64-character digest, so that counting distinct ones does not shuffle whole bodies."""
    return F.when(F.length(text) >= 64, F.sha2(text, 256)).otherwise(text)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, row_count, nulls, blanks, distinct_values."""
    return union_all(*[_profile(df, field, table_name) for field in df.schema.fields])


def _profile(df: DataFrame, field: T.StructField, table_name: str) -> DataFrame:
    value, is_text = F.col(f"`{field.name}`"), isinstance(field.dataType, T.StringType)
    blank = F.coalesce(~value.rlike(r"\S"), F.lit(False)) if is_text else F.lit(False)
    values = df.select((_short(value) if is_text else value).alias("value"), blank.alias("blank"))
    counted = values.groupBy("value", "blank").agg(F.count(F.lit(1)).alias("n"))

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    return counted.agg(
        rows_where(F.lit(True)).alias("row_count"), rows_where(F.col("value").isNull()).alias("nulls"),
        rows_where(F.col("blank")).alias("blanks"), F.count("value").alias("distinct_values"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "row_count", "nulls", "blanks", "distinct_values")


def table_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = column_profile(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def gate_report(tables: Mapping[str, DataFrame], rules: Mapping[str, Rules]) -> DataFrame:
    """The gate of each table as report rows ``(table_name, rule, subject, observed, passed)``."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        rows += [(name, *r) for r in evaluate(df, rules[name]).rows]
    return spark.createDataFrame(
        rows, "table_name string, rule string, subject string, observed bigint, passed boolean"
    )


def run_table_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_null_profile({t: source_table(spark, source_dir, t) for t in PROFILED_TABLES})


def run_gold_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return gate_report({t: source_table(spark, source_dir, t) for t in MASTER_RULES}, MASTER_RULES)
