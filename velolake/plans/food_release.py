"""The monthly food job: from the files of a release to published nutrients with brand details.

A single incomplete row doesn't stop a release. It is set aside with the reason in plain sight (its NULLs),
and everything else is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.operators.quality import Rules, enforce, evaluate, filter_null
from velolake.plans import foods as fd
from velolake.sources.tables import TableStore

FLAT_NUTRIENTS = "food_nutrient"
RELEASE_SCHEMAS = fd.RELEASE_SCHEMAS | {
    FLAT_NUTRIENTS: "fdc_id bigint, nutrient_number string, amount double, derivation_code string, derivation_description string",
}
QUARANTINE = "branded_nutrients_quarantine"
NEEDED = fd.BRANDED_COLUMNS[:5]
LEAST_ROWS = 2


def refresh_release(store: TableStore, manifest: dict[str, str], day) -> DataFrame:
    """Load a release and publish its complete nutrient rows; running it again changes nothing.

    ``manifest`` maps food, branded_food, nutrient and food_nutrient to their CSV files. Every file becomes
    a bronze table stamped with ``day``. Rows that lack one of the first five columns go to quarantine. With
    fewer than two complete rows the old gold stays. Returns, per nutrient and unit, the number of foods, of
    all silver rows, and of complete and incomplete ones.
    """
    fd.bronze_load(store, manifest, day, RELEASE_SCHEMAS)
    food, branded, nutrient, flat = (store.read(f"{name}_bronze") for name in ("food", "branded_food", "nutrient", FLAT_NUTRIENTS))
    store.overwrite(fd.food_documents(flat, food, nutrient), fd.FOOD_DOCUMENTS)
    store.overwrite(fd.branded_candidates(store.read(fd.FOOD_DOCUMENTS), branded, food), fd.BRANDED_SILVER)
    silver = store.read(fd.BRANDED_SILVER)
    enforce(evaluate(silver, Rules(required=fd.BRANDED_COLUMNS)), fd.BRANDED_GOLD)

    store.overwrite(filter_null(silver, NEEDED), QUARANTINE)
    complete = silver.dropna(subset=list(NEEDED))
    if evaluate(complete, Rules(min_rows=LEAST_ROWS)).passed:
        store.overwrite(complete, fd.BRANDED_GOLD)
    lacking = F.greatest(*[F.col(name).isNull() for name in NEEDED])
    return silver.groupBy("nutrient", "unit_name").agg(
        F.count_distinct("fdc_id").alias("foods"), F.count("*").alias("silver_rows"),
        F.count_if(~lacking).alias("complete_rows"), F.count_if(lacking).alias("incomplete_rows"),
    )
