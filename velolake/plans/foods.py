"""Branded-food release -> allow-listed nutrients with brand details, and food reports.

Inputs: the nested food documents (``fdcId, description, publicationDate,
foodNutrients array<struct>``), the food master rows and the brand rows.

* ``explode_nutrients``   one row per food and listed nutrient (NULL/empty arrays drop).
* ``branded_candidates``  allow-listed nutrients (exact names and patterns below), unit
                          present and not ``KCAL``, left-joined to brand rows; each
                          matching food master row multiplies the row, as the equi-join
                          it replaces would. The amount is the nutrient's quantity.
* ``publish_branded``     write silver, gate (ten columns, two rows, first five complete),
                          replace gold only when the gate passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.functions.columns import comparison_text, stamp_date
from velolake.operators.joins import left_enrich
from velolake.operators.publish import promote
from velolake.operators.quality import GateFailed, GateReport, Rules, exists_where
from velolake.operators.transforms import explode_array, filter_any_of, filter_not_equal, flatten_struct, redistribute, rename_columns, row_count, union_all
from velolake.session import checkpoint_dir, run_label, source_table
from velolake.sources.files import csv_multiline
from velolake.sources.tables import TableStore

# Nutrients kept in the branded table: exact names, then LIKE patterns.
ALLOWED_NUTRIENTS = (
    "Carbohydrate, by summation",
    "Energy",
    "Fructose",
    "Glucose",
    "Protein",
    "Total Sugars",
    "Water",
)
ALLOWED_PATTERNS = ("%Fatty acids%", "Fiber%", "%Sodium%")
EXCLUDED_UNIT = "KCAL"

EXPLODED_COLUMNS = (
    "fdc_id",
    "food_description",
    "publication_date",
    "amount",
    "derivation_code",
    "derivation_description",
    "nutrient",
    "nutrient_number",
    "unit_name",
)
BRANDED_COLUMNS = (
    "fdc_id",
    "food_description",
    "nutrient",
    "nutrient_amount",
    "unit_name",
    "brand_owner",
    "brand_name",
    "subbrand_name",
    "ingredients",
    "branded_food_category",
)
# Columns of the release files. Nutrient numbers are codes: as text they keep leading zeros.
RELEASE_SCHEMAS = {
    "food": "fdc_id bigint, data_type string, description string, food_category_id bigint, market_country string, publication_date date",
    "branded_food": "fdc_id bigint, brand_owner string, brand_name string, subbrand_name string, ingredients string, "
    "not_a_significant_source_of string, serving_size double, serving_size_unit string, branded_food_category string, modified_date date",
    "nutrient": "id bigint, name string, unit_name string, nutrient_nbr string, rank int",
}
BRANDED_RULES = Rules(required=BRANDED_COLUMNS, min_rows=2, not_null=BRANDED_COLUMNS[:5])
BRANDED_SILVER, BRANDED_GOLD = "branded_nutrients_silver", "branded_nutrients_gold"
CURRENT_FOODS = "foods_current"
FOOD_DOCUMENTS = "food_documents"

# Nutrient names used by the per-food profile.
CARBOHYDRATE_NAMES = ("Carbohydrate, by difference", "Carbohydrate, by summation")
PROTEIN_NAME, FAT_NAME, SUGARS_NAME = "Protein", "Total lipid (fat)", "Total Sugars"
SODIUM_NAME = "Sodium, Na"
SERVING_UNITS = ("g", "GRM", "ml", "MLT")
KJ_PER_KCAL = 4.184


# ---------------------------------------------------------------------------------------
# explode and publish
# ---------------------------------------------------------------------------------------
def explode_nutrients(foods: DataFrame) -> DataFrame:
    """One row per element of ``foodNutrients``; a NULL or empty array gives no row."""
    items = explode_array(foods, "foodNutrients", ["fdcId", "description", "publicationDate"])
    named = rename_columns(items, {"fdcId": "fdc_id", "description": "food_description", "publicationDate": "publication_date", "item": "item"})
    fields = {
        "amount": "amount", "derivationCode": "derivation_code", "derivationDescription": "derivation_description",
        "name": "nutrient", "number": "nutrient_number", "unitName": "unit_name",
    }
    return flatten_struct(named, "item", fields, keep=EXPLODED_COLUMNS[:3])


def branded_candidates(foods: DataFrame, branded: DataFrame, food: DataFrame) -> DataFrame:
    """Allow-listed nutrient rows with brand details (before the gate)."""
    listed = filter_any_of(explode_nutrients(foods), "nutrient", ALLOWED_NUTRIENTS, ALLOWED_PATTERNS)
    rows = filter_not_equal(listed, "unit_name", EXCLUDED_UNIT).select("fdc_id", "food_description", "nutrient", F.col("amount").alias("nutrient_amount"), "unit_name")
    brands = branded.select(
        "fdc_id", "brand_owner", "brand_name", "subbrand_name", "ingredients", "branded_food_category"
    )
    # the food master join contributes only its multiplicity: count rows per id first so
    # repeated ids are reduced on each executor, then repeat each joined row that often
    masters = food.groupBy("fdc_id").agg(F.count(F.lit(1)).alias("_copies"))
    joined = left_enrich(rows, [brands, masters], "fdc_id")
    repeated = joined.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)).cast("int")))
    )
    return repeated.select(*BRANDED_COLUMNS)


def publish_branded(store: TableStore, rows: DataFrame) -> GateReport:
    """Write silver; only if the written rows pass the gate is gold replaced."""
    store.overwrite(rows, BRANDED_SILVER)
    return promote(store, BRANDED_SILVER, BRANDED_GOLD, BRANDED_RULES)


def bronze_load(
    store: TableStore, manifest: dict[str, str], day, schemas: dict[str, str] = RELEASE_SCHEMAS, suffix: str = "_bronze"
) -> DataFrame:
    """Load each CSV file of a release into its own bronze table, stamped with the load day.

    ``manifest`` maps a table name to its file(s). Quoted cells may hold commas, doubled quotes
    and newlines. ``schemas`` declares the columns of a table; those of a table that it lacks are
    inferred. Each table is replaced whole. A file with newlines in its cells is read by one task, so its
    rows are dealt out before they are written.
    Returns one row per table: table_name, row_count, column_count.
    """
    spark = store.spark
    report = [spark.createDataFrame([], "table_name string, row_count bigint, column_count int")]
    for name, path in manifest.items():
        rows = csv_multiline(spark, path, schemas.get(name))
        dealt = redistribute(rows, keys=[f"`{column}`" for column in rows.columns])
        store.overwrite(stamp_date(dealt, "uploaded_date", day), f"{name}{suffix}")
        written = store.read(f"{name}{suffix}")
        report.append(row_count(written).select(F.lit(name).alias("table_name"), "row_count", F.lit(len(written.columns)).alias("column_count")))
    return union_all(*report)


def food_documents(flat: DataFrame, food: DataFrame, nutrient: DataFrame) -> DataFrame:
    """Nested food documents from a release's flat nutrient rows, in the form ``explode_nutrients`` reads.

    ``flat`` has fdc_id, nutrient_number, amount, derivation_code and derivation_description. Names and
    units come from the nutrient catalogue; rows with an unknown number are left out. Every food id
    gives one document, described by its latest master row; without nutrients its list is empty.
    """
    catalogue = nutrient.groupBy(F.col("nutrient_nbr").alias("nutrient_number")).agg(
        F.min(F.struct("id", "name", "unit_name")).alias("known")
    )
    entry = F.struct(
        F.col("nutrient_number").alias("number"), "amount", F.col("derivation_code").alias("derivationCode"),
        F.col("derivation_description").alias("derivationDescription"), "known.name", F.col("known.unit_name").alias("unitName"),
    )
    fields = ("amount", "derivationCode", "derivationDescription", "name", "number", "unitName")
    nested = flat.join(catalogue, "nutrient_number").groupBy("fdc_id").agg(F.sort_array(F.collect_list(entry)).alias("items")).select(
        "fdc_id", F.transform("items", lambda item: F.struct(*[item[f].alias(f) for f in fields])).alias("foodNutrients")
    )
    latest = F.struct(-F.coalesce(F.unix_date("publication_date"), F.lit(-(2**31 - 1))), F.col("description").isNull(), "description", "publication_date")
    masters = food.groupBy("fdc_id").agg(F.min(latest).alias("row"))
    return masters.join(nested, "fdc_id", "left").select(
        F.col("fdc_id").alias("fdcId"),
        "row.description",
        F.date_format("row.publication_date", "yyyy-MM-dd").alias("publicationDate"),
        F.coalesce("foodNutrients", F.array().cast(nested.schema["foodNutrients"].dataType)).alias("foodNutrients"),
    )


# ---------------------------------------------------------------------------------------
# exact order statistics without gathering a group's rows
# ---------------------------------------------------------------------------------------
def nearest_rank(df: DataFrame, keys: list[str], value: str, fractions: dict[str, float], slices: int = 64) -> DataFrame:
    """Per group, the smallest value with at least ``fraction`` of the values at or below it.

    Values are first counted per (group, value) - a partial aggregate. Approximate quantiles
    then cut each group's distinct values into slices that are ordered in separate tasks, so
    one very large group does not meet in one of them; the slices' totals make the ranks
    exact. Returns keys, ``n`` and one column per fraction name.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    edges = counts.groupBy(*keys).agg(F.percentile_approx(value, [i / slices for i in range(1, slices)]).alias("_edges"))
    cut = join_null_safe(counts, edges, keys).select(
        *keys, value, "_c", F.size(F.filter("_edges", lambda edge: edge < F.col(value))).alias("_slice")
    )
    place = [*keys, "_slice"]
    running = Window.partitionBy(*place).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    group = Window.partitionBy(*keys)
    totals = cut.groupBy(*place).agg(F.sum("_c").alias("_in")).select(
        *place,
        F.sum("_in").over(group).alias("n"),
        (F.sum("_in").over(group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_in")).alias("_before"),
    )
    ranked = join_null_safe(cut.withColumn("_upto", F.sum("_c").over(running)), totals, place)
    aggs = [
        F.min(F.when(F.col("_before") + F.col("_upto") >= F.ceil(F.col("n") * F.lit(q)), F.col(value))).alias(name)
        for name, q in fractions.items()
    ]
    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), *aggs)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other (NULL is its own group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


# ---------------------------------------------------------------------------------------
# reports
# ---------------------------------------------------------------------------------------
def nutrient_profile(exploded: DataFrame) -> DataFrame:
    """One row per food with gram amounts of carbohydrate, protein, fat and sugars."""
    rows = exploded.where(F.col("amount").isNotNull() & (F.col("unit_name") == "G"))

    def largest(cond: Column) -> Column:
        return F.max(F.when(cond, F.col("amount")))

    return rows.groupBy("fdc_id").agg(
        F.min("food_description").alias("description"),
        largest(F.col("nutrient").isin(list(CARBOHYDRATE_NAMES))).alias("carbohydrate"),
        largest(F.col("nutrient") == PROTEIN_NAME).alias("protein"),
        largest(F.col("nutrient") == FAT_NAME).alias("fat"),
        largest(F.col("nutrient") == SUGARS_NAME).alias("sugars"),
    )


def energy_pairs(exploded: DataFrame) -> DataFrame:
    """Per food, the largest stated kilocalories and kilojoules (either may be NULL)."""
    rows = exploded.where((F.col("nutrient") == "Energy") & F.col("amount").isNotNull())
    return rows.groupBy("fdc_id").agg(
        F.max(F.when(F.col("unit_name") == "KCAL", F.col("amount"))).alias("kcal"),
        F.max(F.when(F.col("unit_name") == "kJ", F.col("amount"))).alias("kj"),
    )


def energy_consistency(exploded: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Foods whose kilojoules differ from 4.184 x kilocalories by more than ``tolerance``."""
    pairs = energy_pairs(exploded).where(F.col("kcal").isNotNull() & F.col("kj").isNotNull())
    expected = F.lit(KJ_PER_KCAL) * F.col("kcal")
    return pairs.where(F.abs(F.col("kj") - expected) > F.lit(tolerance) * expected).select(
        "fdc_id", "kcal", "kj", F.try_divide("kj", "kcal").alias("ratio")
    )


def macro_energy_check(exploded: DataFrame) -> DataFrame:
    """Declared kilocalories against 4/4/9 kcal per gram of protein, carbohydrate and fat."""
    profile = nutrient_profile(exploded).where(
        F.col("protein").isNotNull() & F.col("carbohydrate").isNotNull() & F.col("fat").isNotNull()
    )
    kcal = energy_pairs(exploded).where(F.col("kcal").isNotNull()).select("fdc_id", "kcal")
    implied = 4 * F.col("protein") + 4 * F.col("carbohydrate") + 9 * F.col("fat")
    joined = profile.join(kcal, "fdc_id").select("fdc_id", "kcal", implied.alias("implied"))
    diff = F.col("kcal") - F.col("implied")
    return joined.select(
        "fdc_id",
        "kcal",
        "implied",
        diff.alias("diff"),
        ((F.abs(diff) > 0.2 * F.greatest("kcal", "implied")) & (F.abs(diff) > 20)).alias("flagged"),
    )


def category_nutrient_stats(candidates: DataFrame) -> DataFrame:
    """Per brand category, nutrient and unit: foods, count, mean, min, max, lower median.

    Repeated rows are told by a digest of their texts, so that no task holds whole ingredient lists.
    """
    keys = ["branded_food_category", "nutrient", "unit_name"]
    used = ["fdc_id", *keys, "nutrient_amount"]
    # each text with its length, so that different columns never read the same
    texts = [F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-")) for c in candidates.columns if c not in used]
    rows = candidates.select(*used, F.unhex(F.sha2(F.concat(*texts), 256)).alias("_texts")).dropDuplicates()
    stats = rows.groupBy(*keys).agg(
        F.count_distinct("fdc_id").alias("foods"),
        F.count("nutrient_amount").alias("n"),
        F.avg("nutrient_amount").alias("mean_amount"),
        F.min("nutrient_amount").alias("min_amount"),
        F.max("nutrient_amount").alias("max_amount"),
    )
    medians = nearest_rank(rows, keys, "nutrient_amount", {"median_amount": 0.5}).drop("n")
    return join_null_safe(stats, medians, keys, "left").select(
        *keys, "foods", "n", "mean_amount", "min_amount", "max_amount", "median_amount"
    )


def nutrient_outliers(exploded: DataFrame, fence: float = 3.0) -> DataFrame:
    """Amounts beyond ``fence`` interquartile ranges from the nearest-rank quartiles."""
    rows = exploded.where(F.col("amount").isNotNull() & F.col("unit_name").isNotNull())
    keys = ["nutrient", "unit_name"]
    q = nearest_rank(rows, keys, "amount", {"q1": 0.25, "q3": 0.75}).drop("n")
    joined = join_null_safe(rows, q, keys).select("fdc_id", "nutrient", "unit_name", "amount", "q1", "q3")
    iqr = F.col("q3") - F.col("q1")
    return joined.where(
        (F.col("amount") > F.col("q3") + fence * iqr) | (F.col("amount") < F.col("q1") - fence * iqr)
    )


def nutrient_median_approx(exploded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per nutrient and unit (rank error about n / accuracy)."""
    rows = exploded.where(F.col("amount").isNotNull())
    return rows.groupBy("nutrient", "unit_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("amount", 0.5, accuracy).alias("median_est")
    )


def nutrient_catalog_check(exploded: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Nested entries whose code is unknown, or whose name or unit disagrees with it."""
    found = exploded.groupBy("nutrient_number", "nutrient", "unit_name").agg(
        F.count(F.lit(1)).alias("entries")
    )
    cat = catalogue.select(
        F.col("nutrient_nbr").alias("_nbr"), F.col("name").alias("_name"), F.col("unit_name").alias("_unit")
    )
    joined = found.join(cat, found["nutrient_number"] == cat["_nbr"], "left")
    problem = (
        F.when(F.col("_nbr").isNull(), "unknown_code")
        .when(~F.col("nutrient").eqNullSafe(F.col("_name")), "name_mismatch")
        .when(~F.col("unit_name").eqNullSafe(F.col("_unit")) | F.col("unit_name").isNull(), "unit_mismatch")
    )
    return joined.select("nutrient_number", "nutrient", "unit_name", problem.alias("problem"), "entries").where(
        F.col("problem").isNotNull()
    )


def sodium_per_serving(exploded: DataFrame, branded: DataFrame) -> DataFrame:
    """Milligrams of sodium per declared serving, from per-100 g/ml amounts."""
    sodium = (
        exploded.where((F.col("nutrient") == SODIUM_NAME) & (F.col("unit_name") == "MG"))
        .groupBy("fdc_id")
        .agg(F.max("amount").alias("sodium"))
    )
    servings = (
        branded.where(F.col("serving_size").isNotNull() & F.col("serving_size_unit").isin(list(SERVING_UNITS)))
        .select("fdc_id", "serving_size")
        .distinct()
    )
    return servings.join(sodium, "fdc_id").select(
        "fdc_id", "serving_size", (F.col("sodium") * F.col("serving_size") / 100).alias("sodium_mg_per_serving")
    )


def top_protein_per_category(exploded: DataFrame, branded: DataFrame, k: int = 10) -> DataFrame:
    """The k foods with the most protein per brand category.

    ``row_number() <= k`` lets Spark keep only k rows per category in each task before
    the shuffle, so a very large category is never gathered whole.
    """
    protein = nutrient_profile(exploded).where(F.col("protein").isNotNull()).select("fdc_id", "protein")
    categories = (
        branded.where(F.col("branded_food_category").isNotNull())
        .select("fdc_id", "branded_food_category")
        .distinct()
    )
    ranked = protein.join(categories, "fdc_id").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("branded_food_category").orderBy(F.col("protein").desc(), F.col("fdc_id"))
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "branded_food_category", F.col("rank").cast("int").alias("rank"), "fdc_id", "protein"
    )


def brand_owner_summary(branded: DataFrame) -> DataFrame:
    """Per owner (compared without case or outer spaces): foods, brands, categories, last change."""
    rows = branded.where(F.col("brand_owner").isNotNull())
    return rows.groupBy(comparison_text("brand_owner").alias("owner")).agg(
        F.count_distinct("fdc_id").alias("foods"),
        F.count_distinct("brand_name").alias("brands"),
        F.count_distinct("branded_food_category").alias("categories"),
        F.max("modified_date").alias("last_modified"),
    )


def outside_parentheses(text: Column) -> Column:
    """The text without what stands in parentheses, nested ones included."""
    pieces = F.regexp_extract_all(text, F.lit(r"[()]|[^()]+"), F.lit(0))

    def step(done: Column, piece: Column) -> Column:
        depth = done["depth"] + F.when(piece == "(", 1).when((piece == ")") & (done["depth"] > 0), -1).otherwise(0)
        kept = F.when((done["depth"] == 0) & ~piece.isin("(", ")"), piece).otherwise("")
        return F.struct(depth.alias("depth"), F.concat(done["kept"], kept).alias("kept"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept")), step, lambda done: done["kept"])


def ingredient_terms(branded: DataFrame) -> DataFrame:
    """Distinct (fdc_id, term): the ingredient list upper-cased, parenthesised text removed,
    split at commas, periods, colons and newlines, trimmed, empty parts dropped."""
    pairs = branded.where(F.col("ingredients").isNotNull()).select("fdc_id", "ingredients").distinct()
    cleaned = outside_parentheses(F.upper("ingredients"))
    terms = pairs.select("fdc_id", F.explode(F.split(cleaned, r"[,.:\n]")).alias("term"))
    return terms.select("fdc_id", F.trim("term").alias("term")).where(F.col("term") != "").distinct()


def ingredient_term_counts(branded: DataFrame, k: int = 100) -> DataFrame:
    """The k ingredient terms listed by the most foods."""
    counted = ingredient_terms(branded).groupBy("term").agg(F.count(F.lit(1)).alias("foods"))
    order = [F.col("foods").desc(), F.col("term").asc()]
    top = counted.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "foods")


def near_set_keys(threshold: float):
    """A vectorised UDF: distinct term hashes of a set -> keys of which near sets share at least one.

    A set of n terms and a smaller one with Jaccard similarity >= ``threshold`` differ in at most
    n / (threshold / (1 - threshold) + 1/2) terms. The terms are dealt by hash into half as many parts, plus
    one, so in some part the two differ by one term at most. Each part gives the digest of its terms, and
    those of its terms without each single one (``cut``). The smaller set may need the number of parts of the
    larger one, so a set near the next number gives keys for both; ``own`` marks those of its own number.
    Everything the UDF needs is defined inside it, so it ships to Python workers without the package.
    """
    per_difference, margin = threshold / (1 - threshold) + 0.5, 1e-9

    def number_of_parts(sizes):
        return np.floor(sizes / per_difference + margin).astype(np.int64) // 2 + 1

    @F.arrow_udf("array<struct<parts:int,part:int,digest:bigint,cut:boolean,own:boolean>>")
    def keys(term_hashes: pa.Array) -> pa.Array:
        sizes = np.diff(term_hashes.offsets.to_numpy())
        hashes, owner = term_hashes.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
        least, most = number_of_parts(sizes), number_of_parts(np.floor(sizes / threshold + margin))
        found = []
        for parts in range(least.min(initial=1), most.max(initial=0) + 1):
            wanted = (least <= parts) & (parts <= most)
            terms = wanted[owner]
            cell = owner[terms] * parts + hashes[terms] % parts
            digests = np.zeros(len(sizes) * parts, np.int64)
            np.bitwise_xor.at(digests, cell, hashes[terms])
            whole = np.flatnonzero(np.repeat(wanted, parts))
            # in a single part, a set without one term is near the whole set only if that has enough terms
            single = np.ones(len(cell), bool) if parts > 1 else (sizes - 1 >= threshold * sizes - margin)[owner[terms]]
            cells = np.concatenate([whole, cell[single]])
            digest = np.concatenate([digests[whole], (digests[cell] ^ hashes[terms])[single]])
            found.append((cells // parts, np.full(len(cells), parts), cells % parts, digest, np.arange(len(cells)) >= len(whole)))
        if not found:
            return pa.array([[]] * len(sizes), keys_type)
        of, parts, part, digest, cut = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(of, kind="stable")
        columns = [parts.astype(np.int32), part.astype(np.int32), digest, cut, parts == least[of]]
        rows = pa.StructArray.from_arrays([pa.array(column[order]) for column in columns], fields=list(keys_type.value_type))
        until = np.append(0, np.cumsum(np.bincount(of, minlength=len(sizes)))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(until), rows)

    named = {"parts": pa.int32(), "part": pa.int32(), "digest": pa.int64(), "cut": pa.bool_(), "own": pa.bool_()}
    keys_type = pa.list_(pa.struct(list(named.items())))
    return keys


def food_term_sets(branded: DataFrame, min_terms: int = 3) -> DataFrame:
    """Per food with at least ``min_terms`` ingredient terms: the sorted terms and a key equal for equal sets."""
    return (
        ingredient_terms(branded)
        .groupBy("fdc_id")
        .agg(F.array_sort(F.collect_set("term")).alias("terms"))
        .where(F.size("terms") >= min_terms)
        .withColumn("set_key", F.sha2(F.concat_ws("\u0001", "terms"), 256))
    )


def food_duplicate_groups(branded: DataFrame, min_terms: int = 3) -> DataFrame:
    """Foods made of the same ingredients: one row per food, with its group's smallest id, size and owners.

    Grows with the number of foods, unlike the pairs of ``food_near_duplicates``.
    """
    members = food_term_sets(branded, min_terms).select("fdc_id", "set_key")
    owners = branded.select("fdc_id", comparison_text("brand_owner").alias("owner")).distinct()
    groups = members.join(owners, "fdc_id").groupBy("set_key").agg(
        F.min("fdc_id").alias("group_id"),
        F.count_distinct("fdc_id").alias("group_size"),
        F.count_distinct("owner").alias("owners"),
    )
    return members.join(groups.where("group_size > 1"), "set_key").drop("set_key")


def _food_pairs(links: DataFrame, members: DataFrame, block_foods: int = 1000) -> DataFrame:
    """All pairs (x, y) of foods whose sets are linked; ``links`` (ka, kb, similarity) may link a set to itself.

    The foods of a set are dealt into blocks, and every two blocks meet on their own, so the pairs of
    one very common set are made in many tasks.
    """
    blocks = members.groupBy("set_key").agg(F.ceil(F.count(F.lit(1)) / block_foods).cast("int").alias("blocks"))
    dealt = members.join(blocks, "set_key").withColumn("block", F.pmod(F.xxhash64("fdc_id"), "blocks").cast("int"))

    def side(name: str, frame: DataFrame, *columns: str) -> DataFrame:
        return frame.select(F.col("set_key").alias(f"k{name}"), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    numbers = [F.explode(F.sequence(F.lit(0), F.col(f"blocks_{n}") - 1)).alias(f"block_{n}") for n in "ab"]
    meetings = (
        links.join(side("a", blocks, "blocks"), "ka").join(side("b", blocks, "blocks"), "kb")
        .select("*", numbers[0]).select("*", numbers[1]).where("ka <> kb OR block_a <= block_b")
    )
    pairs = meetings.join(side("a", dealt, "block", "fdc_id"), ["ka", "block_a"]).join(side("b", dealt, "block", "fdc_id"), ["kb", "block_b"])
    return pairs.where("ka <> kb OR block_a < block_b OR fdc_id_a < fdc_id_b").select(
        F.col("fdc_id_a").alias("x"), F.col("fdc_id_b").alias("y"), "similarity"
    )


def _near_sets(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different sets (set_id, foods, term_hashes) with similarity >= ``threshold``, each once.

    A set of ``left`` meets a set of ``right`` that has the same terms in some part, or one more. With both
    frames the same, these are all near pairs. Returns ka, kb, foods_a, foods_b, similarity.
    """
    def keyed(sets: DataFrame, name: str) -> DataFrame:
        rows = sets.select("*", F.inline(near_set_keys(threshold)("term_hashes")))
        hashes = F.when(F.col("parts") > 1, F.col("term_hashes"))  # a single part needs no further look
        columns = {"k": "set_id", "foods_": "foods", "cut_": "cut", "own_": "own"}
        return rows.select(
            "parts", "part", "digest", F.size("term_hashes").alias(f"n_{name}"), hashes.alias(f"terms_{name}"),
            *[F.col(column).alias(f"{prefix}{name}") for prefix, column in columns.items()],
        )

    met = keyed(left, "a").where("NOT cut_a").join(keyed(right, "b"), ["parts", "part", "digest"]).where(
        "ka <> kb AND (own_a OR own_b) AND (cut_b OR ka < kb)"
    )
    common = F.size(F.array_intersect("terms_a", "terms_b"))
    scored = met.withColumn(
        "similarity", F.when(F.col("parts") == 1, F.col("n_a") / F.col("n_b")).otherwise(common / (F.col("n_a") + F.col("n_b") - common))
    ).where(F.col("similarity") >= threshold)
    # a pair that also meets in an earlier part counts there
    differing = "concat(array_except(terms_a, terms_b), array_except(terms_b, terms_a))"
    earlier = f"exists(sequence(0, part), q -> q < part AND size(filter({differing}, h -> pmod(h, parts) = q)) <= 1)"
    return scored.where(f"part = 0 OR NOT {earlier}").select("ka", "kb", "foods_a", "foods_b", "similarity")


def food_near_duplicates(branded: DataFrame, threshold: float = 0.9, min_terms: int = 3, block_foods: int = 1000) -> DataFrame:
    """Pairs of foods whose ingredient term sets have Jaccard similarity >= ``threshold``; none is missed.

    Identical term sets are grouped first (their members pair at similarity 1.0). Distinct sets meet through
    keys that near sets must share (``near_set_keys``). For sets of up to 18 terms at 0.9 every meeting is a
    result; larger ones are compared term by term where they meet. The foods of a set travel with its keys,
    so that pairs, which can outgrow the input by far, are made in the join itself and are never shuffled.
    Only sets of more than ``block_foods`` foods are paired afterwards, by blocks.
    """
    sets = food_term_sets(branded, min_terms)
    checkpoint_dir(branded.sparkSession)
    members = sets.select("set_key", "fdc_id")
    common = members.groupBy("set_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_foods)
    groups = sets.join(common, "set_key", "left").groupBy("set_key").agg(
        F.first(F.transform("terms", lambda term: F.xxhash64(term))).alias("term_hashes"),
        F.min("fdc_id").alias("set_id"),
        F.collect_list(F.when(F.col("_n").isNull(), F.col("fdc_id"))).alias("foods"),  # empty for a common set
        F.count(F.lit(1)).alias("n_foods"),
    ).checkpoint()
    few, many = groups.where("size(foods) > 0"), groups.where("size(foods) = 0")
    near = _near_sets(few, few, threshold).select("foods_b", "similarity", F.explode("foods_a").alias("x"))
    near = near.select("x", F.explode("foods_b").alias("y"), "similarity")

    links = groups.where("n_foods > 1").select(F.col("set_id").alias("ka"), F.col("set_id").alias("kb"), F.lit(1.0).alias("similarity"))
    if exists_where(many, F.lit(True)):
        for one, other in ((many, groups), (few, many)):
            links = links.unionByName(_near_sets(one, other, threshold).select("ka", "kb", "similarity"))
    keyed = members.join(groups.select("set_key", "set_id"), "set_key").select(F.col("set_id").alias("set_key"), "fdc_id")
    pairs = near.unionByName(_food_pairs(links, keyed, block_foods))
    return pairs.select(
        F.least("x", "y").alias("fdc_id_a"), F.greatest("x", "y").alias("fdc_id_b"), "similarity"
    )


def food_search_index(foods: DataFrame, food: DataFrame) -> DataFrame:
    """Word -> sorted distinct ids of the foods whose description contains it."""
    described = foods.select(F.col("fdcId").alias("id"), "description").unionByName(
        food.select(F.col("fdc_id").alias("id"), "description")
    )
    words = described.select(
        "id", F.explode(F.split(F.upper("description"), r"[^\p{L}\p{N}]+")).alias("word")
    ).where(F.col("word") != "").distinct()
    return words.groupBy("word").agg(F.array_sort(F.collect_list("id")).alias("foods")).select(
        "word", "foods", F.size("foods").cast("long").alias("n_foods")
    )


def parse_publication_date(c: Column) -> Column:
    """``yyyy-MM-dd`` or ``MM/dd/yyyy`` -> date; anything else NULL."""
    return F.coalesce(F.try_to_date(c, "yyyy-MM-dd"), F.try_to_date(c, "MM/dd/yyyy"))


def food_versions(foods: DataFrame) -> DataFrame:
    """Each nested food row as a candidate version."""
    return foods.select(
        F.col("fdcId").alias("fdc_id"),
        "description",
        parse_publication_date(F.col("publicationDate")).alias("publication_date"),
        F.coalesce(F.size("foodNutrients"), F.lit(0)).cast("int").alias("nutrients"),
    ).withColumn("nutrients", F.when(F.col("nutrients") < 0, 0).otherwise(F.col("nutrients")))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per food id: latest date (NULL dates last), then the largest description."""
    picked = versions.groupBy("fdc_id").agg(
        F.max(F.struct("publication_date", "description", "nutrients")).alias("v")
    )
    return picked.select("fdc_id", "v.description", "v.publication_date", "v.nutrients")


def upsert_current_foods(store: TableStore, foods: DataFrame, buckets: int = 16) -> DataFrame:
    """Merge a release into the keyed current-foods table; an older version never
    replaces a newer one, and re-merging a release changes nothing.

    The table is partitioned by a hash of the id, and only the partitions that the release
    touches are written again. ``buckets`` must stay the same for one store.
    """
    def bucketed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64("fdc_id"), F.lit(buckets)).cast("int"))

    incoming = food_versions(foods)
    if store.exists(CURRENT_FOODS):
        touched = [r[0] for r in bucketed(incoming).select("bucket").distinct().collect()]
        incoming = incoming.unionByName(store.read(CURRENT_FOODS).where(F.col("bucket").isin(touched)).drop("bucket"))
    store.merge_partitions(bucketed(latest_versions(incoming)), CURRENT_FOODS, "bucket")
    return store.read(CURRENT_FOODS).drop("bucket")


def food_duplicates(foods: DataFrame, food: DataFrame, branded: DataFrame) -> DataFrame:
    """Ids on more than one row per source, with the number of distinct copies."""
    out = None
    for source, df, key in (
        ("nutrient_foods", foods, "fdcId"),
        ("food", food, "fdc_id"),
        ("branded_food", branded, "fdc_id"),
    ):
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        counted = per_row.groupBy(F.col(key).alias("fdc_id")).agg(
            F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows")
        )
        part = counted.where(F.col("copies") > 1).select(F.lit(source).alias("source"), "fdc_id", "copies", "distinct_rows")
        out = part if out is None else out.unionByName(part)
    return out


def food_coverage(foods: DataFrame, food: DataFrame, branded: DataFrame) -> DataFrame:
    """Counts of distinct ids missing from each related source."""
    n = foods.select(F.col("fdcId").alias("id")).where(F.col("id").isNotNull()).distinct()
    f = food.select(F.col("fdc_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    b = branded.select(F.col("fdc_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    fb = food.where(F.col("data_type") == "branded_food").select(F.col("fdc_id").alias("id")).distinct()

    def missing(name: str, left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, "id", "left_anti").agg(F.count(F.lit(1)).alias("ids")).select(
            F.lit(name).alias("check_name"), "ids"
        )

    checks = [
        missing("nested_without_food", n, f),
        missing("nested_without_brand", n, b),
        missing("brand_without_food", b, f),
        missing("brand_without_nested", b, n),
        missing("branded_food_rows_without_brand", fb, b),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------------------------------
# jobs over a folder of landed source tables
# ---------------------------------------------------------------------------------------
def _inputs(spark: SparkSession, source_dir: str):
    return (
        source_table(spark, source_dir, "nutrient_foods"),
        source_table(spark, source_dir, "branded_food"),
        source_table(spark, source_dir, "food"),
    )


def _exploded(spark: SparkSession, source_dir: str) -> DataFrame:
    return explode_nutrients(source_table(spark, source_dir, "nutrient_foods"))


def run_nutrient_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    return _exploded(spark, source_dir)


def run_branded_nutrients_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    foods, branded, food = _inputs(spark, source_dir)
    store = TableStore(spark, run_label("foods"))
    try:
        publish_branded(store, branded_candidates(foods, branded, food))
    except GateFailed:
        pass
    return store.read(BRANDED_SILVER).select(*BRANDED_COLUMNS)


def run_category_nutrient_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_nutrient_stats(branded_candidates(*_inputs(spark, source_dir)))


def run_nutrient_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return nutrient_profile(_exploded(spark, source_dir))


def run_energy_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return energy_consistency(_exploded(spark, source_dir))


def run_macro_energy_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return macro_energy_check(_exploded(spark, source_dir))


def run_nutrient_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return nutrient_outliers(_exploded(spark, source_dir))


def run_nutrient_median_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return nutrient_median_approx(_exploded(spark, source_dir))


def run_nutrient_catalog_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return nutrient_catalog_check(_exploded(spark, source_dir), source_table(spark, source_dir, "nutrient"))


def run_sodium_per_serving(spark: SparkSession, source_dir: str) -> DataFrame:
    return sodium_per_serving(_exploded(spark, source_dir), source_table(spark, source_dir, "branded_food"))


def run_top_protein_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_protein_per_category(_exploded(spark, source_dir), source_table(spark, source_dir, "branded_food"))


def run_brand_owner_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return brand_owner_summary(source_table(spark, source_dir, "branded_food"))


def run_ingredient_term_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingredient_term_counts(source_table(spark, source_dir, "branded_food"))


def run_food_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return food_near_duplicates(source_table(spark, source_dir, "branded_food"))


def run_food_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return food_duplicate_groups(source_table(spark, source_dir, "branded_food"))


def run_food_search_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return food_search_index(source_table(spark, source_dir, "nutrient_foods"), source_table(spark, source_dir, "food"))


def run_food_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, run_label("foods"))
    return upsert_current_foods(store, source_table(spark, source_dir, "nutrient_foods"))


def run_food_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    foods, branded, food = _inputs(spark, source_dir)
    return food_duplicates(foods, food, branded)


def run_food_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    foods, branded, food = _inputs(spark, source_dir)
    return food_coverage(foods, food, branded)

