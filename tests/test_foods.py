"""Branded foods: jobs against reference SQL, the gate, the upsert and the estimates."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from velolake.operators.quality import GateFailed
from velolake.plans import foods as fd
from velolake.plans import foods_sql as sql
from velolake.sources.tables import TableStore

from oracle import assert_matches, duck_rows

ORACLE_CASES = [
    (fd.run_nutrient_explode, sql.NUTRIENT_EXPLODE),
    (fd.run_branded_nutrients_publish, sql.BRANDED_NUTRIENT_CANDIDATES),
    (fd.run_category_nutrient_stats, sql.CATEGORY_NUTRIENT_STATS),
    (fd.run_nutrient_profile, sql.NUTRIENT_PROFILE),
    (fd.run_energy_consistency, sql.ENERGY_CONSISTENCY),
    (fd.run_macro_energy_check, sql.MACRO_ENERGY_CHECK),
    (fd.run_nutrient_outliers, sql.NUTRIENT_OUTLIERS),
    (fd.run_nutrient_catalog_check, sql.NUTRIENT_CATALOG_CHECK),
    (fd.run_sodium_per_serving, sql.SODIUM_PER_SERVING),
    (fd.run_top_protein_per_category, sql.TOP_PROTEIN_PER_CATEGORY),
    (fd.run_brand_owner_summary, sql.BRAND_OWNER_SUMMARY),
    (fd.run_ingredient_term_counts, sql.INGREDIENT_TERM_COUNTS),
    (fd.run_food_near_duplicates, sql.FOOD_NEAR_DUPLICATES_EXACT),
    (fd.run_food_duplicate_groups, sql.FOOD_DUPLICATE_GROUPS),
    (fd.run_food_search_index, sql.FOOD_SEARCH_INDEX),
    (fd.run_food_latest_version, sql.FOOD_LATEST_VERSION),
    (fd.run_food_duplicates, sql.FOOD_DUPLICATES),
    (fd.run_food_coverage, sql.FOOD_COVERAGE),
]
IDS = [c[0].__name__ for c in ORACLE_CASES]


@pytest.mark.parametrize("job,reference", ORACLE_CASES, ids=IDS)
def test_job_matches_reference_sql(spark, medium_dir, job, reference):
    assert_matches(job(spark, medium_dir), reference, medium_dir)


@pytest.mark.parametrize("job,reference", ORACLE_CASES, ids=IDS)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, job, reference):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables")
    assert_matches(job(spark, odd), reference, odd)


def test_median_estimate_within_rank_bound(spark, medium_dir):
    got = {(r["nutrient"], r["unit_name"]): r for r in fd.run_nutrient_median_approx(spark, medium_dir).collect()}
    _, exact = duck_rows(sql.NUTRIENT_MEDIAN_EXACT, medium_dir)
    assert len(got) == len(exact)
    for nutrient, unit, n, amounts in exact:
        row = got[(nutrient, unit)]
        assert row["n"] == n
        v = row["median_est"]
        lo = sum(1 for x in amounts if x < v)
        hi = sum(1 for x in amounts if x <= v)
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


# -- made-up nested foods for behaviour tests (not real products) ---------------------------
NUTRIENT_TYPE = (
    "array<struct<amount double, derivationCode string, derivationDescription string, "
    "name string, number string, unitName string>>"
)


def _foods(spark):
    def n(amount, name, number, unit):
        return (amount, "A", "Analytical", name, number, unit)

    rows = [
        (1, "Trail Bar", "2024-01-02", [
            n(9.5, "Protein", "203", "G"), n(400.0, "Energy", "208", "KCAL"),
            n(1674.0, "Energy", "268", "kJ"), n(1650.0, "Energy (other)", "957", "kJ"),
            n(2.0, "Fatty acids, total", "606", "G")]),
        (2, "Oat Drink", "01/05/2024", [
            n(3.0, "Fiber, total", "291", "G"), n(80.0, "Sodium, Na", "307", "MG"),
            n(70.0, "Water", "255", None), n(1.0, "Iron, Fe", "303", "MG")]),
        (3, "Empty", "2024-01-01", []),
        (4, "Missing", None, None),
    ]
    return spark.createDataFrame(
        rows, f"fdcId bigint, description string, publicationDate string, foodNutrients {NUTRIENT_TYPE}"
    )


def _branded(spark):
    # an ingredients cell holding a comma, a doubled quote and a newline
    return spark.createDataFrame(
        [(1, "Acme", "ACME", None, 'OATS, "HONEY"\nSALT', None, 40.0, "g", "Bars", None)],
        "fdc_id bigint, brand_owner string, brand_name string, subbrand_name string, ingredients string, "
        "not_a_significant_source_of string, serving_size double, serving_size_unit string, "
        "branded_food_category string, modified_date date",
    )


def _food(spark, ids):
    return spark.createDataFrame([(i, "branded_food") for i in ids], "fdc_id bigint, data_type string")


def test_branded_candidates_follow_allow_list(spark):
    rows = fd.branded_candidates(_foods(spark), _branded(spark), _food(spark, [1, 2])).collect()
    got = sorted((r["fdc_id"], r["nutrient"], r["nutrient_amount"]) for r in rows)
    assert got == [
        (1, "Energy", 1674.0), (1, "Fatty acids, total", 2.0), (1, "Protein", 9.5),
        (2, "Fiber, total", 3.0), (2, "Sodium, Na", 80.0),
    ]
    assert all(r["brand_owner"] is None for r in rows if r["fdc_id"] == 2)
    # a food master row listed twice multiplies its food's rows
    doubled = fd.branded_candidates(_foods(spark), _branded(spark), _food(spark, [1, 1, 2]))
    assert doubled.count() == 8


def test_publish_gate_keeps_old_gold(spark):
    store = TableStore(spark, "foods_gate")
    good = fd.branded_candidates(_foods(spark), _branded(spark), _food(spark, [1, 2]))
    fd.publish_branded(store, good)
    assert store.read(fd.BRANDED_GOLD).count() == 5
    bad = good.withColumn("food_description", F.lit(None).cast("string"))
    with pytest.raises(GateFailed, match="not_null\\(food_description\\)"):
        fd.publish_branded(store, bad)
    assert store.read(fd.BRANDED_GOLD).where(F.col("food_description").isNotNull()).count() == 5


def test_current_foods_upsert_keeps_newest(spark):
    store = TableStore(spark, "foods_current")
    newer = _foods(spark)
    older = newer.withColumn("publicationDate", F.lit("2020-01-01")).withColumn("description", F.lit("OLD"))
    fd.upsert_current_foods(store, newer)
    fd.upsert_current_foods(store, older)
    fd.upsert_current_foods(store, older)
    rows = {r["fdc_id"]: r for r in store.read(fd.CURRENT_FOODS).collect()}
    assert rows[1]["description"] == "Trail Bar" and str(rows[2]["publication_date"]) == "2024-01-05"
    assert rows[4]["description"] == "OLD" and rows[4]["nutrients"] == 0


def test_pairs_of_a_common_ingredient_list_are_complete(spark):
    # made-up memberships: one list shared by 60 foods, linked to one shared by 5
    members = spark.createDataFrame([("k1", i) for i in range(60)] + [("k2", i) for i in range(60, 65)], "set_key string, fdc_id long")
    links = spark.createDataFrame([("k1", "k1", 1.0), ("k2", "k2", 1.0), ("k1", "k2", 0.9)], "ka string, kb string, similarity double")
    got = [(min(r.x, r.y), max(r.x, r.y)) for r in fd._food_pairs(links, members, block_foods=7).collect()]
    assert sorted(got) == [(a, b) for a in range(65) for b in range(a + 1, 65)]


def test_near_ingredient_sets_are_complete_and_never_shuffled(spark):
    # made-up ingredient lists: copies and near copies of 3 to 60 terms, some of them shared by many foods
    pick = random.Random(5)
    lists = []
    for size in (3, 8, 9, 10, 11, 18, 19, 20, 21, 28, 29, 37, 38, 40, 57, 60):
        terms = {f"T{n}" for n in pick.sample(range(200), size)}
        near = [terms, terms, *[terms - set(pick.sample(sorted(terms), min(k, size))) for k in (1, 1, 1, 2, 2, 3, 4)], terms | {"X"}, terms | {"X", "Y"}]
        near += [set(pick.sample(sorted(terms), size - k)) | {f"N{j}" for j in range(k)} for k in (1, 2, 3)]
        lists += near + [terms] * (4 if size % 2 else 0)
    lists = [terms for terms in lists if len(terms) >= 3]
    branded = spark.createDataFrame([(k, ", ".join(sorted(terms))) for k, terms in enumerate(lists)], "fdc_id long, ingredients string")
    expected = {
        (a, b): len(x & y) / len(x | y)
        for a, x in enumerate(lists) for b, y in enumerate(lists) if a < b and len(x & y) / len(x | y) >= 0.9
    }
    for block_foods in (3, 1000):
        rows = fd.food_near_duplicates(branded, block_foods=block_foods).collect()
        assert len(rows) == len(expected) and {(r[0], r[1]): r[2] for r in rows} == expected

    sets = spark.createDataFrame([(1, [1], [7, 8, 9])], "set_id long, foods array<long>, term_hashes array<long>")
    plan = fd._near_sets(sets, sets, 0.9)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("Exchange")  # keys are shuffled, pairs are not


def test_ranks_are_exact_across_slices(spark):
    # made-up amounts: one group with many distinct values, one with a single value
    values = [("a", float(i * i % 997)) for i in range(3000)] + [(None, 2.0)] * 5
    rows = fd.nearest_rank(spark.createDataFrame(values, "g string, v double"), ["g"], "v", {"q1": 0.25, "q3": 0.75}, slices=8).collect()
    ordered = sorted(v for g, v in values if g == "a")
    assert {tuple(r) for r in rows} == {("a", 3000, ordered[749], ordered[2249]), (None, 5, 2.0, 2.0)}
