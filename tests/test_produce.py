"""Produce and feed-quality jobs against reference SQL, and the two-file gate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from velolake.operators.quality import GateFailed
from velolake.plans import feed_quality as fq
from velolake.plans import produce as pr
from velolake.plans import produce_sql as sql
from velolake.sources.tables import TableStore

from oracle import assert_matches

ORACLE_CASES = [
    (pr.run_produce_publish, sql.PRODUCE_NUTRIENT_ROWS),
    (pr.run_produce_top_nutrient, sql.PRODUCE_TOP_NUTRIENT),
    (pr.run_produce_name_collisions, sql.PRODUCE_NAME_COLLISIONS),
    (pr.run_produce_energy_check, sql.PRODUCE_ENERGY_CHECK),
    (fq.run_table_null_profile, sql.TABLE_NULL_PROFILE),
    (fq.run_gold_quality_report, sql.GOLD_QUALITY_REPORT),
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


def _file(spark, rows):
    cols = list(pr.FILE_COLUMNS)
    padded = [r + (None,) * (len(cols) - len(r)) for r in rows]
    return pr.typed_measures(spark.createDataFrame(padded, ", ".join(f"`{c}` string" for c in cols)))


def _fixture(spark):
    fruit = _file(spark, [
        ("Apple, raw", "52/218", "85.6", None, None, None, "2.4"),
        ("Star fruit", "31/130", "91.4", None, None, None, "-"),
        ("Star apple", "60", "78.0", None, None, None, "1.0"),
    ])
    vegetable = _file(spark, [("Sweet potato, raw", "86/360", "77.3", None, None, None, "3.0")])
    return {"fruit": fruit, "vegetable": vegetable}


def test_publish_writes_three_gold_tables(spark):
    store = TableStore(spark, "produce_publish")
    pr.publish_produce(store, _fixture(spark), pr.DEFAULT_LOAD_DAY)
    fruit = store.read("produce_fruit_gold")
    assert fruit.count() == 24 and store.read("produce_vegetable_gold").count() == 8
    assert store.read(pr.COMBINED_GOLD).count() == 32
    names = {r[0] for r in fruit.select("food_description").distinct().collect()}
    assert names == {"Apple", "Star"}
    energy = {
        r["food_description"]: r["nutrient_amount"]
        for r in store.read(pr.COMBINED_GOLD).where(F.col("nutrient") == "Energy").collect()
        if r["food_description"] != "Star"
    }
    assert energy == {"Apple": 218.0, "Sweet potato, raw": 360.0}
    fiber = fruit.where((F.col("nutrient") == "Fiber") & F.col("nutrient_amount").isNull()).count()
    assert fiber == 1
    assert store.read("produce_fruit_silver").count() == 0


def test_one_bad_file_blocks_all_gold(spark):
    store = TableStore(spark, "produce_gate")
    files = _fixture(spark)
    pr.publish_produce(store, files, pr.DEFAULT_LOAD_DAY)
    bad_veg = _file(spark, [(None, "86/360", "77.3")])
    with pytest.raises(GateFailed, match="vegetable"):
        pr.publish_produce(store, {"fruit": files["fruit"], "vegetable": bad_veg}, pr.DEFAULT_LOAD_DAY)
    assert store.read(pr.COMBINED_GOLD).count() == 32
    assert store.read("produce_vegetable_gold").where(F.col("food_description").isNull()).count() == 0
