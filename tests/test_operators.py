"""Column functions, DataFrame steps, joins, the gate, promotion and plan shape."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from velolake.functions import columns as fn
from velolake.operators import joins, quality, transforms as tf
from velolake.operators.publish import promote
from velolake.plans import feed_quality, foods, forecasts, incidents
from velolake.session import source_table
from velolake.sources.tables import TableStore, delete_batch


def _one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_build_address_needs_every_part(spark):
    df = spark.createDataFrame([("100", "Elm St"), (None, "Oak St"), ("", "Ash St")], "b string, s string")
    got = [r[0] for r in df.select(fn.build_address("b", "s")).collect()]
    assert got == ["100 Elm St Dallas, TX", None, " Ash St Dallas, TX"]


def test_text_functions(spark):
    df = spark.createDataFrame([("52/218", "Apple, raw", True, "n/a"), ("60", "Star fruit", None, "1.5")],
                               "e string, name string, flag boolean, num string")
    kcal, kj = fn.split_pair("e")
    rows = df.select(kcal.alias("a"), kj.alias("b"), fn.text_before("name", " ", ",").alias("short"),
                     fn.flag_text("flag").alias("f"), fn.try_double("num").alias("n"),
                     fn.map_values(F.col("e"), {"60": "sixty"}, "other").alias("m")).collect()
    assert tuple(rows[0]) == ("52", "218", "Apple", "TRUE", None, "other")
    assert tuple(rows[1]) == ("60", None, "Star", None, 1.5, "sixty")


def test_to_instant_honours_offset(spark):
    df = spark.createDataFrame([("2024-03-10T01:00:00-06:00",), ("TBD",)], "t string")
    got = df.select(F.date_format(fn.to_instant("t"), "yyyy-MM-dd HH:mm").alias("u")).collect()
    assert [r["u"] for r in got] == ["2024-03-10 07:00", None]


def test_call_time_reads_both_layouts_as_written(spark):
    df = spark.createDataFrame(
        [("2024-05-01T14:23:05.000",), ("05/01/2024 02:23:05 PM",), ("05/01/2024 12:05:00 AM",), ("garbage",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(F.date_format(fn.call_time("t"), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2024-05-01 14:23:05", "2024-05-01 14:23:05", "2024-05-01 00:05:00", None, None]


def test_stamps(spark):
    df = spark.range(1)
    assert fn.stamp_date(df, "d", "2024-05-01").first()["d"] == _dt.date(2024, 5, 1)
    assert fn.stamp_time(df, "t").first()["t"] is not None


def test_filters_drop_nulls_and_respect_case(spark):
    df = spark.createDataFrame([("Minor Accident",), ("minor accident",), (None,), ("Fiber, total",)], "n string")
    assert tf.filter_like(df, "n", "%Accident%").count() == 1
    assert tf.filter_any_of(df, "n", ["Minor Accident"], ["Fiber%"]).count() == 2
    assert tf.filter_not_equal(df, "n", "Fiber, total").count() == 2


def test_mask_when_missing(spark):
    df = spark.createDataFrame([(None, 1.0), ("", 2.0), ("a", 3.0)], "a string, v double")
    assert [r.v for r in tf.mask_when_missing(df, "a", ["v"]).collect()] == [None, 2.0, 3.0]
    assert [r.v for r in tf.mask_when_missing(df, "a", ["v"], blank=True).collect()] == [None, None, 3.0]


def test_reshaping_steps(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "k int, xs array<int>")
    assert tf.explode_array(df, "xs", ["k"]).count() == 2
    wide = spark.createDataFrame([("a", 1.0, None)], "id string, m1 double, m2 double")
    long = tf.unpivot_measures(wide, ["id"], ["m1", "m2"], "name", "value").collect()
    assert [(r.name, r.value) for r in long] == [("m1", 1.0), ("m2", None)]
    dup = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    once = tf.distinct_rows(dup)
    assert once.count() == 2 and tf.distinct_rows(once).count() == 2
    assert tf.union_all(dup, dup).count() == 6
    assert tf.row_count(dup).first()["row_count"] == 3
    assert tf.redistribute(dup, 4, ["a"]).rdd.getNumPartitions() == 4


def test_flatten_struct_and_select(spark):
    df = spark.createDataFrame([(1, (2.0, "G"))], "id int, n struct<amount double, unitName string>")
    out = tf.flatten_struct(df, "n", {"amount": "amount", "unitName": "unit_name"}, keep=["id"])
    assert out.columns == ["id", "amount", "unit_name"]
    renamed = tf.rename_columns(spark.createDataFrame([(1,)], "`water (g)` int"), {"water (g)": "water_g"})
    assert renamed.columns == ["water_g"]
    assert tf.select_columns(out, ["unit_name", "id"]).columns == ["unit_name", "id"]
    assert tf.derive_columns(out, {"amount": F.col("amount") * 2}).first()["amount"] == 4.0


def test_left_enrich_keeps_misses_and_multiplies_duplicates(spark):
    fact = spark.createDataFrame([(1,), (2,)], "k int")
    dim = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    out = joins.left_enrich(fact, [dim], "k")
    assert sorted((r.k, r.v) for r in out.collect()) == [(1, "a"), (1, "b"), (2, None)]


def test_geocode_keeps_row_count(spark):
    calls = spark.createDataFrame([("100 ELM ST Dallas, TX",), (None,), ("1 Nowhere",), ("100 ELM ST Dallas, TX",)], "address string")
    gaz = spark.createDataFrame([(" 100 elm st dallas, tx", 32.7, -96.9), ("100 ELM ST DALLAS, TX", 32.6, -96.8),
                                 ("100 ELM ST DALLAS, TX", None, -96.0)], "address string, latitude double, longitude double")
    out = joins.geocode_lookup(calls, "address", gaz, with_candidates=True).collect()
    assert len(out) == 4
    hits = [(r.latitude, r.longitude, r.candidates) for r in out if r.address == "100 ELM ST Dallas, TX"]
    assert hits == [(32.6, -96.8, 2), (32.6, -96.8, 2)]
    assert [r.latitude for r in out if r.address != "100 ELM ST Dallas, TX"] == [None, None]


def test_gate_rules_and_profiles(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 3)], "k string, v int")
    report = quality.evaluate(df, quality.Rules(required=("k", "zz"), min_rows=2, not_null=("v",), unique=("k",)))
    rows = {(r[0], r[1]): (r[2], r[3]) for r in report.rows}
    assert rows[("columns", "zz")] == (0, False) and rows[("min_rows", "*")] == (3, True)
    assert rows[("not_null", "v")] == (1, False) and rows[("unique", "k")] == (1, False)
    with pytest.raises(quality.GateFailed) as failed:
        quality.enforce(report)
    assert "columns(zz)" in str(failed.value) and "unique(k)" in str(failed.value)
    assert quality.require_rows(df, 5)[0][3] is False
    profile = quality.group_profile(df, ["k"], ["v"], unique=True)
    flags = {r.subject: r.observed for r in quality.require_all_true(profile).collect()}
    assert flags == {"v_not_null": 1, "is_unique": 1, "has_rows": 0}
    assert quality.exists_where(df, F.col("v") == 3) and not quality.exists_where(df, F.col("v") == 9)
    assert quality.filter_null(df, ["k"]).count() == 1


def test_promote_modes(spark):
    store = TableStore(spark, "promote_modes")
    day = _dt.date(2024, 5, 1)
    rows = spark.createDataFrame([(1, "a", day), (2, "b", day)], "id int, v string, d date")
    store.replace_partition(rows, "s", "d", day)
    rules = quality.Rules(min_rows=1, not_null=("v",))
    promote(store, "s", "g", rules, mode="partition", batch=("d", day), purge=True)
    promote(store, "g", "g_snapshot", rules)
    assert store.read("g").count() == 2 and store.read("s").count() == 0
    assert store.read("g_snapshot").count() == 2
    store.replace_partition(rows.withColumn("v", F.lit(None).cast("string")), "s", "d", day)
    with pytest.raises(quality.GateFailed):
        promote(store, "s", "g", rules, mode="partition", batch=("d", day), purge=True)
    assert store.read("g").where("v is not null").count() == 2 and store.read("s").count() == 2
    delete_batch(store, "s", "d", day)
    delete_batch(store, "missing_table", "d", day)
    assert store.read("s").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_run_without_python_udfs(spark, small_dir):
    for job in (incidents.run_incident_hotspots, forecasts.run_forecast_compare, foods.run_category_nutrient_stats):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # near-duplicate search computes the keys of ingredient sets in one vectorised (Arrow) step only
    plan = _plan(foods.run_food_near_duplicates(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" in plan


def test_repeated_nutrient_rows_are_told_without_holding_their_texts(spark, small_dir):
    plan = foods.run_category_nutrient_stats(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line.split("], [")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("ingredients" in keys for keys in grouped)


def test_column_profile_counts_one_column_at_a_time(spark):
    rows = spark.createDataFrame([("a", 1), (" " * 70, 1), (None, None), ("a", 2)], "t string, n int")
    profile = feed_quality.column_profile(rows, "made_up")
    assert [tuple(r)[1:] for r in profile.collect()] == [("t", 4, 1, 1, 2), ("n", 4, 1, 0, 2)]
    assert "Expand" not in _plan(profile)  # which would hold all columns in every row
    assert [r["row_count"] for r in feed_quality.column_profile(rows.limit(0), "made_up").collect()] == [0, 0]


def test_accident_filter_reaches_the_parquet_scan(spark, small_dir):
    calls = source_table(spark, small_dir, "police_calls")
    plan = _plan(tf.filter_like(calls, "nature_of_call", "%Accident%").select("incident_number"))
    assert "StringContains(nature_of_call,Accident)" in plan
    assert "ReadSchema: struct<incident_number:string,nature_of_call:string>" in plan


def test_batch_filter_prunes_partitions(spark):
    store = TableStore(spark, "pruning")
    day = _dt.date(2024, 5, 2)
    rows = spark.createDataFrame([(1, day)], "id int, event_date date")
    store.replace_partition(rows, "h", "event_date", day)
    plan = _plan(tf.filter_batch(store.read("h"), "event_date", day))
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, small_dir):
    from velolake.plans import produce

    for job in (foods.run_top_protein_per_category, produce.run_produce_top_nutrient):
        assert "WindowGroupLimit" in _plan(job(spark, small_dir))


def test_failed_writes_keep_the_old_rows(spark):
    store = TableStore(spark, "failed_writes")
    day = _dt.date(2024, 5, 3)
    good = spark.createDataFrame([(1, day), (2, day)], "id int, event_date date")
    store.overwrite(good, "snapshot")
    store.replace_partition(good, "history", "event_date", day)
    # a DataFrame whose evaluation fails part-way through the write
    broken = good.withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("lost connection"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        store.overwrite(broken, "snapshot")
    with pytest.raises(Exception):
        store.replace_partition(broken, "history", "event_date", day)
    assert sorted(r.id for r in store.read("snapshot").collect()) == [1, 2]
    assert sorted(r.id for r in store.read("history").collect()) == [1, 2]
    store.replace_partition(good.limit(0), "history", "event_date", day)
    assert store.read("history").count() == 0


def test_branded_join_adds_no_explicit_repartition(spark, small_dir):
    tables = [spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("nutrient_foods", "branded_food", "food")]
    plan = _plan(foods.branded_candidates(*tables))
    assert "RoundRobinPartitioning" not in plan and "REPARTITION_BY_NUM" not in plan


def test_salted_join_gives_the_rows_of_a_plain_join(spark):
    fact = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"), (F.col("id") % 50).alias("v"))
    fact = fact.unionByName(spark.createDataFrame([(None, 1)], "k string, v long"))
    dimension = spark.createDataFrame([("hot", 1), ("hot", 2), ("3", 3), ("x", 4), (None, 5)], "k string, d int")
    heavy = joins.heavy_keys(fact.groupBy("k").count(), "k", "count")
    assert heavy == ["hot"]
    for how in ("inner", "left"):
        got = joins.join_salted(fact, dimension, "k", heavy, 7, how)
        assert sorted(map(str, got.collect())) == sorted(map(str, fact.join(dimension, "k", how).collect()))
    assert joins.join_salted(fact, dimension, "k", [], 7).count() == fact.join(dimension, "k").count()
