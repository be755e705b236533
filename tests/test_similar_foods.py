"""Nearest foods against a comparison of all pairs. The built foods are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from velolake.plans.foods import explode_nutrients, nutrient_profile
from velolake.plans.similar_foods import MEASURES, run_similar_foods, similar_foods


def check_all_pairs(foods: dict[int, tuple], rows, k: int) -> None:
    ids, at = list(foods), np.array(list(foods.values()), float).reshape(-1, 4)
    got = {i: [] for i in ids}
    for r in sorted(rows, key=lambda r: (r.fdc_id, r.rank)):
        got[r.fdc_id].append((r.rank, r.similar_id, r.distance))
    for n, i in enumerate(ids):
        apart = np.sqrt(((at - at[n]) ** 2).sum(axis=1))
        want = np.sort(np.delete(apart, n))[:k]
        found = got[i]
        assert [rank for rank, _, _ in found] == list(range(1, len(want) + 1))
        assert len({other for _, other, _ in found} - {i}) == len(want)
        np.testing.assert_allclose([d for _, _, d in found], want, atol=1e-9)
        np.testing.assert_allclose([apart[ids.index(other)] for _, other, _ in found], want, atol=1e-9)


@pytest.mark.parametrize("foods,k,box_points", [(400, 10, 30), (7, 10, 2000), (1, 3, 10), (0, 3, 10)])
def test_neighbours_match_all_pairs(spark, foods, k, box_points):
    rng = random.Random(foods)
    made = {100 + i: tuple(round(rng.choice([rng.expovariate(0.1), 0.0, 5.0]), 1) for _ in MEASURES) for i in range(foods)}
    made |= {1000 + i: (0.0, 0.0, 0.0, 0.0) for i in range(60 if foods > 100 else 0)}  # many equal foods
    rows = [(i, *at) for i, at in made.items()] + [(1, None, 1.0, 1.0, 1.0), (2, float("nan"), 1.0, 1.0, 1.0), (3, 1.0, float("inf"), 1.0, 1.0)]
    profiles = spark.createDataFrame(rows, "fdc_id long, carbohydrate double, protein double, fat double, sugars double")
    check_all_pairs(made, similar_foods(profiles, k, box_points).collect(), k)


def test_foods_of_the_release_match_all_pairs(spark, medium_dir):
    profiles = nutrient_profile(explode_nutrients(spark.read.parquet(f"{medium_dir}/nutrient_foods.parquet"))).dropna(subset=list(MEASURES))
    foods = {r.fdc_id: tuple(r[m] for m in MEASURES) for r in profiles.collect()}
    check_all_pairs(foods, run_similar_foods(spark, medium_dir).collect(), 10)
