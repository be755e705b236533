"""The monthly food job on a small made-up release."""

from __future__ import annotations

import datetime as _dt

from velolake.plans import food_release as fr
from velolake.plans import foods as fd
from velolake.session import run_label
from velolake.sources.tables import TableStore

FILES = {
    "food": ['fdc_id,data_type,description,food_category_id,market_country,publication_date', '1,branded_food,"Oat bar, plain",,US,2024-01-02', '2,branded_food,,,US,2024-01-02'],
    "branded_food": ['fdc_id,brand_owner,brand_name,subbrand_name,ingredients,not_a_significant_source_of,serving_size,serving_size_unit,branded_food_category,modified_date',
                     '1,Mill,Oaty,,"OATS, ""ROLLED""\nSALT",,30.0,g,Bars,2024-01-01'],
    "nutrient": ["id,name,unit_name,nutrient_nbr,rank", "1,Protein,G,203,1", "2,Water,G,255,2"],
    "food_nutrient": ["fdc_id,nutrient_number,amount,derivation_code,derivation_description", "1,203,5.5,,", "1,255,,,", "2,203,7.0,,"],
}


def _release(folder, **changed) -> dict[str, str]:
    for name, lines in (FILES | changed).items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return {name: str(folder / f"{name}.csv") for name in FILES}


def test_incomplete_rows_are_set_aside_and_the_rest_is_published(spark, tmp_path):
    store = TableStore(spark, run_label("release"))
    more = [*FILES["food_nutrient"], "1,203,6.5,,"]
    for _ in range(2):  # running it again changes nothing
        report = {tuple(r) for r in fr.refresh_release(store, _release(tmp_path, food_nutrient=more), _dt.date(2024, 2, 1)).collect()}
        assert report == {("Protein", "G", 2, 3, 2, 1), ("Water", "G", 1, 1, 0, 1)}
        assert sorted(r.nutrient_amount for r in store.read(fd.BRANDED_GOLD).collect()) == [5.5, 6.5]
        assert store.read(fr.QUARANTINE).count() == 2
    assert store.read("branded_food_bronze").first().ingredients == 'OATS, "ROLLED"\nSALT'
    # too few complete rows: the old gold stays
    fr.refresh_release(store, _release(tmp_path), _dt.date(2024, 3, 1))
    assert store.read(fd.BRANDED_GOLD).count() == 2 and store.read("food_bronze").first().uploaded_date == _dt.date(2024, 3, 1)
