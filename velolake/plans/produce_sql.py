"""Reference SQL (DuckDB dialect) for the produce jobs in ``plans.produce`` and the feed
reports in ``plans.feed_quality``. Tests run both and compare."""

_SILVER = """
WITH t AS (
    SELECT kind, name, energy_kcal_kj,
           TRY_CAST(water_g AS DOUBLE) AS "Water", TRY_CAST(protein_g AS DOUBLE) AS "Protein",
           TRY_CAST(total_fat_g AS DOUBLE) AS "Total Fat",
           TRY_CAST(carbohydrates_g AS DOUBLE) AS "Carbohydrates",
           TRY_CAST(fiber_g AS DOUBLE) AS "Fiber", TRY_CAST(sugars_g AS DOUBLE) AS "Sugars",
           TRY_CAST(sodium_g AS DOUBLE) AS "Sodium",
           CASE WHEN instr(energy_kcal_kj, '/') > 0
                THEN TRY_CAST(substr(energy_kcal_kj, instr(energy_kcal_kj, '/') + 1) AS DOUBLE) END AS "Energy"
    FROM produce
),
named AS (
    SELECT kind,
           CASE WHEN kind = 'fruit' THEN split_part(split_part(name, ' ', 1), ',', 1) ELSE name END
               AS food_description,
           "Water", "Protein", "Total Fat", "Carbohydrates", "Fiber", "Sugars", "Sodium", "Energy"
    FROM t WHERE kind IN ('fruit', 'vegetable')
),
silver AS (
    SELECT kind, food_description, nutrient, nutrient_amount,
           CASE WHEN nutrient = 'Energy' THEN 'kJ' ELSE 'g' END AS unit_name,
           DATE '2024-12-31' AS uploaded_date
    FROM named UNPIVOT INCLUDE NULLS (
        nutrient_amount FOR nutrient IN
        ("Water", "Protein", "Total Fat", "Carbohydrates", "Fiber", "Sugars", "Sodium", "Energy"))
)
"""

PRODUCE_NUTRIENT_ROWS = _SILVER + "SELECT * FROM silver"

PRODUCE_TOP_NUTRIENT = _SILVER + """
, m AS (
    SELECT nutrient, food_description, avg(nutrient_amount) AS mean_amount, count(*)::BIGINT AS n
    FROM silver WHERE nutrient_amount IS NOT NULL AND food_description IS NOT NULL
    GROUP BY nutrient, food_description
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY nutrient ORDER BY mean_amount DESC, food_description) AS rank
    FROM m
)
SELECT nutrient, rank::INTEGER AS rank, food_description, mean_amount, n FROM r WHERE rank <= 5
"""

PRODUCE_NAME_COLLISIONS = """
SELECT split_part(split_part(name, ' ', 1), ',', 1) AS short_name,
       count(DISTINCT name)::BIGINT AS names, count(*)::BIGINT AS row_count
FROM produce WHERE kind = 'fruit' AND name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT name) >= 2
"""

PRODUCE_ENERGY_CHECK = """
WITH p AS (
    SELECT kind, name, energy_kcal_kj,
           TRY_CAST(string_split(energy_kcal_kj, '/')[1] AS DOUBLE) AS kcal,
           TRY_CAST(string_split(energy_kcal_kj, '/')[2] AS DOUBLE) AS kj,
           coalesce(len(string_split(energy_kcal_kj, '/')) = 2, false) AS two_parts
    FROM produce
),
j AS (
    SELECT *, CASE WHEN NOT (two_parts AND kcal IS NOT NULL AND kj IS NOT NULL) THEN 'unreadable'
                   WHEN abs(kj - 4.184 * kcal) > 0.01 * abs(4.184 * kcal) THEN 'mismatch' END AS problem
    FROM p
)
SELECT kind, name, energy_kcal_kj, kcal, kj, problem FROM j WHERE problem IS NOT NULL
"""

# Column lists of the profiled raw tables, and which of them hold text.
_PROFILED = {
    "police_calls": (
        ["incident_number", "division", "nature_of_call", "priority", "date_time", "unit_number",
         "block", "location", "beat", "reporting_area", "status"],
        ["load_date"],
    ),
    "api_responses": (["url", "body"], ["status", "fetched_at"]),
    "nutrient_foods": (["description", "publicationDate"], ["fdcId", "foodNutrients"]),
    "food": (["data_type", "description", "market_country"], ["fdc_id", "food_category_id", "publication_date"]),
    "branded_food": (
        ["brand_owner", "brand_name", "subbrand_name", "ingredients", "not_a_significant_source_of",
         "serving_size_unit", "branded_food_category"],
        ["fdc_id", "serving_size", "modified_date"],
    ),
    "produce": (
        ["name", "kind", "energy_kcal_kj", "water_g", "protein_g", "total_fat_g", "carbohydrates_g",
         "fiber_g", "sugars_g", "calcium_mg", "iron_mg", "magnessium_mg", "phosphorus_mg",
         "potassium_mg", "sodium_g", "vitamin_a_iu", "vitamin_c_mg", "vitamin_b1_mg",
         "vitamin_b2_mg", "vitamin_b3_mg", "vitamin_b5_mg", "vitamin_b6_mg", "vitamin_e_mg"],
        [],
    ),
    "gazetteer": (["address"], ["latitude", "longitude"]),
}


def _profile_sql() -> str:
    parts = []
    for table, (text_cols, other_cols) in _PROFILED.items():
        for c in text_cols + other_cols:
            blanks = f"count_if(trim(\"{c}\") = '')" if c in text_cols else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS row_count, "
                f"count_if(\"{c}\" IS NULL)::BIGINT AS nulls, coalesce({blanks}, 0)::BIGINT AS blanks, "
                f"count(DISTINCT \"{c}\")::BIGINT AS distinct_values FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_NULL_PROFILE = _profile_sql()

def _gate_sql(table: str, least: int, filled: tuple, key: str | None) -> str:
    parts = [f"SELECT '{table}' AS table_name, 'min_rows' AS rule, '*' AS subject, count(*) AS observed, count(*) >= {least} AS passed FROM {table}"]
    parts += [f"SELECT '{table}', 'columns', '{c}', 1, true" for c in dict.fromkeys([*filled, *([key] if key else [])])]
    parts += [f"SELECT '{table}', 'not_null', '{c}', count_if({c} IS NULL), count_if({c} IS NULL) = 0 FROM {table}" for c in filled]
    if key:
        twice = f"SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
        parts.append(f"SELECT '{table}', 'unique', '{key}', count(*), count(*) = 0 FROM ({twice})")
    return "\nUNION ALL ".join(parts)


GOLD_QUALITY_REPORT = "\nUNION ALL ".join([
    _gate_sql("police_calls", 1, ("incident_number", "nature_of_call"), "incident_number"),
    _gate_sql("nutrient_foods", 2, ("fdcId", "description"), "fdcId"),
    _gate_sql("food", 2, ("fdc_id", "description"), "fdc_id"),
    _gate_sql("branded_food", 2, (), "fdc_id"),
    _gate_sql("produce", 1, ("name",), None),
])
