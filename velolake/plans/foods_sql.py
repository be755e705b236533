"""Reference SQL (DuckDB dialect) for the branded-food jobs in ``plans.foods``, over views
``nutrient_foods``, ``food``, ``branded_food`` and ``nutrient``. Tests run both and compare."""

_EXPLODED = """
WITH exploded AS (
    SELECT fdcId AS fdc_id, description AS food_description, publicationDate AS publication_date,
           n.amount AS amount, n.derivationCode AS derivation_code,
           n.derivationDescription AS derivation_description, n.name AS nutrient,
           n.number AS nutrient_number, n.unitName AS unit_name
    FROM (SELECT fdcId, description, publicationDate, unnest(foodNutrients) AS n FROM nutrient_foods)
),
candidates AS (
    SELECT e.fdc_id, e.food_description, e.nutrient, e.amount AS nutrient_amount, e.unit_name,
           b.brand_owner, b.brand_name, b.subbrand_name, b.ingredients, b.branded_food_category
    FROM exploded e
    LEFT JOIN branded_food b ON e.fdc_id = b.fdc_id
    LEFT JOIN (SELECT fdc_id FROM food) f ON e.fdc_id = f.fdc_id
    WHERE (e.nutrient IN ('Carbohydrate, by summation', 'Energy', 'Fructose', 'Glucose', 'Protein',
                          'Total Sugars', 'Water')
           OR e.nutrient LIKE '%Fatty acids%' OR e.nutrient LIKE 'Fiber%' OR e.nutrient LIKE '%Sodium%')
      AND e.unit_name IS NOT NULL AND e.unit_name <> 'KCAL'
),
profile AS (
    SELECT fdc_id, min(food_description) AS description,
           max(CASE WHEN nutrient IN ('Carbohydrate, by difference', 'Carbohydrate, by summation')
                    THEN amount END) AS carbohydrate,
           max(CASE WHEN nutrient = 'Protein' THEN amount END) AS protein,
           max(CASE WHEN nutrient = 'Total lipid (fat)' THEN amount END) AS fat,
           max(CASE WHEN nutrient = 'Total Sugars' THEN amount END) AS sugars
    FROM exploded WHERE amount IS NOT NULL AND unit_name = 'G'
    GROUP BY fdc_id
),
energy AS (
    SELECT fdc_id, max(CASE WHEN unit_name = 'KCAL' THEN amount END) AS kcal,
           max(CASE WHEN unit_name = 'kJ' THEN amount END) AS kj
    FROM exploded WHERE nutrient = 'Energy' AND amount IS NOT NULL
    GROUP BY fdc_id
)
"""

NUTRIENT_EXPLODE = _EXPLODED + "SELECT * FROM exploded"

BRANDED_NUTRIENT_CANDIDATES = _EXPLODED + "SELECT * FROM candidates"

CATEGORY_NUTRIENT_STATS = _EXPLODED + """
, d AS (SELECT DISTINCT * FROM candidates)
SELECT branded_food_category, nutrient, unit_name,
       count(DISTINCT fdc_id)::BIGINT AS foods, count(nutrient_amount)::BIGINT AS n,
       avg(nutrient_amount) AS mean_amount, min(nutrient_amount) AS min_amount,
       max(nutrient_amount) AS max_amount,
       list_sort(list(nutrient_amount) FILTER (WHERE nutrient_amount IS NOT NULL))
           [CAST(ceil(0.5 * count(nutrient_amount)) AS BIGINT)] AS median_amount
FROM d GROUP BY branded_food_category, nutrient, unit_name
"""

NUTRIENT_PROFILE = _EXPLODED + "SELECT * FROM profile"

ENERGY_CONSISTENCY = _EXPLODED + """
SELECT fdc_id, kcal, kj, kj / kcal AS ratio
FROM energy
WHERE kcal IS NOT NULL AND kj IS NOT NULL AND abs(kj - 4.184 * kcal) > 0.05 * 4.184 * kcal
"""

MACRO_ENERGY_CHECK = _EXPLODED + """
, m AS (
    SELECT p.fdc_id, e.kcal, 4 * p.protein + 4 * p.carbohydrate + 9 * p.fat AS implied
    FROM profile p JOIN energy e ON p.fdc_id = e.fdc_id
    WHERE p.protein IS NOT NULL AND p.carbohydrate IS NOT NULL AND p.fat IS NOT NULL
      AND e.kcal IS NOT NULL
)
SELECT fdc_id, kcal, implied, kcal - implied AS diff,
       abs(kcal - implied) > 0.2 * greatest(kcal, implied) AND abs(kcal - implied) > 20 AS flagged
FROM m
"""

NUTRIENT_OUTLIERS = _EXPLODED + """
, r AS (SELECT * FROM exploded WHERE amount IS NOT NULL AND unit_name IS NOT NULL),
q AS (
    SELECT nutrient, unit_name,
           list_sort(list(amount))[CAST(ceil(0.25 * count(*)) AS BIGINT)] AS q1,
           list_sort(list(amount))[CAST(ceil(0.75 * count(*)) AS BIGINT)] AS q3
    FROM r GROUP BY nutrient, unit_name
)
SELECT r.fdc_id, r.nutrient, r.unit_name, r.amount, q.q1, q.q3
FROM r JOIN q ON r.nutrient IS NOT DISTINCT FROM q.nutrient AND r.unit_name = q.unit_name
WHERE r.amount > q.q3 + 3 * (q.q3 - q.q1) OR r.amount < q.q1 - 3 * (q.q3 - q.q1)
"""

NUTRIENT_MEDIAN_EXACT = _EXPLODED + """
SELECT nutrient, unit_name, count(*)::BIGINT AS n, list_sort(list(amount)) AS amounts
FROM exploded WHERE amount IS NOT NULL GROUP BY nutrient, unit_name
"""

NUTRIENT_CATALOG_CHECK = _EXPLODED + """
, found AS (
    SELECT nutrient_number, nutrient, unit_name, count(*)::BIGINT AS entries
    FROM exploded GROUP BY ALL
),
judged AS (
    SELECT f.*, CASE WHEN c.nutrient_nbr IS NULL THEN 'unknown_code'
                     WHEN f.nutrient IS DISTINCT FROM c.name THEN 'name_mismatch'
                     WHEN f.unit_name IS NULL OR f.unit_name IS DISTINCT FROM c.unit_name THEN 'unit_mismatch'
                END AS problem
    FROM found f LEFT JOIN nutrient c ON f.nutrient_number = c.nutrient_nbr
)
SELECT nutrient_number, nutrient, unit_name, problem, entries FROM judged WHERE problem IS NOT NULL
"""

SODIUM_PER_SERVING = _EXPLODED + """
, s AS (
    SELECT fdc_id, max(amount) AS sodium FROM exploded
    WHERE nutrient = 'Sodium, Na' AND unit_name = 'MG' GROUP BY fdc_id
),
v AS (
    SELECT DISTINCT fdc_id, serving_size FROM branded_food
    WHERE serving_size IS NOT NULL AND serving_size_unit IN ('g', 'GRM', 'ml', 'MLT')
)
SELECT v.fdc_id, v.serving_size, s.sodium * v.serving_size / 100 AS sodium_mg_per_serving
FROM v JOIN s ON v.fdc_id = s.fdc_id
"""

TOP_PROTEIN_PER_CATEGORY = _EXPLODED + """
, c AS (SELECT DISTINCT fdc_id, branded_food_category FROM branded_food WHERE branded_food_category IS NOT NULL),
ranked AS (
    SELECT c.branded_food_category, p.fdc_id, p.protein,
           row_number() OVER (PARTITION BY c.branded_food_category ORDER BY p.protein DESC, p.fdc_id) AS rank
    FROM profile p JOIN c ON p.fdc_id = c.fdc_id WHERE p.protein IS NOT NULL
)
SELECT branded_food_category, rank::INTEGER AS rank, fdc_id, protein FROM ranked WHERE rank <= 10
"""

BRAND_OWNER_SUMMARY = """
SELECT upper(trim(brand_owner)) AS owner, count(DISTINCT fdc_id)::BIGINT AS foods,
       count(DISTINCT brand_name)::BIGINT AS brands,
       count(DISTINCT branded_food_category)::BIGINT AS categories,
       max(modified_date) AS last_modified
FROM branded_food WHERE brand_owner IS NOT NULL GROUP BY 1
"""

_TERMS = """
WITH pairs AS (SELECT DISTINCT fdc_id, ingredients FROM branded_food WHERE ingredients IS NOT NULL),
parts AS (
    SELECT fdc_id, trim(unnest(regexp_split_to_array(
        regexp_replace(upper(ingredients), '\\([^)]*\\)', '', 'g'), '[,.:\\n]'))) AS term
    FROM pairs
),
terms AS (SELECT DISTINCT fdc_id, term FROM parts WHERE term <> '')
"""

INGREDIENT_TERM_COUNTS = _TERMS + """
, counted AS (SELECT term, count(*)::BIGINT AS foods FROM terms GROUP BY term)
SELECT row_number() OVER (ORDER BY foods DESC, term)::INTEGER AS rank, term, foods
FROM counted ORDER BY foods DESC, term LIMIT 100
"""

# Brute force: every pair of foods with term sets of at least three terms.
FOOD_NEAR_DUPLICATES_EXACT = _TERMS + """
, sets AS (SELECT fdc_id, count(*) AS n FROM terms GROUP BY fdc_id HAVING count(*) >= 3),
t AS (SELECT terms.* FROM terms JOIN sets USING (fdc_id)),
shared AS (
    SELECT a.fdc_id AS x, b.fdc_id AS y, count(*) AS common
    FROM t a JOIN t b ON a.term = b.term AND a.fdc_id < b.fdc_id
    GROUP BY 1, 2
)
SELECT x AS fdc_id_a, y AS fdc_id_b, common / (sa.n + sb.n - common) AS similarity
FROM shared JOIN sets sa ON sa.fdc_id = x JOIN sets sb ON sb.fdc_id = y
WHERE common / (sa.n + sb.n - common) >= 0.9
"""

FOOD_DUPLICATE_GROUPS = _TERMS + """
, sets AS (SELECT fdc_id, list_sort(list(term)) AS made_of FROM terms GROUP BY fdc_id HAVING count(*) >= 3),
grouped AS (
    SELECT made_of, min(fdc_id) AS group_id, count(DISTINCT fdc_id)::BIGINT AS group_size,
           count(DISTINCT upper(trim(brand_owner)))::BIGINT AS owners
    FROM sets JOIN branded_food USING (fdc_id) GROUP BY made_of
)
SELECT fdc_id, group_id, group_size, owners FROM sets JOIN grouped USING (made_of) WHERE group_size > 1
"""

FOOD_SEARCH_INDEX = """
WITH d AS (
    SELECT fdcId AS id, description FROM nutrient_foods
    UNION ALL SELECT fdc_id, description FROM food
),
w AS (
    SELECT DISTINCT id, unnest(regexp_split_to_array(upper(description), '[^\\p{L}\\p{N}]+')) AS word
    FROM d
)
SELECT word, list_sort(list(id)) AS foods, count(*)::BIGINT AS n_foods
FROM w WHERE word <> '' GROUP BY word
"""

FOOD_LATEST_VERSION = """
WITH v AS (
    SELECT fdcId AS fdc_id, description,
           coalesce(try_strptime(publicationDate, '%Y-%m-%d'),
                    try_strptime(publicationDate, '%m/%d/%Y'))::DATE AS publication_date,
           coalesce(len(foodNutrients), 0)::INTEGER AS nutrients
    FROM nutrient_foods
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY fdc_id
        ORDER BY publication_date DESC NULLS LAST, description DESC NULLS LAST, nutrients DESC) AS rn
    FROM v
)
SELECT fdc_id, description, publication_date, nutrients FROM r WHERE rn = 1
"""

FOOD_DUPLICATES = """
SELECT 'nutrient_foods' AS source, fdc_id, sum(c)::BIGINT AS copies, count(*)::BIGINT AS distinct_rows
FROM (SELECT fdcId AS fdc_id, count(*) AS c FROM nutrient_foods
      GROUP BY fdcId, description, publicationDate, foodNutrients)
GROUP BY fdc_id HAVING sum(c) > 1
UNION ALL
SELECT 'food', fdc_id, sum(c)::BIGINT, count(*)::BIGINT
FROM (SELECT fdc_id, count(*) AS c FROM food
      GROUP BY fdc_id, data_type, description, food_category_id, market_country, publication_date)
GROUP BY fdc_id HAVING sum(c) > 1
UNION ALL
SELECT 'branded_food', fdc_id, sum(c)::BIGINT, count(*)::BIGINT
FROM (SELECT fdc_id, count(*) AS c FROM branded_food
      GROUP BY fdc_id, brand_owner, brand_name, subbrand_name, ingredients, not_a_significant_source_of,
               serving_size, serving_size_unit, branded_food_category, modified_date)
GROUP BY fdc_id HAVING sum(c) > 1
"""

FOOD_COVERAGE = """
WITH n AS (SELECT DISTINCT fdcId AS id FROM nutrient_foods WHERE fdcId IS NOT NULL),
f AS (SELECT DISTINCT fdc_id AS id FROM food WHERE fdc_id IS NOT NULL),
b AS (SELECT DISTINCT fdc_id AS id FROM branded_food WHERE fdc_id IS NOT NULL),
fb AS (SELECT DISTINCT fdc_id AS id FROM food WHERE data_type = 'branded_food')
SELECT 'nested_without_food' AS check_name, count(*)::BIGINT AS ids FROM n WHERE id NOT IN (SELECT id FROM f)
UNION ALL SELECT 'nested_without_brand', count(*)::BIGINT FROM n WHERE id NOT IN (SELECT id FROM b)
UNION ALL SELECT 'brand_without_food', count(*)::BIGINT FROM b WHERE id NOT IN (SELECT id FROM f)
UNION ALL SELECT 'brand_without_nested', count(*)::BIGINT FROM b WHERE id NOT IN (SELECT id FROM n)
UNION ALL SELECT 'branded_food_rows_without_brand', count(*)::BIGINT FROM fb WHERE id NOT IN (SELECT id FROM b)
"""
