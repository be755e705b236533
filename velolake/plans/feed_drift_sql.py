"""Reference SQL (DuckDB dialect) for the jobs in ``plans.feed_drift``. Tests run both and compare."""

from velolake.plans import forecasts_sql

FEED_FIELD_DRIFT = forecasts_sql._TRIAGED + """,
records AS (
    SELECT kind, CAST(fetched_at AS DATE) AS day, unnest(CASE kind WHEN 'points' THEN [json_extract(doc, '$.properties')]
               WHEN 'calls' THEN CAST(doc AS JSON[]) ELSE CAST(json_extract(doc, '$.properties.periods') AS JSON[]) END) AS r
    FROM triaged WHERE reject_reason IS NULL AND kind <> 'other'
),
days AS (
    SELECT kind, day, lag(day) OVER (PARTITION BY kind ORDER BY day) AS day_before
    FROM (SELECT DISTINCT kind, day FROM records WHERE json_type(r) = 'OBJECT')
),
keyed AS (SELECT DISTINCT kind, day, r::VARCHAR AS r, unnest(json_keys(r)) AS field FROM records WHERE json_type(r) = 'OBJECT'),
fields AS (
    SELECT DISTINCT kind, day, field, CASE json_type(r, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN NULL ELSE 'number' END AS type
    FROM keyed
),
seen AS (SELECT kind, day, field, coalesce(list_sort(list(type) FILTER (type IS NOT NULL)), []) AS types FROM fields GROUP BY ALL)
SELECT s.kind, s.day, s.field, 'new' AS change, types FROM seen s JOIN days USING (kind, day)
WHERE day_before IS NOT NULL AND NOT EXISTS (FROM seen e WHERE e.kind = s.kind AND e.field = s.field AND e.day < s.day)
UNION ALL
SELECT kind, day, field, 'retyped', list_sort(list(type)) FROM fields f
WHERE type IS NOT NULL AND EXISTS (FROM fields e WHERE e.kind = f.kind AND e.field = f.field AND e.day < f.day AND e.type IS NOT NULL)
  AND NOT EXISTS (FROM fields e WHERE e.kind = f.kind AND e.field = f.field AND e.day < f.day AND e.type = f.type)
GROUP BY kind, day, field
UNION ALL
SELECT d.kind, d.day, b.field, 'missing', [] FROM days d JOIN seen b ON b.kind = d.kind AND b.day = d.day_before
WHERE NOT EXISTS (FROM seen s WHERE s.kind = d.kind AND s.day = d.day AND s.field = b.field)
"""
