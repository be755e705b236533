"""Reference SQL (DuckDB dialect) for the jobs in ``plans.accident_map``. Tests run both and compare."""

from velolake.plans import incidents_sql

ACCIDENT_ZONES = incidents_sql._LAYERS.replace("WITH geo_ranked", "WITH RECURSIVE geo_ranked", 1) + """,
places AS (
    SELECT latitude, longitude, count(DISTINCT (event_date, incident_number)) AS accidents
    FROM silver WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND incident_number IS NOT NULL GROUP BY ALL
),
numbered AS MATERIALIZED (SELECT row_number() OVER (ORDER BY latitude, longitude) AS id, * FROM places),
near AS MATERIALIZED (
    SELECT a.id, b.id AS other, b.accidents FROM numbered a JOIN numbered b
      ON b.latitude BETWEEN a.latitude - 0.006 AND a.latitude + 0.006
     AND sqrt((a.latitude - b.latitude) ** 2 + (a.longitude - b.longitude) ** 2) <= 0.005
),
dense AS MATERIALIZED (SELECT id FROM near GROUP BY id HAVING 1000 * sum(accidents) >= (SELECT sum(accidents) FROM places)),
links AS MATERIALIZED (SELECT id, other FROM near WHERE id IN (FROM dense) AND other IN (FROM dense)),
reached AS (
    SELECT id AS root, id FROM dense
    UNION
    SELECT r.root, l.other FROM reached r JOIN links l ON l.id = r.id
),
grouped AS (SELECT id, min(root) AS root FROM reached GROUP BY id),
sums AS (SELECT root, sum(accidents)::BIGINT AS zone_accidents FROM grouped JOIN numbered USING (id) GROUP BY root),
zones AS (SELECT *, row_number() OVER (ORDER BY zone_accidents DESC, root)::INTEGER AS zone FROM sums)
SELECT latitude, longitude, accidents, zone, zone_accidents FROM numbered JOIN grouped USING (id) JOIN zones USING (root)
"""

ACCIDENT_HOTSPOT_SCORES = incidents_sql._LAYERS + """,
counted AS (
    SELECT floor(latitude / 0.01)::BIGINT AS cell_lat, floor(longitude / 0.01)::BIGINT AS cell_lon,
           count(DISTINCT (event_date, incident_number)) FILTER (incident_number IS NOT NULL) AS accidents
    FROM silver WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
),
city AS (
    SELECT g.*, coalesce(accidents, 0) AS accidents FROM (
        SELECT DISTINCT floor(latitude / 0.01)::BIGINT AS cell_lat, floor(longitude / 0.01)::BIGINT AS cell_lon
        FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL) g
    LEFT JOIN counted USING (cell_lat, cell_lon)
),
whole AS (SELECT count(*)::DOUBLE AS n, avg(accidents) AS m, stddev_pop(accidents) AS s FROM city),
areas AS (
    SELECT a.cell_lat, a.cell_lon, a.accidents, sum(b.accidents)::BIGINT AS area_accidents, count(*)::DOUBLE AS w
    FROM city a JOIN city b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1 GROUP BY ALL
)
SELECT cell_lat, cell_lon, accidents, area_accidents,
       (area_accidents - m * w) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS score
FROM areas, whole
"""
