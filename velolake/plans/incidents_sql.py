"""Reference SQL (DuckDB dialect) for the incident jobs, over views named after the source
tables. Each constant states what the matching job in ``plans.incidents`` returns; the
tests run both and compare."""

# Gazetteer reduced to one usable row per normalised address, and the bronze/silver layers
# for every load date.
_LAYERS = """
WITH geo_ranked AS (
    SELECT upper(trim(address)) AS geo_key, latitude, longitude,
           row_number() OVER (PARTITION BY upper(trim(address)) ORDER BY latitude, longitude) AS rn,
           count(*) OVER (PARTITION BY upper(trim(address))) AS candidates
    FROM gazetteer
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
geo AS (SELECT geo_key, latitude, longitude, candidates FROM geo_ranked WHERE rn = 1),
bronze AS (
    SELECT c.incident_number, c.division, c.nature_of_call, c.priority, c.date_time,
           c.unit_number, c.block, c.location, c.beat, c.reporting_area, c.status,
           c.block || ' ' || c.location || ' Dallas, TX' AS address,
           g.latitude, g.longitude, c.load_date AS event_date
    FROM police_calls c
    LEFT JOIN geo g ON upper(trim(c.block || ' ' || c.location || ' Dallas, TX')) = g.geo_key
),
silver AS (
    SELECT DISTINCT incident_number, division, nature_of_call, address,
           CASE WHEN address IS NOT NULL THEN latitude END AS latitude,
           CASE WHEN address IS NOT NULL THEN longitude END AS longitude,
           event_date
    FROM bronze
    WHERE nature_of_call LIKE '%Accident%'
),
busiest AS (
    SELECT load_date AS day FROM police_calls
    GROUP BY load_date ORDER BY count(*) DESC, load_date DESC LIMIT 1
)
"""

INCIDENTS_BRONZE_FOR_BUSIEST_DAY = _LAYERS + """
SELECT * FROM bronze WHERE event_date = (SELECT day FROM busiest)
"""

INCIDENTS_SILVER_FOR_BUSIEST_DAY = _LAYERS + """
SELECT * FROM silver WHERE event_date = (SELECT day FROM busiest)
"""

INCIDENT_GATE_REPORT_FOR_BUSIEST_DAY = _LAYERS + """
, s AS (SELECT * FROM silver WHERE event_date = (SELECT day FROM busiest)),
dup AS (
    SELECT count(*)::BIGINT AS n FROM (
        SELECT incident_number FROM s WHERE incident_number IS NOT NULL
        GROUP BY incident_number HAVING count(*) > 1)
)
SELECT 'min_rows' AS rule, '*' AS subject, count(*)::BIGINT AS observed, count(*) >= 1 AS passed FROM s
UNION ALL
SELECT 'not_null', 'incident_number', count_if(incident_number IS NULL)::BIGINT,
       count_if(incident_number IS NULL) = 0 FROM s
UNION ALL
SELECT 'not_null', 'nature_of_call', count_if(nature_of_call IS NULL)::BIGINT,
       count_if(nature_of_call IS NULL) = 0 FROM s
UNION ALL
SELECT 'unique', 'incident_number', n, n = 0 FROM dup
"""

INCIDENTS_BACKFILL_REPORT = _LAYERS + """
, per_day AS (
    SELECT event_date, count(*) AS n,
           count_if(incident_number IS NULL) AS null_numbers,
           count_if(nature_of_call IS NULL) AS null_types
    FROM silver GROUP BY event_date
),
dups AS (
    SELECT event_date, count(*) AS d FROM (
        SELECT event_date, incident_number FROM silver WHERE incident_number IS NOT NULL
        GROUP BY event_date, incident_number HAVING count(*) > 1)
    GROUP BY event_date
),
days AS (SELECT DISTINCT load_date AS event_date FROM police_calls),
judged AS (
    SELECT d.event_date, coalesce(p.n, 0)::BIGINT AS silver_rows,
           coalesce(p.n, 0) >= 1 AND coalesce(p.null_numbers, 0) = 0
           AND coalesce(p.null_types, 0) = 0 AND coalesce(x.d, 0) = 0 AS passed
    FROM days d LEFT JOIN per_day p USING (event_date) LEFT JOIN dups x USING (event_date)
)
SELECT event_date, silver_rows, passed,
       CASE WHEN passed THEN silver_rows ELSE 0 END::BIGINT AS gold_rows
FROM judged
"""

ACCIDENTS_DAILY_BY_DIVISION = _LAYERS + """
SELECT event_date, division, count(DISTINCT incident_number)::BIGINT AS accidents,
       count(*)::BIGINT AS row_count
FROM silver GROUP BY event_date, division
"""

INCIDENT_HOTSPOTS = _LAYERS + """
, cells AS (
    SELECT floor(latitude / 0.01)::BIGINT AS cell_lat, floor(longitude / 0.01)::BIGINT AS cell_lon,
           count(DISTINCT CASE WHEN incident_number IS NOT NULL
                 THEN event_date::VARCHAR || '|' || incident_number END)::BIGINT AS accidents
    FROM silver WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY accidents DESC, cell_lat, cell_lon)::INTEGER AS rank,
       cell_lat, cell_lon, accidents
FROM cells ORDER BY accidents DESC, cell_lat, cell_lon LIMIT 20
"""

ACCIDENT_ROLLING_WEEK = _LAYERS + """
, daily AS (
    SELECT event_date, division, count(DISTINCT incident_number) AS accidents
    FROM silver GROUP BY event_date, division
)
SELECT a.event_date, a.division,
       sum(b.accidents)::BIGINT AS rolling_7d, count(b.event_date)::INTEGER AS days_with_data
FROM daily a JOIN daily b
  ON a.division IS NOT DISTINCT FROM b.division
 AND b.event_date BETWEEN a.event_date - INTERVAL 6 DAY AND a.event_date
GROUP BY a.event_date, a.division
"""

GEOCODE_MATCH_RATE = _LAYERS + """
SELECT event_date, count(*)::BIGINT AS row_count,
       count_if(latitude IS NOT NULL AND longitude IS NOT NULL)::BIGINT AS located,
       count_if(address IS NULL)::BIGINT AS no_address,
       CASE WHEN count(*) - count_if(address IS NULL) <> 0
            THEN count_if(latitude IS NOT NULL AND longitude IS NOT NULL)
                 / (count(*) - count_if(address IS NULL)) END AS match_rate
FROM silver GROUP BY event_date
"""

INCIDENT_CONFLICTS = _LAYERS + """
SELECT event_date, incident_number, count(*)::BIGINT AS variants,
       count(DISTINCT division)::BIGINT AS divisions,
       count(DISTINCT nature_of_call)::BIGINT AS call_types,
       count(DISTINCT address)::BIGINT AS addresses
FROM silver WHERE incident_number IS NOT NULL
GROUP BY event_date, incident_number HAVING count(*) > 1
"""

INCIDENT_HISTORY_AUDIT = INCIDENTS_BACKFILL_REPORT.replace(
    "SELECT event_date, silver_rows, passed,\n       CASE WHEN passed THEN silver_rows ELSE 0 END::BIGINT AS gold_rows\nFROM judged",
    """SELECT incident_number, count(DISTINCT event_date)::BIGINT AS days,
       min(event_date) AS first_day, max(event_date) AS last_day
FROM silver WHERE incident_number IS NOT NULL
  AND event_date IN (SELECT event_date FROM judged WHERE passed)
GROUP BY incident_number HAVING count(DISTINCT event_date) > 1""",
)

GEOCODE_MISSES = _LAYERS + """
SELECT upper(trim(address)) AS address, count(*)::BIGINT AS calls,
       count(DISTINCT incident_number)::BIGINT AS incidents,
       min(event_date) AS first_day, max(event_date) AS last_day
FROM bronze
WHERE nature_of_call LIKE '%Accident%' AND address IS NOT NULL AND latitude IS NULL
GROUP BY upper(trim(address))
"""

INCIDENT_GEOCODE = _LAYERS + """
, addr AS (
    SELECT block || ' ' || location || ' Dallas, TX' AS address, count(*)::BIGINT AS calls
    FROM police_calls WHERE block IS NOT NULL AND location IS NOT NULL GROUP BY 1
)
SELECT a.address, g.latitude, g.longitude, a.calls, coalesce(g.candidates, 0)::BIGINT AS candidates
FROM addr a LEFT JOIN geo g ON upper(trim(a.address)) = g.geo_key
"""

GAZETTEER_CONFLICTS = """
SELECT upper(trim(address)) AS address,
       count(DISTINCT (latitude, longitude))::BIGINT AS pairs,
       count(*)::BIGINT AS usable_rows,
       max(latitude) - min(latitude) AS lat_span,
       max(longitude) - min(longitude) AS lon_span
FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT (latitude, longitude)) >= 2
"""

# The call feed's two date_time layouts, parsed as written (local wall-clock time).
_CALL_TIME = """coalesce(
    try_strptime(date_time, '%Y-%m-%dT%H:%M:%S.%g'),
    try_strptime(date_time, '%m/%d/%Y %I:%M:%S %p'))"""

LATE_CALLS = f"""
SELECT (load_date - CAST({_CALL_TIME} AS DATE))::INTEGER AS delay_days,
       count(*)::BIGINT AS calls,
       count(DISTINCT incident_number)::BIGINT AS incidents,
       count_if(coalesce(nature_of_call LIKE '%Accident%', false))::BIGINT AS accidents
FROM police_calls GROUP BY 1
"""

ACCIDENTS_BY_HOUR = f"""
WITH c AS (
    SELECT DISTINCT incident_number, date_time, {_CALL_TIME} AS called_at
    FROM police_calls
    WHERE nature_of_call LIKE '%Accident%' AND incident_number IS NOT NULL
)
SELECT isodow(called_at)::INTEGER AS weekday, hour(called_at)::INTEGER AS hour, count(*)::BIGINT AS accidents
FROM c WHERE called_at IS NOT NULL GROUP BY 1, 2
"""

UNITS_PER_INCIDENT = """
WITH per AS (
    SELECT incident_number, count(DISTINCT unit_number)::BIGINT AS units,
           bool_or(coalesce(nature_of_call LIKE '%Accident%', false)) AS is_accident
    FROM police_calls WHERE incident_number IS NOT NULL GROUP BY incident_number
)
SELECT CASE WHEN is_accident THEN 'accident' ELSE 'other' END AS call_group, units,
       count(*)::BIGINT AS incidents
FROM per GROUP BY 1, 2
"""

ACCIDENT_SHARE_BY_DIVISION = """
WITH t AS (
    SELECT DISTINCT incident_number, upper(trim(division)) AS division, nature_of_call
    FROM police_calls WHERE incident_number IS NOT NULL
)
SELECT division, count(DISTINCT incident_number)::BIGINT AS calls,
       count(DISTINCT CASE WHEN lower(nature_of_call) LIKE '%accident%' THEN incident_number END)::BIGINT
           AS accidents,
       count(DISTINCT CASE WHEN lower(nature_of_call) LIKE '%accident%' THEN incident_number END)
           / count(DISTINCT incident_number) AS share
FROM t GROUP BY division
"""

DISTINCT_INCIDENTS_EXACT = """
SELECT load_date, division, count(DISTINCT incident_number)::BIGINT AS incidents_est,
       count(*)::BIGINT AS calls
FROM police_calls GROUP BY load_date, division
"""

HOT_LOCATIONS_EXACT = """
SELECT location, count(*)::BIGINT AS calls_est
FROM police_calls WHERE location IS NOT NULL
GROUP BY location ORDER BY calls_est DESC, location LIMIT 100
"""

REPEAT_ACCIDENT_LOCATIONS = """
SELECT block, upper(trim(location)) AS location,
       count(DISTINCT load_date)::BIGINT AS accident_days,
       count(DISTINCT incident_number)::BIGINT AS incidents,
       max(load_date) AS last_day
FROM police_calls
WHERE nature_of_call LIKE '%Accident%' AND block IS NOT NULL AND location IS NOT NULL
GROUP BY block, upper(trim(location))
HAVING count(DISTINCT load_date) >= 3
"""

# Gold history after a full backfill: the silver rows of every day that passes the gate.
INCIDENTS_GOLD_HISTORY = INCIDENTS_BACKFILL_REPORT.replace(
    "SELECT event_date, silver_rows, passed,\n       CASE WHEN passed THEN silver_rows ELSE 0 END::BIGINT AS gold_rows\nFROM judged",
    "SELECT * FROM silver WHERE event_date IN (SELECT event_date FROM judged WHERE passed)",
)

# Distinct located accidents, as weighted coordinates (input of the clustering job).
ACCIDENT_POINTS = _LAYERS + """
SELECT latitude, longitude, count(*)::DOUBLE AS w FROM (
    SELECT DISTINCT latitude, longitude, incident_number, event_date
    FROM silver WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
GROUP BY latitude, longitude
"""

ACCIDENT_HOTSPOTS_BY_MONTH = _LAYERS + """
, cells AS (
    SELECT date_trunc('month', event_date)::DATE AS month,
           floor(latitude / 0.01)::BIGINT AS cell_lat, floor(longitude / 0.01)::BIGINT AS cell_lon,
           count(DISTINCT CASE WHEN incident_number IS NOT NULL
                 THEN event_date::VARCHAR || '|' || incident_number END)::BIGINT AS accidents
    FROM silver WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY accidents DESC, cell_lat, cell_lon) AS rank
    FROM cells
)
SELECT month, rank::INTEGER AS rank, cell_lat, cell_lon, accidents FROM ranked WHERE rank <= 10
"""
