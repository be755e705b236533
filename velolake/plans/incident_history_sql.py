"""Reference SQL (DuckDB dialect) for the jobs in ``plans.incident_history``."""

from velolake.plans.forecasts_sql import _TRIAGED, CALL_FEED_PARSE
from velolake.plans.incidents_sql import _LAYERS

ACCIDENTS_RESOLVED = _LAYERS + """
, counted AS (
    SELECT DISTINCT *, block || ' ' || location || ' Dallas, TX' AS address FROM police_calls
    WHERE incident_number IS NOT NULL AND nature_of_call LIKE '%Accident%'
),
cells AS (
    SELECT incident_number, 'division' AS field, division AS v FROM counted
    UNION ALL SELECT incident_number, 'nature', nature_of_call FROM counted
    UNION ALL SELECT incident_number, 'address', address FROM counted
),
votes AS (SELECT incident_number, field, v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY ALL),
won AS (
    SELECT * FROM votes
    QUALIFY row_number() OVER (PARTITION BY incident_number, field ORDER BY n DESC, v) = 1
),
clash AS (SELECT incident_number FROM votes GROUP BY incident_number, field HAVING count(*) > 1),
per_incident AS (
    SELECT incident_number, min(load_date) AS first_day, max(load_date) AS last_day,
           count(DISTINCT unit_number)::BIGINT AS units
    FROM counted GROUP BY incident_number
)
SELECT i.incident_number, d.v AS division, t.v AS nature_of_call, a.v AS address, g.latitude, g.longitude,
       i.first_day, i.last_day, i.units, i.incident_number IN (SELECT incident_number FROM clash) AS conflicting
FROM per_incident i
LEFT JOIN won d ON d.incident_number = i.incident_number AND d.field = 'division'
LEFT JOIN won t ON t.incident_number = i.incident_number AND t.field = 'nature'
LEFT JOIN won a ON a.incident_number = i.incident_number AND a.field = 'address'
LEFT JOIN geo g ON upper(trim(a.v)) = g.geo_key
"""

INCIDENT_GEOCODE_FALLBACK = _LAYERS + r"""
, called AS (
    SELECT address, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
           count(DISTINCT CASE WHEN nature_of_call LIKE '%Accident%' THEN incident_number END)::BIGINT AS accidents,
           upper(trim(regexp_replace(address, '\s+', ' ', 'g'))) AS plain
    FROM bronze WHERE address IS NOT NULL GROUP BY address
),
known AS (
    SELECT DISTINCT upper(trim(regexp_replace(address, '\s+', ' ', 'g'))) AS plain, latitude, longitude
    FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
blocks AS (
    SELECT regexp_extract(plain, '^([0-9]{1,9}) (.*)$', 1)::BIGINT AS number,
           regexp_extract(plain, '^([0-9]{1,9}) (.*)$', 2) AS street, latitude, longitude
    FROM known WHERE regexp_matches(plain, '^[0-9]{1,9} ')
),
near AS (
    SELECT c.address, b.latitude, b.longitude,
           abs(b.number - regexp_extract(c.plain, '^([0-9]{1,9}) ', 1)::BIGINT) AS gap
    FROM called c JOIN blocks b ON regexp_extract(c.plain, '^([0-9]{1,9}) (.*)$', 2) = b.street
    WHERE c.latitude IS NULL AND regexp_matches(c.plain, '^[0-9]{1,9} ')
    QUALIFY row_number() OVER (PARTITION BY c.address ORDER BY gap, b.number, b.latitude, b.longitude) = 1
)
SELECT c.address, coalesce(c.latitude, n.latitude) AS latitude, coalesce(c.longitude, n.longitude) AS longitude,
       CASE WHEN c.latitude IS NOT NULL THEN 'exact' WHEN n.address IS NOT NULL THEN 'street' ELSE 'none' END AS method,
       CASE WHEN c.latitude IS NOT NULL THEN 0 ELSE n.gap END::BIGINT AS block_gap, c.accidents
FROM called c LEFT JOIN near n USING (address)
"""

_GATE = """
, days AS (SELECT DISTINCT load_date AS event_date FROM police_calls),
seen AS (
    SELECT d.event_date, count(s.event_date)::BIGINT AS n,
           count_if(s.event_date IS NOT NULL AND s.incident_number IS NULL)::BIGINT AS no_number,
           count_if(s.event_date IS NOT NULL AND s.nature_of_call IS NULL)::BIGINT AS no_type
    FROM days d LEFT JOIN silver s USING (event_date) GROUP BY d.event_date
),
twice AS (
    SELECT event_date, count(*)::BIGINT AS keys FROM (
        SELECT event_date FROM silver WHERE incident_number IS NOT NULL
        GROUP BY event_date, incident_number HAVING count(*) > 1)
    GROUP BY event_date
),
observed AS (SELECT seen.*, coalesce(keys, 0) AS keys FROM seen LEFT JOIN twice USING (event_date))
"""

INCIDENT_GATE_HISTORY = _LAYERS + _GATE + """
SELECT event_date, 'min_rows' AS rule, '*' AS subject, n AS observed, n >= 1 AS passed FROM observed
UNION ALL SELECT event_date, 'not_null', 'incident_number', no_number, no_number = 0 FROM observed
UNION ALL SELECT event_date, 'not_null', 'nature_of_call', no_type, no_type = 0 FROM observed
UNION ALL SELECT event_date, 'unique', 'incident_number', keys, keys = 0 FROM observed
"""

# the calls of accepted pages stand in for the landed call table
_PAGE_DAY = r"TRY_CAST(nullif(regexp_extract(url, 'day=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE)"
CALL_PAGES_REFRESH = (
    _TRIAGED + f""", page_calls AS (SELECT *, {_PAGE_DAY} AS load_date FROM ({CALL_FEED_PARSE})),"""
    + (_LAYERS + _GATE).replace("WITH ", "", 1).replace("police_calls", "page_calls")
    + f""", urls AS (
    SELECT {_PAGE_DAY} AS event_date, url, bool_or(reject_reason IS NULL) AS arrived
    FROM triaged WHERE kind = 'calls' GROUP BY ALL
),
pages AS (
    SELECT event_date, count(*)::BIGINT AS pages, count_if(NOT arrived)::BIGINT AS failed_pages
    FROM urls WHERE event_date IS NOT NULL GROUP BY event_date
),
landed AS (SELECT load_date AS event_date, count(*)::BIGINT AS calls FROM page_calls GROUP BY load_date)
SELECT event_date, pages, failed_pages, coalesce(calls, 0) AS calls, coalesce(n, 0) AS silver_rows,
       failed_pages = 0 AND coalesce(n, 0) >= 1 AND no_number = 0 AND no_type = 0 AND keys = 0 AS published
FROM pages LEFT JOIN landed USING (event_date) LEFT JOIN observed USING (event_date)
"""
)
