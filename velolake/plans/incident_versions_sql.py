"""Reference SQL (DuckDB dialect) for ``plans.incident_versions``, over a view ``police_calls``."""

INCIDENT_VERSIONS = """
WITH rows AS (
    SELECT DISTINCT * FROM police_calls WHERE incident_number IS NOT NULL
),
typed AS (SELECT incident_number, load_date AS day, division, nature_of_call, block || ' ' || location || ' Dallas, TX' AS address FROM rows),
tally AS (
    SELECT incident_number, day, field, value, count(*) AS n FROM (
        SELECT incident_number, day, unnest(['division', 'nature_of_call', 'address']) AS field, unnest([division, nature_of_call, address]) AS value FROM typed)
    GROUP BY ALL
),
picked AS (
    SELECT * FROM tally WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY incident_number, day, field ORDER BY n DESC, value) = 1
),
states AS (
    SELECT t.incident_number, t.day, max(value) FILTER (field = 'division') AS division,
           max(value) FILTER (field = 'nature_of_call') AS nature_of_call, max(value) FILTER (field = 'address') AS address
    FROM (SELECT DISTINCT incident_number, day FROM typed) t LEFT JOIN picked p USING (incident_number, day) GROUP BY ALL
),
changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY incident_number ORDER BY day)
    QUALIFY lag(day) OVER w IS NULL OR lag(division) OVER w IS DISTINCT FROM division
         OR lag(nature_of_call) OVER w IS DISTINCT FROM nature_of_call OR lag(address) OVER w IS DISTINCT FROM address
)
SELECT incident_number, day AS valid_from, lead(day) OVER (PARTITION BY incident_number ORDER BY day) AS valid_to, division, nature_of_call, address
FROM changes
"""
