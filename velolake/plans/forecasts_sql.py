"""Reference SQL (DuckDB dialect) for the forecast jobs in ``plans.forecasts``, over a view
``api_responses``. Tests run both and compare."""

# Triage: kind from the url, reject reason from status, JSON validity and content.
_TRIAGED = """
WITH typed AS (
    SELECT *,
           CASE WHEN url LIKE '%/points/%' THEN 'points'
                WHEN url LIKE '%/forecast/hourly' THEN 'hourly'
                WHEN url LIKE '%/forecast' THEN 'forecast'
                WHEN url LIKE '%/resource/calls.json%' THEN 'calls'
                ELSE 'other' END AS kind,
           CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS doc
    FROM api_responses
),
triaged AS (
    SELECT *,
           CASE WHEN status <> 200 THEN 'status'
                WHEN doc IS NULL THEN 'unparsable'
                WHEN kind = 'points'
                     AND coalesce(json_type(doc, '$.properties.forecast'), 'NULL') = 'NULL'
                     THEN 'missing_link'
                WHEN kind IN ('hourly', 'forecast')
                     AND (coalesce(json_type(doc, '$.properties.periods'), '') <> 'ARRAY'
                          OR json_array_length(doc, '$.properties.periods') = 0) THEN 'empty'
                WHEN kind = 'calls'
                     AND (json_type(doc) <> 'ARRAY' OR json_array_length(doc) = 0) THEN 'empty'
           END AS reject_reason
    FROM typed
)
"""

# One row per period of the given documents, each field typed only if its JSON type fits.
_PERIOD_FIELDS = """
           CASE WHEN json_type(p, '$.number') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(p, '$.number') AS INTEGER) END AS number,
           CASE WHEN json_type(p, '$.name') = 'VARCHAR' THEN json_extract_string(p, '$.name') END AS name,
           CASE WHEN json_type(p, '$.startTime') = 'VARCHAR' THEN json_extract_string(p, '$.startTime') END AS startTime,
           CASE WHEN json_type(p, '$.endTime') = 'VARCHAR' THEN json_extract_string(p, '$.endTime') END AS endTime,
           CASE WHEN json_type(p, '$.isDaytime') = 'BOOLEAN'
                THEN CAST(json_extract(p, '$.isDaytime') AS BOOLEAN) END AS isDaytime,
           CASE WHEN json_type(p, '$.temperature') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(p, '$.temperature') AS INTEGER) END AS temperature,
           CASE WHEN json_type(p, '$.temperatureUnit') = 'VARCHAR'
                THEN json_extract_string(p, '$.temperatureUnit') END AS temperatureUnit,
           CASE WHEN json_type(p, '$.windSpeed') = 'VARCHAR' THEN json_extract_string(p, '$.windSpeed') END AS windSpeed,
           CASE WHEN json_type(p, '$.windDirection') = 'VARCHAR'
                THEN json_extract_string(p, '$.windDirection') END AS windDirection,
           CASE WHEN json_type(p, '$.shortForecast') = 'VARCHAR'
                THEN json_extract_string(p, '$.shortForecast') END AS shortForecast,
           CASE WHEN json_type(p, '$.detailedForecast') = 'VARCHAR'
                THEN json_extract_string(p, '$.detailedForecast') END AS detailedForecast"""

_LAYERS = _TRIAGED + """,
links AS (
    SELECT DISTINCT url AS points_url, json_extract_string(doc, '$.properties.forecast') AS link
    FROM triaged WHERE kind = 'points' AND reject_reason IS NULL
),
linked_docs AS (
    SELECT kind AS doc_kind, url AS doc_url, fetched_at,
           CASE WHEN kind = 'hourly' THEN regexp_replace(url, '/hourly$', '') ELSE url END AS link_key
    FROM triaged WHERE kind IN ('forecast', 'hourly') AND reject_reason IS NULL
),
resolved AS (
    SELECT points_url, link, doc_kind, doc_url, fetched_at
    FROM links LEFT JOIN linked_docs ON link = link_key
),
doc_items AS (
    SELECT url, kind, fetched_at, body, unnest(CAST(json_extract(doc, '$.properties.periods') AS JSON[])) AS p
    FROM triaged WHERE kind IN ('forecast', 'hourly') AND reject_reason IS NULL
),
all_periods AS (
    SELECT url, kind AS doc_kind, fetched_at AS uploaded_timestamp, body,""" + _PERIOD_FIELDS + """
    FROM doc_items
),
latest_hourly_doc AS (
    SELECT url, fetched_at, body FROM (
        SELECT url, fetched_at, body,
               row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
        FROM triaged WHERE kind = 'hourly' AND reject_reason IS NULL)
    WHERE rn = 1
),
latest_weekly_doc AS (
    SELECT url, fetched_at, body FROM (
        SELECT url, fetched_at, body,
               row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, body DESC) AS rn
        FROM triaged WHERE kind = 'forecast' AND reject_reason IS NULL
          AND url IN (SELECT doc_url FROM resolved WHERE doc_kind = 'forecast'))
    WHERE rn = 1
),
hourly AS (
    SELECT a.url, a.startTime, a.number,
           TRY_CAST(a.startTime AS TIMESTAMPTZ) AS start_time,
           TRY_CAST(a.endTime AS TIMESTAMPTZ) AS end_time,
           upper(CAST(a.isDaytime AS VARCHAR)) AS is_daytime,
           a.temperature, a.temperatureUnit AS temperature_unit,
           upper(a.windSpeed) AS wind_speed, a.windDirection AS wind_direction,
           upper(a.shortForecast) AS short_forecast, a.uploaded_timestamp
    FROM all_periods a
    JOIN latest_hourly_doc l
      ON a.url = l.url AND a.uploaded_timestamp = l.fetched_at AND a.body = l.body
),
weekly AS (
    SELECT a.url, upper(a.name) AS name,
           TRY_CAST(a.startTime AS TIMESTAMPTZ) AS start_time,
           TRY_CAST(a.endTime AS TIMESTAMPTZ) AS end_time,
           upper(CAST(a.isDaytime AS VARCHAR)) AS is_daytime,
           a.temperature, a.temperatureUnit AS temperature_unit,
           upper(a.windSpeed) AS wind_speed, a.windDirection AS wind_direction,
           upper(a.shortForecast) AS short_forecast, upper(a.detailedForecast) AS detailed_forecast
    FROM all_periods a
    JOIN latest_weekly_doc l
      ON a.url = l.url AND a.uploaded_timestamp = l.fetched_at AND a.body = l.body
)
"""

RESPONSE_TRIAGE = _TRIAGED + """
SELECT url, fetched_at, status, kind, reject_reason FROM triaged
"""

CALL_FEED_PARSE = _TRIAGED + """,
items AS (
    SELECT url, fetched_at, unnest(CAST(doc AS JSON[])) AS item
    FROM triaged WHERE kind = 'calls' AND reject_reason IS NULL
)
SELECT url, fetched_at,
       json_extract_string(item, '$.incident_number') AS incident_number,
       json_extract_string(item, '$.division') AS division,
       json_extract_string(item, '$.nature_of_call') AS nature_of_call,
       json_extract_string(item, '$.priority') AS priority,
       json_extract_string(item, '$.date_time') AS date_time,
       json_extract_string(item, '$.unit_number') AS unit_number,
       json_extract_string(item, '$.block') AS block,
       json_extract_string(item, '$.location') AS location,
       json_extract_string(item, '$.beat') AS beat,
       json_extract_string(item, '$.reporting_area') AS reporting_area,
       json_extract_string(item, '$.status') AS status
FROM items WHERE json_type(item) = 'OBJECT'
"""

FORECAST_LINK_RESOLVE = _LAYERS + """
SELECT * FROM resolved
"""

FORECAST_PERIODS_BRONZE = _LAYERS + """
SELECT url, doc_kind, uploaded_timestamp, number, name, startTime, endTime, isDaytime, temperature,
       temperatureUnit, windSpeed, windDirection, shortForecast, detailedForecast
FROM all_periods
"""

FORECAST_HOURLY_SNAPSHOT = _LAYERS + """
SELECT url, start_time, end_time, is_daytime, temperature, temperature_unit, wind_speed,
       wind_direction, short_forecast, uploaded_timestamp
FROM hourly
"""

FORECAST_WEEKLY_SNAPSHOT = _LAYERS + """
SELECT * FROM weekly
"""


def _gate_rows(snapshot: str, table: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{snapshot}' AS snapshot, 'columns' AS rule, '{c}' AS subject, 1::BIGINT AS observed, true AS passed"
        for c in columns
    ]
    parts.append(
        f"SELECT '{snapshot}', 'min_rows', '*', count(*)::BIGINT, count(*) >= 2 FROM {table}"
    )
    parts += [
        f"SELECT '{snapshot}', 'not_null', '{c}', count_if({c} IS NULL)::BIGINT, count_if({c} IS NULL) = 0 FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


_HOURLY_REQUIRED = ["start_time", "end_time", "is_daytime", "temperature", "temperature_unit",
                    "wind_speed", "wind_direction", "short_forecast", "uploaded_timestamp"]
_WEEKLY_REQUIRED = ["name", "start_time", "end_time", "is_daytime", "temperature", "temperature_unit",
                    "wind_speed", "wind_direction", "short_forecast", "detailed_forecast"]

FORECAST_GATE_REPORT = (
    _LAYERS
    + _gate_rows("hourly", "hourly", _HOURLY_REQUIRED)
    + "\nUNION ALL\n"
    + _gate_rows("weekly", "weekly", _WEEKLY_REQUIRED)
)

FORECAST_REFRESH_SUMMARY = _LAYERS + """,
parsed AS (SELECT doc_kind AS kind, count(*) AS n FROM all_periods GROUP BY 1)
SELECT t.kind, coalesce(t.reject_reason, 'accepted') AS outcome, count(*)::BIGINT AS responses,
       (CASE WHEN t.reject_reason IS NULL AND t.kind IN ('forecast', 'hourly')
             THEN coalesce(any_value(p.n), 0) ELSE 0 END)::BIGINT AS periods
FROM triaged t LEFT JOIN parsed p ON t.kind = p.kind
GROUP BY t.kind, t.reject_reason
"""

FORECAST_COMPARE = _LAYERS + """
SELECT w.url, w.name, w.start_time, w.end_time, w.temperature,
       min(h.temperature) AS hourly_min, max(h.temperature) AS hourly_max,
       avg(h.temperature) AS hourly_mean, count(h.temperature)::BIGINT AS hours
FROM (SELECT *, row_number() OVER () AS rid FROM weekly
      WHERE start_time IS NOT NULL AND end_time IS NOT NULL) w
LEFT JOIN (SELECT * FROM hourly WHERE temperature IS NOT NULL AND start_time IS NOT NULL) h
  ON w.url || '/hourly' = h.url AND h.start_time >= w.start_time AND h.start_time < w.end_time
GROUP BY w.rid, w.url, w.name, w.start_time, w.end_time, w.temperature
"""

_LOCAL_DAY = "CASE WHEN regexp_matches(startTime, '^\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(left(startTime, 10) AS DATE) END"

FORECAST_DAILY_SUMMARY = _LAYERS + f"""
SELECT url, {_LOCAL_DAY} AS local_day, count(*)::BIGINT AS periods,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS mean_temp,
       count_if(coalesce(is_daytime = 'TRUE', false))::BIGINT AS daytime_hours
FROM hourly WHERE start_time IS NOT NULL GROUP BY 1, 2
"""

WET_HOURS_BY_DAY = _LAYERS + f"""
SELECT url, {_LOCAL_DAY} AS local_day, count(*)::BIGINT AS wet_hours, min(start_time) AS first_wet
FROM hourly
WHERE start_time IS NOT NULL
  AND (upper(short_forecast) LIKE '%RAIN%' OR upper(short_forecast) LIKE '%THUNDERSTORM%'
       OR upper(short_forecast) LIKE '%DRIZZLE%' OR upper(short_forecast) LIKE '%SNOW%'
       OR upper(short_forecast) LIKE '%FREEZING%')
GROUP BY 1, 2
"""

WIND_SPEED_RANGE = _LAYERS + """,
w AS (
    SELECT url,
           CASE WHEN regexp_matches(wind_speed, '^(\\d+) MPH$', 'i')
                THEN TRY_CAST(regexp_extract(wind_speed, '^(\\d+) MPH$', 1, 'i') AS INTEGER)
                WHEN regexp_matches(wind_speed, '^(\\d+) TO (\\d+) MPH$', 'i')
                THEN TRY_CAST(regexp_extract(wind_speed, '^(\\d+) TO (\\d+) MPH$', 2, 'i') AS INTEGER)
           END AS high
    FROM hourly
)
SELECT url, count(*)::BIGINT AS periods, count(high)::BIGINT AS parsed, max(high) AS max_high,
       count_if(coalesce(high >= 15, false))::BIGINT AS windy_hours
FROM w GROUP BY url
"""

# A window ends where no rideable period of the location covers or touches the instant.
RIDE_WINDOWS = _LAYERS + """,
dry AS (
    SELECT url, start_time, end_time, temperature,
           TRY_CAST(regexp_extract(wind_speed, '^(?:\\d+ TO )?(\\d+) MPH$', 1, 'i') AS INTEGER) AS high
    FROM hourly
    WHERE start_time < end_time AND is_daytime = 'TRUE'
      AND NOT regexp_matches(short_forecast, 'RAIN|THUNDERSTORM|DRIZZLE|SNOW|FREEZING', 'i')
),
r AS (SELECT * FROM dry WHERE high < 15),
firsts AS (
    SELECT DISTINCT url, start_time FROM r
    WHERE NOT EXISTS (FROM r o WHERE o.url = r.url AND o.start_time < r.start_time AND o.end_time >= r.start_time)
),
spans AS (SELECT url, start_time, lead(start_time) OVER (PARTITION BY url ORDER BY start_time) AS next_start FROM firsts)
SELECT s.url, s.start_time AS window_start, max(r.end_time) AS window_end,
       (epoch_us(max(r.end_time)) - epoch_us(s.start_time)) / 3.6e9 AS hours,
       min(r.temperature) AS min_temp, max(r.temperature) AS max_temp
FROM spans s JOIN r ON r.url = s.url AND r.start_time >= s.start_time AND (s.next_start IS NULL OR r.start_time < s.next_start)
GROUP BY s.url, s.start_time
"""

FORECAST_FETCH_HEALTH = _TRIAGED + """,
f AS (SELECT * FROM triaged WHERE kind IN ('forecast', 'hourly')),
times AS (SELECT DISTINCT url, fetched_at FROM f WHERE reject_reason IS NULL),
gaps AS (
    SELECT url, max(epoch_us(fetched_at) - epoch_us(prev)) / 3.6e9 AS max_gap_hours FROM (
        SELECT url, fetched_at, lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at) AS prev
        FROM times)
    GROUP BY url
)
SELECT f.url, count(*)::BIGINT AS fetches,
       count_if(reject_reason IS NULL)::BIGINT AS accepted,
       count_if(coalesce(reject_reason = 'status', false))::BIGINT AS bad_status,
       count_if(coalesce(reject_reason = 'unparsable', false))::BIGINT AS unparsable,
       count_if(coalesce(reject_reason = 'empty', false))::BIGINT AS empty,
       max(CASE WHEN reject_reason IS NULL THEN fetched_at END) AS last_accepted,
       any_value(g.max_gap_hours) AS max_gap_hours
FROM f LEFT JOIN gaps g ON f.url = g.url
GROUP BY f.url
"""

FORECAST_PERIOD_GAPS = _TRIAGED + """,
docs AS (
    SELECT url, fetched_at, CAST(max(body) AS JSON) AS doc
    FROM triaged WHERE kind IN ('forecast', 'hourly') AND reject_reason IS NULL
    GROUP BY url, fetched_at
),
items AS (
    SELECT url, fetched_at, unnest(CAST(json_extract(doc, '$.properties.periods') AS JSON[])) AS p,
           generate_subscripts(CAST(json_extract(doc, '$.properties.periods') AS JSON[]), 1) AS pos
    FROM docs
),
periods AS (
    SELECT url, fetched_at, pos,
           CASE WHEN json_type(p, '$.number') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(p, '$.number') AS INTEGER) END AS number,
           TRY_CAST(CASE WHEN json_type(p, '$.startTime') = 'VARCHAR'
                         THEN json_extract_string(p, '$.startTime') END AS TIMESTAMPTZ) AS s,
           TRY_CAST(CASE WHEN json_type(p, '$.endTime') = 'VARCHAR'
                         THEN json_extract_string(p, '$.endTime') END AS TIMESTAMPTZ) AS e
    FROM items
),
paired AS (
    SELECT url, fetched_at, s, e, (s IS NOT NULL AND e IS NOT NULL) AS ok,
           lag(e) OVER w AS prev_e, lag(s IS NOT NULL AND e IS NOT NULL) OVER w AS prev_ok
    FROM periods
    WINDOW w AS (PARTITION BY url, fetched_at ORDER BY number ASC NULLS LAST, pos)
),
summary AS (
    SELECT url, fetched_at, count(*)::BIGINT AS periods,
           count_if(NOT ok)::BIGINT AS bad_times,
           count_if(ok AND coalesce(prev_ok, false) AND s > prev_e)::BIGINT AS gaps,
           count_if(ok AND coalesce(prev_ok, false) AND s < prev_e)::BIGINT AS "overlaps"
    FROM paired GROUP BY url, fetched_at
)
SELECT * FROM summary WHERE bad_times + gaps + "overlaps" > 0
"""

_EVERY_HOURLY = """,
every_hourly AS (
    SELECT DISTINCT ON (url, uploaded_timestamp, body, pos) * FROM (
        SELECT url, kind, fetched_at AS uploaded_timestamp, body,
               unnest(CAST(json_extract(doc, '$.properties.periods') AS JSON[])) AS p,
               generate_subscripts(CAST(json_extract(doc, '$.properties.periods') AS JSON[]), 1) AS pos
        FROM triaged WHERE kind = 'hourly' AND reject_reason IS NULL)
),
every_typed AS (
    SELECT url, uploaded_timestamp,
           CASE WHEN json_type(p, '$.number') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(p, '$.number') AS INTEGER) END AS number,
           TRY_CAST(CASE WHEN json_type(p, '$.startTime') = 'VARCHAR'
                         THEN json_extract_string(p, '$.startTime') END AS TIMESTAMPTZ) AS start_time,
           TRY_CAST(CASE WHEN json_type(p, '$.endTime') = 'VARCHAR'
                         THEN json_extract_string(p, '$.endTime') END AS TIMESTAMPTZ) AS end_time,
           CASE WHEN json_type(p, '$.temperature') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(p, '$.temperature') AS INTEGER) END AS temperature,
           upper(CASE WHEN json_type(p, '$.windSpeed') = 'VARCHAR'
                      THEN json_extract_string(p, '$.windSpeed') END) AS wind_speed,
           upper(CASE WHEN json_type(p, '$.shortForecast') = 'VARCHAR'
                      THEN json_extract_string(p, '$.shortForecast') END) AS short_forecast
    FROM every_hourly
)
"""

FORECAST_REVISIONS = _TRIAGED + _EVERY_HOURLY + """,
per_fetch AS (
    SELECT url, start_time, uploaded_timestamp AS fetched_at,
           arg_min(temperature, coalesce(number, 2147483647)) AS t
    FROM every_typed WHERE start_time IS NOT NULL AND temperature IS NOT NULL
    GROUP BY url, start_time, uploaded_timestamp
),
stepped AS (
    SELECT *, abs(t - lag(t) OVER (PARTITION BY url, start_time ORDER BY fetched_at)) AS change
    FROM per_fetch
)
SELECT url, start_time, count(*)::BIGINT AS fetches,
       arg_min(t, fetched_at) AS first_temp, arg_max(t, fetched_at) AS last_temp,
       max(change)::INTEGER AS max_change,
       floor((epoch_us(start_time) - epoch_us(min(fetched_at))) / 3.6e9)::BIGINT AS lead_hours_first
FROM stepped GROUP BY url, start_time HAVING count(*) >= 2
"""

FORECAST_PERIOD_MERGE = _TRIAGED + _EVERY_HOURLY + """,
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY url, start_time
        ORDER BY uploaded_timestamp DESC, coalesce(number, 2147483647) ASC,
                 end_time DESC, temperature DESC, wind_speed DESC, short_forecast DESC) AS rn,
        count(DISTINCT uploaded_timestamp) OVER (PARTITION BY url, start_time) AS revisions
    FROM every_typed WHERE start_time IS NOT NULL
)
SELECT url, start_time, end_time, temperature, wind_speed, short_forecast, uploaded_timestamp,
       revisions::BIGINT AS revisions
FROM ranked WHERE rn = 1
"""

FORECAST_BIAS = FORECAST_COMPARE.replace(
    "SELECT w.url, w.name, w.start_time, w.end_time, w.temperature,",
    ", compared AS (SELECT w.url, w.name, w.start_time, w.end_time, w.temperature,",
    1,
) + """)
SELECT url, count(*)::BIGINT AS periods, avg(temperature - hourly_mean) AS mean_bias,
       avg(abs(temperature - hourly_mean)) AS mean_abs_bias
FROM compared WHERE hours > 0 AND temperature IS NOT NULL GROUP BY url
"""
