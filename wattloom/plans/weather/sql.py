"""DuckDB reference queries for the weather jobs."""

WEATHER_VALUES = """(
    WITH files AS (
        SELECT * EXCLUDE (file_text), if(json_valid(file_text), file_text, NULL)::JSON AS content,
               try_cast(content->'lats' AS DOUBLE[]) AS lats, try_cast(content->'lons' AS DOUBLE[]) AS lons,
               json_extract(content, '$.fields[*]') AS fields
        FROM weather_files WHERE run_at IS NOT NULL AND model = 'harmonie'
          AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'],
                           json_type(content, '$.lats[*]') || json_type(content, '$.lons[*]'))),
    fields AS (
        SELECT * EXCLUDE (sent), sent->>'type' AS weather_type, try_cast(sent->>'step' AS DOUBLE) AS step,
               json_extract(sent, '$.values[*]') AS entries
        FROM (SELECT * EXCLUDE (content, fields), unnest(fields) AS sent, generate_subscripts(fields, 1) AS field_no
              FROM files)
        WHERE json_type(sent, '$.type') = 'VARCHAR' AND json_type(sent, '$.step') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
    SELECT weather_type, lats[point // len(lons) + 1] AS lat, lons[point % len(lons) + 1] AS lon,
           date_trunc('hour', run_at + to_hours(step::INT)) AS hour_utc, try_cast(entry AS DOUBLE) AS weather_value,
           run_at, file_id, field_no, point
    FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) - 1 AS point FROM fields
          WHERE step >= 0 AND step = floor(step) AND len(entries) = len(lats) * len(lons))
    WHERE json_type(entry) IN ('DOUBLE', 'BIGINT', 'UBIGINT'))"""

WEATHER_SERIES_CATALOG = f"""
SELECT weather_type, lat, lon, year(hour_utc)::INT AS data_year, count(DISTINCT hour_utc) AS n_hours,
       date_diff('hour', min(hour_utc), max(hour_utc)) + 1 - n_hours AS n_missing, min(hour_utc) AS first_hour,
       max(hour_utc) AS last_hour
FROM {WEATHER_VALUES} GROUP BY weather_type, lat, lon, data_year
"""

# Baseline forecast for each test hour: mean training production at the same hour of day.
USUAL_RENEWABLES = """
WITH hours AS (
    SELECT dataset, price_area, date_trunc('hour', timestamp_utc) AS hour_utc, hour(timestamp_utc) AS hour_of_day,
           sum(qnt) AS actual_kwh
    FROM meter_readings WHERE dataset IN ('wind', 'solar') AND price_area IN ('DK1', 'DK2') AND qnt IS NOT NULL
    GROUP BY ALL),
usual AS (
    SELECT dataset, price_area, hour_of_day, avg(actual_kwh) AS kwh FROM hours WHERE hour_utc < '2021-11-01'
    GROUP BY ALL)
SELECT dataset, price_area, hour_utc, actual_kwh, coalesce(kwh, 0) AS usual_kwh
FROM hours SEMI JOIN usual trained USING (dataset, price_area) LEFT JOIN usual USING (dataset, price_area, hour_of_day)
WHERE hour_utc >= '2021-11-01'
"""
