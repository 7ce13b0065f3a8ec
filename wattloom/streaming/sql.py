"""DuckDB reference queries for the results of the streaming jobs after all input has been processed."""

from wattloom.plans.emissions.sql import PLANT_EMISSIONS
from wattloom.plans.gas.sql import EVENT_RECORDS, KEYED_RECORDS
from wattloom.plans.sql import UPLOADED_RECORDS
from wattloom.plans.telemetry.sql import COMPLETE_ROWS, CORRECTED_SAMPLES, CURRENT_TAGS
from wattloom.plans.weather.sql import WEATHER_VALUES

REFILE_GAS_BY_EVENT_TIME = f"SELECT DISTINCT * FROM ({EVENT_RECORDS})"

REFILE_TELEMETRY_BY_EVENT_TIME = """
SELECT DISTINCT id, ts::DATE AS event_day, ts, tag, reading, inserted_at FROM telemetry WHERE ts IS NOT NULL
"""

REFILE_UPLOADS_BY_EVENT_TIME = f"""
WITH fields AS (
    SELECT file_id, record_no, feed, t, name, json_extract(r, name) AS content,
           if(json_type(content) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), 'number ' || (try_cast(content AS DOUBLE) + 0),
              concat(json_type(content), ' ', content->>'$')) AS spelled
    FROM (SELECT *, unnest(json_keys(r)) AS name FROM {UPLOADED_RECORDS} WHERE t IS NOT NULL)),
records AS (
    SELECT DISTINCT feed, t, list([name, spelled] ORDER BY name) FROM fields GROUP BY file_id, record_no, feed, t)
SELECT feed, date_trunc(if(feed = 'sf6', 'year', 'month'), t)::DATE AS bucket_start, count(*) AS n_records,
       min(t) AS first_time, max(t) AS last_time
FROM records GROUP BY ALL
"""

STREAM_TELEMETRY_HOURS = f"""
SELECT tag, date_trunc('hour', ts) AS hour_utc, count(*) AS n_samples, avg(reading) AS mean_reading,
       min(reading) AS min_reading, max(reading) AS max_reading
FROM {CORRECTED_SAMPLES} GROUP BY ALL
"""

STREAM_LATEST_TAG_VALUES = f"""
SELECT tag, id, ts, reading, ts < '2021-11-20 09:00:00' AS is_stale FROM {COMPLETE_ROWS}
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY ts DESC, inserted_at DESC, id DESC) = 1
"""

STREAM_AREA_EMISSIONS = f"""
SELECT price_area, hour_utc::DATE AS reading_day, count(*) AS n_pairs, coalesce(sum(ellev), 0) AS ellev,
       coalesce(sum(co2_125), 0) AS co2_125
FROM ({PLANT_EMISSIONS}) WHERE price_area IS NOT NULL GROUP BY ALL
"""

STREAM_NOMINATION_MATCHES = f"""
WITH versions AS (SELECT DISTINCT * FROM {KEYED_RECORDS} WHERE quantity_kwh IS NOT NULL)
SELECT gas_day, point_code, player_code, n.rev_date AS nominated_at, a.rev_date AS allocated_at,
       n.quantity_kwh AS nominated_kwh, a.quantity_kwh AS allocated_kwh, allocated_kwh - nominated_kwh AS deviation_kwh
FROM versions n JOIN versions a USING (gas_day, point_code, player_code)
WHERE n.dataset = 'nomination' AND a.dataset = 'allocation'
  AND a.rev_date BETWEEN n.rev_date AND n.rev_date + INTERVAL 72 HOUR
"""

TAG_MASTER_SNAPSHOT = f"""
SELECT b1t AS station, b2t AS component_type, b3t AS process_area, b4t AS component, b5t AS signal_name,
       tw123t AS description, infopunkt AS tag, kbereicht AS area, twakst AS tag_name, twdimt AS unit, twtyp,
       delivered_at
FROM {CURRENT_TAGS}
"""

TRANSFORM_WEATHER_FORECASTS = f"""
SELECT * EXCLUDE (field_no, point) FROM {WEATHER_VALUES}
QUALIFY row_number() OVER (PARTITION BY weather_type, lat, lon, hour_utc
                           ORDER BY run_at DESC, file_id DESC, field_no DESC, point DESC) = 1
"""
