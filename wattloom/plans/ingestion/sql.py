"""DuckDB SQL reference queries for the ingestion jobs."""

from wattloom.plans.sql import UPLOADED_RECORDS, service_results_sql

_IS_VALID_RESULT = "t IS NOT NULL AND (raw IS NULL OR v IS NOT NULL)"

INGEST_CROSS_BORDER_FLOWS = f"""
SELECT source_id, t AS timestamp_utc, r->>'FOREIGN_CONNECTION' AS connection_name,
       if((r->>'FOREIGN_IMPORT_EKSPORT') = 'Import', r->>'FOREIGN_PRICE_AREA', r->>'FOREIGN_CONNECTED_AREA') AS in_area,
       if((r->>'FOREIGN_IMPORT_EKSPORT') = 'Eksport', r->>'FOREIGN_PRICE_AREA', r->>'FOREIGN_CONNECTED_AREA')
           AS out_area,
       abs(v) AS qnt
FROM {service_results_sql("flow", "NETTO_VALUE")} WHERE {_IS_VALID_RESULT} AND (r->>'FOREIGN_PLACEMENT') = 'DK'
"""

INGEST_PLANT_FEED = f"""
SELECT source_id, t AS timestamp_utc, r->>'TYPE_OF_MP' AS type_of_mp, r->>'CHILD_TYPE_OF_MP' AS child_type_of_mp,
       r->>'PROD_POWER_TYPE' AS prod_power_type,
       r->>'CURRENT_MERGE_MUNICIPALITY_CODE' AS current_merge_municipality_code,
       r->>'PRICE_AREA_CODE' AS price_area_code, r->>'PROD_HOVED_ENERGI' AS prod_hoved_energi,
       r->>'PROD_GSRN' AS prod_gsrn, r->>'PROD_VRK_TYPE' AS prod_vrk_type, v AS qnt
FROM {service_results_sql("plant")} WHERE {_IS_VALID_RESULT}
"""

INGEST_REGULATED_CONSUMPTION = f"""
SELECT source_id, time_text AS utc_hour_text_full, r->>'PRICE_AREA_CODE' AS price_area_code, v AS reading_value,
       t AS timestamp_utc
FROM {service_results_sql("consumption")} WHERE {_IS_VALID_RESULT}
"""

INGEST_SOLAR_BY_MUNICIPALITY = f"""
SELECT t AS timestamp_utc, municipality_no, avg(v) FILTER (category = '> 40 kW') AS ge40,
       avg(v) FILTER (category = '10-40 kW') AS ge10lt40,
       avg(v) FILTER (category NOT IN ('> 40 kW', '10-40 kW')) AS lt10
FROM (SELECT t, v, r->>'CURRENT_MERGE_MUNICIPALITY_CODE' AS municipality_no,
             coalesce(r->>'PROD_EFF_CAT_0_10_40', '') AS category
      FROM {service_results_sql("solar", seconds=False)})
WHERE t IS NOT NULL AND v IS NOT NULL AND municipality_no IS NOT NULL GROUP BY ALL
"""

RELOAD_SETTLED_DAYS = f"""
SELECT source_id, data_day, file_id, count(*) AS n_results, coalesce(sum(v), 0) AS total_qnt
FROM {service_results_sql("plant", newest="data_day BETWEEN '2021-11-09' AND '2021-11-11'")}
WHERE data_day IS NOT NULL GROUP BY ALL
"""

PLANT_FEED_RECONCILIATION = f"""
WITH feed AS (
    SELECT r->>'PROD_GSRN' AS gsrn, t, sum(v) AS fed FROM {service_results_sql("plant")}
    WHERE gsrn IS NOT NULL AND t IS NOT NULL AND v IS NOT NULL GROUP BY ALL),
store AS (
    SELECT gsrn, timestamp_utc AS t, sum(qnt) AS kept FROM meter_readings
    WHERE dataset = 'plant' AND qnt IS NOT NULL GROUP BY ALL)
SELECT gsrn, t::DATE AS reading_day, count(*) FILTER (abs(fed - kept) < 0.0005) AS n_equal,
       count(*) FILTER (abs(fed - kept) >= 0.0005) AS n_different, count(*) FILTER (kept IS NULL) AS n_feed_only,
       count(*) FILTER (fed IS NULL) AS n_stored_only
FROM feed FULL JOIN store USING (gsrn, t) GROUP BY ALL HAVING count(fed) > 0
"""

VALIDATE_UPLOADS = f"""
SELECT file_id, record_no::INT AS record_no, feed,
       CASE WHEN t IS NULL THEN 'bad_time'
            WHEN json_type(r, CASE feed WHEN 'spot_price' THEN '$.area' WHEN 'sf6' THEN '$.compartment'
                                        ELSE '$.PLAYER' END) IS DISTINCT FROM 'VARCHAR' THEN 'bad_name'
            WHEN json_type(r, CASE feed WHEN 'spot_price' THEN '$.price' WHEN 'sf6' THEN '$.density'
                                        ELSE '$.AMOUNT' END) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') THEN 'ok'
            ELSE 'bad_measure' END AS verdict
FROM {UPLOADED_RECORDS}
UNION ALL
SELECT file_id, 0, feed, 'bad_file' FROM source_files
WHERE feed IN ('spot_price', 'sf6', 'invoice')
  AND json_type(if(json_valid(file_text), file_text, NULL)) IS DISTINCT FROM 'ARRAY'
"""

EXPORT_UPLOADS_CSV = f"""
SELECT file_id, nullif(time_text, '') AS time_text, nullif(r->>'area', '') AS area,
       if(json_type(r, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(r->>'price' AS DOUBLE), NULL) AS price,
       nullif(r->>'quality', '') AS quality
FROM {UPLOADED_RECORDS} WHERE feed = 'spot_price'
"""

LAND_BINARY_FILES = """
SELECT file_id, feed, date_trunc('hour', arrived_at) AS arrival_hour, octet_length(file_bytes) AS n_bytes,
       sha256(file_bytes) AS sha256
FROM source_files WHERE file_bytes IS NOT NULL
"""

EXTRACT_TELEMETRY_BY_ID = """
SELECT range_start, range_start + 1000000 AS range_end, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id,
       coalesce(sum(reading), 0) AS reading_sum
FROM (SELECT *, (id - 1) // 1000000 * 1000000 AS range_start FROM telemetry WHERE id > 3089000000) GROUP BY 1
"""


def _time_ranges_sql(start: str, step: str, end: str) -> str:
    return f"""(
    WITH RECURSIVE cursors AS (
        SELECT TIMESTAMP '{start}' AS range_start
        UNION ALL SELECT range_start + INTERVAL {step} FROM cursors WHERE range_start + INTERVAL {step} < '{end}')
    SELECT range_start, least(range_start + INTERVAL {step}, TIMESTAMP '{end}') AS range_end FROM cursors)"""


EXTRACT_TELEMETRY_BY_TIME = f"""
SELECT range_start, range_end, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(sum(reading), 0) AS reading_sum
FROM telemetry JOIN {_time_ranges_sql("2015-10-25", "2 DAY", "2021-11-20 09:45:00")} ON range_start <= ts AND ts < range_end
GROUP BY ALL
"""

EXTRACT_GAS_BY_REVISION = f"""
WITH ranges AS (
    SELECT 'allocation' AS name, * FROM {_time_ranges_sql("2012-07-18", "7 DAY", "2021-11-19 10:00:00")}
    UNION ALL SELECT 'nomination', * FROM {_time_ranges_sql("2009-01-01", "1 MONTH", "2021-11-20 10:00:00")}
    UNION ALL SELECT 'balance', * FROM {_time_ranges_sql("2014-10-30", "1 MONTH", "2021-11-19 10:00:00")})
SELECT dataset, range_start, range_end, count(*) AS n_records, coalesce(sum(quantity_kwh), 0)::BIGINT AS quantity_sum
FROM gas_records JOIN ranges ON name = dataset AND range_start <= rev_date AND rev_date < range_end GROUP BY ALL
"""

FEED_DELIVERY_AUDIT = """
WITH fetches AS (
    SELECT feed, source_id, data_day, file_id AS id,
           json_extract(if(json_valid(file_text), file_text, NULL), '$.d.results') AS results,
           if(json_type(results) = 'ARRAY', json_array_length(results), NULL) AS size
    FROM source_files WHERE feed IN ('flow', 'plant', 'consumption', 'solar')),
calendar AS (
    SELECT feed, source_id, unnest(generate_series(min(data_day), DATE '2021-11-19', INTERVAL 1 DAY))::DATE AS data_day
    FROM fetches GROUP BY feed, source_id)
SELECT feed, source_id, data_day, count(id) AS n_fetches, count(id) - count(size) AS n_broken,
       count(*) FILTER (size = 0) AS n_empty, max(id) FILTER (size > 0) AS file_id,
       (arg_max(size, id) FILTER (size > 0))::INT AS n_results,
       CASE WHEN file_id IS NULL THEN 'missing' WHEN file_id < max(id) THEN 'stale' ELSE 'ok' END AS status
FROM (FROM fetches UNION ALL BY NAME FROM calendar)
GROUP BY feed, source_id, data_day
"""


def _restated_days_sql(
    feed: str, value_field: str, record_filter: str, kwh_expr: str
) -> str:
    before_sql, after_sql = (
        f"""(SELECT source_id, data_day, file_id, count(*) FILTER ({record_filter}) AS n,
                    coalesce(sum({kwh_expr}) FILTER ({record_filter}), 0) AS kwh
             FROM {service_results_sql(feed, value_field, newest=use_latest)} GROUP BY ALL)"""
        for use_latest in ("false", "data_day BETWEEN '2021-10-31' AND '2021-11-12'")
    )
    return f"""
    SELECT '{feed}' AS feed, source_id, data_day, new.file_id, old.n AS n_before, new.n AS n_after,
           old.kwh AS kwh_before, new.kwh AS kwh_after
    FROM {before_sql} old JOIN {after_sql} new USING (source_id, data_day)"""


BACKFILL_SETTLED_FEEDS = f"""
{_restated_days_sql("flow", "NETTO_VALUE", f"{_IS_VALID_RESULT} AND (r->>'FOREIGN_PLACEMENT') = 'DK'", "abs(v)")}
UNION ALL {_restated_days_sql("consumption", "READING_VALUE", _IS_VALID_RESULT, "v")}
"""
