"""DuckDB reference queries for the storage jobs."""

READ_STORED_RANGE = """
SELECT request_name, dataset, count(*) AS n_rows, coalesce(sum(qnt), 0) AS total_qnt,
       min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time
FROM meter_readings
JOIN (VALUES ('year_end', '2020-12-31 20:00:00', '2021-01-01 04:00:00'), ('month', '2021-10-01', '2021-11-01'),
             ('open_start', '-infinity', '2021-01-01'), ('open_end', '2021-11-01 06:00:00', 'infinity'),
             ('all', '-infinity', 'infinity')) requests(request_name, since, till)
  ON since::TIMESTAMP <= timestamp_utc AND timestamp_utc < till::TIMESTAMP
GROUP BY ALL
"""

EXPORT_CONTROL_TOTALS = """
SELECT dataset, date_trunc('month', timestamp_utc)::DATE AS month_start, count(*) AS n_rows,
       count(*) - count(qnt) AS n_null_qnt, coalesce(sum(qnt), 0) AS total_qnt, min(qnt) AS min_qnt, max(qnt) AS max_qnt
FROM meter_readings GROUP BY ALL
"""

DELETE_PUBLISHED_MONTHS = """
SELECT row_id, month_start, municipality_no, onshore_mwh, offshore_mwh, solar_mwh, central_mwh, decentral_mwh
FROM published_production
WHERE report = 'municipality_month' AND (month_start >= '2021-07-31' AND month_start < '2021-09-01') IS NOT TRUE
"""

TELEMETRY_ARCHIVE_PAGE = """
SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, id) AS row_no, * FROM telemetry
QUALIFY (row_no - 1) // 1000 = count(*) OVER () // 2 // 1000
"""
