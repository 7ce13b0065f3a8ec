"""DuckDB SQL reference queries for the gas jobs."""

from wattloom.plans.sql import iso_time_sql, local_time, valid_measures_sql

_GAS_DAY = f"{iso_time_sql('gasday')}::DATE"

KEYED_RECORDS = f"""(
    SELECT dataset, {_GAS_DAY} AS gas_day, point_code, player_code, quantity_kwh, rev_date FROM gas_records
    WHERE gas_day IS NOT NULL AND point_code IS NOT NULL AND player_code IS NOT NULL)"""

EVENT_RECORDS = f"""
SELECT {_GAS_DAY} AS event_day, dataset, gasday, point_code, player_code, quantity_kwh, rev_date, remark
FROM gas_records WHERE event_day IS NOT NULL
"""

REPLAY_ARRIVAL_HOUR = f"""
WITH store AS ({EVENT_RECORDS} AND arrived_at < '2021-11-01 06:00:00')
SELECT * FROM store
UNION ALL ({EVENT_RECORDS} AND date_trunc('hour', arrived_at) = '2021-11-01 06:00:00' EXCEPT SELECT * FROM store)
"""

UPSERT_LATEST_GAS_REVISION = f"""
SELECT * FROM {KEYED_RECORDS}
QUALIFY row_number() OVER (PARTITION BY dataset, gas_day, point_code, player_code
                           ORDER BY rev_date DESC NULLS LAST, quantity_kwh DESC NULLS LAST) = 1
"""

GAS_REVISION_DELTAS = f"""
SELECT dataset, gas_day, point_code, player_code, (row_number() OVER series)::INT AS revision_no, rev_date,
       quantity_kwh, lag(quantity_kwh) OVER series AS previous_kwh, quantity_kwh - previous_kwh AS delta_kwh
FROM (SELECT DISTINCT * FROM {KEYED_RECORDS} WHERE rev_date IS NOT NULL)
WINDOW series AS (PARTITION BY dataset, gas_day, point_code, player_code ORDER BY rev_date, quantity_kwh NULLS FIRST)
QUALIFY revision_no > 1
"""

GAS_NOMINATION_IMBALANCE = f"""
SELECT *, allocated_kwh - nominated_kwh AS imbalance_kwh,
       (sum(allocated_kwh - nominated_kwh)
            OVER (PARTITION BY player_code, date_trunc('month', gas_day) ORDER BY gas_day))::BIGINT AS month_to_date_kwh
FROM (
    SELECT player_code, gas_day,
           coalesce(sum(quantity_kwh) FILTER (dataset = 'nomination'), 0)::BIGINT AS nominated_kwh,
           coalesce(sum(quantity_kwh) FILTER (dataset = 'allocation'), 0)::BIGINT AS allocated_kwh
    FROM ({UPSERT_LATEST_GAS_REVISION}) WHERE dataset IN ('nomination', 'allocation') GROUP BY ALL)
"""

GAS_REVISION_TIMES_UTC = f"""
SELECT rev_date, if(as_summer AND NOT as_winter, summer, winter) AS rev_utc,
       CASE WHEN as_summer AND as_winter THEN 'ambiguous' WHEN as_summer OR as_winter THEN 'normal'
            ELSE 'skipped' END AS time_kind,
       count(*) AS n_records
FROM (SELECT rev_date, rev_date - INTERVAL 1 HOUR AS winter, rev_date - INTERVAL 2 HOUR AS summer,
             {local_time("winter")} = rev_date AS as_winter, {local_time("summer")} = rev_date AS as_summer
      FROM gas_records WHERE rev_date IS NOT NULL)
GROUP BY ALL
"""

GAS_INVOICE_COVERAGE = f"""
WITH invoiced AS (
    SELECT label AS player_code, date_trunc('month', t)::DATE AS gas_month, count(*) AS lines, sum(measure) AS amount
    FROM (SELECT DISTINCT label, t, measure FROM {valid_measures_sql("invoice", "PLAYER", "AMOUNT")})
    WHERE measure IS NOT NULL GROUP BY ALL),
allocated AS (
    SELECT player_code, date_trunc('month', gas_day)::DATE AS gas_month, count(*) AS n, sum(quantity_kwh) AS kwh
    FROM ({UPSERT_LATEST_GAS_REVISION}) WHERE dataset = 'allocation' AND quantity_kwh IS NOT NULL GROUP BY ALL)
SELECT player_code, gas_month, coalesce(lines, 0) AS n_lines, coalesce(amount, 0) AS invoiced_amount,
       coalesce(n, 0) AS n_allocations, coalesce(kwh, 0)::BIGINT AS allocated_kwh,
       CASE WHEN lines IS NULL THEN 'not_invoiced' WHEN n IS NULL THEN 'not_allocated' ELSE 'matched' END AS status
FROM invoiced FULL JOIN allocated USING (player_code, gas_month)
"""
