"""DuckDB SQL reference queries for the market jobs."""

from wattloom.plans.ingestion.sql import INGEST_CROSS_BORDER_FLOWS
from wattloom.plans.sql import (
    iso_time_sql,
    local_time,
    month_range_sql,
    service_results_sql,
    valid_measures_sql,
)

_POLLS = """(
    SELECT *, coalesce(len(response[1].results) > 0, false) AS usable,
           if(horizon = 'monthly', INTERVAL 1 MONTH, INTERVAL 1 YEAR) AS duration,
           (date_trunc(if(horizon = 'monthly', 'month', 'year'), from_date) + duration)::DATE AS delivery_start
    FROM auctions WHERE horizon IN ('monthly', 'yearly') AND corridor IS NOT NULL)"""

_DECIDING = f"""(
    SELECT horizon, corridor, delivery_start, duration,
           response[1].results[1].offered_capacity AS cap, response[1].results[1].auction_price AS price,
           response[1].maintenances[1].reduced_offered_cap AS reduced,
           date_trunc('hour', {iso_time_sql("response[1].maintenances[1].period_start", "Z")}) AS first_hour,
           date_trunc('hour', {iso_time_sql("response[1].maintenances[1].period_stop", "Z")}) AS last_hour
    FROM {_POLLS} WHERE usable
    QUALIFY row_number() OVER (PARTITION BY horizon, corridor, delivery_start ORDER BY seq) = 1)"""

_BORDERS = """(
    SELECT DISTINCT list_min(z) || '-' || list_max(z) AS border, list_max(z) || '-' || list_min(z) AS reversed
    FROM (SELECT string_split(corridor, '-') AS z FROM auctions)
    WHERE len(z) = 2 AND z[1] <> '' AND z[2] <> '' AND z[1] <> z[2])"""

CONGESTION_RENT_HOURLY = f"""
WITH deciding AS {_DECIDING},
hours AS (
    SELECT *, unnest(range(TIMESTAMP '2020-01-01', TIMESTAMP '2021-11-01', INTERVAL 1 HOUR)) AS hour_utc
    FROM {_BORDERS}),
means AS (
    SELECT date_trunc('month', rate_date) AS m, round_even(avg(eur::DECIMAL(28, 10)) * 100, 0) / 100 AS rate_mean
    FROM currency_rates GROUP BY 1),
year_ends AS (
    SELECT year(rate_date) AS y, arg_max(eur, rate_date) AS rate_year_end
    FROM currency_rates WHERE eur IS NOT NULL GROUP BY 1)
SELECT border, hour_utc,
       if(hour_utc BETWEEN a.first_hour AND a.last_hour, a.reduced, a.cap) AS month_exp_cap, a.price AS month_exp_price,
       if(hour_utc BETWEEN b.first_hour AND b.last_hour, b.reduced, b.cap) AS month_imp_cap, b.price AS month_imp_price,
       if(hour_utc BETWEEN c.first_hour AND c.last_hour, c.reduced, c.cap) AS year_exp_cap, c.price AS year_exp_price,
       if(hour_utc BETWEEN d.first_hour AND d.last_hour, d.reduced, d.cap) AS year_imp_cap, d.price AS year_imp_price,
       -(month_exp_cap + year_exp_cap) AS export_capacity, month_imp_cap + year_imp_cap AS import_capacity,
       rate_year_end, rate_mean,
       month_exp_cap * month_exp_price + month_imp_cap * month_imp_price AS monthly_rent_eur,
       year_exp_cap * year_exp_price + year_imp_cap * year_imp_price AS yearly_rent_eur,
       round_even(monthly_rent_eur * rate_mean / 100 * 100, 0) / 100 AS monthly_rent_dkk,
       round_even(yearly_rent_eur * rate_year_end / 100 * 100, 0) / 100 AS yearly_rent_dkk
FROM (SELECT *, date_trunc('month', hour_utc) AS m, date_trunc('year', hour_utc) AS y FROM hours) h
LEFT JOIN deciding a ON a.horizon = 'monthly' AND a.corridor = border AND a.delivery_start = h.m
LEFT JOIN deciding b ON b.horizon = 'monthly' AND b.corridor = reversed AND b.delivery_start = h.m
LEFT JOIN deciding c ON c.horizon = 'yearly' AND c.corridor = border AND c.delivery_start = h.y
LEFT JOIN deciding d ON d.horizon = 'yearly' AND d.corridor = reversed AND d.delivery_start = h.y
LEFT JOIN means ON means.m = h.m
LEFT JOIN year_ends ON year_ends.y = year(hour_utc) - 1
"""

CONGESTION_RENT_MONTHLY_STATEMENT = f"""
SELECT *, sum(rent_dkk) OVER (PARTITION BY border, year(month_start) ORDER BY month_start) AS ytd_rent_dkk
FROM (
    SELECT border, date_trunc('month', hour_utc)::DATE AS month_start, count(*) AS n_hours,
           count(*) FILTER (monthly_rent_dkk IS NULL OR yearly_rent_dkk IS NULL) AS n_incomplete,
           coalesce(sum(monthly_rent_eur), 0) + coalesce(sum(yearly_rent_eur), 0) AS rent_eur,
           coalesce(sum(monthly_rent_dkk), 0) + coalesce(sum(yearly_rent_dkk), 0) AS rent_dkk
    FROM ({CONGESTION_RENT_HOURLY}) GROUP BY 1, 2)
"""

MAINTENANCE_RENT_LOSS = f"""
SELECT horizon, corridor, delivery_start, count(*) AS n_hours, (cap - reduced) * n_hours AS lost_mwh,
       lost_mwh * price AS lost_eur
FROM (SELECT *, unnest(range(delivery_start::TIMESTAMP, delivery_start + duration, INTERVAL 1 HOUR)) AS h
      FROM {_DECIDING})
WHERE h BETWEEN first_hour AND last_hour
GROUP BY horizon, corridor, delivery_start, cap, reduced, price
"""

AUCTION_COVERAGE_GAPS = f"""
WITH corridors AS (SELECT unnest([border, reversed]) AS corridor FROM {_BORDERS}),
periods AS (
    SELECT 'monthly' AS horizon, month_start AS delivery_start FROM {month_range_sql("2020-01-01", "2021-10-01")}
    UNION ALL SELECT 'yearly', unnest([DATE '2020-01-01', DATE '2021-01-01']))
SELECT corridor, horizon, delivery_start, count(seq) AS n_filed
FROM (SELECT * FROM corridors, periods) LEFT JOIN {_POLLS} USING (corridor, horizon, delivery_start)
GROUP BY ALL HAVING count(*) FILTER (usable) = 0
"""

REFILE_AUCTIONS = """
SELECT min(seq) AS seq, horizon, date_trunc(if(horizon = 'monthly', 'month', 'year'), from_date)::DATE AS filed_under,
       from_date, corridor, count(*) AS n_polls
FROM auctions WHERE horizon IN ('monthly', 'yearly') GROUP BY horizon, from_date, corridor, response
"""

SIGNED_BORDER_FLOWS = f"""
SELECT time_text, r->>'FOREIGN_CONNECTION' AS connection_name, r->>'FOREIGN_IMPORT_EKSPORT' AS direction,
       if(direction = 'Import', r->>'FOREIGN_PRICE_AREA', r->>'FOREIGN_CONNECTED_AREA') AS in_area,
       if(direction = 'Eksport', r->>'FOREIGN_PRICE_AREA', r->>'FOREIGN_CONNECTED_AREA') AS out_area, v AS qnt
FROM {service_results_sql("flow", "NETTO_VALUE")}
WHERE (r->>'FOREIGN_PLACEMENT') = 'DK' AND (raw IS NULL OR v IS NOT NULL)
"""

AREA_ENERGY_BALANCE = f"""
WITH consumed AS (
    SELECT r->>'PRICE_AREA_CODE' AS price_area, date_trunc('hour', t) AS hour_utc, sum(v) AS consumption
    FROM {service_results_sql("consumption")}
    WHERE price_area IS NOT NULL AND t IS NOT NULL AND v IS NOT NULL GROUP BY ALL),
traded AS (
    SELECT r->>'FOREIGN_PRICE_AREA' AS price_area, date_trunc('hour', t) AS hour_utc,
           sum(abs(v)) FILTER ((r->>'FOREIGN_IMPORT_EKSPORT') = 'Import') AS inward,
           sum(abs(v)) FILTER ((r->>'FOREIGN_IMPORT_EKSPORT') = 'Eksport') AS outward
    FROM {service_results_sql("flow", "NETTO_VALUE")} WHERE (r->>'FOREIGN_PLACEMENT') = 'DK' GROUP BY ALL),
metered AS (
    SELECT price_area, date_trunc('hour', timestamp_utc) AS hour_utc,
           sum(qnt) FILTER (dataset IN ('plant', 'hydro', 'solar', 'wind')) AS made,
           sum(qnt) FILTER (dataset = 'loss') AS lost
    FROM meter_readings GROUP BY ALL)
SELECT price_area, hour_utc, coalesce(made, 0) AS production, coalesce(inward, 0) AS imports,
       coalesce(outward, 0) AS exports, coalesce(lost, 0) AS losses, consumption,
       production + imports - exports - losses - consumption AS residual
FROM consumed LEFT JOIN traded USING (price_area, hour_utc) LEFT JOIN metered USING (price_area, hour_utc)
"""

SPOT_PRICE_DAILY_SUMMARY = f"""
SELECT label AS area, wall::DATE AS local_day, count(*) AS n_prices, avg(measure) AS base_price,
       avg(measure) FILTER (isodow(wall) <= 5 AND hour(wall) BETWEEN 8 AND 19) AS peak_price,
       min(measure) AS min_price, max(measure) AS max_price, count(*) FILTER (measure < 0) AS n_negative
FROM (SELECT *, {local_time("t")} AS wall FROM {valid_measures_sql("spot_price", "area", "price")})
WHERE is_current AND measure IS NOT NULL GROUP BY ALL
"""

# Inputs to the linear system that the origin shares must satisfy. Production rows have ``out_area = in_area``.
HOURLY_SUPPLIES = f"""
WITH flows AS (
    SELECT date_trunc('hour', timestamp_utc) AS hour_utc, in_area, out_area, sum(qnt) AS qnt
    FROM ({INGEST_CROSS_BORDER_FLOWS}) WHERE in_area <> out_area GROUP BY ALL HAVING sum(qnt) > 0)
SELECT * FROM flows
UNION ALL
SELECT date_trunc('hour', timestamp_utc) AS h, price_area, price_area, sum(qnt) FROM meter_readings
WHERE dataset IN ('plant', 'hydro', 'solar', 'wind') AND qnt > 0 AND price_area IS NOT NULL
  AND h IN (SELECT hour_utc FROM flows)
GROUP BY ALL
"""
