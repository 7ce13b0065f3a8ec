"""DuckDB reference queries for the production jobs."""

from wattloom.plans.sql import PLANT_ROWS, local_time

PLANT_READINGS = (
    f"SELECT gsrn, timestamp_utc AS hour_utc, price_area, qnt AS kwh FROM {PLANT_ROWS}"
)

PRODUCTION_BY_LOCAL_DAY = f"""
WITH days AS (
    SELECT {local_time("timestamp_utc")}::DATE AS local_day, dataset, price_area,
           count(DISTINCT date_trunc('hour', timestamp_utc))::INT AS n_hours, coalesce(sum(qnt), 0) AS total_kwh
    FROM meter_readings WHERE price_area IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT local_day, min(h) AS day_start_utc, count(*)::INT AS day_hours
    FROM (SELECT local_day, unnest(range(local_day - INTERVAL 1 DAY, local_day + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS h
          FROM (SELECT DISTINCT local_day FROM days))
    WHERE {local_time("h")}::DATE = local_day GROUP BY 1)
SELECT local_day, dataset, price_area, day_start_utc, day_hours, n_hours, total_kwh
FROM days JOIN calendar USING (local_day)
"""

WIND_BY_SIZE = """
SELECT timestamp_utc, municipality_code,
       sum(kwh) FILTER (NOT on_land AND NOT small) AS offshore_ge100,
       sum(kwh) FILTER (NOT on_land AND small) AS offshore_lt100,
       sum(kwh) FILTER (on_land AND NOT small) AS onshore_ge50,
       sum(kwh) FILTER (on_land AND small) AS onshore_lt50
FROM (SELECT *, coalesce(qnt, 0) AS kwh, offshore_label IS NOT DISTINCT FROM 'Onshore' AS on_land,
             coalesce(contains(if(on_land, production_category, offshore_label), '<'), false) AS small
      FROM meter_readings WHERE dataset = 'wind' AND municipality_code IS NOT NULL)
GROUP BY ALL
"""

WIND_BY_SHORE = """
SELECT timestamp_utc AS hour_utc, price_area, sum(coalesce(qnt, 0)) FILTER (is_offshore) AS offshore,
       sum(coalesce(qnt, 0)) FILTER (NOT is_offshore) AS onshore
FROM meter_readings WHERE dataset = 'wind' AND is_offshore IS NOT NULL AND price_area IS NOT NULL GROUP BY ALL
"""

PLANT_BY_CATEGORY = f"""
SELECT timestamp_utc, price_area, sum(coalesce(qnt, 0)) FILTER (product_type = 'CEN') AS central_production,
       sum(coalesce(qnt, 0)) FILTER (product_type = 'DEC') AS decentral_production,
       sum(coalesce(qnt, 0)) FILTER (product_type = 'COM') AS commercial_production
FROM {PLANT_ROWS} WHERE price_area IS NOT NULL AND product_type IN ('CEN', 'DEC', 'COM') GROUP BY ALL
"""

GRID_LOSS_BY_CATEGORY = """
SELECT timestamp_utc, price_area, sum(kwh) FILTER (kind = 1) AS grid_area_interconnector,
       sum(kwh) FILTER (kind = 2) AS grid_area_tso_net, sum(kwh) FILTER (kind = 3) AS grid_area_market
FROM (SELECT timestamp_utc, price_area, coalesce(qnt, 0) AS kwh,
             CASE 'X' WHEN grid_area_interconnector THEN 1 WHEN grid_area_tso_net THEN 2
                      WHEN grid_area_market THEN 3 END AS kind
      FROM meter_readings WHERE dataset = 'loss' AND price_area IS NOT NULL)
WHERE kind IS NOT NULL GROUP BY ALL
"""

HYDRO_BY_AREA = """
SELECT timestamp_utc AS hour_utc, price_area, coalesce(sum(qnt), 0) AS hydro
FROM meter_readings WHERE dataset = 'hydro' AND main_energy = 'Vandkraft' AND price_area IS NOT NULL GROUP BY ALL
"""

SOLAR_BY_AREA = """
SELECT timestamp_utc AS hour_utc, price_area, coalesce(sum(qnt), 0) AS solar,
       sum(coalesce(qnt, 0)) FILTER (production_category = '10-40 kW') AS solar_10_40
FROM meter_readings WHERE dataset = 'solar' AND price_area IS NOT NULL GROUP BY ALL
"""

SETTLEMENT_DAY_REPORT = f"""
SELECT row_id, {local_time("hour_utc")}::DATE AS local_day, hour_utc, central_mwh, decentral_mwh, commercial_mwh,
       onshore_lt50_mwh, onshore_ge50_mwh, offshore_lt100_mwh, offshore_ge100_mwh, solar_lt10_mwh, solar_10_40_mwh,
       solar_ge40_mwh, solar_self_mwh, hydro_mwh,
       solar_lt10_mwh + solar_10_40_mwh + solar_ge40_mwh + solar_self_mwh AS solar,
       onshore_lt50_mwh + onshore_ge50_mwh AS onshore
FROM published_production WHERE report = 'settlement' AND hour_utc IS NOT NULL
"""

MUNICIPALITY_HOUR_REPORT = """
SELECT row_id, hour_utc, municipality_no, solar_mwh, offshore_lt100_mwh, offshore_ge100_mwh, onshore_mwh, thermal_mwh
FROM published_production
WHERE report = 'municipality_hour' AND hour_utc >= '2021-07-31 22:00:00' AND hour_utc < '2021-08-01 22:00:00'
"""

MUNICIPALITY_MONTH_REPORT = """
SELECT row_id, month_start, municipality_no, onshore_mwh, offshore_mwh, solar_mwh, central_mwh, decentral_mwh
FROM published_production
WHERE report = 'municipality_month' AND month_start >= '2021-08-01' AND month_start < '2021-09-01'
"""

PUBLISHED_NEWEST_PAGE = """
SELECT row_number() OVER (ORDER BY hour_utc DESC NULLS FIRST, row_id) AS row_no, row_id, hour_utc, municipality_no,
       solar_mwh, onshore_mwh, thermal_mwh
FROM published_production WHERE report = 'municipality_hour' QUALIFY row_no BETWEEN 101 AND 200
"""

# Holdout set for the wind forecast, with the naive baseline (the training mean) that it must outperform.
WIND_HELD_OUT_HOURS = """
WITH hours AS (
    SELECT price_area, date_trunc('hour', timestamp_utc) AS hour_utc, sum(qnt) AS actual_kwh FROM meter_readings
    WHERE dataset = 'wind' AND qnt IS NOT NULL AND price_area IS NOT NULL GROUP BY ALL)
SELECT h.*, training_mean
FROM hours h
JOIN hours a ON a.price_area = h.price_area AND a.hour_utc = h.hour_utc - INTERVAL 1 HOUR
JOIN hours b ON b.price_area = h.price_area AND b.hour_utc = h.hour_utc - INTERVAL 2 HOUR
JOIN (SELECT price_area, avg(actual_kwh) AS training_mean FROM hours WHERE hour_utc < '2021-11-01' GROUP BY 1) t
  ON t.price_area = h.price_area
WHERE h.hour_utc >= '2021-11-01'
"""

# Feature vectors for plant clustering.
PLANT_PROFILES = f"""
SELECT gsrn, sum(n)::BIGINT AS n_readings, list(mean / day_total ORDER BY h) AS profile
FROM (SELECT gsrn, hour(timestamp_utc) AS h, count(*) AS n, avg(qnt) AS mean,
             sum(avg(qnt)) OVER (PARTITION BY gsrn) AS day_total
      FROM {PLANT_ROWS} WHERE qnt IS NOT NULL GROUP BY 1, 2)
WHERE day_total > 0 GROUP BY gsrn HAVING count(*) = 24
"""

_SETTLEMENT_KINDS = """central decentral commercial onshore_lt50 onshore_ge50 offshore_lt100 offshore_ge100 solar_lt10
solar_10_40 solar_ge40 hydro""".split()

PUBLISH_SETTLEMENT_TABLE = f"""
WITH classified AS (
    SELECT *, CASE
        WHEN dataset = 'plant' AND gsrn <> 'null' THEN
            CASE product_type WHEN 'CEN' THEN 'central' WHEN 'DEC' THEN 'decentral' WHEN 'COM' THEN 'commercial' END
        WHEN dataset = 'wind' AND offshore_label = 'Onshore' THEN
            if(production_category LIKE '%<%', 'onshore_lt50', 'onshore_ge50')
        WHEN dataset = 'wind' THEN if(offshore_label LIKE '%<%', 'offshore_lt100', 'offshore_ge100')
        WHEN dataset = 'solar' THEN
            CASE production_category WHEN '> 40 kW' THEN 'solar_ge40' WHEN '10-40 kW' THEN 'solar_10_40'
                                     ELSE 'solar_lt10' END
        WHEN dataset = 'hydro' AND main_energy = 'Vandkraft' THEN 'hydro' END AS kind
    FROM meter_readings)
SELECT price_area, date_trunc('hour', timestamp_utc) AS hour_utc,
       {", ".join(f"sum(coalesce(qnt, 0)) FILTER (kind = '{kind}') / 1000 AS {kind}_mwh" for kind in _SETTLEMENT_KINDS)}
FROM classified WHERE price_area IS NOT NULL AND kind IS NOT NULL GROUP BY ALL
"""
