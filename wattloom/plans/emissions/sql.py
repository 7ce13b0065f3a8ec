"""DuckDB reference queries for the expected results of the emission jobs."""

from wattloom.plans.production import sql as production
from wattloom.plans.sql import PLANT_ROWS, month_range_sql, number

_SUBSTANCES = "co2 so2 nox nmvoc ch4 co n2o particles flyash slag desulp waste".split()
_AMOUNTS = ["ellev", "co2", "co2_200", *(f"{name}_125" for name in _SUBSTANCES)]

CLEAN_PLANT_DECLARATIONS = f"""
SELECT aar, substr(vrkgsrn, 5) AS gsrn, prisomraade,
       CASE rapgrp WHEN 'Træ_mm' THEN 'Wood' WHEN 'Tr' || chr(65533) || '_mm' THEN 'Wood' WHEN 'Affald' THEN 'Waste'
                   WHEN 'Halm' THEN 'Straw' WHEN 'Olie' THEN 'Oil' WHEN 'Naturgas' THEN 'NaturalGas'
                   WHEN 'Biogas' THEN 'BioGas' WHEN 'Kul' THEN 'Coal' ELSE rapgrp END AS fuel,
       scada, {number("andelelprod")} AS andel_el, {number("gjialtpermwh")} AS fuel_consumption_gj,
       {", ".join(f"{number(name + 'kwh')} AS {name}" for name in _SUBSTANCES[:7])},
       {number("partiklerkwh")} AS particles, {number("flyveaskekwh")} AS flyash, {number("slaggekwh")} AS slag,
       {number("afsvovlkwh")} AS desulp, {number("affaldkwh")} AS waste, {number("elbrmwhlev")} AS elbrmwhlev,
       {number("elbrmwh")} AS elbrmwh, {number("faktor200")} AS faktor200, {number("faktor125")} AS faktor125,
       {number("co2oprkwh")} AS co2oprkwh
FROM plant_declarations
"""


def _edition_at_sql(time: str) -> str:
    return rf"""(SELECT max(aar) FROM (SELECT DISTINCT aar FROM plant_declarations)
        WHERE regexp_full_match(aar, '\d{{4}}') AND try_cast(aar AS INT) BETWEEN 2017 AND year({time}))"""


_DATED_READINGS = (
    f"(SELECT *, {_edition_at_sql('timestamp_utc')} AS edition FROM {PLANT_ROWS})"
)

_PAIRS = f"""(
    SELECT r.price_area, r.timestamp_utc AS hour_utc, r.qnt, d.*
    FROM {_DATED_READINGS} r JOIN ({CLEAN_PLANT_DECLARATIONS}) d ON d.gsrn = r.gsrn AND d.aar = r.edition)"""

GRID_DECLARATION = f"""
SELECT price_area, hour_utc, '' AS version, gsrn, 'Grid' AS heat_power_allocation, fuel,
       'Total' AS fuel_allocation_method, qnt * andel_el / 1000 AS production_mwh, fuel_consumption_gj, andel_el,
       {", ".join(_SUBSTANCES)}
FROM {_PAIRS}
"""

PLANT_EMISSIONS = f"""
SELECT price_area, hour_utc, gsrn, fuel, andel_el, qnt * andel_el / 1000 AS ellev, qnt * p.co2 / 1000 AS co2,
       qnt * p.co2 / 1000 * faktor200 AS co2_200,
       {", ".join(f"qnt * p.{name} / 1000 * faktor125 AS {name}_125" for name in _SUBSTANCES)}
FROM {_PAIRS} p
"""

EMISSIONS_BY_FUEL = f"""
SELECT price_area, hour_utc, fuel, {", ".join(f"coalesce(sum({name}), 0) AS {name}" for name in _AMOUNTS)}
FROM ({PLANT_EMISSIONS}) WHERE price_area IS NOT NULL AND fuel IS NOT NULL GROUP BY ALL
"""

EMISSIONS_BY_AREA = f"""
SELECT price_area, hour_utc, coalesce(sum(ellev), 0) AS ellev, coalesce(sum(co2_125), 0) AS co2_125
FROM ({PLANT_EMISSIONS}) WHERE price_area IS NOT NULL GROUP BY ALL
"""

PRODUCTION_DECLARATION = f"""
SELECT e.*, solar, hydro
FROM ({EMISSIONS_BY_FUEL}) e
LEFT JOIN ({production.SOLAR_BY_AREA}) USING (price_area, hour_utc)
LEFT JOIN ({production.HYDRO_BY_AREA}) USING (price_area, hour_utc)
WHERE hour_utc < '2021-11-01' AND date_trunc('month', hour_utc) IN (
    SELECT date_trunc('month', timestamp_utc) FROM meter_readings WHERE dataset IN ('plant', 'hydro', 'solar', 'wind')
    GROUP BY 1 HAVING count(DISTINCT dataset) = 4)
"""

DECLARATION_MONTH_READINESS = f"""
SELECT month_start, edition, count(*) FILTER (dataset = 'plant') AS n_plant,
       count(*) FILTER (dataset = 'hydro') AS n_hydro, count(*) FILTER (dataset = 'solar') AS n_solar,
       count(*) FILTER (dataset = 'wind') AS n_wind,
       edition IS NOT NULL AND n_plant > 0 AND n_hydro > 0 AND n_solar > 0 AND n_wind > 0 AS ready
FROM (SELECT *, {_edition_at_sql("month_start")}::INT AS edition FROM {month_range_sql("2018-01-01", "2021-10-01")})
LEFT JOIN meter_readings ON date_trunc('month', timestamp_utc) = month_start
GROUP BY month_start, edition
"""

UNDECLARED_PRODUCTION = f"""
SELECT date_trunc('month', timestamp_utc)::DATE AS month_start, gsrn,
       if(edition IS NULL, 'no_edition', 'not_declared') AS reason, count(*) AS n_readings, coalesce(sum(qnt), 0) AS kwh
FROM {_DATED_READINGS}
WHERE NOT EXISTS (SELECT 1 FROM plant_declarations WHERE aar = edition AND substr(vrkgsrn, 5) = gsrn)
GROUP BY ALL
"""

CO2_INTENSITY_BY_AREA = f"""
WITH produced AS (
    SELECT price_area, date_trunc('hour', timestamp_utc) AS hour_utc, coalesce(sum(qnt), 0) AS production_kwh
    FROM meter_readings
    WHERE price_area IS NOT NULL
      AND (dataset IN ('plant', 'solar', 'wind') OR dataset = 'hydro' AND main_energy = 'Vandkraft')
    GROUP BY ALL),
emitted AS (
    SELECT price_area, date_trunc('hour', hour_utc) AS hour_utc, sum(co2_125) AS kg
    FROM ({PLANT_EMISSIONS}) GROUP BY 1, 2)
SELECT produced.*, coalesce(kg, 0) AS co2_kg, if(production_kwh > 0, 1000 * co2_kg / production_kwh, NULL) AS g_per_kwh
FROM produced LEFT JOIN emitted USING (price_area, hour_utc)
"""

TOP_EMITTING_PLANTS = f"""
SELECT price_area, reading_year,
       (row_number() OVER (PARTITION BY price_area, reading_year ORDER BY round(co2_kg, 3) DESC, gsrn))::INT
           AS plant_rank,
       gsrn, co2_kg
FROM (SELECT price_area, year(hour_utc)::INT AS reading_year, gsrn, coalesce(sum(co2), 0) AS co2_kg
      FROM ({PLANT_EMISSIONS}) WHERE price_area IS NOT NULL GROUP BY ALL)
QUALIFY plant_rank <= 10
"""

EDITION_RESTATEMENT = f"""
SELECT gsrn, kwh, sum(coalesce(kwh * co2 / 1000 * faktor125, 0)) FILTER (aar = '2019') AS co2_before,
       sum(coalesce(kwh * co2 / 1000 * faktor125, 0)) FILTER (aar = '2021') AS co2_after,
       CASE WHEN co2_before IS NULL THEN if(co2_after IS NULL, 'neither', 'added')
            ELSE if(co2_after IS NULL, 'dropped', 'both') END AS coverage
FROM (SELECT gsrn, coalesce(sum(qnt), 0) AS kwh FROM {PLANT_ROWS} WHERE year(timestamp_utc) = 2021 GROUP BY 1)
LEFT JOIN ({CLEAN_PLANT_DECLARATIONS}) USING (gsrn)
GROUP BY gsrn, kwh
"""

CO2_FACTOR_IMPUTATION = f"""
WITH typed AS (
    SELECT *, {number("andelelprod")} * {number("gjialtpermwh")} AS x, {number("co2kwh")} AS y FROM plant_declarations),
fits AS (
    SELECT rapgrp, sum(x * y) / nullif(sum(x * x), 0) AS coefficient
    FROM typed WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1)
SELECT aar, vrkgsrn, rapgrp, coefficient, coefficient * x AS estimated_co2kwh
FROM typed LEFT JOIN fits USING (rapgrp) WHERE y IS NULL
"""
