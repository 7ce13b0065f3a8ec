"""DuckDB reference queries for the master data jobs."""

from wattloom.plans.sql import PLANT_ROWS, month_range_sql, valid_at_sql

TURBINE_MASTER_HISTORY = """
SELECT DISTINCT a.pra_gsrn AS gsrn, a.pra_kort_navn AS turbine_short_name, a.pra_navn AS turbine_name,
       a.pra_kategori AS turbine_type, parent.pra_gsrn AS parent_gsrn, a.pra_idrift AS in_service,
       a.pra_afmeldt AS out_service, a.pra_bbr_kommune AS bbr_municipal, a.pra_plac_type AS placement,
       a.pra_utm_x AS utm_x, a.pra_utm_y AS utm_y, a.pra_utm_precision AS utm_precision,
       a.pra_inst_el_kw AS capacity_kw, a.pra_model AS model, a.pra_fabrikat AS manufacturer,
       a.pra_rotor AS rotor_diameter, a.pra_nav_hoejde AS navhub_height, a.pra_fuldlast_saldo AS fullload_amount,
       a.pra_fuldlast_kvote AS fullload_quota, a.pra_fuldlast_tidspunkt AS fullload_datetime,
       ba_kort_navn AS actor_short_name, ba_fuldt_navn AS actor_name,
       if(list_count([a.valid_til, p.valid_til, b.valid_til]) = 3,
          strftime(least(a.valid_til, p.valid_til, b.valid_til), '%Y-%m-%d %H:%M:%S'), NULL) AS valid_to,
       if(list_count([a.valid_fra, p.valid_fra, b.valid_fra]) = 3,
          strftime(greatest(a.valid_fra, p.valid_fra, b.valid_fra), '%Y-%m-%d %H:%M:%S'), NULL) AS valid_from
FROM assets a
LEFT JOIN asset_periods p ON p.pra_c106 = a.stmp_id
LEFT JOIN actors b ON b.stmp_id = p.ba_c14
LEFT JOIN assets parent ON parent.id = a.pra_tilh_anlaeg
WHERE a.pra_kategori = 'M' OR a.pra_kategori IN ('P', 'H', 'W') AND tso_c189 IS NOT NULL
"""

# Recursive CTE that pairs each asset with itself and its ancestors, stopping at a missing parent or a cycle.
_WALKS = """walks AS (
    SELECT id, id AS reached, pra_tilh_anlaeg AS onward, [id] AS visited FROM assets
    UNION ALL
    SELECT w.id, a.id, a.pra_tilh_anlaeg, list_append(visited, a.id)
    FROM walks w JOIN assets a ON a.id = w.onward WHERE NOT list_contains(visited, a.id))"""

ASSET_ROOT_PARENTS = f"""
WITH RECURSIVE {_WALKS},
ends AS (
    SELECT w.id, reached AS root_id, pra_gsrn AS root_gsrn, (len(visited) - 1)::INT AS depth,
           if(onward IS NULL, 'ok', 'dangling') AS ending
    FROM walks w JOIN assets a ON a.id = reached WHERE onward IS NULL OR onward NOT IN (SELECT id FROM assets))
SELECT id, root_id, root_gsrn, depth, coalesce(ending, 'loop') AS link_status FROM assets LEFT JOIN ends USING (id)
"""

ASSET_CAPACITY_ROLLUP = f"""
WITH RECURSIVE {_WALKS}
SELECT reached AS id, count(*) AS n_descendants, count(*) FILTER (is_current) AS n_current,
       coalesce(sum(pra_inst_el_kw) FILTER (is_current), 0) AS capacity_kw
FROM walks JOIN (SELECT *, {valid_at_sql("TIMESTAMP '2021-11-20 10:00:00'")} AS is_current FROM assets) USING (id)
WHERE reached <> walks.id GROUP BY reached
"""

INSTALLED_CAPACITY_BY_MONTH = f"""
SELECT month_start, pra_bbr_kommune AS municipality, count(*) AS n_assets,
       coalesce(sum(pra_inst_el_kw), 0) AS capacity_kw
FROM (SELECT * FROM assets JOIN {month_range_sql("2020-01-01", "2021-11-01")} ON {valid_at_sql("month_start")}
      QUALIFY row_number() OVER (PARTITION BY month_start, stmp_id ORDER BY id DESC) = 1)
WHERE pra_kategori IN ('P', 'H', 'W', 'M') AND pra_idrift <= month_start
  AND (pra_afmeldt IS NULL OR pra_afmeldt > month_start) AND pra_bbr_kommune IS NOT NULL
GROUP BY ALL
"""

PLANT_CAPACITY_FACTOR = f"""
SELECT m.*, pra_inst_el_kw AS capacity_kw, if(capacity_kw > 0, kwh / (capacity_kw * n_hours), NULL) AS capacity_factor
FROM (SELECT gsrn, date_trunc('month', timestamp_utc)::DATE AS month_start,
             count(DISTINCT date_trunc('hour', timestamp_utc)) AS n_hours, sum(qnt) AS kwh
      FROM {PLANT_ROWS} WHERE qnt IS NOT NULL GROUP BY ALL) m
LEFT JOIN assets ON pra_gsrn = gsrn AND {valid_at_sql("month_start")}
QUALIFY row_number() OVER (PARTITION BY gsrn, month_start ORDER BY id DESC) = 1
"""

ASSET_PERIOD_CONFLICTS = """
SELECT *, if(valid_fra < covered_until, 'overlap', 'gap') AS conflict_type
FROM (
    SELECT *, max(valid_til) OVER (PARTITION BY stmp_id ORDER BY valid_fra, valid_til
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM (SELECT DISTINCT pra_c106 AS stmp_id, valid_fra, coalesce(valid_til, TIMESTAMP '2099-12-31') AS valid_til
          FROM asset_periods WHERE pra_c106 IS NOT NULL)
    WHERE valid_fra < valid_til)
WHERE valid_fra <> covered_until
"""

PRODUCTION_BY_BALANCE_ACTOR = f"""
WITH responsible AS (
    SELECT gsrn, timestamp_utc, ba_c14 AS actor_id
    FROM (SELECT DISTINCT gsrn, timestamp_utc FROM {PLANT_ROWS})
    JOIN (SELECT DISTINCT pra_gsrn, stmp_id FROM assets) ON pra_gsrn = gsrn
    JOIN asset_periods ON pra_c106 = stmp_id
    WHERE ba_c14 IS NOT NULL AND {valid_at_sql("timestamp_utc")}
    QUALIFY row_number() OVER (PARTITION BY gsrn, timestamp_utc ORDER BY valid_fra DESC NULLS LAST, ba_c14) = 1)
SELECT date_trunc('month', timestamp_utc)::DATE AS month_start, actor_id, count(DISTINCT gsrn) AS n_plants,
       count(*) AS n_readings, coalesce(sum(qnt), 0) AS kwh
FROM {PLANT_ROWS} LEFT JOIN responsible USING (gsrn, timestamp_utc) GROUP BY ALL
"""

TAG_MASTER_CHANGES = """
WITH deliveries AS (
    SELECT delivered_at, row_number() OVER (ORDER BY delivered_at) AS n
    FROM (SELECT DISTINCT delivered_at FROM telemetry_tags)),
states AS (
    SELECT n, infopunkt AS tag,
           list_sort(list(DISTINCT to_json([b1t, b2t, b3t, b4t, b5t, tw123t, kbereicht, twakst, twdimt, twtyp])))
               AS content
    FROM telemetry_tags JOIN deliveries USING (delivered_at) WHERE infopunkt IS NOT NULL GROUP BY ALL)
SELECT delivered_at, tag,
       CASE WHEN earlier IS NULL THEN 'added' WHEN content IS NULL THEN 'removed' ELSE 'changed' END AS change_type
FROM states FULL JOIN (SELECT n + 1 AS n, tag, content AS earlier FROM states) USING (n, tag) JOIN deliveries USING (n)
WHERE n > 1 AND content IS DISTINCT FROM earlier
"""
