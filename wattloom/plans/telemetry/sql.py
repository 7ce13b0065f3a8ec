"""DuckDB reference queries for the telemetry jobs."""

from wattloom.plans.sql import valid_measures_sql

COMPLETE_ROWS = "(SELECT * FROM telemetry WHERE tag IS NOT NULL AND ts IS NOT NULL AND reading IS NOT NULL)"

CORRECTED_SAMPLES = f"""(
    SELECT tag, ts, reading FROM {COMPLETE_ROWS}
    QUALIFY row_number() OVER (PARTITION BY tag, ts ORDER BY inserted_at DESC, id DESC) = 1)"""

CURRENT_TAGS = "(SELECT * FROM telemetry_tags WHERE delivered_at = (SELECT max(delivered_at) FROM telemetry_tags))"

RESAMPLE_QUARTER_HOURS = """
SELECT tag, time_bucket(INTERVAL 15 MINUTE, ts) AS quarter_start, count(*) AS n_rows, count(reading) AS n_readings,
       coalesce(sum(reading), 0) AS total
FROM telemetry WHERE tag IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

TELEMETRY_TIME_WEIGHTED_HOURS = f"""
WITH holds AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY tag ORDER BY ts), ts + INTERVAL 1 HOUR) AS released
    FROM {CORRECTED_SAMPLES}),
parts AS (
    SELECT *, epoch_us(least(released, hour_utc + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, hour_utc)) AS micros
    FROM (SELECT *, date_trunc('hour', ts) + to_hours(unnest([0, 1])) AS hour_utc FROM holds))
SELECT tag, hour_utc, sum(micros) / 1e6 AS covered_seconds, sum(reading * micros) / sum(micros) AS weighted_mean
FROM parts WHERE micros > 0 GROUP BY ALL
"""

STATION_HOURLY_ROLLUP = f"""
SELECT station, unit, date_trunc('hour', ts) AS hour_utc, count(DISTINCT tag) AS n_tags, count(*) AS n_samples,
       avg(reading) AS mean_reading, min(reading) AS min_reading, max(reading) AS max_reading
FROM {CORRECTED_SAMPLES} JOIN (SELECT DISTINCT infopunkt AS tag, b1t AS station, twdimt AS unit FROM {CURRENT_TAGS})
USING (tag)
WHERE station IS NOT NULL AND unit IS NOT NULL GROUP BY ALL
"""

TELEMETRY_DUPLICATE_AUDIT = """
SELECT ts::DATE AS audit_day, ts, tag, id, reading FROM telemetry WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ts, tag ORDER BY inserted_at, id) > 1
"""

TELEMETRY_GAPS = f"""
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT tag, lag(ts) OVER (PARTITION BY tag ORDER BY ts) AS gap_start, ts AS gap_end FROM {COMPLETE_ROWS})
WHERE gap_end > gap_start + INTERVAL 1 HOUR
"""

TELEMETRY_FLATLINES = f"""
SELECT tag, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_samples, reading
FROM (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY ts)
                - row_number() OVER (PARTITION BY tag, reading ORDER BY ts) AS run FROM {CORRECTED_SAMPLES})
GROUP BY tag, reading, run HAVING n_samples >= 5 AND run_end >= run_start + INTERVAL 6 HOUR
"""

TELEMETRY_ANOMALY_SCORES = f"""
WITH samples AS {CORRECTED_SAMPLES},
training AS (SELECT * FROM samples WHERE ts < '2021-11-10'),
levels AS (SELECT tag, quantile_disc(reading, 0.5) AS baseline FROM training GROUP BY tag HAVING count(*) >= 50),
models AS (
    SELECT tag, baseline, 1.4826 * quantile_disc(abs(reading - baseline), 0.5) AS spread
    FROM training JOIN levels USING (tag) GROUP BY ALL)
SELECT tag, ts, reading, baseline, spread, abs(reading - baseline) / spread AS score
FROM samples JOIN models USING (tag) WHERE ts >= '2021-11-10' AND spread > 0 AND score > 4
"""

SF6_DENSITY_TREND = f"""
SELECT label AS compartment, count(*) AS n_readings, min(t) AS first_time, max(t) AS last_time,
       avg(measure) AS mean_density,
       if(last_time >= first_time + INTERVAL 1 DAY,
          regr_slope(measure, (epoch_us(t) - epoch_us(TIMESTAMP '2021-11-01')) / 86400e6), NULL) AS density_per_day,
       -36500 * density_per_day / nullif(mean_density, 0) AS percent_lost_per_year
FROM {valid_measures_sql("sf6", "compartment", "density")} WHERE is_current AND measure IS NOT NULL
GROUP BY label
"""

CABLE_MINUTE_SERIES = f"""
SELECT b1t AS station, b4t AS component, date_trunc('minute', ts) AS minute_utc,
       count(*) FILTER (twdimt = 'bar') AS n_pressure, count(*) FILTER (twdimt = '°C') AS n_temperature,
       avg(reading) FILTER (twdimt = 'bar') AS pressure_bar, avg(reading) FILTER (twdimt = '°C') AS temperature_c
FROM {CORRECTED_SAMPLES}
JOIN (SELECT DISTINCT b1t, b4t, infopunkt, twdimt FROM {CURRENT_TAGS} WHERE b2t = 'Kabel') ON infopunkt = tag
WHERE b1t IS NOT NULL AND b4t IS NOT NULL AND twdimt IN ('bar', '°C') GROUP BY ALL
"""

# The hourly means that pressure trends are fitted to.
COMPONENT_HOURS = f"""
SELECT b1t AS station, b4t AS component, date_trunc('hour', ts) AS hour_utc,
       avg(reading) FILTER (twdimt = 'bar') AS pressure, avg(reading) FILTER (twdimt = '°C') AS temperature
FROM {COMPLETE_ROWS} JOIN (SELECT DISTINCT b1t, b4t, infopunkt, twdimt FROM {CURRENT_TAGS}) ON infopunkt = tag
WHERE b1t IS NOT NULL AND b4t IS NOT NULL
GROUP BY ALL HAVING pressure IS NOT NULL AND temperature IS NOT NULL
"""
