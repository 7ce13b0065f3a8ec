"""DuckDB SQL fragments shared by the ``sql`` modules of several domains.

Those modules hold reference queries that define each job's expected result as simply as possible. They are not
optimized for scale, and no job runs them.
"""


def number(text_expr: str) -> str:
    """Return SQL that parses a numeric string as a double, or null if it is invalid."""
    regex = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"if(regexp_full_match({text_expr}, '{regex}'), try_cast({text_expr} AS DOUBLE), NULL)"


def iso_time_sql(text_expr: str, suffix: str = "") -> str:
    """Return SQL that parses an ISO 8601 timestamp with seconds, followed by a match of the regex ``suffix``."""
    regex = rf"\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d{suffix}"
    return f"if(regexp_full_match({text_expr}, '{regex}'), try_cast(rtrim({text_expr}, 'Z') AS TIMESTAMP), NULL)"


def service_results_sql(
    feed: str,
    value_field: str = "READING_VALUE",
    seconds: bool = True,
    newest: str = "true",
) -> str:
    """Return a subquery that unnests one response per source and day into results ``r``, times ``t`` and values ``v``."""
    time_regex = r"\d{4}\.\d\d\.\d\d \d\d:\d\d" + (r":\d\d" if seconds else "")
    time_format = "%Y.%m.%d %H:%M" + (":%S" if seconds else "")
    return f"""(
    SELECT *, r->>'{value_field}' AS raw, {number("raw")} AS v, r->>'UTC_HOUR_TEXT_FULL' AS time_text,
           if(regexp_full_match(time_text, '{time_regex}'), try_strptime(time_text, '{time_format}'), NULL) AS t
    FROM (
        SELECT source_id, data_day, file_id, unnest(results) AS r
        FROM (
            SELECT *, json_extract(if(json_valid(file_text), file_text, NULL), '$.d.results[*]') AS results
            FROM source_files
            WHERE feed = '{feed}' AND len(results) > 0
            QUALIFY row_number() OVER (PARTITION BY source_id, data_day
                                       ORDER BY if({newest}, -file_id, file_id)) = 1)))"""


def month_range_sql(first_month: str, last_month: str) -> str:
    """Return a subquery of ``month_start`` dates between two first-of-month dates, inclusive."""
    return f"(SELECT unnest(generate_series(DATE '{first_month}', DATE '{last_month}', INTERVAL 1 MONTH))::DATE AS month_start)"


def valid_at_sql(time_expr: str) -> str:
    """Return a predicate that checks whether a row's validity period contains ``time_expr``."""
    return f"(valid_fra IS NULL OR valid_fra <= {time_expr}) AND (valid_til IS NULL OR {time_expr} < valid_til)"


def local_time(utc_expr: str) -> str:
    """Return SQL that converts a UTC timestamp to Copenhagen time.

    Daylight saving time starts on the last Sunday of March and ends on the last Sunday of October, both at 01:00 UTC.
    """
    month_ends = [f"make_date(year({utc_expr}), {month}, 31)" for month in (3, 10)]
    dst_start, dst_end = (
        f"({day} - dayofweek({day})::INT + INTERVAL 1 HOUR)" for day in month_ends
    )
    return f"({utc_expr} + to_hours(if({utc_expr} >= {dst_start} AND {utc_expr} < {dst_end}, 2, 1)))"


PLANT_ROWS = "(SELECT * FROM meter_readings WHERE dataset = 'plant' AND gsrn <> 'null')"

UPLOADED_RECORDS = f"""(
    SELECT *,
           json_extract(r, CASE feed WHEN 'spot_price' THEN '$._dp_datetime_utc' WHEN 'sf6' THEN '$.datetime'
                                     ELSE '$.GASMONTH' END)->>'$' AS time_text,
           CASE feed WHEN 'spot_price' THEN {iso_time_sql("time_text", "Z")}
                     WHEN 'sf6' THEN {iso_time_sql("time_text", "[.][0-9]{1,6}")}
                     ELSE {iso_time_sql("time_text")} END AS t
    FROM (
        SELECT file_id, feed, unnest(records) AS r, generate_subscripts(records, 1) AS record_no
        FROM (SELECT *, json_extract(if(json_valid(file_text), file_text, NULL), '$[*]') AS records
              FROM source_files WHERE feed IN ('spot_price', 'sf6', 'invoice'))))"""


def valid_measures_sql(feed: str, label_field: str, measure_field: str) -> str:
    """Return a subquery of a feed's valid records as ``label``, ``t`` and ``measure``.

    ``is_current`` flags the latest record for each label and timestamp.
    """
    return f"""(
    SELECT r->>'{label_field}' AS label, t, try_cast(r->>'{measure_field}' AS DOUBLE) AS measure,
           row_number() OVER (PARTITION BY label, t ORDER BY arrived_at DESC, file_id DESC, record_no DESC) = 1
               AS is_current
    FROM {UPLOADED_RECORDS} JOIN source_files USING (file_id, feed)
    WHERE feed = '{feed}' AND t IS NOT NULL AND json_type(r, '$.{label_field}') = 'VARCHAR'
      AND json_type(r, '$.{measure_field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))"""
