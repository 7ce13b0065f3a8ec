"""Jobs that load CSV files and workbooks: plant declarations, the plant register and the list of metered units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.numbers import parse_decimal_comma
from wattloom.functions.times import ISO_DATE, parse_time
from wattloom.operators.cleaning import cast_columns
from wattloom.operators.joins import join_skewed
from wattloom.plans.emissions.declarations import edition_partition_value
from wattloom.sources.dataset import Dataset
from wattloom.sources.delimited import csv_header
from wattloom.sources.grids import (
    column_positions,
    parse_csv_lines,
    records_by_header,
    records_by_position,
)
from wattloom.sources.maintenance import append_new
from wattloom.sources.quarantine import write_quarantine
from wattloom.sources.snapshots import publish_snapshot
from wattloom.sources.tables import (
    DECLARATION_NUMERIC_COLUMNS,
    DECLARATION_STRING_COLUMNS,
    read_feed,
)
from wattloom.sources.workbooks import read_sheet_rows
from wattloom.workspace import resolve_job_folder, materialize

DECLARATION_COLUMNS = [*DECLARATION_STRING_COLUMNS, *DECLARATION_NUMERIC_COLUMNS]
WORKBOOK_NUMBERS = ["andelelprod", "co2kwh"]
WORKBOOK_COLUMNS = ["aar", "vrkgsrn", "vrkkortnavn", "rapgrp", *WORKBOOK_NUMBERS]
REGISTER_COLUMNS = [
    "gsrn",
    "turbine_name",
    "turbine_type",
    "in_service",
    "capacity_kw",
    "actor_name",
]

# The metered units file has no header, so its columns are listed here in file order.
UNIT_COLUMNS = [
    "unit_gsrn",
    "unit_type",
    "installed_capacity",
    "substation",
    "device_type",
    "device_id",
    "unit_id",
    "power_plant_gsrn",
    "time_series_name",
    "utilization_factor",
]


def check_headers(
    files: DataFrame, required_columns: list[str], ignore_case: bool = True
) -> DataFrame:
    """Add ``positions``: the position of each required column in the CSV header, or null if the file is invalid."""
    return files.withColumn(
        "positions",
        column_positions(
            csv_header(F.col("file_bytes")), required_columns, ignore_case
        ),
    )


def parse_declaration_records(checked_files: DataFrame) -> DataFrame:
    """Parse valid declaration files from ``check_headers`` into typed records with ``file_id`` and ``line_no``."""
    valid_files = checked_files.filter("positions is not null")
    records = records_by_header(
        parse_csv_lines(valid_files, ["file_id", "positions"]), DECLARATION_COLUMNS
    )
    return records.withColumns(
        {name: parse_decimal_comma(F.col(name)) for name in DECLARATION_NUMERIC_COLUMNS}
    )


def parse_register_records(checked_files: DataFrame) -> DataFrame:
    """Parse each source's latest valid register file from ``check_headers`` into typed records."""
    latest_files = _get_latest_per_source(
        checked_files.filter("positions is not null"), "positions", "file_bytes"
    )
    records = records_by_header(
        parse_csv_lines(latest_files, ["source_id", "positions"]), REGISTER_COLUMNS
    )
    parsed = records.drop("line_no").withColumn(
        "in_service", parse_time(F.col("in_service"), ISO_DATE).cast("date")
    )
    return cast_columns(parsed, {"capacity_kw": "double"})


def parse_unit_records(files: DataFrame) -> DataFrame:
    """Parse each source's latest metered units file into typed records."""
    latest_files = _get_latest_per_source(
        files.filter("file_bytes is not null"), "file_bytes"
    )
    records = records_by_position(
        parse_csv_lines(latest_files, ["source_id"]), UNIT_COLUMNS
    )
    return cast_columns(
        records, {"installed_capacity": "double", "utilization_factor": "double"}
    )


def check_sheets(rows: DataFrame) -> DataFrame:
    """Return ``is_readable`` and, if readable, the column ``positions`` per ``file_id`` from ``read_sheet_rows``."""
    by_file = rows.filter("line_no = 0 or line_no is null").groupBy("file_id")
    sheets = by_file.agg(
        F.bool_and("is_readable").alias("is_readable"), F.max("cells").alias("header")
    )
    positions = F.when(
        F.col("is_readable"), column_positions(F.col("header"), WORKBOOK_COLUMNS)
    )
    return sheets.select("file_id", "is_readable", positions.alias("positions"))


def parse_workbook_records(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Parse non-blank rows from ``read_sheet_rows`` into typed records, for workbooks that passed ``check_sheets``.

    Text columns use the displayed cell values. The year and numeric columns use the raw stored values, so cell
    formatting does not round them.
    """
    data_rows = join_skewed(
        rows.filter("line_no > 0"), sheets.filter("positions is not null"), ["file_id"]
    )
    column_exprs = (
        f"get({'stored' if name in ('aar', *WORKBOOK_NUMBERS) else 'cells'}, positions[{index}] - 1) as {name}"
        for index, name in enumerate(WORKBOOK_COLUMNS)
    )
    non_blank_rows = data_rows.selectExpr("file_id", *column_exprs).dropna(
        how="all", subset=WORKBOOK_COLUMNS
    )
    return cast_columns(non_blank_rows, dict.fromkeys(WORKBOOK_NUMBERS, "double"))


def _get_latest_per_source(files: DataFrame, *columns: str) -> DataFrame:
    latest_files = files.groupBy("source_id").agg(
        F.max_by(F.struct(*columns), "file_id").alias("file")
    )
    return latest_files.select("source_id", "file.*")


def _quarantine_invalid_files(
    folder: str, checked_files: DataFrame, is_readable: str = "file_bytes is not null"
) -> None:
    problem_expr = f"if({is_readable}, 'missing_columns', 'unreadable') as problem"
    invalid_files = checked_files.filter("positions is null")
    write_quarantine(
        folder,
        invalid_files.selectExpr(
            "file_id", "source_id", "arrived_at", "file_bytes", problem_expr
        ),
    )


def _publish_snapshot(records: DataFrame, folder: str) -> DataFrame:
    return publish_snapshot(records, f"{folder}/records", file_format="json")


def ingest_declaration_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load yearly plant declaration files (Latin-1, decimal commas) into JSON records partitioned by edition year.

    A ledger of processed files, written last, lets later runs skip them. A run interrupted before that write is safe
    to retry, because records are deduplicated on file and line number.
    """
    folder = resolve_job_folder(spark, out_dir, "declaration_csv")
    files = read_feed(spark, data_dir, "declaration_csv")
    ledger = Dataset(f"{folder}/handled_files", files.select("file_id").schema)
    new_files = files.join(ledger.read(spark), "file_id", "left_anti")
    checked_files = materialize(check_headers(new_files, DECLARATION_COLUMNS))
    _quarantine_invalid_files(folder, checked_files)

    records = parse_declaration_records(checked_files).withColumn(
        "edition", edition_partition_value(F.col("aar"))
    )
    target = Dataset(
        f"{folder}/records", records.schema, keys=["edition"], file_format="json"
    )
    append_new(target, records, ["file_id", "line_no"])
    ledger.append(checked_files)
    return target.read(spark).drop("line_no", "edition")


def ingest_plant_register_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each source's latest valid export of the plant register as a snapshot."""
    folder = resolve_job_folder(spark, out_dir, "plant_register")
    checked_files = check_headers(
        read_feed(spark, data_dir, "register_csv"), REGISTER_COLUMNS, ignore_case=False
    )
    _quarantine_invalid_files(folder, checked_files)
    return _publish_snapshot(parse_register_records(checked_files), folder)


def ingest_scada_units_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each source's latest metered units file, which maps units to plants, as a snapshot."""
    records = parse_unit_records(read_feed(spark, data_dir, "scada_csv"))
    return _publish_snapshot(records, resolve_job_folder(spark, out_dir, "scada_units"))


def ingest_declaration_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the first sheets of all declaration workbooks as one snapshot of typed records."""
    folder = resolve_job_folder(spark, out_dir, "declaration_workbooks")
    files = read_feed(spark, data_dir, "declaration_xlsx")
    rows = materialize(read_sheet_rows(files, ["file_id"]))
    sheets = materialize(check_sheets(rows))
    _quarantine_invalid_files(folder, files.join(sheets, "file_id"), "is_readable")
    return _publish_snapshot(parse_workbook_records(rows, sheets), folder)
