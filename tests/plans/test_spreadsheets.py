"""Tests for CSV and workbook ingestion. All malformed files used here are synthetic."""

import csv
import io
import re
import zipfile
from html import unescape

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    append_input_rows,
    interrupted_after,
    on,
    list_partition_folders,
    to_sorted_rows,
    run_sql,
)
from tests.workbooks import workbook
from wattloom import jobs
from wattloom.plans.ingestion.spreadsheets import (
    DECLARATION_COLUMNS,
    REGISTER_COLUMNS,
    WORKBOOK_COLUMNS,
)
from wattloom.sources.dataset import Dataset


def write_source_files(
    data_dir: str,
    feed: str,
    contents: dict[int, bytes | str | None],
    source_id: int = 1,
) -> None:
    encoded = {
        key: value.encode("latin-1") if isinstance(value, str) else value
        for key, value in contents.items()
    }
    files = [
        {"file_id": file_id, "file_bytes": content}
        for file_id, content in encoded.items()
    ]
    append_input_rows(
        data_dir,
        "source_files",
        files,
        feed=feed,
        source_id=source_id,
        arrived_at="2021-11-01",
    )


def read_source_files(data_dir: str, feed: str) -> list[tuple]:
    query = f"SELECT file_id, source_id, file_bytes FROM source_files WHERE feed = '{feed}' AND file_bytes IS NOT NULL"
    return sorted(to_sorted_rows(run_sql(data_dir, query)))


def parse_csv_lines(content: bytes) -> list[list[str | None]]:
    """Parse a file with Python's CSV reader and pad each non-empty line with nulls."""
    lines = csv.reader(
        io.StringIO(content.decode("latin-1"), newline=""), delimiter=";"
    )
    return [[cell or None for cell in line] + [None] * 40 for line in lines if line]


def select_columns_by_header(
    lines: list[list], columns: list[str]
) -> list[list] | None:
    header = [cell and cell.lower() for cell in lines[0]] if lines else []
    return (
        [[line[header.index(name)] for name in columns] for line in lines[1:]]
        if set(columns) <= set(header)
        else None
    )


def attempt(convert, text):
    try:
        return convert(text)
    except (TypeError, ValueError):
        return None


def test_declaration_ingestion_matches_python_csv_reader(spark, sample_dir):
    expected = [
        (
            file_id,
            *line[:11],
            *(attempt(float, cell and cell.replace(",", ".")) for cell in line[11:]),
        )
        for file_id, _, content in read_source_files(sample_dir, "declaration_csv")
        for line in select_columns_by_header(
            parse_csv_lines(content), DECLARATION_COLUMNS
        )
        or []
    ]
    assert expected
    assert_same_rows(
        jobs.ingest_declaration_csv(spark, sample_dir), expected, tolerance=0
    )


def test_register_ingestion_matches_python_csv_reader(spark, sample_dir):
    parsed_files = [
        (
            source_id,
            select_columns_by_header(parse_csv_lines(content), REGISTER_COLUMNS),
        )
        for _, source_id, content in read_source_files(sample_dir, "register_csv")
    ]
    latest_by_source = {
        source_id: lines for source_id, lines in parsed_files if lines is not None
    }
    expected = [
        (source_id, *line[:3], attempt(on, line[3]), attempt(float, line[4]), line[5])
        for source_id, lines in latest_by_source.items()
        for line in lines
    ]
    assert expected
    assert_same_rows(
        jobs.ingest_plant_register_csv(spark, sample_dir), expected, tolerance=0
    )


def test_scada_units_ingestion_matches_python_csv_reader(spark, sample_dir):
    latest_by_source = {
        source_id: content
        for _, source_id, content in read_source_files(sample_dir, "scada_csv")
    }
    expected = [
        (
            source_id,
            *line[:2],
            attempt(float, line[2]),
            *line[3:9],
            attempt(float, line[9]),
        )
        for source_id, content in latest_by_source.items()
        for line in parse_csv_lines(content)
    ]
    assert expected
    assert_same_rows(
        jobs.ingest_scada_units_csv(spark, sample_dir), expected, tolerance=0
    )


def parse_workbook_sheets(content: bytes) -> list[list[list]]:
    """Parse all sheets of a simple workbook using regular expressions."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall("<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""))

    def parse_row(row_xml: str) -> list:
        values_by_column = {}
        for column, attributes, cell_xml in re.findall(
            r'<c r="([A-Z])\d+"(.*?)>(.*?)</c>', row_xml
        ):
            cell_xml = (
                shared_strings[int(re.sub("<.*?>", "", cell_xml))]
                if 't="s"' in attributes
                else cell_xml
            )
            values_by_column[column] = unescape(re.sub("<.*?>", "", cell_xml)) or None
        return [values_by_column.get(column) for column in "ABCDEFGH"]

    return [
        [parse_row(row) for row in re.findall("<row.*?</row>", xml)]
        for name, xml in parts.items()
        if "worksheets" in name
    ]


def test_workbook_ingestion_matches_reference_xml_parser(spark, sample_dir):
    expected = [
        (
            file_id,
            row[0] and row[0].removesuffix(".0"),
            *row[1:4],
            attempt(float, row[4]),
            attempt(float, row[5]),
        )
        for file_id, _, content in read_source_files(sample_dir, "declaration_xlsx")
        for sheet in parse_workbook_sheets(content)
        for row in select_columns_by_header(sheet, WORKBOOK_COLUMNS) or []
        if any(row)
    ]
    assert expected
    assert_same_rows(
        jobs.ingest_declaration_workbooks(spark, sample_dir), expected, tolerance=0
    )


def make_declaration_csv(columns: list[str], *records: dict) -> str:
    lines = [
        [name.upper() for name in columns],
        *([record.get(name, "") for name in columns] for record in records),
    ]
    return "\r\n\r\n".join(";".join(line).rstrip(";") for line in lines)


@pytest.mark.parametrize("writes_before_stop", [1, 2, 3])
def test_declarations_are_ingested_exactly_once_after_interruption(
    spark, data_dir, out_dir, writes_before_stop
):
    record = {
        "aar": "2020",
        "vrkkortnavn": '" Værk; ""Øst"" "',
        "snap": "007",
        "co2kwh": "-1,5",
        "so2kwh": "1.5",
    }
    files = {
        1: make_declaration_csv(DECLARATION_COLUMNS, record, record),
        2: make_declaration_csv(
            ["extra", *reversed(DECLARATION_COLUMNS)], {**record, "aar": "20/21"}
        ),
        3: make_declaration_csv(DECLARATION_COLUMNS[:-1], record),
        4: None,
    }
    write_source_files(data_dir, "declaration_csv", files)
    with interrupted_after(Dataset, "append", writes_before_stop):
        jobs.ingest_declaration_csv(spark, data_dir, out_dir)

    records_df = jobs.ingest_declaration_csv(spark, data_dir, out_dir).select(
        "file_id", *record
    )
    expected_values = (' Værk; "Øst" ', "007", -1.5, None)
    assert_same_rows(
        records_df,
        [
            (1, "2020", *expected_values),
            (1, "2020", *expected_values),
            (2, "20/21", *expected_values),
        ],
    )
    feed_dir = f"{out_dir}/declaration_csv"
    assert list_partition_folders(f"{feed_dir}/records") == [
        "edition=2020",
        "edition=unknown",
    ]
    quarantine_df = spark.read.parquet(f"{feed_dir}/quarantine").select(
        "file_id", "problem"
    )
    assert_same_rows(quarantine_df, [(3, "missing_columns"), (4, "unreadable")])

    files_before_rerun = list_data_files(f"{feed_dir}/records")
    jobs.ingest_declaration_csv(spark, data_dir, out_dir)
    assert list_data_files(f"{feed_dir}/records") == files_before_rerun


def test_register_snapshot_uses_latest_valid_file(spark, data_dir, out_dir):
    header = "capacity_kw;in_service;gsrn;turbine_name;turbine_type;actor_name\n"
    lines = " 1e3;2020-02-29;000123456789012345;Ø \n1,5;2021-02-29;1;a;W;b;surplus"
    write_source_files(
        data_dir,
        "register_csv",
        {1: header + "1;;old", 2: header + lines, 3: "gsrn;turbine_name\n9;x"},
    )
    expected = [
        (1, "000123456789012345", "Ø ", None, on("2020-02-29"), 1000.0, None),
        (1, "1", "a", "W", None, None, "b"),
    ]
    assert_same_rows(jobs.ingest_plant_register_csv(spark, data_dir, out_dir), expected)
    assert to_sorted_rows(
        spark.read.parquet(f"{out_dir}/plant_register/quarantine").select("file_id")
    ) == [(3,)]

    write_source_files(data_dir, "register_csv", {4: header})
    assert jobs.ingest_plant_register_csv(spark, data_dir, out_dir).count() == 0


def test_scada_units_csv_is_parsed_without_header(spark, data_dir):
    write_source_files(
        data_dir,
        "scada_csv",
        {1: "old", 2: "007;Mølle ;3.5\n\n1;a;3,5;b;c;01;2;3;d;0.5;surplus\n", 3: None},
    )
    expected = [
        (1, "007", "Mølle ", 3.5, *[None] * 7),
        (1, "1", "a", None, "b", "c", "01", "2", "3", "d", 0.5),
    ]
    assert_same_rows(jobs.ingest_scada_units_csv(spark, data_dir), expected)


def test_invalid_workbooks_are_quarantined_with_raw_bytes(spark, data_dir, out_dir):
    header = [
        "CO2KWh",
        "Note",
        "aar",
        "VrkGsrn",
        "Vrkkortnavn",
        "RapGrp",
        "AndelElProd",
    ]
    valid_xlsx = workbook(
        [
            header,
            [1.5, None, 2020.0, "GSRN007", " Ø ", None, "0.25"],
            [None, "only a note"],
            [],
            ["n/a"],
        ]
    )
    missing_column_xlsx = workbook([header[:-1], [1.5]])
    write_source_files(
        data_dir,
        "declaration_xlsx",
        {
            1: valid_xlsx,
            2: valid_xlsx[:100],
            3: None,
            4: missing_column_xlsx,
            5: workbook([]),
        },
    )
    records_df = jobs.ingest_declaration_workbooks(spark, data_dir, out_dir)
    assert_same_rows(
        records_df, [(1, "2020", "GSRN007", " Ø ", None, 0.25, 1.5), (1, *[None] * 6)]
    )
    quarantined_rows = to_sorted_rows(
        spark.read.parquet(f"{out_dir}/declaration_workbooks/quarantine").select(
            "file_id", "problem", "file_bytes"
        )
    )
    assert quarantined_rows[:3] == [
        (2, "unreadable", valid_xlsx[:100]),
        (3, "unreadable", None),
        (4, "missing_columns", missing_column_xlsx),
    ]
    assert len(quarantined_rows) == 4
