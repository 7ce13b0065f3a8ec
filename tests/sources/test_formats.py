"""Tests for file formats: CSV reading and writing, JSON records and relational sources."""

import csv
import io
import os

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    read_csv_records,
    apply_column_function,
    create_df,
    on,
)
from wattloom import jobs
from wattloom.sources.delimited import LATIN_1, csv_cells, csv_header, split_csv_lines
from wattloom.sources.exports import publish_report, read_export, write_csv
from wattloom.sources.grids import column_positions
from wattloom.sources.landing import read_json_records, read_landing_folder

special_char_text = st.text(' ;",\\\r\n#æØa0\x85', max_size=6)


def csv_grid(content: Column, encoding: str = LATIN_1) -> Column:
    return F.transform(split_csv_lines(content, encoding), csv_cells)


@given(
    files=st.lists(
        st.lists(
            st.lists(special_char_text, min_size=2, max_size=5), min_size=1, max_size=5
        ),
        min_size=10,
    )
)
def test_parses_python_csv_writer_output(spark, files):
    def to_csv_bytes(lines: list[list[str]]) -> bytes:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerows(lines)
        return buffer.getvalue().encode("latin-1")

    contents = [to_csv_bytes(lines) for lines in files]
    expected = [[[cell or None for cell in line] for line in lines] for lines in files]
    assert apply_column_function(spark, csv_grid, contents, "binary") == expected
    assert apply_column_function(spark, csv_header, contents, "binary") == [
        lines[0] for lines in expected
    ]


def test_handles_blank_lines_unescaped_quotes_and_null_content(spark):
    contents = [b'\r\n\na;5" pipe\n\n;\r\n"";b', b"", None]
    assert apply_column_function(spark, csv_grid, contents, "binary") == [
        [["a", '5" pipe'], [None, None], [None, "b"]],
        [],
        None,
    ]


def test_parses_utf8_with_byte_order_mark(spark):
    assert apply_column_function(
        spark,
        lambda content: csv_grid(content, "UTF-8"),
        ["å;≥".encode("utf-8-sig")],
        "binary",
    ) == [[["å", "≥"]]]


def test_long_fields_and_lines_are_not_truncated(spark):
    content = b'"' + b'x"";' * 100_000 + b'"' + b";y" * 50_000
    assert apply_column_function(spark, csv_grid, [content], "binary") == [
        [['x";' * 100_000] + ["y"] * 50_000]
    ]


def test_columns_are_resolved_by_name_ignoring_case_and_order(spark):
    headers = [["B", None, "extra", "a"], ["a", "b", "A"], ["a"], [], None]
    positions = apply_column_function(
        spark,
        lambda header: column_positions(header, ["a", "b"]),
        headers,
        "array<string>",
    )
    assert positions == [[4, 1], [1, 2], None, None, None]


@given(texts=st.lists(special_char_text | st.none(), min_size=30))
def test_csv_export_round_trips_exactly(spark, tmp_path_factory, texts):
    schema = "first string, qnt double, n long, flag boolean, day date, ts timestamp_ntz, last string"
    rows = [
        (
            text,
            -1e-7,
            2**62,
            True,
            on("2021-03-14"),
            at("2021-03-14 02:30:00.000001"),
            text,
        )
        for text in texts
    ]
    df = create_df(
        spark,
        schema,
        [
            *rows,
            (None,) * 7,
            ("", *[None] * 5, ""),
            ("null", 1e22, *[None] * 4, "≥ 😀"),
        ],
    )
    path = str(tmp_path_factory.mktemp("export"))
    write_csv(df, path)
    assert_same_rows(read_export(spark, path, df.schema), df, tolerance=0)


def test_publish_report_writes_spreadsheet_compatible_csv_and_totals(spark, out_dir):
    publish_report(
        create_df(
            spark, "area string, qnt double", [('Øst; "ny"', 0.0001), (None, 2.5)]
        ),
        out_dir,
        ["qnt"],
    )
    assert read_csv_records(f"{out_dir}/csv") == [
        {"area": 'Øst; "ny"', "qnt": "0,0001"},
        {"area": "", "qnt": "2,5"},
    ]
    assert read_csv_records(f"{out_dir}/totals") == [{"n_rows": "2", "qnt": "2,5001"}]


def test_reads_records_from_json_arrays_and_json_lines(spark, tmp_path):
    (tmp_path / "array.json").write_text('[\n {"a": 1, "b": "x"},\n {"a": 2}\n]')
    (tmp_path / "lines.json").write_text('{"b": "x", "a": 1}\n{"a": 2}\n')
    for name, is_json_lines in (("array.json", False), ("lines.json", True)):
        assert_same_rows(
            read_json_records(
                spark, str(tmp_path / name), "a int, b string", is_json_lines
            ),
            [(1, "x"), (2, None)],
        )


def test_landing_folder_loads_as_source_files_table(spark, tmp_path, data_dir):
    response = '{"d": {"results": [{"UTC_HOUR_TEXT_FULL": "2021.11.01 00:00:00", "PRICE_AREA_CODE": "Øst"}]}}'
    files = {
        "consumption/7/2021-11-01/1.json": response.encode(),
        "scada_csv/8/2.csv": "1;Mølle".encode("latin-1"),
    }
    for name, content in files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
        os.utime(path, (1_615_689_000, 1_615_689_000))
    files_df = read_landing_folder(spark, str(tmp_path / "landing"))
    arrived_at = at("2021-03-14 02:30")
    expected = [
        (1, "consumption", 7, on("2021-11-01"), arrived_at),
        (2, "scada_csv", 8, None, arrived_at),
    ]
    assert_same_rows(files_df.drop("file_text", "file_bytes"), expected)

    files_df.write.parquet(f"{data_dir}/source_files.parquet")
    assert (
        jobs.ingest_regulated_consumption(spark, data_dir).first().price_area_code
        == "Øst"
    )
    assert jobs.ingest_scada_units_csv(spark, data_dir).first().unit_type == "Mølle"
    (tmp_path / "landing" / "notes.txt").write_text("stray")
    with pytest.raises(Exception, match="not a landing path"):
        read_landing_folder(spark, str(tmp_path / "landing")).collect()


ASSETS = [
    (2**40 + i, "Mølle ≥ " + "x" * i**3, on("2020-02-29"), i / 7) for i in range(40)
]
ASSETS += [(-5, None, None, None), (None, "", None, 0.0)]
