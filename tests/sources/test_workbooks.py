"""Tests for streaming rows from workbooks. All corrupt workbooks here are synthetic."""

import sys
import tracemalloc

import pytest

from tests.support import assert_same_rows, append_input_rows, create_df
from tests.workbooks import packed, workbook
from wattloom import jobs
from wattloom.sources.cell_formats import format_cell_number
from wattloom.sources.workbooks import read_first_sheet, read_sheet_rows

CONDITIONAL_UNIT_FORMAT = '[>=1000000]0.0,," GWh";[>=1000]0.0," MWh";0" kWh"'


def read_cell_grids(spark, contents: list[bytes | None]) -> list[list | None]:
    rows = read_sheet_rows(
        create_df(spark, "id int, file_bytes binary", enumerate(contents)), ["id"]
    ).collect()
    file_statuses = sorted(
        (row.id, row.is_readable) for row in rows if row.line_no is None
    )
    lines = sorted(row[:3] for row in rows if row.line_no is not None)
    return [
        [cells for key, _, cells in lines if key == file_id] if is_readable else None
        for file_id, is_readable in file_statuses
    ]


@pytest.mark.parametrize("inline", [False, True])
def test_reads_first_sheet(spark, inline):
    content = workbook(
        [["år", " A & B "], [2020.0, None, 0.25], [], [None, "007", ""]], inline
    )
    expected = [["år", " A & B "], ["2020", None, "0.25"], [], [None, "007", None]]
    assert read_cell_grids(spark, [content, content[:200], b"", None]) == [
        expected,
        None,
        None,
        None,
    ]


def test_corrupt_workbook_is_unreadable_even_if_error_occurs_late(spark):
    sheets = [
        "<row>",
        '<row><c t="s"><v>5</v></c></row>',
        "<row><c><v>1</v></c></row>" * 30_000 + "<row>",
    ]
    assert read_cell_grids(spark, list(map(packed, sheets))) == [None] * 3


def test_parses_all_cell_types():
    cells = [
        '<c r="A1" t="s"><v>0</v></c>',
        '<c t="b"><v>1</v></c>',
        '<c t="str"><f>A1</f><v>computed</v></c>',
        '<c t="e"><v>#N/A</v></c>',
        "<c><v>570715000000000123</v></c>",
        '<c r="F1" s="3"/>',
        '<c r="AB1"><v>2.02E3</v></c>',
    ]
    rich_text_xml = (
        "<si><r><t>two </t></r><r><t>runs_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    expected = [
        "two runs\r",
        "TRUE",
        "computed",
        "#N/A",
        "570715000000000123",
        *[None] * 22,
        "2020",
    ]
    assert list(
        read_first_sheet(packed(f"<row>{''.join(cells)}</row>", rich_text_xml))
    ) == [(expected, expected)]


@pytest.mark.parametrize(
    ("stored", "code", "shown"),
    [
        ("7", "00000", "00007"),
        ("2.675", "0.00", "2.68"),
        ("-0.001", "0.00", "0.00"),
        ("0.5", "#.##", ".5"),
        ("-1234567.891", "#,##0.0", "-1,234,567.9"),
        ("-1234", "#,##0 ;[Red](#,##0)", "(1,234)"),
        ("0", '0.0;-0.0;"none; yet"', "none; yet"),
        ("0.256", "0.0%", "25.6%"),
        ("12500000", '0.0,, "MWh"', "12.5 MWh"),
        ("3.5", r"[$kr-406]\ 0.00_)", "kr 3.50 "),
        ("5551234", "000-0000", "555-1234"),
        ("0.00099999", "0.00E+00", "1.00E-03"),
        ("12345", "##0.0E+0", "12.3E+3"),
        ("-1.5", "General", "-1.5"),
        ("0.75", "# ?/?", " 3/4"),
        ("-3.14159", "# ??/??", "-3 14/99"),
        ("5.25", "# ???/???", "5   1/4  "),
        ("2.5", '# ?/16" in"', "2 8/16 in"),
        ("0.3", "# ??/100", " 30/100"),
        ("2.5", "?/?", "5/2"),
        ("1.999", "# ?/?", "2    "),
        ("0", "# ?/?", "0    "),
        ("2500000", CONDITIONAL_UNIT_FORMAT, "2.5 GWh"),
        ("1000", CONDITIONAL_UNIT_FORMAT, "1.0 MWh"),
        ("-12", CONDITIONAL_UNIT_FORMAT, "-12 kWh"),
        ("-12", "[<0](0);0", "(12)"),
        ("-12", "[<100]0.0;0", "-12.0"),
        ("100", "[<100]0.0;0", "100"),
        ("2", '[=1]"on";[=0]"off"', "2"),
        ("-1", '0" [<0]"', "-1 [<0]"),
        ("44501", "yyyy-mm-dd", "2021-11-01"),
        ("44501.5625", "ddd d mmmm yy h:mm AM/PM", "Mon 1 November 21 1:30 PM"),
        ("59", "d-mmm-yyyy", "28-Feb-1900"),
        ("1.5000173", "[h]:mm:ss.0", "36:00:01.5"),
    ],
)
def test_format_cell_number_applies_format_code(stored, code, shown):
    assert format_cell_number(stored, code) == shown


def test_declarations_use_formatted_strings_and_raw_numbers(spark, data_dir):
    column_names = ["aar", "VrkGsrn", "Vrkkortnavn", "RapGrp", "AndelElProd", "CO2KWh"]
    header = "".join(f'<c t="str"><v>{name}</v></c>' for name in column_names)
    styled_values = zip((1, 2, 3, 0, 4, 1), (2020, 123, 44501, 1.5, 0.256, 1234.567))
    row = "".join(
        f'<c s="{style}"><v>{value}</v></c>' for style, value in styled_values
    )
    content = packed(
        f"<row>{header}</row><row>{row}</row>",
        formats=[0, 4, "000000", "yyyy-mm-dd", 9],
    )
    file_metadata = {
        "feed": "declaration_xlsx",
        "source_id": 1,
        "arrived_at": "2021-11-01",
    }
    append_input_rows(
        data_dir,
        "source_files",
        [{"file_id": 1, "file_bytes": content}],
        **file_metadata,
    )
    expected = (1, "2020", "000123", "2021-11-01", "1.5", 0.256, 1234.567)
    assert_same_rows(jobs.ingest_declaration_workbooks(spark, data_dir), [expected])


def test_streams_large_sheet_with_bounded_memory():
    content = packed(
        "".join(f"<row><c><v>{index}</v></c></row>" for index in range(500_000))
    )
    baseline_blocks = sys.getallocatedblocks()
    block_deltas = []
    for index, (formatted_cells, _) in enumerate(read_first_sheet(content)):
        assert formatted_cells == [str(index)]
        if index % 50_000 == 49_999:
            block_deltas.append(sys.getallocatedblocks() - baseline_blocks)
    assert len(block_deltas) == 10 and max(block_deltas) < 50_000


def test_shared_strings_support_random_access_with_bounded_memory():
    shared_strings = [
        f"plant {index} " + "burns straw and wood " * 20 for index in range(60_000)
    ]
    lookup_indices = [index * 7919 % len(shared_strings) for index in range(2000)]
    sheet = "".join(
        f'<row><c t="s"><v>{index}</v></c></row>' for index in lookup_indices
    )
    content = packed(
        sheet, "".join(f"<si><t>{text}</t></si>" for text in shared_strings)
    )
    tracemalloc.start()
    try:
        rows = zip(lookup_indices, read_first_sheet(content), strict=True)
        assert all(
            formatted_cells == [shared_strings[index]]
            for index, (formatted_cells, _) in rows
        )
        assert tracemalloc.get_traced_memory()[1] < sum(map(len, shared_strings)) / 4
    finally:
        tracemalloc.stop()
