"""Helpers that build small XLSX workbooks for tests."""

import io
import zipfile
from collections.abc import Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook(rows: list[list], inline: bool = False) -> bytes:
    """Build a workbook with ``rows`` in its first sheet. Blank cells are omitted, as spreadsheet programs do."""
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if value is None:
            return ""
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rendered_rows = [
        "".join(
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip(ascii_uppercase, row)
        )
        for row_number, row in enumerate(rows, 1)
    ]
    return packed(
        "".join(f"<row>{row_xml}</row>" for row_xml in rendered_rows),
        "".join(shared_strings),
    )


def packed(
    sheet_data: str, shared_strings: str = "", formats: Sequence[int | str] = ()
) -> bytes:
    """Package sheet XML as a workbook. The sheet is the first tab but is stored in the second file, after a dummy.

    Each entry in ``formats``, either a built-in number format ID or a custom format code, defines one cell style.
    """
    format_ids = [
        code if isinstance(code, int) else 164 + index
        for index, code in enumerate(formats)
    ]
    custom_formats = (
        f'<numFmt numFmtId="{n}" formatCode="{code}"/>'
        for n, code in zip(format_ids, formats)
        if n != code
    )
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in format_ids)
    rels = [
        ("rId1", "worksheet", "worksheets/sheet1.xml"),
        ("rId2", "worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    rels += [
        ("rId3", "sharedStrings", "sharedStrings.xml"),
        ("rId4", "styles", "styles.xml"),
    ]
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in rels
    )
    sheets_xml = '<sheet name="Plants" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
    parts = {
        "workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData><row><c><v>1999</v></c></row></sheetData></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>",
        "sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
        "styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}><numFmts>{''.join(custom_formats)}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(f"xl/{name}", content)
    return buffer.getvalue()
