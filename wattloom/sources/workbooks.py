"""Read the first sheet of ``.xlsx`` workbooks as rows of strings.

Spark has no spreadsheet reader, so executors decompress and parse each sheet as a stream, emitting rows incrementally.
A task holds the compressed workbook, its compressed shared strings and one batch of rows in memory. Column lookup,
header validation and type casting are left to Spark.
"""

import io
import json
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wattloom.sources import cell_formats
from wattloom.sources.cell_formats import BUILT_IN_FORMATS, format_cell_number

# Exceptions raised by a corrupt archive, malformed XML or invalid cell values.
_CORRUPT_WORKBOOK_ERRORS = (
    *(zipfile.BadZipFile, zlib.error, ElementTree.ParseError),
    *(LookupError, ValueError, ArithmeticError, EOFError, OSError, RuntimeError),
)

_ROW_SCHEMA = (
    "line_no int, cells array<string>, stored array<string>, is_readable boolean"
)
_CELLS_PER_BATCH = 50_000
_TEXTS_PER_BLOCK, _OPEN_BLOCKS = 64, 128

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(cell_formats)

Cells = list[str | None]


def read_sheet_rows(
    files: DataFrame, keep_columns: Sequence[str], content_column: str = "file_bytes"
) -> DataFrame:
    """Return the rows of each workbook's first sheet (by tab order), with ``keep_columns`` and a 0-based ``line_no``.

    ``cells`` holds the formatted values and ``stored`` the raw values; blank cells are null. Corruption may only be
    detected after some rows are emitted, so every workbook ends with a status row that has a null ``line_no`` and the
    ``is_readable`` flag.
    """

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells_type = pa.list_(pa.string())
        fields = pa.struct(
            {
                "line_no": pa.int32(),
                "cells": cells_type,
                "stored": cells_type,
                "is_readable": pa.bool_(),
            }
        )
        for batch in batches:
            for index, workbook in enumerate(batch[content_column]):
                for rows in _iter_row_batches(workbook.as_py()):
                    metadata = (
                        batch.select(list(keep_columns))
                        .take([index] * len(rows))
                        .columns
                    )
                    yield pa.record_batch(
                        [*metadata, *pa.array(rows, fields).flatten()],
                        [*keep_columns, *fields.names],
                    )

    schema = StructType(
        [*files.select(*keep_columns).schema, *StructType.fromDDL(_ROW_SCHEMA)]
    )
    return files.select(*keep_columns, content_column).mapInArrow(
        parse_workbooks, schema
    )


def _iter_row_batches(content: bytes | None) -> Iterator[list[tuple]]:
    rows, n_cells, is_readable = [], 0, True
    try:
        for line_no, (formatted_cells, raw_cells) in enumerate(
            read_first_sheet(content)
        ):
            rows.append((line_no, formatted_cells, raw_cells, None))
            n_cells += len(formatted_cells) + 1
            if n_cells >= _CELLS_PER_BATCH:
                yield rows
                rows, n_cells = [], 0
    except _CORRUPT_WORKBOOK_ERRORS:
        is_readable = False
    yield [*rows, (None, None, None, is_readable)]


def read_first_sheet(content: bytes | None) -> Iterator[tuple[Cells, Cells]]:
    """Yield the formatted and raw cell values of each row in a workbook's first sheet."""
    with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
        yield from _Workbook(archive).rows()


class _SharedStrings:
    """The shared string table, stored in compressed blocks with an LRU cache of decompressed blocks."""

    def __init__(self, texts: Iterable[str]) -> None:
        blocks = [
            zlib.compress(json.dumps(block).encode())
            for block in batched(texts, _TEXTS_PER_BLOCK)
        ]
        self._block = lru_cache(_OPEN_BLOCKS)(
            lambda index: json.loads(zlib.decompress(blocks[index]))
        )

    def __getitem__(self, index: int) -> str:
        if index < 0:
            raise IndexError(f"there is no shared text {index}")
        return self._block(index // _TEXTS_PER_BLOCK)[index % _TEXTS_PER_BLOCK]


class _Workbook:
    """A workbook reader that resolves cells against the shared strings and each style's number format."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        self._archive = archive
        self._links = [
            rel.attrib
            for rel in ElementTree.parse(
                self._part("_rels/workbook.xml.rels")
            ).getroot()
        ]
        self._book = ElementTree.parse(self._part("workbook.xml"))
        self._from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in self._book.iterfind("{*}workbookPr")
        )

        tables = self._parts_of_kind("sharedStrings")
        self._texts = _SharedStrings(
            _extract_text(item)
            for table in tables
            for item in _iter_elements(table, "si")
        )

        self._formats: dict[str, str | None] = {}
        for styles in map(ElementTree.parse, self._parts_of_kind("styles")):
            custom_formats = styles.iterfind("{*}numFmts/{*}numFmt")
            codes = BUILT_IN_FORMATS | {
                int(fmt.attrib["numFmtId"]): fmt.get("formatCode")
                for fmt in custom_formats
            }
            for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf")):
                self._formats[str(index)] = codes.get(int(style.get("numFmtId", 0)))

    def rows(self) -> Iterator[tuple[Cells, Cells]]:
        """Yield the first sheet's rows. The file omits blank cells, so cells are positioned by their column letters."""
        first_tab = self._book.findall("{*}sheets/{*}sheet")[0]
        (rel_id,) = (
            value for name, value in first_tab.attrib.items() if name.endswith("}id")
        )
        (sheet,) = (
            self._part(rel["Target"]) for rel in self._links if rel["Id"] == rel_id
        )
        for row in _iter_elements(sheet, "row"):
            formatted_cells = []
            raw_cells = []
            namespace = row.tag.removesuffix("row")
            for cell in row.findall(f"{namespace}c"):
                padding = [None] * (
                    _column_number(cell.get("r", "")) - 1 - len(formatted_cells)
                )
                formatted_value, raw_value = self._values(
                    cell, cell.findtext(f"{namespace}v")
                )
                formatted_cells += [*padding, formatted_value or None]
                raw_cells += [*padding, raw_value or None]
            yield formatted_cells, raw_cells

    def _values(
        self, cell: Element, value: str | None
    ) -> tuple[str | None, str | None]:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            value = "".join(map(_extract_text, cell.iterfind("{*}is")))
        elif value and cell_type == "s":
            value = self._texts[int(value)]
        elif value and cell_type == "b":
            value = "TRUE" if value == "1" else "FALSE"
        elif value and cell_type == "n":
            value = (
                value
                if value.lstrip("-").isdigit()
                else repr(float(value)).removesuffix(".0")
            )
            if format_code := self._formats.get(cell.get("s", "0")):
                return format_cell_number(value, format_code, self._from_1904), value
        return value, value

    def _part(self, name: str) -> IO[bytes]:
        return self._archive.open(
            posixpath.normpath(posixpath.join("/xl", name)).lstrip("/")
        )

    def _parts_of_kind(self, rel_type: str) -> Iterator[IO[bytes]]:
        return (
            self._part(rel["Target"])
            for rel in self._links
            if rel["Type"].endswith(f"/{rel_type}")
        )


def _iter_elements(xml: IO[bytes], tag: str) -> Iterator[Element]:
    """Yield the elements matching ``tag`` in any namespace, removing each from the tree once it is consumed."""
    ancestors, suffix = [], f"}}{tag}"
    for event, element in ElementTree.iterparse(xml, ("start", "end")):
        if event == "start":
            ancestors.append(element)
            continue
        ancestors.pop()
        if element.tag.endswith(suffix) or element.tag == tag:
            yield element
            ancestors[-1].remove(element)


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789")[:3]:
        number = 26 * number + int(letter, 36) - 9
    return number


def _extract_text(item: Element) -> str:
    """Return the plain text or concatenated rich text runs, decoding escapes such as '_x000D_'."""
    text = "".join(
        run.text or "" for path in ("{*}t", "{*}r/{*}t") for run in item.iterfind(path)
    )
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
