"""Column expressions for parsing semicolon-delimited files stored as binary values.

Spark's CSV reader assumes one column order for all files in a scan, but producers vary the order. These expressions
parse each file in the JVM so that its columns can be resolved from its own header. They also work with the
``binaryFile`` source.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN_1 = "ISO-8859-1"

# A field may start with a quoted section, which can contain delimiters, line breaks and doubled quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^;\r\n]*+'
_LINE_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+"


def split_csv_lines(content: Column, encoding: str = LATIN_1) -> Column:
    """Split a file into non-empty lines, preserving line breaks inside quoted fields."""
    return F.regexp_extract_all(_decode(content, encoding), F.lit(_LINE_PATTERN), 0)


def csv_cells(line: Column) -> Column:
    """Split a line into cells. Empty cells become null."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(f"({_FIELD_PATTERN});"), 1
    )
    return F.transform(fields, _unquote)


def csv_header(content: Column, encoding: str = LATIN_1) -> Column:
    """Return the cells of a file's first line without parsing the remaining lines."""
    return csv_cells(F.regexp_extract(_decode(content, encoding), _LINE_PATTERN, 0))


def _decode(content: Column, encoding: str) -> Column:
    """Decode the content and strip the byte order mark that spreadsheet programs prepend to UTF-8."""
    return F.ltrim(F.decode(content, encoding), F.lit("\N{BYTE ORDER MARK}"))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
