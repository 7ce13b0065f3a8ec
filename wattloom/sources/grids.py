"""Convert arrays of string cells, as read from CSV files and spreadsheets, into records with named columns.

Column order may differ between files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.evaluation import once
from wattloom.sources.delimited import csv_cells, split_csv_lines


def parse_csv_lines(
    files_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Parse ``file_bytes`` into one row per CSV line: ``passthrough_columns``, a 0-based ``line_no`` and ``cells``."""
    lines_df = files_df.select(
        *passthrough_columns,
        F.posexplode(split_csv_lines(F.col("file_bytes"))).alias("line_no", "_line"),
    )
    return lines_df.select(
        *passthrough_columns, "line_no", csv_cells(F.col("_line")).alias("cells")
    )


def column_positions(
    header: Column, names: Sequence[str], ignore_case: bool = True
) -> Column:
    """Return the 1-based position of each name in the header, or null if any name is missing.

    ``names`` must be lowercase when ``ignore_case`` is set.
    """

    def find_positions(cells: Column) -> Column:
        return F.transform(
            F.lit(list(names)), lambda name: F.array_position(cells, name).cast("int")
        )

    positions = once(
        F.transform(header, lambda cell: F.lower(cell)) if ignore_case else header,
        find_positions,
    )
    return once(positions, lambda indices: F.when(F.array_min(indices) > 0, indices))


def records_by_header(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the header row and map ``cells`` to named columns using the ``positions`` from ``column_positions``."""
    column_exprs = (
        f"get(cells, positions[{index}] - 1) as `{name}`"
        for index, name in enumerate(names)
    )
    return lines_df.filter("line_no > 0").selectExpr(
        *lines_df.drop("positions", "cells").columns, *column_exprs
    )


def records_by_position(lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Map headerless ``cells`` to named columns by position. Missing cells become null and extra cells are dropped."""
    column_exprs = (
        f"get(cells, {index}) as `{name}`" for index, name in enumerate(names)
    )
    return lines_df.selectExpr(
        *lines_df.drop("line_no", "cells").columns, *column_exprs
    )
