"""Row-level cleaning transforms: renaming, filtering, null handling, casting, labelling and row totals."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from operator import add, and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.numbers import parse_number
from wattloom.functions.times import timestamp_ntz_lit

# Sentinel string that some upstream systems use for missing values.
NULL_MARKER = "null"


def conform_columns(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    constants: Mapping[str, Any] | None = None,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Rename, add constants, select and drop, in that order. Missing columns in ``rename`` and ``drop`` are ignored."""
    df = df.withColumnsRenamed(dict(rename or {}))
    if constants:
        df = df.withColumns({name: F.lit(value) for name, value in constants.items()})
    return (df if keep is None else df.select(*keep)).drop(*drop)


def filter_values(
    df: DataFrame, conditions: Mapping[str, Any], match_any: bool = False
) -> DataFrame:
    """Keep rows that match all ``conditions``, or any if ``match_any``. Each maps a column to a value or values."""
    predicates = [
        (
            F.col(name).isin(*allowed)
            if isinstance(allowed, (list, tuple, set))
            else F.col(name) == allowed
        )
        for name, allowed in conditions.items()
    ]
    return df.filter(reduce(or_ if match_any else and_, predicates))


def filter_period(
    df: DataFrame, column: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep rows where ``start <= column < end``. See ``in_period``."""
    return (
        df
        if start is None and end is None
        else df.filter(in_period(column, start, end))
    )


def in_period(
    column: str, start: date | None = None, end: date | None = None
) -> Column:
    """Return the predicate ``start <= column < end``. Each bound is an optional date or datetime."""

    def to_literal(value: date) -> Column:
        return timestamp_ntz_lit(value) if isinstance(value, datetime) else F.lit(value)

    start_condition = (
        F.lit(True) if start is None else F.col(column) >= to_literal(start)
    )
    return (
        start_condition
        if end is None
        else start_condition & (F.col(column) < to_literal(end))
    )


def add_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column and drop the rows where it is null, evaluating ``value`` only once.

    With a plain ``withColumn``, predicate pushdown would duplicate the expression. The ``explode`` prevents that.
    """
    return df.withColumn(name, F.explode(F.array(value))).filter(
        F.col(name).isNotNull()
    )


def normalize_nulls(
    df: DataFrame,
    required: Collection[str] = (),
    optional: Collection[str] = (),
    fill: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Treat the string 'null' as a missing value.

    Rows with a missing value in a ``required`` column are dropped. In ``optional`` columns the string becomes a real
    null. ``fill`` maps columns to replacement values for nulls.
    """
    for name in required:
        df = df.filter(F.col(name) != NULL_MARKER)
    if optional:
        df = df.withColumns(
            {name: F.nullif(F.col(name), F.lit(NULL_MARKER)) for name in optional}
        )
    return df.fillna(dict(fill)) if fill else df


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast string columns to the given types. Unparseable values become null, or fail the job if ``strict``."""

    def cast_column(name: str, data_type: str) -> Column:
        raw = F.col(name)
        parsed = parse_number(raw) if data_type == "double" else raw.try_cast(data_type)
        if not strict:
            return parsed
        error_message = F.concat(F.lit(f"{name} is not a valid {data_type}: "), raw)
        return F.when(
            raw.isNotNull() & parsed.isNull(), F.raise_error(error_message)
        ).otherwise(parsed)

    return df.withColumns(
        {name: cast_column(name, data_type) for name, data_type in types.items()}
    )


def classify(rules: Mapping[str, Column]) -> Column:
    """Return the label of the last matching rule, so later rules override earlier ones, or null if none matches."""
    return F.coalesce(
        *(
            F.when(condition, label)
            for label, condition in reversed(list(rules.items()))
        )
    )


def recode(value: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Replace values using ``mapping``. Unmapped values, including null, become ``default`` if given or are kept."""
    cases = (F.when(value == old, new) for old, new in mapping.items())
    return F.coalesce(*cases, value if default is None else F.lit(default))


def add_row_totals(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a row-wise sum for each group of columns. A total is null if any of its inputs is null."""
    return df.withColumns(
        {name: reduce(add, map(F.col, columns)) for name, columns in groups.items()}
    )
