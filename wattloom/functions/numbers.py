"""Column expressions for parsing, formatting, rounding and summing numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept 'NaN', 'Infinity', '1d' and hexadecimal floats, so the text is validated first.
_NUMERIC_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_DECIMAL_COMMA_PATTERN = r"\A[+-]?(?:\d+(?:,\d*)?|,\d+)\z"

# Enough decimal places for every digit of the smallest double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 339


def parse_number(text: Column) -> Column:
    """Parse a number with optional sign, decimal point, exponent and surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(_NUMERIC_PATTERN), text.try_cast("double"))


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number with optional sign and decimal comma. Return null if invalid."""
    return F.when(
        text.rlike(_DECIMAL_COMMA_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast("double"),
    )


def format_plain_decimal(value: Column) -> Column:
    """Format a double at full precision, without scientific notation."""
    magnitude = F.abs(value)
    casts_to_scientific = (magnitude >= 1e7) | ((magnitude < 1e-3) & (magnitude > 0))
    plain_decimal = F.call_function(
        "format_number", value, F.lit(_FULL_PRECISION_FORMAT)
    )
    return F.when(casts_to_scientific, plain_decimal).otherwise(value.cast("string"))


def format_decimal_comma(value: Column) -> Column:
    """Format a double with a decimal comma for Danish spreadsheets. Round-trips through ``parse_decimal_comma``."""
    return F.replace(format_plain_decimal(value), F.lit("."), F.lit(","))


def round_half_even(value: Column, scale: int = 2) -> Column:
    """Round the scaled double half to even, like NumPy. ``bround`` rounds the decimal string and differs at 1.015."""
    factor = float(10**scale)
    return F.rint(value * factor) / factor


def total(value: Column | str) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def deterministic_sum(column: str) -> Column:
    """Aggregate function: sum to ten decimal places, independent of row order.

    Falls back to summing doubles if any value does not fit the decimal type.
    """
    decimal_value = F.col(column).try_cast("decimal(28,10)")
    return F.when(
        F.count(decimal_value) == F.count(column), F.sum(decimal_value).cast("double")
    ).otherwise(F.sum(column))
