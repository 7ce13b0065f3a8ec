"""Helpers for failing a job on data quality violations."""

from pyspark.sql import DataFrame

_MAX_EXAMPLE_ROWS = 3


class DataQualityError(ValueError):
    """Raised when the data violates a rule that the job was asked to enforce."""


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if ``violations_df`` is not empty."""
    examples = violations_df.take(_MAX_EXAMPLE_ROWS)
    if examples:
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
