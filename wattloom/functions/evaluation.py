"""Helpers to avoid repeated evaluation of Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
