"""Offset pagination at any depth without a global sort.

Pivots just before and after the page are chosen from a sample, and one scan counts exactly how many rows precede each
(Floyd and Rivest, 1975). Each iteration keeps only the key range between two pivots, about 50 times fewer rows, until
the remaining offset fits in one task. Pruning shuffles no rows, and sampling does not affect the result.
"""

import itertools
import math
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from wattloom.functions.times import timestamp_ntz_lit

_SAMPLE_ROWS = 20_000

# Pivot distances, in standard errors, from the page's estimated position in the sample.
_MARGINS = (0, 1, 4)


class SortKey(NamedTuple):
    """A sort column of an atomic type, with its direction and null ordering."""

    column: str
    descending: bool = False
    nulls_first: bool = True

    def sort_order(self) -> Column:
        """Return the sort expression to pass to ``orderBy``."""
        if self.descending:
            return (F.desc_nulls_first if self.nulls_first else F.desc_nulls_last)(
                self.column
            )
        return (F.asc_nulls_first if self.nulls_first else F.asc_nulls_last)(
            self.column
        )


def paginate(
    rows: DataFrame,
    order: Sequence[SortKey],
    n: int,
    offset: int = 0,
    rows_per_task: int = 10_000,
) -> DataFrame:
    """Return the ``n`` rows after the first ``offset`` in ``order``, with the global row number as ``row_no``.

    No task holds more than ``rows_per_task + n`` rows. A large offset scans ``rows`` a few times, mostly reading only
    the sort columns. Ties are broken nondeterministically, so end ``order`` with a unique key.
    """
    if min(n, offset) < 0:
        raise ValueError("a page has neither a negative size nor a negative offset")
    to_skip = offset
    size = None
    seeds = itertools.count()
    while to_skip > rows_per_task:
        size = rows.count() if size is None else size
        rows, to_skip, size = _prune_page_candidates(
            rows, order, to_skip, n, size, next(seeds)
        )

    sort_orders = [key.sort_order() for key in order]
    row_no = F.row_number().over(Window.orderBy(*sort_orders)).cast("long") + (
        offset - to_skip
    )
    return (
        rows.orderBy(*sort_orders)
        .limit(to_skip + n)
        .select(row_no.alias("row_no"), "*")
        .filter(f"row_no > {offset}")
    )


def _prune_page_candidates(
    rows: DataFrame,
    order: Sequence[SortKey],
    to_skip: int,
    n: int,
    size: int,
    seed: int,
) -> tuple[DataFrame, int, int]:
    """Return a subset that contains the page, the page's offset within it, and an upper bound on its row count."""
    if to_skip >= size:
        return rows.limit(0), 0, 0
    keys_df = rows.select(*dict.fromkeys(key.column for key in order)).sample(
        min(1.0, _SAMPLE_ROWS / size), seed
    )
    sample = (
        keys_df.orderBy(*(key.sort_order() for key in order))
        .limit(2 * _SAMPLE_ROWS)
        .toArrow()
    )
    start, end = (position * len(sample) // size for position in (to_skip, to_skip + n))
    deltas = [margin * math.isqrt(len(sample)) // 2 for margin in _MARGINS]
    pivot_indices = {
        min(max(i, 0), len(sample) - 1)
        for delta in deltas
        for i in (start - delta, end + delta)
    }

    pivots = sample.take(sorted(pivot_indices)).to_pylist()
    predicates = [
        _precedes_pivot(rows.schema, order, pivot, inclusive)
        for pivot in pivots
        for inclusive in (False, True)
    ]
    counts = [0, *rows.agg(*map(F.count_if, predicates)).first(), size]
    predicates = [F.lit(False), *predicates, F.lit(True)]
    low = max(
        (i for i, count in enumerate(counts) if count <= to_skip),
        key=lambda i: (counts[i], i),
    )
    high = min(
        (i for i, count in enumerate(counts) if count >= min(to_skip + n, size)),
        key=counts.__getitem__,
    )
    candidates_df = rows.filter(~predicates[low] & predicates[high])

    starts_within_ties = low % 2 == 1 and counts[low] < to_skip
    if starts_within_ties:
        ties_df = candidates_df.filter(predicates[low + 1]).limit(
            min(counts[low + 1] - to_skip, n)
        )
        return (
            ties_df.union(candidates_df.filter(~predicates[low + 1])),
            0,
            counts[high] - to_skip,
        )
    return candidates_df, to_skip - counts[low], counts[high] - counts[low]


def _precedes_pivot(
    schema: StructType, order: Sequence[SortKey], pivot: dict[str, Any], inclusive: bool
) -> Column:
    """Build a predicate for rows that sort before ``pivot``. It is never null and supports Parquet filter pushdown."""
    precedes = F.lit(inclusive)
    for name, descending, nulls_first in reversed(order):
        column = F.col(name)
        data_type = schema[name].dataType
        if pivot[name] is None:
            is_before = column.isNotNull() & F.lit(not nulls_first)
            is_tied = column.isNull()
        else:
            value = (
                timestamp_ntz_lit(pivot[name])
                if data_type == TimestampNTZType()
                else F.lit(pivot[name]).cast(data_type)
            )
            value_precedes = column.isNotNull() & (
                column > value if descending else column < value
            )
            is_before = value_precedes | (column.isNull() & F.lit(nulls_first))
            is_tied = column.eqNullSafe(value)
        precedes = is_before | (is_tied & precedes)
    return precedes
