"""Split rows into shards of approximately equal byte size using histogram sort. All row-level work runs in Spark SQL.

Each row is assigned a sort key. Exact histogram passes over only the keys and sizes find the splitters, and the full
rows are then shuffled once.
"""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wattloom.llm.frames import (
    long_array_lit,
    get_shuffle_partitions,
    get_unused_column_name,
)
from wattloom.workspace import materialize

_KEY_BITS, _COPY_BITS = 63, 23

# Together with the shard count, these bound the number of histogram bins collected to the driver per pass.
_PROBES_PER_PASS = 4096
_MIN_PROBES_PER_SPLITTER = 4
_MAX_RANGES = 1 << 15


class SplitTarget(NamedTuple):
    """The target fraction of total bytes below a splitter (``share``) and its absolute tolerance (``off``)."""

    share: float
    off: float


class Splitter(NamedTuple):
    """A split key, the exact row count below it, and the duplicate key (if any) that made it miss its target."""

    key: int
    rows_below: int
    blocked_by: int | None = None


def shard_by_bytes(
    documents: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    text: str = "text",
    tolerance: float = 0.005,
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus 1), ``shard`` and ``slot`` (contiguous 0-based index within the shard).

    Each shard deviates from the mean shard size by at most ``tolerance`` times that mean, or by the size of the largest
    document if that is greater. Slot order is pseudo-random with identical texts adjacent, and identical texts are
    split across shards only when needed for balance. The result is independent of input partitioning.

    Null text is treated as empty, and null keys are valid. Rows with the same key and text get distinct slots. If there
    are too many to keep together, all rows with that text are salted, and their placement does depend on input order.
    Small inputs may leave shards empty. Input columns are preserved unless they share a name with an added column.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    sort_key_col = get_unused_column_name(documents, "sort_key")
    range_col = get_unused_column_name(documents, "key_range")
    size = F.octet_length(content).cast("long") + 1
    keyed = documents.withColumns(
        {sort_key_col: _build_sort_key(content, F.col(key)), "size": size}
    )

    # A shard is too large for a single task, so split it further into key ranges. These splitters can be approximate.
    n_ranges = min(4 * get_shuffle_partitions(documents), _MAX_RANGES)
    shard_targets = [
        SplitTarget(shard / n_shards, tolerance / 2 / n_shards)
        for shard in range(1, n_shards)
    ]
    range_targets = [
        SplitTarget(i / n_ranges, 0.5 / n_ranges) for i in range(1, n_ranges)
    ]

    def compute_splitters(df: DataFrame) -> list[Splitter]:
        return find_splitters(
            materialize(df.select(F.col(sort_key_col).alias("key"), "size")),
            shard_targets + range_targets,
        )

    splitters = compute_splitters(keyed)
    if hot_keys := {splitter.blocked_by for splitter in splitters} - {None}:
        keyed = _salt_duplicates(keyed, sort_key_col, hot_keys)
        splitters = [
            Splitter(splitter.key, splitter.rows_below)
            for splitter in compute_splitters(keyed)
        ]

    shard_starts = [Splitter(0, 0), *sorted(splitters[: len(shard_targets)])]
    range_starts = [Splitter(0, 0), *sorted(set(splitters))]
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    slot_offsets = [
        start.rows_below - shard_starts[shard].rows_below
        for start, shard in zip(range_starts, shard_ids)
    ]

    with_range = keyed.withColumn(
        range_col,
        _find_bin_index(F.col(sort_key_col), [start.key for start in range_starts[1:]]),
    )
    row_index = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(sort_key_col, key))
        - 1
    )
    shard, slot_offset = (
        long_array_lit(lookup)[F.col(range_col)] for lookup in (shard_ids, slot_offsets)
    )
    return with_range.withColumns(
        {"shard": shard.cast("int"), "slot": slot_offset + row_index}
    ).drop(sort_key_col, range_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``shard_by_bytes`` output as Parquet to a new directory, partitioned by shard with files sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(sizes: DataFrame, targets: Sequence[SplitTarget]) -> list[Splitter]:
    """Find one splitter per target from rows of ``key`` (a non-negative long) and ``size``. Empty input returns ``[]``.

    Each pass sums the bytes between candidate boundaries. The boundary nearest a target is accepted if it is within
    tolerance, within half the largest row size, or if the bin holds a single key and cannot be split further. The next
    pass refines only the bins with unresolved targets.
    """
    splitters: dict[int, Splitter] = {}
    pending_bins = {(0, (1 << _KEY_BITS) - 1): len(targets)}
    while len(splitters) < len(targets):
        probes_per_target = max(
            _MIN_PROBES_PER_SPLITTER,
            _PROBES_PER_PASS // (len(targets) - len(splitters)),
        )
        probes = {
            probe
            for bounds, n_targets in pending_bins.items()
            for probe in _make_even_boundaries(*bounds, n_targets * probes_per_target)
        }
        bins = _compute_histogram(sizes, sorted(probes))
        if not bins:
            return []
        bytes_below = [0, *accumulate(bin_stats.bytes for bin_stats in bins)]
        rows_below = [0, *accumulate(bin_stats.rows for bin_stats in bins)]
        edges = [*(bin_stats.low for bin_stats in bins), bins[-1].high + 1]
        total_bytes = bytes_below[-1]
        max_row_bytes = max(bin_stats.largest for bin_stats in bins)

        pending_bins = {}
        for i in set(range(len(targets))) - set(splitters):
            target_bytes, max_error = targets[i].share * total_bytes, max(
                targets[i].off * total_bytes, max_row_bytes / 2
            )
            bin_idx = bisect_right(bytes_below, target_bytes) - 1
            edge_idx = min(
                bin_idx,
                bin_idx + 1,
                key=lambda candidate: abs(bytes_below[candidate] - target_bytes),
            )
            bounds = bins[bin_idx].low, bins[bin_idx].high
            if abs(bytes_below[edge_idx] - target_bytes) <= max_error:
                splitters[i] = Splitter(edges[edge_idx], rows_below[edge_idx])
            elif bounds[0] == bounds[1]:
                splitters[i] = Splitter(
                    edges[edge_idx], rows_below[edge_idx], blocked_by=bounds[0]
                )
            else:
                pending_bins[bounds] = pending_bins.get(bounds, 0) + 1
    return [splitters[i] for i in range(len(targets))]


def _build_sort_key(text: Column, key: Column) -> Column:
    """Combine a text hash (high bits) with a key hash (low bits) so that large groups of duplicates can be split."""
    text_hash = F.shiftrightunsigned(F.xxhash64(text), 64 - _KEY_BITS + _COPY_BITS)
    return F.shiftleft(text_hash, _COPY_BITS) + F.shiftrightunsigned(
        F.xxhash64(key), 64 - _COPY_BITS
    )


def _salt_duplicates(
    df: DataFrame, sort_key_col: str, hot_keys: Iterable[int]
) -> DataFrame:
    """Salt the sort key of every row that shares a text hash with ``hot_keys``, based on its position in the input.

    The salted rows are materialized because a retried task may see its rows in a different order.
    """
    text_hash = F.shiftright(sort_key_col, _COPY_BITS)
    needs_salt = text_hash.isin(sorted({key >> _COPY_BITS for key in hot_keys}))
    salt = F.shiftrightunsigned(
        F.xxhash64(F.monotonically_increasing_id()), 64 - _COPY_BITS
    )
    salted = materialize(
        df.filter(needs_salt).withColumn(
            sort_key_col, F.shiftleft(text_hash, _COPY_BITS) + salt
        )
    )
    return df.filter(~needs_salt).union(salted)


def _make_even_boundaries(low: int, high: int, n_bins: int) -> list[int]:
    """Return boundaries that enclose the inclusive key range ``[low, high]`` and split it into equal-width bins."""
    boundaries = (low + (high + 1 - low) * i // n_bins for i in range(n_bins + 1))
    return [boundary for boundary in boundaries if boundary < 1 << _KEY_BITS]


def _compute_histogram(sizes: DataFrame, boundaries: Sequence[int]) -> list[Row]:
    bins = sizes.groupBy(_find_bin_index(F.col("key"), boundaries).alias("bin")).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
    )
    return sorted(bins.collect())


def _find_bin_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries that are less than or equal to ``key``, using binary search."""
    boundary_array = long_array_lit(boundaries)
    strides = long_array_lit(
        1 << bit for bit in reversed(range(len(boundaries).bit_length()))
    ).cast("array<int>")

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
