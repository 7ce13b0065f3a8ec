"""Helpers for processing Arrow record batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Tokenizing text takes about 20 times its size in memory. Spark includes the row that crosses the batch size limit,
# so the slice limit is slightly higher.
_BATCH_BYTES, _SLICE_BYTES = 3 << 20, 4 << 20
_MAX_COMPONENTS_PER_SLICE = 1 << 18


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Every running task holds several off-heap copies of a batch, in the JVM and in Python, and Spark's default is
    64 MB. The setting is read at execution time rather than when the plan is built, so it must remain set.
    """
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, _BATCH_BYTES)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes of ``text`` each. Individual texts are never split."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def slice_vector_batches(
    batches: Iterable[pa.RecordBatch], dim: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes of vectors each, regardless of the vector dimension."""
    rows_per_slice = -(-_MAX_COMPONENTS_PER_SLICE // dim)
    for batch in batches:
        yield from (
            batch.slice(offset, rows_per_slice)
            for offset in range(0, len(batch), rows_per_slice)
        )


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` in slices of a few megabytes. The ``text`` column must be non-null."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: func(slice_text_batches(batches)), schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` in slices of a few megabytes. The input texts must be non-null."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch["text"])
                for batch in slice_text_batches([pa.record_batch({"text": texts})])
            ]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to the rows of a float64 matrix, zero-padding short lists to ``width``."""
    matrix = np.zeros((len(lists), width))
    value_mask = np.arange(width) < get_list_lengths(lists)[:, None]
    matrix[value_mask] = pc.list_flatten(lists).to_numpy()
    return matrix


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def get_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the byte length of each text."""
    joined = pc.binary_join(
        to_list_array(texts.cast(pa.binary()), np.array([len(texts)])), b""
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8), pc.binary_length(
        texts
    ).to_numpy().astype(np.int64)


def flat_map_distinct(
    lists: pa.Array, expand: Callable[[pa.Array], pa.Array]
) -> pa.ListArray:
    """Flat-map the elements of each list. ``expand`` receives each distinct element once and returns a list for it."""
    encoded = lists.flatten().dictionary_encode()
    expanded = expand(encoded.dictionary).take(encoded.indices)
    offsets = lengths_to_offsets(get_list_lengths(expanded))[
        lengths_to_offsets(get_list_lengths(lists))
    ]
    return to_list_array(expanded.flatten(), np.diff(offsets))


def deduplicate_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (key, value) pairs. Both arrays must hold integers in the range [0, 2^31)."""
    pairs = np.sort(keys.astype(np.int64) << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF
