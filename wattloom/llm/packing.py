"""Harmonic bin packing of tokenised documents into training sequences.

A chunk longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class ``k``, and every sequence
of that class holds exactly ``k`` chunks. A chunk's sequence is therefore determined by its index within its class, so
tasks can fill their sequences independently.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.llm.batches import (
    get_list_lengths,
    map_text_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from wattloom.llm.bpe import BytePairCodec
from wattloom.llm.frames import (
    add_preceding_count,
    long_array_lit,
    get_shuffle_partitions,
    get_unused_column_name,
    select_id_and_text,
)
from wattloom.workspace import materialize

_ID_TYPE = np.dtype("<u4")
_PIECE_FIELDS = "start long, length long, doc_tokens long, ids binary"

# A bucket is skewed if it exceeds twice the mean bucket size by this many chunks, which only duplicate keys cause.
_BUCKET_SKEW_TOLERANCE = 1000


def compute_chunk_lengths(
    n_tokens: int, capacity: int, max_padding: float
) -> list[int]:
    """Split a document into full-length chunks and a remainder, splitting that further while it needs too much padding.

    A chunk in size class ``k`` wastes ``capacity / k`` minus its length. If that exceeds ``max_padding`` as a fraction
    of the document length, the longest chunk that exactly fills a slot in the next size class is split off.
    """
    n_full, remainder = divmod(n_tokens, capacity)
    lengths = [capacity] * n_full
    while remainder:
        size_class = capacity // remainder
        within_padding_limit = (
            capacity // size_class - remainder <= max_padding * n_tokens
        )
        lengths.append(
            remainder if within_padding_limit else capacity // (size_class + 1)
        )
        remainder -= lengths[-1]
    return lengths


def chunk_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    capacity: int,
    end_id: int,
    max_padding: float = 0.02,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each document in full, append ``end_id`` and split the token ids into chunks that pack efficiently.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``,
    encoded as little-endian unsigned 32-bit integers. With ``max_padding=1``, only documents longer than ``capacity``
    are split, which results in far more padding. Null or empty text yields only ``end_id``. Every input row is treated
    as a document, including rows with null or duplicate keys and text of any length. Other columns are ignored. Empty
    input produces empty output.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = codec.encode(batch["text"])
            token_counts = get_list_lengths(encoded) + 1
            ids = np.insert(
                encoded.flatten().to_numpy().astype(_ID_TYPE),
                np.cumsum(token_counts - 1),
                end_id,
            )
            lengths_by_doc = pa.array(
                [
                    compute_chunk_lengths(n_tokens, capacity, max_padding)
                    for n_tokens in token_counts.tolist()
                ]
            )
            doc_indices = lengths_to_parent_indices(get_list_lengths(lengths_by_doc))
            lengths = lengths_by_doc.flatten().to_numpy()
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": offsets[:-1]
                    - lengths_to_offsets(token_counts)[doc_indices],
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": [chunk.tobytes() for chunk in np.split(ids, offsets[1:-1])],
                }
            )

    texts = select_id_and_text(documents, key, text)
    return map_text_batches(
        texts,
        chunk_batches,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_FIELDS)]),
    )


def harmonic_pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Chunks need ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; any other length raises ``ValueError``.
    Each size class can end with one partially filled sequence, and these are packed together. Duplicate chunks are
    retained. The result is independent of input partitioning, unless a key is so skewed that its chunks must be
    redistributed across all tasks. Input columns are preserved, except that existing ``sequence_id`` and ``offset``
    columns are replaced. Empty input produces empty output.
    """
    temp_cols = [
        get_unused_column_name(chunks, name)
        for name in ("size_class", "lane", "serial", "number")
    ]
    class_col, bucket_col, row_id_col, index_col = temp_cols
    length = F.col("length").cast("long")
    n_buckets = 4 * get_shuffle_partitions(chunks)
    temp_exprs = {
        class_col: F.when(
            length.between(1, capacity), F.call_function("div", F.lit(capacity), length)
        ),
        bucket_col: F.pmod(F.xxhash64("doc_id", "start", length), F.lit(n_buckets)),
        row_id_col: F.monotonically_increasing_id(),
    }
    classified = materialize(
        chunks.drop("sequence_id", "offset").withColumns(temp_exprs)
    )
    # Safe to collect: there are at most 2 * sqrt(capacity) size classes.
    counts = dict(classified.groupBy(class_col).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    first_ids, remainder_ids = _allocate_sequence_ids(counts, capacity)

    def lookup_by_class(mapping: Mapping[int, int]) -> Column:
        return F.try_element_at(
            F.map_from_arrays(
                long_array_lit(mapping), long_array_lit(mapping.values())
            ),
            F.col(class_col),
        )

    rebalanced = _rebalance_buckets(classified, bucket_col, row_id_col, n_buckets)
    # Break ties on the materialized row id so that chunk placement is deterministic across task retries.
    indexed = add_preceding_count(
        rebalanced,
        class_col,
        bucket_col,
        ["doc_id", "start", "length", row_id_col],
        F.lit(True),
        index_col,
    )
    bin_index = F.call_function("div", F.col(index_col), F.col(class_col))
    is_full = (bin_index + 1) * F.col(class_col) <= lookup_by_class(counts)
    sequence_id = F.when(is_full, lookup_by_class(first_ids) + bin_index).otherwise(
        lookup_by_class(remainder_ids)
    )
    offset = (
        F.sum(length).over(
            Window.partitionBy("sequence_id").orderBy(class_col, index_col)
        )
        - length
    )
    return (
        indexed.withColumn("sequence_id", sequence_id)
        .withColumn("offset", offset)
        .drop(*temp_cols)
    )


def _rebalance_buckets(
    df: DataFrame, bucket_col: str, row_id_col: str, n_buckets: int
) -> DataFrame:
    """Redistribute rows from skewed buckets across all buckets by hashing their materialized row ids."""
    bucket_sizes = dict(df.groupBy(bucket_col).count().collect())
    skew_threshold = 2 * sum(bucket_sizes.values()) / n_buckets + _BUCKET_SKEW_TOLERANCE
    is_skewed = F.col(bucket_col).isin(
        [bucket for bucket, size in bucket_sizes.items() if size > skew_threshold]
    )
    rehashed_bucket = F.pmod(F.xxhash64(row_id_col), F.lit(n_buckets))
    return df.withColumn(
        bucket_col, F.when(is_skewed, rehashed_bucket).otherwise(F.col(bucket_col))
    )


def _allocate_sequence_ids(
    counts: Mapping[int, int], capacity: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Return, per size class, the id of its first full sequence and of the shared sequence for its remaining chunks."""
    first_ids, n_full = {}, 0
    for size_class, count in sorted(counts.items()):
        first_ids[size_class] = n_full
        n_full += count // size_class

    remainder_ids, free_space = {}, []
    remainders = (
        (count % size_class * (capacity // size_class), size_class)
        for size_class, count in counts.items()
    )
    for n_tokens, size_class in sorted(remainders, reverse=True):
        bin_index = next(
            (i for i, free in enumerate(free_space) if free >= n_tokens),
            len(free_space),
        )
        if bin_index == len(free_space):
            free_space.append(capacity)
        free_space[bin_index] -= n_tokens
        remainder_ids[size_class] = n_full + bin_index
    return first_ids, remainder_ids


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Aggregate chunks into one row per sequence, with ``sequence_id``, ``n_tokens``, chunk ``offsets`` and ``ids``.

    The token ids are padded to ``capacity`` unless ``n_tokens`` is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding_hex = F.repeat(
        F.lit(np.array(pad_id, _ID_TYPE).tobytes().hex()), pad_length
    )
    ids = F.unhex(
        F.concat(F.array_join(F.transform("pieces.ids", F.hex), ""), padding_hex)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )
