"""Near-duplicate document detection with SimHash, using Golay-code fuzzy hashing to generate candidate pairs."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from wattloom.llm.batches import (
    get_list_lengths,
    map_text_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from wattloom.llm.buckets import CELL_KEYS, NO_CLIQUE, build_comparison_cells
from wattloom.llm.components import connected_components, find_local_roots
from wattloom.llm.frames import select_id_and_text
from wattloom.llm.golay import MAX_DISTANCE, compute_lsh_keys
from wattloom.operators.joins import join_skewed
from wattloom.workspace import materialize

_SEED = 42

# Number of fingerprints compared against their cells in one vectorized NumPy step.
_ROWS_PER_STEP = 2048


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 text as a signed integer: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Duplicate shingles count once per occurrence.
    Text with fewer than ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def compute_fingerprints(
    documents: DataFrame,
    shingle_words: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of the full text for each row. Null text is treated as empty."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(data, shingle_words)
                for data in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    texts = select_id_and_text(documents, key, text)
    return map_text_batches(
        texts,
        fingerprint_batches,
        StructType([texts.schema["doc_id"]]).add("fingerprint", LongType()),
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = 512
) -> DataFrame:
    """Add ``component_id``, the smallest ID in the connected component, to rows of ``doc_id`` and ``fingerprint``.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, with no false negatives.
    Fingerprints are deduplicated before the search. The input is scanned twice, so it should be materialized.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find fingerprints that differ in 0 to {MAX_DISTANCE} bits"
        )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    bucket_entries = distinct.select("fingerprint").mapInArrow(
        _emit_bucket_entries, "bucket long, id long"
    )
    cell_members = build_comparison_cells(
        bucket_entries.withColumn("clique", F.lit(NO_CLIQUE)), tile_rows
    )
    is_high = ~F.col("is_low") | (F.col("low_tile") == F.col("high_tile"))
    cells = cell_members.groupBy(*CELL_KEYS).agg(
        F.collect_list(F.when(F.col("is_low"), F.col("id"))).alias("low"),
        F.collect_list(F.when(is_high, F.col("id"))).alias("high"),
    )
    edges = cells.select("low", "high").mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance),
        "node long, root long",
    )

    # Use sort-merge joins: both sides grow with the corpus, and a hash table takes many times their on-disk size.
    components = (
        connected_components(edges, "node", "root")
        .withColumnRenamed("node", "fingerprint")
        .hint("merge")
    )
    with_component = distinct.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    component_ids = with_component.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = join_skewed(
        with_component, component_ids.hint("merge"), ["component"]
    ).select("fingerprint", "component_id")
    return join_skewed(fingerprints, assignments.hint("merge"), ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _emit_bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, bucket_keys = compute_lsh_keys(fingerprints)
        yield pa.record_batch({"bucket": bucket_keys, "id": fingerprints[row_indices]})


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare the low and high sides of each cell, and emit only the edges needed to connect matching fingerprints."""
    for batch in batches:
        low = batch["low"].flatten().to_numpy()
        high = batch["high"].flatten().to_numpy()
        cell_indices = lengths_to_parent_indices(get_list_lengths(batch["low"]))
        high_sizes = get_list_lengths(batch["high"])
        high_offsets = lengths_to_offsets(high_sizes)
        for start in range(0, len(low), _ROWS_PER_STEP):
            chunk_cells = cell_indices[start : start + _ROWS_PER_STEP]
            left = np.repeat(
                low[start : start + _ROWS_PER_STEP], high_sizes[chunk_cells]
            )
            right = high[
                concat_ranges(high_offsets[chunk_cells], high_sizes[chunk_cells])
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            nodes, roots = find_local_roots(left[is_match], right[is_match])
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` (smallest ID in its group).

    Null, empty and whitespace-only texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. A row with a null key can connect other rows but never supplies the ``component_id``. Extra columns are
    ignored. Texts are never truncated, and empty input yields an empty result.
    """
    return cluster_fingerprints(
        materialize(compute_fingerprints(documents, shingle_words, key, text)),
        max_distance,
    )
