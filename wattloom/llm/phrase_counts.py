"""Exact counts of all short phrases (n-grams) in a corpus, enumerated per shard by an FM-index and aggregated in Spark.

Most phrases occur only once, but a shard cannot tell which ones locally, so every count must be shuffled. To reduce
shuffle cost, a shard emits a single compressed row per hash bucket, and buckets are sized to be aggregated by one task.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import to_list_array, map_text_batches
from wattloom.llm.fm_index import SEPARATOR, FmIndex, stable_argsort

# Characters that end a text segment. Phrases never span a delimiter.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

_BOUNDARY_TOKEN = "."
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (string.ascii_lowercase + _BOUNDARY_TOKEN * len(PHRASE_DELIMITERS)).encode(),
)

_TEXT_BYTES_PER_BUCKET = 4 << 20
_PHRASES_PER_MERGE = 1 << 20
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def count_phrases(
    texts: DataFrame, max_words: int, min_count: int, shard_words: int = 1 << 20
) -> DataFrame:
    """Count phrases of up to ``max_words`` words per language, keeping those that occur at least ``min_count`` times.

    ``texts`` needs non-null ``lang`` and ``text`` columns; the result has ``lang``, ``phrase`` and ``count``. ASCII
    letters are lowercased, words are split on spaces and tabs, and a phrase's words are joined by a single space.
    Overlapping occurrences are all counted. The count for the empty phrase is the total word count. ``shard_words``
    caps the shard size, which limits the size of each task's index without affecting the result.
    """
    n_buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _TEXT_BYTES_PER_BUCKET + 1

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                tokens = _tokenize(batch["text"].filter(pc.equal(batch["lang"], lang)))
                for shard, sign in _iter_overlapping_shards(
                    tokens, shard_words, max_words - 1
                ):
                    phrases, hashes, counts = _count_shard_phrases(shard, max_words)
                    yield _serialize_bucket_counts(
                        lang,
                        phrases,
                        (hashes % np.uint64(n_buckets)).astype(np.int64),
                        sign * counts,
                    )

    def aggregate_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        frequent = _merge_bucket_counts(batches).filter(
            pc.field("count") >= max(min_count, 1)
        )
        yield from frequent.add_column(
            0, "lang", pa.repeat(key[0], len(frequent))
        ).to_batches()

    partial_counts = map_text_batches(
        texts,
        compute_partial_counts,
        "lang string, bucket long, phrases binary, counts binary",
    )
    return partial_counts.groupBy("lang", "bucket").applyInArrow(
        aggregate_bucket, "lang string, phrase string, count long"
    )


def _tokenize(texts: pa.Array) -> pa.Array:
    """Split texts into normalized words, with a boundary token at each delimiter and between texts."""
    boundary = _BOUNDARY_TOKEN.encode()
    normalized = (
        boundary.join(texts.cast(pa.binary()).to_pylist())
        .translate(_NORMALIZATION_TABLE)
        .replace(boundary, b" %s " % boundary)
    )
    tokens = pc.ascii_split_whitespace(
        pa.array([normalized], pa.large_binary()).cast(pa.large_string())
    ).flatten()
    return tokens.filter(pc.not_equal(tokens, ""))


def _iter_overlapping_shards(
    tokens: pa.Array, shard_size: int, overlap: int
) -> Iterator[tuple[pa.Array, int]]:
    """Yield overlapping shards with sign 1, and each overlap with sign -1 to cancel its double-counted phrases."""
    for start in range(0, len(tokens), shard_size):
        yield tokens[start : start + shard_size + overlap], 1
        if start:
            yield tokens[start : start + overlap], -1


def _count_shard_phrases(
    tokens: pa.Array, max_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a shard's distinct phrases, their hashes (stable across shards) and their counts."""
    # Prepend the boundary token so that dictionary encoding assigns it the SEPARATOR id.
    encoded = pa.concat_arrays(
        [pa.array([_BOUNDARY_TOKEN], tokens.type), tokens]
    ).dictionary_encode()
    vocabulary = encoded.dictionary
    ids = encoded.indices.to_numpy()
    word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )

    phrases = [pa.array([""], tokens.type)]
    hashes = [np.zeros(1, np.uint64)]
    counts = [[np.sum(ids != SEPARATOR)]]
    for ngrams in FmIndex(ids, max_words).all_grams():
        words = (vocabulary.take(word_ids) for word_ids in ngrams.words.T)
        phrases.append(pc.binary_join_element_wise(*words, pa.scalar(" ", tokens.type)))
        ngram_hashes = np.zeros(len(ngrams.counts), np.uint64)
        for word_ids in ngrams.words.T:
            ngram_hashes = (ngram_hashes + word_hashes[word_ids]) * _HASH_FACTOR
        hashes.append(ngram_hashes >> np.uint64(24))
        counts.append(ngrams.counts)
    return pa.concat_arrays(phrases), np.concatenate(hashes), np.concatenate(counts)


def _serialize_bucket_counts(
    lang: pa.Scalar, phrases: pa.Array, buckets: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Serialize each bucket as one compressed row of newline-delimited phrases and 32-bit integer counts."""
    order = stable_argsort(buckets)
    bucket_ids, bucket_sizes = np.unique(buckets[order], return_counts=True)
    joined_phrases = pc.binary_join(
        to_list_array(phrases.take(order), bucket_sizes).cast(
            pa.large_list(phrases.type)
        ),
        pa.scalar("\n", phrases.type),
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(bucket_ids)),
            "bucket": bucket_ids,
            "phrases": [compress(text.as_buffer()) for text in joined_phrases],
            "counts": list(
                map(
                    compress,
                    np.split(counts[order].astype("<i4"), np.cumsum(bucket_sizes)[:-1]),
                )
            ),
        }
    )


def _merge_bucket_counts(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Sum ``count`` by ``phrase``, aggregating incrementally so that phrases common to many shards don't accumulate."""
    decompress = zstandard.ZstdDecompressor().decompress

    def sum_by_phrase(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by("phrase", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"})

    tables, merge_threshold = [], _PHRASES_PER_MERGE
    for batch in batches:
        if sum(map(len, tables)) > merge_threshold:
            tables = [sum_by_phrase(tables)]
            merge_threshold = len(tables[0]) + _PHRASES_PER_MERGE
        joined_phrases = pa.array(
            [b"\n".join(map(decompress, batch["phrases"].to_pylist()))]
        ).cast(pa.string())
        counts = np.frombuffer(
            b"".join(map(decompress, batch["counts"].to_pylist())), "<i4"
        )
        tables.append(
            pa.table(
                {
                    "phrase": pc.split_pattern(joined_phrases, "\n").flatten(),
                    "count": counts.astype(np.int64),
                }
            )
        )
    return sum_by_phrase(tables)
