"""Tests for the size of the Arrow text batches that a Python task holds in memory."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_sorted_rows
from wattloom.llm.batches import MAX_BATCH_BYTES_KEY, map_text_batches, make_text_udf
from wattloom.llm.queries import embedding_duplicates, embedding_neighbours
from wattloom.session import temporary_settings

MEGABYTE = 1 << 20


@pytest.fixture
def texts(spark):
    """20 MB of text in a single partition, with the session's batch size config unset."""
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    return spark.range(2000, numPartitions=1).select(
        F.lpad("id", 10_000, "x").alias("text")
    )


def get_slice_sizes(df) -> list:
    """Return the text size of each slice and the buffer size of its source Arrow batch, both in bytes."""

    def measure_batches(batches):
        for batch in batches:
            text_bytes = pc.sum(pc.binary_length(batch["text"])).as_py()
            buffer_bytes = batch.get_total_buffer_size()
            yield pa.record_batch({"own": [text_bytes], "arrived": [buffer_bytes]})

    return map_text_batches(df, measure_batches, "own long, arrived long").collect()


def test_map_text_batches_processes_all_text_in_small_batches(texts):
    slices = get_slice_sizes(texts)
    assert sum(row.own for row in slices) == 20_000_000
    assert max(row.arrived for row in slices) < 4 * MEGABYTE


def test_text_udf_receives_small_batches(texts):
    buffer_size_udf = make_text_udf(
        lambda values: pa.repeat(values.get_total_buffer_size(), len(values)), "long"
    )
    assert texts.agg(F.max(buffer_size_udf(F.col("text")))).first()[0] < 4 * MEGABYTE


def test_configured_batch_size_is_respected_and_batches_are_sliced(spark, texts):
    with temporary_settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        slices = get_slice_sizes(texts)
    assert min(row.arrived for row in slices) >= 20_000_000
    assert max(row.own for row in slices) < 5 * MEGABYTE


def test_text_larger_than_batch_size_is_not_split(texts):
    long_texts = texts.limit(2).select(F.repeat("text", 900).alias("text"))
    assert [row.own for row in get_slice_sizes(long_texts)] == [9_000_000] * 2


@pytest.mark.parametrize("search", [embedding_duplicates, embedding_neighbours])
def test_vector_search_is_independent_of_session_batch_size(spark, tiny_dir, search):
    expected = to_sorted_rows(search(spark, tiny_dir))
    with temporary_settings(spark, {MAX_BATCH_BYTES_KEY: "1k"}):
        assert_same_rows(search(spark, tiny_dir), expected)
