import zlib
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, add_conflicting_columns
from tests.support import (
    assert_same_rows,
    create_df,
    list_partition_folders,
    get_physical_plan,
)
from wattloom.llm.queries import shard_manifest
from wattloom.llm.sharding import (
    SplitTarget,
    _build_sort_key,
    find_splitters,
    shard_by_bytes,
    write_shards,
)
from wattloom.llm.tables import read_corpus_table


def validate_and_get_shard_sizes(rows, n_shards: int) -> list[int]:
    """Check that each shard's slots are contiguous, then return the shard sizes in bytes."""
    shards = [[row for row in rows if row.shard == shard] for shard in range(n_shards)]
    assert sum(map(len, shards)) == len(rows)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    return [sum(row.size for row in shard) for shard in shards]


def test_splitters_are_exact_with_zero_tolerance(spark):
    sizes_df = spark.range(1000).selectExpr("id * id as key", "1L as size")
    splitters = find_splitters(sizes_df, [SplitTarget(0.25, 0), SplitTarget(0.9, 0)])
    assert [splitter.rows_below for splitter in splitters] == [250, 900]
    assert [
        sizes_df.filter(F.col("key") < splitter.key).count() for splitter in splitters
    ] == [250, 900]


def test_shards_are_balanced_with_heavily_duplicated_text(spark):
    text_col = F.when(F.col("id") % 3 == 0, "a copy " * 9).otherwise(
        F.repeat(F.col("id").cast("string"), F.col("id") % 20)
    )
    corpus_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), text_col.alias("text")
    )
    rows = shard_by_bytes(corpus_df, 7, tolerance=0.001).collect()
    sizes = validate_and_get_shard_sizes(rows, 7)
    assert all(abs(size * 7 / sum(sizes) - 1) <= 0.001 for size in sizes)
    assert_same_rows(shard_by_bytes(corpus_df.repartition(5), 7, tolerance=0.001), rows)


@pytest.mark.parametrize("hot_id", ["7", "null"])
def test_shards_are_balanced_with_heavily_duplicated_row(spark, hot_id):
    columns = [
        f"if(id % 3 = 0, {hot_id}, id) as doc_id",
        "if(id % 3 = 0, 'one row', string(id)) as text",
    ]
    corpus_df = spark.range(30_000).selectExpr(*columns)
    rows = shard_by_bytes(corpus_df, 7, tolerance=0.001).collect()
    sizes = validate_and_get_shard_sizes(rows, 7)
    assert all(abs(size * 7 / sum(sizes) - 1) <= 0.001 for size in sizes)
    assert_same_rows(corpus_df, [(row.doc_id, row.text) for row in rows])


def test_small_duplicate_groups_stay_in_one_shard(spark):
    texts = [f"text {i % 300}" for i in range(900)] + ["long " * 20]
    sharded_df = shard_by_bytes(documents(spark, texts), 8)
    assert sharded_df.select("text", "shard").distinct().count() == 301


@pytest.mark.parametrize("n_shards", [1, 3, 20])
def test_assigns_slot_to_every_edge_case_row(spark, n_shards):
    rows = [
        (1, None),
        (2, ""),
        (None, "æ😀"),
        (4, "x" * 2_000_000),
        (5, "twice"),
        (5, "twice"),
    ]
    corpus_df = add_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows),
        "sort_key key_range key shard SIZE",
    )
    sharded_rows = shard_by_bytes(corpus_df, n_shards).collect()
    assert (
        sum(validate_and_get_shard_sizes(sharded_rows, n_shards))
        == 1 + 1 + 7 + 2_000_001 + 6 + 6
    )
    assert {(row.sort_key, row.key_range, row.key) for row in sharded_rows} == {
        ("clash",) * 3
    }
    assert shard_by_bytes(corpus_df.limit(0), n_shards).collect() == []


def test_write_shards_partitions_output_by_shard(spark, out_dir):
    sharded_df = shard_by_bytes(documents(spark, map(str, range(100))), 2)
    write_shards(sharded_df, out_dir)
    assert list_partition_folders(out_dir) == ["shard=0", "shard=1"]
    assert_same_rows(spark.read.parquet(out_dir).select(sharded_df.columns), sharded_df)


def test_manifest_covers_all_documents_with_one_shuffle_and_no_python_udfs(
    spark, sample_dir
):
    manifest_df = shard_manifest(spark, sample_dir)
    assert get_physical_plan(manifest_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(manifest_df)
    encoded_texts = {
        row.doc_id: row.text.encode()
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    }
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded_texts.items()
    ]
    assert_same_rows(manifest_df.drop("shard", "slot"), expected)
    sizes = validate_and_get_shard_sizes(manifest_df.collect(), 8)
    assert all(
        abs(size - sum(sizes) / 8) <= max(map(len, encoded_texts.values()))
        for size in sizes
    )


def test_shards_are_balanced_ranges_of_global_sort(spark, sample_dir):
    corpus_df = read_corpus_table(spark, sample_dir, "documents")
    keyed_df = corpus_df.select(
        _build_sort_key(F.col("text"), F.col("doc_id")),
        "doc_id",
        F.octet_length("text") + 1,
    )
    _, expected_ids, sizes = zip(*sorted(keyed_df.collect()))
    shards, _, actual_ids = zip(
        *sorted(
            shard_manifest(spark, sample_dir)
            .select("shard", "slot", "doc_id")
            .collect()
        )
    )
    assert actual_ids == expected_ids
    byte_offsets = [0, *accumulate(sizes)]
    assert all(
        abs(byte_offsets[shards.index(shard)] - shard * sum(sizes) / 8) <= max(sizes)
        for shard in range(8)
    )
