"""Parallel reader for arbitrarily large files that each contain a single JSON array.

Spark's text source splits a file into byte ranges, each starting at a comma. On its own, a range cannot determine that
comma's nesting depth or whether it is inside a string. Each chunk of a range therefore gets statistics for both string
states, and a prefix scan resolves which one applies. This locates the top-level commas. Elements between a chunk's
first and last top-level comma are parsed in place, and only elements that span chunks are reassembled.

A file is valid if and only if all its segments are, so validation matches a sequential parse of the whole file.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattloom.functions.json_values import allow_duplicate_json_keys, parse_array
from wattloom.operators.joins import join_skewed
from wattloom.session import temporary_settings
from wattloom.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20

# Spark's maximum value size. It also stops a missing bracket from turning the rest of a file into one record.
MAX_RECORD_BYTES = 128 << 20

# The default Parquet batch sizes (100 rows on write, 4,096 on read) are too large for rows of 1 MB each.
_FEW_CHUNKS_AT_ONCE = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "4",
}

_QUOTE, _COMMA, _OPENING, _CLOSING = range(1, 5)
_MARKS = {
    '"': _QUOTE,
    ",": _COMMA,
    "[": _OPENING,
    "{": _OPENING,
    "]": _CLOSING,
    "}": _CLOSING,
}
_MARK_OF_BYTE = bytes(_MARKS.get(chr(byte), 0) for byte in range(256))

# A chunk's net change in nesting depth, plus the relative depth, count and offsets of its shallowest commas.
_READING = pa.struct(
    dict.fromkeys(
        ["rise", "comma_depth", "n_commas", "first_comma", "last_comma"], pa.int64()
    )
)
_CHUNK = ["file", "range_start", "chunk_no"]
_SUMMARY = pa.schema(
    dict.fromkeys([*_CHUNK, "n_bytes", "n_quotes"], pa.int64())
    | {"content": pa.binary(), "outside_text": _READING, "inside_text": _READING}
)


def read_json_array_records(
    spark: SparkSession, paths: Sequence[str], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read UTF-8 files or folders into one row per array element: ``path``, 1-based ``record_no``, variant ``record``.

    A file that is not exactly one valid array yields a single row with ``record_no`` 0 and no records. Each task keeps
    only a few chunks in memory, each the size of ``chunk_bytes`` or of one record. Spark skips zero-byte files.
    """
    allow_duplicate_json_keys(spark)
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True).select(
        file_id, "path", "length"
    )
    fragments = spark.read.text(
        list(paths), lineSep=",", recursiveFileLookup=True
    ).select(
        file_id,
        F.col("_metadata.file_block_start").alias("range_start"),
        F.col("value").cast("binary"),
    )
    chunks = fragments.mapInArrow(
        lambda batches: _build_chunks_with_stats(batches, chunk_bytes),
        from_arrow_schema(_SUMMARY),
    )
    with temporary_settings(spark, _FEW_CHUNKS_AT_ONCE):
        chunks = materialize(chunks)

    segments = materialize(
        _plan_chunk_splits(_resolve_chunk_states(chunks.drop("content")), files)
    )
    parsed = _assemble_array_texts(chunks, segments).withColumn(
        "records", parse_array(F.col("text"))
    )
    checked = parsed.withColumn(
        "is_valid",
        F.expr("(size(records) > 0 or size(records) = 0 and n_commas = 0) is true"),
    )
    elements = checked.select(
        "file",
        "index",
        "is_valid",
        F.posexplode_outer("records").alias("place", "record"),
    )
    with temporary_settings(spark, _FEW_CHUNKS_AT_ONCE):
        elements = materialize(
            elements.selectExpr(
                "file", "is_valid", "index + place + 1 as record_no", "record"
            )
        )

    file_status = elements.groupBy("file").agg(F.bool_and("is_valid").alias("is_array"))
    file_status = materialize(files.join(file_status, "file", "left"))
    records = join_skewed(
        elements.where("record_no is not null"), file_status.where("is_array"), ["file"]
    )
    malformed = file_status.where("is_array is not true").selectExpr(
        "path", "0L as record_no"
    )
    return records.select("path", "record_no", "record").unionByName(
        malformed, allowMissingColumns=True
    )


def _build_chunks_with_stats(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine each range's fragments into chunks with statistics. Concatenated in order, they reproduce the file."""
    for (file_id, range_start), fragments in groupby(
        _join_range_fragments(batches), itemgetter(0)
    ):
        for chunk_no, content in enumerate(
            _coalesce_fragments(map(itemgetter(1), fragments), chunk_bytes)
        ):
            if (range_start, chunk_no) != (0, 0):
                content = b"," + content
            chunk_key = {
                "file": file_id,
                "range_start": range_start,
                "chunk_no": chunk_no,
            }
            yield pa.RecordBatch.from_pylist(
                [{**chunk_key, "content": content, **_compute_chunk_stats(content)}],
                _SUMMARY,
            )


def _join_range_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Concatenate each batch's fragments by byte range, restoring the comma delimiters."""
    for batch in batches:
        file_ids = batch["file"].to_numpy()
        starts = batch["range_start"].to_numpy()
        boundaries = (
            np.flatnonzero(
                (file_ids[1:] != file_ids[:-1]) | (starts[1:] != starts[:-1])
            )
            + 1
        )
        for first, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            joined = pc.binary_join(
                pa.ListArray.from_arrays([first, end], batch["value"]), b","
            )
            yield (int(file_ids[first]), int(starts[first])), joined[0].as_py()


def _coalesce_fragments(
    fragments: Iterator[bytes], chunk_bytes: int
) -> Iterator[bytes]:
    buffer, size = [], 0
    for fragment in fragments:
        buffer.append(fragment)
        size += len(fragment) + 1
        if size >= chunk_bytes:
            yield b",".join(buffer)
            buffer, size = [], 0
    if buffer:
        yield b",".join(buffer)


def _compute_chunk_stats(content: bytes) -> dict:
    """Compute a chunk's statistics for both possible start states: outside and inside a JSON string.

    Escape sequences contain no commas, so a chunk never starts inside one and escaped quotes can be masked per chunk.
    """
    masked = content.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    tokens = np.frombuffer(masked.translate(_MARK_OF_BYTE), np.uint8)
    offsets = np.flatnonzero(tokens)
    tokens = tokens[offsets]
    quote_parity = np.logical_xor.accumulate(tokens == _QUOTE)

    def compute_depth_stats(is_structural: np.ndarray) -> dict:
        depth_deltas = is_structural * (
            (tokens == _OPENING).astype(np.int64) - (tokens == _CLOSING)
        )
        is_comma = is_structural & (tokens == _COMMA)
        depths = np.cumsum(depth_deltas)[is_comma]
        min_depth = depths.min(initial=np.iinfo(np.int32).max)
        comma_offsets = offsets[is_comma][depths == min_depth].tolist()
        bounds = {
            "first_comma": min(comma_offsets, default=0),
            "last_comma": max(comma_offsets, default=0),
        }
        return {
            "rise": int(depth_deltas.sum()),
            "comma_depth": int(min_depth),
            "n_commas": len(comma_offsets),
            **bounds,
        }

    counts = {"n_bytes": len(content), "n_quotes": int(np.sum(tokens == _QUOTE))}
    return {
        **counts,
        "outside_text": compute_depth_stats(~quote_parity),
        "inside_text": compute_depth_stats(quote_parity),
    }


def _resolve_chunk_states(chunk_stats: DataFrame) -> DataFrame:
    """Add each chunk's resolved stats (``reading``), top-level comma count (``n_cuts``) and first element ``index``.

    The input has one narrow row per chunk, or about a million rows for a 1 TB file.
    """
    window = (
        Window.partitionBy("file")
        .orderBy("range_start", "chunk_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def prefix_sum(name: str) -> Column:
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    depth_stats = F.when(
        prefix_sum("n_quotes") % 2 == 0, F.col("outside_text")
    ).otherwise(F.col("inside_text"))
    return (
        chunk_stats.withColumn("reading", depth_stats)
        .withColumn(
            "comma_depth", prefix_sum("reading.rise") + F.col("reading.comma_depth")
        )
        .withColumn("n_cuts", F.expr("if(comma_depth = 1, reading.n_commas, 0)"))
        .withColumn("index", prefix_sum("n_cuts"))
    )


def _plan_chunk_splits(chunk_states: DataFrame, files: DataFrame) -> DataFrame:
    """Plan each chunk's segments: before, between (``is_inner``) and after its first and last top-level commas.

    Files with unbalanced brackets or quotes, or with trailing content after the array, produce no segments.
    """
    totals = chunk_states.groupBy("file").agg(
        F.sum("n_bytes").alias("length"),
        F.sum("n_cuts").alias("n_commas"),
        F.expr(
            "sum(n_quotes) % 2 = 0 and sum(reading.rise) = 0 and min(comma_depth) > 0"
        ).alias("closes"),
    )
    # The text source drops a byte order mark and a trailing comma. Joining on length detects both.
    candidate_files = (
        totals.where("closes")
        .join(files, ["file", "length"])
        .select("file", "n_commas")
    )
    split_expr = """stack(3,
        true, index, 0L, if(n_cuts = 0, n_bytes, reading.first_comma), false,
        n_cuts > 1, index + 1, reading.first_comma + 1, reading.last_comma, true,
        n_cuts > 0, index + n_cuts, reading.last_comma + 1, n_bytes, false
    ) as (is_there, index, start, stop, is_inner)"""
    segments = (
        chunk_states.join(candidate_files, "file")
        .selectExpr(*_CHUNK, "n_commas", split_expr)
        .where("is_there")
    )

    record_bytes = F.sum(F.expr("if(is_inner, 0, stop - start)")).over(
        Window.partitionBy("file", "index")
    )
    largest_record_bytes = F.max("longest").over(Window.partitionBy("file"))
    with_sizes = segments.withColumn("longest", record_bytes).withColumn(
        "longest", largest_record_bytes
    )
    return with_sizes.where(F.col("longest") <= MAX_RECORD_BYTES).drop(
        "is_there", "longest"
    )


def _assemble_array_texts(chunks: DataFrame, segments: DataFrame) -> DataFrame:
    """Build JSON arrays (``text``) of complete elements starting at ``index``, reusing the file's outer brackets."""
    text = F.expr("string(substring(content, int(start) + 1, int(stop - start)))")
    sliced = chunks.join(segments, _CHUNK).withColumn("text", text)
    sorted_texts = F.sort_array(
        F.collect_list(F.struct("range_start", "chunk_no", "text"))
    )["text"]
    reassembled = (
        sliced.where("not is_inner")
        .groupBy("file", "index", "n_commas")
        .agg(F.array_join(sorted_texts, ""))
    )
    texts = (
        sliced.where("is_inner")
        .select("file", "index", "n_commas", "text")
        .union(reassembled)
    )
    return texts.withColumn(
        "text",
        F.expr("concat(if(index = 0, '', '['), text, if(index = n_commas, '', ']'))"),
    )
