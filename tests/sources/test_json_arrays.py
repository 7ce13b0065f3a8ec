"""Tests for reading JSON arrays in byte ranges, checked against Python's parser. All malformed files are synthetic."""

import json
import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at
from wattloom.errors import DataQualityError
from wattloom.session import temporary_settings
from wattloom.sources import json_arrays
from wattloom.sources.json_arrays import read_json_array_records
from wattloom.sources.landing import read_landed_records, read_json_records
from wattloom.sources.listing import list_files

VALID_JSON_ARRAYS = [
    "[]",
    " [ ]\n",
    "[1]",
    '[",",",",","]',
    '["\\\\",",\\"",[[",",1],2],{"]":",","}":[3,4]},null]\r\n',
]
INVALID_JSON_ARRAYS = [
    "[1,2] x",
    "[1,2],",
    "[1,2],[3]",
    "[1,2][3,4]",
    "[1,,2]",
    "[1,2,]",
    "[,1]",
    "[1,2",
    '["a,1]',
    ",",
    " ",
    "7",
]
INVALID_JSON_ARRAYS += [
    '{"a":1,"b":2}',
    "[1,2}",
    "[1,2,3 4,5,6]",
    "[1,[2,3},4]",
    "\N{BYTE ORDER MARK}[1,2]",
    '["\\,"]',
    "[1,NaN]",
]


def generate_json_value(rng: random.Random, depth: int = 0):
    text = "".join(rng.choices('\\",[]{} é😀\n', k=rng.randrange(6)))
    nested = [
        generate_json_value(rng, depth + 1) for _ in range(rng.randrange(4 - depth))
    ]
    return rng.choice([text, rng.randrange(100), None, nested, {text: nested, "n": 1}])


def generate_json_texts(count: int) -> list[str]:
    rng = random.Random(5)
    arrays = (
        [generate_json_value(rng) for _ in range(rng.randrange(12))]
        for _ in range(count)
    )
    texts = [
        json.dumps(array, ensure_ascii=False, indent=rng.choice([None, 1]))
        for array in arrays
    ]
    return texts + [
        text[: (drop_index := rng.randrange(len(text)))] + text[drop_index + 1 :]
        for text in texts
    ]


def write_json_files(folder: Path, texts: list[str]) -> dict[str, list | None]:
    """Write each text to a file and return its elements as parsed by Python, keyed by file name.

    Files that are not valid JSON arrays map to None, and empty arrays are omitted.
    """

    def reject_constant(name: str):
        raise ValueError(name)

    expected = {}
    for i, text in enumerate(texts):
        (folder / f"{i} [é].json").write_text(text, "utf-8", newline="")
        try:
            value = json.loads(text, parse_constant=reject_constant)
        except ValueError:
            value = None
        expected[f"{i} [é].json"] = value if isinstance(value, list) else None
    return {name: elements for name, elements in expected.items() if elements != []}


def group_elements_by_file(records_df) -> dict[str, list | None]:
    elements_by_file = {}
    for path, record_no, text in sorted(
        records_df.select("path", "record_no", F.to_json("record")).collect()
    ):
        elements = elements_by_file.setdefault(
            Path(path).name, [] if record_no else None
        )
        if record_no:
            elements.append(json.loads(text))
            assert len(elements) == record_no
    return elements_by_file


@pytest.mark.parametrize("fragments_per_chunk", [1, 4, 1000])
def test_parsing_and_validation_are_independent_of_chunk_boundaries(
    spark, tmp_path, fragments_per_chunk
):
    expected = write_json_files(
        tmp_path, [*VALID_JSON_ARRAYS, *INVALID_JSON_ARRAYS, *generate_json_texts(40)]
    )
    with temporary_settings(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(fragments_per_chunk)},
    ):
        assert (
            group_elements_by_file(
                read_json_array_records(spark, [str(tmp_path)], chunk_bytes=1)
            )
            == expected
        )


def test_byte_ranges_can_start_at_any_offset(spark, tmp_path):
    expected = write_json_files(
        tmp_path,
        [
            VALID_JSON_ARRAYS[-1],
            json.dumps(["x" * 40, "😀,😀," * 5], ensure_ascii=False),
            "[1,2,3,4,5,6] x",
        ],
    )
    original_materialize = json_arrays.materialize
    materialized_dfs = []

    def materialize_with_tiny_splits(df):
        # Only the first step reads the input files. Splitting scratch tables this finely would take thousands of tasks.
        with temporary_settings(
            spark,
            {} if materialized_dfs else {"spark.sql.files.maxPartitionBytes": "7"},
        ):
            materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    with mock.patch.object(json_arrays, "materialize", materialize_with_tiny_splits):
        assert (
            group_elements_by_file(read_json_array_records(spark, [str(tmp_path)]))
            == expected
        )
    assert materialized_dfs[0].count() > 15


def test_small_large_and_empty_files_in_one_batch_are_parsed_consistently(
    spark, tmp_path
):
    expected = write_json_files(
        tmp_path,
        ["", *VALID_JSON_ARRAYS, *INVALID_JSON_ARRAYS, *generate_json_texts(5)],
    )
    records_df = read_landed_records(
        list_files(spark, str(tmp_path)), whole_file_bytes=8
    )
    assert (
        group_elements_by_file(records_df.filter("arrived_at is not null")) == expected
    )


def test_large_file_is_read_in_parallel_and_trailing_text_is_rejected(spark, tmp_path):
    path, n_records = tmp_path / "dump.json", 200_000
    record_template = (
        '{"id": %d, "ts": "2021-03-14T02:30:00.5", "note": "a, [b] and \\"c\\""}'
    )
    path.write_text(f"[{','.join(record_template % i for i in range(n_records))}]")
    materialized_dfs = []

    def materialize_and_capture(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    original_materialize = json_arrays.materialize
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        with mock.patch.object(json_arrays, "materialize", materialize_and_capture):
            samples_df = read_json_records(
                spark,
                str(path),
                "id long, ts timestamp_ntz, note string",
                origin="origin",
            )
        counts_df = samples_df.groupBy(
            F.col("origin.record_no") - F.col("id"), "ts", "note"
        ).count()
        assert_same_rows(
            counts_df, [(1, at("2021-03-14 02:30:00.5"), 'a, [b] and "c"', n_records)]
        )
        n_ranges, max_chunk_bytes = (
            materialized_dfs[0]
            .agg(F.count_distinct("range_start"), F.max("n_bytes"))
            .first()
        )
        assert n_ranges >= 7 and max_chunk_bytes < 1.5 * json_arrays.CHUNK_BYTES

        with path.open("a") as file:
            file.write(" and more")
        with pytest.raises(DataQualityError, match="dump.json"):
            read_json_records(spark, str(path), "id long")


def test_rejects_file_with_record_exceeding_size_limit(spark, tmp_path):
    write_json_files(tmp_path, [json.dumps([1, list(range(100))])])
    with mock.patch.object(json_arrays, "MAX_RECORD_BYTES", 100):
        assert list(
            group_elements_by_file(
                read_json_array_records(spark, [str(tmp_path)])
            ).values()
        ) == [None]
