"""Helpers for building small input tables and comparing results."""

import csv
import itertools
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.session import build_session
from wattloom.sources.dataset import Dataset
from wattloom.sources.tables import SCHEMAS

at = datetime.fromisoformat
on = date.fromisoformat


def folder_of(scale_factor: str) -> Path:
    """Return the directory of the input tables for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


def start_test_session() -> SparkSession:
    """Start a local session in a time zone that is neither UTC nor Danish, to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny queries, for which quick compilation matters more than fast code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("wattloom-tests", "local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def append_input_rows(
    data_dir: str, table: str, rows: Iterable[dict] | pa.Table, **defaults
) -> None:
    """Append one file to an input table. Omitted columns use ``defaults`` or null; timestamps may be ISO strings."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        rows = pa.Table.from_pylist(
            [_cast_row({**defaults, **row}, schema) for row in rows], schema
        )
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:04}.parquet"
    pq.write_table(rows, path)
    # Streaming file sources process files in modification time order.
    os.utime(path, (1_600_000_000 + part_number,) * 2)


def _cast_row(row: dict, schema: pa.Schema) -> dict:
    parsers = {pa.timestamp("us"): at, pa.date32(): on}
    return {
        name: (
            parsers.get(schema.field(name).type, str)(value)
            if isinstance(value, str)
            else value
        )
        for name, value in row.items()
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """The rows of a result as tuples, in an order that rounding noise does not disturb."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple):
        non_float_key = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return non_float_key, [
            float(f"{value:.6g}") for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Compare two results as multisets of rows. Only doubles use ``tolerance``, as they vary with summation order."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:3]} {expected[:3]}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert all(
                _is_close(*pair, tolerance)
                for pair in zip(actual_row, expected_row, strict=True)
            ), f"{actual_row} != {expected_row}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Check column names, types and rows against DuckDB, and return the number of rows."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    return actual.num_rows


def list_data_files(folder: str) -> dict[str, int]:
    """Map the relative path of each non-hidden file under a directory to its modification time."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    mtimes = {path.relative_to(folder): path.stat().st_mtime_ns for path in files}
    return {
        str(path): mtime
        for path, mtime in mtimes.items()
        if not any(part[0] in "._" for part in path.parts)
    }


def list_partition_folders(folder: str) -> list[str]:
    """List the partition directories of a dataset that contain data files."""
    return sorted({str(Path(name).parent) for name in list_data_files(folder)})


def get_current_version_path(snapshot_path: str) -> str:
    """Resolve the directory of a snapshot's current version from ``_CURRENT``, as an external reader would."""
    return f"{snapshot_path}/{json.loads(Path(snapshot_path, '_CURRENT').read_text())['folder']}"


@contextmanager
def rows_written(folder: str) -> Iterator[list[int]]:
    """Record the row count of each Parquet file written under a directory, including staged and replaced files."""
    original = Dataset._write
    seen_files = set(Path(folder).rglob("*.parquet"))
    counts = []

    def write_and_count(*args, **kwargs) -> None:
        original(*args, **kwargs)
        new_files = set(Path(folder).rglob("*.parquet")) - seen_files
        counts.extend(pq.read_metadata(path).num_rows for path in new_files)
        seen_files.update(new_files)

    with mock.patch.object(Dataset, "_write", write_and_count):
        yield counts


def read_csv_records(folder: str) -> list[dict]:
    """Read the records of a CSV export in file order, using the standard library's CSV reader."""
    records = []
    for name in sorted(list_data_files(folder)):
        with open(Path(folder) / name, encoding="utf-8", newline="") as file:
            records += csv.DictReader(file, delimiter=";")
    return records


def read_json_records(folder: str) -> list[dict]:
    """Read the records of landed JSON Lines files in file order."""
    contents = (
        Path(folder, name).read_text("utf-8")
        for name in sorted(list_data_files(folder))
    )
    return [json.loads(line) for text in contents for line in text.split("\n") if line]


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to a list of values and return the results in order."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(function(df["value"])).toArrow().column(0).to_pylist()


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples. Timestamps and dates may be ISO strings."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    typed_rows = [
        _cast_row(dict(zip(spark_schema.names, row, strict=True)), arrow_schema)
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(typed_rows, arrow_schema), spark_schema
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame. This is the final plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_scanned() -> Iterator[list[int]]:
    """Record how many rows the Parquet scan decodes for each ``Dataset.read_same_hours`` call in the block."""
    original, counts = Dataset.read_same_hours, []

    def read_and_count(dataset: Dataset, rows: DataFrame) -> DataFrame:
        stored_df = original(dataset, rows)
        stored_df.toArrow()
        scan = stored_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        counts.append(scan.metrics().apply("numOutputRows").value())
        return stored_df

    with mock.patch.object(Dataset, "read_same_hours", read_and_count):
        yield counts


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of the queries and writes run in the block. The list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def run_marker_query() -> int:
        spark.range(0).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_execution_id = run_marker_query() + 1
    yield plans
    executions = map(
        status_store.execution, range(first_execution_id, run_marker_query())
    )
    plans.extend(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


class SimulatedInterrupt(Exception):
    """Raised to simulate a job being killed externally."""


@contextmanager
def interrupted_after(owner, method: str, calls: int = 1) -> Iterator[None]:
    """Interrupt the enclosed job as soon as ``method`` has completed ``calls`` times."""
    original = getattr(owner, method)
    counter = itertools.count(1)

    def call_and_interrupt(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise SimulatedInterrupt("the job was interrupted")
        return result

    with mock.patch.object(owner, method, call_and_interrupt), pytest.raises(
        Exception, match="the job was interrupted"
    ):
        yield
