"""Distributed list ranking: compute the position of every element in a linked list stored as a DataFrame.

Each task first contracts its local sublists into runs. Pointer jumping (Wyllie, 1979) then ranks the runs in a
logarithmic number of passes, and each element's position is the start of its run plus its offset within the run.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.operators.joins import join_skewed
from wattloom.workspace import materialize

_RUN_FIELDS = "run long, offset long, ends_run boolean"

# Three joins against the same materialized table quadruple the distance each pointer spans per pass.
_JUMPS_PER_PASS = 3
_RUNS_PER_TASK = 200_000


def rank_list(elements: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` to rows with a non-negative ``id`` and a ``next`` id, which is null at the tail.

    The result does not depend on row order or partitioning, but keeping adjacent elements close together within a
    partition leaves fewer runs for pointer jumping. Raises ``ValueError`` if the links do not form exactly one list.
    """
    schema = StructType([*elements.schema, *StructType.fromDDL(_RUN_FIELDS)])
    contracted = materialize(elements.mapInArrow(_contract_runs, schema))
    n_elements, n_runs = contracted.agg(F.count("*"), F.count_if("ends_run")).first()

    runs = contracted.filter("ends_run").selectExpr(
        "run", "next", "offset + 1 as to_end"
    )
    runs = _compute_distance_to_end(runs, n_runs)
    max_distance, n_cyclic = runs.agg(F.max("to_end"), F.count("next")).first()
    if n_cyclic or (max_distance or 0) != n_elements:
        raise ValueError("the links do not form exactly one list")
    joined = join_skewed(contracted, runs.drop("next"), ["run"])
    return joined.select(
        *elements.columns,
        (n_elements - F.col("to_end") + F.col("offset")).alias("position"),
    )


def _contract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each element with the head id of its run within the batch, its offset, and whether it ends the run."""
    for batch in batches:
        successor = pc.index_in(batch["next"], batch["id"]).fill_null(-1).to_numpy()
        has_successor = successor >= 0
        head = np.arange(len(batch))
        offset = np.zeros(len(batch), np.int64)
        head[successor[has_successor]], offset[successor[has_successor]] = (
            np.flatnonzero(has_successor),
            1,
        )
        for _ in range(len(batch).bit_length()):
            offset, head = offset + offset[head], head[head]
        run_columns = {
            "run": batch["id"].take(head),
            "offset": offset,
            "ends_run": ~has_successor,
        }
        yield pa.record_batch(
            [*batch.columns, *run_columns.values()], [*batch.schema.names, *run_columns]
        )


def _compute_distance_to_end(runs: DataFrame, n_runs: int) -> DataFrame:
    """Convert ``to_end`` from each run's length to the number of elements from its start to the end of the list."""
    n_partitions = n_runs // _RUNS_PER_TASK + 1
    # Give runs that have reached the end a unique join key that matches nothing. Null keys would skew one partition.
    join_key = F.coalesce("next", F.bitwise_not("run"))
    runs = materialize(runs.repartition(n_partitions))
    pointer_span = 1
    while pointer_span < n_runs:
        successors = runs.toDF("target", "beyond", "further")
        for _ in range(_JUMPS_PER_PASS):
            joined = runs.join(successors, join_key == F.col("target"), "left")
            runs = joined.selectExpr(
                "run", "beyond as next", "to_end + coalesce(further, 0) as to_end"
            )
        runs = materialize(runs.coalesce(n_partitions))
        pointer_span = pointer_span * (_JUMPS_PER_PASS + 1)
    return runs
