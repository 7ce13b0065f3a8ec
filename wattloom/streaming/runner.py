"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame

# PySpark starts its callback server on the first foreachBatch call in a process, and that setup is not thread-safe.
_HANDLER_SETUP_LOCK = Lock()


def process_available_batches(
    stream_df: DataFrame,
    job_folder: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``handle_batch`` with each new micro-batch of ``stream_df`` and its ID, checkpointing under ``job_folder``.

    An interrupted batch is retried with the same ID and rows, so the handler must be idempotent.
    """
    with _HANDLER_SETUP_LOCK:
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(handle_batch)
            .trigger(availableNow=True)
        )
    query = writer.option("checkpointLocation", f"{job_folder}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
