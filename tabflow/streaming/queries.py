"""Helpers for starting checkpointed, restartable streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabflow.sources.workspace import Workspace


def start_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    poll_seconds: float | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` with each micro-batch and its batch ID.

    If `poll_seconds` is set, the query triggers at that interval until stopped. Otherwise it processes all available
    input and terminates. The checkpoint is stored in the workspace under `name`. An interrupted micro-batch is
    replayed with the same batch ID and rows, so `process_batch` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", workspace.path(f"streams/{name}"))
    if poll_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{poll_seconds} seconds").start()


def append_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    route_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Map each micro-batch to per-table DataFrames with `route_batch` and append each one exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table_name, df in route_batch(batch_df).items():
            workspace.table(table_name).append(df, once_as=f"{name}-{batch_id}")

    return start_stream(workspace, name, stream_df, append_batch, poll_seconds)
