"""Trigger, checkpoint and sink helpers for the streaming jobs.

Each job's directory contains `checkpoint` for recovery and `table` for output. Without an `interval`, a job
processes all available data and stops. Merges are idempotent, so replaying a batch does not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sectorsift.sources.store import StoredTable


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query with its checkpoint under `folder`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def upsert_into(table: StoredTable, aggregated_df: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregation into `table` on each micro-batch."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
