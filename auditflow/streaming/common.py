"""Starting and running streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(writer: DataStreamWriter, checkpoint: str,
          trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint and trigger.

    ``trigger`` takes the keyword form of ``DataStreamWriter.trigger``, for
    example ``{"processingTime": "1 minute"}``; by default the query
    processes what is available and stops.
    """
    trigger = trigger or {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
