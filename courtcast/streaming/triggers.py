"""Trigger and checkpoint setup for streaming queries."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, output_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or uses `availableNow` if none is given.

    The checkpoint is stored in `<output_path>/checkpoint`, next to the output tables, so
    restarting with the same path resumes the query.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_path}/checkpoint")
        .trigger(**trigger)
        .start()
    )
