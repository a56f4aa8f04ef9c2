"""Running streaming queries over what is available, then stopping."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, table: str | None = None,
                  path: str | None = None, trigger: str | None = None) -> StreamingQuery:
    """Run a checkpointed stream.

    Without ``trigger``: process every available record in as many
    micro-batches as the source allows, commit, then stop.  Re-running with
    the same checkpoint resumes where the last run stopped and adds nothing
    twice.  With ``trigger`` (a processing-time interval such as
    "30 seconds"): start the stream and return it; it runs until stopped.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    if table is not None:
        q = w.toTable(table)
    elif path is not None:
        q = w.start(path)
    else:
        q = w.start()
    if trigger is not None:
        return q
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for drained streams started side by side; raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def start_available(writer: DataStreamWriter, checkpoint: str, table: str | None = None,
                    path: str | None = None) -> StreamingQuery:
    """Start a stream that drains what is available, without waiting for it."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if table is not None:
        return w.toTable(table)
    return w.start(path) if path is not None else w.start()


def pacing_stream(spark, rows_per_batch: int = 1_000_000):
    """An unbounded stream of numbered rows, as many per micro-batch as asked,
    with no time-based rate limit (for load generators)."""
    return (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", int(rows_per_batch)).load())
