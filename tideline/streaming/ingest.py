"""Topic-to-table ingestion from a checkpointed stream.

Rows land through Spark's file sink, which records each micro-batch's files
in a log under the table folder: readers see a batch's rows only after it
commits, and a batch redone after a failure replaces, not repeats, its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.parse import fail_on_invalid, inspect, _event_columns, _INSPECTED
from ..operators.required import enforce_required
from ..schemas import EVENT_ROW
from ..sinks.tables import create_or_load
from ..sources.topics import distinct_records_stream, of_topic, stream_records
from .runner import await_all, run_available, start_available

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "value", "reason"]
QUARANTINE_ROW = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])


def event_stream(spark: SparkSession, source: str, topic: str = "track-events",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Inspected records of one topic, as a stream from the earliest landed file."""
    recs = stream_records(spark, source, max_files_per_trigger)
    return inspect(distinct_records_stream(of_topic(recs, topic)))


def ingest_events(spark: SparkSession, source: str, table: str, checkpoint: str,
                  quarantine_table: str | None = None, strict: bool = False,
                  topic: str = "track-events", max_files_per_trigger: int | None = None,
                  location: str | None = None, quarantine_location: str | None = None,
                  trigger: str | None = None):
    """Land a JSON event topic in an ORC event table.

    The table is created if missing, reused if it has the event schema, and
    the job fails without writing if it has another.  Invalid records go to
    ``quarantine_table`` (topic, partition, offset, value, reason); in strict
    mode the first invalid record fails the job instead.  ``trigger`` keeps
    the streams running (see ``run_available``).
    """
    create_or_load(spark, table, EVENT_ROW, "orc", location=location)
    inspected = event_stream(spark, source, topic, max_files_per_trigger)
    if strict:
        inspected = fail_on_invalid(inspected)
    events = inspected.filter(F.col(_INSPECTED)["reason"].isNull()).select(*_event_columns())
    events = enforce_required(events, EVENT_ROW, strict=True)
    streams = [(events, f"{checkpoint}/events", table)]
    if quarantine_table and not strict:
        create_or_load(spark, quarantine_table, QUARANTINE_ROW, "orc", location=quarantine_location)
        bad = inspected.filter(F.col(_INSPECTED)["reason"].isNotNull()).select(
            "topic", "partition", "offset", "value", F.col(_INSPECTED)["reason"].alias("reason"))
        streams.append((bad, f"{checkpoint}/quarantine", quarantine_table))
    if trigger is not None:
        return [run_available(df.writeStream.format("orc"), ck, table=name, trigger=trigger)
                for df, ck, name in streams]
    # Both streams drain side by side; each keeps its own checkpoint.
    await_all([start_available(df.writeStream.format("orc"), ck, table=name) for df, ck, name in streams])
    return None


def append_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "orc",
                  partition_by: list[str] | None = None, trigger: str | None = None):
    """Append a stream to a path table through the file sink."""
    w = df.writeStream.format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return run_available(w, checkpoint, path=path, trigger=trigger)
