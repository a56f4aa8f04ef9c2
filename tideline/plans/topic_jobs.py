"""Jobs over the landed event topic: reading, parsing, positions and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import audit as A
from ..operators import cells as C
from ..operators import dedupe as D
from ..operators import hourly as H
from ..operators import parse as P
from ..operators.batches import drop_replays_across_batches, with_batches
from ..operators.encode import upserted_index
from ..operators.inventory import field_inventory
from ..operators.properties import flatten_properties
from ..schemas import EVENT_COLUMNS, WAREHOUSE_ROW
from ..session import path_exists
from ..sources import topics as S
from ..streaming.counting import latest_count, running_record_count
from ..streaming.runner import run_available
from .common import load, new_run, table_path

EVENT_TOPIC = "track-events"
LEGACY_TOPIC = "track-events-v0"
LEGACY_FIELDS = {EVENT_TOPIC: "eventTime", LEGACY_TOPIC: "ts"}


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_records(spark, table_path(data_dir, "topic_records"))


def offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_offsets(spark, table_path(data_dir, "consumer_offsets"))


def topic_read_earliest(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Read a topic from its first record with a checkpointed stream, as text."""
    run = new_run(spark, "topic_read_earliest")
    stream = S.stream_records(spark, table_path(data_dir, "topic_records"))
    text = S.as_text(S.distinct_records_stream(S.of_topic(stream, topic)))
    run_available(text.writeStream.format("parquet"), f"{run}/checkpoint", path=f"{run}/records")
    return spark.read.parquet(f"{run}/records")


def topic_read_latest(spark: SparkSession, data_dir: str, group: str = "fanout-reader",
                      topic: str = EVENT_TOPIC) -> DataFrame:
    """Records after the start positions captured when the job starts.

    The positions are written once at start and read back, so later commits
    by the group do not move them.  A partition with no position starts at
    its end and gives nothing.
    """
    run = new_run(spark, "topic_read_latest")
    S.group_positions(offsets(spark, data_dir), group, topic).write.parquet(f"{run}/start_positions")
    start = spark.read.parquet(f"{run}/start_positions")
    return S.read_from_positions(records(spark, data_dir), start, topic, missing="latest")


def resume_from_committed(spark: SparkSession, data_dir: str, group: str = "lake-writer",
                          topic: str = EVENT_TOPIC) -> DataFrame:
    """What a group has not yet processed, from its committed offsets.

    The output is written first; only then are the group's new positions
    committed (written beside it), so a failure in between re-reads rather
    than skips records.
    """
    run = new_run(spark, "resume_from_committed")
    start = S.group_positions(offsets(spark, data_dir), group, topic)
    out = S.read_from_positions(records(spark, data_dir), start, topic, missing="earliest")
    out.write.parquet(f"{run}/output")
    written = spark.read.parquet(f"{run}/output")
    S.next_positions(written, group).write.parquet(f"{run}/committed_offsets")
    return written


def capture_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.end_offsets(records(spark, data_dir))


def arrival_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes per topic partition and arrival hour, for ingestion monitoring."""
    return S.arrival_volume(records(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.consumer_lag(offsets(spark, data_dir), records(spark, data_dir))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.topic_events(records(spark, data_dir), EVENT_TOPIC)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid records with their first failing check, kept as a table beside the events."""
    run = new_run(spark, "quarantine_bad_messages")
    recs = S.distinct_records(S.of_topic(records(spark, data_dir), EVENT_TOPIC))
    P.quarantine(recs).write.format("orc").save(f"{run}/event_table_quarantine")
    return spark.read.orc(f"{run}/event_table_quarantine")


def multi_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.multi_topic_events(records(spark, data_dir), LEGACY_FIELDS)


def topic_json_table(spark: SparkSession, data_dir: str, view: str = "track_events_v0") -> DataFrame:
    """Declare the legacy topic as a SQL view and select from it by name."""
    P.topic_view_rows(records(spark, data_dir), LEGACY_TOPIC).createOrReplaceTempView(view)
    return spark.sql(f"SELECT uid, eventid, uuid, ts FROM {view}")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    view = topic_json_table(spark, data_dir)
    return P.count_rows(view)


def project_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    target = T.StructType(WAREHOUSE_ROW.fields[:4])
    return P.project_by_position(topic_json_table(spark, data_dir), target)


def parse_json_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.topic_json_fields(records(spark, data_dir), EVENT_TOPIC)


def event_properties_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_properties(records(spark, data_dir), EVENT_TOPIC)


def replayed_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.replayed_uuids(records(spark, data_dir), EVENT_TOPIC)


def dedupe_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event once: copies whose id was kept within the previous 24 hours
    of arrival are dropped (see ``operators.dedupe.drop_replays``)."""
    return D.dedupe_replays(records(spark, data_dir), EVENT_TOPIC)


def hourly_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hourly_row_counts(P.topic_events(records(spark, data_dir), EVENT_TOPIC))


def events_per_user_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per user and UTC hour of the landed event topic."""
    return H.user_hour_counts(P.topic_events(records(spark, data_dir), EVENT_TOPIC))


def late_rows_after_publish(spark: SparkSession, data_dir: str, delay_millis: int = H.HOUR_MILLIS) -> DataFrame:
    ev = P.topic_events(records(spark, data_dir), EVENT_TOPIC, keep=["timestamp", "partition", "offset"])
    return H.late_rows_after_publish(ev, delay_millis)


def wide_column_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = S.distinct_records(S.of_topic(records(spark, data_dir), EVENT_TOPIC))
    return C.time_keyed_cells(recs)


def search_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return upserted_index(records(spark, data_dir), EVENT_TOPIC)


def streaming_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of the event topic's distinct records, kept by a checkpointed stream."""
    run = new_run(spark, "streaming_count_rows")
    running_record_count(spark, table_path(data_dir, "topic_records"), f"{run}/count", f"{run}/checkpoint",
                         EVENT_TOPIC)
    return latest_count(spark, f"{run}/count")


def topic_view_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records of each topic its SQL view accepts and rejects."""
    return P.view_acceptance(records(spark, data_dir))


def advance_group_positions(spark: SparkSession, data_dir: str, committed: str | None = None) -> DataFrame:
    """Let every group read what it has left, then commit its new positions.

    ``committed`` is a folder that keeps positions between runs, by default a new one.  A run
    starts from the positions found there, which never move back, and adds its own only after
    the records are processed.
    """
    run = new_run(spark, "advance_group_positions")
    committed = committed or f"{run}/committed"
    key = ["group_id", "topic", "partition"]
    start = offsets(spark, data_dir).select(*key, "offset")
    if path_exists(spark, committed):
        start = start.unionByName(spark.read.schema(start.schema).parquet(committed))
    start = start.groupBy(*key).agg(F.max("offset").alias("offset"))
    S.advance_positions(start, records(spark, data_dir)).write.parquet(f"{run}/processed")
    processed = spark.read.parquet(f"{run}/processed")
    processed.select(*key, F.col("next_offset").alias("offset")).write.mode("append").parquet(committed)
    return processed


def cross_batch_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event once per 24 hours, as a stream with the recorded micro-batches keeps it.

    Messages are parsed once, into a table from which the replays are found.
    """
    run = new_run(spark, "cross_batch_replays")
    recs = records(spark, data_dir)
    events = P.topic_events(recs, EVENT_TOPIC, keep=["topic", "partition", "offset", "timestamp"])
    with_batches(events, load(spark, data_dir, "stream_batches"), S.of_topic(recs, EVENT_TOPIC)) \
        .write.parquet(f"{run}/events")
    kept = drop_replays_across_batches(spark.read.parquet(f"{run}/events"))
    return kept.select("batch_id", "partition", "offset", *EVENT_COLUMNS)


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long events of both topics take from the sender's clock to their arrival, by hour."""
    return A.delivery_latency(P.multi_topic_events(records(spark, data_dir), LEGACY_FIELDS, keep=["timestamp"]))


def topic_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids on which the lake table and the topic disagree."""
    return A.reconcile(P.topic_events(records(spark, data_dir), EVENT_TOPIC), load(spark, data_dir, "event_table"))


def message_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fields of both topics' messages with their JSON types, and where types conflict."""
    return field_inventory(S.distinct_records(records(spark, data_dir)))
