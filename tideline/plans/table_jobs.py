"""Jobs that create, fill, rewrite and export lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import bucket
from ..operators import dedupe as D
from ..operators import hourly as H
from ..operators import parse as P
from ..operators.required import split_required
from ..operators.vacuum import removable_files
from ..schemas import EVENT_COLUMNS, EVENT_ROW, ID_DATA_ROW, PEOPLE_ROW, WAREHOUSE_COLUMNS, WAREHOUSE_ROW
from ..session import unique_name
from ..sinks import tables as TB
from ..sinks.export import export_delimited, read_delimited
from ..sources import topics as S
from ..sources.tables import scan, scan_table, stream_table
from ..streaming.commit import HourlyCommitter, MINUTE_MILLIS
from ..streaming.ingest import append_stream, ingest_events
from ..streaming.offsets import each_record_once
from ..streaming.runner import run_available
from .common import load, new_run, table_path
from .topic_jobs import EVENT_TOPIC, LEGACY_TOPIC, records

EVENT_TABLE_READ = T.StructType([T.StructField(f.name, f.dataType) for f in EVENT_ROW.fields])
PEOPLE_READ = T.StructType([T.StructField(f.name, f.dataType) for f in PEOPLE_ROW.fields])


def event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EVENT_TABLE_READ).parquet(table_path(data_dir, "event_table"))


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PEOPLE_READ).parquet(table_path(data_dir, "people_feed"))


def id_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ID_DATA_ROW).parquet(table_path(data_dir, "id_data_feed"))


def topic_to_event_table(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Land the event topic in an ORC event table, then export it.

    A checkpointed stream reads the topic from its earliest record, appends
    valid events and quarantines the rest beside the table; after the commit
    the table is exported as space-separated text, replacing earlier output.
    """
    run = new_run(spark, "topic_to_event_table")
    table = unique_name("event_table")
    ingest_events(spark, table_path(data_dir, "topic_records"), table, f"{run}/checkpoint",
                  quarantine_table=table + "_quarantine", strict=strict, topic=EVENT_TOPIC,
                  location=f"{run}/event_table", quarantine_location=f"{run}/event_table_quarantine")
    landed = scan_table(spark, table)
    export_delimited(landed, f"{run}/export")
    return scan_table(spark, table).select(*EVENT_COLUMNS)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(spark, table_path(data_dir, "event_table"), "parquet", EVENT_TABLE_READ)


def table_create_or_load(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run(spark, "table_create_or_load")
    name = TB.create_or_load(spark, unique_name("events"), EVENT_ROW, "orc", location=f"{run}/events")
    TB.append(event_table(spark, data_dir), name)
    return scan_table(spark, name)


def table_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream id/data rows into an unpartitioned ORC path table."""
    run = new_run(spark, "table_append_stream")
    rows = stream_table(spark, table_path(data_dir, "id_data_feed"), ID_DATA_ROW)
    append_stream(rows, f"{run}/id_data", f"{run}/checkpoint", "orc")
    return scan(spark, f"{run}/id_data", "orc")


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into an hourly table where each commit replaces the hours it touches."""
    run = new_run(spark, "table_overwrite")
    schema = T.StructType(EVENT_ROW.fields + [T.StructField("dt", T.StringType()), T.StructField("hr", T.StringType())])
    name = TB.create_or_load(spark, unique_name("events_by_hour"), schema, "orc", ["dt", "hr"], f"{run}/table")
    rows = H.with_hour(stream_table(spark, table_path(data_dir, "event_table"), EVENT_TABLE_READ))

    def replace(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            if not cached.isEmpty():
                TB.overwrite_partitions(cached.repartition("dt", "hr"), name)
        finally:
            cached.unpersist()

    run_available(rows.writeStream.foreachBatch(replace), f"{run}/checkpoint")
    return scan_table(spark, name).select(*EVENT_COLUMNS)


def with_year_bucket(df: DataFrame, buckets: int = 2) -> DataFrame:
    """Add ts_year (year of ts) and id_bucket (seed-0 Murmur3 bucket of id)."""
    return df.withColumn("ts_year", F.year("ts")).withColumn("id_bucket", bucket("id", buckets))


def table_write_year_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append people rows to a table stored in folders by year of ts and id bucket."""
    run = new_run(spark, "table_write_year_bucket")
    rows = with_year_bucket(people(spark, data_dir))
    rows.repartition("ts_year", "id_bucket", F.pmod(F.xxhash64(*PEOPLE_ROW.fieldNames()), F.lit(8))) \
        .write.partitionBy("ts_year", "id_bucket").format("parquet").save(f"{run}/people")
    return spark.read.parquet(f"{run}/people").select(*PEOPLE_ROW.fieldNames(), "ts_year", "id_bucket")


def people_year_bucket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream people into the year/bucket table, quarantining rows that lack id or age."""
    run = new_run(spark, "people_year_bucket_table")
    rows = with_year_bucket(stream_table(spark, table_path(data_dir, "people_feed"), PEOPLE_READ))
    good, bad = split_required(rows, PEOPLE_ROW)
    append_stream(good, f"{run}/people", f"{run}/checkpoint/people", "parquet", ["ts_year", "id_bucket"])
    append_stream(bad, f"{run}/people_quarantine", f"{run}/checkpoint/quarantine", "parquet")
    return spark.read.parquet(f"{run}/people").select(*PEOPLE_ROW.fieldNames(), "ts_year", "id_bucket")


def people_of_year(spark: SparkSession, data_dir: str, year: int = 2024, view: str = "people") -> DataFrame:
    """One year of the people table, through a view without its storage columns.

    Only that year's folders are read: the view is declared over them.
    """
    stored = people_year_bucket_table(spark, data_dir).where(F.col("ts_year") == year)
    stored.select(*PEOPLE_ROW.fieldNames()).createOrReplaceTempView(view)
    return spark.table(view)


def people_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_year_bucket(people(spark, data_dir))
    return rows.groupBy("ts_year", "id_bucket").agg(F.count(F.lit(1)).alias("rows"))


def enforce_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """People rows that satisfy the target's required columns; the rest are quarantined."""
    run = new_run(spark, "enforce_required")
    good, bad = split_required(people(spark, data_dir), PEOPLE_ROW)
    bad.write.parquet(f"{run}/quarantine")
    return good


def id_data_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream id/data rows into an ORC path table, scan it after commit, export it."""
    run = new_run(spark, "id_data_round_trip")
    path = TB.create_or_load_path(spark, f"{run}/id_data", ID_DATA_ROW, "orc")
    rows = stream_table(spark, table_path(data_dir, "id_data_feed"), ID_DATA_ROW)
    append_stream(rows, path, f"{run}/checkpoint", "orc")
    export_delimited(scan(spark, path, "orc"), f"{run}/export")
    return read_delimited(spark, f"{run}/export", ID_DATA_ROW)


def delimited_export(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run(spark, "delimited_export")
    rows = event_table(spark, data_dir)
    export_delimited(rows, f"{run}/export")
    export_delimited(rows, f"{run}/export")
    return read_delimited(spark, f"{run}/export", EVENT_TABLE_READ)


def build_hourly_table(spark: SparkSession, events: DataFrame, run: str, base: str = "warehouse") -> str:
    """Create an ORC table partitioned by dt and hr and insert warehouse rows."""
    name = TB.create_or_load(spark, unique_name(base), WAREHOUSE_ROW, "orc", ["dt", "hr"], f"{run}/{base}")
    rows = H.warehouse_rows(events)
    with TB.parallel_writes(spark):
        TB.append(TB.by_partition(rows, "dt", "hr"), name)
    return name


def hourly_table_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run(spark, "hourly_table_insert")
    name = build_hourly_table(spark, event_table(spark, data_dir), run)
    return scan_table(spark, name)


def read_hour_partition(spark: SparkSession, data_dir: str, dt: str = "2024-03-04", hr: str = "05") -> DataFrame:
    """One hourly partition; the filter on partition columns prunes every other folder."""
    run = new_run(spark, "read_hour_partition")
    name = build_hourly_table(spark, event_table(spark, data_dir), run)
    return scan_table(spark, name).filter((F.col("dt") == F.lit(dt)) & (F.col("hr") == F.lit(hr)))


def hourly_table_compaction(spark: SparkSession, data_dir: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Build the hourly table in several loads (small files), then compact each hour."""
    run = new_run(spark, "hourly_table_compaction")
    events = event_table(spark, data_dir)
    name = TB.create_or_load(spark, unique_name("warehouse"), WAREHOUSE_ROW, "orc", ["dt", "hr"], f"{run}/warehouse")
    rows = H.warehouse_rows(events)
    TB.append(rows, name)
    with TB.parallel_writes(spark):
        TB.compact_partitions(spark, name, ["dt", "hr"], target_bytes, "orc")
    return scan_table(spark, name)


def compaction_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that later commits of an hourly table replaced, and when each may be removed."""
    return removable_files(load(spark, data_dir, "table_files"), load(spark, data_dir, "table_reads"))


def _event_hour_table(spark: SparkSession, events: DataFrame, run: str) -> str:
    schema = T.StructType(EVENT_ROW.fields + [T.StructField("dt", T.StringType()), T.StructField("hr", T.StringType())])
    name = TB.create_or_load(spark, unique_name("events_by_hour"), schema, "orc", ["dt", "hr"], f"{run}/events_by_hour")
    with TB.parallel_writes(spark):
        TB.append(TB.by_partition(H.with_hour(events), "dt", "hr"), name)
    return name


def reload_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the hours a new batch of events touches; other hours stay."""
    run = new_run(spark, "reload_hours")
    name = _event_hour_table(spark, event_table(spark, data_dir), run)
    batch = P.topic_events(records(spark, data_dir), EVENT_TOPIC)
    TB.overwrite_partitions(H.with_hour(batch), name)
    return scan_table(spark, name).select(*EVENT_COLUMNS)


def _copy_event_table(spark: SparkSession, data_dir: str, run: str) -> str:
    name = TB.create_or_load(spark, unique_name("events"), EVENT_ROW, "orc", location=f"{run}/events")
    TB.append(event_table(spark, data_dir), name)
    return name


def event_table_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the event table with each event and identical row once, atomically."""
    run = new_run(spark, "event_table_dedupe")
    name = _copy_event_table(spark, data_dir, run)
    deduped = D.dedupe_event_table(scan_table(spark, name))
    TB.replace_atomically(deduped, name, "orc", base=f"{run}/versions")
    return scan_table(spark, name)


LOADED_EVENT_ROW = T.StructType(EVENT_ROW.fields + [T.StructField("load", T.LongType())])


def event_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new topic events into the event table without adding known events.

    The merge only adds rows, so the table is partitioned by load: the added
    rows form one new partition, registered in a single catalog step.
    """
    run = new_run(spark, "event_table_upsert")
    name = TB.create_or_load(spark, unique_name("events"), LOADED_EVENT_ROW, "orc", ["load"], f"{run}/events")
    TB.append_as_partition(event_table(spark, data_dir), name, "load", 0)
    existing = scan_table(spark, name).select(*EVENT_COLUMNS)
    new = P.topic_events(records(spark, data_dir), EVENT_TOPIC, keep=["timestamp", "partition", "offset"])
    TB.append_as_partition(D.new_events_to_add(existing, new), name, "load", 1)
    return scan_table(spark, name).select(*EVENT_COLUMNS)


def partition_commit(spark: SparkSession, data_dir: str, delay_millis: int = MINUTE_MILLIS) -> DataFrame:
    """Stream events into the hourly table, publishing hours as event time passes.

    Output: rows per published partition, and whether the final watermark is
    past the hour's end (start plus one hour).
    """
    run = new_run(spark, "partition_commit")
    committer = HourlyCommitter(spark, unique_name("events_hourly"), f"{run}/table", f"{run}/commit_state",
                                delay_millis)
    stream = S.of_topic(S.stream_records(spark, table_path(data_dir, "topic_records")), EVENT_TOPIC)

    def commit(batch: DataFrame, batch_id: int) -> None:
        committer.commit_batch(H.warehouse_rows(P.parse_events(batch)), batch_id)

    run_available(stream.writeStream.foreachBatch(each_record_once(commit, f"{run}/offsets")), f"{run}/checkpoint")
    committer.publish_due(flush=True)
    wm = committer.watermark()
    counts = scan_table(spark, committer.table).groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("rows"))
    return H.due_partitions(counts, wm, H.HOUR_MILLIS).select("dt", "hr", "rows", "due")


def hourly_warehouse_load(spark: SparkSession, data_dir: str, delay_millis: int = MINUTE_MILLIS,
                          preview: bool = True) -> DataFrame:
    """Count the legacy topic's view, load it into the hourly ORC table with
    partition publishing, then preview ten rows; the steps run in order."""
    run = new_run(spark, "hourly_warehouse_load")
    view_rows = P.topic_view_rows(records(spark, data_dir), LEGACY_TOPIC)
    view_rows.createOrReplaceTempView("track_events_v0")
    n = spark.sql("SELECT count(*) AS n FROM track_events_v0").first()["n"]
    spark.createDataFrame([(int(n),)], "n long").write.parquet(f"{run}/row_count")
    source = spark.sql("SELECT uid, eventid, uuid, ts FROM track_events_v0 WHERE ts IS NOT NULL")
    committer = HourlyCommitter(spark, unique_name("warehouse"), f"{run}/table", f"{run}/commit_state",
                                delay_millis, in_stream=False)
    committer.commit_batch(H.warehouse_rows(source, time_column="ts"), 0)
    committer.publish_due(flush=True)
    table = scan_table(spark, committer.table)
    if preview:
        table.limit(10).write.parquet(f"{run}/preview")
    return table.select(*WAREHOUSE_COLUMNS)


def limit_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten rows of the hourly warehouse table."""
    table = hourly_warehouse_load(spark, data_dir, preview=False)
    return table.limit(10)


__all__ = [n for n in dir() if not n.startswith("_")]
