"""Topic readers.

Records carry the Kafka source columns (topic, partition, offset, timestamp,
timestampType, key, value).  Landed copies of a topic are Parquet files with
those columns; a live topic is read through Spark's ``kafka`` format, whose
binding is written here but cannot run without the connector jar.

A record is identified by (topic, partition, offset).  A landing can hold the
same record twice as identical rows; ``distinct_records`` keeps one.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from ..functions.timecols import instant_millis, instant_to_utc_ntz, ntz_date_text
from .tables import stream_path
from ..schemas import CONSUMER_OFFSET, TOPIC_RECORD

RECORD_KEY = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def accept_repeated_names(spark: SparkSession) -> None:
    """Let JSON objects repeat a name in this session; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic records, as a batch."""
    accept_repeated_names(spark)
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def stream_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic records as a stream; new files are new arrivals."""
    accept_repeated_names(spark)
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                 **options) -> DataFrame:
    """A live topic through the ``kafka`` source (needs the connector jar).

    Reads committed records only and leaves offsets to the checkpoint.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("kafka.isolation.level", "read_committed"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record; identical landed copies collapse.

    Shuffles on the record key, which is spread evenly (offsets are unique
    within a partition), so no task gets a hot key.
    """
    return records.dropDuplicates(RECORD_KEY)


def records_by_arrival(records: DataFrame) -> DataFrame:
    """``distinct_records``, dealt out by ranges of arrival time.

    One shuffle serves both.  Copies of a record share its arrival time, and stores whose keys or
    folders follow that time can then be written without moving the records again.
    """
    n = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["_millis", "partition", "offset", "topic"]
    return (records.withColumn("_millis", instant_millis("timestamp")).repartitionByRange(n, *key)
            .dropDuplicates(key).drop("_millis"))


def distinct_records_stream(records: DataFrame) -> DataFrame:
    """Streaming form: a record passes once, however late it or its copies arrive.

    A partition may be hours behind the others, so no arrival watermark may drop
    records here.  The price is state: the keys, without values, of all records
    read under one checkpoint.
    """
    return records.dropDuplicates(RECORD_KEY)


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    return records.filter(F.col("topic") == F.lit(topic))


def as_text(records: DataFrame) -> DataFrame:
    """Records with the value as UTF-8 text; keys are ignored."""
    return records.select("topic", "partition", "offset", "timestamp",
                          F.col("value").cast("string").alias("value"))


def read_earliest(records: DataFrame, topic: str = "track-events") -> DataFrame:
    """Every record of a topic from the first offset of each partition, as text."""
    return as_text(distinct_records(of_topic(records, topic)))


def end_offsets(records: DataFrame) -> DataFrame:
    """Offset range and record count of each topic partition that has records."""
    keys = records.select(*RECORD_KEY).dropDuplicates()
    return (keys.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"),
                 (F.max("offset") + 1).alias("next_offset"),
                 F.count(F.lit(1)).alias("records")))


def arrival_volume(records: DataFrame) -> DataFrame:
    """Records and value bytes per topic partition and UTC hour of arrival.

    Shows how evenly a topic's partitions fill over time; identical landed
    copies count once, and null values count as records of 0 bytes.
    """
    recs = distinct_records(records)
    wall = instant_to_utc_ntz(F.col("timestamp"))
    return (recs.select("topic", "partition", ntz_date_text(wall).alias("dt"),
                        F.lpad(F.hour(wall).cast("string"), 2, "0").alias("hr"),
                        F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes"))
            .groupBy("topic", "partition", "dt", "hr")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("_bytes").cast("bigint").alias("bytes")))


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CONSUMER_OFFSET).parquet(path)


def group_positions(offsets: DataFrame, group: str, topic: str) -> DataFrame:
    """Committed start positions of one consumer group on one topic.

    One row per partition with a commit; the table has at most one row per
    (group, topic, partition), so its size is bounded by the topic's partitions.
    """
    return (offsets.filter((F.col("group_id") == group) & (F.col("topic") == topic))
            .select("topic", "partition", F.col("offset").alias("start"))
            .dropDuplicates(["topic", "partition"]))


def read_from_positions(records: DataFrame, positions: DataFrame, topic: str,
                        missing: str = "latest") -> DataFrame:
    """Records at or after each partition's start position, as text.

    ``missing`` says where a partition with no start position begins:
    ``latest`` (its end, so it gives nothing) or ``earliest`` (its first record).
    The positions table holds one row per topic partition and is broadcast.
    """
    recs = distinct_records(of_topic(records, topic))
    pos = bounded_broadcast(positions)
    if missing == "latest":
        joined = recs.join(pos, ["topic", "partition"], "inner")
        kept = joined.filter(F.col("offset") >= F.col("start"))
    elif missing == "earliest":
        joined = recs.join(pos, ["topic", "partition"], "left")
        kept = joined.filter(F.col("start").isNull() | (F.col("offset") >= F.col("start")))
    else:
        raise ValueError("missing must be 'latest' or 'earliest'")
    return as_text(kept.drop("start"))


def unread_records(positions: DataFrame, records: DataFrame) -> DataFrame:
    """For each group partition the ``pending`` records from ``start`` on, and the ``last`` offset of them.

    Offsets may have gaps, so records are counted.  Each record is counted once, at the
    largest start position that does not exceed its offset, however many groups read it;
    a group then adds up the few counts from its own start on.
    """
    place = ["topic", "partition"]
    starts = positions.groupBy(*place).agg(F.collect_set("start").alias("starts"))
    reached = F.array_max(F.filter("starts", lambda s: s <= F.col("offset")))
    counts = (records.select(*RECORD_KEY).dropDuplicates().join(bounded_broadcast(starts), place)
              .groupBy(*place, reached.alias("reached"))
              .agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("last")))
    return (positions.join(counts, place).where("reached >= start")
            .groupBy("group_id", *place).agg(F.sum("n").alias("pending"), F.max("last").alias("last")))


def consumer_lag(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Committed position, partition end and unread records per group partition."""
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    commits = offsets.select("group_id", "topic", "partition", F.col("offset").alias("start"))
    return (commits.join(ends, ["topic", "partition"], "left")
            .join(unread_records(commits, records), ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", F.col("start").alias("committed"), "next_offset",
                    F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending")))


def advance_positions(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """What every group reads next, and the position it commits afterwards.

    A group reads all partitions of the topics it has a position on, from the partition's
    first record where it has none.  A partition with nothing to read keeps its position.
    """
    key = ["group_id", "topic", "partition"]
    firsts = records.groupBy("topic", "partition").agg(F.min("offset").alias("first"))
    read = offsets.select("group_id", "topic").distinct().join(firsts, "topic")
    positions = (read.join(offsets.select(*key, "offset"), key, "full")
                 .select(*key, F.coalesce("offset", "first").alias("start")))
    return (positions.join(unread_records(positions, records), key, "left")
            .select(*key, F.col("start").alias("start_offset"), F.coalesce("pending", F.lit(0)).alias("records"),
                    F.coalesce(F.col("last") + 1, "start").alias("next_offset")))


def next_positions(consumed: DataFrame, group: str) -> DataFrame:
    """Positions to commit after ``consumed`` records were processed."""
    return (consumed.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("offset"))
            .select(F.lit(group).alias("group_id"), "topic", "partition", "offset",
                    F.current_timestamp().alias("committed_at")))
