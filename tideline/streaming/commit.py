"""Publishing hourly partitions as event time advances.

Rows are written into their hour's folder right away, but an hour becomes
visible through the catalog only when it is published: once the watermark
(the largest event time seen) passes the hour's start plus a delay, the
partition is registered and a ``_SUCCESS`` marker is written in its folder.
A late row still lands in its hour's folder, so it shows up even after the
hour was published.

Each batch's rows go to a ``batch=<id>`` partition under their hour, written
with dynamic overwrite, so a redone batch replaces its files instead of
adding them again.  Publishing an hour registers its batch partitions; a
batch that touches an hour already published is registered as it commits.
The hours each batch touched and its largest event time are kept in a small
state table, so a restart recomputes what is due.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.joins import bounded_broadcast
from ..functions.timecols import partition_hour_start_millis
from ..schemas import WAREHOUSE_ROW
from ..session import path_exists, touch_all
from ..sinks.tables import add_partitions, by_partition, create_or_load, parallel_writes

MINUTE_MILLIS = 60_000
#: Rows of one hour that one task of a micro-batch writes.
TASK_ROWS = 1_000_000
HOURLY_LOAD_ROW = T.StructType(WAREHOUSE_ROW.fields + [T.StructField("batch", T.LongType())])
PARTITION_COLUMNS = ["dt", "hr", "batch"]


def split_by_hour(rows: DataFrame) -> DataFrame:
    """Send each hour's rows to one task, or to several if the hour holds more than ``TASK_ROWS``."""
    parts = (rows.groupBy("dt", "hr").agg(F.ceil(F.count(F.lit(1)) / TASK_ROWS).alias("_parts")).where("_parts > 1"))
    part = F.pmod(F.xxhash64("uid", "uuid", "eventTime"), F.coalesce("_parts", F.lit(1)))
    return (rows.join(bounded_broadcast(parts), ["dt", "hr"], "left").withColumn("_part", part)
            .repartition("dt", "hr", "_part").select(*rows.columns))


class HourlyCommitter:
    """Writes warehouse rows (uid, eventid, uuid, eventTime, proctime, dt, hr)
    into an ORC table partitioned by dt, hr and load batch, and publishes due hours."""

    def __init__(self, spark: SparkSession, table: str, location: str, state_path: str,
                 delay_millis: int = MINUTE_MILLIS, in_stream: bool = True):
        """``in_stream``: batches come from a streaming query.  Adaptive
        execution does not run on micro-batches, so busy hours are counted and
        split first; bounded loads use the ``rebalance`` hint, which adaptive
        execution splits when skewed."""
        self.spark = spark
        self.in_stream = in_stream
        self.table = table
        self.location = location.rstrip("/")
        self.state_path = state_path
        self.delay = int(delay_millis)
        create_or_load(spark, table, HOURLY_LOAD_ROW, "orc", partition_by=PARTITION_COLUMNS,
                       location=self.location)

    def _state(self) -> DataFrame:
        return self.spark.read.parquet(self.state_path)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Land a batch's rows and record the hours it touched.

        The batch is cached for its two uses (rows and touched hours) and the
        rows are rebalanced by hour, so each hour gets few files while a busy
        hour is still split over several tasks.
        """
        cached = rows.persist()
        try:
            tagged = cached.withColumn("batch", F.lit(int(batch_id)))
            tagged = split_by_hour(tagged) if self.in_stream else by_partition(tagged, "dt", "hr")
            with parallel_writes(self.spark):
                (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(*PARTITION_COLUMNS).orc(self.location))
            touched = (cached.groupBy("dt", "hr").agg(F.max("eventTime").alias("max_event_time"))
                       .withColumn("batch", F.lit(int(batch_id))))
            (touched.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(self.state_path))
        finally:
            cached.unpersist()

    def watermark(self) -> int | None:
        if not path_exists(self.spark, self.state_path):
            return None
        return self._state().agg(F.max("max_event_time")).first()[0]

    def publish_due(self, flush: bool = False) -> list[dict]:
        """Register due hours (all touched hours when ``flush``) and mark them.

        Returns the hours published by this call.  Batch partitions of hours
        published earlier are registered too, so late rows become visible.
        The comparison with the catalog runs as Spark joins; only partitions
        still to register reach the Spark driver.
        """
        if not path_exists(self.spark, self.state_path):
            return []
        state = self._state().select("dt", "hr", "batch", "max_event_time")
        hours = state.select("dt", "hr").distinct()
        if not flush:
            wm = state.agg(F.max("max_event_time")).first()[0]
            start = partition_hour_start_millis("dt", "hr")
            hours = hours.filter(start + F.lit(self.delay) < F.lit(wm))
        registered = self.registered()
        published = registered.select("dt", "hr").distinct()
        new_hours = [(r["dt"], r["hr"]) for r in hours.join(published, ["dt", "hr"], "left_anti").collect()]
        visible = hours.unionByName(published).distinct()
        to_add = (state.select("dt", "hr", "batch").distinct()
                  .join(visible, ["dt", "hr"], "left_semi")
                  .join(registered, ["dt", "hr", "batch"], "left_anti").collect())
        add_partitions(self.spark, self.table,
                       [{"dt": r["dt"], "hr": r["hr"], "batch": int(r["batch"])} for r in to_add], self.location)
        touch_all(self.spark, [f"{self.location}/dt={d}/hr={h}/_SUCCESS" for d, h in sorted(new_hours)])
        if to_add:
            self.spark.catalog.refreshTable(self.table)
        return [{"dt": d, "hr": h} for d, h in sorted(new_hours)]

    def registered(self) -> DataFrame:
        """Partitions registered in the catalog, as (dt, hr, batch) rows."""
        spec = F.col("partition")
        return self.spark.sql(f"SHOW PARTITIONS {self.table}").select(
            F.regexp_extract(spec, r"dt=([^/]*)", 1).alias("dt"),
            F.regexp_extract(spec, r"hr=([^/]*)", 1).alias("hr"),
            F.regexp_extract(spec, r"batch=([^/]*)", 1).cast("long").alias("batch"))

    def published_partitions(self) -> list[tuple[str, str, int]]:
        return [(r["dt"], r["hr"], int(r["batch"])) for r in self.registered().collect()]

    def commit_batch(self, rows: DataFrame, batch_id: int) -> None:
        """foreachBatch callback: land the rows, then publish what is due.

        The batch is cached before anything looks at it, so the stream's
        upstream work runs once however many times the batch is read.
        """
        cached = rows.persist()
        try:
            if cached.isEmpty():
                return
            self.write_batch(cached, batch_id)
        finally:
            cached.unpersist()
        self.publish_due()
        self.spark.catalog.refreshTable(self.table)
