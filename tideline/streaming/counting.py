"""Running counts over streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.topics import RECORD_KEY, of_topic, stream_records
from .runner import run_available


def running_record_count(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                         topic: str = "track-events", max_files_per_trigger: int | None = None,
                         trigger: str | None = None):
    """Keep ``n``, the number of distinct records of a topic seen so far.

    The count is a complete-mode aggregate kept in the checkpoint's state
    store; record keys already counted are kept there too, so a record landed
    twice or a restarted batch is counted once.  Each batch writes its result
    as a ``batch=<id>`` snapshot under ``result_path`` (a redone batch
    replaces its own snapshot); ``latest_count`` reads the newest.
    """
    recs = of_topic(stream_records(spark, source, max_files_per_trigger), topic)
    counted = recs.select(*RECORD_KEY).dropDuplicates(RECORD_KEY).groupBy().count().withColumnRenamed("count", "n")

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(int(batch_id))).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(result_path))

    return run_available(counted.writeStream.outputMode("complete").foreachBatch(publish), checkpoint,
                         trigger=trigger)


def latest_count(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest running count: one row, n."""
    snapshots = spark.read.parquet(result_path)
    return snapshots.agg(F.max_by("n", "batch").cast("bigint").alias("n"))
