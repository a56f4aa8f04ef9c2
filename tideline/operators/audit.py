"""Checks of an ingestion: how late events arrive, and whether table and topic agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import hour_dt, hour_hr, instant_millis

_CONTENT = ["uuid", "uid", "eventTime", "eventid"]


def delivery_latency(events: DataFrame) -> DataFrame:
    """Events, latency percentiles and maximum per topic and UTC hour of arrival.

    ``events`` has topic, timestamp (arrival) and eventTime.  Latency is negative where the
    sender's clock runs ahead.  A percentile is the smallest latency that enough of the
    hour's events do not exceed, so it always occurred.  Rows are first counted per latency,
    so the running sums grow with the distinct milliseconds of an hour, not with its events.
    """
    hour = ["topic", "dt", "hr"]
    arrival = instant_millis(F.col("timestamp"))
    counts = (events.select("topic", hour_dt(arrival).alias("dt"), hour_hr(arrival).alias("hr"),
                            (arrival - F.col("eventTime")).alias("latency"))
              .groupBy(*hour, "latency").agg(F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy(*hour)
    ranked = (counts.withColumn("reached", F.sum("n").over(whole.orderBy("latency")))
              .withColumn("total", F.sum("n").over(whole)))
    percentiles = [F.min(F.when(F.col("reached") * 100 >= F.col("total") * p, F.col("latency"))).alias(f"p{p}_ms")
                   for p in (50, 95, 99)]
    return ranked.groupBy(*hour).agg(F.sum("n").alias("events"), *percentiles, F.max("latency").alias("max_ms"))


def reconcile(topic_events: DataFrame, table: DataFrame) -> DataFrame:
    """Event ids whose rows differ between topic and table, with both row counts and a status.

    * ``missing``: the table has no row; ``extra``: the topic has none;
    * ``changed``: the sides hold different (uid, eventTime, eventid);
    * ``repeated``: they hold the same, a different number of times;
    * ``unmatched``: all rows without an id, as one row.

    Both sides are counted together by content and then by id, so no join is needed.
    """
    on_topic = topic_events.select(*_CONTENT, F.lit(1).alias("topic_rows"), F.lit(0).alias("table_rows"))
    in_table = table.select(*_CONTENT, F.lit(0).alias("topic_rows"), F.lit(1).alias("table_rows"))
    contents = (on_topic.unionByName(in_table).groupBy(*_CONTENT)
                .agg(F.sum("topic_rows").alias("topic_rows"), F.sum("table_rows").alias("table_rows")))
    one_sided = (F.col("topic_rows") == 0) | (F.col("table_rows") == 0)
    ids = contents.groupBy("uuid").agg(F.bool_or(one_sided).alias("differs"), F.sum("topic_rows").alias("topic_rows"),
                                       F.sum("table_rows").alias("table_rows"))
    status = (F.when(F.col("uuid").isNull(), "unmatched").when(F.col("table_rows") == 0, "missing")
              .when(F.col("topic_rows") == 0, "extra").when(F.col("differs"), "changed")
              .when(F.col("topic_rows") != F.col("table_rows"), "repeated"))
    return ids.select("uuid", "topic_rows", "table_rows", status.alias("status")).where("status IS NOT NULL")
