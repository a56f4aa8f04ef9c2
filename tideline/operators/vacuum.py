"""When replaced data files are no longer read by anyone, so that they may be removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Time is cut into spans of 1, 2, 4 ... microseconds; the longest last over 70 years.
SPAN_LEVELS = 52


def by_span_length(rows: DataFrame) -> DataFrame:
    """Each row once per ``level``, with the ``length`` of that level's spans."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(SPAN_LEVELS - 1)))
    return rows.withColumn("level", levels).withColumn("length", F.pow(F.lit(2.0), "level"))


def removable_files(files: DataFrame, reads: DataFrame) -> DataFrame:
    """For each replaced file the running reads that use it, and when it may be removed (null while there are any).

    A read uses, until it ends, every file that was current when it started.  Reads are summed
    up per span of time, and a file looks up the few spans that together make up the time it was
    current: at most two of each length.  No file meets single reads, so the work does not grow with
    the product of both.
    """
    replaced = files.where("replaced_at IS NOT NULL")
    started = F.floor(F.unix_micros("started_at") / F.col("length"))
    in_span = (by_span_length(reads.select("started_at", "ended_at")).groupBy("level", started.alias("span"))
               .agg(F.count_if(F.col("ended_at").isNull()).alias("running"), F.max("ended_at").alias("last_end")))
    first, after = F.col("first"), F.col("after")
    sides = F.array_compact(F.array(F.when(first % 2 != 0, first), F.when(after % 2 != 0, after - 1)))
    spans = (by_span_length(replaced.select("file_id", "added_at", "replaced_at"))
             .withColumn("first", F.ceil(F.unix_micros("added_at") / F.col("length")))
             .withColumn("after", F.floor(F.unix_micros("replaced_at") / F.col("length")))
             .where(first < after).select("file_id", "level", F.explode(sides).alias("span")))
    used = (spans.join(in_span, ["level", "span"]).groupBy("file_id")
            .agg(F.sum("running").alias("running"), F.max("last_end").alias("last_end")))
    open_reads = F.coalesce("running", F.lit(0))
    return (replaced.join(used, "file_id", "left")
            .select("file_id", "dt", "hr", "bytes", open_reads.alias("open_reads"),
                    F.when(open_reads == 0, F.greatest("replaced_at", "last_end")).alias("removable_at")))
