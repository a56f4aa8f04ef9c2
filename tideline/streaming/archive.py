"""The raw text archive written from a stream, rolling files by size and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sinks.text import INACTIVITY_SECONDS, MAX_FILE_BYTES, archive_lines, records_per_file
from .offsets import each_record_once
from .runner import run_available


def archive_stream(records: DataFrame, path: str, checkpoint: str, zone: str = "Asia/Shanghai",
                   max_bytes: int = MAX_FILE_BYTES, trigger: str | None = f"{INACTIVITY_SECONDS} seconds"):
    """Append raw message lines to day folders under ``path``, each record once.

    Every micro-batch closes the files it opened, so a trigger interval no
    longer than the idle limit (30 seconds) finishes each file within 30
    seconds of its last write and well within 60 seconds of opening.  Files
    are capped at ``max_bytes`` by records per file, computed from the
    batch's longest line; a longer line gets a file of its own.  With
    ``trigger=None`` the stream drains what is available and stops.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = archive_lines(batch, zone)
        per_file = records_per_file(lines, max_bytes)
        (lines.select("day", F.col("line").cast("string").alias("value"))
         .write.mode("append").option("maxRecordsPerFile", per_file).partitionBy("day").text(path))

    once = each_record_once(write, f"{checkpoint}_offsets")
    return run_available(records.writeStream.foreachBatch(once), checkpoint, trigger=trigger)
