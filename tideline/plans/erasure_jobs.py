"""Erasing users from every store that events were delivered to."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import messages as M
from ..operators.cells import cells
from ..operators.encode import message_requests
from ..session import hadoop_fs
from ..sinks.cellstore import read_cells, write_dealt_cells
from ..sinks.search import read_bulk, write_bulk
from ..sinks.text import archive_lines, write_compressed_archive
from ..sources import topics as S
from ..sources.archive import read_archived_messages
from .common import new_run
from .table_jobs import event_table
from .topic_jobs import EVENT_TOPIC, records

#: Where a message names its user, in the order in which the fields are tried.
USER_FIELDS = ["uid", "UID"]


def message_user(message: Column) -> Column:
    """The user that a parsed message names: a string as it is, a number as decimal text, else null."""
    first, second = (M.field(message, name) for name in USER_FIELDS)
    named = F.when(~M.is_absent(first), first).otherwise(second)
    kind = M.json_type(named)
    return F.when(kind.isin("STRING", "BIGINT", "DOUBLE") | kind.startswith("DECIMAL"), M.as_string(named))


def with_message_user(rows: DataFrame, message: str) -> DataFrame:
    parsed = M.with_parsed(rows, message)
    return parsed.withColumn("user", F.when(F.col("_is_object"), message_user(F.col("_v")))).drop("_text", "_v", "_is_object")


def with_cell_user(rows: DataFrame) -> DataFrame:
    """The user of a row of cells is the text in its user cell.  Rows are dealt out by ranges of their keys."""
    rows = rows.repartitionByRange(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row_key")
    row = Window.partitionBy("row_key")
    named = [F.max(F.when(F.col("qualifier") == name, F.col("value"))).over(row) for name in USER_FIELDS]
    return rows.withColumn("user", F.coalesce(*named))


def users_of_rows(rows: DataFrame) -> DataFrame:
    """One row per row of cells, with its user."""
    named = [F.max(F.when(F.col("qualifier") == name, F.col("value"))) for name in USER_FIELDS]
    return rows.groupBy("row_key").agg(F.coalesce(*named).alias("user"))


class Store(NamedTuple):
    """How a store keeps rows in a folder, and gives them back with their ``user``."""
    write: Callable[[DataFrame, str], None]
    read: Callable[[SparkSession, str], DataFrame]


STORES = {
    "table": Store(lambda rows, path: rows.write.orc(path),
                   lambda spark, path: spark.read.orc(path).withColumn("user", F.col("uid"))),
    "search": Store(partial(write_bulk, compression="gzip"), lambda spark, path: with_message_user(read_bulk(spark, path), "document")),
    "archive": Store(write_compressed_archive, lambda spark, path: with_message_user(
        read_archived_messages(spark, path), "value").withColumnRenamed("value", "line")),
    "cells": Store(write_dealt_cells, lambda spark, path: with_cell_user(read_cells(spark, path))),
}


def erase_users(spark: SparkSession, data_dir: str, users: tuple[str, ...] = ("u-0000000001", "u-0000000002")) -> DataFrame:
    """Deliver all events to four stores, erase the given users from them, and count what each store still holds.

    A store is rewritten without the users' rows, and its former folder, which this run made, is
    removed, so no file with erased data stays behind.  An archived message goes with all its lines.
    Each erasure reads every store once, so requests are best collected.

    Messages are shuffled once, for all stores.  Text is kept compressed, as every store is written twice.
    """
    run = new_run(spark, "erase_users")
    topic = S.of_topic(records(spark, data_dir), EVENT_TOPIC).select(*S.RECORD_KEY, "timestamp", "value")
    messages = S.records_by_arrival(topic).persist()
    delivered = {
        "table": event_table(spark, data_dir),
        "search": message_requests(messages).where("_is_object").select("index", "id", "document"),
        "archive": archive_lines(messages).select("day", "line"),
        "cells": cells(messages),
    }
    for name, store in STORES.items():
        store.write(delivered[name], f"{run}/{name}")
    messages.unpersist()
    left = []
    for name, store in STORES.items():
        before, after = f"{run}/{name}", f"{run}/{name}_erased"
        others = F.col("user").isNull() | ~F.col("user").isin(*users)
        store.write(store.read(spark, before).where(others).drop("user"), after)
        files, folder = hadoop_fs(spark, before)
        files.delete(folder, True)
        held = users_of_rows(read_cells(spark, after)) if name == "cells" else store.read(spark, after)
        left.append(held.groupBy(F.lit(name).alias("store"), F.col("user").alias("uid")).agg(F.count(F.lit(1)).alias("records")))
    return reduce(DataFrame.unionByName, left)
