"""Positions in a total order over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.staging import stage

#: monotonically_increasing_id counts the rows of a task in its lower bits.
_ROW_BITS = 33


def with_position(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``position``, the number of rows that come before this one in ``order``.

    Rows are sorted in ranges, one per task.  Each row's place in its range is written with it,
    so a repeated task cannot number rows anew.  Fully equal rows stand in any order.  Only one
    count per range goes through the unpartitioned window.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        *rows.columns, F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1).alias("_place"))
    placed = stage(placed, "ordered")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    # One row per task that wrote the ranges.
    return (placed.join(F.broadcast(starts), "_range")
            .select(*rows.columns, (F.col("_start") + F.col("_place")).alias("position")))
