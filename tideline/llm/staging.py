"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tideline.session import run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work nor depend on shuffle files of lost
    executors, and Spark plans them with the table's true size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
