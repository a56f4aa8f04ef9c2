"""Shared pieces of the jobs: input tables of a data folder and run folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table in a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def new_run(spark: SparkSession, job: str) -> str:
    return run_dir(spark, job)
