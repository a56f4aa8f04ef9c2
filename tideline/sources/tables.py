"""Lake table readers: by path or by catalog name, as a batch or a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_path(path: str) -> str:
    """A file-stream source needs a folder or a glob; a single file becomes a glob."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def scan(spark: SparkSession, location: str, fmt: str = "orc", schema: T.StructType | None = None) -> DataFrame:
    """All columns of a table's current contents, addressed by location.

    A folder written by a streaming file sink is read through the sink's log,
    so only committed batches are seen.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All columns of a catalog table's current contents."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def stream_table(spark: SparkSession, location: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream: files added later are read as new rows."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(location))
