"""Delimited text export: fields separated by one space, one row per line.

Values holding the separator, a quote or a line break are quoted with inner
quotes escaped; leading and trailing spaces are kept; a null is an empty
unquoted field.  Timestamps are written with microseconds so they read back
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import claim_output, may_replace

_COMMON = {
    "sep": " ",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
}
# An empty string is written quoted so it reads back as empty, not null.  On
# read, an unquoted empty field comes back as the parser's null marker; the
# marker is a NUL character so that no quoted field can equal it.
_WRITE = {**_COMMON, "emptyValue": '""'}
_READ = {**_COMMON, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def export_delimited(df: DataFrame, path: str) -> None:
    """Write rows as space-separated text, replacing earlier output at ``path``.

    Only output this process wrote is replaced; a folder that already held
    something else is left alone and the export fails.
    """
    spark = df.sparkSession
    if not may_replace(spark, path):
        raise FileExistsError(f"{path} holds files this process did not write; choose a new path")
    writer = df.write.mode("overwrite")
    for k, v in _WRITE.items():
        writer = writer.option(k, v)
    writer.csv(path)
    claim_output(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the schema it was written from."""
    reader = spark.read.schema(schema)
    for k, v in _READ.items():
        reader = reader.option(k, v)
    return reader.csv(path)
