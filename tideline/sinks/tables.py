"""Lake tables in Spark's catalog, stored as ORC or Parquet files.

A table is created from a schema, partition columns and a format, or reused
when it already exists with the same columns and types.  Plain file tables
have no snapshots, so commits that must be all-or-nothing write a new folder
first and then point the catalog at it in one metadata step.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.joins import bounded_broadcast
from ..session import path_exists


class SchemaMismatch(ValueError):
    """An existing table's columns differ from the expected schema."""


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, expected: T.StructType) -> None:
    """Raise SchemaMismatch unless names and types match in order.

    Nullability is not compared: file tables do not record it.
    """
    if _shape(actual) != _shape(expected):
        raise SchemaMismatch(f"table has {_shape(actual)}, expected {_shape(expected)}")


def create_or_load(spark: SparkSession, name: str, schema: T.StructType, fmt: str = "orc",
                   partition_by: list[str] | None = None, location: str | None = None) -> str:
    """Create the catalog table if it is missing, else check and reuse it.

    ``schema`` lists data columns, then partition columns.  Nothing is written
    when an existing table's schema differs.
    """
    if spark.catalog.tableExists(name):
        check_schema(spark.table(name).schema, schema)
        return name
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING {fmt}{parts}{loc}")
    return name


def create_or_load_path(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "orc") -> str:
    """Path-addressed table: reuse it if it holds data with the same schema."""
    if path_exists(spark, path):
        try:
            existing = spark.read.format(fmt).load(path).schema
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return path  # a folder without data files
        check_schema(existing, schema)
    return path


def append(df: DataFrame, name: str) -> None:
    """Append rows, matching columns by name."""
    cols = df.sparkSession.table(name).columns
    df.select(*cols).write.insertInto(name)


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def by_partition(df: DataFrame, *columns: str) -> DataFrame:
    """Group rows by partition columns before a partitioned write.

    The ``rebalance`` hint sends each partition value to one task, so a
    partition gets one file, while adaptive execution still splits a hot
    value over several tasks.  Use it inside ``parallel_writes``.
    """
    return df.hint("rebalance", *columns)


@contextlib.contextmanager
def parallel_writes(spark: SparkSession):
    """Keep the shuffle's task count for a partitioned write.

    Adaptive execution would otherwise merge small shuffle outputs into very
    few tasks, and one task would open every partition's file in turn.
    """
    with session_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace only the partitions the rows touch (all of an unpartitioned table).

    ``insertInto`` takes the overwrite mode from the session, not from writer
    options, so the session setting is switched to dynamic for the write.
    """
    spark = df.sparkSession
    cols = spark.table(name).columns
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.select(*cols).write.insertInto(name, overwrite=True)


def location_of(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def replace_atomically(df: DataFrame, name: str, fmt: str = "orc", base: str | None = None) -> str:
    """Rewrite an unpartitioned table: write a new version folder, then switch
    the table's location to it, so readers see the old or the new rows."""
    spark = df.sparkSession
    root = base or location_of(spark, name).rstrip("/") + "_versions"
    target = f"{root}/v-{uuid.uuid4().hex[:12]}"
    cols = spark.table(name).columns
    df.select(*cols).write.format(fmt).save(target)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
    spark.catalog.refreshTable(name)
    return target


def append_as_partition(df: DataFrame, name: str, column: str, value, fmt: str = "orc") -> str:
    """Append rows atomically as one new partition ``column=value``.

    The rows are written to their own folder under the table's location,
    then registered in one catalog step; readers see all of them or none.
    The cost is that of the new rows only, whatever the table's size.
    """
    spark = df.sparkSession
    root = location_of(spark, name).rstrip("/")
    folder = f"{root}/{column}={value}"
    data_cols = [c for c in spark.table(name).columns if c != column]
    df.select(*data_cols).write.format(fmt).save(folder)
    spark.sql(f"ALTER TABLE {name} ADD PARTITION (`{column}`={value!r}) LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return folder


def _spec(values: dict) -> str:
    return ", ".join(f"`{k}`=null" if v is None else f"`{k}`='{v}'" for k, v in values.items())


def add_partitions(spark: SparkSession, name: str, specs: list[dict], location_root: str | None = None) -> None:
    """Register partitions (catalog entries only); their files may already exist."""
    if not specs:
        return
    clauses = []
    for s in specs:
        loc = ""
        if location_root:
            loc = " LOCATION '" + location_root.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in s.items()) + "'"
        clauses.append(f"PARTITION ({_spec(s)}){loc}")
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(clauses))


def partition_sizes(spark: SparkSession, name: str, partition_by: list[str]) -> DataFrame:
    """Bytes and files of each partition, from the scan's file metadata.

    Only the hidden file-metadata columns are selected, so no column data is
    decoded; columnar readers take row counts from file footers.
    """
    files = (spark.table(name)
             .select(*partition_by, F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_size").alias("size"))
             .dropDuplicates([*partition_by, "file"]))
    return files.groupBy(*partition_by).agg(F.sum("size").alias("bytes"), F.count("file").alias("files"))


def compact_partitions(spark: SparkSession, name: str, partition_by: list[str],
                       target_bytes: int = 128 * 1024 * 1024, fmt: str = "orc",
                       new_root: str | None = None) -> str:
    """Rewrite each partition into about ceil(bytes / target) files.

    Rows are spread over a partition's files by a hash of the whole row, all
    partitions are written in one job under a new folder, and each partition
    is then switched to its new folder in the catalog.  Readers see a
    partition's old files or its new ones, never both.
    """
    sizes = partition_sizes(spark, name, partition_by)
    plan = sizes.select(*partition_by,
                        F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("int").alias("_nfiles"))
    table = spark.table(name)
    data_cols = [c for c in table.columns if c not in partition_by]
    spread = (table.join(bounded_broadcast(plan), partition_by)
              .withColumn("_f", F.pmod(F.xxhash64(*data_cols), F.col("_nfiles")))
              .repartition(*partition_by, "_f"))
    root = new_root or location_of(spark, name).rstrip("/") + f"_compacted/c-{uuid.uuid4().hex[:12]}"
    spread.select(*table.columns).write.partitionBy(*partition_by).format(fmt).save(root)
    for row in plan.select(*partition_by).collect():
        spec = {c: row[c] for c in partition_by}
        loc = root + "/" + "/".join(f"{k}={v}" for k, v in spec.items())
        spark.sql(f"ALTER TABLE {name} PARTITION ({_spec(spec)}) SET LOCATION '{loc}'")
    spark.catalog.refreshTable(name)
    return root
