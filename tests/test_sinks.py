"""Sinks: archive days and file caps, bulk files, cells, exports, table creation."""

import datetime as dt
import json
import os
import tempfile

import pytest
from tideline.schemas import EVENT_ROW, TOPIC_RECORD
from tideline.sinks import tables as TB
from tideline.sinks.export import export_delimited, read_delimited
from tideline.session import unique_name

UTC = dt.timezone.utc


def _records(spark, rows):
    return spark.createDataFrame(
        [("track-events", p, o, ts, 0, None, v) for p, o, ts, v in rows], TOPIC_RECORD)


def test_delimited_export_round_trip(spark):
    out = tempfile.mkdtemp(prefix="export-") + "/e"
    ts = dt.datetime(2024, 3, 1, 1, 2, 3, 456000)
    rows = [("u 1", 5, "Search Product", None, ts), ("上衣 ", 6, 'say "hi"', "", ts),
            (" lead", 7, "line\nbreak", "x", ts)]
    df = spark.createDataFrame(rows, EVENT_ROW)
    export_delimited(df, out)
    export_delimited(df, out)
    back = sorted(tuple(r) for r in read_delimited(spark, out, df.schema).collect())
    assert back == sorted(rows)


def test_create_or_load_rejects_other_schema(spark):
    loc = tempfile.mkdtemp(prefix="table-") + "/t"
    name = unique_name("events")
    TB.create_or_load(spark, name, EVENT_ROW, "orc", location=loc)
    assert TB.create_or_load(spark, name, EVENT_ROW, "orc", location=loc) == name
    from pyspark.sql import types as T
    other = T.StructType(EVENT_ROW.fields[:4])
    with pytest.raises(TB.SchemaMismatch):
        TB.create_or_load(spark, name, other, "orc", location=loc)
    assert spark.table(name).count() == 0


def test_overwrite_keeps_only_touched_partitions(spark):
    loc = tempfile.mkdtemp(prefix="table-") + "/t"
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("p", T.StringType())])
    name = TB.create_or_load(spark, unique_name("parts"), schema, "orc", ["p"], loc)
    TB.append(spark.createDataFrame([(1, "a"), (2, "b")], schema), name)
    TB.overwrite_partitions(spark.createDataFrame([(3, "b")], schema), name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "a"), (3, "b")]
    flat = TB.create_or_load(spark, unique_name("flat"), T.StructType(schema.fields[:1]), "orc",
                             location=tempfile.mkdtemp(prefix="table-") + "/f")
    TB.overwrite_partitions(spark.createDataFrame([(1,)], "v int"), flat)
    TB.overwrite_partitions(spark.createDataFrame([(2,)], "v int"), flat)
    assert [r[0] for r in spark.table(flat).collect()] == [2]


def test_export_leaves_foreign_folders_alone(spark):
    foreign = tempfile.mkdtemp(prefix="foreign-")
    open(os.path.join(foreign, "keep.txt"), "w").write("not ours")
    df = spark.createDataFrame([(1,)], "v int")
    with pytest.raises(FileExistsError):
        export_delimited(df, foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))


def test_create_or_load_twice_doubles_rows(spark):
    loc = tempfile.mkdtemp(prefix="table-") + "/t"
    name = unique_name("events")
    df = spark.createDataFrame([("u", 1, "e", None, dt.datetime(2024, 3, 1)),
                                ("u", 1, "e", None, dt.datetime(2024, 3, 1))], EVENT_ROW)
    for _ in range(2):
        TB.append(df, TB.create_or_load(spark, name, EVENT_ROW, "orc", location=loc))
    assert spark.table(name).count() == 4
