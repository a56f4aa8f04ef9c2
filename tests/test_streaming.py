"""Streaming jobs: restarts, replays, failing sinks and late rows."""

import datetime as dt
import os
import tempfile

import pytest

from tideline.schemas import TOPIC_RECORD
from tideline.session import unique_name
from tideline.sources import topics as S
from tideline.streaming.counting import latest_count, running_record_count
from tideline.streaming.ingest import ingest_events

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 4, 5, 0, tzinfo=UTC)


def _land(spark, folder, name, rows):
    """Land made-up topic records as one new file of a topic folder."""
    df = spark.createDataFrame([("track-events", p, o, T0 + dt.timedelta(seconds=o), 0, None, v)
                                for p, o, v in rows], TOPIC_RECORD)
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _msg(i, uuid=None):
    u = f',"uuid":"{uuid}"' if uuid else ""
    return f'{{"eventTime":{1709528400000 + i},"eventid":"e","uid":"u{i}"{u}}}'.encode()


def test_ingest_resumes_without_duplicates(spark):
    run = tempfile.mkdtemp(prefix="ingest-")
    landing = f"{run}/landing"
    _land(spark, landing, "slice=1", [(0, i, _msg(i)) for i in range(5)] + [(0, 0, _msg(0)), (0, 9, b"{bad")])
    table = unique_name("events")
    ingest_events(spark, landing, table, f"{run}/ck", quarantine_table=table + "_q", location=f"{run}/t",
                  quarantine_location=f"{run}/q")
    ingest_events(spark, landing, table, f"{run}/ck", quarantine_table=table + "_q", location=f"{run}/t",
                  quarantine_location=f"{run}/q")
    assert spark.table(table).count() == 5
    _land(spark, landing, "slice=2", [(1, i, _msg(10 + i)) for i in range(3)])
    ingest_events(spark, landing, table, f"{run}/ck", quarantine_table=table + "_q", location=f"{run}/t",
                  quarantine_location=f"{run}/q")
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 8
    assert [r["reason"] for r in spark.table(table + "_q").collect()] == ["not_json"]


def test_running_count_counts_each_record_once(spark):
    run = tempfile.mkdtemp(prefix="count-")
    landing = f"{run}/landing"
    _land(spark, landing, "slice=1", [(0, i, _msg(i)) for i in range(4)] + [(0, 1, _msg(1)), (0, 7, None)])
    running_record_count(spark, landing, f"{run}/n", f"{run}/ck")
    assert latest_count(spark, f"{run}/n").first()["n"] == 5
    _land(spark, landing, "slice=2", [(0, 3, _msg(3)), (1, 0, b"junk")])
    running_record_count(spark, landing, f"{run}/n", f"{run}/ck")
    assert latest_count(spark, f"{run}/n").first()["n"] == 6


def test_strict_ingestion_fails_without_committing(spark):
    run = tempfile.mkdtemp(prefix="strict-")
    landing = f"{run}/landing"
    _land(spark, landing, "slice=1", [(0, 0, _msg(0)), (0, 1, b"{bad")])
    table = unique_name("events")
    with pytest.raises(Exception):
        ingest_events(spark, landing, table, f"{run}/ck", strict=True, location=f"{run}/t")
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 0
