"""Whole jobs over small tables, against results worked out by hand."""

import datetime as dt
import json
from collections import Counter

import pytest
from tideline.plans import table_jobs as tbl
from tideline.plans.topic_jobs import LEGACY_TOPIC
from tideline.schemas import EVENT_ROW, PEOPLE_ROW, TOPIC_RECORD

FIVE = 1709528400000  # 2024-03-04 05:00:00 UTC
ARRIVED = dt.datetime(2024, 3, 4, 5, 0, 30, tzinfo=dt.timezone.utc)


@pytest.fixture
def folder(spark, tmp_path):
    """Writes tables into a new data folder and returns its path."""
    def write(messages=(), events=(), people=()):
        # Made-up messages: (topic, JSON value or bytes), a second apart.
        rows = [(topic, 0, i, ARRIVED + dt.timedelta(seconds=i), 0, None,
                 m if isinstance(m, bytes) else json.dumps(m).encode()) for i, (topic, m) in enumerate(messages)]
        for name, data, schema in [("topic_records", rows, TOPIC_RECORD), ("event_table", list(events), EVENT_ROW),
                                   ("people_feed", list(people), PEOPLE_ROW)]:
            spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def event(millis, uuid=None):
    return ("u", millis, "e", uuid, dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis))


def test_hourly_insert_places_rows_by_utc_hour(spark, folder):
    data = folder(events=[event(FIVE - 1), event(FIVE), event(FIVE)])
    rows = tbl.hourly_table_insert(spark, data).select("dt", "hr", "eventTime").collect()
    assert Counter(map(tuple, rows)) == {("2024-03-04", "04", FIVE - 1): 1, ("2024-03-04", "05", FIVE): 2}


def test_warehouse_load_and_preview(spark, folder):
    data = folder([(LEGACY_TOPIC, {"uid": f"u{i}", "eventid": "e", "ts": FIVE}) for i in range(12)])
    rows = tbl.hourly_warehouse_load(spark, data).select("uid", "dt", "hr").collect()
    assert sorted(map(tuple, rows)) == sorted((f"u{i}", "2024-03-04", "05") for i in range(12))
    assert tbl.limit_preview(spark, data).count() == 10


def test_people_by_year_and_bucket(spark, folder):
    people = [(i, f"n{i}", 30, dt.datetime(2020 + i % 2, 6, 1)) for i in range(20)]
    named = [dict(zip(["id", "name", "age", "ts"], p)) for p in people]
    data = folder(people=[tuple(p[f] for f in PEOPLE_ROW.fieldNames()) for p in named])
    stored = tbl.table_write_year_bucket(spark, data).select("id", "ts_year", "id_bucket").collect()
    assert sorted((r[0], r[1]) for r in stored) == [(i, 2020 + i % 2) for i in range(20)]
    counts = {(r["ts_year"], r["id_bucket"]): r["rows"] for r in tbl.people_bucket_counts(spark, data).collect()}
    assert counts == Counter((r[1], r[2]) for r in stored)
