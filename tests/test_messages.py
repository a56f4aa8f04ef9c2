"""Parsing event messages: validity rules, reasons, strict mode."""

import datetime as dt

import pytest


from tideline.operators import parse as P
from tideline.schemas import TOPIC_RECORD

# Made-up messages; each exercises one validity rule.
MESSAGES = [
    (b'{"eventTime":1609459200001,"eventid":"Pay","uid":"User-1","uuid":"a"}', None),
    (b'{"eventTime":1,"eventid":"Pay","uid":"User-1","uuid":"b","extra":{"x":[1]}}', None),
    (b'{"eventTime":"12","eventid":"Pay","uid":"User-1","uuid":"c"}', None),
    (b'{"eventTime":5,"eventid":"Pay","uid":7,"uuid":"d"}', None),
    (b'{"eventTime":5,"eventid":"Search Product","uid":"x"}', None),
    (b'{"eventTime":5,"eventid":"e","uid":"x","uuid":null}', None),
    (b'{\n  "eventTime": 5,\n  "eventid": "e",\n  "uid": "x"\n}', None),
    (None, "null_value"),
    (b"\xff\xfe\x00", "not_utf8"),
    (b"{bad", "not_json"),
    (b"", "not_json"),
    (b'{"eventTime": }', "not_json"),
    (b"null", "not_object"),
    (b"[]", "not_object"),
    (b'{"eventTime":5,"eventid":"e","UID":"x"}', "missing_uid"),
    (b'{"eventTime":5,"eventid":"e","uid":null}', "missing_uid"),
    (b'{"eventTime":5,"uid":"x"}', "missing_eventid"),
    (b'{"eventid":"e","uid":"x"}', "missing_eventTime"),
    (b'{"eventTime":null,"eventid":"e","uid":"x"}', "missing_eventTime"),
    (b'{"eventTime":"12a","eventid":"e","uid":"x"}', "bad_type"),
    (b'{"eventTime":1.5,"eventid":"e","uid":"x"}', "bad_type"),
    (b'{"eventTime":5,"eventid":3,"uid":"x"}', "bad_type"),
    (b'{"eventTime":5,"eventid":"e","uid":true}', "bad_type"),
    (b'{"eventTime":5,"eventid":"e","uid":"x","uuid":5}', "bad_type"),
]


def _records(spark, values):
    ts = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [("track-events", 0, i, ts, 0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_reasons_follow_the_check_order(spark):
    recs = _records(spark, [m for m, _ in MESSAGES])
    got = {r["offset"]: r["reason"] for r in P.quarantine(recs).collect()}
    want = {i: reason for i, (_, reason) in enumerate(MESSAGES) if reason}
    assert got == want


def test_valid_rows_and_values(spark):
    recs = _records(spark, [m for m, _ in MESSAGES])
    rows = {r["offset"]: r for r in P.parse_events(recs, keep=["offset"]).collect()}
    assert set(rows) == {i for i, (_, reason) in enumerate(MESSAGES) if reason is None}
    assert rows[0]["ts"] == dt.datetime(2021, 1, 1, 0, 0, 0, 1000)
    assert rows[2]["eventTime"] == 12
    assert rows[3]["uid"] == "7"
    assert rows[4]["uuid"] is None and rows[4]["eventid"] == "Search Product"
    assert rows[5]["uuid"] is None
    assert rows[6]["eventTime"] == 5


def test_strict_mode_fails_on_first_invalid(spark):
    recs = _records(spark, [MESSAGES[0][0], b"{bad"])
    with pytest.raises(Exception, match="invalid record"):
        P.parse_events(recs, strict=True).collect()
    assert P.parse_events(_records(spark, [MESSAGES[0][0]]), strict=True).count() == 1


def test_landed_copies_count_once_but_resends_twice(spark):
    msg = MESSAGES[0][0]
    ts = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [("track-events", 0, 1, ts, 0, None, msg), ("track-events", 0, 1, ts, 0, None, msg),
            ("track-events", 1, 7, ts, 0, None, msg)]
    recs = spark.createDataFrame(rows, TOPIC_RECORD)
    assert P.topic_events(recs).count() == 2


def test_legacy_time_field_per_topic(spark):
    ts = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [("track-events", 0, 0, ts, 0, None, b'{"eventTime":5,"eventid":"e","uid":"x"}'),
            ("track-events-v0", 0, 0, ts, 0, b"x", b'{"ts":6,"eventid":"e","uid":"x"}'),
            ("track-events-v0", 0, 1, ts, 0, b"x", b'{"eventTime":6,"eventid":"e","uid":"x"}')]
    got = P.multi_topic_events(spark.createDataFrame(rows, TOPIC_RECORD),
                               {"track-events": "eventTime", "track-events-v0": "ts"}).collect()
    assert sorted((r["topic"], r["eventTime"]) for r in got) == [("track-events", 5), ("track-events-v0", 6)]


def test_projection_by_position(spark):
    from pyspark.sql import types as T
    df = spark.createDataFrame([("u", "e", None, 9)], "uid string, eventid string, uuid string, ts bigint")
    target = T.StructType([T.StructField("uid", T.StringType()), T.StructField("eventid", T.StringType()),
                           T.StructField("uuid", T.StringType()), T.StructField("eventTime", T.LongType())])
    out = P.project_by_position(df, target)
    assert out.columns == ["uid", "eventid", "uuid", "eventTime"]
    assert out.first()["eventTime"] == 9
