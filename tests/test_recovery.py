"""Repaired messages, archives read back, published and folded hours, on made-up messages."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from tideline.operators.inventory import field_inventory
from tideline.operators.parse import parse_events
from tideline.schemas import TOPIC_RECORD
from tideline.sources.topics import accept_repeated_names, records_by_arrival

ARRIVED = datetime(2024, 3, 4, 5, 0, 30, 1999, tzinfo=timezone.utc)
ARRIVED_MILLIS = 1709528430001
GOOD = {"uid": "u", "eventid": "e", "eventTime": 5, "uuid": "x"}


def records(spark, values, topic="track-events"):
    accept_repeated_names(spark)
    rows = [(topic, 0, i, ARRIVED, 0, None, v if v is None or isinstance(v, bytes) else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_last_of_repeated_names_counts(spark):
    values = ['{"uid": 1, "uid": "u", "eventid": "e", "eventTime": "x", "eventTime": 7}', '{"uid": "u", "eventid": "e", "eventTime": 7, "uid": null}']
    assert [(r.uid, r.eventTime) for r in parse_events(records(spark, values)).collect()] == [("u", 7)]


def test_field_inventory(spark):
    values = ['{"a": 1, "b": {"c": [1, "x", [null, {"d": true}]], "e": []}}', '{"a": "s", "a.b": 1.5, "b": null}', "[]", '{"é\\ud800": 12e400}']
    got = {(r.path, r.type): (r.records, r.conflict) for r in field_inventory(records(spark, values)).collect()}
    assert got == {("a", "number"): (1, True), ("a", "string"): (1, True), ("b", "object"): (1, False), ("b", "null"): (1, False),
                   ("b.c", "number"): (1, True), ("b.c", "string"): (1, True), ("b.c", "object"): (1, True), ("b.c", "null"): (1, False),
                   ("b.c.d", "boolean"): (1, False), ("a.b", "number"): (1, False), ("é?", "number"): (1, False)}


def test_one_shuffle_deals_out_distinct_records_for_every_store(spark):
    recs = records(spark, [json.dumps(GOOD), "junk", None])
    dealt = records_by_arrival(recs.union(recs))
    assert sorted(r.offset for r in dealt.collect()) == [0, 1, 2]
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan and "hashpartitioning" not in plan
