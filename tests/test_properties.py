"""Flattening event properties into typed columns."""

import datetime as dt

from tideline.operators.properties import flatten_properties
from tideline.schemas import TOPIC_RECORD

UTC = dt.timezone.utc

# Made-up messages: typed properties, wrong types, a missing object, unknown keys.
MESSAGES = [
    b'{"eventTime":1,"eventid":"Pay","uid":"u","uuid":"a","properties":{"$os":"iOS","$os_version":17,'
    b'"$is_login":true,"$screen_width":828,"itemType":"\xe4\xb8\x8a\xe8\xa1\xa3 ","itemNames":["x","y"],'
    b'"itemPrice":-5,"payMethod":"card","unknown":1}}',
    b'{"eventTime":1,"eventid":"Pay","uid":"u","uuid":"b","properties":{"$os":5,"$os_version":"17",'
    b'"$is_login":"true","itemNames":"x","itemPrice":1.5,"$screen_width":99999999999}}',
    b'{"eventTime":1,"eventid":"Pay","uid":"u","uuid":"c"}',
    b'{"eventTime":1,"eventid":"Pay","uid":"u","uuid":"d","properties":[1]}',
    b'{"eventid":"Pay","uid":"u","uuid":"e","properties":{"$os":"iOS"}}',
]


def test_typed_columns_and_misfits(spark):
    ts = dt.datetime(2024, 3, 4, tzinfo=UTC)
    recs = spark.createDataFrame([("track-events", 0, i, ts, 0, None, m) for i, m in enumerate(MESSAGES)],
                                 TOPIC_RECORD)
    rows = {r["uuid"]: r for r in flatten_properties(recs).collect()}
    assert set(rows) == {"a", "b"}
    a, b = rows["a"], rows["b"]
    assert (a["os"], a["os_version"], a["is_login"], a["screen_width"]) == ("iOS", 17, True, 828)
    assert a["itemType"] == "上衣 " and a["itemNames"] == ["x", "y"] and a["itemPrice"] == -5
    assert a["payMethod"] == "card" and a["pageID"] is None
    assert all(b[c] is None for c in ("os", "os_version", "is_login", "itemNames", "itemPrice", "screen_width"))
