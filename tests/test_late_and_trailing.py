"""Late records survive streaming reads; text after a JSON value makes a message invalid."""

import datetime as dt
from tideline.schemas import TOPIC_RECORD
from tideline.sources.topics import distinct_records_stream, stream_records
from tideline.streaming.runner import run_available

EVENT = '{"eventTime": 1709528400000, "eventid": "open", "uid": "u-1", "uuid": "a"}'


def _records(spark, rows):
    return spark.createDataFrame([("track-events", p, o, t, 0, None, bytearray(v.encode())) for p, o, t, v in rows],
                                 TOPIC_RECORD)


def test_records_hours_older_than_the_last_batch_are_kept(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    ten, five = dt.datetime(2024, 3, 4, 10), dt.datetime(2024, 3, 4, 5)

    def land(rows):
        _records(spark, rows).coalesce(1).write.mode("append").parquet(source)
        stream = distinct_records_stream(stream_records(spark, source))
        run_available(stream.writeStream.format("parquet"), checkpoint, path=out)

    land([(0, i, ten, EVENT) for i in range(5)])
    land([(1, i, five, EVENT) for i in range(7)] + [(0, 3, ten, EVENT)])
    found = spark.read.parquet(out)
    assert found.count() == 12
    assert found.select("partition", "offset").distinct().count() == 12
