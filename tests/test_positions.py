"""Reading from consumer-group positions, and lag with offset gaps."""

import datetime as dt

from tideline.schemas import CONSUMER_OFFSET, TOPIC_RECORD
from tideline.sources import topics as S

UTC = dt.timezone.utc
TS = dt.datetime(2024, 3, 4, tzinfo=UTC)


def _records(spark):
    # Made-up records: partition 0 offsets 0-4, partition 1 offsets 0, 2, 5 (gaps),
    # partition 2 offsets 0-1, one landed twice.
    rows = [("t", 0, o, TS, 0, None, b"v") for o in range(5)]
    rows += [("t", 1, o, TS, 0, None, b"v") for o in (0, 2, 5)]
    rows += [("t", 2, o, TS, 0, None, None) for o in (0, 1, 1)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def _offsets(spark):
    rows = [("g", "t", 0, 0, TS), ("g", "t", 1, 2, TS), ("h", "t", 1, 9, TS)]
    return spark.createDataFrame(rows, CONSUMER_OFFSET)


def _keys(df):
    return sorted((r["partition"], r["offset"]) for r in df.collect())


def test_latest_skips_partitions_without_position(spark):
    pos = S.group_positions(_offsets(spark), "g", "t")
    got = _keys(S.read_from_positions(_records(spark), pos, "t", missing="latest"))
    assert got == [(0, o) for o in range(5)] + [(1, 2), (1, 5)]


def test_committed_reads_whole_partitions_without_commit(spark):
    pos = S.group_positions(_offsets(spark), "g", "t")
    got = _keys(S.read_from_positions(_records(spark), pos, "t", missing="earliest"))
    assert got == [(0, o) for o in range(5)] + [(1, 2), (1, 5), (2, 0), (2, 1)]


def test_lag_counts_records_not_offset_differences(spark):
    lag = {(r["group_id"], r["partition"]): (r["committed"], r["next_offset"], r["pending"])
           for r in S.consumer_lag(_offsets(spark), _records(spark)).collect()}
    assert lag == {("g", 0): (0, 5, 5), ("g", 1): (2, 6, 2), ("h", 1): (9, 6, 0)}


def test_end_offsets_count_distinct_records(spark):
    ends = {r["partition"]: (r["first_offset"], r["next_offset"], r["records"])
            for r in S.end_offsets(_records(spark)).collect()}
    assert ends == {0: (0, 5, 5), 1: (0, 6, 3), 2: (0, 2, 2)}


def test_stream_and_batch_reads_agree(spark, sf0001):
    from collections import Counter
    from tideline.plans import topic_jobs as top
    streamed = Counter(tuple(r) for r in top.topic_read_earliest(spark, sf0001).collect())
    batch = S.read_earliest(S.read_records(spark, f"{sf0001}/topic_records.parquet"))
    assert streamed == Counter(tuple(r) for r in batch.collect())
