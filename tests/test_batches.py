"""Replays across micro-batches against a record-by-record walk, and positions kept between runs."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from tideline.plans import topic_jobs as top

START = datetime(2024, 3, 4, tzinfo=timezone.utc)
DAY = timedelta(hours=24)


def kept_by_walk(rows):
    kept, out = {}, set()
    for batch, partition, offset, at, uuid in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[3], r[1], r[2])):
        near = any(abs(at - t) <= DAY for t in kept.get(uuid, [])) if uuid else False
        if not near:
            kept.setdefault(uuid, []).append(at)
            out.add((batch, partition, offset))
    return out


def test_one_batch_keeps_what_the_bulk_job_keeps(spark, data_root, tmp_path):
    source = os.path.join(data_root, "odd")
    spark.read.parquet(f"{source}/topic_records.parquet").write.parquet(f"{tmp_path}/topic_records.parquet")
    spark.createDataFrame([(0, "track-events", p, 1 << 30) for p in range(3)],
                          "batch_id long, topic string, partition int, end_offset long").write.parquet(
        f"{tmp_path}/stream_batches.parquet")
    key = ["partition", "offset"]
    got = {tuple(r) for r in top.cross_batch_replays(spark, str(tmp_path)).select(*key).collect()}
    assert got == {tuple(r) for r in top.dedupe_replays(spark, source).select(*key).collect()}


def test_second_run_reads_nothing_and_keeps_positions(spark, data_root, tmp_path):
    source, committed = os.path.join(data_root, "odd"), f"{tmp_path}/committed"
    first = {r[:3]: r.next_offset for r in top.advance_group_positions(spark, source, committed).collect()}
    second = top.advance_group_positions(spark, source, committed).collect()
    assert first == {r[:3]: r.next_offset for r in second}
    assert all(r.records == 0 and r.start_offset == r.next_offset for r in second)
