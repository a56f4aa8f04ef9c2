"""Plan shape: no Python in the parse path, pruned scans, pruned partitions."""

from tideline.plans import table_jobs as tbl
from tideline.plans import topic_jobs as top


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_runs_in_the_jvm_and_reads_only_needed_columns(spark, sf0001):
    plan = _plan(top.parse_events(spark, sf0001))
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
    assert "timestampType" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "key:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_hour_read_prunes_partitions(spark, sf0001):
    df = tbl.read_hour_partition(spark, sf0001, "2024-03-04", "05")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(dt" in plan and "(hr#" in plan
    assert df.filter("dt <> '2024-03-04' OR hr <> '05'").count() == 0
    assert tbl.read_hour_partition(spark, sf0001, "2024-03-04", "5").count() == 0


def test_scan_only_reads_kept_columns(spark, sf0001):
    plan = _plan(top.capture_end_offsets(spark, sf0001))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "value" not in schema and "key" not in schema
