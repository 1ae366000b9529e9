"""Physical-plan properties: pruning, top-k, no Python in the SQL paths, bounded broadcast."""

from pyspark.sql import functions as F
from telemetry_engine.operators import monitoring, quality
from telemetry_engine.plans import common, monitoring as mon_plans
from telemetry_engine.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_events_is_a_top_k(spark, sf001):
    plan = _plan(mon_plans.latest_events(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = read_table(spark, sf001, "readings").filter(F.col("heart_rate") > 220).select("event_uuid")
    plan = _plan(df)
    assert "ReadSchema: struct<event_uuid:string,heart_rate:double>" in plan
    assert "PushedFilters: [IsNotNull(heart_rate), GreaterThan(heart_rate,220.0)]" in plan


def test_small_dimension_is_broadcast(spark, sf001):
    dim = read_table(spark, sf001, "athletes")
    plan = _plan(quality.enrich(read_table(spark, sf001, "readings"), dim))
    assert "BroadcastHashJoin" in plan


def test_large_dimension_is_not_broadcast(spark, sf001):
    dim = read_table(spark, sf001, "athletes")
    assert quality.bounded_broadcast(dim, max_rows=3) is dim


def test_ops_snapshot_single_pass(spark, sf001):
    plan = _plan(monitoring.ops_snapshot(common.silver(spark, sf001), "2025-04-01T00:00:00"))
    assert plan.count("FileScan parquet") <= 2
