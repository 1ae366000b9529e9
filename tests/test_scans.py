"""Recurrences over small Arrow batches, so that buckets and series go on from one to the next."""

import math
import random

import pytest

from telemetry_engine.operators.scans import clamped_running_sum, exponential_smoothing
from telemetry_engine.operators.series import add_buckets


@pytest.mark.parametrize("batch", [1, 3, 7, 1000])
def test_recurrences_equal_a_sequential_pass(spark, batch):
    draw = random.Random(batch)
    # Made-up series: one long, some short, one without any value.
    rows = [(key, i, draw.choice([None, draw.uniform(-20, 20)]) if key != "none" else None)
            for key, size in {"long": 150, "a": 1, "b": 9, "c": 20, "none": 5}.items() for i in range(size)]
    frame = spark.createDataFrame(rows, "k string, i int, x double").selectExpr("*", "timestamp_seconds(i * 600) AS t", "lpad(i, 5, '0') AS id")
    series = add_buckets(frame, "k", "t", "id")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        smooth = {(r.k, r.i): r.y for r in exponential_smoothing(series, ["t", "id"], "x", "y", 0.25).collect()}
        clamped = {(r.k, r.i): r.y for r in clamped_running_sum(series, ["t", "id"], "x", "y", -5.0, 15.0, 2.0).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    state, total, last = None, 2.0, None
    for key, i, x in rows:
        if key != last:
            state, total, last = None, 2.0, key
        if x is not None:
            state = x if state is None else state + 0.25 * (x - state)
            total = min(15.0, max(-5.0, total + x))
        assert smooth.pop((key, i)) == (None if state is None else pytest.approx(state, abs=1e-9))
        assert math.isclose(clamped.pop((key, i)), total, abs_tol=1e-9)
    assert not smooth and not clamped
