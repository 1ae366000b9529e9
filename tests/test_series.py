"""Bucketed series operators against a plain sequential pass over each series.

The generated series use minute buckets, bursts, long gaps, repeated instants
and missing times, so look-back crosses many bucket boundaries and empty spans.
"""

import math
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from telemetry_engine.functions.time import strict_event_time
from telemetry_engine.operators.scans import clamped_running_sum, exponential_smoothing, running_sum
from telemetry_engine.operators.series import add_buckets, previous_row

SCHEMA = "athlete_id string, event_uuid string, timestamp string, heart_rate double, speed double, location string, name string, country string, team string"


def _canon(df):
    """Rows as sortable tuples, NaN made comparable."""
    def fix(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(fix(v) for v in r) for r in df.collect()), key=str)


def _make_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    t0 = datetime(2025, 3, 5, 10, 0, 0)
    for i in range(n):
        athlete = rnd.choice(["a1", "a1", "a1", "a2", "a3", None])
        jump = rnd.choice([0, 0.3, 1, 1, 2, 45, 400])
        t0 = t0 + timedelta(seconds=jump)
        ts = t0.strftime("%Y-%m-%dT%H:%M:%S") + (f".{rnd.randint(0, 999999):06d}" if rnd.random() < 0.5 else "")
        if rnd.random() < 0.08:
            ts = None
        speed = None if rnd.random() < 0.05 else round(rnd.uniform(0, 15), 2)
        rows.append((athlete, f"u{seed}-{i:04d}", ts, float(rnd.randint(60, 220)), speed, None, None, None, None))
    return rows


def _brute_gold(pdf: pd.DataFrame) -> dict:
    """Sequential reference: per athlete, sort by (time nulls first, id) and walk the rows."""
    out = {}
    pdf = pdf.copy()
    pdf["t"] = pd.to_datetime(pdf["timestamp"], format="%Y-%m-%dT%H:%M:%S.%f", errors="coerce")
    missing = pdf["t"].isna() & pdf["timestamp"].notna()
    pdf.loc[missing, "t"] = pd.to_datetime(pdf.loc[missing, "timestamp"], format="%Y-%m-%dT%H:%M:%S", errors="coerce")
    pdf["key"] = pdf["athlete_id"].fillna("\x00")
    for _, g in pdf.groupby("key", sort=False):
        g = g.assign(tnull=g["t"].isna()).sort_values(["tnull", "t", "event_uuid"], ascending=[False, True, True])
        hrs, prev = [], None
        for r in g.itertuples():
            hrs.append(r.heart_rate)
            window = hrs[-10:]
            mean = sum(window) / len(window)
            acc = None
            if prev is not None and not pd.isna(r.speed) and not pd.isna(prev.speed) and not pd.isna(r.t) and not pd.isna(prev.t):
                ms = (r.t - prev.t) // timedelta(milliseconds=1)
                dv = r.speed - prev.speed
                acc = (math.copysign(math.inf, dv) if dv != 0 else math.nan) if ms == 0 else dv / (ms / 1000)
            out[r.event_uuid] = (mean, acc)
            prev = r
    return out


def test_previous_row_crosses_buckets(spark):
    rows = _make_rows(11)
    base = spark.createDataFrame(rows, SCHEMA).withColumn("event_time", strict_event_time("timestamp"))
    base = add_buckets(base, "athlete_id", "event_time", "event_uuid", "minute")
    order = [F.col("event_time").asc_nulls_first(), F.col("event_uuid").asc()]
    desc = [F.col("event_time").desc_nulls_last(), F.col("event_uuid").desc()]
    got = {r["event_uuid"]: (r["_has_prev"], r["_prev_event_uuid"]) for r in previous_row(base, order, desc, ["event_uuid"]).collect()}
    pdf = base.select("athlete_id", "event_uuid", "event_time").toPandas()
    pdf["key"] = pdf["athlete_id"].fillna("\x00")
    for _, g in pdf.groupby("key"):
        g = g.assign(tnull=g["event_time"].isna()).sort_values(["tnull", "event_time", "event_uuid"], ascending=[False, True, True])
        prev = None
        for uid in g["event_uuid"]:
            assert got[uid] == (prev is not None, prev)
            prev = uid


def _series_frame(spark, values, unit="minute", max_bucket_rows=1_000_000):
    t0 = datetime(2025, 3, 5, 10, 0, 0)
    rows = [("a1", f"u{i:03d}", t0 + timedelta(seconds=37 * i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "athlete_id string, event_uuid string, event_time timestamp, x double")
    return add_buckets(df, "athlete_id", "event_time", "event_uuid", unit, max_bucket_rows=max_bucket_rows)


def test_exponential_smoothing_small_case(spark):
    df = _series_frame(spark, [100.0, 100.0, 160.0])
    rows = sorted(exponential_smoothing(df, ["event_time", "event_uuid"], "x", "s").collect(), key=lambda r: r["event_uuid"])
    assert [round(r["s"], 6) for r in rows] == [100.0, 100.0, 106.0]


def test_clamped_running_sum_small_case(spark):
    df = _series_frame(spark, [-0.3, 0.4, 20.0, -0.5])
    rows = sorted(clamped_running_sum(df, ["event_time", "event_uuid"], "x", "v").collect(), key=lambda r: r["event_uuid"])
    assert [round(r["v"], 9) for r in rows] == [0.0, 0.4, 15.0, 14.5]


@pytest.mark.parametrize("seed,unit,limit", [(5, "minute", 1_000_000), (6, "minute", 1_000_000), (7, "day", 4)])
def test_scans_match_sequential(spark, seed, unit, limit):
    rnd = random.Random(seed)
    values = [None if rnd.random() < 0.1 else rnd.uniform(-6, 6) for _ in range(300)]
    df = _series_frame(spark, values, unit, limit)
    order = ["event_time", "event_uuid"]
    ewm = {r["event_uuid"]: r["s"] for r in exponential_smoothing(df, order, "x", "s", 0.1).collect()}
    clamp = {r["event_uuid"]: r["v"] for r in clamped_running_sum(df, order, "x", "v").collect()}
    total = {r["event_uuid"]: r["c"] for r in running_sum(df, [F.col("event_time"), F.col("event_uuid")], "x", "c").collect()}
    s, v, c = None, 0.0, 0.0
    for i, x in enumerate(values):
        uid = f"u{i:03d}"
        if x is not None:
            s = x if s is None else s + 0.1 * (x - s)
            v = min(15.0, max(0.0, v + x))
            c += x
        assert (ewm[uid] is None and s is None) or abs(ewm[uid] - s) < 1e-9
        assert abs(clamp[uid] - v) < 1e-9
        assert abs(total[uid] - c) < 1e-9


def test_exponential_smoothing_with_initial_state(spark):
    df = _series_frame(spark, [100.0, 100.0, 160.0])
    rows = sorted(exponential_smoothing(df, ["event_time", "event_uuid"], "x", "s", 0.1, initial=80.0).collect(),
                  key=lambda r: r["event_uuid"])
    assert [round(r["s"], 6) for r in rows] == [82.0, 83.8, 91.42]


def test_moving_average_matches_rolling_mean(spark):
    from telemetry_engine.operators.series import moving_average

    rnd = random.Random(9)
    values = [None if rnd.random() < 0.1 else float(rnd.randint(50, 200)) for _ in range(200)]
    df = _series_frame(spark, values)
    order = [F.col("event_time").asc(), F.col("event_uuid").asc()]
    desc = [F.col("event_time").desc(), F.col("event_uuid").desc()]
    got = {r["event_uuid"]: r["m"] for r in moving_average(df, "x", 10, order, desc, "m").collect()}
    expected = pd.Series(values, dtype="float64").rolling(10, min_periods=1).mean()
    for i, e in enumerate(expected):
        g = got[f"u{i:03d}"]
        assert (g is None and pd.isna(e)) or abs(g - e) < 1e-9
