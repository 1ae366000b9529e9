"""Training queries against SQL and brute force, and the topic's way to Gold."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from tests.compare import duck, mismatches

from telemetry_engine.operators import series, training
from telemetry_engine.plans import topic
from telemetry_engine.plans import training as plans
from telemetry_engine.schemas import BRONZE_SCHEMA

START = datetime(2025, 3, 5, 9, 59, 50)


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (plans.repair_heart_rate, plans.REPAIR_HEART_RATE_SQL),
        (plans.daily_distance_standings, plans.DAILY_STANDINGS_SQL),
        (plans.session_fatigue_drift, plans.SESSION_DRIFT_SQL),
        (plans.activity_map, plans.ACTIVITY_MAP_SQL),
    ],
)
def test_queries_equal_sql(spark, request, data, query, sql):
    folder = request.getfixturevalue(data)
    assert mismatches(query(spark, folder), duck(folder), sql) == []


def reading(key: str, seconds: float, heart_rate, speed=10.0, location="1.0,2.0", athlete="a") -> tuple:
    time = START + timedelta(seconds=seconds)
    return key, athlete, time.isoformat(), heart_rate, speed, location


def test_repair_equals_a_walk_through_the_series(spark, monkeypatch):
    """Made-up readings of one busy athlete, cut into many small buckets, with long stretches of lost rates."""
    monkeypatch.setattr(series, "SPLIT_QUANTILES", 8)
    monkeypatch.setattr(series.add_buckets, "__defaults__", ("hour", 2, 40))
    draw = np.random.default_rng(4)
    times = np.cumsum(draw.choice([0, 1, 2, 4, 1800], 900, p=[0.1, 0.5, 0.3, 0.09, 0.01]))
    rates = [None if x < 0.3 else float("nan") if x < 0.35 else 300.0 if x < 0.5 else float(50 + 100 * x) for x in draw.random(900)]
    rows = [reading(f"{i:04}", int(t), rate) for i, (t, rate) in enumerate(zip(times, rates, strict=True))]
    bronze = spark.createDataFrame(rows, BRONZE_SCHEMA).repartition(3)
    found = {r.event_uuid: (r.repaired_hr, r.status) for r in training.repair_heart_rate(training.readings_to_repair(bronze)).collect()}
    good = [i for i, rate in enumerate(rates) if rate is not None and 0 < rate <= 220]
    assert len(found) == len(rows)
    for i, (t, rate) in enumerate(zip(times.tolist(), rates, strict=True)):
        a, b = max((g for g in good if g < i), default=None), min((g for g in good if g > i), default=None)
        expected = None, "missing"
        if i in good:
            expected = rate, "measured"
        elif a is not None and b is not None and times[b] - times[a] <= 10:
            part = (t - times[a]) / (times[b] - times[a]) if times[b] > times[a] else 0.5
            expected = rates[a] + part * (rates[b] - rates[a]), "interpolated"
        assert found[f"{i:04}"] == (pytest.approx(expected[0]), expected[1])


def test_a_usable_copy_is_preferred(spark):
    rows = [reading("x", 0, None), reading("x", 0, 400.0), reading("x", 0, 90.0), reading("y", 1, None, athlete=None)]
    found = training.repair_heart_rate(training.readings_to_repair(spark.createDataFrame(rows, BRONZE_SCHEMA))).collect()
    assert [(r.event_uuid, r.repaired_hr, r.status) for r in found] == [("x", 90.0, "measured")]


def test_distance_over_midnight_and_pauses(spark):
    late = 14 * 3600 + 5  # five seconds before midnight
    rows = [reading("a", late, 90.0, 36.0), reading("b", late + 8, 90.0, 36.0), reading("c", late + 3600, 90.0, 36.0), reading("d", late + 3601, 90.0, None)]
    rows += [reading("e", late + 100, 90.0, 36.0, athlete="b"), reading("f", late + 118, 90.0, 64.8, athlete="b")]
    standings = training.daily_standings(training.covered_distances(spark.createDataFrame(rows, BRONZE_SCHEMA)))
    found = {(str(r.day), r.athlete_id): (round(r.distance_km, 9), r.standing) for r in standings.collect()}
    assert found == {("2025-03-05", "a"): (0.0, 1), ("2025-03-06", "a"): (0.18, 1), ("2025-03-06", "b"): (0.18, 1)}


def test_map_cells(spark):
    # Made-up locations: the first four are usable.
    places = ["-0.1,0.25", "0.000000,0.000000", "90,-180", "0.2,0.2", "90.1,0", "1.0, 2.0", "1,2,3", "north", "1e1,2", None, ".5,1", "1,2\n"]
    rows = [reading(str(i), i, 90.0, float(i), place) for i, place in enumerate(places)]
    found = {(r.cell_lat, r.cell_lon): r.readings for r in training.activity_map(spark.createDataFrame(rows, BRONZE_SCHEMA)).collect()}
    assert found == {(-0.25, 0.25): 1, (0.0, 0.0): 2, (90.0, -180.0): 1, (None, None): 8}


def rows_of(frame) -> list:
    return sorted(map(str, frame.collect()))
