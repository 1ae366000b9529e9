"""Laws that hold between the layers, on the odd tables, and independence from partitioning."""
from telemetry_engine.operators import quality


def test_dedup_survivor_is_deterministic(spark):
    # Made-up copies of one reading that differ in speed.
    rows = [("e1", "a1", "2025-03-05T10:00:00", 100.0, s, None) for s in (3.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "event_uuid string, athlete_id string, timestamp string, heart_rate double, speed double, location string")
    picks = {quality.deduplicate(df.repartition(n)).first()["speed"] for n in (1, 2, 3)}
    assert picks == {1.0}
