"""Per-athlete series jobs: smoothing, the expected heart-rate model, speed replay, track.

Every series is the refined readings (valid, one per event id, capped) of one
non-null athlete id, ordered by strict event time (unparsable text as null,
first) and then event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_engine.functions.time import strict_event_time
from telemetry_engine.operators.scans import clamped_running_sum, exponential_smoothing, running_sums
from telemetry_engine.operators.series import BUCKET_KEYS, add_buckets, previous_row
from telemetry_engine.plans import common
from telemetry_engine.plans.refine import CLEAN_SQL, STRICT_TIME_SQL

ORDER_COLS = ["event_time", "event_uuid"]


_SERIES_SQL = f"""
SELECT event_uuid, athlete_id, heart_rate, speed,
       row_number() OVER (PARTITION BY athlete_id
                          ORDER BY {STRICT_TIME_SQL.format(c="timestamp")} NULLS FIRST, event_uuid) AS rn
FROM ({CLEAN_SQL}) WHERE athlete_id IS NOT NULL
"""

# Sequential recurrences as recursive SQL, one step per row of each series.
EXPONENTIAL_SMOOTHING_SQL = f"""
WITH RECURSIVE s AS ({_SERIES_SQL}),
r AS (
    SELECT athlete_id, rn, event_uuid, heart_rate AS v FROM s WHERE rn = 1
    UNION ALL
    SELECT s.athlete_id, s.rn, s.event_uuid,
           CASE WHEN s.heart_rate IS NULL THEN r.v WHEN r.v IS NULL THEN s.heart_rate
                ELSE r.v + 0.1 * (s.heart_rate - r.v) END
    FROM r JOIN s ON s.athlete_id = r.athlete_id AND s.rn = r.rn + 1
)
SELECT event_uuid, athlete_id, v AS smoothed_hr FROM r
"""

EXPECTED_HR_SQL = f"""
WITH RECURSIVE s AS (SELECT *, 60 + 10 * speed AS target FROM ({_SERIES_SQL})),
r AS (
    SELECT athlete_id, rn, event_uuid, heart_rate, target AS v FROM s WHERE rn = 1
    UNION ALL
    SELECT s.athlete_id, s.rn, s.event_uuid, s.heart_rate,
           CASE WHEN s.target IS NULL THEN r.v WHEN r.v IS NULL THEN s.target
                ELSE r.v + 0.1 * (s.target - r.v) END
    FROM r JOIN s ON s.athlete_id = r.athlete_id AND s.rn = r.rn + 1
)
SELECT event_uuid, athlete_id, v AS expected_hr, heart_rate - v AS residual FROM r
"""

CLAMPED_SPEED_SQL = f"""
WITH RECURSIVE s AS (
    SELECT *, speed - lag(speed, 1, 0.0) OVER (PARTITION BY athlete_id ORDER BY rn) AS delta FROM ({_SERIES_SQL})
),
r AS (
    SELECT athlete_id, rn, event_uuid, CASE WHEN delta IS NULL THEN 0.0 ELSE greatest(0.0, least(15.0, delta)) END AS v
    FROM s WHERE rn = 1
    UNION ALL
    SELECT s.athlete_id, s.rn, s.event_uuid,
           CASE WHEN s.delta IS NULL THEN r.v ELSE greatest(0.0, least(15.0, r.v + s.delta)) END
    FROM r JOIN s ON s.athlete_id = r.athlete_id AND s.rn = r.rn + 1
)
SELECT event_uuid, athlete_id, v AS replay_speed FROM r
"""

INTEGRATE_TRACK_SQL = f"""
SELECT event_uuid, athlete_id,
       43.6426 + 1e-5 * sum(coalesce(speed, 0)) OVER (PARTITION BY athlete_id ORDER BY rn
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lat,
       CAST(-79.3871 AS DOUBLE) AS lon
FROM ({_SERIES_SQL})
"""


def series_rows(spark: SparkSession, root: str, bucket_unit: str = "day") -> DataFrame:
    clean = common.stored_clean(spark, root).filter(F.col("athlete_id").isNotNull())
    rows = clean.withColumn("event_time", strict_event_time("timestamp"))
    return add_buckets(rows, "athlete_id", "event_time", "event_uuid", bucket_unit)


def _order():
    return [F.col("event_time").asc_nulls_first(), F.col("event_uuid").asc()]


def exponential_smoothing_hr(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially smoothed heart rate per athlete, starting at the first reading."""
    rows = series_rows(spark, root).select("athlete_id", "event_uuid", "event_time", "heart_rate", *BUCKET_KEYS)
    out = exponential_smoothing(rows, ORDER_COLS, "heart_rate", "smoothed_hr", alpha)
    return out.select("event_uuid", "athlete_id", "smoothed_hr")


def expected_hr_model(spark: SparkSession, root: str, alpha: float = 0.1, rest_hr: float = 60.0,
                      hr_per_kph: float = 10.0) -> DataFrame:
    """Heart rate expected from speed (target = rest + k * speed, followed with lag alpha) and the residual."""
    rows = series_rows(spark, root).select(
        "athlete_id", "event_uuid", "event_time", "heart_rate", *BUCKET_KEYS,
        (F.lit(rest_hr) + F.lit(hr_per_kph) * F.col("speed")).alias("target"),
    )
    out = exponential_smoothing(rows, ORDER_COLS, "target", "expected_hr", alpha)
    return out.select("event_uuid", "athlete_id", "expected_hr", (F.col("heart_rate") - F.col("expected_hr")).alias("residual"))


def clamped_speed_replay(spark: SparkSession, root: str, low: float = 0.0, high: float = 15.0) -> DataFrame:
    """Replay speed changes through a clamp: v = max(low, min(high, v + delta)) from 0."""
    rows = series_rows(spark, root).select("athlete_id", "event_uuid", "event_time", "speed", *BUCKET_KEYS)
    order_desc = [F.col("event_time").desc_nulls_last(), F.col("event_uuid").desc()]
    hist = previous_row(rows, _order(), order_desc, ["speed"])
    # The first row of a series changes speed from 0.
    prev_speed = F.when(F.col("_has_prev"), F.col("_prev_speed")).otherwise(F.lit(0.0))
    deltas = hist.withColumn("delta", F.col("speed") - prev_speed).drop("_prev_speed", "_has_prev")
    out = clamped_running_sum(deltas, ORDER_COLS, "delta", "replay_speed", low, high, 0.0)
    return out.select("event_uuid", "athlete_id", "replay_speed")


def integrate_track(spark: SparkSession, root: str, origin: tuple[float, float] = (43.6426, -79.3871),
                    scale: float = 1e-5) -> DataFrame:
    """Track from an origin by integrating steps: north = speed (null as 0), east = 0."""
    rows = series_rows(spark, root).select(
        "athlete_id", "event_uuid", "event_time", *BUCKET_KEYS,
        F.col("speed").alias("north"), F.lit(0.0).alias("east"),
    )
    out = running_sums(rows, _order(), {"_north_sum": "north", "_east_sum": "east"})
    return out.select(
        "event_uuid", "athlete_id",
        (F.lit(origin[0]) + F.lit(scale) * F.col("_north_sum")).alias("lat"),
        (F.lit(origin[1]) + F.lit(scale) * F.col("_east_sum")).alias("lon"),
    )
