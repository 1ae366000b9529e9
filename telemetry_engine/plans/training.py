"""Training queries over the landed readings, each with DuckDB SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_engine.operators import training
from telemetry_engine.operators.athletes import in_sessions
from telemetry_engine.operators.quality import clean_readings
from telemetry_engine.plans import common
from telemetry_engine.plans.refine import CLEAN_SQL, STRICT_TIME_SQL
from telemetry_engine.session import scratch_path

_TIME = STRICT_TIME_SQL.format(c="timestamp")

# Lost heart rates filled between the nearest usable ones, at most 10 seconds apart.
REPAIR_HEART_RATE_SQL = f"""
WITH r AS (SELECT event_uuid, athlete_id, {_TIME} AS t, heart_rate,
                  coalesce(heart_rate > 0 AND heart_rate <= 220 AND NOT isnan(heart_rate), false) AS ok FROM readings),
k AS (SELECT *, CASE WHEN ok THEN struct_pack(t := t, hr := heart_rate) END AS p
      FROM r WHERE event_uuid IS NOT NULL AND athlete_id IS NOT NULL AND t IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY event_uuid ORDER BY ok DESC, athlete_id, t, heart_rate NULLS FIRST) = 1),
n AS (SELECT *, last_value(p IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a,
             first_value(p IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b
      FROM k WINDOW w AS (PARTITION BY athlete_id ORDER BY t, event_uuid)),
f AS (SELECT *, CASE WHEN ok THEN heart_rate WHEN a.t = b.t THEN (a.hr + b.hr) / 2
                     WHEN epoch_us(b.t) - epoch_us(a.t) <= 10000000
                     THEN a.hr + (b.hr - a.hr) * (epoch_us(t) - epoch_us(a.t)) / (epoch_us(b.t) - epoch_us(a.t)) END AS hr FROM n)
SELECT event_uuid, athlete_id, t AS event_time, hr AS repaired_hr,
       CASE WHEN ok THEN 'measured' WHEN hr IS NOT NULL THEN 'interpolated' ELSE 'missing' END AS status FROM f
"""

# Kilometres covered by each reading: speed times the time since the one before, at most 10 seconds.
DISTANCES_SQL = f"""
WITH t AS (SELECT athlete_id, event_uuid, {_TIME} AS t, speed FROM ({CLEAN_SQL}) WHERE athlete_id IS NOT NULL),
g AS (SELECT *, epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY athlete_id ORDER BY t, event_uuid)) AS gap FROM t WHERE t IS NOT NULL)
SELECT athlete_id, event_uuid, t,
       CASE WHEN gap IS NULL OR speed IS NULL OR isnan(speed) THEN 0 ELSE speed * least(gap, 10000000) / 3.6e9 END AS km
FROM g
"""

DAILY_STANDINGS_SQL = f"""
WITH d AS (SELECT CAST(t AS DATE) AS day, athlete_id, sum(km) AS distance_km FROM ({DISTANCES_SQL}) GROUP BY 1, 2)
SELECT *, dense_rank() OVER (PARTITION BY day ORDER BY round(distance_km, 9) DESC)::BIGINT AS standing FROM d
"""

# Sessions end where the next reading is over 30 minutes away; the midpoint belongs to the second half.
SESSION_DRIFT_SQL = f"""
WITH t AS (SELECT athlete_id, event_uuid, {_TIME} AS t, heart_rate, speed FROM ({CLEAN_SQL}) WHERE athlete_id IS NOT NULL),
f AS (SELECT *, coalesce(epoch_us(t) - epoch_us(lag(t) OVER w) > 1800000000, true)::INT AS starts
      FROM t WHERE t IS NOT NULL WINDOW w AS (PARTITION BY athlete_id ORDER BY t, event_uuid)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY athlete_id ORDER BY t, event_uuid ROWS UNBOUNDED PRECEDING) AS session FROM f),
b AS (SELECT *, min(t) OVER w AS a, max(t) OVER w AS z FROM s WINDOW w AS (PARTITION BY athlete_id, session)),
h AS (SELECT *, 2 * epoch_us(t) >= epoch_us(a) + epoch_us(z) AS late, speed IS NOT NULL AND NOT isnan(speed) AS moving FROM b),
m AS (SELECT athlete_id, a AS session_start,
             avg(heart_rate) FILTER (moving AND NOT late) AS h1, avg(speed) FILTER (moving AND NOT late) AS s1,
             avg(heart_rate) FILTER (moving AND late) AS h2, avg(speed) FILTER (moving AND late) AS s2
      FROM h GROUP BY athlete_id, session, a),
r AS (SELECT athlete_id, session_start, CASE WHEN s1 > 0 THEN h1 / s1 END AS first_half_ratio,
             CASE WHEN s2 > 0 THEN h2 / s2 END AS second_half_ratio FROM m)
SELECT *, CASE WHEN first_half_ratio <> 0 THEN second_half_ratio / first_half_ratio - 1 END AS drift FROM r
"""

ACTIVITY_MAP_SQL = f"""
WITH p AS (SELECT athlete_id, speed,
                  CASE WHEN regexp_full_match(location, '-?[0-9]+(\\.[0-9]+)?,-?[0-9]+(\\.[0-9]+)?')
                       THEN [try_cast(split_part(location, ',', 1) AS DOUBLE), try_cast(split_part(location, ',', 2) AS DOUBLE)] END AS spot
           FROM ({CLEAN_SQL})),
u AS (SELECT *, spot[1] BETWEEN -90 AND 90 AND spot[2] BETWEEN -180 AND 180 AS ok FROM p)
SELECT CASE WHEN ok THEN floor(spot[1] / 0.25) * 0.25 + 0.0 END AS cell_lat, CASE WHEN ok THEN floor(spot[2] / 0.25) * 0.25 + 0.0 END AS cell_lon,
       count(*) AS readings, count(DISTINCT athlete_id) AS athletes, avg(speed) AS mean_speed
FROM u GROUP BY 1, 2
"""


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Rows that are read several times, written once below the checkpoint folder."""
    path = scratch_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def repair_heart_rate(spark: SparkSession, root: str, max_gap_seconds: float = 10.0) -> DataFrame:
    """Every timed reading with its heart rate measured, interpolated or missing."""
    kept = _stored(spark, training.readings_to_repair(common.bronze(spark, root)), "to-repair")
    return training.repair_heart_rate(kept, max_gap_seconds)


def daily_distance_standings(spark: SparkSession, root: str, max_gap_seconds: float = 10.0) -> DataFrame:
    """Athletes ranked each day by the distance that they covered."""
    return training.daily_standings(training.covered_distances(common.stored_clean(spark, root), max_gap_seconds))


def session_fatigue_drift(spark: SparkSession, root: str, gap_minutes: float = 30.0) -> DataFrame:
    """How much more heart rate each session's second half took for the same speed."""
    sessions = in_sessions(common.stored_clean(spark, root), gap_minutes)
    return training.session_drift(_stored(spark, sessions, "sessions"))


def activity_map(spark: SparkSession, root: str, cell_degrees: float = 0.25) -> DataFrame:
    """Readings, athletes and mean speed per map cell."""
    return training.activity_map(clean_readings(common.bronze(spark, root)), cell_degrees)
