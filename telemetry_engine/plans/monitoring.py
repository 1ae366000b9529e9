"""Health, dashboard and report queries over Silver and the landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemetry_engine.operators import athletes as athlete_ops
from telemetry_engine.operators import monitoring as mon
from telemetry_engine.operators import reports
from telemetry_engine.operators.quality import clean_readings, enrich
from telemetry_engine.plans import common
from telemetry_engine.plans.refine import CLEAN_SQL, SILVER_SQL, STRICT_TIME_SQL

_STRICT = STRICT_TIME_SQL.format(c="timestamp")

# Looser ISO event time (T or space, optional fraction and zone, bare date as
# midnight), read as UTC.
LENIENT_TIME_SQL = (
    "CASE WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?') "
    "THEN try_cast(timestamp AS TIMESTAMP) "
    "WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})') "
    "THEN timezone('UTC', try_cast(timestamp AS TIMESTAMPTZ)) "
    "WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(timestamp AS DATE)::TIMESTAMP END"
)

# Health row at a fixed reference time (the ``__AS_OF__`` placeholder).
OPS_SNAPSHOT_SQL_TEMPLATE = f"""
SELECT count(*) AS total,
       CAST(trunc((epoch_us(TIMESTAMP '__AS_OF__') - epoch_us(max({LENIENT_TIME_SQL}))) / 1e6) AS BIGINT) AS lag,
       count(DISTINCT athlete_id) AS unique_athletes
FROM ({SILVER_SQL})
"""

FRESHNESS_SQL_TEMPLATE = f"""
SELECT athlete_id, max({LENIENT_TIME_SQL}) AS newest_event_time,
       CAST(trunc((epoch_us(TIMESTAMP '__AS_OF__') - epoch_us(max({LENIENT_TIME_SQL}))) / 1e6) AS BIGINT) AS lag_seconds
FROM ({SILVER_SQL}) WHERE athlete_id IS NOT NULL GROUP BY athlete_id
"""

BUSIEST_ATHLETES_SQL = f"""
WITH s AS ({SILVER_SQL}),
per AS (SELECT athlete_id, count(DISTINCT event_uuid) AS readings FROM s GROUP BY athlete_id)
SELECT athlete_id, readings, readings / (SELECT count(DISTINCT event_uuid) FROM s) AS share
FROM per WHERE athlete_id IS NOT NULL
ORDER BY readings DESC, athlete_id LIMIT 10
"""

COUNTRY_ACTIVITY_SQL = f"""
SELECT country, count(DISTINCT athlete_id) AS athletes, count(DISTINCT event_uuid) AS readings
FROM ({SILVER_SQL}) GROUP BY country
"""

UNMATCHED_ATHLETES_SQL = f"""
SELECT c.athlete_id, count(*) AS silver_rows
FROM ({CLEAN_SQL}) c
WHERE c.athlete_id IS NULL OR c.athlete_id NOT IN (SELECT athlete_id FROM athletes WHERE athlete_id IS NOT NULL)
GROUP BY c.athlete_id
"""

ATHLETE_SUMMARY_SQL = f"""
SELECT athlete_id, count(*) AS readings, min({_STRICT}) AS first_event_time,
       max({_STRICT}) AS last_event_time, max(speed) AS max_speed, avg(heart_rate) AS mean_heart_rate
FROM ({CLEAN_SQL}) GROUP BY athlete_id
"""

_MOMENTS_SQL = f"""
SELECT athlete_id, count(*) AS n, avg(speed) AS mx, avg(heart_rate) AS my,
       var_pop(speed) AS vx, var_pop(heart_rate) AS vy, covar_pop(speed, heart_rate) AS cxy
FROM ({CLEAN_SQL}) WHERE athlete_id IS NOT NULL AND speed IS NOT NULL GROUP BY athlete_id
"""

HR_SPEED_CORRELATION_SQL = f"""
SELECT athlete_id, n, CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS pearson
FROM ({_MOMENTS_SQL})
"""

HR_SPEED_REGRESSION_SQL = f"""
SELECT athlete_id, n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM ({_MOMENTS_SQL})
"""

HR_ANOMALY_SQL = f"""
WITH m AS (SELECT athlete_id, cxy / vx AS slope, my - cxy / vx * mx AS intercept
           FROM ({_MOMENTS_SQL}) WHERE n >= 2 AND vx > 0),
r AS (SELECT c.event_uuid, c.athlete_id, c.speed, c.heart_rate,
             c.heart_rate - (m.intercept + m.slope * c.speed) AS residual
      FROM ({CLEAN_SQL}) c JOIN m ON c.athlete_id = m.athlete_id WHERE c.speed IS NOT NULL),
s AS (SELECT athlete_id, stddev_pop(residual) AS sigma FROM r GROUP BY athlete_id)
SELECT r.* FROM r JOIN s USING (athlete_id) WHERE s.sigma > 0 AND abs(r.residual) > 3 * s.sigma
"""

SENSOR_DROPOUTS_SQL = f"""
WITH t AS (SELECT athlete_id, event_uuid, {_STRICT} AS event_time FROM ({CLEAN_SQL})
           WHERE athlete_id IS NOT NULL),
p AS (SELECT athlete_id, lag(event_time) OVER (PARTITION BY athlete_id ORDER BY event_time, event_uuid) AS gap_start,
             event_time AS gap_end FROM t WHERE event_time IS NOT NULL)
SELECT athlete_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 10
"""

ATHLETE_SESSIONS_SQL = f"""
WITH t AS (SELECT athlete_id, event_uuid, {_STRICT} AS t, heart_rate, speed FROM ({CLEAN_SQL})
           WHERE athlete_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 1800 * 1e6
                     THEN 1 ELSE 0 END AS starts
      FROM t WHERE t IS NOT NULL WINDOW w AS (PARTITION BY athlete_id ORDER BY t, event_uuid)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY athlete_id ORDER BY t, event_uuid
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
SELECT athlete_id, session::BIGINT AS session, min(t) AS session_start, max(t) AS session_end,
       (epoch_us(max(t)) - epoch_us(min(t))) / 1e6 AS duration_seconds, count(*) AS readings,
       avg(heart_rate) AS mean_heart_rate, max(speed) AS max_speed
FROM s GROUP BY 1, 2
"""

HOURLY_VOLUME_SQL = f"""
SELECT date_trunc('hour', {_STRICT}) AS hour, count(*) AS raw_rows,
       count(*) FILTER (WHERE heart_rate IS NULL OR event_uuid IS NULL) AS dead_letters,
       count(*) FILTER (WHERE heart_rate IS NULL OR event_uuid IS NULL OR heart_rate > 220 OR isnan(heart_rate)) AS quarantined,
       count(DISTINCT event_uuid) FILTER (WHERE heart_rate IS NOT NULL AND event_uuid IS NOT NULL) AS silver_ids
FROM readings GROUP BY 1
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (SELECT timezone('UTC', landed_at) AS landed, {_STRICT} AS t FROM readings)
SELECT date_trunc('hour', landed) AS landing_hour, count(*) AS landed_rows,
       count(*) FILTER (WHERE (epoch_us(landed) - epoch_us(t)) / 1e6 > 600) AS late_rows,
       count(*) FILTER (WHERE t IS NULL) AS unknown_time,
       max((epoch_us(landed) - epoch_us(t)) / 1e6) AS max_delay_seconds
FROM r GROUP BY 1
"""

LANDING_BATCHES_SQL = """
WITH b AS (SELECT source_file, timezone('UTC', landed_at) AS landed_at, count(*) AS records FROM readings GROUP BY 1, 2)
SELECT source_file, landed_at, records, strftime(landed_at, '%Y%m%d-%H%M%S') AS batch_label,
       count(*) OVER (PARTITION BY source_file) > 1 AS name_collision
FROM b
"""

SENSOR_QUALITY_SQL = """
SELECT athlete_id, count(*) AS raw_rows,
       count(*) FILTER (WHERE heart_rate IS NULL) AS null_heart_rate,
       count(*) FILTER (WHERE heart_rate > 220 OR isnan(heart_rate)) AS spikes,
       count(*) FILTER (WHERE event_uuid IS NULL) AS null_uuid,
       count(event_uuid) - count(DISTINCT event_uuid) AS repeated_rows
FROM readings GROUP BY athlete_id
"""

TIMESTAMP_VALIDATION_SQL = """
SELECT event_uuid, athlete_id, timestamp, source_file,
       CASE WHEN timestamp IS NULL THEN 'missing' ELSE 'malformed' END AS problem
FROM readings
WHERE (event_uuid IS NOT NULL OR athlete_id IS NOT NULL OR timestamp IS NOT NULL OR heart_rate IS NOT NULL
       OR speed IS NOT NULL OR location IS NOT NULL)
  AND (timestamp IS NULL OR NOT regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?'))
"""

READING_STATUS_SQL = """
SELECT event_uuid, athlete_id, heart_rate,
       CASE WHEN heart_rate IS NULL OR heart_rate = 0 THEN 'NULL'
            WHEN NOT isnan(heart_rate) AND heart_rate > 250 THEN 'OUTLIER' ELSE 'OK' END AS reading_status
FROM readings
"""

DUPLICATE_EVENTS_SQL = """
SELECT event_uuid, count(*) AS copies,
       count(DISTINCT (event_uuid, athlete_id, timestamp, heart_rate, speed, location)) AS distinct_payloads,
       timezone('UTC', min(landed_at)) AS first_landed_at, timezone('UTC', max(landed_at)) AS last_landed_at,
       count(DISTINCT source_file) AS distinct_files
FROM readings WHERE event_uuid IS NOT NULL GROUP BY event_uuid HAVING count(*) > 1
"""

DIMENSION_KEY_AUDIT_SQL = """
WITH d AS (SELECT athlete_id, count(*) AS rows, count(DISTINCT (name, country, team)) AS distinct_rows
           FROM athletes GROUP BY athlete_id HAVING count(*) > 1),
v AS (SELECT athlete_id, count(DISTINCT event_uuid) AS ids FROM readings
      WHERE heart_rate IS NOT NULL AND event_uuid IS NOT NULL GROUP BY athlete_id)
SELECT d.athlete_id, d.rows, d.distinct_rows, (d.rows - 1) * coalesce(v.ids, 0) AS extra_silver_rows
FROM d LEFT JOIN v USING (athlete_id)
"""


def ops_snapshot(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Total Silver rows, data age in seconds at ``as_of`` (default now), distinct athletes."""
    return mon.ops_snapshot(common.silver(spark, root), as_of)


def latest_events(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return mon.latest_events(common.silver(spark, root), n)


def speed_hr_points(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    return mon.speed_hr_points(common.silver(spark, root), n)


def silver_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return mon.preview(common.silver(spark, root), n)


def freshness_per_athlete(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return mon.freshness_per_athlete(common.silver(spark, root), as_of)


def busiest_athletes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return mon.busiest_athletes(clean_readings(common.bronze(spark, root)), k)


def country_activity(spark: SparkSession, root: str) -> DataFrame:
    return mon.country_activity(clean_readings(common.bronze(spark, root)), common.athletes(spark, root))


def unmatched_athletes(spark: SparkSession, root: str) -> DataFrame:
    return mon.unmatched_athletes(clean_readings(common.bronze(spark, root)), common.athletes(spark, root))


def approx_active_sensors(spark: SparkSession, root: str) -> DataFrame:
    return mon.approx_active_sensors(clean_readings(common.bronze(spark, root)))


def sampled_speed_hr_points(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable sample of Silver points, in which every Silver row is drawn for itself.

    An athlete listed k times makes k Silver rows of a reading. The list's rows
    are numbered per athlete, so that these can be told apart even if equal.
    """
    dim = common.athletes(spark, root)
    numbered = dim.withColumn("copy", F.row_number().over(Window.partitionBy("athlete_id").orderBy("name", "country", "team")))
    silver = enrich(clean_readings(common.bronze(spark, root)), numbered.select("athlete_id", "name", "copy"))
    return mon.sample_points(silver, fraction, seed)


def approx_duplicate_ratio(spark: SparkSession, root: str, lg_k: int = 18) -> DataFrame:
    """Share of repeated event ids among landed readings, from a distinct-count sketch."""
    r = common.readings(spark, root).filter(F.col("event_uuid").isNotNull())
    agg = r.agg(F.count(F.lit(1)).alias("rows"), mon.approx_distinct("event_uuid", lg_k).cast("bigint").alias("approx_distinct_ids"))
    return agg.withColumn("duplicate_ratio", F.lit(1.0) - F.col("approx_distinct_ids") / F.col("rows"))


def approx_hr_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return athlete_ops.hr_percentiles(clean_readings(common.bronze(spark, root)))


def approx_arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.arrival_delay_quantiles(common.readings(spark, root))


def athlete_summary(spark: SparkSession, root: str) -> DataFrame:
    return athlete_ops.athlete_summary(clean_readings(common.bronze(spark, root)))


def hr_speed_correlation(spark: SparkSession, root: str) -> DataFrame:
    return athlete_ops.hr_speed_correlation(clean_readings(common.bronze(spark, root)))


def hr_speed_regression(spark: SparkSession, root: str) -> DataFrame:
    return athlete_ops.hr_speed_regression(clean_readings(common.bronze(spark, root)))


def hr_anomaly_model(spark: SparkSession, root: str, factor: float = 3.0) -> DataFrame:
    return athlete_ops.hr_anomalies(clean_readings(common.bronze(spark, root)), factor)


def sensor_dropouts(spark: SparkSession, root: str, gap_seconds: float = 10.0) -> DataFrame:
    return athlete_ops.sensor_dropouts(common.stored_clean(spark, root), gap_seconds)


def athlete_sessions(spark: SparkSession, root: str, gap_minutes: float = 30.0) -> DataFrame:
    """Training sessions per athlete: start, end, duration, readings, mean heart rate, top speed."""
    return athlete_ops.training_sessions(common.stored_clean(spark, root), gap_minutes)


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_volume(common.readings(spark, root))


def late_arrivals(spark: SparkSession, root: str, late_after_seconds: float = 600) -> DataFrame:
    return reports.late_arrivals(common.readings(spark, root), late_after_seconds)


def landing_batches(spark: SparkSession, root: str) -> DataFrame:
    return reports.landing_batches(common.readings(spark, root))


def sensor_quality_by_athlete(spark: SparkSession, root: str) -> DataFrame:
    return reports.sensor_quality_by_athlete(common.readings(spark, root))


def timestamp_validation(spark: SparkSession, root: str) -> DataFrame:
    return reports.timestamp_validation(common.readings(spark, root))


def reading_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.reading_status_labels(common.readings(spark, root))


def duplicate_events_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_events_report(common.readings(spark, root))


def dimension_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.dimension_key_audit(common.athletes(spark, root), common.readings(spark, root))
