"""How athletes train: repaired heart rates, distances, fatigue within sessions, and where they were.

Except for the repair, which chooses its own copies, the operators take refined
readings: valid, one per event id, capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemetry_engine.functions.time import fractional_seconds, strict_event_time
from telemetry_engine.operators.quality import HR_LIMIT
from telemetry_engine.operators.series import add_buckets, nearest_known, previous_row

# Latitude and longitude as two plain decimal numbers.
LOCATION_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?\z"


def usable_heart_rate(heart_rate: str = "heart_rate", limit: float = HR_LIMIT) -> Column:
    """True for rates above 0 and up to the limit; false for null and NaN."""
    c = F.col(heart_rate)
    return F.coalesce((c > 0) & (c <= limit), F.lit(False))


def readings_to_repair(bronze: DataFrame) -> DataFrame:
    """Timed readings of known athletes, one per event id: a copy with a usable heart rate, if there is one."""
    timed = bronze.select("event_uuid", "athlete_id", strict_event_time("timestamp").alias("event_time"), "heart_rate")
    copy = F.struct((~usable_heart_rate()).alias("lost"), "athlete_id", "event_time", "heart_rate")
    kept = timed.dropna(subset=["event_uuid", "athlete_id", "event_time"]).groupBy("event_uuid").agg(F.min(copy).alias("kept"))
    return kept.select("event_uuid", "kept.athlete_id", "kept.event_time", "kept.heart_rate")


def repair_heart_rate(kept: DataFrame, max_gap_seconds: float = 10.0) -> DataFrame:
    """Fill lost heart rates between the athlete's nearest usable ones, if these are close enough in time.

    ``kept`` is :func:`readings_to_repair` output, stored. Between two usable
    readings of one instant the repaired rate is their mean.
    """
    rows = add_buckets(kept, "athlete_id", "event_time", "event_uuid")
    rows = nearest_known(rows, ["event_time", "event_uuid"], usable_heart_rate(), ["event_time", "heart_rate"])
    earlier, later = F.col("_earlier"), F.col("_later")
    gap = fractional_seconds(later.event_time, earlier.event_time)
    part = F.when(gap > 0, fractional_seconds(F.col("event_time"), earlier.event_time) / gap).otherwise(0.5)
    between = F.when(gap <= max_gap_seconds, earlier.heart_rate + (later.heart_rate - earlier.heart_rate) * part)
    repaired = F.when(usable_heart_rate(), F.col("heart_rate")).otherwise(between)
    status = F.when(usable_heart_rate(), "measured").when(between.isNotNull(), "interpolated").otherwise("missing")
    return rows.select("event_uuid", "athlete_id", "event_time", repaired.alias("repaired_hr"), status.alias("status"))


def covered_distances(clean: DataFrame, max_gap_seconds: float = 10.0) -> DataFrame:
    """Timed readings of known athletes with ``km``: speed times the time since the athlete's reading before.

    At most ``max_gap_seconds`` of that time count, so a pause adds no distance.
    """
    timed = clean.select("athlete_id", "event_uuid", strict_event_time("timestamp").alias("event_time"), "speed")
    timed = add_buckets(timed.dropna(subset=["athlete_id", "event_time"]), "athlete_id", "event_time", "event_uuid")
    order = [F.col("event_time").asc(), F.col("event_uuid").asc()]
    order_desc = [F.col("event_time").desc(), F.col("event_uuid").desc()]
    rows = previous_row(timed, order, order_desc, ["event_time"])
    gap = fractional_seconds(F.col("event_time"), F.col("_prev_event_time"))
    seconds = F.when(gap > max_gap_seconds, float(max_gap_seconds)).otherwise(gap)
    km = F.coalesce(F.nanvl("speed", F.lit(None).cast("double")) * seconds / 3600.0, F.lit(0.0))
    return rows.select("athlete_id", "event_uuid", "event_time", km.alias("km"))


def daily_standings(distances: DataFrame) -> DataFrame:
    """Athletes ranked by their distance of each UTC day; equal distances share a standing.

    The window holds one row per athlete of a day. Sums are compared to a
    billionth of a kilometre, so that the order of adding up decides nothing.
    """
    days = distances.groupBy(F.to_date("event_time").alias("day"), "athlete_id").agg(F.sum("km").alias("distance_km"))
    best_first = Window.partitionBy("day").orderBy(F.round("distance_km", 9).desc())
    return days.withColumn("standing", F.dense_rank().over(best_first).cast("bigint"))


def session_drift(readings: DataFrame) -> DataFrame:
    """Heart rate per unit of speed in the second half of each session against its first.

    ``readings`` is :func:`telemetry_engine.operators.athletes.in_sessions` output, stored.
    """
    keys = ["athlete_id", "session"]
    bounds = readings.groupBy(*keys).agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("_end"))
    micros = {c: F.unix_micros(c) for c in ("event_time", "session_start", "_end")}
    second = 2 * micros["event_time"] >= micros["session_start"] + micros["_end"]
    moving = readings.filter(F.col("speed").isNotNull() & ~F.isnan("speed"))
    halves = moving.join(bounds, keys).groupBy(*keys, second.alias("_second")).agg(F.avg("heart_rate").alias("_hr"), F.avg("speed").alias("_speed"))
    ratio = F.when(F.col("_speed") > 0, F.col("_hr") / F.col("_speed"))
    ratios = halves.groupBy(*keys).agg(
        F.max(F.when(~F.col("_second"), ratio)).alias("first_half_ratio"), F.max(F.when(F.col("_second"), ratio)).alias("second_half_ratio")
    )
    drift = F.when(F.col("first_half_ratio") != 0, F.col("second_half_ratio") / F.col("first_half_ratio") - 1)
    return bounds.join(ratios, keys, "left").select("athlete_id", "session_start", "first_half_ratio", "second_half_ratio", drift.alias("drift"))


def activity_map(clean: DataFrame, cell_degrees: float = 0.25) -> DataFrame:
    """Readings, athletes and mean speed per map cell; readings without a usable location share one row."""
    parts = F.split("location", ",")
    lat, lon = (F.when(F.col("location").rlike(LOCATION_PATTERN), F.get(parts, F.lit(i)).cast("double")) for i in (0, 1))
    placed = clean.select("athlete_id", "speed", lat.alias("lat"), lon.alias("lon"))
    usable = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    cells = [F.when(usable, F.floor(F.col(c) / cell_degrees) * F.lit(float(cell_degrees))).alias(f"cell_{c}") for c in ("lat", "lon")]
    return placed.groupBy(*cells).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("athlete_id").alias("athletes"), F.avg("speed").alias("mean_speed")
    )
