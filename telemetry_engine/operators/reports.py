"""Data-quality and landing reports over the landed readings (Bronze with lineage)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemetry_engine.functions.labels import reading_status
from telemetry_engine.functions.time import batch_label, fractional_seconds, is_strict_event_time, strict_event_time
from telemetry_engine.operators.quality import HR_LIMIT, missing_rule, outlier_rule, quarantine_rule
from telemetry_engine.schemas import PAYLOAD_COLUMNS


def _valid() -> "F.Column":
    return F.col("heart_rate").isNotNull() & F.col("event_uuid").isNotNull()


def hourly_volume(readings: DataFrame) -> DataFrame:
    """Raw, dead-letter, quarantined rows and distinct valid ids per event hour."""
    hour = F.date_trunc("hour", strict_event_time("timestamp"))
    return readings.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(missing_rule()).alias("dead_letters"),
        F.count_if(quarantine_rule()).alias("quarantined"),
        F.count_distinct(F.when(_valid(), F.col("event_uuid"))).alias("silver_ids"),
    )


def late_arrivals(readings: DataFrame, late_after_seconds: float = 600) -> DataFrame:
    """Per landing hour: rows landed, rows late by more than the threshold, unknown times, worst delay."""
    t = strict_event_time("timestamp")
    delay = fractional_seconds(F.col("landed_at"), t)
    return readings.groupBy(F.date_trunc("hour", "landed_at").alias("landing_hour")).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(delay > F.lit(float(late_after_seconds))).alias("late_rows"),
        F.count_if(t.isNull()).alias("unknown_time"),
        F.max(delay).alias("max_delay_seconds"),
    )


def arrival_delay_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per landing day (UTC): rows with a strict event time and approximate p50/p99 delays."""
    t = strict_event_time("timestamp")
    timed = readings.select(
        F.to_date("landed_at").alias("landing_day"), fractional_seconds(F.col("landed_at"), t).alias("d")
    ).filter(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.99], accuracy)
    return timed.groupBy("landing_day").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "landing_day", "rows", F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p99_delay_s")
    )


def landing_batches(readings: DataFrame) -> DataFrame:
    """One row per landed batch with its label and whether its file name collides."""
    batches = readings.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("records"))
    # The window runs over the batch table, one row per batch.
    same_name = F.count(F.lit(1)).over(Window.partitionBy("source_file"))
    return batches.select(
        "source_file", "landed_at", "records", batch_label("landed_at").alias("batch_label"),
        (same_name > 1).alias("name_collision"),
    )


def sensor_quality_by_athlete(readings: DataFrame, limit: float = HR_LIMIT) -> DataFrame:
    """Per athlete id (null ids together): missing heart rates, spikes, missing ids, repeats."""
    return readings.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("heart_rate").isNull()).alias("null_heart_rate"),
        F.count_if(outlier_rule("heart_rate", limit)).alias("spikes"),
        F.count_if(F.col("event_uuid").isNull()).alias("null_uuid"),
        (F.count("event_uuid") - F.count_distinct("event_uuid")).alias("repeated_rows"),
    )


def timestamp_validation(readings: DataFrame) -> DataFrame:
    """Rows with some payload whose event time is missing or not in the strict form."""
    any_payload = F.lit(False)
    for c in PAYLOAD_COLUMNS:
        any_payload = any_payload | F.col(c).isNotNull()
    bad = F.col("timestamp").isNull() | ~is_strict_event_time("timestamp")
    return readings.filter(any_payload & bad).select(
        "event_uuid", "athlete_id", "timestamp", "source_file",
        F.when(F.col("timestamp").isNull(), "missing").otherwise("malformed").alias("problem"),
    )


def reading_status_labels(readings: DataFrame, outlier_above: float = 250) -> DataFrame:
    """Each raw reading labelled NULL, OUTLIER or OK by heart rate."""
    return readings.select(
        "event_uuid", "athlete_id", "heart_rate", reading_status("heart_rate", outlier_above).alias("reading_status")
    )


def duplicate_events_report(readings: DataFrame) -> DataFrame:
    """Event ids landed more than once: copies, distinct payloads, landing span, files.

    Repeated ids are found by their one column first, as only few rows need the
    costly distinct counts.
    """
    payload = F.struct(*[F.col(c) for c in PAYLOAD_COLUMNS])
    repeated = readings.filter(F.col("event_uuid").isNotNull()).groupBy("event_uuid").count().filter(F.col("count") > 1)
    return (
        readings.join(repeated.select("event_uuid"), "event_uuid", "left_semi")
        .groupBy("event_uuid")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(payload).alias("distinct_payloads"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.count_distinct("source_file").alias("distinct_files"),
        )
    )


def dimension_key_audit(dim: DataFrame, readings: DataFrame) -> DataFrame:
    """Athlete ids listed more than once, and the extra Silver rows the join makes for them."""
    dup = dim.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("name", "country", "team")).alias("distinct_rows"),
    ).filter(F.col("rows") > 1)
    ids = (
        readings.filter(_valid())
        .join(dup.select("athlete_id"), "athlete_id", "left_semi")
        .groupBy("athlete_id")
        .agg(F.count_distinct("event_uuid").alias("_ids"))
    )
    return dup.join(ids, "athlete_id", "left").select(
        "athlete_id", "rows", "distinct_rows",
        ((F.col("rows") - 1) * F.coalesce(F.col("_ids"), F.lit(0))).cast("bigint").alias("extra_silver_rows"),
    )
