"""Dashboard and health queries over Silver and the landed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_engine.functions.time import age_seconds, as_of_literal, lenient_event_time


def ops_snapshot(silver: DataFrame, as_of: str | None = None) -> DataFrame:
    """One row: Silver rows, whole seconds since the newest event time, distinct athletes.

    One aggregation pass; the distinct count is planned as a two-level
    aggregate, so a busy athlete is collapsed map-side.
    """
    newest = F.max(lenient_event_time("timestamp"))
    agg = silver.agg(
        F.count(F.lit(1)).alias("total"),
        newest.alias("_newest"),
        F.count_distinct("athlete_id").alias("unique_athletes"),
    )
    return agg.select(
        "total", age_seconds("_newest", as_of_literal(as_of)).alias("lag"), "unique_athletes"
    )


def total_rows(silver: DataFrame) -> DataFrame:
    """One row: ``total``, the Silver row count."""
    return silver.agg(F.count(F.lit(1)).alias("total"))


def freshness_lag(silver: DataFrame, as_of: str | None = None) -> DataFrame:
    """One row: ``lag``, whole seconds from the newest event time to ``as_of`` (null when none)."""
    newest = silver.agg(F.max(lenient_event_time("timestamp")).alias("_newest"))
    return newest.select(age_seconds("_newest", as_of_literal(as_of)).alias("lag"))


def active_sensors(silver: DataFrame, key: str = "athlete_id") -> DataFrame:
    """One row: ``unique_athletes``, the exact count of distinct non-null keys."""
    return silver.agg(F.count_distinct(key).alias("unique_athletes"))


def newest_first(n: int) -> list[Column]:
    """Newest timestamp text first, then event id; the rest only fixes the order of ties."""
    ties = ["name", "country", "team", "speed", "heart_rate", "location"]
    return [F.col("timestamp").desc_nulls_last(), F.col("event_uuid").asc_nulls_last(),
            *[F.col(c).asc_nulls_last() for c in ties]]


def latest_events(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest readings by timestamp text; a top-k, never a full sort."""
    return silver.orderBy(*newest_first(n)).limit(n).select("timestamp", "name", "speed", "heart_rate", "location")


def speed_hr_points(silver: DataFrame, n: int = 500) -> DataFrame:
    """Speed and heart rate of the ``n`` newest readings, for the distribution chart."""
    return silver.orderBy(*newest_first(n)).limit(n).select("name", "speed", "heart_rate")


def preview(silver: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for a quick look after a refine run."""
    return silver.select("name", "country", "heart_rate", "speed", "timestamp").limit(n)


def freshness_per_athlete(silver: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per athlete: newest event time and whole seconds from it to ``as_of``."""
    per = silver.filter(F.col("athlete_id").isNotNull()).groupBy("athlete_id").agg(
        F.max(lenient_event_time("timestamp")).alias("newest_event_time")
    )
    return per.withColumn("lag_seconds", age_seconds("newest_event_time", as_of_literal(as_of)))


def busiest_athletes(clean: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` athletes by refined readings, with their share of all readings.

    ``clean`` holds one row per event id (readings before the athlete join), so
    plain counts are enough; the total includes readings without an athlete id.
    """
    per = clean.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("readings"))
    total = per.agg(F.sum("readings").alias("total"))  # one row
    per = per.crossJoin(F.broadcast(total)).withColumn("share", F.col("readings") / F.col("total"))
    return (
        per.filter(F.col("athlete_id").isNotNull())
        .orderBy(F.col("readings").desc(), F.col("athlete_id").asc())
        .limit(k)
        .select("athlete_id", F.col("readings").cast("bigint").alias("readings"), "share")
    )


def country_activity(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct athletes and readings per country value (null is one group).

    ``clean`` holds one row per event id, so readings are counted per athlete
    first and only those counts meet the athlete list. An athlete listed twice
    with one country counts once there.
    """
    per = clean.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("n"))
    placed = per.join(dim.select("athlete_id", "country").distinct(), "athlete_id", "left")
    return placed.groupBy("country").agg(F.count("athlete_id").alias("athletes"), F.sum("n").alias("readings"))


def unmatched_athletes(clean: DataFrame, dim: DataFrame, on: str = "athlete_id") -> DataFrame:
    """Athlete ids of refined readings with no reference row, and their Silver row counts.

    An unmatched reading makes exactly one Silver row, so the anti-join over the
    refined readings (before enrichment) counts Silver rows directly.
    """
    keys = dim.select(on).filter(F.col(on).isNotNull()).distinct()
    keyed = clean.filter(F.col(on).isNotNull()).join(keys, on, "left_anti")
    unkeyed = clean.filter(F.col(on).isNull())
    return keyed.unionByName(unkeyed).groupBy(on).agg(F.count(F.lit(1)).alias("silver_rows"))


def approx_distinct(column: str, lg_k: int) -> Column:
    """Distinct-count estimate from an HLL sketch.

    The sketch counts exactly while few distinct values are seen and keeps a
    relative standard error of about 1.04 / sqrt(2^lg_k) beyond that; sketches
    merge map-side, so a hot key costs nothing extra.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


def approx_active_sensors(clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null athlete ids of refined readings; the athlete join adds none."""
    return clean.agg(approx_distinct("athlete_id", lg_k).cast("bigint").alias("approx_unique_athletes"))


def sample_points(silver: DataFrame, fraction: float = 0.01, seed: int = 0, identity: tuple[str, ...] = ("event_uuid", "copy")) -> DataFrame:
    """A repeatable Bernoulli sample of Silver speed and heart-rate points.

    Each row is kept when a hash of the seed and the row's identity falls below
    ``fraction``: the same seed gives the same sample however the data is
    partitioned or recomputed. ``identity`` tells all rows apart, also equal ones.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return silver.filter(u < F.lit(fraction)).select("name", "speed", "heart_rate")
