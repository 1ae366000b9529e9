"""Quality routing and refinement from Bronze to Silver.

Rules, in the order the refine job applies them:

* a reading is *valid* when every required field (heart rate, event id) is
  present; the rest are *dead letters*;
* *quarantine* holds the dead letters plus readings whose heart rate exceeds
  the limit (NaN counts as above), uncapped and not deduplicated;
* valid readings are deduplicated by event id, then heart rates above the
  limit are capped to it (so an outlier is quarantined *and* kept, capped);
* the result is left-joined to the athlete reference list.

All transforms are lazy and work on batch and streaming DataFrames alike,
except where a docstring says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_engine.schemas import DIMENSION_COLUMNS, PAYLOAD_COLUMNS

REQUIRED = ("heart_rate", "event_uuid")
HR_LIMIT = 220.0

# Reference lists up to this many rows are broadcast to the join; larger ones
# take a shuffle join, where adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 500_000


def missing_rule(required: tuple[str, ...] = REQUIRED) -> Column:
    """True when any required column is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])


def outlier_rule(column: str = "heart_rate", limit: float = HR_LIMIT) -> Column:
    """True when the value is above the limit; NaN counts as above, null as not."""
    c = F.col(column)
    return F.coalesce((c > F.lit(limit)) | F.isnan(c), F.lit(False))


def quarantine_rule(required: tuple[str, ...] = REQUIRED, column: str = "heart_rate", limit: float = HR_LIMIT) -> Column:
    return missing_rule(required) | outlier_rule(column, limit)


def dead_letters(df: DataFrame, required: tuple[str, ...] = REQUIRED) -> DataFrame:
    """Rows missing any required field, repeats kept."""
    return df.filter(missing_rule(required))


def valid_events(df: DataFrame, required: tuple[str, ...] = REQUIRED) -> DataFrame:
    """Rows with every required field present: the exact complement of dead letters."""
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required]))


def quarantine(
    df: DataFrame,
    required: tuple[str, ...] = REQUIRED,
    column: str = "heart_rate",
    limit: float = HR_LIMIT,
) -> DataFrame:
    """Dead letters plus readings above the limit, uncapped and not deduplicated."""
    return df.filter(quarantine_rule(required, column, limit))


def cap_outliers(df: DataFrame, column: str = "heart_rate", limit: float = HR_LIMIT) -> DataFrame:
    """Replace values above the limit (NaN included) by the limit; nulls and lower values stay."""
    c = F.col(column)
    return df.withColumn(column, F.when(outlier_rule(column, limit), F.lit(limit)).otherwise(c))


def drop_outliers(df: DataFrame, column: str = "heart_rate", limit: float = HR_LIMIT) -> DataFrame:
    """Remove rows above the limit (NaN included) instead of capping them."""
    return df.filter(~outlier_rule(column, limit))


def deduplicate(df: DataFrame, keys: tuple[str, ...] = ("event_uuid",), order_by: list[Column] | None = None) -> DataFrame:
    """One row per key.

    Without ``order_by`` the survivor is the copy with the smallest remaining
    fields. The choice is deterministic, so a stage recomputed after a lost
    executor picks the same copy, and map-side partial aggregation collapses
    copies before the shuffle, however many copies one key has. With
    ``order_by`` the first row in that order is kept (a window; use it when the
    choice matters more than the cost).
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if order_by is not None:
        from pyspark.sql.window import Window

        w = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn("_dedup_rn", F.row_number().over(w)).filter("_dedup_rn = 1").drop("_dedup_rn")
    if not others:
        return df.dropDuplicates(keys)
    picked = df.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_keep"))
    return picked.select(*[F.col(c) for c in keys], *[F.col(f"_keep.{c}").alias(c) for c in others]).select(*df.columns)


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``dim`` provably holds at most ``max_rows`` rows.

    The probe reads at most ``max_rows + 1`` rows, so it stays cheap for any
    input size.
    """
    return not dim.isStreaming and dim.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only when it provably holds at most ``max_rows`` rows.

    Beyond the bound the join is left to a shuffle join.
    """
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def enrich(df: DataFrame, dim: DataFrame, on: str = "athlete_id", attributes: list[str] | None = None,
           broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left equi-join on ``on`` by exact text.

    Unknown or null keys keep the reading with null attributes; a key listed k
    times yields k rows. A reference list of bounded size is broadcast. A larger
    one takes a shuffle join, where rows with a null key bypass the join so that
    they never pile up in one shuffle partition, and adaptive execution splits
    a hot key.
    """
    attributes = attributes or [c for c in dim.columns if c != on]
    dim = dim.select(on, *attributes)
    if fits_broadcast(dim, broadcast_max_rows):
        return df.join(F.broadcast(dim), on, "left")
    keyed = df.filter(F.col(on).isNotNull()).join(dim, on, "left")
    unkeyed = df.filter(F.col(on).isNull()).select(
        *[F.col(c) for c in df.columns], *[F.lit(None).cast(dim.schema[a].dataType).alias(a) for a in attributes]
    )
    return keyed.unionByName(unkeyed)


def silver_columns(df: DataFrame, dim_columns: list[str] | None = None) -> DataFrame:
    """Silver column order: the join key first, then the payload, then attributes."""
    dim_columns = dim_columns if dim_columns is not None else DIMENSION_COLUMNS
    payload = [c for c in PAYLOAD_COLUMNS if c != "athlete_id"]
    return df.select("athlete_id", *payload, *dim_columns)


def clean_readings(bronze: DataFrame, outliers: str = "cap", limit: float = HR_LIMIT) -> DataFrame:
    """Valid, deduplicated readings with outliers capped (or dropped), before any join."""
    valid = valid_events(bronze.select(*PAYLOAD_COLUMNS))
    if outliers == "drop":
        return deduplicate(drop_outliers(valid, limit=limit))
    if outliers != "cap":
        raise ValueError(f"outliers must be 'cap' or 'drop', not {outliers!r}")
    return cap_outliers(deduplicate(valid), limit=limit)


def refine(bronze: DataFrame, dim: DataFrame, outliers: str = "cap", limit: float = HR_LIMIT,
           dim_columns: list[str] | None = None) -> DataFrame:
    """Silver from Bronze: validate, deduplicate, cap (or drop) outliers, enrich."""
    dim_columns = dim_columns if dim_columns is not None else DIMENSION_COLUMNS
    enriched = enrich(clean_readings(bronze, outliers, limit), dimension_attributes(dim, dim_columns))
    return silver_columns(enriched, dim_columns)


def dimension_attributes(dim: DataFrame, dim_columns: list[str]) -> DataFrame:
    """The join key and the wanted attributes; attributes the list lacks are null text."""
    present = set(dim.columns)
    return dim.select(
        "athlete_id",
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in dim_columns],
    )


def quality_counts(bronze: DataFrame, limit: float = HR_LIMIT) -> DataFrame:
    """One row: raw rows, dead letters and quarantined rows, in a single pass."""
    return bronze.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(missing_rule()).alias("dead_letters"),
        F.count_if(quarantine_rule(limit=limit)).alias("quarantined"),
    )


def quality_metrics(limit: float = HR_LIMIT) -> list[Column]:
    """The quality counts as aggregate columns, for ``DataFrame.observe``."""
    return [
        F.count(F.lit(1)).alias("raw"),
        F.count_if(missing_rule()).alias("dead_letters"),
        F.count_if(quarantine_rule(limit=limit)).alias("quarantined"),
    ]
