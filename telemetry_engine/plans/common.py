"""Shared inputs for the jobs: landed readings, the athlete list, lazy Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_engine.operators.quality import clean_readings, refine
from telemetry_engine.schemas import PAYLOAD_COLUMNS
from telemetry_engine.session import apply_recommended_conf, scratch_path
from telemetry_engine.sources.tables import read_table


def prepare(spark: SparkSession) -> None:
    """Pin the session to UTC and adaptive execution before planning a job."""
    apply_recommended_conf(spark)


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Landed readings: six payload fields plus landing lineage."""
    prepare(spark)
    return read_table(spark, root, "readings")


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """Landed readings restricted to the six payload fields."""
    return readings(spark, root).select(*PAYLOAD_COLUMNS)


def athletes(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "athletes")


def silver(spark: SparkSession, root: str, outliers: str = "cap") -> DataFrame:
    """Silver computed lazily from the landed readings and the athlete list."""
    return refine(bronze(spark, root), athletes(spark, root), outliers=outliers)


def stored_silver(spark: SparkSession, root: str, outliers: str = "cap") -> DataFrame:
    """Silver written once as Parquet below the checkpoint folder and scanned back.

    Queries that read Silver several times (Gold reads it three times with
    different columns) scan the stored table instead of recomputing the
    deduplication for each read; the write also cuts the lineage.
    """
    path = scratch_path(spark, "silver")
    silver(spark, root, outliers).write.parquet(path)
    return spark.read.parquet(path)


def stored_clean(spark: SparkSession, root: str) -> DataFrame:
    """Refined readings before the join (valid, one per event id, capped), stored once and scanned back.

    Series jobs read them several times (bucket sizes, look-back, main pass).
    """
    path = scratch_path(spark, "clean")
    clean_readings(bronze(spark, root)).write.parquet(path)
    return spark.read.parquet(path)
