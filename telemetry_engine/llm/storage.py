"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_engine.session import scratch_path

# Rows hold whole texts, so Python gets few at a time: 10,000, as usual, take up to hundreds of MB in each task.
BATCH_ROWS = 1000


def limit_batches(spark: SparkSession) -> None:
    """From now on, this session hands at most ``BATCH_ROWS`` rows at a time to Python; a lower limit stays."""
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back.

    Cuts the lineage, so that later steps don't repeat the work, and leaves
    the rows where every executor finds them when another one is lost.
    """
    spark: SparkSession = frame.sparkSession
    limit_batches(spark)
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
