"""Storage layouts: date-partitioned Silver, Bronze compaction, SQL registration."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from telemetry_engine.functions.time import strict_event_time
from telemetry_engine.operators import gold as gold_ops
from telemetry_engine.plans import common
from telemetry_engine.plans.refine import SILVER_SQL, STRICT_TIME_SQL, run_refine
from telemetry_engine.session import scratch_path

DATE_COLUMN = "event_date"

# Silver with its event date, as DuckDB SQL (null date for text not in the strict form).
SILVER_BY_DATE_SQL = f"""
SELECT *, CAST(({STRICT_TIME_SQL.format(c="timestamp")}) AS DATE) AS event_date FROM ({SILVER_SQL})
"""

# The compacted copy holds exactly the landed rows (times as UTC wall clock).
COMPACTION_SQL = "SELECT * REPLACE (timezone('UTC', landed_at) AS landed_at) FROM readings"

# Compacted files aim at this many bytes each.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def add_event_date(silver: DataFrame) -> DataFrame:
    """``event_date``: UTC date of a strict event time, else null."""
    return silver.withColumn(DATE_COLUMN, F.to_date(strict_event_time("timestamp")))


def write_partitioned_silver(spark: SparkSession, bronze: DataFrame, dim: DataFrame, base: str) -> str:
    """Refine into Silver partitioned by event date; a rerun replaces every partition."""
    result = run_refine(
        spark, bronze, dim, f"{base}/silver", f"{base}/dlq_telemetry", f"{base}/dlq",
        silver_partition_by=[DATE_COLUMN], silver_transform=add_event_date,
    )
    return result.silver_path


def read_partitioned_silver(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read date-partitioned Silver; a filter on ``event_date`` prunes partitions."""
    full = StructType(schema.fields + [StructField(DATE_COLUMN, DateType(), True)])
    return spark.read.schema(full).parquet(path)


def silver_partitioned_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Silver written partitioned by event date (rows without one in their own partition), read back."""
    base = scratch_path(spark, "silver-by-date")
    bronze, dim = common.bronze(spark, root), common.athletes(spark, root)
    path = write_partitioned_silver(spark, bronze, dim, base)
    schema = common.silver(spark, root).schema
    return read_partitioned_silver(spark, path, schema)


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (file listing only; contents are not read)."""
    sizes = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("length")
    total = sizes.agg(F.sum("length")).first()[0]
    return int(total or 0)


def compact(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet",
            target_file_bytes: int = TARGET_FILE_BYTES, schema: StructType | None = None) -> int:
    """Rewrite the files under ``input_path`` into about size/target files at ``output_path``.

    Rows and columns are copied unchanged; the input is left as it is. Returns
    the number of output files aimed at.
    """
    files = max(1, math.ceil(input_bytes(spark, input_path) / target_file_bytes))
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.format(fmt).load(input_path)
    writer = df.repartition(files).write.mode("errorifexists").format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.save(output_path)
    return files


def bronze_compaction(spark: SparkSession, root: str, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """The landed readings compacted into few large files, read back from the new folder."""
    from telemetry_engine.sources.tables import table_path

    out = scratch_path(spark, "bronze-compacted")
    compact(spark, table_path(root, "readings"), out, "parquet", target_file_bytes)
    return spark.read.parquet(out)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Name the Parquet files at ``path`` as an external catalog table, in place of an earlier one.

    Dropping an external table never touches its files. A managed table of
    that name owns its files, so it is refused instead of dropped.
    """
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; choose another name")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


def register_silver_and_gold(spark: SparkSession, silver_path: str, table: str = "silver_telemetry",
                             view: str = "gold_fatigue_analysis") -> None:
    """Expose Silver as a named (external) catalog table and Gold as a view over it for this session.

    Registering again replaces both and picks up the current Silver files.
    """
    register_table(spark, table, silver_path)
    register_gold_view(spark, view, table)


def register_gold_view(spark: SparkSession, name: str = "gold_fatigue_analysis",
                       silver_table: str = "silver_telemetry") -> DataFrame:
    """Create or replace the Gold view ``name`` over the registered Silver table; returns the view."""
    gold_ops.fatigue_leaderboard(spark.table(silver_table)).createOrReplaceTempView(name)
    return spark.table(name)


def gold_view_registration(spark: SparkSession, root: str, table: str = "silver_telemetry",
                           view: str = "gold_fatigue_analysis") -> DataFrame:
    """Refine, register Silver and the Gold view, and select every column from the view."""
    base = scratch_path(spark, "gold-view")
    result = run_refine(
        spark, common.bronze(spark, root), common.athletes(spark, root),
        f"{base}/silver", f"{base}/dlq_telemetry", f"{base}/dlq",
    )
    register_silver_and_gold(spark, result.silver_path, table, view)
    return spark.sql(f"SELECT * FROM {view}")
