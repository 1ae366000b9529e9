"""Parquet tables stored one per name below a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_silver(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Scan a Silver Parquet table; with ``name`` it is also registered for SQL."""
    df = spark.read.parquet(path)
    if name:
        df.createOrReplaceTempView(name)
    return df


def read_if_written(spark: SparkSession, schema: StructType | str, read: Callable[[], DataFrame]) -> DataFrame:
    """What ``read`` returns, or no rows if its folder was never written."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
