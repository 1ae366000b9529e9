"""The whole run, from the event topic to a Gold leaderboard that every session can query by name.

Everything lies below one folder: ``bronze`` with the landed messages,
``raw_quarantine`` with the bad ones in their original bytes, the reject stores
of the refine job, and Silver and Gold. Landing resumes from its checkpoint.
Silver and Gold are rebuilt from Bronze into new folders, and their catalog
names switch over once these are complete, so that readers never see half a
table and a repeated run shows the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from telemetry_engine.operators import gold as gold_ops
from telemetry_engine.plans import common
from telemetry_engine.plans.refine import RefineResult, run_refine
from telemetry_engine.plans.storage import register_table
from telemetry_engine.schemas import BRONZE_SCHEMA
from telemetry_engine.session import scratch_path
from telemetry_engine.sources.bronze import read_bronze
from telemetry_engine.sources.tables import read_if_written, table_path
from telemetry_engine.sources.topic import read_topic_files
from telemetry_engine.streaming.ingest import ingest_topic, run_until_landed

SILVER_TABLE = "topic_silver"
GOLD_TABLE = "topic_gold"
GOLD_VIEW = "gold_leaderboard"


def serve_topic(spark: SparkSession, messages: DataFrame, dim: DataFrame, base: str, silver_table: str = SILVER_TABLE,
                gold_table: str = GOLD_TABLE, view: str = GOLD_VIEW) -> RefineResult:
    """Land a topic stream, refine it and publish Gold as the catalog view ``view``; returns the quality counts.

    With a persistent catalog, as a Hive metastore, the tables and the view
    outlive the session; without one, all sessions of the application see them.
    """
    bronze_path = f"{base}/bronze"
    run_until_landed(ingest_topic(messages, bronze_path, f"{base}/checkpoint", quarantine_path=f"{base}/raw_quarantine"))
    bronze = read_if_written(spark, BRONZE_SCHEMA, lambda: read_bronze(spark, bronze_path))
    run = uuid.uuid4().hex[:12]
    result = run_refine(
        spark, bronze, dim, f"{base}/silver/{run}", f"{base}/dlq_telemetry", f"{base}/dlq", reject_mode="overwrite"
    )
    gold = gold_ops.fatigue_leaderboard(spark.read.parquet(result.silver_path), ordered=False)
    gold.write.parquet(f"{base}/gold/{run}")
    register_table(spark, silver_table, result.silver_path)
    register_table(spark, gold_table, f"{base}/gold/{run}")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(gold_ops.GOLD_OUTPUT)} FROM {gold_table}")
    return result


def topic_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Run everything over the stored topic and select the Gold view in a second session."""
    # A pattern, as the table may be one file, which a stream reads only so.
    messages = read_topic_files(spark, f"{table_path(root, 'topic_messages')}*")
    serve_topic(spark, messages, common.athletes(spark, root), scratch_path(spark, "topic-to-gold"))
    reader = spark.newSession()
    common.prepare(reader)
    return reader.sql(f"SELECT * FROM {GOLD_VIEW}")
