"""Jobs over the event topic and consumer-group commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_engine.operators import topic as topic_ops
from telemetry_engine.operators.quality import refine
from telemetry_engine.plans.common import prepare
from telemetry_engine.schemas import SILVER_COLUMNS
from telemetry_engine.session import scratch_path
from telemetry_engine.sources.tables import read_table

TOPIC = "sensor_readings"

PARTITION_KEY_SKEW_SQL = """
WITH k AS (SELECT partition, key, count(*) AS n FROM topic_messages GROUP BY 1, 2)
SELECT partition, sum(n)::BIGINT AS messages, count(key) AS distinct_keys,
       coalesce(sum(n) FILTER (WHERE key IS NULL), 0)::BIGINT AS null_keys,
       max(n) FILTER (WHERE key IS NOT NULL) / sum(n) AS top_key_share
FROM k GROUP BY partition
"""

TOPIC_RETRIES_SQL = """
WITH g AS (
    SELECT value, count(*) AS copies, min(struct_pack(p := partition, o := "offset")) AS f,
           count(DISTINCT partition) AS partitions,
           epoch_ms(max("timestamp")) - epoch_ms(min("timestamp")) AS spread_ms
    FROM topic_messages WHERE value IS NOT NULL AND octet_length(value) > 0
    GROUP BY value HAVING count(*) > 1
)
SELECT f.p AS first_partition, f.o AS first_offset, copies, partitions, spread_ms FROM g
"""

# Resume positions of one group (``__GROUP__`` placeholder) and the messages after them.
RESUME_SQL_TEMPLATE = """
WITH b AS (SELECT partition, min("offset") AS earliest FROM topic_messages
           WHERE topic = 'sensor_readings' GROUP BY 1),
c AS (SELECT partition, arg_max(committed_offset, struct_pack(t := committed_at, o := committed_offset)) AS committed
      FROM offset_commits WHERE topic = 'sensor_readings' AND group_id = '__GROUP__' GROUP BY 1),
r AS (SELECT b.partition, coalesce(c.committed, b.earliest) AS resume FROM b LEFT JOIN c USING (partition))
SELECT m.partition, m."offset", m.key, m.value
FROM topic_messages m JOIN r USING (partition)
WHERE m.topic = 'sensor_readings' AND m."offset" >= r.resume
"""

CONSUMER_LAG_SQL = """
WITH b AS (SELECT partition, min("offset") AS earliest, max("offset") AS latest FROM topic_messages
           WHERE topic = 'sensor_readings' GROUP BY 1),
g AS (SELECT DISTINCT group_id FROM offset_commits),
c AS (SELECT group_id, partition,
             arg_max(committed_offset, struct_pack(t := committed_at, o := committed_offset)) AS committed
      FROM offset_commits WHERE topic = 'sensor_readings' GROUP BY 1, 2),
p AS (SELECT g.group_id, b.partition, b.earliest, b.latest, c.committed,
             coalesce(c.committed, b.earliest) AS resume
      FROM g CROSS JOIN b LEFT JOIN c ON c.group_id = g.group_id AND c.partition = b.partition)
SELECT p.group_id, p.partition, p.committed AS committed_offset, p.latest + 1 AS end_offset,
       p.latest + 1 - p.resume AS lag,
       (SELECT count(*) FROM topic_messages m WHERE m.topic = 'sensor_readings'
          AND m.partition = p.partition AND m."offset" >= p.resume) AS pending_messages
FROM p
"""


def messages(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "topic_messages")


def commits(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "offset_commits")


def decode_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    return topic_ops.decode_messages(messages(spark, root))


def payload_field_drift(spark: SparkSession, root: str) -> DataFrame:
    return topic_ops.field_drift(messages(spark, root))


def partition_key_skew(spark: SparkSession, root: str) -> DataFrame:
    return topic_ops.partition_key_skew(messages(spark, root))


def topic_retries(spark: SparkSession, root: str) -> DataFrame:
    return topic_ops.producer_retries(messages(spark, root))


def resume_from_commits(spark: SparkSession, root: str, group: str, topic: str = TOPIC) -> DataFrame:
    """Messages a consumer group still has to process after a restart."""
    return topic_ops.resume_from_commits(messages(spark, root), commits(spark, root), group, topic)


def consumer_lag(spark: SparkSession, root: str, topic: str = TOPIC) -> DataFrame:
    return topic_ops.consumer_lag(messages(spark, root), commits(spark, root), topic)


def quarantine_raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Append bad messages, with their original bytes and the reason, to a quarantine store; return its rows."""
    path = f"{scratch_path(spark, 'raw-quarantine')}/raw_quarantine"
    topic_ops.quarantine_raw(messages(spark, root)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def replay_quarantined(spark: SparkSession, quarantine_path: str, silver_path: str, dim: DataFrame) -> None:
    """Read quarantined messages without a heart rate or event id again, taking quoted numbers, and add to Silver what it lacks.

    Added rows have ``recovered`` true. The quarantine store stays as it is,
    and as only event ids that Silver lacks are added, a second replay, also
    after one that failed, adds nothing twice.
    """
    rejects = spark.read.parquet(quarantine_path).filter(F.col("reason") == "missing_field")
    known = spark.read.parquet(silver_path).select("event_uuid")
    found = refine(topic_ops.decode_quoted_numbers(rejects), dim).join(known, "event_uuid", "left_anti")
    found.select(*SILVER_COLUMNS, F.lit(True).alias("recovered")).write.mode("append").parquet(silver_path)


def replay_quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Silver of the topic with the messages whose heart rate came as quoted text."""
    base, dim = scratch_path(spark, "replay"), read_table(spark, root, "athletes")
    topic_ops.quarantine_raw(messages(spark, root)).write.parquet(f"{base}/raw_quarantine")
    silver = refine(topic_ops.decode_messages(messages(spark, root)), dim)
    silver.withColumn("recovered", F.lit(False)).write.parquet(f"{base}/silver")
    replay_quarantined(spark, f"{base}/raw_quarantine", f"{base}/silver", dim)
    return spark.read.parquet(f"{base}/silver")


def publish_readings_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """The readings as keyed topic messages (the frame a topic writer sends)."""
    from telemetry_engine.plans import common

    return topic_ops.encode_for_topic(common.bronze(spark, root))
