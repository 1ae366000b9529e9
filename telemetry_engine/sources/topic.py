"""Event-topic connectors.

A topic subscription yields rows of ``key, value, topic, partition, offset,
timestamp, timestampType`` (see ``schemas.TOPIC_SCHEMA``). Broker settings
(bootstrap servers, SASL/SSL, ...) are passed through as ``kafka.*`` options,
so no credentials live in code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetry_engine.operators.topic import encode_for_topic
from telemetry_engine.schemas import TOPIC_SCHEMA


def read_topic(spark: SparkSession, topic: str, options: dict[str, str] | None = None,
               starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topic`` as a stream, from the earliest offset on first start.

    A restarted query resumes from its checkpoint, not from ``starting_offsets``.
    Offsets that expired unread stop the query, as messages would be missed;
    ``options`` can set ``failOnDataLoss`` to ``false`` to go on without them.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored copy of a topic (Parquet files of topic rows) read as a stream."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def publish_events(df: DataFrame, topic: str, options: dict[str, str] | None = None,
                   key: str = "athlete_id", checkpoint: str | None = None):
    """Publish rows as keyed JSON messages (batch write, or a streaming query when ``df`` streams)."""
    messages = encode_for_topic(df, key)
    if df.isStreaming:
        writer = messages.writeStream.format("kafka").option("topic", topic)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
    else:
        writer = messages.write.format("kafka").option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start() if df.isStreaming else writer.save()
