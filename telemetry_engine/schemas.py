"""Record layouts shared by every layer."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six fields a sensor sends, in wire order. Bronze is read under exactly
# this schema: unknown fields are ignored and unparsable values become null.
BRONZE_SCHEMA = StructType(
    [
        StructField("event_uuid", StringType(), True),
        StructField("athlete_id", StringType(), True),
        StructField("timestamp", StringType(), True),
        StructField("heart_rate", DoubleType(), True),
        StructField("speed", DoubleType(), True),
        StructField("location", StringType(), True),
    ]
)

PAYLOAD_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Landing lineage carried next to the payload in the landed readings table.
LINEAGE_COLUMNS = ["source_file", "landed_at"]

# Attributes the athlete reference list contributes to Silver.
DIMENSION_COLUMNS = ["name", "country", "team"]

SILVER_COLUMNS = [
    "athlete_id",
    "event_uuid",
    "timestamp",
    "heart_rate",
    "speed",
    "location",
    *DIMENSION_COLUMNS,
]

GOLD_COLUMNS = [
    "athlete_id",
    "name",
    "country",
    "timestamp",
    "location",
    "speed_kph",
    "hr_bpm",
    "acceleration_kph_per_s",
    "training_zone",
    "movement_status",
    "current_rank",
]

# What a streaming topic source delivers per message.
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

READINGS_SCHEMA = StructType(
    BRONZE_SCHEMA.fields
    + [
        StructField("source_file", StringType(), True),
        StructField("landed_at", TimestampType(), True),
    ]
)
