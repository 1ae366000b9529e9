"""Sensor-telemetry analytics on Spark.

Raw readings land as newline-delimited JSON (Bronze). A refine job routes bad
readings to dead-letter and quarantine stores, deduplicates, caps and enriches
the rest into Parquet (Silver). Gold derives per-athlete time-series metrics
(moving heart-rate mean, acceleration, training zone, movement status) and a
per-second speed leaderboard. Monitoring, topic and streaming jobs sit around
these layers.

Every transform is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function
built from Spark SQL built-ins; jobs that read or write take paths as
arguments.
"""

__version__ = "0.1.0"
