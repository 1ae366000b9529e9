"""Column expressions: time parsing, rounding, labels and JSON codecs."""
from telemetry_engine.functions.time import (
    age_seconds,
    batch_label,
    elapsed_seconds,
    is_strict_event_time,
    lenient_event_time,
    parse_event_time,
    strict_event_time,
    time_bucket,
)

__all__ = [
    "age_seconds",
    "batch_label",
    "elapsed_seconds",
    "is_strict_event_time",
    "lenient_event_time",
    "parse_event_time",
    "strict_event_time",
    "time_bucket",
]
