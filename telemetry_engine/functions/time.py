"""Event-time parsing and time arithmetic.

Sensors send zoneless ISO local time such as ``2025-03-05T10:00:01.250000``
(no fraction on a whole second), which is read as UTC. The parsers below do
not depend on the session time zone: a zone designator is appended before the
cast, so results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telemetry_engine.functions.columns import as_column

# The accepted event-time text: date, 'T', time, and an optional fraction of
# one to six digits, with nothing before or after.
STRICT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Looser ISO forms accepted by the monitoring queries: 'T' or space as the
# separator, any fraction, an optional zone; a bare date means midnight.
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
_DATETIME_NO_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
_DATETIME_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def is_strict_event_time(c: Column | str) -> Column:
    """True when the text is in the strict accepted form (null for null)."""
    return as_column(c).rlike(STRICT_PATTERN)


def strict_event_time(c: Column | str) -> Column:
    """Parse strict ISO event time as UTC; any other text (or a bad date) gives null."""
    c = as_column(c)
    return F.when(c.rlike(STRICT_PATTERN), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def parse_event_time(c: Column | str, strict: bool = False) -> Column:
    """Strict ISO event time as UTC.

    With ``strict=True`` a non-null text that is not in the accepted form
    fails the query instead of becoming null, for pipelines that must stop on
    a malformed reading rather than silently drop its time.
    """
    c = as_column(c)
    parsed = strict_event_time(c)
    if not strict:
        return parsed
    failure = F.raise_error(F.concat(F.lit("malformed event time: "), c))
    return F.when(c.isNotNull() & parsed.isNull(), failure).otherwise(parsed)


def lenient_event_time(c: Column | str) -> Column:
    """Parse ISO date-time with 'T' or space, optional fraction and zone, as UTC.

    A bare date reads as midnight UTC; any other text gives null.
    """
    c = as_column(c)
    return (
        F.when(c.rlike(_DATETIME_NO_ZONE), F.concat(c, F.lit("Z")).try_cast("timestamp"))
        .when(c.rlike(_DATETIME_ZONED), c.try_cast("timestamp"))
        .when(c.rlike(_DATE_ONLY), F.concat(c, F.lit("T00:00:00Z")).try_cast("timestamp"))
    )


def elapsed_seconds(end: Column | str, start: Column | str) -> Column:
    """Whole elapsed milliseconds from ``start`` to ``end``, truncated, divided by 1000."""
    return F.timestamp_diff("MILLISECOND", as_column(start), as_column(end)) / F.lit(1000.0)


def fractional_seconds(end: Column | str, start: Column | str) -> Column:
    """Exact difference ``end - start`` in seconds, with microsecond fraction."""
    return F.timestamp_diff("MICROSECOND", as_column(start), as_column(end)) / F.lit(1_000_000.0)


def age_seconds(c: Column | str, as_of: Column) -> Column:
    """Whole seconds from ``c`` to ``as_of``, truncated toward zero; negative for future times."""
    return F.timestamp_diff("SECOND", as_column(c), as_of)


def time_bucket(c: Column | str, unit: str = "second") -> Column:
    """Truncate a timestamp to ``unit`` (second, minute, hour, day, ...)."""
    return F.date_trunc(unit, as_column(c))


def batch_label(c: Column | str) -> Column:
    """Landing-time label of a Bronze batch, ``yyyyMMdd-HHmmss`` in UTC."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), as_column(c)), "yyyyMMdd-HHmmss")


def as_of_literal(as_of: str | None) -> Column:
    """A timestamp column for a reference time; ``None`` means the current time."""
    if as_of is None:
        return F.current_timestamp()
    return lenient_event_time(F.lit(as_of))
