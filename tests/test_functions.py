import math
from datetime import datetime

from telemetry_engine.functions import (
    batch_label,
    lenient_event_time,
    strict_event_time,
)


def _one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_strict_event_time(spark):
    texts = [
        "2025-03-05T10:00:01", "2025-03-05T10:00:01.25", "2025-03-05T10:00:01.123456",
        "2025-03-05T10:00:01.1234567", "2025-03-05 10:00:01", "2025-03-05", "2025-03-05T10:00:01Z",
        "", None, " 2025-03-05T10:00:01", "2025-02-30T10:00:01",
    ]
    got = [r[0] for r in _one_col(spark, texts, "string").select(strict_event_time("v")).collect()]
    assert got[0] == datetime(2025, 3, 5, 10, 0, 1)
    assert got[1] == datetime(2025, 3, 5, 10, 0, 1, 250000)
    assert got[2] == datetime(2025, 3, 5, 10, 0, 1, 123456)
    assert got[3:] == [None] * 8


def test_lenient_event_time(spark):
    texts = ["2025-03-05 10:00:01", "2025-03-05T10:00:01Z", "2025-03-05T11:00:01+01:00", "2025-03-05", "2025-03", "x"]
    got = [r[0] for r in _one_col(spark, texts, "string").select(lenient_event_time("v")).collect()]
    assert got[:4] == [datetime(2025, 3, 5, 10, 0, 1)] * 3 + [datetime(2025, 3, 5)]
    assert got[4:] == [None, None]


def test_batch_label(spark):
    df = spark.createDataFrame([(datetime(2025, 3, 4, 10, 37, 53, 787197),)], "t timestamp")
    assert df.select(batch_label("t")).first()[0] == "20250304-103753"


def test_parse_event_time_strict_mode(spark):
    import pytest

    from telemetry_engine.functions import parse_event_time

    good = _one_col(spark, ["2025-03-05T10:00:01", None], "string")
    assert [r[0] for r in good.select(parse_event_time("v", strict=True)).collect()] == [datetime(2025, 3, 5, 10, 0, 1), None]
    bad = _one_col(spark, ["2025-03-05 10:00:01"], "string")
    assert bad.select(parse_event_time("v")).first()[0] is None
    with pytest.raises(Exception, match="malformed event time"):
        bad.select(parse_event_time("v", strict=True)).collect()


def test_shuffle_partition_sizing():
    from telemetry_engine.session import shuffle_partitions_for

    assert shuffle_partitions_for(0, 8) == 24
    assert shuffle_partitions_for(100 * 2**40, 8000) == 409_600
