"""Queries without an exact SQL statement, checked against brute-force Python or exact counts."""

import json
import math

import pytest

from telemetry_engine.plans import topic
from tests.compare import duck

SIX = ["event_uuid", "athlete_id", "timestamp", "heart_rate", "speed", "location"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, sf001, odd):
    return sf001 if request.param == "sf0.001" else odd


def _messages(data):
    return duck(data).sql("SELECT partition, \"offset\", value FROM topic_messages").fetchall()


def _parse(value):
    """Reference decoding: UTF-8 text holding exactly one JSON object, else nothing."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def _field(obj, name, numeric):
    v = obj.get(name)
    if numeric:
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return v if isinstance(v, str) or v is None else "non-text"


def test_decode_topic_messages(spark, data):
    got = {(r["partition"], r["offset"]): r for r in topic.decode_topic_messages(spark, data).collect()}
    msgs = _messages(data)
    assert len(got) == len(msgs)
    for p, o, value in msgs:
        obj = _parse(value)
        row = got[(p, o)]
        for name in SIX:
            expected = None if obj is None else _field(obj, name, name in ("heart_rate", "speed"))
            if expected == "non-text":
                continue
            assert row[name] == expected, (p, o, name)


def test_payload_field_drift(spark, data):
    counts = {}
    for _, _, value in _messages(data):
        obj = _parse(value)
        if obj is not None:
            for k in set(obj):
                counts[k] = counts.get(k, 0) + 1
    got = {r["field"]: (r["messages"], r["expected"]) for r in topic.payload_field_drift(spark, data).collect()}
    assert got == {k: (n, k in SIX) for k, n in counts.items()}


def test_quarantine_raw_payloads(spark, data):
    expected = {}
    for p, o, value in _messages(data):
        obj = _parse(value) if value else None
        if obj is None:
            expected[(p, o)] = "unreadable"
        elif _field(obj, "event_uuid", False) is None or _field(obj, "heart_rate", True) is None:
            expected[(p, o)] = "missing_field"
        elif _field(obj, "heart_rate", True) > 220:
            expected[(p, o)] = "spike"
    got = {(r["partition"], r["offset"]): r["reason"] for r in topic.quarantine_raw_payloads(spark, data).collect()}
    assert got == expected


def _rank_ok(values, q, v):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n
