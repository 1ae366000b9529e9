"""Lexical search, periodic runs and personal data against brute force, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from telemetry_engine.llm import lexical_search, personal_data
from telemetry_engine.llm.lexical_search import rank_documents
from telemetry_engine.llm.periodic_runs import find_runs
from telemetry_engine.llm.queries import summarize_runs

# Columns whose names also occur inside the operators.
SCHEMA = "doc_id long, text string, id long, score double, terms string, runs string, kind string, rank int"


def table(spark, texts: list, first: int = 0):
    return spark.createDataFrame([(first + i, text, 7, 0.5, "x", "x", "x", 1) for i, text in enumerate(texts)], SCHEMA)


def terms_of(text) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked(documents: list[tuple], items: dict, k: int) -> list[tuple]:
    held = [(key, Counter(terms_of(text))) for key, text in documents]
    total, length = sum(1 for _, own in held if own), sum(sum(own.values()) for _, own in held)
    within = Counter(term for _, own in held for term in own)
    found = []
    for item, text in items.items():
        scores = []
        for key, own in held:
            m = 50 + 50 * sum(own.values()) * total // max(1, length)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * within[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                for t in set(terms_of(text)) if t in own
            )
            if score > 0:
                scores.append((-score, key))
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [20_000, 40])
def test_search_equals_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 3000)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(150)] + ["Été", "été", "ÉTÉ", "x2", "THE", "the"]
    texts = [None, "", " ,; ", "the", "THE the", *(" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(300))]
    texts += [texts[-1]] * 20 + ["w1 " * 40_000]
    items = {i: " ".join(draw.choices(words, k=k)) for i, k in enumerate((1, 8, 30, 140))} | {10: None, 11: "unheard of", 12: "the;THE"}
    documents = table(spark, texts).repartition(3)
    found = rank_documents(documents, spark.createDataFrame(list(items.items()), "item_id long, text string"), k=9)
    assert sorted(map(tuple, found.collect())) == ranked(list(enumerate(texts)), items, 9)


def test_search_without_rows(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(table(spark, []), items).count() == 0
    assert rank_documents(table(spark, ["a b"]), items.limit(0)).count() == 0


def test_repeated_documents_and_items(spark):
    rows = table(spark, ["a b", "c"]).unionAll(table(spark, ["a b"]))
    items = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a")], "item_id long, text string")
    found = rank_documents(rows, items).collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 0), (2, 0)]
    assert found == rank_documents(rows, spark.createDataFrame([(1, "b a")], "item_id long, text string")).collect()


def brute_runs(words: list, times: int, shortest: int) -> list[tuple]:
    found = []
    for period in range(1, len(words) // times + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                if i - start + period >= max(shortest, times * period):
                    found.append((start, i - start + period, period))
                start = None
    least = {}
    for start, length, period in found:
        least[start, length] = min(period, least.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in least.items())


def test_runs_equal_brute_force(spark):
    draw = random.Random(5)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a " * 8, "x\ty\nz " * 700, " ".join(map(str, range(2000)))]
    for _ in range(400):
        words = []
        for _ in range(draw.randint(1, 5)):
            words += draw.choices("abcd", k=draw.randint(1, 5)) * draw.randint(1, 7)
        texts.append(" ".join(words))
    texts += [texts[-1]] * 3
    for times, shortest in ((4, 6), (2, 2)):
        found = {r.doc_id: r for r in find_runs(table(spark, texts).repartition(3), times, shortest).collect()}
        assert len(found) == len(texts)
        for key, text in enumerate(texts):
            words = (text or "").split()
            runs = brute_runs(words, times, shortest)
            assert [tuple(run) for run in found[key].runs] == runs, text
            again = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert found[key].collapsed == " ".join(w for i, w in enumerate(words) if i not in again)


def test_run_summary_names_the_run_of_most_periods(spark):
    rows = table(spark, ["a b " * 4 + "c " * 9, "a b " * 5 + "x " + "c d " * 5, "no runs here", None])
    found = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in summarize_runs(rows).collect()}
    assert found == {0: (2, 8, 9, 1, 9000), 1: (2, 0, 10, 2, 5000), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}
    assert summarize_runs(rows.limit(0)).count() == 0


STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, match: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return 9 <= len(digits) <= 15 if kind == "phone" else True


def strict_spans(text) -> list[tuple]:
    return [
        (i, m.start(), m.end())
        for i, (kind, pattern) in enumerate(STRICT.items())
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]


def test_strict_rules_equal_plain_patterns(spark):
    draw = random.Random(11)
    # Invented addresses and numbers, run together at random.
    parts = ["a.b@c.de", "x@y", "_d@e.f-g.h", "1.2.3.4", "001.2.3.256", "10.0.0.1.7", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (692) 555-7565",
             "+44 20 7946 0958", "é😀", " ", ".", "-", "@", "12", "+", "text", "Ü", "0" * 30, "\n"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(1500)), "a" * 20_000, "7" * 20_000, "a@b.c " * 3000]
    found = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, texts).repartition(3)).collect()}
    for key, text in enumerate(texts):
        assert [tuple(x) for x in found[key].strict] == strict_spans(text), text
        assert set(found[key].strict) <= set(found[key].spans)


def test_trees_find_what_strict_rules_miss_and_leave_other_numbers(spark):
    draw = np.random.default_rng(2)
    # Invented phone numbers and addresses; order numbers look like cards but fail their check.
    phones = [f"call +1 ({a}) 555-{b} now" for a, b in zip(draw.integers(200, 999, 200), draw.integers(1000, 9999, 200), strict=True)]
    orders = [f"order {n} sent" for n in draw.integers(10**15, 10**16, 300) if not valid("card", str(n))]
    joined, plain = "call +1 (692) 555-7565 10.20.30.40 now", "nothing to see at home. Then 12 of 30"
    rows = [*phones, *orders, joined, plain]
    found = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    kinds = personal_data.KINDS
    spans = [(kinds[x.kind], joined[x.start : x.end]) for x in found[len(rows) - 2].spans]
    assert spans == [("ip", "10.20.30.40"), ("phone", "+1 (692) 555-7565")]
    assert all(len(found[i].spans) == 1 for i in range(len(phones)))
    assert not any(found[i].spans for i in range(len(phones), len(rows) - 2)) and not found[len(rows) - 1].spans


def test_personal_data_without_rows(spark):
    assert personal_data.find_personal_data(table(spark, [])).count() == 0
    assert [r.spans for r in personal_data.find_personal_data(table(spark, ["plain"]).unionAll(table(spark, ["plain"]))).collect()] == [[], []]
