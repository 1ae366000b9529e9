"""Find secrets in texts: a trigram index picks the texts that a rule can match, and the rule's pattern decides.

Each rule's pattern is turned into a Boolean query over trigrams that every
match must hold: alternatives, each a set of trigrams. A block of texts is
indexed by the trigrams that any rule asks for; intersecting postings gives
the candidates. Rules without mandatory trigrams read every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.words import lower_ascii, text_blocks, text_bytes

_MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and how long a group of the match (0: all of it) must be."""

    kind: str
    pattern: bytes
    group: int = 0
    shortest: int = 1
    any_case: bool = False
    needs: frozenset = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "needs", trigram_query(self.pattern))

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.IGNORECASE if self.any_case else 0)


def trigram_query(pattern: bytes) -> frozenset[frozenset[bytes]]:
    """Alternatives of lower-case trigrams, one of which every match of the pattern holds completely.

    An alternative without trigrams means that the pattern can match anywhere.
    """
    ends = _follow(re._parser.parse(pattern), {(frozenset(), b"")})
    return frozenset(found for found, _ in _cut(ends))


def _cut(ends: set) -> set:
    """Close the literal text that each alternative ends with."""
    return {(found | {tail[i : i + 3] for i in range(len(tail) - 2)}, b"") for found, tail in ends}


def _follow(parsed, ends: set) -> set:
    for name, value in parsed:
        kind = str(name)
        if len(ends) > _MOST_ALTERNATIVES:
            ends = {(frozenset.intersection(*(found for found, _ in _cut(ends))), b"")}
        if kind == "LITERAL":
            ends = {(found, tail + bytes([value]).lower()) for found, tail in ends}
        elif kind == "SUBPATTERN":
            ends = _follow(value[-1], ends)
        elif kind == "BRANCH":
            ends = set().union(*(_follow(branch, ends) for branch in value[1]))
        elif kind == "MAX_REPEAT" and value[:2] == (0, 1):
            ends = ends | _follow(value[2], ends)
        elif kind == "MAX_REPEAT" and value[0] >= 1:
            ends = _cut(_follow(value[2], ends))
        else:
            ends = _cut(ends)
    return ends


ASSIGNED = SecretRule(
    "assign", rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, any_case=True
)
ACCESS_KEY = SecretRule("access", rb"AKIA[A-Z0-9]+", 0, 16)
HEX_KEY = SecretRule("hex", rb"[0-9a-f]{32,}", 0, 32)
# Published token formats beyond the basic three kinds.
MORE_RULES = (
    SecretRule("github", rb"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", rb"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = (ASSIGNED, ACCESS_KEY, HEX_KEY, *MORE_RULES)


class TrigramIndex:
    """Postings of chosen trigrams over the rows of one block of text."""

    def __init__(self, data: np.ndarray, places: np.ndarray, wanted: list[bytes], table: np.ndarray):
        wide = lower_ascii(data).astype(np.uint32)
        codes = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16) if len(wide) > 2 else wide[:0]
        numbers = table[codes]
        hits = np.flatnonzero(numbers)
        rows = np.searchsorted(places, hits, side="right") - 1
        self.count, self.postings = len(places) - 1, {}
        for i, trigram in enumerate(wanted, 1):
            self.postings[trigram] = np.unique(rows[numbers[hits] == i])

    def candidates(self, query: frozenset[frozenset[bytes]]) -> np.ndarray:
        found = np.zeros(self.count, dtype=bool)
        for trigrams in query:
            if not trigrams:
                return np.arange(self.count)
            lists = sorted((self.postings[t] for t in trigrams), key=len)
            rows = lists[0]
            for other in lists[1:]:
                rows = np.intersect1d(rows, other, assume_unique=True)
            found[rows] = True
        return np.flatnonzero(found)


def find_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key`` and ``secrets``, an array of (kind, start, end) in code points.

    Matches of one rule are leftmost and don't overlap; those of different
    rules may. They are in order of start, then of ``rules``. A null or empty
    text has none. Repeated rows are scanned one by one, other columns are
    ignored, and an empty table gives no rows.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        wanted = sorted({t for rule in rules for alternative in rule.needs for t in alternative})
        table = np.zeros(1 << 24, dtype=np.uint8 if len(wanted) < 256 else np.uint16)
        for i, t in enumerate(wanted, 1):
            table[t[0] | t[1] << 8 | t[2] << 16] = i
        patterns = [rule.compiled() for rule in rules]
        for block in text_blocks(batches):
            data, places = text_bytes(block.column("text"))
            index, raw = TrigramIndex(data, places, wanted, table), data.tobytes()
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(block.num_rows)]
            for order, (rule, pattern) in enumerate(zip(rules, patterns, strict=True)):
                for i in index.candidates(rule.needs).tolist():
                    for match in pattern.finditer(raw[places[i] : places[i + 1]]):
                        if match.end(rule.group) - match.start(rule.group) >= rule.shortest:
                            found[i].append((match.start(), order, match.end()))
            out = []
            for i, matches in enumerate(found):
                own, at, points, spots = raw[places[i] : places[i + 1]] if matches else b"", 0, 0, {}
                for place in sorted({p for start, _, end in matches for p in (start, end)}):
                    points, at = points + len(own[at:place].decode()), place
                    spots[place] = points
                out.append([{"kind": rules[o].kind, "start": spots[s], "end": spots[e]} for s, o, e in sorted(matches)])
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(out, spans)], ["id", "secrets"])

    return rows.mapInArrow(scan, f"id {kind}, secrets array<struct<kind:string,start:long,end:long>>").withColumnRenamed("id", key)
