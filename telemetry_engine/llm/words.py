"""Words and word shingles of text columns as 64-bit hashes, computed for whole Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashing works on the batch's byte buffer with numpy,
so its cost is a few operations per word, whatever the number of documents.
Two different words or shingles share a hash with a chance of about 2**-64,
which every caller treats as never.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False

# Odd multipliers of well-known 64-bit mixers.
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xBF58476D1CE4E5B9)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
# Spans longer than this are hashed in one go instead of eight bytes at a time.
_LONG_SPAN = 128
SHINGLE_WORDS = 5
BLOCK_BYTES = 2 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_2
    values = (values ^ (values >> np.uint64(27))) * _MIX
    return values ^ (values >> np.uint64(31))


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES, rows: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of text, or a single longer row, and at most ``rows`` rows."""
    for batch in batches:
        at, (_, ends) = 0, text_bytes(batch.column(column))
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
            end = min(end, at + rows) if rows else end
            yield batch.slice(at, end - at)
            at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes as one array, and where each row begins (and the last one ends); null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[data]


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; no word reaches across two rows."""
    size = len(data)
    if not size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    inside = _IN_WORD[data]
    edges = rows[(rows > 0) & (rows < size)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    closes = np.zeros(size + 1, dtype=bool)
    closes[1:] = inside
    closes[1:size] &= ~inside[1:]
    closes[edges] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(closes)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    aligned = np.zeros(len(data) + 24 - len(data) % 8, dtype=np.uint8)
    aligned[: len(data)] = data
    eights = aligned.view("<u8")
    lengths = ends - starts
    hashes = mix(_eight_bytes(eights, starts) & _KEEP[np.minimum(lengths, 8)]) ^ (lengths.astype(np.uint64) * _MIX)
    rest, done = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN)), 8
    while len(rest):
        left = np.minimum(lengths[rest] - done, 8)
        hashes[rest] = mix(hashes[rest] * _MIX ^ (_eight_bytes(eights, starts[rest] + done) & _KEEP[left]))
        done += 8
        rest = rest[lengths[rest] > done]
    for i in np.flatnonzero(lengths > _LONG_SPAN):
        hashes[i] = _hash_long(data[starts[i] : ends[i]])
    return mix(hashes)


def _eight_bytes(eights: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one little-endian number."""
    at, shift = places >> 3, (places.astype(np.uint64) & np.uint64(7)) << np.uint64(3)
    high = (eights[at + 1] << np.uint64(1)) << (np.uint64(63) - shift)
    return (eights[at] >> shift) | high


def _hash_long(span: np.ndarray) -> np.uint64:
    blocks = np.frombuffer(np.pad(span, (0, -len(span) % 8)).tobytes(), dtype="<u8")
    places = mix(np.arange(1, len(blocks) + 1, dtype=np.uint64))
    return np.bitwise_xor.reduce(mix(blocks ^ places)) ^ np.uint64(len(span))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and where each row's words begin (and the last row's end)."""
    data, rows = text_bytes(column)
    data = lower_ascii(data)
    starts, ends = word_spans(data, rows)
    return hash_spans(data, starts, ends), np.searchsorted(starts, rows)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each row, its distinct five-word shingles as sorted hashes.

    A row with one to four words has one shingle, its whole word sequence; a
    row without words has none.
    """
    words, rows = word_hashes(column)
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        runs = mix(runs * _MIX + words[k : k + count])
    for start, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if end - start >= SHINGLE_WORDS:
            found = np.sort(runs[start : end - SHINGLE_WORDS + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif end > start:
            value = np.full(1, end - start, dtype=np.uint64)
            for k in range(start, end):
                value = mix(value * _MIX + words[k : k + 1])
            yield value
        else:
            yield np.zeros(0, dtype=np.uint64)
