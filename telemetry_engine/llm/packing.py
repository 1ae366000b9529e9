"""Pack tokenized documents into sequences of a fixed length, by patterns fitted to the length histogram.

Only the histogram of lengths, with one row per length up to the sequence
length, reaches the driver. There, patterns of few documents whose lengths fill
a sequence are enumerated on a coarse grid; non-negative least squares finds
how often to repeat each so that together they use up the histogram; the
rounded-down repeats are laid out with real lengths, the last document of each
by best fit, and what is left over is packed longest first by best fit. The
resulting plan has a bounded number of rows; every document then finds its
place by its length and its rank among the documents of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_engine.llm.pieces import worker_encoder
from telemetry_engine.llm.storage import stored
from telemetry_engine.llm.words import text_blocks

GRID = 96
PATTERN_DOCUMENTS = 4


def tokenized_pieces(
    documents: DataFrame, tokenizer_json: str, end_id: int, length: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's token ids plus ``end_id``, cut into pieces of ``length``: where they start, how long they are, and a checksum."""
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def encode(batches):
        encoder = worker_encoder(tokenizer_json, spaced=False)
        end = np.array([end_id], dtype="<u4")
        for block in text_blocks(batches):
            data, starts, ends, places = encoder.spans(block.column("text"))
            firsts, sizes = encoder.look_up(data, starts, ends)
            before = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
            ids = encoder.pool[np.repeat(firsts - before[:-1], sizes) + np.arange(before[-1])].astype("<u4")
            at, piece, start, size, check = [], [], [], [], []
            bounds = before[places].tolist()
            for i, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                whole = np.concatenate((ids[first:last], end))
                for k, begin in enumerate(range(0, len(whole), length)):
                    part = whole[begin : begin + length]
                    at.append(i), piece.append(k), start.append(begin), size.append(len(part)), check.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, size, check))],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", key)


def few_document_patterns(units: int, most: int = PATTERN_DOCUMENTS) -> list[tuple[int, ...]]:
    """All ways to fill ``units`` with one to ``most`` documents, longest first."""
    patterns: list[tuple[int, ...]] = []

    def extend(head: tuple[int, ...], left: int) -> None:
        if left <= (head[-1] if head else units):
            patterns.append((*head, left))
        if len(head) + 1 < most:
            slots = most - len(head)
            for size in range(min(left - 1, head[-1] if head else units), -(-left // slots) - 1, -1):
                extend((*head, size), left - size)

    extend((), units)
    return patterns


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """The x >= 0 that brings ``matrix @ x`` closest to ``target``, by the active-set method."""
    x, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], dtype=bool)
    for _ in range(rounds):
        slope = matrix.T @ (target - matrix @ x)
        slope[active] = 0
        best = int(np.argmax(slope))
        if slope[best] <= 1e-7 * (1 + np.abs(target).max()):
            break
        active[best] = True
        while True:
            columns = np.flatnonzero(active)
            fit = np.linalg.lstsq(matrix[:, columns], target, rcond=None)[0]
            if (fit > 1e-12).all():
                break
            low = columns[fit <= 1e-12]
            steps = x[low] / np.maximum(x[low] - fit[fit <= 1e-12], 1e-300)
            step = min(1.0, float(steps.min()))
            x[columns] += step * (fit - x[columns])
            active[low[steps <= steps.min()]] = False
            x[~active] = 0
        x[:] = 0
        x[columns] = fit
        if not active[best]:
            break  # rounding alone made it look useful
    return x


class _Stock:
    """How many documents of each length are left, with the lengths in order."""

    def __init__(self, histogram: dict[int, int]):
        self.counts = {size: n for size, n in histogram.items() if n}
        self.sizes = sorted(self.counts)

    def fitting(self, room: int) -> int:
        """The longest length left that fits, or 0."""
        at = bisect_right(self.sizes, room)
        return self.sizes[at - 1] if at else 0

    def take(self, size: int, n: int) -> None:
        self.counts[size] -= n
        if not self.counts[size]:
            del self.counts[size]
            self.sizes.remove(size)

    def give(self, size: int, n: int) -> None:
        if size not in self.counts:
            insort(self.sizes, size)
        self.counts[size] = self.counts.get(size, 0) + n


def plan_packing(histogram: dict[int, int], length: int, grid: int = GRID) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths go together in a sequence, and how many such sequences to make; uses up the histogram."""
    stock, plan = _Stock(histogram), []
    unit = -(-length // min(grid, length))
    units = length // unit
    target = np.zeros(units)
    for size, n in histogram.items():
        target[min(max(round(size / unit), 1), units) - 1] += n
    patterns = few_document_patterns(units)
    matrix = np.zeros((units, len(patterns)))
    for j, pattern in enumerate(patterns):
        for size in pattern:
            matrix[size - 1, j] += 1
    repeats = np.floor(nonnegative_least_squares(matrix, target)).astype(int)
    for j in np.flatnonzero(repeats):
        left = int(repeats[j])
        while left:
            chosen = _fill(stock, length, [round((size + 0.5) * unit) for size in patterns[j][:-1]])
            if length - sum(chosen) > 2 + length // 1000:
                break  # the leftovers do better together
            left -= _repeat(stock, plan, chosen, left)
    while stock.sizes:
        _repeat(stock, plan, _fill(stock, length, []), None)
    return plan


def _fill(stock: _Stock, length: int, wanted: list[int]) -> list[int]:
    """Lengths for one sequence: near the wanted ones first, then by best fit until nothing fits."""
    chosen, room = [], length
    for size in [*wanted, *[length] * length]:
        found = stock.fitting(min(size, room))
        if not found:
            break
        while chosen.count(found) >= stock.counts[found]:
            found = stock.fitting(found - 1)
            if not found:
                break
        if not found:
            break
        chosen.append(found)
        room -= found
    return chosen


def _repeat(stock: _Stock, plan: list, chosen: list[int], most: int | None) -> int:
    """Plan the same sequence as often as the stock allows."""
    times = min(stock.counts[size] // chosen.count(size) for size in chosen)
    times = times if most is None else min(times, most)
    for size in chosen:
        stock.take(size, times)
    plan.append((tuple(chosen), times))
    return times


def pack_sequences(pieces: DataFrame, length: int, order: list[str], split: int = 64) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``length`` tokens.

    ``order`` names columns that tell the rows apart. Rows of one length are
    ranked in ``split`` parts, so that a length that most rows share keeps no
    single task busy. Equal rows get places of their own; an empty table
    stays empty.
    """
    spark, names = pieces.sparkSession, pieces.columns
    part = F.pmod(F.xxhash64(*order), F.lit(split)).cast("int")
    counts = stored(pieces.groupBy("length", part.alias("part")).count(), "packing-lengths")
    histogram = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    sizes, firsts, sequences, offsets = [], [], [], []
    used: dict[int, int] = {}
    sequence = 0
    for chosen, times in plan_packing(histogram, length):
        offset = 0
        for size in chosen:
            sizes.append(size), firsts.append(used.get(size, 0)), sequences.append(sequence), offsets.append(offset)
            used[size] = used.get(size, 0) + times
            offset += size
        sequence += times
    table = np.array([sizes, firsts, sequences, offsets], dtype=np.int64).reshape(4, -1)
    table = spark.sparkContext.broadcast(table[:, np.lexsort((table[1], table[0]))])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1
    ranked = (
        pieces.withColumn("part", part)
        .withColumn("rank", rank)
        .join(before, ["length", "part"])
        .select(*names, (F.col("rank") + F.col("before")).alias("rank"))
    )

    def place(batches):
        sizes, firsts, sequences, offsets = table.value
        keys = sizes * (1 << 48) + firsts
        for batch in batches:
            own = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            at = np.searchsorted(keys, own * (1 << 48) + rank, side="right") - 1
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequences[at] + rank - firsts[at]), pa.array(offsets[at])],
                [*names, "sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(
    documents: DataFrame, tokenizer_json: str, length: int = 4096, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``length`` tokens.

    Every document ends with ``end_id``; only documents longer than
    ``length`` are cut. One row per piece tells its place: ``sequence_id``
    and ``offset``. A null text is an empty document, which holds ``end_id``
    alone. Repeated rows are packed one by one; other columns are ignored.
    """
    pieces = stored(tokenized_pieces(documents, tokenizer_json, end_id, length, key, text), "packing-pieces")
    return pack_sequences(pieces, length, [key, "piece"])
