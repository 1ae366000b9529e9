"""Find stretches of text that repeat themselves, such as looping output and boilerplate rows.

A run is a longest possible stretch of words in which words one period apart
are equal. Every run holds a Lyndon word of one period: the longest one that
starts at some word, under one of two opposite orders of the words. So each
word gives two candidates, which are extended as far as the text agrees with
itself one period on. How far that is comes from suffix trees of the words and
of their reversal: two suffixes agree down to their lowest common ancestor,
found in constant time as a minimum over the tree's Euler tour.

A word inside a run has an equal one at most a period before it. Trees are
only built where enough such words follow each other; no run lies elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.words import hash_spans, text_blocks, text_bytes, word_spans

_FAR = np.iinfo(np.int64).max


class SuffixTree:
    """Ukkonen's suffix tree of a list of numbers from 1 on, and its Euler tour."""

    def __init__(self, symbols: list[int]):
        self.symbols = [*symbols, 0]
        self.parents, self.starts, self.ends, self.leaves = self._build()
        self.tour, self.first, self.order = self._visit()

    def _build(self) -> tuple[list[int], list[int], list[int], list[int]]:
        """Each node's parent, and where its edge's label starts and ends; and the leaf of every suffix."""
        symbols, size = self.symbols, len(self.symbols)
        width = max(symbols) + 1
        parents, starts, ends, links, leaves, below = [0], [0], [0], [0], [], {}
        node = edge = along = waiting = 0
        for i, symbol in enumerate(symbols):
            waiting, split = waiting + 1, 0
            while waiting:
                if not along:
                    edge = i
                key = node * width + symbols[edge]
                child = below.get(key)
                if child is None:
                    below[key] = len(parents)
                    leaves.append(len(parents))
                    parents.append(node), starts.append(i), ends.append(size), links.append(0)
                    top = node
                else:
                    start = starts[child]
                    length = ends[child] - start
                    if along >= length:
                        node, edge, along = child, edge + length, along - length
                        continue
                    if symbols[start + along] == symbol:
                        along += 1
                        if split:
                            links[split] = node
                        break
                    top = below[key] = len(parents)
                    parents.append(node), starts.append(start), ends.append(start + along), links.append(0)
                    parents[child], starts[child] = top, start + along
                    below[top * width + symbols[start + along]] = child
                    below[top * width + symbol] = len(parents)
                    leaves.append(len(parents))
                    parents.append(top), starts.append(i), ends.append(size), links.append(0)
                if split:
                    links[split] = top
                split, waiting = top, waiting - 1
                if node:
                    node = links[node]
                elif along:
                    along, edge = along - 1, i - waiting + 1
        return parents, starts, ends, leaves

    def _visit(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """The lengths spelled by the nodes of the tour, each leaf's place in it, and both orders of the suffixes."""
        size, count = len(self.symbols), len(self.parents)
        parents, starts = np.array(self.parents), np.array(self.starts)
        letters = np.array(self.symbols)[starts]
        children = np.lexsort((letters, parents))
        children = children[children != 0]
        cuts = np.searchsorted(parents[children], np.arange(count + 1)).tolist()
        children, lengths = children.tolist(), (np.array(self.ends) - starts).tolist()
        suffix = [-1] * count
        for i, leaf in enumerate(self.leaves):
            suffix[leaf] = i
        tour, first, orders = [], np.zeros(size, dtype=np.int64), []
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if node < 0:
                tour.append(depth)
            elif suffix[node] >= 0:
                first[suffix[node]] = len(tour)
                tour.append(size - suffix[node])
            else:
                # The tour comes back to a node between two of its children.
                for child in children[cuts[node] : cuts[node + 1]][::-1]:
                    stack.append((child, depth + lengths[child]))
                    stack.append((-1, depth))
                stack.pop()
        orders.append(np.argsort(np.argsort(first)))
        ranks, stack, rank = np.zeros(size, dtype=np.int64), [0], 0
        while stack:
            node = stack.pop()
            if suffix[node] >= 0:
                ranks[suffix[node]] = rank
                rank += 1
            else:
                own = children[cuts[node] : cuts[node + 1]]
                # Opposite order, but the end of the text stays the smallest.
                stack.extend(own[1:] + own[:1] if not self.symbols[self.starts[own[0]]] else own)
        orders.append(ranks)
        return np.array(tour, dtype=np.int32), first, orders

    def common_lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from ``a`` and from ``b`` on have in common."""
        table = [self.tour]
        while 2 << (len(table) - 1) <= len(self.tour):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        left, right = np.minimum(self.first[a], self.first[b]), np.maximum(self.first[a], self.first[b]) + 1
        level = np.frexp(right - left)[1] - 1
        result = np.zeros(len(a), dtype=np.int64)
        for i, lows in enumerate(table):
            own = level == i
            result[own] = np.minimum(lows[left[own]], lows[right[own] - (1 << i)])
        return result


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each place, the next one with a smaller rank."""
    ranks = ranks.tolist()
    found, waiting = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            found[waiting.pop()] = i
        waiting.append(i)
    return np.array(found, dtype=np.int64)


def runs_of(words: np.ndarray, times: int = 4, shortest: int = 6) -> np.ndarray:
    """Runs of at least ``times`` periods and ``shortest`` words: rows of start, length and period, in order."""
    _, symbols = np.unique(words, return_inverse=True)
    symbols, size = (symbols + 1).tolist(), len(words)
    if not size:
        return np.zeros((0, 3), dtype=np.int64)
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for ranks in forward.order:
        # The longest Lyndon word from a place on ends before the next smaller suffix.
        places = np.arange(size)
        period = _next_smaller(ranks)[:size] - places
        start = places - backward.common_lengths(size - places, size - places - period)
        length = places + period + forward.common_lengths(places, places + period) - start
        own = length >= np.maximum(times * period, shortest)
        found.append(np.stack((start[own], period[own], length[own]), axis=1))
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def _repetitive(words: np.ndarray, rows: np.ndarray, times: int, shortest: int) -> list[tuple[int, int]]:
    """Stretches of words outside which no run can lie; none reaches across two rows."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    before = np.full(len(words), _FAR)
    before[order[1:][same]] = order[1:][same] - order[:-1][same]
    row_starts = np.repeat(rows[:-1], np.diff(rows))
    at = np.flatnonzero(before <= np.arange(len(words)) - row_starts)
    while len(at):
        edges = np.flatnonzero(np.concatenate(([True], np.diff(at) > 1, [True])))
        sizes = np.diff(edges)
        longest = sizes // (times - 1)
        longest[sizes + longest < shortest] = 0
        keep = before[at] <= np.repeat(longest, sizes)
        if keep.all():
            # A stretch and the words one period before it; those that touch are one.
            starts = np.maximum(at[edges[:-1]] - longest, row_starts[at[edges[:-1]]])
            starts = np.minimum.accumulate(starts[::-1])[::-1]
            ends = at[edges[1:] - 1] + 1
            apart = np.concatenate(([True], (starts[1:] > ends[:-1]) | (row_starts[at[edges[1:-1]]] >= ends[:-1])))
            first = np.flatnonzero(apart)
            return list(zip(np.minimum.reduceat(starts, first).tolist(), np.maximum.reduceat(ends, first).tolist(), strict=True))
        at = at[keep]
    return []


def find_runs(documents: DataFrame, times: int = 4, shortest: int = 6, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``runs`` and ``collapsed``.

    ``runs`` holds (start, length, period) in words, numbered from 0, of every
    run with at least ``times`` periods and ``shortest`` words, by start, then
    period. ``collapsed`` is the text's words joined by single spaces, without
    those that a run holds after its first period. Words are bytes between
    spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns.

    A null or empty text has no runs and collapses to an empty one. Repeated
    rows are read one by one, other columns are ignored, and an empty table
    gives no rows. Repetitive stretches take about 1 kB of memory a word.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def read(batches):
        for block in text_blocks(batches):
            data, places = text_bytes(block.column("text"))
            starts, ends = word_spans(data, places)
            words, cuts, raw = hash_spans(data, starts, ends), np.searchsorted(starts, places), data.tobytes()
            found: dict[int, list] = {}
            for start, end in _repetitive(words, cuts, times, shortest):
                row = int(np.searchsorted(cuts, start, side="right")) - 1
                for first, length, period in runs_of(words[start:end], times, shortest).tolist():
                    found.setdefault(row, []).append({"start": first + start - int(cuts[row]), "length": length, "period": period})
            collapsed = []
            for i in range(block.num_rows):
                own = raw[places[i] : places[i + 1]].split()
                if i in found:
                    dropped = np.zeros(len(own) + 1, dtype=np.int64)
                    for run in found[i]:
                        dropped[run["start"] + run["period"]] += 1
                        dropped[run["start"] + run["length"]] -= 1
                    own = [own[k] for k in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()]
                collapsed.append(b" ".join(own))
            runs = pa.array([found.get(i, []) for i in range(block.num_rows)], spans)
            yield pa.RecordBatch.from_arrays([block.column("id"), runs, pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    out = f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(read, out).withColumnRenamed("id", key)
