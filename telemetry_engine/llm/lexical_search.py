"""Ranked lexical search: for each item, the documents that share its rare terms most densely.

A first pass reads the texts and notes which of the items' terms each document
holds, and how often. Their counts over all documents give each term's weight.
A second pass reads only these notes. For every item it turns a block of
documents into bitmaps, one for each term, and reads them crosswise: documents
that hold the same terms of the item have the same mask and form a group. A
mask has a highest possible score, from the densest occurrence of each of its
terms in the block. Groups are scored from the highest such bound down, until
no mask left can reach the best documents found so far.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemetry_engine.llm.storage import stored
from telemetry_engine.llm.words import hash_spans, lower_ascii, text_blocks, text_bytes, word_spans

# Items are searched in blocks with about so many terms, which every executor receives.
TERMS_AT_ONCE = 20_000
# A block of documents takes so many cells of terms by documents.
BLOCK_CELLS = 8 << 20
# The best documents of all tasks meet in so many groups an item before they meet in one.
MEETING_GROUPS = 64

# Terms are runs of letters and digits, and of any character beyond ASCII; the other bytes separate them.
_TERM_BYTE = lower_ascii(np.arange(256, dtype=np.uint8))
_TERM_BYTE[[b for b in range(128) if not chr(b).isalnum()]] = 32


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and where each row's terms begin (and the last row's end)."""
    data, rows = text_bytes(column)
    data = _TERM_BYTE[data]
    starts, ends = word_spans(data, rows)
    return hash_spans(data, starts, ends), np.searchsorted(starts, rows)


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values))


def _item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """Each item's distinct terms; rows that repeat an item's key add to it."""

    def read(batches):
        for block in text_blocks(batches):
            hashes, cuts = _terms(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("item"), _lists(hashes.view(np.int64), cuts)], ["item", "terms"])

    rows = items.select(F.col(key).alias("item"), F.col(text).alias("text"))
    found = rows.mapInArrow(read, f"item {rows.schema['item'].dataType.simpleString()}, terms array<long>")
    return found.groupBy("item").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)


def _item_blocks(items: DataFrame) -> list[DataFrame]:
    """The items in blocks small enough for every executor."""
    parts = 1
    while True:
        part = F.pmod(F.xxhash64("item"), F.lit(parts))
        most = items.groupBy(part.alias("part")).agg(F.sum(F.size("terms")).alias("terms"), F.count("*").alias("items"))
        if most.where((F.col("terms") > TERMS_AT_ONCE) & (F.col("items") > 1)).isEmpty():
            return [items.where(part == i) for i in range(parts)]
        parts *= 2


def _postings(rows: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Each document's number of terms, and places in ``wanted`` and frequencies of those that it lists."""
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def match(batches):
        wanted = shared.value
        for block in text_blocks(batches):
            hashes, cuts = _terms(block.column("text"))
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            listed = wanted[at] == hashes
            owners = np.repeat(np.arange(block.num_rows), np.diff(cuts))
            pairs, often = np.unique(owners[listed] * len(wanted) + at[listed], return_counts=True)
            own = np.searchsorted(pairs, np.arange(block.num_rows + 1) * len(wanted))
            terms = (pairs % len(wanted)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(np.diff(cuts), pa.int64()), _lists(terms, own), _lists(often.astype(np.int32), own)],
                ["id", "n", "terms", "often"],
            )

    return rows.mapInArrow(match, "id long, n long, terms array<int>, often array<int>")


def _masks(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For columns of true and false: one column of each distinct kind, and the kind of every column."""
    bits = np.packbits(present, axis=0)
    words = np.zeros((present.shape[1], -(-len(bits) // 8) * 8), dtype=np.uint8)
    words[:, : len(bits)] = bits.T
    words = words.view(np.uint64)
    _, first, kinds = np.unique(words[:, 0], return_index=True, return_inverse=True)
    for word in words.T[1:]:
        values, more = np.unique(word, return_inverse=True)
        _, first, kinds = np.unique(kinds * len(values) + more, return_index=True, return_inverse=True)
    return first, kinds


class BestDocuments:
    """The best ``k`` documents of one item, while blocks of documents go by."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, k: int):
        self.terms, self.weights, self.k = terms, weights, k
        self.scores, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def least(self) -> int:
        """The score that a document must reach to be among the best."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def meet(self, ids: np.ndarray, densities: np.ndarray, densest: np.ndarray) -> None:
        """Take in a block: ``densities`` by term and document, and the highest of each term."""
        highest = self.weights * densest[self.terms]
        if highest.sum() < self.least():
            return
        own = densities[self.terms]
        first, kinds = _masks(own > 0)
        bounds = highest @ (own[:, first] > 0)
        order = np.argsort(-bounds[kinds], kind="stable")
        bounds, at = bounds[kinds][order], 0
        while at < len(order) and bounds[at] >= self.least():
            # Whole groups, with about as many documents as are wanted.
            end = int(np.searchsorted(-bounds, -bounds[min(at + self.k, len(order)) - 1], side="right"))
            group = order[at:end]
            self.add(ids[group], self.weights @ own[:, group].astype(np.int64))
            at = end

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least()
        ids, scores = np.concatenate((self.ids, ids[good])), np.concatenate((self.scores, scores[good]))
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[best], scores[best]


def _search(postings: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The best documents of every task for the items."""
    terms, cuts = items["terms"].combine_chunks().flatten().to_numpy(), items["terms"].combine_chunks().value_lengths().to_numpy().cumsum()[:-1]
    size = int(terms.max()) + 1
    total = postings.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = np.zeros(size, dtype=np.int64)
    counts = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held")).toArrow()
    held[counts["term"].to_numpy()] = counts["held"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * h + 1))) for h in held.tolist()], dtype=np.int64)
    shared = postings.sparkSession.sparkContext.broadcast((items["item"].combine_chunks(), np.split(terms, cuts), weights))

    def search(batches):
        names, terms, weights = shared.value
        items = [BestDocuments(own, weights[own], k) for own in terms]
        step = max(1, BLOCK_CELLS // size)
        for batch in batches:
            for block in (batch.slice(start, step) for start in range(0, batch.num_rows, step)):
                n, often = block.column("n").to_numpy(), block.column("often").flatten().to_numpy().astype(np.int64)
                length = 50 + 50 * n * total.documents // max(1, total.terms)
                at = np.repeat(np.arange(block.num_rows), block.column("terms").value_lengths().to_numpy())
                densities = np.zeros((size, block.num_rows), dtype=np.int32)
                densities[block.column("terms").flatten().to_numpy(), at] = 10**9 * often // (1000 * often + 20 * length[at])
                densest, ids = densities.max(axis=1), block.column("id").to_numpy()
                for item in items:
                    item.meet(ids, densities, densest)
        for i, item in enumerate(items):
            found = len(item.ids)
            yield pa.RecordBatch.from_arrays([names.take(pa.array([i] * found, pa.int64())), pa.array(item.ids), pa.array(item.scores)], ["item", "id", "score"])

    kind = postings.sparkSession.createDataFrame(items.slice(0, 0)).schema["item"].dataType.simpleString()
    return postings.where("id is not null").mapInArrow(search, f"item {kind}, id long, score long")


def rank_documents(
    documents: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """For each item its ``k`` best documents: ``item_key``, ``rank`` from 1, ``key`` and ``score``.

    A document of n terms scores, for each term of the item that it holds tf
    times, the term's weight times 10**9 * tf // (1000 * tf + 20 * m), where m
    is 50 for an empty document and 100 for one of average length. A term held
    by df of N documents weighs floor(1000 * ln((2N + 2) / (2df + 1))). Equal
    scores are in order of ``key``; documents with score 0 are not listed.

    ``key`` is an integer column. A null text has no terms; an item without
    terms, and any item if there are no documents, has no rows. Documents that
    repeat a key are ranked each for itself, those without one count but are
    not listed, and items that repeat a key are one item with all their terms.
    Other columns are ignored.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    searched = stored(_item_terms(items, item_key, item_text), "search-items")
    found = []
    for block in _item_blocks(searched):
        table = block.orderBy("item").toArrow()
        if not table.num_rows:
            continue
        lists = table["terms"].combine_chunks()
        wanted, places = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
        cuts = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        placed = pa.table({"item": table["item"], "terms": _lists(places.astype(np.int32), cuts)})
        found.append(_search(stored(_postings(rows, wanted), "search-postings"), placed, k))
    if not found:
        found = [searched.select("item", F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).limit(0)]
    best = reduce(DataFrame.unionAll, found)
    order = [F.desc("score"), F.asc("id")]
    some = Window.partitionBy("item", F.pmod("id", F.lit(MEETING_GROUPS))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
    return best.select(F.col("item").alias(item_key), "rank", F.col("id").alias(key), "score")
