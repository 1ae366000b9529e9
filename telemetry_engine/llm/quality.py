"""Document quality by nearest-neighbour voting among labelled documents.

A document is described by how its characters follow each other (kinds of
characters, three at a time) and by how soon its words repeat; neither depends
on its language or subject. A singular value decomposition of the labelled
documents' descriptions gives a space of few dimensions. Every document is
compared there with all labelled ones, in blocks of exact cosine products, and
the nearest vote with weights by similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.storage import limit_batches
from telemetry_engine.llm.words import text_blocks, text_bytes, word_hashes

# At most so many labelled documents vote, and are sent to every executor.
MOST_LABELLED = 8192
DIMENSIONS = 48
NEIGHBOURS = 25
# So many texts are described at a time: a description is wide, however short its text.
BLOCK_ROWS = 256

# Kinds of characters, each a set; 0 is any other byte, as in letters beyond a-z.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ",;", ".", "!?", "|", "\"'`", "()[]{}", "-_=~", "$#%&*@^+", "/\\:", "<>")
_KIND = np.zeros(256, dtype=np.int64)
for _number, _letters in enumerate(KINDS, 1):
    _KIND[[ord(letter) for letter in _letters]] = _number
REPEAT_DISTANCES = range(1, 9)
TERMS = 16**3 + len(REPEAT_DISTANCES) + 1


def descriptions(column: pa.Array) -> np.ndarray:
    """One row of ``TERMS`` weights for each text; the last is the same for all, so that empty texts have neighbours."""
    data, places = text_bytes(column)
    count = len(column)
    result = np.zeros((count, TERMS), dtype=np.float32)
    result[:, -1] = 1
    if len(data) > 2:
        kinds = _KIND[data]
        rows = np.repeat(np.arange(count), np.diff(places))
        codes = (kinds[:-2] << 8 | kinds[1:-1] << 4 | kinds[2:]) + rows[:-2] * 16**3
        codes = codes[rows[:-2] == rows[2:]]
        sizes = np.maximum(np.diff(places), 1)[:, None]
        result[:, : 16**3] = np.log1p(np.bincount(codes, minlength=count * 16**3).reshape(count, -1) * (300 / sizes))
    words, starts = word_hashes(column)
    rows = np.repeat(np.arange(count), np.diff(starts))
    sizes = np.maximum(np.diff(starts), 1)
    for distance in REPEAT_DISTANCES:
        same = (words[distance:] == words[:-distance]) & (rows[distance:] == rows[:-distance])
        repeats = np.bincount(rows[distance:][same], minlength=count)
        result[:, 16**3 + distance - 1] = 2 * np.log1p(repeats * (300 / sizes))
    return result


class Described:
    """Descriptions of many documents with only their weights above 0, read as whole matrices in blocks."""

    def __init__(self, terms: pa.ListArray, weights: pa.ListArray):
        self.cuts = np.concatenate(([0], np.cumsum(terms.value_lengths().to_numpy())))
        self.terms, self.values = terms.flatten().to_numpy(), weights.flatten().to_numpy()

    def __len__(self) -> int:
        return len(self.cuts) - 1

    def blocks(self):
        for start in range(0, len(self), BLOCK_ROWS):
            cuts = self.cuts[start : start + BLOCK_ROWS + 1]
            block = np.zeros((len(cuts) - 1, TERMS), dtype=np.float32)
            block[np.repeat(np.arange(len(block)), np.diff(cuts)), self.terms[cuts[0] : cuts[-1]]] = self.values[cuts[0] : cuts[-1]]
            yield block


class LatentSpace:
    """Weights of terms and the directions in which labelled documents differ most."""

    def __init__(self, labelled: Described, labels: np.ndarray):
        present = np.bincount(labelled.terms, minlength=TERMS) / len(labelled)
        self.weights = (np.log((1 + len(labelled)) / (1 + len(labelled) * present)) + 0.3).astype(np.float32)
        self.weights[-1] = 0.3
        self.directions = _leading_directions(labelled, self.weights, DIMENSIONS)
        self.vectors, self.labels = np.concatenate([self.project(block) for block in labelled.blocks()]), labels.astype(np.float32)

    def project(self, described: np.ndarray) -> np.ndarray:
        vectors = (described * self.weights) @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def votes(self, described: np.ndarray) -> np.ndarray:
        """Each document's score between 0 and 1: the labels of its nearest neighbours, by similarity."""
        near = min(NEIGHBOURS, len(self.labels))
        vectors, scores = self.project(described), np.zeros(len(described))
        for start in range(0, len(vectors), 256):
            cosines = vectors[start : start + 256] @ self.vectors.T
            nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            similar = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(np.float64) ** 8
            scores[start : start + 256] = (similar * self.labels[nearest]).sum(axis=1) / similar.sum(axis=1)
        return np.clip(scores, 0, 1)


def _leading_directions(labelled: Described, weights: np.ndarray, count: int) -> np.ndarray:
    """The first right singular vectors of the weighted descriptions, by subspace iteration from a fixed start."""
    start = np.random.default_rng(0).normal(size=(TERMS, min(count + 8, len(labelled), TERMS))).astype(np.float32)
    for _ in range(4):
        start, _ = np.linalg.qr(sum((block * weights).T @ ((block * weights) @ start) for block in labelled.blocks()))
    _, _, turn = np.linalg.svd(np.concatenate([(block * weights) @ start for block in labelled.blocks()]), full_matrices=False)
    return (start @ turn.T)[:, :count].astype(np.float32)


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", label: str = "quality") -> LatentSpace | None:
    """Learn from the labelled documents for whose key ``usable`` holds: at most ``MOST_LABELLED``, picked by a hash of the key.

    Returns None if there are none.
    """
    limit_batches(documents.sparkSession)
    chosen = labels.where(F.col(label).isNotNull() & usable).groupBy(F.col(key).alias("id")).agg(F.max(label).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(MOST_LABELLED)
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def describe(batches):
        for block in text_blocks(batches, rows=BLOCK_ROWS):
            found = descriptions(block.column("text"))
            at, terms = np.nonzero(found)
            cuts = np.searchsorted(at, np.arange(len(found) + 1))
            ragged = lambda values: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [block.column("id").cast(pa.string()), block.column("label").cast(pa.int32()), ragged(terms.astype(np.int16)), ragged(found[at, terms])],
                ["id", "label", "terms", "weights"],
            )

    found = rows.mapInArrow(describe, "id string, label int, terms array<smallint>, weights array<float>").toArrow().sort_by("id")
    if not found.num_rows:
        return None
    described = Described(found["terms"].combine_chunks(), found["weights"].combine_chunks())
    return LatentSpace(described, found["label"].to_numpy())


def score_quality(documents: DataFrame, space: LatentSpace | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key`` and ``score``, from 0 (poor) to 1 (good).

    Null and empty texts are scored by the labelled texts that come closest to
    empty. Without labelled documents every score is 0.5. Repeated rows get
    equal scores, other columns are ignored, and an empty table gives no rows.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(space)

    def score(batches):
        for block in text_blocks(batches, rows=BLOCK_ROWS):
            space = shared.value
            found = space.votes(descriptions(block.column("text"))) if space else np.full(block.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(found, pa.float64())], ["id", "score"])

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", key)
