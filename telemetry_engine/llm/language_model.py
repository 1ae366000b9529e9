"""A hashed maximum-entropy language model of a corpus, next to a smoothed word-frequency baseline.

Every word falls into a bucket by its first and last letters and its length,
and every bucket into a class of buckets with similar neighbours. The model
factors a word's probability: its class given the words before it, by a
softmax over hashed features (the previous word, the two previous ones
together, and each of the second and third alone, skipping those between),
then the word within its class, by its smoothed frequency.

Word frequencies cover all training texts. Those of the most frequent words
are broadcast in a table of bounded size; the rest are joined. The softmax
starts from feature counts over all training texts and is improved by
gradient steps, each summed over a different part of them, until all have been used.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.storage import stored
from telemetry_engine.llm.words import hash_spans, lower_ascii, mix, text_blocks, text_bytes, word_spans

SMOOTHING = 0.1
BUCKETS = 8192
NEIGHBOUR_GROUPS = 256
CLASSES = 32
FEATURES = 1 << 14
FREQUENT_WORDS = 500_000
GRADIENT_PARTS = 3
# A text's end is a token too, alone in the first bucket and class.
END_WORD = np.uint64(0x5E4D)
_PORTION = 1 << 15
_STRETCH_WORDS = 4_000_000


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and buckets in row order, each row closed by an end token, and where each row begins."""
    data, rows = text_bytes(column)
    data = lower_ascii(data)
    starts, ends = word_spans(data, rows)
    places = np.searchsorted(starts, rows)
    words = hash_spans(data, starts, ends)
    if len(starts):
        code = np.minimum(ends - starts, 7).astype(np.uint64)
        for place in (starts, np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts), ends - 1):
            code = code << np.uint64(8) | data[place].astype(np.uint64)
        buckets = (mix(code) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1
    else:
        buckets = np.zeros(0, dtype=np.int64)
    return np.insert(words, places[1:], END_WORD), np.insert(buckets, places[1:], 0), places + np.arange(len(places))


def earlier(buckets: np.ndarray, rows: np.ndarray, distance: int) -> np.ndarray:
    """The bucket so many tokens before each one; 0 where its row has none."""
    before = np.zeros_like(buckets)
    before[distance:] = buckets[: max(len(buckets) - distance, 0)]
    for k in range(distance):
        first = rows[:-1] + k
        before[first[first < rows[1:]]] = 0
    return before


def features(buckets: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashed features of each token's context, one column each."""
    one, two, three = (earlier(buckets, rows, distance).astype(np.uint64) for distance in (1, 2, 3))
    kinds = (one, one * np.uint64(BUCKETS) + two, two, three)
    return np.stack([mix(values * np.uint64(8) + np.uint64(kind)) % np.uint64(FEATURES) for kind, values in enumerate(kinds, 1)], axis=1).astype(np.int64)


def class_scores(weights: np.ndarray, bias: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Log probabilities of all classes for rows of features."""
    scores = weights[found[:, 0]] + bias
    for k in range(1, found.shape[1]):
        scores += weights[found[:, k]]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _word_counts(training: DataFrame) -> DataFrame:
    """Counts of words, and of buckets next to each group of previous buckets, in rows of their own."""
    names = ["word", "bucket", "previous", "n"]

    def summed(words, buckets):
        values, first, counts = np.unique(np.concatenate(words), return_index=True, return_counts=True)
        return [pa.array(values.view(np.int64)), pa.array(np.concatenate(buckets)[first]), pa.nulls(len(values), pa.int64()), pa.array(counts)]

    def count(batches):
        near, words, owns, size = np.zeros(BUCKETS * NEIGHBOUR_GROUPS, dtype=np.int64), [], [], 0
        for block in text_blocks(batches):
            found, buckets, rows = tokens(block.column("text"))
            near += np.bincount(buckets * NEIGHBOUR_GROUPS + earlier(buckets, rows, 1) % NEIGHBOUR_GROUPS, minlength=len(near))
            words.append(found), owns.append(buckets)
            size += len(found)
            if size > _STRETCH_WORDS:
                yield pa.RecordBatch.from_arrays(summed(words, owns), names)
                words, owns, size = [], [], 0
        if size:
            yield pa.RecordBatch.from_arrays(summed(words, owns), names)
        seen = np.flatnonzero(near)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(seen), pa.int64()), pa.array(seen // NEIGHBOUR_GROUPS), pa.array(seen % NEIGHBOUR_GROUPS), pa.array(near[seen])], names
        )

    counted = training.select("text").mapInArrow(count, "word long, bucket long, previous long, n long")
    return stored(counted.groupBy("word", "bucket", "previous").agg(F.sum("n").alias("n")), "model-words")


def _classes(near: np.ndarray) -> np.ndarray:
    """Group buckets whose words follow the same words, by k-means on the leading directions."""
    sizes = near.sum(axis=1)
    profile = np.sqrt(near / np.maximum(sizes, 1)[:, None])
    profile -= (profile * sizes[:, None]).sum(axis=0) / max(sizes.sum(), 1)
    values, vectors = np.linalg.eigh((profile * sizes[:, None]).T @ profile)
    points = profile @ vectors[:, np.argsort(-values)[:12]]
    order = np.argsort(-sizes, kind="stable")
    centres = points[order[order > 0][: CLASSES - 1]]
    for _ in range(25):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        for k in range(len(centres)):
            own = np.flatnonzero((nearest == k) & (sizes > 0))
            if len(own):
                centres[k] = np.average(points[own], axis=0, weights=sizes[own])
    classes = nearest + 1
    classes[0] = 0
    return classes


class _Model:
    """What every executor needs to score texts."""

    def __init__(self, classes, prior):
        self.classes, self.bias = classes, np.log(prior).astype(np.float32)
        self.weights = np.zeros((FEATURES, CLASSES), dtype=np.float32)


def _feature_sums(training: DataFrame, model: _Model, expected: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """How often each feature meets each class, and how often the model expects it to."""
    shared = training.sparkSession.sparkContext.broadcast(model)

    def sums(batches):
        model = shared.value
        seen, hoped = np.zeros(FEATURES * CLASSES), np.zeros((FEATURES, CLASSES))
        for block in text_blocks(batches):
            _, buckets, rows = tokens(block.column("text"))
            found, own = features(buckets, rows), model.classes[buckets]
            seen += np.bincount((found * CLASSES + own[:, None]).reshape(-1), minlength=len(seen))
            for start in range(0, len(own) if expected else 0, _PORTION):
                part = found[start : start + _PORTION]
                chances = np.exp(class_scores(model.weights, model.bias, part))
                for column in part.T:
                    order = np.argsort(column, kind="stable")
                    values, first = np.unique(column[order], return_index=True)
                    hoped[values] += np.add.reduceat(chances[order], first, axis=0)
        both = np.concatenate((seen.reshape(FEATURES, CLASSES), hoped), axis=1)
        used = np.flatnonzero(both.any(axis=1))
        columns = [pa.array(used), *(pa.array(column) for column in both[used].T)]
        yield pa.RecordBatch.from_arrays(columns, ["feature", *(f"c{i}" for i in range(2 * CLASSES))])

    names = [f"c{i}" for i in range(2 * CLASSES)]
    parts = training.select("text").mapInArrow(sums, ", ".join(["feature long", *(f"{name} double" for name in names)]))
    whole = parts.groupBy("feature").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    result = np.zeros((FEATURES, 2 * CLASSES))
    if whole.num_rows:
        result[whole["feature"].to_numpy()] = np.stack([whole[name].to_numpy() for name in names], axis=1)
    return result[:, :CLASSES], result[:, CLASSES:]


def _fit(training: DataFrame, near: np.ndarray) -> _Model:
    classes = _classes(near)
    prior = np.bincount(classes, weights=near.sum(axis=1), minlength=CLASSES) + 0.5
    model = _Model(classes, prior / prior.sum())
    seen, _ = _feature_sums(training, model, expected=False)
    prior = np.exp(model.bias)
    smooth = (seen + 5 * prior) / (seen.sum(axis=1, keepdims=True) + 5)
    model.weights = (0.4 * np.log(smooth / prior)).astype(np.float32)
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(GRADIENT_PARTS))
    for step in range(GRADIENT_PARTS):
        seen, hoped = _feature_sums(training.where(part == step), model, expected=True)
        model.weights += (0.5 * np.clip((seen - hoped) / (np.maximum(seen, hoped) + 5), -1, 1)).astype(np.float32)
    return model


def score_texts(documents: DataFrame, is_training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``is_training`` is a condition on ``key`` that picks the rows to learn
    from. Both scores are log10 probabilities of the whole text: the baseline
    by word frequencies alone, and the model. A null text is empty and holds
    its end token alone. Repeated rows are scored, and learnt from, one by
    one; other columns are ignored, and an empty table gives no rows.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(is_training, F.lit(False)).alias("train"))
    training = rows.where("train")
    counted = _word_counts(training)
    words = counted.where("word is not null").select("word", "bucket", "n")
    by_bucket = words.groupBy("bucket").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    together = counted.where("word is null").toArrow()
    near = np.zeros((BUCKETS, NEIGHBOUR_GROUPS))
    near[together["bucket"].to_numpy(), together["previous"].to_numpy()] = together["n"].to_numpy()
    model = _fit(training, near)

    own = model.classes[by_bucket["bucket"].to_numpy()]
    counts, distinct = by_bucket["n"].to_numpy(), by_bucket["words"].to_numpy()
    total, vocabulary = int(counts.sum()), int(distinct.sum())
    class_log = np.log10(np.bincount(own, counts, CLASSES) + SMOOTHING * (np.bincount(own, distinct, CLASSES) + 1))
    total_log = np.log10(total + SMOOTHING * (vocabulary + 1))

    # The least count with which a word is in the broadcast table, so that the table keeps its bound.
    often = words.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    least = min((row.n for row, size in zip(often, accumulate(row["count"] for row in often), strict=True) if size <= FREQUENT_WORDS), default=10_001)
    table = words.where(F.col("n") >= least).select("word", "n").toArrow()
    known = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    shared = documents.sparkSession.sparkContext.broadcast((model, known[order], np.log10(table["n"].to_numpy()[order] + SMOOTHING), class_log))

    def score(batches):
        model, known, logs, class_log = shared.value
        number = TaskContext.get().partitionId() << 40
        names = ["row", "id", "n_tokens", "n_known", "words_log", "class_log", "word"]
        for block in text_blocks(batches):
            words, buckets, rows = tokens(block.column("text"))
            found, classes, chances = features(buckets, rows), model.classes[buckets], np.zeros(len(words))
            for start in range(0, len(words), _PORTION):
                part = slice(start, start + _PORTION)
                scores = class_scores(model.weights, model.bias, found[part])
                chances[part] = np.take_along_axis(scores, classes[part, None], axis=1)[:, 0]
            at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
            hit = known[at] == words if len(known) else np.zeros(len(words), dtype=bool)
            sums = [np.add.reduceat(x, rows[:-1]) for x in (hit.astype(np.int64), np.where(hit, logs[at] if len(known) else 0.0, 0.0), chances / np.log(10) - class_log[classes])]
            count = block.num_rows
            uid = number + np.arange(count)
            number += count
            yield pa.RecordBatch.from_arrays(
                [pa.array(uid), block.column("id"), pa.array(np.diff(rows)), *map(pa.array, sums), pa.nulls(count, pa.int64())], names
            )
            miss = np.flatnonzero(~hit)
            owner = np.repeat(uid, np.diff(rows))[miss]
            empty = [pa.nulls(len(miss), kind) for kind in (block.column("id").type, pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(owner), *empty, pa.array(words[miss].view(np.int64))], names)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"row long, id {kind}, n_tokens long, n_known long, words_log double, class_log double, word long"
    scored = stored(rows.select("id", "text").mapInArrow(score, schema), "model-scores")
    rare = scored.where("word is not null").select("row", "word").join(words.where(F.col("n") < least).select("word", "n"), "word", "left")
    rare_log = F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))
    rare = rare.groupBy("row").agg(F.sum(rare_log).alias("rare_log"), F.count("n").alias("rare_known"))
    whole = scored.where("word is null").join(rare, "row", "left")
    logs = F.col("words_log") + F.coalesce("rare_log", F.lit(0.0))
    return whole.select(
        F.col("id").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.lit(float(total_log))).alias("base_score"),
        (logs + F.col("class_log")).alias("score"),
    )
