"""Exact top-k inner products between vectors sorted by length.

Vectors are cut into blocks by descending length. A query's best scores among
the longest vectors give it a threshold. A block is skipped if its longest
vector cannot reach any threshold; within a block, the products over the first
few dimensions of an SVD rotation, plus the Cauchy-Schwarz bound of the rest,
tell which vectors can, and only those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_engine.llm.storage import stored

BLOCK_ROWS = 2048
LEADING_DIMENSIONS = 16
# Rounding of rotated products stays far below this share of the vectors' lengths.
_SLACK = 1e-9


def integer_vectors(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id`` and floor(scale * component); vectors that are null or hold null or non-finite components are left out."""
    scaled = F.transform(F.col(vector), lambda x: x.cast("double") * scale)
    whole = F.transform(scaled, lambda x: F.floor(x).cast("double"))
    fit = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return rows.where(F.col(vector).isNotNull()).where(fit).select(F.col(key).alias("id"), whole.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    result = np.zeros((len(column), width))
    places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    result[np.repeat(np.arange(len(column)), sizes), places] = column.flatten().to_numpy(zero_copy_only=False)
    return result


def _in_blocks(rows: DataFrame, width: int, name: str) -> DataFrame:
    """Rows as blocks of ids and matrices, in the order of each partition, and the length of each block's longest vector."""

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids = part.column("id").cast(pa.int64()).to_numpy(zero_copy_only=False)
                matrix = _matrix(part.column("vector"), width)
                longest = pa.array([np.linalg.norm(matrix, axis=1).max(initial=0)], pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([x.tobytes()], pa.binary()) for x in (ids, matrix)), longest], [f"{name}_ids", f"{name}_matrix", f"{name}_longest"]
                )

    return rows.select("id", "vector").mapInArrow(pack, f"{name}_ids binary, {name}_matrix binary, {name}_longest double")


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        within = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        within = np.arange(len(scores))
    return within[np.lexsort((ids[within], -scores[within]))[:k]]


def top_inner_products(rows: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """Each query's ``k`` highest integer inner products with all other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on ``key``, an integer column. Ties go to the
    smaller key; a query never meets rows with its own key. Shorter vectors
    count as ending in zeros. Rows that repeat a key are ranked each for itself,
    but one of them asks. Other columns are ignored; an empty table, or one
    without queries, gives no rows.
    """
    spark = rows.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    named = F.struct(F.col(key).alias("key"), F.coalesce(is_query, F.lit(False)).alias("wanted"))
    whole = integer_vectors(rows.select(named.alias("id"), vector), "id", vector, scale).where("id.key is not null")
    vectors = stored(whole.select(F.col("id.key").alias("id"), "id.wanted", "vector", length.alias("length")), "vectors")
    count, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()

    longest = vectors.orderBy(F.desc("length"), "id").limit(BLOCK_ROWS).select("id", "vector").toArrow()
    head_ids = longest["id"].to_numpy().astype(np.int64)
    head = _matrix(longest["vector"].combine_chunks(), width) if count else np.zeros((0, width))
    rotation = np.linalg.svd(head, full_matrices=True)[2].T if count and width else np.zeros((width, width))
    shared = spark.sparkContext.broadcast((head_ids, head, rotation))

    def thresholds(batches):
        ids, head, _ = shared.value
        for batch in batches:
            for own, matrix in zip(batch.column(0), batch.column(1), strict=True):
                queries = np.frombuffer(own.as_py(), dtype=np.int64)
                vectors = np.frombuffer(matrix.as_py()).reshape(len(queries), -1)
                scores = vectors @ head.T
                scores[queries[:, None] == ids[None, :]] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
                lengths = np.linalg.norm(vectors, axis=1)
                needed = np.divide(least - 2 * _SLACK, lengths, out=np.full(len(queries), -np.inf), where=lengths > 0).min(initial=np.inf)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([x], pa.binary()) for x in (own.as_py(), matrix.as_py(), least.tobytes())), pa.array([needed], pa.float64())],
                    ["query_ids", "query_matrix", "least", "needed"],
                )

    blocks = -(-count // BLOCK_ROWS) or 1
    queries = _in_blocks(vectors.where("wanted").dropDuplicates(["id"]).repartition(max(1, blocks // 16)), width, "query").mapInArrow(
        thresholds, "query_ids binary, query_matrix binary, least binary, needed double"
    )
    by_length = _in_blocks(vectors.repartitionByRange(blocks, F.desc("length"), "id").sortWithinPartitions(F.desc("length")), width, "row")
    # Blocks whose longest vector is too short for every query of a block never meet it.
    in_reach = F.col("row_longest") * (1 + 2 * _SLACK) >= F.col("needed")
    pairs = stored(queries, "vectors-queries").join(stored(by_length, "vectors-blocks"), in_reach)
    pairs = pairs.select("query_ids", "query_matrix", "least", "row_ids", "row_matrix")

    def search(batches):
        rotation = shared.value[2]
        for batch in batches:
            for pair in range(batch.num_rows):
                own, matrix, least, ids, block = (batch.column(i)[pair].as_buffer() for i in range(5))
                own, ids, least = np.frombuffer(own, np.int64), np.frombuffer(ids, np.int64), np.frombuffer(least)
                found = _search_block(own, np.frombuffer(matrix).reshape(len(own), -1), least, ids, np.frombuffer(block).reshape(len(ids), -1), rotation, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_block(own, queries, least, ids, block, rotation, k) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths, reach = np.linalg.norm(queries, axis=1), np.linalg.norm(block, axis=1)
    slack = _SLACK * (1 + lengths * reach.max(initial=0))
    active = np.flatnonzero(lengths * reach.max(initial=0) + slack >= least)
    found = [], [], []
    if len(active) and len(ids):
        lead = rotation[:, :LEADING_DIMENSIONS]
        left, right = queries[active] @ lead, block @ lead
        rest = [np.sqrt(np.maximum(a**2 - (b**2).sum(axis=1), 0)) for a, b in ((lengths[active], left), (reach, right))]
        bound = left @ right.T + np.outer(rest[0] + 1e-6 * (1 + lengths[active]), rest[1] + 1e-6 * (1 + reach)) + slack[active, None]
        can = np.flatnonzero((bound >= least[active, None]).any(axis=0))
        scores = queries[active] @ block[can].T
        for i, row in zip(active, scores, strict=True):
            good = np.flatnonzero((row >= least[i]) & (ids[can] != own[i]))
            best = good[best_of(ids[can[good]], row[good], k)]
            found[0].append(np.full(len(best), own[i])), found[1].append(ids[can[best]]), found[2].append(row[best].astype(np.int64))
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in found)
