"""Groups of documents with equal text, by polynomial fingerprints that are then proved by comparing the texts.

The fingerprint of a text is a polynomial in its bytes, taken by chunks:
chunks are hashed independently, and two neighbours combine into one by
shifting the right one by the length of the left. A text of any size thus
costs one vectorised pass and little memory. Texts of one length and
fingerprint are compared chunk by chunk with their group's chosen text before
they count as equal; those that differ form groups of their own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.key_filter import with_keys, without_keys
from telemetry_engine.llm.storage import stored
from telemetry_engine.llm.words import lower_ascii, text_blocks, text_bytes

CHUNK = 65_536
# Texts are hashed so many bytes at a time: each byte takes many times its size then.
BLOCK_BYTES = 512 << 10
# Two primes below 2**31 with a base for each; together they give 62 bits.
FIELDS = ((2_147_483_647, 911_382_323), (2_147_483_629, 972_663_749))


def base_powers(prime: int, base: int) -> np.ndarray:
    """base**0, base**1, ... modulo the prime, for one chunk."""
    powers = np.ones(CHUNK, dtype=np.uint64)
    done = 1
    while done < CHUNK:
        powers[done : 2 * done] = powers[:done] * np.uint64(pow(base, done, prime)) % np.uint64(prime)
        done *= 2
    return powers


def combine(left: int, right: int, left_length: int, field: tuple[int, int]) -> int:
    """The hash of two neighbouring stretches from their hashes and the left one's length."""
    prime, base = field
    return (left + right * pow(base, left_length, prime)) % prime


def fingerprints(data: np.ndarray, rows: np.ndarray, powers: list[np.ndarray], fields=FIELDS) -> np.ndarray:
    """One 62-bit fingerprint for each row of bytes."""
    chunks = [np.arange(start, end, CHUNK) for start, end in zip(rows[:-1], rows[1:], strict=True)]
    counts = np.array([len(chunk) for chunk in chunks], dtype=np.int64)
    result = np.zeros(len(counts), dtype=np.int64)
    if not counts.sum():
        return result
    starts = np.concatenate(chunks)
    sizes = np.diff(np.append(starts, rows[-1]))
    places = np.arange(len(data)) - np.repeat(starts, sizes)
    first = np.cumsum(counts) - counts
    for (prime, base), power in zip(fields, powers, strict=True):
        sums = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * power[places], starts) % np.uint64(prime)
        whole = sums[np.minimum(first, len(sums) - 1)].astype(np.int64) * (counts > 0)
        for i in np.flatnonzero(counts > 1):
            value = 0
            for part in reversed(sums[first[i] : first[i] + counts[i]].tolist()):
                value = combine(part, value, CHUNK, (prime, base))
            whole[i] = value
        result = (result << 31) | whole
    return result


def _fingerprinted(rows: DataFrame, fields) -> DataFrame:
    def read(batches):
        powers = [base_powers(*field) for field in fields]
        for block in text_blocks(batches, size=BLOCK_BYTES):
            data, places = text_bytes(block.column("text"))
            data = lower_ascii(data)
            digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(places[:-1], places[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(np.diff(places)), pa.array(fingerprints(data, places, powers, fields)), pa.array(digests, pa.string())],
                ["id", "length", "fingerprint", "text_sha256"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"id {kind}, length long, fingerprint long, text_sha256 string")


def _different(rows: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """Ids of members whose text differs from that of their group's chosen document."""

    def cut(batches):
        for block in text_blocks(batches, size=BLOCK_BYTES):
            data, places = text_bytes(block.column("text"))
            data, at, number, chunk = lower_ascii(data), [], [], []
            for i, (start, end) in enumerate(zip(places[:-1].tolist(), places[1:].tolist(), strict=True)):
                for k, begin in enumerate(range(start, end, CHUNK)):
                    at.append(i), number.append(k), chunk.append(data[begin : min(begin + CHUNK, end)].tobytes())
            taken = [block.column(name).take(pa.array(at, pa.int64())) for name in ("id", "keep_id")]
            yield pa.RecordBatch.from_arrays([*taken, pa.array(number, pa.int32()), pa.array(chunk, pa.binary())], ["id", "keep_id", "number", "chunk"])

    kind = rows.schema["id"].dataType.simpleString()
    texts = with_keys(rows, members.select("id", "keep_id"), "id")
    chunks = stored(texts.select("id", "keep_id", "text").mapInArrow(cut, f"id {kind}, keep_id {kind}, number int, chunk binary"), "copies-chunks")
    chosen = chunks.where("id = keep_id").dropDuplicates(["keep_id", "number"])
    chosen = stored(chosen.select("keep_id", "number", F.col("chunk").alias("chosen")), "copies-chosen")
    pairs = chunks.where("id != keep_id").join(chosen, ["keep_id", "number"])
    return pairs.where("chunk != chosen").select("id").distinct()


def equal_texts(documents: DataFrame, key: str = "doc_id", text: str = "text", fields=FIELDS) -> DataFrame:
    """One row per input row: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z. The largest key of
    a group is its ``keep_id``. A null text counts as empty. Rows that repeat
    a key and its text each count in ``group_size`` and share their fate.
    Other columns are ignored; an empty table gives no rows.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    pending, done = stored(_fingerprinted(rows, fields), "copies-fingerprints"), []
    same = ["length", "fingerprint"]
    while True:
        groups = pending.groupBy(*same).agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        groups = stored(groups.where("group_size > 1"), "copies-groups")
        grouped = pending.join(groups, same, "left").select(
            "id", *same, "text_sha256", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size")
        )
        grouped = stored(grouped, "copies-members")
        members = grouped.where("group_size > 1 and length > 0").select("id", "keep_id").distinct()
        different = stored(_different(rows, groups, members), "copies-different")
        if different.isEmpty():
            done.append(grouped)
            break
        # Fingerprints of different texts met: regroup what is equal to the chosen text, and the others by themselves.
        equal = without_keys(grouped, different, "id").drop("group_size")
        sizes = equal.groupBy("keep_id").agg(F.count("*").alias("group_size"))
        done.append(stored(equal.join(sizes, "keep_id", "left"), "copies-equal"))
        pending = stored(pending.join(different, "id"), "copies-pending").select("id", *same, "text_sha256")
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more, allowMissingColumns=True)
    return result.select(
        F.col("id").alias(key),
        "keep_id",
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without copies of equal text: the largest key of each group stays, once."""
    found = stored(equal_texts(documents, key, text), "copies-found")
    left = without_keys(documents, found.where("not kept").select(key).distinct(), key)
    repeated = stored(found.where("kept").groupBy(key).count().where("count > 1").select(key), "copies-repeated")
    if repeated.isEmpty():
        return left
    return without_keys(left, repeated, key).unionByName(left.join(repeated, key).dropDuplicates([key]).select(*documents.columns))
