"""Exact token counts of texts by a two-tier lookup, without shuffling any text or piece of text.

Texts are cut in front of each run of white space, where byte-level tokenizers
cut too. The first tier is a table of frequent pieces and their numbers of
tokens, made from a bounded sample of texts and broadcast in compact form. The
second is each worker's own cache: a piece that the table lacks is encoded
once per worker.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_engine.llm.pieces import worker_encoder
from telemetry_engine.llm.words import hash_spans, text_blocks

# The table is made from about so many texts, drawn from all; longer ones than this many bytes are not drawn.
SAMPLED_TEXTS = 8192
SAMPLED_BYTES = 1 << 16
# So many pieces of each block of texts may enter the table, none longer than this many bytes.
BLOCK_PIECES = 8192
PIECE_BYTES = 32


def frequent_pieces(texts: DataFrame, tokenizer_json: str, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and token numbers of pieces that repeat in a sample of the texts.

    The sample only decides which pieces need no encoding later, so counts are
    exact whatever it holds. Its size, and that of the table, stay bounded.
    """
    chance = SAMPLED_TEXTS / max(texts.count(), 1)
    drawn = texts.select(text).where(F.octet_length(text) <= SAMPLED_BYTES)

    def measure(batches):
        encoder = worker_encoder(tokenizer_json, spaced=True)
        for block in text_blocks(batches, text):
            data, starts, ends, _ = encoder.spans(block.column(text))
            short = ends - starts <= PIECE_BYTES
            starts, ends = starts[short], ends[short]
            hashes, first, counts = np.unique(hash_spans(data, starts, ends), return_index=True, return_counts=True)
            often = np.argsort(-counts, kind="stable")[:BLOCK_PIECES]
            often = often[counts[often] > 1]
            _, sizes = encoder.look_up(data, starts[first[often]], ends[first[often]], hashes[often])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[often].view(np.int64)), pa.array(sizes, pa.int32())], ["hash", "size"])

    drawn = drawn if chance >= 1 else drawn.sample(chance, seed=1)
    found = drawn.mapInArrow(measure, "hash long, size int").toArrow()
    hashes, first = np.unique(found["hash"].to_numpy().view(np.uint64), return_index=True)
    sizes = found["size"].to_numpy()[first]
    return hashes[sizes >= 0], sizes[sizes >= 0]


def count_tokens(
    documents: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", limit: int = 512
) -> DataFrame:
    """One row per input row: ``key``, ``n_bytes``, ``n_tokens`` and whether it has more than ``limit`` tokens.

    ``tokenizer_json`` is the content of a byte-level tokenizer file; counts
    equal the library's for the whole text, without added special tokens.
    A null text counts as empty, with 0 bytes and tokens. Repeated rows are
    counted one by one, other columns are ignored, an empty table gives none.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_pieces(rows, tokenizer_json))

    def count(batches):
        encoder = worker_encoder(tokenizer_json, spaced=True)
        keys, known = frequent.value
        for block in text_blocks(batches):
            data, starts, ends, places = encoder.spans(block.column("text"))
            hashes = hash_spans(data, starts, ends)
            sizes = np.zeros(len(hashes) + 1, dtype=np.int64)
            missing = np.arange(len(hashes))
            if len(keys):
                at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                hit = keys[at] == hashes
                sizes[:-1][hit] = known[at[hit]]
                missing = np.flatnonzero(~hit)
            _, sizes[missing] = encoder.look_up(data, starts[missing], ends[missing], hashes[missing])
            sums = np.concatenate(([0], np.cumsum(sizes)))
            tokens = sums[places[1:]] - sums[places[:-1]]
            unsure = np.concatenate(([0], np.cumsum(sizes < 0)))
            for i in np.flatnonzero(unsure[places[1:]] > unsure[places[:-1]]):
                tokens[i] = len(encoder.tokenizer.encode(block.column("text")[i].as_py(), add_special_tokens=False).ids)
            n_bytes = pa.compute.binary_length(block.column("text")).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), n_bytes, pa.array(tokens), pa.array(tokens > limit)],
                ["id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", key)
