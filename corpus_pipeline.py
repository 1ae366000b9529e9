"""Turn raw documents into training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on, with the columns they came with; the last one returns each document's
place in the training sequences. ``run`` stores the documents between stages.

Null texts count as empty ones and may have any other column null, repeated
rows are copies of one document, an empty table gives an empty result, and
columns beyond those of ``documents`` go along unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_engine.llm import exact_copies, mixing, near_copies, packing, quality
from telemetry_engine.llm.key_filter import with_keys, without_keys
from telemetry_engine.llm.queries import tokenizer_json
from telemetry_engine.llm.storage import stored
from telemetry_engine.sources.tables import read_table

GOOD_SCORE = 0.7


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that their nearest labelled neighbours call poor; without labelled documents, all stay."""
    space = quality.fit_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), F.lit(True))
    if space is None:
        return docs
    poor = stored(quality.score_quality(docs, space).where(F.col("score") < GOOD_SCORE).select("doc_id").distinct(), "pipeline-poor")
    return without_keys(docs, poor, "doc_id")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample and repeat documents so that small sources, languages and topics weigh more."""
    columns = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic_of("text")}
    # Longer than any column's name, so that it can't be one of them.
    times = "copies".ljust(1 + max(map(len, docs.columns)), "_")
    mixed = mixing.mix_documents(docs, columns).where("copies != 1").groupBy("doc_id").agg(F.max("copies").cast("int").alias(times))
    mixed = stored(mixed, "pipeline-copies")
    repeated = with_keys(docs, mixed.where(f"{times} > 1"), "doc_id").withColumn(times, F.explode(F.sequence(F.lit(2), times)))
    return without_keys(docs, mixed.where(f"{times} = 0"), "doc_id").unionAll(repeated.select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's place in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_json("word_bpe_49k.json"), length=4096, end_id=1)


STAGES = [
    ("quality", drop_poor),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
