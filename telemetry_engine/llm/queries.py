"""Corpus jobs over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

Tokenizer files are looked for in ``tokenizers``, or in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_engine.llm import exact_copies, inner_products, language_model, lexical_search, mixing, near_copies, packing, periodic_runs, personal_data, quality, secret_scan, sharding, token_counts
from telemetry_engine.sources.tables import read_table


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the driver reads it and sends it to the executors."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    documents = read_table(spark, data_dir, "documents")
    return packing.pack_documents(documents, tokenizer_json("word_bpe_49k.json", tokenizers), length=4096, end_id=1)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, a digest of their places, and all places."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    basic = [rule.kind for rule in (secret_scan.ASSIGNED, secret_scan.ACCESS_KEY, secret_scan.HEX_KEY)]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(written(F.filter("secrets", lambda x: x.kind.isin(basic))), 256)
    return found.select("doc_id", *map(count, basic), digest.alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def count_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_json("byte_bpe_50k.json", tokenizers), limit=512)


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document of equal text stays."""
    return exact_copies.equal_texts(read_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    placed = sharding.shard_by_size(read_table(spark, data_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learnt from labelled documents of which a quarter is held out."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    return inner_products.top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep so that small sources, languages and topics weigh more."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.mix_documents(documents, {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic_of("text")})


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is, by a model learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = language_model.score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that each benchmark item's terms fit best."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50)


def summarize_runs(documents: DataFrame) -> DataFrame:
    """How often every document repeats itself, its run of most periods, and digests of all runs and of the text without them."""
    found = periodic_runs.find_runs(documents)
    most = F.aggregate(
        "runs", F.try_element_at("runs", F.lit(1)), lambda a, b: F.when(b.length * a.period > a.length * b.period, b).otherwise(a)
    )
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", *(x[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("most", F.when(F.size("runs") > 0, most)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by strict rules, a digest of their places, and all places."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))

    def written(spans: str) -> Column:
        name = F.lit(list(personal_data.KINDS))
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(name, x.kind), x.start.cast("string"), x.end.cast("string"))), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("strict", lambda x: x.kind == number)).cast("long")

    counts = [count(number).alias(f"n_{kind}") for number, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(written("strict"), 256).alias("base_sha256"), written("spans").alias("spans"))
