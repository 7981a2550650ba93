"""Corpus jobs over a folder of Parquet tables.

Each job takes ``(spark, location)``, where ``location`` holds
``documents.parquet`` and the other tables a job names. Tokenizer files come from
the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (
    decontamination,
    language_model,
    ngram_join,
    packing,
    passages,
    pseudonyms,
    quality,
    search,
    sharding,
    token_counts,
)
from fleetpulse.session import shared_work_dir


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 percent alike."""
    return ngram_join.near_duplicate_components(read_documents(spark, location), ngram_words=4, percent=85)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Counts, distances from the language and verdict for every document."""
    return quality.quality_verdicts(read_documents(spark, location))


def document_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark items inside documents; also reads ``benchmark.parquet``."""
    return decontamination.benchmark_leaks(read_documents(spark, location), spark.read.parquet(f"{location}/benchmark.parquet"))


def document_scores(spark: SparkSession, location: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them."""
    return language_model.score_documents(read_documents(spark, location))


def pseudonymized_documents(spark: SparkSession, location: str) -> DataFrame:
    """All documents with personal data replaced.

    The key comes from the setting ``spark.fleetpulse.pseudonym.key``. Without it a
    fixed key is used, which keeps values linked but lets anyone undo the pseudonyms.
    """
    return pseudonyms.pseudonymize(read_documents(spark, location), pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get("spark.fleetpulse.pseudonym.key", "not secret")


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    pieces = packing.token_pieces(read_documents(spark, location), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Token counts of every document, and which are over 4096."""
    return token_counts.token_counts(read_documents(spark, location), tokenizer_file("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    folder = shared_work_dir(spark, "slot_maps", uuid.uuid4().hex)
    placed = sharding.shard_documents(read_documents(spark, location), folder, shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that stand earlier."""
    kept = passages.remove_repeated_passages(read_documents(spark, location))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def item_matches(spark: SparkSession, location: str) -> DataFrame:
    """The 50 best matching documents for every item of ``benchmark.parquet``."""
    return search.best_documents(read_documents(spark, location), spark.read.parquet(f"{location}/benchmark.parquet"))
