"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it left and returns documents
with the same columns; the last returns the packed sequences. Extra columns are
carried along, and an empty table gives an empty result in every stage. Rows with
a null or repeated ``doc_id`` are documents of their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import decontamination, ngram_join, packing, pseudonyms, quality
from fleetpulse.llm.jobs import pseudonym_key, read_documents, tokenizer_file
from fleetpulse.session import shared_work_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not look like their language.

    Null and empty texts are too short. Repeated rows are judged alike, so all stay or none.
    """
    return quality.good_documents(docs)


def _one_row_per_text_and_id(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``__row`` that tells rows apart: the id or, where it is null or repeated, a digest."""
    repeated = docs.groupBy(F.col("doc_id").alias("__id")).agg(F.count("*").alias("__n")).where("__n > 1 or __id is null")
    if repeated.isEmpty():
        return docs.withColumn("__row", F.col("doc_id"))
    marked = docs.join(repeated, docs.doc_id.eqNullSafe(F.col("__id")), "left")
    again = marked.where("__n is not null").withColumn("__row", F.xxhash64("doc_id", "text")).dropDuplicates(["__row"])
    return marked.where("__n is null").withColumn("__row", F.col("doc_id")).unionByName(again).drop("__id", "__n")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are at least 80 percent alike in five-word shingles, keep the first.

    Of rows with the same id and text one stays. Null and empty texts are like no other and stay.
    """
    rows = _one_row_per_text_and_id(docs)
    texts = rows.select(F.col("__row").alias("doc_id"), "text")
    groups = ngram_join.near_duplicate_components(texts, ngram_words=5, percent=80)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("__row"))
    return rows.join(copies, "__row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts stay."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give personal data pseudonyms of the same format; null texts and repeated rows stay as they are."""
    changed = pseudonyms.pseudonymize(docs, pseudonym_key(spark))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 1024 tokens; a null or empty text is its end token alone."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read by the next stage."""
    folder = shared_work_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
