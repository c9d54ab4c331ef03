"""From raw documents to token ids: the corpus stages in order, each a function of (spark, docs, data_dir).

Every stage but the last returns the columns of ``documents``.  ``run`` writes each stage's result as
Parquet and reads it back for the next, so a lost executor or a stopped job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm import bpe, credential_scan, decontamination, language, shingle_join
from touchcredit.llm.tables import read_table
from touchcredit.session import fresh_folder


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language, such as empty ones, bare numbers and random letters."""
    return language.keep_identified(docs, language.learn_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group that shares 80 percent of its five-word shingles."""
    found = shingle_join.similar_documents(docs, percent=80, words=5)
    return docs.join(found.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return credential_scan.redact_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the texts, and how many there are."""
    return bpe.encode_documents(docs).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", drop_unidentified),
    ("near_copies", drop_near_copies),
    ("leaks", drop_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_folder(spark, "corpus")
    for place, (name, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}-{name}")
        docs = spark.read.parquet(f"{folder}/{place}-{name}")
    return docs
