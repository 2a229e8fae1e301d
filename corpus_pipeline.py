"""Preparation of a text corpus for training: filter, clean, deduplicate, mix and tokenize.

Each stage takes the documents that its predecessor kept and returns a table, which `run` writes before
the next stage reads it, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, line_dedup, mixing, queries, simhash, toxicity

TOXIC_SCORE = 0.7


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below TOXIC_SCORE, by a model learned from all labels."""
    labels = queries.table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = model.score(docs.select(F.struct("*").alias("document")), "document.text")
    return scored.where(F.col("score") < TOXIC_SCORE).select("document.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    return line_dedup.drop_widespread_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources reads them, each at least once."""
    return mixing.mix_sources(docs).select("document.*")


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source and token ids of each document of the mixture."""
    return docs.select("doc_id", "source", bpe.encode_column(spark, "text", bpe.vocabulary_file()).alias("token_ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near-duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages, applied to the table `documents`."""
    folder = f"{spark.conf.get('spark.checkpoint.dir', None) or spark.conf.get('spark.sql.warehouse.dir')}/corpus-{uuid.uuid4().hex}"
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
