"""Corpus queries over a folder of tables: each reads whole tables and returns one row per document, page or query."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, html_text, line_dedup, mixing, neighbours, quality, simhash, toxicity, url_filter, vector_codes
from marketlens.llm.stored import stored


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, source, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to."""
    path = bpe.vocabulary_file()
    encoded = table(spark, source, "documents").select("doc_id", bpe.encode_column(spark, "text", path).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_column(spark, "ids", path), 256).alias("decoded_sha256"),
    )


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the checksum of an id falls into one of `folds` equal parts."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the labels of the held-out third."""
    documents = table(spark, source, "documents").select("doc_id", "text")
    labels = table(spark, source, "labels").where(~in_fold("doc_id", 3, 1)).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(documents.join(labels, "doc_id"))
    return model.score(documents).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Quality of every document by a model that has not seen the labels of the held-out fifth."""
    documents = table(spark, source, "documents").select("doc_id", quality.statistics_column("text").alias("statistics"))
    documents = stored(documents)
    labels = table(spark, source, "labels").where(~in_fold("doc_id", 5, 0)).select("doc_id", "quality")
    model = quality.fit_quality(documents.join(labels, "doc_id"))
    return documents.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), model.score_column("statistics").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def documents_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Documents after removal of the lines that many sources share."""
    return line_dedup.drop_widespread_lines(table(spark, source, "documents"))


def mixed_documents(spark: SparkSession, source: str) -> DataFrame:
    """The order in which a mixture of all sources reads the documents: block by block, by place within a block."""
    return mixing.mix_sources(table(spark, source, "documents")).select("document.doc_id", "document.source", "block", "place")


SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether the site rules allow or block each page."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, source, "pages").select("page_id", "url"), rules).drop("url")


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest(table(spark, source, "embeddings"), F.col("vec_id") % 50 == 0)


def vector_code_digests(spark: SparkSession, source: str) -> DataFrame:
    """Short code of every vector, its error and that of all vectors of its label, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress(table(spark, source, "embeddings"), "label")
    codes = stored(codes)
    numbers = ",".join(str(x) for book in codebooks for x in book.reshape(-1))
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error")).toDF("of_label", "label_error")
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id",
        F.expr("lower(array_join(transform(code, x -> lpad(hex(x), 2, '0')), ''))").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.with_main_text(table(spark, source, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
