"""What buyers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.joins import attach_row
from marketlens.sources.tables import Tables, as_tables

# Letters, digits and combining marks of any script, beginning with a letter or digit.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
LOW_SCORE = 2


def review_words_by_score(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per word: the reviews that hold it, how many have a low score, and that share against all reviews'."""
    t = as_tables(spark, source)
    text = F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    reviews = t.reviews.select(
        (F.col("review_score") <= LOW_SCORE).cast("int").alias("low"),
        F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("words"),
    ).where(F.size("words") > 0)
    per_word = reviews.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("reviews"), F.sum("low").alias("low_reviews")
    )
    share = F.col("low_reviews") / F.col("reviews")
    return attach_row(per_word, reviews.agg(F.avg("low").alias("all_low"))).select(
        "word", "reviews", "low_reviews", share.alias("low_share"), F.when(F.col("all_low") > 0, share / F.col("all_low")).alias("lift")
    )
