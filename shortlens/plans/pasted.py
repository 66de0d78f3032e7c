"""Comments pasted under several videos, and how they shift mean sentiment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlens.functions.text import SPACE

MIN_CHARS = 20


def plain_text(text: str) -> Column:
    """Lower case, with single blanks between words and none at the edges."""
    return F.trim(F.regexp_replace(F.lower(F.col(text)), SPACE + "+", " "))


def mark_pasted(comments: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``comments`` with ``pasted``: whether the same plain text of at least
    ``min_chars`` characters stands under two or more videos."""
    text = plain_text("comment")
    # Short texts get keys of their own, so that they spread over all tasks.
    key = F.when(F.char_length(text) >= min_chars, F.unhex(F.sha2(text, 256))).otherwise(
        F.col("comment_seq").cast("string").cast("binary"))
    keyed = comments.withColumn("_text", key)
    pasted = keyed.where(F.octet_length("_text") == 32).groupBy("_text").agg(
        F.min("video_id").alias("a"), F.max("video_id").alias("b")).where("a <> b").select("_text", F.lit(True).alias("pasted"))
    return keyed.join(pasted, "_text", "left").select(*comments.columns, F.coalesce("pasted", F.lit(False)).alias("pasted"))


def pasted_shift(marked: DataFrame, score: str = "sentiment_score") -> DataFrame:
    """Per video: its comments, those pasted, and the mean score with and
    without them."""
    return marked.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_comments"), F.count_if("pasted").alias("n_pasted"),
        F.avg(score).alias("avg_sentiment"), F.avg(F.when(~F.col("pasted"), F.col(score))).alias("avg_sentiment_kept"))
