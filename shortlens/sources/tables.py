"""Declared schemas of the stored and landed tables, and their readers.

Every read uses a declared schema, so no job depends on inference and the
Parquet scan prunes to the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VIDEOS = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("publish_time", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("comments_count", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

VIDEO_COMMENTS = T.StructType([
    T.StructField("comment_seq", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("page_seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("payload", T.StringType()),
])

STATS_PAGES = T.StructType([
    T.StructField("page_seq", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

COMMENT_PAGES = T.StructType([
    T.StructField("page_seq", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

MODIFIERS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("kind", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
])

SCHEMAS = {
    "videos": VIDEOS,
    "video_comments": VIDEO_COMMENTS,
    "search_pages": SEARCH_PAGES,
    "stats_pages": STATS_PAGES,
    "comment_pages": COMMENT_PAGES,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
    "stop_words": STOP_WORDS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_json_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a JSON-lines export of a document collection with the declared
    schema of table ``name``; fields a document lacks read as null and
    extra fields (such as a store's own ``_id``) are dropped."""
    return spark.read.schema(SCHEMAS[name]).json(path)


def videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "videos")


def video_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_comments")


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def stats_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stats_pages")


def comment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_pages")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "modifiers")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")
