"""Cleaning: keep each video's first stored row, drop incomplete rows, keep
valid ranges.  The order matters: an invalid first copy removes the video
even if a later copy would pass, so the range filters stay above the
deduplication and Catalyst does not push them below it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

REQUIRED = ("title", "views", "comments", "avg_sentiment")


def drop_storage_id(df: DataFrame, column: str = "_id") -> DataFrame:
    """Drop a document store's generated row id; no error when it is absent."""
    return df.drop(column)


def dedup_keep_first(df: DataFrame, key: str = "video_id", order: str = "ingest_seq") -> DataFrame:
    """The row with the smallest ``order`` per ``key``.  The rank-1 filter is
    planned as a window group limit: each map task forwards one row per key,
    so a video stored a million times costs one row per task in the shuffle."""
    w = W.partitionBy(key).orderBy(order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


DEDUP_KEEP_FIRST_SQL = """
SELECT ingest_seq, video_id, title, channel, publish_time, views, likes, comments_count, fetched_at
FROM videos QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingest_seq) = 1
"""


def drop_missing(df: DataFrame, columns=REQUIRED) -> DataFrame:
    """Drop rows where any of ``columns`` is null, or NaN for doubles."""
    return df.na.drop(how="any", subset=list(columns))


def valid_range_filter(df: DataFrame) -> DataFrame:
    """Keep views > 0, likes >= 0, comments_count > 0 and mean sentiment in
    [-1, 1]; nulls and NaN fail."""
    s = F.col("avg_sentiment")
    return df.where((F.col("views") > 0) & (F.col("likes") >= 0)
                    & (F.col("comments_count") > 0)
                    & ~F.isnan(s) & (s >= -1) & (s <= 1))


def clean(enriched: DataFrame) -> DataFrame:
    """Deduplicate first, then drop incomplete rows, then filter ranges."""
    return (enriched.transform(drop_storage_id).transform(dedup_keep_first)
            .transform(drop_missing).transform(valid_range_filter))


def video_issues(videos: DataFrame) -> DataFrame:
    """Rows of stored videos with at least one issue, listed in a fixed
    order: null_title, bad_publish_time, zero_views, zero_comments, repeat."""
    from shortlens.functions.timefns import publish_epoch_seconds

    first = videos.groupBy("video_id").agg(F.min("ingest_seq").alias("_first"))
    flagged = videos.join(first, "video_id", "left")
    issues = F.array(
        F.when(F.col("title").isNull(), F.lit("null_title")),
        F.when(publish_epoch_seconds("publish_time").isNull(), F.lit("bad_publish_time")),
        F.when(F.col("views") == 0, F.lit("zero_views")),
        F.when(F.col("comments_count") == 0, F.lit("zero_comments")),
        F.when(F.col("ingest_seq") > F.col("_first"), F.lit("repeat")),
    )
    return (flagged.select("ingest_seq", "video_id",
                           F.filter(issues, lambda x: x.isNotNull()).alias("issues"))
            .where(F.size("issues") > 0))
