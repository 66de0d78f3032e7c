"""Per-video comment rollups and attaching them to video rows.

A rollup is keyed by ``video_id``: the comment texts joined with ' | ' in
``comment_seq`` order, the number of comments and the mean of the scores that
are neither null nor NaN.  Means and counts combine map-side.

Ordered text cannot shrink before the shuffle, so a video holding a large
share of all comments would put all of its texts, and their sort, in one
task.  Texts are therefore joined in two steps: first within blocks of
``comment_seq``, which is unique, so that a block holds at most ``block``
comments however hot its video is; then the ordered blocks of a video.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlens.session import allow_long_texts

SEPARATOR = " | "


def ordered_text(seq: str, text: str, sep: str = SEPARATOR) -> Column:
    pieces = F.array_sort(F.collect_list(F.struct(F.col(seq).alias("s"), F.col(text).alias("t"))))
    return F.array_join(F.transform(pieces, lambda p: p["t"]), sep)


def usable_score(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


BLOCK = 100_000


def comment_rollup(comments: DataFrame, score: str = "sentiment_score",
                   block: int = BLOCK) -> DataFrame:
    """One row per video with comments: ``comments``, ``n_comments``,
    ``avg_sentiment`` and ``n_scored``.  Null texts are left out of the joined
    text, which may be long, so the session is set to write such rows."""
    allow_long_texts(comments.sparkSession, "comments")
    blocks = (comments.where(F.col("video_id").isNotNull())
              .groupBy("video_id", F.floor(F.col("comment_seq") / block).alias("_block")).agg(
                  F.when(F.count("comment") > 0, ordered_text("comment_seq", "comment")).alias("text"),
                  F.count(F.lit(1)).alias("n"),
                  F.sum(usable_score(score)).alias("score_sum"),
                  F.count(usable_score(score)).alias("n_scored")))
    return blocks.groupBy("video_id").agg(
        ordered_text("_block", "text").alias("comments"),
        F.sum("n").alias("n_comments"),
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("avg_sentiment"),
        F.sum("n_scored").alias("n_scored"))


def concat_comments(comments: DataFrame) -> DataFrame:
    return comment_rollup(comments).select("video_id", "comments", "n_comments")


CONCAT_COMMENTS_SQL = """
SELECT video_id, string_agg(comment, ' | ' ORDER BY comment_seq) AS comments,
       count(*) AS n_comments
FROM video_comments GROUP BY video_id
"""


def avg_sentiment(comments: DataFrame, score: str = "sentiment_score") -> DataFrame:
    return (comments.groupBy("video_id").agg(
        F.avg(usable_score(score)).alias("avg_sentiment"),
        F.count(usable_score(score)).alias("n_scored")))


AVG_SENTIMENT_SQL = """
SELECT video_id,
       avg(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) AS avg_sentiment,
       count(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) AS n_scored
FROM video_comments GROUP BY video_id
"""


def attach_comment_rollup(videos: DataFrame, comments: DataFrame,
                          score: str = "sentiment_score") -> DataFrame:
    """Every video row plus ``comments`` and ``avg_sentiment`` of its video;
    existing columns of those names are replaced, so re-running is safe."""
    base = videos.drop("comments", "avg_sentiment")
    rollup = comment_rollup(comments, score).select("video_id", "comments", "avg_sentiment")
    # A merge join goes through the video rows one by one; a hash join could hold a
    # text once for each row of its video.
    return base.join(rollup.hint("merge"), "video_id", "left").select(*base.columns, "comments", "avg_sentiment")


ATTACH_COMMENT_ROLLUP_SQL = f"""
SELECT v.ingest_seq, v.video_id, v.title, v.channel, v.publish_time, v.views, v.likes,
       v.comments_count, v.fetched_at, c.comments, a.avg_sentiment
FROM videos v
LEFT JOIN ({CONCAT_COMMENTS_SQL}) c USING (video_id)
LEFT JOIN ({AVG_SENTIMENT_SQL}) a USING (video_id)
"""


def keyed_update(videos: DataFrame, enriched: DataFrame) -> DataFrame:
    """Rollup columns of ``enriched`` set on each video's first stored row
    only, the way a first-match keyed update changes a collection; all other
    rows of the video get nulls.  All columns of ``videos`` stay."""
    firsts = videos.groupBy("video_id").agg(F.min("ingest_seq").alias("ingest_seq"))
    updates = (enriched.select("ingest_seq", "comments", "avg_sentiment")
               .join(firsts.select("ingest_seq"), "ingest_seq", "left_semi"))
    return (videos.join(updates, "ingest_seq", "left")
            .select(*videos.columns, "comments", "avg_sentiment"))
