"""Approximate statistics for very large inputs: HyperLogLog distinct
counts, heavy-hitter hashtags and sketch-based quantiles.  Each is one pass
with fixed-size per-task state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlens.functions import rates as R
from shortlens.functions import text as X
from shortlens.operators import cleaning
from shortlens.operators import features as FE

RELATIVE_SD = 0.01          # HyperLogLog++ relative standard deviation
QUANTILE_ACCURACY = 10_000  # rank error of about n / 10,000
TRACKED_TAGS = 10_000       # tags that the sketch of one task holds


def approx_distinct_counts(videos: DataFrame, comments: DataFrame) -> DataFrame:
    v = videos.agg(F.approx_count_distinct("video_id", RELATIVE_SD).alias("videos"),
                   F.approx_count_distinct("channel", RELATIVE_SD).alias("channels"))
    c = comments.agg(F.approx_count_distinct("video_id", RELATIVE_SD).alias("commented_videos"),
                     F.approx_count_distinct("comment", RELATIVE_SD).alias("comment_texts"))
    rows = [v.select(F.lit("videos").alias("measure"), F.col("videos").cast("double").alias("estimate")),
            v.select(F.lit("channels"), F.col("channels").cast("double")),
            c.select(F.lit("commented_videos"), F.col("commented_videos").cast("double")),
            c.select(F.lit("comment_texts"), F.col("comment_texts").cast("double"))]
    out = rows[0]
    for r in rows[1:]:
        out = out.union(r)
    return out


def approx_top_tags(videos: DataFrame, support: float = 0.0075) -> DataFrame:
    """Tags that make up about ``support`` of all tag occurrences or more.

    One pass with a frequent-items sketch: every task keeps at most
    ``TRACKED_TAGS`` tags however many there are, and an estimate is off by
    less than 0.05% of all occurrences."""
    tags = videos.where(F.col("title").isNotNull()).select(F.explode(X.hashtags("title")).alias("tag"))
    most = int(2 / support)   # more tags than this cannot reach the support
    sketch = tags.agg(F.expr(f"approx_top_k(tag, {most}, {TRACKED_TAGS})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (sketch.select("total", F.inline("top"))
            .where(F.col("count") >= F.col("total") * F.lit(support)).select(F.col("item").alias("tag"), F.col("count").alias("n_est")))


def approx_like_rate_quantiles(videos: DataFrame) -> DataFrame:
    firsts = cleaning.dedup_keep_first(videos).where(F.col("views") > 0)
    df = FE.with_period(firsts).withColumn("like_rate", R.like_rate())
    q = F.percentile_approx("like_rate", [0.5, 0.9], QUANTILE_ACCURACY)
    return (df.groupBy("period").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("period", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
