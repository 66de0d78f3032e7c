"""Reporting views over stored, cleaned and scored tables: engagement by
channel, tag, period, sentiment band, segment, day and keyword; coverage,
repeats, co-occurrence, late arrivals and the current-state video table.

All are aggregations with map-side partial combining; where a group can be
very large (one channel or video holding a large share of rows) the plan
either combines partially or shuffles on a wider key first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shortlens.functions import rates as R
from shortlens.functions import text as X
from shortlens.functions import timefns as TF
from shortlens.operators import cleaning
from shortlens.operators import features as FE
from shortlens.plans.quantiles import medians_by

VIDEO_COLUMNS = ["ingest_seq", "video_id", "title", "channel", "publish_time", "views", "likes",
                 "comments_count", "fetched_at"]


def comment_coverage(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Reported comment total of each video's first row against the stored
    comments.  Texts are first counted per (video, text), which spreads a hot
    video over many tasks, then summed per video."""
    firsts = cleaning.dedup_keep_first(videos)
    per_text = comments.groupBy("video_id", "comment").agg(F.count(F.lit(1)).alias("c"))
    per_video = per_text.groupBy("video_id").agg(F.sum("c").alias("stored"),
                                                 F.count(F.lit(1)).alias("distinct_texts"))
    joined = firsts.select("video_id", F.col("comments_count").alias("reported")).join(
        per_video, "video_id", "left")
    return joined.select(
        "video_id", "reported",
        F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
        F.coalesce("distinct_texts", F.lit(0)).cast("long").alias("distinct_texts"),
        F.when(F.col("reported") != 0,
               F.coalesce("stored", F.lit(0)).cast("double") / F.col("reported")).alias("coverage"))


COMMENT_COVERAGE_SQL = """
WITH firsts AS (
  SELECT video_id, comments_count AS reported FROM videos
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingest_seq) = 1
), c AS (
  SELECT video_id, count(*) AS stored, count(DISTINCT comment) AS distinct_texts
  FROM video_comments GROUP BY video_id
)
SELECT f.video_id, f.reported, coalesce(c.stored, 0) AS stored,
       coalesce(c.distinct_texts, 0) AS distinct_texts,
       CASE WHEN f.reported <> 0 THEN coalesce(c.stored, 0)::DOUBLE / f.reported END AS coverage
FROM firsts f LEFT JOIN c USING (video_id)
"""


def channel_engagement(videos: DataFrame) -> DataFrame:
    firsts = cleaning.dedup_keep_first(videos)
    agg = firsts.groupBy("channel").agg(F.count(F.lit(1)).alias("n_videos"),
                                        F.sum("views").alias("total_views"),
                                        F.sum("likes").alias("total_likes"))
    return agg.withColumn("like_rate", F.when(
        F.col("total_views") != 0, F.col("total_likes").cast("double") / F.col("total_views")))


FIRSTS_SQL = """
SELECT * FROM videos QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingest_seq) = 1
"""

CHANNEL_ENGAGEMENT_SQL = f"""
SELECT channel, count(*) AS n_videos, sum(views)::BIGINT AS total_views, sum(likes)::BIGINT AS total_likes,
       CASE WHEN sum(views) <> 0 THEN sum(likes)::DOUBLE / sum(views) END AS like_rate
FROM ({FIRSTS_SQL}) GROUP BY channel
"""


def channel_top_videos(videos: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most viewed videos per channel; the rank filter is a window
    group limit, so a channel with millions of videos sends at most ``k``
    rows per task to the shuffle."""
    firsts = cleaning.dedup_keep_first(videos)
    w = W.partitionBy("channel").orderBy(F.desc("views"), F.asc("video_id"))
    return (firsts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("channel", F.col("rank").cast("int").alias("rank"), "video_id", "title", "views"))


CHANNEL_TOP_VIDEOS_SQL = f"""
SELECT channel, CAST(rank AS INTEGER) AS rank, video_id, title, views FROM (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY views DESC, video_id) AS rank
  FROM ({FIRSTS_SQL})) WHERE rank <= 3
"""


def tag_pairs(tags: Column) -> Column:
    """Unordered pairs (a < b) of the distinct tags of one title."""
    s = F.array_sort(F.array_distinct(F.filter(tags, lambda t: t != X.NO_TAG)))
    return F.flatten(F.transform(s, lambda a, i: F.transform(
        F.slice(s, i + 2, F.greatest(F.size(s), F.lit(1))),
        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))


def tag_cooccurrence(videos: DataFrame) -> DataFrame:
    firsts = cleaning.dedup_keep_first(videos).where(F.col("title").isNotNull())
    pairs = firsts.select(F.explode(tag_pairs(X.hashtags("title"))).alias("p"))
    return pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("n_videos"))


TAG_COOCCURRENCE_SQL = f"""
WITH t AS (
  SELECT DISTINCT ingest_seq, tag FROM (
    SELECT ingest_seq, unnest({FE.TAGS_SQL}) AS tag FROM ({FIRSTS_SQL}) WHERE title IS NOT NULL)
  WHERE tag <> 'no_tag'
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_videos
FROM t a JOIN t b ON a.ingest_seq = b.ingest_seq AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""


def repeat_hits_report(videos: DataFrame) -> DataFrame:
    agg = videos.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("ingest_seq").alias("first_seq"), F.max("ingest_seq").alias("last_seq"),
        F.min_by("views", "ingest_seq").alias("views_first"),
        F.max_by("views", "ingest_seq").alias("views_last"),
        F.min_by(F.struct("title"), "ingest_seq").alias("t_first"),
        F.max_by(F.struct("title"), "ingest_seq").alias("t_last"))
    return (agg.where(F.col("hits") >= 2)
            .select("video_id", "hits", "first_seq", "last_seq", "views_first", "views_last",
                    (~F.col("t_first.title").eqNullSafe(F.col("t_last.title"))).alias("title_changed")))


REPEAT_HITS_REPORT_SQL = """
SELECT video_id, count(*) AS hits, min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
       arg_min(views, ingest_seq) AS views_first, arg_max(views, ingest_seq) AS views_last,
       arg_min_null(title, ingest_seq) IS DISTINCT FROM arg_max_null(title, ingest_seq) AS title_changed
FROM videos GROUP BY video_id HAVING count(*) >= 2
"""


def daily_publish_activity(videos: DataFrame) -> DataFrame:
    firsts = cleaning.dedup_keep_first(videos)
    agg = (firsts.withColumn("publish_day", TF.publish_day("publish_time"))
           .groupBy("publish_day").agg(F.count(F.lit(1)).alias("n_videos"),
                                       F.sum("views").alias("total_views"),
                                       F.sum("likes").alias("_likes")))
    return agg.select("publish_day", "n_videos", "total_views",
                      F.when(F.col("total_views") != 0,
                             F.col("_likes").cast("double") / F.col("total_views")).alias("like_rate"))


DAILY_PUBLISH_ACTIVITY_SQL = f"""
WITH f AS (SELECT *, {FE.PUBLISH_EPOCH_SQL} AS secs FROM ({FIRSTS_SQL}))
SELECT DATE '1970-01-01' + CAST(floor(secs / 86400) AS INTEGER) AS publish_day, count(*) AS n_videos,
       sum(views)::BIGINT AS total_views,
       CASE WHEN sum(views) <> 0 THEN sum(likes)::DOUBLE / sum(views) END AS like_rate
FROM f GROUP BY 1
"""


def channel_name_variants(videos: DataFrame) -> DataFrame:
    firsts = cleaning.dedup_keep_first(videos)
    norm = F.lower(F.regexp_replace("channel", X.EDGE_SPACE, ""))
    agg = firsts.groupBy(norm.alias("norm")).agg(
        F.array_sort(F.collect_set("channel")).alias("variants"),
        F.count(F.lit(1)).alias("n_videos"))
    return agg.where(F.size("variants") >= 2)


def upsert_video_snapshot(videos: DataFrame) -> DataFrame:
    """Current state per video: the row with the largest ingest_seq, the
    number of hits and the first ingest_seq."""
    return merge_hits(videos.select(*VIDEO_COLUMNS,
                                    F.lit(1).cast("long").alias("hits"),
                                    F.col("ingest_seq").alias("first_ingest_seq")))


def merge_hits(rows: DataFrame) -> DataFrame:
    """Combine current-state rows (or raw hits with hits = 1) per video."""
    agg = rows.groupBy("video_id").agg(
        F.max_by(F.struct(*VIDEO_COLUMNS), "ingest_seq").alias("latest"),
        F.sum("hits").alias("hits"), F.min("first_ingest_seq").alias("first_ingest_seq"))
    return agg.select(*[F.col(f"latest.{c}").alias(c) for c in VIDEO_COLUMNS],
                      "hits", "first_ingest_seq")


UPSERT_VIDEO_SNAPSHOT_SQL = """
SELECT ingest_seq, video_id, title, channel, publish_time, views, likes, comments_count, fetched_at,
       hits, first_ingest_seq FROM (
  SELECT *, count(*) OVER (PARTITION BY video_id) AS hits,
         min(ingest_seq) OVER (PARTITION BY video_id) AS first_ingest_seq
  FROM videos)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ingest_seq DESC) = 1
"""


def late_rows(df: DataFrame, seq: str, source: str, bucket_rows: int = 1 << 20,
              threshold_seconds: int = 3600) -> DataFrame:
    """Rows fetched more than ``threshold_seconds`` before the latest
    ``fetched_at`` among rows with a smaller sequence number.

    The running maximum is computed per sequence bucket with a window, and
    the maximum of all earlier buckets comes from a small per-bucket table,
    so no task ever holds more than one bucket."""
    rows = df.select(F.col(seq).alias("seq"), "fetched_at",
                     F.floor(F.col(seq) / bucket_rows).alias("bucket"))
    w = W.partitionBy("bucket").orderBy("seq").rowsBetween(W.unboundedPreceding, -1)
    within = rows.withColumn("prev_in_bucket", F.max("fetched_at").over(w))
    per_bucket = rows.groupBy("bucket").agg(F.max("fetched_at").alias("bucket_max"))
    # One row per bucket: the maximum over all earlier buckets.
    earlier = per_bucket.select(
        "bucket", F.max("bucket_max").over(
            W.orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)).alias("before_bucket"))
    joined = within.join(earlier, "bucket", "left")
    prev = F.greatest("prev_in_bucket", "before_bucket")
    lateness = F.floor((F.unix_micros(prev) - F.unix_micros("fetched_at")) / 1_000_000)
    return (joined.withColumn("lateness_seconds", lateness.cast("long"))
            .where(F.unix_micros(prev) - F.unix_micros("fetched_at") > threshold_seconds * 1_000_000)
            .select(F.lit(source).alias("source"), "seq", "fetched_at", "lateness_seconds"))


def stream_late_rows(videos: DataFrame, comments: DataFrame) -> DataFrame:
    return late_rows(videos, "ingest_seq", "videos").unionByName(
        late_rows(comments, "comment_seq", "video_comments"))


STREAM_LATE_ROWS_SQL = """
WITH r AS (
  SELECT 'videos' AS source, ingest_seq AS seq, fetched_at,
         max(fetched_at) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM videos
  UNION ALL
  SELECT 'video_comments', comment_seq, fetched_at,
         max(fetched_at) OVER (ORDER BY comment_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  FROM video_comments
)
SELECT source, seq, fetched_at,
       CAST((epoch_us(prev) - epoch_us(fetched_at)) // 1000000 AS BIGINT) AS lateness_seconds
FROM r WHERE epoch_us(prev) - epoch_us(fetched_at) > 3600000000::BIGINT
"""


# --- views over cleaned videos ------------------------------------------------

def _with_medians(agg: DataFrame, df: DataFrame, group: str, labels, value: str,
                  out: str) -> DataFrame:
    """Attach the exact median of ``value`` per label of a small fixed label
    set (see ``quantiles.medians_by``) as a literal lookup."""
    med = medians_by(df, group, labels, value)
    expr = F.lit(None).cast("double")
    for lab, m in med.items():
        if m is not None:
            expr = F.when(F.col(group) == lab, F.lit(float(m))).otherwise(expr)
    return agg.withColumn(out, expr)


def time_period_performance(cleaned: DataFrame) -> DataFrame:
    df = FE.with_period(cleaned).withColumn("like_rate", R.like_rate())
    agg = df.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_videos"), F.avg("views").alias("mean_views"),
        F.avg("like_rate").alias("mean_like_rate"), F.avg("avg_sentiment").alias("mean_sentiment"))
    agg = _with_medians(agg, df, "period", FE.PERIOD_LABELS, "views", "median_views")
    return agg.select("period", "n_videos", "mean_views", "median_views", "mean_like_rate",
                      "mean_sentiment")


def sentiment_band(c: str = "avg_sentiment") -> Column:
    s = F.col(c)
    return (F.when(s < -0.05, F.lit("negative")).when(s > 0.05, F.lit("positive"))
            .otherwise(F.lit("neutral")))


BANDS = ("negative", "neutral", "positive")


def sentiment_band_views(cleaned: DataFrame) -> DataFrame:
    df = cleaned.withColumn("band", sentiment_band())
    agg = df.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_videos"), F.avg("views").alias("mean_views"),
        F.avg("likes").alias("mean_likes"))
    return _with_medians(agg, df, "band", BANDS, "views", "median_views")


def segment_distribution(cleaned: DataFrame) -> DataFrame:
    df = cleaned.withColumn("segment", R.like_rate_segment(R.like_rate()))
    agg = df.groupBy("segment").agg(F.count(F.lit(1)).alias("n_videos"),
                                    F.avg("views").alias("mean_views"))
    # At most three segments: the window totals and ranks three rows.
    total = F.sum("n_videos").over(W.partitionBy(F.lit(1)))
    code = F.dense_rank().over(W.orderBy("segment")) - 1
    return agg.select("segment", code.cast("int").alias("code"), "n_videos",
                      (F.col("n_videos") / total).alias("share"), "mean_views")


def tag_performance(cleaned: DataFrame, k: int = FE.TOP_TAGS) -> DataFrame:
    tagged = cleaned.withColumn("tags", X.hashtags("title")).withColumn("like_rate", R.like_rate())
    tops = FE.top_tags(FE.tag_frequency(tagged), k)
    carried = tagged.select("views", "like_rate", "avg_sentiment",
                            F.explode(F.array_distinct("tags")).alias("tag"))
    agg = (carried.join(F.broadcast(tops.select("tag", "rank")), "tag")
           .groupBy("rank", "tag").agg(F.count(F.lit(1)).alias("n_videos"),
                                      F.avg("views").alias("mean_views"),
                                      F.avg("like_rate").alias("mean_like_rate"),
                                      F.avg("avg_sentiment").alias("mean_sentiment")))
    return agg.select(F.col("rank").cast("int").alias("rank"), "tag", "n_videos", "mean_views",
                      "mean_like_rate", "mean_sentiment")


def keyword_view_lift(tokenized: DataFrame, vocabulary: list[str]) -> DataFrame:
    aggs = []
    for i, term in enumerate(vocabulary):
        has = F.array_contains("tokens", F.lit(term))
        aggs += [F.count(F.when(has, F.lit(1))).alias(f"n{i}"),
                 F.avg(F.when(has, F.col("views"))).alias(f"w{i}"),
                 F.avg(F.when(~has, F.col("views"))).alias(f"o{i}")]
    if not aggs:
        return tokenized.sparkSession.createDataFrame(
            [], "term string, n_with long, mean_with double, mean_without double, lift double")
    wide = tokenized.agg(*aggs)
    rows = [F.struct(F.lit(t).alias("term"), F.col(f"n{i}").alias("n_with"),
                     F.col(f"w{i}").alias("mean_with"), F.col(f"o{i}").alias("mean_without"))
            for i, t in enumerate(vocabulary)]
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("lift", F.try_divide("mean_with", "mean_without"))


def sentiment_distribution(scored: DataFrame, score: str = "sentiment_score") -> DataFrame:
    k = F.round(F.col(score) * 10000).cast("long")
    b = F.when(k >= 10000, F.lit(19)).otherwise(F.floor((k + 10000) / 1000)).cast("int")
    agg = scored.where(F.col(score).isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    # At most twenty bins: the window total runs over twenty rows.
    total = F.sum("n").over(W.partitionBy(F.lit(1)))
    return agg.select("bin", (F.lit(-1.0) + F.lit(0.1) * F.col("bin")).alias("lower"), "n",
                      (F.col("n") / total).alias("share"))


CHANNEL_NAME_VARIANTS_SQL = (r"""
SELECT lower(replace(regexp_replace(regexp_replace(channel,
         '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g'),
         '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g'), 'İ', 'i̇')) AS norm,
       list_sort(list_distinct(list(channel))) AS variants, count(*) AS n_videos
FROM (""" + FIRSTS_SQL + """) GROUP BY 1 HAVING len(list_distinct(list(channel))) >= 2
""")

# Cleaned rows without their text and sentiment columns: a video's first
# row with a title, positive views and comment total, non-negative likes and
# at least one stored comment (every comment gets a score in [-1, 1]).
CLEANED_ROWS_SQL = f"""
SELECT f.* FROM ({FIRSTS_SQL}) f
WHERE f.title IS NOT NULL AND f.views > 0 AND f.likes >= 0 AND f.comments_count > 0
  AND EXISTS (SELECT 1 FROM video_comments c WHERE c.video_id = f.video_id)
"""

SEGMENT_DISTRIBUTION_SQL = f"""
WITH s AS (
  SELECT {FE.SEGMENT_SQL} AS segment, views FROM (
    SELECT likes::DOUBLE / views AS like_rate, views FROM ({CLEANED_ROWS_SQL}))
)
SELECT segment, CAST(dense_rank() OVER (ORDER BY segment) - 1 AS INTEGER) AS code,
       count(*) AS n_videos, count(*) / sum(count(*)) OVER () AS share, avg(views) AS mean_views
FROM s GROUP BY segment
"""


def channel_sentiment(cleaned: DataFrame) -> DataFrame:
    """Per channel of cleaned videos: how many videos, their mean comment
    sentiment and mean views, and the pooled like rate."""
    agg = cleaned.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_videos"), F.avg("avg_sentiment").alias("mean_sentiment"),
        F.avg("views").alias("mean_views"), F.sum("likes").alias("_likes"),
        F.sum("views").alias("_views"))
    return agg.select("channel", "n_videos", "mean_sentiment", "mean_views",
                      F.when(F.col("_views") != 0,
                             F.col("_likes").cast("double") / F.col("_views")).alias("like_rate"))


def hot_video_comment_share(comments: DataFrame) -> DataFrame:
    """Videos ranked by stored comments, with the share of all comments they
    hold, and the share that would stay if every video kept at most as many
    as this one.

    Videos with the same count are numbered by the first letters of their id,
    as most videos may share a small count.  Running sums go over these groups,
    not over the videos."""
    videos = comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("n_comments")).withColumn(
        "letters", F.substring("video_id", 1, 2))
    better = W.orderBy(F.desc("n_comments"), "letters").rowsBetween(W.unboundedPreceding, -1)
    counts = videos.groupBy("n_comments", "letters").agg(F.count(F.lit(1)).alias("n_videos"))
    rows = F.col("n_comments") * F.col("n_videos")
    none = F.lit(0)
    counts = counts.select(
        F.col("n_comments").alias("n"), F.col("letters").alias("group"), "n_videos",
        F.coalesce(F.sum("n_videos").over(better), none).alias("videos_before"),
        F.coalesce(F.sum(rows).over(better), none).alias("rows_before"),
        F.sum(rows).over(W.partitionBy()).alias("total"))
    place = F.row_number().over(W.partitionBy("n_comments", "letters").orderBy("video_id"))
    ranked = videos.withColumn("place", place).join(
        counts, (F.col("n_comments") == F.col("n")) & (F.col("letters") == F.col("group")))
    kept = (F.col("total") - F.col("rows_before") + F.col("n") * F.col("videos_before"))
    return ranked.select(
        (F.col("videos_before") + F.col("place")).alias("rank"), "video_id", "n_comments",
        (F.col("n_comments") / F.col("total")).alias("share"),
        ((F.col("rows_before") + F.col("place") * F.col("n")) / F.col("total")).alias("cum_share"),
        (kept / F.col("total")).alias("kept_share"))


def period_segment_matrix(cleaned: DataFrame) -> DataFrame:
    """Videos and mean views per publishing period and like-rate segment."""
    return (FE.with_period(cleaned).withColumn("segment", R.like_rate_segment(R.like_rate()))
            .groupBy("period", "segment")
            .agg(F.count(F.lit(1)).alias("n_videos"), F.avg("views").alias("mean_views")))


COMMENT_LENGTH_BAND = 20


def comment_length_views(cleaned: DataFrame, comments: DataFrame) -> DataFrame:
    """Mean views of cleaned videos by the mean length of their comments."""
    lengths = comments.groupBy("video_id").agg(F.avg(F.length("comment")).alias("mean_length"))
    band = F.floor(F.col("mean_length") / COMMENT_LENGTH_BAND) * COMMENT_LENGTH_BAND
    return (cleaned.select("video_id", "views").join(lengths, "video_id")
            .groupBy(band.cast("long").alias("length_from"))
            .agg(F.count(F.lit(1)).alias("n_videos"), F.avg("views").alias("mean_views")))
