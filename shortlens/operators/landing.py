"""Landing: landed search, statistics and comment pages become stored video
and comment records.

The crawler fetches search pages (50 hits each), one statistics lookup per hit
and comment-thread pages per video (100 comments each).  These operators do
the crawler's data work over whole page tables: flatten the JSON, join hits to
their counters, stop a video's comments at its first failed page, cap comments
per video and keep only comments of selected videos.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shortlens.sources import pages as P

HITS_PER_PAGE = 50
COMMENTS_PER_PAGE = 100
COMMENTS_PER_VIDEO = 100
VIDEOS_PER_RUN = 100


def search_hits(search_pages: DataFrame) -> DataFrame:
    """One row per video item of each valid search page, with the page's
    ``fetched_at``.  Channel results (no ``videoId``) are skipped."""
    parsed = (search_pages
              .select("page_seq", "fetched_at",
                      P.parse_payload("payload", P.SEARCH_PAYLOAD).alias("j"))
              .where(P.is_object(F.col("j"))))
    videos = F.transform(
        F.filter(F.col("j.items"), lambda it: P.is_text(it["id"]["videoId"])),
        lambda it: F.struct(it["id"]["videoId"].cast("string").alias("video_id"), it["snippet"]["title"].alias("title"),
                            it["snippet"]["channelTitle"].alias("channel"), it["snippet"]["publishedAt"].alias("publish_time")))
    pages = P.one_copy_per_page(parsed.select("page_seq", "fetched_at", videos.alias("videos")))
    exploded = pages.select("page_seq", "fetched_at", F.posexplode("videos").alias("position", "it"))
    return exploded.select(
        (F.lit(HITS_PER_PAGE) * F.col("page_seq") + F.col("position")).alias("ingest_seq"),
        "page_seq",
        F.col("position").cast("int").alias("position"),
        "it.video_id", "it.title", "it.channel", "it.publish_time",
        "fetched_at",
    )


def search_flatten(search_pages: DataFrame) -> DataFrame:
    return search_hits(search_pages).drop("fetched_at")


SEARCH_FLATTEN_SQL = """
WITH pages AS (
  SELECT DISTINCT page_seq, payload FROM search_pages
), ok AS (
  SELECT page_seq, payload FROM pages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), items AS (
  SELECT page_seq,
         unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item,
         generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) AS idx
  FROM ok
  WHERE json_type(payload, '$.items') = 'ARRAY'
), vids AS (
  SELECT page_seq, idx, item FROM items
  WHERE json_type(item, '$.id.videoId') = 'VARCHAR'
)
SELECT 50 * page_seq + (row_number() OVER (PARTITION BY page_seq ORDER BY idx) - 1) AS ingest_seq,
       page_seq,
       CAST(row_number() OVER (PARTITION BY page_seq ORDER BY idx) - 1 AS INTEGER) AS position,
       json_extract_string(item, '$.id.videoId') AS video_id,
       json_extract_string(item, '$.snippet.title') AS title,
       json_extract_string(item, '$.snippet.channelTitle') AS channel,
       json_extract_string(item, '$.snippet.publishedAt') AS publish_time
FROM vids
"""


def stats_flatten(stats_pages: DataFrame) -> DataFrame:
    """Counters of each requested video from its earliest valid lookup; a
    video whose earliest valid lookup has no item gets no row."""
    # Copies of a page give the same counters, so they need not be removed.
    parsed = (stats_pages
              .select("page_seq", "video_id",
                      P.parse_payload("payload", P.STATS_PAYLOAD).alias("j"))
              .where(P.is_object(F.col("j"))))
    stats = F.get(F.col("j.items"), 0)["statistics"]
    per_page = parsed.select(
        "video_id",
        F.struct(
            F.col("page_seq"),
            (F.coalesce(F.size("j.items"), F.lit(0)) > 0).alias("has_item"),
            P.base10_count(stats["viewCount"]).alias("views"),
            P.base10_count(stats["likeCount"]).alias("likes"),
            P.base10_count(stats["commentCount"]).alias("comments_count"),
        ).alias("s"))
    # min over a struct orders by its first field, the unique page_seq, and
    # is combined map-side, so a video looked up many times stays cheap.
    first = per_page.groupBy("video_id").agg(F.min("s").alias("s"))
    return (first.where(F.col("s.has_item"))
            .select("video_id",
                    F.col("s.page_seq").alias("stats_page_seq"),
                    F.col("s.views").alias("views"),
                    F.col("s.likes").alias("likes"),
                    F.col("s.comments_count").alias("comments_count")))


STATS_FLATTEN_SQL = """
WITH pages AS (
  SELECT DISTINCT page_seq, video_id, payload FROM stats_pages
), ok AS (
  SELECT * FROM pages WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), first AS (
  SELECT video_id, arg_min(page_seq, page_seq) AS page_seq, arg_min(payload, page_seq) AS payload
  FROM ok GROUP BY video_id
), counted AS (
  SELECT video_id, page_seq,
         coalesce(json_array_length(payload, '$.items'), 0) AS n_items,
         json_extract_string(payload, '$.items[0].statistics.viewCount') AS v,
         json_extract_string(payload, '$.items[0].statistics.likeCount') AS l,
         json_extract_string(payload, '$.items[0].statistics.commentCount') AS c
  FROM first
)
SELECT video_id, page_seq AS stats_page_seq,
       CASE WHEN v IS NULL THEN 0 WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS views,
       CASE WHEN l IS NULL THEN 0 WHEN regexp_full_match(l, '[+-]?[0-9]+') THEN TRY_CAST(l AS BIGINT) END AS likes,
       CASE WHEN c IS NULL THEN 0 WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS comments_count
FROM counted WHERE n_items > 0
"""

VIDEO_RECORD_COLUMNS = ["ingest_seq", "video_id", "title", "channel", "publish_time",
                        "views", "likes", "comments_count"]


def hits_with_statistics(search_pages: DataFrame, stats_pages: DataFrame) -> DataFrame:
    """Search hits joined to their video's counters, keeping ``fetched_at`` of
    the hit's search page."""
    hits = search_hits(search_pages)
    stats = stats_flatten(stats_pages).drop("stats_page_seq")
    return hits.join(stats, "video_id", "inner").select(*VIDEO_RECORD_COLUMNS, "fetched_at")


def attach_statistics(search_pages: DataFrame, stats_pages: DataFrame) -> DataFrame:
    return hits_with_statistics(search_pages, stats_pages).select(*VIDEO_RECORD_COLUMNS)


ATTACH_STATISTICS_SQL = f"""
WITH hits AS ({SEARCH_FLATTEN_SQL}), stats AS ({STATS_FLATTEN_SQL})
SELECT h.ingest_seq, h.video_id, h.title, h.channel, h.publish_time,
       s.views, s.likes, s.comments_count
FROM hits h JOIN stats s ON h.video_id = s.video_id
"""


def classify_comment_pages(comment_pages: DataFrame) -> DataFrame:
    """One row per distinct comment page with its outcome: 'failed' (status
    not 200, not a JSON object, or no items array), 'usable' (before the
    video's first failure) or 'cut' (after it), plus the reason of a failure
    and the page's comment texts."""
    parsed = comment_pages.select("page_seq", "video_id", "fetched_at", "status",
                                  P.parse_payload("payload", P.COMMENT_PAYLOAD).alias("j"))
    bad_status = F.col("status") != 200
    malformed = ~P.is_object(F.col("j")) | F.col("j.items").isNull()
    pages = P.one_copy_per_page(parsed.select(
        "page_seq", "video_id", "fetched_at",
        (bad_status | malformed).alias("failed"),
        F.when(bad_status, F.lit("status")).when(malformed, F.lit("malformed")).alias("reason"),
        F.transform(F.col("j.items"),
                    lambda it: it["snippet"]["topLevelComment"]["snippet"]["textDisplay"]
                    ).alias("texts")))
    # The first failure per video is a tiny partial aggregate; joining it back
    # avoids a window that would put a hot video's pages in one task.
    first_failure = (pages.where("failed").groupBy("video_id")
                     .agg(F.min("page_seq").alias("first_failure")))
    return (pages.join(first_failure, "video_id", "left")
            .withColumn("outcome",
                        F.when(F.col("failed"), F.lit("failed"))
                        .when(F.col("first_failure").isNull()
                              | (F.col("page_seq") < F.col("first_failure")), F.lit("usable"))
                        .otherwise(F.lit("cut")))
            .drop("failed", "first_failure"))


def failed_page_split(comment_pages: DataFrame) -> DataFrame:
    return classify_comment_pages(comment_pages).select("page_seq", "video_id", "outcome", "reason")


FAILED_PAGE_SPLIT_SQL = """
WITH pages AS (
  SELECT DISTINCT page_seq, video_id, status, payload FROM comment_pages
), flagged AS (
  SELECT page_seq, video_id,
         status <> 200 AS bad_status,
         NOT (json_valid(payload) AND json_type(payload) = 'OBJECT'
              AND coalesce(json_type(payload, '$.items'), 'NULL') = 'ARRAY') AS malformed
  FROM pages
), firsts AS (
  SELECT video_id, min(page_seq) AS f FROM flagged WHERE bad_status OR malformed GROUP BY video_id
)
SELECT p.page_seq, p.video_id,
       CASE WHEN bad_status OR malformed THEN 'failed'
            WHEN f IS NULL OR p.page_seq < f THEN 'usable' ELSE 'cut' END AS outcome,
       CASE WHEN bad_status THEN 'status' WHEN malformed THEN 'malformed' END AS reason
FROM flagged p LEFT JOIN firsts USING (video_id)
"""


def comment_rows(comment_pages: DataFrame) -> DataFrame:
    """One row per comment of a usable page, with the page's ``fetched_at``."""
    usable = classify_comment_pages(comment_pages).where(F.col("outcome") == "usable")
    exploded = usable.select("page_seq", "video_id", "fetched_at",
                             F.posexplode("texts").alias("position", "comment"))
    return exploded.select(
        (F.lit(COMMENTS_PER_PAGE) * F.col("page_seq") + F.col("position")).alias("comment_seq"),
        "page_seq", "video_id", "comment", "fetched_at")


def comments_flatten(comment_pages: DataFrame) -> DataFrame:
    return comment_rows(comment_pages).drop("fetched_at")


COMMENTS_FLATTEN_SQL = f"""
WITH split AS ({FAILED_PAGE_SPLIT_SQL}),
pages AS (SELECT DISTINCT page_seq, payload FROM comment_pages),
usable AS (
  SELECT s.page_seq, s.video_id, p.payload FROM split s JOIN pages p USING (page_seq)
  WHERE s.outcome = 'usable'
), items AS (
  SELECT page_seq, video_id,
         unnest(CAST(json_extract(payload, '$.items') AS JSON[])) AS item,
         generate_subscripts(CAST(json_extract(payload, '$.items') AS JSON[]), 1) - 1 AS position
  FROM usable
)
SELECT 100 * page_seq + position AS comment_seq, page_seq, video_id,
       json_extract_string(item, '$.snippet.topLevelComment.snippet.textDisplay') AS comment
FROM items
"""


def first_n_comments(comments: DataFrame, n: int = COMMENTS_PER_VIDEO) -> DataFrame:
    """At most the first ``n`` comments of each distinct video by
    ``comment_seq``.  The rank filter is planned as a window group limit, so
    each map task forwards at most ``n`` rows per video to the shuffle and a
    hot video cannot flood one reducer."""
    w = W.partitionBy("video_id").orderBy("comment_seq")
    return (comments.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


FIRST_N_COMMENTS_SQL = f"""
SELECT comment_seq, video_id, comment, rank FROM (
  SELECT comment_seq, video_id, comment,
         CAST(row_number() OVER (PARTITION BY video_id ORDER BY comment_seq) AS INTEGER) AS rank
  FROM ({COMMENTS_FLATTEN_SQL})
) WHERE rank <= 100
"""


def first_n_videos(hits: DataFrame, n: int = VIDEOS_PER_RUN) -> DataFrame:
    """The ``n`` hits with the smallest ``ingest_seq``; a top-k the planner
    runs as a per-partition top-n followed by one small merge."""
    return hits.orderBy("ingest_seq").limit(n)


FIRST_N_VIDEOS_SQL = f"""
SELECT ingest_seq, video_id, title, channel, publish_time
FROM ({SEARCH_FLATTEN_SQL}) ORDER BY ingest_seq LIMIT 100
"""


def comments_of_selected(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Comments whose video is among the stored video records, each once."""
    selected = videos.select("video_id").distinct()
    return comments.join(selected, "video_id", "left_semi").select(*comments.columns)


COMMENTS_OF_SELECTED_SQL = """
SELECT comment_seq, video_id, comment, sentiment_score, fetched_at
FROM video_comments c
WHERE EXISTS (SELECT 1 FROM videos v WHERE v.video_id = c.video_id)
"""


def landed_comment_records(comment_pages: DataFrame, video_records: DataFrame,
                           n: int = COMMENTS_PER_VIDEO) -> DataFrame:
    """Stored comment records: the first ``n`` usable comments of each
    selected video with a placeholder score of 0.0."""
    capped = first_n_comments(comment_rows(comment_pages), n)
    kept = comments_of_selected(capped, video_records)
    return kept.select("comment_seq", "video_id", "comment",
                       F.lit(0.0).alias("sentiment_score"), "fetched_at")


LAND_VIDEO_HITS_SQL = f"""
WITH hits AS (
  SELECT h.*, p.fetched_at FROM ({SEARCH_FLATTEN_SQL}) h
  JOIN (SELECT DISTINCT page_seq, fetched_at FROM search_pages) p USING (page_seq)
), stats AS ({STATS_FLATTEN_SQL})
SELECT h.ingest_seq, h.video_id, h.title, h.channel, h.publish_time,
       s.views, s.likes, s.comments_count, h.fetched_at
FROM hits h JOIN stats s ON h.video_id = s.video_id
"""

LAND_COMMENTS_SQL = f"""
WITH capped AS ({FIRST_N_COMMENTS_SQL}),
hits AS ({LAND_VIDEO_HITS_SQL}),
pages AS (SELECT DISTINCT page_seq, fetched_at FROM comment_pages)
SELECT c.comment_seq, c.video_id, c.comment, 0.0::DOUBLE AS sentiment_score, p.fetched_at
FROM capped c JOIN pages p ON p.page_seq = c.comment_seq // 100
WHERE c.video_id IN (SELECT video_id FROM hits)
"""
