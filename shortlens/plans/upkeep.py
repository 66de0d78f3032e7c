"""Keeping the standing collections true: new counters for stored videos, and
the removal of those that the platform no longer serves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlens.plans import datasets
from shortlens.sources import pages as P
from shortlens.sources import standing

COUNTERS = {"views": "viewCount", "likes": "likeCount", "comments_count": "commentCount"}


def latest_lookups(stats_pages: DataFrame) -> DataFrame:
    """The last answered statistics lookup of each video: its counters, when it
    was fetched, and whether the video is ``gone``."""
    j = P.parse_payload("payload", P.STATS_PAYLOAD)
    answers = stats_pages.select("video_id", "page_seq", "fetched_at", j["items"].alias("items"),
                                 F.array_contains(F.json_object_keys("payload"), "error").alias("failed")).where(
        F.col("items").isNotNull() & ~F.col("failed"))
    statistics = F.get("items", F.lit(0))["statistics"]
    lookup = F.struct("page_seq", (F.size("items") == 0).alias("gone"), F.col("fetched_at").alias("looked_up_at"),
                      *[P.base10_count(statistics[field]).alias(f"new_{c}") for c, field in COUNTERS.items()])
    return answers.groupBy("video_id").agg(F.max(lookup).alias("l")).select("video_id", "l.*").drop("page_seq")


def refreshed(videos: DataFrame, lookups: DataFrame) -> DataFrame:
    """``videos`` with the counters of their lookups, without those gone.  An
    unreadable counter keeps its stored value."""
    new = {c: F.coalesce(f"new_{c}", c) for c in COUNTERS}
    return videos.join(lookups, "video_id", "left").where(~F.coalesce("gone", F.lit(False))).withColumns(
        {**new, "fetched_at": F.coalesce("looked_up_at", "fetched_at")}).select(*videos.columns)


def refresh_collections(stats_pages: DataFrame, stored: tuple, folder: str) -> DataFrame:
    """Bring the ``videos``, ``video_comments`` and ``videos_cleaned`` tables of
    ``folder`` up to date and return the first.

    They begin as the ``stored`` ones.  All are replaced together at the end,
    so a run that stops half-way leaves the earlier ones in force."""
    videos, comments, lexicon, modifiers = stored
    spark, version = videos.sparkSession, standing.new_version(folder)
    if standing.is_published(spark, folder):
        videos, comments = (standing.published(spark, folder, n) for n in ("videos", "video_comments"))
    lookups = datasets.write_stage(latest_lookups(stats_pages), version, "lookups")
    gone, served = lookups.where("gone").select("video_id"), lookups.where("not gone").select("video_id")
    new_videos = datasets.write_stage(refreshed(videos, lookups), version, "videos")
    new_comments = datasets.write_stage(comments.join(gone, "video_id", "left_anti").select(*comments.columns),
                                        version, "video_comments")
    datasets.write_stage(datasets.cleaned_videos(new_videos, new_comments, lexicon, modifiers), version, "videos_cleaned")
    datasets.write_stage(datasets.stage_counts({
        "updated_videos": videos.join(served, "video_id", "left_semi"),
        "deleted_videos": videos.join(gone, "video_id", "left_semi"),
        "deleted_comments": comments.join(gone, "video_id", "left_semi")}), version, "changed_rows")
    standing.publish(spark, folder, version)
    return new_videos


REFRESH_STATISTICS_SQL = f"""
WITH ok AS (
  SELECT * FROM stats_pages WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.items') = 'ARRAY' AND NOT list_contains(json_keys(payload), 'error')
), latest AS (
  SELECT video_id, arg_max(payload, page_seq) AS payload, arg_max(fetched_at, page_seq) AS looked_up_at FROM ok GROUP BY video_id
), texts AS (
  SELECT video_id, looked_up_at, json_array_length(payload, '$.items') = 0 AS gone,
         {", ".join(f"json_extract_string(payload, '$.items[0].statistics.{f}') AS {c}" for c, f in COUNTERS.items())}
  FROM latest
)
SELECT v.ingest_seq, v.video_id, v.title, v.channel, v.publish_time,
       {", ".join(f'''CASE WHEN t.video_id IS NULL THEN v.{c} WHEN t.{c} IS NULL THEN 0
         WHEN regexp_full_match(t.{c}, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(t.{c} AS BIGINT), v.{c})
         ELSE v.{c} END AS {c}''' for c in COUNTERS)}, coalesce(t.looked_up_at, v.fetched_at) AS fetched_at
FROM videos v LEFT JOIN texts t USING (video_id) WHERE NOT coalesce(t.gone, false)
"""
