"""The dataset chain: raw (landed pages) or stored tables → scored →
cleaned → model table.

Each function returns a lazy DataFrame; ``run_*`` variants also write their
stage tables below an output folder and read them back, which is where a
long plan is cut so that a lost executor only recomputes one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlens.operators import cleaning, landing, rollup
from shortlens.operators.sentiment import score_comments
from shortlens.plans.reports import CLEANED_ROWS_SQL, FIRSTS_SQL
from shortlens.sources import snapshots

ENRICHED_COLUMNS = ["ingest_seq", "video_id", "title", "channel", "publish_time", "views",
                    "likes", "comments_count", "fetched_at", "comments", "avg_sentiment"]


def scored_comments(comments: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """The comment table with real scores in place of the placeholders."""
    return score_comments(comments, lexicon, modifiers)


def scored_dataset(videos: DataFrame, comments: DataFrame, lexicon: DataFrame,
                   modifiers: DataFrame) -> DataFrame:
    """Every stored video row with its video's concatenated comments and mean
    comment sentiment."""
    scored = scored_comments(comments, lexicon, modifiers)
    return rollup.attach_comment_rollup(videos, scored).select(*ENRICHED_COLUMNS)


def raw_dataset(video_records: DataFrame, comment_records: DataFrame) -> DataFrame:
    """Landed video records with their landed comments concatenated and the
    mean of the placeholder scores (0.0 when a video has comments)."""
    return rollup.attach_comment_rollup(video_records, comment_records).select(*ENRICHED_COLUMNS)


def cleaned_dataset(enriched: DataFrame) -> DataFrame:
    return cleaning.clean(enriched).select(*ENRICHED_COLUMNS)


def cleaned_videos(videos: DataFrame, comments: DataFrame, lexicon: DataFrame,
                   modifiers: DataFrame) -> DataFrame:
    """The cleaned dataset of stored tables.  Repeated hits are dropped before
    the long comment texts are attached."""
    firsts = cleaning.dedup_keep_first(videos)
    return cleaned_dataset(scored_dataset(firsts, comments, lexicon, modifiers))


def enriched_measures(videos: DataFrame, comments: DataFrame, lexicon: DataFrame,
                      modifiers: DataFrame) -> DataFrame:
    """The scored dataset without ``comments``, for work that reads only the
    mean sentiment."""
    scores = rollup.avg_sentiment(scored_comments(comments, lexicon, modifiers)).drop("n_scored")
    return videos.join(scores, "video_id", "left").select(*[c for c in ENRICHED_COLUMNS if c != "comments"])


def complete_measures(enriched: DataFrame) -> DataFrame:
    """Rows without missing values.  A video with a mean has comments, so these
    are the rows that are complete with their texts."""
    return cleaning.drop_missing(enriched, [c for c in cleaning.REQUIRED if c != "comments"])


def cleaned_measures(videos: DataFrame, comments: DataFrame, lexicon: DataFrame,
                     modifiers: DataFrame) -> DataFrame:
    """The cleaned dataset without ``comments``; no text is joined."""
    firsts = enriched_measures(cleaning.dedup_keep_first(videos), comments, lexicon, modifiers)
    return cleaning.valid_range_filter(complete_measures(firsts))


def landed_tables(search_pages: DataFrame, stats_pages: DataFrame,
                  comment_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored video and comment records built from landed pages."""
    videos = landing.hits_with_statistics(search_pages, stats_pages)
    comments = landing.landed_comment_records(comment_pages, videos)
    return videos, comments


def keyed_update(videos: DataFrame, comments: DataFrame, lexicon: DataFrame,
                 modifiers: DataFrame) -> DataFrame:
    return rollup.keyed_update(videos, scored_dataset(videos, comments, lexicon, modifiers))


def stage_counts(counts: dict[str, DataFrame]) -> DataFrame:
    """One row per stage with its row count, computed in one job per stage
    table as a union of global counts."""
    parts = [df.select(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("n"))
             for stage, df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_stage(df: DataFrame, folder: str, name: str) -> DataFrame:
    return snapshots.overwrite(df, f"{folder}/{name}")


RAW_DATASET_SQL = f"""
WITH h AS ({landing.LAND_VIDEO_HITS_SQL}), c AS ({landing.LAND_COMMENTS_SQL}),
r AS (SELECT video_id, string_agg(comment, ' | ' ORDER BY comment_seq) AS comments,
             avg(sentiment_score) AS avg_sentiment FROM c GROUP BY video_id)
SELECT h.ingest_seq, h.video_id, h.title, h.channel, h.publish_time, h.views, h.likes,
       h.comments_count, h.fetched_at, r.comments, r.avg_sentiment
FROM h LEFT JOIN r USING (video_id)
"""

STAGE_COUNTS_SQL = f"""
WITH firsts AS ({FIRSTS_SQL})
SELECT 'landed_hits' AS stage, (SELECT count(*) FROM ({landing.LAND_VIDEO_HITS_SQL})) AS n
UNION ALL SELECT 'landed_comments', (SELECT count(*) FROM ({landing.LAND_COMMENTS_SQL}))
UNION ALL SELECT 'stored_videos', (SELECT count(*) FROM videos)
UNION ALL SELECT 'stored_comments', (SELECT count(*) FROM video_comments)
UNION ALL SELECT 'enriched', (SELECT count(*) FROM videos)
UNION ALL SELECT 'first_copies', (SELECT count(*) FROM firsts)
UNION ALL SELECT 'complete', (SELECT count(*) FROM firsts f WHERE f.title IS NOT NULL
    AND f.views IS NOT NULL
    AND EXISTS (SELECT 1 FROM video_comments c WHERE c.video_id = f.video_id))
UNION ALL SELECT 'cleaned', (SELECT count(*) FROM ({CLEANED_ROWS_SQL}))
UNION ALL SELECT 'model', (SELECT count(*) FROM ({CLEANED_ROWS_SQL}))
"""
