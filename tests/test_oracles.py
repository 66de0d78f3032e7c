"""Each job against an independent DuckDB statement of what it returns."""

from __future__ import annotations

import pytest

from shortlens import jobs
from shortlens.operators import cleaning, features, landing, rollup, validation
from shortlens.plans import crawl, datasets, history, model_table, models, reports, upkeep
from shortlens.streaming import jobs as stream_jobs

from .compare import assert_same
from .conftest import duck_for

CASES = {
    "search_flatten": (jobs.search_flatten, landing.SEARCH_FLATTEN_SQL),
    "stats_flatten": (jobs.stats_flatten, landing.STATS_FLATTEN_SQL),
    "attach_statistics": (jobs.attach_statistics, landing.ATTACH_STATISTICS_SQL),
    "failed_page_split": (jobs.failed_page_split, landing.FAILED_PAGE_SPLIT_SQL),
    "comments_flatten": (jobs.comments_flatten, landing.COMMENTS_FLATTEN_SQL),
    "first_n_comments": (jobs.first_n_comments, landing.FIRST_N_COMMENTS_SQL),
    "first_n_videos": (jobs.first_n_videos, landing.FIRST_N_VIDEOS_SQL),
    "comments_of_selected": (jobs.comments_of_selected, landing.COMMENTS_OF_SELECTED_SQL),
    "concat_comments": (jobs.concat_comments, rollup.CONCAT_COMMENTS_SQL),
    "avg_sentiment": (jobs.avg_sentiment, rollup.AVG_SENTIMENT_SQL),
    "attach_comment_rollup": (jobs.attach_comment_rollup, rollup.ATTACH_COMMENT_ROLLUP_SQL),
    "dedup_keep_first": (jobs.dedup_keep_first, cleaning.DEDUP_KEEP_FIRST_SQL),
    "time_period": (jobs.time_period, features.TIME_PERIOD_SQL),
    "extract_tags": (jobs.extract_tags, features.EXTRACT_TAGS_SQL),
    "clean_title": (jobs.clean_title, features.CLEAN_TITLE_SQL),
    "title_tokens": (jobs.title_tokens, features.TITLE_TOKENS_SQL),
    "tag_frequency": (jobs.tag_frequency, features.TAG_FREQUENCY_SQL),
    "term_frequency": (jobs.term_frequency, features.TERM_FREQUENCY_SQL),
    "top_tags": (jobs.top_tags, features.TOP_TAGS_SQL),
    "top_keywords": (jobs.top_keywords, features.TOP_KEYWORDS_SQL),
    "engagement_rates": (jobs.engagement_rates, features.ENGAGEMENT_RATES_SQL),
    "label_encode": (jobs.label_encode, features.LABEL_ENCODE_SQL),
    "tag_multi_hot": (jobs.tag_multi_hot, features.TAG_MULTI_HOT_SQL),
    "keyword_counts": (jobs.keyword_counts, features.KEYWORD_COUNTS_SQL),
    "land_video_hits": (jobs.land_video_hits, landing.LAND_VIDEO_HITS_SQL),
    "land_comments": (jobs.land_comments, landing.LAND_COMMENTS_SQL),
    "validate_landed_pages": (jobs.validate_landed_pages, validation.VALIDATE_LANDED_PAGES_SQL),
    "raw_dataset": (jobs.raw_dataset, datasets.RAW_DATASET_SQL),
    "stage_counts": (jobs.stage_counts, datasets.STAGE_COUNTS_SQL),
    "column_extents": (jobs.column_extents, model_table.COLUMN_EXTENTS_SQL),
    "minmax_scale": (jobs.minmax_scale, model_table.MINMAX_SCALE_SQL),
    "train_test_split": (jobs.train_test_split, models.TRAIN_TEST_SPLIT_SQL),
    "comment_coverage": (jobs.comment_coverage, reports.COMMENT_COVERAGE_SQL),
    "channel_engagement": (jobs.channel_engagement, reports.CHANNEL_ENGAGEMENT_SQL),
    "channel_top_videos": (jobs.channel_top_videos, reports.CHANNEL_TOP_VIDEOS_SQL),
    "channel_name_variants": (jobs.channel_name_variants, reports.CHANNEL_NAME_VARIANTS_SQL),
    "tag_cooccurrence": (jobs.tag_cooccurrence, reports.TAG_COOCCURRENCE_SQL),
    "repeat_hits_report": (jobs.repeat_hits_report, reports.REPEAT_HITS_REPORT_SQL),
    "daily_publish_activity": (jobs.daily_publish_activity, reports.DAILY_PUBLISH_ACTIVITY_SQL),
    "upsert_video_snapshot": (jobs.upsert_video_snapshot, reports.UPSERT_VIDEO_SNAPSHOT_SQL),
    "segment_distribution": (jobs.segment_distribution, reports.SEGMENT_DISTRIBUTION_SQL),
    "stream_late_rows": (jobs.stream_late_rows, reports.STREAM_LATE_ROWS_SQL),
    "stream_dedup_pages": (jobs.stream_dedup_pages, stream_jobs.DEDUP_PAGES_SQL),
    "stream_video_upsert": (jobs.stream_video_upsert, reports.UPSERT_VIDEO_SNAPSHOT_SQL),
    "stream_landing_hourly": (jobs.stream_landing_hourly, stream_jobs.LANDING_HOURLY_SQL),
    "stream_tag_trends": (jobs.stream_tag_trends, stream_jobs.TAG_TRENDS_SQL),
    "stream_land_comments": (jobs.stream_land_comments, landing.LAND_COMMENTS_SQL),
    "crawl_worklist": (jobs.crawl_worklist, crawl.CRAWL_WORKLIST_SQL),
    "refresh_statistics": (jobs.refresh_statistics, upkeep.REFRESH_STATISTICS_SQL),
    "video_history": (jobs.video_history, history.VIDEO_HISTORY_SQL),
    "resume_after_stop": (jobs.resume_after_stop, landing.LAND_COMMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_oracle(spark, name, scale, request):
    import os
    from .conftest import data_root
    data_dir = os.path.join(data_root(), scale)
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), duck_for(data_dir), sql)
