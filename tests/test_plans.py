"""Plan checks: no Python in the plans, filters and projections reach the
scan, rank filters run as window group limits, and scoring stays compact
when a consumer filters on the score."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shortlens import jobs
from shortlens.operators.sentiment import score_comments
from shortlens.plans import datasets
from shortlens.sources import tables

from .conftest import data_root

LAZY_JOBS = ["search_flatten", "stats_flatten", "attach_statistics", "failed_page_split",
             "comments_flatten", "first_n_comments", "comments_of_selected", "concat_comments",
             "attach_comment_rollup", "dedup_keep_first", "drop_missing", "time_period",
             "extract_tags", "title_tokens", "tag_frequency", "engagement_rates", "label_encode",
             "comment_coverage", "channel_engagement", "channel_top_videos", "tag_cooccurrence",
             "repeat_hits_report", "daily_publish_activity", "stream_late_rows",
             "time_period_performance", "tag_performance", "sentiment_distribution"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, d, name):
    plan = _plan(getattr(jobs, name)(spark, d))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, d):
    plan = _plan(jobs.engagement_rates(spark, d))
    assert "PushedFilters: [IsNotNull(views), GreaterThan(views,0)]" in plan
    plan = _plan(jobs.tag_frequency(spark, d))
    assert "ReadSchema: struct<title:string>" in plan


def test_rank_filters_limit_before_the_shuffle(spark, d):
    for name in ("first_n_comments", "dedup_keep_first", "channel_top_videos"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "WindowGroupLimit" in plan, name


def test_scoring_is_one_shuffle_and_stays_compact(spark, d):
    scored = score_comments(tables.video_comments(spark, d), tables.lexicon(spark, d),
                            tables.modifiers(spark, d))
    plan = _plan(scored)
    assert plan.count("Exchange") == 0
    filtered = scored.where(F.col("sentiment_score") > 0)
    assert len(filtered._jdf.queryExecution().optimizedPlan().toString()) < 30_000


def test_stage_counts_join_no_texts(spark, sf0001, monkeypatch):
    written, write = [], datasets.write_stage
    monkeypatch.setattr(datasets, "write_stage", lambda df, *args: written.append(df.columns) or write(df, *args))
    assert jobs.stage_counts(spark, sf0001).count() == 9
    assert written and not any("comments" in columns for columns in written)


def test_texts_are_not_gathered_per_row_of_their_video(spark, d):
    for name in ("attach_comment_rollup", "valid_range_filter"):
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "SortMergeJoin" in plan and "HashJoin" not in plan, name
