"""A small hand-worked case through rollup, cleaning and the model table."""

from __future__ import annotations

import datetime as dt

import pytest

from shortlens.operators import cleaning, rollup
from shortlens.plans import datasets, model_table

T0 = "2024-03-01T"
# Made-up videos and pre-scored comments for the test.
VIDEOS = [
    (0, "v1", "Funny cat! #shorts #Cat #shorts", T0 + "06:59:59Z", 1000, 10, 5),
    (1, "v2", "Don't feed the cat", T0 + "07:00:00Z", 2000, 100, 4),
    (2, "v1", "Funny cat again", T0 + "06:59:59Z", 9999, 1, 1),
    (3, "v3", "Café cat cat #cat #搞笑", T0 + "13:00:00Z", 5000, 0, 10),
    (4, "v4", "#shorts", T0 + "19:00:00Z", 3000, 300, 30),
    (5, "v5", "No comments fetched", T0 + "12:00:00Z", 100, 1, 3),
    (6, "v6", "Zero views", T0 + "12:00:00Z", 0, 0, 1),
    (7, "v7", None, T0 + "12:00:00Z", 100, 1, 1),
    (8, "v8", "Hidden count", T0 + "12:00:00Z", 100, 5, 0),
]
COMMENTS = [("v1", "great", 0.6), ("v1", "bad", -0.2), ("v2", "ok", 0.0), ("v3", 'x,"y"', 0.5),
            ("v3", "two\nlines", 0.1), ("v4", "awful", -0.8), ("v6", "x", 0.0), ("v7", "x", 0.0),
            ("v8", "x", 0.0), ("v9", "x", 0.0)]


@pytest.fixture(scope="module")
def case(spark):
    fetched = dt.datetime(2026, 7, 2)
    videos = spark.createDataFrame(
        [(*r[:7], fetched) for r in VIDEOS],
        "ingest_seq long, video_id string, title string, publish_time string, views long, "
        "likes long, comments_count long, fetched_at timestamp").withColumn("channel", F_lit("ch"))
    comments = spark.createDataFrame([(i, *c) for i, c in enumerate(COMMENTS)],
                                     "comment_seq long, video_id string, comment string, "
                                     "sentiment_score double")
    enriched = rollup.attach_comment_rollup(videos, comments).select(*datasets.ENRICHED_COLUMNS)
    return enriched


def F_lit(v):
    from pyspark.sql import functions as F
    return F.lit(v)


def test_stage_counts(case):
    firsts = cleaning.dedup_keep_first(case)
    complete = cleaning.drop_missing(firsts)
    cleaned = cleaning.valid_range_filter(complete)
    assert [case.count(), firsts.count(), complete.count(), cleaned.count()] == [9, 8, 6, 4]
    got = {r.video_id: r for r in cleaned.collect()}
    assert got["v1"].comments == "great | bad"
    assert got["v3"].comments == 'x,"y" | two\nlines'
    assert {k: round(v.avg_sentiment, 9) for k, v in got.items()} == {
        "v1": 0.2, "v2": 0.0, "v3": 0.3, "v4": -0.8}


def test_model_table(spark, case):
    cleaned = datasets.cleaned_dataset(case)
    stops = spark.createDataFrame([("the",)], "word string")
    model, state = model_table.model_dataset(cleaned, stops)
    assert state.tags == ["shorts", "Cat", "cat", "no_tag", "搞笑"]
    assert state.vocabulary == ["café", "cat", "dont", "feed", "funny"]
    rows = {r.video_id: r for r in model.collect()}
    assert {k: r.time_period_enc for k, r in rows.items()} == {"v1": 1, "v2": 2, "v3": 0, "v4": 3}
    assert {k: r.duration_segment_enc for k, r in rows.items()} == {"v1": 0, "v2": 0, "v3": 1, "v4": 2}
    assert {k: r.keyword_02 for k, r in rows.items()} == {"v1": 1, "v2": 1, "v3": 2, "v4": 0}
    assert {k: r.views for k, r in rows.items()} == {"v1": 0.0, "v2": 0.25, "v3": 1.0, "v4": 0.5}
    expect = {"likes": {"v1": 0.033333, "v2": 0.333333, "v3": 0.0, "v4": 1.0},
              "comments_count": {"v1": 0.038462, "v2": 0.0, "v3": 0.230769, "v4": 1.0},
              "like_rate": {"v1": 0.1, "v2": 0.5, "v3": 0.0, "v4": 1.0},
              "comment_rate": {"v1": 0.375, "v2": 0.0, "v3": 0.0, "v4": 1.0},
              "tag_num": {"v1": 1.0, "v2": 0.0, "v3": 0.5, "v4": 0.0}}
    for col, want in expect.items():
        assert {k: round(getattr(r, col), 6) for k, r in rows.items()} == want, col
    assert rows["v1"].tag_01 == 1 and rows["v1"].tag_02 == 1 and rows["v1"].tag_03 == 0
    assert rows["v2"].tag_04 == 1 and rows["v3"].tag_05 == 1
    assert rows["v1"].tag_06 is None and rows["v1"].keyword_06 is None
    named = model_table.model_dataset_named(model, state).columns
    for name in ("tag_shorts", "tag_Cat", "tag_cat__3", "tag_no_tag", "tag_搞笑", "keyword_café"):
        assert name in named
    catalog = {r.column_name: r for r in model_table.catalog(model, state).collect()}
    assert catalog["tag_03"].source_value == "cat" and catalog["tag_03"].grp == "tag"
    assert catalog["views"].min_value == 0.0 and catalog["views"].max_value == 1.0
    assert catalog["title"].min_value is None and catalog["video_id"].n_rows == 4


def test_invalid_first_copy_removes_video(spark):
    rows = [(0, "a", "t", 0, 1, 1, "x", 0.1), (1, "a", "t", 100, 1, 1, "x", 0.1)]
    df = spark.createDataFrame(rows, "ingest_seq long, video_id string, title string, views long, "
                                     "likes long, comments_count long, comments string, "
                                     "avg_sentiment double")
    assert cleaning.clean(df).count() == 0


def test_sentiment_bounds_and_nan(spark):
    rows = [(i, f"v{i}", "t", 10, 1, 1, "x", s)
            for i, s in enumerate([1.0, -1.0, 1.01, float("nan"), None, 0.0])]
    df = spark.createDataFrame(rows, "ingest_seq long, video_id string, title string, views long, "
                                     "likes long, comments_count long, comments string, "
                                     "avg_sentiment double")
    kept = sorted(r.video_id for r in cleaning.clean(df).collect())
    assert kept == ["v0", "v1", "v5"]


def test_full_refresh_equals_model_of_landed_tables(spark, sf0001):
    from shortlens import jobs
    from shortlens.operators import landing
    from shortlens.sources import tables

    got = jobs.full_refresh(spark, sf0001)
    search, stats_p, comments_p = (tables.read_table(spark, sf0001, n)
                                   for n in ("search_pages", "stats_pages", "comment_pages"))
    videos = landing.hits_with_statistics(search, stats_p)
    comments = landing.landed_comment_records(comments_p, videos)
    enriched = datasets.scored_dataset(videos, comments, tables.lexicon(spark, sf0001),
                                       tables.modifiers(spark, sf0001))
    want, _ = model_table.model_dataset(datasets.cleaned_dataset(enriched),
                                        tables.stop_words(spark, sf0001))
    assert got.columns == want.columns
    assert sorted(got.collect()) == sorted(want.collect())


def test_published_names_never_repeat():
    state = model_table.FeatureState(tags=["a__3", "A", "a", "num"], vocabulary=["x"])
    names = model_table.named_columns(state)
    assert len({n.lower() for n in names.values()} | {"tag_num"}) == len(names) + 1
