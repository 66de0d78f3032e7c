"""History, upkeep and spam in the standing collections; the choice of models
and the whole study."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shortlens import jobs
from shortlens.plans import history, models, pasted, selection, upkeep
from shortlens.session import run_folder
from shortlens.sources import standing, tables

from .compare import rows_of
from .sentiment_plain import score


def _rows(df, digits=9):
    return rows_of([r.asDict() for r in df.collect()], df.columns, digits)


def test_history_is_the_same_for_batches_in_any_order(spark, sf0001):
    videos = tables.videos(spark, sf0001)
    want = _rows(history.video_versions(videos))
    assert max(r[1] for r in want) > 1
    out = run_folder(spark, "t_history")
    parts = [videos.where(F.col("ingest_seq") % 3 == i) for i in (2, 0, 1, 0)]
    for part in parts:
        merged = history.merge_history(part, out)
    assert _rows(merged) == want


def test_refreshing_twice_equals_refreshing_once(spark, sf0001):
    out = run_folder(spark, "t_upkeep")
    first = _rows(jobs.refresh_statistics(spark, sf0001, out))
    changed = {r.stage: r.n for r in standing.published(spark, out, "changed_rows").collect()}
    videos, comments = tables.videos(spark, sf0001), tables.video_comments(spark, sf0001)
    assert len(first) == videos.count() - changed["deleted_videos"]
    assert standing.published(spark, out, "video_comments").count() == comments.count() - changed["deleted_comments"]
    assert _rows(jobs.refresh_statistics(spark, sf0001, out)) == first


def test_lookups_that_failed_change_nothing(spark, sf0001):
    """The pages are made up for the test."""
    videos = tables.videos(spark, sf0001)
    stored = spark.createDataFrame([(i, v, "t", "c", "", 10, 10, 10, None) for i, v in enumerate("abcd")], videos.schema)
    pages = [(1, "a", '{"items":[{"statistics":{"viewCount":"20","likeCount":"x"}}]}'), (2, "a", '{"error":null,"items":[]}'),
             (3, "b", '{"items":[]}'), (4, "c", '{"items":[]}'), (5, "c", '{"items":[{"statistics":{}}]}'), (6, "d", '{"items":[')]
    lookups = upkeep.latest_lookups(spark.createDataFrame(pages, "page_seq long, video_id string, payload string").withColumn(
        "fetched_at", F.current_timestamp()))
    got = {r.video_id: (r.views, r.likes, r.comments_count) for r in upkeep.refreshed(stored, lookups).collect()}
    assert got == {"a": (20, 10, 0), "c": (0, 0, 0), "d": (10, 10, 10)}


def test_pasted_comments_match_a_plain_count(spark, sf0001):
    valences = {r.token: r.valence for r in tables.lexicon(spark, sf0001).collect()}
    kinds = {r.token: r.kind for r in tables.modifiers(spark, sf0001).collect()}
    rows = [(r.video_id, " ".join(r.comment.lower().split()), score(r.comment, valences, kinds))
            for r in tables.video_comments(spark, sf0001).collect()]
    under, videos = defaultdict(set), defaultdict(list)
    for video, text, _ in rows:
        under[text].add(video)
    for video, text, value in rows:
        videos[video].append((value, len(text) >= 20 and len(under[text]) > 1))
    mean = lambda xs: pytest.approx(sum(xs) / len(xs), abs=1e-9) if xs else None
    want = {v: (len(c), sum(p for _, p in c), mean([s for s, _ in c]), mean([s for s, p in c if not p]))
            for v, c in videos.items()}
    got = {r.video_id: tuple(r)[1:] for r in jobs.pasted_comments(spark, sf0001).collect()}
    assert got == want


def test_case_and_white_space_do_not_hide_pasted_comments(spark):
    """Made-up comments."""
    rows = [(1, "a", "Visit my channel for  FREE coins"), (2, "b", " visit my\tchannel for free coins\n"),
            (3, "a", "short text"), (4, "b", "short text"), (5, "c", "this one is only under c"), (6, "c", "this one is only under c"),
            (7, "c", None)]
    marked = pasted.mark_pasted(spark.createDataFrame(rows, "comment_seq long, video_id string, comment string"))
    assert {r.comment_seq for r in marked.where("pasted").collect()} == {1, 2} and marked.count() == 7


@pytest.fixture(scope="module")
def made_up_rows(spark):
    """Made-up model rows, some columns constant."""
    rng = np.random.default_rng(3)
    likes, tags, noise = rng.normal(size=400), rng.integers(0, 2, 400), rng.normal(scale=0.3, size=400)
    rows = [(f"v{i}", float(2 * likes[i] + tags[i] + noise[i]), float(likes[i]), 1.0, float(tags[i])) for i in range(400)]
    return spark.createDataFrame(rows, "video_id string, views double, likes double, keyword_01 double, tag_01 double").persist()


def test_feature_groups_match_fits_of_their_own(spark, made_up_rows):
    features = ["likes", "keyword_01", "tag_01"]
    train, test = (made_up_rows.where(models.split_label() == s) for s in ("train", "test"))

    def r2(fs):
        ols = models.fit_ols(train, fs)
        return pytest.approx(models.metrics(test.select(
            F.col("views").alias("actual"), models.predict(ols, test).alias("prediction"))).first().r2, abs=1e-9)

    got = {r.feature_group: tuple(r)[1:] for r in selection.feature_group_value(train, test, features).collect()}
    assert set(got) == {"likes", "comments", "sentiment", "time", "tags", "keywords"}
    assert got["likes"] == (r2(features), r2(["tag_01"]), r2(["likes"]))
    assert got["keywords"] == (r2(features), r2(["likes", "tag_01"]), r2([]))


def test_the_better_model_is_chosen_and_saved(spark, made_up_rows):
    features = ["likes", "keyword_01", "tag_01"]
    folder = run_folder(spark, "t_choice")
    got = {r.model: r for r in selection.choose_model(
        spark, made_up_rows, made_up_rows.limit(10), features, folder).collect()}
    assert got["linear"].chosen and not got["forest"].chosen and got["linear"].n == got["forest"].n == 400
    rows = [(int(r.h) % 5, r.views, [1.0, r.likes, r.tag_01]) for r in made_up_rows.withColumn("h", models.split_hash()).collect()]
    errors = []
    for fold in range(5):
        x, y = np.array([r[2] for r in rows if r[0] != fold]), np.array([r[1] for r in rows if r[0] != fold])
        b = np.linalg.lstsq(x, y, rcond=None)[0]
        errors += [r[1] - np.dot(r[2], b) for r in rows if r[0] == fold]
    assert got["linear"].rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))), rel=1e-9)
    assert spark.read.parquet(f"{folder}/linear_model").count() == 4
    assert spark.read.parquet(f"{folder}/predictions").count() == 10
    none = selection.choose_model(spark, made_up_rows.limit(0), made_up_rows, features, run_folder(spark, "t_none"))
    assert sorted(tuple(r) for r in none.collect()) == [("forest", 0, None, None, None, False), ("linear", 0, None, None, None, True)]


def test_the_study_gives_every_value_once(spark, sf0001):
    found = jobs.run_study(spark, sf0001)
    rows = {(r.step, r.item, r.measure): r.value for r in found.collect()}
    assert len(rows) == found.count()
    assert {k[0] for k in rows} == {"data_check", "describe_core_variables", "target_correlation", "linear_regression_views",
                                    "regression_metrics", "view_drivers"}
    assert rows["data_check", "views", "n_rows"] == rows["describe_core_variables", "views", "n"] > 0
    assert not any(measure == "rank" for _, _, measure in rows)
