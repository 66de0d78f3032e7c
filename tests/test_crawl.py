"""Appending to a standing crawl, forecasts of views, and words that the
lexicon lacks."""

from __future__ import annotations

import glob
import string
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shortlens import jobs
from shortlens.functions import timefns
from shortlens.operators.sentiment import lexicon_gaps
from shortlens.plans import crawl, datasets, forecast, model_table, models, refresh
from shortlens.session import run_folder
from shortlens.sources import standing, tables

from .compare import rows_of
from .sentiment_plain import score


def _rows(df, digits=9):
    return rows_of([r.asDict() for r in df.collect()], df.columns, digits)


def _stored(spark, folder):
    return [getattr(tables, n)(spark, folder) for n in ("videos", "video_comments", "lexicon", "modifiers")]


def _pages(spark, folder):
    return [getattr(tables, n)(spark, folder) for n in ("search_pages", "stats_pages", "comment_pages")]


def test_appending_the_same_pages_twice_changes_nothing(spark, sf0001):
    out = run_folder(spark, "t_append")
    first = _rows(jobs.append_crawl(spark, sf0001, out))
    assert _rows(jobs.append_crawl(spark, sf0001, out)) == first
    videos, comments, gained = crawl.append_pages(_pages(spark, sf0001), _stored(spark, sf0001), out)
    assert {r.stage: r.n for r in gained.collect()} == {"videos": 0, "video_comments": 0}
    landed = jobs.land_video_hits(spark, sf0001).count()
    assert videos.count() == tables.videos(spark, sf0001).count() + landed
    # The standing table is what counts now, not the tables it began with.
    nothing = [t.limit(0) for t in _stored(spark, sf0001)]
    again, _, _ = crawl.append_pages(_pages(spark, sf0001), nothing, out)
    assert _rows(again) == _rows(videos)


def test_without_landed_pages_the_cleaned_table_stays(spark, sf0001):
    none = tuple(p.limit(0) for p in _pages(spark, sf0001))
    grown = crawl.write_crawl(spark, none, _stored(spark, sf0001), run_folder(spark, "t_none"), run_folder(spark, "t_none"))
    assert _rows(grown) == _rows(jobs.cleaned_dataset(spark, sf0001).drop("ingest_seq"))


def test_landed_rows_come_after_stored_ones(spark, sf0001):
    """The rows are made up for the test."""
    videos, comments, lex, mods = _stored(spark, sf0001)
    def video(seq, name, title):
        return (seq, name, title, "c", "2025-01-01T00:00:00Z", 10, 1, 1, None)
    def comment(seq, name, text):
        return (seq, name, text, 0.0, None)
    stored = spark.createDataFrame([video(7, "a", "old")], videos.schema)
    landed = spark.createDataFrame([video(0, "a", "new"), video(1, "b", "other")], videos.schema)
    old = spark.createDataFrame([comment(9, "a", "second"), comment(8, "a", "first")], comments.schema)
    new = spark.createDataFrame([comment(1, "a", "fourth"), comment(0, "a", "third")], comments.schema)
    out = run_folder(spark, "t_order")
    grown, n = crawl.append_landed(landed, stored, f"{out}/v", "ingest_seq", (0, 49))
    texts, m = crawl.append_landed(new, old, f"{out}/c", "comment_seq", (0, 99))
    assert (n, m) == (2, 2)
    got = datasets.cleaned_videos(grown, texts, lex, mods).collect()
    assert [(r.video_id, r.title, r.comments) for r in got] == [
        ("a", "old", "first | second | third | fourth")]


def test_an_append_reads_only_parts_that_it_can_meet(spark):
    path = run_folder(spark, "t_parts")
    rows = lambda low, high: spark.range(low, high).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    assert standing.append_rows(rows(0, 100), path, "k") == 100
    assert standing.append_rows(rows(100, 200), path, "k", (100, 199)) == 100
    # The first part becomes unreadable, which an append behind it must not notice.
    damaged = glob.glob(f"{path}/first_key=0/last_key=99/*.parquet")
    for file in damaged:
        with open(file, "r+b") as f:
            f.write(b"made-up damage")
            f.truncate()
    assert damaged and standing.append_rows(rows(150, 260), path, "k") == 60
    assert standing.append_rows(rows(150, 260), path, "k") == 0
    assert standing.append_rows(rows(0, 0), path, "k") == 0


def test_a_refresh_replaces_all_tables_at_once(spark, sf0001, monkeypatch):
    out = run_folder(spark, "t_refresh")
    with pytest.raises(FileNotFoundError):
        standing.published(spark, out, "model")
    first = _rows(jobs.full_refresh(spark, sf0001, out))
    names = ["videos", "videos_cleaned", "model", "stage_counts"]
    before = {n: standing.published(spark, out, n).inputFiles() for n in names}
    # A run that stops half-way leaves the earlier tables in force.
    with monkeypatch.context() as m:
        m.setattr(refresh.model_table, "model_dataset", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.full_refresh(spark, sf0001, out)
    assert {n: standing.published(spark, out, n).inputFiles() for n in names} == before
    assert _rows(jobs.full_refresh(spark, sf0001, out)) == first == _rows(standing.published(spark, out, "model"))
    assert not any(set(standing.published(spark, out, n).inputFiles()) & set(before[n]) for n in names)


def test_landings_into_a_named_folder_are_idempotent(spark, sf0001):
    for job in (jobs.land_video_hits, jobs.land_comments, jobs.stream_video_rollup):
        out = run_folder(spark, "t_named")
        first = _rows(job(spark, sf0001, out))
        assert first and _rows(job(spark, sf0001, out)) == first


def test_saved_model_predicts_what_the_fitted_one_does(spark, sf0001):
    saved = jobs.save_view_model(spark, sf0001)
    model = forecast.ViewModel.load(spark, saved)
    lo, hi = model.state.extents["views"]
    prepared = model_table.prepare(jobs._cleaned(spark, sf0001), tables.stop_words(spark, sf0001))
    plain = {r.video_id: (r.actual, r.prediction) for r in model.predictions(prepared).collect()}
    tested = jobs.predict_views(spark, sf0001).collect()
    assert tested
    for r in tested:
        actual, predicted = plain[r.video_id]
        assert actual == pytest.approx(lo + r.actual * (hi - lo))
        assert predicted == pytest.approx(lo + r.prediction * (hi - lo), rel=1e-6, abs=1e-3)
    new = jobs.predict_new_videos(spark, sf0001, saved)
    assert new.count() == jobs.land_video_hits(spark, sf0001).select("video_id").distinct().count()
    assert new.where(F.col("predicted_views").isNull()).count() == 0


def test_later_videos_do_not_change_a_forecast(spark, sf0001):
    prepared = model_table.prepare(jobs._cleaned(spark, sf0001), tables.stop_words(spark, sf0001))
    early = prepared.where("publish_time < '2024-07'").persist()
    all_months = forecast.forecast_backtest(
        prepared.where("publish_time < '2024-09'").persist(), min_training_rows=5)
    few = {r.month: r for r in forecast.forecast_backtest(early, min_training_rows=5).collect()}
    more = {r.month: r for r in all_months.collect()}
    assert few and len(more) > len(few)
    for month, r in few.items():
        assert tuple(more[month])[:3] == tuple(r)[:3]
        assert more[month].rmse == pytest.approx(r.rmse, rel=1e-6)


def _next_job(spark) -> int:
    """The number that Spark gives the next job."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, group)
    spark.sparkContext.parallelize([0], 1).count()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) + 1


def test_forecasts_equal_a_fit_for_each_month_without_its_jobs(spark, sf0001):
    prepared = model_table.prepare(jobs._cleaned(spark, sf0001), tables.stop_words(spark, sf0001)).persist()
    prepared.count()
    before = _next_job(spark)
    found = {r.month: r for r in forecast.forecast_backtest(prepared, min_training_rows=50).collect()}
    assert len(found) > 3 and _next_job(spark) - before < 30
    month = F.trunc(timefns.publish_day("publish_time"), "month")
    for at in sorted(found)[::max(len(found) // 3, 1)]:
        earlier = prepared.where(month < F.lit(at))
        state = model_table.fit(earlier)
        table = model_table.transform(earlier, state)
        features = models.model_features(table)
        model = forecast.ViewModel(models.fit_ols(models.design(table, features), features), state)
        tested = model.predictions(prepared.where(month == F.lit(at))).withColumn("actual", F.col("actual").cast("double"))
        want = models.metrics(tested).first()
        got = found[at]
        # With so few rows some features nearly follow from others, which magnifies rounding.
        assert (got.n_train, got.n_test) == (earlier.count(), want.n_test)
        assert (got.r2, got.rmse, got.mae) == (
            want.r2 if want.r2 is None else pytest.approx(want.r2, rel=1e-5), pytest.approx(want.rmse, rel=1e-5), pytest.approx(want.mae, rel=1e-5))


def test_lexicon_gaps_match_a_plain_count(spark, sf0001):
    _, comments, lex, mods = _stored(spark, sf0001)
    valences = {r.token: r.valence for r in lex.collect()}
    kinds = {r.token: r.kind for r in mods.collect()}
    seen = defaultdict(lambda: [0, 0, 0.0])
    for (text,) in comments.select("comment").collect():
        stripped = [(w, w.strip(string.punctuation)) for w in text.split()]
        words = [(w if len(s) < 3 else s).lower() for w, s in stripped
                 if len(w if len(s) < 3 else s) > 1]
        value = score(text, valences, kinds)
        for w in words:
            seen[w][0] += 1
        for w in set(words):
            seen[w][1] += 1
            seen[w][2] += value
    want = {w: (n, rows, pytest.approx(total / rows, abs=1e-9))
            for w, (n, rows, total) in seen.items() if w not in valences and w not in kinds}
    got = {r.token: (r.n_occurrences, r.n_comments, r.mean_score)
           for r in lexicon_gaps(comments, lex, mods).collect()}
    assert got == want
