"""Streaming jobs over tables split into several files: the final tables
equal the batch results, across micro-batches and after a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shortlens import jobs
from shortlens.operators import landing, rollup
from shortlens.operators.sentiment import score_comments
from shortlens.plans import reports
from shortlens.session import run_folder
from shortlens.sources import tables
from shortlens.streaming import jobs as streams
from shortlens.streaming import landing as stream_landing
from shortlens.streaming import tables as versions

from .compare import rows_of

PAGES = ("search_pages", "stats_pages", "comment_pages")


def _split(src_dir: str, dst_dir: str, name: str, parts: int, upto: int | None = None) -> None:
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        pq.write_table(table.slice(i * step, step), os.path.join(dst_dir, f"{name}-{i:03d}.parquet"))


def _same(a, b, columns):
    assert rows_of([r.asDict() for r in a.collect()], columns, 9) == \
        rows_of([r.asDict() for r in b.collect()], columns, 9)


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    """Every file is a micro-batch of its own, however small."""
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)


@pytest.fixture(scope="module")
def chunked(spark, sf0001):
    folder = run_folder(spark, "chunked_input")
    os.makedirs(folder, exist_ok=True)
    for name in PAGES + ("videos", "video_comments"):
        _split(sf0001, folder, name, 3)
    return folder


def _globs():
    return {n: f"{n}-*.parquet" for n in PAGES}


def test_dedup_pages_across_batches(spark, chunked, sf0001):
    out = run_folder(spark, "t_dedup")
    got = streams.dedup_pages(spark, chunked, out, _globs())
    want = jobs.stream_dedup_pages(spark, sf0001)
    _same(got, want, ["source", "page_seq", "payload"])


def test_land_comments_stream_with_restart(spark, chunked, sf0001):
    out = run_folder(spark, "t_land")
    partial = run_folder(spark, "t_land_in")
    os.makedirs(partial, exist_ok=True)
    for name in PAGES:
        _split(sf0001, partial, name, 3, upto=2)
    streams.land_comments(spark, partial, out, _globs())
    for name in PAGES:           # the last third arrives after a stop
        _split(sf0001, partial, name, 3)
    got = streams.land_comments(spark, partial, out, _globs())
    search, stats_p, comments_p = (tables.read_table(spark, sf0001, n) for n in PAGES)
    videos = landing.hits_with_statistics(search, stats_p)
    want = landing.landed_comment_records(comments_p, videos)
    _same(got, want, ["comment_seq", "video_id", "comment", "sentiment_score"])
    assert got.count() == got.select("comment_seq").distinct().count()


def test_resume_after_stop_matches_batch(spark, sf0001):
    folder = run_folder(spark, "t_resume")
    pages = [tables.read_table(spark, sf0001, n) for n in PAGES]
    args = (spark, *pages, f"{folder}/state", f"{folder}/out", 7)
    stream_landing.land_in_batches(*args, max_batches=3)
    got = stream_landing.land_in_batches(*args)
    videos = landing.hits_with_statistics(pages[0], pages[1])
    want = landing.landed_comment_records(pages[2], videos)
    _same(got, want, ["comment_seq", "video_id", "comment"])


def test_video_upsert_in_any_batch_order(spark, chunked, sf0001):
    out = run_folder(spark, "t_upsert")
    got = streams.video_upsert(spark, chunked, out, "videos-*.parquet")
    want = reports.upsert_video_snapshot(tables.videos(spark, sf0001))
    cols = ["video_id", "ingest_seq", "hits", "first_ingest_seq", "views"]
    _same(got, want, cols)
    again = streams.video_upsert(spark, chunked, out, "videos-*.parquet")
    _same(again, want, cols)


def test_rollup_and_trends_equal_batch(spark, chunked, sf0001):
    lex, mods = tables.lexicon(spark, sf0001), tables.modifiers(spark, sf0001)
    got = streams.video_rollup(spark, chunked, lex, mods, run_folder(spark, "t_roll"),
                               "video_comments-*.parquet")
    scored = score_comments(tables.video_comments(spark, sf0001), lex, mods)
    want = rollup.comment_rollup(scored).select("video_id", "n_comments", "avg_sentiment")
    _same(got, want, ["video_id", "n_comments", "avg_sentiment"])
    out = run_folder(spark, "t_scored")
    first = streams.scored_comments(spark, chunked, lex, mods, out, "video_comments-*.parquet")
    again = streams.scored_comments(spark, chunked, lex, mods, out, "video_comments-*.parquet")
    _same(again, scored.select(*first.columns), first.columns)
    got = streams.tag_trends(spark, chunked, run_folder(spark, "t_trend"), "search_pages-*.parquet")
    _same(got, jobs.stream_tag_trends(spark, sf0001), ["day", "tag", "n"])
    got = streams.landing_hourly(spark, chunked, run_folder(spark, "t_hour"), _globs())
    _same(got, jobs.stream_landing_hourly(spark, sf0001), ["source", "window_start", "verdict", "n_pages"])


def test_small_files_share_a_batch(spark, chunked, monkeypatch):
    counts = []
    for size in (1, 1 << 30):
        monkeypatch.setattr(streams, "BATCH_BYTES", size)
        out = run_folder(spark, "t_batches")
        streams.video_upsert(spark, chunked, out, "videos-*.parquet")
        counts.append(len(versions.committed_versions(spark, f"{out}/current")))
    assert counts == [3, 1]


def test_resumed_batches_grow_with_what_has_landed(spark, sf0001):
    folder = run_folder(spark, "t_growth")
    pages = [tables.read_table(spark, sf0001, n) for n in PAGES]
    last = max(p.agg({"page_seq": "max"}).first()[0] for p in pages)
    stream_landing.land_in_batches(spark, *pages, f"{folder}/state", f"{folder}/out", 4)
    batches = len(versions.committed_versions(spark, f"{folder}/state"))
    assert 4 * 2 ** (batches - 2) <= last < 4 * 2 ** (batches - 1)


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001):
    """The page and stored tables, each a folder of part files."""
    folder = run_folder(spark, "folder_tables")
    for name in PAGES + ("videos", "video_comments", "lexicon", "modifiers", "stop_words"):
        os.makedirs(f"{folder}/{name}.parquet")
        _split(sf0001, f"{folder}/{name}.parquet", name, 3)
    return folder


@pytest.mark.parametrize("job", ["stream_dedup_pages", "stream_video_upsert", "stream_tag_trends",
                                 "stream_land_comments", "stream_landing_hourly"])
def test_streams_read_tables_stored_as_folders(spark, sf0001, folder_tables, job):
    whole, parts = (getattr(jobs, job)(spark, d) for d in (sf0001, folder_tables))
    assert whole.count() > 0
    _same(parts, whole, whole.columns)


def _stop_commit(monkeypatch, tables_module):
    """Let the next commit write its parts and fail before its marker."""
    original = tables_module._fs

    def failing(spark, path):
        if "/v0" in path or "/batch-" in path:
            raise RuntimeError("stopped before the commit marker")
        return original(spark, path)

    monkeypatch.setattr(tables_module, "_fs", failing)


def test_a_stopped_commit_is_repeated_in_full(spark, sf0001, monkeypatch):
    from shortlens.streaming import upserts

    totals = run_folder(spark, "stopped_totals")
    batch = spark.createDataFrame([("a", 6, 1.5, 3)], streams.ROLLUP)
    hits = run_folder(spark, "stopped_hits")
    videos = spark.read.parquet(f"{sf0001}/videos.parquet")
    with monkeypatch.context() as stopped:
        _stop_commit(stopped, versions)
        with pytest.raises(RuntimeError):
            versions.add_batch(spark, totals, batch, 0)
        with pytest.raises(RuntimeError):
            upserts.merge_batch(spark, videos, hits)
    for _ in range(2):  # the replay, and the same batch once more
        versions.add_batch(spark, totals, batch, 0)
        state = upserts.merge_batch(spark, videos, hits)
        assert versions.totals(spark, totals, ["video_id"], streams.ROLLUP).first()["n_comments"] == 6
        assert state.agg({"hits": "sum"}).first()[0] == videos.count()
