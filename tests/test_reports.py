"""Jobs on scored and cleaned videos checked against plain pandas versions
computed from the same cleaned rows, and approximate jobs against exact
answers."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest

from shortlens import jobs
from shortlens.functions import timefns as TF

DATA = "sf0.001"


@pytest.fixture(scope="module")
def data_dir():
    import os
    from .conftest import data_root
    return os.path.join(data_root(), DATA)


@pytest.fixture(scope="module")
def cleaned(spark, data_dir):
    return jobs._cleaned(spark, data_dir).toPandas()


def _period(t):
    m = re.fullmatch(TF.ISO_PATTERN[1:-2], t or "")
    if not m:
        return "晚上"
    import datetime as dt
    try:
        base = dt.datetime(*[int(m.group(i)) for i in range(1, 7)])
    except ValueError:
        return "晚上"
    z = m.group(8)
    if z and z != "Z":
        sign = -1 if z[0] == "-" else 1
        base -= sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    h = base.hour
    return "凌晨" if h <= 6 else "早上" if h <= 12 else "中午" if h <= 18 else "晚上"


def _frame(df):
    return df.toPandas()


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return a == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_time_period_performance(spark, data_dir, cleaned):
    c = cleaned.assign(period=cleaned.publish_time.map(_period), rate=cleaned.likes / cleaned.views)
    want = c.groupby("period").agg(n=("views", "size"), mv=("views", "mean"), med=("views", "median"),
                                   lr=("rate", "mean"), s=("avg_sentiment", "mean"))
    got = _frame(jobs.time_period_performance(spark, data_dir)).set_index("period")
    assert set(got.index) == set(want.index)
    for p, r in want.iterrows():
        g = got.loc[p]
        assert g.n_videos == r.n and _close(g.mean_views, r.mv) and _close(g.median_views, r.med)
        assert _close(g.mean_like_rate, r.lr) and _close(g.mean_sentiment, r.s)


def test_sentiment_band_views(spark, data_dir, cleaned):
    band = np.where(cleaned.avg_sentiment < -0.05, "negative",
                    np.where(cleaned.avg_sentiment > 0.05, "positive", "neutral"))
    want = cleaned.assign(band=band).groupby("band").agg(
        n=("views", "size"), mv=("views", "mean"), ml=("likes", "mean"), med=("views", "median"))
    got = _frame(jobs.sentiment_band_views(spark, data_dir)).set_index("band")
    for b, r in want.iterrows():
        g = got.loc[b]
        assert g.n_videos == r.n and _close(g.mean_views, r.mv)
        assert _close(g.mean_likes, r.ml) and _close(g.median_views, r.med)


def test_channel_sentiment(spark, data_dir, cleaned):
    want = cleaned.groupby("channel").agg(n=("views", "size"), s=("avg_sentiment", "mean"),
                                          mv=("views", "mean"), l=("likes", "sum"), v=("views", "sum"))
    got = _frame(jobs.channel_sentiment(spark, data_dir)).set_index("channel")
    assert len(got) == len(want)
    for ch, r in want.iterrows():
        g = got.loc[ch]
        assert g.n_videos == r.n and _close(g.mean_sentiment, r.s) and _close(g.mean_views, r.mv)
        assert _close(g.like_rate, r.l / r.v)


def test_tag_performance(spark, data_dir, cleaned):
    tags = cleaned.title.map(lambda t: re.findall(r"#([^\W]+)", t) or ["no_tag"])
    counts = pd.Series([t for ts in tags for t in ts]).value_counts()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = _frame(jobs.tag_performance(spark, data_dir)).set_index("tag")
    assert list(got.sort_values("rank").index) == [t for t, _ in top]
    for tag, _ in top:
        rows = cleaned[tags.map(lambda ts, tag=tag: tag in ts)]
        g = got.loc[tag]
        assert g.n_videos == len(rows) and _close(g.mean_views, rows.views.mean())
        assert _close(g.mean_like_rate, (rows.likes / rows.views).mean())
        assert _close(g.mean_sentiment, rows.avg_sentiment.mean())


def test_sentiment_distribution(spark, data_dir):
    scored = jobs.score_comments(spark, data_dir).toPandas()
    k = (scored.sentiment_score * 10000).round().astype(int)
    bins = np.where(k >= 10000, 19, (k + 10000) // 1000)
    want = pd.Series(bins).value_counts()
    got = _frame(jobs.sentiment_distribution(spark, data_dir)).set_index("bin")
    assert dict(got.n) == dict(want)
    assert got.share.sum() == pytest.approx(1.0)
    assert all(got.lower == [-1 + 0.1 * b for b in got.index])


def test_describe_and_approx(spark, data_dir, cleaned):
    c = cleaned.assign(like_rate=cleaned.likes / cleaned.views,
                       comment_rate=cleaned.comments_count / cleaned.views)
    exact = _frame(jobs.describe_core_variables(spark, data_dir)).set_index("variable")
    approx = _frame(jobs.approx_describe(spark, data_dir)).set_index("variable")
    for v in exact.index:
        x = c[v].astype(float)
        e = exact.loc[v]
        assert e.n == len(x) and _close(e["mean"], x.mean()) and _close(e.sd, x.std(ddof=1))
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _close(e[name], x.quantile(q))
            srt = np.sort(x.values)
            lo = np.searchsorted(srt, approx.loc[v][name], side="left")
            hi = np.searchsorted(srt, approx.loc[v][name], side="right")
            assert lo - 0.01 * len(x) - 1 <= q * len(x) <= hi + 0.01 * len(x) + 1


def test_data_check(spark, data_dir, cleaned):
    got = _frame(jobs.data_check(spark, data_dir)).set_index("column_name")
    for col in cleaned.columns:
        s = cleaned[col]
        assert got.loc[col].n_rows == len(s)
        assert got.loc[col].n_null == s.isna().sum()
        assert got.loc[col].n_distinct == s.dropna().nunique()


def test_csv_handoff_loses_nothing(spark, data_dir):
    cleaned = jobs.cleaned_dataset(spark, data_dir).toPandas()
    back = jobs.csv_handoff(spark, data_dir).toPandas().sort_values("video_id").reset_index(drop=True)
    base = cleaned.sort_values("video_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(back, base, check_exact=True)


def test_keyword_view_lift(spark, data_dir):
    got = _frame(jobs.keyword_view_lift(spark, data_dir))
    assert len(got) == 15
    assert all(got.n_with >= 1)
    assert np.allclose(got.lift, got.mean_with / got.mean_without)


def test_cleaning_steps(spark, data_dir):
    enriched = jobs._enriched(spark, data_dir).toPandas()
    dm = _frame(jobs.drop_missing(spark, data_dir))
    want = enriched.dropna(subset=["title", "views", "comments", "avg_sentiment"])
    assert sorted(dm.ingest_seq) == sorted(want.ingest_seq)
    vr = _frame(jobs.valid_range_filter(spark, data_dir))
    e = enriched
    mask = (e.views > 0) & (e.likes >= 0) & (e.comments_count > 0) & e.avg_sentiment.between(-1, 1)
    assert sorted(vr.ingest_seq) == sorted(e[mask].ingest_seq)
    ku = _frame(jobs.keyed_update(spark, data_dir)).set_index("ingest_seq")
    firsts = e.sort_values("ingest_seq").drop_duplicates("video_id").set_index("ingest_seq")
    assert len(ku) == len(e)
    for seq, r in ku.iterrows():
        if seq in firsts.index:
            assert r.comments == firsts.loc[seq].comments or (r.comments is None and
                                                              firsts.loc[seq].comments is None)
        else:
            assert r.comments is None and (r.avg_sentiment is None or math.isnan(r.avg_sentiment))


def test_approximate_counts_within_bounds(spark, data_dir):
    from shortlens.sources import tables
    v = tables.videos(spark, data_dir).toPandas()
    c = tables.video_comments(spark, data_dir).toPandas()
    exact = {"videos": v.video_id.nunique(), "channels": v.channel.nunique(),
             "commented_videos": c.video_id.nunique(), "comment_texts": c.comment.nunique()}
    got = {r.measure: r.estimate for r in jobs.approx_distinct_counts(spark, data_dir).collect()}
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n
    tags = [t for title in v.title.dropna() for t in (re.findall(r"#([^\W]+)", title) or ["no_tag"])]
    counts = pd.Series(tags).value_counts()
    total = len(tags)
    top = {r.tag: r.n_est for r in jobs.approx_top_tags(spark, data_dir).collect()}
    for tag, n in counts.items():
        if n >= 0.01 * total:
            assert tag in top and abs(top[tag] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert tag not in top
    q = _frame(jobs.approx_like_rate_quantiles(spark, data_dir)).set_index("period")
    firsts = v.sort_values("ingest_seq").drop_duplicates("video_id")
    firsts = firsts[firsts.views > 0].assign(period=lambda d: d.publish_time.map(_period),
                                              rate=lambda d: d.likes / d.views)
    for p, grp in firsts.groupby("period"):
        srt = np.sort(grp.rate.values)
        assert q.loc[p].n == len(grp)
        for col, frac in (("p50", 0.5), ("p90", 0.9)):
            lo = np.searchsorted(srt, q.loc[p][col], side="left")
            hi = np.searchsorted(srt, q.loc[p][col], side="right")
            assert lo - 0.01 * len(grp) - 1 <= frac * len(grp) <= hi + 0.01 * len(grp) + 1


def test_hot_video_comment_share(spark, data_dir):
    from collections import Counter

    counts = Counter(r["video_id"] for r in spark.read.parquet(f"{data_dir}/video_comments.parquet").collect())
    total, running = sum(counts.values()), 0
    rows = sorted(jobs.hot_video_comment_share(spark, data_dir).collect(), key=lambda r: r["rank"])
    order = sorted(counts, key=lambda v: (-counts[v], v))
    assert [r["video_id"] for r in rows] == order
    for i, r in enumerate(rows):
        n = counts[r["video_id"]]
        running += n
        assert r["rank"] == i + 1 and r["n_comments"] == n
        assert _close(r["share"], n / total) and _close(r["cum_share"], running / total)
        assert _close(r["kept_share"], sum(min(n, m) for m in counts.values()) / total)


def test_period_segments_and_comment_lengths_cover_all_videos(spark, data_dir, cleaned):
    import pandas as pd

    matrix = _frame(jobs.period_segment_matrix(spark, data_dir))
    segments = _frame(jobs.segment_distribution(spark, data_dir)).set_index("segment")["n_videos"]
    assert matrix.groupby("segment")["n_videos"].sum().to_dict() == segments.to_dict()
    comments = spark.read.parquet(f"{data_dir}/video_comments.parquet").toPandas()
    means = comments.assign(n=comments["comment"].str.len()).groupby("video_id")["n"].mean()
    views = spark.read.parquet(f"{data_dir}/videos.parquet").toPandas().sort_values("ingest_seq").drop_duplicates(
        "video_id").set_index("video_id")["views"]
    bands = _frame(jobs.comment_length_views(spark, data_dir)).set_index("length_from")
    assert bands["n_videos"].sum() == segments.sum()
    stayed = [r["video_id"] for r in jobs.cleaned_dataset(spark, data_dir).select("video_id").collect()]
    plain = pd.DataFrame({"views": views[stayed], "band": means[stayed] // 20 * 20}).groupby("band")["views"].mean()
    assert all(_close(bands["mean_views"][b], v) for b, v in plain.items())
