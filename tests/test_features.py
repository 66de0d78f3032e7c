"""Row features: time parsing, hashtags, cleaned titles and tokens."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shortlens.functions import rates as R
from shortlens.functions import text as X
from shortlens.functions import timefns as TF
from shortlens.operators import features as FE

# Made-up publish times and titles for the test.
TIMES = [
    ("2024-03-01T00:00:00Z", 0, "凌晨"), ("2024-03-01T12:30:00Z", 12, "早上"),
    ("2024-03-01T18:59:59Z", 18, "中午"), ("2024-03-01T23:30:00Z", 23, "晚上"),
    ("2024-03-01T06:59:59.123Z", 6, "凌晨"), ("2024-03-01T07:00:00+08:00", 23, "晚上"),
    ("2024-03-01T20:00:00-05:30", 1, "凌晨"), ("2024-03-01T13:00:00", 13, "中午"),
    ("2024-03-01T13:00:00+00:00", 13, "中午"), ("", None, "晚上"), ("unknown", None, "晚上"),
    ("2025-13-45T25:61:00Z", None, "晚上"), ("0000-00-00T00:00:00Z", None, "晚上"),
    ("2024-02-30T10:00:00Z", None, "晚上"), ("2024-02-29T10:00:60Z", None, "晚上"),
    (None, None, "晚上"),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai"])
def test_publish_hour_is_utc_whatever_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in TIMES], "publish_time string")
        got = df.select(TF.publish_hour("publish_time").alias("h"),
                        TF.time_period(TF.publish_hour("publish_time")).alias("p")).collect()
        assert [(r.h, r.p) for r in got] == [(h, p) for _, h, p in TIMES]
        day = spark.createDataFrame([("2024-03-01T20:00:00-05:30",)], "t string").select(
            TF.publish_day("t").alias("d")).first().d
        assert str(day) == "2024-03-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


TITLES = [
    ("Funny cat! #shorts #Cat #shorts", ["shorts", "Cat", "shorts"], "funny cat"),
    ("Don't feed the cat", ["no_tag"], "dont feed the cat"),
    ("it&#39;s #fun", ["39", "fun"], "its"),
    ("NA", ["no_tag"], "na"),
    ("#shorts", ["shorts"], ""),
    ("  ΟΔΟΣ  x_y  ", ["no_tag"], "οδος  x_y"),
    ("a##b #c#d", ["b", "c", "d"], "a"),
]


def test_tags_and_clean_titles(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "title string")
    got = df.select(X.hashtags("title").alias("tags"), X.clean_title("title").alias("c")).collect()
    assert [(r.tags, r.c) for r in got] == [(tags, c) for _, tags, c in TITLES]


def test_tokens_keep_repeats_and_drop_stop_words_on_both_paths(spark):
    videos = spark.createDataFrame([(0, "v", "Café cat cat the a 猫咪 x"), (1, "w", None)],
                                   "ingest_seq long, video_id string, title string")
    stops = spark.createDataFrame([("the",), ("cat",)], "word string")
    fast = FE.with_tokens(videos, stops).orderBy("ingest_seq").collect()
    slow = FE.with_tokens(videos, stops, bound=0).orderBy("ingest_seq").collect()
    assert fast[0].tokens == ["café", "猫咪"] == slow[0].tokens
    assert fast[1].tokens is None and slow[1].tokens is None


def test_segment_bounds(spark):
    df = spark.createDataFrame([(1, 200), (2, 200), (10, 200), (11, 200), (0, 5)], "likes long, views long")
    got = df.select(R.like_rate_segment(R.like_rate()).alias("s")).collect()
    assert [r.s for r in got] == [R.SHORT, R.MEDIUM, R.MEDIUM, R.LONG, R.SHORT]


def test_zero_views_give_null_rates(spark):
    df = spark.createDataFrame([(1, 0, 2)], "likes long, views long, comments_count long")
    r = df.select(R.like_rate().alias("a"), R.comment_rate().alias("b")).first()
    assert r.a is None and r.b is None
    assert df.select(F.lit(1)).count() == 1
