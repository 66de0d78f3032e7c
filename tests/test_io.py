"""CSV hand-off and keyed appends round-trip exactly."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shortlens.operators import cleaning, rollup
from shortlens.plans import datasets
from shortlens.session import run_folder
from shortlens.sources import csv, snapshots, tables

# Made-up rows with the awkward values a hand-off must keep.
ROWS = [
    (1, "a,b", 'say "hi"', "line1\nline2", 2 ** 40, 1.0000000000000002),
    (2, "", None, "\ttab  ", -(2 ** 33), float("nan")),
    (3, "NA", "null", "None", 0, -0.0),
    (4, "nan", " edge ", "x | y 😀 中文", 7, 1e-300),
]
SCHEMA = "id long, a string, b string, c string, big long, d double"


def test_csv_round_trip(spark):
    df = spark.createDataFrame(
        [(*r, dt.datetime(2026, 7, 2, 1, 2, 3, 456789)) for r in ROWS], SCHEMA + ", ts timestamp")
    path = run_folder(spark, "test_csv") + "/out"
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, df.schema).orderBy("id").collect()
    want = df.orderBy("id").collect()
    for g, w in zip(back, want):
        for k in df.columns:
            gv, wv = g[k], w[k]
            if isinstance(wv, float) and wv != wv:
                assert gv != gv
            else:
                assert gv == wv and type(gv) is type(wv), (k, gv, wv)


def test_append_new_is_idempotent(spark):
    path = run_folder(spark, "test_append") + "/t"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    snapshots.append_new(df, path, ["k"])
    snapshots.append_new(df, path, ["k"])
    more = spark.createDataFrame([(2, "b"), (3, "c")], "k long, v string")
    out = snapshots.append_new(more, path, ["k"])
    assert sorted(r.k for r in out.collect()) == [1, 2, 3]


def test_json_export_reads_with_declared_schema(spark):
    import json

    from shortlens.sources.tables import read_json_export

    folder = run_folder(spark, "test_json")
    import os
    os.makedirs(folder, exist_ok=True)
    # Made-up exported documents: one with the store's id, one missing fields.
    docs = [{"_id": "x1", "video_id": "v1", "comment": "hi", "comment_seq": 5},
            {"video_id": "v2", "comment_seq": 6}]
    with open(f"{folder}/part-0.json", "w") as f:
        f.write("\n".join(json.dumps(d) for d in docs))
    df = read_json_export(spark, folder, "video_comments")
    assert df.columns == ["comment_seq", "video_id", "comment", "sentiment_score", "fetched_at"]
    got = sorted((r.comment_seq, r.video_id, r.comment) for r in df.collect())
    assert got == [(5, "v1", "hi"), (6, "v2", None)]


def test_payloads_must_be_one_json_object(spark):
    from pyspark.sql import functions as F

    from shortlens.sources import pages

    # Made-up payloads, most of them deliberately damaged.
    payloads = {'{"items":[]}': True, ' {"items":[]} \n': True, "": False, "{'items':[]}": False,
                '{"items":[]} x': False, '{"items":[]},{"a":1}': False, "[1]": False, '{"items":[': False,
                '{"items":[]}]': False, '{"items":[]}],[{}': False, '{"items":[]},1],[{}': False, "{} {}": False,
                '{"items":[],"items":[{"id":{"videoId":"v"},"id":{"videoId":"w"}}]}': True, '{"a":"tab\tin text"}': False,
                '{"items":[{"id":"text"},{"id":{"videoId":"v"}}]}': True}
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string").withColumn(
        "j", pages.parse_payload("payload", pages.SEARCH_PAYLOAD)).select(
        "payload", pages.is_object(F.col("j")).alias("ok"), F.transform("j.items", lambda it: it["id"]["videoId"].cast("string")).alias("videoId"))
    found = {r["payload"]: r for r in rows.collect()}
    assert {p: r["ok"] for p, r in found.items()} == payloads
    assert found['{"items":[{"id":"text"},{"id":{"videoId":"v"}}]}']["videoId"] == [None, "v"]


def test_csv_keeps_texts_that_begin_with_the_marker(spark):
    from shortlens.session import run_folder
    from shortlens.sources import csv

    texts = [None, "", csv.EMPTY_MARKER, csv.EMPTY_MARKER * 2 + "a", "a"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    path = run_folder(spark, "csv_marker")
    csv.write_csv(df, path)
    assert dict(csv.read_csv(spark, path, df.schema).collect()) == dict(enumerate(texts))


def test_only_text_ids_name_a_video(spark):
    from pyspark.sql import functions as F

    from shortlens.operators.landing import search_flatten

    # A made-up page with ids of several JSON types.
    payload = ('{"items":[{"id":{"videoId":17}},{"id":{"videoId":null}},{"id":{"channelId":"c"}},'
               '{"id":{"videoId":"17"}},{"id":{"videoId":true}},{"id":{"videoId":"v \\u00e9"}}]}')
    pages_ = spark.createDataFrame([(3, payload)], "page_seq long, payload string").withColumn(
        "fetched_at", F.current_timestamp())
    found = [(r.ingest_seq, r.position, r.video_id) for r in search_flatten(pages_).collect()]
    assert sorted(found) == [(150, 0, "17"), (151, 1, "v é")]


def test_repeated_keys_and_null_errors(spark):
    """Made-up pages: one repeats a key, one has an error member without a value."""
    from pyspark.sql import functions as F

    from shortlens.operators.landing import failed_page_split, search_flatten, stats_flatten
    from shortlens.operators.validation import validate_landed_pages

    now = F.current_timestamp()
    search = spark.createDataFrame([
        (1, '{"etag":1,"etag":2,"items":[{"id":{"videoId":"v"},"snippet":{"title":"t","title":"u"}}]}'),
        (2, '{"error":null,"items":[]}'), (2, '{"error":null,"items":[]}')], "page_seq long, payload string").withColumn("fetched_at", now)
    assert [(r.ingest_seq, r.video_id, r.title) for r in search_flatten(search).collect()] == [(50, "v", "u")]
    stats = spark.createDataFrame([(3, "v", '{"a":1,"a":2,"items":[{"statistics":{"viewCount":"7"}}]}')],
                                  "page_seq long, video_id string, payload string").withColumn("fetched_at", now)
    assert [(r.video_id, r.views, r.likes) for r in stats_flatten(stats).collect()] == [("v", 7, 0)]
    comments = spark.createDataFrame([(4, "v", 200, '{"a":1,"a":2,"items":[]}')],
                                     "page_seq long, video_id string, status int, payload string").withColumn("fetched_at", now)
    assert [r.outcome for r in failed_page_split(comments).collect()] == ["usable"]
    found = {(r.source, r.page_seq): (r.copies, r.verdict, r.n_items) for r in validate_landed_pages(search, stats, comments).collect()}
    assert found == {("search", 1): (1, "ok", 1), ("search", 2): (2, "error", 0), ("stats", 3): (1, "ok", 1), ("comment", 4): (1, "ok", 0)}


def _long_text_tables(spark):
    """Sixty stored rows of one video whose only comment holds 2 MB of
    characters made up for the test."""
    at = dt.datetime(2024, 5, 1)
    videos = spark.range(60).select(
        F.col("id").alias("ingest_seq"), *[F.lit(x).alias(c) for c, x in (
            ("video_id", "v"), ("title", "A title"), ("channel", "c"), ("publish_time", "2024-05-01T07:00:00Z"))],
        *[F.lit(x).cast("long").alias(c) for c, x in (("views", 9), ("likes", 3), ("comments_count", 1))],
        F.lit(at).alias("fetched_at"))
    comments = spark.createDataFrame([(0, "v", os.urandom(1_000_000).hex(), 0.0, at)], tables.VIDEO_COMMENTS)
    return videos, comments


def _written_a_few_at_a_time(spark, df):
    out = run_folder(spark, "t_long_texts")
    df.coalesce(1).write.parquet(out)
    (path,) = glob.glob(f"{out}/*.parquet")
    meta = pq.read_metadata(path)
    assert meta.num_rows == 60
    assert max(meta.row_group(i).total_byte_size for i in range(meta.num_row_groups)) < 40 << 20
    texts = meta.row_group(0).column(meta.schema.names.index("comments"))
    assert texts.statistics is None or not texts.statistics.has_min_max


def test_repeats_of_a_long_text_are_written_a_few_at_a_time(spark):
    _written_a_few_at_a_time(spark, rollup.attach_comment_rollup(*_long_text_tables(spark)))


def test_complete_rows_with_a_long_text_are_written_a_few_at_a_time(spark):
    enriched = rollup.attach_comment_rollup(*_long_text_tables(spark))
    _written_a_few_at_a_time(spark, cleaning.drop_missing(enriched))


def test_scored_rows_with_a_long_text_are_written_a_few_at_a_time(spark, sf0001):
    words = tables.lexicon(spark, sf0001), tables.modifiers(spark, sf0001)
    _written_a_few_at_a_time(spark, datasets.scored_dataset(*_long_text_tables(spark), *words))
