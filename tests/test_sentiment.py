"""Sentiment scoring: hand-worked cases, a plain-Python check over whole
tables, and the join path for large word tables."""

from __future__ import annotations

import os

import pytest

from shortlens.operators.sentiment import score_comments
from shortlens.sources import tables

from .conftest import data_root
from .sentiment_plain import score

# A made-up lexicon and modifier list for the hand-worked cases.
LEX = {"good": 2.0, "great": 3.0, "bad": -2.0}
MODS = {"very": "booster", "slightly": "dampener", "not": "negator", "but": "contrast"}

CASES = [
    ("good", 0.4588), ("very good", 0.5095), ("slightly good", 0.4033),
    ("not good", -0.3570), ("GOOD video", 0.5766), ("good!!", 0.5550),
    ("good !!!!!!", 0.6331), ("good??", 0.5204), ("good but bad", -0.4588),
    ("plain video!", 0.0), ("", 0.0), ("   ", 0.0),
]


def _frames(spark, texts):
    comments = spark.createDataFrame([(i, "v", t) for i, t in enumerate(texts)],
                                     "comment_seq long, video_id string, comment string")
    lex = spark.createDataFrame(list(LEX.items()), "token string, valence double")
    mods = spark.createDataFrame(list(MODS.items()), "token string, kind string")
    return comments, lex, mods


@pytest.mark.parametrize("bound", [100_000, 0])
def test_hand_worked_cases(spark, bound):
    comments, lex, mods = _frames(spark, [t for t, _ in CASES])
    got = {r.comment_seq: r.sentiment_score for r in
           score_comments(comments, lex, mods, max_lookup_words=bound).collect()}
    for i, (text, want) in enumerate(CASES):
        assert got[i] == pytest.approx(want, abs=1e-9), text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_plain_python(spark, scale):
    d = os.path.join(data_root(), scale)
    lex = tables.lexicon(spark, d)
    mods = tables.modifiers(spark, d)
    lexd = {r.token: r.valence for r in lex.collect()}
    modd = {r.token: r.kind for r in mods.collect()}
    scored = score_comments(tables.video_comments(spark, d), lex, mods).collect()
    bad = [(r.comment, r.sentiment_score, score(r.comment, lexd, modd))
           for r in scored if abs(r.sentiment_score - score(r.comment, lexd, modd)) > 1e-9]
    assert not bad, bad[:5]
    assert all(-1 <= r.sentiment_score <= 1 for r in scored)


def test_scoring_shuffles_no_comments(spark, sf0001):
    scored = score_comments(tables.video_comments(spark, sf0001), tables.lexicon(spark, sf0001),
                            tables.modifiers(spark, sf0001))
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()


def test_scoring_twice_changes_nothing(spark, sf0001):
    lex = tables.lexicon(spark, sf0001)
    mods = tables.modifiers(spark, sf0001)
    once = score_comments(tables.video_comments(spark, sf0001), lex, mods)
    twice = score_comments(once, lex, mods)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_rollup_does_not_depend_on_its_blocks(spark, sf001):
    from shortlens.operators import rollup

    comments = tables.video_comments(spark, sf001)
    assert comments.groupBy("video_id").count().where("count >= 500").count()   # a hot video
    split = {r.video_id: r for r in rollup.comment_rollup(comments, block=300).collect()}
    plain = {r.video_id: r for r in rollup.comment_rollup(comments, block=10 ** 12).collect()}
    assert split.keys() == plain.keys()
    for k, r in plain.items():
        s = split[k]
        assert (s.comments, s.n_comments, s.n_scored) == (r.comments, r.n_comments, r.n_scored)
        assert (s.avg_sentiment is None) == (r.avg_sentiment is None)
        if r.avg_sentiment is not None:
            assert s.avg_sentiment == pytest.approx(r.avg_sentiment, abs=1e-12)
