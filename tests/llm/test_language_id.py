"""Language identification: held-out accuracy, and its window arithmetic
against plain loops.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shortlens.llm import language_id
from shortlens.llm.common import read_table

SCHEMA = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["ba", "lo", "mi"], "bb": ["čk", "řa", "st"], "cc": ["ing", "th", "ou"]}


def _rows(n: int, seed: int):
    rng = random.Random(seed)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))
    return [(i, " ".join(word(lang) for _ in range(rng.randint(3, 400))), lang, "x")
            for i, lang in enumerate(rng.choice(list(SYLLABLES)) for _ in range(n))]


def test_windows_cover_every_place_once():
    texts = [b"", b"abc", bytes(range(97, 123)) * 40, b"x" * 256, b"y" * 257]
    windows, owner, sizes = language_id.text_windows(texts)
    for i, text in enumerate(texts):
        pairs = {bytes(w[j:j + language_id.WIDEST]) for w in windows[owner == i] for j in range(253) if w[j + 3]}
        assert pairs == {text[j:j + 4] for j in range(len(text) - 3)}
        assert sizes[owner == i].sum() >= len(text) - language_id.WIDEST + 1


def test_strongest_matches_equal_a_plain_convolution():
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 256, (5, language_id.WINDOW)).astype(np.uint8)
    net = language_id.ByteNetwork([], rng.normal(size=(256, 8)).astype(np.float32),
                                  rng.normal(size=(32, 6)).astype(np.float32), None, None, None)
    best, where = net.matches(windows, places=True)
    for i, window in enumerate(windows):
        rows = np.array([net.embedding[window[j:j + 4]].ravel() for j in range(language_id.WINDOW - 3)])
        assert np.allclose(best[i], (rows @ net.filters).max(axis=0), atol=1e-4)
        assert (where[i] == (rows @ net.filters).argmax(axis=0)).all()
    assert np.allclose(net.matches(windows)[0], best)


def test_unseen_texts_and_odd_rows(spark):
    docs = spark.createDataFrame(_rows(300, 1), SCHEMA)
    network = language_id.fit_languages(docs)
    unseen = _rows(200, 2)
    long = (900, unseen[0][1] * 3_000, unseen[0][2], None)
    odd = [(901, None, None, None), (902, "12 % \n", "aa", None), (903, "", "bb", None), (None, "lomi balo mi lo ba mi", "aa", "x")]
    found = language_id.identify_languages(
        spark.createDataFrame([*unseen, unseen[5], long, *odd], SCHEMA).repartition(3), network).collect()
    want = {d: lang for d, _, lang, _ in [*unseen, long, odd[3]]}
    assert len(found) == len(unseen) + 6
    judged = [r["lang_pred"] == want[r["doc_id"]] for r in found if r["doc_id"] in want]
    assert sum(judged) >= 0.97 * len(judged)
    assert {(r["doc_id"], r["lang_pred"], r["score"]) for r in found if r["doc_id"] in (901, 902, 903)} == {
        (i, "und", 0.0) for i in (901, 902, 903)}
    assert all(0 <= r["score"] <= 1 for r in found)


def test_parts_of_a_long_text_make_the_same_windows():
    text = " ".join(t for _, t, _, _ in _rows(40, 3)).encode()
    of = lambda size: [(len(w), s.sum()) for n, g in language_id._bounded([0], [text], size)
                       for w, _, s in [language_id.text_windows(g)]]
    assert sum(n for n, _ in of(1 << 12)) == sum(n for n, _ in of(1 << 30))
    assert sum(s for _, s in of(1 << 12)) == sum(s for _, s in of(1 << 30))


def test_without_labelled_texts_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], SCHEMA)
    assert language_id.fit_languages(docs) is None
    assert [tuple(r) for r in language_id.identify_languages(docs, None).collect()] == [(1, "und", 0.0)]
    assert language_id.identify_languages(docs.limit(0), None).collect() == []


def test_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001).join(
        read_table(spark, sf001, "documents").select("doc_id", "lang", "text"), "doc_id").where("held_out")
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 100 and right >= 0.97 * n
