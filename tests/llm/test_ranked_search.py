"""Ranked lexical search against SQL and a plain version.

All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np

from shortlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id long, score string"
ITEMS = "item_id long, text string, doc_id string"


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, top):
    counts = [(d, Counter(_terms(t))) for d, t in docs if _terms(t)]
    total, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_terms(text))
    out = []
    for item, terms in wanted.items():
        scored = []
        for d, c in counts:
            m = 50 + 50 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (
                1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score:
                scored.append((-score, d is None, d or 0, d))
        out += [(item, i + 1, d, -s) for i, (s, _, _, d) in enumerate(sorted(scored)[:top])]
    return sorted(map(str, out))


def test_search_matches_plain_version(spark, monkeypatch):
    rng = random.Random(5)
    # Frequent and rare words, so that new accumulators stop early.
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 500}"
    text = lambda n: " ".join(word() for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(600)]
    docs += [(None, docs[3][1]), (3, docs[3][1]), (900, None), (901, ""), (902, "-- !!"), (903, "É é W1 w1,W2"),
             (904, text(300_000))]
    items = [(i, text(rng.randint(1, 30))) for i in range(12)]
    items += [items[0], (1, "w1 w2"), (20, None), (21, "nowhere"), (None, "w3 É")]
    frame = spark.createDataFrame([(*d, 7, "x") for d in docs], DOCS).repartition(6)
    asked = spark.createDataFrame([(*i, "x") for i in items], ITEMS)
    for pairs, postings in ((500_000, 2_000_000), (40, 500)):
        monkeypatch.setattr(ranked_search, "BLOCK_PAIRS", pairs)
        monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", postings)
        found = ranked_search.search_documents(frame, asked, top=7)
        assert sorted(str(tuple(r)) for r in found.collect()) == _plain(docs, items, 7)


def test_accumulators_stop_but_scores_stay_exact():
    rare = (np.array([1, 4]), np.array([90, 80]))
    common = (np.arange(6), np.array([5, 1, 2, 3, 4, 5]))
    found, scores = ranked_search.best_of_item([rare, common], [90, 5], n_docs=6, top=2, floor=0)
    assert dict(zip(found.tolist(), scores.tolist())) == {1: 91, 4: 84}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 1, "x")], DOCS)
    items = spark.createDataFrame([(1, "a", "x")], ITEMS)
    assert [tuple(r)[:3] for r in ranked_search.search_documents(docs, items).collect()] == [(1, 1, 1)]
    assert ranked_search.search_documents(docs, items.limit(0)).collect() == []
    assert ranked_search.search_documents(docs.limit(0), items).collect() == []


def test_all_documents_match_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        con = duckdb.connect()
        for name in ("documents", "benchmark"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        want = con.execute(ranked_search.RANKED_SEARCH_SQL).fetchall()
        found = ranked_search.benchmark_matches(spark, folder)
        assert found.columns == [c[0] for c in con.description]
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
