"""Fill-in-the-middle rearrangement against SQL and a plain version.

All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import duckdb

from shortlens.llm import infilling

SCHEMA = "doc_id long, text string, form string, row int, n string"


def _plain(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, keep, order = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    low, high = min(a % (len(text) + 1), b % (len(text) + 1)), max(a % (len(text) + 1), b % (len(text) + 1))
    p, m, s = text[:low], text[low:high], text[high:]
    if text == "" or any(x in text for x in ("<P>", "<S>", "<M>")) or keep % 100 >= 90:
        return "plain", text
    return ("spm", f"<S>{s}<P>{p}<M>{m}") if order % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}")


def _rows():
    rng = random.Random(3)
    texts = [None, "", "x", "<P", "<", "has <M> inside", "ends in <S", "😀é ß\n" * 40, "<P <S <M> " * 3]
    texts += ["".join(rng.choice("ab<PSM> é😀") for _ in range(rng.randint(1, 90))) for _ in range(200)]
    texts += ["long é " * 40_000, "<" * 70_000]
    rows = [(i, t, "extra", i, "extra") for i, t in enumerate(texts)]
    return [*rows, rows[7], rows[-2], (None, "no id", None, None, None), (None, "no id", None, None, None)]


def test_outputs_and_restored_texts(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = infilling.infilled_texts(docs).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(key, found)) == sorted(key((d, *_plain(d, t))) for d, t, *_ in rows)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    digests = infilling.infill_digests(docs).collect()
    assert sorted(key((r["doc_id"], r["n"], r["form"], r["output_sha256"], r["restored_sha256"])) for r in digests) == sorted(
        key((d, len(t or ""), *_plain(d, t)[:1], sha(_plain(d, t)[1]), sha(t or ""))) for d, t, *_ in rows)
    assert all((r["prefix_chars"] is None) == (r["form"] == "plain") == (r["middle_chars"] is None) for r in digests)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert infilling.infill_digests(docs).collect() == []
    assert infilling.infilled_texts(docs).collect() == []


def test_all_documents_match_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        want = con.execute(infilling.INFILL_SQL).fetchall()
        found = infilling.document_infilling(spark, folder)
        assert found.columns == [c[0] for c in con.description]
        assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
