"""The corpus pipeline from documents to token ids.

All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from shortlens.llm import byte_bpe
from shortlens.llm.common import read_table, tokenizer_file
from shortlens.session import run_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def _folder(spark, docs, labels) -> str:
    folder = run_folder(spark, "t_corpus")
    spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in docs], DOCS).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_effect(spark):
    rng = random.Random(4)
    text = lambda n=120: " ".join(rng.choice("river stone light garden winter paper")[:9] + str(rng.randint(0, 999)) for _ in range(n))
    insult = lambda: f"you stupid worthless trash {rng.randint(0, 99)}"
    clean = [(i, text(), f"s{i % 3}") for i in range(60)]
    toxic = [(100 + i, " ".join(insult() for _ in range(20)), "s0") for i in range(40)]
    copies = [(200, clean[0][1], "s1"), (None, clean[0][1], None), (1, clean[1][1], "s1")]
    passage = text(60)
    sharing = [(300 + i, f"{text()} {passage} {text()}", "s2") for i in range(2)]
    odd = [(400, None, "s0"), (401, "", None), (402, "short", None)]
    folder = _folder(spark, clean + toxic + copies + sharing + odd,
                     [(i, 1, int(i >= 100)) for i, *_ in clean + toxic])
    docs, seen = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "t-stage")
        assert docs.columns == read_table(spark, folder, "documents").columns
        seen[name] = docs.collect()
    ids = lambda name: [r["doc_id"] for r in seen[name]]
    assert not {i for i, *_ in toxic} & set(ids("toxicity"))
    assert {i for i, *_ in clean} <= set(ids("toxicity"))
    kept = ids("near duplicates")
    assert all(kept.count(i) == 1 for i, *_ in clean) and 200 not in kept and None not in kept
    left = {r["doc_id"]: r["text"] for r in seen["repeated passages"]}
    assert all(passage[:200] not in left[i] and len(left[i]) > 1000 for i in (300, 301))
    assert all(left[i] == t for i, t, _ in clean)

    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    result = corpus_pipeline.run(spark, folder).collect()
    assert result
    for r in result:
        assert bpe.decode(np.frombuffer(r["token_ids"], "<u4").tolist()).decode() == (left[r["doc_id"]] or "")


def test_empty_tables_pass_through(spark):
    assert corpus_pipeline.run(spark, _folder(spark, [], [])).collect() == []
