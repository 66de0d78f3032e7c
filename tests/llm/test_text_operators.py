"""Corpus operators against plain versions of what they compute.

All texts are made up for the tests, some of them deliberately odd."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shortlens.llm import (
    byte_bpe, licence_scan, markov_score, quality_rules, repeated_text, simhash, source_mixing,
    token_records, toxicity,
)
from shortlens.llm.common import tokenizer_file
from shortlens.session import run_folder

SCHEMA = "doc_id long, text string, source string, size string, row int"


def _texts() -> list:
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeéß gh") for _ in range(rng.randint(1, 9)))
    passage = " ".join(word() for _ in range(90))
    long = " ".join(word() for _ in range(30_000))
    return [None, "", " \t\n ", "one", "The the THE the the the.", passage, passage, passage + " end",
            "start " + passage[40:300], passage[:199], "x" * 3000, "ab " * 500, long,
            "don't stop, it's 3.5% **bold** <b>\n\nsame line\nsame line\nsame line", "Ωmega  wide space İstanbul"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with repeated rows, a row without an id, and extra columns
    named like columns that the operators make."""
    rows = [(i, t, [None, "a", "b"][i % 3], "extra", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "no id here", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _pairs(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_token_records_hold_what_the_tokenizer_gives(spark, docs, empty):
    from tokenizers import Tokenizer

    data = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_str(data.decode())
    read = lambda df: token_records.read_token_records(
        token_records.write_token_records(df, run_folder(spark, "records"), data, end_id=2)).collect()
    ids = {(d, t): whole.encode(t or "", add_special_tokens=False).ids + [2] for d, t in _pairs(docs)}
    found = sorted(read(docs), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((d for d, _ in _pairs(docs)), key=lambda d: (d is not None, d))
    assert Counter((r["doc_id"], r["token_ids"]) for r in found) == Counter(
        (d, np.array(ids[d, t], "<u4").tobytes()) for d, t in _pairs(docs))
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)]).tolist()[:-1]
    assert read(empty) == []
    framed = token_records.frame(b"ids")
    assert token_records.unframe(framed) == b"ids"
    for i in range(len(framed)):
        with pytest.raises(ValueError):
            token_records.unframe(framed[:i] + bytes([framed[i] ^ 1]) + framed[i + 1:])


def test_byte_bpe_round_trip_and_long_texts(docs, empty):
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).collect()
    assert Counter((r["doc_id"], r["decoded"]) for r in found) == Counter(
        (d, (t or "").encode()) for d, t in _pairs(docs))
    for text in (_texts()[12], "a b" + " " * 9000 + "\n c", "x" * 150_000 + " y z" * 40_000):
        assert bpe.encode(text) == bpe._encoding.encode_ordinary(text)
    assert bpe.decode(bpe.encode(" " * 1_000_000)) == b" " * 1_000_000
    assert byte_bpe.encode_texts(empty, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0


def test_quality_counts_match_plain_counts(docs, empty):
    def plain(text):
        words = _words(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if _words(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered))

    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = quality_rules.judge_quality(docs).collect()
    assert Counter((r["doc_id"], *(r[c] for c in columns)) for r in found) == Counter(
        (d, *plain(t)) for d, t in _pairs(docs))
    assert all(r["base_failed"] for r in found if r["n_words"] < 50)
    assert not any(r["kept"] for r in found if r["base_failed"])
    assert quality_rules.judge_quality(empty).count() == 0


def test_simhash_groups_match_brute_force(spark, docs, empty):
    def plain(text):
        words = _words(_lower(text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.near_duplicates(docs).collect()
    prints = {d: plain(t) for d, t in _pairs(docs)}
    assert all(int(r["fingerprint"], 16) == prints[r["doc_id"]] for r in found)
    group = {d: d for d in prints if d is not None}
    for _ in group:  # spread the smallest id along the links
        for a in group:
            group[a] = min(group[b] for b in group if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r["doc_id"]: r["component_id"] for r in found} == group | {None: None}
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter({*group.values(), None})
    assert simhash.near_duplicates(empty).count() == simhash.one_per_group(empty).count() == 0


def test_one_row_of_each_group_stays_and_keeps_its_text(spark):
    """Made-up texts, delivered twice, without an id, or under a used id."""
    rng = random.Random(3)
    first, second, third, fourth = (" ".join(str(rng.getrandbits(40)) for _ in range(200)) for _ in range(4))
    rows = [(1, first), (1, first), (None, first), (2, second), (2, first + " end"), (None, third), (None, third),
            (5, fourth), (4, fourth)]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    found = repeated_text.replace_repeats(kept).collect()
    assert Counter(map(tuple, found)) == Counter([(1, first), (2, second), (None, third), (4, fourth)])


def test_crowded_fingerprint_keys_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 20)
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(200)}
    for value in list(values)[:40]:  # chains of values three bits apart
        for _ in range(10):
            values.add(value := value ^ sum(1 << b for b in rng.sample(range(64), 3)))
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")

    def groups(links):
        label = list(range(len(values)))
        root = lambda i: i if label[i] == i else root(label[i])
        for a, b in links:
            low, high = sorted((root(a), root(b)))
            label[high] = low
        return [root(i) for i in range(len(values))]

    near = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 4]
    links = simhash.close_links(nodes, 4).collect()
    assert groups(links) == groups(near)
    assert all((values[a] ^ values[b]).bit_count() <= 4 for a, b in links)


def test_repeated_bytes_match_brute_force(docs, empty, monkeypatch):
    monkeypatch.setattr(repeated_text, "TILE", 3)

    def plain(texts):
        seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
        for t in texts:
            gone = np.zeros(len(t), bool)
            for i in range(len(t) - 199):
                if seen[t[i:i + 200]] > 1:
                    gone[i:i + 200] = True
            spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
            yield len(t), int(gone.sum()), spans, bytes(np.frombuffer(t, np.uint8)[~gone])

    pairs = _pairs(docs)
    found = repeated_text.remove_repeats(docs).collect()
    assert Counter(tuple(r) for r in found) == Counter(
        (d, *x) for (d, _), x in zip(pairs, plain([(t or "").encode() for _, t in pairs])))
    cut = repeated_text.replace_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert repeated_text.remove_repeats(empty).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    rng = random.Random(5)
    sources = ["a"] * 600 + ["b"] * 200 + [None] * 150 + ["c"] * 50
    rows = [(i, "w " * rng.randint(0, 40), s, None, None) for i, s in enumerate(sources)]
    table = spark.createDataFrame(rows, SCHEMA)
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(text.split())
    weight = dict(zip(["a", "b", "c", None], (3, 1, 2, 3)))
    target, budget = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while budget > 1e-6:  # share, cut at the limit, share the rest again
        open_ = [s for s in sizes if target[s] < 2 * sizes[s]]
        part = budget / sum(weight[s] for s in open_)
        budget = 0.0
        for s in open_:
            target[s] += part * weight[s]
            budget += max(0.0, target[s] - 2 * sizes[s])
            target[s] = min(target[s], 2 * sizes[s])
    found = source_mixing.mixed_sizes(table).collect()
    taken = Counter()
    for r in found:
        source = sources[r["doc_id"]]
        taken[source] += r["taken"]
        assert r["source_size"] == sizes[source] and r["taken"] in (0, r["size"], 2 * r["size"])
        assert math.isclose(r["target"], target[source], rel_tol=1e-9)
    assert all(abs(taken[s] - target[s]) <= 40 for s in sizes)
    assert sorted(found) == sorted(source_mixing.mixed_sizes(table.repartition(7)).collect())
    assert source_mixing.mixed_sizes(docs).count() == docs.count()
    assert source_mixing.mix_documents(docs).columns == docs.columns
    assert source_mixing.mixed_sizes(empty).count() == 0


def test_markov_scores(spark, docs, empty):
    tokens = lambda t: [w.encode() for w in _words(_lower(t))] + [b""]
    rows = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False)))
    learned = Counter(w for r in rows.collect() if not r["held_out"] for w in tokens(r["text"]))
    total, distinct = sum(learned.values()), len(learned)
    found = markov_score.score_texts(rows).collect()
    plain = Counter((d, len(tokens(t)), sum(learned[w] > 0 for w in tokens(t)), round(sum(
        math.log10((learned[w] + 1) / (total + distinct + 1)) for w in tokens(t)), 4)) for d, t in _pairs(docs))
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in found) == plain
    assert markov_score.score_texts(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_forward_recursion_sums_all_paths():
    from itertools import product

    rng = np.random.default_rng(2)
    start, steps, emits = (rng.dirichlet(np.ones(n), k) for n, k in ((3, 1), (3, 3), (4, 3)))
    start, emits = start[0], emits.T
    texts = [np.array(x, np.uint16) for x in ([0], [1, 2, 3], [3, 3, 0, 1])]
    path = lambda x, s: start[s[0]] * np.prod([steps[a, b] for a, b in zip(s, s[1:])]) * np.prod(emits[x, list(s)])
    summed = [math.log10(sum(path(x, s) for s in product(range(3), repeat=len(x)))) for x in texts]
    assert np.allclose(markov_score.sequence_log10(texts, start, steps, emits), summed)
    first, moved, met = markov_score.expected_counts(texts, [True, True, False], start, start, steps, emits)
    assert math.isclose(first.sum(), 2) and math.isclose(moved.sum(), 5) and np.allclose(met.sum(axis=1), [2, 2, 1, 3])


def test_long_texts_are_walked_through_piece_by_piece():
    rng = np.random.default_rng(3)
    start, steps, emits = rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(50), 3).T
    texts = [rng.integers(0, 50, n).astype(np.uint16) for n in (1, 700, 512, 5, 513, 1024, 3000)]

    def plain(text):
        now, total = start * emits[text[0]], 0.0
        for x in text[1:]:
            total += math.log10(now.sum())
            now = now / now.sum() @ steps * emits[x]
        return total + math.log10(now.sum())

    assert np.allclose(markov_score.sequence_log10(texts, start, steps, emits), [plain(t) for t in texts])
    widest = max(table.size for _, table, _ in markov_score._tables([*texts[:1] * 10_000, rng.integers(0, 50, 300_000)]))
    assert widest <= markov_score.PIECE * 10_001


def test_markov_model_learns_the_order_of_words(spark):
    """Made-up texts whose words come from one of two vocabularies for a while."""
    rng = random.Random(9)
    run = lambda kind: " ".join(f"{kind}{rng.randint(0, 30)}" for _ in range(30))
    rows = [(i, " ".join(run(rng.choice("ab")) for _ in range(rng.randint(5, 60))), i % 5 == 0) for i in range(200)]
    found = markov_score.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
    gain = found.where("held_out").agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    # Knowing the vocabulary saves almost one bit a word, 0.3 in log10.
    assert 0.15 < gain < 0.35


def test_swapped_identities_lower_false_alarms():
    """Made-up sentences: insults name one group, praise another."""
    toxic = [f"{g} are {w} trash {i}" for i in range(40) for g in ("muslims",) for w in ("stupid", "awful")]
    clean = [f"we met {g} at the market {i}" for i in range(80) for g in ("christians",)]
    words = [toxicity.words_of(t) for t in toxic + clean]
    own = [np.array(toxicity.text_features(w)) for w in words]
    swapped = {i: np.array(toxicity.text_features({toxicity.SWAPS.get(x, x) for x in w})) for i, w in enumerate(words)}
    labels = [1] * len(toxic) + [0] * len(clean)
    plain, fair = (toxicity.fit_weights(own, labels, swapped, counterfactual_weight=w) for w in (0.0, 10.0))
    neutral = [b"muslims", b"christians"]
    gap = lambda model: abs(float(np.subtract(*toxicity.text_scorer(model)(neutral))))
    assert gap(fair) < gap(plain) / 2
    assert (toxicity.text_scorer(fair)([t.encode() for t in toxic]) > 0.7).all()


def test_toxicity_handles_odd_rows(spark, docs, empty):
    labels = spark.createDataFrame([(3, 1), (5, 0), (12, 0), (4, None), (None, 1), (99, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = toxicity.score_toxicity(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).count() == 0


def test_licences_are_found_and_prose_is_not(spark, empty):
    """Made-up documents around known declarations."""
    prose = "She renewed her driving license and released a new version of the work to the public."
    rows = [(0, None), (1, ""), (2, prose), (3, f"{prose}\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0."),
            (4, "word " * 3000 + "Licensed under the Apache License, Version 2.0. " + "word " * 3000), (4, prose),
            (None, "All rights reserved.")]
    found = licence_scan.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), tuple(r["licences"])) for r in found) == [
        ("0", ()), ("1", ()), ("2", ()), ("3", ("CC-BY-NC", "MIT")), ("4", ()), ("4", ("Apache-2.0",)),
        ("None", ("all rights reserved",))]
    assert licence_scan.scan_licences(empty).count() == 0


def test_wrapped_notices_are_found(spark):
    """Standard notices as files carry them, around made-up names."""
    notices = {
        "BSD": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
               "that the following conditions\nare met:",
        "GPL-3.0": "# Foo is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General\n"
                   "# Public License as published by the Free Software Foundation, either\n# version 3 of the License, or "
                   "(at your option) any later version.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL "
                   "was not distributed with this\nfile, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "MIT": "Use of this source code is governed by an MIT-style license that can\nbe found in the LICENSE file."}
    found = licence_scan.scan_licences(spark.createDataFrame(list(notices.items()), "doc_id string, text string"))
    assert {r["doc_id"]: r["licences"] for r in found.collect()} == {family: [family] for family in notices}


def test_one_sentence_can_declare_two_licences(spark):
    """Made-up declarations, the last in a long text without line breaks."""
    texts = ["Licensed under the MIT License or the Apache License, Version 2.0.",
             "word " * 500 + "Released under the MIT License. " + "word " * 90 + "Licensed under the Apache License 2.0."]
    found = licence_scan.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["licences"] for r in found.collect()] == [["Apache-2.0", "MIT"]] * 2


def test_short_negated_and_other_licences(spark):
    """Made-up declarations."""
    texts = {
        "License: MIT": ["MIT"], "MIT licensed": ["MIT"], "Dual licensed under MIT or Apache-2.0.": ["Apache-2.0", "MIT"],
        "This project is not licensed under the MIT License.": [],
        "This isn't released under the GPL v3; it is licensed under the BSD license.": ["BSD"],
        "This tool is licensed under the GNU Affero General Public License version 3.": ["AGPL-3.0"],
        "All rights reserved for students must be protected by the school.": [],
        "Licensed under the Eclipse Public License, version 1.0.": ["unknown"],
        "She got a license to practice medicine at MIT in 1990.": []}
    found = licence_scan.scan_licences(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string"))
    assert {r["doc_id"]: r["licences"] for r in found.collect()} == texts


def test_every_licence_template_has_a_word_of_licensing(spark):
    examples = licence_scan._examples(spark)
    assert [r["grams"] for r in examples.where("needed is not null and not hinted").collect()] == []


def test_looking_for_letters_first_loses_no_word_of_licensing(spark):
    texts = [None, "", "no such word", "Success by account", "CREATIVE -\nCommons", "cc0", "CC-BY", "Domain of the public", "AGPLv3",
             "Object\n# code", "code object", "SHARED libraries", "licenSe", "Über alle RECHTE"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", licence_scan.has_hint(F.col("text")), F.col("text").rlike(licence_scan.HINTS)).collect()
    assert [r[1] for r in found] == [r[2] for r in found]
    assert sum(bool(r[1]) for r in found) == 8
