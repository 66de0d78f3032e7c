"""Near duplicates by SimHash fingerprints and pivot distance tables.

A fingerprint has one bit per column of the shingles' 64-bit hashes, set where
more than half of the hashes have it set.  Similar texts get fingerprints that
differ in few bits.

To link all fingerprints within ``max_bits`` differing bits, the 64 bits are
cut into ``max_bits + 2`` blocks.  Two fingerprints that close agree on at
least two blocks, so each pair of blocks is a key under which they meet.
Among the fingerprints of a key, a table of Hamming distances to fixed
reference fingerprints (pivots) discards pairs: by the triangle inequality two
fingerprints within ``max_bits`` have distances to every pivot that differ by
``max_bits`` at most.  Only pairs that pass all pivots are compared in full.
Keys with very many fingerprints are cut into tiles that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlens.llm.common import binary_values, read_table, written
from shortlens.llm.components import component_labels

PIVOTS = 16
# Fingerprints of one key that are compared in one piece.
TILE = 4_000
# Rows of keyed fingerprints that one group holds, as a mean.
GROUP_ROWS = 50_000
HASH_SEED = 42


def shingle_fingerprint(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a text's shingles, repeats included.

    Fewer words than ``shingle_words`` make one shingle; no words give 0."""
    import numpy as np
    import xxhash

    words = text.lower().split()  # lower-cases A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[:-shingle_words] + 1)).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[shingle_words - 1:].tolist())]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = np.array(hashes[at:at + (1 << 15)], ">u8")
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, *keys: str) -> DataFrame:
    """``doc_id``, further long columns ``keys``, and ``fingerprint`` (the 64
    bits as a long) of every row.  A null text has no words."""
    names = ["doc_id", *keys]

    def digest(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            found = np.array([shingle_fingerprint(t or b"", shingle_words)
                              for t in binary_values(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(found.view(np.int64))],
                                             names=[*names, "fingerprint"])

    return docs.select(*(F.col(name).cast("long") for name in names), "text").mapInArrow(
        digest, ", ".join(f"{name} long" for name in [*names, "fingerprint"]))


def pivot_table(values, count: int = PIVOTS):
    """Hamming distances of each value to ``count`` reference fingerprints."""
    import numpy as np

    pivots = np.random.default_rng(20).integers(0, 1 << 64, count, np.uint64)
    return np.bitwise_count(values[:, None] ^ pivots[None, :]).astype(np.int8)


def close_pairs(keys, values, sides, max_bits: int):
    """Index pairs that join all close values of equal neighbouring ``keys``.

    The rows are compared at growing offsets, so no pair list of a key is ever
    built.  Of the close pairs, those between rows that are joined already are
    left out.  ``sides`` keeps apart pairs that another tile compares: rows of
    sides 1 and 2 meet only each other, rows of side 0 meet all."""
    import numpy as np

    table = pivot_table(values)
    label = np.arange(len(values))
    first, second = [], []

    def root(i: int) -> int:
        while label[i] != i:
            label[i] = label[label[i]]
            i = label[i]
        return i

    alive = np.arange(len(values) - 1)
    offset = 1
    while len(alive):
        alive = alive[keys[alive] == keys[alive + offset]]
        near = alive[(sides[alive] == 0) | (sides[alive] != sides[alive + offset])]
        for pivot in range(table.shape[1]):
            column = table[:, pivot]
            near = near[np.abs(column[near] - column[near + offset]) <= max_bits]
        near = near[np.bitwise_count(values[near] ^ values[near + offset]) <= max_bits]
        if len(near) > 1000:  # shorten the ways to the roots, all at once
            while (label[label] != label).any():
                label[:] = label[label]
        for i in near[label[near] != label[near + offset]].tolist():
            a, b = root(i), root(i + offset)
            if a != b:
                label[max(a, b)] = min(a, b)
                first.append(i)
                second.append(i + offset)
        offset += 1
        alive = alive[alive + offset < len(values)]
    return np.array(first, np.int64), np.array(second, np.int64)


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between ``node`` ids of distinct ``fingerprint``
    values, enough to connect all pairs within ``max_bits`` bits."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >= 1 << 63 else mask
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(x | y)).cast("long")))
                     for i, (x, y) in enumerate(combinations(masks, 2))))
    keyed = prints.select("node", "fingerprint", F.explode(keys).alias("key"))
    # Keys of more than one tile: each fingerprint joins its own tile's meeting
    # with every other tile of the key.
    crowded = keyed.groupBy("key").count().where(F.col("count") > TILE).select(
        F.col("key").alias("crowded"), F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    met = keyed.join(crowded, F.col("key") == F.col("crowded"), "left").withColumn(
        "other", F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(None).cast("int")))
                           .otherwise(F.sequence(F.lit(0), F.col("tiles") - 1))))
    met = met.select(
        "node", "fingerprint",
        F.when(F.col("other").isNull(), F.col("key")).otherwise(
            F.xxhash64("key", F.least(own, "other"), F.greatest(own, "other"))).alias("key"),
        F.when(F.col("other").isNull() | (own == F.col("other")), 0)
        .when(own < F.col("other"), 1).otherwise(2).cast("byte").alias("side"))
    groups = max(1, prints.count() * len(masks) * (len(masks) - 1) // 2 // GROUP_ROWS)

    def link(table):
        import numpy as np
        import pyarrow as pa

        key = table.column("key").to_numpy()
        order = np.argsort(key, kind="stable")
        key = key[order]
        lonely = np.ones(len(key), bool)
        same = key[1:] == key[:-1]
        lonely[1:] &= ~same
        lonely[:-1] &= ~same
        order = order[~lonely]
        node = table.column("node").to_numpy()[order]
        a, b = close_pairs(key[~lonely], table.column("fingerprint").to_numpy()[order].view(np.uint64),
                           table.column("side").to_numpy()[order], max_bits) if len(order) else ([], [])
        return pa.table({"a": pa.array(node[a] if len(a) else [], pa.int64()),
                         "b": pa.array(node[b] if len(b) else [], pa.int64())})

    return met.groupBy(F.pmod("key", F.lit(groups)).alias("group")).applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that links within ``max_bits`` differing
    bits reach, of every row.

    Texts without words, null ones included, share the fingerprint zero and
    are linked like all others.  Rows without an id keep their fingerprint and
    take part in no link; their ``component_id`` is null.  Columns other than
    ``doc_id`` and ``text`` are ignored."""
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    # Equal fingerprints are one node, named by their smallest document.
    nodes = written(prints.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(
        F.min("doc_id").alias("node")), "fingerprints")
    labels = component_labels(close_links(nodes, max_bits))
    named = nodes.join(labels, "node", "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("label", "node").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("of"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: exactly one row of each
    group stays, one with the smallest id.  Rows count one by one, so a row
    that repeats another goes even if both have the same id, and different
    texts under one id are judged apart.  A row without an id stays only if no
    row of its group has one."""
    # Written, so that every read finds the same number at the same row.
    rows = written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key")), "numbered-rows")
    prints = fingerprints(rows.select("row.doc_id", "row.text", "row_key"), shingle_words, "row_key")
    # Equal fingerprints are one node, named by the fingerprint itself.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")).alias("first")
    nodes = written(prints.groupBy("fingerprint").agg(first), "fingerprints")
    labels = component_labels(close_links(nodes.select("fingerprint", F.col("fingerprint").alias("node")), max_bits))
    kept = nodes.join(labels, F.col("fingerprint") == F.col("node"), "left").groupBy(
        F.coalesce("label", "fingerprint")).agg(F.min("first").alias("first")).select("first.row_key")
    return rows.join(kept, "row_key", "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
