"""Ranked lexical search: the best documents for each of many query items.

Documents are tokenised once into postings of the query terms.  Each task then
searches the documents it holds term at a time, rarest term first.  A document
gets an accumulator when a term first finds it, and no new ones are made once
the remaining terms together cannot lift a document to the k-th best partial
score.  Documents that have one are updated exactly to the end, so the best k
of every task are right, and the best k of these are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortlens.llm.common import binary_values, read_table, written

TOP = 50
# Query items are searched in blocks, so that the terms that every task holds
# stay bounded however many items there are.
BLOCK_PAIRS = 500_000        # of item and term, as a mean
BLOCK_POSTINGS = 2_000_000   # postings that a task searches at once
TEXT_PART = 1 << 20          # bytes of a long text that are split at once

# A term is a run of ASCII letters and digits and of everything beyond ASCII.
# In UTF-8 these are single bytes, so a byte table folds A-Z and blanks the rest.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                for b in range(256))


def term_counts(text: bytes | None) -> Counter:
    """How often each term occurs in a text, split part by part."""
    folded = (text or b"").translate(_FOLDED)
    counts: Counter = Counter()
    at = 0
    while at < len(folded):
        end = folded.find(b" ", at + TEXT_PART)
        end = len(folded) if end < 0 else end
        counts.update(folded[at:end].split())
        at = end
    return counts


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct ``item_id`` and ``term`` pairs; rows with one id are one item."""

    def split(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = [(i, term) for i, text in zip(batch.column("item_id").to_pylist(), binary_values(batch.column("text")))
                     for term in term_counts(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in found], pa.int64()), pa.array([t for _, t in found], pa.binary())],
                names=["item_id", "term"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(
        split, "item_id long, term binary").distinct()


def postings_of(docs: DataFrame, terms) -> DataFrame:
    """One row per document with at least one term: ``doc_id``, its number of
    terms ``n``, and for the ``terms`` it holds (a broadcast list) their places
    in the list and their occurrences, both packed as 32-bit numbers."""

    def count(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        places = {term: i for i, term in enumerate(terms.value)}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                columns: list[list] = [[], [], [], []]
                for doc_id, text in zip(part.column("doc_id").to_pylist(), binary_values(part.column("text"))):
                    counts = term_counts(text)
                    if not counts:
                        continue
                    found = [(places[t], n) for t, n in counts.items() if t in places]
                    packed = np.array(found, np.int32).reshape(-1, 2)
                    for column, value in zip(columns, (doc_id, counts.total(), packed[:, 0].tobytes(), packed[:, 1].tobytes())):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                    names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms binary, times binary")


def document_frequencies(postings: DataFrame, n_terms: int):
    """Documents that hold each term: one number per term, summed in Spark."""
    import numpy as np

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=n_terms)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], names=["term", "n"])

    found = postings.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n")).toArrow()
    held = np.zeros(n_terms, np.int64)
    held[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return held


def best_of_item(lists: list, bounds: list, n_docs: int, top: int, floor: int):
    """Documents that can be among the ``top`` best, and their exact scores.

    ``lists`` holds documents and gains of each term, rarest term first, and
    ``bounds`` the most that each can give.  ``floor`` is a score that ``top``
    documents seen before have reached."""
    import numpy as np

    scores = np.zeros(n_docs, np.int64)
    has = np.zeros(n_docs, bool)
    remaining = sum(bounds)
    creating, reached = True, floor
    for (docs, gains), bound in zip(lists, bounds):
        if creating and remaining < reached:
            creating = False
        if not creating:
            kept = has[docs]
            docs, gains = docs[kept], gains[kept]
        scores[docs] += gains
        if creating:
            has[docs] = True
            partial = scores[has]
            if len(partial) >= top:
                reached = max(reached, int(np.partition(partial, len(partial) - top)[len(partial) - top]))
        remaining -= bound
    found = np.flatnonzero(has & (scores > 0) & (scores >= reached))
    return found, scores[found]


def search_postings(postings: DataFrame, items, weights, total: int, length: int, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of each task for every item: ``item``, the
    place in ``items``, ``doc_id`` and ``score``.  ``items`` (a broadcast list)
    holds the term places of each item, rarest first, ``weights`` the weight of
    each term.  ``total`` documents hold ``length`` terms."""

    def search(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        terms_of, weight = items.value, weights.value
        best: dict[int, tuple] = {}    # item -> documents and scores, best first

        def block(rows: list) -> None:
            ids, n, terms, times = zip(*rows)
            doc = np.repeat(np.arange(len(ids)), [len(t) // 4 for t in terms])
            term = np.frombuffer(b"".join(terms), np.int32)
            order = np.argsort(term, kind="stable")
            doc, term = doc[order], term[order]
            tf = np.frombuffer(b"".join(times), np.int32)[order].astype(np.int64)
            damping = 50 + 50 * np.array(n, np.int64) * total // length
            gain = 1_000_000_000 * tf // (1000 * tf + 20 * damping[doc])
            begins = np.searchsorted(term, np.arange(len(weight) + 1))
            known = np.array([-1 if i is None else i for i in ids], np.int64)
            missing = np.array([i is None for i in ids])
            for item, wanted in enumerate(terms_of):
                lists, bounds = [], []
                for t in wanted:
                    if begins[t] < begins[t + 1]:
                        gains = weight[t] * gain[begins[t]:begins[t + 1]]
                        lists.append((doc[begins[t]:begins[t + 1]], gains))
                        bounds.append(int(gains.max()))
                if not lists:
                    continue
                before = best.get(item)
                full = before is not None and len(before[0]) == top
                found, scores = best_of_item(lists, bounds, len(ids), top, int(before[2][-1]) if full else 0)
                columns = [known[found], missing[found], scores]
                if before is not None:
                    columns = [np.concatenate(pair) for pair in zip(before, columns)]
                # Best first; equal ones by id, rows without an id last.
                first = np.lexsort((columns[0], columns[1], -columns[2]))[:top]
                best[item] = tuple(c[first] for c in columns)

        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "terms", "times"))):
                held.append(row)
                size += len(row[2]) // 4
                if size >= BLOCK_POSTINGS:
                    block(held)
                    held, size = [], 0
        if held:
            block(held)
        for item, (ids, absent, scores) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), item)), pa.array(ids, mask=absent), pa.array(scores)],
                names=["item", "doc_id", "score"])

    return postings.mapInArrow(search, "item long, doc_id long, score long")


def _search_block(docs: DataFrame, pairs: DataFrame, top: int) -> DataFrame:
    """Search for one block of items, given as ``item_id`` and ``term``."""
    import numpy as np

    spark = docs.sparkSession
    # About BLOCK_PAIRS rows, whatever the number of items.
    collected = pairs.toArrow()
    by_item: dict = {}
    for item_id, term in zip(*(collected.column(c).to_pylist() for c in ("item_id", "term"))):
        by_item.setdefault(item_id, []).append(term)
    terms = sorted({term for found in by_item.values() for term in found})
    place = {term: i for i, term in enumerate(terms)}

    postings = written(postings_of(docs, spark.sparkContext.broadcast(terms)), "postings")
    total, length = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = document_frequencies(postings, len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    rarest_first = [sorted((place[t] for t in found), key=lambda t: (held[t], t)) for found in by_item.values()]

    found = search_postings(postings, spark.sparkContext.broadcast(rarest_first), spark.sparkContext.broadcast(weights),
                            total, length, top)
    names = spark.createDataFrame(list(enumerate(by_item)), "item long, item_id long")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) with the highest
    score above 0 for every item of ``items`` (``item_id``, ``text``): returns
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Equal scores are ranked by ``doc_id``, rows without an id last; repeated
    rows are found as often as they occur.  Item rows with one id are searched
    as one item.  Null texts and texts without a term find nothing and are not
    found.  Other columns are ignored."""
    pairs = written(item_terms(items), "item-terms")
    blocks = max(1, round(pairs.count() / BLOCK_PAIRS))
    found = None
    for block in range(blocks):
        part = _search_block(docs, pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), top)
        found = part if found is None else found.unionByName(part)
    return found


RANKED_SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[0-9a-z\x{80}-\x{10FFFF}]+') AS terms
  FROM documents
), sized AS (
  SELECT doc_id, terms, len(terms) AS n FROM words WHERE len(terms) > 0
), totals AS (
  SELECT count(*) AS total, sum(n)::BIGINT AS length FROM sized
), counted AS (
  SELECT doc_id, n, term, count(*) AS tf FROM (SELECT doc_id, n, unnest(terms) AS term FROM sized) GROUP BY ALL
), wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
  FROM benchmark
), weighed AS (
  SELECT term, floor(1000 * ln((2 * any_value(total) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM counted, totals GROUP BY term
), scored AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * total) // length))))::BIGINT AS score
  FROM wanted JOIN counted USING (term) JOIN weighed USING (term), totals
  GROUP BY item_id, doc_id
), ranked AS (
  SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
  FROM scored WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 50
"""


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents nearest in wording to each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
