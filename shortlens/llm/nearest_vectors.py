"""Approximate nearest neighbours with an inverted multi-index.

Vectors are scaled to length one and cut into two halves, each quantised with
centroids of its own.  A pair of centroids is a cell, so few centroids make
many cells.  A query visits cells in order of the summed distance of its
halves to the two centroids: a heap walks the pairs outward from the nearest
one, until the visited cells hold the wanted share of all vectors.  All
vectors of those cells are then ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortlens.llm.common import read_table, written

CENTROIDS = 32            # per half
SAMPLE_ROWS = 20_000      # vectors that the centroids are fitted on, at most
FIT_ROUNDS = 12
# Share of the index that a query ranks.  Vectors without much structure need
# a large one: neighbours are hardly nearer than anything else.
VISITED_SHARE = 0.65
LEAST_VISITED = 500
PART_ROWS = 20_000        # vectors of one piece of the index
QUERY_ROWS = 20_000       # queries that meet a piece at once


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can take part: vectors
    without null, infinite or undefined components, not all zero, and of the
    table's most frequent length.  Of rows that share an id the smallest
    vector counts; rows without an id do not."""
    found = rows.select(F.col(id_column).cast("long").alias("vec_id"),
                        F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = found.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).groupBy(
        "vec_id").agg(F.min("vector").alias("vector"))
    found = written(found, "vectors")
    length = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("vector") == (length["n"] if length else 0))


def fit_centroids(half, count: int = CENTROIDS):
    """k-means centroids of the rows of ``half``, from evenly spaced rows."""
    import numpy as np

    centroids = half[np.linspace(0, len(half) - 1, min(count, len(half))).astype(int)].copy()
    for _ in range(FIT_ROUNDS):
        nearest = np.argmin((centroids ** 2).sum(axis=1) - 2 * half @ centroids.T, axis=1)
        for k in np.unique(nearest):
            centroids[k] = half[nearest == k].mean(axis=0)
    return centroids


def halves_of(vectors):
    """The two halves of the vectors scaled to length one."""
    import numpy as np

    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
    middle = vectors.shape[1] // 2
    return scaled[:, :middle], scaled[:, middle:]


def distances(halves, centroids):
    import numpy as np

    return [np.maximum((h ** 2).sum(axis=1)[:, None] + (c ** 2).sum(axis=1) - 2 * h @ c.T, 0)
            for h, c in zip(halves, centroids)]


def visited_cells(first, second, held, wanted: int) -> list[tuple[int, int]]:
    """Cells in order of ``first[i] + second[j]`` until those visited hold
    ``wanted`` vectors; ``held[i, j]`` is what a cell holds."""
    near_first, near_second = first.argsort(kind="stable").tolist(), second.argsort(kind="stable").tolist()
    heap, cells, reached = [(0.0, 0, 0)], [], 0
    while heap and reached < wanted:
        _, i, j = heapq.heappop(heap)
        cell = near_first[i], near_second[j]
        if held[cell]:
            cells.append(cell)
            reached += int(held[cell])
        # Each pair is reached once: along the first half only from the start
        # of a row, along the second from its neighbour.
        if j + 1 < len(near_second):
            heapq.heappush(heap, (first[near_first[i]] + second[near_second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(near_first):
            heapq.heappush(heap, (first[near_first[i + 1]] + second[near_second[0]], i + 1, 0))
    return cells


def exact_cosines(left, right):
    """Cosine of each row of ``left`` with the same row of ``right``."""
    import numpy as np

    return np.einsum("nd,nd->n", left, right) / np.sqrt(
        np.einsum("nd,nd->n", left, left) * np.einsum("nd,nd->n", right, right))


def nearest_of(queries, query_ids, vectors, vector_ids, count: int):
    """Positions of query and vector, and cosine, of each query's ``count``
    nearest vectors other than its own row."""
    import numpy as np

    if not len(queries) or not len(vectors):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    rough = unit(queries) @ unit(vectors).T
    rough[query_ids[:, None] == vector_ids[None, :]] = -np.inf
    kept = min(count, rough.shape[1])
    edge = np.partition(rough, rough.shape[1] - kept, axis=1)[:, -kept]
    # The fast product may err in the last digits, so what is about as near as
    # the last one is compared exactly.
    query, vector = np.nonzero((rough >= edge[:, None] - 1e-9) & np.isfinite(rough))
    score = exact_cosines(queries[query], vectors[vector])
    order = np.lexsort((vector_ids[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query, "left")
    return query[rank < count], vector[rank < count], score[rank < count]


def nearest_vectors(vectors: DataFrame, is_query, count: int = 5, share: float = VISITED_SHARE) -> DataFrame:
    """The ``count`` nearest rows found for every row of ``usable_vectors``
    that ``is_query`` selects: ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, their cosine.  Equal scores go by the smaller id; with fewer
    rows than ``count`` all others are returned."""
    import numpy as np

    spark = vectors.sparkSession
    matrix = lambda column: np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.empty((0, 2))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    model = spark.sparkContext.broadcast([fit_centroids(h) for h in halves_of(matrix(sample.column("vector")))])

    def place(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows:
                first, second = (d.argmin(axis=1) for d in distances(halves_of(matrix(batch.column("vector"))), model.value))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(first.astype(np.int32)), pa.array(second.astype(np.int32))],
                    names=["vec_id", "vector", "shelf", "box"])

    # Of equal vectors only the smallest ids can be among the nearest.
    alike = Window.partitionBy("vector").orderBy("vec_id")
    index = written(vectors.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= count + 1)
                    .select("vec_id", "vector").mapInArrow(
        place, "vec_id long, vector array<double>, shelf int, box int"), "vector-index")
    held = np.zeros((CENTROIDS, CENTROIDS), int)
    for row in index.groupBy("shelf", "box").count().collect():  # one row per cell
        held[row["shelf"], row["box"]] = row["count"]
    wanted = max(LEAST_VISITED, int(np.ceil(share * held.sum())))

    def visit(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            first, second = distances(halves_of(matrix(batch.column("vector"))), model.value)
            source, shelves, boxes = [], [], []
            for i in range(batch.num_rows):
                by_shelf: dict[int, list[int]] = {}
                for shelf, box in visited_cells(first[i], second[i], held, wanted):
                    by_shelf.setdefault(shelf, []).append(box)
                for shelf, found in by_shelf.items():
                    source.append(i)
                    shelves.append(shelf)
                    boxes.append(found)
            rows = batch.take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(shelves, pa.int32()), pa.array(boxes, pa.list_(pa.int32()))],
                names=["vec_id", "vector", "shelf", "boxes"])

    queries = vectors.where(is_query)
    slices = int(queries.count() // QUERY_ROWS) + 1
    pieces = np.maximum(1, -(-held.sum(axis=1) // PART_ROWS)).tolist()
    pieces_of = F.element_at(F.array(*map(F.lit, pieces)), F.col("shelf") + 1)
    probes = queries.mapInArrow(
        visit, "vec_id long, vector array<double>, shelf int, boxes array<int>").withColumns({
            "slice": F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int"),
            "piece": F.explode(F.sequence(F.lit(0), pieces_of - 1))})
    shelved = index.withColumns({
        "piece": F.pmod(F.xxhash64("vec_id"), pieces_of).cast("int"),
        "slice": F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))})

    def rank(asked, stored):
        import pyarrow as pa

        columns = [], [], []
        if asked.num_rows and stored.num_rows:
            query, vector = matrix(asked.column("vector")), matrix(stored.column("vector"))
            query_ids, vector_ids = (t.column("vec_id").to_numpy() for t in (asked, stored))
            boxes = stored.column("box").to_numpy()
            visits = np.zeros((len(query), CENTROIDS), bool)
            for i, found in enumerate(asked.column("boxes").to_pylist()):
                visits[i, found] = True
            for box in np.unique(boxes):
                own, inside = np.flatnonzero(visits[:, box]), np.flatnonzero(boxes == box)
                for at in range(0, len(own), 500):
                    part = own[at:at + 500]
                    q, v, score = nearest_of(query[part], query_ids[part], vector[inside], vector_ids[inside], count)
                    for column, values in zip(columns, (query_ids[part][q], vector_ids[inside][v], score)):
                        column.append(values)
        ids, found, scores = (np.concatenate([*c, np.empty(0, kind)])
                              for c, kind in zip(columns, (np.int64, np.int64, float)))
        order = np.lexsort((found, -scores, ids))
        ids, found, scores = ids[order], found[order], scores[order]
        best = np.arange(len(ids)) - np.searchsorted(ids, ids, "left") < count
        return pa.table({"query_id": pa.array(ids[best]), "vec_id": pa.array(found[best]),
                         "score": pa.array(scores[best])})

    keys = ["shelf", "piece", "slice"]
    found = probes.groupBy(*keys).cogroup(shelved.groupBy(*keys)).applyInArrow(
        rank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0, count=5)
