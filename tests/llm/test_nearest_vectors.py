"""The multi-index against a brute-force search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shortlens.llm import nearest_vectors as nearest


def _search(df):
    vectors = nearest.usable_vectors(df, "vec_id", "embedding")
    return nearest.nearest_vectors(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()


def test_recall_and_ties(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(3000, 16)).astype(np.float32)
    data[100:1100] = data[0]  # a third of all rows are one vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(3000, None, None), (3050, [0.0] * 16, None), (3100, [float("nan")] * 16, None), (3150, [None] * 16, None),
           (None, [1.0] * 16, None), (3200, [1.0, 2.0], None), rows[7]]
    found = _search(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank string"))
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1)[:, None]
    hits = 0
    for query in range(0, 3000, 50):
        cosine = np.round(unit @ unit[query], 12)
        cosine[query] = -2
        best = np.lexsort((np.arange(3000), -cosine))[:5].tolist()
        own = [r["vec_id"] for r in found if r["query_id"] == query]
        assert len(own) == 5
        hits += len(set(own) & set(best))
    assert hits >= 0.9 * 300 and len(found) == 300
    assert [r["vec_id"] for r in found if r["query_id"] == 0] == [100, 101, 102, 103, 104]


def test_small_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    found = _search(spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 2.0])], schema))
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 1), (2, 2)]
    assert _search(spark.createDataFrame([], schema)) == []
