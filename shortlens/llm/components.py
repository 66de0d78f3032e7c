"""Connected components of links between rows, by alternating star steps.

Every step points nodes at smaller neighbours: the large-star step links a
node's larger neighbours to its smallest one, the small-star step does so for
its smaller neighbours.  The links end as stars around the smallest node of
each component.  Long chains shrink geometrically, so a handful of steps is
usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlens.llm.common import written


def _star(directed: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each ``a`` to the smallest of them and ``a``."""
    least = directed.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("center"), F.least("a", "m").alias("m"))
    linked = directed.join(least, F.col("a") == F.col("center"))
    if larger:
        linked = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("center").alias("a"), F.col("m").alias("b")))
    return linked.where(F.col("a") != F.col("b")).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """``links`` has long columns ``a`` and ``b``.  Returns ``node`` and
    ``label``, the smallest node of its component, for every linked node that
    is not itself the smallest.  Links of a node to itself say nothing."""
    pairs = written(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, larger=True)
        pairs = written(_star(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                              larger=False), "components")
        # The steps are over when they leave the same links as before.
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = now
