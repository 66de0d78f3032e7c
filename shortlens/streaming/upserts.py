"""Keyed merges into a current-state video table, usable from a batch job or
from each micro-batch of a stream.

State per video is its newest hit (largest ``ingest_seq``), the number of
hits and the first ``ingest_seq``.  The hits already merged are remembered
by key, so re-applying a batch changes nothing, and batches may arrive in any
order.  Each merge stores only the videos of its own batch; a reader combines
them per video, so what a merge writes does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shortlens.plans.reports import VIDEO_COLUMNS, merge_hits
from shortlens.sources.tables import VIDEOS
from shortlens.streaming import tables as V

STATE = T.StructType(list(VIDEOS.fields) + [T.StructField("hits", T.LongType()),
                                             T.StructField("first_ingest_seq", T.LongType())])
KEYS = T.StructType([T.StructField("ingest_seq", T.LongType())])


def current_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The current-state table of all merged batches."""
    return merge_hits(V.committed(spark, folder, "state", STATE))


def merge_batch(spark: SparkSession, batch: DataFrame, folder: str) -> DataFrame:
    """Merge stored hits into the keyed table at ``folder``; returns the new
    current-state table."""
    seen = V.committed(spark, folder, "keys", KEYS)
    new = batch.select(*VIDEO_COLUMNS).dropDuplicates(["ingest_seq"]).join(
        seen, "ingest_seq", "left_anti").persist()
    try:
        rows = new.select(*VIDEO_COLUMNS, F.lit(1).cast("long").alias("hits"),
                          F.col("ingest_seq").alias("first_ingest_seq"))
        V.commit(spark, folder, {"keys": new.select("ingest_seq"),
                                 "state": merge_hits(rows)})
    finally:
        new.unpersist()
    return current_videos(spark, folder)
