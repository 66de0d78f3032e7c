"""History of stored videos: one version per change of what their hits say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shortlens.sources import standing

VALUES = ["title", "channel", "publish_time", "views", "likes", "comments_count"]
SECONDS_A_BLOCK = 86_400


def video_versions(hits: DataFrame) -> DataFrame:
    """Versions of every video in order of ``fetched_at``, then ``ingest_seq``.

    Hits are compared within days first, and then the days of a video with
    each other, so that a video with very many hits is not one task's work."""
    day = ["video_id", "day"]
    rows = hits.select("video_id", "fetched_at", "ingest_seq", F.struct(*VALUES).alias("said"),
                       F.floor(F.unix_seconds("fetched_at") / SECONDS_A_BLOCK).alias("day"))
    order = W.partitionBy(*day).orderBy("fetched_at", "ingest_seq")
    changed = ~F.col("said").eqNullSafe(F.lag("said").over(order))
    rows = rows.withColumn("changed", F.when(F.row_number().over(order) == 1, 0).otherwise(changed.cast("int")))
    rows = rows.withColumn("nth", F.sum("changed").over(order.rowsBetween(W.unboundedPreceding, 0)))

    hit = F.struct("fetched_at", "ingest_seq", "said")
    days = rows.groupBy(*day).agg(F.min(hit)["said"].alias("first"), F.max(hit)["said"].alias("last"),
                                  F.max("nth").alias("changes"))
    by_day = W.partitionBy("video_id").orderBy("day")
    days = days.withColumn("opened", (~F.col("first").eqNullSafe(F.lag("last").over(by_day))).cast("int")
                           + F.lag("changes", 1, 0).over(by_day))
    days = days.select(*day, F.sum("opened").over(by_day).alias("start"))

    versions = rows.join(days, day).groupBy(
        "video_id", (F.col("start") + F.col("nth")).cast("int").alias("version")).agg(
        F.min("fetched_at").alias("valid_from"), F.any_value("said").alias("said"), F.count(F.lit(1)).alias("hits"))
    following = versions.select("video_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["video_id", "version"], "left").select(
        "video_id", "version", "valid_from", "valid_to", "said.*", "hits")


def merge_history(hits: DataFrame, folder: str) -> DataFrame:
    """Merge new hits into the history table of ``folder`` and return it.

    All hits are kept, so a late one can split a version that was closed.  Only
    videos with new hits are compared again.  Batches may come in any order; a
    batch that was stopped, or comes again, can be merged again."""
    spark, path = hits.sparkSession, f"{folder}/hits"
    standing.append_rows(hits.dropDuplicates(["ingest_seq"]), path, "ingest_seq")
    touched = hits.select("video_id").distinct()
    history = video_versions(standing.stored_rows(spark, path, hits.schema, "ingest_seq").join(
        touched, "video_id", "left_semi"))
    if standing.is_published(spark, folder):
        history = standing.published(spark, folder, "history").join(touched, "video_id", "left_anti").unionByName(history)
    version = standing.new_version(folder)
    history.write.parquet(f"{version}/history")
    standing.publish(spark, folder, version)
    return standing.published(spark, folder, "history")


VIDEO_HISTORY_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER w AS i, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in VALUES)}
  FROM videos WINDOW w AS (PARTITION BY video_id ORDER BY fetched_at, ingest_seq)
), v AS (
  SELECT *, sum(CASE WHEN i = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM old_{c}" for c in VALUES)} THEN 1 ELSE 0 END)
            OVER (PARTITION BY video_id ORDER BY i) AS version FROM o
), g AS (
  SELECT video_id, CAST(version AS INTEGER) AS version, min(fetched_at) AS valid_from,
         {", ".join(f"any_value({c}) AS {c}" for c in VALUES)}, count(*) AS hits
  FROM v GROUP BY v.video_id, v.version
)
SELECT video_id, version, valid_from, lead(valid_from) OVER (PARTITION BY video_id ORDER BY version) AS valid_to,
       {", ".join(VALUES)}, hits
FROM g
"""
