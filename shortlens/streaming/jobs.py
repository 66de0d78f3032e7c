"""Streaming jobs over the page and stored tables.

Every job reads its tables with ``readStream`` (file source, declared
schema), keeps progress in a checkpoint below its output folder, and writes
either an exactly-once file sink or a keyed table merged per micro-batch.
Run with ``trigger(availableNow=True)`` they process what has landed and
stop; run with a processing-time trigger they keep up with new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shortlens.functions import text as X
from shortlens.functions import timefns as TF
from shortlens.operators import features as FE
from shortlens.operators import landing as L
from shortlens.operators import validation
from shortlens.operators.sentiment import score_comments
from shortlens.sources import snapshots
from shortlens.sources.tables import SCHEMAS
from shortlens.streaming import landing as SL
from shortlens.streaming import tables as V
from shortlens.streaming import upserts


# Bytes of files that a micro-batch takes from a table, one file at least.  Every
# batch looks into what earlier ones stored, so their number must follow the
# volume that has landed, not the number of files it came in.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, folder: str, name: str, files: str | None = None) -> DataFrame:
    """Stream the files of table ``name`` in ``folder``, up to ``BATCH_BYTES``
    per micro-batch: those that match ``files``, or else ``<name>.parquet``,
    which may be one file or a folder of part files."""
    files = files or f"{name}.parquet"
    if V.is_folder(spark, f"{folder}/{files}"):
        folder, files = f"{folder}/{files}", "*.parquet"
    return (spark.readStream.schema(SCHEMAS[name])
            .option("pathGlobFilter", files)
            .option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(folder))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _page_streams(spark, folder, files=None):
    files = files or {}
    return (read_stream(spark, folder, "search_pages", files.get("search_pages")),
            read_stream(spark, folder, "stats_pages", files.get("stats_pages")),
            read_stream(spark, folder, "comment_pages", files.get("comment_pages")))


def dedup_pages(spark: SparkSession, folder: str, out: str, files: dict | None = None) -> DataFrame:
    """One copy of every landed page, across batches and restarts; the seen
    (source, page_seq) keys live in the stream's state store."""
    search, stats_p, comments_p = _page_streams(spark, folder, files)
    tagged = SL.tagged_pages(search, stats_p, comments_p).select(
        "source", "page_seq", "fetched_at", "payload")
    q = (tagged.dropDuplicates(["source", "page_seq"]).writeStream.format("parquet")
         .option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/pages")
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.schema(tagged.schema).parquet(f"{out}/pages")


def scored_comments(spark: SparkSession, folder: str, lexicon: DataFrame, modifiers: DataFrame,
                    out: str, files: str | None = None) -> DataFrame:
    """Score stored comments as they arrive.  Each micro-batch is scored as
    a batch and stored once, so a replayed batch adds nothing."""
    comments = read_stream(spark, folder, "video_comments", files)
    table = f"{out}/scored"

    def merge(batch: DataFrame, epoch: int) -> None:
        scored = score_comments(batch, lexicon, modifiers).select(*SCORED.fieldNames())
        V.add_batch(spark, table, scored, epoch)

    q = (comments.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return V.all_rows(spark, table, SCORED).drop(V.BATCH)


SCORED = T.StructType([T.StructField("comment_seq", T.LongType()),
                       T.StructField("video_id", T.StringType()),
                       T.StructField("comment", T.StringType()),
                       T.StructField("sentiment_score", T.DoubleType())])

ROLLUP = T.StructType([T.StructField("video_id", T.StringType()),
                       T.StructField("n_comments", T.LongType()),
                       T.StructField("score_sum", T.DoubleType()),
                       T.StructField("n_scored", T.LongType())])


def video_rollup(spark: SparkSession, folder: str, lexicon: DataFrame, modifiers: DataFrame,
                 out: str, files: str | None = None) -> DataFrame:
    """Running per-video comment count and mean sentiment.  Each micro-batch
    is scored and summed per video; its sums are stored once and added up
    when the table is read."""
    comments = read_stream(spark, folder, "video_comments", files)
    table = f"{out}/rollup"

    def merge(batch: DataFrame, epoch: int) -> None:
        scored = score_comments(batch, lexicon, modifiers)
        totals = scored.groupBy("video_id").agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.sum(F.nanvl("sentiment_score", F.lit(None).cast("double"))).alias("score_sum"),
            F.count(F.nanvl("sentiment_score", F.lit(None).cast("double"))).alias("n_scored"))
        V.add_batch(spark, table, totals, epoch)

    q = (comments.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return V.totals(spark, table, ["video_id"], ROLLUP).select(
        "video_id", "n_comments", F.try_divide("score_sum", "n_scored").alias("avg_sentiment"))


def video_upsert(spark: SparkSession, folder: str, out: str, files: str | None = None) -> DataFrame:
    """Merge stored hits into the current-state table batch by batch."""
    videos = read_stream(spark, folder, "videos", files)
    table = f"{out}/current"
    q = (videos.writeStream.foreachBatch(lambda df, _: upserts.merge_batch(spark, df, table))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    return upserts.current_videos(spark, table)


HOURLY = T.StructType([T.StructField("source", T.StringType()),
                       T.StructField("window_start", T.TimestampType()),
                       T.StructField("verdict", T.StringType()),
                       T.StructField("n_pages", T.LongType())])


def landing_hourly(spark: SparkSession, folder: str, out: str, files: dict | None = None) -> DataFrame:
    """Pages per (source, UTC hour of fetched_at, verdict).  No watermark:
    every hour window stays open, so a page however late updates its hour."""
    search, stats_p, comments_p = _page_streams(spark, folder, files)
    tagged = SL.tagged_pages(search, stats_p, comments_p).dropDuplicates(["source", "page_seq"])
    verdicts = tagged.select("source", "fetched_at",
                             validation.verdict_of(F.col("source"), F.col("status"),
                                                   F.col("payload")).alias("verdict"))
    counts = (verdicts.groupBy("source", F.window("fetched_at", "1 hour").alias("w"), "verdict")
              .agg(F.count(F.lit(1)).alias("n_pages"))
              .select("source", F.col("w.start").alias("window_start"), "verdict", "n_pages"))
    table = f"{out}/hourly"
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda df, epoch: V.add_batch(spark, table, df, epoch))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    return V.newest(spark, table, ["source", "window_start", "verdict"], HOURLY)


TRENDS = T.StructType([T.StructField("day", T.DateType()),
                       T.StructField("tag", T.StringType()),
                       T.StructField("n", T.LongType())])


def tag_trends(spark: SparkSession, folder: str, out: str, files: str | None = None) -> DataFrame:
    """Hashtag occurrences per UTC day of landing from streamed search pages."""
    pages = read_stream(spark, folder, "search_pages", files)
    hits = L.search_hits(pages).where(F.col("title").isNotNull())
    tags = hits.select(TF.timestamp_utc_day("fetched_at").alias("day"),
                       F.explode(X.hashtags("title")).alias("tag"))
    counts = tags.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n"))
    table = f"{out}/trends"
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda df, epoch: V.add_batch(spark, table, df, epoch))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    return V.newest(spark, table, ["day", "tag"], TRENDS)


def land_comments(spark: SparkSession, folder: str, out: str, files: dict | None = None) -> DataFrame:
    """Land comment pages continuously; per-video state keeps the limit,
    the cut after a failed page and re-delivery checks across batches."""
    search, stats_p, comments_p = _page_streams(spark, folder, files)
    tagged = SL.tagged_pages(search, stats_p, comments_p)
    state, table = f"{out}/state", f"{out}/video_comments"
    q = (tagged.writeStream
         .foreachBatch(lambda df, _: SL.land_batch(spark, df, state, table))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    if snapshots.table_exists(spark, table):
        return spark.read.schema(SL.COMMENTS).parquet(table)
    return spark.createDataFrame([], SL.COMMENTS)


DEDUP_PAGES_SQL = """
SELECT DISTINCT 'search' AS source, page_seq, fetched_at, payload FROM search_pages
UNION ALL SELECT DISTINCT 'stats', page_seq, fetched_at, payload FROM stats_pages
UNION ALL SELECT DISTINCT 'comment', page_seq, fetched_at, payload FROM comment_pages
"""

LANDING_HOURLY_SQL = f"""
WITH pages AS (
  SELECT DISTINCT 'search' AS source, page_seq, fetched_at, payload, 200 AS status FROM search_pages
  UNION ALL SELECT DISTINCT 'stats', page_seq, fetched_at, payload, 200 FROM stats_pages
  UNION ALL SELECT DISTINCT 'comment', page_seq, fetched_at, payload, status FROM comment_pages
), v AS (
  SELECT p.source, p.fetched_at, x.verdict
  FROM pages p JOIN ({validation.VALIDATE_LANDED_PAGES_SQL}) x
    ON x.source = p.source AND x.page_seq = p.page_seq
)
SELECT source, to_timestamp((epoch(fetched_at)::BIGINT // 3600) * 3600) AS window_start, verdict,
       count(*) AS n_pages
FROM v GROUP BY ALL
"""

TAG_TRENDS_SQL = f"""
WITH hits AS (
  SELECT h.title, p.fetched_at FROM ({L.SEARCH_FLATTEN_SQL}) h
  JOIN (SELECT DISTINCT page_seq, fetched_at FROM search_pages) p USING (page_seq)
  WHERE h.title IS NOT NULL
)
SELECT DATE '1970-01-01' + CAST(floor(epoch(fetched_at) / 86400) AS INTEGER) AS day, tag, count(*) AS n
FROM (SELECT fetched_at, unnest({FE.TAGS_SQL}) AS tag FROM hits) GROUP BY ALL
"""
