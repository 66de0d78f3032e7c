"""Incremental comment landing that gives the same table as the batch job.

Pages of the three page tables arrive in micro-batches, each table in
``page_seq`` order.  A batch is merged into per-video state kept as a
versioned table set:

* ``page_keys``: (source, page_seq) of every page already seen, so a
  re-delivered copy in a later batch adds nothing;
* ``failures``: each video's first failed comment page, after which its
  pages are cut;
* ``counts``: comments kept so far per video, for the per-video limit;
* ``hits`` and ``stats``: videos with a search hit, and each video's first
  valid statistics page (and whether it had an item);
* ``pending``: kept comments whose video is not (yet) a landed video.

All but ``pending`` hold only what each batch added and are combined when
read, so what a batch writes does not grow with the batches before it.

Comments of landed videos are appended to the output table, keyed by
``comment_seq``, before the state commits; a replayed batch recomputes the
same rows and the keyed append skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql import types as T

from shortlens.operators import landing as L
from shortlens.sources import pages as P
from shortlens.sources import snapshots
from shortlens.streaming import tables as V

PAGE_COLUMNS = ["source", "page_seq", "video_id", "fetched_at", "status", "payload"]

PAGE_KEYS = T.StructType([T.StructField("source", T.StringType()),
                          T.StructField("page_seq", T.LongType())])
FAILURES = T.StructType([T.StructField("video_id", T.StringType()),
                         T.StructField("first_failure", T.LongType())])
COUNTS = T.StructType([T.StructField("video_id", T.StringType()),
                       T.StructField("kept", T.LongType())])
HITS = T.StructType([T.StructField("video_id", T.StringType())])
STATS = T.StructType([T.StructField("video_id", T.StringType()),
                      T.StructField("stats_page_seq", T.LongType()),
                      T.StructField("has_item", T.BooleanType())])
COMMENTS = T.StructType([T.StructField("comment_seq", T.LongType()),
                         T.StructField("video_id", T.StringType()),
                         T.StructField("comment", T.StringType()),
                         T.StructField("sentiment_score", T.DoubleType()),
                         T.StructField("fetched_at", T.TimestampType())])
PROGRESS = T.StructType([T.StructField("next_page_seq", T.LongType())])


def tagged_pages(search_pages: DataFrame, stats_pages: DataFrame,
                 comment_pages: DataFrame) -> DataFrame:
    """The three page tables as one, with a ``source`` column."""
    def shape(df: DataFrame, source: str) -> DataFrame:
        cols = {c: F.col(c) for c in df.columns}
        return df.select(F.lit(source).alias("source"), "page_seq",
                         cols.get("video_id", F.lit(None).cast("string")).alias("video_id"),
                         "fetched_at",
                         cols.get("status", F.lit(200)).cast("int").alias("status"),
                         "payload")
    return (shape(search_pages, "search").unionByName(shape(stats_pages, "stats"))
            .unionByName(shape(comment_pages, "comment")))


def land_batch(spark: SparkSession, batch: DataFrame, state_dir: str, out_dir: str,
               per_video: int = L.COMMENTS_PER_VIDEO, progress: int | None = None) -> None:
    """Merge one batch of tagged pages into the state and append the newly
    landed comments to ``out_dir``."""
    seen = V.committed(spark, state_dir, "page_keys", PAGE_KEYS)
    pages = batch.select(*PAGE_COLUMNS).dropDuplicates(["source", "page_seq"]).join(
        seen, ["source", "page_seq"], "left_anti").persist()
    try:
        _merge(spark, pages, state_dir, out_dir, per_video, progress)
    finally:
        pages.unpersist()


def _merge(spark, pages, state_dir, out_dir, per_video, progress):
    def earlier(part, schema):
        return V.committed(spark, state_dir, part, schema)

    # Videos with a search hit.
    new_hits = L.search_hits(pages.where("source = 'search'")).select("video_id").distinct()
    hits = new_hits.unionByName(earlier("hits", HITS)).distinct()

    # First valid statistics page per video.
    stats_pages = pages.where("source = 'stats'").select(
        "page_seq", "video_id", P.parse_payload("payload", P.STATS_PAYLOAD).alias("j"))
    new_stats = (stats_pages.where(P.is_object(F.col("j")))
                 .select("video_id", F.struct(
                     F.col("page_seq").alias("stats_page_seq"),
                     (F.coalesce(F.size("j.items"), F.lit(0)) > 0).alias("has_item")).alias("s"))
                 .groupBy("video_id").agg(F.min("s").alias("s")))
    old_stats = earlier("stats", STATS).select("video_id", F.struct("stats_page_seq", "has_item").alias("s"))
    stats = (new_stats.unionByName(old_stats).groupBy("video_id").agg(F.min("s").alias("s"))
             .select("video_id", "s.has_item"))
    landed = hits.join(stats.where("has_item").select("video_id"), "video_id", "left_semi")

    # Failures and usable comment pages.
    comments_p = pages.where("source = 'comment'")
    parsed = comments_p.select("page_seq", "video_id", "fetched_at", "status",
                               P.parse_payload("payload", P.COMMENT_PAYLOAD).alias("j"))
    failed = (F.col("status") != 200) | ~P.is_object(F.col("j")) | F.col("j.items").isNull()
    batch_fail = parsed.where(failed).groupBy("video_id").agg(F.min("page_seq").alias("first_failure"))
    failures = (batch_fail.unionByName(earlier("failures", FAILURES))
                .groupBy("video_id").agg(F.min("first_failure").alias("first_failure")))
    usable = (parsed.where(~failed).join(failures, "video_id", "left")
              .where(F.col("first_failure").isNull() | (F.col("page_seq") < F.col("first_failure"))))
    rows = usable.select(
        "video_id", "fetched_at", "page_seq",
        F.posexplode(F.transform("j.items",
                                 lambda it: it["snippet"]["topLevelComment"]["snippet"]["textDisplay"]))
        .alias("position", "comment"))
    rows = rows.select((F.lit(L.COMMENTS_PER_PAGE) * F.col("page_seq") + F.col("position")).alias("comment_seq"),
                       "video_id", "comment", F.lit(0.0).alias("sentiment_score"), "fetched_at")

    # Per-video limit across batches.  The first filter is a window group
    # limit (at most ``per_video`` rows per video leave each task); the
    # second subtracts what earlier batches already kept.
    old_counts = earlier("counts", COUNTS).groupBy("video_id").agg(F.sum("kept").alias("kept"))
    first_n = (rows.withColumn("rn", F.row_number().over(W.partitionBy("video_id").orderBy("comment_seq")))
               .where(F.col("rn") <= per_video))
    ranked = (first_n.join(old_counts, "video_id", "left")
              .where(F.coalesce("kept", F.lit(0)) + F.col("rn") <= per_video))
    kept = ranked.select(*COMMENTS.fieldNames())
    new_counts = kept.groupBy("video_id").agg(F.count(F.lit(1)).alias("kept"))

    candidates = kept.unionByName(V.latest(spark, state_dir, "pending", COMMENTS))
    emit = candidates.join(landed, "video_id", "left_semi").select(*COMMENTS.fieldNames())
    pending = candidates.join(landed, "video_id", "left_anti").select(*COMMENTS.fieldNames())

    snapshots.append_new(emit, out_dir, ["comment_seq"])
    parts = {"page_keys": pages.select("source", "page_seq"), "hits": new_hits,
             "stats": new_stats.select("video_id", "s.*"), "failures": batch_fail,
             "counts": new_counts, "pending": pending}
    if progress is not None:
        parts["progress"] = spark.createDataFrame([(progress,)], PROGRESS)
    V.commit(spark, state_dir, parts)


def committed_progress(spark: SparkSession, state_dir: str) -> int | None:
    versions = V.committed_versions(spark, state_dir)
    if not versions:
        return None
    row = spark.read.schema(PROGRESS).parquet(
        f"{V.version_path(state_dir, versions[-1])}/progress").first()
    return row["next_page_seq"] if row else None


def land_in_batches(spark: SparkSession, search_pages: DataFrame, stats_pages: DataFrame,
                    comment_pages: DataFrame, state_dir: str, out_dir: str,
                    pages_per_batch: int, max_batches: int | None = None) -> DataFrame:
    """Land pages in batches of increasing ``page_seq``, committing after
    each; a call after a stop resumes from the last commit.  A batch spans
    ``pages_per_batch`` pages, or as many as lie before it if these are more:
    it reads the state of all earlier ones, which would otherwise outgrow the
    work on its own pages.  Returns the comment table."""
    tagged = tagged_pages(search_pages, stats_pages, comment_pages)
    top = tagged.agg(F.max("page_seq").alias("m")).first()["m"]
    lo = committed_progress(spark, state_dir) or 0
    done = 0
    while top is not None and lo <= top and (max_batches is None or done < max_batches):
        hi = lo + max(pages_per_batch, lo)
        batch = tagged.where((F.col("page_seq") >= lo) & (F.col("page_seq") < hi))
        land_batch(spark, batch, state_dir, out_dir, progress=hi)
        lo, done = hi, done + 1
    if snapshots.table_exists(spark, out_dir):
        return spark.read.schema(COMMENTS).parquet(out_dir)
    return spark.createDataFrame([], COMMENTS)
