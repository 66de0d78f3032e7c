"""Work on a standing crawl: appending newly landed pages to the stored
collections, and the requests that are still to be made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlens.operators import landing, validation
from shortlens.plans import datasets
from shortlens.sources import snapshots, standing


def page_span(pages: DataFrame, per_page: int) -> tuple | None:
    """Range of the sequence numbers that rows of ``pages`` can have."""
    low, high = pages.agg(F.min("page_seq"), F.max("page_seq")).first()
    return None if low is None else (per_page * low, per_page * high + per_page - 1)


def open_collection(stored: DataFrame, path: str, seq: str) -> int:
    """Start the standing table at ``path`` with the ``stored`` rows, unless it
    was started before.  Returns the number from which landed rows count."""
    spark, start = stored.sparkSession, f"{path}_start"
    if not snapshots.table_exists(spark, start):
        standing.append_rows(stored, path, seq)
        last = stored.agg(F.max(seq)).first()[0]
        spark.createDataFrame([(0 if last is None else last + 1,)], "next_seq long").write.parquet(start)
    return spark.read.parquet(start).first()["next_seq"]


def append_landed(landed: DataFrame, stored: DataFrame, path: str, seq: str, span: tuple | None) -> tuple[DataFrame, int]:
    """Append ``landed`` rows to the standing table at ``path``, behind the
    ``stored`` rows it began with and in their own order.  Rows that are there
    are not appended again.  Returns the table and how many rows it gained."""
    begin = open_collection(stored, path, seq)
    columns = stored.columns
    gained = 0 if span is None else standing.append_rows(
        landed.withColumn(seq, F.col(seq) + F.lit(begin)).select(*columns), path, seq, tuple(begin + x for x in span))
    return standing.stored_rows(stored.sparkSession, path, stored.schema, seq), gained


def append_pages(pages: tuple, stored: tuple, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append the records of landed search, statistics and comment ``pages`` to
    the ``videos`` and ``video_comments`` tables of ``folder``, which begin as
    the ``stored`` ones.  Comments without a text are left out.  Returns both
    tables and the number of rows that each gained."""
    search_pages, stats_pages, comment_pages = pages
    hits = landing.hits_with_statistics(search_pages, stats_pages)
    comments = landing.landed_comment_records(comment_pages, hits).where(F.col("comment").isNotNull())
    videos, new_videos = append_landed(hits, stored[0], f"{folder}/videos", "ingest_seq",
                                       page_span(search_pages, landing.HITS_PER_PAGE))
    texts, new_texts = append_landed(comments, stored[1], f"{folder}/video_comments", "comment_seq",
                                     page_span(comment_pages, landing.COMMENTS_PER_PAGE))
    return videos, texts, search_pages.sparkSession.createDataFrame(
        [("videos", new_videos), ("video_comments", new_texts)], "stage string, n long")


REQUEST = ["source", "subject", "page_token"]


def next_page_token(payload: str) -> Column:
    """The page's ``nextPageToken`` if it is a JSON string, else null."""
    token = F.try_variant_get(F.try_parse_json(F.col(payload)), "$.nextPageToken", "variant")
    return F.when(F.schema_of_variant(token) == "STRING", F.try_variant_get(token, "$", "string"))


def _landed_requests(pages: DataFrame, source: str, subject: str) -> DataFrame:
    """One row per landed page: its request, whether it answers it, and the
    token of the page after it.  Payloads are read before copies are removed,
    so they are not shuffled."""
    status = F.col("status") if "status" in pages.columns else F.lit(None).cast("int")
    token = F.col("page_token") if "page_token" in pages.columns else F.lit(None).cast("string")
    verdict = validation.verdict_of(F.lit(source), F.coalesce(status, F.lit(200)), F.col("payload"))
    return pages.select(
        F.lit(source).alias("source"), F.col(subject).alias("subject"), token.alias("page_token"),
        "page_seq", status.alias("status"), verdict.isin("ok", "no_items").alias("answers"),
        next_page_token("payload").alias("next_token")).dropDuplicates(["page_seq"])


def crawl_worklist(search_pages: DataFrame, stats_pages: DataFrame,
                   comment_pages: DataFrame) -> DataFrame:
    """Requests that no landed page answers: those that only failed, the pages
    that answered pages point to, and the statistics and first comments of
    every video found.  ``attempts`` counts the pages landed for a request."""
    landed = (_landed_requests(search_pages, "search", "query")
              .unionByName(_landed_requests(stats_pages, "stats", "video_id"))
              .unionByName(_landed_requests(comment_pages, "comment", "video_id")))
    following = (landed.where(F.col("answers") & (F.col("source") != "stats")
                              & F.col("next_token").isNotNull())
                 .select("source", "subject", F.col("next_token").alias("page_token")))
    found = landing.search_flatten(search_pages).select(
        F.explode(F.array(F.lit("stats"), F.lit("comment"))).alias("source"),
        F.col("video_id").alias("subject"), F.lit(None).cast("string").alias("page_token"))
    wanted = landed.drop("next_token").unionByName(following.unionByName(found),
                                                   allowMissingColumns=True)
    last = F.max(F.when(F.col("page_seq").isNotNull(), F.struct("page_seq", "status")))
    return (wanted.groupBy(*REQUEST)
            .agg(F.count("page_seq").alias("attempts"), last["status"].alias("last_status"),
                 F.coalesce(F.bool_or("answers"), F.lit(False)).alias("answered"))
            .where(~F.col("answered")).drop("answered")
            .select(*REQUEST, "attempts", "last_status"))


CRAWL_WORKLIST_SQL = f"""
WITH verdicts AS ({validation.VALIDATE_LANDED_PAGES_SQL}),
pages AS (
  SELECT DISTINCT 'search' AS source, page_seq, query AS subject, page_token, NULL::INTEGER AS status,
         payload FROM search_pages
  UNION ALL SELECT DISTINCT 'stats', page_seq, video_id, NULL, NULL, payload FROM stats_pages
  UNION ALL SELECT DISTINCT 'comment', page_seq, video_id, page_token, status, payload FROM comment_pages
), landed AS (
  SELECT p.*, v.verdict IN ('ok', 'no_items') AS answers
  FROM pages p JOIN verdicts v USING (source, page_seq)
), good AS (
  SELECT source, subject, CASE WHEN answers THEN payload END AS payload FROM landed
  WHERE answers AND source <> 'stats'
), wanted AS (
  SELECT source, subject, page_token FROM landed
  UNION SELECT source, subject, json_extract_string(payload, '$.nextPageToken') FROM good
        WHERE json_type(payload, '$.nextPageToken') = 'VARCHAR'
  UNION SELECT unnest(['stats', 'comment']), video_id, NULL FROM ({landing.SEARCH_FLATTEN_SQL})
)
SELECT w.source, w.subject, w.page_token, count(l.page_seq) AS attempts,
       arg_max(l.status, l.page_seq) AS last_status
FROM wanted w LEFT JOIN landed l ON l.source = w.source AND l.subject = w.subject
     AND l.page_token IS NOT DISTINCT FROM w.page_token
GROUP BY w.source, w.subject, w.page_token
HAVING NOT coalesce(bool_or(l.answers), false)
"""


def write_crawl(spark: SparkSession, pages: tuple, stored: tuple, collections: str,
                reports: str) -> DataFrame:
    """Append landed ``pages`` to the standing tables in ``collections`` and
    write the cleaned table, the rejected pages and the appended rows to
    ``reports``."""
    videos, comments, lexicon, modifiers = stored
    datasets.write_stage(validation.validate_landed_pages(*pages)
                         .where(F.col("verdict").isin("malformed", "error")), reports, "rejected_pages")
    videos, comments, gained = append_pages(pages, (videos, comments), collections)
    datasets.write_stage(gained, reports, "appended_rows")
    cleaned = datasets.cleaned_videos(videos, comments, lexicon, modifiers).drop("ingest_seq")
    return datasets.write_stage(cleaned, reports, "videos_cleaned")
