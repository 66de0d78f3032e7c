"""Validation of landed pages before flattening: count re-deliveries and give
each distinct page a verdict, so malformed and error pages can be
quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shortlens.sources import pages as P

VERDICT_COLUMNS = ["source", "page_seq", "video_id", "copies", "verdict", "n_items"]


# Envelope of any page: items are kept as JSON text, as only their number
# matters here.
ANY_PAGE = T.StructType([
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField(P.CORRUPT, T.StringType()),
])


def verdict_of(source: Column, status: Column, payload: Column) -> Column:
    """'malformed' if the payload is not a JSON object; else 'error' for a
    status other than 200 or a top-level error member; else 'no_items' when
    items is absent (or empty, for statistics pages); else 'ok'."""
    j = P.parse_payload(payload, ANY_PAGE)
    items = j["items"]
    no_items = items.isNull() | ((source == "stats") & (F.size(items) == 0))
    return (F.when(~P.is_object(j), F.lit("malformed"))
            .when((status != 200) | F.array_contains(F.json_object_keys(payload), "error"), F.lit("error"))
            .when(no_items, F.lit("no_items"))
            .otherwise(F.lit("ok")))


def item_count(payload: Column) -> Column:
    j = P.parse_payload(payload, ANY_PAGE)
    return F.when(P.is_object(j), F.size(j["items"])).cast("int")


def _verdicts(pages: DataFrame, source: str) -> DataFrame:
    has_video = "video_id" in pages.columns
    has_status = "status" in pages.columns
    status = F.col("status") if has_status else F.lit(200)
    # Verdicts come before copies are counted, so payloads are not shuffled.
    judged = pages.select(
        "page_seq", (F.col("video_id") if has_video else F.lit(None).cast("string")).alias("video_id"),
        verdict_of(F.lit(source), status, F.col("payload")).alias("verdict"), item_count(F.col("payload")).alias("n_items"))
    return judged.groupBy("page_seq").agg(
        F.count(F.lit(1)).cast("int").alias("copies"), F.any_value("video_id").alias("video_id"),
        F.any_value("verdict").alias("verdict"), F.any_value("n_items").alias("n_items")).select(
        F.lit(source).alias("source"), *VERDICT_COLUMNS[1:])


def validate_landed_pages(search_pages: DataFrame, stats_pages: DataFrame,
                          comment_pages: DataFrame) -> DataFrame:
    """One row per distinct (source, page_seq) with copies, verdict and item
    count."""
    return (_verdicts(search_pages, "search")
            .unionByName(_verdicts(stats_pages, "stats"))
            .unionByName(_verdicts(comment_pages, "comment")))


def page_verdict_counts(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy("source", "verdict").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("copies").alias("n_rows"))


VALIDATE_LANDED_PAGES_SQL = """
WITH pages AS (
  SELECT 'search' AS source, page_seq, NULL::VARCHAR AS video_id, count(*) AS copies,
         any_value(payload) AS payload, 200 AS status FROM search_pages GROUP BY page_seq
  UNION ALL
  SELECT 'stats', page_seq, any_value(video_id), count(*), any_value(payload), 200
  FROM stats_pages GROUP BY page_seq
  UNION ALL
  SELECT 'comment', page_seq, any_value(video_id), count(*), any_value(payload), any_value(status)
  FROM comment_pages GROUP BY page_seq
), checked AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
  FROM pages
), flagged AS (
  SELECT *, CASE WHEN ok THEN payload END AS good FROM checked
)
SELECT source, page_seq, video_id, CAST(copies AS INTEGER) AS copies,
       CASE WHEN NOT ok THEN 'malformed'
            WHEN status <> 200 OR json_extract(good, '$.error') IS NOT NULL THEN 'error'
            WHEN json_type(good, '$.items') IS NULL
                 OR (source = 'stats' AND json_array_length(good, '$.items') = 0) THEN 'no_items'
            ELSE 'ok' END AS verdict,
       CAST(json_array_length(good, '$.items') AS INTEGER) AS n_items
FROM flagged
"""
