"""Row features of stored videos: publish hour and period, hashtags, cleaned
titles and keyword tokens, engagement rates and the like-rate segment; and
the frequency tables behind the top tags and keyword vocabulary.

Row features are projections (no shuffle).  Frequencies explode arrays and
count with map-side partial aggregation, so a tag carried by a third of all
titles costs one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shortlens.functions import rates as R
from shortlens.functions import text as X
from shortlens.functions import timefns as TF
from shortlens.operators.sentiment import bounded_pairs

TOP_TAGS = 20
TOP_KEYWORDS = 15
MAX_STOP_WORDS = 100_000

# Label sets of the two category features, fixed by construction.
PERIOD_LABELS = (TF.EARLY_HOURS, TF.MORNING, TF.MIDDAY, TF.EVENING)
SEGMENT_LABELS = (R.SHORT, R.MEDIUM, R.LONG)


# --- time ------------------------------------------------------------------

def with_period(df: DataFrame, time_col: str = "publish_time") -> DataFrame:
    return (df.withColumn("publish_hour", TF.publish_hour(time_col))
            .withColumn("period", TF.time_period("publish_hour")))


def label_codes(labels: list[str], order: list[str] | None = None) -> dict[str, int]:
    """0-based rank of each observed label in code-point order, or in the
    explicit ``order`` when one is given (observed labels missing from it get
    no code, and an absent label shifts later codes)."""
    observed = set(labels)
    ranked = [x for x in order if x in observed] if order is not None else sorted(observed)
    return {lab: i for i, lab in enumerate(ranked)}


def observed_labels(df: DataFrame, column: str, universe: tuple) -> list[str]:
    """Distinct values of a category column whose values come from a fixed
    set; at most ``len(universe)`` values reach the driver."""
    rows = df.select(column).distinct().limit(len(universe) + 1).collect()
    found = [r[0] for r in rows]
    unknown = [v for v in found if v not in universe]
    if unknown:
        raise ValueError(f"unexpected labels in {column}: {unknown[:5]}")
    return found


def code_of(column: str, codes: dict[str, int]):
    expr = F.lit(None).cast("int")
    for label, code in codes.items():
        expr = F.when(F.col(column) == label, F.lit(code)).otherwise(expr)
    return expr


def time_period(videos: DataFrame) -> DataFrame:
    """Publish hour (UTC), period and the period's code among the periods
    present."""
    rows = with_period(videos).select("ingest_seq", "video_id", "publish_hour", "period")
    codes = label_codes(observed_labels(rows, "period", PERIOD_LABELS))
    return rows.withColumn("period_code", code_of("period", codes))


PUBLISH_EPOCH_SQL = r"""
CASE WHEN regexp_full_match(publish_time, '(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      AND try_cast(substr(publish_time, 1, 10) AS DATE) IS NOT NULL
      AND CAST(substr(publish_time, 1, 4) AS INT) >= 1
      AND CAST(substr(publish_time, 12, 2) AS INT) <= 23
      AND CAST(substr(publish_time, 15, 2) AS INT) <= 59
      AND CAST(substr(publish_time, 18, 2) AS INT) <= 59
      AND (length(regexp_extract(publish_time, '([+-]\d{2}:\d{2})$', 1)) = 0
           OR (CAST(substr(regexp_extract(publish_time, '([+-]\d{2}:\d{2})$', 1), 2, 2) AS INT) <= 23
               AND CAST(substr(regexp_extract(publish_time, '([+-]\d{2}:\d{2})$', 1), 5, 2) AS INT) <= 59))
 THEN epoch(CAST(substr(publish_time, 1, 10) AS DATE))::BIGINT
      + CAST(substr(publish_time, 12, 2) AS BIGINT) * 3600
      + CAST(substr(publish_time, 15, 2) AS BIGINT) * 60
      + CAST(substr(publish_time, 18, 2) AS BIGINT)
      - CASE WHEN length(regexp_extract(publish_time, '([+-]\d{2}:\d{2})$', 1)) = 0 THEN 0
             ELSE (CASE WHEN substr(regexp_extract(publish_time, '([+-]\d{2}:\d{2})$', 1), 1, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr(regexp_extract(publish_time, '([+-]\d{2}:\d{2})$', 1), 2, 2) AS BIGINT) * 3600
                     + CAST(substr(regexp_extract(publish_time, '([+-]\d{2}:\d{2})$', 1), 5, 2) AS BIGINT) * 60)
        END
END
"""

PERIOD_SQL = """
CASE WHEN h BETWEEN 0 AND 6 THEN '凌晨' WHEN h BETWEEN 7 AND 12 THEN '早上'
     WHEN h BETWEEN 13 AND 18 THEN '中午' ELSE '晚上' END
"""

TIME_PERIOD_SQL = f"""
WITH e AS (SELECT ingest_seq, video_id, {PUBLISH_EPOCH_SQL} AS secs FROM videos),
h AS (SELECT ingest_seq, video_id, CAST(((secs // 3600) % 24 + 24) % 24 AS INTEGER) AS h FROM e),
p AS (SELECT ingest_seq, video_id, h AS publish_hour, {PERIOD_SQL} AS period FROM h)
SELECT ingest_seq, video_id, publish_hour, period,
       CAST(dense_rank() OVER (ORDER BY period) - 1 AS INTEGER) AS period_code
FROM p
"""


# --- hashtags and title text ------------------------------------------------

def extract_tags(videos: DataFrame) -> DataFrame:
    return (videos.where(F.col("title").isNotNull())
            .select("ingest_seq", "video_id", X.hashtags("title").alias("tags"))
            .withColumn("tag_num", F.size("tags")))


TAGS_SQL = r"""
CASE WHEN len(regexp_extract_all(title, '#([\p{L}\p{N}_]+)', 1)) = 0 THEN ['no_tag']
     ELSE regexp_extract_all(title, '#([\p{L}\p{N}_]+)', 1) END
"""

EXTRACT_TAGS_SQL = f"""
SELECT ingest_seq, video_id, {TAGS_SQL} AS tags, CAST(len({TAGS_SQL}) AS INTEGER) AS tag_num
FROM videos WHERE title IS NOT NULL
"""


def clean_title(videos: DataFrame) -> DataFrame:
    return (videos.where(F.col("title").isNotNull())
            .select("ingest_seq", "video_id", X.clean_title("title").alias("clean_title")))


# DuckDB lower-cases with the simple mapping; a capital sigma that ends a
# word is mapped to the final form first, and a dotted capital I to i plus a
# combining dot, as the full mapping does.
CLEAN_TITLE_EXPR_SQL = r"""
lower(replace(regexp_replace(regexp_replace(
  regexp_replace(regexp_replace(title, '#[\p{L}\p{N}_]+', '', 'g'),
                 '[^\p{L}\p{N}_\p{Z}\t-\r\x1c-\x1f\x85]', '', 'g'),
  '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g'),
  '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g'), 'İ', 'i̇'))
"""

CLEAN_TITLE_SQL = f"""
SELECT ingest_seq, video_id, {CLEAN_TITLE_EXPR_SQL} AS clean_title FROM videos WHERE title IS NOT NULL
"""


def stop_word_list(stop_words: DataFrame, bound: int = MAX_STOP_WORDS) -> list[str] | None:
    pairs = bounded_pairs(stop_words.select("word", F.lit(1).alias("one")), "word", "one", bound)
    return None if pairs is None else sorted(pairs)


def with_tokens(df: DataFrame, stop_words: DataFrame, key: str = "ingest_seq",
                title: str = "title", bound: int = MAX_STOP_WORDS) -> DataFrame:
    """Add ``tokens``: keyword runs of the cleaned title minus stop words.
    Stop words within ``bound`` are shipped as a literal list; a larger list
    is applied with an anti join and the tokens regrouped by ``key``."""
    runs = X.keyword_runs(X.clean_title(title))
    words = stop_word_list(stop_words, bound)
    if words is not None:
        return df.withColumn("tokens", X.drop_words(runs, words))
    exploded = df.select(key, F.posexplode(runs).alias("pos", "tok"))
    kept = exploded.join(stop_words.select(F.col("word").alias("tok")), "tok", "left_anti")
    regrouped = kept.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "tok"))), lambda x: x["tok"]).alias("tokens"))
    return (df.join(regrouped, key, "left")
            .withColumn("tokens", F.when(F.col(title).isNull(), F.lit(None))
                        .otherwise(F.coalesce("tokens", F.array().cast("array<string>")))))


def title_tokens(videos: DataFrame, stop_words: DataFrame) -> DataFrame:
    titled = videos.where(F.col("title").isNotNull()).select("ingest_seq", "video_id", "title")
    return with_tokens(titled, stop_words).select("ingest_seq", "video_id", "tokens")


TITLE_TOKENS_SQL = f"""
WITH stops AS (SELECT list(word) AS words FROM stop_words)
SELECT ingest_seq, video_id,
       list_filter(regexp_extract_all({CLEAN_TITLE_EXPR_SQL}, '[\\p{{L}}\\p{{N}}_]{{2,}}', 0),
                   lambda t: NOT list_contains(words, t)) AS tokens
FROM videos, stops WHERE title IS NOT NULL
"""


def tag_frequency(tagged: DataFrame) -> DataFrame:
    return (tagged.select(F.explode("tags").alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("n")))


TAG_FREQUENCY_SQL = f"""
SELECT tag, count(*) AS n FROM (SELECT unnest(tags) AS tag FROM ({EXTRACT_TAGS_SQL})) GROUP BY tag
"""


def term_frequency(tokenized: DataFrame) -> DataFrame:
    return (tokenized.select(F.explode("tokens").alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n")))


TERM_FREQUENCY_SQL = f"""
SELECT term, count(*) AS n FROM (SELECT unnest(tokens) AS term FROM ({TITLE_TOKENS_SQL})) GROUP BY term
"""


def top_tags(freq: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """The ``k`` most frequent tags, ties by tag in code-point order."""
    top = freq.orderBy(F.desc("n"), F.asc("tag")).limit(k)
    return top.select(F.row_number().over(W.orderBy(F.desc("n"), F.asc("tag"))).alias("rank"),
                      "tag", "n")


TOP_TAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n
FROM ({TAG_FREQUENCY_SQL}) ORDER BY n DESC, tag LIMIT 20
"""


def top_keywords(freq: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """The ``k`` most frequent terms, listed in code-point order."""
    top = freq.orderBy(F.desc("n"), F.asc("term")).limit(k)
    return top.select(F.row_number().over(W.orderBy(F.asc("term"))).alias("position"), "term", "n")


TOP_KEYWORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY term) AS INTEGER) AS position, term, n FROM (
  SELECT term, n FROM ({TERM_FREQUENCY_SQL}) ORDER BY n DESC, term LIMIT 15)
"""


def top_list(df: DataFrame, column: str, order: str, k: int) -> list[str]:
    """The (at most ``k``) values of a top-k table, in ``order``."""
    return [r[0] for r in df.orderBy(order).select(column).limit(k).collect()]


# --- rates -----------------------------------------------------------------

def engagement_rates(videos: DataFrame) -> DataFrame:
    return (videos.where(F.col("views") > 0)
            .select("ingest_seq", "video_id",
                    R.like_rate().alias("like_rate"), R.comment_rate().alias("comment_rate"))
            .withColumn("segment", R.like_rate_segment("like_rate")))


SEGMENT_SQL = """
CASE WHEN like_rate < 0.01 THEN '短时长' WHEN like_rate <= 0.05 THEN '中时长' ELSE '长时长' END
"""

ENGAGEMENT_RATES_SQL = f"""
SELECT ingest_seq, video_id, like_rate, comment_rate, {SEGMENT_SQL} AS segment FROM (
  SELECT ingest_seq, video_id, likes::DOUBLE / views AS like_rate,
         comments_count::DOUBLE / views AS comment_rate
  FROM videos WHERE views > 0)
"""


def label_encode(videos: DataFrame) -> DataFrame:
    """Code table of the period and segment labels with their row counts."""
    periods = (with_period(videos).groupBy("period").agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("time_period").alias("feature"), F.col("period").alias("label"), "n"))
    segments = (engagement_rates(videos).groupBy("segment").agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit("duration_segment").alias("feature"), F.col("segment").alias("label"), "n"))
    both = periods.unionByName(segments)
    # Each feature has at most four labels, so this window sorts a handful of rows.
    code = F.dense_rank().over(W.partitionBy("feature").orderBy("label")) - 1
    return both.select("feature", "label", code.cast("int").alias("code"), "n")


LABEL_ENCODE_SQL = f"""
WITH e AS (SELECT {PUBLISH_EPOCH_SQL} AS secs FROM videos),
h AS (SELECT CAST(((secs // 3600) % 24 + 24) % 24 AS INTEGER) AS h FROM e),
labels AS (
  SELECT 'time_period' AS feature, {PERIOD_SQL} AS label FROM h
  UNION ALL
  SELECT 'duration_segment', {SEGMENT_SQL} FROM (SELECT likes::DOUBLE / views AS like_rate FROM videos WHERE views > 0)
)
SELECT feature, label, CAST(dense_rank() OVER (PARTITION BY feature ORDER BY label) - 1 AS INTEGER) AS code, n
FROM (SELECT feature, label, count(*) AS n FROM labels GROUP BY feature, label)
"""


def tag_multi_hot(tagged: DataFrame, tops: DataFrame) -> DataFrame:
    """Long form of the top-tag flags: one row per (row, top tag it carries).
    ``tops`` has at most ``TOP_TAGS`` rows, so the join broadcasts it."""
    carried = tagged.select("ingest_seq", F.explode(F.array_distinct("tags")).alias("tag"))
    return (carried.join(F.broadcast(tops.select("tag", F.col("rank").alias("tag_rank"))), "tag")
            .select("ingest_seq", "tag", "tag_rank"))


TAG_MULTI_HOT_SQL = f"""
WITH t AS ({EXTRACT_TAGS_SQL}), top AS ({TOP_TAGS_SQL})
SELECT DISTINCT t.ingest_seq, top.tag, top.rank AS tag_rank
FROM t, top WHERE list_contains(t.tags, top.tag)
"""


def term_count(tokens: str, term: str):
    """Occurrences of ``term`` in an array of tokens."""
    return F.size(F.filter(F.col(tokens), lambda t: t == F.lit(term)))


def keyword_counts(tokenized: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Long form of the keyword counts: one row per (row, vocabulary term it
    uses) with the number of uses.  Counting happens inside each row."""
    counts = F.array(*[
        F.struct(F.lit(term).alias("term"), F.lit(pos).alias("position"),
                 term_count("tokens", term).alias("n"))
        for pos, term in enumerate(vocabulary, start=1)]) if vocabulary else F.array()
    rows = tokenized.select("ingest_seq", F.explode(counts).alias("c"))
    return (rows.where(F.col("c.n") > 0)
            .select("ingest_seq", F.col("c.term").alias("term"),
                    F.col("c.position").cast("int").alias("position"),
                    F.col("c.n").cast("int").alias("n")))


KEYWORD_COUNTS_SQL = f"""
WITH t AS ({TITLE_TOKENS_SQL}), top AS ({TOP_KEYWORDS_SQL})
SELECT t.ingest_seq, top.term, top.position,
       CAST(len(list_filter(t.tokens, lambda x: x = top.term)) AS INTEGER) AS n
FROM t, top WHERE list_contains(t.tokens, top.term)
"""
