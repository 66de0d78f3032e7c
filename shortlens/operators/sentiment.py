"""Score stored comments with the lexicon-based compound sentiment.

A word table of up to ``max_lookup_words`` rows becomes part of the scoring
expression, so every comment is scored where it is read and no comment text is
shuffled.  With a larger word table each comment is exploded into its tokens,
which are joined to the table and regrouped inside one hash partitioning of the
comments.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlens.functions import sentiment as S

MAX_LOOKUP_WORDS = 100_000


def bounded_pairs(df: DataFrame, key: str, value: str, bound: int) -> dict | None:
    """The (key, value) pairs of a small table, or None if it has more than
    ``bound`` rows.  At most ``bound + 1`` rows reach the driver."""
    rows = df.select(key, value).limit(bound + 1).collect()
    if len(rows) > bound:
        return None
    return {r[0]: r[1] for r in rows}


def word_table(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One row per word: its valence and modifier kind (either may be null)."""
    return (lexicon.select(F.col("token").alias("low"), F.col("valence").alias("val"))
            .join(modifiers.select(F.col("token").alias("low"), "kind"), "low", "full"))


def lookup_buckets(words: list) -> list[list[dict]]:
    """The rows of a word table dealt by the checksum of their word, about one
    to a bucket, so that a lookup does not slow down as the table grows."""
    buckets: list[list[dict]] = [[] for _ in range(len(words) + 1)]
    for row in words:
        if row["low"] is not None:
            buckets[zlib.crc32(row["low"].encode()) % len(buckets)].append(row.asDict())
    return buckets


def looked_up(tokens: Column, words: list) -> Column:
    """The tokens with their capitals flag and their entry in ``words``."""
    buckets = lookup_buckets(words)
    table = F.from_json(F.lit(json.dumps(buckets)), "array<array<struct<low string, val double, kind string>>>")

    def entry(low: Column) -> Column:
        bucket = F.get(table, (F.crc32(low.cast("binary")) % len(buckets)).cast("int"))
        return F.get(F.filter(bucket, lambda w: w["low"] == low), F.lit(0))

    lowered = F.transform(tokens, lambda t: F.struct(t.alias("tok"), F.lower(t).alias("low")))
    found = F.transform(lowered, lambda t: F.struct(
        t["tok"].alias("tok"), ((F.upper(t["tok"]) == t["tok"]) & (t["low"] != t["tok"])).alias("caps"),
        entry(t["low"]).alias("word")))
    return F.transform(found, lambda t: F.struct(
        t["tok"].alias("tok"), t["caps"].alias("caps"), t["word"]["val"].alias("val"), t["word"]["kind"].alias("kind")))


def score_comments(comments: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                   key: str = "comment_seq", text: str = "comment",
                   out: str = "sentiment_score",
                   max_lookup_words: int = MAX_LOOKUP_WORDS) -> DataFrame:
    """Replace (or add) ``out`` with the compound score of ``text``; ``key``
    must identify a comment row."""
    words = word_table(lexicon, modifiers)
    known = words.limit(max_lookup_words + 1).collect()
    if len(known) > max_lookup_words:
        return score_by_join(comments, words, key, text, out)
    # The array of one binds the looked-up tokens, which the score reads several times.
    info = F.array(looked_up(S.tokens(text), known))
    return comments.withColumn(out, F.get(F.transform(info, lambda i: S.compound(i, F.col(text))), F.lit(0)))


def score_by_join(comments: DataFrame, words: DataFrame, key: str, text: str, out: str) -> DataFrame:
    """Scores with a word table of any size."""
    others = [c for c in comments.columns if c not in (key, out)]
    parted = comments.repartition(key)
    toks = parted.select(key, *others, F.posexplode_outer(S.tokens(text)).alias("pos", "tok"))
    # Only a comment's first token row carries its text and other columns.
    first_row = F.coalesce(F.col("pos"), F.lit(0)) == 0
    toks = toks.select(key, "pos", "tok", *[F.when(first_row, F.col(c)).alias(c) for c in others])
    looked = toks.withColumn("low", F.lower("tok")).join(words, "low", "left")
    entry = F.when(F.col("tok").isNotNull(), F.struct(
        "pos", "tok", ((F.upper("tok") == F.col("tok")) & (F.col("low") != F.col("tok"))).alias("caps"),
        "val", "kind"))
    grouped = looked.groupBy(key).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in others],
        F.array_sort(F.collect_list(entry)).alias("_entries"))
    info = F.transform("_entries", lambda x: F.struct(
        x["tok"].alias("tok"), x["caps"].alias("caps"), x["val"].alias("val"), x["kind"].alias("kind")))
    scored = S.with_compound(grouped.withColumn("_info", info), "_info", text, out)
    return scored.select(*comments.columns, *([out] if out not in comments.columns else []))


def lexicon_gaps(comments: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Tokens that neither word table holds, in lower case: how often they
    occur, in how many comments, and the mean score of those comments.  The
    counts combine before the shuffle, so a frequent word stays cheap."""
    scored = score_comments(comments, lexicon, modifiers)
    words = scored.select("sentiment_score", F.array_sort(
        F.transform(S.tokens("comment"), F.lower)).alias("words"))
    # In sorted order a word's first occurrence differs from the word before.
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("words"))
    marked = words.select("sentiment_score", F.explode(F.zip_with(
        "words", before, lambda word, last: F.struct(
            word.alias("token"), (~word.eqNullSafe(last)).alias("first")))).alias("w"))
    in_comment = F.when(F.col("w.first"), F.col("sentiment_score"))
    counts = (marked.where(F.col("w.token").isNotNull()).groupBy(F.col("w.token").alias("token")).agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.count_if("w.first").alias("n_comments"),
        F.avg(in_comment).alias("mean_score")))
    known = lexicon.select("token").unionByName(modifiers.select("token"))
    return counts.join(known, "token", "left_anti")
