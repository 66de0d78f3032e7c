"""Quality rules: a threshold table compiled into one projection.

A rule names a measure of the text with its least and greatest allowed
value.  ``kept`` is true when every rule holds; ``failed_rules`` names those
that do not.  All measures are built-in column expressions over the whole
text, so the verdict needs neither a user function nor a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlens.llm.common import WORD_BREAKS, read_table

# measure, least value, greatest value (None: no bound)
RULES = (
    ("n_words", 50, None),
    ("mean_word_chars", 2.5, 12.0),
    ("symbol_ratio", None, 0.1),          # symbols per word
    ("stop_word_ratio", 0.03, None),      # stop words per word
    ("duplicate_line_ratio", None, 0.5),  # repeated lines per line with a word
    ("repeat_word_ratio", None, 0.5),     # words inside repeated three-word windows
)

SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was with as on be at by this are or from an have not "
    "der die das und ist nicht ein eine mit auf den von zu im für dem des sich es als auch "
    "le la les et des un une du est que dans pour pas sur qui par au ce il en "
    "el los las y de una no se con por su para al lo como más del o a").split()


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over the whole ``text`` of every row, beside ``doc_id``.

    A null or blank text has no words and no lines; its counts are zero.
    Columns other than ``doc_id`` and ``text`` are ignored."""
    text = F.coalesce(F.col("text"), F.lit(""))
    staged = docs.select("doc_id", text.alias("text")).withColumns({
        "words": F.filter(F.split("text", WORD_BREAKS), lambda w: w != ""),
        "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    # Three-word windows as 64-bit hashes, numbered by their first word.
    word = lambda i: F.get("words", i)
    staged = staged.withColumn("windows", F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, word(i + 1), word(i + 2))))
    # Sorted, equal windows are neighbours.  Most texts repeat none: no sort.
    staged = staged.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    beside = lambda j: F.get("sorted", j)["h"]
    repeated = F.filter("sorted", lambda x, j: x["h"].eqNullSafe(beside(j + 1)) | x["h"].eqNullSafe(beside(j - 1)))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n")))["n"]
    stop_words = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_stop_words": F.size(F.filter("words", lambda w: w.isin(stop_words))),
    }
    return staged.select("doc_id", *(c.cast("long").alias(name) for name, c in counts.items()))


def ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def judge_quality(docs: DataFrame, rules=RULES) -> DataFrame:
    """Apply a threshold table to every row of ``docs``.

    Returns the counts of ``text_measures``, ``base_failed`` (too short, or
    mostly repeated three-word windows), ``failed_rules`` (names of the rules
    broken, in table order) and ``kept``."""
    measures = {
        "n_words": F.col("n_words"),
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
    }
    broken = []
    for name, least, most in rules:
        value = measures[name]
        outside = (value < least if least is not None else F.lit(False)) | (
            value > most if most is not None else F.lit(False))
        broken.append(F.when(outside, F.lit(name)))
    failed = F.array_compact(F.array(*broken))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_measures(docs).withColumns({"base_failed": base_failed, "failed_rules": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "failed_rules")
