"""Title text functions: hashtags, cleaned titles and keyword tokens.

Word characters are Unicode letters, Unicode numbers and the underscore; white
space is the Unicode space separators, tab to carriage return, U+001C to
U+001F and U+0085.  These classes match Python's Unicode ``\\w`` and ``\\s``,
so titles tokenise the same way in Spark and in Python tools.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}_]"
SPACE = r"[\p{Z}\t-\r\x1c-\x1f\x85]"
HASHTAG = "#(" + WORD + "+)"
NOT_WORD_OR_SPACE = r"[^\p{L}\p{N}_\p{Z}\t-\r\x1c-\x1f\x85]"
EDGE_SPACE = "^" + SPACE + "+|" + SPACE + "+$"
KEYWORD = WORD + "{2,}"

# Sentinel tag of a title without hashtags.
NO_TAG = "no_tag"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hashtags(title) -> Column:
    """Every '#' followed by a maximal run of word characters, in order, with
    case and repeats kept; ``['no_tag']`` when there is none.  HTML escapes are
    not decoded, so '&#39;' gives the tag '39'."""
    found = F.regexp_extract_all(_col(title), F.lit(HASHTAG), 1)
    return F.when(F.size(found) == 0, F.array(F.lit(NO_TAG))).otherwise(found)


def clean_title(title) -> Column:
    """Remove hashtags, delete characters that are neither word nor white
    space, strip edge white space and lower-case the rest."""
    t = F.regexp_replace(_col(title), F.lit("#" + WORD + "+"), F.lit(""))
    t = F.regexp_replace(t, F.lit(NOT_WORD_OR_SPACE), F.lit(""))
    t = F.regexp_replace(t, F.lit(EDGE_SPACE), F.lit(""))
    return F.lower(t)


def keyword_runs(cleaned) -> Column:
    """Maximal runs of two or more word characters, in order, repeats kept."""
    return F.regexp_extract_all(_col(cleaned), F.lit(KEYWORD), 0)


def drop_words(tokens, words: list[str]) -> Column:
    """Remove every token equal to one of ``words`` while keeping repeats and
    order of the others (``array_except`` would drop repeats)."""
    if not words:
        return _col(tokens)
    # A long list of literals is looked up in a hash set.
    return F.filter(_col(tokens), lambda t: ~t.isin(sorted(set(words))))
