"""Lexicon-based compound sentiment of a comment, as native array expressions.

The rules follow the published VADER method (Hutto and Gilbert, ICWSM 2014):

* tokens are the white-space separated words; edge punctuation is stripped
  unless fewer than three characters would remain, and one-character tokens
  are dropped;
* a token's valence is its lexicon value (looked up in lower case), else 0;
* when some but not all tokens are ALL CAPS, an ALL-CAPS scored token gains
  the capitals increment in magnitude;
* each of the three preceding tokens, nearest first, may be a booster or
  dampener (adds or subtracts the scalar increment in the valence's
  direction, weighted by distance) or a negator (multiplies by the negation
  scalar);
* with a contrast word, valences before its first occurrence are halved and
  those after it multiplied by 1.5;
* the sum gains '!' and '?' emphasis in its direction, and is normalised to
  [-1, 1] as s / sqrt(s^2 + alpha), rounded to four places.

The expressions here split a text into tokens and fold tokens that already
carry their valence and modifier kind; ``operators.sentiment`` looks these up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shortlens.functions.text import SPACE

# Constants of the published method.
SCALAR_INCREMENT = 0.293        # booster / dampener step
CAPS_INCREMENT = 0.733          # ALL-CAPS emphasis
NEGATION_SCALAR = -0.74
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)   # for the tokens 1, 2 and 3 places back
CONTRAST_BEFORE = 0.5
CONTRAST_AFTER = 1.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MANY = 0.96
ALPHA = 15.0

BOOSTER = "booster"
DAMPENER = "dampener"
NEGATOR = "negator"
CONTRAST = "contrast"

# Python's string.punctuation, the characters stripped from token edges.
PUNCTUATION_CHARS = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    words = F.filter(F.split(_col(text), SPACE + "+"), lambda w: w != "")
    pairs = F.transform(words, lambda w: F.struct(
        w.alias("w"), F.btrim(w, F.lit(PUNCTUATION_CHARS)).alias("s")))
    stripped = F.transform(pairs, lambda p: F.when(F.length(p["s"]) < 3, p["w"]).otherwise(p["s"]))
    return F.filter(stripped, lambda w: F.length(w) > 1)


INFO = T.StructType([T.StructField("tok", T.StringType()), T.StructField("caps", T.BooleanType()),
                     T.StructField("val", T.DoubleType()), T.StructField("kind", T.StringType())])


def _modified(base: Column, prevs: list, cap_diff: Column) -> Column:
    """Apply the modifiers among the preceding tokens (nearest first, each
    with its distance weight) to a scored token's valence."""
    steps = F.array(*[F.struct(p.alias("p"), F.lit(w).alias("w")) for p, w in prevs])

    def step(acc, e):
        prev = e["p"]
        kind = prev["kind"]
        scalar = (F.when(kind == BOOSTER, F.lit(SCALAR_INCREMENT))
                  .when(kind == DAMPENER, F.lit(-SCALAR_INCREMENT))
                  .otherwise(F.lit(0.0)))
        scalar = F.when(acc < 0, -scalar).otherwise(scalar)
        scalar = F.when(
            kind.isin(BOOSTER, DAMPENER) & prev["caps"] & cap_diff,
            F.when(acc > 0, scalar + CAPS_INCREMENT).otherwise(scalar - CAPS_INCREMENT)
        ).otherwise(scalar)
        boosted = acc + scalar * e["w"]
        negated = F.when(kind == NEGATOR, boosted * NEGATION_SCALAR).otherwise(boosted)
        # A preceding token that is itself scored does not modify.
        applies = prev.isNotNull() & prev["val"].isNull()
        return F.when(applies, negated).otherwise(acc)

    return F.aggregate(steps, base, step)


def compound(info: Column, text: Column) -> Column:
    """Compound score of a token-info array and its comment text, as one
    fold over the tokens: the accumulator carries the last three tokens for
    the look-back and the running sum in token order, so every intermediate
    is bound once and the expression stays small wherever Catalyst moves it."""
    n = F.size(info)
    n_caps = F.size(F.filter(info, lambda x: x["caps"]))
    none = F.lit(None).cast(INFO)
    init = F.struct(
        ((n_caps > 0) & (n_caps < n)).alias("cap_diff"),
        F.exists(info, lambda x: F.coalesce(x["kind"] == CONTRAST, F.lit(False))).alias("has_contrast"),
        F.lit(False).alias("seen"), F.lit(0.0).alias("total"),
        none.alias("p1"), none.alias("p2"), none.alias("p3"))

    def step(acc, x):
        cd = acc["cap_diff"]
        base = F.when(x["caps"] & cd,
                      F.when(x["val"] > 0, x["val"] + CAPS_INCREMENT).otherwise(x["val"] - CAPS_INCREMENT)
                      ).otherwise(x["val"])
        prevs = [(acc["p1"], DISTANCE_WEIGHTS[0]), (acc["p2"], DISTANCE_WEIGHTS[1]),
                 (acc["p3"], DISTANCE_WEIGHTS[2])]
        v = F.when(x["val"].isNull(), F.lit(0.0)).otherwise(_modified(base.cast("double"), prevs, cd))
        is_contrast = F.coalesce(x["kind"] == CONTRAST, F.lit(False))
        weight = (F.when(~acc["has_contrast"], F.lit(1.0))
                  .when(is_contrast & ~acc["seen"], F.lit(1.0))
                  .when(acc["seen"], F.lit(CONTRAST_AFTER))
                  .otherwise(F.lit(CONTRAST_BEFORE)))
        return F.struct(cd.alias("cap_diff"), acc["has_contrast"].alias("has_contrast"),
                        (acc["seen"] | is_contrast).alias("seen"),
                        (acc["total"] + v * weight).alias("total"),
                        x.alias("p1"), acc["p1"].alias("p2"), acc["p2"].alias("p3"))

    n_excl = F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))
    n_q = F.length(text) - F.length(F.replace(text, F.lit("?"), F.lit("")))
    emphasis = (F.least(n_excl, F.lit(EXCLAMATION_MAX)) * EXCLAMATION_STEP
                + F.when(n_q > 3, F.lit(QUESTION_MANY))
                .when(n_q > 1, n_q * QUESTION_STEP)
                .otherwise(F.lit(0.0)))

    def finish(acc):
        s = acc["total"]
        s = F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(s)
        return F.aggregate(F.array(s), F.lit(0.0), lambda _, t: F.round(
            F.greatest(F.lit(-1.0), F.least(F.lit(1.0), t / F.sqrt(t * t + ALPHA))), 4))

    return F.coalesce(F.aggregate(info, init, step, finish), F.lit(0.0))


def with_compound(df: DataFrame, info: str, text: str, out: str) -> DataFrame:
    """Add ``out``, the compound score of the token-info array column
    ``info`` and the comment text column ``text``."""
    return df.withColumn(out, compound(F.col(info), _col(text)))
