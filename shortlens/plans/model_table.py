"""The wide model table: fit on cleaned videos, then one projection.

Fitting runs three small jobs whose results are bounded by construction and
come to the driver: label sets and extents (one global aggregate), the top
tags (a top-20) and the keyword vocabulary (a top-15).  The fitted state is a
small JSON document that can be saved and re-applied; transforming is a
single projection with no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlens.functions import rates as R
from shortlens.operators import features as FE
from shortlens.plans.reports import CLEANED_ROWS_SQL

SCALED = ("views", "likes", "comments_count", "like_rate", "comment_rate", "tag_num")


@dataclass
class FeatureState:
    period_codes: dict = field(default_factory=dict)
    segment_codes: dict = field(default_factory=dict)
    tags: list = field(default_factory=list)
    vocabulary: list = field(default_factory=list)
    extents: dict = field(default_factory=dict)
    n_rows: int = 0

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureState":
        return cls(**json.loads(text))


def prepare(cleaned: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Unscaled row features of cleaned videos."""
    df = FE.with_period(cleaned)
    df = FE.with_tokens(df.withColumn("tags", FE.X.hashtags("title")), stop_words)
    return (df.withColumn("tag_num", F.size("tags"))
            .withColumn("like_rate", R.like_rate())
            .withColumn("comment_rate", R.comment_rate())
            .withColumn("segment", R.like_rate_segment("like_rate")))


def fit(prepared: DataFrame, top_tags: int = FE.TOP_TAGS,
        top_keywords: int = FE.TOP_KEYWORDS) -> FeatureState:
    aggs = [F.count(F.lit(1)).alias("n"),
            F.collect_set("period").alias("periods"),
            F.collect_set("segment").alias("segments")]
    for c in SCALED:
        aggs += [F.min(F.col(c).cast("double")).alias(f"min_{c}"),
                 F.max(F.col(c).cast("double")).alias(f"max_{c}")]
    row = prepared.agg(*aggs).first()
    tags = FE.top_list(FE.top_tags(FE.tag_frequency(prepared), top_tags), "tag", "rank", top_tags)
    vocab = FE.top_list(FE.top_keywords(FE.term_frequency(prepared), top_keywords),
                        "term", "position", top_keywords)
    return FeatureState(
        period_codes=FE.label_codes(row["periods"] or []),
        segment_codes=FE.label_codes([s for s in (row["segments"] or []) if s is not None]),
        tags=tags, vocabulary=vocab,
        extents={c: [row[f"min_{c}"], row[f"max_{c}"]] for c in SCALED},
        n_rows=row["n"])


def scaled(column: str, lo, hi) -> Column:
    x = F.col(column).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def transform(prepared: DataFrame, state: FeatureState, max_tags: int = FE.TOP_TAGS,
              max_keywords: int = FE.TOP_KEYWORDS,
              keep: dict[str, Column] | None = None) -> DataFrame:
    """The model table with positional names ``tag_NN`` and ``keyword_NN``,
    and the columns of ``keep`` computed from the unscaled rows."""
    tag_cols = []
    for i in range(max_tags):
        name = f"tag_{i + 1:02d}"
        if i < len(state.tags):
            tag_cols.append(F.array_contains("tags", F.lit(state.tags[i])).cast("int").alias(name))
        else:
            tag_cols.append(F.lit(None).cast("int").alias(name))
    kw_cols = []
    for i in range(max_keywords):
        name = f"keyword_{i + 1:02d}"
        if i < len(state.vocabulary):
            kw_cols.append(FE.term_count("tokens", state.vocabulary[i]).cast("int").alias(name))
        else:
            kw_cols.append(F.lit(None).cast("int").alias(name))
    ext = state.extents
    return prepared.select(
        "video_id", "title", "channel",
        scaled("views", *ext["views"]).alias("views"),
        scaled("likes", *ext["likes"]).alias("likes"),
        scaled("comments_count", *ext["comments_count"]).alias("comments_count"),
        F.col("avg_sentiment"),
        FE.code_of("period", state.period_codes).alias("time_period_enc"),
        scaled("tag_num", *ext["tag_num"]).alias("tag_num"),
        *tag_cols, *kw_cols,
        scaled("like_rate", *ext["like_rate"]).alias("like_rate"),
        scaled("comment_rate", *ext["comment_rate"]).alias("comment_rate"),
        FE.code_of("segment", state.segment_codes).alias("duration_segment_enc"),
        *[column.alias(name) for name, column in (keep or {}).items()],
    )


def model_dataset(cleaned: DataFrame, stop_words: DataFrame) -> tuple[DataFrame, FeatureState]:
    prepared = prepare(cleaned, stop_words)
    state = fit(prepared)
    return transform(prepared, state), state


def named_columns(state: FeatureState) -> dict[str, str]:
    """Map positional names to names built from the data's own tags and
    keywords, as a published feature table names them.  Spark column
    names ignore case, so a name already taken (ignoring case) gets
    ``__<rank>`` appended; ``tag_num`` is reserved."""
    taken = {c.lower() for c in ("video_id", "title", "channel", "views", "likes",
                                 "comments_count", "avg_sentiment", "time_period_enc",
                                 "tag_num", "like_rate", "comment_rate",
                                 "duration_segment_enc")}
    out = {}
    for prefix, values in (("tag", state.tags), ("keyword", state.vocabulary)):
        for i, v in enumerate(values, start=1):
            name = f"{prefix}_{v}"
            while name.lower() in taken:
                name = f"{name}__{i}"
            taken.add(name.lower())
            out[f"{prefix}_{i:02d}"] = name
    return out


def model_dataset_named(model: DataFrame, state: FeatureState) -> DataFrame:
    """The model table with data-named tag and keyword columns; positional
    columns without a tag or term are left out."""
    names = named_columns(state)
    cols = []
    for c in model.columns:
        if c.startswith(("tag_", "keyword_")) and c != "tag_num":
            if c in names:
                cols.append(F.col(c).alias(names[c]))
        else:
            cols.append(F.col(c))
    return model.select(*cols)


def catalog(model: DataFrame, state: FeatureState) -> DataFrame:
    """One row per model column: group, the tag or term behind it, row count
    and observed range, from one aggregate over the model table."""
    groups = {"video_id": "identifier", "title": "identifier", "channel": "identifier",
              "avg_sentiment": "sentiment", "time_period_enc": "encoded",
              "duration_segment_enc": "encoded"}
    for c in SCALED:
        groups[c] = "scaled"
    rows = []
    numeric = [c for c in model.columns if groups.get(c) != "identifier"]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in numeric:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"min__{c}"), F.max(v).alias(f"max__{c}")]
    stats = model.agg(*aggs)
    for c in model.columns:
        if c.startswith("tag_") and c != "tag_num":
            grp, idx = "tag", int(c[4:]) - 1
            src = state.tags[idx] if idx < len(state.tags) else None
        elif c.startswith("keyword_"):
            grp, idx = "keyword", int(c[8:]) - 1
            src = state.vocabulary[idx] if idx < len(state.vocabulary) else None
        else:
            grp, src = groups[c], None
        lo = F.col(f"min__{c}") if c in numeric else F.lit(None).cast("double")
        hi = F.col(f"max__{c}") if c in numeric else F.lit(None).cast("double")
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(grp).alias("grp"),
                             F.lit(src).cast("string").alias("source_value"),
                             F.col("n_rows").alias("n_rows"),
                             lo.alias("min_value"), hi.alias("max_value")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


_UNSCALED_SQL = f"""
SELECT video_id, views::DOUBLE AS views, likes::DOUBLE AS likes,
       comments_count::DOUBLE AS comments_count, likes::DOUBLE / views AS like_rate,
       comments_count::DOUBLE / views AS comment_rate, len({FE.TAGS_SQL})::DOUBLE AS tag_num
FROM ({CLEANED_ROWS_SQL})
"""

COLUMN_EXTENTS_SQL = f"""
WITH r AS ({_UNSCALED_SQL})
SELECT 'views' AS column_name, min(views) AS min_value, max(views) AS max_value FROM r
UNION ALL SELECT 'likes', min(likes), max(likes) FROM r
UNION ALL SELECT 'comments_count', min(comments_count), max(comments_count) FROM r
UNION ALL SELECT 'like_rate', min(like_rate), max(like_rate) FROM r
UNION ALL SELECT 'comment_rate', min(comment_rate), max(comment_rate) FROM r
UNION ALL SELECT 'tag_num', min(tag_num), max(tag_num) FROM r
"""

MINMAX_SCALE_SQL = f"""
WITH r AS ({_UNSCALED_SQL}), e AS (
  SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in SCALED)} FROM r)
SELECT video_id, {", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
    for c in SCALED)}
FROM r, e
"""
