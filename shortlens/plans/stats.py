"""Descriptive statistics and correlation on the cleaned and model tables.

Each statistic is one global aggregate (partial aggregation on every task,
one small merge) whose single row is unpivoted into one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shortlens.functions import rates as R
from shortlens.plans.moments import joint_moments
from shortlens.plans.quantiles import exact_quantiles

CORE_VARIABLES = ("views", "likes", "comments_count", "avg_sentiment", "like_rate", "comment_rate")
APPROX_ACCURACY = 10_000   # rank error of about 1/10,000 of n


def _unpivot(row_df: DataFrame, names, fields: dict) -> DataFrame:
    """Turn one wide row into one row per name; ``fields`` maps an output
    column to a function of the name giving the wide column."""
    structs = [F.struct(F.lit(n).alias("_name"),
                        *[F.col(f(n)).alias(out) for out, f in fields.items()]) for n in names]
    return row_df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def column_extents(df: DataFrame, columns) -> DataFrame:
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"min__{c}"), F.max(v).alias(f"max__{c}")]
    out = _unpivot(df.agg(*aggs), columns, {"min_value": lambda c: f"min__{c}",
                                            "max_value": lambda c: f"max__{c}"})
    return out.withColumnRenamed("_name", "column_name")


def with_rates(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("like_rate", R.like_rate()).withColumn("comment_rate", R.comment_rate())


def _clean_double(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def describe(df: DataFrame, columns=CORE_VARIABLES, exact: bool = True) -> DataFrame:
    """n, mean, sample sd, min, quartiles and max per column.  Exact
    quartiles interpolate between order statistics, which are searched for in
    rounds of counts (see ``quantiles``); the approximate form
    uses a quantile sketch whose rank error is about n / APPROX_ACCURACY."""
    aggs = []
    for c in columns:
        v = _clean_double(c)
        aggs += [F.count(v).alias(f"n__{c}"), F.avg(v).alias(f"mean__{c}"),
                 F.stddev_samp(v).alias(f"sd__{c}"),
                 F.min(v).alias(f"min__{c}"), F.max(v).alias(f"max__{c}")]
        if not exact:
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], APPROX_ACCURACY).alias(f"q__{c}"))
    wide = df.agg(*aggs)
    if exact:
        qs = exact_quantiles(df, list(columns), [0.25, 0.5, 0.75])
        for c in columns:
            wide = wide.withColumn(f"q__{c}", F.array(*[F.lit(q).cast("double") for q in qs[c]]))
    for c in columns:
        wide = (wide.withColumn(f"q1__{c}", F.col(f"q__{c}")[0].cast("double"))
                .withColumn(f"q2__{c}", F.col(f"q__{c}")[1].cast("double"))
                .withColumn(f"q3__{c}", F.col(f"q__{c}")[2].cast("double")))
    out = _unpivot(wide, columns, {
        "n": lambda c: f"n__{c}", "mean": lambda c: f"mean__{c}", "sd": lambda c: f"sd__{c}",
        "min": lambda c: f"min__{c}", "q1": lambda c: f"q1__{c}", "median": lambda c: f"q2__{c}",
        "q3": lambda c: f"q3__{c}", "max": lambda c: f"max__{c}"})
    return out.withColumnRenamed("_name", "variable").select(
        "variable", "n", "mean", "sd", "min", "q1", "median", "q3", "max")


def data_check(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls (NaN counts as null) and exact distinct
    non-null values.  Each column is its own small aggregate over a scan of
    that column alone (a union of branches), so no row is expanded once per
    column as a multi-column distinct aggregate would."""
    types = dict(df.dtypes)
    parts = []
    for c in df.columns:
        v = F.nanvl(F.col(c), F.lit(None).cast("double")) if types[c] == "double" else F.col(c)
        if types[c] == "string":
            # Long texts count by a digest of 32 bytes, shorter ones as they
            # are, so a shuffled value is never longer than that.
            data = v.cast("binary")
            v = F.when(F.octet_length(data) < 32, data).otherwise(F.unhex(F.sha2(data, 256)))
        parts.append(df.agg(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
                            F.count_if(v.isNull()).alias("n_null"),
                            F.count_distinct(v).alias("n_distinct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """Correlation over complete pairs and the number of pairs; null for
    zero variance or fewer than two pairs."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    n = F.count(F.when(both, F.lit(1)))
    return F.when(n >= 2, r), n


def target_correlation(model: DataFrame, features, target: str = "views") -> DataFrame:
    """Correlation of every feature with ``target`` over the rows where both
    are known, ranked by strength.  Features without nulls are measured
    together as vectors; only those with nulls need aggregates of their own."""
    rows = model.where(F.col(target).isNotNull())
    n, *known = rows.agg(F.count(F.lit(1)), *[F.count(f) for f in features]).first()
    partly = [f for f, k in zip(features, known) if k < n]
    whole = [f for f in features if f not in partly]
    m = joint_moments(rows, [*whole, target])
    found = [(f, None if m.constant[i] or m.constant[-1] or n < 2 else float(m.corr[i, -1]), n)
             for i, f in enumerate(whole)]
    if partly:
        pairs = [pearson(F.col(f).cast("double"), F.col(target).cast("double")) for f in partly]
        values = rows.agg(*[c for pair in pairs for c in pair]).first()
        found += [(f, values[2 * i], values[2 * i + 1]) for i, f in enumerate(partly)]
    out = model.sparkSession.createDataFrame(found, "feature string, r double, n_pairs long")
    # One row per feature (a few dozen rows), so ranking them is trivial.
    rank = F.row_number().over(W.orderBy(F.col("r").isNull(), F.desc(F.abs("r")), "feature"))
    return out.select("feature", "r", rank.cast("int").alias("rank"), "n_pairs")
