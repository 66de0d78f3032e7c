"""Joint moments of numeric columns from two vectorised passes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Per column mean, sample standard deviation and range, and the matrix of
    correlations.  A constant column correlates with nothing (0)."""

    columns: list[str]
    n: int
    mean: np.ndarray
    sd: np.ndarray
    constant: np.ndarray
    corr: np.ndarray


def joint_moments(df: DataFrame, columns: list[str]) -> Moments:
    """Moments of ``columns``, none of which may hold nulls.

    One pass sums up the columns as vectors; the other multiplies the columns
    that vary, brought to the range from 0 to 1, so that one of small spread is
    not taken for a constant.  Only one number per pair of columns leaves the
    executors."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation, Summarizer

    def vectors(values):
        named = df.select(*[v.cast("double").alias(f"c{i}") for i, v in enumerate(values)])
        return VectorAssembler(inputCols=named.columns, outputCol="v").transform(named).select("v")

    p = len(columns)
    if df.isEmpty():
        return Moments(columns, 0, np.zeros(p), np.zeros(p), np.ones(p, bool), np.eye(p))
    summary = vectors([F.col(c) for c in columns]).select(
        Summarizer.metrics("count", "mean", "variance", "min", "max").summary(F.col("v")).alias("s")).first()["s"]
    low, high = summary["min"].toArray(), summary["max"].toArray()
    varies = np.flatnonzero(low != high)
    corr = np.eye(p)
    if len(varies) > 1:
        scaled = [(F.col(columns[i]) - F.lit(float(low[i]))) / F.lit(float(high[i] - low[i])) for i in varies]
        corr[np.ix_(varies, varies)] = np.nan_to_num(Correlation.corr(vectors(scaled), "v", "pearson").first()[0].toArray())
    return Moments(columns, summary["count"], summary["mean"].toArray(), np.sqrt(summary["variance"].toArray()), low == high, corr)
