"""Predicting views of videos that a linear model has not seen: the saved
model with its feature state, and a test of it month by month."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, chain
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shortlens.functions import timefns as TF
from shortlens.operators import features as FE
from shortlens.plans import model_table, models
from shortlens.plans.model_table import FeatureState
from shortlens.plans.models import INTERCEPT, LinearModel
from shortlens.plans.moments import Moments

MIN_TRAINING_ROWS = 100


@dataclass
class ViewModel:
    """A linear model of scaled views and the state its features are built
    with."""
    linear: LinearModel
    state: FeatureState

    def save(self, spark: SparkSession, folder: str) -> None:
        self.linear.table(spark).write.parquet(f"{folder}/linear_model")
        spark.createDataFrame([(self.state.to_json(),)], "state string").write.json(
            f"{folder}/feature_state")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ViewModel":
        # One row per feature of the model, a few dozen.
        terms = {r.term: r.coefficient for r in spark.read.parquet(f"{folder}/linear_model").collect()}
        intercept = terms.pop(INTERCEPT)
        state = spark.read.schema("state string").json(f"{folder}/feature_state").first().state
        return cls(LinearModel(list(terms), list(terms.values()), intercept),
                   FeatureState.from_json(state))

    def predictions(self, prepared: DataFrame) -> DataFrame:
        """``video_id``, ``actual`` and ``prediction`` in plain views.  Null
        features and labels unknown to the state count as 0."""
        rows = model_table.transform(prepared, self.state, keep={"actual": F.col("views")})
        filled = rows.select("video_id", "actual", *[
            F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in self.linear.features])
        lo, hi = self.state.extents["views"]
        return filled.select("video_id", "actual", (
            F.lit(lo) + models.predict(self.linear, filled) * F.lit(hi - lo)).alias("prediction"))


PLAIN = ("views", "likes", "comments_count", "tag_num", "avg_sentiment")
TOTALS = "month date, n long, mean array<double>, cross array<double>, low array<double>, high array<double>"
TOTALS_COLUMNS = ["month", "n", "mean", "cross", "low", "high"]


@dataclass
class Totals:
    """Row count, means, centred cross products and ranges of some columns."""
    n: int
    mean: np.ndarray
    cross: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_rows(cls, x: np.ndarray) -> "Totals":
        mean = x.mean(axis=0)
        return cls(len(x), mean, (x - mean).T @ (x - mean), x.min(axis=0), x.max(axis=0))

    @classmethod
    def of_record(cls, r) -> "Totals":
        p = len(r.mean)
        return cls(int(r.n), np.array(r.mean), np.array(r.cross).reshape(p, p), np.array(r.low), np.array(r.high))

    def record(self, month) -> tuple:
        return month, self.n, self.mean, self.cross.ravel(), self.low, self.high

    def __add__(self, other: "Totals") -> "Totals":
        n, apart = self.n + other.n, other.mean - self.mean
        return Totals(n, self.mean + apart * (other.n / n),
                      self.cross + other.cross + np.outer(apart, apart) * (self.n * other.n / n),
                      np.minimum(self.low, other.low), np.maximum(self.high, other.high))


def monthly_totals(rows: DataFrame) -> DataFrame:
    """``Totals`` of the arrays ``x`` for each ``month``.  Every task adds up its
    own rows first, so a month costs one record per task in the shuffle."""
    def within_task(batches):
        found = {}
        for batch in batches:
            for month, part in batch.groupby("month")["x"]:
                new = Totals.of_rows(np.stack(part.to_list()))
                found[month] = found[month] + new if month in found else new
        yield pd.DataFrame([t.record(m) for m, t in found.items()], columns=TOTALS_COLUMNS)

    def across_tasks(records):
        total = reduce(add, map(Totals.of_record, records.itertuples()))
        return pd.DataFrame([total.record(records["month"].iloc[0])], columns=TOTALS_COLUMNS)

    return rows.select("month", "x").mapInPandas(within_task, TOTALS).groupBy("month").applyInPandas(across_tasks, TOTALS)


def earlier_favourites(dated: DataFrame, column: str, months: list, k: int) -> dict:
    """For each of ``months`` the ``k`` most frequent values in the arrays
    ``column`` of all earlier months, ties in code-point order."""
    counts = dated.select("month", F.explode(column).alias("value")).groupBy("month", "value").agg(
        F.count(F.lit(1)).alias("n"))
    # A running count holds from the month after it until the value's next one.
    by_value = W.partitionBy("value").orderBy("month")
    running = counts.select("value", "month", F.sum("n").over(by_value).alias("n"), F.lead("month").over(by_value).alias("next"))
    holds = F.filter(F.array(*map(F.lit, months)), lambda m: (m > F.col("month")) & (F.col("next").isNull() | (m <= F.col("next"))))
    rank = F.row_number().over(W.partitionBy("at").orderBy(F.desc("n"), "value"))
    top = running.select("value", "n", F.explode(holds).alias("at")).withColumn("rank", rank).where(F.col("rank") <= k)
    found = {m: [] for m in months}
    for r in top.select("at", "value").collect():   # at most k for each month
        found[r.at].append(r.value)
    return found


def plain_model(earlier: Totals, names: list, tags: list, keywords: list) -> tuple[float, np.ndarray]:
    """Least squares of views on the features of the model table, fitted to the
    rows behind ``earlier``, as an intercept and one weight for each of the
    unscaled columns ``names``."""
    at = {name: i for i, name in enumerate(names)}
    present = [label for label in FE.PERIOD_LABELS if earlier.high[at["period", label]] > 0]
    chosen = ["likes", "comments_count", "avg_sentiment", "tag_num", *[("tag", t) for t in tags], *[("keyword", k) for k in keywords]]
    features = [*chosen, "time_period_enc"]
    # Every feature is a weighted sum of unscaled columns plus a shift.
    weights, shift = np.zeros((len(features) + 1, len(names))), np.zeros(len(features) + 1)
    constant = np.zeros(len(features) + 1, bool)
    for row, name in [*enumerate(chosen), (len(features), "views")]:
        i = at[name]
        low, high = earlier.low[i], earlier.high[i]
        constant[row] = low == high
        spread = high - low if name in model_table.SCALED and high > low else 1.0
        weights[row, i] = 1 / spread
        shift[row] = -low / spread if name in model_table.SCALED else 0.0
    for label, code in FE.label_codes(present).items():
        weights[len(chosen), at["period", label]] = code
    constant[len(chosen)] = len(present) < 2
    cross = weights @ earlier.cross @ weights.T
    sd = np.where(constant, 0.0, np.sqrt(np.diag(cross) / max(earlier.n - 1, 1)))
    size = np.where(constant, 1.0, np.sqrt(np.diag(cross)))
    corr = np.where(constant | constant[:, None], 0.0, cross / np.outer(size, size))
    np.fill_diagonal(corr, 1.0)
    fitted = models.solve(Moments([*features, "views"], earlier.n, weights @ earlier.mean + shift, sd, constant, corr), features)
    slopes = np.array([c or 0.0 for c in fitted.coefficients])
    low, high = earlier.low[at["views"]], earlier.high[at["views"]]
    return (float(low + (high - low) * (fitted.intercept + slopes @ shift[:-1])), (high - low) * (slopes @ weights[:-1]))


def forecast_backtest(prepared: DataFrame, min_training_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """For each month of publication, how well a model of all earlier videos
    predicts the month's videos.  ``prepared`` holds cleaned videos and should
    be a written table, as it is read a few times.  Counts and cross products
    are taken once for each month and added up over the months, so the work does
    not grow with their number."""
    spark = prepared.sparkSession
    dated = prepared.withColumn("month", F.trunc(TF.publish_day("publish_time"), "month")).where(
        F.col("month").isNotNull())
    # One row per calendar month.
    sizes = dated.groupBy("month").agg(F.count(F.lit(1)).alias("n")).orderBy("month").collect()
    before = dict(zip([r.month for r in sizes], accumulate([r.n for r in sizes], initial=0)))
    months = [m for m, n in before.items() if n >= min_training_rows]
    schema = "month date, n_train long, n_test long, r2 double, rmse double, mae double"
    if not months:
        return spark.createDataFrame([], schema)
    tags = earlier_favourites(dated, "tags", months, FE.TOP_TAGS)
    keywords = earlier_favourites(dated, "tokens", months, FE.TOP_KEYWORDS)
    columns = ({c: F.col(c) for c in PLAIN} | {("period", p): F.col("period") == p for p in FE.PERIOD_LABELS}
               | {("tag", t): F.array_contains("tags", t) for t in sorted(set(chain(*tags.values())))}
               | {("keyword", k): FE.term_count("tokens", k) for k in sorted(set(chain(*keywords.values())))})
    rows = dated.select("month", F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in columns.values()]).alias("x"))
    totals = {r.month: Totals.of_record(r) for r in monthly_totals(rows).collect()}

    fitted, earlier = [], None
    for month in before:
        if month in tags and earlier is not None:
            intercept, weights = plain_model(earlier, list(columns), tags[month], keywords[month])
            fitted.append((month, intercept, weights.tolist()))
        earlier = totals[month] if earlier is None else earlier + totals[month]
    predicted = F.aggregate(F.zip_with("x", "weights", lambda x, w: x * w), F.col("intercept"), lambda total, x: total + x)
    error = F.col("x")[0] - F.col("predicted")
    errors = rows.join(F.broadcast(spark.createDataFrame(fitted, "month date, intercept double, weights array<double>")), "month").withColumn(
        "predicted", predicted).groupBy("month").agg(F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae")).collect()
    result = []
    for r in errors:
        own = totals[r.month]
        r2 = None if own.low[0] == own.high[0] else float(1 - r.mse * own.n / own.cross[0, 0])
        result.append((r.month, before[r.month], own.n, r2, r.mse ** 0.5, r.mae))
    return spark.createDataFrame(result, schema)
