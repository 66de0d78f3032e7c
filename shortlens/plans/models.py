"""Explaining views: a reproducible train/test split, ordinary least squares,
prediction and test metrics, a random forest with feature importances, and
the combined view-drivers table.

Least squares is solved from its sufficient statistics: one distributed
aggregate computes the feature means and the centred cross-product sums over
the training rows (a p x p matrix for p features), and the driver solves that
small system.  The data never leaves the executors; only O(p^2) numbers do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shortlens.plans.moments import Moments, joint_moments
from shortlens.plans.reports import CLEANED_ROWS_SQL

SEED = 42
TEST_FRACTION = 0.2
TARGET = "views"
NON_FEATURES = ("video_id", "title", "channel", "views")
TARGET_DERIVED = ("like_rate", "comment_rate", "duration_segment_enc")
INTERCEPT = "(intercept)"


def split_hash(video_id: str = "video_id", seed: int = SEED) -> Column:
    """First 32 bits of md5('<seed>:<id>') as a number."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(video_id))), 1, 8), 16, 10).cast("long")


def split_label(video_id: str = "video_id", seed: int = SEED,
                test_fraction: float = TEST_FRACTION) -> Column:
    """'test' when the hash falls below the test fraction of 2^32, else
    'train'; the same id always lands alike."""
    return F.when(split_hash(video_id, seed).cast("double") < F.lit(test_fraction * 2.0 ** 32), F.lit("test")) \
        .otherwise(F.lit("train"))


def train_test_split(df: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    return df.select("video_id", split_label("video_id", seed, test_fraction).alias("split"))


def model_features(model: DataFrame) -> list[str]:
    return [c for c in model.columns if c not in NON_FEATURES and c not in TARGET_DERIVED]


def design(model: DataFrame, features: list[str]) -> DataFrame:
    """Features as doubles with null counted as 0, and the target."""
    return model.select("video_id", F.col(TARGET).cast("double").alias(TARGET),
                        *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features])


@dataclass
class LinearModel:
    features: list
    coefficients: list      # None for a feature left out of the fit
    intercept: float
    moments: Moments | None = None   # of the training rows; the target comes last

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, c) for f, c in zip(self.features, self.coefficients)]
        rows.append((INTERCEPT, self.intercept))
        return spark.createDataFrame(rows, "term string, coefficient double")


def minimum_norm_fit(corr: np.ndarray, sd: np.ndarray) -> np.ndarray:
    """Least-squares slopes from the correlations and standard deviations of
    the features and, last, the target.  Solved on standardised features, so
    that one with a small spread is not taken for a constant; what a singular
    system leaves open is then set to the smallest slopes."""
    values, vectors = np.linalg.eigh(corr[:-1, :-1])
    free = values <= 1e-12 * values[-1]
    fixed = vectors[:, ~free]
    slopes = fixed @ (fixed.T @ corr[:-1, -1] / values[~free]) * sd[-1] / sd[:-1]
    open_directions, _ = np.linalg.qr(vectors[:, free] / sd[:-1, None])
    return slopes - open_directions @ (open_directions.T @ slopes)


def fit_ols(train: DataFrame, features: list[str]) -> LinearModel:
    """Unregularised least squares with intercept.  Features constant over
    the training rows get a null coefficient; a remaining singular system
    takes the minimum-norm solution.

    The system follows from the joint moments of the features and the target,
    which take two vectorised passes."""
    if not features:
        first = train.agg(F.count(F.lit(1)).alias("n"), F.avg(TARGET).alias("my")).first()
        return LinearModel([], [], first["my"])
    return solve(joint_moments(train, [*features, TARGET]), features)


def solve(m: Moments, features: list[str]) -> LinearModel:
    """Least squares of the last column of ``m`` on some of the others."""
    slopes = dict.fromkeys(features)
    if not m.n:
        return LinearModel(features, list(slopes.values()), None, m)
    used = [i for i, c in enumerate(m.columns[:-1]) if c in slopes and not m.constant[i]]
    intercept = float(m.mean[-1])
    if used:
        cols = [*used, len(m.columns) - 1]
        beta = minimum_norm_fit(m.corr[np.ix_(cols, cols)], m.sd[cols])
        slopes.update((m.columns[i], float(b)) for i, b in zip(used, beta))
        intercept -= float(beta @ m.mean[used])
    return LinearModel(features, list(slopes.values()), intercept, m)


def predict(model: LinearModel, df: DataFrame) -> Column:
    terms = [F.col(f) * F.lit(c) for f, c in zip(model.features, model.coefficients) if c is not None]
    out = F.lit(model.intercept if model.intercept is not None else 0.0)
    for t in terms:
        out = out + t
    return out


def metrics(predictions: DataFrame) -> DataFrame:
    """n, R squared, RMSE and MAE of (actual, prediction) rows: two passes
    of global aggregates, the second centred on the first's mean."""
    first = predictions.agg(F.avg("actual").alias("ma")).first()
    ma = first["ma"]
    a, p = F.col("actual"), F.col("prediction")
    centre = F.lit(ma if ma is not None else 0.0)
    out = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum((a - p) * (a - p)).alias("sse"),
        F.sum((a - centre) * (a - centre)).alias("sst"),
        F.avg(F.abs(a - p)).alias("mae"),
        F.avg((a - p) * (a - p)).alias("mse"))
    return out.select(
        "n_test",
        F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
        F.sqrt("mse").alias("rmse"), F.col("mae").alias("mae"))


def fit_forest(train: DataFrame, features: list[str], seed: int = SEED, num_trees: int = 50,
               max_depth: int = 8):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(train)
    forest = RandomForestRegressor(featuresCol="_features", labelCol=TARGET, seed=seed,
                                   numTrees=num_trees, maxDepth=max_depth,
                                   featureSubsetStrategy="onethird")
    return forest.fit(assembled)


def forest_predictions(forest, df: DataFrame, features: list[str]) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(df)
    return (forest.transform(assembled)
            .select("video_id", F.col(TARGET).alias("actual"), "prediction"))


def importances(spark: SparkSession, forest, features: list[str]) -> DataFrame:
    values = forest.featureImportances.toArray().tolist()
    total = sum(values)
    rows = [(f, (v / total) if total > 0 else 1.0 / len(features)) for f, v in zip(features, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    rank = F.row_number().over(W.orderBy(F.desc("importance"), "feature"))
    return df.select("feature", "importance", rank.cast("int").alias("rank"))


def view_drivers(spark: SparkSession, ols: LinearModel) -> DataFrame:
    """Per feature of a fitted model: correlation with views and standardised
    coefficient b * sd(x) / sd(views), both over the training rows.  Constant
    features, and all features if views are constant, get nulls."""
    m = ols.moments
    rows = []
    for i, (feature, b) in enumerate(zip(ols.features, ols.coefficients)):
        flat = bool(m.constant[i] or m.constant[-1] or m.n < 2)
        rows.append((feature, None if flat else float(m.corr[i, -1]),
                     None if b is None or m.constant[-1] else float(b * m.sd[i] / m.sd[-1])))
    df = spark.createDataFrame(rows, "feature string, r double, std_coef double")
    # One row per feature: ranking a few dozen rows.
    rank = F.row_number().over(W.orderBy(F.col("std_coef").isNull(), F.desc(F.abs("std_coef")), "feature"))
    return df.select("feature", "r", "std_coef", rank.cast("int").alias("rank"))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT video_id,
       CASE WHEN ('0x' || substr(md5('42:' || video_id), 1, 8))::UBIGINT < 0.2 * 4294967296.0 THEN 'test'
            ELSE 'train' END AS split
FROM ({CLEANED_ROWS_SQL})
"""
