"""Choosing between models of views, and what each group of features adds."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlens.plans import models
from shortlens.plans.moments import joint_moments

FOLDS = 5
FORESTS = ((20, 5), (50, 5), (50, 8))   # numbers and depths of trees
FITS_AT_ONCE = 4

FEATURE_GROUPS = {"likes": "likes", "comments_count": "comments", "avg_sentiment": "sentiment",
                  "time_period_enc": "time", "tag": "tags", "keyword": "keywords"}


def feature_group(feature: str) -> str:
    return FEATURE_GROUPS.get(feature) or FEATURE_GROUPS[feature.split("_")[0]]


def r_squared(rows: DataFrame, predictions: list[Column]) -> list[float | None]:
    """R squared of several predictions of the target, in two passes."""
    actual = F.col(models.TARGET)
    mean = rows.agg(F.avg(actual)).first()[0]
    if mean is None:
        return [None] * len(predictions)
    total, *errors = rows.agg(F.sum((actual - F.lit(mean)) ** 2), *[F.sum((actual - p) ** 2) for p in predictions]).first()
    return [1 - e / total if total else None for e in errors]


def feature_group_value(train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    """R squared over ``test`` of linear models with all features, without each
    group and with that group alone.  All follow from one set of moments."""
    moments = joint_moments(train, [*features, models.TARGET])
    groups = list(FEATURE_GROUPS.values())
    subsets = [features]
    for group in groups:
        subsets.append([f for f in features if feature_group(f) != group])
        subsets.append([f for f in features if feature_group(f) == group])
    whole, *rest = r_squared(test, [models.predict(models.solve(moments, s), test) for s in subsets])
    return train.sparkSession.createDataFrame(
        [(g, whole, rest[2 * i], rest[2 * i + 1]) for i, g in enumerate(groups)],
        "feature_group string, r2_all double, r2_without double, r2_alone double")


def fold_of(folds: int = FOLDS) -> Column:
    return (models.split_hash() % folds).cast("int")


def cross_validate(train: DataFrame, features: list[str], forests=FORESTS) -> list[tuple]:
    """Errors of the linear model and of each forest setting when every fold of
    ``train`` is predicted by a model of the other folds.  Returns one tuple
    a model: its setting (None for the linear one), n, r2, rmse and mae.
    ``train`` should be a written table, as each fit reads it."""
    rows = train.withColumn("fold", fold_of())
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}   # one row a fold
    folds = sorted(f for f in sizes if len(sizes) > 1)

    def predicted(task):
        setting, fold = task
        others, own = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if setting is None:
            return own.select(F.col(models.TARGET).alias("actual"),
                              models.predict(models.fit_ols(others, features), own).alias("prediction"))
        forest = models.fit_forest(others, features, num_trees=setting[0], max_depth=setting[1])
        return models.forest_predictions(forest, own, features).drop("video_id")

    settings = [None, *forests]
    with ThreadPool(FITS_AT_ONCE) as pool:
        parts = pool.map(predicted, [(s, f) for s in settings for f in folds], chunksize=1)
    found = []
    for i, setting in enumerate(settings):
        together = train.sparkSession.createDataFrame([], "actual double, prediction double")
        for part in parts[i * len(folds):(i + 1) * len(folds)]:
            together = together.unionByName(part)
        found.append((setting, *models.metrics(together).first()))
    return found


def choose_model(spark: SparkSession, train: DataFrame, test: DataFrame, features: list[str], folder: str) -> DataFrame:
    """Compare the linear model with the best forest on the folds of ``train``,
    save the better one, fitted on all of it, and write its predictions for
    ``test``.  The linear model wins ties."""
    linear, *forests = cross_validate(train, features)
    forest = min(forests, key=lambda f: (f[3] is None, f[3]))
    takes_forest = forest[3] is not None and forest[3] < linear[3]
    if takes_forest:
        model = models.fit_forest(train, features, num_trees=forest[0][0], max_depth=forest[0][1])
        model.write().save(f"{folder}/random_forest")
        predictions = models.forest_predictions(model, test, features)
    else:
        model = models.fit_ols(train, features)
        model.table(spark).write.parquet(f"{folder}/linear_model")
        predictions = test.select("video_id", F.col(models.TARGET).alias("actual"), models.predict(model, test).alias("prediction"))
    predictions.write.parquet(f"{folder}/predictions")
    return spark.createDataFrame([("linear", *linear[1:], not takes_forest), ("forest", *forest[1:], takes_forest)],
                                 "model string, n long, r2 double, rmse double, mae double, chosen boolean")
