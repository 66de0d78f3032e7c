"""The whole study of a landed crawl, from response pages to findings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlens.plans import datasets, models, refresh, stats


def as_findings(step: str, result: DataFrame, key: str | None) -> DataFrame:
    """One row per value of an analysis: its step, item, measure and value."""
    measures = [c for c in result.columns if c not in (key, "rank")]
    item = F.col(key) if key else F.lit("model")
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    return result.select(F.lit(step).alias("step"), item.alias("item"), F.inline(values))


def run_study(spark: SparkSession, pages: tuple, words: tuple, folder: str) -> DataFrame:
    """Build all tables from landed ``pages`` below the fresh ``folder``, fit
    both models of views, save them, and write what the analyses find."""
    model = refresh.full_refresh(spark, *pages, *words, folder)
    cleaned = spark.read.parquet(f"{folder}/videos_cleaned")
    features = models.model_features(model)
    rows = datasets.write_stage(models.design(model, features).withColumn("split", models.split_label()), folder, "design")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    linear = models.fit_ols(train, features)
    coefficients = datasets.write_stage(linear.table(spark), folder, "linear_model")
    if linear.moments.n:
        forest = models.fit_forest(train, features)
        forest.write().save(f"{folder}/random_forest")
        datasets.write_stage(models.importances(spark, forest, features), folder, "feature_importance")
    predicted = test.select(F.col(models.TARGET).alias("actual"), models.predict(linear, test).alias("prediction"))
    measured = [c for c in model.columns if c not in models.NON_FEATURES]
    parts = [
        as_findings("data_check", stats.data_check(cleaned), "column_name"),
        as_findings("describe_core_variables", stats.describe(stats.with_rates(cleaned)), "variable"),
        as_findings("target_correlation", stats.target_correlation(model, measured), "feature"),
        as_findings("linear_regression_views", coefficients, "term"),
        as_findings("regression_metrics", models.metrics(predicted), None),
        as_findings("view_drivers", models.view_drivers(spark, linear), "feature")]
    return datasets.write_stage(reduce(DataFrame.unionByName, parts), folder, "findings")
