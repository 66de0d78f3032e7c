"""Statistics and models against closed-form values and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shortlens import jobs
from shortlens.plans import models, stats


def _xy(spark):
    rows = [(f"v{i}", float(x), float(y)) for i, (x, y) in enumerate(zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]))]
    return spark.createDataFrame(rows, "video_id string, x double, views double")


def test_simple_regression_and_metrics(spark):
    df = _xy(spark)
    ols = models.fit_ols(df, ["x"])
    assert ols.coefficients[0] == pytest.approx(0.6)
    assert ols.intercept == pytest.approx(2.2)
    pred = df.select("video_id", df.views.alias("actual"), models.predict(ols, df).alias("prediction"))
    m = models.metrics(pred).first()
    assert m.n_test == 5
    assert m.r2 == pytest.approx(0.6)
    assert m.rmse == pytest.approx(0.692820, abs=1e-6)
    assert m.mae == pytest.approx(0.64)


def test_describe_quartiles_interpolate(spark):
    d = stats.describe(_xy(spark), ["views"]).first()
    assert (d.n, d.mean, d.min, d.max) == (5, 4.0, 2.0, 5.0)
    assert d.sd == pytest.approx(1.224745, abs=1e-6)
    assert (d.q1, d.median, d.q3) == (4.0, 4.0, 5.0)


def test_ols_matches_numpy_with_constant_and_collinear_columns(spark):
    rng = np.random.default_rng(7)
    n = 200
    a, b = rng.normal(size=n), rng.normal(size=n)
    const = np.full(n, 3.0)
    dup = 2 * a                           # collinear with a: the system is singular
    y = 1.5 + 2.0 * a - 0.5 * b + rng.normal(scale=0.1, size=n)
    rows = [(f"v{i}", float(a[i]), float(b[i]), float(const[i]), float(dup[i]), float(y[i]))
            for i in range(n)]
    df = spark.createDataFrame(rows, "video_id string, a double, b double, c double, d double, views double")
    ols = models.fit_ols(df, ["a", "b", "c", "d"])
    assert ols.coefficients[2] is None
    X = np.column_stack([a, b, dup])
    Xc = X - X.mean(axis=0)
    beta = np.linalg.lstsq(Xc, y - y.mean(), rcond=None)[0]   # minimum-norm solution
    got = [ols.coefficients[0], ols.coefficients[1], ols.coefficients[3]]
    assert got == pytest.approx(beta.tolist(), rel=1e-6, abs=1e-9)
    assert ols.intercept == pytest.approx(y.mean() - X.mean(axis=0) @ beta, rel=1e-6)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 7.0)],
                               "views double, flat double, x double")
    out = {r.feature: r for r in stats.target_correlation(df, ["flat", "x"]).collect()}
    assert out["flat"].r is None and out["flat"].rank == 2
    assert out["x"].r == pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1])
    assert out["x"].n_pairs == 3


def test_forest_importances_sum_to_one_and_find_the_signal(spark):
    rng = np.random.default_rng(3)
    n = 400
    signal, noise = rng.uniform(size=n), rng.uniform(size=n)
    rows = [(f"v{i}", float(signal[i]), float(noise[i]), float(10 * signal[i] + rng.normal(scale=0.1)))
            for i in range(n)]
    df = spark.createDataFrame(rows, "video_id string, signal double, noise double, views double")
    forest = models.fit_forest(df, ["signal", "noise"], num_trees=10, max_depth=4)
    imp = models.importances(spark, forest, ["signal", "noise"]).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert all(r.importance >= 0 for r in imp)
    assert [r.feature for r in sorted(imp, key=lambda r: r.rank)][0] == "signal"


def test_split_is_stable_and_near_the_fraction(spark):
    ids = spark.range(5000).selectExpr("concat('vid', cast(id as string)) as video_id")
    one = {r.video_id: r.split for r in models.train_test_split(ids).collect()}
    two = {r.video_id: r.split for r in models.train_test_split(ids.repartition(7)).collect()}
    assert one == two
    share = sum(1 for v in one.values() if v == "test") / len(one)
    assert 0.17 < share < 0.23
    import hashlib
    h = int(hashlib.md5(b"42:vid1").hexdigest()[:8], 16)
    assert one["vid1"] == ("test" if h < 0.2 * 2 ** 32 else "train")


def test_metrics_agree_with_regression_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    rows = [("a", 1.0, 1.5), ("b", 2.0, 1.0), ("c", 3.0, 3.5), ("d", 4.0, 3.0)]
    pred = spark.createDataFrame(rows, "video_id string, actual double, prediction double")
    m = models.metrics(pred).first()
    for name, value in (("r2", m.r2), ("rmse", m.rmse), ("mae", m.mae)):
        ev = RegressionEvaluator(labelCol="actual", predictionCol="prediction", metricName=name)
        assert value == pytest.approx(ev.evaluate(pred), rel=1e-12)


def test_label_codes_follow_code_points_or_an_explicit_order():
    from shortlens.operators.features import label_codes

    assert label_codes(["晚上", "凌晨", "中午", "早上"]) == {"中午": 0, "凌晨": 1, "早上": 2, "晚上": 3}
    assert label_codes(["晚上", "凌晨"]) == {"凌晨": 0, "晚上": 1}
    assert label_codes(["晚上", "凌晨", "中午"], ["凌晨", "早上", "中午", "晚上"]) == {
        "凌晨": 0, "中午": 1, "晚上": 2}


def test_exact_quantiles_match_numpy_on_ties_and_spread(spark):
    from shortlens.plans.quantiles import exact_quantiles

    rng = np.random.default_rng(11)
    columns = {
        "ties": rng.integers(0, 50, size=3000).astype(float),
        "spread": rng.lognormal(sigma=9, size=3000),
        "near": 1 + rng.integers(0, 40, size=3000) * 2.0 ** -52,
        "wide": np.concatenate([rng.normal(size=2996), [-1.7e308, 1.7e308, -5e-324, 5e-324]]),
    }
    df = spark.createDataFrame(list(zip(*(c.tolist() for c in columns.values()))), [*columns])
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    for buckets, names in ((40, ["ties", "near"]), (1024, [*columns])):
        got = exact_quantiles(df, names, probs, buckets)
        for name, values in ((name, columns[name]) for name in names):
            assert got[name] == pytest.approx(np.quantile(values, probs).tolist(), rel=1e-12), name
    odd = spark.createDataFrame([(None,), (float("nan"),)], "a double")
    assert exact_quantiles(odd, ["a"], [0.5]) == {"a": [None]}
    ends = spark.createDataFrame([(x,) for x in (float("-inf"), 1.0, 2.0, 3.0, float("inf"))], "a double")
    assert exact_quantiles(ends, ["a"], [0.0, 0.25, 0.5, 1.0]) == {"a": [float("-inf"), 1.0, 2.0, float("inf")]}


def test_correlations_respect_nulls_and_small_spreads(spark):
    rng = np.random.default_rng(5)
    n = 500
    views = rng.normal(size=n)
    x, tiny = views + rng.normal(size=n), 7 + 1e-9 * (views + rng.normal(size=n))
    gaps = [None if i % 3 == 0 else float(v) for i, v in enumerate(x)]
    rows = [(float(views[i]) if i % 7 else None, float(x[i]), float(tiny[i]), gaps[i], 4.0, None) for i in range(n)]
    df = spark.createDataFrame(rows, "views double, x double, tiny double, gaps double, flat double, none double")
    got = {r.feature: r for r in stats.target_correlation(df, ["x", "tiny", "gaps", "flat", "none"]).collect()}
    known = np.array([i % 7 != 0 for i in range(n)])
    for name, values in (("x", x), ("tiny", tiny)):
        assert got[name].r == pytest.approx(np.corrcoef(values[known], views[known])[0, 1], abs=1e-6)
        assert got[name].n_pairs == known.sum()
    both = known & np.array([g is not None for g in gaps])
    assert got["gaps"].r == pytest.approx(np.corrcoef(x[both], views[both])[0, 1]) and got["gaps"].n_pairs == both.sum()
    assert (got["flat"].r, got["flat"].n_pairs, got["none"].r, got["none"].n_pairs) == (None, known.sum(), None, 0)
    assert stats.target_correlation(df.limit(0), ["x"]).first().r is None


def test_correlations_of_the_model_table_match_numpy(spark, sf0001):
    import pandas as pd

    model = pd.DataFrame([r.asDict() for r in jobs.model_dataset(spark, sf0001).collect()])
    found = jobs.target_correlation(spark, sf0001).collect()
    assert len(found) == len(model.columns) - 4
    for r in found:
        pair = model[[r.feature, "views"]].dropna().astype(float)
        want = pair[r.feature].corr(pair["views"]) if pair[r.feature].nunique() > 1 else None
        assert r.n_pairs == len(pair)
        assert r.r == (None if want is None else pytest.approx(want, abs=1e-9)), r.feature


def test_distinct_counts_of_long_and_short_texts(spark):
    texts = ["a" * 31, "a" * 32, "a" * 33, "a" * 33, "", None, "ß" * 16, "é"]
    df = spark.createDataFrame([(t, float("nan")) for t in texts], "t string, x double")
    assert {tuple(r) for r in stats.data_check(df).collect()} == {("t", 8, 1, 6), ("x", 8, 8, 0)}


def test_forest_job_scores_the_held_out_videos(spark, sf0001):
    split = {r.split: r.n for r in jobs.train_test_split(spark, sf0001).groupBy("split").agg(F.count("*").alias("n")).collect()}
    scores = jobs.random_forest_views(spark, sf0001).first()
    assert (scores.n_train, scores.n_test) == (split["train"], split["test"])
    assert scores.r2 <= 1 and 0 <= scores.mae <= scores.rmse
    actual = [r.actual for r in jobs.predict_views(spark, sf0001).collect()]
    assert scores.r2 == pytest.approx(1 - scores.rmse ** 2 / np.var(actual), abs=1e-9)


def test_catalog_describes_every_column_of_the_model_table(spark, sf0001):
    model = [r.asDict() for r in jobs.model_dataset(spark, sf0001).collect()]
    found = {r[0]: r.asDict() for r in jobs.feature_catalog(spark, sf0001).collect()}
    assert list(found) and set(found) == set(model[0])
    for name, row in found.items():
        values = [r[name] for r in model if r[name] is not None]
        assert row["n_rows"] == len(model)
        if not isinstance(values[0], str):
            assert (row["min_value"], row["max_value"]) == (pytest.approx(min(values)), pytest.approx(max(values)))



def test_view_drivers_and_predictions_match_numpy(spark, sf0001):
    from shortlens import jobs

    names = [c for c in jobs.model_dataset(spark, sf0001).columns if c not in (
        "video_id", "title", "channel", "views", "like_rate", "comment_rate", "duration_segment_enc")]
    split = {r.video_id: r.split for r in jobs.train_test_split(spark, sf0001).collect()}
    rows = [r.asDict() for r in jobs.model_dataset(spark, sf0001).collect()]
    x = np.array([[float(r[n] or 0) for n in names] for r in rows])
    y = np.array([float(r["views"]) for r in rows])
    train = np.array([split[r["video_id"]] == "train" for r in rows])
    used = np.ptp(x[train], axis=0) > 0
    mean, target = x[train][:, used].mean(axis=0), y[train].mean()
    beta = np.linalg.lstsq(x[train][:, used] - mean, y[train] - target, rcond=1e-10)[0]

    predicted = {r.video_id: r for r in jobs.predict_views(spark, sf0001).collect()}
    expected = target + (x[~train][:, used] - mean) @ beta
    assert len(predicted) == (~train).sum() > 0
    for r, value in zip([r for r, t in zip(rows, train) if not t], expected):
        assert predicted[r["video_id"]].prediction == pytest.approx(value, abs=1e-6)

    drivers = {r.feature: r for r in jobs.view_drivers(spark, sf0001).collect()}
    assert set(drivers) == set(names)
    standard = dict(zip(np.array(names)[used], beta * x[train][:, used].std(axis=0, ddof=1) / y[train].std(ddof=1)))
    for i, name in enumerate(names):
        if name in standard:
            assert drivers[name].std_coef == pytest.approx(standard[name], abs=1e-6)
            assert drivers[name].r == pytest.approx(np.corrcoef(x[train][:, i], y[train])[0, 1], abs=1e-9)
        else:
            assert drivers[name].std_coef is None and drivers[name].r is None
    strength = [abs(r.std_coef) if r.std_coef is not None else -1.0
                for r in sorted(drivers.values(), key=lambda r: r.rank)]
    assert strength == sorted(strength, reverse=True)


def test_feature_importance_job_ranks_every_feature(spark, sf0001):
    from shortlens import jobs

    found = sorted(jobs.feature_importance(spark, sf0001).collect(), key=lambda r: r.rank)
    terms = {r.term for r in jobs.linear_regression_views(spark, sf0001).collect()}
    assert {r.feature for r in found} == terms - {models.INTERCEPT}
    assert sum(r.importance for r in found) == pytest.approx(1.0, abs=1e-9)
    assert [(-r.importance, r.feature) for r in found] == sorted((-r.importance, r.feature) for r in found)
