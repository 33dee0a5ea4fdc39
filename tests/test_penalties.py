"""Regression from shared moments against fits over the rows."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tabulon.functions import keyed_fraction
from tabulon.operators.models import fit_linear
from tabulon.operators.moments import fit_from_moments, fold_moments, joined
from tabulon.plans import models, penalties


@pytest.fixture(scope="module")
def table(spark):
    """Made-up rows: a small spread, a constant and two related features."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 5)) * [1, 0.01, 30, 0, 1] + [50, 3, -20, 7, 0]
    x[:, 4] = x[:, 0] + rng.normal(size=500)
    y = 2 * x[:, 0] - 40 * x[:, 1] + 0.1 * x[:, 2] + rng.normal(size=500)
    rows = [(i % 3, a.tolist(), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    return x, y, spark.createDataFrame(rows, "part int, x array<double>, y double").repartition(4).cache()


def test_same_coefficients_as_mllib(table):
    _, _, df = table
    whole = joined(list(fold_moments(df, "x", "y", "part").values()))
    for reg, ratio, intercept in [(0.3, 0.0, True), (0.3, 0.8, True), (0.1, 1.0, False), (0.01, 0.0, False)]:
        model = fit_linear(df.select(array_to_vector("x").alias("features"), F.col("y").alias("label")), reg, ratio, fit_intercept=intercept, tol=1e-13, max_iter=5000)
        coefficients, offset, _ = fit_from_moments(whole, reg, ratio, intercept)
        assert np.allclose(coefficients, model.coefficients, rtol=1e-3, atol=1e-3)
        assert coefficients[3] == 0 and (intercept or offset == 0)


def test_errors_from_moments_equal_errors_over_rows(table):
    x, y, df = table
    parts = fold_moments(df, "x", "y", "part")
    coefficients, intercept, _ = fit_from_moments(joined([parts[0], parts[2]]), 0.2, 0.5)
    direct = ((y - x @ coefficients - intercept)[1::3] ** 2).sum()
    assert parts[1].rows == len(y[1::3]) and math.isclose(parts[1].squared_error(coefficients, intercept), direct, rel_tol=1e-6)


def test_path_meets_the_optimality_conditions(spark, small_dir):
    rows = penalties.points_penalty_path(spark, small_dir).orderBy("step").collect()
    points = models.valid_points(spark, small_dir).where("label IS NOT NULL")
    data = points.select(vector_to_array("features").alias("f"), "label", F.floor(10 * keyed_fraction("12345:fold:", F.col("point_id"))).alias("fold")).collect()
    x, y, fold = np.array([r.f for r in data]), np.array([r.label for r in data]), np.array([r.fold for r in data])
    sd, mean = x.std(axis=0, ddof=1), x.mean(axis=0)
    z, t = (x - mean) / sd, (y - y.mean()) / y.std(ddof=1)
    for r in rows[::9]:
        c = np.array(r.coefficients) * sd / y.std(ddof=1)
        slope = z.T @ (t - z @ c) / len(t) - 0.2 * r.penalty * c
        assert np.allclose(slope[c != 0], 0.8 * r.penalty * np.sign(c[c != 0]), atol=1e-7) and (np.abs(slope) <= 0.8 * r.penalty + 1e-7).all()
        assert math.isclose(r.intercept, y.mean() - mean @ r.coefficients, abs_tol=1e-6)
    assert [r.penalty for r in rows][:1] == [1.0] and math.isclose(rows[-1].penalty, 0.001) and len(rows) == 100
    entered = [sum(c != 0 for c in r.coefficients) for r in rows]
    assert entered[0] <= 1 < entered[-1]
    best = min(rows, key=lambda r: (r.cv_rmse, -r.penalty))
    assert [r.step for r in rows if r.chosen] == [best.step]
    # At the smallest penalty the fit is close to plain least squares.
    error = 0.0
    for f in set(fold.tolist()):
        a = np.column_stack([x[fold != f], np.ones((fold != f).sum())])
        w = np.linalg.lstsq(a, y[fold != f], rcond=None)[0]
        error += ((y - np.column_stack([x, np.ones(len(x))]) @ w)[fold == f] ** 2).sum()
    assert math.isclose(rows[-1].cv_rmse, math.sqrt(error / len(y)), rel_tol=0.01)


def test_grid_scores_equal_those_of_single_fits(spark, small_dir):
    shared, single = (f(spark, small_dir).collect() for f in (penalties.points_grid_scores, models.tune_points_validation))
    assert [tuple(r)[:3] for r in shared] == [tuple(r)[:3] for r in single]
    assert all(abs(a.validation_rmse - b.validation_rmse) < 1e-4 for a, b in zip(shared, single))
    assert sum(r.chosen for r in shared) == 1


def test_no_rows(spark, tmp_path, small_dir):
    spark.read.parquet(f"{small_dir}/labeled_points.parquet").limit(0).write.parquet(f"{tmp_path}/labeled_points.parquet")
    rows = penalties.points_penalty_path(spark, str(tmp_path)).collect()
    assert len(rows) == 100 and all(r.cv_rmse is None and r.intercept is None and not any(r.coefficients) for r in rows)
    assert penalties.points_grid_scores(spark, str(tmp_path)).count() == 0
