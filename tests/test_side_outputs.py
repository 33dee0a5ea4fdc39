"""What jobs write beside their result, found by the name of the run."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.plans import features, models
from tabulon.session import RUN_SETTING, checkpoint_root
from tabulon.sources import read_table


@pytest.fixture
def read_output(spark, request):
    """Name this test's run and give a reader of the files that its jobs write."""
    run = request.node.name
    spark.conf.set(RUN_SETTING, run)
    yield lambda job, part: spark.read.parquet(f"{checkpoint_root(spark)}/tabulon/{job}/{run}/{part}")
    spark.conf.unset(RUN_SETTING)


def test_point_regression_writes_residuals_and_quarantine(spark, small_dir, read_output):
    report = {r.term: r for r in models.regress_points(spark, small_dir).collect()}
    residuals = read_output("regress_points", "residuals")
    rows, mean, rmse = residuals.agg(F.count("*"), F.avg("residual"), F.sqrt(F.avg(F.col("residual") ** 2))).first()
    assert rows == report["intercept"].n_rows
    # The intercept carries no penalty, so residuals cancel out.
    assert abs(mean) < 1e-6 * max(1, rmse)
    assert rmse == pytest.approx(report["intercept"].train_rmse)
    points = read_table(spark, small_dir, "labeled_points")
    valid, malformed = features.dense_points(points)
    assert read_output("regress_points", "quarantine").count() == malformed.count()
    assert valid.where("label IS NOT NULL").count() == rows


def test_segments_write_assignments(spark, small_dir, read_output):
    report = models.segment_wholesale(spark, small_dir).collect()
    sizes = {r.cluster: r["count"] for r in read_output("segment_wholesale", "assignments").groupBy("cluster").count().collect()}
    assert sizes == {r.cluster: r.size for r in report if r.size}


def test_ridge_tuning_writes_test_predictions(spark, small_dir, read_output):
    models.tune_house_ridge(spark, small_dir)
    held = read_output("tune_house_ridge", "test_predictions")
    assert held.count() == held.select("listing_id").distinct().count() > 0
    assert held.agg(F.corr("label", "prediction")).first()[0] > 0.9


def test_training_objective_never_rises(spark, small_dir):
    history = models.linear_training_history(spark, small_dir).orderBy("iteration").toPandas()
    assert len(history) > 1 and (np.diff(history["objective"]) <= 1e-9).all()


def test_click_scores_follow_the_half_threshold(spark, small_dir):
    scores = models.ad_click_scores(spark, small_dir)
    wrong = "probability NOT BETWEEN 0 AND 1 OR (probability > 0.5) != (predicted = 1)"
    rows, bad = scores.agg(F.count("*"), F.count_if(F.expr(wrong))).first()
    assert rows > 0 and bad == 0
