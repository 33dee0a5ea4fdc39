import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tabulon.operators.features import pca_components
from tabulon.operators.models import fit_linear
from tabulon.plans import models


def test_single_feature_elastic_net_closed_form(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(5, 2, 400)
    y = 3 * x + rng.normal(0, 4, 400)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, label double")
    df = df.select(array_to_vector(F.array("x")).alias("features"), "label")
    for reg, a in [(0.3, 0.8), (0.5, 0.0), (0.0, 0.0)]:
        model = fit_linear(df, reg=reg, l1_ratio=a)
        r = np.corrcoef(x, y)[0, 1]
        e = reg / y.std()
        slope = np.sign(r) * max(abs(r) - e * a, 0) / (1 + e * (1 - a)) * y.std() / x.std()
        assert math.isclose(model.coefficients[0], slope, rel_tol=1e-5)


def test_regression_reports(spark, small_dir):
    house = {r.term: r for r in models.regress_house_prices(spark, small_dir).collect()}
    assert list(house) == [*models.HOUSE_FEATURES, "intercept"]
    assert house["intercept"].train_r2 >= 0.85
    shop = {r.term: r for r in models.regress_shopper_spend(spark, small_dir).collect()}
    assert shop["intercept"].train_r2 >= 0.95
    assert max(models.SHOPPER_FEATURES, key=lambda t: shop[t].coefficient) == "length_of_membership"


def test_passenger_scores_agree_with_matrix(spark, small_dir):
    scores = models.passenger_survival_scores(spark, small_dir).collect()
    cm = {(r.actual, r.predicted): r.n for r in models.classify_passengers(spark, small_dir).collect()}
    assert len(cm) == 4
    for s in scores:
        assert 0 < s.probability < 1 and s.predicted == int(s.probability > 0.5)
    for key, n in cm.items():
        assert n == sum(1 for s in scores if (s.survived, s.predicted) == key)
    assert sum(cm[(a, a)] for a in (0, 1)) / len(scores) >= 0.7


def test_ad_accuracy(spark, small_dir):
    rows = models.classify_ad_views(spark, small_dir).collect()
    total = sum(r.n for r in rows)
    acc = sum(r.n for r in rows if r.actual == r.predicted) / total
    assert all(math.isclose(r.accuracy, acc) for r in rows) and acc > 0.6


def test_cluster_points_laws(spark, small_dir):
    report = models.cluster_points(spark, small_dir).orderBy("cluster").collect()
    pts = np.array([r.f for r in models.valid_points(spark, small_dir)
                    .select(vector_to_array("features").alias("f")).collect()])
    centres = np.array([r.center for r in report])
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert [r.size for r in report] == [int((d.argmin(axis=1) == c).sum()) for c in range(2)]
    assert math.isclose(report[0].cost, d.min(axis=1).sum(), rel_tol=1e-6)
    assert list(centres[0]) <= list(centres[1])


def test_pca_matches_numpy(spark, small_dir):
    rows = models.valid_points(spark, small_dir).select("features")
    x = np.array([r.f for r in rows.select(vector_to_array("features").alias("f")).collect()])
    comps = pca_components(rows, "features", 3)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, ::-1][:, :3]
    for j in range(3):
        assert math.isclose(abs(float(top[:, j] @ comps[:, j])), 1.0, rel_tol=1e-6)
        assert comps[np.argmax(np.abs(comps[:, j])), j] > 0
    assert np.allclose(comps.T @ comps, np.eye(3), atol=1e-9)


def test_wide_components_agree_with_the_exact_ones(spark, small_dir):
    exact, wide = ({r.scan_id: r.pcs for r in f(spark, small_dir).collect()} for f in (models.reduce_tumor_scans, models.reduce_wide_scans))
    assert exact.keys() == wide.keys() and len(exact) > 100
    assert all(np.allclose(exact[i], wide[i], atol=1e-3) for i in exact)


def test_reduce_points_projects_uncentred(spark, small_dir):
    out = {r.point_id: r.pcs for r in models.reduce_points(spark, small_dir).collect()}
    rows = models.valid_points(spark, small_dir).select("point_id", vector_to_array("features").alias("f")).collect()
    comps = pca_components(models.valid_points(spark, small_dir).select("features"), "features", 3)
    for r in rows[:20]:
        assert np.allclose(np.array(r.f) @ comps, out[r.point_id], atol=1e-9)


def test_tuning_reports(spark, small_dir):
    ridge = models.tune_house_ridge(spark, small_dir).collect()
    assert sum(r.chosen for r in ridge) == 1
    best = max(ridge, key=lambda r: (r.validation_r2, r.reg_param == 1000.0))
    assert best.chosen
    preds = models.tune_points_rmse(spark, small_dir).collect()
    assert len(preds) > 0
    rmse = math.sqrt(sum((r.label - r.prediction) ** 2 for r in preds) / len(preds))
    spread = math.sqrt(sum((r.label - sum(p.label for p in preds) / len(preds)) ** 2 for r in preds) / len(preds))
    assert rmse < spread


def test_segments_cover_rows(spark, small_dir):
    report = models.segment_wholesale(spark, small_dir).collect()
    n = models.wholesale_rows(spark, small_dir).count()
    assert sum(r.size for r in report) == n and len(report) == 5
    assert all(len(r.center) == 11 for r in report)


def test_tune_points_validation_marks_the_lowest(spark, small_dir):
    rows = models.tune_points_validation(spark, small_dir).collect()
    assert len(rows) == 12 and sum(r.chosen for r in rows) == 1
    best = min(range(12), key=lambda i: (rows[i].validation_rmse, i))
    assert rows[best].chosen
    assert [(r.reg_param, r.fit_intercept, r.l1_ratio) for r in rows][:3] == [(0.1, True, 0.0), (0.1, True, 0.5),
                                                                              (0.1, True, 1.0)]


def test_penalised_logistic_beats_majority_class(spark, small_dir):
    coefs = {r.term: r.coefficient for r in models.classify_points(spark, small_dir).collect()}
    rows = models.valid_points(spark, small_dir).where("outcome IS NOT NULL") \
        .select("outcome", vector_to_array("features").alias("f")).collect()
    w = np.array([coefs[t] for t in models.POINT_FEATURES])
    correct = sum(int((1 / (1 + math.exp(-(coefs["intercept"] + np.dot(w, r.f))))) > 0.5) == r.outcome for r in rows)
    ones = sum(r.outcome for r in rows)
    assert correct / len(rows) >= max(ones, len(rows) - ones) / len(rows)


def test_residuals_match_training_rmse(spark, small_dir):
    report = models.regress_house_prices(spark, small_dir).first()
    res = [r.residual for r in models.house_price_residuals(spark, small_dir).collect()]
    assert len(res) == report.n_rows
    assert math.isclose(math.sqrt(sum(x * x for x in res) / len(res)), report.train_rmse, rel_tol=1e-6)


def test_segment_assignments_match_sizes(spark, small_dir):
    sizes = {r.cluster: r.size for r in models.segment_wholesale(spark, small_dir).collect()}
    counts = {}
    for r in models.wholesale_segment_assignments(spark, small_dir).collect():
        counts[r.cluster] = counts.get(r.cluster, 0) + 1
    assert counts == sizes


def test_logistic_on_one_category_gives_its_positive_rate(spark):
    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    from tabulon.operators.features import fit_pipeline
    from tabulon.operators.models import fit_logistic, scored_classes

    # made-up labelled rows: category a is positive 3 times in 4, b once in 4, c never in 2
    rows = [("a", 1.0), ("a", 1.0), ("a", 1.0), ("a", 0.0), ("b", 1.0), ("b", 0.0), ("b", 0.0), ("b", 0.0),
            ("c", 0.0), ("c", 0.0)]
    df = spark.createDataFrame(rows, "cat string, label double")
    _, feats = fit_pipeline(df, [StringIndexer(inputCol="cat", outputCol="idx"),
                                 OneHotEncoder(inputCol="idx", outputCol="features", dropLast=True)])
    model = fit_logistic(feats)
    got = {r.cat: r.p for r in scored_classes(model.transform(feats)).select("cat", "p").distinct().collect()}
    assert math.isclose(got["a"], 0.75, abs_tol=1e-3) and math.isclose(got["b"], 0.25, abs_tol=1e-3)
    assert got["c"] < 0.01
