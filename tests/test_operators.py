import math

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabulon.operators import aggregates as agg
from tabulon.operators import features as feat
from tabulon.operators import joins, sorting
from tabulon.operators import models as mdl
from tabulon.sources import read_csv, read_libsvm, read_table, to_vectors


def test_ragged_csv_needs_a_schema(spark, tmp_path):
    path = tmp_path / "ragged.csv"
    path.write_text("a,b\n0,1.5,2.5\n1,3.5,4.5\n")
    inferred = [tuple(r) for r in read_csv(spark, str(path)).collect()]
    assert inferred == [(0, 1.5), (1, 3.5)]
    declared = [tuple(r) for r in read_csv(spark, str(path), "id int, a double, b double").collect()]
    assert declared == [(0, 1.5, 2.5), (1, 3.5, 4.5)]


def test_libsvm_round_trip(spark, small_dir, tmp_path):
    points = read_table(spark, small_dir, "labeled_points").where("label IS NOT NULL")
    from tabulon.plans.features import dense_points

    valid, _ = dense_points(points)
    vecs = to_vectors(valid.select("point_id", "label", "indices", "values", "num_features"),
                      "values", "indices", "num_features")
    vecs.select("label", "features").write.format("libsvm").save(str(tmp_path / "pts"))
    back = read_libsvm(spark, str(tmp_path / "pts"), num_features=10)
    got = sorted((r.label, tuple(r.f)) for r in back.select("label", vector_to_array("features").alias("f")).collect())
    want = sorted((r.label, tuple(r.features)) for r in valid.select("label", "features").collect())
    assert got == want


def test_aggregate_operators(spark):
    df = spark.createDataFrame([("a", 10, 1.0), ("a", 10, 2.0), ("a", 4, None), ("b", 6, 4.0), ("b", None, 5.0)],
                               "g string, amount int, x double")
    rows = {r.g: r for r in agg.group_all_numeric(df, ["g"], "max").collect()}
    assert rows["a"]["max(amount)"] == 10 and rows["b"]["max(x)"] == 5.0
    rng = agg.column_range(df, "amount").first()
    assert (rng.mean, rng.max, rng.min) == (7.5, 10, 4)
    assert agg.distinct_values(df, "amount").first().values == [4, 6, 10]
    assert agg.count_where(df, F.col("amount") > 5).first().n == 3
    assert agg.percent_where(df, F.col("amount") > 5).first().pct == 60.0


def test_sorting_operators(spark):
    df = spark.createDataFrame([(1, 5.0, "2020-01-02"), (2, 7.0, "2020-01-03"), (3, 7.0, "2020-01-01")],
                               "id int, high double, day string")
    assert sorting.peak_row(df, "high", ["day"]).first().id == 3
    assert [r.id for r in sorting.top_k(df, ["high"], 2, ["id"]).collect()] == [2, 3]
    assert [r.id for r in sorting.first_rows(df, 2, ["day"]).collect()] == [3, 1]


def test_join_operators(spark):
    ratings = spark.createDataFrame([(1, 10, 3.0), (1, 20, 4.0), (1, 20, 5.0), (2, 10, 1.0)],
                                    "user_id int, movie_id int, rating double")
    pairs = joins.corated_pairs(ratings, pair_budget=1).collect()
    assert sorted((r.item_a, r.item_b, r.rating_a, r.rating_b) for r in pairs) == [(10, 20, 3.0, 4.0), (10, 20, 3.0, 5.0)]
    titles = spark.createDataFrame([(10, "Ten")], "movie_id int, title string")
    named = {r.movie_id: r.title for r in joins.attach_titles(ratings, titles, "movie_id").collect()}
    assert named == {10: "Ten", 20: None}
    stat = joins.join_group_stat(ratings, ["user_id"], F.max("rating"), "best").collect()
    assert {(r.user_id, r.best) for r in stat} == {(1, 5.0), (2, 1.0)}


def test_keyed_split_is_disjoint_complete_and_repeatable(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a, b = feat.split(df, [0.7, 0.3], 12345, key="k")
    ka, kb = {r.k for r in a.collect()}, {r.k for r in b.collect()}
    assert not ka & kb and len(ka | kb) == 2000 and 1250 < len(ka) < 1550
    a2, _ = feat.split(df.repartition(7), [0.7, 0.3], 12345, key="k")
    assert {r.k for r in a2.collect()} == ka


def test_cluster_cost_and_metrics(spark):
    rng = np.random.default_rng(1)
    # made-up points: two tight groups far apart
    pts = np.vstack([rng.normal(0, 0.1, (30, 3)), rng.normal(10, 0.1, (30, 3))])
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pts)], "id int, v array<double>")
    df = to_vectors(df, "v")
    model = mdl.fit_kmeans(df, 2)
    report, _ = mdl.cluster_report(model, df)
    cost = mdl.cluster_cost(model, df).first().cost
    assert math.isclose(cost, report.first().cost, rel_tol=1e-9)
    centres = sorted(r.center for r in report.collect())
    assert np.allclose(centres[0], pts[:30].mean(axis=0)) and np.allclose(centres[1], pts[30:].mean(axis=0))
    scored = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0)], "label double, prediction double")
    assert math.isclose(mdl.regression_score(scored, "rmse").first().rmse, math.sqrt((0.25 + 0 + 1) / 3))
    assert math.isclose(mdl.regression_score(scored, "r2").first().r2, mdl.regression_metric(scored, "r2"))
    assert math.isclose(mdl.accuracy(scored, "label", "prediction").first().accuracy, 1 / 3)
