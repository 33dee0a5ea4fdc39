"""Click histories, thresholds and the index of cities."""

import math
import random

from pyspark.ml.feature import OneHotEncoder, VectorAssembler

from tabulon.operators.features import index_by_frequency, sparse_features
from tabulon.operators.thresholds import threshold_counts
from tabulon.plans import clicks, features, models
from tabulon.session import write_table
from tabulon.sources import read_table
from tests.sql_check import assert_matches_sql, rows_match, duck
from tests.util import dirs_fixture

tables_dir = dirs_fixture("sf0.01", "odd")

HISTORIES_SQL = """
WITH v AS (SELECT DISTINCT * FROM ad_views),
h AS (SELECT view_id, clicked_on_ad, viewed_at, v.* EXCLUDE (view_id, clicked_on_ad, viewed_at),
  (SELECT count(*) FROM v w WHERE w.city = v.city AND w.viewed_at < v.viewed_at) AS city_views,
  (SELECT count(*) FROM v w WHERE w.city = v.city AND w.viewed_at < v.viewed_at AND w.clicked_on_ad = 1) AS cc,
  (SELECT count(*) FROM v w WHERE w.country = v.country AND w.viewed_at < v.viewed_at) AS country_views,
  (SELECT count(*) FROM v w WHERE w.country = v.country AND w.viewed_at < v.viewed_at AND w.clicked_on_ad = 1) AS nc
  FROM v)
SELECT view_id, clicked_on_ad, city_views, (cc + 1) / (city_views + 2) AS city_rate, country_views, (nc + 1) / (country_views + 2) AS country_rate
FROM h WHERE viewed_at >= '2016-06-01' AND daily_time_spent_on_site IS NOT NULL AND area_income IS NOT NULL
  AND daily_internet_usage IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
"""


def test_histories_match_sql_and_scores_are_good(spark, tables_dir):
    rows = clicks.score_later_ad_views(spark, tables_dir).collect()
    _, expected = duck(tables_dir, HISTORIES_SQL)
    ok, why = rows_match([tuple(r)[:6] for r in rows], expected)
    assert ok, why
    assert all(0 < r.probability < 1 for r in rows)
    assert sum((r.probability > 0.5) == (r.clicked_on_ad == 1) for r in rows) > 0.6 * len(rows)


def test_cities_match_sql_and_countries_their_indexer(spark, tables_dir, tmp_path):
    assert_matches_sql(clicks.index_ad_cities(spark, tables_dir), tables_dir, clicks.INDEX_AD_CITIES_SQL)
    wide = index_by_frequency(read_table(spark, tables_dir, "ad_views"), "country", str(tmp_path / "countries"))
    assert sorted(map(tuple, wide.collect()), key=str) == sorted(map(tuple, features.index_ad_countries(spark, tables_dir).collect()), key=str)


def plain_area(scores):
    yes, no = [p for p, y in scores if y], [p for p, y in scores if not y]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_thresholds_against_sorted_scores(spark):
    rng = random.Random(5)
    # Made-up scores: many near 0, some equal, few positives.
    scores = [(rng.choice([0.5, 0.25, rng.random() ** 8, rng.random()]), int(rng.random() < 0.03)) for _ in range(6000)]
    table = spark.createDataFrame([*scores, (None, 1), (0.3, None)], "probability double, label int").repartition(4)
    for bins, error in ((100, 0.012), (2000, 0.001)):
        above, area = threshold_counts(table, [0.0, 0.25, 0.5, 0.9, 1.0], bins=bins)
        assert above.tolist() == [[sum(p > t and y == c for p, y in scores) for c in (1, 0)] for t in (0.0, 0.25, 0.5, 0.9, 1.0)]
        assert abs(area - plain_area(scores)) <= error
    assert threshold_counts(table.where("label = 1"), [0.5])[1] is None
    assert threshold_counts(table.limit(0), [0.5])[0].tolist() == [[0, 0]]


def test_report_agrees_with_the_confusion_matrix(spark, small_dir):
    report = {r.percent: r for r in clicks.click_threshold_report(spark, small_dir).collect()}
    matrix = {(r.actual, r.predicted): r.n for r in models.classify_ad_views(spark, small_dir).collect()}
    half = report[50]
    assert (half.caught, half.false_alarms, half.missed) == (matrix[1, 1], matrix[0, 1], matrix[1, 0])
    assert len(report) == 101 and len({r.caught + r.missed for r in report.values()}) == 1
    assert all(report[i].caught >= report[i + 1].caught for i in range(100)) and report[100].precision is None
    scores = [(r.probability, r.clicked_on_ad) for r in models.ad_click_scores(spark, small_dir).collect()]
    assert math.isclose(half.auc, plain_area(scores), abs_tol=0.001)


def test_sparse_features_are_those_of_the_encoder_without_names(spark):
    rows = spark.createDataFrame([(0.0, 1, 5), (2.5, 0, 0), (1.0, 2, 7)], "a double, kind int, b int")
    encoded = OneHotEncoder(inputCols=["kind"], outputCols=["slots"], dropLast=False).fit(rows).transform(rows)
    want = VectorAssembler(inputCols=["a", "slots", "b"], outputCol="features").transform(encoded).select("features").collect()
    got = rows.select(sparse_features(["a", "kind", "b"], {"kind": 3}).alias("features"))
    assert [r[0].toArray().tolist() for r in got.collect()] == [r[0].toArray().tolist() for r in want]
    assert not got.schema["features"].metadata
    unseen = spark.sql("SELECT 1.0D a, CAST(NULL AS INT) kind, 2 b").select(sparse_features(["a", "kind", "b"], {"kind": 3})).first()[0]
    assert unseen.toArray().tolist() == [1, 0, 0, 0, 2]


def test_sparse_features_are_built_batch_by_batch(spark):
    rows = spark.createDataFrame([(-0.0, 1), (None, 0), (float("nan"), None)], "a double, kind int").coalesce(1)
    made = rows.select(sparse_features(["a", "kind"], {"kind": 2}).alias("features"))
    assert [r[0].indices.tolist() for r in made.collect()] == [[2], [1], [0]]
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_click_model_is_fitted_on_no_more_partitions_than_cores(spark, tiny_dir, monkeypatch):
    partitions, stage = [], models._logistic_stage()

    class Stage:
        def fit(self, rows):
            partitions.append(rows.rdd.getNumPartitions())
            return stage.fit(rows)

    def many_files(df, path):
        return write_table(df.repartition(40), path)

    monkeypatch.setattr(models, "_logistic_stage", Stage)
    monkeypatch.setattr(models, "write_table", many_files)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        assert models.ad_click_scores(spark, tiny_dir).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert 0 < partitions[0] <= spark.sparkContext.defaultParallelism
