import pytest

from tabulon.plans import features, profiles
from tests.sql_check import assert_matches_sql
from tests.util import dirs_fixture

tables_dir = dirs_fixture("sf0.01", "odd")

CASES = [
    (profiles.profile_tumor_scans, profiles.PROFILE_TUMOR_SCANS_SQL),
    (profiles.tumor_correlations, profiles.TUMOR_CORRELATIONS_SQL),
    (profiles.wholesale_group_means, profiles.WHOLESALE_GROUP_MEANS_SQL),
    (profiles.survival_by_class_sex, profiles.SURVIVAL_BY_CLASS_SEX_SQL),
    (profiles.click_rate_by_hour, profiles.CLICK_RATE_BY_HOUR_SQL),
    (profiles.ad_view_features, profiles.AD_VIEW_FEATURES_SQL),
    (features.index_ad_countries, features.INDEX_AD_COUNTRIES_SQL),
    (features.encode_wholesale_codes, features.ENCODE_WHOLESALE_CODES_SQL),
    (features.scale_tumor_scans, features.SCALE_TUMOR_SCANS_SQL),
    (features.densify_points, features.DENSIFY_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_index_keep_small_case(spark):
    from tabulon.operators.features import index_strings

    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    model, _ = index_strings(train, ["v"], handle_invalid="keep")
    test = spark.createDataFrame([("c",), ("a",), ("b",), ("z",), (None,)], "v string")
    got = [r.v_idx for r in model.transform(test).collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_malformed_vectors_quarantined(spark):
    # made-up sparse rows: one good, one out of range, one descending, one short of values
    rows = [(1, [0, 3], [1.0, 2.0], 4), (2, [0, 4], [1.0, 2.0], 4), (3, [2, 1], [1.0, 2.0], 4),
            (4, [0, 1], [1.0], 4), (5, [], [], 3)]
    df = spark.createDataFrame(rows, "point_id bigint, indices array<int>, values array<double>, num_features int")
    valid, bad = features.dense_points(df)
    assert {r.point_id: r.features for r in valid.collect()} == {1: [1.0, 0.0, 0.0, 2.0], 5: [0.0, 0.0, 0.0]}
    assert {r.point_id: r.reason for r in bad.collect()} == {
        2: "index outside vector", 3: "indices not strictly ascending", 4: "index and value counts differ"}
