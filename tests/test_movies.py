import math

import pytest
from pyspark.sql import functions as F
from tabulon.plans import movies
from tabulon.sources import read_table
from tests.sql_check import assert_matches_sql, duck
from tests.util import dirs_fixture

tables_dir = dirs_fixture("sf0.01", "odd")

CASES = [
    (movies.movie_pair_similarity, movies.MOVIE_PAIR_SIMILARITY_SQL),
    (movies.similar_movies, movies.SIMILAR_MOVIES_SQL),
    (movies.similar_movies_all_targets, movies.SIMILAR_MOVIES_ALL_TARGETS_SQL),
    (movies.update_pair_similarity, movies.MOVIE_PAIR_SIMILARITY_SQL),
    (movies.popular_movies, movies.POPULAR_MOVIES_SQL),
    (movies.movie_rating_stats, movies.MOVIE_RATING_STATS_SQL),
    (movies.user_activity, movies.USER_ACTIVITY_SQL),
    (movies.rating_distribution, movies.RATING_DISTRIBUTION_SQL),
    (movies.genre_popularity, movies.GENRE_POPULARITY_SQL),
    (movies.load_movie_catalog, movies.LOAD_MOVIE_CATALOG_SQL),
    (movies.movie_genre_rows, movies.MOVIE_GENRE_ROWS_SQL),
    (movies.keyed_split_ratings, movies.KEYED_SPLIT_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


def test_similarity_small_case(spark):
    # made-up ratings with a zero denominator and a rater outside the pair
    df = _ratings(spark, [(1, 10, 3.0), (1, 20, 4.0), (2, 10, 4.0), (2, 20, 3.0), (3, 10, 5.0),
                          (3, 30, 1.0), (4, 20, 0.0), (4, 30, 0.0)])
    got = {(r.movie_a, r.movie_b): (round(r.score, 2), r.strength) for r in movies.pair_similarity(df).collect()}
    assert got == {(10, 20): (0.96, 2), (10, 30): (1.0, 1), (20, 30): (0.0, 1)}


def test_salting_gives_the_same_pairs(spark, small_dir):
    from tabulon.sources import read_table

    ratings = read_table(spark, small_dir, "movie_ratings")
    plain = {(r.movie_a, r.movie_b): (r.score, r.strength) for r in movies.pair_similarity(ratings).collect()}
    salted = {(r.movie_a, r.movie_b): (r.score, r.strength)
              for r in movies.pair_similarity(ratings, pair_budget=500).collect()}
    assert plain.keys() == salted.keys()
    for k, (s, n) in plain.items():
        assert salted[k][1] == n and math.isclose(salted[k][0], s, rel_tol=1e-9, abs_tol=1e-12)


def test_repeated_rows_multiply_pairs(spark):
    df = _ratings(spark, [(1, 1, 2.0), (1, 1, 2.0), (1, 2, 3.0), (1, 2, None)])
    row = movies.pair_similarity(df).first()
    assert row.strength == 2 and math.isclose(row.score, 1.0)


def test_batch_applied_twice_counts_once(spark, small_dir, tmp_path):
    from tabulon.sources import read_table

    ratings = read_table(spark, small_dir, "movie_ratings")
    cut = F.lit("2018-01-01 00:00:00").cast("timestamp_ntz")
    store = movies.create_pair_store(spark, str(tmp_path / "store"), ratings.where(F.col("received_at") < cut), "b0")
    assert movies.apply_pair_batch(store, ratings.where(F.col("received_at") >= cut), "b1")
    assert store.delta_count() == 1
    assert not movies.apply_pair_batch(store, ratings.where(F.col("received_at") >= cut), "b1")
    full = {(r.movie_a, r.movie_b): (r.score, r.strength) for r in movies.pair_similarity(ratings).collect()}
    for _ in range(2):
        got = {(r.movie_a, r.movie_b): (r.score, r.strength) for r in movies.read_pair_similarity(store).collect()}
        assert got.keys() == full.keys()
        for k, (s, n) in full.items():
            assert got[k][1] == n and math.isclose(got[k][0], s, rel_tol=1e-9, abs_tol=1e-9)
        movies.compact_pair_store(store, "compact-1")


def test_split_tags_rules(spark):
    from tabulon.functions import split_tags

    df = spark.createDataFrame([("a|b",), ("a||b|",), ("|||",), (None,), ("(no genres listed)",)], "g string")
    got = [r.t for r in df.select(split_tags("g").alias("t")).collect()]
    assert got == [["a", "b"], ["a", "", "b"], [], None, ["(no genres listed)"]]


def test_approx_distinct_raters_within_bounds(spark, tables_dir):
    got = {r.movie_id: (r.n_rows, r.raters_approx) for r in movies.approx_distinct_raters(spark, tables_dir).collect()}
    _, exact = duck(tables_dir, "SELECT movie_id, count(*), count(DISTINCT user_id) FROM movie_ratings GROUP BY 1")
    errs = []
    for m, n, d in exact:
        assert got[m][0] == n
        if d == 1:
            assert got[m][1] == 1
        errs.append((got[m][1] - d) / d)
    assert max(abs(e) for e in errs) <= 0.2
    assert math.sqrt(sum(e * e for e in errs) / len(errs)) <= 0.05


def test_approx_median_within_rank_bound(spark, tables_dir):
    got = {r.movie_id: (r.n_ratings, r.median_approx) for r in movies.approx_movie_median_rating(spark, tables_dir).collect()}
    _, exact = duck(tables_dir, "SELECT movie_id, list(rating ORDER BY rating) FROM movie_ratings "
                                "WHERE rating IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for m, vals in exact:
        n, med = got[m]
        assert n == len(vals)
        target = math.ceil(n / 2)
        positions = [i + 1 for i, v in enumerate(vals) if v == med]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_approx_pairs_subset_with_exact_values(spark, tables_dir):
    got = {(r.movie_a, r.movie_b): (r.score, r.strength) for r in movies.approx_similar_pairs(spark, tables_dir).collect()}
    _, exact = duck(tables_dir, movies.MOVIE_PAIR_SIMILARITY_SQL.replace(
        "SELECT movie_a, movie_b, score, strength FROM s",
        "SELECT movie_a, movie_b, score, strength FROM s WHERE score > 0.97 AND strength > 50"))
    exact = {(a, b): (s, n) for a, b, s, n in exact}
    assert set(got) <= set(exact)
    assert len(got) >= 0.9 * len(exact)
    for k, (s, n) in got.items():
        assert n == exact[k][1] and math.isclose(s, exact[k][0], rel_tol=1e-9)


def test_target_rows_of_all_targets_equal_similar_movies(spark, tables_dir):
    one = [(r.rank, r.movie_id, r.strength) for r in movies.similar_movies(spark, tables_dir).orderBy("rank").collect()]
    every = movies.similar_movies_all_targets(spark, tables_dir).where("movie_id = 7").orderBy("rank").collect()
    assert one == [(r.rank, r.neighbour_id, r.strength) for r in every]


def _literal_split(text):
    """Split on '|' dropping trailing empty tokens, as Java's String.split does."""
    if text is None:
        return None
    if text == "":
        return [""]
    parts = text.split("|")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_tags_matches_literal_split_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tabulon.functions import split_tags

    texts = st.lists(st.text(alphabet="ab |", max_size=8) | st.none(), min_size=1, max_size=40)

    @settings(max_examples=10, deadline=None)
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "g string")
        got = [r.t for r in df.select(split_tags("g").alias("t")).collect()]
        assert got == [_literal_split(v) for v in values]

    check()


def test_leaving_out_weak_items_keeps_strong_pairs(spark, small_dir):
    ratings = read_table(spark, small_dir, "movie_ratings")
    for least in (3, 50):
        strong = movies.pair_similarity(ratings).where(F.col("strength") > least)
        pruned = movies.pair_similarity(ratings, min_strength=least).where(F.col("strength") > least)
        rounded = [df.select("movie_a", "movie_b", "strength", F.round("score", 9)) for df in (strong, pruned)]
        assert strong.count() == pruned.count() > 0
        assert rounded[0].exceptAll(rounded[1]).isEmpty()


def test_scores_stay_within_one(spark, small_dir):
    assert movies.movie_pair_similarity(spark, small_dir).where("abs(score) > 1").isEmpty()


def test_rater_sketches_fall_back_to_sorting(spark, small_dir):
    """Plain hash aggregates keep a sketch of full size for every movie."""
    plan = movies.approx_distinct_raters(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan


def test_stored_pairs_take_batches_without_moving(spark, tmp_path):
    # made-up ratings: repeats, a null, movies and users that only later batches bring, and a batch without any row
    rows = [(u, m, float((u * m) % 5 + n)) for u in range(1, 13) for m in range(1, 10) for n in range((u + 2 * m) % 3)] + [(1, 2, None)]
    parts = [[r for r in rows if (r[0] + r[1] * r[1]) % 4 == k and r[1] < 7 + k] for k in range(3)]
    store = movies.create_pair_store(spark, str(tmp_path / "store"), _ratings(spark, parts[0]), "b0")
    for k, part in enumerate([*parts[1:], []], 1):
        assert movies.apply_pair_batch(store, _ratings(spark, part), f"b{k}")
    merged = movies.read_pair_similarity(store)
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    want = {r[:2]: r[2:] for r in movies.pair_similarity(_ratings(spark, sum(parts, []))).collect()}
    got = {r[:2]: r[2:] for r in merged.collect()}
    assert got.keys() == want.keys() and len(want) > 20
    assert all(got[k][1] == want[k][1] and math.isclose(got[k][0], want[k][0], rel_tol=1e-9) for k in want)
