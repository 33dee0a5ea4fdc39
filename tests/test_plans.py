"""Plan shapes that large inputs depend on: pushed filters, pruned columns, partial aggregates."""


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_target_filter_reaches_the_scan(spark, small_dir, capsys):
    from tabulon.plans import movies

    plan = _plan(movies.similar_movies(spark, small_dir), capsys)
    assert "EqualTo(movie_id,7)" in plan


def test_pair_sums_aggregate_partially_and_never_cross_join(spark, small_dir, capsys):
    from tabulon.plans import movies
    from tabulon.sources import read_table

    plan = _plan(movies.pair_similarity(read_table(spark, small_dir, "movie_ratings")), capsys)
    assert "partial_sum" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_hot_groups_meet_only_partial_aggregates(spark, small_dir, capsys):
    from tabulon.plans import movies, sellers

    leaders = _plan(sellers.company_leaders(spark, small_dir), capsys)
    assert "Window" not in leaders and "partial_max" in leaders
    genres = _plan(movies.genre_popularity(spark, small_dir), capsys)
    assert "Keys [1]: [movie_id" in genres and "partial_count" in genres
