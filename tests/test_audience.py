"""Reach of movies and retention of raters."""

import math

from tabulon.plans import audience
from tabulon.sources import read_table
from tests.sql_check import assert_matches_sql, duck
from tests.util import dirs_fixture

tables_dir = dirs_fixture("sf0.01", "odd")

EXACT_REACH_SQL = """
WITH r AS (SELECT movie_id, user_id, CAST(date_trunc('month', rated_at) AS DATE) AS m FROM movie_ratings),
w AS (SELECT movie_id, user_id, CAST(m + to_months(CAST(a AS INTEGER)) AS DATE) AS month FROM r, range(12) t(a))
SELECT movie_id, month, count(*) AS n_rows, count(DISTINCT user_id) AS raters
FROM w WHERE month <= (SELECT max(m) FROM r) GROUP BY ALL
"""


def test_retention_matches_sql(spark, tables_dir):
    assert_matches_sql(audience.rater_retention(spark, tables_dir), tables_dir, audience.RATER_RETENTION_SQL)


def test_yearly_reach_is_close_to_the_exact_count(spark, tables_dir):
    _, rows = duck(tables_dir, EXACT_REACH_SQL)
    exact = {(movie, month): (n, raters) for movie, month, n, raters in rows}
    got = {(r.movie_id, r.month): (r.n_rows, r.raters_approx) for r in audience.movie_yearly_reach(spark, tables_dir).collect()}
    assert got.keys() == exact.keys() and all(got[k][0] == exact[k][0] for k in exact)
    errors = [got[k][1] / exact[k][1] - 1 for k in exact]
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.05 and sum(abs(e) > 0.2 for e in errors) <= len(errors) / 1000
    assert all(got[k][1] == 1 for k in exact if exact[k][1] == 1)


def test_any_span_comes_from_the_summaries(spark, small_dir):
    summaries = audience.monthly_raters(read_table(spark, small_dir, "movie_ratings"))
    got = {r.movie_id: (r.n_rows, r.raters_approx) for r in audience.reach(summaries, "2016-03-01", "2018-10-01").collect()}
    _, rows = duck(small_dir, "SELECT movie_id, count(*), count(DISTINCT user_id) FROM movie_ratings "
                              "WHERE rated_at >= '2016-03-01' AND rated_at < '2018-11-01' GROUP BY 1")
    assert got.keys() == {r[0] for r in rows}
    assert all(got[m][0] == n and abs(got[m][1] - raters) <= 0.05 * raters + 1 for m, n, raters in rows)
