"""Jobs on the order in which ratings arrived: a replay log and how movies are received early on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.sorting import number_rows
from tabulon.operators.windows import top_k_per_group
from tabulon.plans.rating_cleaning import HALF_STARS
from tabulon.session import new_output_dir, write_table
from tabulon.sources import read_table

ARRIVAL = ["received_at", "rated_at", "user_id", "movie_id", "rating"]


def rating_replay_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all rating events in order of arrival, numbered from 1; return the log in that order.

    Nothing is cleaned: repeats, re-ratings and invalid ratings are part of the log.
    """
    out = new_output_dir(spark, "rating_replay_log")
    numbered = number_rows(read_table(spark, tables_dir, "movie_ratings"), ARRIVAL, f"{out}/sorted")
    return write_table(numbered.orderBy("position"), f"{out}/log").orderBy("position")


RATING_REPLAY_LOG_SQL = """
SELECT row_number() OVER (ORDER BY received_at, rated_at, user_id, movie_id, rating NULLS FIRST) AS position,
       user_id, movie_id, rating, rated_at, received_at
FROM movie_ratings
"""


def early_movie_reception(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per movie, the mean of its first ``n`` valid ratings and that of all later ones.

    Only the first ``n`` rows of a movie are ever sorted together; the later
    mean is what they leave of the movie's totals (sums of half stars are exact).
    """
    valid = read_table(spark, tables_dir, "movie_ratings").where(F.col("rating").isin(*HALF_STARS)).distinct()
    order = [F.col(c) for c in ("rated_at", "received_at", "user_id", "rating")]
    early = top_k_per_group(valid, ["movie_id"], order, n).groupBy("movie_id").agg(
        F.count("*").alias("n_early"), F.sum("rating").alias("early_sum"), F.max("rated_at").alias("early_until"))
    totals = valid.groupBy("movie_id").agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("total"))
    later = F.try_divide(F.col("total") - F.col("early_sum"), F.col("n_ratings") - F.col("n_early"))
    return totals.join(early, "movie_id").select(
        "movie_id", "n_ratings", (F.col("early_sum") / F.col("n_early")).alias("early_mean"), "early_until",
        later.alias("later_mean"))


EARLY_MOVIE_RECEPTION_SQL = """
WITH v AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_at, received_at FROM movie_ratings
  WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY rated_at, received_at, user_id, rating) AS rn FROM v)
SELECT movie_id, count(*) AS n_ratings, avg(rating) FILTER (rn <= 20) AS early_mean,
       max(rated_at) FILTER (rn <= 20) AS early_until, avg(rating) FILTER (rn > 20) AS later_mean
FROM r GROUP BY movie_id
"""
