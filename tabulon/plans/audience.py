"""Who rates when: how many people a movie reaches, and how long raters stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import job_output_dir, write_table
from tabulon.sources import read_table

#: log2 of the registers of a rater sketch: about 1.6 percent of error.
SKETCH_SIZE = 12


def _month(col: str):
    return F.trunc(F.to_date(col), "month")


def monthly_raters(ratings: DataFrame) -> DataFrame:
    """Per movie and month of ``rated_at``: the number of rows and a mergeable sketch of the users behind them."""
    return ratings.groupBy("movie_id", _month("rated_at").alias("month")).agg(
        F.count("*").alias("n_rows"), F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("raters"))


def _reach(summaries: DataFrame, *keys: str) -> DataFrame:
    raters = F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("raters_approx")
    return summaries.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), raters)


def reach(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Rows and approximate raters of each movie over any span of months, from :func:`monthly_raters` alone."""
    return _reach(summaries.where(F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"))), "movie_id")


def movie_yearly_reach(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Rows and approximate raters of each movie in the twelve months up to each month.

    A month's summary is written once and counts for the eleven months after it,
    so ratings are read once and never joined to windows.
    """
    summaries = write_table(monthly_raters(read_table(spark, tables_dir, "movie_ratings")), f"{job_output_dir(spark, 'movie_yearly_reach')}/months")
    latest = summaries.agg(F.max("month")).first()[0]
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    windows = summaries.withColumn("ahead", ahead).withColumn("month", F.add_months("month", F.col("ahead")))
    return _reach(windows.where(F.col("month") <= F.lit(latest)), "movie_id", "month")


def rater_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users whose first rating fell in a month, how many rated in each month after it."""
    active = read_table(spark, tables_dir, "movie_ratings").select("user_id", _month("rated_at").alias("month")).distinct()
    # A user has one row per month here, so the list of months is short.
    users = active.groupBy("user_id").agg(F.collect_list("month").alias("months"), F.min("month").alias("cohort"))
    later = F.round(F.months_between("month", "cohort")).cast("int").alias("months_later")
    counts = users.select("cohort", F.explode("months").alias("month")).groupBy("cohort", later).agg(F.count("*").alias("active"))
    # One row per month and per pair of months from here on.
    latest = counts.agg(F.max(F.add_months("cohort", F.col("months_later"))).alias("latest"))
    cohorts = counts.where("months_later = 0").select("cohort", F.col("active").alias("users"))
    span = F.sequence(F.lit(0), F.round(F.months_between("latest", "cohort")).cast("int"))
    grid = cohorts.crossJoin(latest).select("cohort", "users", F.explode(span).alias("months_later"))
    found = F.coalesce("active", F.lit(0))
    return grid.join(counts, ["cohort", "months_later"], "left").select(
        "cohort", "months_later", "users", found.alias("active"), (found / F.col("users")).alias("share"))


RATER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM movie_ratings),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY user_id),
n AS (SELECT cohort, count(*) AS users FROM c GROUP BY cohort),
k AS (SELECT cohort, date_diff('month', cohort, month) AS months_later, count(*) AS active
      FROM a JOIN c USING (user_id) GROUP BY ALL),
g AS (SELECT cohort, users, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM a)) + 1)) AS months_later FROM n)
SELECT cohort, CAST(months_later AS INTEGER) AS months_later, users, coalesce(active, 0) AS active,
       coalesce(active, 0) / users AS share
FROM g LEFT JOIN k USING (cohort, months_later)
"""
