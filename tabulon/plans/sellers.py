"""Seller totals: per-company statistics, leader tagging, ranking and missing values.

Each job reads ``seller_totals`` from a folder of tables and returns a
DataFrame.  Company names compare as stored, so case and surrounding blanks
form separate groups.  The ``*_SQL`` constants state the same results in plain
SQL over a view named ``seller_totals``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.aggregates import dense_rank_desc
from tabulon.operators.tables import drop_incomplete, drop_sparse_rows, fill_numeric, fill_text
from tabulon.operators.windows import tag_group_leaders
from tabulon.session import new_output_dir, write_table
from tabulon.sources import read_table

SELLER_COLUMNS = ["company", "person", "amount"]


def _sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seller_totals")


def company_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller with its company's maximum amount and a Parent/Child role."""
    return tag_group_leaders(_sellers(spark, tables_dir), ["company"], "amount", "max_amount", "role")


COMPANY_LEADERS_SQL = """
SELECT s.company, s.person, s.amount, m.max_amount,
       CASE WHEN s.amount = m.max_amount THEN 'Parent' ELSE 'Child' END AS role
FROM seller_totals s
JOIN (SELECT company, max(amount) AS max_amount FROM seller_totals GROUP BY company) m
  ON s.company = m.company
"""


def company_sales_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company (null company is one group): rows and mean, max and min amount."""
    return _sellers(spark, tables_dir).groupBy("company").agg(
        F.count("*").alias("n_rows"),
        F.avg("amount").alias("mean_amount"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
    )


COMPANY_SALES_STATS_SQL = """
SELECT company, count(*) AS n_rows, avg(amount) AS mean_amount,
       max(amount) AS max_amount, min(amount) AS min_amount
FROM seller_totals GROUP BY company
"""


def sales_distinct_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table amount statistics and the sorted distinct amounts.

    One aggregation: Spark plans the distinct parts as a grouped pre-aggregate
    on the amount, so only distinct values reach the final task.  The sorted
    list holds one entry per distinct amount by definition of the output.
    """
    amount = F.col("amount")
    return _sellers(spark, tables_dir).agg(
        F.count_distinct(amount).alias("distinct_amounts"),
        F.sum_distinct(amount).cast("bigint").alias("distinct_sum"),
        F.var_samp(amount.cast("double")).alias("variance"),
        F.stddev_samp(amount.cast("double")).alias("stddev"),
        F.array_sort(F.collect_set(amount)).alias("amounts"),
    )


SALES_DISTINCT_SUMMARY_SQL = """
SELECT count(DISTINCT amount) AS distinct_amounts,
       CAST(sum(DISTINCT amount) AS BIGINT) AS distinct_sum,
       var_samp(amount) AS variance, stddev_samp(amount) AS stddev,
       list(DISTINCT amount ORDER BY amount) FILTER (WHERE amount IS NOT NULL) AS amounts
FROM seller_totals
"""


def rank_sellers_by_amount(sellers: DataFrame) -> DataFrame:
    """Every row with its dense amount rank (1 = largest), sorted by amount descending."""
    ranked = dense_rank_desc(sellers, "amount", "amount_rank")
    return ranked.orderBy(F.desc_nulls_last("amount"))


def sellers_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all seller rows ordered by amount (largest first, nulls last) with their dense rank.

    The sort is a distributed range-partitioned sort; the written part files
    follow the global order.  Reading them back does not keep it, so the returned
    table is ordered once more.
    """
    ranked = rank_sellers_by_amount(_sellers(spark, tables_dir))
    written = write_table(ranked, new_output_dir(spark, "sellers_by_amount"))
    return written.orderBy(F.desc_nulls_last("amount"))


SELLERS_BY_AMOUNT_SQL = """
SELECT company, person, amount,
       CASE WHEN amount IS NULL
            THEN (SELECT count(DISTINCT amount) FROM seller_totals) + 1
            ELSE dense_rank() OVER (ORDER BY amount DESC NULLS LAST) END AS amount_rank
FROM seller_totals
"""


def drop_incomplete_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller rows with company, person and amount all present."""
    return drop_incomplete(_sellers(spark, tables_dir), SELLER_COLUMNS)


DROP_INCOMPLETE_SELLERS_SQL = """
SELECT * FROM seller_totals
WHERE company IS NOT NULL AND person IS NOT NULL AND amount IS NOT NULL
"""


def keep_sellers_min_present(spark: SparkSession, tables_dir: str, min_present: int = 2) -> DataFrame:
    """Seller rows holding at least ``min_present`` non-null values."""
    return drop_sparse_rows(_sellers(spark, tables_dir), min_present, SELLER_COLUMNS)


KEEP_SELLERS_MIN_PRESENT_SQL = """
SELECT * FROM seller_totals
WHERE (CASE WHEN company IS NULL THEN 0 ELSE 1 END)
    + (CASE WHEN person IS NULL THEN 0 ELSE 1 END)
    + (CASE WHEN amount IS NULL THEN 0 ELSE 1 END) >= 2
"""


def fill_missing_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller rows with a null amount replaced by zero."""
    return fill_numeric(_sellers(spark, tables_dir), 0, ["amount"])


FILL_MISSING_AMOUNTS_SQL = """
SELECT company, person, coalesce(amount, 0) AS amount FROM seller_totals
"""


def fill_missing_names(spark: SparkSession, tables_dir: str, value: str = "New name") -> DataFrame:
    """Seller rows with a null person replaced by ``value``."""
    return fill_text(_sellers(spark, tables_dir), value, ["person"])


FILL_MISSING_NAMES_SQL = """
SELECT company, coalesce(person, 'New name') AS person, amount FROM seller_totals
"""
