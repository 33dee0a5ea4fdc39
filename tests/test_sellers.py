import os

import pytest
from pyspark.sql import functions as F

from tabulon.plans import sellers
from tests.sql_check import assert_matches_sql

CASES = [
    (sellers.company_leaders, sellers.COMPANY_LEADERS_SQL),
    (sellers.company_sales_stats, sellers.COMPANY_SALES_STATS_SQL),
    (sellers.sales_distinct_summary, sellers.SALES_DISTINCT_SUMMARY_SQL),
    (sellers.sellers_by_amount, sellers.SELLERS_BY_AMOUNT_SQL),
    (sellers.drop_incomplete_sellers, sellers.DROP_INCOMPLETE_SELLERS_SQL),
    (sellers.keep_sellers_min_present, sellers.KEEP_SELLERS_MIN_PRESENT_SQL),
    (sellers.fill_missing_amounts, sellers.FILL_MISSING_AMOUNTS_SQL),
    (sellers.fill_missing_names, sellers.FILL_MISSING_NAMES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, sql):
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_dense_rank_small_case(spark):
    from tabulon.operators.aggregates import dense_rank_desc

    df = spark.createDataFrame([(10,), (10,), (4,), (6,), (None,), (5,)], "amount bigint")
    got = sorted((r.amount is None, r.amount or 0, r.rk) for r in dense_rank_desc(df, "amount", "rk", 2).collect())
    assert got == [(False, 4, 4), (False, 5, 3), (False, 6, 2), (False, 10, 1), (False, 10, 1), (True, 0, 5)]


def test_sellers_written_in_amount_order(spark, small_dir):
    out = sellers.sellers_by_amount(spark, small_dir)
    amounts = [r.amount for r in out.select("amount").collect()]
    present = [a for a in amounts if a is not None]
    assert present == sorted(present, reverse=True)
    assert amounts[len(present):] == [None] * (len(amounts) - len(present))
