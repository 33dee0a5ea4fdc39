"""Mean ranks of many columns, for correlations that only see the order of values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.sorting import number_rows
from tabulon.session import write_table


def mean_ranks(df: DataFrame, cols: Sequence[str], path: str) -> DataFrame:
    """``df`` with each of ``cols`` (numbers without nulls) replaced by its rank from 1, equal values sharing their mean; other columns are left out.

    Different values of all columns are sorted in parallel and numbered with the
    rows before them, in ranges of bounded size; no column is sorted in one task.
    Intermediate tables are written below ``path``.
    """
    values = F.posexplode(F.array(*[F.col(c).cast("double") for c in cols])).alias("at", "value")
    rows = write_table(df.select(*cols).withColumn("row", F.monotonically_increasing_id()), f"{path}/rows")
    cells = rows.select("row", values)
    counts = number_rows(cells.groupBy("at", "value").agg(F.count("*").alias("n")), ["at", "value"], f"{path}/values")
    # Running totals within blocks of values, then over the blocks of a column.
    block = F.floor(F.col("position") / 10_000)
    counts = counts.withColumn("block", block)
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = counts.groupBy("at", "block").agg(F.sum("n").alias("n"))
    blocks = blocks.select("at", "block", before(Window.partitionBy("at").orderBy("block")).alias("earlier"))
    inside = counts.withColumn("below", before(Window.partitionBy("at", "block").orderBy("value")))
    rank = F.col("earlier") + F.col("below") + (F.col("n") + 1) / 2
    ranks = inside.join(blocks, ["at", "block"]).select("at", "value", rank.alias("rank"))
    wide = cells.join(ranks, ["at", "value"]).groupBy("row").agg(*[F.max(F.when(F.col("at") == i, F.col("rank"))).alias(c) for i, c in enumerate(cols)])
    return wide.drop("row")
