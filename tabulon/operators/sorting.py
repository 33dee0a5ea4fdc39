"""Ordered selections: first rows, the peak row and top-k by a composite key.

``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: each partition
keeps its own best n rows and only those reach the final merge, so no full
sort of the input happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import write_table

# monotonically_increasing_id keeps the partition above this many bits of row number.
_ROW_BITS = 33


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_rows(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows by ``order``; give a full tie-break for a repeatable answer."""
    return df.orderBy(*_cols(order)).limit(n)


def peak_row(df: DataFrame, col: str, tiebreak: Sequence[str | Column]) -> DataFrame:
    """The one row holding the maximum of ``col``; ties go to the first row by ``tiebreak``."""
    return df.orderBy(F.col(col).desc_nulls_last(), *_cols(tiebreak)).limit(1)


def top_k(df: DataFrame, cols: Sequence[str], k: int, tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """Top ``k`` rows by a composite key, every part descending, then ``tiebreak``."""
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in cols], *_cols(tiebreak)).limit(k)


def number_rows(df: DataFrame, order: Sequence[str | Column], path: str, position: str = "position") -> DataFrame:
    """``df`` with gapless positions from 1 on by ``order``, without sorting everything in one task.

    The sorted rows are written to ``path`` with their partition and place in
    it; the sizes of the partitions before, one small row each, do the rest.
    """
    place = F.monotonically_increasing_id()
    placed = write_table(df.orderBy(*_cols(order)).withColumn("_place", place), path)
    part = F.shiftright("_place", _ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    row = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = placed.withColumn("_part", part).join(starts, "_part")
    return numbered.select((F.col("_before") + row + 1).alias(position), *df.columns)
