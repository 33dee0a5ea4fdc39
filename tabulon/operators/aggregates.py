"""Grouped and whole-table statistics.

Everything here is a single ``agg`` so each input is scanned once and the
partial (map-side) aggregate is all that crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: name, type, non-null count, mean, sample deviation, min and max.

    Numeric columns get typed statistics in ``mean``, ``stddev``, ``min_num`` and
    ``max_num``; string columns get ``min_text`` and ``max_text`` in binary
    order.  Date and other columns are skipped.  The whole profile is one
    aggregation whose single result row is unpivoted with ``inline``.
    """
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    aggs, rows = [], []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, _NUMERIC):
            d = c.cast("double")
            aggs += [F.count(c).alias(f"n{i}"), F.avg(d).alias(f"a{i}"), F.stddev_samp(d).alias(f"s{i}"),
                     F.min(d).alias(f"lo{i}"), F.max(d).alias(f"hi{i}")]
            rows.append(F.struct(
                F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").alias("n"), F.col(f"a{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min_num"), F.col(f"hi{i}").alias("max_num"),
                F.lit(None).cast("string").alias("min_text"), F.lit(None).cast("string").alias("max_text"),
            ))
        elif isinstance(f.dataType, T.StringType):
            aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
            none = F.lit(None).cast("double")
            rows.append(F.struct(
                F.lit(f.name).alias("column"), F.lit("string").alias("data_type"),
                F.col(f"n{i}").alias("n"), none.alias("mean"), none.alias("stddev"),
                none.alias("min_num"), none.alias("max_num"),
                F.col(f"lo{i}").alias("min_text"), F.col(f"hi{i}").alias("max_text"),
            ))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column in the given order: n, mean, stddev, min and max."""
    prof = column_profile(df.select(*cols), cols)
    return prof.select(
        "column", "n", "mean", "stddev", F.col("min_num").alias("min"), F.col("max_num").alias("max")
    )


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered column pair, pairwise complete.

    Each pair uses the rows where both columns are non-null.  A per-column
    aggregate of hundreds of pairs would compile to one huge generated
    method, so the co-moments are Gram matrices instead: a first pass takes
    the column means (a shift that keeps the sums well conditioned), then
    each partition multiplies its batch of centred values and presence masks
    in NumPy and emits one partial-sum row per pair, and a grouped sum adds
    the partitions.  Output: ``col_a``, ``col_b`` (``col_a`` earlier in
    ``cols``), ``n`` and ``corr`` (null for fewer than two rows or a constant
    side, clamped to [-1, 1]).
    """
    cols = list(cols)
    d = len(cols)
    means_row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    means = np.array([means_row[f"m{i}"] if means_row[f"m{i}"] is not None else 0.0 for i in range(d)])
    ia, ib = np.triu_indices(d, k=1)

    def partial_sums(batches):
        n = sa = sb = saa = sbb = sab = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            xc = np.where(present, x - means, 0.0)
            m = present.astype(float)
            counts, firsts, squares, cross = m.T @ m, xc.T @ m, (xc * xc).T @ m, xc.T @ xc
            parts = (counts[ia, ib], firsts[ia, ib], firsts[ib, ia], squares[ia, ib], squares[ib, ia], cross[ia, ib])
            if n is None:
                n, sa, sb, saa, sbb, sab = parts
            else:
                n, sa, sb, saa, sbb, sab = (u + v for u, v in zip((n, sa, sb, saa, sbb, sab), parts))
        if n is not None:
            yield pd.DataFrame({"pair": np.arange(len(ia), dtype=np.int32), "n": n.round().astype(np.int64),
                                "sa": sa, "sb": sb, "saa": saa, "sbb": sbb, "sab": sab})

    schema = "pair int, n bigint, sa double, sb double, saa double, sbb double, sab double"
    numeric = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    sums = numeric.mapInPandas(partial_sums, schema).groupBy("pair").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")]
    )
    names = df.sparkSession.createDataFrame(
        [(k, cols[a], cols[b]) for k, (a, b) in enumerate(zip(ia.tolist(), ib.tolist()))],
        "pair int, col_a string, col_b string",
    )
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    # A side is constant when its spread is rounding noise next to its sum of squares.
    flat = (va <= F.col("saa") * 1e-12) | (vb <= F.col("sbb") * 1e-12)
    r = F.when((n >= 2) & ~flat, cov / F.sqrt(va * vb))
    out = F.broadcast(names).join(sums, "pair", "left")
    return out.select(
        "col_a", "col_b", F.coalesce(n, F.lit(0)).cast("long").alias("n"),
        F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("corr"),
    )


def dense_rank_desc(df: DataFrame, col: str, rank_col: str, buckets: int = 64) -> DataFrame:
    """Add ``rank_col`` = 1 + number of distinct non-null values of ``col`` above the row's.

    Null values rank after every distinct value.  The ranking is distributed:
    the distinct values are cut into at most ``buckets`` value ranges at
    approximate quantiles, each range is ranked in its own task, and the
    per-range counts (at most ``buckets`` numbers) turn local ranks into global
    ones.  No step gathers the value set into one task or onto the driver.
    """
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull()).distinct()
    bounds = values.agg(
        F.percentile_approx("v", [i / buckets for i in range(1, buckets)], 10000).alias("b")
    ).first()["b"] or []
    bounds = sorted(set(bounds))
    # Bucket 0 holds the largest values: count the bounds strictly below v.
    vtype = values.schema["v"].dataType.simpleString()
    bound_arr = F.array(*[F.lit(b) for b in bounds]).cast(f"array<{vtype}>") if bounds else F.array().cast(f"array<{vtype}>")
    bucket = (F.lit(len(bounds)) - F.size(F.filter(bound_arr, lambda x: x < F.col("v")))).alias("bucket")
    bucketed = values.select("v", bucket)
    sizes = {r["bucket"]: r["n"] for r in bucketed.groupBy("bucket").agg(F.count("*").alias("n")).collect()}
    offsets, running = {}, 0
    for b in sorted(sizes):
        offsets[b] = running
        running += sizes[b]
    offset_map = F.create_map(*[x for b, o in offsets.items() for x in (F.lit(b), F.lit(o))]) if offsets else None
    local = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("v")))
    if offset_map is None:
        ranks = values.select("v", F.lit(None).cast("long").alias(rank_col))
    else:
        ranks = bucketed.select("v", (offset_map[F.col("bucket")] + local).cast("long").alias(rank_col))
    out = df.join(ranks, df[col] == ranks["v"], "left")
    return out.select(
        *[df[c] for c in df.columns],
        F.coalesce(F.col(rank_col), F.lit(running + 1)).cast("long").alias(rank_col),
    )


def group_all_numeric(df: DataFrame, keys: Sequence[str], stat: str = "max") -> DataFrame:
    """Per group, ``max`` or ``avg`` of every numeric column, numeric keys included.

    Output columns are named like Spark's ``groupBy().max()``: ``max(col)``.
    """
    fn = {"max": F.max, "avg": F.avg, "mean": F.avg, "min": F.min}[stat]
    label = "avg" if stat == "mean" else stat
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    return df.groupBy(*keys).agg(*[fn(F.col(f"`{c}`")).alias(f"{label}({c})") for c in numeric])


def column_range(df: DataFrame, col: str) -> DataFrame:
    """Whole-table mean, maximum and minimum of one column."""
    c = F.col(col)
    return df.agg(F.avg(c).alias("mean"), F.max(c).alias("max"), F.min(c).alias("min"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values as one array; meant for low-cardinality columns.

    The distinct step is a grouped aggregate; only the distinct values reach
    the final task that builds the array.
    """
    return df.select(col).where(F.col(col).isNotNull()).distinct().agg(
        F.sort_array(F.collect_list(col)).alias("values")
    )


def count_where(df: DataFrame, condition: Column) -> DataFrame:
    """Number of rows meeting ``condition`` (a null condition does not count)."""
    return df.agg(F.count_if(F.coalesce(condition, F.lit(False))).alias("n"))


def percent_where(df: DataFrame, condition: Column) -> DataFrame:
    """100 x matching rows / all rows (null rows included); null for an empty table."""
    hits = F.count_if(F.coalesce(condition, F.lit(False)))
    return df.agg(F.try_divide(hits * 100.0, F.count("*")).alias("pct"))


def yearly_summary(df: DataFrame, date: str, aggs: dict[str, Column], keys: Sequence[str] = ()) -> DataFrame:
    """Per calendar year of ``date`` (and optional keys): the given aggregates."""
    return df.groupBy(*keys, F.year(date).alias("year")).agg(*[e.alias(n) for n, e in aggs.items()])


def monthly_profile(df: DataFrame, date: str, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Mean of ``col`` per month of the year (1-12), all years pooled."""
    return df.groupBy(*keys, F.month(date).alias("month")).agg(F.avg(col).alias(f"mean_{col}"))
