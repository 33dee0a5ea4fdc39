"""Sparse (indices, values) arrays: validation and densifying, JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_problem(indices: str = "indices", values: str = "values", size: str = "num_features") -> Column:
    """Reason a sparse vector is malformed, or null when it is valid.

    Checks, in order: a null part, index and value counts that differ, an index
    outside [0, size), and indices that are not strictly ascending.
    """
    idx, val, n = F.col(indices), F.col(values), F.col(size)
    out_of_range = F.exists(idx, lambda i: i.isNull() | (i < 0) | (i >= n))
    not_ascending = F.exists(
        F.sequence(F.lit(1), F.greatest(F.size(idx) - 1, F.lit(1))),
        lambda k: (F.size(idx) > 1) & (F.try_element_at(idx, k + 1) <= F.try_element_at(idx, k)),
    )
    return (
        F.when(idx.isNull() | val.isNull() | n.isNull(), F.lit("null vector part"))
        .when(F.size(idx) != F.size(val), F.lit("index and value counts differ"))
        .when(out_of_range, F.lit("index outside vector"))
        .when(not_ascending, F.lit("indices not strictly ascending"))
    )


def densify(indices: str = "indices", values: str = "values", size: str = "num_features") -> Column:
    """Dense array of ``size`` doubles: the stored value at each index, else 0.0.

    Meaningful for rows where :func:`sparse_problem` is null; on other rows it
    never raises (a repeated index takes its first value).
    """
    idx, val = F.col(indices), F.col(values)

    def at(i: Column) -> Column:
        pos = F.array_position(idx, i)
        return F.coalesce(F.when(pos > 0, F.try_element_at(val, pos.cast("int"))), F.lit(0.0))

    dense = F.transform(F.sequence(F.lit(0), F.col(size) - 1), at)
    return F.when(F.col(size) > 0, dense).otherwise(F.array().cast("array<double>"))
