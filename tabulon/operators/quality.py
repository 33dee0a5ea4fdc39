"""Validation, quarantine and latest-row-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_problem(df: DataFrame, problem: Column, reason_col: str = "reason",
                     valid_when: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid rows, quarantined rows with their reason).

    ``problem`` is null for a valid row and names the first failed check
    otherwise.  ``valid_when``, if given, states validity as a plain
    predicate (which must agree with ``problem`` being null) so the scan can
    use it for Parquet filter pushdown.  Both outputs are filters over the
    same input, so each is a single scan with no shuffle.
    """
    tagged = df.withColumn(reason_col, problem)
    valid = df.where(valid_when) if valid_when is not None else tagged.where(F.col(reason_col).isNull()).drop(reason_col)
    quarantined = tagged.where(F.col(reason_col).isNotNull())
    return valid, quarantined


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the one row greatest by ``order`` (compared left to right).

    A grouped ``max`` of a struct keeps the aggregation partial: each partition
    sends at most one row per key to the shuffle, so repeated rows and re-sent
    events collapse before they cross the network.  Rows equal in ``order``
    and every other column collapse to one.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]
    ).select(*df.columns)
