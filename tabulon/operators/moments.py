"""Penalised linear regression from shared moments.

Least squares sees its rows only through counts, means and products of columns.
Two scans gather these for every fold of a table, whatever its length; moments of
folds add up, so any number of penalties, settings and train sets is then fitted
and scored without touching the rows again.  What reaches the driver is one
matrix per fold, features x features in size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Products of the features and, last, the label over some rows, each column less ``shift``."""

    rows: int
    sums: np.ndarray
    products: np.ndarray
    shift: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.rows + other.rows, self.sums + other.sums, self.products + other.products, self.shift)

    @property
    def means(self) -> np.ndarray:
        return self.shift + self.sums / self.rows

    @property
    def spread(self) -> np.ndarray:
        """Mean products of the columns around their own means."""
        around = self.sums / self.rows
        return self.products / self.rows - np.outer(around, around)

    def squared_error(self, coefficients: np.ndarray, intercept: float) -> float:
        """Sum of squared errors of a linear prediction over these rows."""
        weights = np.append(-coefficients, 1.0)
        offset = float(weights @ self.shift) - intercept
        total = weights @ self.products @ weights + 2 * offset * float(weights @ self.sums) + self.rows * offset * offset
        return max(0.0, float(total))


def fold_moments(rows: DataFrame, features: str, label: str, fold: str) -> dict[int, Moments]:
    """Moments of each ``fold`` (an integer column) of ``rows`` with an array of features and a label, both free of nulls.

    The first scan finds the means that the second one subtracts, so that large
    values with a small spread lose no digits.  Partitions send one row per fold
    and pair of columns.
    """
    data = rows.select(F.col(fold).cast("int").alias("fold"), F.concat(F.col(features), F.array(F.col(label).cast("double"))).alias("x"))
    means = data.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.avg("value").alias("mean")).collect()
    if not means:
        return {}
    shift = np.array([r["mean"] for r in sorted(means, key=lambda r: r["at"])])
    width = len(shift)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, part in batch.groupby("fold"):
                # A column of ones makes sums and the number of rows products like the others.
                x = np.column_stack([np.stack(part["x"].to_numpy()) - shift, np.ones(len(part))])
                yield pd.DataFrame({"fold": number, "at": np.arange((width + 1) ** 2), "value": (x.T @ x).ravel()})

    summed = data.mapInPandas(products, "fold int, at int, value double").groupBy("fold", "at").agg(F.sum("value").alias("value")).toPandas()
    found = {}
    for number, part in summed.groupby("fold"):
        whole = part.sort_values("at")["value"].to_numpy().reshape(width + 1, width + 1)
        found[int(number)] = Moments(round(whole[-1, -1]), whole[-1, :-1], whole[:-1, :-1], shift)
    return found


def joined(parts: Sequence[Moments]) -> Moments | None:
    """Moments of all rows of ``parts``; None without any."""
    return reduce(Moments.__add__, parts) if parts else None


def descend(products: np.ndarray, cross: np.ndarray, l1: float, l2: float, start: np.ndarray | None = None, tolerance: float = 1e-10, max_rounds: int = 100_000) -> np.ndarray:
    """The c that minimises c'Pc/2 - c'r + l1*sum|c| + l2*sum(c^2)/2, one coordinate at a time.

    Features without products (constant ones) keep 0.  ``start`` is a nearby
    solution, such as that of the last penalty.
    """
    c = np.zeros(len(cross)) if start is None else start.copy()
    free = np.flatnonzero(np.diag(products) > 1e-12)
    slope = products @ c
    for _ in range(max_rounds):
        moved = 0.0
        for j in free:
            aim = cross[j] - slope[j] + products[j, j] * c[j]
            new = np.sign(aim) * max(abs(aim) - l1, 0.0) / (products[j, j] + l2)
            if new != c[j]:
                slope += products[:, j] * (new - c[j])
                moved = max(moved, abs(new - c[j]))
                c[j] = new
        if moved <= tolerance:
            break
    return c


def fit_from_moments(
    moments: Moments, reg: float, l1_ratio: float, fit_intercept: bool = True, relative: bool = False, start: np.ndarray | None = None,
) -> tuple[np.ndarray, float, np.ndarray]:
    """(coefficients, intercept, scaled coefficients) of an elastic net on features and label of unit deviation.

    As in ``pyspark.ml``, ``reg`` is in units of the label and deviations divide
    by the number of rows; with ``relative`` the penalty applies to the scaled
    label itself and deviations are those of a sample.  Without an intercept the
    columns are scaled but not centred.
    """
    n, means, spread = moments.rows, moments.means, moments.spread
    unbiased = n / (n - 1) if relative and n > 1 else 1.0
    deviation = np.sqrt(np.maximum(np.diag(spread), 0) * unbiased)
    # What is left of a constant column is rounding.
    deviation[deviation <= 1e-12 * np.maximum(1, np.abs(means))] = 0
    scale = np.divide(1, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    if not scale[-1]:
        return np.zeros(len(scale) - 1), float(means[-1]) if fit_intercept else 0.0, np.zeros(len(scale) - 1)
    products = (spread if fit_intercept else spread + np.outer(means, means)) * np.outer(scale, scale)
    penalty = reg if relative else reg / deviation[-1]
    scaled = descend(products[:-1, :-1], products[:-1, -1], penalty * l1_ratio, penalty * (1 - l1_ratio), start)
    coefficients = scaled * scale[:-1] * deviation[-1]
    return coefficients, float(means[-1] - means[:-1] @ coefficients) if fit_intercept else 0.0, scaled
