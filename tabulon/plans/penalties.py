"""Choosing a regression's penalty from shared moments: all candidates cost two scans of the points together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import keyed_fraction
from tabulon.operators.moments import fit_from_moments, fold_moments, joined
from tabulon.plans.features import dense_points
from tabulon.plans.models import POINT_FEATURES, POINT_GRID, SEED
from tabulon.sources import read_table


def _labelled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = dense_points(read_table(spark, tables_dir, "labeled_points"))
    return valid.where(F.col("label").isNotNull()).select("point_id", "features", "label")


def points_penalty_path(spark: SparkSession, tables_dir: str, steps: int = 100, l1_ratio: float = 0.8) -> DataFrame:
    """Coefficients and cross-validated error of the points' elastic net over a range of penalties.

    Penalties fall from 1 to 0.001 in equal ratios, each fit starting from the
    last.  Ten folds by a keyed hash of the point's id; every fold is predicted by
    the fit on the others.  Without rows coefficients are 0 and errors null.
    """
    fold = F.floor(10 * keyed_fraction(f"{SEED}:fold:", F.col("point_id")))
    folds = fold_moments(_labelled_points(spark, tables_dir).withColumn("fold", fold), "features", "label", "fold")
    whole = joined(list(folds.values()))
    others = {f: rest for f in folds if (rest := joined([m for g, m in folds.items() if g != f]))}
    tested = sum(folds[f].rows for f in others)
    rows, starts = [], {}
    for step in range(steps):
        penalty = 10 ** (-3 * step / (steps - 1))
        coefficients, intercept = [0.0] * len(POINT_FEATURES), None
        if whole:
            found, intercept, starts[None] = fit_from_moments(whole, penalty, l1_ratio, relative=True, start=starts.get(None))
            coefficients = found.tolist()
        error = 0.0
        for f, rest in others.items():
            found, offset, starts[f] = fit_from_moments(rest, penalty, l1_ratio, relative=True, start=starts.get(f))
            error += folds[f].squared_error(found, offset)
        rows.append((step, penalty, coefficients, intercept, math.sqrt(error / tested) if tested else None))
    best = min((r for r in rows if r[4] is not None), key=lambda r: r[4], default=None)
    return spark.createDataFrame([(*r, r is best) for r in rows], "step int, penalty double, coefficients array<double>, intercept double, cv_rmse double, chosen boolean")


def points_grid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation error of each of the twelve settings that ``tune_points_rmse`` chooses from, without a fit per setting over the rows."""
    points = _labelled_points(spark, tables_dir).where(keyed_fraction(f"{SEED}:", F.col("point_id")) < 0.9)
    validation = (keyed_fraction(f"{SEED}:inner:", F.col("point_id")) >= 0.8).cast("int")
    parts = fold_moments(points.withColumn("validation", validation), "features", "label", "validation")
    scores = []
    for setting in POINT_GRID if len(parts) == 2 else []:
        coefficients, intercept, _ = fit_from_moments(parts[0], **setting)
        scores.append(math.sqrt(parts[1].squared_error(coefficients, intercept) / parts[1].rows))
    best = scores.index(min(scores)) if scores else None
    return spark.createDataFrame(
        [(g["reg"], g["fit_intercept"], g["l1_ratio"], s, i == best) for i, (g, s) in enumerate(zip(POINT_GRID, scores, strict=False))],
        "reg_param double, fit_intercept boolean, l1_ratio double, validation_rmse double, chosen boolean")
