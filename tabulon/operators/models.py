"""Model fitting and reporting on ``pyspark.ml``: regression, classification, k-means, tuning.

Fits run MLlib's distributed optimisers (gradient aggregation over the
partitions); only coefficients, centres and metrics reach the driver, and
they come back as small DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions import keyed_fraction


def fit_linear(df: DataFrame, reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 100,
               tol: float = 1e-6, fit_intercept: bool = True, features: str = "features", label: str = "label"):
    """Least squares with an elastic-net penalty on standardised features and label."""
    return LinearRegression(
        featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=l1_ratio, maxIter=max_iter,
        tol=tol, fitIntercept=fit_intercept, standardization=True,
    ).fit(df)


def fit_logistic(df: DataFrame, reg: float = 0.0, l1_ratio: float = 0.0, max_iter: int = 100,
                 tol: float = 1e-6, features: str = "features", label: str = "label"):
    """Binomial logistic regression with an intercept; unpenalised by default."""
    return LogisticRegression(
        featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=l1_ratio, maxIter=max_iter,
        tol=tol, family="binomial", standardization=True,
    ).fit(df)


def coefficient_rows(spark: SparkSession, model, names: Sequence[str], extra: dict[str, object],
                     extra_schema: str) -> DataFrame:
    """One row per feature coefficient and one for the intercept, plus report columns on each."""
    coefs = [float(c) for c in model.coefficients.toArray()]
    rows = [(n, c, *extra.values()) for n, c in zip(names, coefs)]
    rows.append(("intercept", float(model.intercept), *extra.values()))
    return spark.createDataFrame(rows, f"term string, coefficient double, {extra_schema}")


def training_history(spark: SparkSession, model) -> DataFrame:
    """Objective value per iteration and the iteration count of a fit."""
    s = model.summary
    rows = [(i, float(v), int(s.totalIterations)) for i, v in enumerate(s.objectiveHistory)]
    return spark.createDataFrame(rows, "iteration int, objective double, total_iterations int")


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def scored_classes(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``p`` (probability of class 1) and ``predicted`` (1 when p > threshold)."""
    p = positive_probability()
    return df.withColumn("p", p).withColumn("predicted", (F.col("p") > F.lit(threshold)).cast("int"))


def confusion_matrix(df: DataFrame, actual: str, predicted: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts per (actual, predicted) over the class grid, zero cells included.

    The grid is a parameter-sized literal (classes squared rows); the counts
    are one grouped aggregate joined onto it.
    """
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    counts = df.groupBy(F.col(actual).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")) \
        .agg(F.count("*").alias("n"))
    return F.broadcast(grid).join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def regression_metric(df: DataFrame, metric: str, label: str = "label", prediction: str = "prediction") -> float:
    return float(RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName=metric).evaluate(df))


def pick_best(spark: SparkSession, train: DataFrame, valid: DataFrame, candidates: Sequence[dict],
              metric: str, higher_is_better: bool, fit) -> tuple[int, list[float]]:
    """Fit every candidate on ``train``, score on ``valid``; index of the best (first on ties).

    ``train`` is persisted for the fits and released after; every fit and
    score is a distributed job.
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores = []
        for params in candidates:
            model = fit(train, **params)
            scores.append(regression_metric(model.transform(valid), metric))
    finally:
        train.unpersist()
    best = 0
    for i, s in enumerate(scores):
        if (s > scores[best]) if higher_is_better else (s < scores[best]):
            best = i
    return best, scores


def tune(df: DataFrame, key: str, candidates: Sequence[dict], fit, metric: str, higher_is_better: bool,
         train_ratio: float = 0.8, seed: int = 12345):
    """One hold-out round of tuning: fit each candidate on an inner split, keep the best, refit on all of ``df``.

    The inner validation rows are those whose keyed fraction of
    ``'<seed>:inner:<key>'`` is at least ``train_ratio``, so the split does not
    depend on partitioning.  Returns (refitted model, index of the winner,
    validation scores in candidate order).
    """
    is_val = keyed_fraction(f"{seed}:inner:", F.col(key)) >= F.lit(train_ratio)
    best, scores = pick_best(df.sparkSession, df.where(~is_val), df.where(is_val), candidates, metric,
                             higher_is_better, fit)
    return fit(df, **candidates[best]), best, scores


def fit_kmeans(df: DataFrame, k: int, seed: int = 1, max_iter: int = 20, tol: float = 1e-4,
               features: str = "features"):
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=features,
                  initMode="k-means||", distanceMeasure="euclidean").fit(df)


def cluster_report(model, df: DataFrame, features: str = "features") -> tuple[DataFrame, DataFrame]:
    """(one row per cluster: cluster, center, size, cost; rows with their ``cluster`` and ``squared_distance``).

    Clusters are renumbered by ascending lexicographic order of their centres,
    so the numbering does not depend on initialisation order.  The k centres
    are literals in the plan; each row's squared distance to its assigned
    centre is a per-row expression, and sizes and cost are one aggregate.
    """
    centers = [[float(v) for v in c] for c in model.clusterCenters()]
    order = sorted(range(len(centers)), key=lambda i: centers[i])
    renumber = {old: new for new, old in enumerate(order)}
    spark = df.sparkSession
    new_id = F.create_map(*[x for old, new in renumber.items() for x in (F.lit(old), F.lit(new))])
    centre_lits = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers])
    x = vector_to_array(F.col(features))
    assigned = model.transform(df).withColumn("_c", F.element_at(centre_lits, F.col("prediction") + 1))
    sq = F.aggregate(F.zip_with(x, F.col("_c"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
    rows = assigned.select("*", new_id[F.col("prediction")].alias("cluster"), sq.alias("_sq")).drop("_c")
    stats = rows.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("_sq").alias("_cost"))
    centre_table = spark.createDataFrame(
        [(renumber[i], centers[i]) for i in range(len(centers))], "cluster int, center array<double>"
    )
    per_cluster = centre_table.join(stats, "cluster", "left").select(
        "cluster", "center", F.coalesce("size", F.lit(0)).cast("long").alias("size"), "_cost"
    )
    # k rows: the total over all clusters is a window over the whole (tiny) table.
    total = F.sum("_cost").over(Window.partitionBy())
    report = per_cluster.select("cluster", "center", "size", F.coalesce(total, F.lit(0.0)).alias("cost"))
    return report, rows.withColumnRenamed("_sq", "squared_distance")



def residuals(model, df: DataFrame, keys: Sequence[str], label: str = "label") -> DataFrame:
    """Label minus prediction per row, keeping the row keys."""
    return model.transform(df).select(*keys, (F.col(label) - F.col("prediction")).alias("residual"))


def cluster_cost(model, df: DataFrame, features: str = "features") -> DataFrame:
    """Sum of squared distances of any rows to their nearest fitted centre.

    The k centres are literals in the plan; each row takes the minimum over
    them, so scoring rows not used for fitting needs no join.
    """
    centres = [[float(v) for v in c] for c in model.clusterCenters()]
    x = vector_to_array(F.col(features))
    dists = [
        F.aggregate(F.zip_with(x, F.array(*[F.lit(v) for v in c]), lambda a, b: (a - b) * (a - b)),
                    F.lit(0.0), lambda s, v: s + v)
        for c in centres
    ]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    return df.agg(F.coalesce(F.sum(nearest), F.lit(0.0)).alias("cost"))


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Share of rows whose prediction equals the label."""
    return df.agg(F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double"))
                  .alias("accuracy"))


def regression_score(df: DataFrame, metric: str = "rmse", label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """RMSE (lower wins) or R-squared (higher wins) as one aggregation."""
    err = F.col(label) - F.col(prediction)
    if metric == "rmse":
        return df.agg(F.sqrt(F.avg(err * err)).alias("rmse"))
    if metric == "r2":
        return df.agg((F.lit(1.0) - F.try_divide(F.sum(err * err), F.var_pop(label) * F.count("*"))).alias("r2"))
    raise ValueError(f"unknown metric {metric}")
