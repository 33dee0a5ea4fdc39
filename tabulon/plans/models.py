"""Model jobs: regression, classification, clustering, principal components and tuning.

Splits are keyed hashes of row ids (``keyed_fraction``), so train and test
rows are the same on any partitioning and after any retry.  Fitted values
(coefficients, centres, components) are small; per-row outputs stay
distributed and side outputs are written under the session's checkpoint
folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions import densify, hour, keyed_fraction, length, sparse_problem, to_double
from tabulon.operators.features import assemble, index_by_frequency, pca_components, project, sparse_features, wide_components
from tabulon.operators.models import (
    cluster_report,
    coefficient_rows,
    confusion_matrix,
    fit_kmeans,
    fit_linear,
    fit_logistic,
    residuals,
    scored_classes,
    training_history,
    tune,
)
from tabulon.operators.nearest import nearest_rows
from tabulon.operators.quality import split_by_problem
from tabulon.operators.sorting import number_rows
from tabulon.plans.features import complete_scans, scaled_scans
from tabulon.session import job_output_dir, new_output_dir, write_table
from tabulon.sources import WHOLESALE_SPEND_COLUMNS, read_table

SEED = 12345
HOUSE_FEATURES = ["avg_area_income", "avg_area_house_age", "avg_area_number_of_rooms",
                  "avg_area_number_of_bedrooms", "area_population"]
SHOPPER_FEATURES = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]
POINT_FEATURES = [f"x{i}" for i in range(10)]


def _test_share(id_col: str, prefix: str = f"{SEED}:") -> Column:
    return keyed_fraction(prefix, F.col(id_col))


# ---------------------------------------------------------------- regression reports

def _fit_report(spark: SparkSession, rows: DataFrame, label: str, features: list[str], id_cols: list[str],
                names: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit elastic net (0.3, L1 share 0.8) on all rows: (coefficient table, per-row residuals)."""
    data = rows.select(*id_cols, F.col(label).alias("label"), "features")
    model = fit_linear(data)
    summary = model.summary
    per_row = residuals(model, data, id_cols)
    report = coefficient_rows(
        spark, model, names or features,
        {"n_rows": int(summary.numInstances), "train_rmse": float(summary.rootMeanSquaredError),
         "train_r2": float(summary.r2)},
        "n_rows bigint, train_rmse double, train_r2 double",
    )
    return report, per_row


def _regression_report(spark: SparkSession, rows: DataFrame, label: str, features: list[str], id_cols: list[str],
                       out: str, names: list[str] | None = None) -> DataFrame:
    """Coefficient table of the fit; the residuals are written to ``out``/residuals."""
    report, per_row = _fit_report(spark, rows, label, features, id_cols, names)
    write_table(per_row, f"{out}/residuals")
    return report


def house_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House listings with price and the five area statistics present (nulls dropped after selecting)."""
    df = read_table(spark, tables_dir, "house_listings").select("listing_id", "price", *HOUSE_FEATURES)
    return assemble(df.na.drop(how="any", subset=["price", *HOUSE_FEATURES]), HOUSE_FEATURES)


def regress_house_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _regression_report(spark, house_rows(spark, tables_dir), "price", HOUSE_FEATURES, ["listing_id"],
                              job_output_dir(spark, "regress_house_prices"))


def house_price_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price minus fitted price for every listing used by ``regress_house_prices``."""
    _, per_row = _fit_report(spark, house_rows(spark, tables_dir), "price", HOUSE_FEATURES, ["listing_id"])
    return per_row


def appraise_listings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each house's price as stored and as estimated from the ten most similar priced houses.

    Similar means close in the five area statistics, each divided by its
    deviation.  The estimate is the median price, so one odd sale does not move it.
    """
    listings = read_table(spark, tables_dir, "house_listings").dropDuplicates(["listing_id"]).na.drop(how="any", subset=HOUSE_FEATURES)
    spread = listings.agg(*[F.stddev_samp(c).alias(c) for c in HOUSE_FEATURES]).first()
    point = F.array(*[F.col(c) / F.lit(spread[c]) if spread[c] else F.lit(0.0) for c in HOUSE_FEATURES])
    rows = write_table(listings.select(F.col("listing_id").alias("id"), "price", point.alias("point")), new_output_dir(spark, "house_points"))
    priced = rows.where(F.col("price").isNotNull())
    near = nearest_rows(rows, priced, k).join(priced.select(F.col("id").alias("neighbour"), F.col("price").alias("_price")), "neighbour")
    # At most k rows per house.
    estimates = near.groupBy("id").agg(F.count("*").cast("int").alias("n"), F.max("distance").alias("farthest"), F.median("_price").alias("estimate"))
    return rows.join(estimates, "id", "left").select(F.col("id").alias("listing_id"), "price", F.coalesce("n", F.lit(0)).alias("n"), "farthest", "estimate")


APPRAISE_LISTINGS_SQL = f"""
WITH l AS (SELECT DISTINCT listing_id, price, {', '.join(HOUSE_FEATURES)} FROM house_listings
           WHERE {' AND '.join(f'{c} IS NOT NULL' for c in HOUSE_FEATURES)}),
s AS (SELECT {', '.join(f'nullif(stddev_samp({c}), 0) AS {c}' for c in HOUSE_FEATURES)} FROM l),
p AS (SELECT listing_id, price, {', '.join(f'coalesce(l.{c} / s.{c}, 0) AS x{i}' for i, c in enumerate(HOUSE_FEATURES))} FROM l, s),
d AS (SELECT a.listing_id, b.price, b.listing_id AS other,
             round(sqrt({' + '.join(f'(a.x{i} - b.x{i}) ** 2' for i in range(len(HOUSE_FEATURES)))}), 9) AS distance
      FROM p a JOIN p b ON a.listing_id <> b.listing_id AND b.price IS NOT NULL),
k AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY distance, other) <= 10),
e AS (SELECT listing_id, CAST(count(*) AS INTEGER) AS n, max(distance) AS farthest, median(price) AS estimate FROM k GROUP BY listing_id)
SELECT p.listing_id, p.price, coalesce(n, 0) AS n, farthest, estimate FROM p LEFT JOIN e USING (listing_id)
"""


def linear_training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objective per iteration of the house-price elastic-net fit."""
    rows = house_rows(spark, tables_dir).select(F.col("price").alias("label"), "features")
    return training_history(spark, fit_linear(rows))


def regress_shopper_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["yearly_amount_spent", *SHOPPER_FEATURES]
    df = read_table(spark, tables_dir, "shopper_profiles").select("email", *cols).na.drop(how="any", subset=cols)
    return _regression_report(spark, assemble(df, SHOPPER_FEATURES), "yearly_amount_spent", SHOPPER_FEATURES,
                              ["email"], job_output_dir(spark, "regress_shopper_spend"))


def valid_points(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Well-formed labelled points with a dense ``features`` vector; malformed rows go to ``out``/quarantine."""
    valid, quarantined = split_by_problem(read_table(spark, tables_dir, "labeled_points"), sparse_problem())
    if out is not None:
        write_table(quarantined, f"{out}/quarantine")
    return valid.withColumn("features", array_to_vector(densify()))


def regress_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_output_dir(spark, "regress_points")
    rows = valid_points(spark, tables_dir, out).where(F.col("label").isNotNull())
    return _regression_report(spark, rows, "label", POINT_FEATURES, ["point_id"], out)


# ---------------------------------------------------------------- classification

def classify_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net logistic regression (0.3, L1 share 0.8) of ``outcome`` on the dense points."""
    rows = valid_points(spark, tables_dir).where(F.col("outcome").isNotNull()) \
        .select(to_double("outcome").alias("label"), "features")
    model = fit_logistic(rows, reg=0.3, l1_ratio=0.8)
    s = model.summary
    return coefficient_rows(
        spark, model, POINT_FEATURES,
        {"n_rows": int(s.predictions.count()), "iterations": int(s.totalIterations)},
        "n_rows bigint, iterations int",
    )


PASSENGER_NUMERIC = ["pclass", "age", "sibsp", "parch", "fare"]
PASSENGER_CATEGORIES = ["sex", "embarked"]


def _complete_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["survived", *PASSENGER_NUMERIC, *PASSENGER_CATEGORIES]
    rows = read_table(spark, tables_dir, "passengers").select("passenger_id", *cols).na.drop(how="any", subset=cols)
    return rows.withColumn("label", to_double("survived"))


def passenger_test_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored held-out passengers: passenger_id, survived, probability, predicted.

    Indexers, encoders and the model are fitted on training rows only; test
    rows with a category unseen in training are left out by the indexer.
    """
    rows = _complete_passengers(spark, tables_dir)
    is_test = _test_share("passenger_id") >= F.lit(0.7)
    return _survival_scores(rows.where(~is_test), rows.where(is_test))


def _survival_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    """Score ``test`` with the survival model fitted on ``train``; rows with an unseen category are left out."""
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=PASSENGER_CATEGORIES, outputCols=["sex_idx", "embarked_idx"],
                      stringOrderType="frequencyDesc", handleInvalid="skip"),
        OneHotEncoder(inputCols=["sex_idx", "embarked_idx"], outputCols=["sex_vec", "embarked_vec"], dropLast=True),
        VectorAssembler(inputCols=["pclass", "sex_vec", "age", "sibsp", "parch", "fare", "embarked_vec"],
                        outputCol="features"),
        _logistic_stage(),
    ])
    scored = scored_classes(pipeline.fit(train).transform(test))
    return scored.select("passenger_id", "survived", F.col("p").alias("probability"), "predicted")


def equal_folds(rows: DataFrame, label: str, key: str, folds: int, path: str) -> DataFrame:
    """``rows`` with a ``fold`` from 0 on: each holds as many rows of every value of ``label`` as the others, give or take one.

    Rows are dealt in turn, in the order of a keyed hash, so the folds do not
    depend on partitioning.  The order is found in parallel and written to ``path``.
    """
    hashed = rows.withColumn("_hash", keyed_fraction(f"{SEED}:", F.col(key)))
    numbered = number_rows(hashed, [label, "_hash", key], path)
    # One row per value of the label.
    starts = numbered.groupBy(label).agg(F.min("position").alias("_start"))
    dealt = numbered.join(F.broadcast(starts), label).withColumn("fold", ((F.col("position") - F.col("_start")) % folds).cast("int"))
    return dealt.select(*rows.columns, "fold")


def cross_validate_survival(spark: SparkSession, tables_dir: str, folds: int = 10) -> DataFrame:
    """Accuracy of the survival model on each of ten folds of equal make-up, fitted on the other nine.

    The prediction of every scored passenger is written beside the result.
    Passengers with a category that the other folds lack stay unscored.
    """
    out = job_output_dir(spark, "cross_validate_survival")
    dealt = write_table(equal_folds(_complete_passengers(spark, tables_dir), "survived", "passenger_id", folds, f"{out}/order"), f"{out}/folds")
    counts = dealt.groupBy("fold").agg(F.count("*").alias("n"), F.count_if(F.col("survived") == 1).alias("survivors"))
    used = sorted(r["fold"] for r in counts.select("fold").collect())
    for fold in used if len(used) > 1 else []:
        held = F.col("fold") == fold
        write_table(_survival_scores(dealt.where(~held), dealt.where(held)), f"{out}/predictions/fold={fold}")
    if len(used) < 2:
        return counts.select("fold", "n", "survivors", F.col("n").alias("unscored"), F.lit(None).cast("double").alias("accuracy"))
    scored = spark.read.parquet(f"{out}/predictions").groupBy("fold").agg(
        F.count("*").alias("scored"), F.avg((F.col("survived") == F.col("predicted")).cast("double")).alias("accuracy"))
    return counts.join(scored, "fold", "left").select(
        "fold", "n", "survivors", (F.col("n") - F.coalesce("scored", F.lit(0))).alias("unscored"), "accuracy")


def _logistic_stage() -> LogisticRegression:
    """Unpenalised binomial logistic regression, at most 100 iterations."""
    return LogisticRegression(maxIter=100, regParam=0.0, tol=1e-6, family="binomial")


def classify_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of the survival model on held-out passengers."""
    return confusion_matrix(passenger_test_scores(spark, tables_dir), "survived", "predicted")


def passenger_survival_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passenger_test_scores(spark, tables_dir)


AD_NUMERIC_FIRST = ["daily_time_spent_on_site", "age", "area_income", "daily_internet_usage", "ad_length"]


def ad_test_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored held-out ad views: view_id, clicked_on_ad, probability, predicted.

    City and country indices are fitted on training rows; a value unseen
    there is all zeros.  The indices are found and joined as tables and the slots
    have no names, so the driver's work does not grow with the number of cities.
    """
    views = read_table(spark, tables_dir, "ad_views").withColumns(
        {"ad_length": length("ad_topic_line"), "hour": hour("viewed_at")}
    )
    cols = ["clicked_on_ad", *AD_NUMERIC_FIRST, "city", "male", "country", "hour"]
    rows = views.select("view_id", *cols).na.drop(how="any", subset=cols) \
        .withColumn("label", to_double("clicked_on_ad"))
    is_test = _test_share("view_id") >= F.lit(0.7)
    out = new_output_dir(spark, "ad_view_features")
    categories = {}
    for name in ("city", "country"):
        index = index_by_frequency(rows.where(~is_test), name, f"{out}/{name}")
        categories[f"{name}_idx"] = index.count()
        rows = rows.join(index.select(name, F.col("idx").alias(f"{name}_idx")), name, "left")
    features = sparse_features([*AD_NUMERIC_FIRST, "city_idx", "male", "country_idx", "hour"], categories)
    rows = write_table(rows.select("view_id", "clicked_on_ad", "label", features.alias("features")), f"{out}/rows")
    # Every step of the fit sums one number per feature over the partitions, so there are no more of these than cores.
    train = rows.where(~is_test).coalesce(spark.sparkContext.defaultParallelism)
    model = _logistic_stage().fit(train)
    scored = scored_classes(model.transform(rows.where(is_test)))
    return scored.select("view_id", "clicked_on_ad", F.col("p").alias("probability"), "predicted")


def classify_ad_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix and accuracy of the click model on held-out views.

    Accuracy comes from the four matrix cells (a window over that tiny
    table), so the scored rows are aggregated once.
    """
    cm = confusion_matrix(ad_test_scores(spark, tables_dir), "clicked_on_ad", "predicted")
    whole = Window.partitionBy()
    correct = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(F.lit(0))).over(whole)
    return cm.withColumn("accuracy", F.try_divide(correct.cast("double"), F.sum("n").over(whole)))


def ad_click_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_test_scores(spark, tables_dir)


# ---------------------------------------------------------------- clustering and components

def cluster_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-means of the dense points: centre, size and total cost per cluster."""
    rows = valid_points(spark, tables_dir).select("point_id", "features")
    model = fit_kmeans(rows, k=2)
    report, _ = cluster_report(model, rows)
    return report


def wholesale_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["channel", "region", *WHOLESALE_SPEND_COLUMNS]
    return read_table(spark, tables_dir, "wholesale_spend").na.drop(how="any", subset=cols)


def _wholesale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot channel and region codes and unscaled spend of each customer, as a vector."""
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["channel", "region"], outputCols=["channel_vec", "region_vec"], dropLast=True),
        VectorAssembler(inputCols=["channel_vec", "region_vec", *WHOLESALE_SPEND_COLUMNS], outputCol="features"),
    ])
    rows = wholesale_rows(spark, tables_dir)
    return pipeline.fit(rows).transform(rows).select("customer_id", "features")


def _segments(spark: SparkSession, tables_dir: str, k: int) -> tuple[DataFrame, DataFrame]:
    """(one row per cluster, each customer's cluster) of the wholesale k-means."""
    feats = _wholesale_features(spark, tables_dir)
    report, assigned = cluster_report(fit_kmeans(feats, k=k), feats)
    return report, assigned.select("customer_id", "cluster")


def segment_wholesale(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five-means on one-hot codes and unscaled spend; writes each customer's cluster."""
    report, assigned = _segments(spark, tables_dir, k)
    write_table(assigned, f"{job_output_dir(spark, 'segment_wholesale')}/assignments")
    return report


def wholesale_segment_assignments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each wholesale customer's cluster in the five-means segmentation (clusters numbered by centre)."""
    _, assigned = _segments(spark, tables_dir, k)
    return assigned


def cluster_cost_held_out(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Size and cost of each wholesale cluster, apart for the 70% of customers fitted on and the held-out rest.

    A cost that is much higher per held-out customer shows that the segments do not carry over.
    """
    feats = _wholesale_features(spark, tables_dir).withColumn("held", _test_share("customer_id") >= F.lit(0.7))
    report, assigned = cluster_report(fit_kmeans(feats.where(~F.col("held")), k=k), feats)
    distance = F.col("squared_distance")
    costs = assigned.groupBy("cluster").agg(
        F.count_if(~F.col("held")).alias("n_train"), F.count_if("held").alias("n_held"),
        F.sum(F.when(~F.col("held"), distance)).alias("train_cost"), F.sum(F.when(F.col("held"), distance)).alias("held_cost"))
    return report.select("cluster", "center").join(costs, "cluster", "left").na.fill(0)


def reduce_points(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top-3 principal components of the dense points, projected without centring."""
    rows = valid_points(spark, tables_dir).select("point_id", "features")
    comps = pca_components(rows, "features", k)
    return project(rows, "features", comps).select("point_id", "pcs")


def reduce_tumor_scans(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Scale the 30 measurements by their deviation, then project on the top-4 components."""
    _, scaled = scaled_scans(complete_scans(spark, tables_dir))
    comps = pca_components(scaled, "scaled", k)
    return project(scaled, "scaled", comps).select("scan_id", "pcs")


def reduce_wide_scans(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """The projections of ``reduce_tumor_scans``, by a search that also serves tables of very many measurements."""
    _, scaled = scaled_scans(complete_scans(spark, tables_dir))
    rows = write_table(scaled.select("scan_id", vector_to_array("scaled").alias("scaled")), new_output_dir(spark, "scaled_scans"))
    return project(rows, "scaled", wide_components(rows, "scaled", k)).select("scan_id", "pcs")


# ---------------------------------------------------------------- tuning

POINT_GRID = [{"reg": r, "fit_intercept": fi, "l1_ratio": a}
              for r in (0.1, 0.01) for fi in (True, False) for a in (0.0, 0.5, 1.0)]


def _tune_points(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(validation RMSE per grid point, test predictions of the refitted winner)."""
    rows = valid_points(spark, tables_dir).where(F.col("label").isNotNull()).select("point_id", "label", "features")
    is_test = _test_share("point_id") >= F.lit(0.9)
    train, test = rows.where(~is_test), rows.where(is_test)
    model, best, scores = tune(train, "point_id", POINT_GRID, lambda d, **p: fit_linear(d, **p), "rmse", False,
                               train_ratio=0.8, seed=SEED)
    table = spark.createDataFrame(
        [(g["reg"], g["fit_intercept"], g["l1_ratio"], s, i == best)
         for i, (g, s) in enumerate(zip(POINT_GRID, scores))],
        "reg_param double, fit_intercept boolean, l1_ratio double, validation_rmse double, chosen boolean",
    )
    return table, model.transform(test).select("point_id", "label", "prediction")


def tune_points_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick penalty, intercept and L1 share by validation RMSE; refit; predict test points.

    Twelve candidates in a fixed order: penalty (0.1, 0.01), then intercept
    (on, off), then L1 share (0, 0.5, 1); the first of equal scores wins.
    Validation scores are written as a side table.
    """
    scores, predictions = _tune_points(spark, tables_dir)
    scores.write.parquet(f"{job_output_dir(spark, 'tune_points_rmse')}/validation")
    return predictions


def tune_points_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of each of the twelve grid points of ``tune_points_rmse``, and the winner."""
    scores, _ = _tune_points(spark, tables_dir)
    return scores


def tune_house_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick a ridge penalty (1000 or 0.1) by validation R-squared; refit; write test predictions."""
    rows = house_rows(spark, tables_dir).select("listing_id", F.col("price").alias("label"), "features")
    is_test = _test_share("listing_id") >= F.lit(0.7)
    train, test = rows.where(~is_test), rows.where(is_test)
    grid = [{"reg": 1000.0, "l1_ratio": 0.0}, {"reg": 0.1, "l1_ratio": 0.0}]
    model, best, scores = tune(train, "listing_id", grid, lambda d, **p: fit_linear(d, **p), "r2", True,
                               train_ratio=0.8, seed=SEED)
    write_table(model.transform(test).select("listing_id", "label", "prediction"),
                f"{job_output_dir(spark, 'tune_house_ridge')}/test_predictions")
    return spark.createDataFrame(
        [(g["reg"], s, i == best) for i, (g, s) in enumerate(zip(grid, scores))],
        "reg_param double, validation_r2 double, chosen boolean",
    )
