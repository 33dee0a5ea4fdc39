"""Feature tables: category indices, one-hot codes, scaled measurements, dense vectors."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import densify, sparse_problem
from tabulon.operators.features import assemble, index_strings, one_hot, scale
from tabulon.operators.quality import split_by_problem
from tabulon.session import job_output_dir, write_table
from tabulon.sources import TUMOR_COLUMNS, read_table


def index_ad_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country index fitted on all ad views (most frequent first); null takes the extra index.

    The indexer is fitted once; only the distinct countries (with their row
    counts) are transformed, so the output costs one grouped aggregate.
    """
    views = read_table(spark, tables_dir, "ad_views")
    model, _ = index_strings(views.select("country"), ["country"], handle_invalid="keep")
    counts = views.groupBy("country").agg(F.count("*").alias("n_rows"))
    return model.transform(counts).select("country", "n_rows", F.col("country_idx").cast("int").alias("idx"))


INDEX_AD_COUNTRIES_SQL = """
WITH c AS (SELECT country, count(*) AS n_rows FROM ad_views GROUP BY country),
r AS (SELECT country, n_rows,
             CAST(row_number() OVER (ORDER BY n_rows DESC, country) - 1 AS INTEGER) AS idx
      FROM c WHERE country IS NOT NULL)
SELECT country, n_rows, idx FROM r
UNION ALL
SELECT NULL, n_rows, (SELECT CAST(count(*) AS INTEGER) FROM r) FROM c WHERE country IS NULL
"""


def wholesale_code_vectors(spend: DataFrame) -> tuple[object, DataFrame]:
    """One-hot channel and region vectors from the raw codes of rows with both codes."""
    rows = spend.where(F.col("channel").isNotNull() & F.col("region").isNotNull())
    return one_hot(rows, ["channel", "region"])


def encode_wholesale_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, coded = wholesale_code_vectors(read_table(spark, tables_dir, "wholesale_spend"))
    return coded.select(
        "customer_id",
        vector_to_array("channel_vec").alias("channel_vec"),
        vector_to_array("region_vec").alias("region_vec"),
    )


def _one_hot_sql(col: str) -> str:
    return (f"list_transform(range(0, (SELECT max({col}) FROM w)), lambda i: CASE WHEN {col} = i THEN 1.0 "
            f"ELSE 0.0 END) AS {col}_vec")


ENCODE_WHOLESALE_CODES_SQL = (
    "WITH w AS (SELECT * FROM wholesale_spend WHERE channel IS NOT NULL AND region IS NOT NULL) "
    f"SELECT customer_id, {_one_hot_sql('channel')}, {_one_hot_sql('region')} FROM w"
)


def complete_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tumor scans with all 30 measurements present; repeated rows stay."""
    return read_table(spark, tables_dir, "tumor_scans").na.drop(how="any", subset=TUMOR_COLUMNS)


def scaled_scans(scans: DataFrame):
    """(scaler model, rows with ``scaled`` = measurements / sample deviation, uncentred)."""
    return scale(assemble(scans, TUMOR_COLUMNS), "features", "scaled", with_mean=False)


def scale_tumor_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, scaled = scaled_scans(complete_scans(spark, tables_dir))
    return scaled.select("scan_id", vector_to_array("scaled").alias("scaled"))


SCALE_TUMOR_SCANS_SQL = (
    "WITH t AS (SELECT * FROM tumor_scans WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in TUMOR_COLUMNS)
    + "), s AS (SELECT " + ", ".join(f"stddev_samp({c}) AS sd_{c}" for c in TUMOR_COLUMNS) + " FROM t) "
    + "SELECT scan_id, [" + ", ".join(
        f"CASE WHEN sd_{c} = 0 OR sd_{c} IS NULL THEN 0.0 ELSE {c} / sd_{c} END" for c in TUMOR_COLUMNS
    ) + "] AS scaled FROM t, s"
)


def dense_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid points with a dense ``features`` array, malformed rows with their reason)."""
    valid, quarantined = split_by_problem(points, sparse_problem())
    return valid.withColumn("features", densify()), quarantined


def densify_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine malformed sparse vectors and return the valid ones as dense arrays."""
    valid, quarantined = dense_points(read_table(spark, tables_dir, "labeled_points"))
    write_table(quarantined, f"{job_output_dir(spark, 'densify_points')}/quarantine")
    return valid.select("point_id", "label", "outcome", "features")


DENSIFY_POINTS_SQL = """
SELECT point_id, label, outcome,
       list_transform(range(0, num_features),
                      lambda i: coalesce(list_extract("values", list_position(indices, i::INTEGER)), 0.0)) AS features
FROM labeled_points
WHERE len(indices) = len("values")
  AND len(list_filter(indices, lambda i: i < 0 OR i >= num_features)) = 0
  AND (len(indices) < 2 OR len(list_filter(range(1, len(indices)),
                                           lambda k: indices[k + 1] <= indices[k])) = 0)
"""
