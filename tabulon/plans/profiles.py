"""Descriptive summaries of the tabular inputs: tumor scans, wholesale spend, passengers, ad views.

Each job is one grouped or whole-table aggregation over a single scan.
The ``*_SQL`` constants state the same results over views named after the
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import hour, length
from tabulon.operators.aggregates import numeric_profile, pairwise_correlations
from tabulon.operators.ranks import mean_ranks
from tabulon.plans.features import complete_scans
from tabulon.session import new_output_dir
from tabulon.sources import TUMOR_COLUMNS, WHOLESALE_SPEND_COLUMNS, read_table


def profile_tumor_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measurement column in table order: n, mean, sample deviation, min, max."""
    return numeric_profile(read_table(spark, tables_dir, "tumor_scans"), TUMOR_COLUMNS)


PROFILE_TUMOR_SCANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM tumor_scans"
    for c in TUMOR_COLUMNS
)


def tumor_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measurement columns (435 rows), one pass."""
    return pairwise_correlations(read_table(spark, tables_dir, "tumor_scans"), TUMOR_COLUMNS)


def redundant_measurements(spark: SparkSession, tables_dir: str, limit: float = 0.9) -> DataFrame:
    """Groups of tumor measurements that put the samples in almost the same order, each with a representative.

    Correlations are those of ranks, so only the order of values counts.  Two
    measurements are linked above ``limit``, whatever the sign; a group is named
    by its first one in table order.
    """
    ranks = mean_ranks(complete_scans(spark, tables_dir), TUMOR_COLUMNS, new_output_dir(spark, "redundant_measurements"))
    # One row per pair of columns.
    rho = {}
    for r in pairwise_correlations(ranks, TUMOR_COLUMNS).where("corr IS NOT NULL").collect():
        rho[r["col_a"], r["col_b"]] = rho[r["col_b"], r["col_a"]] = round(r["corr"], 9)
    first = {c: c for c in TUMOR_COLUMNS}
    for (a, b), value in rho.items():
        if abs(value) > limit and first[a] != first[b]:
            kept, joined = sorted((first[a], first[b]), key=TUMOR_COLUMNS.index)
            first = {c: kept if f == joined else f for c, f in first.items()}
    rows = []
    for c in TUMOR_COLUMNS:
        closest = max((o for o in TUMOR_COLUMNS if (c, o) in rho), key=lambda o: abs(rho[c, o]), default=None)
        rows.append((c, first[c], closest, rho.get((c, closest))))
    return spark.createDataFrame(rows, "measurement string, representative string, closest string, rho double")


def _corr_sql(a: str, b: str) -> str:
    sxy, sxx, syy = f"regr_sxy({b}, {a})", f"regr_sxx({b}, {a})", f"regr_syy({b}, {a})"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
        f"CASE WHEN {sxx} > 0 AND {syy} > 0 THEN greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy}))) END "
        f"AS corr FROM tumor_scans"
    )


TUMOR_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    _corr_sql(a, b) for i, a in enumerate(TUMOR_COLUMNS) for b in TUMOR_COLUMNS[i + 1:]
)


def wholesale_group_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (channel, region), null codes included: customers and mean spend per family."""
    df = read_table(spark, tables_dir, "wholesale_spend")
    return df.groupBy("channel", "region").agg(
        F.count("*").alias("n_rows"), *[F.avg(c).alias(f"mean_{c}") for c in WHOLESALE_SPEND_COLUMNS]
    )


WHOLESALE_GROUP_MEANS_SQL = (
    "SELECT channel, region, count(*) AS n_rows, "
    + ", ".join(f"avg({c}) AS mean_{c}" for c in WHOLESALE_SPEND_COLUMNS)
    + " FROM wholesale_spend GROUP BY channel, region"
)


def survival_by_class_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers, survivors and survival rate per ticket class and sex (as stored)."""
    df = read_table(spark, tables_dir, "passengers")
    return df.groupBy("pclass", "sex").agg(
        F.count("*").alias("passengers"), F.count_if(F.col("survived") == 1).alias("survivors")
    ).withColumn("survival_rate", F.try_divide(F.col("survivors").cast("double"), F.col("passengers")))


SURVIVAL_BY_CLASS_SEX_SQL = """
SELECT pclass, sex, count(*) AS passengers, count(*) FILTER (WHERE survived = 1) AS survivors,
       (count(*) FILTER (WHERE survived = 1)) / count(*) AS survival_rate
FROM passengers GROUP BY pclass, sex
"""


def click_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, clicks and click percentage per hour of day of ``viewed_at``."""
    df = read_table(spark, tables_dir, "ad_views")
    return df.groupBy(hour("viewed_at").alias("hour")).agg(
        F.count("*").alias("views"), F.count_if(F.col("clicked_on_ad") == 1).alias("clicks")
    ).withColumn("click_pct", F.try_divide(F.col("clicks") * 100.0, F.col("views")))


CLICK_RATE_BY_HOUR_SQL = """
SELECT CAST(hour(viewed_at) AS INTEGER) AS hour, count(*) AS views,
       count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks,
       100.0 * count(*) FILTER (WHERE clicked_on_ad = 1) / count(*) AS click_pct
FROM ad_views GROUP BY hour(viewed_at)
"""


def ad_view_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ad view with its topic-line length (code points) and hour of day."""
    df = read_table(spark, tables_dir, "ad_views")
    return df.select("view_id", length("ad_topic_line").alias("ad_length"), hour("viewed_at").alias("hour"))


AD_VIEW_FEATURES_SQL = """
SELECT view_id, CAST(length(ad_topic_line) AS INTEGER) AS ad_length, CAST(hour(viewed_at) AS INTEGER) AS hour
FROM ad_views
"""


# The title in a name such as "Lee, Dr. Ann": what stands between the first comma and the next full stop.
_TITLE = r"(?s)^.*?, ([^.]*)\."


def fill_passenger_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers with a missing age replaced by the median of their title and class, else of all passengers."""
    title = F.when(F.col("name").rlike(_TITLE), F.regexp_extract("name", _TITLE, 1))
    rows = read_table(spark, tables_dir, "passengers").select("passenger_id", title.alias("title"), "pclass", "age")
    medians = rows.groupBy("title", "pclass").agg(F.median("age").alias("usual_age"))
    overall = rows.agg(F.median("age")).scalar()
    same = F.col("p.title").eqNullSafe(F.col("m.title")) & F.col("p.pclass").eqNullSafe(F.col("m.pclass"))
    return rows.alias("p").join(medians.alias("m"), same, "left").select(
        "passenger_id", "p.title", "p.pclass", F.coalesce("age", "usual_age", overall).alias("age"),
        F.col("age").isNull().alias("was_missing"))


FILL_PASSENGER_AGES_SQL = r"""
WITH p AS (
  SELECT passenger_id, pclass, age,
         CASE WHEN regexp_matches(name, '^.*?, ([^.]*)\.', 's') THEN regexp_extract(name, '^.*?, ([^.]*)\.', 1, 's') END AS title
  FROM passengers)
SELECT passenger_id, title, pclass, age IS NULL AS was_missing,
       coalesce(age, median(age) OVER (PARTITION BY title, pclass), median(age) OVER ()) AS age
FROM p
"""
