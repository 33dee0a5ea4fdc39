"""Click models for any number of cities, and the choice of their threshold."""

from __future__ import annotations


from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import hour, length, to_double
from tabulon.operators.features import index_by_frequency
from tabulon.operators.history import earlier_counts
from tabulon.operators.models import fit_logistic, positive_probability
from tabulon.operators.thresholds import threshold_counts
from tabulon.plans.models import AD_NUMERIC_FIRST, ad_click_scores
from tabulon.session import new_output_dir, write_table
from tabulon.sources import read_table


def score_later_ad_views(spark: SparkSession, tables_dir: str, cutoff: str = "2016-06-01 00:00:00") -> DataFrame:
    """Click probability of the views from ``cutoff`` on, from the click history of their city and country.

    A city or country enters the model as the smoothed share of clicks among its
    earlier views, so the model has ten numbers however many cities there are.
    Without views to train on there are no probabilities.
    """
    clicked = F.col("clicked_on_ad") == 1
    views = read_table(spark, tables_dir, "ad_views").dropDuplicates(["view_id"])
    for name in ("city", "country"):
        views = earlier_counts(views, name, "viewed_at", clicked, f"{name}_views", f"{name}_clicks")
        views = views.withColumn(f"{name}_rate", (F.col(f"{name}_clicks") + 1) / (F.col(f"{name}_views") + 2))
    views = views.withColumns({"ad_length": length("ad_topic_line"), "hour": hour("viewed_at"), "label": to_double("clicked_on_ad")})
    used = [*AD_NUMERIC_FIRST, "city_rate", "male", "country_rate", "hour"]
    rows = views.na.drop(how="any", subset=["clicked_on_ad", "city", "country", *used])
    rows = write_table(rows.select("view_id", "clicked_on_ad", "viewed_at", "label", "city_views", "country_views", *used), new_output_dir(spark, "ad_view_histories"))
    featured = VectorAssembler(inputCols=used, outputCol="features").transform(rows)
    early = F.col("viewed_at") < F.lit(cutoff).cast("timestamp_ntz")
    later = featured.where(~early)
    columns = ["view_id", "clicked_on_ad", "city_views", "city_rate", "country_views", "country_rate"]
    if not rows.where(early).limit(1).count():
        return later.select(*columns, F.lit(None).cast("double").alias("probability"))
    model = fit_logistic(featured.where(early))
    return model.transform(later).select(*columns, positive_probability().alias("probability"))


def click_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks caught and missed and false alarms of the click model at every percent, with the area under the curve."""
    scores = write_table(ad_click_scores(spark, tables_dir), new_output_dir(spark, "click_scores"))
    above, area = threshold_counts(scores, [percent / 100 for percent in range(101)], label="clicked_on_ad")
    clicks = scores.where("clicked_on_ad = 1").count()
    rows = [(percent, int(yes), int(no), clicks - int(yes), area) for percent, (yes, no) in enumerate(above)]
    report = spark.createDataFrame(rows, "percent int, caught bigint, false_alarms bigint, missed bigint, auc double")
    caught = F.col("caught")
    return report.select(
        "percent", "caught", "false_alarms", "missed", F.try_divide(caught, caught + F.col("false_alarms")).alias("precision"),
        F.try_divide(caught, caught + F.col("missed")).alias("recall"), "auc")


def index_ad_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of each city of the ad views, most frequent first; missing ones take the index after the last."""
    return index_by_frequency(read_table(spark, tables_dir, "ad_views"), "city", new_output_dir(spark, "city_index"))


INDEX_AD_CITIES_SQL = """
WITH c AS (SELECT city, count(*) AS n_rows FROM ad_views GROUP BY city)
SELECT city, n_rows, row_number() OVER (ORDER BY city IS NULL, n_rows DESC, city) - 1 AS idx FROM c
"""
