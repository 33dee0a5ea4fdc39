"""What was known before: running counts of a group's earlier rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def earlier_counts(df: DataFrame, key: str, time: str, condition: Column, rows: str, matching: str) -> DataFrame:
    """Add ``rows`` and ``matching``: how many rows of the same ``key`` have a strictly earlier ``time``, and how many of these meet ``condition``.

    Rows are summed per key and moment, then added up within each day and over
    days, so a key that holds a large part of all rows is spread over its days.
    Rows with a null key or time get nulls.
    """
    sums = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(
        F.count("*").alias("_n"), F.count_if(condition).alias("_m")).withColumn("_day", F.to_date(time))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c, w: F.coalesce(F.sum(c).over(before(w)), F.lit(0))
    days = Window.partitionBy(key).orderBy("_day")
    daily = sums.groupBy(key, "_day").agg(F.sum("_n").alias("_n"), F.sum("_m").alias("_m"))
    daily = daily.select(key, "_day", total("_n", days).alias("_days_n"), total("_m", days).alias("_days_m"))
    moments = Window.partitionBy(key, "_day").orderBy(time)
    known = sums.withColumns({"_n": total("_n", moments), "_m": total("_m", moments)}).join(daily, [key, "_day"])
    known = known.select(key, time, (F.col("_n") + F.col("_days_n")).alias(rows), (F.col("_m") + F.col("_days_m")).alias(matching))
    return df.join(known, [key, time], "left").select(*df.columns, rows, matching)
