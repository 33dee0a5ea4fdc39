"""Ad view stream: views and clicks per country and hour of view time, with late rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulon.session import new_output_dir
from tabulon.streaming.sources import read_sums, start_sums, table_stream

HOURLY_KEYS = ["country", "window_start"]


def _hour_start(col: str) -> Column:
    """Start of the hour of a ``timestamp_ntz`` as ``timestamp_ntz``, independent of the session time zone."""
    v = F.col(col)
    return F.make_timestamp_ntz(F.year(v), F.month(v), F.dayofmonth(v), F.hour(v), F.lit(0), F.lit(0))


def hourly_clicks(batch: DataFrame) -> DataFrame:
    """Views and clicks per country and hour of ``viewed_at``; a null country is a group."""
    return batch.groupBy("country", _hour_start("viewed_at").alias("window_start")).agg(
        F.count("*").alias("views"), F.count_if(F.col("clicked_on_ad") == 1).alias("clicks")
    )


def run_ad_click_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        glob: str | None = None, max_files_per_trigger: int | None = None,
                        every: str | None = None) -> StreamingQuery:
    """Keep hourly click counts of the files in ``source`` at ``sink`` (see :func:`start_sums`)."""
    views = table_stream(spark, source, "ad_views", glob, max_files_per_trigger)
    return start_sums(views, sink, checkpoint, hourly_clicks, HOURLY_KEYS, every)


def stream_ad_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``ad_views`` into hourly click counts per country; return the current table."""
    out = new_output_dir(spark, "stream_ad_click_counts")
    run_ad_click_counts(spark, tables_dir, f"{out}/sink", f"{out}/checkpoint")
    return read_sums(spark, f"{out}/sink", HOURLY_KEYS).select("country", "window_start", "views", "clicks")


STREAM_AD_CLICK_COUNTS_SQL = """
SELECT country, date_trunc('hour', viewed_at) AS window_start, count(*) AS views,
       count(*) FILTER (WHERE clicked_on_ad = 1) AS clicks
FROM ad_views GROUP BY country, date_trunc('hour', viewed_at)
"""
