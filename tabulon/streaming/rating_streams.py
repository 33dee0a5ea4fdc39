"""Rating event streams: exact-resend removal and per-movie daily counts.

Rows may arrive in any order and any time after they were rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulon.session import new_output_dir
from tabulon.streaming.sources import read_sums, rows_not_in, start_batches, start_sums, stored_rows, table_stream

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "received_at"]


def run_ratings_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery:
    """Add the distinct rows of the files in ``source`` that ``sink`` lacks (see :func:`start_batches`).

    Rows are the same if all five columns are equal, nulls included.  A resend
    repeats ``received_at``, so only the stored rows received on the batch's own
    days are looked at; files are ordered by day, so the scan skips most others.
    """

    def unseen(batch: DataFrame, folder: str) -> DataFrame:
        rows = batch.select(*RATING_COLUMNS).distinct().withColumn("received_on", F.to_date("received_at"))
        rows = rows.repartitionByRange("received_on").sortWithinPartitions("received_on")
        stored = stored_rows(batch.sparkSession, sink, rows.schema)
        if stored is None:
            return rows
        # One row per day in the batch.
        days = [r[0] for r in rows.select("received_on").distinct().collect()]
        same_days = F.col("received_on").isin([d for d in days if d is not None])
        if None in days:
            same_days = F.coalesce(same_days, F.lit(False)) | F.col("received_on").isNull()
        return rows_not_in(rows, stored.where(same_days), RATING_COLUMNS)

    events = table_stream(spark, source, "movie_ratings", glob, max_files_per_trigger)
    return start_batches(events, sink, checkpoint, unseen, every)


def read_ratings(spark: SparkSession, sink: str) -> DataFrame:
    """The distinct ratings stored at ``sink``."""
    return spark.read.option("recursiveFileLookup", True).parquet(sink).select(*RATING_COLUMNS)


def stream_ratings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``movie_ratings`` into a deduplicated table; return its contents."""
    out = new_output_dir(spark, "stream_ratings_dedup")
    run_ratings_dedup(spark, tables_dir, f"{out}/sink", f"{out}/checkpoint")
    return read_ratings(spark, f"{out}/sink")


STREAM_RATINGS_DEDUP_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at, received_at FROM movie_ratings"

DAILY_KEYS = ["movie_id", "day"]


def daily_sums(batch: DataFrame) -> DataFrame:
    """Rows, non-null ratings and their total per movie and calendar day of ``rated_at``."""
    return batch.groupBy("movie_id", F.to_date("rated_at").alias("day")).agg(
        F.count("*").alias("n_rows"), F.count("rating").alias("n_ratings"), F.sum("rating").alias("total")
    )


def run_movie_daily_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           glob: str | None = None, max_files_per_trigger: int | None = None,
                           every: str | None = None) -> StreamingQuery:
    """Keep per-movie daily sums of the files in ``source`` at ``sink`` (see :func:`start_sums`)."""
    events = table_stream(spark, source, "movie_ratings", glob, max_files_per_trigger)
    return start_sums(events, sink, checkpoint, daily_sums, DAILY_KEYS, every)


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Rows, non-null ratings and mean rating per movie and day, over all batches so far."""
    sums = read_sums(spark, sink, DAILY_KEYS)
    return sums.select(*DAILY_KEYS, "n_rows", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("mean_rating"))


def stream_movie_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``movie_ratings`` into per-movie daily counts; return the current table."""
    out = new_output_dir(spark, "stream_movie_daily_counts")
    run_movie_daily_counts(spark, tables_dir, f"{out}/sink", f"{out}/checkpoint")
    return read_daily_counts(spark, f"{out}/sink")


STREAM_MOVIE_DAILY_COUNTS_SQL = """
SELECT movie_id, CAST(rated_at AS DATE) AS day, count(*) AS n_rows, count(rating) AS n_ratings,
       avg(rating) AS mean_rating
FROM movie_ratings GROUP BY movie_id, CAST(rated_at AS DATE)
"""
