import os
import shutil

import pytest
from pyspark.sql import functions as F

from tabulon.sources import read_table
from tabulon.streaming import ad_streams, rating_streams
from tabulon.streaming.sources import fold_sums, read_sums
from tests.sql_check import assert_matches_sql


def _landing_files(spark, tables_dir, table, order_col, parts, tmp_path):
    """Split a table into ``parts`` files in arrival order, returned oldest first."""
    staged = str(tmp_path / f"{table}-staged")
    df = read_table(spark, tables_dir, table)
    if order_col is None:
        # stored order: the test tables are single small files read as one partition
        df = df.coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
        df.repartitionByRange(parts, "_pos").sortWithinPartitions("_pos").drop("_pos").write.parquet(staged)
    else:
        df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return [os.path.join(staged, f) for f in files]


def _deliver(files, landing):
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files):
        target = os.path.join(landing, os.path.basename(f))
        shutil.copy(f, target)
        os.utime(target, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


@pytest.fixture(scope="module")
def rating_files(spark, small_dir, tmp_path_factory):
    return _landing_files(spark, small_dir, "movie_ratings", "received_at", 6, tmp_path_factory.mktemp("r"))


def test_dedup_survives_restart(spark, small_dir, rating_files, tmp_path):
    landing, sink, ck = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _deliver(rating_files[:3], landing)
    rating_streams.run_ratings_dedup(spark, landing, sink, ck, glob="*.parquet", max_files_per_trigger=1)
    first = rating_streams.read_ratings(spark, sink).count()
    _deliver(rating_files[3:], landing)
    rating_streams.run_ratings_dedup(spark, landing, sink, ck, glob="*.parquet", max_files_per_trigger=1)
    rating_streams.run_ratings_dedup(spark, landing, sink, ck, glob="*.parquet", max_files_per_trigger=1)
    out = rating_streams.read_ratings(spark, sink)
    assert 0 < first < out.count()
    assert_matches_sql(out, small_dir, rating_streams.STREAM_RATINGS_DEDUP_SQL)


def test_daily_counts_survive_restart(spark, small_dir, rating_files, tmp_path):
    landing, sink, ck = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _deliver(rating_files[:2], landing)
    rating_streams.run_movie_daily_counts(spark, landing, sink, ck, glob="*.parquet", max_files_per_trigger=1)
    _deliver(rating_files[2:], landing)
    rating_streams.run_movie_daily_counts(spark, landing, sink, ck, glob="*.parquet", max_files_per_trigger=2)
    out = rating_streams.read_daily_counts(spark, sink)
    assert_matches_sql(out, small_dir, rating_streams.STREAM_MOVIE_DAILY_COUNTS_SQL)


def test_ad_counts_with_late_rows(spark, small_dir, tmp_path):
    # deliver in stored order, where some rows arrive days after their hour
    files = _landing_files(spark, small_dir, "ad_views", None, 4, tmp_path)
    landing, sink, ck = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _deliver(files, landing)
    ad_streams.run_ad_click_counts(spark, landing, sink, ck, glob="*.parquet", max_files_per_trigger=1)
    out = read_sums(spark, sink, ad_streams.HOURLY_KEYS)
    assert_matches_sql(out, small_dir, ad_streams.STREAM_AD_CLICK_COUNTS_SQL)


@pytest.mark.parametrize("job,sql", [
    (rating_streams.stream_ratings_dedup, rating_streams.STREAM_RATINGS_DEDUP_SQL),
    (rating_streams.stream_movie_daily_counts, rating_streams.STREAM_MOVIE_DAILY_COUNTS_SQL),
    (ad_streams.stream_ad_click_counts, ad_streams.STREAM_AD_CLICK_COUNTS_SQL),
], ids=["dedup", "daily", "ads"])
def test_jobs_match_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


def test_snapshot_then_more_batches(spark, small_dir, rating_files, tmp_path):
    landing, sink, ck = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _deliver(rating_files[:3], landing)
    rating_streams.run_movie_daily_counts(spark, landing, sink, ck, glob="*.parquet", max_files_per_trigger=1)
    folded = f"{sink}-folded"
    fold_sums(spark, sink, rating_streams.DAILY_KEYS, folded)
    _deliver(rating_files[3:], landing)
    rating_streams.run_movie_daily_counts(spark, landing, folded, ck, glob="*.parquet", max_files_per_trigger=1)
    out = rating_streams.read_daily_counts(spark, folded)
    assert_matches_sql(out, small_dir, rating_streams.STREAM_MOVIE_DAILY_COUNTS_SQL)


def test_continuous_trigger_runs_until_stopped(spark, small_dir, rating_files, tmp_path):
    landing, sink, ck = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _deliver(rating_files, landing)
    query = rating_streams.run_ratings_dedup(spark, landing, sink, ck, glob="*.parquet", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(rating_streams.read_ratings(spark, sink), small_dir, rating_streams.STREAM_RATINGS_DEDUP_SQL)


def test_folder_tables_in_any_file_order(spark, small_dir, rating_files, tmp_path):
    _deliver([rating_files[i] for i in (4, 0, 5, 2, 1, 3)], str(tmp_path / "movie_ratings.parquet"))
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    rating_streams.run_ratings_dedup(spark, str(tmp_path), sink, ck, max_files_per_trigger=1)
    assert_matches_sql(rating_streams.read_ratings(spark, sink), small_dir, rating_streams.STREAM_RATINGS_DEDUP_SQL)
    rating_streams.run_movie_daily_counts(spark, str(tmp_path), f"{sink}-days", f"{ck}-days", max_files_per_trigger=1)
    assert_matches_sql(rating_streams.read_daily_counts(spark, f"{sink}-days"), small_dir, rating_streams.STREAM_MOVIE_DAILY_COUNTS_SQL)


def test_replayed_batches_count_once(spark, small_dir, rating_files, tmp_path):
    """A batch that was written but not recorded runs again; a part of it may be all that was left."""
    landing = str(tmp_path / "in")
    _deliver(rating_files[:3], landing)
    for run, read, sql in (
        (rating_streams.run_ratings_dedup, rating_streams.read_ratings, rating_streams.STREAM_RATINGS_DEDUP_SQL),
        (rating_streams.run_movie_daily_counts, rating_streams.read_daily_counts, rating_streams.STREAM_MOVIE_DAILY_COUNTS_SQL),
    ):
        sink, ck = str(tmp_path / run.__name__), str(tmp_path / f"{run.__name__}-ck")
        run(spark, landing, sink, ck, glob="*.parquet", max_files_per_trigger=1)
        os.remove(os.path.join(ck, "commits", "2"))
        os.remove(os.path.join(ck, "commits", ".2.crc"))
        written = [f for f in os.listdir(f"{sink}/batch=2") if f.endswith(".parquet")]
        if len(written) > 1:
            os.remove(os.path.join(f"{sink}/batch=2", written[0]))
        run(spark, landing, sink, ck, glob="*.parquet", max_files_per_trigger=1)
        folder = tmp_path / f"{run.__name__}-tables"
        folder.mkdir()
        spark.read.parquet(*rating_files[:3]).coalesce(1).write.parquet(str(folder / "staged"))
        part = next(f for f in (folder / "staged").iterdir() if f.name.endswith(".parquet"))
        shutil.copy(part, folder / "movie_ratings.parquet")
        assert_matches_sql(read(spark, sink), str(folder), sql)
