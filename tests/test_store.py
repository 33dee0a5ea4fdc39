import pytest
from pyspark.sql import functions as F

from tabulon.operators.store import Clustered, ConcurrentCommit, VersionedStore


def test_commits_layers_and_ledger(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "store"))
    assert store.current_version() is None and not store.has_batch("b0")
    store.commit({"t": spark.range(3).withColumn("v", F.lit(1))}, "b0")
    store.commit({"t": spark.range(2).withColumn("v", F.lit(10))}, "b1", kind="delta")
    assert store.current_version() == 1 and store.has_batch("b1") and store.delta_count() == 1
    layered = {r.id: r.v for r in store.read_layers("t").groupBy("id").agg(F.sum("v").alias("v")).collect()}
    assert layered == {0: 11, 1: 11, 2: 1}
    store.compact({"t": lambda df: df.groupBy("id").agg(F.sum("v").alias("v"))}, "c0")
    assert store.delta_count() == 0
    assert {r.id: r.v for r in store.read_layers("t").collect()} == layered


def test_unlogged_version_is_invisible(spark, tmp_path):
    path = str(tmp_path / "store")
    store = VersionedStore(spark, path)
    store.commit({"t": spark.range(1)}, "b0")
    # a folder written without its log row, as after a failed job
    spark.range(5).write.parquet(f"{path}/t/v=1-failed")
    assert store.current_version() == 0 and store.read_layers("t").count() == 1
    store.commit({"t": spark.range(2)}, "b1")
    assert store.current_version() == 1 and store.read_layers("t").count() == 2


def test_second_writer_of_a_version_fails(spark, tmp_path):
    first, second = (VersionedStore(spark, str(tmp_path / "shared")) for _ in range(2))

    def late(written):
        # Another writer commits while this one is still writing.
        second.commit({"t": spark.range(2)}, "b")
        return spark.range(3)

    with pytest.raises(ConcurrentCommit):
        first.commit({"t": late}, "a")
    assert first.has_batch("b") and not first.has_batch("a") and first.read_layers("t").count() == 2
    assert first.commit({"t": spark.range(3)}, "a") == 1


def test_only_a_missing_log_counts_as_empty(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path / "broken"))
    assert store.current_version() is None
    (tmp_path / "broken" / "_log").mkdir(parents=True)
    # Not a Parquet file: stands for a log that cannot be read.
    (tmp_path / "broken" / "_log" / "part-0.parquet").write_bytes(b"broken log")
    with pytest.raises(Exception, match="part-0"):
        store.current_version()


def test_clustered_layers_combine_where_they_lie(spark, tmp_path):
    layout = {"t": Clustered("a bigint, b bigint, v bigint", ("a", "b"))}
    rows = spark.range(500).selectExpr("id % 50 a", "id % 7 b", "id v")
    store = VersionedStore(spark, str(tmp_path / "it's a store"), layout)
    store.commit({"t": rows.repartition(5, "a")}, "b0", buckets=5)
    store.commit({"t": rows.where("a < 9")}, "b1", kind="delta")
    store.commit({"t": rows.where("a < 0")}, "b2", kind="delta")

    def summed(df):
        return df.groupBy("a", "b").agg(F.sum("v").alias("v"))

    again = VersionedStore(spark, store.path, layout)
    merged = summed(again.read_layers("t"))
    assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    want = sorted(summed(rows.union(rows.where("a < 9"))).collect())
    assert sorted(merged.collect()) == want and len(want) == 350
    again.compact({"t": summed}, "c0")
    assert sorted(again.read_layers("t").collect()) == want and again.read("t").count() == 350
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("store_")]
