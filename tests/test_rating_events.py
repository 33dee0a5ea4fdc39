import pytest
from pyspark.sql import functions as F

from tabulon.plans import models, rating_events
from tests.util import dirs_fixture

tables_dir = dirs_fixture("sf0.01", "odd")


def test_positions_over_many_partitions(spark, tmp_path):
    rows = spark.range(5000, numPartitions=7).select((F.col("id") * 37 % 1000).alias("key"), "id")
    numbered = rating_events.number_rows(rows, ["key", "id"], str(tmp_path / "sorted")).orderBy("position").collect()
    assert [r.position for r in numbered] == list(range(1, 5001))
    assert [(r.key, r.id) for r in numbered] == sorted((i * 37 % 1000, i) for i in range(5000))


def test_held_out_clusters_cover_all_customers(spark, tables_dir):
    rows = models.cluster_cost_held_out(spark, tables_dir).collect()
    customers = models.wholesale_rows(spark, tables_dir)
    assert sorted(r.cluster for r in rows) == list(range(5))
    assert sum(r.n_train + r.n_held for r in rows) == customers.count()
    assert [r.center for r in sorted(rows, key=lambda r: r.cluster)] == sorted(r.center for r in rows)
    fitted = max(rows, key=lambda r: r.n_train)
    assert fitted.train_cost > 0 and sum(r.n_held for r in rows) > 0
