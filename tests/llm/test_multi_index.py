"""Multi-index search against a search of all vectors."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from tabulon.llm.multi_index import search, visited_cells


def brute_force(vectors: dict[int, np.ndarray], query: int, k: int):
    scores = {i: float((v * vectors[query]).sum()) for i, v in vectors.items() if i != query}
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]


def test_recall_on_the_table(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    vectors = {r["vec_id"]: np.array(r["embedding"], float) for r in table.collect()}
    got: dict[int, list] = {}
    for r in search(table, "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    hits = 0
    for query, found in got.items():
        best = dict(brute_force(vectors, query, 20))
        assert len(found) == 20 and found == sorted(found, key=lambda x: (-x[1], x[0]))
        hits += sum(i in best and math.isclose(s, best[i], abs_tol=1e-12) for i, s in found)
    assert set(got) == {i for i in vectors if i % 20 == 0} and hits >= 0.9 * 20 * len(got)


def test_full_share_is_exact_with_odd_rows_and_small_blocks(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, 0.5, 2.0]) for _ in range(5)]) for i in range(120)]
    odd = [(200, None), (201, [0.0] * 5), (202, [math.nan] * 5), (203, [1.0, None, 1.0, 1.0, 1.0]), (204, [math.inf] * 5), (205, [1.0]), (None, [1.0] * 5), (206, [])]
    table = spark.createDataFrame(rows + rows[:9] + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 first", "2 vector", "3 part")
    vectors = {i: np.array(v) for i, v in rows if any(v)}
    got: dict[int, list] = {}
    for r in search(table, "vec_id % 10 = 0", k=7, share=1, centroids=4, block_rows=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got == {i: brute_force(vectors, i, 7) for i in vectors if i % 10 == 0}
    assert search(table.limit(0), "vec_id % 10 = 0").count() == 0


def test_small_tables_give_every_neighbour(spark):
    rng = np.random.default_rng(2)
    vectors = dict(enumerate(rng.normal(size=(10, 6))))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    got = Counter(r["query_id"] for r in search(table, "true").collect())
    assert got == dict.fromkeys(vectors, 9)


def test_copies_do_not_crowd_out_other_vectors(spark):
    """A third of the rows are copies, which every query meets first."""
    rng = np.random.default_rng(5)
    others = rng.normal(size=(600, 16))
    others /= np.linalg.norm(others, axis=1)[:, None]
    others[:10] = others[:10] * 0.7 + 0.25
    vectors = dict(enumerate([*others, *[np.full(16, 0.5)] * 300]))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in search(table, "vec_id < 10", k=500).collect()}
    best = {(q, i) for q in range(10) for i, _ in brute_force(vectors, q, 500) if i < 600}
    assert len(best & found) >= 0.9 * len(best)


def test_cells_come_by_summed_distance():
    rng = np.random.default_rng(0)
    near, far, sizes = rng.random(6), rng.random(9), rng.integers(0, 4, (6, 9))
    cells = visited_cells(near, far, sizes, math.inf)
    sums = [near[i] + far[j] for i, j in cells]
    assert sums == sorted(sums) and len(cells) == (sizes > 0).sum()
    few = visited_cells(near, far, sizes, 10)
    assert few == cells[: len(few)] and sum(sizes[c] for c in few) >= 10 > sum(sizes[c] for c in few[:-1])
