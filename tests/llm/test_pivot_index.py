"""Links between near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np

from tabulon.llm.pivot_index import apart, candidates, near_duplicate_vectors


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def plain_links(vectors: dict[int, np.ndarray], least: float = 0.95) -> dict[int, tuple[int, int, bool]]:
    ids = sorted(vectors)
    points = unit(np.array([vectors[i] for i in ids], float))
    near = points @ points.T >= least
    np.fill_diagonal(near, False)
    label = list(range(len(ids)))
    for i in range(len(ids)):
        for j in np.flatnonzero(near[i]):
            a, b = sorted((label[i], label[j]))
            label = [a if x == b else x for x in label]
    return {ids[i]: (int(near[i].sum()), ids[label[i]], label[i] == i) for i in range(len(ids))}


def found(result) -> dict[int, tuple[int, int, bool]]:
    rows = result.collect()
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows}
    assert len(got) == len(rows)
    return got


def test_same_links_as_all_pairs(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    assert found(near_duplicate_vectors(table)) == plain_links({r["vec_id"]: r["embedding"] for r in table.collect()})


def near_copies(rng, centre: np.ndarray, n: int, cosine: float) -> np.ndarray:
    """``n`` vectors at exactly ``cosine`` to ``centre``."""
    aside = rng.normal(size=(n, len(centre)))
    aside = unit(aside - (aside @ centre)[:, None] * centre)
    return cosine * centre + math.sqrt(1 - cosine**2) * aside


def test_a_large_group_copies_and_small_parts(spark):
    """A third of the rows are near copies of one vector, another part are exact copies."""
    rng = np.random.default_rng(3)
    points = unit(rng.normal(size=(700, 24)))
    group = near_copies(rng, points[0], 500, 0.985)
    vectors = dict(enumerate(np.concatenate([points, group, np.repeat(points[5:6], 300, axis=0), points[:40] * 3.5])))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>").repartition(5)
    got, want = found(near_duplicate_vectors(table, part_rows=90)), plain_links(vectors)
    links = sum(n for n, _, _ in want.values())
    assert links * 0.99 <= sum(n for n, _, _ in got.values()) <= links and all(got[i][0] <= want[i][0] for i in want)
    assert sum(got[i][1:] == want[i][1:] for i in want) >= 0.99 * len(want)


def test_recall_at_the_threshold(spark):
    rng = np.random.default_rng(4)
    one = unit(rng.normal(size=(2500, 64)))
    other = np.concatenate([near_copies(rng, v, 1, 0.9501 if i % 2 else 0.9499) for i, v in enumerate(one)])
    vectors = np.concatenate([one, other])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = found(near_duplicate_vectors(table))
    linked = [i for i in range(2500) if got[i][0]]
    assert all(i % 2 for i in linked) and len(linked) >= 0.97 * 1250


def test_odd_rows_and_tiny_tables(spark):
    good = [(1, [1.0, 0.0]), (2, [0.99, 0.01]), (3, [0.0, 1.0]), (4, [2e200, 0.0]), (5, [-1.0, 0.0])]
    odd = [(6, None), (7, [0.0, 0.0]), (8, [math.nan, 1.0]), (9, [1.0, None]), (10, [math.inf, 0.0]), (11, [1.0]), (None, [1.0, 0.0]), (12, [])]
    table = spark.createDataFrame([*good, *odd, good[0]], "vec_id long, embedding array<double>").selectExpr("*", "1 node", "2 copies", "3 pivot")
    got = found(near_duplicate_vectors(table))
    assert got == {1: (2, 1, True), 2: (2, 1, False), 4: (2, 1, False), **{i: (0, i, True) for i in (3, 5, 6, 7, 8, 9, 10, 11, 12)}}
    assert found(near_duplicate_vectors(table.where("vec_id > 5"))).keys() == set(range(6, 13))
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_pivots_keep_apart_and_first_shared_pivot_counts():
    points = unit(np.random.default_rng(1).normal(size=(200, 3)))
    kept = apart(points, 0.8)
    assert (kept @ kept.T - np.eye(len(kept)) < 0.8).all() and ((points @ kept.T).max(axis=1) >= 0.8).all()
    left, right = np.array([[4, 1, 7], [4, 7, 2]]), np.array([[7, 4, 3], [1, 9, 4], [1, 7, 4]])
    assert candidates(left, right, 4, 2).tolist() == [[True, False, False], [True, False, True]]
