import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tabulon.functions import densify, keyed_fraction, sparse_problem


def test_keyed_fraction_matches_md5(spark):
    df = spark.range(200).selectExpr("id * 7919 + 3000000000 AS k")
    got = {r.k: r.h for r in df.select("k", keyed_fraction("12345:", df.k).alias("h")).collect()}
    for k, h in got.items():
        want = int(hashlib.md5(f"12345:{k}".encode()).hexdigest()[:8], 16) / 2**32
        assert h == want


def _python_dense(indices, values, size):
    if indices is None or values is None or size is None:
        return "null vector part", None
    if len(indices) != len(values):
        return "index and value counts differ", None
    if any(i is None or i < 0 or i >= size for i in indices):
        return "index outside vector", None
    if any(b <= a for a, b in zip(indices, indices[1:])):
        return "indices not strictly ascending", None
    dense = [0.0] * max(size, 0)
    for i, v in zip(indices, values):
        dense[i] = v
    return None, dense


def test_sparse_vectors_match_a_python_reading(spark):
    rows = st.tuples(
        st.lists(st.integers(-1, 6), max_size=5),
        st.lists(st.floats(-5, 5, allow_nan=False, width=32), max_size=5),
        st.integers(0, 6),
    )

    @settings(max_examples=8, deadline=None)
    @given(st.lists(rows, min_size=1, max_size=30))
    def check(batch):
        df = spark.createDataFrame([(i, list(a), [float(x) for x in b], n) for i, (a, b, n) in enumerate(batch)],
                                   "id int, indices array<int>, values array<double>, num_features int")
        problems = {r.id: r.p for r in df.select("id", sparse_problem().alias("p")).collect()}
        dense = {r.id: r.d for r in df.select("id", densify().alias("d")).collect()}
        for i, (a, b, n) in enumerate(batch):
            problem, want = _python_dense(a, [float(x) for x in b], n)
            assert problems[i] == problem
            if problem is None:
                assert dense[i] == want

    check()
