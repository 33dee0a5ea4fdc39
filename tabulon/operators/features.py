"""Feature preparation with ``pyspark.ml``: indexing, one-hot codes, assembling, scaling, PCA.

Fitted operators return the fitted model with the transformed rows so a fit on
training rows can be applied to held-out rows.  Fitting gathers only
model-sized values (label lists, per-feature moments, a features-by-features
covariance) on the driver; the rows themselves stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, PCA, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions import keyed_fraction
from tabulon.operators.sorting import number_rows


def index_strings(df: DataFrame, cols: Sequence[str], handle_invalid: str = "error",
                  suffix: str = "_idx"):
    """Category to index, most frequent first, ties in ascending text order.

    ``handle_invalid='keep'`` gives unseen and null values one extra last
    index; ``'skip'`` drops such rows at transform time.
    """
    indexer = StringIndexer(
        inputCols=list(cols), outputCols=[f"{c}{suffix}" for c in cols],
        stringOrderType="frequencyDesc", handleInvalid=handle_invalid,
    )
    model = indexer.fit(df)
    return model, model.transform(df)


def index_by_frequency(df: DataFrame, col: str, path: str) -> DataFrame:
    """Each value of ``col`` with its rows and index, as :func:`index_strings` with 'keep' gives them, for any number of values.

    Returns ``col``, ``n_rows`` and ``idx`` (from 0; most frequent first, ties in
    ascending order, null last).  The values are sorted in parallel and written
    to ``path``; no list of them reaches the driver.  Unseen values take the
    index of null, which is the number of known ones.
    """
    counts = df.groupBy(col).agg(F.count("*").alias("n_rows"))
    numbered = number_rows(counts, [F.col(col).isNull(), F.desc("n_rows"), F.col(col)], path)
    return numbered.select(col, "n_rows", (F.col("position") - 1).alias("idx"))


def one_hot(df: DataFrame, cols: Sequence[str], suffix: str = "_vec", handle_invalid: str = "error"):
    """One-hot vectors of integer codes with the last category dropped.

    Codes are used as positions: for a largest code M the vector has M slots,
    so code M is all zeros (and with codes from 1, slot 0 is never set).
    """
    encoder = OneHotEncoder(
        inputCols=list(cols), outputCols=[f"{c}{suffix}" for c in cols], dropLast=True,
        handleInvalid=handle_invalid,
    )
    model = encoder.fit(df)
    return model, model.transform(df)


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Concatenate numeric and vector columns into one vector; a null raises."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def sparse_features(cols: Sequence[str], categories: dict[str, int]) -> Column:
    """The numbers in ``cols`` as one vector, with those in ``categories`` (index column: number of values) one-hot.

    A null index, for a value unseen in fitting, is all zeros.  OneHotEncoder and
    VectorAssembler give the same vectors, but also keep a name for every slot in
    the plan, which takes the longer the more categories there are.
    """
    starts = np.cumsum([0, *[categories.get(c, 1) for c in cols]])
    one_hot = np.array([c in categories for c in cols])

    @F.arrow_udf(VectorUDT())
    def features(*columns: pa.Array) -> pa.Array:
        given = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in columns])
        numbers = np.column_stack([c.fill_null(0).to_numpy(zero_copy_only=False).astype(float) for c in columns])
        slots = starts[:-1] + np.where(one_hot, numbers, 0).astype(np.int64)
        values = np.where(one_hot, 1.0, numbers)
        kept = given & (values != 0)
        ends = pa.array(np.concatenate([[0], np.cumsum(kept.sum(axis=1))]), pa.int32())
        # Sparse vectors in the columns that Spark stores them in.
        return pa.StructArray.from_arrays([
            pa.array(np.zeros(len(kept)), pa.int8()), pa.array(np.full(len(kept), starts[-1]), pa.int32()),
            pa.ListArray.from_arrays(ends, pa.array(slots[kept], pa.int32())), pa.ListArray.from_arrays(ends, pa.array(values[kept])),
        ], ["type", "size", "indices", "values"])

    return features(*cols)


def scale(df: DataFrame, col: str = "features", out: str = "scaled", with_mean: bool = False):
    """Divide each feature by its sample standard deviation (0 where it is 0)."""
    model = StandardScaler(inputCol=col, outputCol=out, withStd=True, withMean=with_mean).fit(df)
    return model, model.transform(df)


def pca_components(df: DataFrame, col: str, k: int) -> np.ndarray:
    """Top-k principal components (d x k) with a fixed sign per component.

    Components come from the covariance matrix of the rows.  Each column is
    flipped so its largest-magnitude loading is positive, taking the first
    such loading when magnitudes tie within 1e-9.
    """
    model = PCA(k=k, inputCol=col, outputCol="_pca").fit(df.select(col))
    return _with_fixed_signs(model.pc.toArray().copy())


def wide_components(df: DataFrame, col: str, k: int, extra: int = 10, tolerance: float = 1e-9, max_rounds: int = 100, seed: int = 1) -> np.ndarray:
    """As :func:`pca_components`, for tables so wide that no features x features matrix fits the driver.

    A random set of k + ``extra`` directions is multiplied by the covariance
    matrix, row by row in the partitions, and made orthogonal again, until the
    first k stay where they are.  Each round is one scan, and the driver holds
    features x (k + ``extra``) numbers.  ``col`` is an array or vector of
    doubles without nulls.
    """
    x = vector_to_array(F.col(col)) if dict(df.dtypes)[col] == "vector" else F.col(col)
    rows = df.select(x.alias("x"))
    means = rows.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.avg("value").alias("mean"), F.count("*").alias("n")).toPandas()
    mean, n = means.sort_values("at")["mean"].to_numpy(), int(means["n"].max())
    width = min(k + extra, len(mean))
    basis, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(mean), width)))
    found = np.zeros((len(mean), 0))

    def times_covariance(basis: np.ndarray) -> np.ndarray:
        shared = df.sparkSession.sparkContext.broadcast((basis, mean))

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            basis, mean = shared.value
            total = np.zeros_like(basis)
            for batch in batches:
                part = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean)) - mean
                total += part.T @ (part @ basis)
            yield pa.record_batch({"at": np.arange(len(mean)), "sums": pa.array(list(total), pa.list_(pa.float64()))})

        summed = rows.mapInArrow(products, "at long, sums array<double>").groupBy("at").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
        shaped = summed.orderBy("at").toArrow()["sums"].combine_chunks().flatten().to_numpy()
        return shaped.reshape(len(mean), width) / max(1, n - 1)

    for _ in range(max_rounds):
        image = times_covariance(basis)
        # The covariance matrix seen within the directions so far.
        _, turn = np.linalg.eigh(basis.T @ image)
        before, found = found, (basis @ turn)[:, ::-1][:, :k]
        if before.size and np.abs(np.abs((before * found).sum(axis=0)) - 1).max() <= tolerance:
            break
        basis, _ = np.linalg.qr(image)
    return _with_fixed_signs(found)


def _with_fixed_signs(pc: np.ndarray) -> np.ndarray:
    for j in range(pc.shape[1]):
        mags = np.abs(pc[:, j])
        lead = int(np.flatnonzero(mags >= mags.max() - 1e-9)[0])
        if pc[lead, j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def project(df: DataFrame, col: str, components: np.ndarray, out: str = "pcs") -> DataFrame:
    """Rows times the components, not centred, as an array column.

    The d x k matrix is a literal in the plan (its size is fixed by the
    feature count), so the projection is a per-row expression with no join.
    """
    x = vector_to_array(F.col(col)) if dict(df.dtypes)[col] == "vector" else F.col(col)
    k = components.shape[1]
    cols = []
    for j in range(k):
        w = F.array(*[F.lit(float(v)) for v in components[:, j]])
        cols.append(F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v))
    return df.withColumn(out, F.array(*cols))


def split(df: DataFrame, weights: Sequence[float], seed: int, key: str | None = None) -> list[DataFrame]:
    """Disjoint parts of ``df`` in proportion to ``weights``.

    With ``key`` each row's part comes from a keyed MD5 fraction of
    ``'<seed>:<key>'``, so the split is the same on any partitioning and in
    any engine with MD5.  Without a key Spark's seeded random split is used,
    which can change with the partitioning of the input.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    h = keyed_fraction(f"{seed}:", F.col(key))
    parts, low = [], 0.0
    for i, w in enumerate(weights):
        high = low + w / total
        cond = (h >= F.lit(low)) & ((h < F.lit(high)) if i < len(weights) - 1 else F.lit(True))
        parts.append(df.where(cond))
        low = high
    return parts


def fit_pipeline(df: DataFrame, stages: Sequence):
    """Fit ``stages`` in order; return (fitted pipeline, transformed rows).

    The fitted stages are ``model.stages``, so a fit on training rows can be
    applied to held-out rows with ``model.transform``.
    """
    model = Pipeline(stages=list(stages)).fit(df)
    return model, model.transform(df)
