"""Near-duplicate vectors by an index of pivot permutations.

A vector is described by its nearest pivots, some reference points from the table
itself, in the order of their nearness.  Vectors at a small angle share most of
them, so every pivot keeps a list of the vectors that name it, and two vectors
become candidates when their descriptions share enough pivots.  The cosine of the
vectors themselves then decides.

Two descriptions that share enough pivots also share one among the first few by
number, so a vector enters only the lists of those.  A pair is looked at in the
list of the first pivot that it shares.  Long lists are cut into parts, and pairs
of parts are compared in tasks of their own.  Tasks return a count and a link per
vector, never all pairs.  Copies of a vector enter once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.components import components
from tabulon.llm.multi_index import usable_vectors
from tabulon.llm.tables import keep, read_columns

COSINE = 0.95
#: Nearest pivots that describe a vector, and how many of them a candidate shares.
#: Of random pairs at a cosine of exactly 0.95, 99 percent share as many among 50,000 vectors and 97 percent among a million.
NEAREST, SHARED = 8, 3
#: Pivots are looked for among this many vectors times the root of their number, so lists and pivots grow alike.
PIVOTS_PER_ROOT = 4
#: Vectors of a list that are compared with each other, or with as many others, in one task.
PART_ROWS = 2_000


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a list column as rows of length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    # Scaled first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def apart(points: np.ndarray, cosine: float) -> np.ndarray:
    """Those of ``points`` that no earlier one kept is nearer to than ``cosine``."""
    kept = np.zeros_like(points)
    n = 0
    for point in points:
        if not n or (kept[:n] @ point).max() < cosine:
            kept[n], n = point, n + 1
    return kept[:n]


def candidates(left: np.ndarray, right: np.ndarray, pivot: int, shared: int) -> np.ndarray:
    """Which rows of ``left`` and ``right`` (pivots of each vector, all with ``pivot``) share ``shared`` pivots, but none before ``pivot``."""
    counts = np.zeros((len(left), len(right)), np.uint8)
    rows, columns = (np.repeat(np.arange(len(side)), side.shape[1]) for side in (left, right))
    lists = [np.argsort(side.ravel(), kind="stable") for side in (left, right)]
    named = [side.ravel()[order] for side, order in zip((left, right), lists, strict=True)]
    common = np.intersect1d(*named)
    bounds = [[np.searchsorted(n, common, side).tolist() for side in ("left", "right")] for n in named]
    earlier = None
    for number, a, b, c, d in zip(common.tolist(), *bounds[0], *bounds[1], strict=True):
        if number == pivot:
            earlier = counts > 0
        counts[np.ix_(rows[lists[0][a:b]], columns[lists[1][c:d]])] += 1
    return (counts >= shared) & ~earlier


def groups(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a symmetric matrix of links reaches."""
    label = np.full(len(linked), -1)
    for start in range(len(linked)):
        if label[start] < 0:
            new = np.arange(len(linked)) == start
            while new.any():
                label[new] = start
                new = linked[new].any(axis=0) & (label < 0)
    return label


def near_duplicate_vectors(
    table: DataFrame, least: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
    nearest: int = NEAREST, shared: int = SHARED, part_rows: int = PART_ROWS,
) -> DataFrame:
    """How many vectors each vector of ``table`` is linked to by a cosine of ``least`` or more, and its group.

    Returns one row per non-null id: vec_id, n_links, component_id (the smallest
    id that links reach) and kept (whether that is its own).  Vectors that are
    null, zero, not finite or of an unusual length link with nothing; copies link
    with each other.  Of rows with the same id the smallest usable vector counts.
    """
    spark = table.sparkSession
    kind = table.schema[vector_col].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    vectors = usable_vectors(table, id_col, vector_col).withColumn("vector", F.col("vector").cast(kind))
    vectors = keep(vectors.select("vec_id", "vector", F.xxhash64("vector").alias("code_a"), F.xxhash64(F.lit(1), "vector").alias("code_b")), "vectors")
    code = ["code_a", "code_b"]
    nodes = keep(vectors.groupBy(*code, "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "different_vectors")
    ids = table.select(F.col(id_col).cast("long").alias("vec_id")).where("vec_id IS NOT NULL").distinct()
    n = nodes.count()
    if not n:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    # The number of pivots grows with the root of the table.
    sample = nodes.orderBy("code_a", "node").limit(math.ceil(PIVOTS_PER_ROOT * math.sqrt(n))).select("vector").toArrow()
    width = len(sample["vector"][0])
    # Near duplicates would rank pivots closer than themselves by chance.
    pivots = spark.sparkContext.broadcast(apart(matrix(sample["vector"], width), math.cos(min(math.pi / 2, 2 * math.acos(least)))))
    nearest = min(nearest, len(pivots.value))
    shared = min(shared, nearest)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((0, nearest), np.int32)]
            for at in range(0, batch.num_rows, 1024):
                parts.append(np.argsort(-matrix(batch.column("vector").slice(at, 1024), width) @ pivots.value.T, axis=1, kind="stable")[:, :nearest])
            order = np.concatenate(parts).astype(np.int32)
            yield batch.append_column("pivots", pa.ListArray.from_arrays(np.arange(len(order) + 1, dtype=np.int32) * nearest, order.ravel()))

    described = nodes.select("node", "copies", "vector").mapInArrow(describe, f"node long, copies long, vector {kind}, pivots array<int>")
    described = keep(described, "pivot_permutations")
    lists = described.withColumn("pivot", F.explode(F.slice(F.array_sort("pivots"), 1, nearest - shared + 1)))
    # One row per pivot.
    sizes = lists.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts"))
    own, other = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = lists.join(F.broadcast(sizes), "pivot").withColumn("own", own).withColumn("other", other)
    dealt = dealt.withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")}).drop("parts", "other")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        """Links between the two parts of a list, or within one."""
        pivot, first, second = (k.as_py() for k in key)
        rows = rows.sort_by("node")
        part = rows["own"].to_numpy()
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        named, points = rows["pivots"].combine_chunks().flatten().to_numpy().reshape(-1, nearest), matrix(rows["vector"], width)
        near = candidates(named[left], named[right], pivot, shared) if len(left) and len(right) else np.zeros((len(left), len(right)), bool)
        if first == second:
            np.fill_diagonal(near, False)
        asked = np.flatnonzero(near.any(axis=1))
        for at in range(0, len(asked), 256):
            some = asked[at : at + 256]
            near[some] &= points[left[some]] @ points[right].T >= least
        n_links, linked = np.zeros(len(node), np.int64), np.zeros((len(node), len(node)), bool)
        n_links[left] = near @ copies[right]
        linked[np.ix_(left, right)] = near
        if first != second:
            n_links[right] = near.T @ copies[left]
            linked[np.ix_(right, left)] = near.T
        used = np.flatnonzero(n_links)
        return pa.table({"node": node[used], "n_links": n_links[used], "linked": node[used[groups(linked[np.ix_(used, used)])]]})

    links = keep(dealt.groupBy("pivot", "first", "second").applyInArrow(compare, "node long, n_links long, linked long"), "vector_links")
    reached = components(links.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    found = links.groupBy("node").agg(F.sum("n_links").alias("n_links")).join(reached, "node")
    classes = nodes.select(*code, "node", "copies").join(found, "node", "left").select(
        *code, "node", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"), "copies")
    # Rows of one vector are dealt to many tasks, each with its own copy of the class.
    salt = F.when(F.col("copies") == 1, F.array(F.pmod("node", F.lit(64)))).otherwise(F.sequence(F.lit(0).cast("long"), F.lit(63).cast("long")))
    classes = classes.withColumn("salt", F.explode(salt)).drop("node", "copies")
    linked = vectors.select("vec_id", *code, F.pmod("vec_id", F.lit(64)).alias("salt")).join(classes, [*code, "salt"]).select("vec_id", "n_links", "component_id")
    rows = ids.join(linked, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_duplicate_vectors(read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding"))
