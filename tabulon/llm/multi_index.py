"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, and each half is quantised by its own small
codebook; the pair of nearest centroids names a vector's cell.  A query visits
cells in the order of their two halves' summed distance, which a heap yields
pair by pair from two sorted lists, until the visited cells hold the wanted
share of all different vectors, and enough rows for a full answer.  Those vectors
are then ranked by their true scores.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.tables import keep, read_columns

CENTROIDS = 32
#: Share of all different vectors that the cells a query visits hold at least; copies count once.
#: Vectors without cluster structure need this much for a recall of 0.9; clustered ones need less.
SHARE = 0.6
#: Vectors at most that the codebooks are fitted on.
SAMPLE_ROWS = 20_000
#: Vectors and queries that meet in one task.
BLOCK_ROWS = 20_000
NEIGHBOURS = 20


def fit_codebook(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's method, started from points spread over the rows."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = nearest_centre(points, centres)
        for j in np.unique(nearest):
            centres[j] = points[nearest == j].mean(axis=0)
    return centres


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def visited_cells(
    near: np.ndarray, far: np.ndarray, sizes: np.ndarray, wanted: float, different: np.ndarray | None = None, wanted_different: float = 0,
) -> list[tuple[int, int]]:
    """Centroid pairs by rising ``near[i] + far[j]`` until their cells hold ``wanted`` vectors.

    ``different`` counts each cell's vectors without copies; of these the cells
    hold ``wanted_different`` as well.

    Starts from the best pair; when pair (a, b) of the two sorted lists is taken,
    (a + 1, b) and (a, b + 1) enter the heap, so it stays as small as the lists.
    """
    rows, columns = np.argsort(near, kind="stable").tolist(), np.argsort(far, kind="stable").tolist()
    different = (sizes if different is None else different).tolist()
    near, far, sizes = near.tolist(), far.tolist(), sizes.tolist()
    heap, entered, visited, held, held_different = [(near[rows[0]] + far[columns[0]], 0, 0)], {(0, 0)}, [], 0, 0
    while heap and (held < wanted or held_different < wanted_different):
        _, a, b = heapq.heappop(heap)
        i, j = rows[a], columns[b]
        if sizes[i][j]:
            visited.append((i, j))
            held += sizes[i][j]
            held_different += different[i][j]
        for c, d in ((a + 1, b), (a, b + 1)):
            if c < len(rows) and d < len(columns) and (c, d) not in entered:
                entered.add((c, d))
                heapq.heappush(heap, (near[rows[c]] + far[columns[d]], c, d))
    return visited


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector) without null, zero or non-finite vectors and those of an unusual length.

    Of rows with the same id the smallest vector counts, once.
    """
    vector = F.col(vector_col).cast("array<double>")
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(vector, lambda x: x != 0)
    rows = table.where(F.col(id_col).isNotNull() & good).select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width) if isinstance(column, pa.ChunkedArray) else column.flatten().to_numpy().reshape(-1, width)


def search(
    table: DataFrame, is_query: str, k: int = NEIGHBOURS, share: float = SHARE, centroids: int = CENTROIDS,
    id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each row that ``is_query`` (SQL over vec_id) picks.

    Every row but the query's own is a candidate.  Returns query_id, rank (from
    1), vec_id and score in double precision, ties to the smaller vec_id.  Rows
    with a null id and vectors that are null, zero, not finite or of an unusual
    length take no part.
    """
    spark = table.sparkSession
    vectors = keep(usable_vectors(table, id_col, vector_col), "vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    result = "query_id long, vec_id long, score double"
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = len(sample["vector"][0])
    half, points = (width + 1) // 2, _matrix(sample["vector"], width)
    books = fit_codebook(points[:, :half], centroids), fit_codebook(points[:, half:], centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), width)
            cells = [nearest_centre(p, b) for p, b in zip((points[:, :half], points[:, half:]), books, strict=True)]
            yield batch.append_column("first", pa.array(cells[0].astype(np.int32))).append_column("second", pa.array(cells[1].astype(np.int32)))

    entries = keep(vectors.mapInArrow(assign, "vec_id long, vector array<double>, first int, second int"), "multi_index")
    # At most one row per pair of centroids.
    sizes, different = np.zeros((2, len(books[0]), len(books[1])), np.int64)
    counts = F.count(F.lit(1)).alias("n"), F.countDistinct(F.xxhash64("vector")).alias("different")
    for cell in entries.groupBy("first", "second").agg(*counts).collect():
        at = cell["first"], cell["second"]
        sizes[at], different[at] = cell["n"], cell["different"]
    queries = vectors.where(is_query)
    n_queries = queries.count()
    # Cells that share their first centroid are searched together, in blocks of bounded size.
    parts = np.maximum(1, -(-sizes.sum(axis=1) // block_rows))
    query_parts = max(1, -(-n_queries // block_rows))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, rows = _matrix(batch.column("vector"), width), []
            distances = -points[:, :half] @ books[0].T, -points[:, half:] @ books[1].T
            for n, (near, far) in enumerate(zip(*distances, strict=True)):
                seconds: dict[int, list[int]] = {}
                # One more than k, as the query's own row may be among them.
                for i, j in visited_cells(near, far, sizes, k + 1, different, share * different.sum()):
                    seconds.setdefault(i, []).append(j)
                rows += [(n, i, part, cells) for i, cells in seconds.items() for part in range(parts[i])]
            at, first, part, cells = zip(*rows, strict=True) if rows else [[]] * 4
            taken = batch.select(["vec_id", "vector"]).take(pa.array(at, pa.int64()))
            yield taken.append_column("first", pa.array(first, pa.int32())).append_column("part", pa.array(part, pa.int32())).append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        """The best ``k`` entries of one block for each of its queries."""
        found = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            wanted, ids = _matrix(left["vector"], width), right["vec_id"].to_numpy()
            own, points, second = left["vec_id"].to_numpy(), _matrix(right["vector"], width), right["second"].to_numpy()
            visits = np.zeros((len(wanted), sizes.shape[1]), bool)
            cells = left["cells"].combine_chunks()
            visits[np.repeat(np.arange(len(wanted)), cells.value_lengths().to_numpy()), cells.flatten().to_numpy()] = True
            order = np.argsort(ids)
            ids, points, second = ids[order], points[order], second[order]
            for at in range(0, len(wanted), 256):
                block = slice(at, at + 256)
                scores = np.where(visits[block][:, second], wanted[block] @ points.T, -np.inf)
                scores[own[block][:, None] == ids] = -np.inf
                # A few more than k: the product's last digit may differ from the plain sum below.
                top = np.argpartition(-scores, min(k + 4, len(ids) - 1), axis=1)[:, : k + 5]
                for row, picked in enumerate(top, at):
                    picked = picked[scores[row - at, picked] > -np.inf]
                    cut = scores[row - at, picked].min(initial=np.inf)
                    tied = np.flatnonzero(scores[row - at] == cut)[: k + 5] if len(picked) > k else picked[:0]
                    picked = np.union1d(picked, tied)
                    exact = (points[picked] * wanted[row]).sum(axis=1)
                    best = np.lexsort((ids[picked], -exact))[:k]
                    found["query_id"].append(np.full(len(best), own[row]))
                    found["vec_id"].append(ids[picked][best])
                    found["score"].append(exact[best])
        empty = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.zeros(0, empty[c]), *found[c]]) for c in found})

    all_parts = F.element_at(F.array(*[F.lit(int(n)) for n in parts]), F.col("first") + 1)
    dealt = entries.withColumn("part", F.pmod(F.xxhash64("vec_id"), all_parts).cast("int"))
    dealt = dealt.withColumn("query_part", F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))))
    routed = queries.mapInArrow(route, "vec_id long, vector array<double>, first int, part int, cells array<int>")
    routed = routed.withColumn("query_part", F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)).cast("int"))
    key = ["first", "part", "query_part"]
    found = routed.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInArrow(rank, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector."""
    return search(read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding"), "vec_id % 20 = 0")
