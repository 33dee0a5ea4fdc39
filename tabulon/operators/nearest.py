"""Exact nearest neighbours of every row in a few dimensions, without comparing all pairs.

A tree of cuts through a sample deals the rows to cells of about equal size.  A row
first looks in its own cell, which gives a distance that its k-th neighbour cannot
exceed; only cells whose box comes that near can hold a better one, and the row is
sent to those.  Cells keep their size as the table grows, so a row is compared with
about as many others in a large table as in a small one.  Cells that are large
because many rows are equal are split, so they never meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import new_output_dir, write_table

#: Rows of a cell that one task compares with the rows sent to it.
PART_ROWS = 10_000
#: Rows that a cell holds on average, at least half and at most all.
CELL_ROWS = 2_000
#: Sampled rows behind each cell.
CELL_SAMPLE = 16
MAX_CELLS = 1 << 15
_BLOCK = 256


def _points(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(dimension, value) of the cut at each inner node of a binary tree; the children of node i are 2i + 1 and 2i + 2."""
    dims, values = np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf)
    held = {0: sample}
    for node in range(len(dims)):
        points = held.pop(node)
        if len(points):
            dims[node] = np.ptp(points, axis=0).argmax()
            values[node] = np.median(points[:, dims[node]])
        right = points[:, dims[node]] > values[node]
        held[2 * node + 1], held[2 * node + 2] = points[~right], points[right]
    return dims, values


def _cells(points: np.ndarray, dims: np.ndarray, values: np.ndarray) -> np.ndarray:
    node = np.zeros(len(points), int)
    for _ in range((len(dims) + 1).bit_length() - 1):
        node = 2 * node + 1 + (points[np.arange(len(points)), dims[node]] > values[node])
    return node - len(dims)


def _near_cells(points: np.ndarray, limits: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell) for every cell whose box comes within the row's limit; ``low`` and ``high`` bound each node of the tree."""
    row, node = np.arange(len(points)), np.zeros(len(points), int)
    inner = len(low) // 2
    while True:
        gap = np.maximum(np.maximum(low[node] - points[row], points[row] - high[node]), 0)
        near = np.sqrt((gap**2).sum(axis=1)) <= limits[row]
        row, node = row[near], node[near]
        if not len(node) or node[0] >= inner:
            return row, node - inner
        row, node = np.repeat(row, 2), np.stack([2 * node + 1, 2 * node + 2], axis=1).ravel()


def nearest_rows(rows: DataFrame, candidates: DataFrame, k: int, digits: int = 9, part_rows: int = PART_ROWS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The ``k`` nearest ``candidates`` of each of ``rows``, both with a unique id (long) and a point (array of doubles).

    Distances are Euclidean, rounded to ``digits`` decimals, ties to the smaller
    id; a row is not its own neighbour.  Returns id, neighbour and distance.
    """
    spark = rows.sparkSession
    out = new_output_dir(spark, "nearest_rows")
    result = "id long, neighbour long, distance double"
    n = candidates.count()
    if not n or not k:
        return spark.createDataFrame([], result)
    depth = math.ceil(math.log2(min(MAX_CELLS, max(1, n / cell_rows))))
    sample = candidates.orderBy(F.xxhash64("id"), "id").limit(CELL_SAMPLE * 2**depth).toArrow()
    width = len(sample["point"][0])
    dims, values = _cuts(_points(sample["point"], width), depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = _cells(_points(batch.column("point"), width), dims, values)
            yield pa.record_batch([*batch.columns, cell.astype(np.int32)], names=["id", "point", "cell"])

    dealt = "id long, point array<double>, cell int"
    held = write_table(candidates.select("id", "point").mapInArrow(deal, dealt), f"{out}/cells")
    asking = write_table(rows.select("id", "point").mapInArrow(deal, dealt), f"{out}/rows")
    # One row per cell.  Cells without candidates have a box that nothing is near to.
    low, high = np.full((2 ** (depth + 1) - 1, width), np.inf), np.full((2 ** (depth + 1) - 1, width), -np.inf)
    sizes = np.zeros(2**depth, int)
    ends = [end(F.col("point")[i]) for end in (F.min, F.max) for i in range(width)]
    for r in held.groupBy("cell").agg(F.count("*").alias("n"), F.array(*ends).alias("box")).collect():
        sizes[r["cell"]], low[len(dims) + r["cell"]], high[len(dims) + r["cell"]] = r["n"], r["box"][:width], r["box"][width:]
    for node in reversed(range(len(dims))):
        low[node], high[node] = low[2 * node + 1 : 2 * node + 3].min(axis=0), high[2 * node + 1 : 2 * node + 3].max(axis=0)
    parts = -(-sizes // part_rows)
    part = F.pmod(F.xxhash64("id"), F.element_at(F.lit(np.maximum(parts, 1).tolist()), F.col("cell") + 1)).cast("int")
    held = held.select("id", "point", "cell", part.alias("part"))
    slack, tasks = 10.0**-digits, int(spark.conf.get("spark.sql.shuffle.partitions"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"id": [np.zeros(0, np.int64)], "neighbour": [np.zeros(0, np.int64)], "distance": [np.zeros(0)]}
        if left.num_rows and right.num_rows:
            right = right.sort_by("id")
            ids, points, own, wanted = right["id"].to_numpy(), _points(right["point"], width), left["id"].to_numpy(), _points(left["point"], width)
            limits, last, squares = left["reach"].to_numpy(), min(k, len(ids)) - 1, (points**2).sum(axis=1)
            for at in range(0, len(own), _BLOCK):
                asked = own[at : at + _BLOCK]
                block = wanted[at : at + _BLOCK]
                # Quick squared distances find the candidates; only theirs are computed exactly.
                own_squares = (block**2).sum(axis=1)
                rough = own_squares[:, None] + squares - 2 * (block @ points.T)
                error = 1e-12 * (own_squares + squares.max())
                itself = np.minimum(np.searchsorted(ids, asked), len(ids) - 1)
                same = np.flatnonzero(ids[itself] == asked)
                rough[same, itself[same]] = np.inf
                # A little more than the k-th, as rounding may make others equal to it.
                kth = np.sqrt(np.maximum(np.partition(rough, last, axis=1)[:, last], 0) + error) + slack
                limit = np.minimum(kth, limits[at : at + _BLOCK]) ** 2 + error
                row, place = np.nonzero((rough <= limit[:, None]) & np.isfinite(rough))
                apart = np.round(np.sqrt(((block[row] - points[place]) ** 2).sum(axis=1)), digits)
                # Candidates ascend by id, which settles ties.
                order = np.lexsort((place, apart, row))
                order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
                found["id"].append(asked[row[order]])
                found["neighbour"].append(ids[place[order]])
                found["distance"].append(apart[order])
        return pa.table({c: np.concatenate(v) for c, v in found.items()})

    def search(routed: DataFrame) -> DataFrame:
        # Without a number Spark merges these small but costly rows into few tasks.
        routed, others = (df.repartition(tasks, "cell", "part") for df in (routed, held))
        return routed.groupBy("cell", "part").cogroup(others.groupBy("cell", "part")).applyInArrow(best, result)

    order = Window.partitionBy("id").orderBy("distance", "neighbour")
    first = asking.select("id", "point", "cell", F.lit(0).alias("part"), F.lit(math.inf).alias("reach"))
    inside = write_table(search(first), f"{out}/own_cell")
    reach = inside.groupBy("id").agg(F.when(F.count("*") >= k, F.max("distance")).alias("reach"))

    def reach_of(point: np.ndarray) -> float:
        """A distance within which whole cells hold k candidates besides the row itself."""
        far = np.sqrt((np.maximum(np.abs(point - low[len(dims) :]), np.abs(high[len(dims) :] - point)) ** 2).sum(axis=1))
        order = np.argsort(far)
        enough = np.searchsorted(np.cumsum(sizes[order]), k + 1)
        return far[order[enough]] if enough < len(order) else math.inf

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, cells = _points(batch.column("point"), width), batch.column("cell").to_numpy()
            limits = batch.column("reach").fill_null(math.inf).to_numpy(zero_copy_only=False).copy()
            for row in np.flatnonzero(np.isinf(limits)):
                limits[row] = reach_of(points[row])
            # A little more than the bound, against rounding.
            limits = limits * (1 + 1e-9) + slack
            for at in range(0, len(points), _BLOCK):
                row, cell = _near_cells(points[at : at + _BLOCK], limits[at : at + _BLOCK], low, high)
                row, cell, start = np.repeat(at + row, parts[cell]), np.repeat(cell, parts[cell]), np.repeat(np.cumsum(parts[cell]) - parts[cell], parts[cell])
                place = np.arange(len(row)) - start
                other = (cell != cells[row]) | (place > 0)
                taken = batch.select(["id", "point"]).take(pa.array(row[other]))
                yield pa.record_batch([*taken.columns, cell[other].astype(np.int32), place[other].astype(np.int32), limits[row[other]]], names=["id", "point", "cell", "part", "reach"])

    sent = "id long, point array<double>, cell int, part int, reach double"
    routed = asking.join(reach, "id", "left").select("id", "point", "cell", "reach").mapInArrow(route, sent)
    ranked = inside.union(search(routed)).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("id", "neighbour", "distance")
