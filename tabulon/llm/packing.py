"""Best-fit-decreasing packing of tokenised documents into sequences of one length.

Best-fit decreasing takes pieces from the longest to the shortest and puts each
into the open sequence with the least room that still holds it.  Pieces of one
length are alike to it, so it needs only how many pieces there are of each
length: at most ``capacity`` numbers, however large the corpus.  The plan made
from them places whole runs of equal pieces at a time, and every task then looks
up its own pieces by length and rank.  The result is the packing that one pass
over all pieces would give, with no sequence left half-filled between tasks.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.pieces import byte_bpe_encoder, default_tokenizer
from tabulon.llm.tables import keep, keyed_texts, read_columns

SEQUENCE_LENGTH = 1024
END_ID = 2


class CapacityTree:
    """Segment tree over remaining capacities 0..n that tells which are in use."""

    def __init__(self, n: int):
        self.leaves = 1 << n.bit_length()
        self.used = [0] * (2 * self.leaves)

    def add(self, capacity: int, by: int) -> None:
        at = capacity + self.leaves
        while at:
            self.used[at] += by
            at >>= 1

    def tightest(self, least: int) -> int | None:
        """The smallest capacity in use that is at least ``least``, in logarithmic time."""
        at = least + self.leaves
        if self.used[at]:
            return least
        while at > 1 and (at & 1 or not self.used[at + 1]):
            at >>= 1
        if at <= 1:
            return None
        at += 1
        while at < self.leaves:
            at = 2 * at + (not self.used[2 * at])
        return at - self.leaves


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit-decreasing placement of ``counts[length]`` pieces of each length.

    Returns rows (length, first rank, first sequence, pieces per sequence, first
    offset), by length and rank: the pieces of that length from that rank on go
    to consecutive sequences, so many to each, starting at that offset.
    """
    tree, bins, opened, rows = CapacityTree(capacity), {r: [] for r in range(capacity + 1)}, 0, []

    def put(room: int, first: int, n: int) -> None:
        if n and room:
            bins[room].append((first, n))
            tree.add(room, 1)

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                first, n = bins[room].pop()
                tree.add(room, -1)
            # A sequence that has just taken a piece has the least room of all, so it takes all that it holds.
            each = room // length
            full = min(n, left // each)
            rest = (left - full * each) if full < n else 0
            rows.append((length, rank, first, each, capacity - room))
            put(room - each * length, first, full)
            if rest:
                put(room - rest * length, first + full, 1)
            put(room, first + full + (rest > 0), n - full - (rest > 0))
            rank, left = rank + full * each + rest, left - full * each - rest
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool) -> DataFrame:
    """The pieces of every document of ``docs`` (doc_id, text), each at most ``capacity`` ids long.

    ``task`` and ``place`` number the pieces of one length within the task that made them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, coder, seen = TaskContext.get().partitionId(), byte_bpe_encoder(tokenizer_path), Counter()
        end = np.array([end_id], "<u4").tobytes()
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place", *["ids"] * with_ids]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * with_ids]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = coder(text.as_py()) + end
                n = len(ids) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    part = ids[4 * a : 4 * b]
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(part), task, seen[b - a], *[part] * with_ids))
                    seen[b - a] += 1
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, place long"
    return keyed_texts(docs).mapInArrow(cut, schema + ", ids binary" * with_ids)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, capacity: int = SEQUENCE_LENGTH, with_ids: bool = True
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Every document gets ``end_id`` appended (a null text counts as empty and is
    one id long).  Only a document longer than ``capacity`` is cut, and then its
    first piece is the shorter one.  Returns one row per piece: doc_id, piece,
    start, length, ids_crc32, ids (little-endian unsigned 32-bit, unless
    ``with_ids`` is off), sequence_id and offset.  Rows that repeat are packed
    as often as they occur.
    """
    pieces = keep(token_pieces(docs, tokenizer_path, end_id, capacity, with_ids), "token_pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # At most one row for each length up to the capacity.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_packing(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        keys = (rows[:, 0] << 48) | rows[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = rows[np.searchsorted(keys, (length << 48) | rank, side="right") - 1]
            nth, within = np.divmod(rank - row[:, 1], row[:, 3])
            kept = batch.drop_columns(["rank"])
            yield kept.append_column("sequence_id", pa.array(row[:, 2] + nth)).append_column("offset", pa.array(row[:, 4] + within * length))

    ranked = pieces.join(ranks, ["task", "length"]).withColumn("rank", F.col("place") + F.col("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return ranked.select(*columns, "rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where best-fit packing puts each piece of every document, with a checksum of its ids."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return pack_documents(docs, tokenizer_path or default_tokenizer("byte_bpe_50k.json"), with_ids=False)
