"""Removing repeated byte strings, found by a suffix array that is built in linear time.

The suffix order comes from grouping alone (no renaming, no recursion).  First,
suffixes are put into groups, from the highest group down: each suffix points to
the nearest one before it that is in a lower group, and those pointed to move
up within their own group, further the more often they are pointed to.  In the
end a group holds the suffixes with the same longest Lyndon prefix.  Then, going
up the order, each placed suffix puts the ones before it in their groups' next
free places by the same pointers.

The suffix array compares passages that differ in part.  Passages that are equal as
a whole are found by counting their hashes, which is far cheaper.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabulon.llm.shared_windows import Windows, covered, find_repeats, valid_windows, windows_in_rows
from tabulon.llm.tables import keyed_texts, read_columns

#: Bytes of a repeated string at least.
REPEAT_BYTES = 200


def suffix_order(text: list[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in ascending order; its last symbol must be smaller than all others."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    group, size, place, pointer = [0] * n, [0] * n, [0] * n, [-1] * n
    for at, i in enumerate(order):
        place[i] = at
        group[i] = group[order[at - 1]] if at and text[order[at - 1]] == text[i] else at
        size[group[i]] += 1
    end = n
    while end:
        first = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[first:end]):
            j = i - 1
            while j >= 0 and group[j] >= first:
                j = pointer[j]
            pointer[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        end = first
        by_count: dict[int, list[int]] = {}
        for j, count in pointed.items():
            by_count.setdefault(count, []).append(j)
        for count in sorted(by_count, reverse=True):
            moved = by_count[count]
            for j in moved:
                size[group[j]] -= 1
                to, at = group[j] + size[group[j]], place[j]
                other = order[to]
                order[to], order[at], place[j], place[other] = j, other, to, at
            for j, new in [(j, group[j] + size[group[j]]) for j in moved]:
                group[j] = new
                size[new] += 1
    out, free, placed = [n - 1] * n, list(range(n)), [False] * n
    placed[n - 1] = True
    for at in range(n):
        j = out[at] - 1
        while j >= 0 and not placed[j]:
            out[free[group[j]]] = j
            free[group[j]] += 1
            placed[j] = True
            j = pointer[j]
    return out


def suffix_array_matches(cores: np.ndarray, sides: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which windows of each row equal a window of another row: equal ones are neighbours in the suffix order."""
    rows = windows_in_rows(cores, sides)
    n, group = len(rows), sides.shape[1] // 2 + 1
    width = rows.shape[1] + 1
    # Cores and side symbols get numbers of their own; 0 ends the text and 1 parts the rows.
    text = np.ones((n, width), np.int64)
    text[:, group - 1] = 2 + np.unique(cores, return_inverse=True)[1]
    symbols = np.unique(sides, return_inverse=True)[1].reshape(n, -1) + text[:, group - 1].max() + 1
    text[:, : group - 1], text[:, group : width - 1] = symbols[:, : group - 1], symbols[:, group - 1 :]
    text = np.append(text.ravel(), 0)
    order = np.array(suffix_order(text.tolist()))[1:]
    row, at = np.divmod(order, width)
    real = at < group
    real[real] = valid_windows(left, right, group)[row[real], at[real]]
    row, at, order = row[real], at[real], order[real]
    found = np.zeros((n, group), bool)
    same = np.ones(max(0, len(order) - 1), bool)
    for i in range(group):
        same &= text[order[1:] + i] == text[order[:-1] + i]
    for side in (slice(1, None), slice(None, -1)):
        found[row[side][same], at[side][same]] = True
    return found


def _shape(least: int) -> Windows:
    return Windows(least, least // 4, min(32, least // 4))


def _bytes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def repeated_bytes(docs: DataFrame, least: int = REPEAT_BYTES) -> DataFrame:
    """Spans of every document of ``docs`` (doc_id, text) that strings of ``least`` bytes repeated anywhere cover.

    Returns doc_id, n_bytes, starts and ends (of the maximal spans to remove) and
    kept (the other bytes, joined; a cut may fall within a character).  A string
    counts if it also starts anywhere else, in the same document too; a null text
    counts as empty, and copies and repeated rows repeat each other.
    """
    if least < 8:
        raise ValueError("strings of under 8 bytes repeat everywhere")
    shape = _shape(least)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, repeats in zip(batch.column("text"), batch.column("repeats"), strict=True):
                data = _bytes_of(text.as_py())
                gone = covered(repeats, len(data), shape)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                rows.append((len(data), edges[::2], edges[1::2], data[~gone].tobytes()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            made = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), *made], names=["doc_id", "n_bytes", "starts", "ends", "kept"])

    found = find_repeats(keyed_texts(docs), shape, _bytes_of, np.uint8, suffix_array_matches, count_copies=True)
    return found.mapInArrow(cut, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 200 bytes, and a digest of what is left."""
    return repeated_bytes(read_columns(spark, tables_dir, "documents", "doc_id", "text")).selectExpr(
        "doc_id", "n_bytes", "n_bytes - octet_length(kept) AS n_removed", "CAST(size(starts) AS LONG) AS n_spans", "sha2(kept, 256) AS kept_sha256"
    )
