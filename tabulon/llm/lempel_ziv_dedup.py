"""Removing passages that occur elsewhere, found by a relative Lempel-Ziv parse.

Passages that share a core form reference blocks.  Each block is indexed (its
suffixes in order), and every passage is factored against the rest of its block:
the longest match from a place on is a factor, and the next factor starts after
it.  A factor as long as a window makes its words a repeated span; windows that
cross the border between two factors are looked up one by one.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tabulon.llm.shared_windows import Windows, covered, find_repeats, valid_windows, windows_in_rows
from tabulon.llm.tables import column, keyed_texts, read_columns

#: Consecutive words of a repeated passage at least.
REPEAT_WORDS = 35
#: A word and the white space after it.
_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_SYMBOL = 8


class ReferenceBlock:
    """Passages indexed by their suffixes, to find the longest match of any passage in the others."""

    def __init__(self, passages: list[bytes], starts: int):
        # Whole symbols in a byte string compare as the symbols do, one after the other.
        self.suffixes = sorted((p[_SYMBOL * i :], n) for n, p in enumerate(passages) for i in range(starts))

    def longest(self, passage: bytes, own: int) -> int:
        """Symbols of the longest start of ``passage`` that another passage than ``own`` holds."""
        at = bisect_left(self.suffixes, (passage, own))
        best = 0
        for step in (-1, 1):
            i = at if step > 0 else at - 1
            while 0 <= i < len(self.suffixes) and self.suffixes[i][1] == own:
                i += step
            if 0 <= i < len(self.suffixes):
                best = max(best, _common(passage, self.suffixes[i][0]))
        return best


def _common(a: bytes, b: bytes) -> int:
    """Symbols that two byte strings have in common at their start."""
    low, high = 0, min(len(a), len(b)) // _SYMBOL
    while low < high:
        middle = (low + high + 1) // 2
        if a[_SYMBOL * low : _SYMBOL * middle] == b[_SYMBOL * low : _SYMBOL * middle]:
            low = middle
        else:
            high = middle - 1
    return low


def lempel_ziv_matches(cores: np.ndarray, sides: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which windows of each row equal a window of another row, by factoring each row against the others of its core."""
    rows, group = windows_in_rows(cores, sides), sides.shape[1] // 2 + 1
    found, valid = np.zeros((len(rows), group), bool), valid_windows(left, right, group)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(cores)) + 1, [len(cores)]])
    for first, end in zip(cuts, cuts[1:], strict=False):
        passages = [r.tobytes() for r in rows[first:end]]
        block = ReferenceBlock(passages, group)
        for own, passage in enumerate(passages):
            at = 0
            while at < group:
                length = block.longest(passage[_SYMBOL * at :], own)
                # A long factor settles the windows within it; those that reach over its end are looked up in turn.
                inside = max(0, length - group + 1)
                found[first + own, at : at + inside] = True
                at += inside or 1
    return found & valid


def _words_of(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _shape(least: int) -> Windows:
    return Windows(least, max(1, least // 4), max(2, least // 5))


def find_repeated_words(docs: DataFrame, least: int = REPEAT_WORDS) -> DataFrame:
    """``docs`` (with a non-null ``text``) and ``repeats``, the windows of ``least`` words that also start anywhere else."""
    if least < 5:
        raise ValueError("passages of under 5 words repeat everywhere")
    return find_repeats(docs, _shape(least), _words_of, np.uint32, lempel_ziv_matches)


def remove_repeats(docs: DataFrame, least: int = REPEAT_WORDS, text_col: str = "text") -> DataFrame:
    """``docs`` with the words of repeated passages cut out of ``text_col``; the white space after other words stays.

    A passage is ``least`` consecutive words that also start anywhere else, in
    the same document too, so no copy of it is left.  All columns and rows are
    kept, a null text stays null.
    """
    shape = _shape(least)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, repeats in zip(batch.column("text"), batch.column("repeats"), strict=True):
                value = text.as_py()
                if repeats.is_valid:
                    words = _WORD.findall(value.encode())
                    gone = covered(repeats, len(words), shape)
                    value = b"".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g).decode()
                texts.append(value)
            yield pa.record_batch([batch.column("row"), batch.column("no_text"), pa.array(texts, pa.string())], names=["row", "no_text", "text"])

    row, no_text = F.struct(*[column(c) for c in docs.columns if c != text_col]), F.col(text_col).isNull()
    packed = docs.select(row.alias("row"), no_text.alias("no_text"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = find_repeated_words(packed, least)
    cleaned = found.mapInArrow(cut, packed.schema)
    value = F.when(~F.col("no_text"), F.col("text"))
    return cleaned.select(*[value.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])


def repeat_digests(docs: DataFrame, least: int = REPEAT_WORDS) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): n_words, n_removed and a digest of the kept words, joined by one space.

    A null text has no words; copies and repeated rows repeat each other.
    """
    shape = _shape(least)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, repeats in zip(batch.column("text"), batch.column("repeats"), strict=True):
                words, kept = text.as_py().encode().split(), None
                if repeats.is_valid:
                    kept = [w for w, g in zip(words, covered(repeats, len(words), shape).tolist(), strict=True) if not g]
                kept = words if kept is None else kept
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            n, removed, digests = zip(*rows, strict=True) if rows else [[]] * 3
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(n, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string()),
            })

    return find_repeated_words(keyed_texts(docs), least).mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words found elsewhere, and a digest of the others."""
    return repeat_digests(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
