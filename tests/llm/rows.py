"""Small document tables for the tests, with the odd rows that real tables hold."""

from __future__ import annotations

import zlib

import numpy as np

#: Made up for the tests: empty, blank, repeated, accented and oddly spaced texts.
ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "tab\t and\n newline \n", "One plain sentence, with a comma.", "One plain sentence, with a comma.",
    "naïve café — 数据 🙂", "a b  c", "line one\nline two\r\nline three", "\x00\x1c odd \x1f control", "don't  can't  we'll", "x" * 3000,
    "lorem ipsum dolor " * 900, "<s> <|endoftext|> </s>",
]


def documents(spark, texts=ODD_TEXTS, first_id=1):
    """One row per text, dealt over a few partitions, beside columns whose names operators use themselves."""
    rows = [(first_id + i, t, i, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, start long, ids string, n double").repartition(3)


def crc32(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())
