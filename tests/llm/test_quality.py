"""Quality counts against plain loops, and the verdict against labelled documents."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from tabulon.llm.quality import document_quality, judge_quality, keep_good
from tests.llm.rows import ODD_TEXTS, documents

#: Made up for the test: repeated lines and windows, symbols.
TEXTS = [*ODD_TEXTS, "a b\na b\n\n\nc\na b", "one two three four five six seven eight nine " * 4, "#*$%&|<> ## x y", "w " * 7, "w " * 9]


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, lines, repeated = Counter(windows), text.split("\n"), 0
    for i, line in enumerate(lines):
        repeated += bool(line.strip(" \t\n\v\f\r")) and line in lines[:i]
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


def test_counts_equal_plain_loops(spark, tiny_dir):
    texts = TEXTS + [r[0] for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("text").collect()]
    labels = spark.createDataFrame([(3, 1), (None, 1), (4, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in judge_quality(documents(spark, texts), labels).collect()}
    for doc_id, text in enumerate(texts, 1):
        row, counts = got.pop(doc_id), plain_counts(text)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == counts, text
        assert row["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row["kept"] and row["base_failed"])
    assert not got


def plain_scores(texts: list, trusted: set[int]) -> list[float]:
    """Mean log ratio of each text's hashed four-byte runs between the texts numbered in ``trusted`` and all of them."""
    def buckets(text):
        data = (text or "").encode()
        return [int.from_bytes(data[i : i + 4], "big") * 0x9E3779B97F4A7C15 % 2**64 >> 48 for i in range(len(data) - 3)]

    runs = [buckets(t) for t in texts]
    raw, good = Counter(b for r in runs for b in r), Counter(b for i, r in enumerate(runs, 1) if i in trusted for b in r)
    n, total, of_good = 1 << 16, sum(raw.values()), sum(good.values())

    def ratio(bucket):
        # One trusted run per bucket is added, dealt as in all texts.
        share = (raw[bucket] + 1) / (total + n)
        return math.log((good[bucket] + n * share) / (of_good + n) / share)

    return [sum(map(ratio, r)) / max(1, len(r)) for r in runs]


def test_scores_equal_plain_loops(spark, tiny_dir):
    texts = TEXTS + [r[0] for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").orderBy("doc_id").select("text").collect()]
    trusted = set(range(25, len(texts), 3))
    labels = spark.createDataFrame([(i, int(i in trusted)) for i in range(1, len(texts) + 1)] + [(30, None), (None, 1)], "doc_id long, quality int")
    threshold = -0.05
    got = {r["doc_id"]: r for r in judge_quality(documents(spark, texts), labels, threshold).collect()}
    verdicts = set()
    for doc_id, score in enumerate(plain_scores(texts, trusted), 1):
        row = got[doc_id]
        assert row["score"] == pytest.approx(score, abs=1e-5)
        if abs(score - threshold) > 1e-5:
            assert row["kept"] == (not row["base_failed"] and score > threshold)
            verdicts.add((row["base_failed"], row["kept"]))
    assert verdicts == {(True, False), (False, False), (False, True)}


def test_verdicts_agree_with_held_out_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").select("doc_id", "quality")
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    # Half of the labels tell which text is trusted, the other half are for the test.
    judged = judge_quality(docs, labels.where("xxhash64(doc_id) % 2 = 0")).where("NOT base_failed").join(labels.where("xxhash64(doc_id) % 2 != 0"), "doc_id")
    rows = judged.select("quality", "kept").collect()
    good, poor = [r["kept"] for r in rows if r["quality"]], [r["kept"] for r in rows if not r["quality"]]
    assert all(good) and sum(poor) <= 0.2 * len(poor)


def test_filter_keeps_the_judged_rows_and_all_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = keep_good(docs, spark.read.parquet(f"{small_dir}/labels.parquet"))
    assert kept.schema == docs.schema
    assert {r[0] for r in kept.select("doc_id").collect()} == {r[0] for r in document_quality(spark, small_dir).where("kept").select("doc_id").collect()}


def test_no_documents_and_no_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_quality(documents(spark).limit(0), labels).count() == 0
    assert judge_quality(documents(spark), labels).where("score != 0").count() == 0
