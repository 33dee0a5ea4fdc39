"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tabulon.llm.lexical_search import Scores, best_documents, build_index, search, write_index
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words(text: str | None) -> list[str]:
    return [w.translate(SMALL) for w in WORD.findall(text or "")]


def plain_search(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], k: int = 20) -> list[tuple]:
    counted = [(i, c, sum(c.values())) for i, t in docs if (c := Counter(words(t)))]
    n_docs, n_terms, df = len(counted), sum(n for _, _, n in counted), Counter(t for _, c, _ in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, count, n in counted:
            m = 100 - 25 + 25 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * count[t] // (1000 * count[t] + 12 * m)) for t in words(text) if t in count)
            scores += [(-score, doc)] if score else []
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def found(result) -> list[tuple]:
    return sorted(tuple(r) for r in result.collect())


def test_same_ranking_as_plain_scoring(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").repartition(5)
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    want = plain_search([(r["doc_id"], r["text"]) for r in docs.collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert found(search(build_index(docs), items)) == want


def test_odd_rows_ties_and_query_blocks(spark):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(["Aa", "b", "c9", "é", "dd", "E"], k=rng.randint(1, 9))) for _ in range(300)), "rare Élan b " * 50_000]
    docs = documents(spark, texts)
    items = [(1, "aa, B; c9!"), (2, None), (3, ""), (4, "unheard"), (5, "é é dd ÉLAN"), (6, "e"), (7, "two sentence comma café 数据"), (9, "rare " * 40)]
    table = spark.createDataFrame([*items, (6, "e"), (None, "b")], "item_id long, text string").selectExpr("*", "1 term", "2 score")
    for size in (3, 100):
        assert found(search(build_index(docs), table, k=7, query_block=size)) == plain_search(list(enumerate(texts, 1)), items, 7)


def test_empty_tables_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a"), (3, "a"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [r[:3] for r in found(search(build_index(docs), items))] == [(1, 1, 3), (1, 2, 3)]
    assert search(build_index(docs.limit(0)), items).count() == 0
    assert search(build_index(docs), items.limit(0)).count() == 0


def test_skipping_keeps_the_best():
    """Whatever is summed first and however few candidates are taken at a time."""
    rng = np.random.default_rng(1)
    for _ in range(300):
        n, k = int(rng.integers(1, 200)), int(rng.integers(1, 12))
        table = rng.integers(0, 6, (int(rng.integers(1, 8)), n)) * (rng.random((1, n)) < rng.random())
        lists = [Scores.of(np.flatnonzero(row), row[row > 0], k) for row in table if row.any()]
        totals = table.sum(axis=0)
        order = np.lexsort((np.arange(n), -totals))
        want = order[totals[order] > 0][:k]
        places, scores = best_documents(lists, k, int(rng.integers(0, n)), int(rng.integers(1, 9)))
        assert places.tolist() == want.tolist() and scores.tolist() == totals[want].tolist()


def test_written_index_has_one_row_per_file(spark):
    docs = spark.range(25_000).selectExpr("id AS doc_id", "concat('word ', id) AS text").coalesce(1)
    files = [r["count"] for r in write_index(docs).groupBy(F.input_file_name()).count().collect()]
    assert len(files) > 1 and set(files) == {1}
