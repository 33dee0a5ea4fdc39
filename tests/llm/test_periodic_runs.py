"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np

from tabulon.llm.periodic_runs import collapse_runs, find_runs, run_summary
from tests.llm.rows import ODD_TEXTS, documents


def plain_runs(words: list, least_words: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every maximal run."""
    n, found = len(words), {}
    for period in range(1, n // least_periods + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_periods * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


def repetitive(rng: random.Random) -> list[int]:
    words: list[int] = []
    while len(words) < rng.randint(0, 120):
        part = [rng.randint(0, 2) for _ in range(rng.randint(1, 9))]
        words += (part * rng.randint(1, 7))[: rng.randint(1, 60)]
    return words


def test_runs_of_many_small_texts():
    rng = random.Random(1)
    for _ in range(60):
        texts = [repetitive(rng) for _ in range(20)]
        joined = np.array([w for text in texts for w in [*text, -1]], np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
        starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
        found = [[] for _ in texts]
        for start, end, period in find_runs(joined, owner).tolist():
            found[owner[start]].append((start - int(starts[owner[start]]), end - start, period))
        assert found == [plain_runs(text) for text in texts]


def test_collapsed_texts_and_odd_rows(spark):
    rng = random.Random(2)
    # Made-up repeats, among them one long text and words that differ in a capital only.
    texts = [*ODD_TEXTS, "ha " * 7 + "Ha ha", " ".join("abcab"[w] for w in repetitive(rng)), "one two three\n" * 40_000, "x y x y x y x"]
    got = {r["doc_id"]: r for r in collapse_runs(documents(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        words = (text or "").encode().split()
        runs = [(0, 120_000, 3)] if len(words) == 120_000 else plain_runs(words) if len(words) < 3000 else None
        if runs is not None:
            assert [tuple(r) for r in got[i]["runs"]] == runs
            assert got[i]["text"].encode().split() == plain_collapse(words, runs)
    assert collapse_runs(documents(spark, ["a"]).limit(0)).count() == 0


def test_summary_picks_the_run_with_the_most_periods(spark):
    rows = run_summary(collapse_runs(documents(spark, ["a a a a a a b c b c b c b c b c b c d", "plain text", "p q p q p q p q r s r s r s r s"]))).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [(2, 0, 6, 1, 6000), (0, None, None, None, None), (2, 0, 8, 2, 4000)]


def test_repeated_rows_and_null_ids_stay(spark):
    docs = spark.createDataFrame([(1, "a a a a a a a"), (1, "a a a a a a a"), (None, "b"), (2, None)], "doc_id long, text string")
    got = sorted((str(r["doc_id"]), r["text"]) for r in collapse_runs(docs).collect())
    assert got == [("1", "a"), ("1", "a"), ("2", ""), ("None", "b")]
