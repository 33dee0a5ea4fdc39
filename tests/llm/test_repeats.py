"""Repeated byte strings and passages against a count of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tabulon.llm import shared_windows
from tabulon.llm.lempel_ziv_dedup import _words_of, remove_repeats, repeat_digests
from tabulon.llm.suffix_dedup import repeated_bytes, suffix_order
from tests.llm.rows import ODD_TEXTS, documents


def brute_force(rows: list, least: int) -> list[list[bool]]:
    """For each row of symbols, which lie in a window that starts anywhere else too."""
    seen = Counter(tuple(r[i : i + least]) for r in rows for i in range(len(r) - least + 1))
    out = []
    for r in rows:
        gone = [False] * len(r)
        for i in range(len(r) - least + 1):
            if seen[tuple(r[i : i + least])] > 1:
                gone[i : i + least] = [True] * least
        out.append(gone)
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with shared passages at all places, near copies, exact copies and periodic runs."""
    rng = random.Random(5)
    words = [f"w{rng.randrange(400)}" for _ in range(3000)]
    out = list(ODD_TEXTS)
    for _ in range(160):
        own = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 120))]
        for _ in range(rng.randrange(3)):
            at, start = rng.randrange(len(own)), rng.choice([7, 7, 500, 501, rng.randrange(2900)])
            own[at:at] = words[start : start + rng.choice([11, 12, 13, 20, 40, 80])]
        out.append(rng.choice([" ", "\n", "  "]).join(own))
    base = out[-1].split()
    for i in range(0, len(base), 9):
        out.append(" ".join([*base[:i], "changed", *base[i + 1 :]]))
    return out + out[-3:] + ["on and " * 40, "é" * 130, ""]


def test_suffix_order_equals_sorting():
    rng = random.Random(2)
    for _ in range(400):
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 60))] + [0]
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize(("least", "kinds"), [(64, 5000), (200, 5000), (64, 3)])
def test_bytes_equal_brute_force(spark, texts, least, kinds, monkeypatch):
    monkeypatch.setattr(shared_windows, "BLOCK_KINDS", kinds)
    got = {r["doc_id"]: r for r in repeated_bytes(documents(spark, texts), least).collect()}
    data = [(t or "").encode() for t in texts]
    for doc_id, (text, gone) in enumerate(zip(data, brute_force(data, least), strict=True), 1):
        row = got.pop(doc_id)
        assert row["kept"] == bytes(b for b, g in zip(text, gone, strict=True) if not g), doc_id
        spans = [m.span() for m in re.finditer("1+", "".join("01"[g] for g in gone))]
        assert (row["n_bytes"], list(zip(row["starts"], row["ends"], strict=True))) == (len(text), spans)
    assert not got


@pytest.mark.parametrize(("least", "kinds"), [(12, 5000), (35, 5000), (12, 3)])
def test_words_equal_brute_force(spark, texts, least, kinds, monkeypatch):
    monkeypatch.setattr(shared_windows, "BLOCK_KINDS", kinds)
    table = documents(spark, texts)
    got = {r["doc_id"]: r for r in repeat_digests(table, least).collect()}
    cleaned = {r["doc_id"]: r for r in remove_repeats(table, least).collect()} if kinds > 3 else None
    words = [(t or "").encode().split() for t in texts]
    for doc_id, (text, gone) in enumerate(zip(words, brute_force(words, least), strict=True), 1):
        row, kept = got.pop(doc_id), [w for w, g in zip(text, gone, strict=True) if not g]
        assert (row["n_words"], row["n_removed"]) == (len(text), sum(gone)), doc_id
        assert row["kept_sha256"] == hashlib.sha256(b" ".join(kept)).hexdigest()
        if cleaned:
            row, text = cleaned[doc_id], texts[doc_id - 1]
            assert row["text"] == text if text is None or not any(gone) else row["text"].encode().split() == kept
            assert (row["ids"], row["start"]) == ("x", doc_id - 1)
    assert not got


@pytest.mark.parametrize("kinds", [5000, 3])
def test_only_what_the_matcher_finds_is_a_repeat(spark, texts, kinds, monkeypatch):
    monkeypatch.setattr(shared_windows, "BLOCK_KINDS", kinds)
    shape, table = shared_windows.Windows(12, 3, 2), documents(spark, [t or "" for t in texts])

    def nothing(cores, sides, left, right):
        return np.zeros((len(cores), shape.group), bool)

    assert shared_windows.find_repeats(table, shape, _words_of, np.uint32, nothing).where("repeats IS NOT NULL").count() == 0


def test_segments_find_the_same_groups(texts, monkeypatch):
    shape, everything = shared_windows.Windows(64, 16, 16), np.full(shared_windows.MAP_BITS // 64, -1, np.int64).view(np.uint64)
    symbols = np.frombuffer(" ".join(t or "" for t in texts).encode(), np.uint8)
    whole = shared_windows.window_groups(symbols, shape, everything)
    monkeypatch.setattr(shared_windows, "_SEGMENT", 700)
    for one, other in zip(whole, shared_windows.window_groups(symbols, shape, everything), strict=True):
        assert np.array_equal(one, other)


def test_no_documents(spark):
    empty = documents(spark).limit(0)
    assert repeated_bytes(empty).count() == repeat_digests(empty).count() == remove_repeats(empty).count() == 0
