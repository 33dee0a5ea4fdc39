"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tabulon.llm import near_duplicates
from tabulon.llm.components import components
from tabulon.llm.near_duplicates import WeightedSampler, keep_one_per_class, near_duplicate_classes, shingle_weights, similarity, word_rarity
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: groups of copies with a few changed words, exact copies, and texts that share half their words."""
    rng, out = random.Random(4), list(ODD_TEXTS)
    word = lambda: f"w{rng.randrange(2000)}"
    for size in (1, 1, 1, 2, 3, 40):
        for _ in range(6 if size < 40 else 1):
            base = [word() for _ in range(rng.randrange(60, 300))]
            for _ in range(size):
                copy = list(base)
                for _ in range(len(base) // 70):
                    copy[rng.randrange(len(copy))] = word()
                out.append(" ".join(copy))
            out.append(" ".join(base[: len(base) // 2] + [word() for _ in base]))
    return out + out[-4:]


def plain_classes(texts, rarity, least=0.8):
    """Class of each text by union of all pairs that are equal or alike enough."""
    weights, parent = [shingle_weights(t or "", rarity) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, one in enumerate(weights):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or len(one[0]) and len(weights[j][0]) and similarity(one, weights[j]) >= least:
                parent[root(i)] = root(j)
    groups: dict[int, list[int]] = {}
    for i in range(len(texts)):
        groups.setdefault(root(i), []).append(i + 1)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


@pytest.mark.parametrize("block", [2000, 7])
def test_classes_equal_all_pairs(spark, texts, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "SHARED", 2)
    table = documents(spark, texts)
    rarity = word_rarity(table.selectExpr("coalesce(text, '') AS text"))
    got = {r["doc_id"]: (r["class_id"], r["n_docs"]) for r in near_duplicate_classes(table).collect()}
    assert got == plain_classes(texts, rarity)


def test_one_link_joins_families_of_different_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    monkeypatch.setattr(near_duplicates, "SHARED", 4)
    # Made-up texts: two families whose first words differ, and between them two texts that only link one to the other.
    texts = []
    for group in range(8):
        for i, changed in enumerate([0] * 12 + [10, 20] + [31] * 12):
            texts.append(" ".join([f"{'new' if at < changed else 'old'}{group}x{at}" for at in range(180)] + [f"own{group}x{i}"]))
    table = documents(spark, texts)
    expected = plain_classes(texts, word_rarity(table.select("text")))
    assert set(expected.values()) == {(26 * group + 1, 26) for group in range(8)}
    assert {r["doc_id"]: (r["class_id"], r["n_docs"]) for r in near_duplicate_classes(table).collect()} == expected


def test_one_row_per_class_stays(spark, texts):
    table = documents(spark, texts)
    classes = {r["class_id"] for r in near_duplicate_classes(table).collect()}
    kept = keep_one_per_class(table.union(table.limit(20)))
    assert kept.columns == table.columns and Counter(r["doc_id"] for r in kept.collect()) == Counter(classes)
    assert keep_one_per_class(table.limit(0)).count() == near_duplicate_classes(table.limit(0)).count() == 0


def test_signatures_agree_as_often_as_weights_overlap():
    rng, sampler = np.random.default_rng(1), WeightedSampler()
    agree, expected = [], []
    for _ in range(300):
        shingles = np.sort(rng.integers(0, 1 << 64, 300, dtype=np.uint64))
        one, other = rng.gamma(2, 3, 300), rng.gamma(2, 3, 300)
        cut = rng.integers(0, 150)
        a, b = (shingles[cut:], one[cut:]), (shingles[: 300 - cut], np.where(rng.random(300) < 0.7, one, other)[: 300 - cut])
        expected.append(similarity(a, b))
        agree.append((sampler(*a) == sampler(*b)).mean())
    assert abs(np.mean(agree) - np.mean(expected)) < 0.02 and np.corrcoef(agree, expected)[0, 1] > 0.8


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 201), (201, 200)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100, 200: 200, 201: 200}
