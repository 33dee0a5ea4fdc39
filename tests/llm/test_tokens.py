"""Token files and packing against the tokenizer library and plain Python versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabulon.llm.packing import CapacityTree, pack_documents, plan_packing
from tabulon.llm.pieces import default_tokenizer
from tabulon.llm.token_files import TokenFile, read_token_index, write_token_files
from tests.llm.rows import ODD_TEXTS, crc32, documents

PATH = default_tokenizer("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def table_texts(spark, tiny_dir):
    rows = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("text").collect()
    return ODD_TEXTS + [r[0] for r in rows]


def test_token_files_round_trip(spark, encode, table_texts, tmp_path):
    files = write_token_files(documents(spark, table_texts), PATH, 0, f"file://{tmp_path}/tokens", length=64)
    got = {r["doc_id"]: r for r in read_token_index(files).collect()}
    start = 0
    for doc_id, text in enumerate(table_texts, 1):
        ids = [*encode(text), 0]
        row = got.pop(doc_id)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), crc32(ids))
        start += len(ids)
    assert not got
    read = []
    for row in files.orderBy("part").collect():
        tokens = TokenFile(f"{row['path']}.arrow")
        for i in range(len(tokens)):
            ids, mask = tokens[i]
            # A view: its ids lie in the file's memory map, not in memory of their own.
            assert len(ids) == len(mask) == 64 and not ids.to_numpy().flags.owndata
            read.extend(ids.filter(mask).to_pylist())
    assert len(read) == start and read[-1] == 0


def test_token_files_of_an_empty_table(spark, tmp_path):
    files = write_token_files(documents(spark).limit(0), PATH, 0, f"file://{tmp_path}/tokens")
    assert read_token_index(files).count() == 0


def best_fit_decreasing(lengths, capacity):
    """Number of sequences when each piece, longest first, goes to the fullest one that holds it."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - n)
    return len(rooms), sorted(rooms)


@pytest.mark.parametrize("seed", range(8))
def test_plan_equals_piecewise_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 32, 100])
    lengths = [min(capacity, int(rng.paretovariate(0.8))) for _ in range(400)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    rows, fill = plan_packing(counts, capacity), {}
    for length, n in counts.items():
        mine = rows[rows[:, 0] == length]
        for rank in range(n):
            _, first, sequence, each, offset = mine[np.searchsorted(mine[:, 1], rank, side="right") - 1]
            nth, within = divmod(rank - first, each)
            fill.setdefault(sequence + nth, []).append((offset + within * length, length))
    for places in fill.values():
        places.sort()
        assert [a for a, _ in places] == list(np.cumsum([0, *[n for _, n in places]])[:-1])
    rooms = sorted(capacity - sum(n for _, n in p) for p in fill.values())
    assert (len(fill), rooms) == best_fit_decreasing(lengths, capacity)


def test_capacity_tree_finds_the_tightest():
    tree, used = CapacityTree(50), set()
    rng = random.Random(1)
    for _ in range(500):
        c = rng.randrange(51)
        tree.add(c, -1 if c in used else 1)
        used ^= {c}
        least = rng.randrange(51)
        assert tree.tightest(least) == min((u for u in used if u >= least), default=None)


def test_packed_pieces_hold_every_token_once(spark, encode, table_texts):
    rows = pack_documents(documents(spark, table_texts), PATH, capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert crc32(np.frombuffer(r["ids"], "<u4")) == r["ids_crc32"]
    for doc_id, text in enumerate(table_texts, 1):
        ids, parts = [*encode(text), 2], sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["ids"] for r in parts), "<u4").tolist() == ids
        assert [r["start"] for r in parts] == list(np.cumsum([0, *[r["length"] for r in parts]])[:-1])
        assert all(r["length"] == 256 for r in parts[1:])
    for places in by_sequence.values():
        places.sort()
        assert [a for a, _ in places] == list(np.cumsum([0, *[n for _, n in places]])[:-1])
        assert sum(n for _, n in places) <= 256
    assert len(by_sequence) == best_fit_decreasing([r["length"] for r in rows], 256)[0]


def test_packing_an_empty_table(spark):
    assert pack_documents(documents(spark).limit(0), PATH).count() == 0
