"""Periodic runs: stretches of words that repeat one short sequence over and over.

A dictionary of basic factors names every factor whose length is a power of two:
two factors of one length have the same name if they are equal, and the names of
one length, taken in pairs, give those of twice that length.  In a run of period
q, some factor of length f, with q/2 <= f < q, occurs once per period (for q = 1
the single word).  Its next occurrences then follow at distances of q, so for
each length three occurrences in arithmetic progression, at a step of at most
twice that length, propose a period.  A proposal that holds for three whole
periods is extended in both directions, and each run is reported once.

Factors that occur once in a text are dropped before the next length, so only
texts with long repeats reach long factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.tables import keyed_texts
from tabulon.llm.words import Vocabulary, text_chunks

LEAST_WORDS, LEAST_PERIODS = 6, 4

RUNS_SCHEMA = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _repeated(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, names) of the keys that occur twice or more, by name and then place; ``places`` must ascend."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    name = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]])) if len(keys) else ranked
    again = np.bincount(name)[name] > 1 if len(keys) else np.zeros(0, bool)
    return places[order][again], name[again]


def _cubes(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of stretches of three whole periods, at least one in every run of four periods or more."""
    n, length, found = len(words), 1, [np.zeros((2, 0), np.int64)]
    width = int(words.max(initial=0)) + 1
    places, names = _repeated(owner * width + words, np.arange(n))
    while len(places):
        name = np.full(n, -1, np.int64)
        name[places] = names
        step = np.where(names[1:] == names[:-1], np.diff(places), 0)
        # Three occurrences of one factor in arithmetic progression.
        first = np.flatnonzero((step[:-1] == step[1:]) & (step[:-1] > (length if length > 1 else 0)) & (step[:-1] <= 2 * length))
        at, period = places[first], step[first]
        inside = at + 3 * period <= n
        at, period = at[inside], period[inside]
        # The factor that ends with the period must recur too; together the two cover it.
        last = at + period - length
        whole = (name[last] >= 0) & (name[last] == name[last + period]) & (name[last] == name[last + 2 * period])
        found.append(np.stack([at[whole], period[whole]]))
        going = np.sort(places[places + length < n])
        going = going[name[going + length] >= 0]
        places, names = _repeated(name[going] * (int(names.max()) + 1) + name[going + length], going)
        length *= 2
    at, period = np.concatenate(found, axis=1)
    order = np.lexsort((at, period))
    return at[order], period[order]


def _same_for(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading elements of two arrays are equal, looking no further than twice that number."""
    n, at, span = min(len(one), len(other)), 0, 16
    while at < n:
        differ = np.flatnonzero(one[at : min(n, at + span)] != other[at : min(n, at + span)])
        if len(differ):
            return at + int(differ[0])
        at, span = at + span, span * 2
    return n


def find_runs(words: np.ndarray, owner: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Every maximal run as a row (start, end, smallest period), by start and then period.

    ``words`` are numbers from 0, and -1 after each text but the last; ``owner``
    numbers the text of every word.  Runs have at least ``least_words`` words and
    ``least_periods`` periods, which must be 4 or more.
    """
    # No two marks between texts are alike, so no run crosses them.
    marked = np.where(words < 0, -1 - np.arange(len(words)), words)
    inner = np.flatnonzero(words >= 0)
    runs, known, end = [], 0, 0
    for at, period in zip(*(c.tolist() for c in _cubes(np.where(words < 0, int(words.max(initial=0)) + 1, words), owner)), strict=True) if len(inner) else ():
        if period == known and at + 3 * period <= end:
            continue
        known, end = period, at + period + _same_for(marked[at:], marked[at + period :])
        start = at - _same_for(marked[:at][::-1], marked[: at + period][::-1])
        if end - start >= max(least_words, least_periods * period):
            runs.append((start, end, period))
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """The periodic runs of every row of ``docs`` (doc_id, text), and its text with one period left of each.

    Returns doc_id, runs (start and length in words, smallest period; by start,
    then period) and text: the kept words joined by single spaces.  Words are
    separated by ASCII white space and otherwise compared as they are.  A null or
    blank text has no runs and gives an empty text; repeated rows, also of one
    id, are treated row by row, and a null id stays.  Other columns are left out.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            vocabulary, mark, parts = Vocabulary(), np.full(1, -1, np.int32), []
            for text in batch.column("text"):
                parts += [vocabulary.codes(text.as_py().encode()), mark]
            first = np.cumsum([0, *[len(p) + 1 for p in parts[::2]]])
            words, owner = np.concatenate(parts).astype(np.int64), np.repeat(np.arange(batch.num_rows), np.diff(first))
            runs = find_runs(words, owner, least_words, least_periods)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            spelled, texts = list(vocabulary), []
            for row in range(batch.num_rows):
                own = slice(first[row], first[row + 1] - 1)
                texts.append(b" ".join(map(spelled.__getitem__, words[own][kept[own]].tolist())).decode())
            of = owner[runs[:, 0]]
            values = pa.StructArray.from_arrays(
                [pa.array(c) for c in (runs[:, 0] - first[of], runs[:, 1] - runs[:, 0], runs[:, 2])], ["start", "length", "period"])
            offsets = np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "runs": pa.ListArray.from_arrays(pa.array(offsets), values), "text": pa.array(texts, pa.string())})

    return keyed_texts(docs).mapInArrow(collapse, f"doc_id long, runs {RUNS_SCHEMA}, text string")


def run_summary(collapsed: DataFrame) -> DataFrame:
    """One row per document of :func:`collapse_runs`: its number of runs, the one with the most periods, and digests.

    Of runs with equally many periods the first counts, then that with the smallest period.
    """
    run = F.col("runs")
    # Doubles tell all quotients of texts below 2^26 words apart.
    most = F.array_max(F.transform(run, lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform(run, lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    found = collapsed.select("doc_id", "text", F.size(run).cast("long").alias("n_runs"), most.alias("most"), F.array_join(lines, "").alias("lines"))
    return found.select(
        "doc_id", "n_runs", (-F.col("most.start")).alias("start"), "most.length", (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
