"""Ranked search for words over an inverted index that is dealt by document.

An index row holds the postings of one block of documents, so a search needs no
shuffle but that of its best results.  In each block a query is answered in two
steps.  The postings of its rare words are first summed, word after word, into
one list of documents and scores.  That list then takes part in a
document-at-a-time search as if it were the postings of one word: all lists are
known with their highest score, so lists that cannot lift a document into the
result on their own only serve to look up candidates of the others, and a
candidate is dropped as soon as the lists still to come cannot save it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.tables import keep, keyed_texts, read_columns
from tabulon.llm.words import Vocabulary, text_chunks

RESULTS = 20
#: Queries that are sent to all tasks at a time.
QUERY_BLOCK = 10_000
#: A word is rare in a block if it stands in at most this share of its documents.
RARE_SHARE = 1 / 16
#: Candidates that are scored before the least score of the result is looked at again.
STEP = 512

INDEX_SCHEMA = "ids array<long>, lengths array<long>, terms array<string>, ends array<long>, places array<int>, times array<int>"

#: Letters, digits and all characters beyond ASCII belong to words; capitals of A to Z become small.
_LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


class Scores(NamedTuple):
    """Scores of some documents, by their places in ascending order, with the highest and the k-th highest (0 if fewer)."""

    places: np.ndarray
    scores: np.ndarray
    highest: int
    kth: int

    @classmethod
    def of(cls, places: np.ndarray, scores: np.ndarray, k: int) -> Scores:
        return cls(places, scores, int(scores.max(initial=0)), int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0)

    def times(self, n: int) -> Scores:
        return self if n == 1 else Scores(self.places, self.scores * n, self.highest * n, self.kth * n)


def terms_of(text: str) -> bytes:
    """The words of ``text``, separated by spaces."""
    return text.encode().translate(_LETTERS)


def build_index(docs: DataFrame) -> DataFrame:
    """Inverted index of ``docs`` (doc_id, text): one row per block of documents with at least one word.

    ``places`` and ``times`` list for each of ``terms``, up to its end in
    ``ends``, the documents that hold it (as places in ``ids``, which ascend) and
    how often.  Null and blank texts and rows without id are left out; rows that
    share an id are documents of their own.  Other columns are ignored.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            vocabulary = Vocabulary()
            codes = [vocabulary.codes(terms_of(text.as_py())) for text in batch.column("text")]
            lengths = np.array([len(c) for c in codes])
            used = np.flatnonzero(lengths)
            if not len(used):
                continue
            words = np.concatenate(codes).astype(np.int64)
            postings, times = np.unique(words * len(used) + np.repeat(np.arange(len(used)), lengths[used]), return_counts=True)
            term, place = np.divmod(postings, len(used))
            rows = {
                "ids": batch.column("doc_id").to_numpy()[used], "lengths": lengths[used], "terms": [w.decode() for w in vocabulary],
                "ends": np.searchsorted(term, np.arange(len(vocabulary)), "right"), "places": place.astype(np.int32), "times": times.astype(np.int32),
            }
            yield pa.record_batch({c: pa.array([v], pa.list_(pa.string())) if c == "terms" else pa.array([v]) for c, v in rows.items()})

    return keyed_texts(docs).where("doc_id IS NOT NULL").mapInArrow(index, INDEX_SCHEMA)


def write_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs``, written once and read back.

    A row holds the postings of many megabytes of text.  Each has a file of its
    own, so a task holds one of them at a time however many it reads.
    """
    return keep(build_index(docs), "lexical_index", rows_per_file=1)


def summed(lists: list[Scores], k: int) -> Scores:
    """One list with the total score of every document of ``lists``."""
    places, which = np.unique(np.concatenate([s.places for s in lists]), return_inverse=True)
    totals = np.zeros(len(places), np.int64)
    np.add.at(totals, which, np.concatenate([s.scores for s in lists]))
    return Scores.of(places, totals, k)


def _looked_up(one: Scores, candidates: np.ndarray) -> np.ndarray:
    """Score of each of the ``candidates`` in one list, 0 for those that it lacks."""
    at = np.minimum(np.searchsorted(one.places, candidates), len(one.places) - 1)
    return np.where(one.places[at] == candidates, one.scores[at], 0)


def best_documents(lists: list[Scores], k: int, rare: int, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """(places, totals) of the ``k`` documents with the highest total over ``lists``, highest first, ties to the smaller place.

    Lists of at most ``rare`` documents are summed first; the others and that sum
    are then searched document by document, ``step`` candidates at a time.
    Scores are not negative; documents with a total of 0 are left out.
    """
    short = [s for s in lists if len(s.places) <= rare]
    lists = [s for s in lists if len(s.places) > rare]
    if short:
        lists.append(summed(short, k))
    lists.sort(key=lambda s: s.highest)
    bounds = np.cumsum([s.highest for s in lists])
    # At least k documents reach the k-th score of any one list.
    least = max([1, *(s.kth for s in lists)])
    best, done = (np.zeros(0, np.int64), np.zeros(0, np.int64)), -1
    while True:
        # Lists before this one cannot lift a document into the result without the others.
        leading = [s.places for s in lists[int(np.searchsorted(bounds, least)) :]]
        ahead = [places[at : at + step + 1] for places in leading for at in [np.searchsorted(places, done, "right")]]
        # Up to here the candidates of all leading lists are known.
        done = min((int(places[-2]) for places in ahead if len(places) > step), default=None)
        places = np.unique(np.concatenate([np.zeros(0, np.int64), *ahead]))
        places = places if done is None else places[: np.searchsorted(places, done, "right")]
        totals = np.zeros(len(places), np.int64)
        for one, bound in zip(reversed(lists), reversed(bounds), strict=True):
            alive = totals + bound >= least
            places, totals = places[alive], totals[alive]
            totals += _looked_up(one, places)
        found = totals >= least
        places, totals = np.concatenate([best[0], places[found]]), np.concatenate([best[1], totals[found]])
        order = np.lexsort((places, -totals))[:k]
        best = places[order], totals[order]
        if done is None:
            return best
        if len(order) == k:
            least = max(least, int(best[1][-1]))


def _queries(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item_id, terms, times) of each query; of items with one id the smallest text counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [Counter(terms_of(text.as_py()).decode().split(" ")) for text in batch.column("text")]
            counted = [{t: n for t, n in c.items() if t} for c in counted]
            yield pa.record_batch({
                "item_id": batch.column("doc_id"), "terms": pa.array([list(c) for c in counted], pa.list_(pa.string())),
                "times": pa.array([list(c.values()) for c in counted], pa.list_(pa.int64()))})

    texts = keyed_texts(items, id_col, text_col).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("text").alias("text"))
    return texts.mapInArrow(count, "item_id long, terms array<string>, times array<long>")


def _search_block(index: DataFrame, queries: pa.Table, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best documents of every index row for each of ``queries``."""
    asked = pc.unique(queries["terms"].combine_chunks().flatten())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(asked), np.int64)
        for batch in batches:
            for terms, ends in zip(batch.column("terms"), batch.column("ends"), strict=True):
                at = pc.index_in(asked, terms.values).to_numpy(zero_copy_only=False)
                held = np.diff(ends.values.to_numpy(), prepend=0)
                has = ~np.isnan(at)
                found[has] += held[at[has].astype(np.int64)]
        used = np.flatnonzero(found)
        yield pa.record_batch({"term": used, "df": found[used]})

    df = np.zeros(len(asked), np.int64)
    # One row per word of the queries.
    counted = index.select("terms", "ends").mapInArrow(frequencies, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df[counted["term"].to_numpy()] = counted["df"].to_numpy()
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    offsets = queries["terms"].combine_chunks().offsets.to_numpy()
    term = pc.index_in(queries["terms"].combine_chunks().flatten(), asked).to_numpy().astype(np.int64)
    asking = index.sparkSession.sparkContext.broadcast((queries["item_id"].to_numpy(), offsets, term, queries["times"].combine_chunks().flatten().to_numpy()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, offsets, term, times = asking.value
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, terms, ends, places, often = (batch.column(c)[row].values for c in ("ids", "lengths", "terms", "ends", "places", "times"))
                ids, lengths, ends, places, often = (c.to_numpy() for c in (ids, lengths, ends, places, often))
                size = 12 * (75 + 25 * lengths * n_docs // n_terms)
                at = pc.index_in(asked, terms).to_numpy(zero_copy_only=False)
                lists: dict[int, Scores] = {}
                for t in np.flatnonzero(~np.isnan(at)).tolist():
                    own = slice(ends[int(at[t]) - 1] if at[t] else 0, ends[int(at[t])])
                    n = often[own].astype(np.int64)
                    lists[t] = Scores.of(places[own].astype(np.int64), weight[t] * (1_000_000_000 * n // (1000 * n + size[places[own]])), k)
                found = {"item_id": [], "doc_id": [], "score": []}
                for i, item in enumerate(items):
                    own = slice(offsets[i], offsets[i + 1])
                    held = [lists[t].times(n) for t, n in zip(term[own].tolist(), times[own].tolist(), strict=True) if t in lists]
                    best, scores = best_documents(held, k, int(len(ids) * RARE_SHARE))
                    found["item_id"].append(np.full(len(best), item))
                    found["doc_id"].append(ids[best])
                    found["score"].append(scores)
                yield pa.record_batch({c: np.concatenate([np.zeros(0, np.int64), *v]) for c, v in found.items()})

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def search(index: DataFrame, items: DataFrame, k: int = RESULTS, id_col: str = "item_id", text_col: str = "text", query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` documents of ``index`` (see :func:`build_index`) that score highest for the words of each item.

    A word that is rare in the corpus weighs more, repeats in a document add less
    and less, and long documents need more of them.  Returns item_id, rank (from
    1), doc_id and score; equal scores go to the smaller doc_id, and documents
    with a score of 0 are left out.  Items without id, without words or with none
    that the index holds have no rows.
    """
    spark = items.sparkSession
    corpus = index.agg(F.sum(F.size("ids")).alias("docs"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("terms")).first()
    queries = keep(_queries(items, id_col, text_col), "lexical_queries")
    blocks = -(-queries.count() // query_block) if corpus["docs"] else 0
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    parts = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            parts.append(_search_block(index, own, corpus["docs"], corpus["terms"], k))
    found = reduce(DataFrame.union, parts, found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by their words, to look for leaked test questions."""
    index = write_index(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    return search(index, read_columns(spark, tables_dir, "benchmark", "item_id", "text"))
