"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A document is a set of shingles (five consecutive words), each weighted by how
often it occurs in the document times how rare its words are in the corpus.
Improved consistent weighted sampling draws from it a signature whose entries
agree between two documents with a probability equal to their weighted Jaccard
similarity.  Bands of the signature find candidates, and the true similarity of
their texts decides.

Document frequencies are those of the shingle's words, averaged: a shingle of a
large group of near copies would itself look common, and the few changed ones
beside it rare, which would push the copies apart.

Linked documents form a class.  Candidates first gather in groups by signature
alone, then each group's texts are compared: a document is only compared with
those not yet reached, so a group of close copies takes as many comparisons as
it has members, not their square.  Groups too large for one task are dealt over
several, which share some members; then all but the largest class found is compared
with the whole group.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tabulon.llm.components import components
from tabulon.llm.tables import column, keep, keyed_texts, read_columns, spread

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Signature entries: 0.3 percent of pairs at a similarity of 0.8 share no band, at 0.9 one in 180,000.
BANDS, BAND_ROWS = 8, 3
#: Entries that must agree before two texts are compared; at 0.8 one pair in 4,000 agrees in fewer.
LEAST_AGREEING = 12
#: Hashed words whose document frequencies are counted.
WORD_BUCKETS = 1 << 18
#: Members of a band's bucket, and of a group, that one task compares with each other.
BLOCK = 2_000
#: Members that all parts of a larger group hold.
SHARED = 32

_HASHES = BANDS * BAND_ROWS
_ELEMENTS = 1 << 15
_KEY = ["text_a", "text_b"]
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_codes(text: str) -> np.ndarray:
    words = text.encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(46)).astype(np.int64)


def word_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket of words, over all ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(WORD_BUCKETS, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for text in batch.column("text"):
                found[np.unique(_buckets(word_codes(text.as_py())))] += 1
        used = np.flatnonzero(found)
        yield pa.record_batch({"bucket": np.append(used, -1), "n": np.append(found[used], n)})

    # One row per bucket, and one with the number of documents.
    counts = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    bucket, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    found = np.zeros(WORD_BUCKETS + 1, np.int64)
    found[bucket] = n
    return 1 + np.log((found[-1] + 1) / (found[:-1] + 1))


def shingle_weights(text: str, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(shingles in ascending order, their TF-IDF weights); a text of under five words is one shingle."""
    words = word_codes(text)
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1 if size else 0
    codes, weights, rare = np.zeros(n, np.uint64), np.zeros(n), rarity[_buckets(words)]
    for i in range(size):
        codes = (codes ^ codes >> np.uint64(31)) * _MIX + words[i : i + n]
        weights += rare[i : i + n]
    shingles, first, times = np.unique(codes * _MIX, return_index=True, return_counts=True)
    return shingles, weights[first] * times / max(1, size)


class WeightedSampler:
    """Improved consistent weighted sampling with random numbers from fixed tables, picked by the shingle's hash."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(0, 1 << 63, (_HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.rate = rng.gamma(2, 1, 1 << 16).astype(np.float32)
        self.log_cost = np.log(rng.gamma(2, 1, 1 << 16)).astype(np.float32)
        self.shift = rng.random(1 << 16).astype(np.float32)

    def __call__(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One code per hash: the sampled shingle and the level of its weight; zeros for a text without words."""
        best, out = np.full(_HASHES, np.inf, np.float32), np.zeros(_HASHES, np.uint64)
        for at in range(0, len(shingles), _ELEMENTS):
            some, logs = shingles[at : at + _ELEMENTS], np.log(weights[at : at + _ELEMENTS]).astype(np.float32)
            pick = (some * self.factors) >> np.uint64(48)
            rate, shift = self.rate[pick], self.shift[pick]
            level = np.floor(logs / rate + shift)
            cost = self.log_cost[pick] - rate * (level - shift + 1)
            # Equal costs go to the smaller shingle, which comes first.
            least = cost.argmin(axis=1)
            row = np.arange(_HASHES)
            better = cost[row, least] < best
            codes = some[least] + level[row, least].astype(np.int64).view(np.uint64) * _MIX
            out[better], best[better] = codes[better], cost[row, least][better]
        return out


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: the sum of the smaller weights over that of the larger."""
    (a, x), (b, y) = (one, other) if len(one[0]) <= len(other[0]) else (other, one)
    at = np.minimum(np.searchsorted(b, a), max(0, len(b) - 1))
    shared = np.minimum(x, np.where(b[at] == a, y[at], 0)).sum() if len(b) else 0.0
    total = x.sum() + y.sum() - shared
    return float(shared / total) if total else 1.0


def reachable(signatures: np.ndarray, alike: Callable[[int, int], bool]) -> np.ndarray:
    """For each row the smallest row it is linked to, directly or through others.

    Rows link if their signatures agree in enough entries and ``alike`` says so.
    """
    label, left = np.full(len(signatures), -1), np.arange(len(signatures))
    while len(left):
        start, left = left[0], left[1:]
        label[start], queue = start, deque([start])
        while queue and len(left):
            row = queue.popleft()
            agree = (signatures[left] == signatures[row]).sum(axis=1) >= LEAST_AGREEING
            new = [i for i in left[agree].tolist() if alike(row, i)]
            if new:
                label[new] = start
                queue.extend(new)
                left = left[label[left] < 0]
    return label


def _per_group(key: str, links: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """Apply ``links`` to the rows of each value of ``key``; a partition holds all of them, next to each other."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if batch.num_rows:
                rest = batch if rest is None else pa.concat_batches([rest, batch])
                cuts = np.flatnonzero(np.diff(rest.column(key).to_numpy())) + 1
                for first, end in zip([0, *cuts[:-1]], cuts, strict=False):
                    if end - first > 1:
                        yield links(rest.slice(first, end - first))
                rest = rest.slice(cuts[-1]) if len(cuts) else rest
        if rest is not None and rest.num_rows > 1:
            yield links(rest)

    return apply


def _signatures(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint64).reshape(-1, _HASHES)


def _links(nodes: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    other = np.flatnonzero(label != np.arange(len(label)))
    return pa.record_batch({"a": nodes[other], "b": nodes[label[other]]})


def _candidate_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that gather nodes with a common band and similar signatures."""

    def within(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _links(batch.column("node").to_numpy(), reachable(_signatures(batch), lambda a, b: True))

    members = nodes.select("node", "signature", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first")).where("n > 1")
    shared = members.join(sizes, "band")
    few = shared.where(F.col("n") <= BLOCK).select("band", "node", "signature").repartition("band").sortWithinPartitions("band")
    # The members of a larger bucket are all candidates of each other.
    many = members.select("band", "node").join(sizes.where(F.col("n") > BLOCK), "band").select(F.col("node").alias("a"), F.col("first").alias("b"))
    return few.mapInArrow(_per_group("band", within), "a long, b long").union(many)


def _verified_links(members: DataFrame, rarity, least: float) -> DataFrame:
    """Links (a, b) between the ``members`` (part, node, signature, text) of each part whose texts are similar enough."""

    def within(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes, first = np.unique(batch.column("node").to_numpy(), return_index=True)
        texts, weights = batch.column("text"), {}

        def of(i: int) -> tuple[np.ndarray, np.ndarray]:
            if i not in weights:
                weights[i] = shingle_weights(texts[int(first[i])].as_py(), rarity.value)
            return weights[i]

        return _links(nodes, reachable(_signatures(batch)[first], lambda a, b: similarity(of(a), of(b)) >= least))

    dealt = spread(members.select("part", "node", "signature", "text"), "part").sortWithinPartitions("part")
    return dealt.mapInArrow(_per_group("part", within), "a long, b long")


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Class of every row of ``docs`` (doc_id, text): documents linked by a similarity of ``least`` or more, or equal.

    Returns doc_id, class_id (the smallest doc_id of the class), n_docs (rows of
    the class), is_first (whether the row has that doc_id), text_a and text_b
    (hashes of the text).  A null text counts as empty; texts without words are
    only like each other if they are equal.
    """
    texts = keyed_texts(docs).withColumns({"text_a": F.xxhash64("text"), "text_b": F.xxhash64(F.lit(1), "text")})
    rarity = docs.sparkSession.sparkContext.broadcast(word_rarity(texts.select("text")))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, seen = WeightedSampler(), set()
        for batch in batches:
            # One row per text goes on; doc_id tells later which row that was.
            rows, signatures, bands = [], [], []
            for i, key in enumerate(zip(*(batch.column(c).to_numpy().tolist() for c in _KEY), strict=True)):
                if key in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(key)
                shingles, weights = shingle_weights(batch.column("text")[i].as_py(), rarity.value)
                if len(shingles):
                    codes = sampler(shingles, weights)
                    band = np.arange(BANDS, dtype=np.uint64)
                    for part in codes.reshape(BANDS, BAND_ROWS).T:
                        band = (band ^ band >> np.uint64(29)) * _MIX + part
                    rows.append(i)
                    signatures.append(codes.tobytes())
                    bands.append((band * _MIX).view(np.int64))
            taken = batch.select([*_KEY, "doc_id"]).take(pa.array(rows, pa.int64()))
            yield taken.append_column("signature", pa.array(signatures, pa.binary())).append_column("bands", pa.array(bands, pa.list_(pa.int64())))

    signed = texts.mapInArrow(sign, "text_a long, text_b long, doc_id long, signature binary, bands array<long>")
    nodes = keep(signed.dropDuplicates(_KEY).withColumn("node", F.monotonically_increasing_id()), "signatures")
    gathered = components(_candidate_links(nodes))
    sizes = gathered.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    place = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK))
    grouped = nodes.join(gathered, "node").join(sizes, "component").withColumn("place", place).drop("bands")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"g.{c}")) for c in (*_KEY, "doc_id")]
    members = keep(texts.alias("t").join(grouped.alias("g"), same).select("g.node", "signature", "component", "size", "place", "text"), "candidates")

    part = F.xxhash64("component", "place")
    large = members.where(F.col("size") > BLOCK)
    order = Window.partitionBy("component").orderBy("node")
    common = large.select("component", "node").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SHARED).drop("rank")
    places = large.select("component", "size").distinct().select("component", F.explode(F.sequence(F.lit(0), F.ceil(F.col("size") / BLOCK) - 1)).alias("place"))
    everywhere = members.join(common, ["component", "node"]).drop("place").join(places, "component")
    columns = [part.alias("part"), "node", "signature", "text"]
    links = keep(_verified_links(members.select(*columns).union(everywhere.select(*columns)), rarity, least), "verified_links")
    if large.limit(1).count():
        # Members of different parts may link two classes, so all but the largest class of a component are compared with all its members.
        classes = components(links).select("node", F.col("component").alias("class"))
        own = large.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
        counted = own.groupBy("component", "class").agg(F.count(F.lit(1)).alias("n"))
        largest = counted.groupBy("component").agg(F.max(F.struct("n", "class")).alias("most")).select("component", "most.class")
        # One row per large component; the shared members have met all others already.
        rest = own.join(F.broadcast(largest), ["component", "class"], "left_anti").join(common.select("node"), "node", "left_anti").drop("class")
        chunks = rest.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("chunks"))
        chunk = F.pmod(F.xxhash64("node", F.lit(2)), F.col("chunks")).alias("chunk")
        asked = rest.drop("place").join(chunks, "component").select("component", "node", "signature", "text", chunk).join(places, "component")
        held = large.join(chunks, "component").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        pair = [F.xxhash64("component", "place", "chunk").alias("part"), "node", "signature", "text"]
        links = links.union(keep(_verified_links(asked.select(*pair).union(held.select(*pair)), rarity, least), "verified_links"))

    classes = nodes.select(*_KEY, "node").join(components(links), "node")
    rows = texts.select("doc_id", *_KEY).join(classes.select(*_KEY, "component"), _KEY, "left")
    # A text like no other is a class of its copies.
    own = [F.coalesce("component", "text_a").alias("class_a"), F.when(F.col("component").isNull(), F.col("text_b")).alias("class_b")]
    rows = keep(rows.select("doc_id", *_KEY, own[0], F.coalesce(own[1], F.lit(0)).alias("class_b")), "document_classes")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *_KEY))
    named = rows.groupBy("class_a", "class_b").agg(first.alias("first"), F.count(F.lit(1)).alias("n_docs"))
    is_first = F.struct(F.col("doc_id").isNull(), "doc_id", *_KEY).eqNullSafe(F.col("first"))
    return rows.join(named, ["class_a", "class_b"]).select("doc_id", F.col("first.doc_id").alias("class_id"), "n_docs", is_first.alias("is_first"), *_KEY)


def keep_one_per_class(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with one row of each near-duplicate class, that with the smallest doc_id."""
    first = near_duplicate_classes(docs, least).where("is_first").select("doc_id", *_KEY).distinct()
    text = F.coalesce("text", F.lit(""))
    row = F.struct(*map(column, docs.columns)).alias("row")
    keyed = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"), row)
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("a") == F.col("text_a")) & (F.col("b") == F.col("text_b"))
    # Rows may repeat the first one in full.
    return keyed.join(first, same, "left_semi").dropDuplicates(["id", "a", "b"]).select("row.*")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    classes = near_duplicate_classes(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    return classes.select("doc_id", "class_id", "n_docs")
