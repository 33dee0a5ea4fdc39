"""Quality rules: plain counts, then a log-likelihood ratio between trusted and raw text.

Two multinomials over hashed byte n-grams are counted: one over trusted
documents, one over the whole corpus.  A document's score is the mean, over its
n-grams, of the log of their ratio, so long and short documents compare.  Text
like the trusted documents scores about zero, text unlike them far below, and a
document is kept or rejected by a fixed threshold, without any random draw.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.tables import keyed_texts, read_columns

#: Bytes of an n-gram, and how many counts its hash picks from.
NGRAM, BUCKETS = 4, 1 << 16
#: Documents at most that the trusted multinomial is counted over, picked by a hash of their ids.
TRUSTED_ROWS = 20_000
#: Mean log ratio under which a document is rejected.
THRESHOLD = -0.7
SYMBOLS = "#*$%&|<>"
MIN_WORDS, WINDOW, MAX_REPEAT_PERCENT = 20, 8, 30
#: Bytes of text that are hashed at a time.
_SLICE = 2 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte of ``data`` but the last few."""
    n = len(data) - NGRAM + 1
    code = np.zeros(max(n, 0), np.uint32)
    for i in range(NGRAM):
        code = code << 8 | data[i : i + n]
    return ((code * _MIX) >> np.uint64(48)).astype(np.int32)


def _slices(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of ``texts`` with about _SLICE bytes, and the place of their first."""
    at = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _SLICE:
            yield at, texts[at : i + 1]
            at, size = i + 1, 0
    if at < len(texts):
        yield at, texts[at:]


def _bounds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(all bytes, first n-gram of each text, end of its n-grams); n-grams across two texts lie outside."""
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([[0], ends[:-1]])
    return np.frombuffer(b"".join(texts), np.uint8), starts, np.maximum(starts, ends - NGRAM + 1)


def count_ngrams(docs: DataFrame, trusted_ids: list[int]) -> DataFrame:
    """(bucket, raw, trusted): n-grams of every document of ``docs``, and of those with trusted ids, per bucket.

    Every task sums up its own documents first, so at most BUCKETS rows leave it.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(np.array(sorted(trusted_ids), np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            chosen = np.isin(batch.column("doc_id").fill_null(-1 << 62).to_numpy(), wanted.value)
            texts = [t.as_py().encode() for t in batch.column("text")]
            for counts, some in ((raw, texts), (trusted, [t for t, c in zip(texts, chosen, strict=True) if c])):
                for _, part in _slices(some):
                    data, first, end = _bounds(part)
                    buckets = ngram_buckets(data)
                    inside = np.zeros(len(data) + 1, np.int8)
                    np.add.at(inside, first, 1)
                    np.add.at(inside, end, -1)
                    counts += np.bincount(buckets[np.cumsum(inside[: len(buckets)], dtype=np.int8) > 0], minlength=BUCKETS)
        used = np.flatnonzero(raw)
        yield pa.record_batch({"bucket": pa.array(used), "raw": pa.array(raw[used]), "trusted": pa.array(trusted[used])})

    return docs.mapInArrow(count, "bucket long, raw long, trusted long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))


def log_ratios(raw: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Log of trusted over raw probability per bucket.

    The trusted counts are raised by one n-gram per bucket, dealt as in the raw
    text, so the less trusted text there is, the closer the ratios are to zero.
    """
    share = (raw + 1) / (raw.sum() + len(raw))
    return np.log((trusted / share + len(raw)) / (trusted.sum() + len(raw))).astype(np.float32)


def mean_ratios(texts: list[bytes], ratios: np.ndarray) -> np.ndarray:
    """Mean log ratio of the n-grams of each text; zero for a text without any."""
    out = np.zeros(len(texts))
    for at, part in _slices(texts):
        data, first, end = _bounds(part)
        sums = np.concatenate([[0.0], np.cumsum(ratios[ngram_buckets(data)], dtype=np.float64)])
        end = np.minimum(end, len(sums) - 1)
        first = np.minimum(first, end)
        # Rounded, so that a sum over other texts before it cannot tip a document.
        out[at : at + len(part)] = np.round((sums[end] - sums[first]) / np.maximum(1, end - first), 6)
    return out


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) * _MIX
    codes ^= codes >> np.uint64(29)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + codes[i : i + n]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    starts = np.zeros(len(words) + 1, np.int64)
    repeated = np.union1d(order[1:][same], order[:-1][same])
    starts[repeated] += 1
    starts[repeated + window] -= 1
    return int((np.cumsum(starts[:-1]) > 0).sum())


def text_counts(text: str, data: bytes) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated windows) of a text.

    Only ASCII white space parts words, as ``bytes.split`` has it.
    """
    words, lines = data.split(), data.split(b"\n")
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    distinct = set(lines)
    repeated = sum(bool(line.split()) for line in lines) - sum(bool(line.split()) for line in distinct) if len(distinct) < len(lines) else 0
    return len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), repeated, repeated_window_words(words)


class QualityModel:
    """Log ratios of trusted over raw n-grams, fitted on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    Labels name trusted documents by quality 1; of more than ``trusted_rows``
    those with the smallest id hashes count.  Without trusted documents all
    scores are zero, and only the plain rules decide.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, trusted_rows: int = TRUSTED_ROWS):
        trusted = labels.where("quality = 1 AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        ids = [r[0] for r in trusted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows).collect()]
        counts = np.zeros((2, BUCKETS), np.int64)
        # As many rows as buckets.
        found = count_ngrams(keyed_texts(docs), ids).toArrow()
        counts[:, found["bucket"].to_numpy()] = found["raw"].to_numpy(), found["trusted"].to_numpy()
        self.ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(*counts))

    def judge(self, texts: list[str], threshold: float) -> dict[str, np.ndarray]:
        """Counts, verdicts and scores of some texts."""
        data = [t.encode() for t in texts]
        words, chars, symbols, lines, repeats = np.array([text_counts(t, d) for t, d in zip(texts, data, strict=True)], np.int64).reshape(-1, 5).T
        failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)
        score = mean_ratios(data, self.ratios.value)
        return {
            "n_words": words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": lines, "n_repeat_words": repeats,
            "base_failed": failed, "kept": ~failed & (score >= threshold), "score": score,
        }


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text) by a :class:`QualityModel` of all of them.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and score.  A document fails the plain rules with under 20
    words or with over 30 percent of its words in repeated windows; of the others
    those with a score under ``threshold`` are rejected.  A null text has no words.
    """
    model = QualityModel(docs, labels)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **model.judge(batch.column("text").to_pylist(), threshold)})

    counted = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return keyed_texts(docs).mapInArrow(judge, f"doc_id long, {counted}, base_failed boolean, kept boolean, score double")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any other columns) that :func:`judge_quality` keeps, with all columns.

    A null text counts as empty, which is rejected; repeated rows are judged alike.
    """
    model, at = QualityModel(docs, labels), docs.columns.index("text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(model.judge(texts, threshold)["kept"]))

    # Numbered columns pass whatever their names hold, dots included.
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    return numbered.mapInArrow(select, numbered.schema).toDF(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules' counts and verdict for every document, with good labelled documents as trusted text."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return judge_quality(docs, read_columns(spark, tables_dir, "labels", "doc_id", "quality"))
