"""Token ids as Arrow files of equal-length sequences with masks.

A token file is an Arrow IPC file whose record batches hold two
fixed-size-list columns: ``input_ids`` (16 bits each if the vocabulary allows)
and ``mask`` (a bit, set for a token and not for the padding after the file's
last one).  All batches but the last have the same
number of sequences, so sequence ``i`` is found by division alone, and a
memory-mapped file hands out ids and masks as views, without a copy.  Beside
each token file an index file (Arrow as well) says where each document starts.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm.pieces import byte_bpe_encoder, default_tokenizer, vocabulary_size
from tabulon.llm.tables import keep, keyed_texts, read_columns, spread
from tabulon.session import new_output_dir

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 128

_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _schema(length: int, bits: int) -> pa.Schema:
    return pa.schema([("input_ids", pa.list_({16: pa.uint16(), 32: pa.uint32()}[bits], length)), ("mask", pa.list_(pa.bool_(), length))])


class TokenFileWriter:
    """Appends ids to one token file, holding one batch in memory."""

    def __init__(self, sink, length: int = SEQUENCE_LENGTH, per_batch: int = SEQUENCES_PER_BATCH, bits: int = 32):
        self.length, self.schema = length, _schema(length, bits)
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.room = np.zeros(length * per_batch, f"<u{bits // 8}")
        self.filled = 0
        self.n_tokens = 0

    def append(self, ids: np.ndarray) -> None:
        self.n_tokens += len(ids)
        while len(ids):
            part = ids[: len(self.room) - self.filled]
            self.room[self.filled : self.filled + len(part)] = part
            self.filled += len(part)
            ids = ids[len(part) :]
            if self.filled == len(self.room):
                self._flush()

    def _flush(self) -> None:
        n = -(-self.filled // self.length) * self.length
        self.room[self.filled : n] = 0
        mask = np.zeros(n, bool)
        mask[: self.filled] = True
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(a), self.length) for a in (self.room[:n].copy(), mask)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))
        self.filled = 0

    def close(self) -> None:
        if self.filled:
            self._flush()
        self.writer.close()


class TokenFile:
    """Random access to the sequences of a token file; local files are memory-mapped."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        source = pa.memory_map(inner) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inner)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("input_ids").type.list_size
        self.per_batch = self.file.get_batch(0).num_rows if self.file.num_record_batches else 1

    def __len__(self) -> int:
        n = self.file.num_record_batches
        return (n - 1) * self.per_batch + self.file.get_batch(n - 1).num_rows if n else 0

    def __getitem__(self, i: int) -> tuple[pa.Array, pa.Array]:
        """(ids, mask) of sequence ``i``, as views into the file."""
        batch, row = divmod(i, self.per_batch)
        columns = self.file.get_batch(batch)
        return columns["input_ids"][row].values, columns["mask"][row].values

    def tokens(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from the ``start``-th on; a view when they lie in one batch."""
        size, parts = self.length * self.per_batch, []
        while n > 0:
            batch, at = divmod(start, size)
            parts.append(self.file.get_batch(batch)["input_ids"].flatten().to_numpy()[at : at + n])
            start, n = start + len(parts[-1]), n - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, "<u4")])


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, folder: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order into token files below ``folder``.

    ``folder`` is a URI or path that all executors share.  Every document gets
    ``end_id`` appended; a null text counts as empty, rows with the same doc_id
    follow each other by text, rows without doc_id come first.  Returns the list
    of files: part (their order), path, n_tokens and first_token (ids in all
    files before).  Each attempt of a task writes files of its own, and only
    those of finished tasks are listed, so a repeated task does no harm.
    """

    bits = 16 if max(end_id, vocabulary_size(tokenizer_path) - 1) < 1 << 16 else 32

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, coder = TaskContext.get().partitionId(), byte_bpe_encoder(tokenizer_path)
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}"
        store, inner = fs.FileSystem.from_uri(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        end = np.array([end_id], "<u4").tobytes()
        with store.open_output_stream(f"{inner}.arrow") as sink, store.open_output_stream(f"{inner}.index") as aside:
            writer, index = TokenFileWriter(sink, length, bits=bits), pa.ipc.new_file(aside, _INDEX)
            for batch in batches:
                starts, counts = [], []
                for text in batch.column("text"):
                    ids = np.frombuffer(coder(text.as_py()) + end, "<u4")
                    starts.append(writer.n_tokens)
                    counts.append(len(ids))
                    writer.append(ids)
                index.write_batch(pa.record_batch([batch.column("doc_id"), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())], schema=_INDEX))
            writer.close()
            index.close()
        yield pa.record_batch({"part": pa.array([part], pa.int64()), "path": [path], "n_tokens": pa.array([writer.n_tokens], pa.int64())})

    ordered = keyed_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = keep(ordered.mapInArrow(encode, "part long, path string, n_tokens long"), "token_file_list")
    # One row per file, so a single task sums them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_index(files: DataFrame) -> DataFrame:
    """Per document in the listed token ``files``: doc_id, start, n_tokens and the crc32 of its ids.

    ``start`` counts the ids of all documents before it, over all files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = TokenFile(f"{row['path']}.arrow")
                store, inner = fs.FileSystem.from_uri(f"{row['path']}.index")
                with store.open_input_file(inner) as source:
                    index = pa.ipc.open_file(source)
                    for k in range(index.num_record_batches):
                        docs = index.get_batch(k)
                        places = zip(docs.column("start").to_numpy(), docs.column("n_tokens").to_numpy(), strict=True)
                        sums = [zlib.crc32(tokens.tokens(int(s), int(n)).astype("<u4")) for s, n in places]
                        starts = pa.array(docs.column("start").to_numpy() + row["first_token"])
                        yield pa.record_batch({"doc_id": docs.column("doc_id"), "start": starts, "n_tokens": docs.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64())})

    dealt = spread(files.select("path", "first_token"), "path")
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files (end id 0) and return the place and checksum of each, read from the files."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    folder = new_output_dir(spark, "llm/token_files")
    path = tokenizer_path or default_tokenizer("byte_bpe_50k.json")
    return read_token_index(write_token_files(docs, path, 0, folder))
