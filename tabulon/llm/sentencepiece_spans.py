"""SentencePiece encoding that maps every piece back to the bytes it came from.

A SentencePiece model first rewrites the text by a compiled character map: at
each place the longest mapped prefix is replaced.  The normaliser here does that
step itself and notes the source offset of every character it puts out, so a
piece of the rewritten text can be traced to a byte span of the original.  The
``sentencepiece`` library, with its own rewriting switched off, then finds the
pieces of the rewritten text, word by word through a cache.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabulon.llm.pieces import PieceEncoder, default_tokenizer
from tabulon.llm.tables import keyed_texts, read_columns

#: SentencePiece's letter for a space.
SPACE = "▁"

# Field numbers of the public sentencepiece_model.proto.
_PIECES, _NORMALIZER = 1, 3
_CHARS_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol-buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(message):
        key, at = varint(at)
        number, kind = key >> 3, key & 7
        if kind == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = message[at : at + size], at + size
        yield number, value


class CharacterMap:
    """Compiled character map: a double-array trie from UTF-8 prefixes to their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = array("I", compiled[4 : 4 + size])
        self.texts = compiled[4 + size :]
        # ASCII characters that stay as they are whatever ASCII character follows.
        stay = [c for c in range(32, 127) if not any(self._next(self._next(0, c), d) for d in range(128)) and self._kept(c)]
        chars = b"".join(re.escape(bytes([c])) for c in stay)
        self.plain = re.compile(b"[" + chars + rb"]+(?=[\x00-\x7f]|\Z)") if stay else re.compile(rb"(?!)")

    def _kept(self, char: int) -> bool:
        replacement, _ = self.longest(bytes([char]), 0)
        return replacement in (None, bytes([char]))

    def _next(self, node: int | None, byte: int) -> int | None:
        """The node that ``byte`` leads to from ``node``; 0 is the root."""
        if node is None:
            return None
        unit = self.units[node]
        at = node ^ ((unit >> 10) << ((unit & 512) >> 6)) ^ byte
        return at if at < len(self.units) and self.units[at] & 0x800000FF == byte else None

    def longest(self, data: bytes, at: int) -> tuple[bytes | None, int]:
        """Replacement and length of the longest mapped prefix of ``data`` from ``at`` on; (None, 0) if there is none."""
        node, found, length = 0, None, 0
        for n, byte in enumerate(data[at : at + 64], 1):
            node = self._next(node, byte)
            if node is None:
                break
            unit = self.units[node]
            if unit >> 8 & 1:
                found, length = self.units[node ^ ((unit >> 10) << ((unit & 512) >> 6))] & 0x7FFFFFFF, n
        if found is None:
            return None, 0
        return self.texts[found : self.texts.index(0, found)], length


def _widths(text: str) -> np.ndarray:
    """UTF-8 bytes of each character."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF).astype(np.int64)


class Normalizer:
    """Rewrites a text as the model asks, keeping the source offset of every character."""

    def __init__(self, spec: dict[int, int | bytes], symbols: list[str]):
        compiled = spec.get(_CHARS_MAP, b"")
        self.map = CharacterMap(compiled) if compiled else None
        self.prefix, self.squeeze = bool(spec.get(_DUMMY_PREFIX, 1)), bool(spec.get(_REMOVE_EXTRA_SPACES, 1))
        longest_first = sorted((re.escape(s.encode()) for s in symbols), key=len, reverse=True)
        self.symbols = re.compile(b"|".join(longest_first)) if symbols else None

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """(rewritten text with plain spaces, source byte offset of each of its characters and of its end)."""
        if self.map:
            out, starts, end = self._mapped(text.encode())
        else:
            out, ends = text, np.cumsum(_widths(text))
            starts, end = np.concatenate([[0], ends[:-1]]) if text else ends, int(ends[-1]) if text else 0
        out = out.replace(SPACE, " ")
        if self.squeeze and out:
            spaces = np.frombuffer(out.encode("utf-32-le"), "<u4") == 32
            kept = ~(spaces & np.concatenate([[True], spaces[:-1]]))
            if spaces[-1] and kept.any():
                last = np.flatnonzero(~spaces)[-1] + 1
                kept[last:], end = False, int(starts[last])
            out, starts = " ".join(out.split(" ")) if kept.all() else "".join(c for c, k in zip(out, kept, strict=True) if k), starts[kept]
        if self.prefix and out:
            out, starts = " " + out, np.concatenate([starts[:1], starts])
        return out, np.append(starts, end)

    def _mapped(self, data: bytes) -> tuple[str, np.ndarray, int]:
        parts, starts, at = [], [], 0
        while at < len(data):
            if self.symbols and (m := self.symbols.match(data, at)):
                part, used = m[0].decode(), len(m[0])
            elif m := self.map.plain.match(data, at):
                parts.append(m[0].decode())
                starts.append(np.arange(at, m.end()))
                at = m.end()
                continue
            else:
                replacement, used = self.map.longest(data, at)
                if replacement is None:
                    used = 1 + sum(data[at] >= least for least in (0xC0, 0xE0, 0xF0))
                    replacement = data[at : at + used]
                part = replacement.decode()
            parts.append(part)
            starts.append(np.full(len(part), at))
            at += used
        return "".join(parts), np.concatenate(starts).astype(np.int64) if starts else np.zeros(0, np.int64), at


class SpanEncoder:
    """Encodes texts to ids and the source byte span of each id."""

    def __init__(self, path: str | None = None, model: bytes | None = None):
        from sentencepiece import SentencePieceProcessor

        if model is None:
            with open(path, "rb") as file:
                model = file.read()
        self.library = SentencePieceProcessor(model_proto=model)
        fields = list(_fields(model))
        pieces = [dict(_fields(v)) for k, v in fields if k == _PIECES]
        symbols = [p[_PIECE_TEXT].decode() for p in pieces if p.get(_PIECE_TYPE) == _USER_DEFINED]
        self.normalize = Normalizer({k: v for f, spec in fields if f == _NORMALIZER for k, v in _fields(spec)}, symbols)
        # A later message of the same field overrides the model's own rewriting: no map, no prefix, all spaces kept.
        plain = bytes([_CHARS_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _REMOVE_EXTRA_SPACES << 3, 0, _ESCAPE_SPACES << 3, 1])
        self.inner = SentencePieceProcessor(model_proto=model + bytes([_NORMALIZER << 3 | 2, len(plain)]) + plain)
        texts = [self.inner.id_to_piece(i) for i in range(self.inner.vocab_size())]
        self.unknown = self.inner.unk_id()
        # Of a character spelled in byte pieces, the first byte carries the span.
        spelled = [int(t[3:5], 16) if self.inner.is_byte(i) else None for i, t in enumerate(texts)]
        self.lengths = np.array([len(t) if b is None else not 0x80 <= b < 0xC0 for t, b in zip(texts, spelled, strict=True)], np.uint64)
        splits = not any(SPACE in t.lstrip(SPACE) for t in texts)
        self.encode_text = PieceEncoder(self._coded) if splits else self._coded

    def _coded(self, text: str) -> bytes:
        """Each id with its length in characters in the upper half, as unsigned 64-bit integers."""
        ids = np.array(self.inner.encode(text), np.uint64)
        lengths = self.lengths[ids.astype(np.int64)]
        if (ids == self.unknown).any():
            found = self.inner.encode(text, out_type="immutable_proto").pieces
            lengths = np.array([p.end - p.begin for p in found], np.uint64)
        return (lengths << np.uint64(32) | ids).tobytes()

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, first byte, end byte) of the pieces of ``text``."""
        rewritten, offsets = self.normalize(text)
        coded = np.frombuffer(self.encode_text(rewritten), np.uint64)
        ends = np.cumsum(coded >> np.uint64(32)).astype(np.int64)
        bounds = offsets[np.concatenate([[0], ends])]
        return coded.astype(np.uint32), bounds[:-1], bounds[1:]


@lru_cache(maxsize=2)
def span_encoder(path: str) -> SpanEncoder:
    """One encoder per Python worker: its cache serves all tasks that the worker runs."""
    return SpanEncoder(path)


def _encoded(batch: pa.RecordBatch, encoder: SpanEncoder) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids with begin and end id, and their spans, for each text of ``batch``."""
    begin, end = encoder.library.bos_id(), encoder.library.eos_id()
    for text in batch.column("text"):
        ids, first, last = encoder(text.as_py())
        size = last[-1:] if len(last) else np.zeros(1, np.int64)
        zero = np.zeros(1, np.int64)
        yield (
            np.concatenate([[begin], ids, [end]]).astype("<u4"),
            np.concatenate([zero, first, size]), np.concatenate([zero, last, size]),
        )


def encode_with_spans(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) to ``ids``, ``first_byte`` and ``end_byte`` arrays, begin and end id included.

    A null text counts as empty and gives the begin and end id alone.  Rows that
    repeat are encoded as often as they occur; other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = span_encoder(model_path)
        for batch in batches:
            rows = [[a.astype(np.int64) for a in row] for row in _encoded(batch, encoder)]
            columns = [pa.array(c, pa.list_(pa.int64())) for c in (zip(*rows, strict=True) if rows else [[]] * 3)]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=["doc_id", "ids", "first_byte", "end_byte"])

    return keyed_texts(docs).mapInArrow(encode, "doc_id long, ids array<long>, first_byte array<long>, end_byte array<long>")


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode ``docs`` as :func:`encode_with_spans` does, decode the ids again, and return digests of both.

    ``n_bytes`` is how many bytes of the text the pieces' spans cover.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sha = span_encoder(model_path), lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            rows = []
            for ids, first, end in _encoded(batch, encoder):
                decoded = encoder.library.decode(ids.tolist())
                rows.append((len(ids), sha(ids), sha(decoded.encode()), int((end - first).sum())))
            n, of_ids, of_text, covered = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(n, pa.int64()), "ids_sha256": pa.array(of_ids, pa.string()),
                "decoded_sha256": pa.array(of_text, pa.string()), "n_bytes": pa.array(covered, pa.int64()),
            })

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes long"
    return keyed_texts(docs).mapInArrow(digest, schema)


def document_encodings(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    return encoding_digests(docs, model_path or default_tokenizer("piece_bpe_32k.model"))
