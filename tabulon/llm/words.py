"""Words as numbers, so that whole texts become arrays of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of one text that are split into words at a time.
_PIECE = 1 << 22
#: Bytes of text that are held as numbers together; a longer text stands alone.
CHUNK_BYTES = 1 << 24


class Vocabulary(dict):
    """Numbers words (bytes) in the order in which they first occur."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def codes(self, text: bytes) -> np.ndarray:
        """The numbers of the words of ``text``, which ASCII white space separates."""
        parts, at = [np.zeros(0, np.int32)], 0
        while at < len(text):
            # Cut where a word ends, so that no word is split.
            end = at + _PIECE
            while end < len(text) and not text[end : end + 1].isspace():
                end += 1
            words = text[at:end].split()
            parts.append(np.fromiter(map(self.__getitem__, words), np.int32, len(words)))
            at = end
        return np.concatenate(parts)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that the texts of one piece hold about ``CHUNK_BYTES`` at most."""
    for batch in batches:
        if batch.num_rows:
            sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = np.flatnonzero(np.diff(sizes // CHUNK_BYTES)) + 1
            for first, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                yield batch.slice(first, end - first)
