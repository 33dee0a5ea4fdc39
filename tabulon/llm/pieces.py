"""Subword encoding of many texts through a bounded cache of space-separated pieces.

Byte-level BPE and SentencePiece BPE never merge across a single space that
stands between two other characters, so the ids of a text are the ids of its
space-separated pieces, one after the other.  Words recur far more often than
texts, so most pieces come from the cache; the tokenizer library encodes the
rest.  A text where a space touches other white space is encoded whole.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable
from functools import lru_cache

#: Pieces that one cache holds at most (about 200 bytes each); later new ones are encoded each time.
MAX_CACHED_PIECES = 1_000_000

#: White space to some tokenizers' patterns though not to str.isspace().
_OTHER_SPACES = "\u180e\u200b\ufeff"


#: Letters before this one are letters to every version of Unicode.
_LATIN_END = "\u0250"


class _Unsplittable(Exception):
    """A space touches other white space, where a pattern may join them."""


class _Cache(dict):
    """Encoded pieces; ``prefix`` is what stands before each piece in its text.

    ``encode_word`` encodes the prefix and a word of Latin letters.  If it is
    given, the tokenizer must split such a word from punctuation after it, and
    then "word," takes the ids of "word" and of ",".
    """

    def __init__(self, encode: Callable[[str], bytes], prefix: str, encode_word: Callable[[str], bytes] | None = None):
        super().__init__()
        self.encode, self.prefix, self.encode_word = encode, prefix, encode_word
        self.marks: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if piece.strip() != piece or piece.strip(_OTHER_SPACES) != piece or not piece:
            raise _Unsplittable
        word = piece.rstrip(string.punctuation) if self.encode_word else ""
        if not (word.isalpha() and max(word) < _LATIN_END):
            coded = self.encode(self.prefix + piece)
        elif word == piece:
            coded = self.encode_word(piece)
        else:
            marks = piece[len(word) :]
            if marks not in self.marks and len(self.marks) < MAX_CACHED_PIECES // 10:
                self.marks[marks] = self.encode(marks)
            coded = self[word] + (self.marks.get(marks) or self.encode(marks))
        if len(self) < MAX_CACHED_PIECES:
            self[piece] = coded
        return coded


class PieceEncoder:
    """Encodes texts with ``encode``, which gives the coded ids of one string as bytes."""

    def __init__(self, encode: Callable[[str], bytes], encode_spaced_word: Callable[[str], bytes] | None = None):
        self.whole = encode
        self.first, self.rest = _Cache(encode, ""), _Cache(encode, " ", encode_spaced_word)

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.rest.__getitem__, rest))
        except _Unsplittable:
            return self.whole(text)


@lru_cache(maxsize=2)
def byte_bpe_encoder(path: str) -> PieceEncoder:
    """Encoder of a ``tokenizers`` file; ids come as little-endian unsigned 32-bit integers.

    One per Python worker: its cache serves all tasks that the worker runs.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model, letters = tokenizer.model, byte_letters()
    whole = lambda s: array("I", tokenizer.encode(s, add_special_tokens=False).ids).tobytes()
    word = lambda s: array("I", [t.id for t in model.tokenize(f" {s}".encode().decode("latin-1").translate(letters))]).tobytes()
    return PieceEncoder(whole, word)


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255) or b == 173]
    return {b: 256 + n for n, b in enumerate(hidden)}


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size()


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
