"""SentencePiece spans against the library, with and without a compiled character map."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tabulon.llm.pieces import default_tokenizer
from tabulon.llm.sentencepiece_spans import _NORMALIZER, Normalizer, SpanEncoder, _fields, encode_with_spans, encoding_digests
from tests.llm.rows import ODD_TEXTS, documents

PATH = default_tokenizer("piece_bpe_32k.model")
#: Made up for the test: characters that the map rewrites, joins, splits or drops.
MAPPED_TEXTS = ["ﬁne ½ cup", "e\u0301te\u0301  ①②", "ｆｕｌｌ　ｗｉｄｔｈ", "a\u00a0b\u200bc", "\tx\n y ", "㌔ and ㍿!", "don’t — “q”", "Ａ\u0301"]


@pytest.fixture(scope="module")
def model():
    with open(PATH, "rb") as file:
        return file.read()


def test_ids_and_digests_equal_the_library(spark, tiny_dir):
    library = SentencePieceProcessor(model_file=PATH)
    texts = ODD_TEXTS + [r[0] for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("text").collect()]
    got = {r["doc_id"]: r for r in encoding_digests(documents(spark, texts), PATH).collect()}
    assert len(got) == len(texts)
    for doc_id, text in enumerate(texts, 1):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        row = got[doc_id]
        assert row["n_tokens"] == len(ids) and row["n_bytes"] == len((text or "").encode())
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_spans_join_up_to_the_text(spark):
    texts = dict(enumerate(ODD_TEXTS, 1))
    for row in encode_with_spans(documents(spark), PATH).collect():
        data = (texts[row["doc_id"]] or "").encode()
        assert b"".join(data[a:b] for a, b in zip(row["first_byte"], row["end_byte"], strict=True)) == data


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc", "nmt_nfkc_cf"])
def test_character_map_equals_the_library(rule, model, spark, tiny_dir):
    mapped = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    spec = next(v for k, v in _fields(mapped.serialized_model_proto()) if k == _NORMALIZER)
    normalize = Normalizer(dict(_fields(spec)), [])
    texts = MAPPED_TEXTS + [t for t in ODD_TEXTS if t] + [r[0] for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").select("text").limit(40).collect()]
    for text in texts:
        out, starts = normalize(text)
        assert out.replace(" ", "▁") == mapped.normalize(text), text
        assert len(starts) == len(out) + 1 and (np.diff(starts) >= 0).all() and starts[-1] <= len(text.encode())


def test_spans_of_rewritten_characters(model):
    mapped = SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    spec = next(v for k, v in _fields(mapped.serialized_model_proto()) if k == _NORMALIZER)
    size, head = len(spec), [_NORMALIZER << 3 | 2]
    while size > 127:
        head.append(size & 127 | 128)
        size >>= 7
    encoder = SpanEncoder(model=model + bytes([*head, size]) + spec)
    text = "ﬁne  ½ cup"
    ids, first, end = encoder(text)
    assert ids.tolist() == encoder.library.encode(text)
    spans = [text.encode()[a:b].decode() for a, b in zip(first, end, strict=True)]
    assert "".join(spans) == text and any("½" in s for s in spans)


def test_no_documents(spark):
    assert encoding_digests(documents(spark).limit(0), PATH).count() == 0
