"""Piece encoding against the model's own library: ids, source spans and round trips."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
import sentencepiece

from bozor.llm.piece_encoding import NORMALIZER, PieceEncoder, _field, _fields, document_pieces, encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up text with blanks at the ends, marks that join letters, wide forms, control characters and rare scripts.
ODD = [
    "", " ", "  a  b ", "▁", " ▁ ▁", "a▁", "plain words", "Ａ１ ﬁne ½ ﷺ ㍿", "é À́x́", "　wide　 blank ",
    "tab\tnew\nline\r\n", "zero\0byte", "soft­hyphen ​zero", "¨ leading mark", "𝔘𝔫𝔦 🙂🏽 𒀀", "한국어 각 각", "</s> <s> <0x41>", "x" * 3000 + " " * 40 + "é" * 500,
]


def odd_texts():
    pick = random.Random(4)
    letters = "ab  \n\t é̀ÀﬁＡ½¨▁한각ｶﾞ🙂 ​,." + "xyz"
    return ODD + ["".join(pick.choice(letters) for _ in range(pick.randint(1, 60))) for _ in range(400)]


def model_with(rule: str | None, **flags) -> bytes:
    """The stored model, or the same pieces with another compiled character map and other rules for blanks."""
    with open(MODEL, "rb") as file:
        model = file.read()
    if rule is None:
        return model
    other = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    compiled = next(dict(_fields(value))[2] for field, value in _fields(other) if field == NORMALIZER)
    blanks = b"".join(bytes([number * 8, flags.get(name, 1)]) for number, name in ((3, "prefix"), (4, "squeeze"), (5, "escape")))
    parts = [(field, value) for field, value in _fields(model) if field != NORMALIZER]
    return b"".join(_field(field, value) for field, value in parts) + _field(NORMALIZER, _field(2, compiled) + blanks)


@pytest.mark.parametrize(
    "rule, flags", [(None, {}), ("nmt_nfkc", {}), ("nfkc_cf", {"squeeze": 0}), ("nmt_nfkc_cf", {"prefix": 0}), ("identity", {})]
)
def test_ids_and_spans_equal_the_library(rule, flags):
    model = model_with(rule, **flags)
    own, library = PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in odd_texts():
        ids, bounds = own.encode(text)
        wanted = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [piece.id for piece in wanted], repr(text)
        assert bounds.tolist()[:-1] == [piece.begin for piece in wanted], repr(text)
        assert bounds.tolist()[1:] == [piece.end for piece in wanted], repr(text)


def test_documents_of_any_kind(spark, odd_docs, odd_texts, no_docs):
    found = encode_documents(odd_docs, MODEL).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    wanted = [(i, library.encode(text or "", add_eos=True)) for i, text, _ in odd_texts]
    assert sorted((r.doc_id or 0, r.ids) for r in found) == sorted((i or 0, ids) for i, ids in wanted)
    assert all(len(r.bounds) == len(r.ids) + 1 for r in found)
    assert encode_documents(no_docs, MODEL).count() == 0


def test_stored_documents_come_back_whole(spark, small_dir):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = document_pieces(spark, small_dir).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id], add_eos=True)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == sha256(texts[row.doc_id].encode()).hexdigest()
