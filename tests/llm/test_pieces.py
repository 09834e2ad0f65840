"""Piece encoding against the model's own library, and the exact way back."""

from __future__ import annotations

import os

import pytest

from helioframe.llm.pieces import MODEL, Packing, Pieces, decode, encode

from .conftest import ODD


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def test_ids_equal_the_library_and_decode_gives_texts_back(made, prose, path):
    from sentencepiece import SentencePieceProcessor

    library, pieces = SentencePieceProcessor(model_file=path), Pieces.load(path)
    texts = [*ODD, *(prose(200, i) for i in range(5)), "Two  spaces,   three; tabs\t\tand\n\n lines \n", " leading", "naïve façade — 10,000 €", "x\u0000y", "▁"]
    docs = made([*enumerate(texts), (None, "no id"), (3, "one")])
    rows = encode(docs, pieces, Packing(pack_bytes=3000))
    got = sorted(((r.doc_id if r.doc_id is not None else -1), r.ids, r.n_tokens) for r in rows.collect())
    want = sorted((i, None if t is None else library.encode(t), 0 if t is None else len(library.encode(t))) for i, t in [*enumerate(texts), (-1, "no id"), (3, "one")] if t != "▁")
    assert [g for g in got if g[0] != texts.index("▁")] == want
    back = {r.doc_id: r.text for r in decode(rows.filter("doc_id is not null"), pieces).collect()}
    assert all(back[i] == t for i, t in enumerate(texts) if t != "▁")


def test_runs_without_spaces_are_cut_but_come_back(made, path):
    pieces = Pieces.load(path)
    text = "abcé" * 3000
    assert decode(encode(made([text]), pieces), pieces).first().text == text
    assert encode(made([text]).limit(0), pieces).count() == 0


def test_long_runs_without_spaces_have_the_ids_of_the_library(made, path):
    import base64
    import random

    from sentencepiece import SentencePieceProcessor

    library, pieces = SentencePieceProcessor(model_file=path), Pieces.load(path)
    # Made-up runs: an address, encoded bytes, joined words, and characters of several bytes.
    texts = ["https://a.example/" + "/".join(["section", "international", "information"] * 40), base64.b64encode(random.Random(1).randbytes(6000)).decode(), "theinternationalstandard" * 60, "a " + "naïvefaçade漢字🙂" * 50, "=" * 3000]
    rows = encode(made(texts), pieces).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode(t) for i, t in enumerate(texts)}
