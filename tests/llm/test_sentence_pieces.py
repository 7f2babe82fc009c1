"""The flat-array piece encoder against the sentencepiece library."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm.sentence_pieces import PieceModel, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

#: Made-up texts: nulls, runs of spaces, characters without a piece, special strings.
ODD = [
    None, "", " ", "a", "▁", "▁▁▁ a", "\x00", "\n\n  x", " " * 40, "a" + " " * 33 + "b", " " * 17 + "é", " " * 5000 + "the",
    "日本語テキスト", "a" * 5000, "<s> </s> <unk> <0x41>", "ﬁ é x", "\U0001f600 hi\U0001f600\U0001f600", "tab\tand\r\nlines",
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(Path(MODEL).read_bytes())


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def _same(model, library, texts):
    ids, first = model.encode(pa.array(texts, pa.string()))
    expected = library.encode([t or "" for t in texts])
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == expected
    assert model.decode(ids, first) == [library.decode(x) for x in expected]


def test_odd_texts(model, library):
    _same(model, library, ODD)


def test_random_pieces(model, library):
    chance = random.Random(7)
    pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
    _same(model, library, ["".join(chance.choices(pieces, k=chance.randrange(30))) for _ in range(3000)])
    _same(model, library, ["".join(chance.choices("etaoinshrdlu", k=300)) for _ in range(300)])


@settings(max_examples=100, deadline=None)
@given(texts=st.lists(st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" ▁ae"), max_size=60), max_size=8))
def test_any_text(model, library, texts):
    _same(model, library, texts)


def test_decodes_bytes_that_are_no_text(model, library):
    rows = [[model.byte[b] for b in row] for row in ([0xC3], [0xE2, 0x82], [0xE2, 0x82, 0xAC], [0x20, 0xFF, 0x41])]
    rows = [[int(i) for i in row] for row in rows]
    first = np.append(0, np.cumsum([len(r) for r in rows]))
    assert model.decode(np.array(sum(rows, [])), first) == [library.decode(r) for r in rows]


def test_documents_round_trip(spark, library):
    texts = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(ODD)] + [(None, "x", None)], "doc_id long, text string, ids array<int>")
    got = encode_pieces(texts, MODEL).collect()
    assert len(got) == len(ODD) + 1
    for row in got:
        text = "x" if row.doc_id is None else ODD[row.doc_id] or ""
        assert row.ids == library.encode(text)
        assert row.decoded == text.replace("▁", " ")


def test_refuses_other_tables(model):
    with pytest.raises(Exception, match="."):
        PieceModel(b"not a model")
