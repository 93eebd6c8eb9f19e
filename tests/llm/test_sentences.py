"""Ids equal those of the sentencepiece library, and texts come back from them."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from emporium.llm import sentences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "a", "  two  spaces ", "Line\nbreaks\r\n\tand tabs", "naïve façade — größer", "日本語のテキスト",
         "x" * 3000, "abcab" * 700, "\0 zero", "emoji 👩‍👩‍👧 joined", "<s> </s> <0x0A> <unk>", "1234567890" * 50, " " * 500]


@pytest.fixture(scope="module")
def model():
    return sentences.PieceModel(PATH)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


@pytest.mark.parametrize("text", TEXTS)
def test_ids_equal_the_library(model, library, text):
    assert model.encode(text) == library.encode(text)
    assert model.decode(model.encode(text)) == text


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aeinorst hlTHE.,'-0é\n"), max_size=200))
def test_any_text(text):
    model, library = test_any_text.models
    assert model.encode(text) == library.encode(text)
    assert model.decode(model.encode(text)) == text


test_any_text.models = sentences.PieceModel(PATH), SentencePieceProcessor(model_file=PATH)


def test_pieces_are_given_out_before_the_text_ends(model):
    first = next(model.pieces("▁the" * 40 + "x" * 100_000))
    assert first == "▁the"


def test_tables(spark):
    rows = [(1, "Some text", "x"), (1, "Some text", "x"), (2, None, None), (None, "no id", "y"), (3, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = sentences.decode(sentences.encode(docs, PATH), PATH).collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(
        [(1, "Some text"), (1, "Some text"), (2, ""), (None, "no id"), (3, "")], key=str)
    assert sentences.decode(sentences.encode(docs.limit(0), PATH), PATH).count() == 0
