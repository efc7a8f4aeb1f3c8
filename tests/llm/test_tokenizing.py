"""Tests that the lattice tokenizer's encoding and decoding match the SentencePiece library."""

import random
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
import sentencepiece

from chainmood.execution import create_small_df
from chainmood.llm.piece_model import UNIGRAM, PieceModel
from chainmood.llm.tokenizing import Codec, decode, encode
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, edge_case_rows
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.load(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def concatenate_random_pieces(model, count):
    """Concatenate random vocabulary pieces to exercise merges across piece boundaries."""
    rng = random.Random(1)
    pieces = [*model.text_pieces(), *[" "] * 3000, *["\n", "𝔘"] * 300]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(9))) for _ in range(count)]
    return texts + [
        "".join(rng.choices("ae= -.", k=rng.randrange(60))) for _ in range(count)
    ]


@pytest.mark.parametrize("block", [1000, 2**18])
def test_encode_matches_sentencepiece_regardless_of_block_size(model, library, block):
    texts = [
        *concatenate_random_pieces(model, 400),
        *filter(None, EDGE_CASE_TEXTS),
        *(" " * n for n in range(40)),
    ]
    with mock.patch("chainmood.llm.piece_lattice.BLOCK_CHARACTERS", block):
        ids = Codec(model).encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert Codec(model).decode(ids).to_pylist() == texts


def test_decode_matches_sentencepiece_for_random_ids(model, library):
    rng = random.Random(2)
    candidate_ids = [*range(259, 32_000, 97), *[0, 1, 2, 13, 35, 259, 28_705] * 20]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(500)]
    assert Codec(model).decode(pa.array(sequences)).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]


def test_unigram_model_selects_most_likely_segmentation(model):
    rng = random.Random(3)
    scores = tuple(-rng.uniform(1, 9) for _ in model.pieces)
    unigram = replace(model, algorithm=UNIGRAM, scores=scores, dummy_prefix=False)
    vocab = unigram.text_pieces()
    texts = ["internationalization", "  the theatre", "aaaaaaaaa"]
    for text, ids in zip(texts, Codec(unigram).encode(pa.array(texts)).to_pylist()):
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            starts = [start for start in range(end) if text[start:end] in vocab]
            best_scores.append(
                max(
                    best_scores[start] + scores[vocab[text[start:end]]]
                    for start in starts
                )
            )
        assert "".join(model.pieces[n] for n in ids) == text
        assert sum(scores[n] for n in ids) == pytest.approx(best_scores[-1])


def test_rejects_model_that_normalizes_whitespace(model_path):
    remove_extra_whitespace_spec = bytes([0x1A, 2, 0x20, 1])
    with pytest.raises(ValueError, match="whitespace"):
        PieceModel.parse(Path(model_path).read_bytes() + remove_extra_whitespace_spec)


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [*edge_case_rows(), (300, "a▁b")]
    encoded_df = encode(documents(spark, rows), model, verify=True, keep_text=False)
    expected = []
    for doc_id, text in rows:
        ids = None if text is None else library.encode(text)
        decoded_text = text and text.replace("▁", " ")
        token_count = None if ids is None else len(ids)
        expected.append((doc_id, ids, token_count, text == decoded_text, decoded_text))
    assert_same_rows(decode(encoded_df, model), expected)


def test_invalid_ids_decode_to_placeholder_characters(spark, model):
    ids_df = create_small_df(
        spark, [[[None, -1, 32_000]], [[3 + 0xFF]]], "token_ids array<int>"
    )
    assert_same_rows(
        decode(ids_df.coalesce(1), model).select("text"), [[" ⁇ " * 3], ["\ufffd"]]
    )
