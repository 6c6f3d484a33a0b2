"""Tests for piece probabilities from SentencePiece models. The models built here are synthetic."""

import math
import struct

import pytest

from armslength.llm.vocabularies import Vocabulary

# Piece type enum values in the SentencePiece model format.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4

PIECE_PROBABILITIES = {"▁": 0.1, "▁a": 0.4, "b": 0.3, "ab": 0.2}


def make_unigram_vocabulary(*extra_pieces):
    """Build a vocabulary from ``PIECE_PROBABILITIES``, encoding the model protobuf by hand."""
    pieces = [("<unk>", 0.0, UNKNOWN), ("</s>", 0.0, CONTROL), *extra_pieces]
    pieces += [
        (piece, math.log(prob), NORMAL) for piece, prob in PIECE_PROBABILITIES.items()
    ]

    def encode_first_field(value):
        return bytes([0x0A, len(value)]) + value

    messages = [
        encode_first_field(piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in pieces
    ]
    return Vocabulary("unigram.model", b"".join(map(encode_first_field, messages)))


def test_unigram_scores_are_interpreted_as_log_probabilities():
    expected = {b" ": 0.1, b" a": 0.4, b"b": 0.3, b"ab": 0.2}
    assert make_unigram_vocabulary().piece_probabilities() == pytest.approx(expected)


def test_unscored_special_token_gets_minimum_piece_probability():
    probs = make_unigram_vocabulary(("<mask>", 0.0, USER_DEFINED)).piece_probabilities()
    assert probs[b"<mask>"] == probs[b" "] == pytest.approx(0.1 / 1.1)


def test_merge_ranks_follow_zipfs_law(pieces):
    probs = sorted(pieces.piece_probabilities().values(), reverse=True)
    assert sum(probs) == pytest.approx(1)
    assert [probs[0] / probs[rank] for rank in (1, 9, 999)] == pytest.approx(
        [2, 10, 1_000]
    )
