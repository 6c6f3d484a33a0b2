"""Load public, pretrained tokenizer vocabularies from caller-specified files."""

import base64
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken

# Pre-tokenization regex, applied before the byte-level BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Tokenizer(NamedTuple):
    """An ``encode`` function for words and a ``fallback`` mask marking byte-fallback tokens."""

    encode: Callable[[list[str]], list[list[int]]]
    fallback: np.ndarray


class Vocabulary(NamedTuple):
    """A SentencePiece ``.model`` or ``.tiktoken`` file, sent to executors as bytes, not a path."""

    name: str
    content: bytes

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that encodes each word as if it had a leading space."""
        if self.name.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(
                model_proto=self.content, num_threads=1
            )
            fallback = [
                model.is_byte(i) or model.is_unknown(i) for i in range(len(model))
            ]
            return Tokenizer(model.encode, np.array(fallback))
        lines = map(bytes.split, self.content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encode = tiktoken.Encoding(
            self.name, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        fallback = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            fallback[rank] = token.decode(errors="ignore").encode() != token
        return Tokenizer(lambda words: [encode(" " + word) for word in words], fallback)

    def piece_probabilities(self) -> dict[bytes, float]:
        """Return unigram probabilities for a SentencePiece model's pieces, keyed by UTF-8 bytes.

        Unigram model scores are log probabilities, except that user-defined symbols score 0 and
        are treated as the rarest piece. BPE model scores are integers that only rank the pieces,
        so their probabilities are derived from Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        else:
            scores[scores == 0] = scores.min()
        pieces = (model.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        return dict(zip(pieces, np.exp(scores - np.logaddexp.reduce(scores)).tolist()))


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load the vocabulary file ``name`` from a local ``directory`` (default: ``$TOKENIZER_DIR``)."""
    if not name.endswith((".model", ".tiktoken")):
        raise ValueError(f"{name!r} is neither a .model nor a .tiktoken file.")
    return Vocabulary(
        name, Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
    )
