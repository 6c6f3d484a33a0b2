"""Dictionary-encode the words in a block of texts, so each word is processed once per block.

A word is a run of characters other than the space and U+0009 to U+000D.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = " \t\n\v\f\r"


class TokenizedTexts(NamedTuple):
    """A block's vocabulary (``distinct``) and each text's indices into it (``by_text``)."""

    distinct: pa.Array
    by_text: list[np.ndarray]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` on whitespace. The array must be non-empty and contain no nulls."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary, np.split(ids, word_lists.offsets.to_numpy()[1:-1])
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each string."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def count_repeated_trigram_words(ids: np.ndarray) -> int:
    """Count the words that belong to a trigram occurring more than once in the text."""
    if len(ids) < 4:
        return 0
    base = int(ids.max()) + 1
    bigrams = ids[:-2] * base + ids[1:-1]
    if base**3 >= 2**63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * base + ids[2:]
    order = np.argsort(trigrams)
    duplicate_indices = np.flatnonzero(np.diff(trigrams[order]) == 0)
    starts = np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    covered = np.zeros(len(ids), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return int(np.count_nonzero(covered))


def line_counts(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))
