"""Subword segmentation lattices with forward-backward inference, vectorized over blocks of words."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from armslength.llm.batches import iter_block_slices
from armslength.llm.words import as_bytes

_LATTICE_BYTES = 1 << 18
_RUN_BYTES, _LEAD_IN_BYTES = 8_192, 1_024


class TrieLevel(NamedTuple):
    """Prefixes of one length: ``keys`` (256 * parent + last byte) and ``pieces`` (ID, or -1)."""

    keys: np.ndarray
    pieces: np.ndarray


def build_trie(pieces: Sequence[bytes]) -> list[TrieLevel]:
    """Build a trie that maps each piece to its index. Pieces must not contain a newline."""
    piece_ids = {piece: index for index, piece in enumerate(pieces)}
    levels, parents = [], {b"": 0}
    for length in range(1, max(map(len, pieces)) + 1):
        prefixes = sorted({piece[:length] for piece in pieces if len(piece) >= length})
        keys = [256 * parents[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        levels.append(
            TrieLevel(
                np.array(keys), np.array([piece_ids.get(p, -1) for p in prefixes])
            )
        )
        parents = {prefix: index for index, prefix in enumerate(prefixes)}
    return levels


def log_marginals(
    words: pa.Array, trie: list[TrieLevel], log_p: np.ndarray
) -> np.ndarray:
    """Return each space-prefixed word's log probability, marginalized over all segmentations."""
    total = np.zeros(len(words))
    for word_ids, signs, lattice in _build_lattices(words, trie):
        np.add.at(total, word_ids, signs * lattice.log_marginals(log_p))
    return total


def expected_uses(
    words: pa.Array, word_counts: np.ndarray, trie: list[TrieLevel], log_p: np.ndarray
) -> np.ndarray:
    """Return the expected count of each piece, weighting the words by ``word_counts``."""
    lattices = _build_lattices(words, trie)
    piece_counts = sum(
        lattice.expected_uses(log_p, signs * word_counts[word_ids])
        for word_ids, signs, lattice in lattices
    )
    return np.maximum(piece_counts, 0)


def _build_lattices(
    words: pa.Array, trie: list[TrieLevel]
) -> Iterator[tuple[np.ndarray, np.ndarray, "_Lattice"]]:
    """Yield bounded-size lattices, with the word index and sign of each of their byte sequences.

    Very long words are split into chunks. The recursion's dependence on its starting point decays
    geometrically, so a chunk's contribution is the value of its left context and the chunk together,
    minus that of the context alone. Pieces that cross a chunk boundary thus count like any other.
    """
    sequences = [b" " + word for word in as_bytes(words)]
    word_ids = list(range(len(words)))
    signs = [1] * len(words)
    for word_id in np.flatnonzero(pc.binary_length(words).to_numpy() >= _RUN_BYTES):
        full_word, sequences[word_id] = (
            sequences[word_id],
            sequences[word_id][:_RUN_BYTES],
        )
        for start in range(_RUN_BYTES, len(full_word), _RUN_BYTES):
            sequences += [
                full_word[start - _LEAD_IN_BYTES : end]
                for end in (start + _RUN_BYTES, start)
            ]
            word_ids += [word_id, word_id]
            signs += [1, -1]
    for rows in iter_block_slices(
        pa.array(sequences, pa.large_binary()), _LATTICE_BYTES
    ):
        yield np.array(word_ids[rows]), np.array(signs[rows]), _Lattice(
            sequences[rows], trie
        )


class _Lattice:
    """Segmentation lattice with a node at each byte boundary and an edge for each matching piece."""

    def __init__(self, sequences: list[bytes], trie: list[TrieLevel]) -> None:
        # The newline after each sequence is its final node and terminates every trie traversal.
        data = np.frombuffer(b"\n".join(sequences) + b"\n", np.uint8)
        self._last = np.flatnonzero(data == ord("\n"))
        self._first = np.append(0, self._last[:-1] + 1)
        depth = np.arange(len(data)) - np.repeat(
            self._first, self._last - self._first + 1
        )
        self._depth = depth.astype(np.min_scalar_type(depth.max()))

        edges = []
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        for length, level in enumerate(trie, 1):
            matches = pc.index_in(
                256 * node + data[start + length - 1], pa.array(level.keys)
            )
            node = matches.fill_null(-1).to_numpy()
            active = np.flatnonzero(node >= 0)
            start = start[active]
            node = node[active].astype(np.int64)
            terminal = np.flatnonzero(level.pieces[node] >= 0)
            edges.append(
                (
                    start[terminal],
                    start[terminal] + length,
                    level.pieces[node[terminal]],
                )
            )
        self._start, self._end, self._piece = map(np.concatenate, zip(*edges))

    def log_marginals(self, log_p: np.ndarray) -> np.ndarray:
        return self._sweep(log_p[self._piece], forward=True)[self._last]

    def expected_uses(self, log_p: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weight = log_p[self._piece]
        alpha = self._sweep(weight, forward=True)
        beta = self._sweep(weight, forward=False)
        sequence_ids = np.repeat(np.arange(len(counts)), self._last - self._first + 1)[
            self._start
        ]
        posterior = np.exp(
            alpha[self._start]
            + weight
            + beta[self._end]
            - alpha[self._last][sequence_ids]
        )
        return np.bincount(self._piece, posterior * counts[sequence_ids], len(log_p))

    def _sweep(self, weight: np.ndarray, forward: bool) -> np.ndarray:
        """Run a forward or backward pass, returning the log of the total path weight at each node.

        All sequences are processed together, one depth at a time. Edges leaving the same depth have
        distinct target nodes, so they can be accumulated in one vectorized update.
        """
        source, target = (
            (self._start, self._end) if forward else (self._end, self._start)
        )
        total = np.full(len(self._depth), -np.inf)
        total[self._first if forward else self._last] = 0.0
        order = np.argsort(self._depth[source], kind="stable")[:: 1 if forward else -1]
        source = source[order]
        target = target[order]
        weight = weight[order]
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(self._depth[source])) + 1).tolist(),
            len(order),
        ]
        for step in map(slice, boundaries, boundaries[1:]):
            incoming = total[source[step]] + weight[step]
            total[target[step]] = np.logaddexp(total[target[step]], incoming)
        return total
