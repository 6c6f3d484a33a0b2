"""Detect benchmark contamination in documents with a single Aho-Corasick scan of each text.

Documents and benchmark items are normalized alike: A to Z are lower-cased, and non-alphanumeric
ASCII characters separate words. A window is a word 13-gram of an item, or an entire shorter item.

An automaton of all windows would store each byte 13 times. Instead, each word is encoded as one
character and stored once: the automaton indexes the items' non-overlapping 7-grams (anchors), and
every window contains one. Each match is verified by an exact lookup of the surrounding windows in a
suffix array of the benchmark. The result is identical to searching for every window.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    try_element_at,
    when,
    xxhash64,
)

from armslength.llm.batches import apply_text_udf, share, whole_text
from armslength.llm.rows import ROW_COLUMN, pack_rows, unpack_rows
from armslength.llm.words import TokenizedTexts, as_bytes, split_words
from armslength.operators.skew import join_lookup
from armslength.sources.storage import materialize

WINDOW_WORDS = 13
WORDS_PER_HIT = 20

# An automaton uses about 15 times its input text size in memory in every Python worker.
AUTOMATON_TEXT_BYTES = 20 << 20

# Shorter passages count as this size, since they are padded to a full window.
_MIN_PASSAGE_BYTES = 64

_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_SPANS_TYPE = (
    "ARRAY<STRUCT<first_word: BIGINT, end_word: BIGINT, start: BIGINT, end: BIGINT>>"
)
_COLLECTED_FIELDS = ("spans", "item_ids")

# Words are hashed into a small alphabet because the automaton scans a state's edges linearly.
_ALPHABET_SIZE = 61

# Sentinel word IDs: out-of-vocabulary word, padding for short items, and end of item.
_UNKNOWN, _FILLER, _ITEM_END = -1, -2, -3


class WindowMatcher:
    """Aho-Corasick matcher for the windows of a set of ``(item_id, text)`` passages."""

    def __init__(
        self, passages: Sequence[tuple[str | None, str]], window_words: int
    ) -> None:
        self._width = window_words
        self._anchor_words = (window_words + 1) // 2
        self._item_ids, texts = zip((None, ""), *passages)
        self._vocabulary, ids_by_item = _split_normalized_words(
            [text.encode() for text in texts]
        )
        sizes = {min(len(word_ids), window_words) for word_ids in ids_by_item} - {0}
        self._opens_anchor = {
            size: np.zeros(len(self._vocabulary), bool) for size in sizes
        }

        self._starts = np.cumsum(
            [0] + [max(len(word_ids), window_words) + 1 for word_ids in ids_by_item]
        )
        self._words = np.full(self._starts[-1], _FILLER, np.int32)
        self._words[self._starts[1:] - 1] = _ITEM_END
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start, word_ids in zip(self._starts, ids_by_item):
            self._words[start : start + len(word_ids)] = word_ids
            encoded = _encode_words(word_ids)
            max_offset = max(len(word_ids) - self._anchor_words, 0)
            for offset in (
                range(0, max_offset + 1, self._anchor_words) if encoded else ()
            ):
                self._automaton.add_word(encoded[offset : offset + self._anchor_words])
                self._opens_anchor[min(len(word_ids), window_words)][
                    word_ids[offset]
                ] = True
        self._automaton.make_automaton()
        self._order = np.argsort(_keys(sliding_window_view(self._words, window_words)))

    def scan(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[int, list[tuple], list[str]]]:
        """Yield the word count, matched spans and matched item IDs for each text."""
        distinct_words, ids_by_text = _split_normalized_words(texts)
        vocab_ids = (
            pc.index_in(distinct_words, self._vocabulary).fill_null(_UNKNOWN).to_numpy()
        )
        for text, word_ids in zip(texts, ids_by_text):
            hit_mask = np.zeros(len(word_ids), bool)
            item_ids = set()
            for size, starts, passage_indices in self._occurrences(vocab_ids[word_ids]):
                for offset in range(size):
                    hit_mask[starts + offset] = True
                item_ids.update(self._item_ids[index] for index in passage_indices)
            yield len(word_ids), (
                _find_hit_spans(text, hit_mask) if item_ids else []
            ), sorted(item_ids - {None})

    def _occurrences(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each matched window size with its start offsets and source passage indices."""
        for size, starts in self._candidates(word_ids):
            padded = np.pad(word_ids, (0, self._width), constant_values=_UNKNOWN)
            windows = sliding_window_view(padded, self._width)[starts]
            windows[:, size:] = _FILLER
            benchmark_keys = _keys(sliding_window_view(self._words, self._width))
            low = benchmark_keys.searchsorted(_keys(windows), "left", self._order)
            high = benchmark_keys.searchsorted(_keys(windows), "right", self._order)
            if (is_match := low < high).any():
                positions = [
                    self._order[a:b] for a, b in set(zip(low[is_match], high[is_match]))
                ]
                passage_indices = (
                    self._starts.searchsorted(np.concatenate(positions), "right") - 1
                )
                yield size, starts[is_match], np.unique(passage_indices)

    def _candidates(self, word_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each window size with the start offsets of windows that contain an anchor match."""
        matches = (
            self._automaton.iter(_encode_words(word_ids)) if self._opens_anchor else ()
        )
        match_ends, match_lengths = np.fromiter(matches, np.dtype((np.int32, 2))).T
        for size, is_anchor_start in (
            self._opens_anchor.items() if len(match_ends) else ()
        ):
            anchors = (match_ends + 1 - match_lengths)[
                match_lengths == min(size, self._anchor_words)
            ]
            # Short answers encode to one or two characters, so false positives are common.
            anchors = anchors[is_anchor_start[word_ids[anchors]]]
            offsets = np.arange(self._anchor_words if size == self._width else 1)
            if len(anchors):
                yield size, np.unique((anchors[:, None] - offsets).clip(0))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    *,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate each row with its overlap with ``fields`` of ``benchmark``, e.g. question and answer.

    Adds ``n_words``; ``n_hit``, the number of words in any matched window; ``spans``, the maximal
    runs of such words, as zero-based ``[start, end)`` code point offsets into the original text;
    ``item_ids``, sorted as strings; and ``contaminated``, true if at least one in ``words_per_hit``
    words is matched. Items without words match nothing, duplicate items count once, and items with
    a null ``item_id`` are matched but not listed.

    A benchmark larger than ``automaton_bytes`` is split into shards, with one scan per shard.
    """
    annotated = _with_contamination(
        docs, benchmark, fields, window_words, words_per_hit, automaton_bytes
    )
    return unpack_rows(
        annotated, "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    *,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    annotated = _with_contamination(
        docs, benchmark, fields, window_words, words_per_hit, automaton_bytes
    )
    return unpack_rows(annotated.filter("NOT contaminated"))


def _with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window_words: int,
    words_per_hit: int,
    automaton_bytes: int,
) -> DataFrame:
    passages = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(whole_text, fields))).alias("text"),
    )
    *other_shards, last_shard = _parts(passages.distinct(), automaton_bytes)
    annotated = pack_rows(
        docs, digest=_text_hash(), scan=_match_windows(last_shard, window_words)
    )
    annotated = annotated.select(ROW_COLUMN, "digest", "scan.*")
    if other_shards:
        annotated = join_lookup(
            annotated,
            _find_hits_by_text(docs, other_shards, window_words),
            ["digest"],
            "left",
        )
        combined = {
            name: coalesce(concat(name, f"more_{name}"), name)
            for name in _COLLECTED_FIELDS
        }
        spans = _merge_spans(combined["spans"])
        item_ids = array_sort(array_distinct(combined["item_ids"]))
        annotated = annotated.withColumns({"spans": spans, "item_ids": item_ids})
    hit_count = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    contaminated = (col("n_hit") > 0) & (words_per_hit * col("n_hit") >= col("n_words"))
    return annotated.withColumn("n_hit", hit_count).withColumn(
        "contaminated", contaminated
    )


def _parts(passages: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the passages into shards that exceed ``max_bytes`` by at most one passage."""
    passage_bytes, num_shards = (
        greatest(octet_length("text"), lit(_MIN_PASSAGE_BYTES)),
        1,
    )
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
        shard_sizes = passages.groupBy(shard_id).agg(
            (F.sum(passage_bytes) - F.max(passage_bytes)).alias("size")
        )
        largest_size = shard_sizes.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return [passages.filter(shard_id == index) for index in range(num_shards)]
        num_shards = math.ceil(1.1 * num_shards * largest_size / max_bytes)


def _match_windows(shard: DataFrame, window_words: int) -> Column:
    matcher = share(shard.sparkSession, WindowMatcher(shard.collect(), window_words))
    return apply_text_udf(
        lambda texts: matcher.value.scan(as_bytes(texts)),
        f"n_words BIGINT, spans {_SPANS_TYPE}, item_ids ARRAY<STRING>",
    )


def _find_hits_by_text(
    docs: DataFrame, shards: list[DataFrame], window_words: int
) -> DataFrame:
    """Aggregate the matches from ``shards`` by text hash, omitting texts with no matches."""
    hits = []
    for shard in shards:
        scanned = docs.select(
            _text_hash().alias("digest"),
            _match_windows(shard, window_words).alias("scan"),
        )
        hits.append(materialize(scanned.filter("size(scan.spans) > 0").distinct()))
    agg_exprs = [
        flatten(collect_list(f"scan.{n}")).alias(f"more_{n}") for n in _COLLECTED_FIELDS
    ]
    return materialize(
        reduce(DataFrame.unionByName, hits).groupBy("digest").agg(*agg_exprs)
    )


def _text_hash() -> Column:
    return sha2(whole_text(), 256)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", span.end_word).withField("end", span.end)
        return (
            when(
                last.isNull() | (span.first_word > last.end_word),
                array_append(acc, span),
            )
            .when(span.end_word <= last.end_word, acc)
            .otherwise(array_append(F.slice(acc, 1, F.size(acc) - 1), extended))
        )

    return aggregate(array_sort(spans), array().cast(_SPANS_TYPE), merge_span)


def _split_normalized_words(texts: Sequence[bytes]) -> TokenizedTexts:
    return split_words(
        pa.array(
            [text.translate(_NORMALIZATION_TABLE) for text in texts], pa.large_string()
        )
    )


def _encode_words(word_ids: np.ndarray) -> str:
    """Encode each word ID as one character, using a space for out-of-vocabulary words."""
    char_codes = np.where(word_ids == _UNKNOWN, 0, 1 + word_ids % _ALPHABET_SIZE) + ord(
        " "
    )
    return char_codes.astype(np.uint8).tobytes().decode()


def _keys(windows: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of each row of word IDs as a single sort key."""
    return windows.view(f"S{windows.shape[1] * windows.itemsize}")[:, 0]


def _find_hit_spans(
    text: bytes, hit_mask: np.ndarray
) -> list[tuple[int, int, int, int]]:
    """Return matched spans as word and code point offsets. Normalization preserves byte offsets."""
    data = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8)
    first_word, end_word = _find_runs(hit_mask)
    word_start, word_end = _find_runs(data != ord(" "))
    continuation_bytes = np.flatnonzero(data >> 6 == 2)
    offsets = np.array([word_start[first_word], word_end[end_word - 1]])
    start, end = offsets - np.searchsorted(continuation_bytes, offsets)
    return list(zip(first_word, end_word, start, end))


def _find_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end index of each run of true values in ``mask``."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
