"""Near-duplicate detection using 64-bit SimHash fingerprints and multi-index hashing.

If two fingerprints are within a small Hamming distance, at least one of their segments is within
a smaller one. Each fingerprint therefore probes a small Hamming ball around each of its segments,
then verifies the full distance to each candidate (Norouzi, Punjani and Fleet, "Fast search in
Hamming space with multi-index hashing", 2012). The search is exact and runs on deduplicated
fingerprints.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from armslength.functions.kernels import label_graph
from armslength.functions.randomness import fingerprint as row_hash
from armslength.functions.randomness import hashable_columns
from armslength.llm.batches import apply_text_udf
from armslength.llm.rows import pack_rows, unpack_rows
from armslength.llm.words import as_bytes
from armslength.operators.components import connected_components
from armslength.operators.dedup import keep_first
from armslength.operators.skew import LANE, HotKeys, join_large, join_lookup
from armslength.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16
_BATCHES_PER_FOREST = 100


class Segment(NamedTuple):
    """A range of fingerprint ``bits`` and the Hamming ``radius`` to search within it."""

    bits: range
    radius: int

    def mask(self) -> int:
        """Return the BIGINT bitmask for this segment."""
        return _bitmask(self.bits)

    def ball(self) -> list[int]:
        """Return every XOR mask that flips at most ``radius`` of this segment's bits."""
        sizes = range(self.radius + 1)
        return [
            _bitmask(flipped)
            for size in sizes
            for flipped in combinations(self.bits, size)
        ]


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a BIGINT SimHash, setting each bit that is set in over half the XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` is treated as a single shingle; a text with no words has fingerprint zero.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "BIGINT", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all
    of its ids are null. Texts with no words share a fingerprint and therefore a group.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest ``doc_id`` and breaking ties by hash."""
    key_stats = (
        _with_representatives(docs, shingle_words, max_distance)
        .groupBy("key")
        .agg(
            bool_or(col("key") == col("leader")).alias("leads"),
            count("*").alias("rows"),
        )
    )
    duplicate_keys = materialize(key_stats.filter("NOT leads OR rows > 1").drop("rows"))
    flagged = join_lookup(
        pack_rows(docs, key=_row_key()), duplicate_keys, ["key"], "left"
    )
    deduped = flagged.filter("leads IS NULL")
    if not duplicate_keys.filter("leads").isEmpty():
        tied = flagged.filter("leads")
        deduped = deduped.unionByName(
            keep_first(tied, ["key"], [row_hash(*hashable_columns(tied))])
        )
    return unpack_rows(deduped)


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, num_segments: int | None = None
) -> DataFrame:
    """Find all fingerprint pairs ``a``, ``b`` within Hamming distance ``max_distance``.

    ``fingerprints`` should be deduplicated and materialized. ``num_segments`` affects only
    performance, and by default is chosen from the row count.
    """
    plan = plan_segments(
        max_distance,
        num_segments or _choose_segment_count(max_distance, fingerprints.count()),
    )
    masks = array(*[lit(segment.mask()).cast("long") for segment in plan])
    index_df = fingerprints.select(
        "fingerprint", posexplode(masks).alias("segment", "mask")
    )
    index_df = index_df.selectExpr(
        "segment", "fingerprint & mask AS bucket", "fingerprint AS b"
    )

    flip_masks = from_json(
        lit(str([segment.ball() for segment in plan])), "ARRAY<ARRAY<BIGINT>>"
    )
    probes = (
        index_df.withColumn("flips", explode(flip_masks[col("segment")]))
        # Hamming distance is symmetric, so only probe from the lower bucket to the higher one.
        .filter("bucket ^ flips >= bucket").selectExpr(
            "segment", "bucket ^ flips AS bucket", "b AS a", "flips = 0 AS at_home"
        )
    )

    # A pair can match in several segments; emit it only for the first to avoid duplicates.
    diff_bits = col("a").bitwiseXOR(col("b"))
    matches = [
        bit_count(diff_bits.bitwiseAND(segment.mask())) <= segment.radius
        for segment in plan
    ]
    first_match = coalesce(*[when(match, i) for i, match in enumerate(matches)])
    return (
        _tiled_join(probes, index_df, ["segment", "bucket"])
        .filter(bit_count(diff_bits) <= max_distance)
        .filter((first_match == col("segment")) & expr("NOT at_home OR a < b"))
        .select("a", "b")
    )


def plan_segments(max_distance: int, num_segments: int) -> list[Segment]:
    """Split the bits into ``num_segments`` segments with the smallest radii that find every pair.

    A pair that matches in no segment differs by at least radius + 1 bits in each one, which sums
    to at least ``max_distance`` + 1.
    """
    if not 1 <= num_segments <= max_distance + 1 <= _BITS:
        raise ValueError(
            f"Cannot search {num_segments} segments for a distance of {max_distance} bits."
        )
    boundaries = [_BITS * i // num_segments for i in range(num_segments + 1)]
    return [
        Segment(
            range(boundaries[i], boundaries[i + 1]), (max_distance - i) // num_segments
        )
        for i in range(num_segments)
    ]


def _choose_segment_count(max_distance: int, num_fingerprints: int) -> int:
    """Choose the segment count that best balances probe shuffle cost against false positives."""
    comparisons_per_probe = 20

    def estimate_cost(num_segments: int) -> float:
        return sum(
            math.comb(len(bits), flips)
            * (comparisons_per_probe + num_fingerprints / 2 ** len(bits))
            for bits, radius in plan_segments(max_distance, num_segments)
            for flips in range(radius + 1)
        )

    # Cap the count: narrower segments would concentrate similar documents in the same buckets.
    return min(range(1, max(max_distance, 0) // 2 + 2), key=estimate_cost)


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's smallest key as ``leader``."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(docs.select(_row_key().alias("key"), fingerprint))
    fingerprint_stats = hashed_docs.groupBy("fingerprint").agg(
        F.min("key").alias("first"), count("*").alias("n")
    )
    fingerprint_stats = materialize(fingerprint_stats)

    edges = find_hamming_pairs(fingerprint_stats.select("fingerprint"), max_distance)
    components = connected_components(
        edges.mapInArrow(_build_spanning_forests, "a BIGINT, b BIGINT")
    )
    components = components.withColumnRenamed("node", "fingerprint")
    members = materialize(
        join_large(fingerprint_stats, components, ["fingerprint"], "left")
        .filter("n > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    num_members = members.count()
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = join_lookup(
        members, representatives, ["component"], max_rows=num_members
    )
    grouped = join_lookup(
        hashed_docs,
        assignments.select("fingerprint", "leader"),
        ["fingerprint"],
        "left",
        num_members,
    )
    return grouped.withColumn("leader", coalesce("leader", "key"))


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, with a hash to distinguish texts sharing an id."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text")
    )


def _tiled_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, salting hot keys in two dimensions to spread them across tasks."""
    hot_keys = HotKeys.find(left, keys)
    if not hot_keys:
        return join_large(left, right, keys)

    def add_salts(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = hot_keys.scatter(df).withColumnRenamed(LANE, salt_col)
        return hot_keys.replicate(salted).withColumnRenamed(LANE, replica_col)

    return join_large(
        add_salts(left, "x", "y"), add_salts(right, "y", "x"), [*keys, "x", "y"]
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk to one edge per fingerprint to avoid storing all edges of a dense group."""
    while edge_batches := list(islice(batches, _BATCHES_PER_FOREST)):
        for forest in label_graph(edge_batches):
            yield forest.rename_columns(["a", "b"])


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Iterator[int]:
    for text in as_bytes(texts):
        words = text.lower().split()
        shifted = [
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
        )
        hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        bit_counts = np.zeros(_BITS, np.int64)
        for start in range(0, len(hash_bytes), _SHINGLES_AT_ONCE):
            bits = np.unpackbits(hash_bytes[start : start + _SHINGLES_AT_ONCE], axis=1)
            bit_counts += bits.sum(axis=0, dtype=np.int32)
        yield int(np.packbits(2 * bit_counts > len(hash_bytes)).view("<i8")[0])


def _bitmask(bits: range | tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with only the given ``bits`` set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)
