"""Tests for SimHash fingerprints, multi-index search and grouping against brute-force results."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from armslength.llm import queries, simhash
from tests.llm import corpora


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    components = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4:
            low, high = sorted((components[i], components[j]))
            components = [low if label == high else label for label in components]
    return components


def make_near_duplicate_chain(count):
    """Return texts that each differ from the previous by one word, so first and last diverge."""
    words = corpora.prose("drift", 250).split()
    texts = []
    for step in range(count):
        words[5 * step] = f"edit{step}"
        texts.append(" ".join(words))
    return texts


def test_groups_match_brute_force(spark, at_any_size):
    texts = [
        *make_near_duplicate_chain(40),
        *corpora.EDGE_CASE_TEXTS,
        "two\twords",
        *[corpora.prose(1)] * 30,
    ]
    expected = list(map(plain_fingerprint, texts))
    components = reference_components(expected)
    assert any(
        (expected[i] ^ expected[c]).bit_count() > 4 for i, c in enumerate(components)
    )

    rows = sorted(
        simhash.find_near_duplicate_groups(
            corpora.make_documents(spark, texts)
        ).collect()
    )
    assert [row.fingerprint % 2**64 for row in rows] == expected
    assert [row.component_id for row in rows] == components


def test_query_formats_fingerprints_as_16_hex_digits(spark, tmp_path):
    data_dir = corpora.write_corpus(
        tmp_path, documents=enumerate(corpora.EDGE_CASE_TEXTS)
    )
    actual = [
        row.fingerprint
        for row in sorted(queries.simhash_groups(spark, data_dir).collect())
    ]
    assert actual == [
        f"{plain_fingerprint(text):016x}" for text in corpora.EDGE_CASE_TEXTS
    ]


def test_batched_fingerprint_of_long_text_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 7)
    text = corpora.prose("long", 500)
    (actual,) = corpora.make_documents(spark, [text]).select(simhash.simhash()).first()
    assert actual % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(
    "distance, segments", [(4, 2), (4, 3), (4, 5), (0, None), (6, None)]
)
def test_finds_each_pair_within_hamming_distance_once(
    spark, as_if_large, distance, segments
):
    rng = random.Random(distance)
    centres = [0, 2**63, rng.getrandbits(64)]
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(40)
    ]
    values = {(centre ^ mask) - 2**63 for centre in centres for mask in masks}
    df = corpora.table(spark, zip(values), fingerprint=pa.int64())
    actual = [
        sorted(pair)
        for pair in simhash.find_hamming_pairs(df, distance, segments).collect()
    ]
    pairs = combinations(sorted(values), 2)
    assert sorted(actual) == [
        [a, b] for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_larger_tables_use_wider_segments():
    assert [
        simhash._choose_segment_count(4, size) for size in (10**3, 10**7, 10**11)
    ] == [3, 3, 2]
    with pytest.raises(ValueError):
        simhash.plan_segments(4, 6)


def test_deduplication_keeps_one_row_per_group(spark, at_any_size):
    a, b, c, d = (corpora.prose(seed) for seed in "abcd")
    rows = [
        (5, a),
        (3, a),
        (3, a),
        (None, a),
        (3, b),
        (7, c),
        (7, c.upper()),
        (None, d),
        (None, d),
    ]
    rows += [(20, None), (21, ""), *[(9, a)] * 30]
    docs = corpora.table(spark, rows, doc_id=pa.int64(), text=pa.string())
    deduplicated = simhash.drop_near_duplicates(
        corpora.with_conflicting_columns(docs)
    ).collect()
    assert len(deduplicated) == 5
    actual = {(row.doc_id, row.text and row.text.lower()) for row in deduplicated}
    assert actual == {(3, a), (3, b), (7, c), (None, d), (20, None)}
    assert {row.key for row in deduplicated} == {"my key"}
