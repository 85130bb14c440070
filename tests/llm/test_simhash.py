from __future__ import annotations

import re
from functools import reduce
from operator import or_

import numpy as np
import pytest
from xxhash import xxh64

from crashlens.llm.gray_index import GrayIndex, gray_rank
from crashlens.llm.queries import simhash_groups
from crashlens.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    find_connected_components,
    generate_text,
)
from tests.support import collect_sorted_rows


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_brute_force(fingerprints, max_distance: int) -> list[tuple]:
    hashes = np.array(fingerprints, np.uint64)
    within_distance = np.triu(
        np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance, 1
    )
    return list(zip(*np.nonzero(within_distance)))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12_345, 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ ranks >> np.uint64(1)), ranks)


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    """Generate fingerprints within a small Hamming distance of one of 40 cluster centres."""
    rng = np.random.default_rng(0)
    flip_masks = np.packbits(rng.random((3_001, 64)) < 0.03).view(np.uint64)
    return (
        rng.choice(rng.integers(0, 2**64, 40, np.uint64), len(flip_masks)) ^ flip_masks
    )


def test_each_bit_is_stored_in_exactly_one_node_per_path(clustered):
    index = GrayIndex(clustered)
    for position in (0, 17, len(clustered) - 1):
        nodes = [(level, position // level.span) for level in index.levels]
        masks = [int(level.masks[node]) for level, node in nodes]
        assert sum(masks) == reduce(or_, masks) == 2**64 - 1
        reconstructed = sum(
            int(level.patterns[node] & level.masks[node]) for level, node in nodes
        )
        assert reconstructed == index.fingerprints[position]


@pytest.mark.parametrize(
    ("count", "distance"), [(1, 3), (5, 64), (3_001, 0), (3_001, 3), (999, 7)]
)
def test_index_close_pairs_match_brute_force(clustered, count, distance):
    index = GrayIndex(clustered[:count])
    pairs = sorted(
        pair for batch in index.close_pairs(distance) for pair in zip(*batch)
    )
    assert pairs == find_pairs_brute_force(index.fingerprints, distance)


@pytest.fixture(scope="module")
def texts() -> list:
    """Return edge cases, near-duplicates, sliding windows, exact duplicates and unrelated texts."""
    edge_cases = [None, "", " \t\n", "One", "one  TWO", "É a\x0bb\xa0c d", "é a b c d"]
    near_duplicates = [
        f"{generate_text('crowd', 150)} {generate_text(seed, 2)}" for seed in range(250)
    ]
    words = generate_text("chain", 700).split()
    windows = [" ".join(words[start : start + 500]) for start in range(0, 200, 2)]
    return [
        *edge_cases,
        *near_duplicates,
        *windows,
        *[generate_text("copy", 30)] * 60,
        *(generate_text(n, 40) for n in range(80)),
    ]


@pytest.mark.parametrize(
    ("session", "max_shard_rows"), [("spark", 2**15), ("strained", 48)]
)
def test_near_duplicate_groups_match_brute_force(
    request, texts, session, max_shard_rows
):
    docs = documents(request.getfixturevalue(session), texts)
    simhash = SimHash(3, 3, max_shard_rows)
    fingerprints = list(map(plain_fingerprint, texts))
    groups = find_connected_components(
        len(texts), find_pairs_brute_force(fingerprints, 3)
    )
    rows = collect_sorted_rows(near_duplicate_groups(docs, simhash))
    assert [(fingerprint % 2**64, group) for _, fingerprint, group in rows] == list(
        zip(fingerprints, groups)
    )
    assert any(
        (fingerprints[n] ^ fingerprints[g]).bit_count() > 3
        for n, g in enumerate(groups)
    )
    assert collect_sorted_rows(drop_near_duplicates(docs, simhash), "doc_id") == sorted(
        zip(set(groups))
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    ids_by_seed = {"a": [None, 9, 4, 4], "b": [None, None], "c": [4], "d": [9, 10]}
    rows = [
        (n, generate_text(seed, 20), "en", "web", 0)
        for seed, ids in ids_by_seed.items()
        for n in ids
    ]
    docs = spark.createDataFrame(
        [*rows, (4, generate_text("c", 20), "fr", None, 1)], DOCUMENT_SCHEMA
    )
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(docs), "text", "doc_id"
    )
    assert deduplicated_rows == sorted(
        (generate_text(seed, 20), n) for seed, n in zip("abcd", [4, None, 4, 9])
    )


def test_simhash_groups_query_matches_brute_force(spark, sample_dir, sample_texts):
    doc_ids = list(sample_texts)
    fingerprints = list(map(plain_fingerprint, sample_texts.values()))
    groups = find_connected_components(
        len(doc_ids), find_pairs_brute_force(fingerprints, 3)
    )
    expected = [
        (n, f"{fingerprint:016x}", doc_ids[root])
        for n, fingerprint, root in zip(doc_ids, fingerprints, groups)
    ]
    assert collect_sorted_rows(simhash_groups(spark, sample_dir)) == expected
