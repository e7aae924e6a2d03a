import random
from itertools import combinations

import pytest
import xxhash

from rodante.llm.queries import simhash_groups
from rodante.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    shard_positions,
    spanning_edges,
)
from rodante.operators.sizing import create_local_dataframe
from rodante.registry.tables import read
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import assert_rows_equal, reference_connected_components


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance: int) -> set[frozenset]:
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def reference_rows(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    component_ids = {}
    for group in reference_groups(
        [fingerprint for _, fingerprint in doc_fingerprints], 3
    ):
        ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(ids, default=None))
    return [
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("least_matches", range(1, 9))
@pytest.mark.parametrize("shard_bytes", [3, 4])
def test_every_qualifying_pair_shares_a_shard(least_matches, shard_bytes):
    shards = shard_positions(least_matches, shard_bytes)
    for matching_positions in combinations(range(8), least_matches):
        assert any(set(shard) <= set(matching_positions) for shard in shards)


@pytest.mark.parametrize("distance, block_rows", [(0, 256), (3, 256), (3, 4), (6, 16)])
def test_spanning_edges_yield_reference_connected_components(
    spark, distance, block_rows
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(400):
        flipped_bits = rng.sample(
            range(rng.choice([16, 64])), rng.randint(0, distance + 3)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    df = create_local_dataframe(
        spark, [[to_signed_int64(value)] for value in fingerprints], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in spanning_edges(df, distance, block_rows).collect()
    ]
    assert reference_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


@pytest.fixture(scope="module")
def crowded_rows():
    rng = random.Random(5)
    original = prose(rng, 600)
    exact_duplicates = [(2000 + i, original) for i in range(40)]
    near_duplicates = [
        (3000 + i, f"{original.upper()} {prose(rng, i)}") for i in range(25)
    ]
    return [
        *make_edge_case_rows(3000),
        *exact_duplicates,
        *near_duplicates,
        (None, original),
    ]


def test_groups_match_all_pairs_comparison(spark, either_plan, crowded_rows):
    expected = [
        (doc_id, to_signed_int64(fingerprint), component_id)
        for doc_id, fingerprint, component_id in reference_rows(crowded_rows)
    ]
    assert_rows_equal(near_duplicate_groups(documents(spark, crowded_rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark, either_plan, crowded_rows):
    docs = documents(spark, crowded_rows)
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(
            crowded_rows, reference_rows(crowded_rows)
        )
        if doc_id == component_id
    }
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)


def test_empty_input_produces_no_groups(spark):
    empty_df = documents(spark, [])
    assert (
        near_duplicate_groups(empty_df).isEmpty()
        and drop_near_duplicates(empty_df).isEmpty()
    )


def test_simhash_job_formats_fingerprints_as_hex(spark, small_dir):
    rows = read(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_rows(rows)
    ]
    assert_rows_equal(simhash_groups(spark, small_dir), expected)
