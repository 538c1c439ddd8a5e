"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lakelevel.llm import golay, queries, simhash
from tests.llm.conftest import DOC_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import to_multiset, collect_rows


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def compute_reference_groups(docs):
    fingerprints = [compute_reference_fingerprint(text) for _, text in docs]
    roots = find_component_roots(fingerprints, find_near_duplicate_pairs(fingerprints))
    ids_by_root = defaultdict(list)
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        ids_by_root[roots[fingerprint]] += [doc_id] * (doc_id is not None)
    return [
        (doc_id, fingerprint, min(ids_by_root[roots[fingerprint]], default=None))
        for (doc_id, _), fingerprint in zip(docs, fingerprints)
    ]


def test_segment_and_neighbours_decode_to_one_or_six_codewords():
    counts = np.array(
        [len(set(row)) for row in golay.nearby_codewords(np.arange(2048)).tolist()]
    )
    assert np.bincount(counts).tolist() == [0, 1 + 23 + 253, 0, 0, 0, 0, 1771]


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = np.random.default_rng(distance)
    original = perturbed = rng.integers(-(2**63), 2**63 - 1, 20_000)
    for _ in range(distance):
        perturbed = perturbed ^ (1 << rng.integers(0, 64, len(original)))
    keys = defaultdict(set)
    for key, fingerprint in zip(
        *(
            array.tolist()
            for array in golay.fuzzy_keys(np.append(original, perturbed), distance)
        )
    ):
        keys[fingerprint].add(key)
    assert all(keys[a] & keys[b] for a, b in zip(original.tolist(), perturbed.tolist()))


@pytest.mark.parametrize("block_size", [simhash.BLOCK_SIZE, 40])
def test_components_match_brute_force_with_fewer_edges(frame, block_size):
    rng = random.Random(1)
    centres = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(20))]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(6)))
        for centre in centres
        for _ in range(20)
    }
    fingerprints |= {12345 << 20 ^ rng.getrandbits(9) for _ in range(1500)}
    edges = collect_rows(
        simhash.build_fingerprint_edges(
            frame([(value,) for value in fingerprints], "fingerprint long"),
            block_size=block_size,
        )
    )
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(set(edges)) < len(find_near_duplicate_pairs(fingerprints)) / 2


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in collect_rows(
            simhash.find_near_duplicate_groups(odd_docs)
        )
    ]
    assert to_multiset(actual) == to_multiset(compute_reference_groups(EDGE_CASE_ROWS))
    assert (
        simhash.find_near_duplicate_groups(no_docs).count()
        == simhash.drop_near_duplicates(no_docs).count()
        == 0
    )


def test_deduplication_keeps_one_row_per_group(frame, odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.schema.names == odd_docs.schema.names
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        {EDGE_CASE_ROWS[0], *EDGE_CASE_ROWS[3:9], *EDGE_CASE_ROWS[10:]}
    )

    text = generate_text(1, 3000)
    docs_df = frame(
        [
            (None, text),
            (7, text + " more"),
            (8, text.upper()),
            (9, generate_text(2, 3000)),
        ],
        DOC_SCHEMA,
    )
    assert sorted(
        row.doc_id for row in simhash.drop_near_duplicates(docs_df).collect()
    ) == [7, 9]


def test_near_duplicates_query_matches_brute_force(spark, corpus_dir):
    docs = collect_rows(
        queries.read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in compute_reference_groups(docs)
    ]
    assert to_multiset(queries.near_duplicates(spark, corpus_dir)) == to_multiset(
        expected
    )
