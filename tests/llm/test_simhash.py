"""Tests for SimHash fingerprints and clustering against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from claimgraph.llm import queries, simhash
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    cluster_by_hamming_distance,
    create_corpus_df,
    fingerprint,
    generate_text,
)
from tests.support.tables import bag, create_df, read_rows


def reference_simhash_clusters(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = cluster_by_hamming_distance({value for _, value in fingerprints}, 3)
    cluster_by_value = {value: cluster for cluster in clusters for value in cluster}
    ids_by_cluster = defaultdict(set)
    for doc_id, value in fingerprints:
        ids_by_cluster[cluster_by_value[value]] |= {doc_id} - {None}
    return [
        (doc_id, value, min(ids_by_cluster[cluster_by_value[value]], default=None))
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_mask in (0, simhash.build_covering_masks(3)[0]):
        masks = simhash.build_covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        for flipped_bits in combinations(free_bits, radius):
            assert not all(mask & sum(flipped_bits) for mask in masks)


@pytest.mark.parametrize("bucket_size", [60, 1024])
def test_clusters_dense_fingerprints_exactly_for_any_bucket_size(spark, bucket_size):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 8))
        for n in range(700)
    }
    signed_rows = [(value - 2**63,) for value in values]
    clusters = defaultdict(set)
    fingerprints_df = create_df(spark, "fingerprint bigint", signed_rows)
    for row in simhash.cluster_fingerprints(fingerprints_df, 3, bucket_size).collect():
        clusters[row.component].add(row.fingerprint + 2**63)
    assert set(map(frozenset, clusters.values())) == {
        c for c in cluster_by_hamming_distance(values, 3) if len(c) > 1
    }


def test_simhash_groups_query_matches_reference(spark, sample):
    docs = read_rows(sample, "documents")
    expected = reference_simhash_clusters((doc["doc_id"], doc["text"]) for doc in docs)
    assert bag(queries.simhash_groups(spark, sample)) == bag(
        (doc_id, f"{value:016x}", min_doc_id) for doc_id, value, min_doc_id in expected
    )


def test_clusters_edge_cases_and_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "ONE"),
        (3, "another"),
        (None, "One"),
    ]
    rows += [
        (None, "alone"),
        (None, "alone"),
        (31, long_text),
        (30, f"{long_text} more"),
    ]
    docs_df = create_corpus_df(spark, rows, True)
    expected = reference_simhash_clusters(rows)
    actual = simhash.find_near_duplicate_groups(docs_df).collect()
    assert bag(
        (doc_id, value % 2**64, min_doc_id) for doc_id, value, min_doc_id in actual
    ) == bag(expected)

    deduped_rows = simhash.drop_near_duplicates(docs_df).collect()
    assert bag([row.doc_id] for row in deduped_rows) == bag(
        [n] for n in (0, 3, 3, 4, 5, 6, 7, 8, 30, None)
    )
    assert all(
        row[:2] in rows and list(row[2:]) == CONFLICTING_COLUMNS for row in deduped_rows
    )


def test_empty_corpus_returns_no_rows(spark):
    assert (
        simhash.find_near_duplicate_groups(create_corpus_df(spark, [])).collect() == []
    )
