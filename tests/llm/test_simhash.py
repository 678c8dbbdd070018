import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ordertide.llm import queries
from ordertide.llm.components import connected_components
from ordertide.llm.golay import (
    bit_flip_masks,
    fuzzy_keys,
    nearby_codeword_indices,
    compute_syndromes,
)
from ordertide.llm.simhash import (
    drop_near_duplicates,
    find_similarity_edges,
    find_near_duplicates,
)
from ordertide.operators.lookup import BROADCAST_LIMIT_KEY
from tests.compare import assert_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents, get_executed_plan, prose

NEAR_DUPLICATE_ROWS = [
    (100 + n, prose(n % 3 + 100, 900) + prose(n, 5), "a") for n in range(18)
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_brute_force(rows):
    """Yield (doc_id, fingerprint, minimum doc_id in the component, component) for each row."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in rows]
    components = reference_components(
        find_close_pairs({value for _, value in fingerprints}, 2)
    )
    for doc_id, value in fingerprints:
        component = components.get(value, frozenset([value]))
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in component and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(ids, default=None), component


def test_golay_code_is_perfect_and_yields_one_or_six_indices():
    assert sorted(compute_syndromes(np.array(bit_flip_masks(23, 3)))) == list(
        range(2048)
    )
    counts = (nearby_codeword_indices(np.array(bit_flip_masks(23, 3))) >= 0).sum(axis=1)
    assert Counter(counts.tolist()) == {1: 277, 6: 1771}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    error_masks = np.array(bit_flip_masks(64, distance), np.uint64).view(np.int64)
    for fingerprint in np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 12):
        keys = fuzzy_keys(fingerprint ^ error_masks, distance)
        is_shared = np.isin(keys.flatten(), keys[0].values)
        assert np.logical_or.reduceat(is_shared, keys.offsets.to_numpy()[:-1]).all()


@pytest.mark.parametrize(
    "distance, bucket_limit", [(2, 64), (2, 3), (1, 3), (3, 8), (0, 3)]
)
def test_edges_are_valid_and_preserve_components_in_dense_clusters(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)
    fingerprints = set()
    for _ in range(4):
        centre, flippable_bits = rng.randrange(-(2**63), 2**63), rng.sample(
            range(63), 14
        )
        for _ in range(40):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 6)))
            )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = (
        find_similarity_edges(fingerprints_df, distance, bucket_limit)
        .distinct()
        .collect()
    )
    assert all(find_close_pairs(edge, distance) for edge in edges)
    assert reference_components(edges) == reference_components(
        find_close_pairs(fingerprints, distance)
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-5, -6)]
    )
    assignments = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert len(assignments) == 503
    assert reference_components(assignments) == reference_components(edges)


@pytest.mark.parametrize("broadcast_limit", [2**27, 0])
def test_near_duplicate_groups_query_matches_brute_force(
    spark, configure, tmp_path, broadcast_limit
):
    configure(BROADCAST_LIMIT_KEY, broadcast_limit)
    make_documents(spark, EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = list(cluster_by_brute_force(EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS))
    assert any(len(row[3]) > 2 for row in expected)
    assert_rows(
        queries.near_duplicate_groups(spark, str(tmp_path)),
        [row[:3] for row in expected],
    )


@pytest.mark.parametrize("broadcast_limit", [2**27, 0])
def test_keeps_one_unchanged_row_per_component(spark, configure, broadcast_limit):
    configure(BROADCAST_LIMIT_KEY, broadcast_limit)
    docs = make_documents(spark, EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS)
    deduped_df = drop_near_duplicates(docs)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs.columns and set(rows) <= set(docs.collect())
    min_id_by_component = {
        row[3]: row[2]
        for row in cluster_by_brute_force(EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS)
    }
    assert Counter(row.doc_id for row in rows) == Counter(min_id_by_component.values())


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    assert "hashpartitioning" not in get_executed_plan(
        drop_near_duplicates(make_documents(spark, NEAR_DUPLICATE_ROWS))
    )


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
