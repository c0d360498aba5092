"""Tests for SimHash fingerprints, Hamming search and connected components against brute force."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from riskloom.llm import jobs
from riskloom.llm.components import connected_components
from riskloom.llm.frames import store
from riskloom.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from riskloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    row_multiset,
    make_corpus,
    lower,
    edge_case_rows,
    with_clashing_columns,
    split_words,
)


def reference_simhash(text) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups_of(edges) -> set[frozenset]:
    group_by_node = {}
    for a, b in edges:
        if b not in group_by_node.get(a, ()):
            merged = group_by_node.get(a, frozenset([a])) | group_by_node.get(
                b, frozenset([b])
            )
            group_by_node.update(dict.fromkeys(merged, merged))
    return set(group_by_node.values())


def reference_simhash_dedup(rows) -> Counter:
    doc_fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    values = {value for _, value in doc_fingerprints}
    expected = Counter()
    for group in groups_of(
        (a, b) for a in values for b in values if (a ^ b).bit_count() <= 4
    ):
        members = [pair for pair in doc_fingerprints if pair[1] in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{value:016x}", component_id) for doc_id, value in members
        )
    return expected


def test_job_matches_brute_force(spark, tiny_dir):
    rows = (
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    result = jobs.near_duplicates(spark, tiny_dir)
    assert row_multiset(
        result, "doc_id", "fingerprint", "component_id"
    ) == reference_simhash_dedup(rows)


def test_edge_case_rows(spark):
    groups = near_duplicate_groups(
        with_clashing_columns(make_corpus(spark, edge_case_rows()))
    )
    actual = Counter(
        (doc_id, f"{value % 2**64:016x}", component_id)
        for doc_id, value, component_id in groups.collect()
    )
    assert actual == reference_simhash_dedup(edge_case_rows())


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    documents = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    deduped = drop_near_duplicates(documents)
    assert deduped.dtypes == documents.dtypes
    assert row_multiset(deduped, "doc_id") == Counter(
        {
            (component_id,)
            for *_, component_id in reference_simhash_dedup(edge_case_rows())
        }
    )
    assert_clashing_columns_intact(deduped)


def test_empty_input(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize("distance", [1, 4, 6])
def test_hamming_edges_give_same_components_as_brute_force(spark, distance):
    rng, values = random.Random(distance), set()
    for size, n_bits in [(900, 64), *[(12, 64)] * 40, *[(12, 24)] * 40]:
        centre = rng.getrandbits(n_bits)
        for _ in range(size):
            flipped_bits = rng.sample(range(64), rng.randint(0, distance + 1))
            values.add(centre ^ sum(1 << bit for bit in flipped_bits))
    values = np.array(sorted(values), np.uint64)
    adjacency = np.triu(np.bitwise_count(values[:, None] ^ values) <= distance, 1)
    ids = values.view(np.int64)
    fingerprints = store(spark.createDataFrame(pa.table({"id": ids})))
    edges = find_hamming_edges(fingerprints, distance, cell_rows=32).collect()
    assert groups_of(edges) == groups_of(ids[np.argwhere(adjacency)].tolist())


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    valid_allocations = [
        units for units in product(range(6), repeat=3) if sum(units) == 5
    ]
    for row, row_thresholds in enumerate(thresholds.T):
        assert tuple(row_thresholds + 1) == min(
            valid_allocations, key=lambda units: costs[range(3), units, row].sum()
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.1)
    groups = group_correlated_bits(bits.T.astype(float) @ bits, 2000, 4)
    assert sorted(sorted(group) for group in groups) == [
        list(range(n, 64, 4)) for n in range(4)
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(1500, n) for n in range(1000, 2000)]
        + [(-1, -2)]
    )
    labels = connected_components(store(spark.createDataFrame(edges, "a long, b long")))
    nodes_by_component = defaultdict(set)
    for node, component in labels.collect():
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == groups_of(edges)
