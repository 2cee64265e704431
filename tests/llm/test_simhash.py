import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cofferlake.llm import jobs, vantage_trees
from cofferlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from cofferlake.operators.staging import write_scratch_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents_with_conflicts,
    make_documents,
    conflicting_columns_preserved,
)
from tests.results import sum_plan_metric


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def label_connected_components(num_nodes, edges):
    labels = np.arange(num_nodes)
    src, dst = np.array(edges).reshape(-1, 2).T
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return labels.tolist()


def brute_force_groups(fingerprints, radius=3):
    points = np.array(fingerprints, np.uint64)
    return label_connected_components(
        len(points), np.argwhere(np.bitwise_count(points[:, None] ^ points) <= radius)
    )


@pytest.mark.parametrize(("radius", "shard_rows"), [(2, 300), (3, 100), (5, 2_000)])
def test_vantage_tree_components_match_brute_force(
    spark, monkeypatch, radius, shard_rows
):
    monkeypatch.setattr(vantage_trees, "_VISITORS_AT_ONCE", 50)
    rng = np.random.default_rng(radius)

    def make_bit_masks(count, max_bits):
        bits = np.uint64(1) << rng.integers(64, size=(count, max_bits), dtype=np.uint64)
        return np.bitwise_or.reduce(
            bits * (rng.random((count, max_bits)) < 0.85), axis=1
        )

    random_points = rng.integers(2**64, size=1_200, dtype=np.uint64)
    chain = np.bitwise_xor.accumulate(make_bit_masks(150, radius))
    points = np.unique(
        [
            *random_points,
            *random_points ^ make_bit_masks(1_200, radius + 1),
            *random_points[0] ^ make_bit_masks(1_200, 3),
            *chain,
        ]
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": points.view(np.int64)})
    ).repartition(4)
    edges = vantage_trees.find_hamming_edges(
        fingerprints_df, len(points), radius, shard_rows
    ).collect()
    edge_indices = points.searchsorted(np.array(edges, np.int64).view(np.uint64))
    assert label_connected_components(len(points), edge_indices) == brute_force_groups(
        points, radius
    )
    assert len(edges) < 10 * len(points)


@pytest.mark.parametrize("radius", range(7))
def test_pairs_within_radius_match_in_at_least_one_half(radius):
    for low_bits in range(radius + 1):
        pair = np.array([0, 2**low_bits - 1 | 2 ** (radius - low_bits) - 1 << 32])
        assert any(
            metric.distances(*pair) <= metric.radius
            for metric in vantage_trees._build_half_metrics(radius)
        )


def build_shards(points, sample, leaf_rows):
    trees = (
        vantage_trees._build_tree(sample, leaf_rows, metric, 3)
        for metric in vantage_trees._build_half_metrics(3)
    )
    return [
        shard
        for tree in trees
        for shard in vantage_trees._route_to_leaves(tree, points, points[:0])
    ]


def test_fingerprint_replication_across_shards_is_bounded():
    points = np.random.default_rng(0).integers(-(2**63), 2**63, 64_000)
    num_copies = sum(
        len(primaries) + len(replicas)
        for _, primaries, replicas in build_shards(points[:5_000], points, 65)
    )
    assert num_copies < 18 * 5_000


def test_fingerprints_sharing_a_half_do_not_skew_shards():
    points = np.unique(np.random.default_rng(0).integers(2**32, size=20_000))
    assert (
        max(
            len(primaries) for _, primaries, _ in build_shards(points, points[::10], 64)
        )
        < 1_500
    )


def test_near_duplicates_job_matches_brute_force(spark, corpus_dir, sample):
    fingerprints = [plain_fingerprint(document["text"]) for document in sample]
    groups = brute_force_groups(fingerprints)
    ids = [document["doc_id"] for document in sample]
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[group])
        for doc_id, fingerprint, group in zip(ids, fingerprints, groups)
    ]
    assert collect_sorted_by_id(jobs.near_duplicates(spark, corpus_dir)) == expected


def test_near_duplicates_are_grouped_transitively(spark):
    texts = [
        " ".join(f"w{i}" for i in range(start, start + 600))
        for start in range(0, 900, 3)
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    groups = brute_force_groups(fingerprints)
    assert [
        row.component_id
        for row in collect_sorted_by_id(
            find_near_duplicate_groups(make_documents(spark, texts), shard_rows=20)
        )
    ] == groups
    assert (
        len(set(groups)) > 1
        and max(
            (fingerprint ^ fingerprints[group]).bit_count()
            for fingerprint, group in zip(fingerprints, groups)
        )
        > 6
    )


def test_handles_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "two\twords", "four words tie often"]
    rows = collect_sorted_by_id(
        find_near_duplicate_groups(
            make_documents_with_conflicts(spark, texts, fingerprint=texts)
        )
    )
    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )
    assert [row.component_id for row in rows] == [
        0,
        0,
        0,
        0,
        *range(4, len(EDGE_CASE_TEXTS)),
        5,
        len(texts) - 1,
    ]


def test_handles_null_and_duplicate_ids(spark):
    documents_df = make_documents_with_conflicts(
        spark,
        ["a b c", "A B C", "A B C", "a  b  c", "other", "lonely"],
        [None, 4, 4, 9, 4, None],
    )
    assert collect_multiset(
        find_near_duplicate_groups(documents_df), "doc_id", "component_id"
    ) == {
        (None, 4): 1,
        (4, 4): 3,
        (9, 4): 1,
        (None, None): 1,
    }
    deduplicated_rows = drop_near_duplicates(documents_df).collect()
    assert sorted((row.text, row.doc_id) for row in deduplicated_rows) == [
        ("A B C", 4),
        ("lonely", None),
        ("other", 4),
    ]
    assert conflicting_columns_preserved(deduplicated_rows)


def test_deduplication_shuffles_only_duplicate_rows(spark):
    ids = [*range(200), 7, 7]
    documents_df, _ = write_scratch_table(
        make_documents(spark, [f"text number {doc_id}" for doc_id in ids], ids)
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == list(
        range(200)
    )
    assert sum_plan_metric(deduplicated_df, "shuffleRecordsWritten") <= 3


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        find_near_duplicate_groups(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )
