import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cofferlake.llm import jobs
from cofferlake.llm.hard_negatives import (
    build_code_index,
    mine_hard_negatives,
    prune_and_score_candidates,
)
from cofferlake.llm.one_bit_codes import Codes, rotate_vectors
from cofferlake.llm.vector_search import quantise
from tests.llm.corpus import collect_multiset

SCHEMA = "vec_id long, embedding array<double>, label int, id string, pool string, row string"


def make_vectors(spark, rows):
    df = spark.createDataFrame([(*row, "id", "pool", "row") for row in rows], SCHEMA)
    return quantise(df, scale=1, label=col("label"))


def brute_force_triplets(rows, is_anchor):
    """Compute the expected triplets for (id, vector, label) rows by scoring each anchor against every other row."""
    triplets = Counter()
    for index, (anchor_id, anchor, label) in enumerate(rows):
        if not is_anchor(anchor_id):
            continue
        candidates = [
            (sum(int(a) * int(b) for a, b in zip(anchor, v)), i, other_label)
            for i, v, other_label in rows[:index] + rows[index + 1 :]
        ]
        candidates.sort(key=lambda c: (-c[0], c[1] is None, c[1] or 0))
        for pos_score, pos_id, _ in [c for c in candidates if c[2] == label][:5]:
            negatives = [
                c
                for c in candidates
                if c[2] != label and 50 * pos_score <= 100 * c[0] <= 95 * pos_score
            ]
            triplets.update(
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_score, neg_id, _) in enumerate(negatives[:3], 1)
            )
    return triplets


def test_rotation_preserves_inner_products():
    vectors = np.random.default_rng(0).integers(-99, 99, (6, 70))
    assert rotate_vectors(vectors).shape == (6, 128) and np.allclose(
        rotate_vectors(vectors) @ rotate_vectors(vectors).T, vectors @ vectors.T
    )


@settings(max_examples=80, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 60),
    st.sampled_from([0, 1, 3, 64, 130]),
    st.sampled_from([1, 256, 2**26]),
)
def test_interval_always_contains_exact_score(seed, num_vectors, dim, bound):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-bound, bound + 1, (num_vectors, dim)) + rng.integers(
        -bound, bound + 1, dim
    )
    queries = np.vstack(
        [
            vectors[:2],
            -vectors[:1],
            0 * vectors[:1],
            rng.integers(-bound, bound + 1, (3, dim)),
        ]
    )
    for scores, (estimate, margin) in zip(
        queries @ vectors.T, Codes.of(vectors).intervals(queries), strict=True
    ):
        assert (np.abs(scores - estimate) <= margin).all()


def test_codes_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(0, 30, (40, 64)).repeat(100, axis=0) + rng.normal(0, 5, (4000, 64))
    ).astype(np.int64)
    (interval,) = Codes.of(vectors).intervals(vectors[:1])
    candidates, scores = prune_and_score_candidates(
        vectors, vectors[0], interval, np.arange(4000), [(-math.inf, math.inf)], 5
    )
    assert (
        len(candidates) < 600
        and sorted(scores)[-5:] == sorted(vectors @ vectors[0])[-5:]
    )


def test_job_matches_reference_sql(spark, corpus_dir, by_sql):
    triplets = jobs.hard_negative_triples(
        spark.read.parquet(f"{corpus_dir}/embeddings.parquet")
    )
    assert collect_multiset(triplets) == Counter(by_sql("hard_negative_triples"))
    assert [dtype for _, dtype in triplets.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]


def test_multiple_blocks_match_brute_force_with_skewed_labels_and_ties(spark):
    rng = np.random.default_rng(1)
    labels = np.where(np.arange(900) % 2, 0, rng.integers(1, 60, 900)).tolist()
    rows = list(
        zip(range(900), rng.integers(-2, 4, (900, 6)).astype(float).tolist(), labels)
    )
    df = make_vectors(spark, rows)
    triplets = mine_hard_negatives(
        build_code_index(df, block_rows=200), df.filter("id % 15 = 0"), block_anchors=25
    )
    assert collect_multiset(triplets) == brute_force_triplets(
        rows, lambda vec_id: vec_id % 15 == 0
    )


def test_handles_edge_case_vectors(spark):
    invalid = [
        (20, None, 1),
        (21, [None, 1.0], 2),
        (22, [math.nan], 2),
        (23, [math.inf], 1),
        (24, [9.0], None),
    ]
    anchors = [
        (0, [1.0, 0.0], 1),
        (0, [1.0, 0.0], 1),
        (-1, [1.0], 7),
        (-2, [-1.0], 3),
        (-3, [], 3),
    ]
    anchors += [(-4, [0.0, 2e9], 4)]
    positives = [
        (1, [100.0], 1),
        (None, [100.0, 0.0, 5.0], 1),
        (2, [7.0], 3),
        (3, [0.0, 4e9], 4),
    ]
    boundary_cases = [
        (4, [95.0], 2),
        (4, [96.0], 2),
        (5, [50.0], 2),
        (6, [49.0], 2),
        (7, [0.0, 3e9], 2),
        (8, [0.0, -9e18], 2),
    ]
    df = make_vectors(spark, invalid + anchors + positives + boundary_cases)
    triplets = collect_multiset(
        mine_hard_negatives(build_code_index(df), df.filter("id <= 0"))
    )
    assert triplets == brute_force_triplets(
        anchors + positives + boundary_cases,
        lambda vec_id: vec_id is not None and vec_id <= 0,
    )
    assert triplets[0, 1, 1, 4, 100, 95] == triplets[0, None, 2, 5, 100, 50] == 2
    assert triplets[-4, 3, 1, 7, 8 * 10**18, 6 * 10**18] == 1


def test_handles_empty_input_and_rejects_inverted_percent_range(spark):
    empty_df = make_vectors(spark, [])
    assert mine_hard_negatives(build_code_index(empty_df), empty_df).count() == 0
    with pytest.raises(ValueError):
        mine_hard_negatives(empty_df, empty_df, percent=(95, 50))
