import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cofferlake.llm import jobs
from cofferlake.llm.bit_slices import (
    pack_bitmaps,
    inner_products,
    to_bit_slices,
    top_k_rows,
)
from cofferlake.llm.vector_search import build_index, quantise, search
from tests.llm.corpus import collect_multiset

SCHEMA = "vec_id long, embedding array<double>, id string, block string"


def make_vectors(spark, rows):
    return quantise(
        spark.createDataFrame([(*row, "id", "block") for row in rows], SCHEMA), scale=1
    )


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 200),
    st.sampled_from([1, 2, 64, 2**28]),
    st.integers(1, 30),
)
def test_bit_sliced_top_k_matches_full_sort(seed, num_rows, max_magnitude, k):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-max_magnitude, max_magnitude + 1, (count, 5))
        for count in (num_rows, 4)
    )
    candidate_mask = rng.random((4, num_rows)) < 0.8
    actual = top_k_rows(
        inner_products(to_bit_slices(vectors), queries), pack_bitmaps(candidate_mask), k
    )
    expected = [
        (query, row, scores[row])
        for query, scores in enumerate(queries @ vectors.T)
        for row in sorted(
            np.flatnonzero(candidate_mask[query]), key=lambda row: -scores[row]
        )[:k]
    ]
    assert sorted(zip(*actual)) == sorted(expected)


def test_nearest_embeddings_job_matches_reference_sql(spark, corpus_dir, by_sql):
    assert collect_multiset(jobs.nearest_embeddings(spark, corpus_dir)) == Counter(
        by_sql("nearest_embeddings")
    )


def test_breaks_ties_across_blocks_by_smallest_id(spark):
    identical_df = make_vectors(spark, [(vec_id, [1.0, -2.0]) for vec_id in range(300)])
    neighbours_df = search(
        build_index(identical_df, block_rows=70),
        identical_df.filter("id < 5"),
        3,
        block_queries=2,
    )
    assert collect_multiset(neighbours_df) == Counter(
        (query, rank, neighbour, 5)
        for query in range(5)
        for rank, neighbour in enumerate(
            [candidate for candidate in range(4) if candidate != query][:3], 1
        )
    )


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
    ]
    valid_rows = [
        (0, [2.5, -0.5]),
        (5, []),
        (6, [3.0]),
        (7, [1.0, 1.0, 8.0]),
        (7, [1.0, 1.0, 8.0]),
        (8, [-1e15, 0.0]),
    ]
    vectors_df = make_vectors(spark, [*invalid_rows, *valid_rows, (None, [9.0, 9.0])])
    neighbours_df = search(build_index(vectors_df), vectors_df.filter("id < 5"), 20)
    expected_hits = [(None, 9), (6, 6), (7, 1), (7, 1), (5, 0), (8, -2 * 10**15)]
    assert sorted(collect_multiset(neighbours_df)) == [
        (0, rank, *hit) for rank, hit in enumerate(expected_hits, 1)
    ]


def test_search_with_duplicate_and_null_ids_matches_brute_force(spark):
    vectors = np.random.default_rng(0).integers(-3, 4, (120, 4))
    ids = [None if i % 7 == 0 else i % 25 for i in range(120)]
    vectors_df = make_vectors(spark, zip(ids, vectors.astype(float).tolist()))
    expected = Counter()
    for query in (i for i in range(120) if ids[i] == 1):
        hits = [
            (int(vectors[candidate] @ vectors[query]), ids[candidate])
            for candidate in range(120)
            if candidate != query
        ]
        hits.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))
        expected.update(
            (1, rank, neighbour_id, score)
            for rank, (score, neighbour_id) in enumerate(hits[:30], 1)
        )
    assert (
        collect_multiset(
            search(
                build_index(vectors_df, block_rows=50), vectors_df.filter("id = 1"), 30
            )
        )
        == expected
    )


def test_int64_overflow_raises_only_for_selected_scores():
    scores = inner_products(
        to_bit_slices(np.array([[-(2**40)], [3], [2**40]])), np.array([[2**40]])
    )
    assert top_k_rows(scores, pack_bitmaps(np.array([[True, True, False]])), 1)[
        2
    ].tolist() == [3 * 2**40]
    with pytest.raises(OverflowError):
        top_k_rows(scores, pack_bitmaps(np.ones((1, 3), bool)), 1)


def test_handles_empty_index_and_empty_queries(spark):
    empty_df = make_vectors(spark, [])
    single_row_df = make_vectors(spark, [(0, [])])
    assert search(build_index(empty_df), single_row_df, 3).count() == 0
    index = build_index(single_row_df)
    assert (
        search(index, empty_df, 3).count()
        == search(index, single_row_df, 3).count()
        == 0
    )
    assert list(
        collect_multiset(search(index, single_row_df, 3, skip_own_row=False))
    ) == [(0, 1, 0, 0)]
