import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from cofferlake.llm import jobs
from cofferlake.llm.packing import assemble_sequences, pack_documents
from cofferlake.llm.packing_plan import (
    integer_partitions,
    non_negative_least_squares,
    plan_runs,
    solve_patterns,
)
from cofferlake.llm.vocabulary import read_vocabulary, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents_with_conflicts,
    make_documents,
)
from tests.results import sum_plan_metric

WORD_TOKENIZER = jobs.PACKING_TOKENIZER


@pytest.fixture(scope="module")
def words():
    return read_vocabulary(WORD_TOKENIZER)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def sum_contiguous_lengths(pieces, group_column, offset_column):
    """Return the total length per group, asserting that its pieces are contiguous from offset 0."""
    totals = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        assert piece[offset_column] == totals[piece[group_column]] and piece.length > 0
        totals[piece[group_column]] += piece.length
    return [totals[group_id] for group_id in range(len(totals))]


def test_integer_partitions_fill_window_exactly():
    assert sorted(integer_partitions(5, 3)) == [
        (1, 1, 3),
        (1, 2, 2),
        (1, 4),
        (2, 3),
        (5,),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 40)) ** 4
    target = rng.normal(1, 1, 12)
    solution = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-7
        and np.abs(gradient * solution).max() < 1e-7
    )


def test_solver_finds_perfect_packing_missed_by_first_fit_decreasing():
    patterns, remaining = solve_patterns({4: 10**10, 3: 2 * 10**10}, window=10, depth=3)
    assert [(pattern.pieces, pattern.repeats) for pattern in patterns] == [
        ({4: 1, 3: 2}, 10**10)
    ] and not remaining


def brute_force_min_sequences(lengths, window, loads=()):
    """Find the minimum number of sequences needed without splitting pieces, by exhaustive search."""
    if not lengths:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:i], load + lengths[0], *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_sequences(lengths[1:], window, candidate)
        for candidate in candidates
        if candidate[-1] <= window
    )


@pytest.mark.parametrize("seed", range(12))
def test_plan_is_within_one_sequence_of_optimal(seed):
    lengths = sorted(
        np.random.default_rng(seed).integers(2, 13, 9).tolist(), reverse=True
    )
    runs = plan_runs(Counter(lengths), 16, 3, 0)
    num_sequences = max(
        run.origin // 16 + (run.pieces - 1) // run.per_sequence + 1 for run in runs
    )
    assert 0 <= num_sequences - brute_force_min_sequences(lengths, 16) <= 1


@settings(max_examples=80, deadline=None)
@given(st.data(), st.sampled_from([1, 7, 64, 1001]), st.sampled_from([0, 0.9, 1]))
def test_plan_places_every_piece_without_overlap(data, window, min_fill):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 40), max_size=25)
    )
    indices_by_length, spans = defaultdict(list), []
    for run in plan_runs(histogram, window, 3, min_fill):
        indices_by_length[run.length] += range(run.first, run.first + run.pieces)
        placements = (divmod(piece, run.per_sequence) for piece in range(run.pieces))
        spans += [
            (run.origin + sequence * window + slot * run.length, run.length)
            for sequence, slot in placements
        ]
    assert indices_by_length == {
        length: list(range(count)) for length, count in histogram.items()
    }
    end = 0
    for start, length in sorted(spans):
        assert start == end or (
            start % window == 0 and 0 < start - end <= (1 - min_fill) * window + 1e-9
        )
        assert min_fill or start % window + length <= window
        end = start + length


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip_through_packing(spark, tokenizer):
    packed_df = pack_documents(
        make_documents_with_conflicts(spark, EDGE_CASE_TEXTS, length=EDGE_CASE_TEXTS),
        read_vocabulary(tokenizer),
        1,
        window=64,
    )
    pieces = packed_df.collect()
    expected = reference_token_ids(tokenizer, EDGE_CASE_TEXTS)
    rows = assemble_sequences(packed_df, pad_id=7, window=64).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows
    }
    restored = [[] for _ in EDGE_CASE_TEXTS]
    for piece in sorted(pieces, key=lambda piece: piece.start):
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert restored == expected
    assert all(
        sequences[row.sequence_id][row.n_tokens :] == [7] * (64 - row.n_tokens)
        for row in rows
    )


def test_job_packs_efficiently_with_few_splits(spark, corpus_dir, sample):
    pieces = jobs.packed_pieces(spark, corpus_dir).collect()
    expected = reference_token_ids(
        WORD_TOKENIZER, [document["text"] for document in sample]
    )
    assert sum_contiguous_lengths(pieces, "doc_id", "start") == [
        len(ids) for ids in expected
    ]
    for piece in pieces:
        ids = np.array(expected[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )
    sequence_lengths = sum_contiguous_lengths(pieces, "sequence_id", "offset")
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.99 * 2048 * len(
        sequence_lengths
    )
    assert sum(piece.start % 2048 > 0 for piece in pieces) < 0.03 * len(sample)


def test_incompatible_lengths_are_split_only_to_meet_min_fill(spark, words):
    df = make_documents(spark, ["a b c d e"] * 20, [None] * 10 + [3] * 10)
    assert (
        sum_contiguous_lengths(
            pack_documents(df, words, 1, window=10).collect(), "sequence_id", "offset"
        )
        == [10] * 12
    )
    unsplit_df = pack_documents(df, words, 1, window=10, min_fill=0)
    assert collect_multiset(unsplit_df, "doc_id", "length", "offset") == {
        (None, 6, 0): 10,
        (3, 6, 0): 10,
    }


def test_placement_of_duplicate_ids_is_independent_of_row_order(spark, words):
    rows = [(1, letter) for letter in "abcdefgh"]
    forward_df, reversed_df = (
        spark.createDataFrame(data, "doc_id long, text string").coalesce(1)
        for data in (rows, rows[::-1])
    )
    results = [
        pack_documents(df, words, 1, window=4).withColumn("ids", F.hex("ids"))
        for df in (forward_df, reversed_df)
    ]
    assert collect_multiset(results[0]) == collect_multiset(results[1])


def test_broadcasting_placements_avoids_shuffling_token_ids(spark, words, monkeypatch):
    df = make_documents(spark, [f"word {i} " * 300 for i in range(50)])
    packed_df = pack_documents(df, words, 1).withColumn("ids", crc32("ids"))
    assert (
        sum_plan_metric(packed_df, "shuffleBytesWritten") == 0
        and packed_df.filter("ids != ids_crc32").isEmpty()
    )
    monkeypatch.setattr("cofferlake.llm.packing._MAX_BROADCAST_PLACES", 1)
    assert collect_multiset(
        pack_documents(df, words, 1).withColumn("ids", crc32("ids"))
    ) == collect_multiset(packed_df)


def test_handles_empty_input(spark, words):
    assert pack_documents(make_documents(spark, []), words, 1).count() == 0
