import base64
import json
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cofferlake.llm import jobs
from cofferlake.llm.batches import lengths_to_offsets
from cofferlake.llm.byte_bpe import decode, encode
from cofferlake.llm.merge_trees import MergeRules, merge_pieces
from cofferlake.llm.token_counts import count_tokens, find_single_token_strings
from cofferlake.llm.vocabulary import (
    SPLIT_PATTERN,
    read_vocabulary,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents_with_conflicts,
    make_documents,
    conflicting_columns_preserved,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MERGE_FILE = "byte_bpe_50k.json"

# Every 40th Unicode code point, placed between letters and after a space.
UNICODE_SAMPLE = "".join(
    f"a{chr(code)}b {chr(code)}"
    for code in range(0, 0x40000, 40)
    if not 0xD800 <= code < 0xE000
)
TEXTS = [*EDGE_CASE_TEXTS, UNICODE_SAMPLE]


@pytest.fixture(scope="module")
def by_tiktoken():
    lines = map(
        bytes.split, resolve_tokenizer_path(RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def by_tokenizers():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(MERGE_FILE)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def naive_bpe_merge(tokens, rules):
    ranks = {(left, right): (rank, merged) for left, right, rank, merged in rules}
    while candidates := [
        (ranks[pair], position)
        for position, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in ranks
    ]:
        (_, merged), position = min(candidates)
        tokens = [*tokens[:position], merged, *tokens[position + 2 :]]
    return tokens


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 2**32), st.sampled_from([1, 10, 400]))
def test_segment_trees_merge_leftmost_lowest_rank_pair(seed, num_pieces):
    rng = np.random.default_rng(seed)
    rules = [
        (pair // 6, pair % 6, rank, rng.integers(6))
        for rank, pair in enumerate(rng.permutation(36)[:15])
    ]
    pieces = [
        rng.integers(3, size=rng.integers(40)).tolist() for _ in range(num_pieces)
    ]
    flat_tokens = np.array([token for piece in pieces for token in piece])
    merged = merge_pieces(
        flat_tokens,
        lengths_to_offsets([len(piece) for piece in pieces]),
        MergeRules(rules),
    )
    assert merged.to_pylist() == [naive_bpe_merge(piece, rules) for piece in pieces]


def test_edge_case_encodings_match_tiktoken_and_round_trip(spark, by_tiktoken):
    vocabulary = read_vocabulary(RANK_FILE)
    rows = collect_sorted_by_id(
        decode(
            encode(
                make_documents_with_conflicts(
                    spark, TEXTS, token_ids=TEXTS, decoded=TEXTS
                ),
                vocabulary,
            ),
            vocabulary,
        )
    )
    assert [row.token_ids for row in rows] == [
        by_tiktoken(text or "") for text in TEXTS
    ]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in TEXTS]
    assert conflicting_columns_preserved(rows)


@pytest.mark.parametrize("name", [MERGE_FILE, "word_bpe_49k.json"])
def test_edge_case_counts_and_encodings_match_tokenizers(spark, name):
    vocabulary = read_vocabulary(name)
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    rows = collect_sorted_by_id(
        encode(
            count_tokens(
                make_documents_with_conflicts(spark, TEXTS, n_tokens=TEXTS), vocabulary
            ),
            vocabulary,
        )
    )
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]
    assert [(row.n_tokens, row.token_ids) for row in rows] == [
        (len(ids), ids) for ids in expected
    ]
    assert [
        next(vocabulary.encode(pa.array([text or ""])))[0].as_py() for text in TEXTS
    ] == expected
    encoded_slices = list(
        vocabulary.encode(pa.array(["first slice " * 400_000, "", *TEXTS[4:9]]))
    )
    assert len(encoded_slices) == 2 and encoded_slices[1].to_pylist() == [
        [],
        *expected[4:9],
    ]
    assert conflicting_columns_preserved(rows)


def test_handles_duplicate_rows_invalid_utf8_and_empty_input(spark):
    vocabulary = read_vocabulary(MERGE_FILE)

    def encode_decode_and_count(df):
        return count_tokens(decode(encode(df, vocabulary), vocabulary), vocabulary)

    duplicates_df = make_documents(spark, ["hello world"] * 3, [1, 1, None])
    assert collect_multiset(
        encode_decode_and_count(duplicates_df), "doc_id", "n_tokens"
    ) == {(1, 2): 2, (None, 2): 1}
    assert (
        encode_decode_and_count(spark.sql("SELECT string(X'61FF') AS text"))
        .first()
        .decoded
        == "a�".encode()
    )
    assert encode_decode_and_count(make_documents(spark, [])).collect() == []


def test_unknown_ids_decode_to_the_replacement_character(spark):
    token_ids_df = spark.createDataFrame(
        [(0, None), (1, [64, None, -1, 10**6, 65])], "doc_id long, token_ids array<int>"
    )
    assert [
        row.decoded.decode()
        for row in collect_sorted_by_id(
            decode(token_ids_df, read_vocabulary(MERGE_FILE))
        )
    ] == ["", "a���b"]


def test_single_token_strings_exclude_tokens_unreachable_by_merges(spark, tmp_path):
    config = json.loads(resolve_tokenizer_path(MERGE_FILE).read_bytes()) | {
        "added_tokens": []
    }
    byte_tokens = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["model"]["vocab"] = byte_tokens | {"bc": 256, "ab": 257, "abc": 258}
    config["model"]["merges"] = ["b c", "a b", "ab c"]
    (path := tmp_path / "made_up.json").write_text(json.dumps(config))
    vocabulary = read_vocabulary(path)
    assert [
        token
        for token in find_single_token_strings(vocabulary).to_pylist()
        if len(token) > 1
    ] == [b"bc", b"ab"]
    assert [
        row.n_tokens
        for row in collect_sorted_by_id(
            count_tokens(make_documents(spark, ["ab", "abc"]), vocabulary)
        )
    ] == [1, 2]


def test_rank_file_encodes_exact_token_match_without_merges(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    (path := tmp_path / "made_up.tiktoken").write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    rows = collect_sorted_by_id(
        encode(make_documents(spark, ["abc", "abcd"]), read_vocabulary(path))
    )
    assert [row.token_ids for row in rows] == [[256], [97, 98, 99, 100]]


@pytest.mark.parametrize(
    "change",
    [{"pre_tokenizer": {"type": "Whitespace"}}, {"normalizer": {"type": "Strip"}}],
)
def test_rejects_unsupported_tokenizers(tmp_path, change):
    config = json.loads(resolve_tokenizer_path(MERGE_FILE).read_bytes()) | change
    (path := tmp_path / "made_up.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(path)


def test_encoded_documents_job_matches_tiktoken(spark, corpus_dir, sample, by_tiktoken):
    def compute_count_and_digests(text):
        ids = by_tiktoken(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert collect_sorted_by_id(jobs.encoded_documents(spark, corpus_dir)) == [
        (doc["doc_id"], *compute_count_and_digests(doc["text"])) for doc in sample
    ]


def test_token_counts_job_matches_tokenizers(spark, corpus_dir, sample, by_tokenizers):
    counts = [len(by_tokenizers(doc["text"])) for doc in sample]
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 512)
        for doc, count in zip(sample, counts)
    ]
    assert collect_sorted_by_id(jobs.token_counts(spark, corpus_dir)) == expected
