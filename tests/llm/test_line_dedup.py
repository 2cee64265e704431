import random
from collections import Counter

import pytest

from cofferlake.llm import bloom, jobs
from cofferlake.llm.line_dedup import drop_duplicate_lines
from cofferlake.operators import staging
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents_with_conflicts,
    make_documents,
    conflicting_columns_preserved,
)
from tests.results import sum_plan_metric

BANNER = "Subscribe to our made-up newsletter"


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    df = (
        spark.range(100_000)
        .union(spark.range(0, 100_000, 50))
        .union(spark.range(50_000).selectExpr("1L"))
    )
    candidates = collect_multiset(
        bloom.find_candidate_duplicates(
            df.selectExpr("id", "xxhash64(id) AS hash"), 152_000
        ),
        "id",
    )
    assert candidates[1,] == 50_001 and all(
        candidates[value,] == 2 for value in range(0, 100_000, 50)
    )
    assert len(candidates) < 2_001 + 300


def test_bloom_filter_above_broadcast_limit_still_shuffles_few_rows(spark, monkeypatch):
    df = (
        spark.range(200_000)
        .union(spark.range(0, 200_000, 100))
        .selectExpr("id", "xxhash64(id) AS hash")
    )
    expected = Counter(bloom.find_candidate_duplicates(df, 202_000).collect())
    monkeypatch.setattr(bloom, "_MAX_BROADCAST_WORDS", 1_000)
    candidates = bloom.find_candidate_duplicates(df, 202_000)
    assert Counter(candidates.collect()) == expected
    assert 4_000 < sum_plan_metric(candidates, "shuffleRecordsWritten") < 20_000


def test_building_bloom_filters_shuffles_few_bytes_per_line(spark):
    hashes = spark.range(1_000_000).selectExpr("xxhash64(id) AS hash")
    assert (
        sum_plan_metric(
            bloom.build_duplicate_filter(hashes, 500_000), "shuffleBytesWritten"
        )
        < 5_200_000
    )
    assert (
        sum_plan_metric(
            bloom.build_duplicate_filter(hashes, 500_000), "shuffleRecordsWritten"
        )
        < 100
    )


def test_matches_reference_implementation_on_random_texts(spark):
    rng = random.Random(0)
    lines = [
        f"{' ' * (n % 2)}{('Line', 'LINE')[n % 3 > 0]} {'x' * (n // 6 % 20)} {n // 6}"
        for n in range(900)
    ]
    texts = [rng.choices(lines, k=rng.randint(1, 8)) for _ in range(100)]

    def should_keep(line, doc_id):
        key = line.strip().lower()
        matching_ids = [
            other_id
            for other_id, text in enumerate(texts)
            if key in (x.strip().lower() for x in text)
        ]
        return (
            len(line.strip()) < 20 or len(matching_ids) < 3 or matching_ids[0] == doc_id
        )

    rows = collect_sorted_by_id(
        drop_duplicate_lines(make_documents(spark, list(map("\n".join, texts))))
    )
    assert [row.text for row in rows] == [
        "\n".join(x for x in text if should_keep(x, n)) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("broadcast_rows", [500_000, 1])
def test_job_matches_reference_sql(
    spark, corpus_dir, by_sql, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(bloom, "_MAX_BROADCAST_WORDS", broadcast_rows)
    assert collect_multiset(jobs.deduplicated_lines(spark, corpus_dir)) == Counter(
        by_sql("deduplicated_lines")
    )


def test_dedup_key_normalisation_and_thresholds(spark):
    short = "é" * 19
    long = "😀" * 20
    accented = "é" * 25
    in_two_docs = "only two documents have this"
    texts = [
        f"{BANNER}\n{short}\n{long}\n{BANNER}\n{accented}",
        f" \t{BANNER.upper()}\r\n {short} \n{long}\n{accented}\n{in_two_docs}\n{in_two_docs}\n",
        f"\n{in_two_docs}\n\x0b{BANNER}\x0c\n {BANNER}\n{short}\n{long}\n{accented.upper()}\n{BANNER}",
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(
            drop_duplicate_lines(make_documents(spark, texts))
        )
    ] == [
        (texts[0], 5, 0),
        (f" {short} \n{accented}\n{in_two_docs}\n{in_two_docs}\n", 7, 2),
        (f"\n{in_two_docs}\n {BANNER}\n{short}\n{accented.upper()}", 8, 3),
    ]


def test_edge_case_texts_are_unchanged(spark):
    rows = collect_sorted_by_id(
        drop_duplicate_lines(
            make_documents_with_conflicts(
                spark, EDGE_CASE_TEXTS, n_lines=EDGE_CASE_TEXTS
            )
        )
    )
    assert [(row.text, row.n_lines, row.n_dropped) for row in rows] == [
        (text, (text or "").count("\n") + 1, 0) for text in EDGE_CASE_TEXTS
    ]
    assert conflicting_columns_preserved(rows)
    assert drop_duplicate_lines(make_documents(spark, [])).count() == 0


def test_duplicate_and_null_ids_count_as_one_document_each(spark):
    assert collect_multiset(
        drop_duplicate_lines(make_documents(spark, [BANNER] * 4, [1, 1, None, None])),
        "n_dropped",
    ) == {(0,): 4}
    texts = [BANNER, BANNER, f"own\n{BANNER}", BANNER, BANNER]
    deduplicated_df = drop_duplicate_lines(
        make_documents(spark, texts, [1, 1, 1, None, 2]), keep="last"
    )
    assert collect_multiset(deduplicated_df, "doc_id", "text") == {
        (1, ""): 2,
        (1, "own"): 1,
        (None, ""): 1,
        (2, BANNER): 1,
    }


def test_deduplicates_document_with_many_lines(spark):
    unique_lines = [f"line number {i} of a long text" for i in range(60_000)]
    rows = collect_sorted_by_id(
        drop_duplicate_lines(
            make_documents(spark, [BANNER, BANNER, f"\n{BANNER}\n".join(unique_lines)])
        )
    )
    assert (rows[2].n_dropped, rows[2].text) == (59_999, "\n".join(unique_lines))
