import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cofferlake.llm import jobs
from cofferlake.llm.quality import assess_quality, fit_label_model, filter_by_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_with_conflicts,
    make_documents,
    conflicting_columns_preserved,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic test text.
PROSE = "The ferry left at dawn, and we sat on the deck to watch the gulls as they rose over a cold and quiet sea."


def plain_base(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def get_base_metrics(rows):
    return [tuple(row[name] for name in BASE_METRIC_COLUMNS) for row in rows]


def make_numbered_words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


def test_job_matches_reference_metrics_and_agrees_with_unseen_labels(
    spark, corpus_dir, sample
):
    rows = collect_sorted_by_id(jobs.quality_verdicts(spark, corpus_dir))
    assert get_base_metrics(rows) == [
        plain_base(document["text"]) for document in sample
    ]
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    confusion = Counter(
        (label["quality"], row.kept)
        for label in labels
        if not (row := rows[label["doc_id"]]).base_failed
    )
    assert (
        confusion[1, True] > 100 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )


def test_edge_case_texts_and_base_rule_thresholds(spark):
    passage = make_numbered_words(0, 15)
    boundary_cases = [
        make_numbered_words(0, 19),
        make_numbered_words(0, 20),
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx \nX\r\nx",
    ]
    boundary_cases += [
        f"{passage} {make_numbered_words(100, gap)} {passage}" for gap in (69, 70)
    ]
    texts = EDGE_CASE_TEXTS + boundary_cases
    rows = collect_sorted_by_id(
        assess_quality(
            make_documents_with_conflicts(spark, texts, kept=texts, n_words=texts)
        )
    )
    assert get_base_metrics(rows) == list(map(plain_base, texts))
    assert [row.base_failed for row in rows[-2:]] == [True, False]
    assert not any(row.kept for row in rows if row.base_failed)


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.7, 0.97])
    accuracy_on_junk = np.array([0.9, 0.6, 0.8, 0.5, 0.3])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    model = fit_label_model(spark.createDataFrame(pa.table({"votes": list(votes)})), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_junk] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_junk], abs=0.03
    )


def test_keeps_document_with_one_negative_vote_but_not_several(spark, sample):
    with_prices = f"{PROSE} $4 $5 $6 & 7%"
    all_caps = PROSE.upper().replace(" ", "!! ")
    repetitive = " ".join(word for word in PROSE.split()[:8] for _ in range(6))
    texts = [
        with_prices,
        all_caps,
        repetitive,
        *(document["text"] for document in sample),
    ]
    rows = collect_sorted_by_id(assess_quality(make_documents(spark, texts)))
    assert (rows[0].votes.count(-1), rows[0].kept) == (1, True)
    assert [(row.base_failed, row.kept) for row in rows[1:3]] == [(False, False)] * 2


def test_low_quality_duplicates_do_not_bias_filter(spark):
    menu = " | ".join(f"section{letter}" for letter in "abcdefghijklmnopqrstuvwxyz")
    df = make_documents_with_conflicts(
        spark,
        [PROSE, PROSE, PROSE, None, *[menu] * 200],
        [1, 1, None, None, *range(200)],
    )
    filtered_df = filter_by_quality(df)
    rows = filtered_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == {
        (1, PROSE): 2,
        (None, PROSE): 1,
    }
    assert filtered_df.columns == df.columns and conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert (
        assess_quality(make_documents(spark, [])).count()
        == filter_by_quality(make_documents(spark, [])).count()
        == 0
    )
