import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from cofferlake.llm import jobs
from cofferlake.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents_with_conflicts,
    make_documents,
    conflicting_columns_preserved,
)


@pytest.fixture(scope="module")
def mirrored(spark):
    """Fit a model on two symmetric synthetic languages."""
    texts = ["aaa aa", "aaa aa", "bbb bb", "ccc", "123", None]
    labels = ["x", "x", "y", None, "digits", "z"]
    return fit_language_model(make_documents_with_conflicts(spark, texts, lang=labels))


@pytest.mark.parametrize(("languages", "wrong_bits"), [(2, 0), (4, 1), (6, 7), (20, 4)])
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    codewords = build_codewords(languages)
    model = LanguageModel(
        [], codewords, np.zeros(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    errors = np.random.default_rng(0).permuted(
        np.tile(np.arange(codewords.shape[1]) < wrong_bits, (languages, 1)), axis=1
    )
    assert model.chances(np.where(errors, -5.0, 5.0) * codewords).argmax(
        axis=1
    ).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    uniform, weighted = (
        LanguageModel([], codewords, np.zeros(0), np.array([weights, weights]))
        for weights in ([0.5, 0.5], [0.8, 0.2])
    )
    assert (uniform.chances(margins).argmax(), weighted.chances(margins).argmax()) == (
        1,
        0,
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, sample, tmp_path
):
    rows = collect_sorted_by_id(jobs.document_languages(spark, corpus_dir))
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % document["doc_id"]) % 3 == 1 for document in sample
    ]
    assert (
        np.mean(
            [
                row.lang_pred == document["lang"]
                for row, document in zip(rows, sample)
                if row.held_out
            ]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)
    mislabelled = when(jobs.is_held_out(), "xx").otherwise(col("lang"))
    modified_df = jobs.read_documents(spark, corpus_dir).withColumns(
        {"lang": mislabelled, "source": lit("other")}
    )
    modified_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_by_id(jobs.document_languages(spark, str(tmp_path))) == rows


def test_learns_many_languages_from_bounded_sample(spark):
    rng = np.random.default_rng(0)
    syllables = {
        f"l{i}": rng.choice([c + v for c in "bdgklmnst" for v in "aeiou"], 12)
        for i in range(10)
    }
    labels = list(syllables) * 60
    texts = [
        " ".join("".join(rng.choice(syllables[label], 3)) for _ in range(25))
        for label in labels
    ]
    df = make_documents(spark, texts, lang=labels)
    model = fit_language_model(df.filter("doc_id < 400"), texts_per_language=15)
    assert (
        identify_languages(df.filter("doc_id >= 400"), model)
        .filter("lang_pred = lang")
        .count()
        >= 196
    )


def test_learns_language_from_heavily_duplicated_texts(spark):
    duplicates_df = spark.range(100_000).selectExpr(
        "'bbb bb ' || id % 3 AS text", "'y' AS lang"
    )
    numeric_df = spark.range(100_000).selectExpr("string(id) AS text", "'y' AS lang")
    other_lang_df = spark.range(50).selectExpr("'aaa aa ' || id AS text", "'x' AS lang")
    assert fit_language_model(
        duplicates_df.union(numeric_df).union(other_lang_df), texts_per_language=1
    ).languages == ["x", "y"]


def test_predictions_match_reference_trigram_scorer(spark, sample):
    def count_trigrams(text):
        return Counter(text.lower()[i : i + 3] for i in range(len(text) - 2))

    def log_likelihood(grams, counts):
        return (
            sum(freq * math.log(counts[gram] + 0.1) for gram, freq in grams.items())
            - grams.total() * counts[None]
        )

    train_rows = sample[:400]
    test_texts = [
        row["text"] for row in sample[400:500] if len(set(row["text"].split())) > 30
    ]
    profiles = {row["lang"]: Counter() for row in train_rows}
    for row in train_rows:
        profiles[row["lang"]].update(count_trigrams(row["text"]))
    for counts in profiles.values():
        counts[None] = math.log(counts.total())
    model = fit_language_model(
        make_documents(
            spark,
            [row["text"] for row in train_rows],
            lang=[row["lang"] for row in train_rows],
        )
    )
    expected = [
        max(profiles, key=lambda lang: log_likelihood(grams, profiles[lang]))
        for grams in map(count_trigrams, test_texts)
    ]
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(
            identify_languages(make_documents(spark, test_texts), model)
        )
    ] == expected


def test_ties_and_texts_without_letters_are_ambiguous(spark, mirrored):
    texts = ["AAA", "aaa bbb", "b " * 100 + "aaa " * 100_000, None, "", "12 ² ٣ ́ !"]
    rows = collect_sorted_by_id(
        identify_languages(
            make_documents_with_conflicts(spark, texts, score=texts), mirrored
        )
    )
    assert mirrored.languages == ["x", "y"] and conflicting_columns_preserved(rows)
    assert [row.ambiguous for row in rows] == [False, True, False, True, True, True]
    assert [rows[0].lang_pred, rows[2].lang_pred] == ["x", "x"] and rows[
        1
    ].score == pytest.approx(0.5)
    assert {(row.lang_pred, row.score) for row in rows[3:]} == {("und", 0)}


def test_filter_keeps_only_rows_with_identified_language(spark, mirrored):
    df = make_documents_with_conflicts(
        spark,
        ["aaa", "aaa", "bbb", "aaa bbb", None],
        [1, 1, None, 2, 3],
        ambiguous=["mine"] * 5,
    )
    filtered_df = filter_by_language(df, mirrored)
    assert filtered_df.columns == df.columns
    assert collect_multiset(filtered_df, "doc_id", "ambiguous") == {
        (1, "mine"): 2,
        (None, "mine"): 1,
    }


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], {"und"}), (["x"], {"und", "x"})]
)
def test_handles_fewer_than_two_languages(spark, labels, predicted):
    model = fit_language_model(
        make_documents(spark, ["some text"] * len(labels), lang=labels)
    )
    assert {
        row.lang_pred
        for row in identify_languages(
            make_documents(spark, EDGE_CASE_TEXTS), model
        ).collect()
    } == predicted
    assert identify_languages(make_documents(spark, []), model).collect() == []
