"""Tests for toxicity scoring. All texts and insults in this module are synthetic."""

import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from cofferlake.llm import jobs
from cofferlake.llm.sentences import MAX_SENTENCE_WORDS, read_sentences
from cofferlake.llm.toxicity import (
    FeatureBags,
    ToxicityModel,
    fit_toxicity_model,
    loss_gradient,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_with_conflicts,
    make_documents,
    conflicting_columns_preserved,
)


def extract_sentences(*texts):
    sentences = read_sentences(pa.array(texts, pa.string()))
    return [
        texts[text_index][start:end]
        for text_index, start, end in zip(
            sentences.text, sentences.start, sentences.end
        )
    ]


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def sentence_score(bias, weight_sum):
    """Return the logistic probability, rescaled to be 0 when the feature weights sum to 0."""
    return (sigmoid(bias + weight_sum) - sigmoid(bias)) / (1 - sigmoid(bias))


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def learned(spark):
    """Fit a model on a corpus where 10% of documents have one sentence containing a variant of the same insult."""
    rng = np.random.default_rng(0)
    words = [
        prefix + suffix
        for prefix in ("ka", "lo", "mi", "ne", "su", "ta")
        for suffix in ("b", "dre", "gon", "l")
    ]
    texts = [
        [" ".join(rng.choice(words, 6)) + "." for _ in range(rng.integers(1, 30))]
        for _ in range(600)
    ]
    for doc_id in range(0, 600, 10):
        texts[doc_id].insert(1, f"Lol blorg{('s', 'ish', 'er')[doc_id % 3]} kab!")
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    documents_df = make_documents_with_conflicts(
        spark, [*map(" ".join, texts), None], [*range(600), None]
    )
    return fit_toxicity_model(
        documents_df,
        make_labels(spark, labels),
        documents_per_class=300,
        max_sightings=150,
    )


def test_splits_sentences_on_punctuation_newlines_and_word_limit():
    assert extract_sentences(
        'It costs 3.50... Really?! yes\nNo, it\'s "free". ',
        "",
        "?!",
        "İş 😀 bitti. 好。不好。",
    ) == [
        "It costs 3.50...",
        "Really?!",
        "yes",
        'No, it\'s "free".',
        "İş 😀 bitti.",
        "好。",
        "不好。",
    ]
    assert [
        len(sentence.split())
        for sentence in extract_sentences("on " * (MAX_SENTENCE_WORDS + 3))
    ] == [MAX_SENTENCE_WORDS, 3]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("aBé1 .!,\n", max_size=30), max_size=4))
def test_sentence_splitting_preserves_word_sequence(texts):
    assert re.findall(r"\w+", " ".join(extract_sentences(*texts))) == re.findall(
        r"\w+", " ".join(texts)
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aB .\n\u200b", max_size=20), max_size=4))
def test_zero_width_characters_only_shift_span_offsets(texts):
    sentences = extract_sentences(*texts)
    assert [
        sentence.replace("\u200b", "") for sentence in sentences
    ] == extract_sentences(*(t.replace("\u200b", "") for t in texts))
    assert all(sentence == sentence.strip("\u200b") for sentence in sentences)


def test_loss_gradient_matches_finite_differences():
    features_by_sentence = [[[0], [], [0, 1]], [[], []], [[1]], []]
    toxic, clean = np.array([[1.0, 2, 0, 1], [0, 0, 3, 0]])
    bags = FeatureBags(
        np.array([0, 0, 2]), np.array([0, 1, 1, 2]), np.array([0, 0, 1, 1])
    )

    def loss(bias, leak, *weights):
        sentence_probs = [
            [
                sentence_score(bias, sum(weights[n] for n in features))
                for features in bag
            ]
            for bag in features_by_sentence
        ]
        clean_probs = np.array(
            [
                (1 - sigmoid(leak)) * math.prod(1 - prob for prob in bag)
                for bag in sentence_probs
            ]
        )
        return -(toxic @ np.log(1 - clean_probs) + clean @ np.log(clean_probs))

    params = np.array([-2.0, -3.0, 1.5, 0.7])
    numerical_gradient = [
        (loss(*params + step) - loss(*params - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert loss_gradient(params, bags, toxic, clean) == pytest.approx(
        numerical_gradient, rel=1e-5
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    sentences = read_sentences(pa.array(["grr ugh"]))
    features = sentences.features[sentences.spelling, 0]
    model = ToxicityModel(
        np.sort(features),
        np.array([6.0, 3.5])[np.argsort(features)],
        bias=-4.0,
        leak=-3.0,
    )
    texts = ["Fine. GRR, grr! Ugh.", "Ugh. Well. Ugh!", "Grrr. Hugh.", None]
    rows = collect_sorted_by_id(score_toxicity(make_documents(spark, texts), model))
    for row, weight_sums in zip(rows, [[0, 6, 3.5], [3.5, 0, 3.5], [0, 0], []]):
        probs = [
            sigmoid(-3),
            *(sentence_score(-4, weight_sum) for weight_sum in weight_sums),
        ]
        assert row.score == pytest.approx(1 - math.prod(1 - prob for prob in probs))
    assert [[span.text for span in row.offending] for row in rows] == [
        ["GRR, grr!"],
        ["Ugh.", "Ugh!"],
        [],
        [],
    ]
    assert [row.predicted for row in rows] == [1, 1, 0, 0]


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, learned):
    clean_text = "Kab lol migon. " * 5_000
    texts = [
        clean_text,
        clean_text + "Nel BLORGING tab?\n" + clean_text,
        "😀 Blorgs " + "kab " * 40,
    ]
    clean_row, long_row, padded_row = collect_sorted_by_id(
        score_toxicity(make_documents(spark, texts), learned)
    )
    assert (
        clean_row.predicted,
        clean_row.offending,
        long_row.predicted,
        padded_row.predicted,
    ) == (0, [], 1, 1)
    assert [(span.start, span.text) for span in long_row.offending] == [
        (len(clean_text), "Nel BLORGING tab?")
    ]
    assert padded_row.offending[0].text == texts[2][2:-1]


def test_clean_text_score_is_independent_of_length(spark, learned):
    short_row, long_row = collect_sorted_by_id(
        score_toxicity(make_documents(spark, ["Kab.", "Kab. " * 500_000]), learned)
    )
    assert (long_row.predicted, long_row.score) == (0, short_row.score)


def test_detects_unicode_obfuscated_insults(spark, learned):
    insults = ["Bl\u200bor\u00adgs!", "ＢＬＯＲＧＳ！", "𝐛𝐥𝐨𝐫𝐠𝐬 kab.", "ⓑⓛⓞⓡⓖⓢ"]
    rows = collect_sorted_by_id(
        score_toxicity(
            make_documents(
                spark, [f"\ufeffKab\u200d lol. {insult}" for insult in insults]
            ),
            learned,
        )
    )
    assert [[span.text for span in row.offending] for row in rows] == [
        [insult] for insult in insults
    ]


def test_save_and_load_preserves_scores(spark, learned, tmp_path):
    documents_df = make_documents(spark, ["Kab blorgs.", "Kab lol.", None])
    for i, model in enumerate(
        [learned, ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf, -5.0)]
    ):
        model.save(spark, path := f"{tmp_path}/{i}")
        assert collect_sorted_by_id(
            score_toxicity(documents_df, ToxicityModel.load(spark, path))
        ) == collect_sorted_by_id(score_toxicity(documents_df, model))


def test_handles_edge_case_rows(spark, learned):
    texts = [*EDGE_CASE_TEXTS, "one"]
    rows = collect_sorted_by_id(
        score_toxicity(
            make_documents_with_conflicts(spark, texts, score=texts, verdict=texts),
            learned,
        )
    )
    assert [row.text for row in rows] == [
        row.verdict for row in rows
    ] == texts and conflicting_columns_preserved(rows)
    assert (
        all(rows[0].score <= row.score < 0.5 for row in rows)
        and rows[0].score == rows[1].score > 0
    )
    assert rows[-1].score == rows[4].score
    assert score_toxicity(make_documents(spark, []), learned).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_predicts_clean_when_training_data_lacks_a_class(spark, labels):
    documents_df = make_documents(spark, ["blorg", None][: len(labels)])
    model = fit_toxicity_model(documents_df, make_labels(spark, labels))
    assert {
        row.predicted
        for row in score_toxicity(
            make_documents(spark, ["blorg", *EDGE_CASE_TEXTS]), model
        ).collect()
    } == {0}


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/sf0.1/labels.parquet")
    rows = (
        jobs.toxicity_scores(spark, f"{sample_dir}/sf0.1")
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.85
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    rows = collect_sorted_by_id(jobs.toxicity_scores(spark, corpus_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    flipped_label = when(jobs.in_fold(0, 5), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    jobs.read_documents(spark, corpus_dir).drop("lang").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_by_id(jobs.toxicity_scores(spark, str(tmp_path))) == rows
