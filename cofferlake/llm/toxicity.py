"""Toxicity scoring with multiple-instance learning (Maron and Lozano-Perez, NIPS 1997; Viola, Platt and Zhang, NIPS 2005).

Each document is a bag of sentences and is toxic if any sentence is. A logistic model scores each sentence
and noisy-OR aggregates the scores, so an insult counts equally in long and short texts. Training needs only
document-level labels, but the fitted sentence scores also locate the toxic spans.

Weights are non-negative, so padding a sentence with harmless words can't lower its score. A sentence with
no selected features (cues) scores exactly 0, so harmless sentences never add up to a toxic document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from cofferlake.functions.expressions import to_columns
from cofferlake.llm.batches import (
    map_slices,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
)
from cofferlake.llm.documents import unwrap_rows, sanitise_text, wrap_rows
from cofferlake.llm.sentences import Sentences, read_sentences
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import repartition_across_cores
from cofferlake.operators.staging import (
    materialise_lookup_table,
    measure,
    write_scratch_table,
)

DOCUMENTS_PER_CLASS = 10_000
MAX_FEATURES = 16_384
MAX_FEATURE_OCCURRENCES = 2_000_000

# Feature selection thresholds: minimum lift in toxic over clean documents, and minimum G statistic (p < 0.001).
_LEAST_LIFT, _LEAST_EVIDENCE = 3, 10.83

# Regularisation priors for the bias (baseline sentence log odds) and leak (log odds of a document with no features).
_PRIOR_LOG_ODDS = np.array([-9.0, -5.0])
_PRIOR_STRENGTH = 0.5
_SPARSITY_PENALTY = 5.0
_STEPS, _STEP_SIZE = 400, 0.3

_BAG_SCHEMA = "sentence array<int>, cue array<int>"
_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: long, length: long, score: double>>"
)


class FeatureBags(NamedTuple):
    """Sparse representation of the selected features in each document's sentences.

    ``document`` holds the document index of each sentence that has a feature. For each feature occurrence,
    ``sentence`` holds the index into those sentences and ``cue`` holds the feature index.
    """

    document: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights, the sentence ``bias``, and a ``leak`` term for unobserved causes."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one row to a new Parquet directory. It contains feature hashes but no training text."""
        array_columns = {
            "cues": pa.array([self.cues], pa.list_(pa.int64())),
            "weights": pa.array([self.weights]),
        }
        spark.createDataFrame(
            pa.table({**array_columns, "bias": [self.bias], "leak": [self.leak]})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        row = spark.read.parquet(path).first()
        return cls(
            np.array(row.cues, np.int64),
            np.array(row.weights, float),
            row.bias,
            row.leak,
        )


def _log_odds_to_hazard(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to a hazard, -log P(clean). Hazards are additive under noisy-OR."""
    return np.logaddexp(0, log_odds)


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def loss_gradient(
    parameters: np.ndarray,
    bags: FeatureBags,
    toxic_weights: np.ndarray,
    clean_weights: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient for bias, leak and weights, given each bag's weight per class."""
    (bias, leak), weights = parameters[:2], parameters[2:]
    sentence_hazards = _log_odds_to_hazard(
        bias + np.bincount(bags.sentence, weights[bags.cue], len(bags.document))
    )
    hazards = _log_odds_to_hazard(leak) + np.bincount(
        bags.document, sentence_hazards - _log_odds_to_hazard(bias), len(toxic_weights)
    )
    hazard_grad = clean_weights - toxic_weights * np.exp(
        -hazards
    ) / _hazard_to_probability(hazards)
    sentence_grad = hazard_grad[bags.document] * _hazard_to_probability(
        sentence_hazards
    )
    bias_grad = sentence_grad.sum() - hazard_grad[
        bags.document
    ].sum() * _hazard_to_probability(_log_odds_to_hazard(bias))
    weight_grad = np.bincount(bags.cue, sentence_grad[bags.sentence], len(weights))
    return np.concatenate(
        [
            [
                bias_grad,
                hazard_grad.sum() * _hazard_to_probability(_log_odds_to_hazard(leak)),
            ],
            weight_grad,
        ]
    )


def _fit_parameters(
    bags: FeatureBags,
    toxic_weights: np.ndarray,
    clean_weights: np.ndarray,
    g_statistics: np.ndarray,
) -> np.ndarray:
    """Fit bias, leak and weights with projected Adam, penalising features with a lower G statistic more heavily.

    Each weight starts high enough to flag a sentence on its own, because the gradient vanishes for scores near 0.
    """
    parameters = np.append(
        _PRIOR_LOG_ODDS, np.full(len(g_statistics), -_PRIOR_LOG_ODDS[0])
    )
    first_moment = second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        penalty = np.append(
            _PRIOR_STRENGTH * (parameters[:2] - _PRIOR_LOG_ODDS),
            (_SPARSITY_PENALTY / g_statistics) ** 2,
        )
        gradient = (
            loss_gradient(parameters, bags, toxic_weights, clean_weights) + penalty
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 0.1)
        )
        parameters = parameters - _STEP_SIZE * (1 - step / _STEPS) * direction
        parameters[2:] = np.maximum(parameters[2:], 0)
    return parameters


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(left.astype(np.int64) << 32 | right)
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return packed >> 32, packed & 0xFFFFFFFF


def _find_feature_occurrences(
    sentences: Sentences, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (sentence, feature) index pairs for the features in ``cues``."""
    positions = np.searchsorted(cues, sentences.features)
    is_selected = (np.append(cues, 0)[positions] == sentences.features) & (
        sentences.features != 0
    )
    matched_words = np.flatnonzero(is_selected.any(axis=1)[sentences.spelling])
    word_idx, feature_idx = np.nonzero(is_selected[sentences.spelling[matched_words]])
    return _distinct_pairs(
        sentences.sentence[matched_words[word_idx]],
        positions[sentences.spelling[matched_words[word_idx]], feature_idx],
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each feature and class."""
    for batch, is_toxic in (
        (batch, is_toxic) for batch in batches for is_toxic in (False, True)
    ):
        class_texts = batch["text"].filter(
            batch["is_toxic"].to_numpy(zero_copy_only=False) == is_toxic
        )
        for sentences in map(read_sentences, iter_slices(class_texts)):
            features, inverse = np.unique(sentences.features, return_inverse=True)
            doc_idx, spelling_idx = _distinct_pairs(
                sentences.text[sentences.sentence], sentences.spelling
            )
            _, feature_idx = _distinct_pairs(
                doc_idx.repeat(sentences.features.shape[1]),
                inverse[spelling_idx].ravel(),
            )
            counts = np.bincount(feature_idx, minlength=len(features))
            yield pa.record_batch(
                {
                    "feature": features,
                    "toxic": counts * is_toxic,
                    "clean": counts * (not is_toxic),
                }
            )


def _select_features(
    sample: DataFrame, num_toxic: int, num_clean: int, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most strongly associated with toxic documents, sorted by hash, and their G statistics."""
    total = num_toxic + num_clean
    contingency_cells = [
        ("toxic", num_toxic, "toxic + clean"),
        ("clean", num_clean, "toxic + clean"),
        (f"{num_toxic} - toxic", num_toxic, f"{total} - toxic - clean"),
        (f"{num_clean} - clean", num_clean, f"{total} - toxic - clean"),
    ]
    terms = (
        f"IF({n} > 0, 2 * ({n}) * ln(({n}) / ({row_total}) * {total} / {class_size}), 0)"
        for n, class_size, row_total in contingency_cells
    )
    top_features = (
        sample.mapInArrow(
            _count_document_frequencies, "feature long, toxic long, clean long"
        )
        .groupBy("feature")
        .agg(*to_columns(toxic="sum(toxic)", clean="sum(clean)"))
        .filter(
            f"feature != 0 AND toxic * {num_clean} > {_LEAST_LIFT} * clean * {num_toxic}"
        )
        .selectExpr("feature", f"{' + '.join(terms)} AS evidence")
        .filter(f"evidence >= {min(_LEAST_EVIDENCE, num_toxic, num_clean)}")
        .orderBy(desc("evidence"), "feature")
        .limit(max_cues)
    )
    return tuple(
        column.to_numpy()
        for column in top_features.toArrow().sort_by("feature").columns
    )


def _build_feature_bags(cues: np.ndarray, texts: pa.Array) -> pa.StructArray:
    sentences = read_sentences(texts)
    (sentence_idx, feature_idx), sentence_counts = _find_feature_occurrences(
        sentences, cues
    ), np.bincount(sentences.text, minlength=len(texts))
    doc_idx = sentences.text[sentence_idx]
    fields = (sentence_idx - lengths_to_offsets(sentence_counts)[doc_idx], feature_idx)
    list_arrays = (
        to_list_array(
            field.astype(np.int32),
            lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts))),
        )
        for field in fields
    )
    return pa.StructArray.from_arrays(list(list_arrays), ["sentence", "cue"])


def _collect_feature_bags(
    sample: DataFrame, cues: np.ndarray, max_sightings: int
) -> tuple[FeatureBags, np.ndarray]:
    """Collect bags and labels in deterministic order, downsampling if feature occurrences exceed ``max_sightings``."""
    bag = map_slices(partial(_build_feature_bags, cues), col("text"), _BAG_SCHEMA)
    bags, metrics = measure(
        sample.select("is_toxic", "draw", bag.alias("bag")),
        sightings="sum(size(bag.cue))",
    )
    sampled_bags = bags.filter(
        col("draw") * metrics["sightings"] <= max_sightings
    ).select("is_toxic", "draw", "bag.*")
    table = sampled_bags.toArrow().sort_by(
        [("draw", "ascending"), ("is_toxic", "ascending")]
    )
    sentence_lists, feature_lists = (
        table[name].combine_chunks() for name in ("sentence", "cue")
    )
    sentence_keys = (
        sentence_lists.value_parent_indices().to_numpy().astype(np.int64) << 32
        | sentence_lists.flatten().to_numpy()
    )
    unique_keys, sentence_idx = np.unique(sentence_keys, return_inverse=True)
    return (
        FeatureBags(
            unique_keys >> 32, sentence_idx, feature_lists.flatten().to_numpy()
        ),
        table[0].to_numpy(),
    )


def _sample_by_class(
    texts: DataFrame, labels: DataFrame, documents_per_class: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return a stratified sample of distinct labelled texts and per-class sampling rates, shuffling only sampled texts."""
    hashed = texts.selectExpr("id", "xxhash64(text) AS hash")
    labelled, _ = write_scratch_table(
        lookup_join(hashed, labels, "id", "inner")
        .groupBy("hash")
        .agg(*to_columns(is_toxic="max(is_toxic)"))
    )
    class_sizes = dict(labelled.groupBy("is_toxic").count().collect())
    rates = {
        is_toxic: min(documents_per_class / class_sizes.get(is_toxic, 1), 1.0)
        for is_toxic in (False, True)
    }
    rate_expr = f"IF(is_toxic, {rates[True]}D, {rates[False]}D)"
    sampled_hashes = labelled.selectExpr(
        "*", f"(hash / {2.0**64}D + 0.5) / {rate_expr} AS draw"
    ).filter("draw <= 1")
    sampled_texts = lookup_join(
        texts.selectExpr("text", "xxhash64(text) AS hash"),
        materialise_lookup_table(sampled_hashes),
        "hash",
        "inner",
    )
    return (
        write_scratch_table(repartition_across_cores(sampled_texts.distinct(), "hash"))[
            0
        ],
        rates,
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    documents_per_class: int = DOCUMENTS_PER_CLASS,
    max_cues: int = MAX_FEATURES,
    max_sightings: int = MAX_FEATURE_OCCURRENCES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model from full texts and binary ``labels`` for a subset of their ids.

    Samples about ``documents_per_class`` distinct texts per class and reweights them to the true class
    proportions. Executors count words and stems, and the ``max_cues`` most associated with toxic texts become
    the model's features. Weights are fitted on at most roughly ``max_sightings`` feature occurrences.

    Duplicate texts count once and are toxic if any of their labels is. Null labels and null ids are ignored.
    If either class is missing, the model predicts every document as clean.
    """
    texts = documents.select(
        col(id_column).alias("id"), sanitise_text(text_column).alias("text")
    )
    binary_labels = labels.select(
        col(id_column).alias("id"),
        (col(label_column).cast("int") > 0).alias("is_toxic"),
    )
    sample, rates = _sample_by_class(
        texts,
        binary_labels.filter("is_toxic IS NOT NULL").distinct(),
        documents_per_class,
    )
    num_toxic, num_clean = sample.agg(
        *to_columns("count_if(is_toxic)", "count_if(NOT is_toxic)")
    ).first()
    if not num_toxic or not num_clean:
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), -np.inf, _PRIOR_LOG_ODDS[1]
        )
    features, g_statistics = _select_features(sample, num_toxic, num_clean, max_cues)
    bags, is_toxic = _collect_feature_bags(sample, features, max_sightings)
    max_rate = max(rates.values())
    parameters = _fit_parameters(
        bags,
        is_toxic * max_rate / rates[True],
        ~is_toxic * max_rate / rates[False],
        g_statistics,
    )
    is_active = parameters[2:] > 0
    return ToxicityModel(
        features[is_active], parameters[2:][is_active], *parameters[:2]
    )


def _predict_batch(
    model: ToxicityModel, threshold: float, texts: pa.Array
) -> pa.StructArray:
    sentences = read_sentences(texts)
    sentence_idx, feature_idx = _find_feature_occurrences(sentences, model.cues)
    weight_sums = np.bincount(
        sentence_idx, model.weights[feature_idx], len(sentences.text)
    )
    hazards = _log_odds_to_hazard(model.bias + weight_sums) - _log_odds_to_hazard(
        model.bias
    )
    max_weight_sums = np.zeros(len(texts))
    scores = _hazard_to_probability(
        _log_odds_to_hazard(model.leak)
        + np.bincount(sentences.text, hazards, len(texts))
    )
    np.maximum.at(max_weight_sums, sentences.text, weight_sums)
    is_top_contributor = (
        (scores[sentences.text] >= threshold)
        & (weight_sums == max_weight_sums[sentences.text])
        & (weight_sums > 0)
    )
    is_flagged = (_hazard_to_probability(hazards) >= threshold) | is_top_contributor
    span_fields = [
        pa.array(values[is_flagged])
        for values in (
            sentences.start,
            sentences.end - sentences.start,
            _hazard_to_probability(hazards),
        )
    ]
    span_offsets = lengths_to_offsets(
        np.bincount(sentences.text[is_flagged], minlength=len(texts))
    )
    spans = to_list_array(
        pa.StructArray.from_arrays(span_fields, ["start", "length", "score"]),
        span_offsets,
    )
    return pa.StructArray.from_arrays([pa.array(scores), spans], ["score", "spans"])


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1, ``predicted`` (1 at or above the threshold) and the ``offending`` sentences.

    Each offending sentence has a zero-based ``start`` and a ``length`` in code points, a ``score`` and its
    ``text``. A sentence is reported if it reaches the threshold on its own. If only the combined document
    score does, the sentence with the highest total feature weight is reported, including any ties.

    Reads only the text column, without truncation or a shuffle. A text with no model features gets the minimum
    score, whether it is null, empty or very long. The row count is preserved, and output columns overwrite
    existing columns of the same name.
    """
    prediction = map_slices(
        partial(_predict_batch, model, threshold), col("text"), _PREDICTION_SCHEMA
    )
    scored = wrap_rows(documents, sanitise_text(text_column).alias("text")).withColumn(
        "verdict", prediction
    )
    span_expr = "struct(s.start, s.length, s.score, substring(text, int(s.start) + 1, int(s.length)) AS text)"
    return unwrap_rows(
        scored,
        score=col("verdict.score"),
        predicted=(col("verdict.score") >= threshold).cast("int"),
        offending=expr(f"transform(verdict.spans, s -> {span_expr})").cast(
            "array<struct<start: long, length: long, score: double, text: string>>"
        ),
    )
