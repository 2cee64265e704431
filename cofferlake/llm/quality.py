"""Document quality scoring with weak supervision (Dawid and Skene, 1979; Ratner et al., NeurIPS 2016).

Heuristic labelling rules vote good or junk on each text, or abstain. No labelled data is needed:
expectation-maximisation (EM) estimates each rule's per-class accuracy from the agreement between rules, and
texts are classified by posterior probability. One outlying metric therefore doesn't reject a text that the
other rules label good.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from cofferlake.llm.batches import map_slices, lengths_to_offsets, words_of
from cofferlake.llm.documents import (
    join_document_results,
    document_key,
    unwrap_rows,
    sanitise_text,
)
from cofferlake.operators.staging import materialise_lookup_table, write_scratch_table

MAX_RULES = 12

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_letter_words",
    "n_plain_words",
    "n_short_words",
    "n_upper_words",
    "n_exclamations",
    "n_stutters",
    "n_distinct_words",
)

# Texts that are too short to score or highly repetitive are rejected regardless of the votes.
FAILS_BASE_CHECKS = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class LabellingRule:
    """SQL predicates on the text metrics for a junk vote and a good vote. The rule abstains if neither holds."""

    junk: str
    good: str


LABELLING_RULES = {
    "symbols": LabellingRule(
        "n_symbols > 0.15 * n_words", "n_symbols < 0.03 * n_words"
    ),
    "letters": LabellingRule(
        "n_letters < 0.7 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    "letter_words": LabellingRule(
        "n_letter_words < 0.7 * n_words", "n_letter_words > 0.9 * n_words"
    ),
    "plain_words": LabellingRule(
        "n_plain_words < 0.65 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    "function_words": LabellingRule(
        "n_words >= 20 AND n_short_words < 0.08 * n_words",
        "n_short_words > 0.2 * n_words",
    ),
    "word_length": LabellingRule(
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    "capitals": LabellingRule(
        "n_upper_words > 0.5 * n_words", "n_upper_words < 0.1 * n_words"
    ),
    "exclamations": LabellingRule(
        "n_exclamations > 0.25 * n_words", "n_exclamations < 0.05 * n_words"
    ),
    "stutters": LabellingRule(
        "n_stutters > 0.25 * n_words", "n_stutters < 0.1 * n_words"
    ),
    "variety": LabellingRule(
        "n_distinct_words < 2 * sqrt(n_words)", "n_distinct_words > 3.5 * sqrt(n_words)"
    ),
    "repeated_passages": LabellingRule(
        "n_repeat_words > 0.5 * n_words", "n_repeat_words < 0.1 * n_words"
    ),
    "repeated_lines": LabellingRule(
        "n_dup_lines > 0.5 * n_lines", "n_lines >= 3 AND n_dup_lines = 0"
    ),
}

# A text that repeats a few words can satisfy any ratio, so every good vote also requires lexical diversity.
_HAS_DIVERSE_VOCABULARY = "n_distinct_words >= 2 * sqrt(n_words)"

# The priors assume that a rule passes nearly all good texts and detects only one of several kinds of junk.
_BELIEVED_ON_GOOD = 0.98
_BELIEVED_ON_JUNK = 0.4
_BELIEVED_GOOD_SHARE = 0.8
_BELIEF_TEXTS = 20
_ACCURACY_RANGE = (0.1, 0.995)
_MAX_STEPS = 500
_REPEAT_WINDOW = 8


def _repeated_word_mask(ngram_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text.

    Starting from unigram ids, each n-gram's id is derived from the ids of its two halves, so there is no
    risk of hash collisions.
    """
    num_words = len(ngram_ids)
    starts, ngram_size = np.arange(num_words), 1
    while ngram_size < _REPEAT_WINDOW:
        id_by_position = np.full(num_words + ngram_size, -1)
        id_by_position[starts] = np.where(
            np.bincount(ngram_ids)[ngram_ids] > 1, ngram_ids, -1
        )
        starts = starts[
            (id_by_position[starts] >= 0) & (id_by_position[starts + ngram_size] >= 0)
        ]
        starts = starts[text_indices[starts] == text_indices[starts + ngram_size]]
        ngram_ids = pd.factorize(
            id_by_position[starts] * num_words + id_by_position[starts + ngram_size]
        )[0]
        ngram_size = 2 * ngram_size
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    coverage_deltas = np.bincount(starts, minlength=num_words + 1) - np.bincount(
        starts + ngram_size, minlength=num_words + 1
    )
    return coverage_deltas.cumsum()[:num_words] > 0


def _count_total_and_duplicate_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    words, offsets = words_of(texts)
    distinct_words = words.dictionary
    word_ids = words.indices.to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    distinct_word_metrics = {
        "word_chars": pc.utf8_length(distinct_words),
        "n_symbols": pc.count_substring_regex(distinct_words, "[#*$%&|<>]"),
        "n_letters": pc.utf8_length(
            pc.replace_substring_regex(distinct_words, r"[^\pL\pM]+", "")
        ),
        "n_letter_words": pc.match_substring_regex(distinct_words, r"\pL"),
        "n_plain_words": pc.match_substring_regex(
            distinct_words, r"^\pP?\pL[\pL\pM'’-]*[\p{Pe}\p{Pf}\"]?\pP?$"
        ),
        "n_short_words": pc.match_substring_regex(
            distinct_words, r"^(\pL\pM*){1,3}\pP?$"
        ),
        "n_upper_words": pc.utf8_is_upper(distinct_words),
        "n_exclamations": pc.ends_with(distinct_words, "!"),
    }
    word_metrics = {
        name: values.to_numpy(zero_copy_only=False)[word_ids]
        for name, values in distinct_word_metrics.items()
    }
    # Assign an id to each distinct (text, word) pair, in order of first appearance.
    text_word_ids = pd.factorize(text_indices * len(distinct_words) + word_ids)[0]
    word_metrics["n_repeat_words"] = _repeated_word_mask(text_word_ids, text_indices)
    word_metrics["n_stutters"] = np.diff(text_word_ids, prepend=-1) == 0
    word_metrics["n_distinct_words"] = np.diff(
        np.maximum.accumulate(text_word_ids), prepend=-1
    )
    totals = {
        name: np.diff(lengths_to_offsets(values)[offsets])
        for name, values in word_metrics.items()
    }
    totals["n_words"] = np.diff(offsets)
    totals["n_lines"], totals["n_dup_lines"] = zip(
        *map(_count_total_and_duplicate_lines, texts.cast(pa.binary()).to_pylist())
    )
    return pa.StructArray.from_arrays(
        [pa.array(totals[name], pa.int64()) for name in MEASURES], MEASURES
    )


def votes(rules: Mapping[str, LabellingRule] = LABELLING_RULES) -> Column:
    """Return an array of each rule's vote on a row of metrics: 1 for good, -1 for junk, 0 to abstain."""
    vote_exprs = (
        f"CASE WHEN {rule.junk} THEN -1 WHEN ({rule.good}) AND {_HAS_DIVERSE_VOCABULARY} THEN 1 END"
        for rule in rules.values()
    )
    return array(*(expr(f"coalesce({vote}, 0)") for vote in vote_exprs))


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a text is good, and each rule's accuracy on good texts and on junk."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def _log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log-odds and each rule's log-likelihood ratios for the votes -1, 0 and 1.

        The ratios are clipped at 0 so that a vote never counts towards the opposite class.
        """
        junk_weights = np.minimum(
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_junk), 0
        )
        good_weights = np.maximum(
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk)), 0
        )
        return np.log(self.good_share / (1 - self.good_share)), np.stack(
            [junk_weights, 0 * junk_weights, good_weights], axis=1
        )

    def posteriors(self, vote_matrix: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good, for each row of votes."""
        prior, vote_weights = self._log_odds()
        return 1 / (
            1
            + np.exp(
                -prior
                - vote_weights[np.arange(len(vote_weights)), vote_matrix + 1].sum(
                    axis=1
                )
            )
        )

    def posterior(self, votes_col: Column) -> Column:
        """Return the posterior probability that a text is good, as a Spark column."""
        prior, vote_weights = self._log_odds()
        terms = (
            lit(weights)[votes_col[rule_index] + 1]
            for rule_index, weights in enumerate(vote_weights.tolist())
        )
        return 1 / (1 + exp(-sum(terms, lit(float(prior)))))


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior_rate: float
) -> np.ndarray:
    return (successes + _BELIEF_TEXTS * prior_rate) / (trials + _BELIEF_TEXTS)


def fit_label_model(votes_df: DataFrame, rule_count: int) -> LabelModel:
    """Fit the label model to the ``votes`` column with EM.

    Spark counts the rows per vote pattern, and EM runs on those counts, of which there are at most
    3 ** rule_count. The prior for good is at least 0.5, so a text with no junk votes is never classified
    as junk. Accuracies are capped below 1, so that no rule can override all others as the corpus grows.
    """
    if not 0 < rule_count <= MAX_RULES:
        raise ValueError(f"the model takes 1 to {MAX_RULES} rules")
    histogram = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([pattern for pattern, _ in histogram], np.int64).reshape(
        -1, rule_count
    )
    counts = np.array([count for _, count in histogram], float)
    model = LabelModel(
        _BELIEVED_GOOD_SHARE,
        *np.outer([_BELIEVED_ON_GOOD, _BELIEVED_ON_JUNK], np.ones(rule_count)),
    )
    for _ in range(_MAX_STEPS):
        posteriors = model.posteriors(patterns)
        good_counts = counts * posteriors
        junk_counts = counts * (1 - posteriors)
        model = LabelModel(
            max(
                _smoothed_rate(good_counts.sum(), counts.sum(), _BELIEVED_GOOD_SHARE),
                0.5,
            ),
            _smoothed_rate(
                good_counts @ (patterns > 0),
                good_counts @ (patterns != 0),
                _BELIEVED_ON_GOOD,
            ).clip(*_ACCURACY_RANGE),
            _smoothed_rate(
                junk_counts @ (patterns < 0),
                junk_counts @ (patterns != 0),
                _BELIEVED_ON_JUNK,
            ).clip(*_ACCURACY_RANGE),
        )
        if np.allclose(model.posteriors(patterns), posteriors, rtol=0, atol=1e-9):
            break
    return model


def _score_documents(
    documents: DataFrame,
    key: Column,
    text_column: str,
    rules: Mapping[str, LabellingRule],
    threshold: float,
) -> DataFrame:
    metrics_col = map_slices(
        _compute_text_metrics,
        sanitise_text(text_column),
        ", ".join(f"{name} long" for name in MEASURES),
    )
    metrics_df, _ = write_scratch_table(
        documents.select(key, metrics_col.alias("measures")).select(
            "document", "measures.*"
        )
    )
    votes_df = metrics_df.withColumn("votes", votes(rules))
    model = fit_label_model(
        votes_df.select("document.text_hash", "votes").distinct(), len(rules)
    )
    scored_df = votes_df.withColumns(
        {
            "base_failed": expr(FAILS_BASE_CHECKS),
            "quality": model.posterior(col("votes")),
        }
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def assess_quality(
    documents: DataFrame,
    *,
    rules: Mapping[str, LabellingRule] = LABELLING_RULES,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each document and return its id, ``MEASURES``, ``votes``, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability that the text is good, and the threshold is inclusive. Texts are
    deduplicated before fitting, so that heavily duplicated ones can't bias the model. A null or empty text has
    no words and fails the base checks. Every row is returned, including those with null or duplicate ids, and
    empty input gives an empty result. Other columns aren't read.
    """
    scored_df = _score_documents(
        documents, document_key(id_column, text_column), text_column, rules, threshold
    )
    return scored_df.select(col("document.id").alias(id_column), *scored_df.columns[1:])


def filter_by_quality(
    documents: DataFrame,
    *,
    rules: Mapping[str, LabellingRule] = LABELLING_RULES,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all columns unchanged."""
    key = document_key(id_column, text_column)
    rejected_df = (
        _score_documents(documents, key, text_column, rules, threshold)
        .where("NOT kept")
        .select("document")
        .distinct()
    )
    return unwrap_rows(
        join_document_results(
            documents, key, materialise_lookup_table(rejected_df), "left_anti"
        )
    )
