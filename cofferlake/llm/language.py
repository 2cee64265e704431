"""Language identification using error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Each language has a codeword, and each bit has a binary naive Bayes classifier on hashed character
n-grams. Decoding picks the minimum-loss codeword, with each bit weighted by how reliably it is
predicted for that language (Escalera, Pujol and Radeva, TPAMI 2010), so it tolerates a few bit errors.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    get,
    greatest,
    lit,
    xxhash64,
)

from cofferlake.llm.batches import map_slices, to_list_array
from cofferlake.llm.documents import unwrap_rows, sanitise_text, wrap_rows
from cofferlake.operators.rows import repartition_across_cores
from cofferlake.operators.staging import write_scratch_table

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 5_000
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_CHARS_PER_CHUNK = 1 << 16
_MAX_CODEWORD_BITS = 31
_POOLED_SHARE = 0.02
_LOSS_SCALE = 2.0
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


def _letter_code_points(text: str) -> np.ndarray:
    """Return lowercased code points with a single 0 around each run of letters, or an empty array if there are none."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    in_word = np.strings.isalpha(code_points.view("<U1"))
    if not in_word.any():
        return code_points[:0]
    # This range covers most scripts' vowel signs and accents, which isalpha doesn't treat as letters.
    in_word |= (code_points >= 0x300) & (code_points < 0x2000)
    return (code_points * in_word)[in_word | np.append(True, in_word[:-1])]


def _hash_ngrams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash bucket of every n-gram, in chunks of bounded size."""
    for start in range(0, len(letters), _CHARS_PER_CHUNK):
        chunk = letters[start : start + _CHARS_PER_CHUNK + _MAX_NGRAM_LENGTH - 1]
        hashes = [chunk + np.uint32(1)]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes.append(hashes[-1][:-1] * np.uint32(0x01000193) + chunk[offset:])
        mixed = np.concatenate(
            [ngrams[:_CHARS_PER_CHUNK] for ngrams in hashes]
        ) * np.uint32(0x9E3779B1)
        yield mixed >> (32 - _BUCKET_BITS)


def _compute_margins(
    weights: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit classifier's margin for each text, and a mask of the texts that contain a letter.

    Adjacent n-grams overlap, so margins are normalised by the square root of the n-gram count.
    """
    margins = np.zeros((len(texts), weights.shape[1]))
    has_letter = np.zeros(len(texts), bool)
    for row, letters in enumerate(map(_letter_code_points, texts.to_pylist())):
        for buckets in _hash_ngrams(letters):
            scale = np.full(
                len(buckets), (_MAX_NGRAM_LENGTH * len(letters)) ** -0.5, np.float32
            )
            margins[row] += scale @ weights.take(buckets, axis=0)
            has_letter[row] = True
    return margins, has_letter


def build_codewords(languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for few languages, else the best of many random codes."""
    num_splits = 2 ** max(languages - 1, 0) - 1
    if num_splits <= _MAX_CODEWORD_BITS:
        return 1 - 2 * (
            np.arange(1, num_splits + 1) >> np.arange(languages)[:, None] & 1
        )
    balanced_code = np.tile(
        1 - 2 * (np.arange(languages) % 2), (_MAX_CODEWORD_BITS, 1)
    ).T
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (language, bit), classifier weights (bucket, bit) and loss weights (language, bit); 16 MB at most."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    loss_weights: np.ndarray

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins to per-language probabilities that sum to 1."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.loss_weights * (self.code == sign)).T
            for sign in (1, -1)
        )
        likelihoods = np.exp(
            _LOSS_SCALE * (losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language and bucket. Texts over 4,096 letters are downweighted so that none dominates."""
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in batches:
        for language, text in zip(batch["language"].to_pylist(), batch["text"]):
            letters = _letter_code_points(text.as_py())
            for buckets in _hash_ngrams(letters):
                np.add.at(
                    counts[language], buckets, (1 << 32) // max(len(letters), 4096)
                )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "language": np.full(len(nonzero), language),
                "bucket": nonzero,
                "grams": bucket_counts[nonzero],
            }
        )


def _fit_bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Fit n-gram log odds for each bit, centring the decision boundary between the two classes' closest languages."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    weights = np.zeros((counts.shape[1], code.shape[1]), np.float32)
    for bit, signs in enumerate(code.T):
        smoothing = _POOLED_SHARE * frequencies.mean(axis=0) + 1e-12
        log_odds = np.log(
            (frequencies[signs > 0].mean(axis=0) + smoothing)
            / (frequencies[signs < 0].mean(axis=0) + smoothing)
        )
        mean_scores = frequencies @ log_odds
        weights[:, bit] = (
            log_odds - (mean_scores[signs > 0].min() + mean_scores[signs < 0].max()) / 2
        )
    return weights * counts.any(axis=0)[:, None]


def _predict_bits(weights: np.ndarray, texts: pa.Array) -> pa.ListArray:
    margins, has_letter = _compute_margins(weights, texts)
    return to_list_array(
        pa.array(margins[has_letter].ravel() > 0),
        np.append(0, has_letter.cumsum()) * weights.shape[1],
    )


def _to_dense_array(entries: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Collect rows of ``(*coordinates, value)`` into a dense array."""
    *coordinates, values = (column.to_numpy() for column in entries.toArrow().columns)
    dense = np.zeros(shape)
    dense[tuple(coordinates)] = values
    return dense


def _sample_training_texts(
    labelled: DataFrame, texts_per_language: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted labels and a hash-based sample of distinct texts, with the label index as ``language``."""
    unit_hash = xxhash64("text") / 2.0**64 + 0.5
    rate = greatest(texts_per_language / count_distinct("draw"), F.min("draw"))
    rates_by_label = (
        labelled.select("label", unit_hash.alias("draw")).groupBy("label").agg(rate)
    )
    rates = dict(sorted(rates_by_label.limit(MAX_LANGUAGES + 1).collect()))
    if len(rates) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    language_index = (
        array_position(lit(list(rates)).cast("array<string>"), col("label")) - 1
    )
    sample_rate = get(
        lit(list(rates.values())).cast("array<double>"), col("language").cast("int")
    )
    sample = labelled.select(language_index.alias("language"), "text").filter(
        unit_hash <= sample_rate
    )
    return (
        list(rates),
        write_scratch_table(repartition_across_cores(sample.distinct(), "text"))[0],
    )


def fit_language_model(
    labelled: DataFrame,
    *,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train on full labelled texts, sampling up to roughly ``texts_per_language`` per language.

    Duplicate texts count once, and at least one text is sampled for every language. Rows with
    a null label or no letters are ignored.
    """
    rows = labelled.select(
        col(label_column).cast("string").alias("label"),
        sanitise_text(text_column).alias("text"),
    )
    labels, sample = _sample_training_texts(
        rows.filter(r"label IS NOT NULL AND text RLIKE r'\p{L}'"), texts_per_language
    )
    ngrams = sample.mapInArrow(_count_ngrams, "language long, bucket long, grams long")
    counts = _to_dense_array(
        ngrams.groupBy("language", "bucket").sum("grams"),
        (len(labels), 1 << _BUCKET_BITS),
    )
    label_indices = np.flatnonzero(counts.any(axis=1))
    code = build_codewords(len(label_indices))
    weights = _fit_bit_classifiers(counts[label_indices], code)
    bits = map_slices(partial(_predict_bits, weights), col("text"), "array<boolean>")
    predictions = sample.select("language", bits.alias("bits")).selectExpr(
        "language", "posexplode(bits) AS (bit, is_set)"
    )
    bit_counts = predictions.groupBy(
        "language", "bit", col("is_set").cast("int")
    ).count()
    num_unset, num_set = np.moveaxis(
        _to_dense_array(bit_counts, (len(labels), code.shape[1], 2))[label_indices],
        2,
        0,
    )
    accuracy = (np.where(code > 0, num_set, num_unset) + 1) / (num_set + num_unset + 2)
    return LanguageModel(
        [labels[i] for i in label_indices],
        code,
        weights,
        accuracy / accuracy.sum(axis=1, keepdims=True),
    )


def _predict_languages(
    model: LanguageModel, min_lead: float, texts: pa.Array
) -> pa.StructArray:
    margins, has_letter = _compute_margins(model.weights, texts)
    probabilities = np.pad(
        model.chances(margins) * has_letter[:, None], ((0, 0), (2, 0))
    )
    second_best, best = np.sort(probabilities, axis=1)[:, -2:].T
    labels = pa.array([UNDETERMINED, UNDETERMINED, *model.languages]).take(
        probabilities.argmax(axis=1)
    )
    ambiguous = (best == 0) | (best - second_best < min_lead)
    return pa.StructArray.from_arrays(
        [labels, pa.array(best), pa.array(ambiguous)],
        ["lang_pred", "score", "ambiguous"],
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_lead: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    Prediction uses only the text, untruncated, and needs no shuffle. It is ambiguous if the top two scores
    differ by less than ``min_lead``; ties go to the first language in order. Null texts and texts without
    letters are labelled ``und``, flagged as ambiguous and scored 0, as is every text if the model has no
    languages. A language not seen in training is classified as the closest known one. The row count is
    preserved, and result columns overwrite existing columns of the same name.
    """
    prediction = map_slices(
        partial(_predict_languages, model, min_lead),
        sanitise_text(text_column),
        _PREDICTION_SCHEMA,
    ).alias("found")
    result_columns = {
        name: col("found")[name] for name in ("lang_pred", "score", "ambiguous")
    }
    return unwrap_rows(wrap_rows(documents, prediction), **result_columns)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    languages: Collection[str] | None = None,
    min_lead: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows unambiguously identified as one of ``languages`` (any by default), leaving their columns unchanged."""
    rows = identify_languages(
        wrap_rows(documents, col(text_column).alias("text")), model, min_lead=min_lead
    )
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return unwrap_rows(rows.filter(is_target_language & ~col("ambiguous")))
