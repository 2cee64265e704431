"""Vectorised sentence segmentation with hashed word features."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cofferlake.llm.batches import lengths_to_offsets

# Long sentences are split after this many words, so that spans stay specific enough to be useful.
MAX_SENTENCE_WORDS = 64

# A word's features are the word itself and its proper prefixes of these lengths.
STEM_LENGTHS = range(3, 9)

_MAX_HASHED_CHARS = 24
_OTHER, _LETTER, _IDEOGRAPH, _STOP, _LINE_END, _INVISIBLE = range(6)


class Sentences(NamedTuple):
    """The sentences and words of a batch of texts, in columnar form.

    Per sentence: its ``text`` index, and its ``start`` and ``end`` offsets within that text, in code points.
    Per word: its ``sentence`` index and its ``spelling``, a row index into ``features``. A feature value of 0
    means no feature.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence: np.ndarray
    spelling: np.ndarray
    features: np.ndarray


def _normalise_char(character: str) -> str:
    """NFKC-normalise a character, such as a full-width, bold or circled letter, unless it expands to several."""
    normalised = unicodedata.normalize("NFKC", character)
    return normalised if len(normalised) == 1 else character


def _classify_char(character: str) -> int:
    if unicodedata.category(character) == "Cf":
        return _INVISIBLE
    if unicodedata.category(character)[0] in "LMN":
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
    return (
        _STOP
        if character in ".!?…。！？؟।"
        else _LINE_END if character in "\n\r  " else _OTHER
    )


def _hash_words(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_chars: int
) -> np.ndarray:
    """Return a 64-bit hash of the first ``max_chars`` characters of each word."""
    hashes = np.ones(len(starts), np.int64)
    active = np.arange(len(starts))
    for offset in range(max_chars):
        active = active[lengths[active] > offset]
        hashes[active] = (
            hashes[active] ^ code_points[starts[active] + offset]
        ) * 0x2545F4914F6CDD1D
    return hashes


def _build_word_features(
    code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    word_hashes = _hash_words(code_points, starts, lengths, _MAX_HASHED_CHARS) + lengths
    distinct_hashes, first_indices, word_ids = np.unique(
        word_hashes, return_index=True, return_inverse=True
    )
    starts, lengths = starts[first_indices], lengths[first_indices]
    prefix_hashes = (
        _hash_words(code_points, starts, lengths, size) * (lengths > size)
        for size in STEM_LENGTHS
    )
    return word_ids, np.column_stack([distinct_hashes, *prefix_hashes])


def read_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences and words. ``texts`` must not contain nulls.

    A sentence has at least one word and ends at a line break or at terminal punctuation not followed by a letter.
    Words are runs of letters, marks and digits, ignoring case, styling and invisible characters. In scripts
    written without spaces, each character is a word.
    """
    code_points = np.frombuffer(
        "\n".join([*texts.to_pylist(), "\n"]).encode("utf-32-le"), "<u4"
    )
    class_lookup = np.zeros(code_points.max() + 1, np.uint8)
    lower_lookup = np.zeros(code_points.max() + 1, np.uint32)
    lower_lookup[code_points] = 1
    for code_point in np.flatnonzero(lower_lookup):
        character = _normalise_char(chr(code_point))
        class_lookup[code_point], lower_lookup[code_point] = _classify_char(
            character
        ), ord(character.lower()[0])
    char_classes = class_lookup[code_points]
    if len(invisible_indices := np.flatnonzero(char_classes == _INVISIBLE)):
        code_points = np.delete(code_points, invisible_indices)
        char_classes = np.delete(char_classes, invisible_indices)
    is_letter = char_classes == _LETTER
    is_ideograph = char_classes == _IDEOGRAPH
    is_terminator = char_classes == _STOP
    word_starts = np.flatnonzero(is_letter & ~np.roll(is_letter, 1) | is_ideograph)
    word_ends = np.flatnonzero(is_letter & ~np.roll(is_letter, -1) | is_ideograph) + 1
    boundaries = np.flatnonzero(
        is_terminator & ~np.roll(is_letter | is_terminator, -1)
        | (char_classes == _LINE_END)
    )

    next_boundary = boundaries[np.searchsorted(boundaries, word_starts)]
    word_indices = np.arange(len(word_starts))
    follows_boundary = np.diff(next_boundary, prepend=-1) > 0
    is_sentence_start = (
        word_indices - np.maximum.accumulate(word_indices * follows_boundary)
    ) % MAX_SENTENCE_WORDS == 0
    span_ends = np.where(
        np.roll(follows_boundary, -1) & is_terminator[next_boundary],
        next_boundary + 1,
        word_ends,
    )
    visible_spans = np.array(
        [word_starts[is_sentence_start], span_ends[np.roll(is_sentence_start, -1)] - 1]
    )
    first, last = visible_spans + np.searchsorted(
        invisible_indices - np.arange(len(invisible_indices)),
        visible_spans,
        side="right",
    )
    text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    text_indices = np.searchsorted(text_starts, first, side="right") - 1
    spans = first - text_starts[text_indices], last + 1 - text_starts[text_indices]
    return Sentences(
        text_indices,
        *spans,
        np.cumsum(is_sentence_start) - 1,
        *_build_word_features(
            lower_lookup[code_points], word_starts, word_ends - word_starts
        ),
    )
