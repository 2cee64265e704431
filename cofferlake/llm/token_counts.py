"""Exact token counting that skips BPE merges for pieces known to encode as a single token."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cofferlake.llm.batches import map_slices, lengths_to_offsets
from cofferlake.llm.documents import sanitise_text
from cofferlake.llm.vocabulary import Vocabulary


def find_single_token_strings(vocabulary: Vocabulary) -> pa.BinaryArray:
    """Return the vocabulary strings that encode to exactly one token on their own.

    Being in the vocabulary isn't enough, as the merge rules may combine a string's bytes differently. Each
    string is therefore checked by merging it once, before any text is read.
    """
    tokens = vocabulary.tokens.fill_null(b"").to_pylist()
    strings = pa.array(
        [token.removesuffix(vocabulary.word_end) for token in tokens], pa.binary()
    )
    is_single_token = vocabulary.merged(strings).value_lengths().to_numpy() == 1
    is_single_token[vocabulary.atomic] = True
    return strings.filter(is_single_token)


def _count_batch_tokens(
    vocabulary: Vocabulary, proven: pa.BinaryArray, texts: pa.Array
) -> pa.Array:
    pieces, offsets = vocabulary.splitter.pieces(texts)
    indices_to_merge = np.flatnonzero(
        ~pc.is_in(pieces.dictionary, proven).to_numpy(zero_copy_only=False)
    )
    counts = np.ones(len(pieces.dictionary), np.int64)
    counts[indices_to_merge] = (
        vocabulary.merged(pieces.dictionary.take(indices_to_merge))
        .value_lengths()
        .to_numpy()
    )
    return pa.array(
        np.diff(lengths_to_offsets(counts[pieces.indices.to_numpy()])[offsets])
    )


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each row's full text, overwriting any column of that name.

    A null or empty text has 0 tokens, and each of the vocabulary's special tokens counts as 1. Rows are
    processed independently without a shuffle, so duplicates are preserved and empty input gives an empty result.
    """
    count_batch = partial(
        _count_batch_tokens, vocabulary, find_single_token_strings(vocabulary)
    )
    return documents.withColumn(
        "n_tokens", map_slices(count_batch, sanitise_text(text_column), "long")
    )
