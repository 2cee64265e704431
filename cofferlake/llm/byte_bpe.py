"""Shuffle-free byte-level BPE encoding and decoding. Merges run once per distinct pre-token in each slice."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cofferlake.llm.batches import (
    to_binary_array,
    map_slices,
    flatten_to_bytes,
    lengths_to_offsets,
    apply_batch_generator,
)
from cofferlake.llm.documents import sanitise_text
from cofferlake.llm.vocabulary import Vocabulary

_REPLACEMENT_BYTES = "\ufffd".encode()


def _decode_ids(tokens: pa.BinaryArray, id_lists: pa.ListArray) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = flatten_to_bytes(
        tokens.take(np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1))
    )
    return to_binary_array(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Encode each row's full text into ``token_ids``, replacing any existing column of that name.

    Null or empty text produces an empty array. Equal pairs are merged left to right. Rows are encoded
    independently, so duplicates are preserved and empty input produces empty output.
    """
    return documents.withColumn(
        "token_ids",
        apply_batch_generator(
            vocabulary.encode, sanitise_text(text_column), "array<int>"
        ),
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token IDs into ``decoded``, replacing any existing column of that name.

    The result is binary because a token sequence can end partway through a character. A null array
    decodes to empty bytes, and a null or unknown ID decodes to U+FFFD.
    """
    tokens = pa.concat_arrays([vocabulary.tokens, pa.nulls(1, pa.binary())]).fill_null(
        _REPLACEMENT_BYTES
    )
    return df.withColumn(
        "decoded", map_slices(partial(_decode_ids, tokens), col(ids_column), "binary")
    )
