"""Duplicate detection with two distributed Bloom filters, for hashes seen at least once and at least twice.

The filters are blocked: all bits for a hash lie in one 64-bit word (Putze, Sanders and Singler, 2007). Each
is therefore a table of words that scales with the input, is merged by segment, and is probed with an equi-join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col

from cofferlake.llm.batches import to_binary_array, flatten_to_bytes, iter_slices
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.staging import broadcast_if_small, write_scratch_table

_BITS_PER_HASH = 4
_HASHES_PER_WORD = 2
_MAX_BROADCAST_WORDS = 1_000_000

# Each hash is shuffled as the 16 bits that select its mask, plus its word offset in a segment of at most this size.
_SEGMENT_WORDS, _PARCEL_BYTES = 1 << 22, 5
_HASH_BATCH_SIZE = 1 << 22


def _with_word_and_mask(rows: DataFrame, num_words: int) -> DataFrame:
    """Add the ``word`` index and ``mask`` for each ``hash``. The mask sets one bit in each 16-bit quarter."""
    mask = " | ".join(
        f"shiftleft(1L, {16 * i} + int(hash >> {4 * i} & 15))"
        for i in range(_BITS_PER_HASH)
    )
    return rows.selectExpr(
        "*", f"(hash >>> 16) % {num_words} AS word", f"{mask} AS mask"
    )


def _combine_masks(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate masks by word, returning the word indices and the bits set at least once and at least twice."""
    entries = np.sort(entries)
    word = entries >> 16
    twice = np.zeros_like(entries)
    once = np.bitwise_or.reduce(
        [1 << 16 * i + (entries >> 4 * i & 15) for i in range(_BITS_PER_HASH)]
    )
    step = 1
    while len(pairs := np.flatnonzero(word[:-step] == word[step:])):
        twice[pairs] |= twice[pairs + step] | once[pairs] & once[pairs + step]
        once[pairs] |= once[pairs + step]
        step *= 2
    group_starts = np.flatnonzero(np.diff(word, prepend=-1))
    return word[group_starts], once[group_starts], twice[group_starts]


def _pack_by_segment(entries: np.ndarray, segment_words: int) -> pa.RecordBatch:
    """Pack entries into one payload per segment. Keep at most two copies of each, enough to detect a duplicate."""
    distinct, counts = np.unique(entries, return_counts=True)
    segment, local_entries = np.divmod(
        distinct.repeat(np.minimum(counts, 2)), segment_words << 16
    )
    data = (
        local_entries.astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_PARCEL_BYTES]
        .ravel()
    )
    segment_starts = np.flatnonzero(np.diff(segment, prepend=-1))
    payloads = to_binary_array(
        data, _PARCEL_BYTES * np.append(segment_starts, len(segment))
    )
    return pa.record_batch({"segment": segment[segment_starts], "parcel": payloads})


def _build_partial_filters(
    segment_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch["entry"].to_numpy())
        if sum(map(len, buffer)) >= _HASH_BATCH_SIZE:
            yield _pack_by_segment(np.concatenate(buffer), segment_words)
            buffer = []
    if buffer:
        yield _pack_by_segment(np.concatenate(buffer), segment_words)


def _merge_partial_filters(
    segment_words: int,
    segment: tuple[pa.Scalar, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    merged_once, merged_twice = np.zeros((2, segment_words), np.int64)
    for payloads in (
        chunk for batch in batches for chunk in iter_slices(batch["parcel"])
    ):
        data = flatten_to_bytes(payloads)[0].reshape(-1, _PARCEL_BYTES)
        word, once, twice = _combine_masks(
            np.pad(data, ((0, 0), (0, 8 - _PARCEL_BYTES))).view("<i8").ravel()
        )
        merged_twice[word] |= twice | merged_once[word] & once
        merged_once[word] |= once
    matchable_words = np.flatnonzero(
        np.bitwise_count(merged_twice.view(np.uint64)) >= _BITS_PER_HASH
    )
    yield pa.record_batch(
        {
            "word": segment[0].as_py() * segment_words + matchable_words,
            "twice": merged_twice[matchable_words],
        }
    )


def build_duplicate_filter(rows: DataFrame, num_words: int) -> DataFrame:
    """Build the seen-twice filter, keeping only words with enough bits set to match.

    Each task buffers its hashes and shuffles them as one payload per segment.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segment_words = min(num_words // num_partitions + 1, _SEGMENT_WORDS)

    def merge_segment(
        segment: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _merge_partial_filters(segment_words, segment, batches)

    entries = _with_word_and_mask(rows, num_words).selectExpr(
        "word << 16 | hash & 65535 AS entry"
    )
    partial_filters = entries.mapInArrow(
        partial(_build_partial_filters, segment_words), "segment long, parcel binary"
    )
    return partial_filters.groupBy("segment").applyInArrow(
        merge_segment, "word long, twice long"
    )


def _apply_broadcast_prefilter(
    located: DataFrame, duplicate_filter: DataFrame
) -> DataFrame:
    """Prefilter rows against a copy of the Bloom filter folded to broadcast size with bitwise OR."""
    bucket = (col("word") % _MAX_BROADCAST_WORDS).alias("fold")
    folded_filter = duplicate_filter.groupBy(bucket).agg(
        bit_or("twice").alias("folded")
    )
    probed = located.select("*", bucket).join(broadcast(folded_filter), "fold")
    return probed.filter("(folded & mask) = mask").select(*located.columns)


def find_candidate_duplicates(rows: DataFrame, row_count: int) -> DataFrame:
    """Return all rows whose 64-bit ``hash`` occurs more than once, plus a few false positives.

    The input is scanned twice. Only the few words of the seen-twice filter that can match are kept. A filter
    of up to a million words is broadcast to avoid shuffling the rows. A larger one is folded to that size
    and used as a prefilter, so only the rows that pass are shuffled for the join with the full filter.
    """
    num_words = row_count // _HASHES_PER_WORD + 1
    keyed_rows, (duplicate_filter, filter_size) = _with_word_and_mask(
        rows, num_words
    ), write_scratch_table(build_duplicate_filter(rows, num_words))
    if filter_size > _MAX_BROADCAST_WORDS:
        keyed_rows = _apply_broadcast_prefilter(keyed_rows, duplicate_filter)
    probed = lookup_join(
        keyed_rows,
        broadcast_if_small(duplicate_filter, filter_size, _MAX_BROADCAST_WORDS),
        "word",
        "inner",
    )
    return probed.filter("(twice & mask) = mask").select(*rows.columns)
