"""Arrow and NumPy helpers for processing batches in size-bounded slices on the executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 4 << 20


def iter_slices(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of about ``target_size`` bytes or elements, without splitting any string or list.

    Spark sizes batches by row count, so long texts would otherwise inflate a task's memory usage.
    """
    sizes = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )(values)
    slice_ids = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // target_size
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:stop]


def apply_batch_generator(
    func: Callable[[pa.Array], Iterable[pa.Array]], column: Column, result_type: str
) -> Column:
    """Apply ``func`` to each batch of a column as an Arrow UDF. It may yield multiple arrays per batch."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(batch)
        pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    return arrow_udf(process_batches, result_type).asNondeterministic()(column)


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, result_type: str
) -> Column:
    """Apply ``func`` to each size-bounded slice of a column."""
    return apply_batch_generator(
        lambda batch: map(func, iter_slices(batch)), column, result_type
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def to_padded_matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Convert integer lists to matrix rows, right-padded with zeros. ``width`` defaults to the maximum length."""
    lengths = lists.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=width or 0)) < lengths[:, None]
    matrix = np.zeros(mask.shape, np.int64)
    matrix[mask] = lists.flatten().to_numpy()
    return matrix[:, :width]


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string array. The array must not contain nulls."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at the given byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the dictionary-encoded words with per-text offsets."""
    split = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(split.values).to_numpy() > 0
    return (
        split.values.filter(is_word).dictionary_encode(),
        lengths_to_offsets(is_word)[split.offsets.to_numpy()],
    )
