"""Arithmetic and top-k selection on bit-sliced numbers (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

An integer column is stored in two's complement as one bitmap per bit position, least significant
first, so a single operation on a machine word processes 64 rows. In bit-sliced arrays, the first
axis indexes the slice and the last indexes the bitmap's words.
"""

from collections.abc import Iterable

import numpy as np

_ALL_ROWS_MASK = np.uint64(2**64 - 1)


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def _unpack_bitmaps(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=-1, bitorder="little").view(bool)


def _count_set_bits(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words).sum(axis=-1, keepdims=True, dtype=np.int64)


def to_bit_slices(levels: np.ndarray) -> np.ndarray:
    """Convert integers of shape (row, attribute) to bitmaps of shape (slice, attribute, word)."""
    num_bits = int(np.maximum(levels, ~levels).max(initial=0)).bit_length() + 1
    return np.stack(
        [pack_bitmaps((levels.T >> bit & 1).astype(bool)) for bit in range(num_bits)]
    )


def _add_in_place(
    total: np.ndarray, addend: Iterable[np.ndarray], carry: np.uint64 = np.uint64(0)
) -> None:
    """Add ``addend`` to ``total`` in place with a ripple-carry adder. The final carry is discarded."""
    for total_slice, addend_slice in zip(total, addend):
        carry_out = total_slice & addend_slice
        total_slice ^= addend_slice
        carry_out |= total_slice & carry
        total_slice ^= carry
        carry = carry_out


def _multiply_by_weights(attribute: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply the attribute by each weight using shift-and-add. The result has shape (slice, weight, word)."""
    negated = np.zeros_like(attribute)
    _add_in_place(negated, ~attribute, carry=_ALL_ROWS_MASK)
    signed = np.where((weights < 0)[:, None], negated[:, None], attribute[:, None])
    magnitudes = np.abs(weights).view(np.uint64)
    products = np.zeros_like(signed)
    for bit in range(int(magnitudes.max()).bit_length()):
        _add_in_place(
            products[bit:], signed & ((magnitudes >> bit & 1) * _ALL_ROWS_MASK)[:, None]
        )
    return products


def inner_products(attributes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute each query's inner product with every bit-sliced row. The result has shape (slice, query, word)."""
    bound = np.abs(queries.astype(float)).sum(axis=1).max(initial=0) * 2.0 ** (
        len(attributes) - 1
    )
    num_bits = int(bound * (1 + 1e-9)).bit_length() + 1
    sign_extended = np.minimum(np.arange(num_bits), len(attributes) - 1)
    total = np.zeros((num_bits, len(queries), attributes.shape[2]), np.uint64)
    for attribute, column in zip(attributes.swapaxes(0, 1), queries.T):
        weights, weight_indices = np.unique(column, return_inverse=True)
        _add_in_place(
            total,
            (
                bit_slice.take(weight_indices, axis=0)
                for bit_slice in _multiply_by_weights(attribute[sign_extended], weights)
            ),
        )
    return total


def top_k_rows(
    scores: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, row indices and scores of each query's top k candidates.

    Slices are scanned from most to least significant. Remaining rows with the bit set are selected if the
    total stays within k; otherwise all other remaining rows are dropped. Rows left at the end tie at the
    cutoff, and ties are broken by lowest row index. Scores may have any number of slices, but a selected
    score that doesn't fit in 64 bits raises ``OverflowError``.
    """
    selected = np.zeros_like(candidates)
    remaining = candidates
    for bit_slice in (~scores[-1], *scores[-2::-1]):
        higher = remaining & bit_slice
        within_k = _count_set_bits(selected | higher) <= k
        selected = np.where(within_k, selected | higher, selected)
        remaining = np.where(within_k, remaining ^ higher, higher)
    tied = _unpack_bitmaps(remaining)
    query, row = np.nonzero(
        _unpack_bitmaps(selected)
        | tied & (tied.cumsum(axis=1, dtype=np.int32) <= k - _count_set_bits(selected))
    )
    bits = scores[:, query, row >> 6].view(np.int64) >> (row & 63) & 1
    if (bits[63:] != bits[-1]).any():
        raise OverflowError(
            "a score doesn't fit 64 bits; quantise with a smaller scale"
        )
    bits = bits[:64]
    bits[-1] *= -1
    return query, row, (bits << np.arange(len(bits))[:, None]).sum(axis=0)
