"""One-bit quantisation of rotated vectors with guaranteed inner product bounds (after Gao and Long, SIGMOD 2024).

Each vector is centred on its block's centroid and rotated. Only its sign bits, its norm and its *alignment*
(the cosine similarity between the signs and the rotated vector) are stored. This decomposes the vector into a
projection onto its code, whose inner product with a query takes a few popcounts, and a residual of known norm.
The residual is orthogonal to the code, so Cauchy-Schwarz bounds its contribution to the inner product. The
bound always holds; the rotation only makes it equally tight for all vectors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cofferlake.llm.bit_slices import pack_bitmaps

_QUERY_BITS = 6
_ROTATIONS = 3

# Rounding error in the square roots, relative to the product of the norms, stays well below this.
_TOLERANCE = 1e-6


def rotate_vectors(vectors: np.ndarray) -> np.ndarray:
    """Zero-pad each vector to a power of two and apply a fixed rotation of sign flips and Hadamard transforms."""
    num_vectors = len(vectors)
    dim = 1 << max(vectors.shape[1] - 1, 63).bit_length()
    rotated = np.pad(vectors.astype(float), ((0, 0), (0, dim - vectors.shape[1])))
    for sign_flips in np.random.RandomState(0).choice([-1.0, 1.0], (_ROTATIONS, dim)):
        rotated = rotated * sign_flips / np.sqrt(dim)
        for _ in range(dim.bit_length() - 1):
            even, odd = rotated.reshape(num_vectors, dim // 2, 2).transpose(2, 0, 1)
            rotated = np.hstack([even + odd, even - odd])
    return rotated


class Codes(NamedTuple):
    """A quantised block: its ``centre``, and its rows' ``signs`` (word-by-row bitmaps), ``norms`` and ``alignments``."""

    centre: np.ndarray
    signs: np.ndarray
    norms: np.ndarray
    alignments: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Codes":
        centre = vectors.mean(axis=0)
        rotated = rotate_vectors(vectors - centre)
        norms = np.linalg.norm(rotated, axis=1)
        projections = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        alignments = np.divide(
            projections, norms, out=np.ones_like(norms), where=norms > 0
        )
        return cls(
            centre,
            np.ascontiguousarray(pack_bitmaps(rotated > 0).T),
            norms,
            np.minimum(alignments, 1),
        )

    def intervals(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield its estimated inner product with every row and the error bound of each estimate."""
        rotated = rotate_vectors(queries)
        dim = rotated.shape[1]
        minima = rotated.min(axis=1, keepdims=True)
        scale = np.ptp(rotated, axis=1, keepdims=True) / (2**_QUERY_BITS - 1)
        quantised = np.rint(
            np.divide(
                rotated - minima, scale, out=np.zeros_like(rotated), where=scale > 0
            )
        ).astype(np.int64)
        dequantised = minima + scale * quantised
        bit_positions = np.arange(_QUERY_BITS)
        bit_planes = pack_bitmaps(
            (quantised[:, None] >> bit_positions[:, None] & 1).astype(bool)
        )
        query_norms = np.linalg.norm(dequantised, axis=1)
        query_errors = np.linalg.norm(rotated - dequantised, axis=1)

        sign_sums = 2.0 * np.bitwise_count(self.signs).sum(axis=0) - dim
        row_projections = self.norms * self.alignments
        row_residuals = self.norms * np.sqrt(1 - self.alignments**2)
        tolerance = _TOLERANCE * (self.norms + np.linalg.norm(self.centre))
        for i, centre_dot in enumerate(queries @ self.centre):
            popcounts = np.bitwise_count(bit_planes[i, :, :, None] & self.signs).sum(
                axis=1, dtype=np.int32
            )
            quantised_dots = (
                2 * np.einsum("d,dr->r", 1 << bit_positions.astype(np.int32), popcounts)
                - quantised[i].sum()
            )
            query_projections = (
                minima[i] * sign_sums + scale[i] * quantised_dots
            ) / np.sqrt(dim)
            query_residuals = np.sqrt(
                np.maximum(query_norms[i] ** 2 - query_projections**2, 0)
            )
            error_bounds = (
                row_residuals * query_residuals
                + self.norms * query_errors[i]
                + tolerance * (query_norms[i] + query_errors[i])
            )
            yield centre_dot + row_projections * query_projections, error_bounds
