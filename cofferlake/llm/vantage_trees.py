"""Exact Hamming distance self-join of 64-bit fingerprints using vantage-point trees (Yianilos, SODA 1993).

Each branch partitions fingerprints by distance to its vantage point. By the triangle inequality, two
fingerprints within a radius of each other can fall on different sides only if both are within that
radius of the boundary. Each fingerprint is therefore a *primary* in one leaf and a *replica* in the later
leaves whose boundaries it overlaps, so every matching pair is compared. One tree partitions the table into
shards, and a second tree splits each shard into leaves small enough for pairwise comparison.

A smaller radius allows more pruning. Fingerprints that differ in three bits differ in at most one bit
in one of their halves, so each half gets its own trees with that smaller radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHARD_ROWS = 250_000

_MIN_SHARD_ROWS = 512
_SAMPLE_PER_SHARD = 64
_MAX_SHARDS = 1 << 14
_LEAF_ROWS = 128
_MIN_SPLIT_FRACTION = 1 / 8
_ALL_BITS = np.uint64(2**64 - 1)
_VISITORS_AT_ONCE = 1 << 20
_COMPARISON_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class _HammingMetric:
    """Hamming distance over a bit mask, with the radius within which pairs must be compared."""

    bits: np.uint64
    radius: int

    def distances(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.bitwise_count(
            (first.view(np.uint64) & self.bits) ^ (second.view(np.uint64) & self.bits)
        )


@dataclass(frozen=True)
class _Branch:
    """Internal node. Points within ``boundary`` bits of the vantage point go ``inside``. Leaves are integer ids."""

    metric: _HammingMetric
    vantage: np.int64
    boundary: int
    inside: "_Branch | int"
    outside: "_Branch | int"


def _build_half_metrics(radius: int) -> list[_HammingMetric]:
    """Build metrics for the low and high 32 bits. Any pair within ``radius`` is within at least one half's radius."""
    halves = _HammingMetric(_ALL_BITS >> 32, radius // 2), _HammingMetric(
        _ALL_BITS << 32, (radius - 1) // 2
    )
    return [half for half in halves if half.radius >= 0]


def _build_tree(
    points: np.ndarray, leaf_rows: int, half: _HammingMetric, radius: int
) -> _Branch | int:
    """Build a tree by recursively bisecting distinct points until each leaf has at most ``leaf_rows``.

    A branch falls back to the full 64-bit metric when the ``half`` metric gives a skewed split.
    """
    rng = np.random.default_rng(0)
    leaf_ids = count()
    full_metric = _HammingMetric(_ALL_BITS, radius)

    def build_subtree(node_points: np.ndarray) -> _Branch | int:
        if len(node_points) <= leaf_rows:
            return next(leaf_ids)
        vantage = node_points[rng.integers(len(node_points))]
        for metric in (half, full_metric):
            distance = metric.distances(node_points, vantage)
            boundary = int(
                np.abs(2 * np.bincount(distance).cumsum() - len(node_points)).argmin()
            )
            inside = distance <= boundary
            if _MIN_SPLIT_FRACTION <= inside.mean() <= 1 - _MIN_SPLIT_FRACTION:
                break
        return _Branch(
            metric,
            vantage,
            boundary,
            build_subtree(node_points[inside]),
            build_subtree(node_points[~inside]),
        )

    return build_subtree(np.sort(points))


def _route_to_leaves(
    tree: _Branch | int, primaries: np.ndarray, replicas: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Route points through the tree and yield (leaf id, primaries, replicas) for each non-empty leaf."""
    if not len(primaries) + len(replicas):
        return
    if isinstance(tree, int):
        yield tree, primaries, replicas
        return
    primary_dist, replica_dist = (
        tree.metric.distances(points, tree.vantage) for points in (primaries, replicas)
    )
    lower_bound = tree.boundary - tree.metric.radius
    upper_bound = tree.boundary + tree.metric.radius
    inside = primary_dist <= tree.boundary
    yield from _route_to_leaves(
        tree.inside, primaries[inside], replicas[replica_dist <= upper_bound]
    )
    outside_replicas = np.concatenate(
        [
            replicas[replica_dist > lower_bound],
            primaries[inside & (primary_dist > lower_bound)],
        ]
    )
    yield from _route_to_leaves(tree.outside, primaries[~inside], outside_replicas)


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while ((ancestors := parent[roots]) != roots).any():
        roots = parent[nodes] = ancestors
    return roots


def _union_components(
    parent: np.ndarray, first: np.ndarray, second: np.ndarray
) -> None:
    while len(first):
        first = _find_roots(parent, first)
        second = _find_roots(parent, second)
        is_disjoint = first != second
        first = first[is_disjoint]
        second = second[is_disjoint]
        np.minimum.at(parent, np.maximum(first, second), np.minimum(first, second))


def _find_spanning_edges(
    primaries: np.ndarray, replicas: np.ndarray, half: _HammingMetric, radius: int
) -> pa.RecordBatch:
    """Find this half's matching pairs that include a primary, and link each fingerprint to its component's minimum."""
    points = np.sort(np.concatenate([primaries, replicas]))
    full_metric = _HammingMetric(_ALL_BITS, radius)
    parent = np.arange(len(points))
    for _, leaf_primaries, leaf_replicas in _route_to_leaves(
        _build_tree(primaries, _LEAF_ROWS, half, radius), primaries, replicas
    ):
        leaf_points = np.concatenate([leaf_primaries, leaf_replicas])
        for start in range(0, len(leaf_points), _COMPARISON_BATCH_SIZE):
            candidates = leaf_points[start : start + _COMPARISON_BATCH_SIZE]
            primary_idx, candidate_idx = np.divmod(
                np.flatnonzero(
                    full_metric.distances(leaf_primaries[:, None], candidates) <= radius
                ),
                len(candidates),
            )
            upper_triangle = primary_idx < start + candidate_idx
            _union_components(
                parent,
                points.searchsorted(leaf_primaries[primary_idx[upper_triangle]]),
                points.searchsorted(candidates[candidate_idx[upper_triangle]]),
            )
    component_min = points[_find_roots(parent, np.arange(len(points)))]
    return pa.record_batch(
        {
            "fingerprint": points[component_min != points],
            "linked": component_min[component_min != points],
        }
    )


def _route_to_shards(
    trees: list[_Branch | int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "half": pa.int32(),
            "shard": pa.int32(),
            "visiting": pa.bool_(),
            "points": pa.binary(),
        }
    )
    for batch in batches:
        points = batch["fingerprint"].to_numpy()
        records = [
            {
                "half": half,
                "shard": shard,
                "visiting": is_replica,
                "points": shard_points.tobytes(),
            }
            for half, tree in enumerate(trees)
            for shard, primaries, replicas in _route_to_leaves(tree, points, points[:0])
            for is_replica, shard_points in ((False, primaries), (True, replicas))
            if len(shard_points)
        ]
        yield pa.RecordBatch.from_pylist(records, schema)


def _find_shard_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's edges. Primaries must arrive first and stay in memory; replicas are streamed in chunks."""

    def find_edges(half: int, *buffers: bytearray) -> pa.RecordBatch:
        return _find_spanning_edges(
            *(np.frombuffer(points, np.int64) for points in buffers),
            _build_half_metrics(radius)[half],
            radius,
        )

    records = (record for batch in batches for record in batch.to_pylist())
    for (half, _), shard_records in groupby(records, itemgetter("half", "shard")):
        primaries, replicas = bytearray(), bytearray()
        for record in shard_records:
            if len(replicas) >= 8 * _VISITORS_AT_ONCE:
                yield find_edges(half, primaries, replicas)
                replicas = bytearray()
            (replicas if record["visiting"] else primaries).extend(record["points"])
        yield find_edges(half, primaries, replicas)


def find_hamming_edges(
    fingerprints: DataFrame, row_count: int, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges that give the same connected components as all distinct ``fingerprint`` pairs within ``radius``.

    Each shard emits one edge per fingerprint instead of every pair in a dense cluster, and dense clusters
    are themselves split across shards. Shard boundaries come from a sample of 64 fingerprints per shard,
    capped at about a million. The sample affects only shard balance.
    """
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_shards = min(
        max(
            row_count // shard_rows + 1,
            min(2 * parallelism, row_count // _MIN_SHARD_ROWS),
        ),
        _MAX_SHARDS,
    )
    sample_modulus = max(row_count // (num_shards * _SAMPLE_PER_SHARD), 2)
    sample = (
        fingerprints.filter(f"pmod(xxhash64(fingerprint), {sample_modulus}) = 0")
        .select("fingerprint")
        .toArrow()
    )
    trees = [
        _build_tree(
            sample["fingerprint"].to_numpy(),
            len(sample) // num_shards + 1,
            half,
            radius,
        )
        for half in _build_half_metrics(radius)
    ]
    routed = fingerprints.select("fingerprint").mapInArrow(
        partial(_route_to_shards, trees),
        "half int, shard int, visiting boolean, points binary",
    )
    partitioned = routed.repartition(num_shards, "half", "shard").sortWithinPartitions(
        "half", "shard", "visiting"
    )
    return partitioned.mapInArrow(
        partial(_find_shard_edges, radius), "fingerprint long, linked long"
    )
