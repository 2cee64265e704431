"""Mine hard negatives for contrastive training: rows with a different label that score close to a positive.

The search is exact. One-bit codes give guaranteed lower and upper bounds on each candidate's score, and
integer inner products are computed only for candidates whose bounds overlap the target score range.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from cofferlake.functions.expressions import to_columns
from cofferlake.llm.batches import to_padded_matrix
from cofferlake.llm.one_bit_codes import Codes
from cofferlake.llm.vector_search import (
    BLOCK_QUERIES,
    BLOCK_ROWS,
    TILES_PER_TASK,
    join_blocks_by_tile,
)
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.staging import (
    broadcast_if_small,
    materialise_lookup_table,
    measure,
    write_scratch_table,
)

ScoreBand = tuple[float, float]

_NUM_PROBES = 64
_INDEX_SCHEMA = (
    "pool long, block long, rows array<long>, ids array<long>, labels array<string>, label_of array<int>, "
    "centre array<double>, signs binary, norms array<double>, alignments array<double>, "
    "level_type string, levels binary"
)
_SEARCH_RESULT_SCHEMA = "anchor long, band int, id long, score long"


def _build_index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id").combine_chunks()
    levels = to_padded_matrix(rows["levels"].chunk(0))
    labels = rows["label"].chunk(0).dictionary_encode()
    codes = Codes.of(levels)
    level_type = np.min_scalar_type(~int(np.maximum(levels, ~levels).max(initial=0)))
    list_columns = {
        "rows": rows["row"].chunk(0),
        "ids": rows["id"].chunk(0),
        "labels": labels.dictionary,
        "label_of": labels.indices,
        **{
            name: pa.array(getattr(codes, name))
            for name in ("centre", "norms", "alignments")
        },
    }
    return pa.table(
        {name: rows[name][:1] for name in ("pool", "block")}
        | {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        | {"signs": [codes.signs.tobytes()], "level_type": [level_type.str]}
        | {"levels": [levels.astype(level_type).tobytes()]}
    )


def _filter_labelled(quantised: DataFrame) -> DataFrame:
    return quantised.filter("label IS NOT NULL").selectExpr(
        "row", "id", "string(label) AS label", "levels"
    )


def build_code_index(quantised: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build a one-bit code index of labelled, quantised vectors, with one row per block of about ``block_rows``.

    Each frequent label gets its own ``pool`` of blocks, while rare labels share single-block pools. This
    limits the search for positives to one pool and keeps each block's centroid close to its vectors, which
    tightens their score bounds. The index can be stored as Parquet.
    """
    labelled = _filter_labelled(quantised)
    is_rare = f"count * 4 < {block_rows}"
    label_counts, metrics = measure(
        labelled.groupBy("label").count(),
        labels="count(*)",
        rare=f"sum(IF({is_rare}, count, 0))",
    )
    num_shared_pools = (metrics["rare"] or 0) // block_rows + 1
    bucketed = lookup_join(
        labelled, broadcast_if_small(label_counts, metrics["labels"]), "label", "inner"
    ).selectExpr(
        *labelled.columns,
        f"IF({is_rare}, ~pmod(xxhash64(label), {num_shared_pools}), xxhash64(label) >>> 1) AS pool",
        f"pmod(xxhash64(row), ceil(count / {block_rows})) AS block",
    )
    return write_scratch_table(
        bucketed.groupBy("pool", "block").applyInArrow(
            _build_index_block, _INDEX_SCHEMA
        )
    )[0]


def _score_type(levels: np.ndarray, anchors: np.ndarray) -> type:
    """Return the narrowest integer type that holds any anchor-row inner product without overflow."""
    bound = np.abs(anchors.astype(float)).sum(axis=1).max(initial=0) * np.abs(
        levels.astype(float)
    ).max(initial=0)
    return np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object


def prune_and_score_candidates(
    levels: np.ndarray,
    anchor: np.ndarray,
    interval: tuple[np.ndarray, np.ndarray],
    eligible: np.ndarray,
    bands: Sequence[ScoreBand],
    wanted: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of ``eligible`` rows that could rank in a band's top ``wanted``.

    The rows estimated closest to the highest upper bound are scored first. If enough of them fall in a band,
    its lower bound is raised. Rows whose interval lies outside the bands' remaining span are pruned unread.
    """
    if not (bands := [(lower, upper) for lower, upper in bands if lower <= upper]):
        return eligible[:0], levels[:0] @ anchor
    estimate, margin = (values.take(eligible) for values in interval)
    max_upper, lower_bounds = float(max(upper for _, upper in bands)), [
        lower for lower, _ in bands
    ]
    if len(eligible) > _NUM_PROBES:
        probes = np.argpartition(
            np.abs(estimate - min(max_upper, estimate.max())), _NUM_PROBES
        )[:_NUM_PROBES]
        scores = sorted((levels[eligible[probes]] @ anchor).tolist())
        kth_indices = (bisect_right(scores, upper) - wanted for _, upper in bands)
        lower_bounds = [
            max(lower, scores[i]) if i >= 0 else lower
            for lower, i in zip(lower_bounds, kth_indices)
        ]
    candidates = eligible[
        (estimate + margin >= float(min(lower_bounds)))
        & (estimate - margin <= max_upper)
    ]
    return candidates, np.einsum("rd,d->r", levels.take(candidates, axis=0), anchor)


def _top_k_per_band(
    scores: np.ndarray, bands: Sequence[ScoreBand], wanted: int
) -> Iterator[np.ndarray]:
    """Yield the indices of each band's top scores, breaking ties by position. Sort once for all bands."""
    indices = np.flatnonzero(scores >= min(lower for lower, _ in bands))
    indices = indices[np.argsort(-scores[indices], kind="stable")]
    negated = -scores[indices]
    for lower, upper in bands:
        top_k = indices[bisect_left(negated, -upper) :][:wanted]
        yield top_k[scores[top_k] >= lower]


def _search_tile(
    tile: pa.StructScalar, wanted: int, percent: tuple[int, int] | None
) -> pa.RecordBatch:
    """Find each anchor's top positives in the block or, if ``percent`` is set, each positive's top negatives."""
    rows, row_labels, centroid, norms, alignments = (
        tile[name].values.to_numpy()
        for name in ("rows", "label_of", "centre", "norms", "alignments")
    )
    codes = Codes(
        centroid,
        np.frombuffer(tile["signs"].as_buffer(), "<u8").reshape(-1, len(rows)),
        norms,
        alignments,
    )
    levels = np.frombuffer(tile["levels"].as_py(), tile["level_type"].as_py()).reshape(
        len(rows), len(centroid)
    )
    anchors = tile["anchors"].values
    vectors = to_padded_matrix(anchors.field("levels"), len(centroid))
    score_type = _score_type(levels, vectors)
    levels, hits = levels.astype(score_type), []
    labels = (
        pc.index_in(anchors.field("label"), tile["labels"].values)
        .fill_null(-1)
        .to_numpy()
    )
    for anchor, vector, label, interval in zip(
        anchors, vectors.astype(score_type), labels, codes.intervals(vectors)
    ):
        anchor_row = anchor["row"].as_py()
        if percent:
            is_eligible, scores = row_labels != label, anchor["scores"].as_py()
            bands = [
                (-(-percent[0] * score // 100), percent[1] * score // 100)
                for score in scores
            ]
        else:
            is_eligible = (row_labels == label) & (rows != anchor_row)
            bands = [(-math.inf, math.inf)]
        indices, scores = prune_and_score_candidates(
            levels, vector, interval, np.flatnonzero(is_eligible), bands, wanted
        )
        for band, top_k in enumerate(_top_k_per_band(scores, bands, wanted)):
            hits += [
                (anchor_row, band, *hit)
                for hit in zip(indices[top_k].tolist(), scores[top_k].tolist())
            ]
    anchor_rows, bands, indices, scores = np.array(hits, np.int64).reshape(-1, 4).T
    ids = tile["ids"].values.take(indices)
    return pa.record_batch(
        {
            "anchor": anchor_rows,
            "band": bands.astype(np.int32),
            "id": ids,
            "score": scores,
        }
    )


def _search_tiles(
    wanted: int, percent: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _search_tile(tile, wanted, percent)
        for batch in batches
        for tile in batch.to_struct_array()
    )


def _tile_layout_exprs(
    df: DataFrame, block_count_expr: str, anchor_count_expr: str, block_anchors: int
) -> list[str]:
    """Return SQL expressions for a pool's number of block buckets (``lanes``) and anchor buckets (``shares``)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    lanes_expr = f"greatest(least({block_count_expr}, {4 * cores}), ceil({block_count_expr} / {TILES_PER_TASK}), 1)"
    return [
        f"{lanes_expr} AS lanes",
        f"greatest(ceil({anchor_count_expr} / {block_anchors}), 1) AS shares",
    ]


def _build_tiles(blocks: DataFrame, anchors: DataFrame, tile_count: int) -> DataFrame:
    """Join each block to every anchor bucket in its pool. Anchors are replicated per lane rather than per block."""
    anchor_buckets = (
        anchors.groupBy(
            *to_columns("pool", "lanes", share="pmod(xxhash64(row), shares)")
        )
        .agg(*to_columns(anchors="collect_list(struct(row, label, levels, scores))"))
        .selectExpr(
            "explode(transform(sequence(0L, lanes - 1), lane -> array(pool, share, lane))) AS tile",
            "anchors",
        )
    )
    tiles_expr = "transform(sequence(0L, shares - 1), share -> array(pool, share, pmod(xxhash64(rows[0]), lanes)))"
    return join_blocks_by_tile(
        blocks.selectExpr("*", f"explode({tiles_expr}) AS tile"),
        anchor_buckets,
        ["tile"],
        max(tile_count, 1),
    )


def _build_within_pool_tiles(
    index: DataFrame, anchors: DataFrame, block_anchors: int
) -> DataFrame:
    """Build tiles that pair each anchor with the blocks in its label's pool."""
    label_pools = materialise_lookup_table(
        index.selectExpr("pool", "explode(labels) AS label").distinct()
    )
    pooled_anchors = lookup_join(anchors, label_pools, "label", "inner").selectExpr(
        "*", "CAST(array() AS ARRAY<BIGINT>) AS scores"
    )
    counts = (
        index.groupBy("pool")
        .agg(*to_columns(blocks="count(*)"))
        .join(pooled_anchors.groupBy("pool").count(), "pool")
    )
    pools = counts.selectExpr(
        "pool", "blocks", *_tile_layout_exprs(index, "blocks", "count", block_anchors)
    )
    pools, metrics = measure(
        pools, pools="count(*)", tiles="coalesce(sum(blocks * shares), 0)"
    )
    pools = broadcast_if_small(pools, metrics["pools"])
    return _build_tiles(
        lookup_join(index, pools, "pool", "inner"),
        lookup_join(pooled_anchors, pools, "pool", "inner"),
        metrics["tiles"],
    )


def _build_cross_pool_tiles(
    index: DataFrame, anchors: DataFrame, anchor_count: int, block_anchors: int
) -> DataFrame:
    """Build tiles that pair each anchor with every block in the index."""
    block_count = index.count()
    single_pool_exprs = "0L AS pool", *_tile_layout_exprs(
        index, f"{block_count}L", f"{anchor_count}L", block_anchors
    )
    join_inputs = (
        df.drop("pool").selectExpr("*", *single_pool_exprs) for df in (index, anchors)
    )
    return _build_tiles(
        *join_inputs, block_count * math.ceil(anchor_count / block_anchors)
    )


def _search_top_k(
    tiles: DataFrame, wanted: int, percent: tuple[int, int] | None = None
) -> DataFrame:
    """Return the global top rows per anchor and band, with their ``rank``. Each task emits only its local top k."""
    window = Window.partitionBy("anchor", "band").orderBy(
        desc("score"), asc_nulls_last("id")
    )
    hits = tiles.mapInArrow(
        partial(_search_tiles, wanted, percent), _SEARCH_RESULT_SCHEMA
    )
    return hits.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= wanted
    )


def mine_hard_negatives(
    index: DataFrame,
    anchors: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    block_anchors: int = BLOCK_QUERIES,
) -> DataFrame:
    """Mine training triplets for ``anchors``, a subset of the quantised rows used to build the index.

    An anchor's positives are the top-scoring other rows with its label. Each positive's negatives are the
    top rows with a different label that score within the inclusive ``percent`` range of its score: lower
    ones add little training signal, and higher ones are often mislabelled. The result has ``anchor_id``,
    ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    Scores are integer inner products, with ties broken by ascending ID, nulls last. Rows with a null label
    are ignored, and duplicate rows and IDs count separately. Shorter vectors are zero-padded. Anchors with
    no positives, positives with no negatives in range, and empty inputs produce no rows. A selected score
    that doesn't fit in 64 bits raises an error.
    """
    if min(positives, negatives) < 1 or not 0 <= percent[0] <= percent[1]:
        raise ValueError(
            "ask for at least one positive and one negative, in a band that ascends from 0 or more"
        )
    anchors = _filter_labelled(anchors)
    top_positives = _search_top_k(
        _build_within_pool_tiles(index, anchors, block_anchors), positives
    )
    positives_by_anchor = top_positives.groupBy(*to_columns(row="anchor")).agg(
        *to_columns(chosen="sort_array(collect_list(struct(rank, id, score)))")
    )
    paired_anchors, anchor_count = write_scratch_table(
        anchors.join(positives_by_anchor, "row").withColumn(
            "scores", col("chosen.score")
        )
    )
    top_negatives = _search_top_k(
        _build_cross_pool_tiles(index, paired_anchors, anchor_count, block_anchors),
        negatives,
        percent,
    )
    return top_negatives.join(
        paired_anchors.selectExpr("row AS anchor", "id AS anchor_id", "chosen"),
        "anchor",
    ).selectExpr(
        "anchor_id",
        "chosen[band].id AS positive_id",
        "rank",
        "id AS negative_id",
        "chosen[band].score AS positive_score",
        "score AS negative_score",
    )
