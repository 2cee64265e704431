"""Exact top-k search by integer inner product using a bit-sliced index."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from cofferlake.llm.batches import to_padded_matrix
from cofferlake.llm.bit_slices import (
    pack_bitmaps,
    inner_products,
    to_bit_slices,
    top_k_rows,
)
from cofferlake.operators.staging import write_scratch_table

BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024
TILES_PER_TASK = 64

_INDEX_SCHEMA = "block long, rows binary, ids array<long>, digits long, attributes long, slices binary"
_SEARCH_RESULT_SCHEMA = "query long, query_id long, id long, score long"
_MAX_TASKS = 100_000


def quantise(
    vectors: DataFrame,
    scale: float = 64,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    **extra_columns: Column,
) -> DataFrame:
    """Quantise vectors into a scratch table of integer ``id``, ``levels`` (floor(scale * x)) and any extra columns.

    Drops rows whose vector is null or has a null or non-finite component. Every remaining row gets a unique
    ``row`` number, even if its id is null or duplicated. Raises an error if a level overflows 64 bits.
    Other columns aren't read.
    """
    columns_by_name = {
        "id": col(id_column).cast("long"),
        "vector": col(vector_column),
        **extra_columns,
    }
    rows = vectors.select(
        *(column.alias(name) for name, column in columns_by_name.items())
    )
    valid_rows = rows.filter("forall(vector, x -> abs(double(x)) < double('inf'))")
    scaled_expr = f"double(x) * {float(scale)}D"
    level_expr = f"IF(abs({scaled_expr}) < {2.0**63}D, floor({scaled_expr}), raise_error('a level needs over 64 bits'))"
    columns = (
        "monotonically_increasing_id() AS row",
        "id",
        f"transform(vector, x -> {level_expr}) AS levels",
        *extra_columns,
    )
    return write_scratch_table(valid_rows.selectExpr(*columns))[0]


def join_blocks_by_tile(
    index_blocks: DataFrame,
    query_blocks: DataFrame,
    join_keys: list[str],
    num_tiles: int,
) -> DataFrame:
    """Join index blocks to query blocks. Tiles are compute-bound, so tile count sets the number of partitions."""
    parallelism = index_blocks.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(num_tiles // TILES_PER_TASK, min(num_tiles, 4 * parallelism)), _MAX_TASKS
    )
    return index_blocks.repartition(num_partitions, *join_keys).join(
        query_blocks.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )


def _assign_blocks(rows: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    num_blocks = rows.count() // block_rows + 1
    return (
        rows.select(
            "row", "id", "levels", pmod(xxhash64("row"), lit(num_blocks)).alias("block")
        ),
        num_blocks,
    )


def _build_index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    slices = to_bit_slices(to_padded_matrix(rows["levels"].combine_chunks()))
    ids, (num_digits, num_attributes, _) = (
        pa.ListArray.from_arrays([0, len(rows)], rows["id"].combine_chunks()),
        slices.shape,
    )
    block = {
        "block": rows["block"][:1],
        "rows": [rows["row"].to_numpy().tobytes()],
        "ids": ids,
    }
    return pa.table(
        block
        | {
            "digits": [num_digits],
            "attributes": [num_attributes],
            "slices": [slices.tobytes()],
        }
    )


def build_index(quantised: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build a bit-sliced index with one row per block of about ``block_rows`` vectors. It can be stored as Parquet."""
    rows, _ = _assign_blocks(quantised, block_rows)
    return write_scratch_table(
        rows.groupBy("block").applyInArrow(_build_index_block, _INDEX_SCHEMA)
    )[0]


def _search_tiles(
    k: int, skip_own_row: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        index_rows = np.frombuffer(tile["rows"].as_buffer(), "<i8")
        queries = tile["queries"].values
        shape = (
            tile["digits"].as_py(),
            tile["attributes"].as_py(),
            -(-len(index_rows) // 64),
        )
        slices = np.frombuffer(tile["slices"].as_buffer(), "<u8").reshape(shape)
        query_rows = queries.field("row").to_numpy()
        candidates = pack_bitmaps(
            (query_rows[:, None] != index_rows) | (not skip_own_row)
        )
        query_idx, row_idx, scores = top_k_rows(
            inner_products(slices, to_padded_matrix(queries.field("levels"))),
            candidates,
            k,
        )
        ids = {
            "query_id": queries.field("id").take(query_idx),
            "id": tile["ids"].values.take(row_idx),
        }
        yield pa.record_batch({"query": query_rows[query_idx], **ids, "score": scores})


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own_row: bool = True,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top k inner products per quantised query: ``query_id``, one-based ``rank``, ``id`` and ``score``.

    Query blocks are cross joined with index blocks into tiles of bounded size, and each tile emits only its
    top k rows per query. By default, queries are assumed to be a subset of the indexed rows, and self-matches
    are excluded by row number rather than id. Set ``skip_own_row=False`` for queries from another table.

    Ties are broken by ascending id, nulls last. A query with fewer than k candidates returns all of them.
    Missing vector components are treated as 0. Raises an error if a selected score overflows 64 bits.
    The result is empty if there are no queries or no vectors.
    """
    num_index_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    queries, num_query_blocks = _assign_blocks(queries, block_queries)
    query_blocks = queries.groupBy(col("block").alias("query_block")).agg(
        collect_list(struct("row", "id", "levels")).alias("queries")
    )
    query_blocks = query_blocks.selectExpr(
        "*", f"explode(sequence(0L, {num_index_blocks - 1})) AS block"
    )
    index_blocks = index.selectExpr(
        "*", f"explode(sequence(0L, {num_query_blocks - 1})) AS query_block"
    )
    tiles = join_blocks_by_tile(
        index_blocks,
        query_blocks,
        ["block", "query_block"],
        num_index_blocks * num_query_blocks,
    )
    candidates = tiles.mapInArrow(
        partial(_search_tiles, k, skip_own_row), _SEARCH_RESULT_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), asc_nulls_last("id"))
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )
