"""Equi-joins that stay parallel when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cofferlake.functions.expressions import comma_separated
from cofferlake.operators.staging import broadcast_if_small, measure

TILE_ROWS = 1_000


def _coerce_join_key(column: str, left_df: DataFrame, right_df: DataFrame) -> str:
    """Cast a join key to both sides' common type if needed, since equal values of different types hash differently."""
    if (
        left_df.schema[column].dataType.simpleString()
        == right_df.schema[column].dataType.simpleString()
    ):
        return column
    ((_, common_type),) = left_df.select(column).union(right_df.select(column)).dtypes
    return f"CAST({column} AS {common_type})"


def lookup_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join facts to a dimension with few rows per key, keeping the join eligible for skew optimisation.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Deduplicating the dimension by the join key just
    before, or grouping by that key afterwards, silently disables the split. Adding the key's hash to the
    join condition gives the join its own partitioning. Small tables are still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_expr = f"hash({comma_separated(_coerce_join_key(name, fact_df, dimension_df) for name in join_keys)}) AS _route"
    hashed_dimension_df = dimension_df.selectExpr("*", hash_expr)
    return (
        fact_df.selectExpr("*", hash_expr)
        .join(hashed_dimension_df, [*join_keys, "_route"], how)
        .drop("_route")
    )


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str,
    salt_by: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys.

    AQE detects skew from input bytes, but the cost of this join grows with the product of both
    sides. A hot key's right rows are therefore split into tiles (salt buckets) by hashing ``salt_by``,
    and its left rows are replicated to every tile.
    """
    counts_df = right_df.groupBy(on).count().filter(f"count > {tile_rows}")
    hot_keys_df, metrics = measure(
        counts_df.selectExpr(on, f"int(ceil(count / {tile_rows})) AS _tiles"),
        keys="count(*)",
    )
    if not metrics["keys"]:
        return left_df.join(right_df.hint("merge"), on)
    hot_keys_df = broadcast_if_small(hot_keys_df, metrics["keys"])
    tile_count = "coalesce(_tiles, 1)"
    salted_df = lookup_join(right_df, hot_keys_df, on).withColumn(
        "_tile", expr(f"pmod(xxhash64({salt_by}), {tile_count})")
    )
    replicated_df = lookup_join(left_df, hot_keys_df, on).withColumn(
        "_tile", expr(f"explode(sequence(0L, {tile_count} - 1))")
    )
    return replicated_df.join(
        salted_df.drop("_tiles").hint("merge"), [on, "_tile"]
    ).drop("_tiles", "_tile")
