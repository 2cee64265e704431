"""Helpers to deduplicate, union, explode and replicate rows."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cofferlake.functions.expressions import comma_separated, literal

_REPEATS_PER_CHUNK = 65_536


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python worker."""
    values = comma_separated(f"({comma_separated(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS constants({comma_separated(columns)})"
    )


def first_row_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark plans this filter as a group limit on both sides of the shuffle, so each map task emits
    one row per key regardless of the number of duplicates.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {comma_separated(key)} ORDER BY {order_by}) AS _rank"
    return df.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank")


def prevent_column_pruning(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select the key and ``columns`` in a way that blocks further column pruning.

    Query branches that read different columns of a deduplicated log each get their own scan and
    shuffle. Below a generator their plans stay identical, so Spark reuses the exchange. Null keys
    are filtered out here because a join would otherwise add that filter to its own branch only.
    """
    non_null_df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key))
    return non_null_df.selectExpr(
        *key, f"inline(array(struct({comma_separated(columns)})))"
    )


def repartition_across_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by key across all cores, ahead of work that is expensive relative to its input size.

    Adaptive query execution sizes partitions by input bytes and would coalesce these rows into very few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *key)


def explode_with_position(
    df: DataFrame, array_column: str, position_column: str
) -> DataFrame:
    """Explode an array of structs into rows with the other columns, a 1-based position and the struct's fields."""
    exploded_df = df.selectExpr(
        f"* EXCEPT ({array_column})",
        f"posexplode({array_column}) AS (_index, _element)",
    )
    return exploded_df.selectExpr(
        "* EXCEPT (_index, _element)", f"_index + 1 AS {position_column}", "_element.*"
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, distributing large counts across tasks."""
    chunk_size = _REPEATS_PER_CHUNK
    return (
        df.filter(f"{count_column} > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, {count_column} - 1, {chunk_size})) AS _done"
        )
        .repartition(*df.columns, "_done")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({count_column} - _done, {chunk_size}))) AS _copy",
        )
        .drop(count_column, "_done", "_copy")
    )
