"""Consecutive row numbers for groups that are far too large for a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from cofferlake.llm.documents import unwrap_rows, wrap_rows
from cofferlake.operators.staging import materialise_lookup_table, write_scratch_table

_RANGES_PER_TASK = 8

# monotonically_increasing_id() stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add a zero-based row number to a narrow, materialised DataFrame, in ascending order with nulls first.

    Each range partition is sorted and numbered locally. Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_columns).sortWithinPartitions(
        *order_columns
    )
    indexed_df, _ = write_scratch_table(
        sorted_df.withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    partition_offset = from_json(lit(str(offsets)), "array<long>")[partition_id]
    return indexed_df.withColumn(
        output_column, partition_offset + col(output_column) % (1 << _ROW_BITS)
    )


def with_group_row_number(
    df: DataFrame,
    group_column: str,
    key_columns: Sequence[str],
    output_column: str,
    group_fraction: Column,
    tiebreak: Column | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by a hash of ``key_columns`` and then by ``tiebreak``.

    Each group is split into hash ranges, which are counted and then numbered in parallel. ``group_fraction`` is
    the group's approximate fraction of all data. It sets the number of ranges and doesn't affect the result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*key_columns)
    bucketed_df = wrap_rows(
        df,
        col(group_column).alias("group"),
        floor(
            (key_hash / 2.0**64 + 0.5)
            * ceil(group_fraction * num_partitions * _RANGES_PER_TASK)
        ).alias("range"),
        key_hash.alias("draw"),
        (lit(0) if tiebreak is None else tiebreak).alias("tiebreak"),
    )
    range_offset = F.sum("count").over(
        Window.partitionBy("group").orderBy("range")
    ) - col("count")
    offsets_df = (
        bucketed_df.groupBy("group", "range")
        .count()
        .select("group", "range", range_offset.alias("earlier"))
    )
    order_columns = [
        "draw",
        *(col("row")[column] for column in key_columns),
        "tiebreak",
    ]
    range_window = Window.partitionBy("group", "range").orderBy(*order_columns)
    numbered_df = bucketed_df.withColumn("place", row_number().over(range_window)).join(
        materialise_lookup_table(offsets_df), ["group", "range"]
    )
    return unwrap_rows(
        numbered_df, **{output_column: col("earlier") + col("place") - 1}
    )
