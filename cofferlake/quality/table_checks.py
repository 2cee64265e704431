"""Generic data quality checks that apply to any table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, TimestampType

from cofferlake.functions.expressions import to_columns, comma_separated, quoted
from cofferlake.functions.tokens import is_cleartext
from cofferlake.operators.rows import create_literal_df, union_by_name
from cofferlake.operators.sifting import sifted
from cofferlake.operators.staging import measure


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    return df.groupBy(*key_columns).count().filter("count > 1")


def find_duplicate_ids(
    df: DataFrame, group_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Like ``find_duplicate_keys``, but optimised for keys that end in an id and have few duplicates.

    Each bucket of 64 consecutive ids is shuffled as a single 64-bit bitmap. Only buckets with more rows
    than set bits are then counted per id.
    """
    if dict(df.dtypes)[id_column] != "bigint":
        return find_duplicate_keys(df, [*group_columns, id_column])
    bucketed_df = df.selectExpr(
        *group_columns,
        id_column,
        f"xxhash64({comma_separated(group_columns)}, {id_column} >> 6) AS _run",
    )
    surplus_expr = f"count(*) - coalesce(bit_count(bit_or(shiftleft(1L, int({id_column} & 63)))), 0)"
    candidate_buckets_df, metrics = measure(
        bucketed_df.groupBy("_run")
        .agg(*to_columns(surplus=surplus_expr))
        .filter("surplus > 0"),
        runs="count(*)",
    )
    return find_duplicate_keys(
        sifted(bucketed_df, candidate_buckets_df, "_run", metrics["runs"]),
        [*group_columns, id_column],
    )


def check_flag_distribution(df: DataFrame, flag: str, min_count: int) -> DataFrame:
    """Return one row if the flag has nulls, or has fewer than ``min_count`` of either true or false."""
    counts = to_columns(
        trues=f"count_if({flag})",
        falses=f"count_if(NOT {flag})",
        nulls=f"count_if({flag} IS NULL)",
    )
    return df.agg(*counts).filter(f"nulls > 0 OR least(trues, falses) < {min_count}")


def has_cleartext_expr(identifiers: Sequence[str]) -> str:
    """Build a SQL predicate that is true if any identifier (``column`` or ``array.field``) is not tokenised."""
    conditions = []
    for identifier in identifiers:
        column, _, field = identifier.partition(".")
        conditions.append(
            f"exists({column}, e -> {is_cleartext(f'e.{field}')})"
            if field
            else is_cleartext(column)
        )
    return "(" + (" OR ".join(conditions) or "false") + ")"


def _digest_field_expr(field: StructField) -> str:
    value_expr = (
        f"unix_micros({field.name})"
        if isinstance(field.dataType, TimestampType)
        else field.name
    )
    return f"coalesce(try_cast({value_expr} AS STRING), chr(30))"


def compute_table_digests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a checksum per table that is independent of row order and additive over disjoint subsets.

    The checksum sums two 32-bit slices of the MD5 of each row's scalar columns.
    """

    def hash_rows(entity: str, df: DataFrame) -> DataFrame:
        field_exprs = (
            _digest_field_expr(field)
            for field in df.schema
            if not isinstance(field.dataType, ArrayType)
        )
        return df.selectExpr(
            f"{quoted(entity)} AS entity",
            f"md5(concat_ws(chr(31), {comma_separated(field_exprs)})) AS digest",
        )

    def slice_sum_expr(start: int) -> str:
        slice_expr = f"CAST(bigint(conv(substring(digest, {start}, 8), 16, 10)) AS DECIMAL(18, 0))"
        return f"CAST(coalesce(sum({slice_expr}), 0) AS DECIMAL(38, 0))"

    hashed_dfs = [hash_rows(entity, df) for entity, df in tables.items()]
    placeholder_df = create_literal_df(
        hashed_dfs[0].sparkSession, ["entity"], [(entity,) for entity in tables]
    )
    return (
        union_by_name([*hashed_dfs, placeholder_df])
        .groupBy("entity")
        .agg(
            *to_columns(
                row_count="count(digest)",
                sum_first=slice_sum_expr(1),
                sum_second=slice_sum_expr(9),
            )
        )
    )


def summarise_grain(
    tables: Mapping[str, DataFrame], keys_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``row_count`` and ``repeated_keys`` per table, including empty tables. Null keys compare equal."""
    key_dfs = [
        df.selectExpr(
            f"{quoted(name)} AS table_name",
            f"to_json(struct({comma_separated(keys_by_table[name])})) AS key",
        )
        for name, df in tables.items()
    ]
    placeholder_df = create_literal_df(
        key_dfs[0].sparkSession, ["table_name"], [(name,) for name in tables]
    )
    key_counts_df = (
        union_by_name([*key_dfs, placeholder_df])
        .groupBy("table_name", "key")
        .agg(*to_columns(count="count(key)"))
    )
    return key_counts_df.groupBy("table_name").agg(
        *to_columns(row_count="sum(count)", repeated_keys="count_if(count > 1)")
    )
