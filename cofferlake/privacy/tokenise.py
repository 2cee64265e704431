"""Tokenise identifier columns and extract identifier values from tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cofferlake.functions.expressions import to_columns, comma_separated, quoted
from cofferlake.functions.tokens import TokenKey, tokenise_value
from cofferlake.operators.rows import union_by_name
from cofferlake.sources.contracts import CONTRACTS, CORE_CONTRACTS, Contract

ENTITIES_WITH_IDENTIFIERS = tuple(
    entity for entity, contract in CORE_CONTRACTS.items() if contract.identifiers
)


def tokenise(
    df: DataFrame, identifiers: Sequence[str], token_key: TokenKey
) -> DataFrame:
    """Tokenise each identifier, given as ``column`` or ``array.field``, leaving other columns unchanged."""
    if not identifiers:
        return df
    top_level_columns = {name.split(".")[0] for name in identifiers}
    if missing_columns := top_level_columns - set(df.columns):
        raise ValueError(
            f"cannot tokenise columns that don't exist: {sorted(missing_columns)}"
        )

    def tokenise_column(column: str) -> str:
        if column in identifiers:
            return f"{tokenise_value(column)} AS {column}"
        if column not in top_level_columns:
            return column
        struct_args = comma_separated(
            f"{tokenise_value(f'e.{field}') if f'{column}.{field}' in identifiers else f'e.{field}'} AS {field}"
            for field in df.schema[column].dataType.elementType.names
        )
        return f"transform({column}, e -> IF(e IS NULL, NULL, struct({struct_args}))) AS {column}"

    return token_key.attach(df).selectExpr(*map(tokenise_column, df.columns))


def extract_identifier_values(
    logs: Mapping[str, DataFrame],
    *passthrough_cols: str,
    contracts: Mapping[str, Contract] = CONTRACTS,
) -> DataFrame:
    """Unpivot the logs' non-null identifiers into ``entity``, ``record_key``, ``column_name`` and ``value``.

    Values are returned as they appear in the logs, whether cleartext or tokens.
    """

    def build_name_value_array(identifier: str) -> str:
        column, _, field = identifier.partition(".")
        if not field:
            return f"array(struct({quoted(column)} AS column_name, {column} AS value))"
        array_expr = f"transform({column}, e -> struct({quoted(field)} AS column_name, e.{field} AS value))"
        return f"coalesce({array_expr}, array())"

    return union_by_name(
        log_df.selectExpr(
            f"{quoted(entity)} AS entity",
            f"{contracts[entity].key[0]} AS record_key",
            *passthrough_cols,
            f"inline(concat({comma_separated(map(build_name_value_array, contracts[entity].identifiers))}))",
        )
        for entity, log_df in logs.items()
    ).filter("value IS NOT NULL")


def compute_token_overlap(
    left_df: DataFrame, right_df: DataFrame, token_col: str
) -> DataFrame:
    """Return one row per ``token`` in either table, with its ``left_rows`` and ``right_rows`` counts."""
    tagged_dfs = (
        left_df.selectExpr(f"{token_col} AS token", "true AS is_left"),
        right_df.selectExpr(f"{token_col} AS token", "false AS is_left"),
    )
    count_cols = to_columns(
        left_rows="count_if(is_left)", right_rows="count_if(NOT is_left)"
    )
    return union_by_name(tagged_dfs).groupBy("token").agg(*count_cols)
