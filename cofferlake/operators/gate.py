"""Record validation for feeds: each record is either accepted or rejected with the first rule it fails."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cofferlake.functions.expressions import (
    any_null,
    pushdown_barrier,
    to_columns,
    comma_separated,
    quoted,
)
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import first_row_per_key
from cofferlake.operators.staging import materialise_lookup_table

WRONG_FIELD_COUNT = "wrong field count"
NOT_AN_OBJECT = "not a JSON object"
UNPARSEABLE = "value does not parse as its declared type"
BREAKING_DRIFT = "breaking drift"
NULL_KEY = "primary key is null"
DUPLICATE_KEY = "primary key is duplicated within the batch"
NULL_VALUE = "null in a non-nullable column"


def rejection_rule(
    condition: str, reason: str, column: str = "*", value: str = "string(NULL)"
) -> str:
    """Build a SQL expression that returns a rejection struct when ``condition`` is true, otherwise null."""
    rejection_fields = f"'reason', {quoted(reason)}, 'column_name', {quoted(column)}, 'offending_value', {value}"
    return f"IF({condition}, named_struct({rejection_fields}), NULL)"


def build_parse_rules(raw_exprs: Mapping[str, str]) -> list[str]:
    """Build rules that detect failed casts, where the typed column is null but its raw string is not."""
    return [
        rejection_rule(
            f"{column} IS NULL AND {raw_expr} IS NOT NULL",
            UNPARSEABLE,
            column,
            raw_expr,
        )
        for column, raw_expr in raw_exprs.items()
    ]


def build_not_null_rules(columns: Sequence[str], reason: str = NULL_VALUE) -> list[str]:
    """Build a not-null rule for each column, in the given order."""
    return [rejection_rule(f"{column} IS NULL", reason, column) for column in columns]


def apply_rules(df: DataFrame, *rules: str) -> DataFrame:
    """Add a ``refusal`` column holding the first failed rule, or null for a valid record."""
    first_failure = f"coalesce({comma_separated(rules)})"
    return df.selectExpr("*", f"{pushdown_barrier(first_failure)} AS refusal")


def get_first_valid_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first valid record per key, for callers that don't need the rejected records."""
    return first_row_per_key(
        df, key, comma_separated(["refusal IS NOT NULL", *order_by])
    ).filter("refusal IS NULL")


def reject_duplicates(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Reject records that follow the first valid record for their key. A rejected record never counts as the first.

    The duplicate-key reason takes precedence over a null-value violation, but not over a parse failure.
    Duplicate keys are found by aggregation and are usually few enough to broadcast, so the input
    is scanned twice but never fully shuffled.
    """
    sort_key = f"struct({comma_separated(order_by)})"
    duplicate_keys_df = (
        df.filter(f"NOT {any_null(key)}")
        .groupBy(*key)
        .agg(
            *to_columns(
                _landed=f"min(IF(refusal IS NULL, {sort_key}, NULL))",
                _records="count(*)",
            )
        )
        .filter("_records > 1")
        .drop("_records")
    )
    is_duplicate = f"{sort_key} > _landed AND (refusal IS NULL OR refusal.reason = {quoted(NULL_VALUE)})"
    rejection_expr = (
        f"coalesce({rejection_rule(is_duplicate, DUPLICATE_KEY, column)}, refusal)"
    )
    return (
        lookup_join(df, materialise_lookup_table(duplicate_keys_df), key)
        .withColumn("refusal", expr(rejection_expr))
        .drop("_landed")
    )
