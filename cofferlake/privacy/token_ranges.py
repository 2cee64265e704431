"""A min/max index over token-sorted files, used to skip files that cannot contain the requested tokens."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cofferlake.functions.expressions import to_columns
from cofferlake.sources.contracts import TEXT

RANGE_COLUMNS = {"first_token": TEXT, "last_token": TEXT, "entries": "BIGINT"}

# Tokens are uniformly distributed, so their leading digits give equal-sized buckets for the range join.
_BUCKET_PREFIX_LENGTH = 3


def _token_bucket_expr(token_col: str) -> str:
    return f"int(conv(left({token_col}, {_BUCKET_PREFIX_LENGTH}), 16, 10))"


def compute_file_ranges(df: DataFrame, file_cols: Sequence[str]) -> DataFrame:
    """Compute the ``RANGE_COLUMNS`` for each file identified by ``file_cols``."""
    return df.groupBy(*file_cols).agg(
        *to_columns(
            first_token="min(token)", last_token="max(token)", entries="count(*)"
        )
    )


def find_covering_ranges(ranges_df: DataFrame, tokens_df: DataFrame) -> DataFrame:
    """Return the ranges that cover any of the tokens, comparing each token only with ranges overlapping its bucket."""
    bucketed_df = ranges_df.selectExpr(
        "*",
        f"explode(sequence({_token_bucket_expr('first_token')}, {_token_bucket_expr('last_token')})) AS _cell",
    )
    (join_condition,) = to_columns(
        f"_cell = {_token_bucket_expr('token')} AND first_token <= token AND token <= last_token"
    )
    return (
        bucketed_df.join(tokens_df, join_condition, "left_semi")
        .drop("_cell")
        .distinct()
    )
