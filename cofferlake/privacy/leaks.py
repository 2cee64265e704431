"""Detect identifiers that bypassed tokenisation because they were entered in free-text fields."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cofferlake.functions.expressions import to_columns, comma_separated, quoted
from cofferlake.functions.json_values import escape_json
from cofferlake.functions.names import strip_whitespace
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.search import find_substrings
from cofferlake.sources.contracts import CORE_CONTRACTS

FREE_TEXT_COLUMNS = {
    "payments": "remittance_reference",
    "gl_transactions": "description",
}

# Shorter values match ordinary text by chance, causing false positives.
MIN_VARIANT_BYTES = 6


def extract_free_text(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``entity``, ``record_key`` and ``text`` for the free-text column of each change log."""
    return union_by_name(
        log_df.selectExpr(
            f"{quoted(entity)} AS entity",
            f"{CORE_CONTRACTS[entity].key[0]} AS record_key",
            f"{FREE_TEXT_COLUMNS[entity]} AS text",
        )
        for entity, log_df in logs.items()
    )


def build_value_variants(vault_df: DataFrame) -> DataFrame:
    """Return each ``token`` with its value's variants as ``forms``: raw or trimmed, and escaped for JSON or CSV."""
    escape_exprs = (
        "v",
        escape_json("v", False),
        escape_json("v", True),
        """replace(v, '"', '""')""",
    )
    variants_expr = f"flatten(transform(array(raw_value, {strip_whitespace('raw_value')}), v -> array({comma_separated(escape_exprs)})))"
    has_variants = r"""raw_value RLIKE r'["\\]|[^ -~]|^ | $'"""
    return vault_df.selectExpr(
        "token",
        f"IF({has_variants}, array_distinct({variants_expr}), array(raw_value)) AS forms",
    )


def find_unsearchable_tokens(vault_df: DataFrame) -> DataFrame:
    """Return the tokens of vault values whose variants are all too short to search for."""
    return (
        build_value_variants(vault_df)
        .filter(f"forall(forms, f -> octet_length(f) < {MIN_VARIANT_BYTES})")
        .select("token")
    )


def find_occurrences(texts_df: DataFrame, vault_df: DataFrame) -> DataFrame:
    """Return ``token``, ``needle_bytes`` and the text row's other columns for each match of a vault value variant."""
    search_terms_df = build_value_variants(vault_df).selectExpr(
        "token", "explode_outer(forms) AS needle"
    )
    return find_substrings(texts_df, search_terms_df, MIN_VARIANT_BYTES)


def find_cleartext_hits(texts_df: DataFrame, vault_df: DataFrame) -> DataFrame:
    """Return the tokens whose value occurs in each record's text, with the byte length of the longest match."""
    grouped_matches = find_occurrences(texts_df, vault_df).groupBy(
        "entity", "record_key", "token"
    )
    return grouped_matches.agg(*to_columns(form_bytes="max(needle_bytes)"))
