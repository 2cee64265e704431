"""Redact the sensitive values of erased data subjects.

Bronze is immutable, so the lake keeps a list of erased subjects, and silver nulls their sensitive values
whenever it is built or read. Gold needs no redaction: its privacy guard rejects record-level sensitive values.

An account's rows belong to its primary holder. Subjects who request erasure tend to leave their accounts too,
so the lake also records which accounts they held, ensuring that those rows stay redacted after they leave.
"""

from pyspark.sql import DataFrame

from cofferlake.functions.expressions import comma_separated, quoted
from cofferlake.operators.joins import lookup_join
from cofferlake.sources.contracts import CUSTOMERS, ID, INSTANT, TEXT, Contract
from cofferlake.sources.lake import ControlTable, Lake

# One row per subject and token. A subject with no data in bronze gets one row with a null token.
ERASURE_REQUESTS = ControlTable(
    "erasure_requests",
    ("customer_id", "token"),
    {"customer_id": ID, "token": TEXT, "requested_at": INSTANT},
)

# The accounts of which a subject has been the primary holder at or since their erasure request.
ERASED_HOLDINGS = ControlTable(
    "erased_holdings",
    ("customer_id", "account_id"),
    {"customer_id": ID, "account_id": ID},
)


def get_erased_subjects(lake: Lake) -> DataFrame | None:
    """Return the ``customer_id`` of every subject with a recorded erasure, or None if there are none."""
    if not lake.has(ERASURE_REQUESTS, CUSTOMERS.source):
        return None
    return (
        lake.control(ERASURE_REQUESTS, CUSTOMERS.source)
        .select("customer_id")
        .distinct()
    )


def build_redaction_exprs(
    df: DataFrame, contract: Contract, condition: str
) -> list[str]:
    """Return a SQL expression per column, nulling sensitive columns and array fields where ``condition`` holds."""

    def redact_if_sensitive(name: str, value_expr: str) -> str:
        return (
            f"IF({condition}, NULL, {value_expr})"
            if name in contract.sensitive
            else value_expr
        )

    def redact_column(name: str) -> str:
        if not any(
            sensitive_path.startswith(f"{name}.")
            for sensitive_path in contract.sensitive
        ):
            return redact_if_sensitive(name, name)
        field_names = df.schema[name].dataType.elementType.names
        struct_args = comma_separated(
            f"{quoted(field)}, {redact_if_sensitive(f'{name}.{field}', f'e.{field}')}"
            for field in field_names
        )
        return redact_if_sensitive(
            name,
            f"transform({name}, e -> IF(e IS NULL, NULL, named_struct({struct_args})))",
        )

    return [f"{redact_column(name)} AS {name}" for name in df.columns]


def redact_sensitive_values(
    df: DataFrame, contract: Contract, erased_keys_df: DataFrame
) -> DataFrame:
    """Return all rows, nulling the sensitive columns and array fields of those whose key is in ``erased_keys_df``.

    If the keys have a ``held_until``, rows created at or after it no longer belong to the subject and are unchanged.
    """
    join_keys = [name for name in erased_keys_df.columns if name != "held_until"]
    flagged_df = lookup_join(
        df, erased_keys_df.selectExpr("*", "true AS _is_erased"), join_keys
    )
    is_after_holding = (
        "created_at >= held_until"
        if {"created_at", "held_until"} <= set(flagged_df.columns)
        else "false"
    )
    return flagged_df.selectExpr(
        *build_redaction_exprs(
            df, contract, f"_is_erased AND ({is_after_holding}) IS NOT TRUE"
        )
    )
