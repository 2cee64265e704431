"""Validate the top-level schema of JSON feed responses and derive each request's outcome."""

from pyspark.sql import DataFrame

from cofferlake.functions.expressions import (
    matching_labels,
    to_columns,
    first_matching_label,
    is_in,
    quoted,
    string_array,
)
from cofferlake.functions.clock import utc_date
from cofferlake.functions.json_values import (
    is_json_number,
    is_json_string,
    object_keys,
    parse_json,
)
from cofferlake.operators.gate import BREAKING_DRIFT

# The top-level keys required in each kind of response.
EXPECTED_KEYS = {
    "fx_daily": ("amount", "base", "date", "rates"),
    "fx_range": ("amount", "base", "start_date", "end_date", "rates"),
    "macro": (
        "realtime_start",
        "realtime_end",
        "observation_start",
        "observation_end",
        "units",
        "output_type",
        "file_type",
        "order_by",
        "sort_order",
        "count",
        "offset",
        "limit",
        "observations",
    ),
}

_RATE_HEADER_SCHEMA = "amount VARIANT, base VARIANT, date VARIANT, start_date VARIANT, end_date VARIANT, rates MAP<STRING, STRING>"
_TYPE_MISMATCH_CONDITIONS = {
    "amount": f"NOT {is_json_number('header.amount')}",
    **{
        key: f"NOT {is_json_string(f'header.{key}')}"
        for key in ("base", "date", "start_date", "end_date")
    },
    "rates": "header.rates IS NULL",
}


def to_drift_findings(key_names_expr: str, drift_type: str) -> str:
    """Build a SQL expression that maps an array of key names to an array of drift findings."""
    return f"transform({key_names_expr}, k -> struct(k AS key_name, {quoted(drift_type)} AS drift))"


def validate_responses(payloads_df: DataFrame, *kinds: str) -> DataFrame:
    """Validate the HTTP status and top-level schema of each response independently.

    Adds ``findings`` (schema drift), ``fault`` (the reason it fails its batch, if any) and ``is_absent``
    (no rates for the requested date, for which the publisher returns a 404 or an earlier date's rates).
    """
    expected_key_cases = " ".join(
        f"WHEN {quoted(kind)} THEN {string_array(EXPECTED_KEYS[kind])}"
        for kind in kinds
    )
    removed_keys = to_drift_findings("array_except(expected, keys)", "removed_column")
    added_keys = to_drift_findings("array_except(keys, expected)", "additive")
    type_changes = to_drift_findings(
        f"array_intersect(array_intersect(expected, keys), {matching_labels(_TYPE_MISMATCH_CONDITIONS)})",
        "type_change",
    )
    is_not_found = "kind = 'fx_daily' AND http_status <=> 404"
    error_conditions = {
        "request failed": f"NOT http_status <=> 200 AND NOT ({is_not_found})",
        BREAKING_DRIFT: "exists(findings, f -> f.drift != 'additive')",
    }
    is_date_mismatch = "kind = 'fx_daily' AND string(header.date) != request_key"
    return (
        payloads_df.filter(is_in("kind", kinds))
        .selectExpr(
            "*",
            f"{object_keys('body')} AS keys",
            f"CASE kind {expected_key_cases} END AS expected",
            f"IF(kind = 'macro', NULL, {parse_json('body', _RATE_HEADER_SCHEMA)}) AS header",
        )
        .selectExpr(
            "* EXCEPT (keys, expected)",
            f"""CASE WHEN NOT http_status <=> 200 THEN NULL
                     WHEN keys IS NULL THEN {to_drift_findings("array('*')", "type_change")}
                     WHEN kind = 'macro' THEN {removed_keys}
                     ELSE concat({removed_keys}, {added_keys}, {type_changes}) END AS findings""",
        )
        .selectExpr(
            "*",
            f"{first_matching_label(error_conditions)} AS fault",
            f"({is_not_found} OR {is_date_mismatch}) IS TRUE AS is_absent",
        )
    )


def explode_drift_findings(validated_df: DataFrame) -> DataFrame:
    """Explode each payload's ``findings`` into one row per schema drift finding."""
    return (
        validated_df.selectExpr(
            "payload_id", "inline_outer(findings)", "kind", "batch_id"
        )
        .filter("drift IS NOT NULL")
        .selectExpr("*", "drift != 'additive' AS is_breaking")
    )


def build_request_batches(
    validated_df: DataFrame, watermark_expr: str = "received_at"
) -> DataFrame:
    """Aggregate requests into one row per batch. A ``fault`` on any row fails the whole batch."""
    return validated_df.groupBy("kind", "batch_id").agg(
        *to_columns(
            ingest_date=utc_date("min(received_at)"),
            failure_reason="min(fault)",
            watermark_to=f"IF(count(fault) = 0, max({watermark_expr}), NULL)",
        )
    )


def get_request_outcomes(validated_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return the outcome of each request in the given batches."""
    outcome_conditions = {
        "failed": "fault IS NOT NULL",
        "absent_no_publication": "is_absent",
        "discarded": "failure_reason IS NOT NULL",
        "landed": "true",
    }
    return validated_df.join(batches_df, ["kind", "batch_id"]).selectExpr(
        "payload_id",
        "kind",
        "batch_id",
        "request_key",
        f"{first_matching_label(outcome_conditions)} AS outcome",
        "IF(failure_reason IS NULL, 'registered', 'failed') AS batch_status",
    )
