"""Ingest macroeconomic series. Every request returns the full history, and all periods are ingested each time."""

from datetime import date

from pyspark.sql import DataFrame

from cofferlake.functions.expressions import pushdown_barrier
from cofferlake.functions.json_values import parse_json
from cofferlake.functions.parsing import strict_date, strict_decimal
from cofferlake.ingest.feeds import land_responses, unregistered_payloads
from cofferlake.ingest.responses import build_request_batches, validate_responses
from cofferlake.operators.gate import (
    NULL_KEY,
    apply_rules,
    get_first_valid_records,
    build_not_null_rules,
    build_parse_rules,
)
from cofferlake.sources.contracts import MACRO_SERIES
from cofferlake.sources.lake import Lake

_OBSERVATION_SCHEMA = (
    "date STRING, realtime_start STRING, realtime_end STRING, value STRING"
)
_ORDER_COLUMNS = ("payload_id", "entry_no")

# The raw string that each column is cast from. The publisher encodes a missing value as ".".
_RAW_FIELD_EXPRS = {
    "observation_date": "nullif(sent.date, '')",
    "realtime_start": "nullif(sent.realtime_start, '')",
    "realtime_end": "nullif(sent.realtime_end, '')",
    "value": "IF(sent.value IN ('', '.'), NULL, sent.value)",
}


def parse_observations(payloads_df: DataFrame) -> DataFrame:
    """Explode each response's ``observations`` into typed rows and apply the validation rules."""
    observations_expr = (
        f"{parse_json('body', 'observations ARRAY<STRING>')}.observations"
    )
    parsed_df = (
        payloads_df.filter("kind = 'macro'")
        .selectExpr(
            "payload_id",
            "batch_id",
            "request_key",
            f"posexplode({observations_expr}) AS (entry_no, raw_payload)",
        )
        .selectExpr(
            "*",
            f"{pushdown_barrier(parse_json('raw_payload', _OBSERVATION_SCHEMA))} AS sent",
        )
        .selectExpr(
            "*",
            "request_key AS series_id",
            *(
                f"{strict_date(raw_expr)} AS {column}"
                for column, raw_expr in _RAW_FIELD_EXPRS.items()
                if column != "value"
            ),
            f"{strict_decimal(_RAW_FIELD_EXPRS['value'], 8)} AS value",
        )
    )
    return apply_rules(
        parsed_df,
        *build_parse_rules(_RAW_FIELD_EXPRS),
        *build_not_null_rules(["observation_date", "realtime_start"], NULL_KEY),
        *build_not_null_rules(["realtime_end"]),
    ).drop("sent")


def get_accepted_observations(payloads_df: DataFrame) -> DataFrame:
    """Return the valid, deduplicated observations of successful batches without writing anything."""
    failed_batches_df = build_request_batches(
        validate_responses(payloads_df, "macro")
    ).filter("failure_reason IS NOT NULL")
    valid_df = get_first_valid_records(
        parse_observations(payloads_df), ["batch_id", *MACRO_SERIES.key], _ORDER_COLUMNS
    )
    return valid_df.join(failed_batches_df, "batch_id", "left_anti").selectExpr(
        "batch_id", *MACRO_SERIES.columns
    )


def land_series(
    payloads_df: DataFrame, lake: Lake, last_day: date | None = None
) -> None:
    """Ingest the batches of series requests that are due and not yet registered."""
    payloads_df = unregistered_payloads(payloads_df, lake, MACRO_SERIES)
    validated_df = validate_responses(payloads_df, "macro")
    land_responses(
        lake,
        MACRO_SERIES,
        validated_df,
        build_request_batches(validated_df),
        parse_observations(payloads_df),
        _ORDER_COLUMNS,
        last_day,
    )
