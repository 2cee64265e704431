"""Ingest daily and date-range exchange rate responses. Rates are never converted to floats."""

from datetime import date, time

from pyspark.sql import DataFrame

from cofferlake.functions.clock import date_range, timestamp_in_zone
from cofferlake.functions.expressions import to_columns, first_matching_label
from cofferlake.functions.json_values import parse_json_rate, parse_json
from cofferlake.functions.parsing import strict_date
from cofferlake.ingest.feeds import land_responses, unregistered_payloads
from cofferlake.ingest.responses import build_request_batches, validate_responses
from cofferlake.operators.gate import UNPARSEABLE, apply_rules, rejection_rule
from cofferlake.operators.staging import materialise
from cofferlake.sources.contracts import DATE, FX_HISTORY, FX_RATES, TEXT, Contract
from cofferlake.sources.lake import ControlTable, Lake, batch_due_expr

PAYLOAD_KINDS = (FX_RATES.source, FX_HISTORY.source)

UNPUBLISHED_DATES = ControlTable(
    "unpublished_dates",
    ("batch_id", "rate_date"),
    {"batch_id": TEXT, "rate_date": DATE},
)

# If a range starts on a date without rates, the response includes the previous published date.
_RANGE_ERROR_CONDITIONS = {
    "a day is not an object": "days IS NULL OR exists(map_values(days), rates -> rates IS NULL)",
    "a date is not well-formed": "first_date IS NULL OR last_date IS NULL OR exists(dates, d -> d IS NULL)",
    "a date is outside the range": (
        "array_max(dates) > last_date "
        "OR size(filter(dates, d -> d < first_date)) > IF(array_contains(dates, first_date), 0, 1)"
    ),
}


def _days(validated_df: DataFrame) -> DataFrame:
    """Parse daily and range responses into ``days``, a map of date to currency to JSON value."""
    daily_expr = (
        f"map(request_key, {parse_json('body', 'rates MAP<STRING, VARIANT>')}.rates)"
    )
    range_expr = (
        f"{parse_json('body', 'rates MAP<STRING, MAP<STRING, VARIANT>>')}.rates"
    )
    bounds_expr = r"IF(kind = 'fx_range', split(request_key, r'\.\.', 2), array(request_key, request_key))"
    return (
        validated_df.selectExpr("*", f"{bounds_expr} AS bounds")
        .selectExpr(
            "*",
            f"{strict_date('get(bounds, 0)')} AS first_date",
            f"{strict_date('get(bounds, 1)')} AS last_date",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN fault IS NOT NULL OR is_absent THEN NULL
                     WHEN kind = 'fx_range' THEN {range_expr}
                     WHEN last_date IS NOT NULL THEN {daily_expr} END AS days""",
        )
        .selectExpr(
            "*",
            f"array_distinct(transform(map_keys(days), d -> {strict_date('d')})) AS dates",
        )
    )


def parse_rate_quotes(validated_df: DataFrame) -> DataFrame:
    """Return one validated row per rate quote. A response without rates keeps one row to preserve its ``fault``."""
    request_columns = (
        "payload_id",
        "kind",
        "batch_id",
        "request_key",
        "received_at",
        "last_date",
    )
    quotes_df = (
        _days(validated_df)
        .selectExpr(
            *request_columns,
            f"coalesce(fault, IF(kind = 'fx_range', {first_matching_label(_RANGE_ERROR_CONDITIONS)}, NULL)) AS fault",
            f"{parse_json('body', 'base STRING')}.base AS base_currency",
            "IF(kind = 'fx_daily', body, NULL) AS whole_body",
            "days",
        )
        .selectExpr("* EXCEPT (days)", "posexplode_outer(days) AS (day_no, day, rates)")
        .selectExpr(
            "* EXCEPT (day, whole_body)",
            f"{strict_date('day')} AS rate_date",
            "coalesce(whole_body, to_json(struct(base_currency AS base, day AS date, rates))) AS raw_payload",
        )
        .selectExpr(
            "* EXCEPT (rates)",
            "posexplode_outer(rates) AS (entry_no, quote_currency, value)",
        )
        .selectExpr("*", f"{parse_json_rate('value')} AS rate")
    )
    is_unparseable = "quote_currency IS NOT NULL AND rate IS NULL"
    return apply_rules(
        quotes_df, rejection_rule(is_unparseable, UNPARSEABLE, "rate", "to_json(value)")
    ).selectExpr(
        "* EXCEPT (value, fault)",
        f"coalesce(fault, IF(kind = 'fx_range' AND {is_unparseable}, 'a rate is not a number', NULL)) AS fault",
    )


def _merged(quotes_df: DataFrame) -> DataFrame:
    """Deduplicate quotes by batch, date and currency. Overlapping ranges must have matching rates."""
    conflict_expr = (
        "IF(kind = 'fx_range' AND min(rate) != max(rate), 'responses disagree', NULL)"
    )
    return quotes_df.groupBy("kind", "batch_id", "rate_date", "quote_currency").agg(
        *to_columns(
            first="min(IF(rate IS NULL, NULL, struct(payload_id, day_no, entry_no, base_currency, rate)))",
            fault=f"coalesce(min(fault), {conflict_expr})",
            received_at="min(received_at)",
            last_date="max(last_date)",
        )
    )


def build_rate_batches(quotes_df: DataFrame) -> DataFrame:
    """Return each batch's validation result, using its last requested date as the watermark."""
    return build_request_batches(
        _merged(quotes_df), timestamp_in_zone("last_date", time.min)
    )


def get_accepted_rates(payloads_df: DataFrame) -> DataFrame:
    """Return the accepted rates from daily and range responses without writing anything.

    After deduplication a batch has one row per date and currency, so its date range bounds the window partition size.
    """
    return (
        _merged(parse_rate_quotes(validate_responses(payloads_df, *PAYLOAD_KINDS)))
        .selectExpr("*", "count(fault) OVER (PARTITION BY kind, batch_id) AS faults")
        .filter("faults = 0 AND first IS NOT NULL")
        .selectExpr(
            "batch_id",
            "rate_date",
            "quote_currency",
            "first.base_currency",
            "first.rate",
        )
    )


def find_unpublished_dates(validated_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return each successful batch's requested dates that have no published rates in any of its responses."""
    requested_dates_df = _days(validated_df).selectExpr(
        "batch_id",
        "dates",
        f"explode({date_range('first_date', 'last_date')}) AS rate_date",
    )
    return (
        requested_dates_df.join(
            batches_df.filter("failure_reason IS NULL"), "batch_id", "left_semi"
        )
        .groupBy("batch_id", "rate_date")
        .agg(*to_columns(is_published="bool_or(array_contains(dates, rate_date))"))
        .filter("is_published IS NOT TRUE")
        .drop("is_published")
    )


def land_rates(
    payloads_df: DataFrame, lake: Lake, contract: Contract, last_day: date | None = None
) -> None:
    """Ingest the daily feed (``FX_RATES``) or the historical backfill (``FX_HISTORY``)."""
    validated_df = validate_responses(
        unregistered_payloads(payloads_df, lake, contract), contract.source
    )
    quotes_df = materialise(parse_rate_quotes(validated_df))
    batches_df = build_rate_batches(quotes_df)
    if contract is FX_HISTORY:
        lake.record(
            UNPUBLISHED_DATES,
            contract.source,
            find_unpublished_dates(
                validated_df, batches_df.filter(batch_due_expr(last_day))
            ),
        )
    records_df = quotes_df.filter("quote_currency IS NOT NULL")
    land_responses(
        lake,
        contract,
        validated_df,
        batches_df,
        records_df,
        ["payload_id", "day_no", "entry_no"],
        last_day,
    )
