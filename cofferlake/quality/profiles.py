"""Profiling metrics for data plausibility. They are for monitoring only and never block a load."""

from datetime import date

from pyspark.sql import DataFrame

from cofferlake.functions.clock import month_start
from cofferlake.functions.expressions import date_literal, to_columns, comma_separated
from cofferlake.functions.iban import is_valid_iban
from cofferlake.marts.growth import active_account_months, active_customer_months
from cofferlake.silver.layer import Silver

# Maximum mean absolute deviation for close first-digit conformity (Nigrini, "Benford's Law", 2012).
BENFORD_CONFORMITY_THRESHOLD = 0.006


def first_digit_profile(df: DataFrame, amount_column: str) -> DataFrame:
    """Compare the first digits of non-zero amounts with Benford's law.

    Returns nine rows, one per digit, each including the overall goodness-of-fit statistics.
    """
    counts_expr = f"array({comma_separated(f'count_if(digit = {digit})' for digit in range(1, 10))})"
    shares_expr = """transform(counts, (count, i) -> struct(
        i + 1 AS digit, count AS transactions, coalesce(try_divide(count, amounts), 0) AS observed_share,
        log10(1 + 1 / (i + 1)) AS expected_share))"""
    deviation = "(d.observed_share - d.expected_share)"
    return (
        df.filter(f"{amount_column} != 0")
        .selectExpr(
            f"int(left(string(bigint(abs({amount_column}) * 10000)), 1)) AS digit"
        )
        .agg(*to_columns(counts=counts_expr, amounts="nullif(count(*), 0)"))
        .selectExpr("amounts", f"{shares_expr} AS digits")
        .selectExpr(
            "inline_outer(digits)",
            f"aggregate(digits, 0D, (sum, d) -> sum + abs({deviation})) / 9 AS mean_abs_deviation",
            f"aggregate(digits, 0D, (sum, d) -> sum + {deviation} * {deviation} / d.expected_share) * amounts AS chi_square",
        )
        .selectExpr(
            "*", f"mean_abs_deviation <= {BENFORD_CONFORMITY_THRESHOLD}D AS conforms"
        )
    )


def _compute_violation_rates(population: DataFrame, **conditions: str) -> DataFrame:
    violation_counts = (
        f"count_if({condition}) AS {name}" for name, condition in conditions.items()
    )
    return (
        population.agg(*to_columns("count(*) AS population", *violation_counts))
        .unpivot("population", list(conditions), "measure", "offending")
        .selectExpr(
            "measure",
            "population",
            "offending",
            "try_divide(offending, population) AS share",
        )
    )


def compute_iban_failure_rate(
    df: DataFrame, column: str, metric_name: str
) -> DataFrame:
    """Return the share of non-null IBANs that fail checksum validation. ``column`` must be cleartext."""
    return _compute_violation_rates(
        df.filter(f"{column} IS NOT NULL"),
        **{metric_name: f"NOT {is_valid_iban(column)}"},
    )


def compute_customer_quality_rates(silver: Silver, as_of: date) -> DataFrame:
    """Return the rates of missing emails and of pending or expired KYC among last month's active customers."""
    last_complete_month = f"month = add_months({month_start(date_literal(as_of))}, -1)"
    active_customers = active_customer_months(
        silver, active_account_months(silver, as_of).filter(last_complete_month)
    )
    return _compute_violation_rates(
        silver.current("customers").join(active_customers, "customer_id", "left_semi"),
        missing_email="email IS NULL",
        lapsed_kyc="kyc_status_code IN ('pending', 'expired')",
    )
