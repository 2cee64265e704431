"""Generalise quasi-identifiers and measure the resulting k-anonymity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cofferlake.functions.clock import MAX_DATE
from cofferlake.functions.expressions import (
    date_literal,
    to_columns,
    first_matching_label,
    comma_separated,
    quoted,
)

# Per band kind: the start date column, and each band's lower bound in years.
BANDS = {
    "age": (
        "date_of_birth",
        {
            "under 18": 0,
            "18-24": 18,
            "25-34": 25,
            "35-44": 35,
            "45-54": 45,
            "55-64": 55,
            "65+": 65,
        },
    ),
    "tenure": (
        "signup_date",
        {"under 1 year": 0, "1-2 years": 1, "2-5 years": 2, "5+ years": 5},
    ),
}

# The generalised quasi-identifiers allowed in gold. Countries need no further generalisation.
GENERALISED_COLUMNS = (
    "age_band",
    "tenure_band",
    "residence_country_code",
    "postal_district",
    "address_country_code",
)


def _anniversary(start_expr: str, years: int) -> str:
    return f"add_months({start_expr}, {12 * years})"


def build_band_intervals(customers_df: DataFrame) -> DataFrame:
    """Return each customer's bands as contiguous half-open date intervals from the start date onwards."""
    band_exprs = []
    for kind, (start_col, lower_bounds) in BANDS.items():
        band_starts = [
            _anniversary(start_col, years) for years in lower_bounds.values()
        ]
        for band, valid_from, valid_to in zip(
            lower_bounds, band_starts, [*band_starts[1:], MAX_DATE], strict=True
        ):
            band_exprs.append(
                f"{quoted(kind)}, {quoted(band)}, {valid_from}, {valid_to}"
            )
    return customers_df.selectExpr(
        "customer_id",
        f"stack({len(band_exprs)}, {comma_separated(band_exprs)}) AS (band_kind, band, valid_from_date, valid_to_date)",
    )


def band_as_of(kind: str, as_of: date) -> str:
    """Return a SQL expression for a customer's band on ``as_of``, which is null before the start date."""
    start_col, lower_bounds = BANDS[kind]
    band_conditions = {
        band: f"{_anniversary(start_col, years)} <= {date_literal(as_of)}"
        for band, years in lower_bounds.items()
    }
    return first_matching_label(dict(reversed(band_conditions.items())))


def latest_start_in_band(kind: str, as_of: date) -> str:
    """Return a SQL expression for the latest start date that would give a customer the same band on ``as_of``."""
    start_col, lower_bounds = BANDS[kind]
    candidate_starts = (
        f"IF({_anniversary(start_col, years)} <= {date_literal(as_of)}, {_anniversary(date_literal(as_of), -years)}, NULL)"
        for years in lower_bounds.values()
    )
    return f"least({comma_separated(candidate_starts)})"


def postal_district(postal_code: str) -> str:
    """Return a SQL expression for the postal code prefix that is coarse enough to publish."""
    return f"left({postal_code}, 2)"


def compute_k_anonymity_groups(
    customers_df: DataFrame, k: int, attributes: Sequence[str] = GENERALISED_COLUMNS
) -> DataFrame:
    """Count customers per equivalence class of the published attributes, flagging counts below ``k`` as at risk."""
    return customers_df.groupBy(*attributes).agg(
        *to_columns(customers="count(*)", is_at_risk=f"count(*) < {k}")
    )
