"""Address lookups by effective date: a late-arriving address change applies from the day it took effect."""

from pyspark.sql import DataFrame

from cofferlake.functions.clock import is_valid_on
from cofferlake.operators.joins import lookup_join
from cofferlake.privacy.generalise import postal_district

# A customer's generalised residential addresses, as structs that sort by precedence: the latest
# start date takes priority, with ties broken by the highest array position.
RESIDENCES_EXPR = f"""filter(
    transform(addresses, (a, position) -> IF(a.address_type_code = 'residential', struct(
        a.valid_from_date AS valid_from_date, position AS position, a.valid_to_date AS valid_to_date,
        a.country_code AS country_code, {postal_district("a.postal_code")} AS postal_district), NULL)),
    r -> r IS NOT NULL)"""


def residence_as_of_expr(date_expr: str, residences_expr: str = RESIDENCES_EXPR) -> str:
    """Build a SQL expression for the residence valid on the given date. End dates are inclusive."""
    return f"array_max(filter({residences_expr}, r -> {is_valid_on('r', date_expr)}))"


def with_residence(
    facts_df: DataFrame, customers_df: DataFrame, date_column: str
) -> DataFrame:
    """Add the customer's ``residence`` as of ``date_column`` to each fact, joining on ``customer_id``."""
    residences_df = customers_df.selectExpr(
        "customer_id", f"{RESIDENCES_EXPR} AS residences"
    )
    return lookup_join(facts_df, residences_df, "customer_id").selectExpr(
        "* EXCEPT (residences)",
        f"{residence_as_of_expr(date_column, 'residences')} AS residence",
    )
