"""Account-to-holder relationships. Each customer is counted once; balances are allocated by ownership weight."""

from pyspark.sql import DataFrame

from cofferlake.functions.expressions import to_columns
from cofferlake.functions.money import RATE, TOTAL
from cofferlake.operators.joins import lookup_join
from cofferlake.silver.layer import Silver, reused


@reused
def holder_links(silver: Silver) -> DataFrame:
    """Return one row per account and customer. Weights are not normalised, and are null for non-owners."""
    holders = silver.decode(
        silver.current("account_holders"),
        "holder_role_code",
        "is_primary",
        "carries_ownership",
    )
    return holders.groupBy("account_id", "customer_id").agg(
        *to_columns(
            is_primary="bool_or(is_primary IS TRUE)",
            is_owner="bool_or(carries_ownership IS TRUE)",
            ownership_weight=f"CAST(sum(IF(carries_ownership, coalesce(ownership_weight, 0), NULL)) AS {RATE})",
        )
    )


def get_account_owners(silver: Silver) -> DataFrame:
    """Return the holders with an ownership role, and their ownership weights."""
    return (
        holder_links(silver)
        .filter("is_owner")
        .selectExpr("account_id", "customer_id", "ownership_weight")
    )


def with_primary_holder(silver: Silver, df: DataFrame, how: str = "left") -> DataFrame:
    """Add the primary holder's ``customer_id`` by joining on ``account_id``."""
    return lookup_join(df, silver.primary_holders(), "account_id", how)


def account_holder_bridge(silver: Silver) -> DataFrame:
    """Build the account-holder bridge table, with each owner's share of the account's stored balance."""
    accounts = silver.current("accounts").selectExpr(
        "account_id", "currency_code", "current_balance_amount"
    )
    return lookup_join(holder_links(silver), accounts, "account_id").selectExpr(
        "* EXCEPT (current_balance_amount)",
        f"CAST(current_balance_amount * ownership_weight AS {TOTAL}) AS allocated_balance",
    )
