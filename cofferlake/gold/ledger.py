"""Posted movements and the double-entry ledger. Debits are positive and credits negative."""

from pyspark.sql import DataFrame

from cofferlake.functions.clock import utc_date
from cofferlake.functions.expressions import first_matching_label, is_in, quoted
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import explode_with_position, union_by_name
from cofferlake.silver.layer import Silver
from cofferlake.silver.movements import PAYMENT, TRANSACTION, Movement

CASH_ACCOUNT, DEPOSITS_ACCOUNT = "1000", "2000"

# Transaction types that are booked against a ledger account other than cash.
CONTRA_ACCOUNTS = {
    "4100": ("account_fee", "maintenance_fee", "card_issue_fee"),
    "4300": ("fx_markup",),
    "5000": ("interest_posting", "interest_accrual"),
    "9000": ("chargeback_adjustment", "write_off", "internal_reclass"),
}

# The card networks settle this many days after an item clears.
SETTLEMENT_LAG_DAYS = 1


def get_posted_movements(silver: Silver) -> DataFrame:
    """Union posted transactions and payments into a common schema; ``signed_amount`` is negative for outflows."""

    def select_posted(
        movement: Movement, df: DataFrame, signed_amount: str
    ) -> DataFrame:
        return silver.having(df, movement.status_code, "is_posted").selectExpr(
            f"{quoted(movement.noun)} AS source_entity_code",
            f"{movement.key} AS source_entity_id",
            "account_id",
            f"{movement.type_code} AS type_code",
            "booked_at",
            f"{movement.at} AS initiated_at",
            f"{movement.currency} AS currency_code",
            f"{movement.amount} AS stored_amount",
            f"{signed_amount} AS signed_amount",
        )

    payments = silver.decode(silver.current("payments"), PAYMENT.type_code, "direction")
    return union_by_name(
        [
            select_posted(
                TRANSACTION, silver.current("transactions"), "transaction_amount"
            ),
            select_posted(
                PAYMENT,
                payments,
                "IF(direction = 'debit', -payment_amount, payment_amount)",
            ),
        ]
    )


def build_double_entries(movements: DataFrame) -> DataFrame:
    """Build two entries that sum to zero for each non-zero movement: a customer leg and a contra leg."""
    account_by_type = first_matching_label(
        {
            account: is_in("type_code", types)
            for account, types in CONTRA_ACCOUNTS.items()
        }
    )
    contra_account = f"coalesce(IF(source_entity_code = 'transaction', {account_by_type}, NULL), '{CASH_ACCOUNT}')"
    legs = f"""stack(2,
        'customer', '{DEPOSITS_ACCOUNT}', -signed_amount, account_id,
        'contra', {contra_account}, signed_amount, bigint(NULL)) AS (leg, gl_account_code, amount, holder_account)"""
    return (
        movements.filter("signed_amount != 0")
        .selectExpr("*", legs)
        .selectExpr(
            "source_entity_code",
            "source_entity_id",
            "leg",
            f"{utc_date('coalesce(booked_at, initiated_at)')} AS posting_date",
            "gl_account_code",
            "IF(amount > 0, 'D', 'C') AS entry_side_code",
            "amount",
            "currency_code",
            "holder_account AS account_id",
        )
    )


def explode_ledger_entries(postings: DataFrame) -> DataFrame:
    """Explode each posting into one row per entry, numbered from 1."""
    return explode_with_position(postings, "entries", "entry_no")


def card_products(silver: Silver, attribute: str) -> DataFrame:
    """Return ``card_id`` and the given product attribute for every card, including deleted cards."""
    return silver.decode(
        silver.last_known("cards"), "card_product_code", attribute
    ).selectExpr("card_id", attribute)


def build_card_items(silver: Silver, lag_days: int = SETTLEMENT_LAG_DAYS) -> DataFrame:
    """Return the ledger's cash entries for card transactions; positive amounts are owed to the network."""
    cash_entries = (
        explode_ledger_entries(
            silver.current("gl_transactions").filter(
                "source_entity_code = 'transaction'"
            )
        )
        .filter(f"gl_account_code = '{CASH_ACCOUNT}'")
        .withColumnRenamed("source_entity_id", "transaction_id")
    )
    networks = card_products(silver, "network").filter("network IS NOT NULL")
    card_transactions = lookup_join(
        silver.current("transactions").selectExpr("transaction_id", "card_id"),
        networks,
        "card_id",
        "inner",
    )
    return lookup_join(
        cash_entries, card_transactions, "transaction_id", "inner"
    ).selectExpr(
        "gl_transaction_id",
        "entry_no",
        "transaction_id",
        "network",
        f"date_add(posting_date, {lag_days}) AS settlement_date",
        "entry_currency_code AS settlement_currency",
        "-amount AS amount",
    )
