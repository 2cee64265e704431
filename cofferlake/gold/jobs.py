"""Jobs that build gold tables from a directory of extracts or from a lake's published silver layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cofferlake.functions.clock import utc_date
from cofferlake.gold import (
    balances,
    dimensions,
    facts,
    holders,
    ledger,
    loans,
    snapshot,
)
from cofferlake.operators.staging import new_scratch_path
from cofferlake.settings import AS_OF
from cofferlake.silver.addresses import with_residence
from cofferlake.silver.published import load_silver


def gold_dimensions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    gold_root: str | None = None,
) -> DataFrame:
    """Write the versioned dimensions with stable surrogate keys, and return all their members."""
    silver = load_silver(spark, data_dir)
    return dimensions.write_dimensions(
        silver, gold_root or new_scratch_path(spark, "gold"), as_of
    )


def _run_fact_job(
    spark: SparkSession, data_dir: str, name: str, gold_root: str | None
) -> DataFrame:
    return facts.write_fact(
        load_silver(spark, data_dir), name, gold_root or new_scratch_path(spark, "gold")
    )


def fact_transactions(
    spark: SparkSession, data_dir: str, *, gold_root: str | None = None
) -> DataFrame:
    """Write the transaction fact, resolving every dimension as of booking time without dropping rows."""
    return _run_fact_job(spark, data_dir, "transactions", gold_root)


def fact_payments(
    spark: SparkSession, data_dir: str, *, gold_root: str | None = None
) -> DataFrame:
    """Write the payment fact, with its account, customer and currency as of initiation time."""
    return _run_fact_job(spark, data_dir, "payments", gold_root)


def fact_ledger_entries(
    spark: SparkSession, data_dir: str, *, gold_root: str | None = None
) -> DataFrame:
    """Write one fact per ledger entry, with its account and currency as of the posting date."""
    return _run_fact_job(spark, data_dir, "ledger_entries", gold_root)


def fact_fraud_alerts(
    spark: SparkSession, data_dir: str, *, gold_root: str | None = None
) -> DataFrame:
    """Write one fact per alert, with its rule, card and customer as of the time it was raised."""
    return _run_fact_job(spark, data_dir, "fraud_alerts", gold_root)


def fact_login_sessions(
    spark: SparkSession, data_dir: str, *, gold_root: str | None = None
) -> DataFrame:
    """Write one fact per login, with its customer as of the start of the session."""
    return _run_fact_job(spark, data_dir, "login_sessions", gold_root)


def fact_loan_applications(
    spark: SparkSession, data_dir: str, *, gold_root: str | None = None
) -> DataFrame:
    """Write one fact per application, with its customer, product and currency as of application time."""
    return _run_fact_job(spark, data_dir, "loan_applications", gold_root)


def fact_loan_installments(
    spark: SparkSession, data_dir: str, *, gold_root: str | None = None
) -> DataFrame:
    """Write one fact per installment, with its customer, product and currency as of the due date."""
    return _run_fact_job(spark, data_dir, "loan_installments", gold_root)


def fact_card_settlements(
    spark: SparkSession, data_dir: str, *, gold_root: str | None = None
) -> DataFrame:
    """Write one fact per settled clearing line, with its card, merchant and currency as of the clearing date."""
    return _run_fact_job(spark, data_dir, "card_settlements", gold_root)


def bridge_account_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table with one row per account and holder, allocating balances by ownership weight."""
    return holders.account_holder_bridge(load_silver(spark, data_dir))


def address_on_booking_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the primary account holder's address as of the booking date."""
    silver = load_silver(spark, data_dir)
    bookings = silver.current("transactions").selectExpr(
        "transaction_id", "account_id", f"{utc_date('booked_at')} AS booking_date"
    )
    enriched_bookings = with_residence(
        holders.with_primary_holder(silver, bookings),
        silver.current("customers"),
        "booking_date",
    )
    return enriched_bookings.selectExpr(
        "transaction_id",
        "customer_id",
        "booking_date",
        "residence.valid_from_date",
        "residence.country_code",
        "residence.postal_district",
    )


def account_balance_daily(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute the end-of-day balance for each account and day from posted movements."""
    return balances.daily_account_balances(load_silver(spark, data_dir), as_of)


def loan_balance_daily(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each loan's outstanding principal and days past due for every day since disbursement."""
    applications = load_silver(spark, data_dir).current("loan_applications")
    return loans.daily_loan_balances(applications, as_of).selectExpr(
        *loans.LOAN_BALANCE_COLUMNS
    )


def amortisation_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each loan's level-payment schedule, with installments split into interest and principal."""
    return loans.build_amortisation_schedule(
        load_silver(spark, data_dir).current("loan_applications")
    )


def ledger_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each posted movement into a balanced pair of ledger entries."""
    return ledger.build_double_entries(
        ledger.get_posted_movements(load_silver(spark, data_dir))
    )


def ledger_card_items(
    spark: SparkSession, data_dir: str, *, lag_days: int = ledger.SETTLEMENT_LAG_DAYS
) -> DataFrame:
    """Return the ledger's cash entries for card transactions, with their card network and settlement date."""
    return ledger.build_card_items(load_silver(spark, data_dir), lag_days)


def export_gold_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    export_root: str | None = None,
) -> DataFrame:
    """Publish a dated customer snapshot with all quasi-identifiers generalised."""
    customers = snapshot.build_customer_snapshot(
        load_silver(spark, data_dir).current("customers"), as_of
    )
    return snapshot.export_snapshot(
        customers, export_root or new_scratch_path(spark, "exports")
    )
