"""Jobs that each build one silver table from a directory of extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cofferlake.clearing.records import flag_duplicate_records
from cofferlake.functions.clock import period_index
from cofferlake.ingest.feeds import QUARANTINE_FOLDERS, refused_records
from cofferlake.operators.history import VALIDITY, build_element_history
from cofferlake.operators.rules import with_assertion, require_no_violations
from cofferlake.operators.staging import materialise, new_scratch_path
from cofferlake.privacy.generalise import postal_district
from cofferlake.quality import silver_checks
from cofferlake.settings import token_key
from cofferlake.silver.bronze import ExtractBronze
from cofferlake.silver.fx import (
    CONVERSION_COLUMNS,
    provenance_check_expr,
    restate_conversions,
)
from cofferlake.silver.history_table import HistoryTable
from cofferlake.silver.layer import Silver
from cofferlake.silver.movements import PAYMENT, TRANSACTION, Movement
from cofferlake.sources.contracts import (
    CARDS,
    CUSTOMERS,
    LOAN_APPLICATIONS,
    SETTLEMENT_TOTALS,
    TRANSACTIONS,
)
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.keyed_table import KeyedTable
from cofferlake.sources.lake import Lake


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history. A delete closes the current version and a restore leaves a gap."""
    return (
        Silver.over_extracts(spark, data_dir)
        .history("customers")
        .selectExpr(
            "customer_id",
            *VALIDITY,
            "updated_at",
            "batch_id",
            "email",
            "kyc_status_code",
            "risk_band_code",
            "residence_country_code",
        )
    )


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 account history. Balance-only changes don't create a new version."""
    return (
        Silver.over_extracts(spark, data_dir)
        .history("accounts")
        .selectExpr(
            "account_id",
            *VALIDITY,
            "batch_id",
            "account_type_code",
            "currency_code",
            "country_code",
            "account_status_code",
            "closed_date",
            "overdraft_limit_amount",
        )
    )


def account_holder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 account holder history, with each holder's role and ownership weight."""
    holders_df = Silver.over_extracts(spark, data_dir).history("account_holders")
    return holders_df.selectExpr(
        "account_holder_id",
        *VALIDITY,
        "account_id",
        "customer_id",
        "holder_role_code",
        "ownership_weight",
    )


def loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of applications and their loans. Installment payments alone don't create a version."""
    applications_df = Silver.over_extracts(spark, data_dir).history("loan_applications")
    return applications_df.selectExpr(
        "loan_application_id",
        *VALIDITY,
        "loan_application_status_code",
        "loan_id",
        "loan_status_code",
        "principal_amount",
        "nominal_annual_rate",
        "written_off_date",
    )


def installment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each loan's installment history, keyed by installment number, showing when payment updates were recorded."""
    log_df = Silver.over_extracts(spark, data_dir).bronze.table(
        LOAN_APPLICATIONS.entity
    )
    return build_element_history(
        log_df, LOAN_APPLICATIONS.key, "installments", ["installment_number"]
    )


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's bitemporal address history (recorded and effective time), keyed by type and start date."""
    log_df = Silver.over_extracts(spark, data_dir).bronze.table(CUSTOMERS.entity)
    addresses_df = build_element_history(
        log_df, CUSTOMERS.key, "addresses", ["address_type_code", "valid_from_date"]
    )
    return addresses_df.selectExpr(
        "* EXCEPT (city, postal_code)",
        f"{postal_district('postal_code')} AS postal_district",
    )


def reference_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of all code lists, collapsing unchanged rows from periodic full reloads."""
    return (
        Silver.over_extracts(spark, data_dir)
        .code_history()
        .selectExpr(
            "ref_table",
            "code",
            *VALIDITY,
            "batch_id",
            "name",
            "is_active",
            "is_customer_initiated",
            "rate",
        )
    )


def silver_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 merchant history, with both raw and normalised names."""
    return (
        Silver.over_extracts(spark, data_dir)
        .merchants()
        .selectExpr(
            "code AS merchant_code",
            "valid_from",
            "valid_to",
            "name AS merchant_name",
            "name_normalised",
            "mcc_code",
            "country_code",
        )
    )


def merge_card_history(
    spark: SparkSession,
    data_dir: str,
    *,
    load_ends: Sequence[date] = (date(2026, 7, 31), date(2026, 8, 31)),
    table_root: str | None = None,
) -> DataFrame:
    """Merge the cards change log into a history table, in incremental loads ending on the given ingest dates."""
    log_df = Silver.over_extracts(spark, data_dir).bronze.table(CARDS.entity)
    table = HistoryTable(
        spark, table_root or new_scratch_path(spark, "card-history"), CARDS
    )
    for load_index in range(len(load_ends) + 1):
        table.merge(
            log_df.filter(f"{period_index('ingest_date', load_ends)} = {load_index}")
        )
    return table.versions().selectExpr(
        "card_id",
        *VALIDITY,
        "batch_id",
        "card_reference",
        "account_id",
        "card_product_code",
        "card_status_code",
    )


def balance_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per observed account balance."""
    return Silver.over_extracts(spark, data_dir).balance_observations()


def published_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rate per currency and date, with its publication time and the next scheduled publication time."""
    return Silver.over_extracts(spark, data_dir).rate_book.published()


def daily_fx_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rate per currency and calendar day, flagging forward-filled and provisional rates."""
    calendar_df = Silver.over_extracts(spark, data_dir).fx_calendar()
    require_no_violations(
        silver_checks.find_calendar_gaps(calendar_df), "the rate calendar misses days"
    )
    return calendar_df


def _get_validated_conversions(
    silver: Silver, kind: Movement, *columns: str
) -> DataFrame:
    converted_df = silver.conformed(kind).selectExpr(
        *columns, "is_customer_initiated", *CONVERSION_COLUMNS
    )
    check_expr = provenance_check_expr(kind.amount, kind.currency, kind.at)
    return with_assertion(
        converted_df, check_expr, f"amount, rate and flags of a {kind.noun} disagree"
    )


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's latest state, with its customer-initiated flag and exact euro amount as of booking."""
    return _get_validated_conversions(
        Silver.over_extracts(spark, data_dir),
        TRANSACTION,
        "transaction_id",
        "account_id",
        "transaction_type_code",
        "transaction_status_code",
        "booked_at",
        "transaction_amount",
        "transaction_currency_code",
        "batch_id",
    )


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's latest state, with its customer-initiated flag and exact euro amount as of initiation."""
    return _get_validated_conversions(
        Silver.over_extracts(spark, data_dir),
        PAYMENT,
        "payment_id",
        "account_id",
        "payment_status_code",
        "initiated_at",
        "booked_at",
        "payment_amount",
        "payment_currency_code",
        "counterparty_name",
    )


def restate_provisional_conversions(
    spark: SparkSession, data_dir: str, *, rates_landed_through: date = date(2026, 9, 4)
) -> DataFrame:
    """Store conversions using rates up to a cutoff date, restate them using all rates, and return the restated rows."""
    silver = Silver.over_extracts(spark, data_dir)
    kind = TRANSACTION
    input_columns = (kind.amount, kind.currency, kind.at)
    column_types = {
        name: TRANSACTIONS.columns[name] for name in (kind.key, *input_columns)
    }
    table = KeyedTable(
        spark,
        new_scratch_path(spark, "conversions"),
        [kind.key],
        column_types | CONVERSION_COLUMNS,
    )
    table.upsert(
        silver.rate_book.through(rates_landed_through).convert(
            silver.current(kind.entity), *input_columns
        )
    )
    restated_df = materialise(
        restate_conversions(table.read(), silver.rate_book, *input_columns)
    )
    table.upsert(restated_df)
    return restated_df.selectExpr(
        "transaction_id",
        "old.fx_is_provisional AS was_provisional",
        "old.fx_rate_date AS old_rate_date",
        "old.amount_eur AS old_amount_eur",
        "fx_rate_date AS new_rate_date",
        "amount_eur AS new_amount_eur",
        "CAST(amount_eur - old.amount_eur AS DECIMAL(38, 4)) AS difference_eur",
        "fx_is_provisional AS is_provisional",
    )


def silver_card_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clearing lines from each file's effective revision, matched to cards and transactions."""
    return Silver.over_extracts(spark, data_dir).card_settlements()


def silver_settlement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender's control totals for each effective revision, quarantining invalid and duplicate records."""
    bronze = ExtractBronze(Extracts(spark, data_dir), token_key(spark))
    rejected_df = refused_records(
        {
            SETTLEMENT_TOTALS.entity: flag_duplicate_records(
                bronze.trailers(), SETTLEMENT_TOTALS
            )
        }
    )
    Lake.at(spark).write_quarantine(
        SETTLEMENT_TOTALS.source, rejected_df, QUARANTINE_FOLDERS
    )
    return Silver(bronze).settlement_totals()


def sanctions_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every name and alias per sanctioned entity and list version, with its normalised form."""
    silver = Silver.over_extracts(spark, data_dir)
    names_df = silver.sanctions_names()
    mismatches_df = silver_checks.find_sanctions_count_mismatches(
        names_df, silver.bronze.table("sanctions_entities")
    )
    require_no_violations(mismatches_df, "a list version's names differ from bronze")
    return names_df


def macro_observed_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each value was observed, per series and period."""
    intervals_df = materialise(Silver.over_extracts(spark, data_dir).macro_intervals())
    require_no_violations(
        silver_checks.find_observation_interval_errors(intervals_df),
        "observed intervals don't tile time",
    )
    return intervals_df
