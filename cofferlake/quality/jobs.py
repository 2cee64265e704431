"""Audit, check and monitoring jobs over a directory of extracts. Jobs that read silver also accept a lake."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cofferlake.clearing import deliveries
from cofferlake.gold.ledger import SETTLEMENT_LAG_DAYS
from cofferlake.ingest import fx
from cofferlake.ingest.change_logs import extract_row_metadata
from cofferlake.ingest.responses import validate_responses
from cofferlake.operators.history import current_rows
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.rules import require_no_violations
from cofferlake.operators.staging import materialise, new_scratch_path
from cofferlake.quality import (
    audits,
    freshness,
    lake_checks,
    loads,
    log_checks,
    profiles,
    silver_checks,
    table_checks,
)
from cofferlake.quality.file_inventory import inventory
from cofferlake.settings import AS_OF
from cofferlake.silver.movements import IS_RECURRING_PRICE, MOVEMENTS
from cofferlake.silver.published import load_silver
from cofferlake.sources import storage
from cofferlake.sources.contracts import CONTRACTS, CORE_CONTRACTS, REF_CODES
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import Lake


def audit_movement_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements and card issues outside the account's validity period, and transactions outside the card's."""
    return audits.outside_validity(load_silver(spark, data_dir))


def audit_account_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with inconsistent ownership, and customers who were minors when their first account opened."""
    return audits.ownership_problems(load_silver(spark, data_dir))


def audit_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose stored balance differs from the sum of their posted movements."""
    return audits.balance_differences(load_silver(spark, data_dir))


def audit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unbalanced postings, and posted movements missing from the ledger."""
    return audits.ledger_problems(load_silver(spark, data_dir))


def audit_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each loan against its approval, and its installments against the loan."""
    return audits.loan_problems(load_silver(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-deleted rows that reference a missing or deleted parent."""
    return audits.dangling_references(load_silver(spark, data_dir))


def audit_row_rules(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Check the source's row constraints, change timestamps and alert rules across all core logs."""
    return audits.row_rule_breaks(Extracts(spark, data_dir).core_logs(), as_of)


def check_grain_and_nulls(
    spark: SparkSession,
    data_dir: str,
    *,
    least_rows: int = 100,
    least_each_way: int = 10,
    offenders_path: str | None = None,
) -> DataFrame:
    """Run the generic table tests on every core log and write the violating keys to ``offenders_path``."""
    logs = Extracts(spark, data_dir).core_logs()
    path = offenders_path or new_scratch_path(spark, "offenders")
    violations = storage.write_new_build(
        log_checks.grain_offenders(extract_row_metadata(logs)), path
    )
    return log_checks.table_test_results(logs, violations, least_rows, least_each_way)


def inspect_lake(spark: SparkSession, lake_root: str, entity: str) -> DataFrame:
    """Check an entity's bronze files and registry for orphaned, missing or miscounted batches, and for cleartext."""
    return lake_checks.lake_problems(Lake(spark, lake_root), CONTRACTS[entity])


def inventory_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """List each bronze file with its row count, columns and matching contract version, flagging unexpected files."""
    return inventory(Lake(spark, lake_root))


def find_hard_deletes(
    spark: SparkSession,
    data_dir: str,
    source_keys_path: str,
    *,
    entities: Sequence[str] = tuple(CORE_CONTRACTS),
) -> DataFrame:
    """Find silver rows whose ``entity`` and ``record_key`` are missing from the source's key list."""
    source_keys = spark.read.schema("entity STRING, record_key BIGINT").parquet(
        source_keys_path
    )
    return audits.physically_deleted(
        load_silver(spark, data_dir), source_keys, entities
    )


def check_rereads_agree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source record versions that were read more than once with conflicting content."""
    return log_checks.disagreeing_re_reads(Extracts(spark, data_dir).core_logs())


def check_facts_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that don't match exactly one account, card or customer version at their event time."""
    return audits.facts_without_one_version(load_silver(spark, data_dir))


def check_fx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per currency whether the rate calendar follows the conversion rule and how many movements lack a rate."""
    silver = load_silver(spark, data_dir)
    calendar = silver.fx_calendar()
    movements = union_by_name(
        silver.in_euro(kind).withColumnRenamed(kind.currency, "currency_code")
        for kind in MOVEMENTS
    )
    return silver_checks.compute_rate_coverage(
        calendar, materialise(silver.bronze.rates()), movements
    )


def check_interval_tiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and redundant splits between consecutive residential addresses."""
    return silver_checks.find_address_continuity_errors(
        load_silver(spark, data_dir).current("customers")
    )


def check_settlement_records(
    spark: SparkSession, data_dir: str, *, lag_days: int = SETTLEMENT_LAG_DAYS
) -> DataFrame:
    """Validate the latest revision of each clearing file against its trailers and the agreed settlement lag."""
    silver = load_silver(spark, data_dir)
    lines = materialise(silver.card_settlements())
    revision_mismatches = silver_checks.find_revision_mismatches(
        lines, *silver.landed_clearing()
    )
    require_no_violations(
        revision_mismatches, "silver doesn't hold exactly the winning revisions"
    )
    return silver_checks.find_trailer_mismatches(
        lines, silver.settlement_totals(), lag_days
    )


def quality_pass_rate(
    spark: SparkSession, data_dir: str, *, results_path: str | None = None
) -> DataFrame:
    """Run the standard checks on every batch, store the results and return pass rates by layer and severity."""
    results = log_checks.run_batch_checks(
        log_checks.batch_measures(Extracts(spark, data_dir).core_logs())
    )
    return log_checks.pass_rates(
        storage.write_new_build(
            results, results_path or new_scratch_path(spark, "check-results")
        )
    )


def source_reconciliation_daily(
    spark: SparkSession, data_dir: str, *, claims: DataFrame | None = None
) -> DataFrame:
    """Reconcile rows read per source date with the source's control totals, without double-counting batch overlaps.

    ``claims`` holds the control totals (``entity``, ``source_date``, ``rows_claimed``).
    By default they are derived from the logs.
    """
    row_metadata = extract_row_metadata(Extracts(spark, data_dir).core_logs())
    return loads.reconcile_source_days(
        row_metadata,
        loads.distinct_changes_per_day(row_metadata) if claims is None else claims,
    )


def reread_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of previously read rows in each batch, flagging stalled watermarks."""
    extracts = Extracts(spark, data_dir)
    ref_metadata = extract_row_metadata(
        {REF_CODES.entity: extracts.table(REF_CODES.entity)}
    )
    prefixed_metadata = ref_metadata.selectExpr(
        "* EXCEPT (entity)", "'ref.' || entity AS entity"
    )
    return union_by_name(
        map(
            loads.re_read_shares,
            (extract_row_metadata(extracts.core_logs()), prefixed_metadata),
        )
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag of new movements, distinguishing late inserts from updates to existing rows."""
    return loads.arrival_lags(
        {kind: Extracts(spark, data_dir).table(kind.entity) for kind in MOVEMENTS}
    )


def table_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a row-order-independent digest of each core log, for comparing runs and copies."""
    return table_checks.compute_table_digests(Extracts(spark, data_dir).core_logs())


def feed_gaps(spark: SparkSession, data_dir: str, *, as_of: date = AS_OF) -> DataFrame:
    """Find days with no clearing delivery and dates still missing from the FX rate feed."""
    extracts = Extracts(spark, data_dir)
    landed = deliveries.classify_deliveries(extracts.clearing_lines).filter(
        "outcome = 'landed'"
    )
    rate_batches = fx.build_rate_batches(
        fx.parse_rate_quotes(validate_responses(extracts.payloads, "fx_daily"))
    )
    return freshness.missing_feed_days(landed, rate_batches, as_of)


def freshness_sla(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report per source and day whether the latest successful load met the freshness SLA."""
    return freshness.freshness(
        freshness.successful_landings(Extracts(spark, data_dir)), as_of
    )


def soft_quality_shares(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report rates of suspicious but usable data. These metrics never block a load."""
    extracts = Extracts(spark, data_dir)
    payments, accounts = (
        current_rows(extracts.table(entity), CORE_CONTRACTS[entity].key)
        for entity in ("payments", "accounts")
    )
    return union_by_name(
        [
            profiles.compute_iban_failure_rate(
                payments, "counterparty_iban", "payment_iban_checksum"
            ),
            profiles.compute_iban_failure_rate(
                accounts, "iban", "account_iban_checksum"
            ),
            profiles.compute_customer_quality_rates(
                load_silver(spark, data_dir), as_of
            ),
        ]
    )


def benford_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first digits of card purchase amounts with Benford's law, excluding recurring prices."""
    transactions = load_silver(spark, data_dir).current("transactions")
    purchases = transactions.filter(
        f"transaction_type_code = 'card_purchase' AND NOT {IS_RECURRING_PRICE}"
    )
    return profiles.first_digit_profile(purchases, "transaction_amount")
