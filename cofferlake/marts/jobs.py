"""Business report jobs that read from an extracts directory or a lake's published silver layer."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cofferlake.concurrency import run_concurrently
from cofferlake.marts import (
    alerts,
    compliance,
    credit,
    growth,
    logins,
    revenue,
    treasury,
    triage,
    volume,
)
from cofferlake.matching.screening import screen_counterparties
from cofferlake.operators.rows import create_literal_df
from cofferlake.operators.staging import materialise, new_scratch_path
from cofferlake.privacy.vault import get_counterparty_name_source
from cofferlake.settings import AS_OF, token_key
from cofferlake.silver.published import load_silver
from cofferlake.sources import storage
from cofferlake.sources.extracts import Extracts

logger = logging.getLogger(__name__)


def monthly_eur_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer-initiated EUR volume by currency, with forward-filled, missing and provisional rates."""
    return volume.monthly_euro_volume(load_silver(spark, data_dir))


def approx_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly transacting accounts and typical amounts for drift monitoring."""
    return volume.sketched_activity(load_silver(spark, data_dir))


def account_activity(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report monthly active accounts and their growth by country and product."""
    return growth.account_activity(load_silver(spark, data_dir), as_of)


def cohort_retention(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report each signup cohort's share of active customers over its first twelve months."""
    return growth.cohort_retention(load_silver(spark, data_dir), as_of)


def deposit_balances(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report net month-end customer deposits by currency and account type."""
    return growth.deposit_balances(load_silver(spark, data_dir), as_of)


def interchange_revenue(
    spark: SparkSession, data_dir: str, *, findings_path: str | None = None
) -> DataFrame:
    """Report interchange by month, merchant category and country, and record a finding for each suppressed month."""
    report = materialise(revenue.interchange_revenue(load_silver(spark, data_dir)))
    findings_path = storage.new_folder_path(
        findings_path or new_scratch_path(spark, "interchange-findings")
    )
    if suppressed_count := storage.write_table(
        revenue.blanked_months(report), findings_path
    ):
        logger.info(
            "%d months have unpriced card transactions; see %s",
            suppressed_count,
            findings_path,
        )
    return report


def revenue_per_customer(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report monthly fee and interchange revenue of active customers, allocated by ownership share."""
    return revenue.revenue_per_customer(load_silver(spark, data_dir), as_of)


def net_interest(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report monthly interest income on the loan book by product and vintage, before funding cost."""
    return revenue.net_interest(load_silver(spark, data_dir), as_of)


def delinquency(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report 30, 60 and 90-day delinquency by vintage, weighted by value and by count."""
    return credit.delinquency(load_silver(spark, data_dir), as_of)


def underwriting(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report approval rates and twelve-month default rates by decision month and risk band."""
    return credit.underwriting(load_silver(spark, data_dir), as_of)


def loan_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days to decision, disbursement and first payment for each application."""
    return credit.loan_lifecycle(load_silver(spark, data_dir))


def alert_performance(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report fraud alert precision, false-positive rate and backlog by rule and disposition month."""
    return alerts.alert_performance(load_silver(spark, data_dir), as_of)


def alert_outcome_summary(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, seasoning_days: int = 14
) -> DataFrame:
    """Report the confirmed-fraud rate and days to disposition, with and without the bias from recent alerts."""
    return alerts.alert_outcomes(load_silver(spark, data_dir), as_of, seasoning_days)


def alert_triage_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: date = date(2026, 6, 1),
    model_root: str | None = None,
) -> DataFrame:
    """Train on alerts dispositioned before the cut-off and score those raised on or after it.

    The model and its evaluation metrics on the scored alerts are saved as a new build under ``model_root``.
    """
    build_path = storage.new_folder_path(
        model_root or new_scratch_path(spark, "alert-triage")
    )
    labelled = materialise(
        triage.label_alerts(alerts.fraud_alerts(load_silver(spark, data_dir)), cut_off)
    )
    model = triage.TriageModel.train(labelled.filter("is_training"))
    scored = model.score(labelled.filter("is_new"))
    metrics, _ = run_concurrently(
        spark,
        lambda: triage.evaluate_ranking(scored),
        lambda: model.save(f"{build_path}/model"),
    )
    storage.write_table(
        create_literal_df(spark, list(metrics), [metrics.values()]),
        f"{build_path}/quality",
    )
    logger.info("alert triage model under %s: %s", build_path, metrics)
    return scored.selectExpr(
        "transaction_id", "alert_no", "fraud_rule_code", "fraud_probability"
    )


def login_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of digital, customer-initiated transactions that followed a login by the primary holder."""
    return logins.login_coverage(load_silver(spark, data_dir))


def device_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of transactions that followed a login from an unrecognised device."""
    return logins.device_risk(load_silver(spark, data_dir))


def structuring_candidates(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Find customers whose cash deposits are each below the reporting threshold but together reach it in a week."""
    return compliance.structuring_candidates(load_silver(spark, data_dir), as_of)


def sanctions_exposure(
    spark: SparkSession, data_dir: str, *, vault_root: str | None = None
) -> DataFrame:
    """Report the amounts each customer transacted with counterparties matched to the sanctions list."""
    silver = load_silver(spark, data_dir)
    name_source = get_counterparty_name_source(
        Extracts(spark, data_dir), token_key(spark), vault_root
    )
    matches, _ = run_concurrently(
        spark,
        lambda: screen_counterparties(silver, name_source),
        lambda: silver.rate_book,
    )
    return compliance.sanctions_exposure(silver, matches)


def cross_border_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-border payment volume and decline rate by corridor, without netting opposite directions."""
    return compliance.cross_border_payments(load_silver(spark, data_dir))


def fx_exposure(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report the daily net customer balance per currency and its EUR value."""
    return treasury.fx_exposure(load_silver(spark, data_dir), as_of)


def gl_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether total debits equal total credits for each posting date and currency."""
    return treasury.ledger_integrity(load_silver(spark, data_dir))


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the card networks' file totals against the bank's ledger and classify the breaks."""
    return treasury.settlement_reconciliation(load_silver(spark, data_dir))
