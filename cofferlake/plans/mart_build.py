"""Rebuild all marts from a lake's stored silver, gold and monitoring layers."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cofferlake.concurrency import for_each, run_concurrently
from cofferlake.gold.facts import UnpartitionedDailyFact, build_daily_facts
from cofferlake.ingest.change_logs import extract_row_metadata
from cofferlake.marts import (
    alerts,
    compliance,
    credit,
    growth,
    logins,
    revenue,
    treasury,
)
from cofferlake.operators.differences import count_differences, differing_rows
from cofferlake.operators.rules import require_no_violations
from cofferlake.operators.staging import materialise, new_scratch_path
from cofferlake.plans.gold_build import gold_models, build_silver_and_gold
from cofferlake.privacy.guard import build_column_catalogue, enforce_privacy_policy
from cofferlake.privacy.influence import DisguisedSilver, holds_records, influence
from cofferlake.privacy.vault import Vault, get_or_create_vault
from cofferlake.quality import freshness, log_checks
from cofferlake.quality.increments import Checked, updated_counts
from cofferlake.quality.table_checks import summarise_grain
from cofferlake.settings import AS_OF, token_key
from cofferlake.silver.published import PublishedSilver
from cofferlake.sources import storage
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import BATCH_KEY, batch_due_expr
from cofferlake.sources.privacy_classes import mark_non_personal
from cofferlake.sources.releases import Release, resolve_read_root
from cofferlake.sources.storage import Build


@dataclass(frozen=True)
class MartInputs:
    """The stored builds that the marts read, and their as-of date."""

    silver: PublishedSilver
    gold: Build
    monitoring: Build
    as_of: date

    def monitored(self, name: str) -> DataFrame:
        """Read a monitoring table, marked non-personal because it only describes batches and deliveries."""
        return mark_non_personal(self.monitoring.table(name), name)


@dataclass(frozen=True)
class Mart:
    """A mart's build function and the key columns that define its grain."""

    build: Callable[[MartInputs], DataFrame]
    key: tuple[str, ...]


def _silver_mart(build_fn: Callable[..., DataFrame], *key: str) -> Mart:
    return Mart(lambda inputs: build_fn(inputs.silver), key)


def _as_of_mart(build_fn: Callable[..., DataFrame], *key: str) -> Mart:
    return Mart(lambda inputs: build_fn(inputs.silver, inputs.as_of), key)


MARTS = {
    "revenue_per_customer": _as_of_mart(
        revenue.revenue_per_customer, "month", "customer_id"
    ),
    "cohort_retention": _as_of_mart(
        growth.cohort_retention, "cohort_month", "month_offset"
    ),
    "account_activity": _as_of_mart(
        growth.account_activity, "month", "country_code", "account_type_code"
    ),
    "deposit_balances": _as_of_mart(
        growth.deposit_balances, "month_end", "currency_code", "account_type_code"
    ),
    "fx_exposure": _as_of_mart(treasury.fx_exposure, "balance_date", "currency_code"),
    "net_interest": _as_of_mart(
        revenue.net_interest, "month", "loan_product_code", "vintage", "currency_code"
    ),
    "delinquency": _as_of_mart(
        credit.delinquency, "month", "vintage", "currency_code", "bucket_days"
    ),
    "underwriting": _as_of_mart(credit.underwriting, "month", "risk_band_code"),
    "alert_performance": _as_of_mart(
        alerts.alert_performance, "month", "fraud_rule_code"
    ),
    "structuring_candidates": _as_of_mart(
        compliance.structuring_candidates, "customer_id", "window_end"
    ),
    "device_risk": _silver_mart(logins.device_risk, "month", "session_channel"),
    "interchange_revenue": _silver_mart(
        revenue.interchange_revenue, "month", "category", "country_code"
    ),
    "cross_border_payments": _silver_mart(
        compliance.cross_border_payments,
        "month",
        "account_country",
        "counterparty_country",
    ),
    "settlement_reconciliation": _silver_mart(
        treasury.settlement_reconciliation,
        "settlement_date",
        "network",
        "settlement_currency",
    ),
    "gl_integrity": _silver_mart(
        treasury.ledger_integrity, "posting_date", "currency_code"
    ),
    "loan_lifecycle": _silver_mart(credit.loan_lifecycle, "loan_application_id"),
    "sanctions_exposure": Mart(
        lambda inputs: compliance.sanctions_exposure(
            inputs.silver, inputs.gold.table("screen_sanctions")
        ),
        ("customer_id", "entity_id", "publisher_version"),
    ),
    "freshness_sla": Mart(
        lambda inputs: freshness.freshness(inputs.monitored("landings"), inputs.as_of),
        ("source", "sla_date"),
    ),
    "quality_pass_rate": Mart(
        lambda inputs: log_checks.pass_rates(
            log_checks.run_batch_checks(inputs.monitored("batch_measures"))
        ),
        ("check_date", "layer", "severity"),
    ),
}


def record_monitoring(
    extracts: Extracts,
    root: str,
    last_day: date | None = None,
    previous_build: Build | None = None,
) -> Build:
    """Store the monitoring data that only the extracts provide: source landing times and batch check metrics.

    Given ``previous_build``, runs incrementally, checking only newer batches and the rows that they re-read.
    """
    logs = {
        entity: log_df.filter(batch_due_expr(last_day))
        for entity, log_df in extracts.core_logs().items()
    }
    previous_checks = previous_build and Checked(
        previous_build.table("batch_measures"), previous_build.table("checked_batches")
    )
    table_builders = {
        "landings": lambda: freshness.successful_landings(extracts),
        "checked_batches": lambda: extract_row_metadata(logs)
        .select(*BATCH_KEY, "ingest_date")
        .distinct(),
        "batch_measures": lambda: updated_counts(
            log_checks.batch_measures, logs, previous_checks, BATCH_KEY
        ),
    }
    return Build.of(extracts.spark, root, table_builders)


def build_marts(inputs: MartInputs, mart_root: str) -> Build:
    """Fully refresh every mart, validate its grain, and publish the build."""
    build_dir = storage.new_folder_path(mart_root)

    def write_mart(name: str) -> tuple[str, DataFrame]:
        return name, storage.materialise_table(
            enforce_privacy_policy(MARTS[name].build(inputs), name),
            f"{build_dir}/{name}",
        )

    mart_dfs = dict(for_each(inputs.silver.spark, write_mart, MARTS))
    summary_df = materialise(
        summarise_grain(mart_dfs, {name: mart.key for name, mart in MARTS.items()})
    )
    require_no_violations(
        summary_df.filter("repeated_keys > 0"), "marts break their grain"
    )
    return Build.publish(summary_df, build_dir)


def _build_marts_from_lake(
    spark: SparkSession, root: str, mart_root: str, as_of: date
) -> Build:
    gold, monitoring = (
        Build.latest(spark, f"{root}/{layer}") for layer in ("gold", "monitoring")
    )
    return build_marts(
        MartInputs(PublishedSilver.under(spark, root), gold, monitoring, as_of),
        mart_root,
    )


def build_all_layers(
    extracts: Extracts, lake_root: str, as_of: date, vault_root: str | None = None
) -> Build:
    """Build silver, gold and monitoring from a full load of the extracts, then build the marts from them."""
    run_concurrently(
        extracts.spark,
        lambda: build_silver_and_gold(extracts, lake_root, as_of, vault_root),
        lambda: record_monitoring(extracts, f"{lake_root}/monitoring"),
    )
    return _build_marts_from_lake(
        extracts.spark, lake_root, f"{lake_root}/marts", as_of
    )


def rebuild_marts(
    spark: SparkSession, lake_root: str, mart_root: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild all marts from a lake's published layers, without its extracts, and return each mart's row count."""
    return _build_marts_from_lake(
        spark, resolve_read_root(spark, lake_root), mart_root, as_of
    ).manifest()


def transform_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lake_root: str | None = None,
    vault_root: str | None = None,
) -> DataFrame:
    """Build silver, gold and all marts from a directory of extracts, and return each mart's row count."""
    lake_root = lake_root or new_scratch_path(spark, "lake")
    return build_all_layers(
        Extracts(spark, data_dir), lake_root, as_of, vault_root
    ).manifest()


def compare_marts(
    spark: SparkSession, old_root: str, new_root: str, *, report_root: str | None = None
) -> DataFrame:
    """Diff the marts of two lakes or releases and return added, removed and changed row counts per mart and measure.

    The stored report has one table per mart, with each differing row's key and its old and new values.
    """
    old_build, new_build = (
        Build.latest(spark, f"{resolve_read_root(spark, root)}/marts")
        for root in (old_root, new_root)
    )
    report_dir = storage.new_folder_path(
        report_root or new_scratch_path(spark, "comparison")
    )

    def compare_mart(name: str) -> tuple[str, tuple[DataFrame, DataFrame]]:
        diff_df = differing_rows(
            old_df := old_build.table(name), new_build.table(name), MARTS[name].key
        )
        return name, (
            old_df,
            storage.materialise_table(diff_df, f"{report_dir}/{name}"),
        )

    return Build.publish(
        count_differences(dict(for_each(spark, compare_mart, MARTS))), report_dir
    ).manifest()


def _load_classified_tables(
    spark: SparkSession, root: str
) -> dict[tuple[str, str], DataFrame]:
    """Load the gold and mart tables, keyed by layer and name, with the privacy classes from their file metadata."""
    builds = {
        "gold": Build.latest(spark, f"{root}/gold"),
        "mart": Build.latest(spark, f"{root}/marts"),
    }
    table_ids = [
        (layer, row.table_name)
        for layer, build in builds.items()
        for row in build.manifest().collect()
    ]

    def read_table(table_id: tuple[str, str]) -> tuple[tuple[str, str], DataFrame]:
        return table_id, spark.read.option("recursiveFileLookup", True).parquet(
            f"{builds[table_id[0]].folder}/{table_id[1]}"
        )

    return dict(for_each(spark, read_table, [*table_ids, ("gold", "dim_date")]))


def catalogue_columns(spark: SparkSession, lake_root: str) -> DataFrame:
    """List every gold and mart column in a lake with its privacy class, source columns and non-null count."""
    return build_column_catalogue(
        _load_classified_tables(spark, resolve_read_root(spark, lake_root))
    )


def probe_lake(
    spark: SparkSession, lake_root: str, vault_root: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Report whether each record-level gold or mart table depends on a sensitive value or a birth date.

    The tables must have been built from the lake's latest silver for ``as_of``. A release uses its own as-of date.
    """
    root = resolve_read_root(spark, lake_root)
    as_of = release.as_of() if (release := Release.at(spark, root)) else as_of
    published_dfs = {
        name: df
        for (_, name), df in _load_classified_tables(spark, root).items()
        if holds_records(df)
    }
    silver = DisguisedSilver(PublishedSilver.under(spark, root), as_of)
    inputs = MartInputs(
        silver,
        *(Build.latest(spark, f"{root}/{layer}") for layer in ("gold", "monitoring")),
        as_of,
    )
    unpartitioned_facts = {
        name: fact.table
        for name, fact in build_daily_facts(as_of, UnpartitionedDailyFact).items()
    }
    models = gold_models(Vault(spark, vault_root), as_of) | unpartitioned_facts

    def recompute_table(name: str) -> tuple[str, DataFrame]:
        return name, (
            MARTS[name].build(inputs) if name in MARTS else models[name](silver)
        )

    return materialise(
        influence(published_dfs, dict(for_each(spark, recompute_table, published_dfs)))
    )


def guard_gold_models(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lake_root: str | None = None,
) -> DataFrame:
    """Build gold and the marts from extracts, enforcing the privacy policy, and catalogue all their columns."""
    lake_root = lake_root or new_scratch_path(spark, "lake")
    build_all_layers(Extracts(spark, data_dir), lake_root, as_of)
    return storage.write_new_build(
        catalogue_columns(spark, lake_root), f"{lake_root}/catalogue"
    )


def probe_gold_models(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lake_root: str | None = None,
) -> DataFrame:
    """Build gold and the marts from extracts, and test them for leaks through filters, joins and ordering."""
    extracts = Extracts(spark, data_dir)
    lake_root = lake_root or new_scratch_path(spark, "lake")
    vault = get_or_create_vault(extracts, token_key(spark))
    build_all_layers(extracts, lake_root, as_of, vault.root)
    return probe_lake(spark, lake_root, vault.root, as_of=as_of)
