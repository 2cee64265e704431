"""Ingestion jobs over a folder of extracts.

If ``lake_root`` or ``vault_root`` is omitted, the job uses a new folder under
``spark.checkpoint.dir``. Rerunning with the same roots ingests only new data.
"""

import json
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cofferlake.concurrency import run_concurrently
from cofferlake.functions.expressions import date_literal, to_columns
from cofferlake.ingest import (
    change_logs,
    extraction,
    fx,
    inbound_files,
    macro,
    sanctions,
    versioned,
)
from cofferlake.ingest.change_logs import CORE_SOURCE
from cofferlake.ingest.requests import all_request_outcomes, all_shape_drift
from cofferlake.ingest.schema_drift import schema_drift
from cofferlake.operators.history import deduplicate_log
from cofferlake.operators.rows import repeat_rows
from cofferlake.privacy.vault import Vault
from cofferlake.settings import token_key
from cofferlake.sources import storage
from cofferlake.sources.contract_documents import parse_contract
from cofferlake.sources.contracts import (
    FX_HISTORY,
    FX_RATES,
    MACRO_SERIES,
    REF_CODES,
    SANCTIONS_ENTITIES,
    TRANSACTIONS,
)
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import BATCH_KEY, DRIFT_LOG, ROW_COUNT_COLUMNS, Lake


def ingest_core_banking(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    vault_root: str | None = None,
) -> DataFrame:
    """Ingest the core banking change logs and return the batch registry.

    Checks for schema drift, validates and tokenises rows, and writes to bronze, quarantine and the vault.
    """
    lake = Lake.at(spark, lake_root)
    change_logs.land_core(
        Extracts(spark, data_dir), lake, Vault.at(spark, vault_root), token_key(spark)
    )
    return lake.registry(CORE_SOURCE).selectExpr(
        *BATCH_KEY,
        "ingest_date",
        "status",
        *ROW_COUNT_COLUMNS,
        "watermark_to",
        "watermark",
    )


def ingest_by_contract(
    spark: SparkSession,
    source_root: str,
    contracts_path: str,
    lake_root: str,
    vault_root: str,
) -> DataFrame:
    """Ingest a table with an evolving schema using the effective contract version, and return the core registry.

    ``source_root`` holds one Parquet folder per delivered schema. ``contracts_path`` holds one JSON
    document per line, one for each contract version, as described in ``sources.contract_documents``.
    """
    documents = spark.read.text(contracts_path).filter("trim(value) != ''").collect()
    versions = [parse_contract(json.loads(document)) for (document,) in documents]
    paths = [
        f"{source_root}/{name}"
        for name in storage.children(spark, source_root)
        if name[0] not in "._"
    ]
    lake = Lake(spark, lake_root)
    source_dfs = {path: spark.read.parquet(path) for path in paths}
    versioned.land_versioned(
        source_dfs, versions, lake, Vault(spark, vault_root), token_key(spark)
    )
    return lake.registry(CORE_SOURCE)


def ingest_inbound(
    spark: SparkSession, inbound_folder: str, lake_root: str, vault_root: str
) -> DataFrame:
    """Ingest a folder of raw clearing files and sanctions lists, and return each file's checksum and outcome."""
    return inbound_files.land_folder(
        inbound_folder,
        Lake(spark, lake_root),
        Vault(spark, vault_root),
        token_key(spark),
    )


def ingest_reference_data(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Ingest all code list batches and return the registry with each batch's extraction window."""
    lake = Lake.at(spark, lake_root)
    change_logs.land_code_lists(Extracts(spark, data_dir), lake)
    return lake.registry(REF_CODES.source).selectExpr(
        "entity AS ref_table",
        "batch_id",
        *ROW_COUNT_COLUMNS,
        "watermark_from",
        "watermark_to",
    )


def quarantine_core_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rows of all core batches, then quarantine and return each rejected row with its reason."""
    lake = Lake.at(spark)
    metadata_df = change_logs.extract_row_metadata(
        Extracts(spark, data_dir).core_logs()
    )
    landed_count_expr = "count(DISTINCT entity, batch_id, record_key) FILTER (WHERE null_column IS NULL)"
    rows_quarantined, (rows_read, rows_landed) = run_concurrently(
        spark,
        lambda: lake.write_quarantine(
            CORE_SOURCE,
            repeat_rows(change_logs.get_rejected_rows(metadata_df), "copies"),
        ),
        lambda: metadata_df.agg(*to_columns("count(*)", landed_count_expr)).first(),
    )
    change_logs.assert_row_counts_reconcile(rows_read, rows_landed, rows_quarantined)
    return lake.quarantine(CORE_SOURCE).selectExpr(
        *BATCH_KEY,
        "bigint(record_key) AS record_key",
        "updated_at",
        "column_name",
        "reason",
    )


def landing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return core batch and row counts by entity and by ingest date (registered batches only), and by status."""
    extracts = Extracts(spark, data_dir)
    metadata_df = change_logs.extract_row_metadata(extracts.core_logs())
    payloads_df = extracts.payloads
    batches_df = change_logs.build_core_batches(
        metadata_df, payloads_df, schema_drift(payloads_df)
    )
    return change_logs.summarise_registry(
        change_logs.with_row_counts(
            batches_df, change_logs.get_rejected_rows(metadata_df)
        )
    )


def schema_drift_log(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Idempotently log schema drift between each batch's source catalogue and the effective contract version."""
    lake = Lake.at(spark, lake_root)
    lake.record(
        DRIFT_LOG, CORE_SOURCE, schema_drift(Extracts(spark, data_dir).payloads)
    )
    return lake.control(DRIFT_LOG, CORE_SOURCE)


def extract_watermark_window(
    spark: SparkSession,
    data_dir: str,
    *,
    last_completed_day: date = date(2026, 8, 31),
    lake_root: str | None = None,
) -> DataFrame:
    """Extract the transactions changed since the batches of the last completed day, with overlap."""
    lake = Lake.at(spark, lake_root)
    log_df = Extracts(spark, data_dir).table(TRANSACTIONS.entity)
    extraction.advance_watermark(
        lake,
        TRANSACTIONS,
        log_df.filter(f"ingest_date <= {date_literal(last_completed_day)}"),
    )
    source_df = deduplicate_log(log_df, TRANSACTIONS.key)
    next_day = last_completed_day + timedelta(days=1)
    changes_df = extraction.extract_changes(
        source_df, TRANSACTIONS, lake, f"{lake.root}/extracted/transactions", next_day
    )
    return changes_df.selectExpr(
        "transaction_id",
        "updated_at",
        "account_id",
        "transaction_status_code",
        "transaction_amount",
        "is_deleted",
        "is_overlap",
    )


def ingest_fx_rates(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Ingest daily exchange rates for published dates only, atomically per batch."""
    lake = Lake.at(spark, lake_root)
    fx.land_rates(Extracts(spark, data_dir).payloads, lake, FX_RATES)
    return lake.bronze(FX_RATES).selectExpr("batch_id", *FX_RATES.columns)


def ingest_fx_history(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Backfill published rates from date-range responses. Each batch is deduplicated and ingested atomically."""
    lake = Lake.at(spark, lake_root)
    fx.land_rates(Extracts(spark, data_dir).payloads, lake, FX_HISTORY)
    return lake.bronze(FX_HISTORY).selectExpr("batch_id", *FX_HISTORY.columns)


def ingest_macro_series(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Ingest the observations from each series request, quarantining invalid and duplicate rows."""
    lake = Lake.at(spark, lake_root)
    macro.land_series(Extracts(spark, data_dir).payloads, lake)
    return lake.bronze(MACRO_SERIES).selectExpr("batch_id", *MACRO_SERIES.columns)


def ingest_sanctions_list(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Ingest each new sanctions list snapshot in full and return the entities of every ingested version."""
    lake = Lake.at(spark, lake_root)
    sanctions.land_snapshots(Extracts(spark, data_dir).payloads, lake)
    entities_df = lake.bronze(SANCTIONS_ENTITIES).selectExpr(
        *SANCTIONS_ENTITIES.columns
    )
    return entities_df.drop("nationalities", "countries", "datasets", "referents")


def feed_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level keys in the JSON feeds that were added, removed or changed type."""
    return all_shape_drift(Extracts(spark, data_dir).payloads)


def feed_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every rate and series request, distinguishing unpublished dates from failures."""
    return all_request_outcomes(Extracts(spark, data_dir).payloads)
