"""Resumable backfill of the core change logs over a date range."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cofferlake.concurrency import for_each
from cofferlake.functions.expressions import to_columns, quoted
from cofferlake.ingest.change_logs import CORE_SOURCE, land_core, stage_core
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.staging import materialise
from cofferlake.privacy.vault import Vault
from cofferlake.settings import token_key
from cofferlake.sources.contracts import CORE_CONTRACTS
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import BATCH_KEY, Lake


def backfill(
    spark: SparkSession,
    data_dir: str,
    lake_root: str,
    vault_root: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Ingest unregistered batches in a date range (unbounded by default) and return the registry.

    The resume point is determined solely by the registry. Files of incomplete batches are rewritten,
    and registered batches are never modified.
    """
    lake = Lake(spark, lake_root)
    land_core(
        Extracts(spark, data_dir),
        lake,
        Vault(spark, vault_root),
        token_key(spark),
        first_day,
        last_day,
    )
    return lake.registry(CORE_SOURCE)


def count_bronze_rows(lake: Lake) -> DataFrame:
    """Count the bronze rows visible to readers in each core batch."""

    def read_batch_keys(entity: str) -> DataFrame:
        return lake.bronze(CORE_CONTRACTS[entity]).selectExpr(
            f"{quoted(entity)} AS entity", "batch_id"
        )

    return (
        union_by_name(for_each(lake.spark, read_batch_keys, CORE_CONTRACTS))
        .groupBy(*BATCH_KEY)
        .agg(*to_columns(bronze_rows="count(*)"))
    )


def backfill_resume(
    spark: SparkSession, data_dir: str, *, stop_day: date = date(2026, 8, 20)
) -> DataFrame:
    """Simulate a failure between writing and registering a day's batches in a new lake, then resume.

    Reports, per entity and day, which invocation recorded it and its bronze row count.
    """
    lake, vault = Lake.at(spark), Vault.at(spark)
    initial_registry = materialise(
        backfill(
            spark,
            data_dir,
            lake.root,
            vault.root,
            last_day=stop_day - timedelta(days=1),
        )
    )
    stage_core(
        Extracts(spark, data_dir), lake, vault, token_key(spark), last_day=stop_day
    )
    return (
        backfill(spark, data_dir, lake.root, vault.root)
        .join(
            initial_registry.selectExpr(*BATCH_KEY, "1 AS invocation"),
            list(BATCH_KEY),
            "left",
        )
        .join(count_bronze_rows(lake), list(BATCH_KEY), "left")
        .groupBy("entity", "ingest_date")
        .agg(
            *to_columns(
                invocation="max(coalesce(invocation, 2))",
                registered_batches="count_if(status = 'registered')",
                failed_batches="count_if(status = 'failed')",
                bronze_rows="coalesce(sum(bronze_rows), 0)",
            )
        )
    )
